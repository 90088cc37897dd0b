"""Entity resolution: finding catalogue entries that refer to the same product."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.functions.text import has_digit, word_set, word_set_id
from shelfpress.operators.graph import connected_components
from shelfpress.operators.lookup import salted_join
from shelfpress.operators.similarity import find_similar_word_sets
from shelfpress.schemas import ARTICLE_KEY
from shelfpress.sources.tables import Tables
from shelfpress.workspace import materialize


def _build_star_edges(
    df: DataFrame, key_cols: list[str], max_group_size: int | None = None
) -> DataFrame:
    """Link each row to the lowest ``row_id`` with the same key, which gives the same components as all pairs."""
    groups = (
        df.groupBy(*key_cols)
        .agg(F.min("row_id").alias("dst"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    if max_group_size is not None:
        groups = groups.filter(F.col("n_rows") <= max_group_size)
    return salted_join(df, groups, key_cols, spread_by=["row_id"], how="inner").select(
        F.col("row_id").alias("src"), "dst"
    )


def product_identity_groups(
    spark: SparkSession, data_dir: str, max_photo_rows: int = 20
) -> DataFrame:
    """Group entries into connected components, linked transitively by shared articles and shared photos.

    A photo used by more than ``max_photo_rows`` entries is treated as a stock image and ignored for matching.
    """
    products = Tables(spark, data_dir)["stored_products"]
    articles = products.filter(has_digit(F.col("article"))).select(
        "row_id", *ARTICLE_KEY
    )
    photos = products.select(
        "row_id", F.explode(F.array_distinct(F.array_compact("photos"))).alias("url")
    )
    components = connected_components(
        _build_star_edges(articles, ARTICLE_KEY).union(
            _build_star_edges(photos, ["url"], max_photo_rows)
        )
    )

    labelled = products.join(components, F.col("row_id") == F.col("node"), "left")
    members = materialize(
        labelled.select(
            "row_id", "site", F.coalesce("component", "row_id").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("row_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("site").alias("n_sites"),
    )
    return salted_join(
        members.drop("site"), groups, ["component"], spread_by=["row_id"]
    ).drop("component")


def match_products_across_shops(
    spark: SparkSession,
    data_dir: str,
    threshold: Fraction = Fraction(4, 5),
    min_words: int = 5,
) -> DataFrame:
    """Return all cross-shop product pairs whose title and subtitle words meet the Jaccard similarity ``threshold``.

    Similarity is computed between *offers*, the distinct word sets of each shop, and only then expanded to
    rows. Duplicates within one shop, however many, are never paired with each other.
    """
    products = Tables(spark, data_dir)["stored_products"].withColumn(
        "words", word_set("title", "subtitle")
    )
    offer_id = word_set_id(F.array_append("words", F.hex("site")))
    products = materialize(
        products.select("row_id", "site", "words", offer_id.alias("set_id"))
    )
    products = products.filter(F.size("words") >= min_words)
    offers = materialize(
        products.groupBy("set_id", F.col("site").alias("owner"), "words").count()
    )

    offer_sizes = offers.select("set_id", F.struct("count", "set_id"))
    offer_pairs = materialize(
        find_similar_word_sets(offers, threshold)
        .join(offer_sizes.toDF("set_a", "a"), "set_a")
        .join(offer_sizes.toDF("set_b", "b"), "set_b")
        .select(
            F.greatest("a", "b")["set_id"].alias("set_id"),
            F.least("a", "b")["set_id"].alias("partner"),
            "jaccard",
        )
    )

    # Salt the rows of the larger offer to spread them across tasks, and replicate the rows of the smaller one.
    def join_on_set_id(skewed_df: DataFrame, replicated_df: DataFrame) -> DataFrame:
        return salted_join(
            skewed_df, replicated_df, ["set_id"], spread_by=["one"], how="inner"
        )

    offer_rows = products.select("set_id", F.struct("row_id", "site").alias("one"))
    partner_id = F.col("partner").alias("set_id")
    larger_side = materialize(
        join_on_set_id(offer_rows, offer_pairs).select(partner_id, "one", "jaccard")
    )
    smaller_side = join_on_set_id(
        offer_rows, offer_pairs.select(partner_id).distinct()
    ).withColumnRenamed("one", "other")
    pairs = join_on_set_id(larger_side, smaller_side)
    product_a = F.least("one", "other")
    product_b = F.greatest("one", "other")
    return pairs.select(
        product_a["row_id"].alias("row_id_a"),
        product_b["row_id"].alias("row_id_b"),
        product_a["site"].alias("site_a"),
        product_b["site"].alias("site_b"),
        "jaccard",
    )
