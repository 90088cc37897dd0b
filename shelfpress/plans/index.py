"""Jobs on the dump of the JSON shops' search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.functions import json_values as J
from shelfpress.functions.measures import is_valid_ean
from shelfpress.functions.text import article_key, empty_to_null
from shelfpress.operators.hits import member_text
from shelfpress.operators.search import (
    limit_matches,
    filter_indexed_products,
    match_targets,
    search,
)
from shelfpress.plans.discover import read_targets
from shelfpress.schemas import CATEGORY_KEY, ITEM_KEY
from shelfpress.sources.tables import Tables
from shelfpress.workspace import materialize


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each JSON category's search, returning the top-ranked products in its namespaces up to its hit limit."""
    tables = Tables(spark, data_dir)
    return search(tables["product_index"], read_targets(tables)).select(
        *ITEM_KEY,
        "record_id",
        "style_ref",
        F.col("color.code").alias("color_code"),
        F.col("color.group").alias("color_group"),
        *("title", "subtitle", "products", "size"),
    )


def colour_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each JSON category's products by colour group, regardless of its hit limit."""
    tables = Tables(spark, data_dir)
    matches = match_targets(tables["product_index"], read_targets(tables)).filter(
        F.isnotnull("colour_group")
    )
    return matches.groupBy(*CATEGORY_KEY, "colour_group").agg(
        F.count("*").alias("n_products")
    )


def unreached_index_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that no category search returns, and whether namespaces or hit limits are the cause."""
    tables = Tables(spark, data_dir)
    index = tables["product_index"]
    targets = read_targets(tables)
    matches = materialize(match_targets(index, targets))
    target_counts = matches.groupBy("record_id").agg(F.count("*").alias("n_targets"))
    unreached = filter_indexed_products(index).join(
        limit_matches(matches, targets), "record_id", "left_anti"
    )
    cause = (
        F.when(F.isnotnull("n_targets"), "over_limit")
        .when(F.exists("namespaces", F.isnotnull), "no_target")
        .otherwise("no_namespace")
    )
    return unreached.join(target_counts, "record_id", "left").select(
        "record_id",
        "site",
        "style_ref",
        F.coalesce("n_targets", F.lit(0)).alias("n_targets"),
        cause.alias("cause"),
    )


def colourway_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per style, with a summary of its colourways and its top-ranked record."""
    colour_group = empty_to_null(F.lower(F.trim("color.group")))
    products = filter_indexed_products(Tables(spark, data_dir)["product_index"]).filter(
        F.isnotnull("style_ref")
    )
    lead_record = F.struct(
        F.col("record_id").alias("lead_record_id"), F.col("title").alias("lead_title")
    )
    summaries = products.groupBy("site", "style_ref").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("color.code").alias("n_colourways"),
        F.array_join(F.sort_array(F.collect_set(colour_group)), ",").alias(
            "colour_groups"
        ),
        F.min_by(lead_record, F.struct("sort_rank", "record_id")).alias("lead"),
    )
    return summaries.select("*", "lead.*").drop("lead")


def flatten_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from SKU and EAN to article, with one row per variant and an EAN validity flag."""
    exploded = (
        Tables(spark, data_dir)
        .on_all_cores("product_index")
        .select(
            "record_id",
            "site",
            article_key(F.col("style_ref"), F.col("color.code")).alias("article"),
            F.posexplode(J.elements(J.parse(F.col("products")))).alias(
                "variant_pos", "variant"
            ),
        )
    )
    variants = exploded.withColumn(
        "members", J.evaluate_once(J.members(F.col("variant")))
    ).filter(F.isnotnull("members"))
    json_keys = {"sku": "sku", "ean": "ean", "variant_size": "size"}
    fields = (
        member_text(F.col("members"), key).alias(name)
        for name, key in json_keys.items()
    )
    flattened = variants.select("record_id", "variant_pos", "site", "article", *fields)
    return flattened.withColumn("ean_valid", is_valid_ean(F.col("ean")))
