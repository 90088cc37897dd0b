"""Data quality checks and normalization of the stored product table, for catalogue editors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpress.functions import measures as M
from shelfpress.functions.text import MISSING, NO_COLOUR, has_digit
from shelfpress.operators.changes import COMPARED_FIELDS
from shelfpress.operators.lookup import salted_join
from shelfpress.operators.targets import filter_by_shop_kind
from shelfpress.schemas import ARTICLE_KEY, CATEGORY_KEY, ITEM_KEY, PRODUCT_FIELDS
from shelfpress.settings import ARTICLE_LABEL_PATTERN
from shelfpress.sources.tables import Tables
from shelfpress.workspace import materialize

_FILL_STATES = ("null", "placeholder", "blank", "filled")


def _fill_state(field_name: str) -> Column:
    def has_text(text: Column) -> Column:
        return F.coalesce(text.rlike(r"[^ \t\r\n]"), F.lit(False))

    value = F.col(field_name)
    if PRODUCT_FIELDS[field_name] == "string":
        is_placeholder = value.isin(MISSING, NO_COLOUR)
        is_filled = has_text(value)
    else:
        is_placeholder = value == F.lit([MISSING])
        is_filled = F.exists(value, has_text)
    return (
        F.when(value.isNull(), "null")
        .when(is_placeholder, "placeholder")
        .when(is_filled, "filled")
        .otherwise("blank")
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, placeholder, blank and filled values per category and field."""
    states = F.array(
        *(F.struct(F.lit(name), _fill_state(name)) for name in COMPARED_FIELDS)
    )
    field_states = Tables(spark, data_dir)["stored_products"].select(
        *CATEGORY_KEY, F.inline(states).alias("field", "state")
    )
    count_cols = (
        F.count_if(F.col("state") == state).alias(f"n_{state}")
        for state in _FILL_STATES
    )
    return field_states.groupBy(*CATEGORY_KEY, "field").agg(*count_cols)


def normalize_article_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse HTML shops' article lines into model, variant and suffix. Flag those with no code or label as suspect."""
    tables = Tables(spark, data_dir)
    article, code = F.col("article"), F.col("code")
    state = F.when(code.isNotNull(), "coded").when(
        article.rlike(rf"{ARTICLE_LABEL_PATTERN}\."), "labelled"
    )
    products = filter_by_shop_kind(
        tables["stored_products"], tables["shops"], "html"
    ).withColumn("code", M.article_code(article))
    return products.select(
        *ITEM_KEY,
        "article",
        "code",
        F.substring_index(code, "/", 1).alias("model"),
        F.substring_index(code, "/", -1).alias("variant"),
        M.article_suffix(article).alias("suffix"),
        state.otherwise("suspect").alias("state"),
    )


def cross_listed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate articles within each shop and count their distinct categories, titles and photo lists."""
    position = F.struct(
        F.col("category").alias("first_category"),
        F.col("item_pos").alias("first_item_pos"),
    )
    article_stats = (
        Tables(spark, data_dir)["stored_products"]
        .groupBy(*ARTICLE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("category").alias("n_categories"),
            # Wrap the title in a struct so that null counts as a distinct value.
            F.count_distinct(F.struct("title")).alias("n_titles"),
            F.count_distinct("photos").alias("n_photo_lists"),
            F.min(position).alias("first"),
        )
    )
    return (
        article_stats.filter(F.col("n_rows") > 1).select("*", "first.*").drop("first")
    )


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared article count and Jaccard similarity for each pair of overlapping categories in a shop.

    Only overlapping pairs are generated. Articles with identical category sets are first collapsed into one
    weighted representative, so a product range repeated across many categories is self-joined only once.
    """
    products = Tables(spark, data_dir)["stored_products"].filter(
        has_digit(F.col("article"))
    )
    memberships = materialize(products.select(*CATEGORY_KEY, "article").distinct())

    # Fingerprint each category set with two independent 64-bit XOR checksums to avoid collecting it.
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(seed), "category")).alias(f"half_{seed}")
        for seed in (1, 2)
    ]
    article_fingerprints = memberships.groupBy(*ARTICLE_KEY).agg(
        F.count("*").alias("n_categories"), *fingerprint
    )
    representatives = (
        article_fingerprints.filter(F.col("n_categories") > 1)
        .groupBy("site", "n_categories", "half_1", "half_2")
        .agg(F.min("article").alias("article"), F.count("*").alias("weight"))
        .select(*ARTICLE_KEY, "weight")
    )
    left = materialize(
        salted_join(
            memberships,
            representatives,
            ARTICLE_KEY,
            spread_by=["category"],
            how="inner",
        )
    )
    right = left.select(*ARTICLE_KEY, F.col("category").alias("category_b"))
    pairs = (
        salted_join(
            left.withColumnRenamed("category", "category_a"),
            right,
            ARTICLE_KEY,
            ["category_a"],
            "inner",
        )
        .filter(F.col("category_a") < F.col("category_b"))
        .groupBy("site", "category_a", "category_b")
        .agg(F.sum("weight").alias("n_shared"))
    )
    category_sizes = memberships.groupBy(*CATEGORY_KEY).count()
    for side in "ab":
        pairs = pairs.join(
            category_sizes.toDF("site", f"category_{side}", f"n_{side}"),
            ["site", f"category_{side}"],
        )
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return pairs.select(
        "site",
        "category_a",
        "category_b",
        "n_a",
        "n_b",
        "n_shared",
        jaccard.alias("jaccard"),
    )


def material_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per material and percentage mentioned in the products' materials lists."""
    products = Tables(spark, data_dir)["stored_products"]
    entries = products.select(
        *ITEM_KEY, F.posexplode("materials").alias("entry_pos", "entry")
    )
    exploded_mentions = F.posexplode(M.extract_material_shares(F.col("entry"))).alias(
        "mention_pos", "mention"
    )
    mention = F.col("mention")
    share_cols = {
        "material": M.extract_material(mention),
        "percent": M.extract_percent(mention),
    }
    return (
        entries.select(*ITEM_KEY, "entry_pos", exploded_mentions)
        .withColumns(share_cols)
        .drop("mention")
    )


def size_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first two or three dimensions from each size description, in centimetres."""
    products = Tables(spark, data_dir)["stored_products"].filter(
        F.isnotnull("size_and_fit")
    )
    measurements = products.withColumn(
        "measurement", M.extract_first_measurement(F.col("size_and_fit"))
    )
    dimensions = enumerate(("first_cm", "second_cm", "third_cm"), start=1)
    return measurements.select(
        *ITEM_KEY,
        *(
            M.dimension_in_cm(F.col("measurement"), i).alias(name)
            for i, name in dimensions
        ),
    )


def review_sample(
    spark: SparkSession, data_dir: str, per_category: int = 5, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample, stratified by category, with each row's sampling ``weight``.

    Rows are ranked by a hash of their key. Spark applies the limit in every task before the shuffle, so even a
    very large category shuffles only ``per_category`` rows per task.
    """
    products = Tables(spark, data_dir)["stored_products"].select(
        *ITEM_KEY, "article", "title"
    )
    window = Window.partitionBy(*CATEGORY_KEY).orderBy(
        F.xxhash64(F.lit(seed), *ITEM_KEY), "item_pos"
    )
    sampled = products.withColumn("draw", F.row_number().over(window)).filter(
        F.col("draw") <= per_category
    )
    category_sizes = products.groupBy(*CATEGORY_KEY).agg(
        F.count("*").alias("n_category")
    )
    weight = F.col("n_category") / F.least("n_category", F.lit(per_category))
    return (
        sampled.drop("draw")
        .join(category_sizes, CATEGORY_KEY)
        .withColumn("weight", weight)
    )
