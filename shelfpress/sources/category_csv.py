"""Parse category CSV files, given as rows of ``site``, ``file_name`` and ``content``, into products.

Spark's CSV reader supports one schema per read, provides no record numbers and pads short records. These files
come in two layouts, their record order defines the catalogue order, and records truncated by an interrupted run
must be quarantined. Records and fields are therefore split with Spark's built-in regex functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpress.functions.text import decode_list, decode_photos, empty_to_null
from shelfpress.schemas import CATEGORY_KEY, ITEM_KEY, LAYOUTS, PRODUCT_FIELDS

CSV_EXTENSION = ".csv"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# An opening quote is only recognized at the start of a field. An unclosed quote extends to the end of the file.
_QUOTED_TEXT_PATTERN = r'(?:[^"]+|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^;\r\n]+|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def split_records(content: Column) -> Column:
    """Split a file into records, including the header. Line terminators and empty lines are dropped."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    return F.regexp_extract_all(
        F.concat(F.lit(";"), record), F.lit(f";({_FIELD_PATTERN})"), 1
    )


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's column names as ``header``, or a rejection reason as ``refusal``: not_csv, empty or bad_header."""
    content = F.col("content")
    is_csv = F.col("file_name").endswith(CSV_EXTENSION)
    headers = [
        F.when(
            is_csv
            & content.rlike(rf"^{_BYTE_ORDER_MARK}?{';'.join(names)}(?:\r?\n|\z)"),
            F.lit(names),
        )
        for names in LAYOUTS.values()
    ]
    reject_reason = (
        F.when(~is_csv, "not_csv")
        .when(content == "", "empty")
        .when(F.isnull("header"), "bad_header")
    )
    return files.withColumn("header", F.coalesce(*headers)).withColumn(
        "refusal", reject_reason
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Parse files into one row per record, plus one row per file with a null ``item_pos``.

    A row contains either product fields or a ``problem`` and the offending ``raw`` text. Split the result with
    ``select_valid_products``, ``select_parse_errors`` and ``select_accepted_categories``.
    """
    passthrough_cols = files.drop("content").columns
    texts = F.when(F.isnull("refusal"), split_records(F.col("content"))).otherwise(
        F.array("content")
    )
    records = with_header(files).select(
        *passthrough_cols,
        "header",
        "refusal",
        F.posexplode(texts).alias("line", "text"),
    )
    is_data_row = F.col("line") > 0
    values = F.when(is_data_row, F.transform(split_fields(F.col("text")), _unquote))
    records = records.withColumn("values", F.explode(F.array(values)))

    field_count_matches = F.array_size("values") == F.array_size("header")
    records = records.withColumns(
        {
            "named": F.when(field_count_matches, F.map_from_arrays("header", "values")),
            "problem": F.coalesce(
                "refusal", F.when(~field_count_matches, "field_count")
            ),
        }
    )
    decoders = {
        "more_details": decode_list,
        "materials": decode_list,
        "photos": decode_photos,
    }
    texts = {name: empty_to_null(F.col("named")[name]) for name in PRODUCT_FIELDS}
    return records.select(
        *passthrough_cols,
        F.left("file_name", F.length("file_name") - len(CSV_EXTENSION)).alias(
            "category"
        ),
        F.when(is_data_row, F.col("line") - 1).cast("long").alias("item_pos"),
        *(
            (decoders[name](text) if name in decoders else text).alias(name)
            for name, text in texts.items()
        ),
        "problem",
        F.when(F.isnotnull("problem"), F.col("text")).alias("raw"),
    )


def select_valid_products(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid records as products, with any ``extra_cols`` from their source files."""
    is_valid = F.col("item_pos").isNotNull() & F.col("problem").isNull()
    return records.filter(is_valid).select(*ITEM_KEY, *PRODUCT_FIELDS, *extra_cols)


def select_parse_errors(records: DataFrame) -> DataFrame:
    """Return the rejected files and the records with the wrong number of fields."""
    return records.filter(F.col("problem").isNotNull()).select(
        "site", "file_name", "item_pos", "problem", "raw"
    )


def select_accepted_categories(records: DataFrame) -> DataFrame:
    """Return the categories whose file was accepted, even if it contains no products."""
    return records.filter(
        F.col("item_pos").isNull() & F.col("problem").isNull()
    ).select(*CATEGORY_KEY)
