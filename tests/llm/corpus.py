"""Small test corpora. All texts, sites and languages are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {"aa": "ka to mi ra nu se".split(), "bb": "vël zho grä pff ulm ich".split()}
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "key _key0 _fields0 _row0 _salt _block line Score size count group position labels kept a.b".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "news"
    n_chars: int | None = 0


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@cache
def huge_text() -> str:
    """Return a 200,000-word text larger than 1 MB."""
    rng = random.Random(0)
    return "\n".join(generate_text(rng, 100) for _ in range(2000))


def make_edge_case_docs() -> list[Doc]:
    """Return documents covering nulls in every column, empty and long texts, special characters and duplicate rows/IDs."""
    rng = random.Random(1)
    duplicate_doc = Doc(9005, generate_text(rng, 60))
    return [
        Doc(9000, None),
        Doc(9001, ""),
        Doc(9002, " \t\r\n\x0b\x0c\n"),
        Doc(9003, "\n".join(generate_text(rng, 10) for _ in range(3000))),
        Doc(9004, "Ärger İ KK 😀 a\x00b Ka KA"),
        duplicate_doc,
        duplicate_doc,
        Doc(9005, generate_text(rng, 70)),
        Doc(-1, generate_text(rng, 80), None, None, None),
        Doc(None, generate_text(rng, 55)),
        Doc(None, "12 34"),
        Doc(None, None, None, None, None),
    ]


def create_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a documents DataFrame with all ``CONFLICTING_COLUMNS`` added."""
    return add_conflicting_columns(
        create_df(
            spark,
            docs,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def get_sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_table(name: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(f"{get_sample_dir(scale)}/{name}.parquet")


def run_reference_sql(query: str, **views: pa.Table) -> list[dict]:
    connection = duckdb.connect()
    for name, table in views.items():
        connection.register(name, table)
    result = connection.sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]
