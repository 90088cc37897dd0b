"""Tests that folder ingestion handles files of any name or size, using synthetic and often malformed files."""

from __future__ import annotations

import os
import random
from pathlib import Path

from shelfpress.plans.category_files import deliver_catalog_folder, load_records
from shelfpress.plans.publish import publish_catalog
from shelfpress.sources import csv_parts
from shelfpress.sources.category_csv import (
    select_accepted_categories,
    select_parse_errors,
    select_valid_products,
    parse_records,
)
from shelfpress.sources.folders import list_site_folders
from shelfpress.sources.tables import Tables
from shelfpress.workspace import Location
from tests.builders import JSON_HEADER
from tests.helpers import read_files

SINGLE_PRODUCT_CSV = f"{JSON_HEADER}\nA1;;;;;[]\n"


def write_folder(folder: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_every_csv_file_is_read_or_reported(spark, tmp_path):
    valid = [
        "a/.925 silver.csv",
        "a/.csv",
        "a/_x.csv",
        "a/.x.crc.csv",
        ".b/[*].csv",
        "site=c/é\n.csv",
    ]
    skipped = [f"a/.{'0' * 32}.draft", "a/._x.csv.crc", "README", "a/old/notes.txt"]
    expected_errors = {
        (None, "loose.csv"): "misplaced",
        ("a", "old/x.csv"): "misplaced",
        ("a", ".draft"): "not_csv",
    }
    names = [
        *valid,
        *skipped,
        *("/".join(filter(None, path_parts)) for path_parts in expected_errors),
    ]
    records = load_records(
        Tables(spark, "unused"),
        write_folder(tmp_path, dict.fromkeys(names, SINGLE_PRODUCT_CSV)),
    )
    assert sorted(
        f"{row.site}/{row.category}.csv"
        for row in select_valid_products(records).collect()
    ) == sorted(valid)
    assert {
        (row.site, row.file_name): row.problem
        for row in select_parse_errors(records).collect()
    } == expected_errors


def test_non_utf8_paths_are_reported_without_blocking_other_files(spark, tmp_path):
    cp1251_name = os.fsdecode("юбки".encode("cp1251"))
    names = [
        "a/юбки.csv",
        f"a/{cp1251_name}.csv",
        f"{cp1251_name}/coats.csv",
        f"{cp1251_name}.csv",
    ]
    records = load_records(
        Tables(spark, "unused"),
        write_folder(tmp_path, dict.fromkeys(names, SINGLE_PRODUCT_CSV)),
    )
    assert [
        (row.site, row.category) for row in select_valid_products(records).collect()
    ] == [("a", "юбки")]
    escaped = r"\xfe\xe1\xea\xe8"
    assert {
        (row.site, row.file_name): row.problem
        for row in select_parse_errors(records).collect()
    } == {
        ("a", f"{escaped}.csv"): "bad_name",
        (escaped, "coats.csv"): "bad_name",
        (None, f"{escaped}.csv"): "misplaced",
    }


def test_split_reads_match_whole_file_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_parts, "BLOCK_BYTES", 13)
    rng = random.Random(6)
    tokens = [*';;;;;;"aд \r\n\n', '""', ';"', '";', "\r\n", "\n1;2;3;4;5;6\n"]
    headers = [f"{JSON_HEADER}\n", f"﻿{JSON_HEADER}\r\n"]
    contents = {
        f"s/{n}.csv": rng.choice(headers) + "".join(rng.choices(tokens, k=n))
        for n in range(200)
    }
    contents |= {
        "s/empty.csv": "",
        "s/late header.csv": "x" * 300 + f"\n{SINGLE_PRODUCT_CSV}" * 3,
        "s/a.txt": SINGLE_PRODUCT_CSV,
    }
    files = [(*path.split("/"), content) for path, content in contents.items()]
    whole_file_records = parse_records(
        spark.createDataFrame(files, ["site", "file_name", "content"])
    )
    split_records = load_records(
        Tables(spark, "unused"), write_folder(tmp_path, contents)
    )

    def collect_results(records):
        errors = [
            row if row.problem == "field_count" else row[:-1]
            for row in select_parse_errors(records).collect()
        ]
        return (
            sorted(select_valid_products(records).collect()),
            sorted(errors),
            sorted(select_accepted_categories(records).collect()),
        )

    assert collect_results(split_records) == collect_results(whole_file_records)


def test_large_file_is_split_across_tasks_in_bounded_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_parts, "BLOCK_BYTES", 1000)
    root = Location(
        spark,
        write_folder(
            tmp_path,
            {"s/all.csv": SINGLE_PRODUCT_CSV + 'A2;"two\nlines";;;;[]\n' * 5000},
        ),
    )
    parts = csv_parts.read_in_parts(list_site_folders(root), root)
    sizes, partition_ids = zip(
        *parts.selectExpr("length(content)", "spark_partition_id()").collect()
    )
    assert max(sizes) < 1100 and len(set(partition_ids)) == 8


def test_deliver_then_publish_preserves_all_categories_and_valid_file_names(
    spark, crawl, tmp_path
):
    # The last three categories produce document file names of 253, 255 and 255 bytes.
    valid_names = [
        ".925 silver",
        "",
        "a\\b",
        "a\tb",
        "x" * 239,
        "y" * 241,
        "д" * 120 + "z",
    ]
    invalid_paths = [
        ("alpha", "a/b"),
        ("alpha", "x" * 242),
        ("alpha", "д" * 200),
        ("..", "coats"),
    ]
    categories = [("alpha", name) for name in valid_names] + invalid_paths
    for site, category in categories:
        crawl.stored(site, category, 0, "A1")
    data_dir = crawl.write()
    delivery_dir = tmp_path / "handed/delivery"
    deliver_catalog_folder(spark, data_dir, tmp_path / "handed")

    documents = publish_catalog(
        spark, data_dir, tmp_path / "out", csv_folder=delivery_dir
    ).collect()
    assert sorted(row[:2] for row in documents) == sorted(categories)
    written = read_files(tmp_path / "out/html")
    assert sorted(written.values()) == sorted(row.html.encode() for row in documents)
    assert sorted(
        row[:2] for row in documents if f"{row.site}/{row.file_name}" not in written
    ) == sorted(invalid_paths)
    (document,) = publish_catalog(
        spark, data_dir, tmp_path / "out", "..", delivery_dir
    ).collect()
    assert (
        document.heading == ".. - coats"
        and read_files(tmp_path / "out/html") == written
    )
