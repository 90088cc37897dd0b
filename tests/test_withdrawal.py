"""Tests for withdrawing a shop from the tables, checked against a row-by-row reference implementation."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfpress.__main__ import main
from shelfpress.plans import withdraw
from shelfpress.plans.withdraw import (
    OWNED_TABLES,
    SHARED_TABLES,
    RowCountMismatchError,
    withdraw_shop,
)
from shelfpress.workspace import write_table
from tests.builders import JSON_HEADER, at, png, product_page
from tests.helpers import assert_same_rows, read_files, collect_rows


def assert_only_withdrawn_rows_deleted(
    data_dir, output_dir, report_rows: list[dict]
) -> None:
    removed_keys = {
        (row["table_name"], row["row_key"])
        for row in report_rows
        if row["action"] == "removed"
    }
    for name in [*OWNED_TABLES, *SHARED_TABLES]:
        before = pq.read_table(f"{data_dir}/{name}.parquet")
        after = pq.read_table(f"{output_dir}/tables/{name}.parquet").cast(before.schema)
        expected_rows = [
            row
            for row in before.to_pylist()
            if (name, row[before.column_names[0]]) not in removed_keys
        ]
        assert Counter(map(repr, after.to_pylist())) == Counter(
            map(repr, expected_rows)
        ), name


def test_report_and_tables_match_brute_force(spark, data_dir, brute_force, tmp_path):
    report_rows = collect_rows(withdraw_shop(spark, data_dir, tmp_path))
    assert {row["action"] for row in report_rows} == {"removed", "kept"}
    assert_same_rows(report_rows, brute_force.withdraw_shop(withdraw.EXAMPLE_SITE))
    assert_only_withdrawn_rows_deleted(data_dir, tmp_path, report_rows)


@pytest.fixture
def entangled(crawl):
    """Write a synthetic crawl where ``alpha`` shares a label image with two other shops and a text with one."""
    crawl.page(
        "p",
        product_page("Old coat", "Ref. 1")
        + '<img src="a&amp;b.png"><!-- <img src=decoy.png> -->',
        at(-9),
    )
    crawl.page("p", product_page("Coat", "Ref. 1", "label.png"))
    crawl.repeat_last("captured_pages")
    crawl.page("q", "<h1 class=main-title>Wool</h1><img src=label.png>", site="gamma")
    crawl.file(
        "beta", "bags.csv", f"{JSON_HEADER}\nB1;Coat;;;;['label.png']\ncut;['a&b.png']"
    )
    for url in ("a&b.png", "label.png", "decoy.png"):
        crawl.image(url, None)
        crawl.image(url, png(1, 1))
        crawl.repeat_last("captured_images")
    for text in ("Old coat", "Coat", "Lined", "Wool", "--", "Ref. 1"):
        crawl.translation(text, None, target="bg")
    data_dir = crawl.write()
    (images_path,) = (crawl.folder / "captured_images.parquet").iterdir()
    pq.write_table(
        pq.read_table(images_path).append_column("note", pa.repeat("mine", 9)),
        images_path,
    )
    return data_dir


def test_keeps_shared_rows_and_rerun_recovers_from_failed_write(
    spark, entangled, tmp_path, monkeypatch
):
    input_snapshot = read_files(tmp_path / "tables")
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(RowCountMismatchError):
        patch.setattr(
            withdraw, "write_table", lambda df, table: write_table(df.limit(1), table)
        )
        withdraw_shop(spark, entangled, output_dir, "alpha")
    assert not (output_dir / "reports").exists()

    main(
        [
            "withdraw",
            "--data",
            entangled,
            "--output",
            str(output_dir),
            "--site",
            "alpha",
        ]
    )
    report_rows = pq.read_table(output_dir / "reports/for-alpha/withdrawal").to_pylist()
    assert Counter(
        (row["table_name"], row["n_other_sites"]) for row in report_rows
    ) == {
        ("captured_pages", 0): 2,
        ("captured_images", 0): 2,
        ("captured_images", 2): 2,
        ("translation_pages", 0): 3,
        ("translation_pages", 1): 1,
    }
    assert_only_withdrawn_rows_deleted(entangled, output_dir, report_rows)
    assert read_files(tmp_path / "tables") == input_snapshot
    with pytest.raises(ValueError, match="replace the input"):
        withdraw_shop(spark, f"{output_dir}/tables/", output_dir, "beta")


def test_unknown_site_removes_no_rows(spark, entangled, tmp_path):
    assert withdraw_shop(spark, entangled, tmp_path / "out", "all").isEmpty()
    assert_only_withdrawn_rows_deleted(entangled, tmp_path / "out", [])
