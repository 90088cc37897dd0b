"""Test the delivery folder's exact file contents and its manifest."""

from __future__ import annotations

from hashlib import sha256

from shelfpress.__main__ import main
from shelfpress.plans.category_files import deliver_catalog_folder
from tests.builders import HTML_HEADER, JSON_HEADER
from tests.helpers import read_files


def test_files_and_manifest_match_brute_force(spark, data_dir, brute_force, tmp_path):
    manifest = deliver_catalog_folder(spark, data_dir, tmp_path).collect()
    files = read_files(tmp_path / "delivery")
    assert sorted(row.path for row in manifest) == sorted(files)
    actual = {
        (row.site, row.category): (row.n_records, files[row.path]) for row in manifest
    }
    assert actual == brute_force.deliver_catalog_folder()
    for row in manifest:
        assert (row.n_bytes, row.sha256) == (
            len(files[row.path]),
            sha256(files[row.path]).hexdigest(),
        )
        assert row.file_name == f"{row.category}.csv"


def test_only_invalid_file_names_are_replaced_and_rerun_preserves_other_files(
    spark, crawl, tmp_path
):
    valid_names = ["a\tb", "a\\b", "x" * 251]
    invalid_names = ["../up", "x" * 252]
    for category in valid_names + invalid_names:
        crawl.stored("alpha", category, 5, "old")
    crawl.target("beta", "sold out")
    manifest = deliver_catalog_folder(spark, crawl.write(), tmp_path / "out").collect()
    assert (
        sorted(
            row.category
            for row in manifest
            if row.path != f"{row.site}/{row.file_name}"
        )
        == invalid_names
    )

    delivery_dir = tmp_path / "out/delivery"
    (delivery_dir / "alpha/notes.txt").write_text("mine")
    files_before = read_files(delivery_dir)
    assert (
        len(files_before) == 7
        and files_before["beta/sold out.csv"] == f"{JSON_HEADER}\r\n".encode()
    )
    crawl.stored("alpha", "a\tb", 1, "new")
    main(
        [
            "deliver",
            "--data",
            crawl.write(),
            "--output",
            str(tmp_path / "out"),
            "--site",
            "alpha",
        ]
    )
    assert read_files(delivery_dir) == files_before | {
        "alpha/a\tb.csv": f"{HTML_HEADER}\r\nnew;;;;;;[]\r\nold;;;;;;[]\r\n".encode()
    }
