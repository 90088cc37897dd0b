"""Category file round-trip tests on synthetic products. ``test_results`` checks the sample tables against SQL."""

from __future__ import annotations

import pytest

from shelfpress.plans.handover import (
    IncompleteHandoverError,
    check_handover,
    verify_catalog_handover,
)
from shelfpress.sources.category_csv import parse_records
from tests.builders import JSON_HEADER, png


def test_reports_all_altered_fields_and_lost_images(spark, crawl, tmp_path):
    crawl.image("it's.png", png(1, 1))
    crawl.image("a, b.png", None)
    photos = ["it's.png", None, "it's.png", "a, b.png", "fine.png"]
    crawl.stored(
        "alpha",
        ".925 silver",
        7,
        "A1",
        photos,
        more_details=["a,", "b"],
        materials=[""],
    )
    crawl.stored(
        "alpha",
        ".925 silver",
        -2,
        "",
        title='﻿"a";\r\n\0',
        subtitle="\r",
        materials=[None],
    )
    crawl.stored(
        "beta", "a/b", 0, "B1", more_details=["not,,,delivered"], size_and_fit=" "
    )
    crawl.target("beta", "sold out")
    assert sorted(
        verify_catalog_handover(spark, crawl.write(), tmp_path / "out").collect()
    ) == [
        ("alpha", ".925 silver", -2, 0, "", 0),
        ("alpha", ".925 silver", 7, 1, "more_details,materials,photos", 2),
        ("beta", "a/b", 0, 0, "", 0),
    ]
    report = (
        spark.read.parquet(str(tmp_path / "out/reports/for-all/alterations"))
        .orderBy("field")
        .collect()
    )
    assert report[0][3:] == ("materials", '[""]', None)
    assert report[1][3:] == ("more_details", '["a,","b"]', '["a",",b"]')
    assert report[2].read_value == '["its.png","its.png","a","b.png","fine.png"]'


@pytest.mark.parametrize(
    ("n_records", "name", "content"),
    [
        (0, "other.csv", JSON_HEADER),
        (0, "bags.csv", ""),
        (2, "bags.csv", f"{JSON_HEADER}\nA1;;;;;[]\nA2;cut"),
    ],
)
def test_handover_fails_on_missing_or_corrupt_file(spark, n_records, name, content):
    manifest_rows = [("beta", "bags", "beta/bags.csv", n_records)]
    manifest = spark.createDataFrame(
        manifest_rows, ["site", "category", "path", "n_records"]
    )
    records = parse_records(
        spark.createDataFrame(
            [("beta", name, content)], ["site", "file_name", "content"]
        )
    )
    with pytest.raises(IncompleteHandoverError, match="beta/bags.csv"):
        check_handover(manifest, records)
