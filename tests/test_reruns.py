"""Tests for the files that jobs write and how reruns and restarts handle them.

The shops and partially written files are synthetic.
"""

from __future__ import annotations

from collections import defaultdict
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from shelfpress.__main__ import main
from shelfpress.operators.outcomes import IncompleteCollectionError, check_completeness
from shelfpress.plans import publish
from shelfpress.plans.category_files import export_category_csv, import_catalog_files
from shelfpress.plans.collect import (
    collect_all_sites,
    product_table,
    reject_table,
    replay_collection_as_of,
)
from shelfpress.plans.images import prune_image_store
from shelfpress.plans.maintain import (
    compact_page_store,
    refresh_categories,
    upsert_article_master,
)
from shelfpress.plans.publish_steps import csv_write
from shelfpress.plans.translate import retranslate_stored_products
from shelfpress.schemas import REJECTS_SCHEMA
from shelfpress.sinks.keyed_table import GroupedTable, KeyedTable, read_table
from shelfpress.sources.tables import Tables
from shelfpress.workspace import Location, write_table
from tests.builders import (
    HTML_HEADER,
    CrawlBuilder,
    at,
    build_detail_body,
    gallery,
    hit,
    listing,
    png,
    product_page,
    build_search_body,
)
from tests.helpers import Stopped, assert_same_rows, read_files, collect_rows, stop


@pytest.fixture
def two_shops(crawl):
    for category in ("coats", "hats"):
        crawl.target("alpha", category, category)
        crawl.page(category, listing("gone", "p1"))
    crawl.page("p1", product_page("Coat", "Ref. 1", "a.png"))
    crawl.target("beta", "bags")
    crawl.search("beta", "bags", build_search_body(hit("S1")))
    crawl.detail("beta", "S1_C1", build_detail_body(code="one", url="/1"))
    crawl.page("https://beta.example/1", gallery("a.png"))
    crawl.target("ghost", "shoes")
    return crawl


def categories(df) -> list[str]:
    return sorted(row.category for row in df.collect())


def test_single_site_run_overwrites_only_its_categories(spark, two_shops, tmp_path):
    output = Location(spark, str(tmp_path / "out"))
    assert categories(
        collect_all_sites(spark, two_shops.write(), output.path, csv=True)
    ) == ["bags", "coats", "hats"]
    reports = output / "reports" / "for-all"
    assert categories(spark.read.parquet((reports / "unusable_targets").path)) == [
        "shoes"
    ]
    assert (
        spark.read.parquet((reports / "discovered_counts").path)
        .agg(F.sum("n_discovered"))
        .first()[0]
        == 5
    )
    other_site_files = read_files(tmp_path / "out/products/site=beta")

    two_shops.page("hats", "<p>Sold out</p>", at(60))
    assert categories(
        collect_all_sites(spark, two_shops.write(), output.path, "alpha", csv=True)
    ) == ["coats"]
    assert categories(product_table(output).read()) == ["bags", "coats"]
    assert categories(reject_table(output).read()) == ["coats"]
    assert read_files(tmp_path / "out/products/site=beta") == other_site_files
    assert [
        content.decode()
        for content in read_files(tmp_path / "out/csv/site=alpha", "*.csv").values()
    ] == [
        f"{HTML_HEADER}\nRef. 1;Coat;--;Lined;Wool;-;['a.png']\n",
        f"{HTML_HEADER}\n",
    ]


def test_site_rewrite_preserves_rejects_of_other_categories(spark, tmp_path):
    def build_rejects(reason, *keys):
        return spark.createDataFrame(
            [(*key, 0, reason) for key in keys], REJECTS_SCHEMA
        )

    coats = ("alpha", "coats")
    hats = ("alpha", "hats")
    unnamed = ("alpha", "")
    bags = ("beta", "bags")
    table = reject_table(Location(spark, str(tmp_path)))
    table.replace(build_rejects("old", coats, hats, unnamed, bags))
    table.replace(
        build_rejects("new", coats), categories=build_rejects(None, coats, hats, bags)
    )
    assert sorted(table.read().collect()) == [(*unnamed, 0, "old"), (*coats, 0, "new")]


def test_next_run_completes_interrupted_reject_partition_swap(
    spark, tmp_path, monkeypatch
):
    def build_rejects(reason, *keys):
        return spark.createDataFrame(
            [(*key, 0, reason) for key in keys], REJECTS_SCHEMA
        )

    def move_partition_and_fail(*_):
        (tmp_path / "rejects/site=alpha").rename(tmp_path / "lost")
        stop()

    coats = ("alpha", "coats")
    hats = ("alpha", "hats")
    bags = ("beta", "bags")
    table = reject_table(Location(spark, str(tmp_path)))
    table.replace(build_rejects("old", coats, hats, bags))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            "shelfpress.sinks.category_table.replacing_folders", move_partition_and_fail
        )
        table.replace(build_rejects("new", coats))
    table.replace(build_rejects("new", bags))
    assert sorted(table.read().collect()) == [
        (*coats, 0, "new"),
        (*hats, 0, "old"),
        (*bags, 0, "new"),
    ]


def test_partition_names_written_without_utf8_locale_stay_encoded(
    spark, crawl, tmp_path, monkeypatch
):
    crawl.stored("alpha", "été 100%", 0, "A1")
    products_df = Tables(spark, crawl.write())["stored_products"]
    unicode_table, encoded_table = (
        product_table(Location(spark, str(tmp_path / name)))
        for name in ("natural", "encoded")
    )
    unicode_table.replace(products_df)
    with monkeypatch.context() as patch:
        patch.setattr(Location, "takes_any_name", lambda _: False)
        encoded_table.replace(products_df)
        assert categories(csv_write(spark, crawl.write(), tmp_path / "encoded")) == [
            "été 100%"
        ]
        with pytest.raises(OSError, match="UTF-8"):
            unicode_table.replace(products_df)
    encoded_table.replace(products_df)
    assert categories(encoded_table.read()) == ["été 100%"]
    assert all(name.isascii() for name in read_files(tmp_path / "encoded"))


def test_write_table_overwrites_only_previous_table_output(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    assert [
        write_table(spark.range(n_rows), location).count() for n_rows in (3, 2)
    ] == [3, 2]
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), location)
    assert (tmp_path / "notes.txt").exists()


def test_write_table_never_overwrites_externally_written_table(spark, tmp_path):
    location = Location(spark, str(tmp_path / "history"))
    spark.range(3).write.parquet(location.path)
    files_before = read_files(tmp_path)
    for _ in range(2):
        with pytest.raises(FileExistsError, match="no job wrote"):
            write_table(spark.range(1), location)
    assert read_files(tmp_path) == files_before


def test_missing_or_duplicate_items_fail_completeness_check(spark, caplog):
    discovery_df = spark.sql(
        "SELECT 'alpha' site, 'coats' category, 'html' kind, true captured, array('a', NULL) items"
    )
    outcomes_df = discovery_df.select(
        "site", "category", F.explode("items").alias("reason")
    )
    with caplog.at_level("INFO", "shelfpress"):
        check_completeness(discovery_df, outcomes_df)
    assert "Of 2 discovered items, 1 were rejected." in caplog.messages
    for invalid_df in (outcomes_df.limit(1), outcomes_df.union(outcomes_df)):
        with pytest.raises(IncompleteCollectionError):
            check_completeness(discovery_df, invalid_df)


def test_publishing_resumes_without_rerunning_collection(
    spark, two_shops, tmp_path, monkeypatch
):
    data_dir = two_shops.write()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(publish, "write_documents", stop)
        publish.collect_and_publish(spark, data_dir, tmp_path / "out")

    monkeypatch.setattr(publish, "run_collection", stop)
    assert categories(
        publish.collect_and_publish(spark, data_dir, tmp_path / "out")
    ) == ["bags", "coats", "hats"]
    assert len(read_files(tmp_path / "out/html")) == 3
    # The resumed run completed, so the next run starts from the collection stage again.
    with pytest.raises(Stopped):
        publish.collect_and_publish(spark, data_dir, tmp_path / "out")


def test_rerun_does_not_publish_category_whose_target_was_removed(
    spark, two_shops, tmp_path
):
    previous_crawl = CrawlBuilder(tmp_path / "earlier")
    previous_crawl.stored("alpha", "gloves", 0, "A1")
    products_df = Tables(spark, previous_crawl.write())["stored_products"]
    product_table(Location(spark, str(tmp_path / "out"))).replace(products_df)
    documents_df = publish.collect_and_publish(
        spark, two_shops.write(), tmp_path / "out"
    )
    assert (
        categories(documents_df) == ["bags", "coats", "hats"]
        and len(read_files(tmp_path / "out/html")) == 3
    )


def test_cli_publishes_collected_csv_files(two_shops, tmp_path, capsys):
    path_args = ["--data", two_shops.write(), "--output", str(tmp_path / "out")]
    main(["collect", *path_args])
    main(
        [
            "publish",
            *path_args,
            "--site",
            "beta",
            "--csv-folder",
            str(tmp_path / "out/csv"),
        ]
    )
    assert list(read_files(tmp_path / "out/html")) == ["beta/BETA-bags--0.html"]
    assert "Wrote 3 products" in capsys.readouterr().out


def test_replay_reads_only_captures_before_cutoff_and_preserves_other_snapshots(
    spark, two_shops, tmp_path
):
    two_shops.page("p1", product_page("Parka", "Ref. 1"), at(60))
    data_dir = two_shops.write()
    replayed_df = replay_collection_as_of(spark, data_dir, tmp_path / "out", at(60))
    assert {row.title for row in replayed_df.collect()} == {"Coat", "Tote"}
    snapshot = read_files(tmp_path / "out/as_of=2025-03-10T010000Z")
    assert replay_collection_as_of(spark, data_dir, tmp_path / "out", at(0)).isEmpty()
    assert (
        snapshot and read_files(tmp_path / "out/as_of=2025-03-10T010000Z") == snapshot
    )


def test_refresh_categories_is_idempotent(spark, two_shops, tmp_path):
    two_shops.page("hats", "", at(60))
    for category in ("archive", "coats", "hats"):
        two_shops.stored("alpha", category, 7, "old")
    data_dir = two_shops.write()
    first_run_rows = collect_rows(refresh_categories(spark, data_dir, tmp_path / "out"))
    assert {row["category"]: row["origin"] for row in first_run_rows} == {
        "archive": "kept",
        "bags": "fresh",
        "coats": "fresh",
    }
    archive_files = read_files(tmp_path / "out/products/site=alpha/category=archive")
    assert_same_rows(
        collect_rows(refresh_categories(spark, data_dir, tmp_path / "out")),
        first_run_rows,
    )
    assert (
        archive_files
        and read_files(tmp_path / "out/products/site=alpha/category=archive")
        == archive_files
    )


def test_importing_header_only_csv_clears_its_category(spark, crawl, tmp_path):
    csv_path = tmp_path / "csv/alpha/007.csv"
    csv_path.parent.mkdir(parents=True)
    table = product_table(Location(spark, str(tmp_path / "out")))
    for records, expected in (("A1;;;a,,,b;;-;[]\n", [("007", ["a", "b"])]), ("", [])):
        csv_path.write_text(f"{HTML_HEADER}\n{records}")
        import_catalog_files(
            spark, crawl.write(), tmp_path / "out", csv_folder=tmp_path / "csv"
        )
        assert table.read().select("category", "more_details").collect() == expected


def test_exported_files_match_returned_records_after_rerun(spark, data_dir, tmp_path):
    export_category_csv(spark, data_dir, tmp_path)
    expected = {}
    for row in sorted(
        collect_rows(export_category_csv(spark, data_dir, tmp_path)),
        key=itemgetter("item_pos"),
    ):
        expected.setdefault((row["site"], row["category"]), [row["header"]]).append(
            row["record"]
        )

    parts = defaultdict(list)
    for name, content in read_files(tmp_path / "csv", "*.csv").items():
        header, _, records = content.decode().partition("\n")
        parts[name.rpartition("/")[0], header].append(records)
    written = [
        f"{header}\n{''.join(records)}" for (_, header), records in parts.items()
    ]
    assert max(map(len, parts.values())) > 1
    assert sorted(written) == sorted(
        "\n".join(lines) + "\n" for lines in expected.values()
    )


def test_products_round_trip_through_csv(spark, crawl):
    titles = [
        " padded ",
        'a;b "c"',
        "line\nfeed",
        "cr\r\nlf",
        "lone\rcr",
        "#1",
        "007",
        "\\",
        "Пальто",
        '"',
        "\0",
    ]
    for position, title in enumerate(titles * 3):
        crawl.stored(
            "alpha",
            "été & co",
            position,
            title,
            ["a", "b,c"],
            title=title,
            more_details=[title, "x"],
        )
    products_df = csv_write(spark, crawl.write()).orderBy("item_pos")
    products_df = products_df.select(
        "category", "item_pos", "article", "title", "more_details", "photos"
    )
    expected = [
        ("été & co", position, title, title, f"{title},,,x", "['a', 'b,c']")
        for position, title in enumerate(titles * 3)
    ]
    assert products_df.collect() == expected


def test_any_category_name_round_trips_through_size_limited_files(
    spark, crawl, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfpress.sinks.category_csv.RECORDS_PER_FILE", 2)
    expected = [
        (name, position, f"A{position}")
        for name in ("", "a\tb", "plain", "x" * 241)
        for position in range(12)
    ]
    for product in expected:
        crawl.stored("alpha", *product)
    products_df = csv_write(spark, crawl.write(), tmp_path / "out").select(
        "category", "item_pos", "article"
    )
    assert sorted(products_df.collect()) == expected
    assert (
        max(
            content.count(b"\n")
            for content in read_files(tmp_path / "out", "*.csv").values()
        )
        == 3
    )


def test_category_can_be_exported_as_single_named_file(spark, crawl, tmp_path):
    positions = (-20_000, -1, 3, 50_000, 900_000)
    for position in positions:
        crawl.stored("alpha", "été", position, str(position))
    export_category_csv(spark, crawl.write(), tmp_path / "out", one_file_each=True)
    records = "".join(f"{position};;;;;;[]\n" for position in positions)
    assert read_files(tmp_path / "out/csv") == {
        "alpha/été.csv": f"{HTML_HEADER}\n{records}".encode()
    }


def test_article_master_upsert_is_idempotent(spark, crawl, tmp_path):
    for position, (article, minutes) in enumerate(
        (("kept", 0), ("older", -1), ("same time", 0))
    ):
        crawl.stored(
            "alpha", "coats", position, article, when=at(minutes), title="stored"
        )
    records = "".join(
        f"{article};delivered;;;;-;[]\n"
        for article in ("older", "same time", "new", "")
    )
    crawl.file("alpha", "coats.csv", f"{HTML_HEADER}\n{records}")
    first_df, second_df = (
        upsert_article_master(spark, crawl.write(), tmp_path / "out").orderBy("article")
        for _ in range(2)
    )
    assert [row.action for row in first_df.collect()] == [
        "retained",
        "inserted",
        "updated",
        "stale",
    ]
    assert [row.action for row in second_df.collect()] == [
        "retained",
        "stale",
        "stale",
        "stale",
    ]
    assert first_df.drop("action").collect() == second_df.drop("action").collect()
    master_df = read_table(spark, tmp_path / "out/master").orderBy("article")
    assert [row.title for row in master_df.collect()] == [
        "stored",
        "delivered",
        "delivered",
        "stored",
    ]
    assert spark.read.parquet(str(tmp_path / "out/set_aside")).count() == 1


def test_retranslation_updates_only_changed_values(spark, crawl, tmp_path):
    crawl.translation("Coat", "Пальто")
    for position, (site, title) in enumerate(
        (("alpha", "Coat"), ("alpha", "Hat"), ("beta", "Coat"))
    ):
        crawl.stored(
            site,
            "coats",
            position,
            "Coat",
            ["a.png"],
            title=title,
            materials=[None, "Wool"],
        )
    retranslate_stored_products(spark, crawl.write(), tmp_path / "out")
    expected = collect_rows(
        Tables(spark, crawl.write())["stored_products"].orderBy("row_id")
    )
    expected[0]["title"] = "Пальто"
    assert (
        collect_rows(read_table(spark, tmp_path / "out/products").orderBy("row_id"))
        == expected
    )


def test_compaction_preserves_latest_payloads(spark, crawl, tmp_path):
    for minutes, size in ((1, 2), (0, 3)):
        crawl.page("p", f"version {size}", at(minutes))
        crawl.image("shown.png", png(size, size), when=at(minutes))
        crawl.repeat_last("captured_images")
    crawl.image("unused.png", png(1, 1))
    crawl.stored("alpha", "coats", 0, "A1", ["shown.png", "shown.png"])
    data_dir = crawl.write()
    input_files = read_files(crawl.folder)
    compact_page_store(spark, data_dir, tmp_path / "out")
    prune_image_store(spark, data_dir, tmp_path / "out")
    assert [
        row.html
        for row in spark.read.parquet(str(tmp_path / "out/current_pages")).collect()
    ] == ["version 2"]
    assert [
        row.content
        for row in spark.read.parquet(str(tmp_path / "out/kept_images")).collect()
    ] == [png(2, 2)]
    assert read_files(crawl.folder) == input_files


def test_keyed_table_applies_changes_across_compactions_and_interrupted_writes(
    spark, tmp_path
):
    table = KeyedTable(
        Location(spark, str(tmp_path)), ["key"], "key string, value int", max_folders=2
    )
    expected = {}
    for changes in (
        {"a": 1, "b": 1, "x": None},
        {"a": None},
        {"c": 1},
        {"b": 2},
        {"a": 3, "c": None},
    ):
        version = table.next_version()
        # Simulate an interrupted write by leaving an uncommitted version directory.
        (tmp_path / f"v{version:08d}/new/_part=0").mkdir(parents=True)
        (tmp_path / f"v{version:08d}/new/_part=0/part-0.parquet").write_text("half")
        assert (
            table.next_version() == version and dict(table.read().collect()) == expected
        )
        for _ in range(2):
            table.write(
                version,
                spark.createDataFrame(changes.items(), table.schema),
                deleted=F.isnull("value"),
            )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_small_changes_read_only_their_partition_and_do_not_rewrite_base_files(
    spark, tmp_path
):
    table = KeyedTable(
        Location(spark, str(tmp_path)),
        ["key"],
        "key long, value int",
        "key div 10000",
        max_folders=2,
    )
    table.write(0, spark.range(30_000).selectExpr("id AS key", "hash(id) AS value"))
    for version, change in enumerate(((10_001, 7), (10_002, None)), 1):
        table.write(
            version,
            spark.createDataFrame([change], table.schema),
            deleted=F.isnull("value"),
        )
    result_df = table.read(wanted=spark.range(10_001, 10_003).toDF("key"))
    assert result_df.collect() == [(10_001, 7)] and table.read().count() == 29_999
    scanned_partitions = {
        tuple(path.split("/")[-4::2]) for path in result_df.inputFiles()
    }
    assert scanned_partitions == {("v00000000", "_part=1"), ("v00000002", "_part=1")}


def test_grouped_table_replaces_whole_groups_across_compactions(spark, tmp_path):
    table = GroupedTable(
        Location(spark, str(tmp_path)), ["key"], "key string, value int", max_folders=2
    )
    expected = {}
    for version, groups in enumerate(
        ({"a": [1, 2, 3], "b": [1], "c": [1]}, {"a": [4]}, {"b": []}, {"b": [5, 5]})
    ):
        updates_df = spark.createDataFrame(
            [(key, value) for key in groups for value in groups[key]], table.schema
        )
        table.replace(version, updates_df, spark.createDataFrame(zip(groups), ["key"]))
        expected |= groups
        actual = sorted(read_table(spark, tmp_path).collect())
        assert actual == [(key, value) for key in expected for value in expected[key]]
