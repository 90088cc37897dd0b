"""Collection jobs that build the product table from captures.

Every job here writes the same output layout:

* ``products`` and ``rejects``. A run overwrites only the categories it could read, including those that are now
  empty, so an interrupted run can safely be rerun.
* ``reports/for-<site>``, with the run's ``unusable_targets`` and ``discovered_counts``.
* ``csv``, if requested.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpress.operators import discovery as D
from shelfpress.operators import outcomes as O
from shelfpress.operators.changes import flag_selected_categories
from shelfpress.operators.search import to_hits, search
from shelfpress.operators.targets import filter_by_site, resolve_targets
from shelfpress.operators.translations import filter_by_language_pair
from shelfpress.plans.discover import SHOP_KINDS, discover, read_targets
from shelfpress.schemas import ITEM_KEY, LAYOUTS, REJECTS_SCHEMA
from shelfpress.session import run_concurrently
from shelfpress.settings import ALL_SITES, MarkupConfig
from shelfpress.sinks.category_csv import write_category_csv
from shelfpress.sinks.category_table import CategoryTable
from shelfpress.sources.tables import Tables
from shelfpress.workspace import (
    Location,
    materialize,
    resolve_output_folder,
    get_report_folder,
    write_table,
)

DEFAULT_AS_OF = datetime(2025, 3, 17, tzinfo=UTC)


def product_table(folder: Location) -> CategoryTable:
    """Return the table of collected products in the output folder."""
    return CategoryTable(folder / "products")


def reject_table(folder: Location) -> CategoryTable:
    """Return the table of rejected items in the output folder."""
    return CategoryTable(folder / "rejects", REJECTS_SCHEMA, folder_per_category=False)


@dataclass(frozen=True)
class CollectionResult:
    """The ``outcomes`` of a run and the ``categories`` it covers."""

    categories: DataFrame
    outcomes: DataFrame

    @property
    def products(self) -> DataFrame:
        return O.select_products(self.outcomes)

    def write(self, folder: Location, *extra_writes: Callable[[], None]) -> None:
        """Overwrite the run's categories in ``products`` and ``rejects``, running ``extra_writes`` concurrently."""
        run_concurrently(
            folder.spark,
            lambda: product_table(folder).replace(self.products, self.categories),
            lambda: reject_table(folder).replace(
                O.select_rejects(self.outcomes), self.categories
            ),
            *extra_writes,
        )


def collect(
    tables: Tables,
    kinds: Sequence[str] = SHOP_KINDS,
    markup: MarkupConfig = MarkupConfig(),
    discovery: DataFrame | None = None,
) -> CollectionResult:
    """Turn every discovered item into a product or a reject, and check that none was dropped or duplicated."""
    if discovery is None:
        discovery = materialize(discover(tables, kinds, markup))
    pages = tables["captured_pages"]

    def collect_html() -> DataFrame:
        translations = filter_by_language_pair(tables.on_all_cores("translation_pages"))
        return materialize(
            O.collect_links(D.explode_links(discovery), pages, translations, markup)
        )

    def collect_json() -> DataFrame:
        hits = materialize(
            D.explode_hits(discovery).select(*ITEM_KEY, "article", "members")
        )
        return materialize(
            O.collect_hits(
                hits, tables["detail_responses"], pages, tables["shops"], markup
            )
        )

    collectors = {"html": collect_html, "json": collect_json}
    outcomes = reduce(
        DataFrame.unionByName,
        run_concurrently(tables.spark, *(collectors[kind] for kind in kinds)),
    )
    O.check_completeness(discovery, outcomes)
    return CollectionResult(D.readable_categories(discovery), outcomes)


def run_collection(
    tables: Tables,
    folder: Location,
    kinds: Sequence[str] = SHOP_KINDS,
    markup: MarkupConfig = MarkupConfig(),
    csv: bool = False,
) -> CollectionResult:
    """Run discovery and collection, and write the reports and results to ``folder``."""
    report_folder = get_report_folder(folder, tables.site)
    targets = resolve_targets(tables["crawl_targets"], tables["shops"])
    discovery, _ = run_concurrently(
        tables.spark,
        lambda: materialize(discover(tables, kinds, markup)),
        lambda: write_table(
            targets.filter(F.col("state") != "usable"),
            report_folder / "unusable_targets",
        ),
    )
    collection, _ = run_concurrently(
        tables.spark,
        lambda: collect(tables, kinds, markup, discovery),
        lambda: write_table(
            D.count_discovered(discovery), report_folder / "discovered_counts"
        ),
    )

    def export_csv() -> None:
        if csv:
            write_category_csv(
                collection.products,
                tables["shops"],
                folder / "csv",
                collection.categories,
                kinds,
            )

    collection.write(folder, export_csv)
    return collection


def _collect_kind(
    tables: Tables, kind: str, output: str | None, markup: MarkupConfig
) -> DataFrame:
    folder = resolve_output_folder(tables.spark, output, f"collect_{kind}_catalog")
    collection = run_collection(tables, folder, [kind], markup, csv=True)
    return O.encode_list_fields(collection.outcomes, [*LAYOUTS[kind], "reason"])


def collect_html_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = ALL_SITES,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Collect the HTML shops from listings, product pages and translations. Returns one outcome per link."""
    return _collect_kind(Tables(spark, data_dir, site), "html", output, markup)


def collect_json_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = ALL_SITES,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Collect the JSON shops from search hits, detail responses and galleries. Returns one outcome per hit."""
    return _collect_kind(Tables(spark, data_dir, site), "json", output, markup)


def collect_all_sites(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = ALL_SITES,
    markup: MarkupConfig = MarkupConfig(),
    csv: bool = False,
) -> DataFrame:
    """Collect one shop or all shops into a single table. Returns the collected products, read back from it."""
    folder = resolve_output_folder(spark, output, "collect_all_sites")
    collection = run_collection(
        Tables(spark, data_dir, site), folder, SHOP_KINDS, markup, csv
    )
    products = filter_by_site(product_table(folder).read(), site)
    return O.encode_list_fields(
        products
        if folder.fresh
        else flag_selected_categories(products, collection.categories).filter(
            "selected"
        )
    )


def collect_from_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    site: str = ALL_SITES,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Collect the JSON shops from a dump of their search index. Returns one outcome per hit."""
    tables = Tables(spark, data_dir, site)
    targets = read_targets(tables).filter(F.col("kind") == "json")
    hits = materialize(to_hits(search(tables["product_index"], targets)))
    outcomes = O.collect_hits(
        hits,
        tables["detail_responses"],
        tables["captured_pages"],
        tables["shops"],
        markup,
    )
    collection = CollectionResult(targets, materialize(outcomes))
    collection.write(resolve_output_folder(spark, output, "collect_from_index"))
    return O.encode_list_fields(collection.outcomes, [*LAYOUTS["json"], "reason"])


def replay_collection_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    markup: MarkupConfig = MarkupConfig(),
) -> DataFrame:
    """Collect from the captures fetched before ``as_of``, for a backfill or a rollback.

    Each timestamp gets its own snapshot folder, ``as_of=<time>``. A naive datetime is treated as UTC.
    """
    as_of = as_of.astimezone(UTC) if as_of.tzinfo else as_of.replace(tzinfo=UTC)
    timestamp = as_of.isoformat().replace("+00:00", "Z").replace(":", "")
    snapshot_folder = (
        resolve_output_folder(spark, output, "replay_collection_as_of")
        / f"as_of={timestamp}"
    )
    return O.encode_list_fields(
        run_collection(
            Tables(spark, data_dir, as_of=as_of), snapshot_folder, SHOP_KINDS, markup
        ).products
    )
