"""CLI entry point: ``python -m shelfpress {collect,deliver,verify,publish,run,withdraw} --data DIR --output DIR``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfpress.plans.category_files import deliver_catalog_folder
from shelfpress.plans.collect import collect_all_sites
from shelfpress.plans.handover import verify_catalog_handover
from shelfpress.plans.publish import collect_and_publish, publish_catalog
from shelfpress.plans.withdraw import withdraw_shop
from shelfpress.session import build_session
from shelfpress.settings import ALL_SITES, ChunkingConfig, MarkupConfig

_OUTPUT_LABELS = {
    "collect": "products",
    "deliver": "files",
    "verify": "checked products",
    "publish": "documents",
    "run": "documents",
    "withdraw": "decisions and the remaining tables",
}


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfpress", description="Collect products and publish catalogues."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    collect = subparsers.add_parser(
        "collect", help="turn captures into the product table and category CSV files"
    )
    deliver = subparsers.add_parser(
        "deliver", help="write the stored products as one named CSV file per category"
    )
    verify = subparsers.add_parser(
        "verify", help="deliver, read the files back, and report what that alters"
    )
    publish = subparsers.add_parser(
        "publish", help="turn category CSV files into HTML catalogues"
    )
    run = subparsers.add_parser("run", help="collect, then publish the product table")
    withdraw = subparsers.add_parser(
        "withdraw", help="write the tables anew without one shop"
    )

    for subparser in (collect, deliver, verify, publish, run, withdraw):
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
    for subparser in (collect, deliver, verify, publish, run):
        subparser.add_argument(
            "--site", default=ALL_SITES, help="one shop's name (default: all)"
        )
    withdraw.add_argument("--site", required=True, help="the shop to take out")
    collect.add_argument(
        "--recover-articles",
        action="store_true",
        help="guess missing articles from details",
    )
    collect.add_argument(
        "--resolve-links", action="store_true", help="follow relative product links too"
    )
    publish.add_argument(
        "--csv-folder", help="read the files here instead of the catalog_files table"
    )
    for subparser in (publish, run):
        subparser.add_argument(
            "--max-rows", type=_positive_int, help="the most products in one document"
        )
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    common_args = (spark, args.data, args.output, args.site)
    if args.command == "collect":
        markup = MarkupConfig(
            recover_articles=args.recover_articles, resolve_links=args.resolve_links
        )
        return collect_all_sites(*common_args, markup=markup, csv=True)
    handlers = {
        "deliver": deliver_catalog_folder,
        "verify": verify_catalog_handover,
        "withdraw": withdraw_shop,
    }
    if args.command in handlers:
        return handlers[args.command](*common_args)

    publish_options = {
        "chunking": ChunkingConfig(max_rows=args.max_rows),
        "return_html": False,
    }
    if args.command == "publish":
        return publish_catalog(
            *common_args, csv_folder=args.csv_folder, **publish_options
        )
    return collect_and_publish(*common_args, **publish_options)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shelfpress").setLevel(logging.INFO)
    n_written = _run_command(build_session(), args).count()
    print(f"Wrote {n_written} {_OUTPUT_LABELS[args.command]} to {args.output}")


if __name__ == "__main__":
    main()
