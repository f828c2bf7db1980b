"""Command-line interface: run a query or load, maintain a warehouse, run a streaming job, or sync a database."""

import argparse
import datetime
import inspect
import json
from collections.abc import Sequence
from pathlib import Path
from types import UnionType
from typing import get_args

from pyspark.sql import SparkSession

from shelfspark.plans.crawl_refresh import CAPTURES
from shelfspark.plans.daily_load import apply_day
from shelfspark.plans.database_sync import sync_database
from shelfspark.plans.listing_cycle import load_listing_week
from shelfspark.plans.listing_load import SITE
from shelfspark.plans.respelled_load import learn_name_aliases
from shelfspark.plans.sales_load import load_next_products
from shelfspark.plans.stored_keys import build_indexes
from shelfspark.queries import all_queries
from shelfspark.scratch import temporary_checkpoints
from shelfspark.session import build_session
from shelfspark.sources.database import Database
from shelfspark.sources.inputs import check_schemas, read_table, table_path
from shelfspark.sources.schemas import SCHEMAS
from shelfspark.sources.warehouse import Warehouse
from shelfspark.streaming.listings import FETCH_HEALTH, LISTING_ARCHIVE
from shelfspark.streaming.products import PRODUCT_UPSERT
from shelfspark.streaming.reviews import REVIEW_INSERT, WEEKLY_SENTIMENT
from shelfspark.streaming.sales import COUNTER_CHANGES, SALES_CAPTURE

_JOBS = (
    PRODUCT_UPSERT,
    REVIEW_INSERT,
    LISTING_ARCHIVE,
    SALES_CAPTURE,
    FETCH_HEALTH,
    COUNTER_CHANGES,
    WEEKLY_SENTIMENT,
)
STREAM_JOBS = {job.name: job for job in _JOBS}


def _get_query_parameters(query_name: str) -> dict[str, inspect.Parameter]:
    return dict(
        list(inspect.signature(all_queries()[query_name]).parameters.items())[2:]
    )


def _list_queries() -> None:
    for name, function in all_queries().items():
        print(
            f"{name}({', '.join(_get_query_parameters(name))})\n    {inspect.getdoc(function).splitlines()[0]}"
        )


def _parse_query_arguments(
    query_name: str, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse NAME=VALUE pairs into keyword arguments, decoding values as JSON unless the parameter accepts `str`."""
    parameters = _get_query_parameters(query_name)
    arguments = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise SystemExit(
                f"{query_name} has no parameter {name}; it takes: {', '.join(parameters) or 'none'}"
            )
        annotation = parameters[name].annotation
        accepts_str = str in (
            get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
        )
        try:
            arguments[name] = value if accepts_str else json.loads(value)
        except ValueError:
            raise SystemExit(f"{name} must be JSON, not {value!r}") from None
    return arguments


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> None:
    arguments = _parse_query_arguments(options.query, options.assignments)
    result = all_queries()[options.query](spark, options.data_dir, **arguments)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _handle_import(spark: SparkSession, options: argparse.Namespace) -> None:
    check_schemas(spark, options.data_dir, *options.tables)
    Warehouse(spark, options.warehouse).import_tables(options.data_dir, *options.tables)


def _handle_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    for name in SCHEMAS:
        Warehouse(spark, options.warehouse).table(name).compact(options.max_additions)


def _handle_index(spark: SparkSession, options: argparse.Namespace) -> None:
    build_indexes(Warehouse(spark, options.warehouse))


def _handle_crawl_day(spark: SparkSession, options: argparse.Namespace) -> None:
    check_schemas(spark, options.captures_dir, *CAPTURES)
    pages = [read_table(spark, options.captures_dir, name) for name in CAPTURES]
    apply_day(*pages, Warehouse(spark, options.warehouse), options.day).show()


def _handle_respellings(spark: SparkSession, options: argparse.Namespace) -> None:
    pages = read_table(spark, options.captures_dir, "shop_pages")
    learn_name_aliases(
        pages, Warehouse(spark, options.warehouse), options.run_id
    ).groupBy("verdict").count().show()


def _handle_listing_week(spark: SparkSession, options: argparse.Namespace) -> None:
    responses = read_table(spark, options.captures_dir, "listing_responses")
    load_listing_week(
        responses, Warehouse(spark, options.warehouse), options.day, options.site
    )


def _handle_sales_part(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = [table_path(options.captures_dir, name) for name in CAPTURES]
    last_product_id = load_next_products(
        *paths, Warehouse(spark, options.warehouse), options.run_id, options.products
    )
    print(
        "no product was left"
        if last_product_id is None
        else f"loaded up to product {last_product_id}"
    )


def _handle_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    STREAM_JOBS[options.job].follow(
        options.landing_dir, Warehouse(spark, options.warehouse), options.every
    )


def _handle_sync(spark: SparkSession, options: argparse.Namespace) -> None:
    database = Database(
        spark,
        options.url,
        json.loads(options.properties.read_text()) if options.properties else None,
    )
    sync_database(
        database,
        options.captures_dir,
        Warehouse(spark, options.warehouse),
        options.run_id,
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfspark", description=__doc__)
    parser.add_argument(
        "--master", help="for example 'local[8]'; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="show every query with its purpose and parameters"
    )

    run_parser = subparsers.add_parser(
        "run", help="run a query or load, and show or save its result"
    )
    run_parser.set_defaults(action=_handle_run)
    run_parser.add_argument("query", choices=all_queries(), metavar="QUERY")
    run_parser.add_argument(
        "data_dir", help="a warehouse, or a folder of NAME.parquet tables"
    )
    run_parser.add_argument(
        "assignments",
        nargs="*",
        metavar="NAME=VALUE",
        help="the query's parameters, as text or JSON",
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )

    import_parser = subparsers.add_parser(
        "import", help="start a warehouse from plain Parquet tables"
    )
    import_parser.set_defaults(action=_handle_import)
    import_parser.add_argument("data_dir")
    import_parser.add_argument("warehouse")
    import_parser.add_argument("tables", nargs="+", choices=SCHEMAS, metavar="TABLE")

    compact_parser = subparsers.add_parser(
        "compact", help="fold the additions to a warehouse's tables into new snapshots"
    )
    compact_parser.set_defaults(action=_handle_compact)
    compact_parser.add_argument("warehouse")
    compact_parser.add_argument(
        "--max-additions",
        type=int,
        default=100,
        help="leave tables with no more than this many",
    )

    index_parser = subparsers.add_parser(
        "index",
        help="index a warehouse's tables, so that loads read only their own keys",
    )
    index_parser.set_defaults(action=_handle_index)
    index_parser.add_argument("warehouse")

    crawl_parser = subparsers.add_parser(
        "crawl-day", help="apply the pages fetched on one day to a warehouse's tables"
    )
    crawl_parser.set_defaults(action=_handle_crawl_day)
    crawl_parser.add_argument("captures_dir")
    crawl_parser.add_argument("warehouse")
    crawl_parser.add_argument(
        "day", type=datetime.date.fromisoformat, help="as YYYY-MM-DD"
    )

    respellings_parser = subparsers.add_parser(
        "respellings",
        help="learn which unknown names are stored products, before a load",
    )
    respellings_parser.set_defaults(action=_handle_respellings)
    respellings_parser.add_argument("captures_dir")
    respellings_parser.add_argument("warehouse")
    respellings_parser.add_argument("run_id")

    listing_parser = subparsers.add_parser(
        "listing-week", help="reopen the work list for a new week and load its listings"
    )
    listing_parser.set_defaults(action=_handle_listing_week)
    listing_parser.add_argument("captures_dir")
    listing_parser.add_argument("warehouse")
    listing_parser.add_argument(
        "day",
        type=datetime.date.fromisoformat,
        help="any day of the week, as YYYY-MM-DD",
    )
    listing_parser.add_argument("--site", default=SITE)

    sales_parser = subparsers.add_parser(
        "sales-part", help="go on with a load of sales counters from its saved position"
    )
    sales_parser.set_defaults(action=_handle_sales_part)
    sales_parser.add_argument("captures_dir")
    sales_parser.add_argument("warehouse")
    sales_parser.add_argument("run_id")
    sales_parser.add_argument(
        "--products",
        type=int,
        help="stop after this many; without it, load all that are left",
    )

    stream_parser = subparsers.add_parser(
        "stream", help="keep a warehouse's tables current from arriving files"
    )
    stream_parser.set_defaults(action=_handle_stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "landing_dir",
        help="holds a folder of arriving Parquet files for each streamed table",
    )
    stream_parser.add_argument("warehouse")
    stream_parser.add_argument(
        "--every",
        help="for example '5 minutes'; without it the job ends when it has caught up",
    )

    sync_parser = subparsers.add_parser(
        "sync", help="load captures into a relational database"
    )
    sync_parser.set_defaults(action=_handle_sync)
    sync_parser.add_argument("url", help="the database's JDBC address")
    sync_parser.add_argument("captures_dir")
    sync_parser.add_argument("warehouse")
    sync_parser.add_argument("run_id")
    sync_parser.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of connection properties, such as the password",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by `argv`, which defaults to the process's command-line arguments."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_queries()
        return
    spark = build_session(options.master)
    with temporary_checkpoints(spark):
        options.action(spark, options)
