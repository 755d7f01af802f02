"""Load forum posts and prices, build the warehouse and query it."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature
from uuid import uuid4

from pyspark.sql import DataFrame

from buzztape import streaming
from buzztape.config import (
    DEFAULT_FORUM,
    DEFAULT_PRICE_PERIOD,
    DEFAULT_RULES,
    DEFAULT_WATCHLIST,
    Rules,
)
from buzztape.operators import reports
from buzztape.plans import build, compaction, loads, merges
from buzztape.plans.catalog import publish_models
from buzztape.plans.checks import run_declared_checks
from buzztape.plans.full_run import run_from_files
from buzztape.plans.models import Models
from buzztape.plans.refresh import refresh_marts
from buzztape.queries.catalog import QUERIES
from buzztape.session import build_session
from buzztape.sources import inputs, schemas
from buzztape.sources.table import Table
from buzztape.sources.warehouse import Warehouse

# Exit codes
CHECKS_FAILED, BAD_INPUT = 1, 2

# Reports that read a single materialized mart.
MART_REPORTS = {
    "top_tickers": ("ticker_scorecard", reports.top_tickers),
    "post_spike_returns": ("lag_analysis", reports.post_spike_returns),
    "overall_spike_accuracy": ("lag_analysis", reports.overall_spike_accuracy),
    "divergence_rate": ("lag_analysis", reports.divergence_rate),
    "attention_rollup": ("lag_analysis", reports.attention_rollup),
    "anomaly_ranking": ("anomaly_detection", reports.anomaly_ranking),
    "anomaly_level_counts": ("anomaly_detection", reports.anomaly_level_counts),
}


def load_posts(warehouse: Warehouse, args: Namespace) -> None:
    """Append a CSV export to the raw posts table."""
    loads.load_posts(args.source, warehouse, args.forum, label=args.label)
    _print_load_summary(
        warehouse.raw_posts, warehouse.table(loads.REJECTED_POSTS), args.label
    )


def load_exports(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally load new CSV files from a directory."""
    batch_count = loads.load_new_exports(
        args.source, warehouse, args.forum, files_per_batch=args.files_per_batch
    )
    print(f"batches loaded: {batch_count}")


def load_prices(warehouse: Warehouse, args: Namespace) -> None:
    """Append landed vendor bars to the raw prices table."""
    watchlist = _get_watchlist(warehouse, args)
    loads.load_prices(
        args.source,
        warehouse,
        watchlist,
        args.period,
        file_format=args.format,
        label=args.label,
    )
    _print_load_summary(
        warehouse.raw_prices, warehouse.table(loads.REJECTED_BARS), args.label
    )


def merge_posts(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert a CSV export into the current posts table."""
    if not merges.get_current_posts_table(warehouse).commits():
        merges.seed_current_posts(_select_models(warehouse, args), warehouse)
    export = inputs.read_post_export(warehouse.spark, args.source)
    merges.merge_posts(
        export, warehouse, args.forum, rules=args.rules, label=args.label
    )


def merge_prices(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert landed vendor bars into the current prices table."""
    if not merges.get_current_prices_table(warehouse).commits():
        merges.seed_current_prices(_select_models(warehouse, args), warehouse)
    feed = inputs.read_price_feed(warehouse.spark, args.source, args.format)
    merges.merge_prices(
        feed, warehouse, _get_watchlist(warehouse, args), args.period, label=args.label
    )


def build_models(warehouse: Warehouse, args: Namespace) -> None:
    """Build models without validating their input."""
    build.build_warehouse(_select_models(warehouse, args), warehouse, args.models)


def build_checked(warehouse: Warehouse, args: Namespace) -> int:
    """Run the data quality checks and build the marts only if all pass."""
    models = _select_models(warehouse, args)
    if args.quarantine:
        models = build.quarantine_invalid_forum_posts(models, warehouse)
    return _get_exit_code(build.run_checked_build(models, warehouse))


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Update the marts with the rows loaded since the last refresh."""
    print(
        "refreshed"
        if refresh_marts(_select_models(warehouse, args), warehouse)
        else "nothing new"
    )


def run(warehouse: Warehouse, args: Namespace) -> int:
    """Load and validate posts and prices, then build the marts. Reuse a run ID to resume that run."""
    result = run_from_files(
        args.posts,
        args.prices,
        _get_watchlist(warehouse, args),
        warehouse,
        args.run_id,
        forum=args.forum,
        period=args.period,
        price_format=args.format,
        rules=args.rules,
    )
    return _get_exit_code(result)


def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Publish all models to a catalog database. Later loads, builds and refreshes keep them up to date."""
    publish_models(warehouse, args.database, args.rules)


def check(warehouse: Warehouse, args: Namespace) -> int:
    """Run the data quality checks declared in the rules file and store the failing rows."""
    results = run_declared_checks(_select_models(warehouse, args), warehouse)
    results.show(len(args.rules.checks), truncate=False)
    return 0 if results.where("NOT passed").isEmpty() else CHECKS_FAILED


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the raw tables into monthly files and list the obsolete directories."""
    for obsolete_dir in compaction.compact_tables(warehouse, args.tables):
        print(obsolete_dir)


def run_live(warehouse: Warehouse, args: Namespace) -> None:
    """Stream the live feed and incoming bars into the raw tables and keep the marts up to date."""
    feed_stream = inputs.read_live_feed_stream(
        warehouse.spark, args.source, args.feed_format
    )
    bar_stream = warehouse.spark.readStream.schema(schemas.RAW_PRICES_SCHEMA).parquet(
        args.bars
    )
    streaming.run_live(
        feed_stream, bar_stream, warehouse, args.rules, args.every, args.expire
    )


def ingest_feed(warehouse: Warehouse, args: Namespace) -> None:
    """Stream the live feed into the live posts table."""
    feed_stream = inputs.read_live_feed_stream(
        warehouse.spark, args.source, args.feed_format
    )
    streaming.FeedIngest(warehouse).start(
        feed_stream, every=args.every
    ).awaitTermination()


def follow(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job that reads from the warehouse tables."""
    streaming.FOLLOWERS[args.job](warehouse, args.rules, args.expire).start(
        every=args.every
    ).awaitTermination()


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a dashboard report on the materialized marts, or show a streaming job's current result."""
    if args.name in streaming.FOLLOWERS:
        _write_or_show(
            streaming.FOLLOWERS[args.name](warehouse, args.rules).result(), args
        )
    else:
        mart_name, report_fn = MART_REPORTS[args.name]
        _write_or_show(report_fn(warehouse.mart(mart_name).read()), args)


def query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a named query on the input tables of a warehouse or data directory."""
    query_fn = QUERIES[args.name]
    kwargs = {"rules": args.rules} if "rules" in signature(query_fn).parameters else {}
    _write_or_show(query_fn(warehouse.spark, warehouse.root, **kwargs), args)


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL statement on the eight models of a built warehouse."""
    build.open_warehouse(_select_models(warehouse, args), warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _select_models(warehouse: Warehouse, args: Namespace) -> Models:
    models = Models.read(warehouse.spark, args.raw or warehouse.root, args.rules)
    return merges.with_merged_tables(models, warehouse) if args.merged else models


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _get_watchlist(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.watchlist:
        return warehouse.spark.read.schema(schemas.INPUT_SCHEMAS["watchlist"]).parquet(
            args.watchlist
        )
    return inputs.create_watchlist(warehouse.spark, args.tickers)


def _print_load_summary(raw_table: Table, rejected_table: Table, label: str) -> None:
    print(
        f"rows loaded: {raw_table.written(label).count():,}, rejected: {rejected_table.written(label).count():,}"
    )


def _get_exit_code(result: build.CheckedBuildResult) -> int:
    for name in build.MODELS:
        print(f"{name}: {result.status(name)}")
    if result.failed:
        print("data checks failed; see the table check_results", file=sys.stderr)
    return CHECKS_FAILED if result.failed else 0


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


_OPTIONS = {
    "source": {"help": "file, folder or pattern to read"},
    "posts": {"help": "the forum's CSV export"},
    "prices": {"help": "the vendor's landed bars"},
    "bars": {"help": "folder in which Parquet files of raw price rows arrive"},
    "statement": {"help": "Spark SQL that reads the models by name"},
    "database": {"help": "catalog database for the views"},
    "job": {"choices": list(streaming.FOLLOWERS)},
    "--run-id": {
        "required": True,
        "help": "name of this run: letters, digits, '_' and '-'",
    },
    "--label": {
        "help": "name of this load; a load whose label is stored is not repeated"
    },
    "--forum": {"default": DEFAULT_FORUM, "help": "forum that the posts come from"},
    "--files-per-batch": {"type": int, "default": loads.FILES_PER_BATCH},
    "--watchlist": {"help": "Parquet table of the tickers to load"},
    "--tickers": {
        "nargs": "+",
        "default": DEFAULT_WATCHLIST,
        "help": "tickers to load without --watchlist",
    },
    "--period": {
        "nargs": 2,
        "type": date.fromisoformat,
        "default": DEFAULT_PRICE_PERIOD,
        "metavar": ("FROM", "BEFORE"),
    },
    "--format": {"choices": ["parquet", "orc", "json", "csv"], "default": "parquet"},
    "--feed-format": {"choices": ["parquet", "orc", "json"], "default": "parquet"},
    "--raw": {"help": "folder with the raw tables, if not the warehouse itself"},
    "--rules": {
        "type": Rules.from_file,
        "default": DEFAULT_RULES,
        "help": "TOML file of thresholds and checks",
    },
    "--models": {
        "nargs": "+",
        "choices": list(build.MODELS),
        "default": list(build.MODELS),
        "metavar": "MODEL",
    },
    "--merged": {
        "action": "store_true",
        "help": "read the tables that the merge commands keep",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "first set posts of unaccepted forums aside",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--expire": {
        "action": "store_true",
        "help": "remove files that this run wrote once they are superseded",
    },
    "--tables": {
        "nargs": "+",
        "choices": compaction.RAW_TABLES,
        "default": compaction.RAW_TABLES,
    },
    "--output": {"help": "new folder for the whole result as Parquet"},
    "--rows": {"type": int, "default": 20, "help": "rows to print without --output"},
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="buzztape", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="Spark setting as name=value",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Describe every query.")

    def add_command(name: str, action: Callable, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, merged=False, label=uuid4().hex)
        subparser.add_argument("warehouse", help="the warehouse folder")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    price_opts = ["--watchlist", "--tickers", "--period", "--format"]
    model_opts = ["--raw", "--rules"]
    output_opts = ["--output", "--rows"]
    add_command("load-posts", load_posts, "source", "--forum", "--label")
    add_command("load-exports", load_exports, "source", "--forum", "--files-per-batch")
    add_command("load-prices", load_prices, "source", *price_opts, "--label")
    add_command("merge-posts", merge_posts, "source", "--forum", "--label", *model_opts)
    add_command(
        "merge-prices", merge_prices, "source", *price_opts, "--label", *model_opts
    )
    add_command("build", build_models, "--models", "--merged", *model_opts)
    add_command("build-checked", build_checked, "--quarantine", "--merged", *model_opts)
    add_command("refresh", refresh, *model_opts)
    add_command(
        "run", run, "posts", "prices", "--run-id", "--forum", *price_opts, "--rules"
    )
    add_command("publish", publish, "database", "--rules")
    add_command("check", check, "--merged", *model_opts)
    add_command("compact", compact, "--tables")
    add_command(
        "run-live",
        run_live,
        "source",
        "bars",
        "--feed-format",
        "--every",
        "--expire",
        "--rules",
    )
    add_command("ingest-feed", ingest_feed, "source", "--feed-format", "--every")
    add_command("follow", follow, "job", "--every", "--expire", "--rules")
    add_command("report", report, "--rules", *output_opts).add_argument(
        "name", choices=[*MART_REPORTS, *streaming.FOLLOWERS]
    )
    query_parser = add_command("query", query, "--rules", *output_opts)
    query_parser.add_argument(
        "name", choices=list(QUERIES), metavar="name", help="see 'list'"
    )
    add_command("sql", sql, "statement", "--merged", *model_opts, *output_opts)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in QUERIES.items():
            print(f"{name:28}{query_fn.__doc__.splitlines()[0]}")
        return 0
    warehouse = Warehouse(build_session(args.master, dict(args.conf)), args.warehouse)
    try:
        return args.action(warehouse, args) or 0
    except (FileNotFoundError, ValueError) as error:
        print(f"buzztape: {error}", file=sys.stderr)
        return BAD_INPUT
