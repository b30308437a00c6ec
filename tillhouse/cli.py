"""Command-line interface. Commands exit with status 1 if a load or check fails, so that a scheduler can react."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.rules import ALL_RULES, STANDARD_RULES
from tillhouse.plans import checks, control, enforcement, master
from tillhouse.plans.bronze import Landing
from tillhouse.plans.control import Configuration
from tillhouse.queries.catalog import all_queries
from tillhouse.run import Run
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.datasets import read_table
from tillhouse.sources.scratch import releasing_intermediates
from tillhouse.sources.tables import Store

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    with releasing_intermediates():
        return options.command(options) or 0


def setup(options: argparse.Namespace) -> None:
    """Create the control tables and add sources, columns and rules to them."""
    store = _open_store(options)
    if options.config:
        tables = {
            name: read_table(store.spark, options.config, name)
            for name in control.CONFIG_TABLES
        }
        configuration = Configuration.from_frames(store.spark, **tables)
    else:
        configuration = Configuration.retail(options.load_type)
    (control.reconfigure if options.replace else control.set_up)(store, configuration)


def run(options: argparse.Namespace) -> int:
    """Load what has landed and bring all layers up to date."""
    enforced_rules = ALL_RULES if options.all_rules else STANDARD_RULES
    connections = (
        json.loads(Path(options.databases).read_text(encoding="utf-8"))
        if options.databases
        else {}
    )
    landing = Landing(
        options.landing,
        {name: Database(**settings) for name, settings in connections.items()},
    )
    store = _open_store(options)
    loads = master.run_all(
        store,
        landing,
        Run(options.run_id) if options.run_id else master.next_run(store),
        enforced_rules,
    )
    for load in loads:
        print(load.source.name, load.status, load.records, load.error or "")
    return int(any(load.error for load in loads))


def enforce(options: argparse.Namespace) -> None:
    """Enforce all configured rules on the stored sales tables, and show the sales that this costs."""
    _write_or_show(enforcement.enforce_all_rules(_open_store(options), Run()), options)


def check(options: argparse.Namespace) -> int:
    """Run the acceptance checks on the stored tables."""
    store = _open_store(options)
    report = checks.run_checks(store.spark, store.read)
    report.as_frame(store.spark).show(truncate=False)
    return int(not report.passed)


def tables(options: argparse.Namespace) -> None:
    """Show the row count of every stored table."""
    _write_or_show(master.inventory(_open_store(options)), options)


def sql(options: argparse.Namespace) -> None:
    """Run a SELECT over the stored tables, named as in silver_orders, reject_orders or control_load_log."""
    _write_or_show(_open_store(options).sql(options.select), options)


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    query_fn = all_queries()[options.name]
    if options.store and "store" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{options.name} keeps nothing in a store")
    store_kwargs = {"store": _open_store(options)} if options.store else {}
    _write_or_show(
        query_fn(_get_spark_session(options), options.data, **store_kwargs), options
    )


def queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    spark = build_session()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and (
        scratch_dir := options.scratch or options.store and f"{options.store}/scratch"
    ):
        spark.sparkContext.setCheckpointDir(scratch_dir)
    return spark


def _open_store(options: argparse.Namespace) -> Store:
    return Store(_get_spark_session(options), options.store)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="A retail lakehouse on Apache Spark."
    )
    parser.add_argument(
        "--scratch",
        help="a shared folder, if spark.checkpoint.dir names none (default: in the store)",
    )
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (setup, run, enforce, check, tables, sql, query, queries):
        parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parsers[command].set_defaults(command=command)
    for command in (setup, run, enforce, check, tables, sql):
        parsers[command].add_argument(
            "--store", required=True, help="the root folder of the stored tables"
        )
    for command in (enforce, tables, sql, query):
        parsers[command].add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    parsers[setup].add_argument(
        "--config",
        help="a folder with the three control tables (default: the retail feeds)",
    )
    parsers[setup].add_argument(
        "--load-type",
        choices=("full", "incremental"),
        default="full",
        help="for the retail feeds",
    )
    parsers[setup].add_argument(
        "--replace",
        action="store_true",
        help="replace the stored entries instead of adding",
    )
    parsers[run].add_argument(
        "--landing",
        required=True,
        help="the folder to which the source paths are relative",
    )
    parsers[run].add_argument(
        "--run-id", help="stamped on rows and logs (default: the number of the run)"
    )
    parsers[run].add_argument(
        "--databases",
        help="a JSON file with the url and properties of each database, by name",
    )
    parsers[run].add_argument(
        "--all-rules",
        action="store_true",
        help="also enforce range, phone and format rules",
    )
    parsers[sql].add_argument("select")
    parsers[query].add_argument("name", choices=all_queries(), metavar="name")
    parsers[query].add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    parsers[query].add_argument(
        "--store",
        help="keep the job's tables and checkpoints here (default: in scratch space)",
    )
    return parser
