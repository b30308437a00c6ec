"""Lakehouse operations: setup, acceptance checks and logs."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import union_by_name
from tillhouse.plans import audit, checks, control, gold
from tillhouse.plans.control import Configuration
from tillhouse.plans.feeds import RETAIL_FEEDS
from tillhouse.queries.inputs import MERGE_TIME, Inputs
from tillhouse.reports import loads
from tillhouse.sources.tables import Store


def control_tables_setup(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Set up the control and audit tables and return their row counts. Setup runs twice to show it is idempotent."""
    inputs, store = Inputs(spark, data_dir), store or Store.scratch(spark)
    config_tables = {name: inputs.table(name) for name in control.CONFIG_TABLES}
    configuration = Configuration.from_frames(spark, **config_tables)
    control.set_up(store, configuration)
    control.set_up(store, configuration)
    return union_by_name(
        control.table(store, name)
        .read()
        .agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name in control.SCHEMAS
    )


def error_log(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Populate the error log from the failed loads in the load log."""
    table = control.table(store or Store.scratch(spark), "error_log")
    return audit.log_errors(table, Inputs(spark, data_dir).table("load_log"))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the load log to one row per run, newest first."""
    return loads.recent_runs(Inputs(spark, data_dir).table("load_log"))


def source_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's load failure rate and consecutive failures."""
    return loads.source_health(Inputs(spark, data_dir).table("load_log"))
