"""Customer history (SCD Type 2) queries and watermark-based incremental loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import history
from tillhouse.operators.changes import update_where, filter_after_watermark
from tillhouse.plans import control, marks
from tillhouse.plans.feeds import CUSTOMERS, RETAIL_FEEDS
from tillhouse.queries.inputs import MERGE_TIME, Inputs
from tillhouse.sources.tables import Store, Table


def dim_customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer versions flagged as current."""
    return history.current_versions(Inputs(spark, data_dir).table("customer_versions"))


def dim_customers_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose history has multiple or no current versions, overlaps, gaps or invalid versions."""
    return history.find_invalid_histories(
        Inputs(spark, data_dir).table("customer_versions"), "customer_id"
    )


def customers_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned customers updated after the stored watermark."""
    inputs = Inputs(spark, data_dir)
    watermark = marks.get_watermark(inputs.table("source_marks"), CUSTOMERS.name)
    return filter_after_watermark(
        _cleaned_customers(inputs), CUSTOMERS.newest_by, watermark
    )


def advance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's new rows and advance its watermark: by update time for customers, otherwise landing time."""
    inputs = Inputs(spark, data_dir)
    sources = {
        name: (inputs.table(f"raw_{name}"), "landed_at") for name in RETAIL_FEEDS
    }
    sources[CUSTOMERS.name] = (inputs.silver(CUSTOMERS), CUSTOMERS.newest_by)
    return marks.advance_watermarks(
        _get_watermark_table(Store.scratch(spark), inputs), sources
    )


def _read_history(dimension: Table, inputs: Inputs) -> DataFrame:
    """Read the stored dimension, falling back to the `customer_versions` input table if it does not exist yet."""
    return dimension.read() if dimension.exists() else inputs.table("customer_versions")


def _cleaned_customers(inputs: Inputs) -> DataFrame:
    return inputs.silver(CUSTOMERS).select(*CUSTOMERS.columns, "seq")


def _get_watermark_table(store: Store, inputs: Inputs) -> Table:
    table = control.table(store, "source_marks")
    table.replace(inputs.table("source_marks"))
    return table
