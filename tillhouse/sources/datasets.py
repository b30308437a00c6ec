"""Read raw feeds and the output of earlier runs from a folder of Parquet tables, each named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import MAX_FILE_AGE, literal_path
from tillhouse.sources.parquet_files import scan_parquet

BYTES_PER_BATCH = 256 * 1024**3


def _feed_schema(*business_columns: str) -> str:
    return ", ".join(
        [
            "seq bigint",
            *(f"{name} string" for name in business_columns),
            "landed_at timestamp",
        ]
    )


# Explicit schemas avoid a schema inference job. Timestamps without a time zone are read as UTC.
_SCHEMAS = {
    "raw_orders": _feed_schema(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "unit_price",
        "store_code",
    ),
    "raw_products": _feed_schema(
        "product_id", "product_name", "category", "sub_category", "brand", "cost_price"
    ),
    "raw_customers": _feed_schema(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "city",
        "state",
        "last_updated",
    ),
    "raw_exchange_rates": _feed_schema("json_line"),
    "customer_versions": "customer_id bigint, first_name string, last_name string, email string, phone string, "
    "city string, state string, effective_start timestamp, effective_end timestamp, is_current boolean",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}.parquet"
    if name in _SCHEMAS:
        return spark.read.schema(_SCHEMAS[name]).parquet(literal_path(path))
    return scan_parquet(spark, [path])


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    # A streaming source path cannot be a single file, but it can be a glob that matches either a file or a folder.
    pattern = f"{literal_path(folder)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=MAX_FILE_AGE
    ).parquet(pattern)
