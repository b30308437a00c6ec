"""Read Parquet files, preserving their data types and nested structure."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.operators.dedupe import union_by_name
from tillhouse.run import for_each_file
from tillhouse.sources.files import FileSystem, literal_path
from tillhouse.sources.landed import (
    FILE_ORDER_FROM_SCAN,
    rescue_type_mismatches,
    align_column_names,
)
from tillhouse.sources.literals import create_literal_df


def scan_parquet(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files or folders that share a schema, treating timestamps without a time zone as UTC."""
    paths = [literal_path(path) for path in paths]
    return spark.read.schema(
        _to_utc_timestamp_types(spark.read.parquet(*paths).schema)
    ).parquet(*paths)


def read_parquet(
    spark: SparkSession, files: Sequence[str], target_schema: StructType
) -> DataFrame:
    """Read a batch of Parquet files for a table whose current schema is `target_schema`.

    Files are grouped by schema. The first file to contain a new column determines its type, and values of any other
    type are rescued, just as if each file had been loaded in a separate batch.
    """
    files_by_schema = defaultdict(list)
    for file, schema in zip(
        files, for_each_file(FileSystem(spark, files[0]).parquet_schema, files)
    ):
        files_by_schema[schema].append(file)
    records = create_literal_df(spark, [], target_schema)
    for file_group in files_by_schema.values():
        aligned_df = align_column_names(
            scan_parquet(spark, file_group), records.columns, FILE_ORDER_FROM_SCAN
        )
        records = union_by_name(
            [records, rescue_type_mismatches(aligned_df, records.schema)]
        )
    return records


def _to_utc_timestamp_types(data_type: DataType) -> DataType:
    match data_type:
        case TimestampNTZType():
            return TimestampType()
        case StructType():
            return StructType(
                [
                    StructField(field.name, _to_utc_timestamp_types(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_to_utc_timestamp_types(data_type.elementType))
        case MapType():
            return MapType(
                _to_utc_timestamp_types(data_type.keyType),
                _to_utc_timestamp_types(data_type.valueType),
            )
        case _:
            return data_type
