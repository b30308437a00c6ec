"""Metadata columns and rescued data handling shared by all source formats."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse.functions.names import quoted, resolve_column_names, text_literal
from tillhouse.sources.files import literal_path

# Input that does not match the schema, and the reason. Both are null for valid records.
RESCUED_DATA = "_rescued_data"
RESCUE_REASON = "_rescue_reason"

# Sorting by these three columns orders records by file name, then by position within the file.
SOURCE_FILE = "_source_file"
FILE_ORDER = (SOURCE_FILE, "_source_block", "_source_row")
FILE_ORDER_FROM_SCAN = (
    f"_metadata.file_path AS {SOURCE_FILE}",
    "_metadata.file_block_start AS _source_block",
    "monotonically_increasing_id() AS _source_row",
)


def align_column_names(
    records: DataFrame,
    known_columns: Collection[str],
    lineage_exprs: Sequence[str] = (),
) -> DataFrame:
    """Align the column names of typed records with the target table's `known_columns` and add null rescue columns."""
    return records.selectExpr(
        *(
            f"{quoted(name)} AS {quoted(target_name)}"
            for name, target_name in resolve_column_names(
                records.columns, known_columns
            ).items()
        ),
        *(f"{text_literal(None)} AS {name}" for name in (RESCUED_DATA, RESCUE_REASON)),
        *lineage_exprs,
    )


def rescue_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read every line of the given unparseable files as rescued data."""
    lines = spark.read.text([literal_path(file) for file in files], lineSep="\n")
    rescue_exprs = (
        f"make_valid_utf8(value) AS {RESCUED_DATA}",
        f"'unusable_file' AS {RESCUE_REASON}",
    )
    return lines.selectExpr(*rescue_exprs, *FILE_ORDER_FROM_SCAN)


def rescue_type_mismatches(records: DataFrame, target_schema: StructType) -> DataFrame:
    """Move values whose column type conflicts with `target_schema` into rescued data, as JSON."""
    target_types = {field.name: field.dataType for field in target_schema}
    mismatched_columns = [
        field.name
        for field in records.schema
        if not _is_compatible_type(field.dataType, target_types.get(field.name))
    ]
    if not mismatched_columns:
        return records
    has_mismatch = F.expr(
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in mismatched_columns)
    )
    rescued_json = F.to_json(F.struct(*map(quoted, mismatched_columns), RESCUED_DATA))
    return records.withColumns(
        {
            RESCUED_DATA: F.when(has_mismatch, rescued_json).otherwise(
                F.col(RESCUED_DATA)
            ),
            RESCUE_REASON: F.coalesce(
                RESCUE_REASON, F.when(has_mismatch, "changed_type")
            ),
            **{
                name: F.lit(None).cast(target_types[name])
                for name in mismatched_columns
            },
        }
    )


def _is_compatible_type(source_type: DataType, target_type: DataType | None) -> bool:
    """Return whether two types match, ignoring added or missing struct fields."""
    match source_type, target_type:
        case _, None:
            return True
        case StructType(), StructType():
            target_types = {field.name: field.dataType for field in target_type}
            return all(
                _is_compatible_type(field.dataType, target_types.get(field.name))
                for field in source_type
            )
        case ArrayType(), ArrayType():
            return _is_compatible_type(source_type.elementType, target_type.elementType)
        case _:
            return source_type.simpleString() == target_type.simpleString()
