"""Flatten nested structs and arrays into top-level columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.names import column, quoted, check_name_collisions


def flatten(df: DataFrame, arrays: Collection[str] | None = None) -> DataFrame:
    """Flatten the structs and arrays in the schema to any depth. Flat input is returned unchanged.

    Each struct field becomes a column named `parent_child`, appended at the end. Arrays are exploded under their
    original name, and a null or empty array yields one row with null. Sibling arrays produce a Cartesian product;
    pass `arrays` to explode only the named ones.
    """
    while True:
        fields = df.schema.fields
        if structs := [
            field for field in fields if isinstance(field.dataType, StructType)
        ]:
            projections = [
                (field.name, quoted(field.name))
                for field in fields
                if field not in structs
            ]
            projections += [
                (f"{struct.name}_{child}", f"{quoted(struct.name)}.{quoted(child)}")
                for struct in structs
                for child in struct.dataType.names
            ]
            check_name_collisions(name for name, _ in projections)
            df = df.selectExpr(
                *(f"{expr} AS {quoted(name)}" for name, expr in projections)
            )
            continue
        array_cols = [
            field.name for field in fields if isinstance(field.dataType, ArrayType)
        ]
        cols_to_explode = [
            name for name in array_cols if arrays is None or name in arrays
        ]
        if not cols_to_explode:
            return df
        for name in cols_to_explode:
            df = df.withColumn(name, F.explode_outer(column(name)))


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str
) -> DataFrame:
    """Explode `array_col` into one flattened row per non-null element, with its 1-based index in `position_col`."""
    other_cols = [quoted(name) for name in df.columns if name != array_col]
    exploded = df.select(
        *other_cols, F.posexplode(column(array_col)).alias(position_col, array_col)
    )
    non_null = exploded.filter(column(array_col).isNotNull()).withColumn(
        position_col, F.col(position_col) + 1
    )
    return flatten(non_null, arrays=())
