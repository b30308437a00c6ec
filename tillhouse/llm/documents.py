"""Shared helpers for keying documents, running vectorized code over their texts and joining the results back."""

import os
from collections.abc import Callable, Iterator, Mapping
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Composite key that identifies and orders documents: the id (nulls last) and a hash of the text.
KEY = ("doc", "version")
KEY_SCHEMA = "doc long, version long"
NULL_ID_SENTINEL = 2**63 - 1
# Texts are processed in sub-batches of about this size, which bounds a task's arrays regardless of Spark's batch size.
SUB_BATCH_BYTES = 2 * 1024**2
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array | list]


def text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def key() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), F.xxhash64("text").alias("version")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `KEY` and the text, so that the caller's column names cannot collide with an operator's."""
    return docs.select(*key(), text().alias("text"))


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name."""
    tmp_col = make_unique_column_name(df, "result")
    # Wrap the struct in explode so it is evaluated once; filter pushdown through a projection would recompute it.
    df = df.withColumn(tmp_col, F.explode(F.array(struct)))
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def join_results(
    docs: DataFrame, results: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join `results` on the document key and add the fields of `build_result(match)` as columns.

    `match` is the document's row of `results` as a struct, or null if there is none.
    """
    key_cols = [make_unique_column_name(docs, name) for name in KEY]
    match_col = make_unique_column_name(docs, "found")
    result_structs = results.select(*KEY, F.struct(*results.drop(*KEY).columns)).toDF(
        *key_cols, match_col
    )
    joined = docs.withColumns(dict(zip(key_cols, key()))).join(
        result_structs, key_cols, "left"
    )
    return with_struct_fields(joined, build_result(F.col(match_col))).drop(
        *key_cols, match_col
    )


def iter_sub_batch_slices(
    values: pa.Array, size: int = SUB_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about `size` bytes (texts) or elements (lists). Values are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 1, dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def make_batched_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create a struct-returning Arrow UDF that calls `func` on sub-batches, sized by its first argument."""
    _prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_in_sub_batches(*args: pa.Array) -> pa.Array:
        results = (
            func(*(arg[batch_slice] for arg in args))
            for batch_slice in iter_sub_batch_slices(args[0])
        )
        return pa.concat_arrays(
            [
                batch.to_struct_array()
                for batch in _to_record_batches(results, arrow_schema)
            ]
        )

    return F.arrow_udf(apply_in_sub_batches, return_type)


def with_text_results(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that `func` computes from the text alone. Does not shuffle."""
    return with_struct_fields(
        docs, make_batched_udf(docs.sparkSession, func, schema)(text())
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def map_sub_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each sub-batch of `df`, which must have a `text` column."""
    return map_batches(
        df, lambda batches: map(func, iter_text_sub_batches(batches)), schema
    )


def iter_text_sub_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_sub_batch_slices(batch["text"])
    )


def _to_record_batches(
    results: Iterator[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        yield pa.record_batch(
            [pa.array(columns[field.name], field.type) for field in schema],
            schema=schema,
        )
    # Workers are reused across jobs and would otherwise hold on to their peak memory allocation.
    pa.default_memory_pool().release_unused()


def _prepare_workers(spark: SparkSession) -> None:
    # A worker holds a whole batch and its result, so cap batches at a few sub-batches unless the user has set a size.
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * SUB_BATCH_BYTES)
    environment = spark.sparkContext.environment
    # Sub-batch arrays are too short-lived to amortize the cost of zeroing huge pages.
    environment.setdefault("NUMPY_MADVISE_HUGEPAGE", "0")
    # With a shared allocator, Arrow and numpy can reuse each other's freed memory, and it can be released together.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    # Add this package's location on the driver to the workers' PYTHONPATH, in case it is not installed.
    paths = [
        *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))
