"""SentencePiece encoding and decoding, with large documents encoded in parallel across tasks.

A large text is split into chunks at fixed offsets, even mid-word. Each chunk yields a transfer matrix: the weights
of the best paths from every entry state to every exit state. A max-plus scan over a document's matrices selects the
state at each boundary, and each chunk then traces its own part of the path. A small document is a single chunk with
known states, so it is encoded map-side without a shuffle.
"""

from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import documents, max_plus
from tillhouse.llm.documents import KEY, Columns
from tillhouse.llm.piece_codec import Codec
from tillhouse.sources.scratch import materialize

_STATES_TYPE = "array<struct<piece: int, overhang: int>>"
_CHUNKS_SCHEMA = f"chunks array<struct<text: string, length: int, entries: {_STATES_TYPE}, exits: {_STATES_TYPE}>>"


def encode_pieces(
    docs: DataFrame, model_path: str, chunk_chars: int = 32_768, verify: bool = False
) -> DataFrame:
    """Add `token_ids` by encoding each text with a BPE or unigram model that has byte fallback.

    The ids match SentencePiece's own output, except that a unigram model may break ties between equally likely
    encodings differently. `chunk_chars` affects only performance: longer texts are encoded in chunks of that length.
    With `verify`, the ids are decoded immediately and `round_trip` reports whether the result equals the input text.

    Null and empty texts produce no tokens. Null ids, duplicate rows, column name conflicts and empty tables follow the
    conventions in `tillhouse.llm`.
    """
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be positive")
    model = _broadcast_model(docs, model_path)
    is_large = F.length(documents.text()) > chunk_chars
    small_docs = docs.filter(~is_large)
    large_docs = docs.filter(is_large)
    large_encodings = _encode_in_chunks(
        documents.select_keyed_texts(large_docs), model, chunk_chars
    )
    large_docs = documents.join_results(
        large_docs, large_encodings, lambda result: result
    )

    def check_round_trip(texts: pa.Array, ids: pa.ListArray) -> Columns:
        return {
            "round_trip": pc.equal(
                pa.array(_get_codec(model).decode(ids)["bytes"]),
                texts.cast(pa.binary()),
            )
        }

    def encode_batch(texts: pa.Array) -> Columns:
        encoded = _get_codec(model).encode(texts)
        return (
            encoded | check_round_trip(texts, encoded["token_ids"])
            if verify
            else encoded
        )

    if verify:
        round_trip_udf = documents.make_batched_udf(
            docs.sparkSession, check_round_trip, "round_trip boolean"
        )
        large_docs = documents.with_struct_fields(
            large_docs, round_trip_udf(documents.text(), "token_ids")
        )
    schema = (
        "token_ids array<int>, round_trip boolean" if verify else "token_ids array<int>"
    )
    return documents.with_text_results(small_docs, encode_batch, schema).union(
        large_docs
    )


def decode_pieces(
    df: DataFrame, model_path: str, output_col: str = "text"
) -> DataFrame:
    """Decode `token_ids` into the column `output_col`.

    The result is the original text after the model's normalisation, which treats U+2581 as a space. A null list decodes
    to an empty string, and control ids are skipped. Null ids, out-of-vocabulary ids and invalid UTF-8 become U+FFFD.
    """
    model = _broadcast_model(df, model_path)
    decode_udf = documents.make_batched_udf(
        df.sparkSession, lambda ids: _get_codec(model).decode(ids), "bytes binary"
    )
    text = F.make_valid_utf8(decode_udf("token_ids")["bytes"].cast("string"))
    return documents.with_struct_fields(df, F.struct(text.alias(output_col)))


def _encode_in_chunks(
    texts: DataFrame, model: Broadcast, chunk_chars: int
) -> DataFrame:
    spark = texts.sparkSession
    split_udf = documents.make_batched_udf(
        spark, lambda text: _get_codec(model).cut(text, chunk_chars), _CHUNKS_SCHEMA
    )
    matrix_udf = documents.make_batched_udf(
        spark,
        lambda *chunk: _get_codec(model).weigh(*chunk),
        "matrix array<array<double>>",
    )
    scan_udf = documents.make_batched_udf(
        spark, _scan, "choices array<struct<entry: int, exit: int>>"
    )
    encode_udf = documents.make_batched_udf(
        spark, lambda *chunk: _get_codec(model).trace(*chunk), "token_ids array<int>"
    )

    def collect_in_order(name: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("number", name)))[name].alias(name)

    chunks = texts.select(
        *KEY, F.posexplode(split_udf("text")["chunks"]).alias("number", "chunk")
    )
    chunks = materialize(
        chunks.dropDuplicates([*KEY, "number"]).select(*KEY, "number", "chunk.*")
    )
    chunk_matrices = documents.with_struct_fields(
        chunks, matrix_udf("text", "length", "entries", "exits")
    )
    chains = chunk_matrices.groupBy(*KEY).agg(collect_in_order("matrix"))
    choices = chains.select(
        *KEY, F.posexplode(scan_udf("matrix")["choices"]).alias("number", "choice")
    )
    states = F.expr("entries[choice.entry]"), F.expr("exits[choice.exit]")
    encoded = documents.with_struct_fields(
        chunks.join(choices, [*KEY, "number"]), encode_udf("text", "length", *states)
    )
    return (
        encoded.groupBy(*KEY)
        .agg(collect_in_order("token_ids"))
        .withColumn("token_ids", F.flatten("token_ids"))
    )


def _scan(chains: pa.ListArray) -> Columns:
    best_paths = (
        max_plus.find_best_path([np.array(matrix) for matrix in matrices.as_py()])
        for matrices in chains
    )
    return {"choices": [list(pairwise(path)) for path in best_paths]}


def _broadcast_model(df: DataFrame, path: str) -> Broadcast:
    """Read the model file on the driver and broadcast it. Its size is independent of the data."""
    return df.sparkSession.sparkContext.broadcast(Path(path).read_bytes())


def _get_codec(model: Broadcast) -> Codec:
    return _get_cached_codec(model.value)


_get_cached_codec = lru_cache(maxsize=1)(Codec)
