"""Semi and anti joins between a large table and a batch of keys that avoid shuffling the whole table.

Small key sets are broadcast directly. Large integer key sets are broadcast as a bitmap if it is small enough, and no
table rows are shuffled. Otherwise a bounded-size Bloom filter is broadcast, and only the rows that pass it reach the
exact join. Key comparison is null-safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.functions.names import column, quoted
from tillhouse.operators.dedupe import union_by_name
from tillhouse.operators.joins import null_safe_join, can_broadcast
from tillhouse.sources.scratch import materialize

# Each key sets four bits in one 64-bit word. At four keys per word, the false positive rate is below 1%.
_KEYS_PER_WORD, _BIT_SHIFTS = 4, (40, 46, 52, 58)
# The Bloom filter is capped at 64 MB. Above about 30 million keys false positives rise, which affects only performance.
_WORDS_PER_BLOCK, _MAX_BLOCKS = 64, 2**17
_HASH = "_filter_hash"
_BLOCK = "_filter_block"
_WORDS = "_filter_words"
_PASSES = "_filter_passes"
_FILLED = "_filter_filled"
# Broadcast size of a bitmap, in bytes per non-zero word and per non-empty block.
_WORD_BYTES, _BLOCK_BYTES = 8, 80
# For short keys, a broadcast hash table takes up to this multiple of the raw key size.
_TABLE_OVERHEAD = 8


def can_broadcast_keys(size_bytes: int) -> bool:
    """Return whether keys of this size, as given by `estimate_total_bytes`, can be broadcast directly."""
    return can_broadcast(size_bytes * _TABLE_OVERHEAD)


def with_keys(rows: DataFrame, keys: DataFrame, few: bool) -> DataFrame:
    """Return the rows with a match in `keys` (semi join). Set `few` if `keys` is small enough to broadcast."""
    if few:
        return null_safe_join(rows, F.broadcast(keys), keys.columns, "left_semi")
    if splits := split_by_bitmap(rows, keys):
        return splits[0]
    return null_safe_join(
        _split_by_bloom_filter(rows, keys)[0], keys, keys.columns, "left_semi"
    )


def without_keys(rows: DataFrame, keys: DataFrame, few: bool) -> DataFrame:
    """Return the rows with no match in `keys` (anti join). `rows` is read twice if a Bloom filter is needed."""
    if few:
        return null_safe_join(rows, F.broadcast(keys), keys.columns, "left_anti")
    if splits := split_by_bitmap(rows, keys):
        return splits[1]
    candidates, unmatched = _split_by_bloom_filter(rows, keys)
    return union_by_name(
        [unmatched, null_safe_join(candidates, keys, keys.columns, "left_anti")]
    )


def split_by_bitmap(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Split `rows` into (matched, unmatched). Return None unless the keys are integers whose bitmap can be broadcast.

    Each word holds the bits for 64 consecutive integers. Each block spans 64 words and stores only the non-zero
    ones, along with a bitmask of their positions.
    """
    if _hashed_types(keys) != ["bigint"] or _hashed_types(
        rows.select(column(keys.columns[0]))
    ) != ["bigint"]:
        return None
    key = f"bigint({quoted(keys.columns[0])})"
    word = F.expr(f"shiftright({key}, 6)")
    block = F.expr(f"shiftright({key}, 12)")
    bit_pos = f"int({key} & 63)"
    word_pos = f"int(shiftright({key}, 6) & 63)"
    key_stats = keys.agg(
        F.approx_count_distinct(word),
        F.approx_count_distinct(block),
        F.count_if(word.isNull()),
    )
    num_words, num_blocks, num_nulls = key_stats.first()
    if not can_broadcast(num_words * _WORD_BYTES + num_blocks * _BLOCK_BYTES):
        return None
    by_word = keys.filter(word.isNotNull()).groupBy(
        block.alias(_BLOCK), F.expr(word_pos).alias("place")
    )
    by_block = by_word.agg(F.expr(f"bit_or(shiftleft(1L, {bit_pos})) AS bits")).groupBy(
        _BLOCK
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "bits")))["bits"]
    bitmap = materialize(
        by_block.agg(
            sorted_words.alias(_WORDS),
            F.expr(f"bit_or(shiftleft(1L, place)) AS {_FILLED}"),
        )
    )
    word_bits = f"get({_WORDS}, bit_count({_FILLED} & ~shiftleft(-1L, {word_pos})))"
    is_set = F.expr(
        f"(shiftright({_FILLED}, {word_pos}) & shiftright({word_bits}, {bit_pos}) & 1) <=> 1"
    )
    probed = rows.withColumn(_BLOCK, block).join(F.broadcast(bitmap), _BLOCK, "left")
    return _split_by_condition(
        probed, rows.columns, F.when(word.isNull(), num_nulls > 0).otherwise(is_set)
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches."""
    types = _hashed_types(keys)
    # Equal keys hash differently if their types differ, or if they are only equal under a collation.
    if types != _hashed_types(
        rows.select(*map(column, keys.columns))
    ) or "collate" in " ".join(types):
        return rows, rows.limit(0)
    key_hash = F.xxhash64(
        *(column(name).cast(dtype) for name, dtype in zip(keys.columns, types))
    )
    num_blocks = min(
        keys.count() // (_KEYS_PER_WORD * _WORDS_PER_BLOCK) + 1, _MAX_BLOCKS
    )
    word = F.pmod(F.col(_HASH), F.lit(num_blocks * _WORDS_PER_BLOCK))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({_HASH}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    bloom = _pack_into_blocks(
        keys.select(key_hash.alias(_HASH)).select(
            word.alias("word"), mask.alias("bits")
        ),
        num_blocks,
    )
    probed = (
        rows.withColumn(_HASH, key_hash)
        .withColumn(_BLOCK, _block_index(word))
        .join(F.broadcast(bloom), _BLOCK, "left")
    )
    might_contain = (
        F.get(_WORDS, (word % _WORDS_PER_BLOCK).cast("int"))
        .bitwiseAND(mask)
        .eqNullSafe(mask)
    )
    return _split_by_condition(probed, rows.columns, might_contain)


def _split_by_condition(
    df: DataFrame, columns: list[str], condition: Column
) -> tuple[DataFrame, DataFrame]:
    flagged = df.select(*map(column, columns), condition.alias(_PASSES))
    return flagged.filter(_PASSES).drop(_PASSES), flagged.filter(f"NOT {_PASSES}").drop(
        _PASSES
    )


def _pack_into_blocks(masks: DataFrame, num_blocks: int) -> DataFrame:
    """Combine the `bits` of each `word` with bitwise OR and pack the words into one dense array per block."""
    zero_words = masks.sparkSession.range(num_blocks * _WORDS_PER_BLOCK).selectExpr(
        "id AS word", "0L AS bits"
    )
    partitioned = (
        union_by_name([masks, zero_words])
        .withColumn(_BLOCK, _block_index(F.col("word")))
        .repartition(_BLOCK)
    )
    words = partitioned.groupBy(_BLOCK, "word").agg(F.bit_or("bits").alias("bits"))
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return materialize(words.groupBy(_BLOCK).agg(sorted_words["bits"].alias(_WORDS)))


def _block_index(word: Column) -> Column:
    return F.floor(word / _WORDS_PER_BLOCK)


def _hashed_types(keys: DataFrame) -> list[str]:
    types = (field.dataType for field in keys.schema)
    return [
        "bigint" if isinstance(dtype, IntegralType) else dtype.simpleString()
        for dtype in types
    ]
