"""Remove duplicate and near-duplicate lines with a deletion-neighbourhood join, using only built-in expressions.

A variant of a line has one gap per allowed edit, each marking the deletion of zero or one characters. Two lines are
within the edit distance threshold iff they share a variant, including its gaps (Bocek, Hunt and Stiller, "Fast
similarity search in large dictionaries", 2007). All lines sharing a variant are therefore near-duplicates, so each is
joined only to the earliest one, which avoids an all-pairs join.

A line of n characters has 2n + 1 variants for one edit, and nearly all are unique to it. To prune them, whole segments
are deleted first: about half the line, then about the square root of its length. If no other line has the same
remainder, no variant with a gap in that segment can match, so skipping those variants does not change the result.
Segments use byte offsets until the last step, because indexing by character requires a scan of the line.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import KEY, join_results, key
from tillhouse.llm.groups import followers, filter_duplicate_keys
from tillhouse.llm.words import WHITESPACE
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

# Lines never contain a newline, so it is safe to use as the gap marker in variants.
_GAP = "\n"
_MAX_CHARACTER_BYTES = 4


def dedupe_lines(
    docs: DataFrame, max_edits: int = 1, min_length: int = 20
) -> DataFrame:
    """Remove lines that duplicate an earlier line from `text`, and list their zero-based numbers in `removed_lines`.

    Two lines are duplicates if they are equal, or if both have at least `min_length` characters and their
    Levenshtein distance is at most `max_edits`. The earlier line may be in the same document, and counts even if it
    is itself removed. With `max_edits` above 1, no segments can be pruned and the number of variants grows as the
    line length to the power of `max_edits`, which is only practical for short lines.

    Blank lines are always kept, so null and empty texts are returned unchanged. Lines are compared without truncation.
    Ties, null ids, duplicate rows, column name collisions and empty tables follow the rules of `tillhouse.llm`.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    duplicates = _find_duplicate_lines(
        docs.select(*key(), "text"), max_edits, min_length
    ).select("place.*")
    removed = materialize(
        duplicates.groupBy(*KEY).agg(
            F.sort_array(F.collect_set("line_no")).alias("numbers")
        )
    )
    return join_results(docs, removed, lambda match: _remove_lines(match["numbers"]))


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the `place` of every line to remove. Exact duplicates are collapsed by hash before generating variants."""
    signatures = materialize(_build_coarse_signatures(texts, max_edits, min_length))
    has_distinct_lines = (F.min("digest") < F.max("digest")).alias("varied")
    remainders = (
        signatures.groupBy("remainder")
        .agg(has_distinct_lines, F.count("*").alias("lines"))
        .filter("lines > 1")
    )
    shared = materialize(lookup(signatures, remainders.drop("lines"), ["remainder"]))
    exact_duplicates = followers(
        shared.filter("is_first_cut"), ["remainder", "digest"]
    ).select("place")
    if max_edits == 0:
        return exact_duplicates
    candidates = materialize(
        _join_lines(
            texts, _filter_by_similar_length(shared.filter("varied"), max_edits)
        )
    )
    segments = _explode_segments(
        _refine_candidates(candidates) if max_edits == 1 else candidates
    )
    pairs = followers(
        materialize(_hash_variants(segments, max_edits)), ["variant"]
    ).dropDuplicates(["place", "earliest"])
    return exact_duplicates.unionByName(
        _verify_pairs(pairs, candidates.drop("cuts"), max_edits)
    )


def _build_coarse_signatures(
    texts: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return each non-blank line's `digest` and `length`, with a `remainder` hash per deleted coarse segment."""
    lines = texts.select(
        *KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(F.ltrim("line", F.lit(WHITESPACE)) != "")
    lines = lines.select(
        F.struct(*KEY, "line_no").alias("place"),
        F.col("line").cast("binary").alias("bytes"),
        F.xxhash64("line").alias("digest"),
        F.length("line").alias("length"),
        F.lit(0).alias("before"),
        F.lit(0).alias("after"),
    )
    is_fuzzy = (F.col("length") >= min_length) & (max_edits > 0)
    segments = _split_segments(
        lines,
        F.when(is_fuzzy & (max_edits == 1), F.length("bytes")).otherwise(0),
        _half_width,
    )
    remainder = F.when(is_fuzzy, _hash_remainder("bytes")).otherwise(
        F.xxhash64("digest", "bytes")
    )
    return segments.select(
        "place",
        "digest",
        "length",
        "before",
        "after",
        "is_first_cut",
        remainder.alias("remainder"),
    )


def _filter_by_similar_length(signatures: DataFrame, max_edits: int) -> DataFrame:
    """Keep segments that share their remainder with a line whose length differs by at most `max_edits`.

    Only the first occurrence of each distinct line is returned.
    """
    deduped = signatures.groupBy(
        "remainder", "digest", "length", "before", "after"
    ).agg(F.min("place").alias("place"))
    length_buckets = deduped.withColumn(
        "grown", F.explode(F.sequence("length", F.col("length") + max_edits))
    )
    candidates = filter_duplicate_keys(
        length_buckets.withColumn("grown", F.xxhash64("remainder", "grown")), "grown"
    )
    return candidates.select("place", "before", "after").distinct()


def _split_segments(
    rows: DataFrame, size: Column, width_fn: Callable[[Column], Column]
) -> DataFrame:
    """Split each segment of `size` bytes into shorter ones, so that any single edit in it falls within one of them.

    A segment is defined by the byte counts `before` and `after` it. Two segments one edit apart match in all bytes
    except those of one character. Aligning to whole widths from both ends loses at most one more width.
    """

    def build_grid(common_bytes: Column) -> Column:
        width = width_fn(F.greatest(common_bytes, F.lit(0)))
        return F.struct(
            width.alias("width"),
            F.greatest((common_bytes / width).cast("int") - 1, F.lit(0)).alias("last"),
        )

    # Widths and step counts change only at multiples of 4, so the grids for the two extreme sizes cover every case.
    low = build_grid(size - _MAX_CHARACTER_BYTES)
    high = build_grid(size)
    grids = rows.select(
        "*", F.inline(F.when(low == high, F.array(high)).otherwise(F.array(low, high)))
    )
    steps = grids.withColumn("step", F.explode(F.sequence(F.lit(0), "last")))
    updates = {
        "before": "before + step * width",
        "after": "after + (last - step) * width",
        "is_first_cut": "step = 0",
    }
    return steps.withColumns({name: F.expr(sql) for name, sql in updates.items()}).drop(
        "width", "last", "step"
    )


def _half_width(size: Column) -> Column:
    """Return half of `size` rounded down to a multiple of 16 (minimum 8), so similar sizes mostly share segments."""
    return F.greatest(F.shiftright(size, 5) * 16, F.lit(8))


def _sqrt_width(size: Column) -> Column:
    return F.greatest((F.sqrt(size) / 4).cast("int"), F.lit(1)) * 4


def _ends(line_col: str) -> list[Column]:
    return [
        F.expr(f"substring({line_col}, 1, before)"),
        F.expr(f"substring({line_col}, length({line_col}) - after + 1)"),
    ]


def _hash_remainder(line_col: str) -> Column:
    return F.xxhash64("before", "after", *_ends(line_col))


def _extract_segment(line_col: str) -> Column:
    return F.expr(
        f"substring({line_col}, before + 1, length({line_col}) - before - after)"
    )


def _join_lines(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Look up the `line` at each `place`, and collect its candidate segments into `cuts`."""
    lines = segments.groupBy("place").agg(
        F.collect_list(F.struct("before", "after")).alias("cuts")
    )
    by_doc = (
        lines.select("place.*", "cuts")
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("line_no", "cuts")).alias("own"))
    )
    line_structs = _apply_to_lines(
        lambda split: F.transform(
            "own", lambda x: x.withField("line", split[x["line_no"]])
        )
    )
    joined = (
        texts.join(by_doc, list(KEY))
        .select(*KEY, F.inline(line_structs))
        .dropDuplicates([*KEY, "line_no"])
    )
    return joined.select(F.struct(*KEY, "line_no").alias("place"), "line", "cuts")


def _explode_segments(lines: DataFrame) -> DataFrame:
    """Return one row per segment. Each row copies its line, so reduce them to hashes before shuffling or storing."""
    return lines.select("place", "line", F.inline("cuts"))


def _refine_candidates(lines: DataFrame) -> DataFrame:
    """Replace `cuts` with the shorter segments whose remainder matches another line's, using character offsets."""
    coarse = _explode_segments(lines).withColumn("bytes", F.col("line").cast("binary"))
    fine = _split_segments(
        coarse, F.expr("length(bytes) - before - after"), _sqrt_width
    ).withColumn("remainder", _hash_remainder("bytes"))
    remainders = materialize(
        fine.select("place", "before", "after", "remainder").distinct()
    )
    matches = (
        filter_duplicate_keys(remainders, "remainder")
        .groupBy("place")
        .agg(F.expr("collect_list(struct(before, after)) cuts"))
    )

    def to_char_offset(byte_offset: str) -> str:
        return f"length(make_valid_utf8(string(substring(binary(line), 1, {byte_offset}))))"

    start_sql = to_char_offset("cut.before")
    end_sql = to_char_offset("octet_length(line) - cut.after")
    char_segments_sql = f"transform(cuts, cut -> struct({start_sql} AS before, length(line) - {end_sql} AS after))"
    return (
        lines.drop("cuts")
        .join(matches, "place")
        .withColumn("cuts", F.expr(char_segments_sql))
    )


def _hash_variants(segments: DataFrame, max_edits: int) -> DataFrame:
    """Hash every variant of the full line whose gaps fall within the segment. Gaps are inserted from left to right."""
    df = segments.withColumns(
        {
            "remainder": _hash_remainder("line"),
            "stretch": _extract_segment("line"),
            "gap": F.lit(0),
        }
    )
    for _ in range(max_edits):
        df = df.withColumn(
            "gap", F.explode(F.expr("sequence(gap + 1, length(stretch) + 1)"))
        )
        df = df.withColumn(
            "deleted", F.explode(F.expr("sequence(0, int(gap <= length(stretch)))"))
        )
        df = df.withColumn(
            "stretch", F.overlay("stretch", F.lit(_GAP), "gap", "deleted")
        )
    return df.select(
        "place", "before", "after", F.xxhash64("remainder", "stretch").alias("variant")
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Verify candidate pairs on the line text. Levenshtein is quadratic, so it skips the common prefix and suffix."""
    line_pairs = lookup(
        pairs.join(lines, "place"), lines.toDF("earliest", "other"), ["earliest"]
    )
    within_threshold = (
        F.levenshtein(_extract_segment("line"), _extract_segment("other"), max_edits)
        >= 0
    )
    return line_pairs.filter(
        (F.array(*_ends("line")) == F.array(*_ends("other"))) & within_threshold
    ).select("place")


def _remove_lines(line_numbers: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    text = F.when(line_numbers.isNull(), F.col("text")).otherwise(
        _apply_to_lines(rebuild_text)
    )
    return F.struct(
        text.alias("text"), F.coalesce(line_numbers, F.array()).alias("removed_lines")
    )


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the array of lines in `text`. Binding it to a lambda variable evaluates the split only once."""
    return F.transform(F.array(F.split("text", "\n")), func)[0]
