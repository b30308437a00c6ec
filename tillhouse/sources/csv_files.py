"""Read CSV files with varying headers as text and map fields to columns by name.

Spark maps CSV fields by position, so a reordered header would silently swap values. Each file's header is
therefore read separately, and records are joined to their file's header layout.

Files are read line by line, so files of any size can be split across tasks and each line may end in LF or CRLF. A
line with an unclosed quote goes to rescued data. The `csv_lines` format stops there. The `csv` format rereads files
that contain such lines and reassembles multiline records whose quote is properly closed on a later line. For streams
and batches with many files, small files are read whole and then split into the same lines.
"""

import logging
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import csv_text
from tillhouse.functions.convert import empty_as_null
from tillhouse.functions.csv_text import split_fields, strip_trailing_cr
from tillhouse.functions.names import quoted, resolve_column_names
from tillhouse.operators.dedupe import union_by_name
from tillhouse.sources.files import (
    FEW_FILES,
    UNCOMPRESSED_FILE_PATTERN,
    FileHeader,
    SmallFiles,
    lines_after_header,
    listed_files,
    literal_path,
    read_file_headers,
    read_small_text_files,
)
from tillhouse.sources.landed import (
    FILE_ORDER,
    FILE_ORDER_FROM_SCAN,
    RESCUE_REASON,
    RESCUED_DATA,
    SOURCE_FILE,
    rescue_files,
)
from tillhouse.sources.literals import create_literal_df

OPEN_QUOTE = "unclosed_quote"
# Header length limit. If the first line has not ended by then, the file is rescued line by line.
_HEADER_CHARACTERS = 16 * 1024**2
# Broadcast threshold for header layouts. Typical batches are far below it; larger ones use a shuffle join.
_BROADCAST_BYTES = 16 * 1024**2
# This many small files total at most 16 MB.
_SMALL_FILES_PER_SORT = 64
# Matches lines that Spark's CSV reader does not skip as blank.
_NON_BLANK_PATTERN = r"[^\x00-\x20]"
# A separator and quote that never occur in a line make the CSV reader return whole lines, minus each file's header.
_WHOLE_LINE_OPTIONS = {
    "header": True,
    "sep": "\ufdd0" + uuid.uuid4().hex,
    "quote": "\n",
    "lineSep": "\n",
}

log = logging.getLogger(__name__)


class CsvBatch:
    """A batch of CSV files and their headers, for a target table whose existing columns are `known`.

    Pass an existing scan of the batch's small files as `small` so that Spark does not look up each file again.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[str],
        known: Collection[str] = (),
        small: SmallFiles | None = None,
    ):
        self._spark, self._known = spark, known
        if (
            not small
            and len(
                uncompressed := [
                    file for file in files if re.search(UNCOMPRESSED_FILE_PATTERN, file)
                ]
            )
            > FEW_FILES
        ):
            small = SmallFiles.of(read_small_text_files(spark, uncompressed))
        self._texts, self._small = (
            (small.texts, small.heads(_HEADER_CHARACTERS)) if small else (None, {})
        )
        remaining = [file for file in files if file not in self._small]
        headers = self._small | dict(
            zip(
                remaining,
                (
                    read_file_headers(spark, remaining, _HEADER_CHARACTERS)
                    if remaining
                    else []
                ),
            )
        )
        self._heads = [headers[file] for file in files]
        for header in self._heads:
            if header.line is None:
                log.warning("%s has no header, so its lines are rescued", header.path)

    def records(self, multiline_files: Collection[str] = ()) -> DataFrame:
        """Return one record per line, except in `multiline_files`, which are identified by their `SOURCE_FILE`."""
        valid_headers = [header for header in self._heads if header.line is not None]
        files_by_reader = defaultdict(list)
        for header in valid_headers:
            files_by_reader[self._reader_of(header, multiline_files)].append(
                header.path
            )
        scans = [read(self._spark, files) for read, files in files_by_reader.items()]
        columns_by_line = {
            line: _deduplicate_column_names(csv_text.parse_header(line))
            for line in {header.line for header in valid_headers}
        }
        columns_by_file = {
            header.uri: columns_by_line[header.line] if header.line else []
            for header in valid_headers
        }
        dfs = (
            [_parse_by_header(union_by_name(scans), columns_by_file, self._known)]
            if scans
            else []
        )
        if headerless_files := [
            header.path for header in self._heads if header.line is None
        ]:
            dfs.append(rescue_files(self._spark, headerless_files))
        return union_by_name(dfs)

    def _reader_of(
        self, header: FileHeader, multiline_files: Collection[str]
    ) -> Callable[[SparkSession, list[str]], DataFrame]:
        if header.uri in multiline_files:
            return self._spanning_records
        return (
            self._small_file_lines
            if header.path in self._small
            else _read_single_line_records
        )

    def _spanning_records(self, spark: SparkSession, files: list[str]) -> DataFrame:
        """Read multiline records, using more tasks than shuffle partitions if needed to bound the work per task."""
        small_file_count = sum(file in self._small for file in files)
        default_tasks = min(
            len(files), int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return _read_multiline_records(
            spark,
            files,
            max(
                default_tasks,
                len(files)
                - small_file_count
                + small_file_count // _SMALL_FILES_PER_SORT,
            ),
        )

    def _small_file_lines(self, spark: SparkSession, files: list[str]) -> DataFrame:
        text_df = (
            self._texts
            if len(files) == len(self._small)
            else read_small_text_files(spark, files)
        )
        lines = text_df.select(
            F.explode(lines_after_header("value")).alias("line"), "_metadata"
        )
        return _as_records(lines.filter(F.col("line").rlike(_NON_BLANK_PATTERN)))


def files_with_open_quotes(records: DataFrame) -> set[str]:
    """Return the files with an unclosed quote on some line, which may contain multiline records."""
    unclosed_quote_df = records.filter(F.col(RESCUE_REASON) == OPEN_QUOTE)
    return {
        file for (file,) in unclosed_quote_df.select(SOURCE_FILE).distinct().collect()
    }


def read_csv(
    spark: SparkSession, files: Sequence[str], known: Collection[str] = ()
) -> DataFrame:
    """Read a batch of `csv` files, allowing multiline records."""
    batch = CsvBatch(spark, files, known)
    return batch.records(files_with_open_quotes(batch.records()))


def read_csv_lines(
    spark: SparkSession, files: Sequence[str], known: Collection[str] = ()
) -> DataFrame:
    """Read a batch of `csv_lines` files, one record per line."""
    return CsvBatch(spark, files, known).records()


def describe_csv_folder(
    spark: SparkSession, folder: str, expected: Sequence[str]
) -> DataFrame:
    """Return one row per `csv_lines` file in a folder, with its record count and drift from the expected header.

    The folder is scanned once, and each task emits one row per file.
    """
    text_df = spark.read.text(
        literal_path(folder), lineSep="\n", recursiveFileLookup=True
    )
    # Without coalescing, Spark would start a task for every 32 files, however small they are.
    tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    line_counts_df = (
        text_df.selectExpr("value", *FILE_ORDER_FROM_SCAN)
        .filter(F.col("value").rlike(_NON_BLANK_PATTERN))
        .coalesce(tasks)
        .groupBy(SOURCE_FILE)
        .agg(
            F.min_by("value", F.struct(*FILE_ORDER[1:])).alias("first_line"),
            F.count("*").alias("lines"),
        )
    )
    # Empty files produce no rows in a scan, so take them from Spark's file listing.
    file_stats_df = (
        union_by_name([line_counts_df, listed_files(text_df).toDF(SOURCE_FILE)])
        .groupBy(F.regexp_replace(SOURCE_FILE, r"^(\w+):///", "$1:/").alias("file"))
        .agg(F.max("first_line").alias("first_line"), F.max("lines").alias("lines"))
    )
    header = F.expr(
        f"coalesce({split_fields(strip_trailing_cr('first_line'))}, array())"
    )
    return file_stats_df.select(
        "file",
        F.size(header).alias("column_count"),
        F.coalesce(F.col("lines") - 1, F.lit(0)).alias("record_count"),
        F.size(F.array_except(F.lit(list(expected)), header)).alias("missing_columns"),
        F.size(F.filter(header, lambda name: ~name.isin(list(expected)))).alias(
            "new_columns"
        ),
    )


def _read_single_line_records(spark: SparkSession, files: list[str]) -> DataFrame:
    reader = spark.read.schema("line string").options(**_WHOLE_LINE_OPTIONS)
    return _as_records(reader.csv([literal_path(file) for file in files]))


def _as_records(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        f"{strip_trailing_cr('line')} AS record", *FILE_ORDER_FROM_SCAN
    )


def _read_multiline_records(
    spark: SparkSession, files: list[str], tasks: int
) -> DataFrame:
    """Read records from files whose quoted fields contain line breaks.

    A line that starts inside a quoted field either stays inside it or is a terminator (`stops`), which closes the
    record properly or is malformed. An opening quote followed by a malformed terminator, or by none, is unmatched and
    invalidates only its own line. Some terminators, such as a lone quote, are ambiguous: they close a quote if one is
    open and open one otherwise. The state alternates across consecutive ambiguous terminators, so it is derived from
    the last unambiguous one.
    """
    file_window = Window.partitionBy(SOURCE_FILE).orderBy(*FILE_ORDER[1:])
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def previous_non_null(sql: str) -> Column:
        return F.last(F.expr(sql), ignorenulls=True).over(preceding_window)

    # Repartition explicitly: lines tagged with their file name compress so well that Spark would otherwise assign
    # many files to one task, which has to sort them several times.
    lines = (
        spark.read.text([literal_path(file) for file in files], lineSep="\n")
        .selectExpr("value", *FILE_ORDER_FROM_SCAN)
        .repartition(tasks, SOURCE_FILE)
        .withColumn("opens", F.expr(csv_text.opens_quote("value")))
        .withColumn("stops", ~F.expr(csv_text.stays_in_quote("value")))
        .withColumn("closes", F.expr(csv_text.closes_record("value")))
        .withColumn("stop_no", F.count_if("stops").over(preceding_window))
        .withColumn(
            "opened",
            previous_non_null("if(opens AND NOT stops, stop_no, NULL)").eqNullSafe(
                F.col("stop_no")
            ),
        )
        .withColumn(
            "open_after",
            F.expr(
                "CASE WHEN NOT closes THEN opens WHEN opened OR NOT opens THEN false END"
            ),
        )
        .withColumn(
            "phase", previous_non_null("if(stops, stop_no + 1 + int(open_after), NULL)")
        )
        .withColumn(
            "closed_later",
            F.bool_or("closes").over(Window.partitionBy(SOURCE_FILE, "stop_no")),
        )
        .withColumn(
            "continues",
            F.expr(
                "closed_later AND (opened OR (stop_no + coalesce(phase, 0)) % 2 = 1)"
            ),
        )
        .filter(F.col("continues") | F.col("value").rlike(_NON_BLANK_PATTERN))
        .withColumn("record_no", F.count_if(~F.col("continues")).over(file_window))
    )
    parts = F.sort_array(F.collect_list(F.struct(*FILE_ORDER[1:], "value"))).alias(
        "parts"
    )
    records = lines.filter("record_no > 1").groupBy(SOURCE_FILE, "record_no").agg(parts)
    record_expr = strip_trailing_cr(r"array_join(parts.value, '\n')")
    position_exprs = (f"parts[0].{name} AS {name}" for name in FILE_ORDER[1:])
    return records.selectExpr(f"{record_expr} AS record", SOURCE_FILE, *position_exprs)


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Keep the first occurrence of each name and rename duplicates to `name#2`, `name#3` and so on."""
    counts = Counter()
    unique_names = []
    for name in names:
        counts[name] += 1
        unique_names.append(name if counts[name] == 1 else f"{name}#{counts[name]}")
    return unique_names


def _parse_by_header(
    records: DataFrame, headers: dict[str, list[str]], known: Collection[str]
) -> DataFrame:
    """Parse each `record` into columns using its file's header, and rescue malformed records."""
    names = resolve_column_names(
        (name for header in headers.values() for name in header), known
    )
    reason_expr = f"""CASE WHEN {csv_text.opens_quote("record")} THEN '{OPEN_QUOTE}'
        WHEN size(fields) < width THEN 'too_few_fields' WHEN size(fields) > coalesce(width, 0) THEN 'too_many_fields'
    END"""
    fields_df = _add_header_layouts(
        records.withColumn("fields", F.expr(split_fields("record"))), headers, names
    )
    return fields_df.withColumn(RESCUE_REASON, F.expr(reason_expr)).selectExpr(
        *(
            f"{empty_as_null(f'get(fields, places[{i}])')} AS {quoted(name)}"
            for i, name in enumerate(names.values())
        ),
        f"nvl2({RESCUE_REASON}, record, NULL) AS {RESCUED_DATA}",
        RESCUE_REASON,
        *FILE_ORDER,
    )


def _add_header_layouts(
    records: DataFrame, headers: dict[str, list[str]], names: Collection[str]
) -> DataFrame:
    """Add the column count (`width`) of each record's header and the positions (`places`) of `names` in it.

    The join is skipped when all headers are identical.
    """

    def get_positions(header: list[str]) -> list[int | None]:
        return list(map({name: i for i, name in enumerate(header)}.get, names))

    first_header = next(iter(headers.values()))
    if all(header == first_header for header in headers.values()):
        return records.withColumns(
            {
                "width": F.lit(len(first_header)),
                "places": F.lit(get_positions(first_header)).cast("array<int>"),
            }
        )
    layouts_df = create_literal_df(
        records.sparkSession,
        (
            (file, len(header), get_positions(header))
            for file, header in headers.items()
        ),
        f"{SOURCE_FILE} string, width int, places array<int>",
    )
    if sum(len(file) + 4 * len(names) for file in headers) <= _BROADCAST_BYTES:
        layouts_df = F.broadcast(layouts_df)
    return records.join(layouts_df, SOURCE_FILE, "left")
