"""File system operations that the DataFrame API lacks. They work on any storage that Spark can access."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import union_by_name
from tillhouse.run import for_each_file

# By default, a file stream ignores files over a week older than its newest file, which could skip a copied backlog.
MAX_FILE_AGE = "36500d"
_ARRAY_SEQ_CLASS = "scala.collection.immutable.ArraySeq"
_FIRST_LINE_PATTERN = r"\A\x{FEFF}?[\x00-\x20]*+[^\n]*+"
# For up to this many files, opening each one directly is faster than starting a Spark job.
FEW_FILES = 100
# A task can read an entire file of this size faster than the driver can open it.
_SMALL_FILE_BYTES = 256 * 1024
# Spark infers compression from the file extension.
UNCOMPRESSED_FILE_PATTERN = r"(?i)\.(csv|txt)$"


class FileHeader(NamedTuple):
    """A file, its address as a scan's `_metadata.file_path` gives it, and its first line that is not blank."""

    path: str
    uri: str
    line: str | None


class SmallFiles(NamedTuple):
    """The result of `read_small_text_files`, plus each file's text up to the end of its header, keyed by URI."""

    texts: DataFrame
    starts: dict[str, str]

    @classmethod
    def of(cls, text_df: DataFrame) -> Self:
        return cls(text_df, dict(text_df.select(*path_and_prefix_columns()).collect()))

    def heads(self, max_chars: int) -> dict[str, FileHeader]:
        """Return each file's header as `FileSystem.head` would, keyed by path."""
        headers = (
            FileHeader(unquote(uri), uri, _first_line(prefix, max_chars))
            for uri, prefix in self.starts.items()
        )
        return {header.path: header for header in headers}


class FileSystem:
    """The Hadoop file system for a location, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._java = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            path.rpartition("/")[2]
            for path in self._paths_of(self._system.listStatus(self._path(folder)))
        )

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under a folder that match a glob."""
        matches = self._paths_of(
            self._system.globStatus(self._path(f"{literal_path(folder)}/{pattern}"))
        )
        return sorted(
            "/".join([folder, *path.split("/")[-1 - pattern.count("/") :]])
            for path in matches
        )

    def head(self, file: str, max_chars: int) -> FileHeader:
        """Read a file only as far as its first non-blank line.

        The header's `line` is empty if all lines are blank, and None if it does not end within `max_chars`.
        """
        codec_factory, scanner_class = self._text_readers
        path = self._system.makeQualified(self._path(file))
        stream = self._system.open(path)
        codec = codec_factory.getCodec(path)
        with closing(
            scanner_class(codec.createInputStream(stream) if codec else stream, "UTF-8")
        ) as scanner:
            prefix = scanner.findWithinHorizon(_FIRST_LINE_PATTERN, max_chars) or ""
            if error := scanner.ioException():
                raise OSError(f"cannot read {file}: {error.toString()}")
        uri = re.sub(r"^(\w+):///", r"\1:/", path.toUri().toString())
        return FileHeader(file, uri, _first_line(prefix, max_chars))

    def parquet_schema(self, file: str) -> str:
        """Return the schema from a Parquet file's footer as a string."""
        footer = self._class("org.apache.parquet.hadoop.ParquetFileReader").readFooter(
            self._settings, self._path(file)
        )
        return footer.getFileMetaData().getSchema().toString()

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or folder tree."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def touch(self, file: str) -> None:
        self._system.create(self._path(file)).close()

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders that the caller created."""
        self._system.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Move a folder to a path that must not exist yet."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique staging folder path, and delete the folder if the block succeeds and leaves it empty."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        yield folder
        if not self.names_in(folder):
            self._system.delete(self._path(folder), False)

    def _class(self, name: str):
        return getattr(self._java, name)

    @cached_property
    def _text_readers(self) -> tuple:
        codec_factory = self._class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        return codec_factory, self._class("java.util.Scanner")

    @cached_property
    def _listers(self) -> tuple:
        return (
            self._class("org.apache.hadoop.fs.FileUtil").stat2Paths,
            self._class(_ARRAY_SEQ_CLASS).unsafeWrapArray,
        )

    def _paths_of(self, statuses) -> list[str]:
        """Return the paths in a file listing, concatenating them in the JVM to fetch them in one Py4J call."""
        to_paths, to_sequence = self._listers
        return list(
            filter(None, to_sequence(to_paths(statuses)).mkString("\0").split("\0"))
        )


def read_file_headers(
    spark: SparkSession, files: Sequence[str], max_chars: int
) -> list[FileHeader]:
    """Read each file's header as `FileSystem.head` would. With many files, executors read the small ones in one job."""
    scanned_headers = {}
    if len(files) > FEW_FILES:
        text_df = spark.read.text(
            [literal_path(file) for file in files], wholetext=True
        )
        scanned_headers = SmallFiles.of(
            text_df.filter(F.col("_metadata.file_size") <= _SMALL_FILE_BYTES)
        ).heads(max_chars)
    fs = FileSystem(spark, files[0])
    remaining = [file for file in files if file not in scanned_headers]
    headers = scanned_headers | dict(
        zip(remaining, for_each_file(lambda file: fs.head(file, max_chars), remaining))
    )
    return [headers[file] for file in files]


def read_small_text_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read the full text of each small file into `value`. Files must be uncompressed; large ones are not opened.

    Uses the binary reader to avoid the milliseconds of per-file setup in Spark's text and CSV readers.
    """
    binary_df = spark.read.load([literal_path(file) for file in files], "binaryFile")
    return binary_df.filter(F.col("length") <= _SMALL_FILE_BYTES).selectExpr(
        "string(content) AS value", "_metadata"
    )


def with_small_file_text(binary_df: DataFrame) -> DataFrame:
    """List the files in a binary scan, adding the `read_small_text_files` columns for small, uncompressed ones.

    Large files are not opened.
    """
    files_df = binary_df.selectExpr(
        "*", "struct(_metadata.file_path, _metadata.file_block_start) AS place"
    )
    is_small = (F.col("length") <= _SMALL_FILE_BYTES) & F.col("path").rlike(
        UNCOMPRESSED_FILE_PATTERN
    )
    listing_columns = "modificationTime", "path"
    small_files_df = files_df.filter(is_small).selectExpr(
        *listing_columns, "string(content) AS value", "place AS _metadata"
    )
    return union_by_name(
        [small_files_df, files_df.filter(~is_small).select(*listing_columns)]
    )


def path_and_prefix_columns() -> tuple[Column, Column]:
    """Return the URI and header prefix columns that `SmallFiles` collects from files read whole into `value`."""
    return F.col("_metadata.file_path"), F.regexp_extract(
        "value", _FIRST_LINE_PATTERN, 0
    )


def lines_after_header(text_column: str) -> Column:
    """Split a file's full text into the lines that follow its first non-blank line."""
    return F.split(F.regexp_replace(text_column, _FIRST_LINE_PATTERN, ""), "\n")


def _first_line(prefix: str, max_chars: int) -> str | None:
    line = prefix.removeprefix("\ufeff").rpartition("\n")[2].removesuffix("\r")
    return (
        None
        if len(prefix) >= max_chars
        else line if max(line, default="") > " " else ""
    )


def listed_files(df: DataFrame) -> DataFrame:
    """Return a scan's input files, including empty ones, as a DataFrame. The listing stays in the JVM."""
    spark = df.sparkSession
    files = getattr(spark._jvm, _ARRAY_SEQ_CLASS).unsafeWrapArray(df._jdf.inputFiles())
    return DataFrame(
        spark._jsparkSession.createDataset(files, spark._jvm.Encoders.STRING()).toDF(),
        spark,
    )


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def is_plain_name(name: str) -> bool:
    """Return whether a configured name is a single path component that cannot escape its parent folder."""
    return name not in ("", ".", "..") and not re.search(r"[/\\:]", name)
