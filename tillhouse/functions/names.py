"""Escape and resolve identifiers and literals from source files or configuration, which may contain any character."""

import zlib
from collections import Counter
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a top-level column name as a SQL identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str | None) -> str:
    """Return `text` as an escaped SQL string literal."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def column(name: str) -> Column:
    return F.col(quoted(name))


def check_name_collisions(names: Iterable[str]) -> None:
    """Raise ValueError on case-insensitive duplicates, so that one column cannot silently overwrite another."""
    if duplicates := [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]:
        raise ValueError(
            f"several columns would be named {', '.join(duplicates)}; register the source under other names"
        )


def resolve_column_names(
    source_names: Iterable[str], existing_columns: Collection[str]
) -> dict[str, str]:
    """Map each source name to its stored column name in a table that already has `existing_columns`.

    Source systems distinguish `price` from `Price`, but Spark does not. A name that collides in this way, is empty,
    or starts with an underscore (reserved for lineage columns) gets a hash suffix derived from its exact spelling.
    """
    source_names = list(dict.fromkeys(source_names))
    canonical_names = {name.lower(): name for name in existing_columns}
    for name in sorted(source_names, key=lambda name: name != name.lower()):
        canonical_names.setdefault(name.lower(), name)
    return {
        name: (
            name
            if canonical_names[name.lower()] == name and name[:1] not in ("", "_")
            else _add_hash_suffix(name)
        )
        for name in source_names
    }


def source_column_sql(name: str, columns: Collection[str]) -> str:
    """Return SQL for the source column with exactly this name, or a null string if no file contained it."""
    return next(
        (quoted(col) for col in (_add_hash_suffix(name), name) if col in columns),
        text_literal(None),
    )


def source_column_with_fallback_sql(name: str, columns: Sequence[str]) -> str:
    """Like `source_column_sql`, but fall back to names that differ only in case and underscores, such as `OrderID`."""
    exact = [col for col in (_add_hash_suffix(name), name) if col in columns][:1]
    fallbacks = [
        col
        for col in columns
        if col[0] != "_"
        and _normalize_name(_strip_hash_suffix(col)) == _normalize_name(name)
    ]
    candidates = ", ".join(map(quoted, dict.fromkeys(exact + fallbacks)))
    return f"coalesce({candidates})" if candidates else text_literal(None)


def _normalize_name(name: str) -> str:
    return name.lower().replace("_", "")


def _strip_hash_suffix(stored_name: str) -> str:
    name = stored_name.rpartition("_")[0]
    return name if _add_hash_suffix(name) == stored_name else stored_name


def _add_hash_suffix(name: str) -> str:
    return f"{name}_{zlib.crc32(name.encode()):08x}".lstrip("_")
