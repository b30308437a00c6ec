"""DuckDB SQL equivalents of some of the queries, run against a `documents` view."""

_WORDS_CTE = r"""
split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
)"""


def _build_windows_cte(width: int) -> str:
    return f"""
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {width}
)"""


DEDUPLICATED_PASSAGES = f"""
WITH {_WORDS_CTE}, {_build_windows_cte(20)}, removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS is_removed
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1)
)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

# The columns of `quality_verdicts` that do not depend on the boosted tree model.
QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE}, {_build_windows_cte(5)}, repeated AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 5))
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM split
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN (SELECT doc_id, count(*) AS repeats FROM repeated GROUP BY doc_id) USING (doc_id)
"""
