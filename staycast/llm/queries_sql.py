"""DuckDB reference queries for the exact reports, using plain window functions and joins."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_NOT_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_DOCUMENTS_SQL = """
    SELECT doc_id AS id, coalesce(max(text), '') AS text
    FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id"""


def _build_window_ctes(
    prefix: str, source_sql: str, text_expr: str, pattern: str, width: int
) -> str:
    """Build two CTEs: each text's ``size``, and each symbol with the ``passage`` it starts."""
    return f"""
    {prefix}_texts AS (
        SELECT id, regexp_extract_all({text_expr}, {pattern}) AS symbols, len(symbols) AS size
        FROM ({source_sql})
    ),
    {prefix}_symbols AS (
        SELECT *, string_agg(symbol, ' ') OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
        ) AS passage
        FROM (
            SELECT id, size, unnest(symbols) AS symbol, unnest(range(size)) AS place
            FROM {prefix}_texts
        )
    )"""


def _build_repeat_ctes(text_expr: str, pattern: str, width: int) -> str:
    """Build the ``judged`` CTE, which flags symbols in windows found in an earlier document."""
    return f"""{_build_window_ctes("doc", _DOCUMENTS_SQL, text_expr, pattern, width)},
    starts AS (
        SELECT id, place, symbol,
            place + {width} <= size AND min(id) OVER (PARTITION BY passage) < id AS repeats
        FROM doc_symbols
    ),
    judged AS (
        SELECT id, place, symbol, bool_or(repeats) OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN {width - 1} PRECEDING AND CURRENT ROW
        ) AS removed
        FROM starts
    )"""


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE {_build_window_ctes("doc", _DOCUMENTS_SQL, _LOWERCASE_TEXT_SQL, _NOT_SPACE, 4)},
    shingles AS (SELECT DISTINCT id, passage FROM doc_symbols WHERE place + 4 <= size OR place = 0),
    sizes AS (
        SELECT id, count(passage) AS n FROM doc_texts LEFT JOIN shingles USING (id) GROUP BY id
    ),
    shared AS (
        SELECT a.id, b.id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (passage) GROUP BY ALL
    ),
    links AS (
        SELECT shared.id, other
        FROM shared JOIN sizes a ON a.id = shared.id JOIN sizes b ON b.id = other
        WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
    ),
    reached AS (
        SELECT id, id AS root FROM sizes
        UNION
        SELECT other, root FROM reached JOIN links USING (id) WHERE root < other
    )
SELECT id AS doc_id, n AS n_shingles, min(root) AS component_id, id = min(root) AS kept
FROM sizes JOIN reached USING (id)
GROUP BY id, n
"""

REPEATED_BYTES_SQL = f"""
WITH {_build_repeat_ctes("hex(encode(text))", "'..'", 50)},
    edges AS (
        SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY id ORDER BY place)
            AS opens
        FROM judged
    )
SELECT id AS doc_id, size AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(symbol, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM doc_texts LEFT JOIN edges USING (id)
GROUP BY id, size
"""

REPEATED_PASSAGES_SQL = f"""
WITH {_build_repeat_ctes("text", _NOT_SPACE, 13)}
SELECT id AS doc_id, size AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(symbol, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM doc_texts LEFT JOIN judged USING (id)
GROUP BY id, size
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS MATERIALIZED (
        SELECT row_number() OVER () AS id, item_id::VARCHAR AS item_id, text FROM benchmark
    ),
    {_build_window_ctes("doc", _DOCUMENTS_SQL, _LOWERCASE_TEXT_SQL, _ALPHANUMERIC, 13)},
    {_build_window_ctes("item", "FROM items", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC, 13)},
    wanted AS (
        SELECT DISTINCT item_id, passage, least(size, 13) AS width
        FROM item_symbols JOIN items USING (id)
        WHERE place + 13 <= size OR place = 0
    ),
    offered AS (
        SELECT id, place, array_to_string(string_split(passage, ' ')[:width], ' ') AS passage
        FROM doc_symbols JOIN (SELECT DISTINCT width FROM wanted) ON place + width <= size
    ),
    hits AS (
        SELECT id, item_id, unnest(range(place, place + width)) AS place
        FROM offered JOIN wanted USING (passage)
    )
SELECT id AS doc_id, size AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= size AS contaminated
FROM doc_texts LEFT JOIN hits USING (id)
GROUP BY id, size
"""
