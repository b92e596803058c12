"""Pieces of DuckDB SQL shared by the SQL statements of the jobs."""

from __future__ import annotations

from songsift.schemas import METRICS


def duckdb_query_id(text: str) -> str:
    """DuckDB expression of the 31-bit query id of ``text`` (lower-cased first)."""
    s = f"lower({text})"
    return (
        f"CAST(CASE WHEN {s} IS NOT NULL THEN list_reduce(list_prepend(0::BIGINT, flatten("
        f"list_transform(list_transform(regexp_extract_all({s}, '(?s).'), "
        f"lambda c: unicode(c)::BIGINT), lambda p: CASE WHEN p < 65536 THEN [p] ELSE "
        f"[55296 + ((p - 65536) >> 10), 56320 + ((p - 65536) & 1023)] END))), "
        f"lambda h, u: (h * 131 + u) % 2147483648) END AS INTEGER)"
    )


def quoted_metrics(prefix: str = "", fmt: str = "{c}") -> str:
    """Comma-joined, quoted counter names, each formatted with ``fmt``."""
    return ", ".join(fmt.format(c=f'{prefix}"{m}"', m=m) for m in METRICS)


def line_fields_sql(value: str = "value") -> str:
    """DuckDB field list of a tab-separated line, trailing tabs removed."""
    return f"string_split(regexp_replace({value}, '\\t+\\z', ''), chr(9))"


def tag_vectors_sql(table: str, key: str, vocabulary=None, number: str = "FLOAT") -> str:
    """DuckDB statement of the taste vector of each well-formed tag line of
    ``table``: ``line_no``, ``key`` and one ``number`` column per vocabulary tag."""
    from songsift.schemas import TAG_VOCABULARY
    vocab = vocabulary or TAG_VOCABULARY
    entries = "list_filter(string_split(a[2], ','), lambda e: e <> '')"
    valid = (f"coalesce(list_bool_and(list_transform({entries}, lambda e: coalesce("
             "regexp_full_match(string_split(e, ':')[2], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), "
             "false))), true)")
    cols = []
    for tag in vocab:
        lit = tag.replace("'", "''")
        last = f"list_filter(e, lambda x: string_split(x, ':')[1] = '{lit}')[-1]"
        cols.append(f"coalesce(CAST(string_split({last}, ':')[2] AS {number}), 0.0::{number}) AS \"{tag}\"")
    return f"""
SELECT line_no, {key}, {", ".join(cols)}
FROM (SELECT line_no, a[1] AS {key}, {entries} AS e
      FROM (SELECT row_number() OVER () AS line_no, {line_fields_sql()} AS a FROM {table})
      WHERE len(a) >= 2 AND {valid})
"""
