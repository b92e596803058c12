"""Headerless tab-separated line files.

Upstream systems export users, samples and tags as text lines held in a
single ``value`` column.  A line's fields are its text with trailing tabs
removed, split at every tab: no quoting, no trimming, empty inner fields stay
``""`` and a trailing carriage return stays part of the last field.

Parsing is a pure projection (no shuffle, whole-stage code generation); the
rows and the rejected lines come from one parse expression with two filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "\t"
TOO_FEW_FIELDS = "too_few_fields"
REASON_COL = "_reject_reason"


def line_fields(value: Column | str = "value") -> Column:
    """The field array of a line: trailing tabs removed, split at each tab."""
    col = F.col(value) if isinstance(value, str) else value
    return F.split(F.regexp_replace(col, "\t+\\z", ""), SEPARATOR, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` of a field array, null when the line is shorter."""
    return F.get(fields, F.lit(index))


def first_field(value: Column | str = "value") -> Column:
    """Text before the first tab (the whole line when it has none)."""
    col = F.col(value) if isinstance(value, str) else value
    return F.substring_index(col, SEPARATOR, 1)


@dataclass(frozen=True)
class ParsedLines:
    """Rows of the well-formed lines and the rejected lines with a reason."""

    rows: DataFrame
    rejects: DataFrame


def scan_delimited(lines: DataFrame, fields: dict[str, int], min_fields: int,
                   value_col: str = "value", keep_value: bool = False) -> ParsedLines:
    """Name fields of tab-separated lines by position.

    ``fields`` maps output column names to field positions.  A line with fewer
    than ``min_fields`` fields is rejected with reason ``too_few_fields``.
    Extra fields are ignored.  Repeated lines each give a row.
    """
    arr = line_fields(value_col)
    parsed = lines.select(
        F.col(value_col).alias("_line"),
        arr.alias("_fields"),
    ).select(
        "_line",
        *[field(F.col("_fields"), i).alias(name) for name, i in fields.items()],
        F.when(F.size("_fields") < min_fields, F.lit(TOO_FEW_FIELDS)).alias(REASON_COL),
    )
    out_cols = list(fields) + ([value_col] if keep_value else [])
    rows = (parsed.where(F.col(REASON_COL).isNull())
            .withColumnRenamed("_line", value_col) if keep_value
            else parsed.where(F.col(REASON_COL).isNull()))
    rows = rows.select(*out_cols)
    rejects = parsed.where(F.col(REASON_COL).isNotNull()).select(
        F.col("_line").alias("value"), F.col(REASON_COL).alias("reason"))
    return ParsedLines(rows=rows, rejects=rejects)


def read_lines(spark, path: str | list[str]) -> DataFrame:
    """Read raw text files as one ``value`` column per line.

    Only a line feed ends a line, so a carriage return stays in its last field.
    """
    return spark.read.option("lineSep", "\n").text(path)


def scan_delimited_file(spark, path: str | list[str], fields: dict[str, int], min_fields: int,
                        on_malformed: str = "quarantine") -> ParsedLines | DataFrame:
    """Read headerless tab-separated text files and name fields by position.

    ``on_malformed``: ``"quarantine"`` returns rows and rejected lines,
    ``"drop"`` returns only the rows, ``"fail"`` raises if any line is
    malformed (one extra pass that stops at the first rejected line).
    """
    parsed = scan_delimited(read_lines(spark, path), fields, min_fields)
    if on_malformed == "quarantine":
        return parsed
    if on_malformed == "fail" and parsed.rejects.limit(1).count():
        bad = parsed.rejects.first()
        raise ValueError(f"malformed line ({bad.reason}): {bad.value!r}")
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"unknown on_malformed: {on_malformed}")
    return parsed.rows
