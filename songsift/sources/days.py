"""Day-window scans of a daily table.

A window is a list of calendar days.  On a table partitioned by ``dt``
(``.../dt=2024-03-31/``) the filter prunes directories; on a flat Parquet
table it becomes a pushed-down range filter on the ``dt`` column, so only
row groups of the window are decoded.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingDaysError(ValueError):
    """A day of the requested window has no rows."""


def _as_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def trailing_days(end_date: str | _dt.date, days: int) -> list[_dt.date]:
    """The ``days`` calendar days ending at ``end_date``, newest first."""
    if int(days) < 1:
        raise ValueError(f"days must be >= 1, got {days}")
    end = _as_date(end_date)
    return [end - _dt.timedelta(days=i) for i in range(int(days))]


def leading_days(start_date: str | _dt.date, days: int) -> list[_dt.date]:
    """The ``days`` calendar days starting at ``start_date``, oldest first."""
    if int(days) < 1:
        raise ValueError(f"days must be >= 1, got {days}")
    start = _as_date(start_date)
    return [start + _dt.timedelta(days=i) for i in range(int(days))]


def restrict_to_days(df: DataFrame, window: list[_dt.date], dt_col: str = "dt") -> DataFrame:
    """Keep rows whose day lies in the contiguous ``window`` (a pushed range filter)."""
    lo, hi = min(window), max(window)
    return df.where(F.col(dt_col).between(F.lit(lo), F.lit(hi)))


def check_days_present(df: DataFrame, window: list[_dt.date], dt_col: str = "dt") -> None:
    """Fail with :class:`MissingDaysError` if a day of ``window`` has no rows.

    The check reads only the ``dt`` column inside the window and returns at
    most ``len(window)`` values to the driver.
    """
    present = {
        r[0] for r in restrict_to_days(df.select(dt_col), window, dt_col)
        .groupBy(dt_col).count().select(dt_col).collect()
    }
    missing = sorted(d for d in window if d not in present)
    if missing:
        raise MissingDaysError("no rows for day(s): " + ", ".join(d.isoformat() for d in missing))


def scan_trailing_days(df: DataFrame, end_date: str | _dt.date, days: int,
                       skip_missing: bool = False, dt_col: str = "dt") -> DataFrame:
    """Rows of the ``days`` days ending at ``end_date`` (inclusive), unchanged.

    Fails on a day without rows unless ``skip_missing``.
    """
    window = trailing_days(end_date, days)
    if not skip_missing:
        check_days_present(df, window, dt_col)
    return restrict_to_days(df, window, dt_col)


def scan_leading_days(df: DataFrame, start_date: str | _dt.date, days: int,
                      skip_missing: bool = False, dt_col: str = "dt") -> DataFrame:
    """Rows of the ``days`` days starting at ``start_date`` (inclusive), unchanged."""
    window = leading_days(start_date, days)
    if not skip_missing:
        check_days_present(df, window, dt_col)
    return restrict_to_days(df, window, dt_col)


def day_paths(root: str, window: list[_dt.date], layout: str = "dt={day}") -> list[str]:
    """Directory paths of a window for logs stored one directory per day.

    ``layout`` is a format string over ``day`` (ISO date), for example
    ``"{day}"`` for bare ``yyyy-MM-dd`` folders.
    """
    return [f"{root.rstrip('/')}/{layout.format(day=d.isoformat())}" for d in window]


def scan_day_directories(spark, root: str, window: list[_dt.date], layout: str = "{day}",
                         file_format: str = "json", schema=None,
                         skip_missing: bool = False, dt_col: str = "dt",
                         options: dict[str, str] | None = None):
    """Read a log stored one directory per day (``<root>/<layout>``) for ``window``.

    Only the window's directories are listed and read.  A missing directory
    fails unless ``skip_missing``.  The day is taken from the part of the file
    path that ``layout`` describes into ``dt_col``, since such files do not carry it as a column.  ``options``
    are passed to the reader (for example a ``timestampFormat``).
    """
    from songsift.sources.sinks import FileSystem
    paths = day_paths(root, window, layout)
    fs = FileSystem(spark, root)
    present = [p for p in paths if fs.exists(p)]
    missing = [p for p in paths if p not in present]
    if missing and not skip_missing:
        raise MissingDaysError("missing day folder(s): " + ", ".join(missing))
    if schema is not None:
        fields = [f for f in schema.fields if f.name != dt_col]
        from pyspark.sql import types as T
        schema = T.StructType(fields)
    reader = spark.read.format(file_format).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    if not present:
        empty = spark.createDataFrame([], schema) if schema is not None else spark.createDataFrame([], "value string")
        return empty.withColumn(dt_col, F.lit(None).cast("date"))
    df = reader.load(present)
    folder = re.escape(layout).replace(re.escape("{day}"), r"(\d{4}-\d{2}-\d{2})")
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), f"/{folder}/[^/]+$", 1))
    return df.withColumn(dt_col, day)


def scan_trailing_day_directories(spark, root: str, end_date, days: int, **options):
    """The ``days`` day directories ending at ``end_date`` as one table."""
    return scan_day_directories(spark, root, trailing_days(end_date, days), **options)


def scan_leading_day_directories(spark, root: str, start_date, days: int, **options):
    """The ``days`` day directories starting at ``start_date`` as one table."""
    return scan_day_directories(spark, root, leading_days(start_date, days), **options)
