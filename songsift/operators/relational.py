"""Relational operators shared by the jobs.

Design notes for large inputs:

* Filters compare bare columns with literals so they reach the Parquet scan.
* Per-group "best row" selection is an aggregate of ``min(struct(sort keys,
  row))``: partial aggregation runs before the shuffle, so a hot key sends one
  row per map task instead of all its rows, and no window sort is needed.
* Joins carry no strategy hints; adaptive execution picks broadcast or
  sort-merge from measured sizes and splits skewed partitions.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = [
    "project_fields", "filter_valid", "filter_change_feed", "filter_recent", "recent_bounds_ms",
    "fill_defaults", "drop_incomplete", "lookup_inner", "attach_features", "cohort_lookup",
    "cohort_feature_rows", "mean_by_key", "distinct_keys", "asc", "desc", "top_per_group",
    "top_k_per_group", "resolve_id_collisions", "sort_by_score",
]


# ---------------------------------------------------------------- projections, filters

def project_fields(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Select columns; dotted paths lift struct fields to the top under their leaf name."""
    return df.select(*[F.col(p).alias(p.rsplit(".", 1)[-1]) for p in paths])


def filter_valid(df: DataFrame, status_col: str, positive_cols: Iterable[str],
                 status: int = 99) -> DataFrame:
    """Rows with the valid status and strictly positive ids; a null fails."""
    cond = F.col(status_col) == F.lit(status)
    for c in positive_cols:
        cond = cond & (F.col(c) > F.lit(0))
    return df.where(cond)


def filter_change_feed(df: DataFrame, op: str = "ADD", status: int = 99,
                       payload: str = "dataFields") -> DataFrame:
    """Feed records of one operation (case-sensitive) whose payload is valid."""
    return df.where((F.col("op") == F.lit(op)) & (F.col(f"{payload}.Valid") == F.lit(status)))


def recent_bounds_ms(now: _dt.datetime, days: int, zone: str = "UTC") -> tuple[int, int]:
    """Epoch-millisecond bounds from local midnight ``days`` calendar days
    before ``now``'s local date up to ``now``, both inclusive."""
    if now.tzinfo is None:
        raise ValueError("now must be time-zone aware")
    tz = ZoneInfo(zone)
    local = now.astimezone(tz)
    start_day = local.date() - _dt.timedelta(days=int(days))
    start = _dt.datetime.combine(start_day, _dt.time(0), tzinfo=tz)
    to_ms = lambda t: int(round(t.timestamp() * 1000))
    return to_ms(start), to_ms(now)


def filter_recent(df: DataFrame, millis_col: str, days: int, now: _dt.datetime,
                  zone: str = "UTC") -> DataFrame:
    """Rows whose epoch-millisecond column lies in the recent window (literal bounds,
    so the range is pushed to the scan)."""
    lo, hi = recent_bounds_ms(now, days, zone)
    return df.where(F.col(millis_col).between(F.lit(lo), F.lit(hi)))


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls in the named columns, each default cast to its column's type."""
    types = dict(df.dtypes)
    return df.select(*[
        F.coalesce(F.col(c), F.lit(defaults[c]).cast(types[c])).alias(c) if c in defaults
        else F.col(c) for c in df.columns
    ])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any (or any of ``subset``) column."""
    return df.na.drop("any", subset=list(subset) if subset else None)


# ---------------------------------------------------------------- joins

def lookup_inner(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
                 columns: Sequence[str]) -> DataFrame:
    """Inner equi-join to a dimension, keeping ``df``'s columns plus ``columns`` of ``dim``."""
    d = dim.select(F.col(right_key).alias("_dim_key"), *columns)
    return df.join(d, df[left_key] == d["_dim_key"], "inner").drop("_dim_key")


def attach_features(facts: DataFrame,
                    tables: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Star of left joins keeping every fact row; repeated feature keys multiply rows
    and a miss leaves nulls."""
    out = facts
    for table, key, columns in tables:
        out = out.join(table.select(key, *columns), on=key, how="left")
    return out


def cohort_lookup(keys: DataFrame, features: DataFrame, key: str,
                  defaults: dict[str, object] | None = None) -> DataFrame:
    """Left-join distinct keys to features, keeping the left key, then fill defaults."""
    out = keys.join(features, on=key, how="left")
    return fill_defaults(out, defaults) if defaults else out


def cohort_feature_rows(keys: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Left-join distinct keys to features projecting only the feature side, so a
    key without features yields a row of nulls (its key is not kept)."""
    k = keys.select(F.col(key).alias("_cohort_key"))
    out = k.join(features, k["_cohort_key"] == features[key], "left")
    return out.select(*[features[c] for c in features.columns])


# ---------------------------------------------------------------- aggregation

def mean_by_key(df: DataFrame, keys: Sequence[str], metrics: Sequence[str],
                count_col: str | None = None) -> DataFrame:
    """Mean of each metric per key, keeping metric names (partial + final aggregate)."""
    aggs = ([F.count(F.lit(1)).alias(count_col)] if count_col else [])
    aggs += [F.avg(m).alias(m) for m in metrics]
    return df.groupBy(*keys).agg(*aggs)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of one column."""
    return df.select(key).distinct()


# ---------------------------------------------------------------- per-group selection

def asc(col: str | Column, nulls_last: bool = True) -> list[Column]:
    """Sort-key fields for ascending order (nulls last unless told otherwise)."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull() if nulls_last else c.isNotNull(), c]


def desc(col: str | Column, nulls_last: bool = True) -> list[Column]:
    """Sort-key fields for descending order of a numeric column."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull() if nulls_last else c.isNotNull(), -c]


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_col: str | None = None) -> DataFrame:
    """The first row of each group under ``order`` (built with :func:`asc`/:func:`desc`).

    Implemented as ``min(struct(order..., row))`` per group: a plain aggregate,
    partially evaluated before the shuffle, so a heavily skewed group costs one
    row per map task.  The result keeps ``df``'s columns and order of columns;
    ``rank_col`` adds a constant rank 1.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order)],
        F.struct(*[F.col(c) for c in others]).alias("_row"),
    )
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    out = best.select(*[F.col(c) for c in keys], *[F.col("_best._row")[c].alias(c) for c in others])
    out = out.select(*df.columns)
    if rank_col:
        out = out.withColumn(rank_col, F.lit(1))
    return out


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group with rank 1..k (``row_number`` window; Spark
    inserts a partial group limit before the shuffle)."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= int(k))


def resolve_id_collisions(df: DataFrame, id_col: str, score: str, tie_break: str,
                          rank_col: str | None = "rank_by_queryid") -> DataFrame:
    """Make a hashed key unique by keeping its row with the highest ``score``,
    ties to the smaller ``tie_break`` (nulls last)."""
    return top_per_group(df, [id_col], [*desc(score), *asc(tie_break)], rank_col=rank_col)


def sort_by_score(df: DataFrame, score: str, tie_break: str) -> DataFrame:
    """Global order by ``score`` descending, then ``tie_break`` ascending, nulls last."""
    return df.orderBy(F.col(score).desc_nulls_last(), F.col(tie_break).asc_nulls_last())
