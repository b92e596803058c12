"""Forecast of each query's daily searches.

The forecast repeats a median of the query's past days.  How many days it should look back depends on how
busy the query is: busy ones follow their last days, rare ones need a longer view.  The model is that choice,
learned from how well each look-back would have done in past weeks.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOK_BACKS = (7, 14, 21, 28, 42, 56)  # days
PAST_WEEKS = 4
HISTORY = max(LOOK_BACKS) + 7 * PAST_WEEKS
PLAIN = 7


def _series(volume: DataFrame, last_day: _dt.date) -> DataFrame:
    """One row per query seen up to ``last_day``, with its volumes of the last ``HISTORY`` days that have any."""
    at = F.datediff("dt", F.lit(last_day)) + (HISTORY - 1)
    recent = F.when(at >= 0, F.struct(at.alias("at"), F.col("rows").alias("rows")))
    return volume.where(F.col("dt") <= F.lit(last_day)).groupBy("queryid").agg(F.collect_list(recent).alias("_days")).select(
        "queryid", F.col("_days.at").alias("at"), F.col("_days.rows").alias("rows"))


def _matrices(batches):
    """Slices of the batches' query ids with a matrix of their volumes, a row per query and a column per day."""
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            days = np.zeros((part.num_rows, HISTORY))
            query = np.repeat(np.arange(part.num_rows), part["at"].value_lengths().to_numpy())
            days[query, part["at"].flatten().to_numpy()] = part["rows"].flatten().to_numpy()
            yield part["queryid"], days


def _level(days: np.ndarray) -> np.ndarray:
    """How busy queries are: the logarithm of their searches in the last four weeks."""
    return np.log2(1 + days[:, -28:].sum(axis=1)).astype(np.int32)


def fit_look_backs(volume: DataFrame, last_day: _dt.date) -> DataFrame:
    """``level, look_back, error, plain_error``: the best look-back for each level of volume.

    ``error`` is the sum of absolute errors over the last ``PAST_WEEKS`` weeks, had each been forecast from
    the days before it, and ``plain_error`` that of a median over seven days.
    """
    def errors(batches):
        for _, days in _matrices(batches):
            for end in range(HISTORY - 7 * PAST_WEEKS, HISTORY, 7):
                past, week = days[:, :end], days[:, end:end + 7]
                seen = past.any(axis=1)
                level = _level(past[seen])
                for back in LOOK_BACKS:
                    off = np.abs(week[seen] - np.median(past[seen, -back:], axis=1, keepdims=True)).sum(axis=1)
                    found = np.bincount(level, weights=off)
                    at = np.unique(level)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(at, pa.int32()), pa.array(np.full(len(at), back), pa.int32()), pa.array(found[at], pa.float64())],
                        ["level", "look_back", "error"])

    total = _series(volume, last_day).mapInArrow(errors, "level int, look_back int, error double").groupBy(
        "level", "look_back").agg(F.sum("error").alias("error"))
    return total.groupBy("level").agg(
        F.min(F.struct("error", "look_back")).alias("_best"),
        F.max(F.when(F.col("look_back") == PLAIN, F.col("error"))).alias("plain_error"),
    ).select("level", "_best.look_back", "_best.error", "plain_error")


def forecast_demand(volume: DataFrame, last_day: _dt.date, horizon: int, model: DataFrame | None) -> DataFrame:
    """``dt, queryid, forecast`` for each of the ``horizon`` days after ``last_day``.

    ``model`` comes from :func:`fit_look_backs` and has a row per power of two of volume, so it is small at
    any size.  A level that it lacks uses the next lower one.  Without a model the last seven days count.
    """
    known = {} if model is None else {r.level: r.look_back for r in model.select("level", "look_back").collect()}
    backs, best = [], PLAIN
    for level in range(64):
        best = known.get(level, best)
        backs.append(best)

    def forecasts(batches):
        for queries, days in _matrices(batches):
            back = np.array(backs)[_level(days)]
            value = np.zeros(len(days))
            for b in np.unique(back):
                value[back == b] = np.median(days[back == b, -b:], axis=1)
            yield pa.RecordBatch.from_arrays([queries, pa.array(value)], ["queryid", "forecast"])

    ahead = F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("_ahead")
    return _series(volume, last_day).mapInArrow(forecasts, "queryid int, forecast double").select(
        "queryid", "forecast", ahead).select(F.date_add(F.lit(last_day), F.col("_ahead")).alias("dt"), "queryid", "forecast")


def forecast_error(forecast: DataFrame, volume: DataFrame) -> DataFrame:
    """One row ``rows, error``: the sum of absolute differences from the volumes that came."""
    return forecast.join(volume.select("dt", "queryid", "rows"), ["dt", "queryid"], "left").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.abs(F.col("forecast") - F.coalesce("rows", F.lit(0)))).alias("error"))
