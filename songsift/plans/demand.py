"""Changes in how often queries are searched."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EQUAL = 1e-6  # sums closer than this count as equal


def best_cuts(values: np.ndarray, penalty: float) -> np.ndarray:
    """For each row of ``values``, which columns start a new stretch in the cheapest division.

    The cost is the squared distance of all values from the mean of their stretch, plus ``penalty`` per
    cut.  Among equal costs fewer cuts win, then the earlier last cut, and so on backwards.
    """
    n, days = values.shape
    sums = np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))
    squares = np.pad(np.cumsum(values ** 2, axis=1), ((0, 0), (1, 0)))
    cost, cuts = np.zeros((n, days + 1)), np.zeros((n, days + 1), dtype=np.int64)
    cost[:, 0], cuts[:, 0] = -penalty, -1  # the first stretch needs no cut
    last = np.zeros((n, days + 1), dtype=np.int64)
    each = np.arange(n)
    for end in range(1, days + 1):
        start = np.arange(end)
        apart = squares[:, end:end + 1] - squares[:, :end] - (sums[:, end:end + 1] - sums[:, :end]) ** 2 / (end - start)
        total = cost[:, :end] + penalty + apart
        good = total < total.min(axis=1, keepdims=True) + EQUAL
        last[:, end] = np.argmin(np.where(good, cuts[:, :end], days + 1), axis=1)
        cost[:, end] = total[each, last[:, end]]
        cuts[:, end] = cuts[each, last[:, end]] + 1
    found = np.zeros((n, days), dtype=bool)
    at = np.full(n, days)
    while at.any():
        at = last[each, at]
        found[each[at > 0], at[at > 0]] = True
    return found


def demand_shifts(volume: DataFrame, first: _dt.date, last: _dt.date, penalty: float = 3.0) -> DataFrame:
    """Days on which the level of a query's daily rows changed, with the mean rows before and after.

    ``volume`` holds ``dt, queryid, rows``; days without a row count as 0.  Levels are found on square
    roots, whose spread is about the same for rare and frequent queries.  One task handles a
    query's days, never its log records.
    """
    days = (last - first).days + 1
    series = volume.groupBy("queryid").agg(
        F.collect_list(F.datediff("dt", F.lit(first))).alias("at"), F.collect_list("rows").alias("rows"))

    def cut(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                rows = np.zeros((part.num_rows, days))
                query = np.repeat(np.arange(part.num_rows), part["at"].value_lengths().to_numpy())
                rows[query, part["at"].flatten().to_numpy()] = part["rows"].flatten().to_numpy()
                of, day = np.nonzero(best_cuts(np.sqrt(rows), penalty))
                begins = np.where(np.append(-1, of[:-1]) == of, np.append(0, day[:-1]), 0) if len(of) else day
                ends = np.where(np.append(of[1:], -1) == of, np.append(day[1:], days), days) if len(of) else day
                total = np.pad(np.cumsum(rows, axis=1), ((0, 0), (1, 0)))
                yield pa.RecordBatch.from_arrays(
                    [part["queryid"].take(pa.array(of)), pa.array(day, pa.int32()),
                     pa.array((total[of, day] - total[of, begins]) / (day - begins)),
                     pa.array((total[of, ends] - total[of, day]) / (ends - day))], ["queryid", "at", "before", "after"])

    return series.mapInArrow(cut, "queryid int, at int, before double, after double").select(
        "queryid", F.date_add(F.lit(first), F.col("at")).alias("day"), "before", "after")
