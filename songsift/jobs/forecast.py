"""Forecasts of search demand over the tables of a folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songsift.plans import forecast, log_reports
from songsift.session import scratch_path
from songsift.sources.sinks import write_parquet
from songsift.sources.tables import read_action_log

DEFAULT_LAST_DAY = "2024-03-24"


def _volume(spark: SparkSession, root: str, first: _dt.date | None, last: _dt.date) -> DataFrame:
    """Daily volumes of ``first`` to ``last``, written once, as the model and the forecast both read them."""
    logs = read_action_log(spark, root).where(F.col("dt") <= F.lit(last))
    if first:
        logs = logs.where(F.col("dt") >= F.lit(first))
    path = scratch_path(spark, "daily-volume")
    write_parquet(log_reports.daily_query_volume(logs).select("dt", "queryid", "rows"), path)
    return spark.read.parquet(path)


def query_demand_forecast(spark: SparkSession, root: str, last_day: str = DEFAULT_LAST_DAY, horizon: int = 7,
                          model_path: str | None = None) -> DataFrame:
    """Daily searches to expect of each query in the ``horizon`` days after ``last_day``.

    Later log days are not read.  With ``model_path`` the look-back learned per level of volume is kept there.
    """
    last = _dt.date.fromisoformat(str(last_day))
    volume = _volume(spark, root, None, last)
    path = model_path or scratch_path(spark, "look-backs")
    write_parquet(forecast.fit_look_backs(volume, last), path)
    return forecast.forecast_demand(volume, last, horizon, spark.read.parquet(path))


def run_query_demand_forecast(spark: SparkSession, root: str, output: str, model_path: str,
                              last_day: str = DEFAULT_LAST_DAY, horizon: int = 7) -> dict[str, float]:
    """Write the forecast and its model; return its summed absolute error beside that of the plain forecast.

    The plain forecast repeats each query's median of the last seven days.  Both are compared with the log
    of the forecast days, so the figures mean something only once that log has arrived.
    """
    last = _dt.date.fromisoformat(str(last_day))
    write_parquet(query_demand_forecast(spark, root, last_day, horizon, model_path), output)
    came = _volume(spark, root, last + _dt.timedelta(days=1), last + _dt.timedelta(days=int(horizon)))
    plain = forecast.forecast_demand(_volume(spark, root, None, last), last, horizon, None)
    return {"error": forecast.forecast_error(spark.read.parquet(output), came).first()["error"] or 0.0,
            "plain_error": forecast.forecast_error(plain, came).first()["error"] or 0.0}
