"""Jobs that publish several outputs together: the training table built from
raw inputs, and the nightly refresh of every training-data output.

Outputs are written to a staging folder and renamed into place once
complete, so readers never see half-written data, and a rerun after a stop
skips outputs that are already complete.  Intermediate results are published
as Parquet and read back by the steps that use them, which cuts lineage and
keeps each step restartable on its own.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession

from songsift.jobs import search_log
from songsift.jobs.search_log import DEFAULT_DAYS, DEFAULT_END_DATE
from songsift.plans import training, users
from songsift.sources.sinks import SUCCESS_MARKER, FileSystem, beside, publish, replace_folder, write_parquet
from songsift.sources.tables import read_table

# Row counts of a finished run and the parameters it was made with.
REPORT = "_REPORT.json"


def training_table_from_raw(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                            days: int = DEFAULT_DAYS) -> DataFrame:
    """The typed training table computed straight from the log and line tables."""
    samples = training.training_samples(read_table(spark, root, "sample_lines")).rows
    clients = users.user_client_features(read_table(spark, root, "client_lines")).rows
    profiles = users.user_profile_features(read_table(spark, root, "profile_lines")).rows
    qf = search_log.query_action_features(spark, root, end_date, days, ordered=False)
    return training.samples_with_features(samples, clients, profiles, qf)


def _publish_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    publish(spark, lambda staging: write_parquet(df, staging), path)
    return spark.read.parquet(path)


def run_training_table_from_raw(spark: SparkSession, root: str, output: str,
                                end_date: str = DEFAULT_END_DATE,
                                days: int = DEFAULT_DAYS) -> dict[str, int]:
    """Write side outputs, quarantined lines and the training table under ``output``.

    A previous output is replaced as a whole once everything is written.  Returns
    the number of malformed lines per input.
    """
    out = beside(output, "staging")
    parsed = {
        "sample_lines": training.training_samples(read_table(spark, root, "sample_lines")),
        "client_lines": users.user_client_features(read_table(spark, root, "client_lines")),
        "profile_lines": users.user_profile_features(read_table(spark, root, "profile_lines")),
    }
    side = {"samples": "sample_lines", "clients": "client_lines", "profiles": "profile_lines"}
    tables = {name: _publish_parquet(spark, parsed[src].rows, f"{out}/{name}")
              for name, src in side.items()}
    rejects = {src: _publish_parquet(spark, p.rejects, f"{out}/quarantine/{src}")
               for src, p in parsed.items()}
    qf = _publish_parquet(spark, search_log.query_action_features(
        spark, root, end_date, days, ordered=False), f"{out}/query_features")
    table = training.samples_with_features(tables["samples"], tables["clients"],
                                           tables["profiles"], qf)
    _publish_parquet(spark, table, f"{out}/training")
    counts = {src: df.count() for src, df in rejects.items()}
    replace_folder(spark, out, output.rstrip("/"))
    return counts


def nightly_feature_refresh(spark: SparkSession, root: str, end_date: str = DEFAULT_END_DATE,
                            days: int = DEFAULT_DAYS) -> DataFrame:
    """The training table of one end date (the main output of the nightly run)."""
    return training_table_from_raw(spark, root, end_date, days)


def run_nightly_feature_refresh(spark: SparkSession, root: str, output: str,
                                end_date: str = DEFAULT_END_DATE,
                                days: int = DEFAULT_DAYS) -> dict[str, dict[str, int]]:
    """Run every training-data job for ``end_date`` into ``<output>/end_date=<day>/``.

    The outputs are built in a staging folder named for the parameters, where a
    run that was stopped goes on, and appear together by one rename.  A finished
    run with the same parameters is left as it is; one with other ``days`` is
    replaced.  Returns row counts per output and malformed-line counts per input.
    """
    day = _dt.date.fromisoformat(str(end_date)).isoformat()
    final = f"{output.rstrip('/')}/end_date={day}"
    fs = FileSystem(spark, final)
    if fs.exists(f"{final}/{REPORT}"):
        report = json.loads(fs.read_text(f"{final}/{REPORT}"))
        if report.pop("days") == int(days):
            return report
    base = beside(final, "staging", f"days-{int(days)}")
    lines = {t: read_table(spark, root, t) for t in
             ("sample_lines", "client_lines", "profile_lines", "user_tag_lines", "song_tag_lines")}
    parsed_samples = training.training_samples(lines["sample_lines"])
    parsed_clients = users.user_client_features(lines["client_lines"])
    parsed_profiles = users.user_profile_features(lines["profile_lines"])
    parsed_user_tags = users.tag_vectors(lines["user_tag_lines"], "uid")
    parsed_song_tags = users.tag_vectors(lines["song_tag_lines"], "song_id")
    folded = users.user_client_features(lines["client_lines"], ignore_case=True).rows

    outputs: dict[str, DataFrame] = {}
    outputs["query_action_features"] = _publish_parquet(
        spark, search_log.query_action_features(spark, root, day, days, ordered=False),
        f"{base}/query_action_features")
    outputs["training_samples"] = _publish_parquet(spark, parsed_samples.rows,
                                                   f"{base}/training_samples")
    outputs["user_client_features"] = _publish_parquet(spark, parsed_clients.rows,
                                                       f"{base}/user_client_features")
    outputs["user_profile_features"] = _publish_parquet(spark, parsed_profiles.rows,
                                                        f"{base}/user_profile_features")
    user_cohort = training.sample_user_cohort(lines["sample_lines"])
    query_cohort = training.sample_query_cohort(lines["sample_lines"])
    qf = outputs["query_action_features"]
    cohort_jobs = {
        "cohort_user_clients": training.cohort_user_clients(user_cohort, folded),
        "cohort_user_genders": training.cohort_user_genders(user_cohort,
                                                            outputs["user_profile_features"]),
        "cohort_user_tags": training.cohort_user_tags(user_cohort, parsed_user_tags.rows),
        "cohort_query_actions": training.cohort_query_actions(query_cohort, qf),
        "cohort_query_song_tags": training.cohort_query_song_tags(query_cohort, qf,
                                                                  parsed_song_tags.rows),
    }
    for name, df in cohort_jobs.items():
        outputs[name] = _publish_parquet(spark, df, f"{base}/{name}")
    outputs["samples_with_features"] = _publish_parquet(spark, training.samples_with_features(
        outputs["training_samples"], outputs["user_client_features"],
        outputs["user_profile_features"], qf), f"{base}/samples_with_features")
    malformed = {
        "sample_lines": parsed_samples.rejects, "client_lines": parsed_clients.rejects,
        "profile_lines": parsed_profiles.rejects, "user_tag_lines": parsed_user_tags.rejects,
        "song_tag_lines": parsed_song_tags.rejects,
    }
    for name, df in malformed.items():
        _publish_parquet(spark, df, f"{base}/quarantine/{name}")
    report = {
        "rows": {name: df.count() for name, df in outputs.items()},
        "malformed": {name: spark.read.parquet(f"{base}/quarantine/{name}").count()
                      for name in malformed},
    }
    fs.touch(f"{base}/{REPORT}", json.dumps({"days": int(days), **report}))
    fs.touch(f"{base}/{SUCCESS_MARKER}")
    replace_folder(spark, base, final)
    return report
