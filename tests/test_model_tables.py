"""User features stored by ``uid`` and the saved scaling of counters."""

from __future__ import annotations

from songsift.jobs import model_tables


def test_stored_user_features_are_not_shuffled(spark, small_root, scratch_dir):
    table = model_tables.store_user_features(spark, small_root, f"{scratch_dir}/users")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        tables = model_tables.training_tables_by_end_date(spark, small_root, user_features=table)
        plan = tables._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if table in line)
    assert "Bucketed: true" in lines[at]
    depth = lambda i: len(lines[i]) - len(lines[i].lstrip(" :+-*"))
    parents = []
    for i in range(at, -1, -1):
        if depth(i) < depth(at):
            parents.append(lines[i])
            at = i
    up_to_join = parents[:next(i for i, line in enumerate(parents) if "Join" in line)]
    assert not any("Exchange" in line for line in up_to_join)
    one = model_tables.training_tables_by_end_date(spark, small_root, "2024-03-27", "2024-03-27", user_features=table)
    assert one.exceptAll(tables.where("end_date = '2024-03-27'")).count() == 0


def test_scaling_is_saved(spark, small_root, scratch_dir):
    rows = model_tables.model_input_table(spark, small_root, scaling=f"{scratch_dir}/scaling")
    saved = {r.counter: (r.mean, r.deviation) for r in spark.read.parquet(f"{scratch_dir}/scaling").collect()}
    assert len(saved) == 8
    mean, deviation = rows.where("split = 'train' AND has_query = 1").selectExpr("avg(total)", "stddev_pop(total)").first()
    assert abs(mean) < 1e-9 and abs(deviation - 1) < 1e-9
