"""Jobs: the plans bound to a table folder.

Each query function takes ``(spark, root, **parameters)`` where ``root`` is a
folder holding the input tables as ``<name>.parquet``, and returns a lazy
DataFrame.  ``write_*`` / ``run_*`` functions additionally publish outputs.

Some modules carry DuckDB SQL stating the same results over the same tables
(constants ending in ``_SQL``); the tests compare the Spark jobs with them.
"""
