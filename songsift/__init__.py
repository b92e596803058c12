"""songsift: feature engineering for personalised music search on Spark.

The package turns search-action logs, user line files and catalogue
snapshots into training tables and reports.  Everything is written as
DataFrame transformations over built-in Spark expressions so that
Catalyst plans the work and it scales out across a cluster.

Layout:

* ``sources``   readers and writers (Parquet, JSON, CSV, tab-separated lines,
  day windows, atomic publication)
* ``functions`` column expressions (query id hash, platform rules, gender
  codes, taste vectors)
* ``operators`` reusable relational building blocks (validity filters,
  top-1 per group, cohort joins, ...)
* ``plans``     the feature and report computations, DataFrame in, DataFrame out
* ``jobs``      the same computations bound to a table folder, plus the
  writers that publish their outputs
* ``streaming`` Structured Streaming versions of the ingest and feature jobs
"""

__version__ = "0.1.0"
