"""Reports over the user line tables: platform rules, gender codes, taste tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songsift.jobs.sqltext import line_fields_sql, tag_vectors_sql
from songsift.schemas import TAG_VOCABULARY
from songsift.jobs.training import CLIENT_CLASS_SQL
from songsift.plans import users
from songsift.sources.tables import read_table


def client_case_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Client lines classified differently with and without case folding."""
    return users.client_case_disagreement(read_table(spark, root, "client_lines"))


def user_client_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Users whose client lines disagree on the platform."""
    return users.user_client_conflicts(read_table(spark, root, "client_lines"))


def profile_gender_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Profile lines and users per raw gender field."""
    return users.profile_gender_distribution(read_table(spark, root, "profile_lines"))


def user_top_tags(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The strongest taste tags of each user tag line."""
    return users.user_top_tags(read_table(spark, root, "user_tag_lines"), n)


_F = line_fields_sql()

CLIENT_CASE_DISAGREEMENT_SQL = f"""
SELECT uid, strict, folded FROM (
  SELECT a[1] AS uid, {CLIENT_CLASS_SQL.format(lst='a[2]')} AS strict,
         {CLIENT_CLASS_SQL.format(lst='lower(a[2])')} AS folded
  FROM (SELECT {_F} AS a FROM client_lines) WHERE len(a) >= 2)
WHERE strict <> folded
"""

USER_CLIENT_CONFLICTS_SQL = f"""
SELECT uid, count(*) AS lines, list_sort(list_distinct(list(client))) AS classes FROM (
  SELECT a[1] AS uid, {CLIENT_CLASS_SQL.format(lst='lower(a[2])')} AS client
  FROM (SELECT {_F} AS a FROM client_lines) WHERE len(a) >= 2)
GROUP BY uid HAVING count(DISTINCT client) >= 2
"""

PROFILE_GENDER_DISTRIBUTION_SQL = f"""
SELECT a[3] AS raw, CASE WHEN a[3] IN ('0', '1', '2') THEN a[3] ELSE '0' END AS gender,
       count(*) AS n_lines, count(DISTINCT a[1]) AS n_users
FROM (SELECT {_F} AS a FROM profile_lines) WHERE len(a) >= 3 GROUP BY ALL
"""

_UNPIVOT = " UNION ALL ".join(
    f"SELECT line_no, uid, {i} AS pos, '{t}' AS tag, \"{t}\" AS score FROM v"
    for i, t in enumerate(TAG_VOCABULARY))

USER_TOP_TAGS_SQL = f"""
WITH v AS ({tag_vectors_sql('user_tag_lines', 'uid')}),
u AS ({_UNPIVOT}),
r AS (SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY score DESC, pos) AS rank
      FROM u WHERE score > 0)
SELECT uid, CAST(rank AS INTEGER) AS rank, tag, score FROM r WHERE rank <= 3
"""
