"""Column names, input schemas and the tag vocabulary shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight per-record action counters of the search log, in output order.
METRICS: tuple[str, ...] = (
    "total", "click", "ps_count", "add", "download", "like", "ppdown", "pplike",
)

ANTTYPES_TYPE = T.StructType([T.StructField(m, T.DoubleType(), True) for m in METRICS])

ACTION_LOG_SCHEMA = T.StructType([
    T.StructField("dt", T.DateType(), True),
    T.StructField("id", T.LongType(), True),
    T.StructField("q", T.StringType(), True),
    T.StructField("anttypes", ANTTYPES_TYPE, True),
    T.StructField("arrived_at", T.TimestampType(), True),
])

ARTIST_FIELDS_TYPE = T.StructType([
    T.StructField("ID", T.LongType(), True),
    T.StructField("Name", T.StringType(), True),
    T.StructField("AliasKeyword", T.StringType(), True),
    T.StructField("Valid", T.LongType(), True),
])

ARTIST_FEED_SCHEMA = T.StructType([
    T.StructField("op", T.StringType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("dataFields", ARTIST_FIELDS_TYPE, True),
])

LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

# The status code that marks a catalogue row or feed record as valid.
VALID_STATUS = 99

# Taste tag vocabulary: names of the form <genre>_<code>.  Their order is the
# column order of every taste vector.
TAG_VOCABULARY: tuple[str, ...] = (
    "摇滚_7", "民谣_7", "说唱_7", "轻音乐_7", "古风_7", "影视原声_7",
    "轻音乐_8", "ACG_8", "影视原声_8",
    "民谣_16", "轻音乐_16", "影视原声_16",
    "摇滚_96", "民谣_96", "电子_96", "说唱_96", "轻音乐_96", "爵士_96", "影视原声_96",
    "乡村_96", "R&B/Soul_96", "金属_96", "朋克_96", "雷鬼_96", "拉丁_96",
    "摇滚_1073741824", "民谣_1073741824", "电子_1073741824", "说唱_1073741824",
    "轻音乐_1073741824", "爵士_1073741824", "影视原声_1073741824", "乡村_1073741824",
    "R&B/Soul_1073741824", "金属_1073741824", "朋克_1073741824", "雷鬼_1073741824",
    "拉丁_1073741824",
)

# Mobile platforms recognised in client lists, in matching priority order
# (the first list entry that starts with one of them decides).
CLIENT_PLATFORMS: tuple[str, ...] = ("iphone", "android")
OTHER_CLIENT = "other"

# Gender codes kept as written; anything else becomes the unknown code.
GENDER_CODES: tuple[str, ...] = ("0", "1", "2")
UNKNOWN_GENDER = "0"

QUERY_FEATURE_COLUMNS: tuple[str, ...] = (
    "id", "q", *METRICS, "queryid", "rank", "rank_by_queryid",
)
TRAINING_COLUMNS: tuple[str, ...] = (
    "uid", "queryid", "label", "client", "gender", *METRICS,
)
