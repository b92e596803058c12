"""Albums that were entered twice under variant names.

Two entries are compared field by field.  A field that agrees counts by how much likelier it agrees for one
album entered twice than for two albums met by chance.  Chance is known from how often each value occurs in
the catalogue; how often true duplicates agree is estimated from the catalogue by expectation-maximisation,
so no known duplicates are needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songsift.plans.catalog import MILLIS_PER_DAY
from songsift.session import scratch_path

DAYS_APART = 2
# How two entries can compare in each field, best first.  A field that one of them lacks is passed over.
LEVELS = {
    "name": ("equal", "last character missing", "different"),
    "artist": ("equal", "different"),
    "day": ("equal", "1 apart", "2 apart"),
    "score": ("equal", "different"),
    "fee": ("equal", "different"),
}
WEIGHTS_SCHEMA = "field string, agreement string, duplicates double, chance double, weight double"


@dataclass(frozen=True)
class Duplicates:
    """``pairs``: ``entry, other, score``.  ``weights``: what each kind of agreement in each field counts."""

    pairs: DataFrame
    weights: DataFrame


def _plain(text: str) -> Column:
    return F.upper(F.regexp_replace(text, r"\s+", ""))


def _cut(name: str) -> Column:
    return F.expr(f"substring({name}, 1, length({name}) - 1)")


def comparable(entries: DataFrame) -> DataFrame:
    """Entries with texts in capitals without blanks, and the day of release."""
    return entries.select(
        "entry", _plain("name").alias("name"), F.col("artistid"), _plain("artistname").alias("artistname"),
        F.floor(F.col("publishtime") / F.lit(MILLIS_PER_DAY)).cast("int").alias("day"), "score", "fee")


def _keys(kind: Column | str, names: list[Column], artists: list[Column]) -> list[Column]:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return [F.struct(kind.alias("kind"), name.alias("name"), artist.alias("artist")) for name in names for artist in artists]


def candidate_pairs(entries: DataFrame) -> DataFrame:
    """Pairs released at most ``DAYS_APART`` days apart with one artist and one name, but for a last character.

    An artist is the same if its id or its name is.  If one entry has no name, or neither id nor name of its
    artist, the other of the two suffices.  Every key holds the day, and nearly all hold name and artist, so
    neither an artist nor a title that a third of the catalogue carries meets itself.  Each pair comes once,
    with the level of each field (null where one entry lacks it).
    """
    none = F.lit("")
    names = [F.concat(F.lit("="), "name"), F.concat(F.lit("="), _cut("name"))]
    artists = [F.concat(F.lit("id"), F.col("artistid").cast("string")), F.concat(F.lit("name"), "artistname")]
    nameless, unsigned = F.col("name").isNull(), F.col("artistid").isNull() & F.col("artistname").isNull()

    def side(own: str, other: str) -> Column:
        # A key of kind "first" joins a first entry that lacks the field to any second one, and "second" vice versa.
        return F.array(*_keys("both", names, artists), *_keys(F.when(nameless, own), [none], artists),
                       *_keys(other, [none], artists), *_keys(F.when(unsigned, own), names, [none]), *_keys(other, names, [none]))

    def keyed(own: str, other: str, label: str) -> DataFrame:
        fields = F.struct("entry", "name", "artistid", "artistname", "day", "score", "fee")
        whole = F.filter(side(own, other), lambda k: k["kind"].isNotNull() & k["name"].isNotNull() & k["artist"].isNotNull())
        return entries.where("day IS NOT NULL").select(fields.alias(label), F.explode(F.array_distinct(whole)).alias("key"))

    first = keyed("first", "second", "a").withColumn("day", F.explode(F.sequence("a.day", F.col("a.day") + DAYS_APART)))
    second = keyed("second", "first", "b").withColumn("day", F.col("b.day"))
    # Of two entries on one day the smaller label comes first; otherwise the earlier one does.
    met = first.join(second, ["key", "day"]).where("a.day < b.day OR a.entry < b.entry")
    equal = lambda field: F.when(F.col(f"a.{field}") == F.col(f"b.{field}"), 0).when(
        F.col(f"a.{field}").isNotNull() & F.col(f"b.{field}").isNotNull(), 1)
    name = F.when(F.col("a.name") == F.col("b.name"), 0).when(
        (_cut("a.name") == F.col("b.name")) | (F.col("a.name") == _cut("b.name")), 1).when(
        F.col("a.name").isNotNull() & F.col("b.name").isNotNull(), 2)
    return met.select(
        F.least("a.entry", "b.entry").alias("entry"), F.greatest("a.entry", "b.entry").alias("other"), name.alias("name"),
        F.least(equal("artistid"), equal("artistname")).alias("artist"),
        (F.col("b.day") - F.col("a.day")).alias("day"), equal("score").alias("score"), equal("fee").alias("fee"),
    ).dropDuplicates(["entry", "other"])


def chance_agreement(entries: DataFrame) -> dict[str, list[float]]:
    """How often two entries met by chance reach each level of each field, from the counts of all values."""
    def same(field: str) -> float:
        n = entries.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).cast("double").alias("n"))
        found = n.agg(F.sum(F.col("n") * (F.col("n") - 1)), F.sum("n")).first()
        return found[0] / (found[1] * max(found[1] - 1, 1)) if found[1] else 0.0

    whole = entries.where("name IS NOT NULL").select(F.col("name").alias("value"), F.lit(1.0).alias("whole"), F.lit(0.0).alias("cut"))
    cut = entries.where("name <> ''").select(_cut("name").alias("value"), F.lit(0.0).alias("whole"), F.lit(1.0).alias("cut"))
    names = whole.union(cut).groupBy("value").agg(F.sum("whole").alias("whole"), F.sum("cut").alias("cut")).agg(
        F.sum(F.col("whole") * F.col("cut")), F.sum("whole")).first()
    shorter = 2 * names[0] / names[1] ** 2 if names[1] else 0.0
    days = entries.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("n"))
    near = []
    for apart in range(1, DAYS_APART + 1):
        moved = days.select((F.col("day") + apart).alias("day"), F.col("n").alias("m"))
        near.append(2 * (days.join(moved, "day").agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0.0))
    total = days.agg(F.sum("n")).first()[0] or 1.0
    name, artist, score, fee = same("name"), max(same("artistid"), same("artistname")), same("score"), same("fee")
    return {"name": [name, shorter, 1 - name - shorter], "artist": [artist, 1 - artist],
            "day": [same("day"), *[n / total ** 2 for n in near]], "score": [score, 1 - score], "fee": [fee, 1 - fee]}


def learn_weights(counts: np.ndarray, levels: np.ndarray, chance: list[np.ndarray], all_pairs: float,
                  rounds: int = 200) -> tuple[list[np.ndarray], np.ndarray]:
    """How often duplicates reach each level of each field, and the probability that each pattern is a duplicate.

    ``levels`` has a row per pattern of levels (-1: passed over) and ``counts`` its number of pairs.  Pairs
    that share no key are taken as met by chance, so what chance explains isn't mistaken for duplicates.
    """
    agree = [np.append(np.full(len(c) - 1, 0.9 / (len(c) - 1)), 0.1) for c in chance]
    share = min(0.5, counts.sum() / all_pairs)
    sure = np.zeros(len(counts))
    by_chance = np.prod([np.where(levels[:, f] < 0, 1.0, c[levels[:, f]]) for f, c in enumerate(chance)], axis=0)
    for _ in range(rounds):
        as_twin = np.prod([np.where(levels[:, f] < 0, 1.0, a[levels[:, f]]) for f, a in enumerate(agree)], axis=0)
        sure = share * as_twin / (share * as_twin + (1 - share) * by_chance)
        found = counts * sure
        share = min(0.5, max(found.sum(), 0.5) / all_pairs)
        for f, a in enumerate(agree):
            at = np.bincount(levels[levels[:, f] >= 0, f], weights=found[levels[:, f] >= 0], minlength=len(a)) + 0.1
            agree[f] = at / at.sum()
    return agree, sure


def duplicate_albums(spark: SparkSession, entries: DataFrame, least: float = 0.5) -> Duplicates:
    """Pairs of catalogue entries that are probably the same album, with that probability as ``score``.

    ``entries`` has a unique text ``entry`` beside the columns of the album table.  Only releases at most two
    days apart are compared.  Labels serve to name pairs and play no part in judging them.
    """
    path = scratch_path(spark, "album-entries")
    comparable(entries).write.parquet(f"{path}/entries")
    plain = spark.read.parquet(f"{path}/entries")
    candidate_pairs(plain).write.parquet(f"{path}/candidates")
    candidates = spark.read.parquet(f"{path}/candidates")
    n = plain.count()
    chance = {f: np.maximum(c, 1 / max(n, 2) ** 2) for f, c in chance_agreement(plain).items()}
    # At most a few hundred different patterns, however many pairs there are.
    patterns = candidates.groupBy(*LEVELS).count().collect()
    levels = np.array([[-1 if r[f] is None else r[f] for f in LEVELS] for r in patterns], dtype=int).reshape(-1, len(LEVELS))
    counts = np.array([r["count"] for r in patterns], dtype=float)
    agree, sure = learn_weights(counts, levels, list(chance.values()), max(n * (n - 1) / 2, 1))
    weights = [(field, text, float(a), float(c), float(np.log2(a / c))) for (field, texts), of, by in
               zip(LEVELS.items(), agree, chance.values()) for text, a, c in zip(texts, of, by)]
    judged = spark.createDataFrame([(*map(int, row), float(s)) for row, s in zip(levels, sure) if s >= least],
                                   ", ".join(f"_{f} int" for f in LEVELS) + ", _sure double")
    alike = [F.coalesce(F.col(f), F.lit(-1)) == F.col(f"_{f}") for f in LEVELS]
    pairs = candidates.join(F.broadcast(judged), alike).select("entry", "other", F.col("_sure").alias("score"))
    return Duplicates(pairs, spark.createDataFrame(weights, WEIGHTS_SCHEMA))
