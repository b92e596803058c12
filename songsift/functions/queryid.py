"""The stable 31-bit query id.

The id of a query text is a BKDR string hash of its lower-cased form:
start from h = 0 and for every UTF-16 code unit u take
h = (h * 131 + u) mod 2^31.  Sample lines carry ids computed this way by
upstream systems, so the function must be bit-exact; Spark's own ``hash`` or
``xxhash64`` would silently break the sample-to-feature join.

The text is split into characters and folded over their code points with
``aggregate``; a character beyond U+FFFF counts as its two UTF-16 code units.  Reducing modulo 2^31 at each step in 64-bit arithmetic equals
32-bit wrap-around followed by clearing the sign bit, and never overflows.

The fold is a higher-order function, which runs outside whole-stage code
generation; callers apply it after aggregating to distinct texts so that it
runs once per text, not once per log record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MULTIPLIER = 131
MODULUS = 2 ** 31


def query_id(text: Column | str) -> Column:
    """31-bit query id of ``text`` (lower-cased first, no trimming); null stays null."""
    col = F.col(text) if isinstance(text, str) else text
    points = F.transform(F.split(F.lower(col), ""), F.ascii)

    def fold(h: Column, p: Column) -> Column:
        high, low = F.lit(0xD7C0) + F.shiftright(p, 10), F.lit(0xDC00) + p.bitwiseAND(0x3FF)
        return F.when(p < 0x10000, h * MULTIPLIER + p).otherwise((h * MULTIPLIER + high) * MULTIPLIER + low) % MODULUS

    folded = F.aggregate(points, F.lit(0).cast("bigint"), fold)
    return F.when(col.isNotNull(), folded.cast("int"))


def query_id_from_text(text: Column | str) -> Column:
    """The query id written as decimal text, as an int, or null.

    Only the canonical decimal form converts (``97``); ``007``, `` 97``,
    ``+97`` or text outside the int range give null, so joining on this key
    matches exactly the texts equal to the decimal form of an id.  Joining on
    the int lets a join reuse the id partitioning of the feature table.
    """
    col = F.col(text) if isinstance(text, str) else text
    as_int = col.try_cast("int")
    return F.when(as_int.cast("string") == col, as_int)


def query_id_py(text: str | None) -> int | None:
    """Plain-Python form of :func:`query_id` for checks on small inputs."""
    if text is None:
        return None
    h = 0
    data = text.lower().encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * MULTIPLIER + ((data[i] << 8) | data[i + 1])) % MODULUS
    return h
