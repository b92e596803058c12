"""Normalisation of coded text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from songsift.schemas import GENDER_CODES, UNKNOWN_GENDER


def normalize_code(col: Column | str, allowed: tuple[str, ...] = GENDER_CODES,
                   default: str = UNKNOWN_GENDER) -> Column:
    """Keep the value when it is exactly one of ``allowed``, else ``default``.

    Matching is exact: ``01``, `` 1``, ``2 `` and the empty string all become
    ``default``, as does null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*allowed), c).otherwise(F.lit(default))
