"""Mobile platform of a client list ``name:weight,name:weight,...``.

The first entry, by position, that begins with one of the platform names
decides; weights are ignored and nothing is trimmed, so ``androidtv`` is
android and `` iphone`` (leading blank) matches nothing.  One anchored
regular expression finds that entry without splitting the list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from songsift.schemas import CLIENT_PLATFORMS, OTHER_CLIENT


def _quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def classify_client(list_col: Column | str, platforms: tuple[str, ...] = CLIENT_PLATFORMS,
                    default: str = OTHER_CLIENT, ignore_case: bool = False) -> Column:
    """Platform named by the first matching entry of ``list_col``, else ``default``.

    With ``ignore_case`` the list is lower-cased before matching.  A null list
    gives ``default``.
    """
    col = F.col(list_col) if isinstance(list_col, str) else list_col
    if ignore_case:
        col = F.lower(col)
    pattern = "(?:^|,)(" + "|".join(_quote(p) for p in platforms) + ")"
    hit = F.regexp_extract(col, pattern, 1)
    return F.coalesce(F.nullif(hit, F.lit("")), F.lit(default))
