"""Column expressions built only from Spark's built-in functions, so they run
inside the JVM and whole-stage code generation where Spark allows it."""

from songsift.functions.clients import classify_client
from songsift.functions.codes import normalize_code
from songsift.functions.queryid import query_id

__all__ = ["classify_client", "normalize_code", "query_id"
           ]
