"""Reusable relational building blocks: projections and filters, joins,
aggregations, per-group selection and whole-table feature transforms."""

from songsift.operators.features import assign_query_ids, classify_clients, densify_tags, normalize_codes
from songsift.operators.relational import *
from songsift.operators.relational import __all__ as _relational

__all__ = [*_relational, "assign_query_ids", "classify_clients", "densify_tags", "normalize_codes"]
