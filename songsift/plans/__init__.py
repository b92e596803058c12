"""Feature and report computations: DataFrames in, DataFrames out.

Nothing here reads or writes storage; the ``jobs`` package binds these plans
to tables and outputs.
"""
