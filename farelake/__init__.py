"""farelake: monthly trip-file analytics on Spark.

The package loads monthly trip files exactly once, labels every bad row
with a single rejection reason, deduplicates the valid trips, builds a
star schema (one fact, five dimensions) and three marts, and guards each
month with quality gates.  Everything is expressed with DataFrames so that
Catalyst plans the scans, joins and aggregates.
"""

from farelake.config import RunConfig

__all__ = ["RunConfig"]
