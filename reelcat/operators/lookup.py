"""Joins against small lookup tables, broadcast only after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def lookup_side(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it has at most ``max_rows`` rows.

    Larger tables are returned unmarked, so the join falls back to a shuffle
    join that adaptive execution can still convert or split at run time.
    """
    # The files read are part of the key: a rewritten table has new file names.
    key = (lookup.semanticHash(), tuple(sorted(lookup.inputFiles())), max_rows)
    rows = _ROW_COUNTS.get(key)
    if rows is None:
        rows = lookup.limit(max_rows + 1).count()
        _ROW_COUNTS[key] = rows
    return F.broadcast(lookup) if rows <= max_rows else lookup


# Row counts of lookup plans already checked in this process, by plan hash.
_ROW_COUNTS: dict = {}
