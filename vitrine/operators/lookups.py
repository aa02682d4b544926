"""Lookups against small reference tables, broadcast only after their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every task; larger ones are shuffle-joined.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``row_limit`` rows, else leave the choice to AQE.

    Counting stops early: only ``row_limit + 1`` rows are ever looked at.
    """
    small = df.limit(row_limit + 1).count() <= row_limit
    return F.broadcast(df) if small else df


def left_lookup(df: DataFrame, lookup: DataFrame, on: str | list[str]) -> DataFrame:
    """Left outer join that keeps unmatched rows; NULL keys never match."""
    return df.join(broadcast_if_small(lookup), on, "left")
