"""Reusable DataFrame operators: dense keys, latest row per key, calendar, lookups, duplicates, ranks, runs, medians."""

from vitrine.operators.calendar import date_series
from vitrine.operators.keys import add_surrogate_key, competition_rank
from vitrine.operators.lookups import broadcast_if_small, left_lookup
from vitrine.operators.medians import median_per_key
from vitrine.operators.rows import flag_duplicates, latest_per_key
from vitrine.operators.runs import number_runs

__all__ = [
    "add_surrogate_key",
    "broadcast_if_small",
    "competition_rank",
    "date_series",
    "flag_duplicates",
    "latest_per_key",
    "left_lookup",
    "median_per_key",
    "number_runs",
]
