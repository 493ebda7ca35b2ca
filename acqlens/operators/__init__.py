"""Reusable DataFrame operators: deduplication, joins and checks."""
from acqlens.operators.dedup import keep_earliest, keep_latest, newest_as_of
from acqlens.operators.joins import bag_difference, join_on, reconcile, skew_safe_join

__all__ = [
    "bag_difference",
    "keep_earliest",
    "join_on",
    "keep_latest",
    "newest_as_of",
    "reconcile",
    "skew_safe_join",
]
