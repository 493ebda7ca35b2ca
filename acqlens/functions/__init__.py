"""Column expressions used across the models (all JVM-side built-ins)."""

from acqlens.functions.columns import (
    clean_campaign_id,
    date_start_utc,
    from_micros,
    hour_start_utc,
    local_date,
    merge_lineage,
    money,
    round_ratio,
    safe_ratio,
    strip_whitespace,
    to_local,
    utc_date,
    utc_wall_clock,
)

__all__ = [
    "clean_campaign_id",
    "date_start_utc",
    "from_micros",
    "hour_start_utc",
    "local_date",
    "merge_lineage",
    "money",
    "round_ratio",
    "safe_ratio",
    "strip_whitespace",
    "to_local",
    "utc_date",
    "utc_wall_clock",
]
