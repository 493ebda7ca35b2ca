"""Scalar column helpers.

All of them are compositions of ``pyspark.sql.functions`` so they stay
inside whole-stage code generation.  Time helpers never depend on the
session time zone: instants are turned into wall-clock values through
epoch arithmetic on ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from acqlens.config import CAMPAIGN_ID_PREFIXES, MONEY, RATIO

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, tabs included.

    ``F.trim`` only strips the space character, so the ids' tabs would
    survive it.
    """
    return F.regexp_replace(F.regexp_replace(_col(c), r"(?U)^\s+", ""), r"(?U)\s+$", "")


def clean_campaign_id(c: Column | str, prefixes: Sequence[str] = CAMPAIGN_ID_PREFIXES) -> Column:
    """Normalise a raw event campaign id to the ad platform's id.

    In order: strip white space, drop one leading platform prefix
    (case-sensitive), drop one trailing ``.0`` left by a float round trip,
    and turn an empty result into NULL (organic).  NULL stays NULL.
    """
    alternatives = "|".join(p.replace(".", r"\.") for p in prefixes)
    cleaned = strip_whitespace(c)
    cleaned = F.regexp_replace(cleaned, f"^({alternatives})", "")
    cleaned = F.regexp_replace(cleaned, r"\.0$", "")
    return F.nullif(cleaned, F.lit(""))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def to_local(ts: Column | str, tz: str) -> Column:
    """The wall-clock time of a UTC instant in zone ``tz``, following DST."""
    shifted = F.from_utc_timestamp(_col(ts), tz)
    return F.timestamp_add("MICROSECOND", F.unix_micros(shifted), F.expr(_EPOCH_NTZ))


def local_date(ts: Column | str, tz: str) -> Column:
    """The calendar day of a UTC instant in zone ``tz``."""
    return F.to_date(to_local(ts, tz))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(utc_wall_clock(ts))


def date_start_utc(d: Column | str) -> Column:
    """Midnight UTC of a calendar day, as an instant."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("bigint") * F.lit(86400))


def hour_start_utc(ts: Column | str) -> Column:
    """Start of the UTC hour that holds an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def from_micros(c: Column | str) -> Column:
    """Millionths of a currency unit to a money amount, exactly."""
    return (_col(c).cast("decimal(38,9)") / F.lit(1_000_000)).cast(MONEY)


def money(c: Column | str) -> Column:
    """Cast to the money type, rounding half away from zero to 9 places."""
    return F.round(_col(c), 9).cast(MONEY)


def round_ratio(c: Column | str) -> Column:
    """Round a ratio half away from zero to 9 places."""
    return F.round(_col(c), 9).cast(RATIO)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded to 9 places; NULL when ``den`` is 0 or NULL."""
    return round_ratio(F.try_divide(_col(num), F.nullif(_col(den), F.lit(0))))


def merge_lineage(a: Column | str, b: Column | str) -> Column:
    """``a|b``, or ``a`` alone when ``b`` is NULL (NULL when ``a`` is NULL)."""
    return F.concat(_col(a), F.coalesce(F.concat(F.lit("|"), _col(b)), F.lit("")))
