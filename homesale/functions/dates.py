"""Calendar expressions over timestamp_ntz values, the same in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key_sql(x: str) -> str:
    """'YYYY-MM' of a timestamp, the join key for monthly rates.

    The text of a zone-free timestamp is the same everywhere, whereas ``date_format`` goes
    through the session's zone.
    """
    return f"substr(CAST({x} AS STRING), 1, 7)"


def month_key(c: Column) -> Column:
    return F.substr(c.cast("string"), F.lit(1), F.lit(7))


def floor_days_sql(start: str, end: str) -> str:
    """Elapsed time floored to whole days: -6 hours is -1, 23:00 to 01:00 next day is 0."""
    days = f"extract(DAY FROM {end} - {start})"
    return (f"CAST({days} - CASE WHEN {end} - {start} < make_dt_interval({days}) THEN 1 ELSE 0 END "
            "AS BIGINT)")
