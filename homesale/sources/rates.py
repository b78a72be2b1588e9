"""The weekly 30-year fixed mortgage-rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesale.functions.text import null_if_missing, to_double

# A date-only ISO calendar date.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_weekly_rates(raw: DataFrame) -> DataFrame:
    """Take the first column as the date and the second as the rate, whatever their names.

    Rows with an invalid date or a rate that is not a plain decimal literal ('.' marks an
    unpublished week) are dropped. Columns: ``date timestamp_ntz, rate_30yr_fixed double``.
    """
    if len(raw.columns) < 2:
        raise ValueError("the rate series needs a date column and a rate column")
    date_text = null_if_missing(F.col(raw.columns[0]).cast("string"))
    date = F.when(date_text.rlike(ISO_DAY_PATTERN), date_text.try_cast("timestamp_ntz"))
    rate = to_double(F.col(raw.columns[1]).cast("string"))
    return (raw.select(date.alias("date"), rate.alias("rate_30yr_fixed"))
            .where(F.col("date").isNotNull() & F.col("rate_30yr_fixed").isNotNull()))
