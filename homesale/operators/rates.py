"""Monthly mortgage rates and their attachment to listings and sales.

The monthly table has one row per calendar month of the series, so it is small and bounded by
the series' span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesale.functions.dates import month_key_sql
from homesale.functions.text import ident, to_timestamp_iso_sql
from homesale.operators import sqlframe


class RateCoverageError(ValueError):
    """Raised when rows are left without a monthly rate; nothing is published."""

    def __init__(self, dataset: str, coverage: dict, unmatched: list[tuple]):
        self.coverage, self.unmatched = coverage, unmatched
        months = ", ".join(f"{m if m is not None else 'NULL'}: {n}" for m, n in unmatched)
        super().__init__(
            f"{dataset}: {coverage['missing_rates']} of {coverage['total_rows']} rows have no "
            f"mortgage rate ({coverage['missing_dates']} with a missing or invalid date); "
            f"unmatched months: {months}; output was not saved")


def monthly_rates(weekly: DataFrame) -> DataFrame:
    """Plain mean of each month's weekly rates, rounded half to even to 3 decimals.

    The mean is summed in exact decimal arithmetic and taken as the nearest double, so it does
    not depend on the order in which partitions are summed; it is then rounded like every other
    reported value (scaled, half to even).
    """
    return sqlframe.run("""
        SELECT substr(CAST(date AS STRING), 1, 7) AS year_month,
               rint(CAST(avg(CAST(rate_30yr_fixed AS DECIMAL(20,8))) AS DOUBLE) * 1000.0) / 1000.0
                 AS rate_30yr_fixed
        FROM {weekly} GROUP BY 1""", weekly=weekly)


def attach_monthly_rate(df: DataFrame, rates: DataFrame, date_column: str) -> DataFrame:
    """Coerce ``date_column`` to a timestamp, key it by month and left-join the month's rate.

    One output row per input row: the rate table has one row per month. Spark sees from its size
    that it can be broadcast, so the rows are not shuffled for the join.
    """
    items = [f"{to_timestamp_iso_sql('d.' + ident(c))} AS {ident(c)}" if c == date_column
             else f"d.{ident(c)}" for c in df.columns]
    return sqlframe.run(f"""
        SELECT k.*, r.rate_30yr_fixed
        FROM (SELECT *, {month_key_sql(ident(date_column))} AS year_month
              FROM (SELECT {', '.join(items)} FROM {{rows}} d)) k
        LEFT JOIN {{rates}} r ON k.year_month = r.year_month""", rows=df, rates=rates)


def rate_coverage(enriched: DataFrame, date_column: str) -> DataFrame:
    """One row: total rows, rows with a missing or invalid date and rows without a rate."""
    return sqlframe.aggregate(enriched, [
        "count(1) AS total_rows", f"count_if({ident(date_column)} IS NULL) AS missing_dates",
        "count_if(rate_30yr_fixed IS NULL) AS missing_rates"])


def unmatched_months(enriched: DataFrame) -> DataFrame:
    """Rows without a rate per month; rows with no date form the null month."""
    return (enriched.where("rate_30yr_fixed IS NULL")
            .groupBy("year_month").agg(F.count(F.lit(1)).alias("unmatched_rows")))


def check_rate_coverage(enriched: DataFrame, date_column: str, dataset: str) -> dict:
    """Raise :class:`RateCoverageError` unless every row has a rate; return the counts."""
    coverage = rate_coverage(enriched, date_column).first().asDict()
    if coverage["missing_rates"]:
        rows = unmatched_months(enriched).orderBy(F.col("year_month").asc_nulls_first()).collect()
        raise RateCoverageError(dataset, coverage, [(r[0], r[1]) for r in rows])
    return coverage
