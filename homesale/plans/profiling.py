"""Profiling: reports on the raw monthly sold files and a filtered, currency-cleaned copy.

The profile reads each month's chosen sold file (normal before _filled), before the exact
Residential filter of the ingest stage. It uses the normalised Residential test (outer white
space removed, lower case) and, for price, area and days on market only, currency cleaning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from homesale.functions.text import category_label
from homesale.operators import filters, profiling
from homesale.plans import sqltext as q
from homesale.plans.context import MarketData
from homesale.session import fresh_work_dir
from homesale.sources import extracts
from homesale.sources.sinks import read_table, write_report, write_table

# Sketch accuracy of the approximate distribution (ranks within n / 1,000).
APPROX_ACCURACY = 1_000


# The line that matters most comes first in a written report.
_MOST_NULLS = ("null_percent DESC", "null_count DESC", "column")
REPORT_ORDER = {"property_type_frequencies": ("row_count DESC", "PropertyType NULLS LAST"),
                "null_profile": _MOST_NULLS, "high_null_columns": _MOST_NULLS}


def aligned_column_count(data: MarketData) -> int:
    """Columns of the union-by-name table of the chosen sold files (from the file list)."""
    chosen = extracts.chosen_files(data.extract.files, "sold", data.months)
    return len(extracts.aligned_columns(chosen, extracts.SOLD_COLUMNS))


def null_report(data: MarketData) -> DataFrame:
    return profiling.null_profile(data.profile_lines, data.profile_columns,
                                  counted=filters.residential_normalized_sql())


def _distribution_values(data: MarketData) -> DataFrame:
    """The profiled fields that any chosen file's header has, as numbers."""
    chosen = extracts.chosen_files(data.extract.files, "sold", data.months)
    fields = extracts.aligned_columns(chosen, profiling.PROFILED_FIELDS)
    return profiling.currency_cleaned(data.profile_residential.select("line_id", *fields))


def profile_reports(data: MarketData) -> dict[str, DataFrame]:
    cols = data.profile_columns
    n = aligned_column_count(data)
    nulls = null_report(data)
    null_summary = data.spark.createDataFrame(nulls.collect(), nulls.schema)  # one row for each column
    return {
        "raw_column_types": profiling.column_types(data.profile_lines, cols),
        "property_type_frequencies": profiling.category_frequencies(data.profile_lines),
        "residential_filter_summary": profiling.filter_summary(
            data.profile_lines, filters.residential_normalized_sql(), n, n),
        "null_profile": null_summary,
        "high_null_columns": profiling.high_null_columns(null_summary),
        "numeric_distribution": profiling.numeric_distribution(_distribution_values(data)),
    }


def profile_job(data: MarketData, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the six profile reports and the filtered, currency-cleaned sold table."""
    extracts.require_files(data.extract, "sold", data.months)
    out = {name: write_report(df, os.path.join(out_dir, name), order_by=REPORT_ORDER.get(name, ()))
           for name, df in profile_reports(data).items()}
    out["filtered"] = write_table(profiling.currency_cleaned(data.profile_residential),
                                  os.path.join(out_dir, "sold_profiled"), fmt)
    return out


def _data(spark, folder) -> MarketData:
    return MarketData.from_parquet(spark, folder, persist=False)


def profile_sold_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the profile job and return the filtered table it wrote."""
    out = profile_job(_data(spark, folder), fresh_work_dir(spark, "profile"))
    return read_table(spark, out["filtered"])


def raw_column_types(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return profiling.column_types(data.profile_lines, data.profile_columns)


def property_type_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.category_frequencies(_data(spark, folder).profile_lines)


def residential_filter_summary(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    n = aligned_column_count(data)
    return profiling.filter_summary(data.profile_lines, filters.residential_normalized_sql(), n, n)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return null_report(_data(spark, folder))


def high_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.high_null_columns(null_report(_data(spark, folder)))


def top_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_null_columns(null_report(_data(spark, folder)))


def numeric_distribution(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return profiling.numeric_distribution(_distribution_values(data))


def approx_numeric_distribution(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return profiling.numeric_distribution(_distribution_values(data), exact=False, accuracy=APPROX_ACCURACY)


def clean_currency_text(spark: SparkSession, folder: str) -> DataFrame:
    lines = extracts.ExtractTables.from_parquet(spark, folder).sold_lines
    return profiling.currency_cleaned(lines.select("line_id", *profiling.PROFILED_FIELDS))


def category_labels(spark: SparkSession, folder: str) -> DataFrame:
    lines = extracts.ExtractTables.from_parquet(spark, folder).sold_lines
    return lines.select("line_id", category_label("PropertyType").alias("label"))


def listing_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    listings = data.combined_listings
    cols = [c for c in listings.columns if c != "line_id"]
    return profiling.null_profile(listings, cols, with_dtype=False)


def listing_property_type_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.category_frequencies(_data(spark, folder).listed_listing_lines())


# Reference SQL -----------------------------------------------------------------------------

_COLS = extracts.SOLD_COLUMNS
_PROFILE = f"""{q.CHOSEN_SOLD_FILES},
{q.chosen_lines_cte('chosen_sold', 'sold')},
residential AS (
  SELECT * FROM chosen_sold WHERE lower({q.strip('PropertyType')}) = 'residential')"""


def _label(c: str) -> str:
    s = q.strip(c)
    return f"(CASE WHEN {c} IS NULL THEN '(missing)' WHEN {s} = '' THEN '(blank)' ELSE {s} END)"


def _dtype(c: str, table: str) -> str:
    present = f"NOT {q.missing(c)}"
    return (f"(SELECT CASE WHEN count(*) FILTER (WHERE {present}) = 0 THEN 'double' "
            f"WHEN count(*) FILTER (WHERE {present} AND NOT regexp_matches({c}, '^[+-]?[0-9]+$')) = 0 THEN 'bigint' "
            f"WHEN count(*) FILTER (WHERE {present} AND NOT regexp_matches({c}, '{profiling.DECIMAL_PATTERN}')) = 0 THEN 'double' "
            f"ELSE 'string' END FROM {table})")


RAW_COLUMN_TYPES_SQL = f"WITH {_PROFILE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, {_dtype(c, 'chosen_sold')} AS dtype" for c in _COLS)

PROPERTY_TYPE_FREQUENCIES_SQL = f"""WITH {_PROFILE},
labels AS (SELECT {_label('PropertyType')} AS PropertyType, count(*) AS row_count
           FROM chosen_sold GROUP BY 1)
SELECT PropertyType, row_count, {q.pct('row_count', 'sum(row_count) OVER ()', 2)} AS row_percent
FROM labels"""

RESIDENTIAL_FILTER_SUMMARY_SQL = f"""WITH {_PROFILE}
SELECT '{profiling.NORMALIZED_FILTER_TEXT.replace("'", "''")}' AS filter_applied,
  (SELECT count(*) FROM chosen_sold) AS rows_before_filter,
  (SELECT count(*) FROM residential) AS rows_after_filter,
  (SELECT count(*) FROM chosen_sold) - (SELECT count(*) FROM residential) AS rows_removed,
  CAST({len(_COLS)} AS BIGINT) AS columns_before_filter,
  CAST({len(_COLS)} AS BIGINT) AS columns_after_filter"""

_NULL_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, {_dtype(c, 'chosen_sold')} AS dtype, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"{q.pct(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)', 2)} AS null_percent, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL) AS non_null_count FROM residential" for c in _COLS)

NULL_PROFILE_SQL = f"WITH {_PROFILE}\n{_NULL_ROWS}"

HIGH_NULL_COLUMNS_SQL = f"WITH {_PROFILE},\nprofile AS ({_NULL_ROWS})\nSELECT * FROM profile WHERE null_percent > 90"

TOP_NULL_COLUMNS_SQL = (f"WITH {_PROFILE},\nprofile AS ({_NULL_ROWS})\nSELECT * FROM profile "
                        f'ORDER BY null_percent DESC NULLS LAST, null_count DESC, "column" LIMIT 20')


def _currency(c: str) -> str:
    cleaned = q.strip(f"replace(replace({q.nul(c)}, '$', ''), ',', '')")
    return q.dbl(f"(CASE WHEN {cleaned} <> '' THEN {cleaned} END)")


_PROBS = profiling.DISTRIBUTION_PROBS
NUMERIC_DISTRIBUTION_SQL = f"""WITH {_PROFILE},
vals AS (SELECT {', '.join(f'{_currency(f)} AS {f}' for f in profiling.PROFILED_FIELDS)} FROM residential)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, CASE WHEN count({f}) = 0 THEN 'NO NUMERIC VALUES' ELSE 'OK' END AS status,
  count({f}) AS count, count(*) - count({f}) AS missing_count, {q.rnd(f'min({f})', 2)} AS min,
  {', '.join(f"{q.rnd(q.qlin(q.sorted_values(f), p), 2)} AS {name}" for name, p in list(_PROBS.items())[:5])},
  {q.rnd(f'avg({f})', 2)} AS mean,
  {', '.join(f"{q.rnd(q.qlin(q.sorted_values(f), p), 2)} AS {name}" for name, p in list(_PROBS.items())[5:])},
  {q.rnd(f'max({f})', 2)} AS max FROM vals""" for f in profiling.PROFILED_FIELDS)

CLEAN_CURRENCY_TEXT_SQL = ("SELECT line_id, " + ", ".join(
    f"{_currency(f)} AS {f}" for f in profiling.PROFILED_FIELDS) + " FROM sold_rows")

CATEGORY_LABELS_SQL = f"SELECT line_id, {_label(q.nul('PropertyType'))} AS label FROM sold_rows"

_LISTING = f"""{q.LISTED_LISTING_FILES},
{q.chosen_lines_cte('listed_listings', 'listing')},
combined_listings AS (SELECT * FROM listed_listings WHERE PropertyType = 'Residential')"""

LISTING_NULL_PROFILE_SQL = f"WITH {_LISTING}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"{q.pct(f'count(*) FILTER (WHERE {c} IS NULL)', 'count(*)', 2)} AS null_percent, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL) AS non_null_count FROM combined_listings"
    for c in extracts.LISTING_COLUMNS)

LISTING_PROPERTY_TYPE_FREQUENCIES_SQL = f"""WITH {_LISTING},
labels AS (SELECT {_label('PropertyType')} AS PropertyType, count(*) AS row_count
           FROM listed_listings GROUP BY 1)
SELECT PropertyType, row_count, {q.pct('row_count', 'sum(row_count) OVER ()', 2)} AS row_percent
FROM labels"""

PROFILE_SOLD_FILES_SQL = f"""WITH {_PROFILE}
SELECT * REPLACE ({', '.join(f'{_currency(f)} AS {f}' for f in profiling.PROFILED_FIELDS)})
FROM residential"""
