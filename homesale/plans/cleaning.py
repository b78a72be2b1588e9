"""Cleaning: coerce, flag and clean the rate-enriched Residential sales.

Dates and numbers are coerced once; timeline and coordinate flags mark rows but never remove
them; only the five numeric validity rules remove rows. Every report is one aggregate over
the flagged rows before removal, except the type summary, which reads the cleaned rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesale.operators import filters, quality, sqlframe
from homesale.plans import sqltext as q
from homesale.plans.context import CLEANED_TYPE_COLUMNS, MarketData
from homesale.session import fresh_work_dir
from homesale.sources import extracts
from homesale.sources.sinks import read_table, write_report, write_table


def cleaning_reports(data: MarketData) -> dict[str, DataFrame]:
    flagged = data.cleaning_input
    return {
        "date_consistency_summary": quality.flag_summary(flagged, quality.TIMELINE_FLAGS),
        "geographic_quality_summary": quality.flag_summary(flagged, quality.COORDINATE_FLAGS),
        "cleaning_summary": cleaning_summary_of(data),
        "cleaned_type_summary": quality.type_and_null_summary(data.cleaned, CLEANED_TYPE_COLUMNS),
    }


def cleaning_summary_of(data: MarketData) -> DataFrame:
    # The shape is that of the rate-enriched table, before the eight flags were added.
    before = data.sold_with_rates
    return quality.cleaning_summary(data.cleaning_input.select(*before.columns))


def cleaning_job(data: MarketData, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the four cleaning reports and the cleaned sold table."""
    out = {name: write_report(df, os.path.join(out_dir, name))
           for name, df in cleaning_reports(data).items()}
    out["cleaned"] = write_table(data.cleaned, os.path.join(out_dir, "sold_cleaned"), fmt)
    return out


def clean_sold_records(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job and return the cleaned table it wrote."""
    data = MarketData.from_parquet(spark, folder)
    out = cleaning_job(data, fresh_work_dir(spark, "cleaning"))
    return read_table(spark, out["cleaned"])


def _sold_lines(spark: SparkSession, folder: str) -> DataFrame:
    return extracts.ExtractTables.from_parquet(spark, folder).sold_lines


def timeline_flags(spark: SparkSession, folder: str) -> DataFrame:
    lines = quality.coerce_dates(_sold_lines(spark, folder).select("line_id", *quality.DATE_COLUMNS))
    return sqlframe.select(lines, ["line_id"] + [f"{e} AS {n}" for n, e in
                                                 quality.timeline_flag_sql().items()])


def coordinate_flags(spark: SparkSession, folder: str) -> DataFrame:
    lines = quality.coerce_numerics(_sold_lines(spark, folder).select("line_id", "Latitude",
                                                                      "Longitude"))
    return sqlframe.select(lines, ["line_id"] + [f"{e} AS {n}" for n, e in
                                                 quality.coordinate_flag_sql().items()])


def drop_invalid_numeric(spark: SparkSession, folder: str) -> DataFrame:
    cols = [c for _, c, _, _ in quality.INVALID_NUMERIC_RULES]
    lines = quality.coerce_numerics(_sold_lines(spark, folder).select("line_id", *cols), cols)
    return quality.drop_invalid_numeric(lines)


def drop_contact_columns(spark: SparkSession, folder: str) -> DataFrame:
    lines = filters.drop_contact_columns(_sold_lines(spark, folder))
    return lines.select(*[c for c in lines.columns if c != "source_file"], "source_file")


def coerce_date_text(spark: SparkSession, folder: str) -> DataFrame:
    lines = _sold_lines(spark, folder).select("line_id", *quality.DATE_COLUMNS)
    return quality.coerce_dates(lines)


def coerce_numeric_text(spark: SparkSession, folder: str) -> DataFrame:
    lines = _sold_lines(spark, folder).select("line_id", *quality.NUMERIC_COLUMNS)
    return quality.coerce_numerics(lines)


def date_consistency_summary(spark: SparkSession, folder: str) -> DataFrame:
    data = MarketData.from_parquet(spark, folder, persist=False)
    return quality.flag_summary(data.cleaning_input, quality.TIMELINE_FLAGS)


def geographic_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    data = MarketData.from_parquet(spark, folder, persist=False)
    return quality.flag_summary(data.cleaning_input, quality.COORDINATE_FLAGS)


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning_summary_of(MarketData.from_parquet(spark, folder, persist=False))


def cleaned_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    data = MarketData.from_parquet(spark, folder, persist=False)
    return quality.type_and_null_summary(data.cleaned, CLEANED_TYPE_COLUMNS)


def cleaning_rule_hits_by_month(spark: SparkSession, folder: str) -> DataFrame:
    data = MarketData.from_parquet(spark, folder, persist=False)
    return quality.rule_hits_by_group(data.cleaning_input, "year_month")


def coordinate_quality_by_county(spark: SparkSession, folder: str) -> DataFrame:
    data = MarketData.from_parquet(spark, folder, persist=False)
    return quality.coordinate_quality_by_group(data.cleaning_input, "CountyOrParish")


# Reference SQL -----------------------------------------------------------------------------

CLEAN_SOLD_RECORDS_SQL = f"""WITH {q.CLEANED} SELECT * FROM cleaned"""

_TIMELINE = ("listing_after_close_flag", "purchase_after_close_flag", "negative_timeline_flag")
_COORDS = ("missing_coordinates_flag", "zero_coordinates_flag", "positive_longitude_flag",
           "implausible_coordinates_flag", "invalid_coordinates_flag")


def _flag_summary_sql(flags) -> str:
    parts = [f"SELECT '{f}' AS check, count(*) FILTER (WHERE {f}) AS flagged_rows, "
             f"{q.pct(f'count(*) FILTER (WHERE {f})', 'count(*)', 3)} AS flagged_percent, "
             f"count(*) AS total_rows FROM cleaning_input" for f in flags]
    return f"WITH {q.CLEANING_INPUT}\n" + "\nUNION ALL\n".join(parts)


DATE_CONSISTENCY_SUMMARY_SQL = _flag_summary_sql(_TIMELINE)
GEOGRAPHIC_QUALITY_SUMMARY_SQL = _flag_summary_sql(_COORDS)

_RULE_ROWS = list(q.RULES) + [(quality.ANY_RULE_LABEL, q.ANY_RULE)]
# Shape of the rate-enriched table (extract columns, month key and rate) and after cleaning.
_COLUMNS_BEFORE = len(extracts.SOLD_COLUMNS) + 2
_COLUMNS_AFTER = (_COLUMNS_BEFORE + len(quality.TIMELINE_FLAGS) + len(quality.COORDINATE_FLAGS)
                  - len(filters.CONTACT_COLUMNS))
CLEANING_SUMMARY_SQL = f"WITH {q.CLEANING_INPUT}\n" + "\nUNION ALL\n".join(
    f"SELECT '{label}' AS check, count(*) FILTER (WHERE {cond}) AS flagged_rows, "
    f"{q.pct(f'count(*) FILTER (WHERE {cond})', 'count(*)', 3)} AS flagged_percent, "
    f"count(*) AS rows_before, count(*) FILTER (WHERE NOT {q.ANY_RULE}) AS rows_after, "
    f"CAST({_COLUMNS_BEFORE} AS BIGINT) AS columns_before, "
    f"CAST({_COLUMNS_AFTER} AS BIGINT) AS columns_after "
    f"FROM cleaning_input" for label, cond in _RULE_ROWS)

CLEANED_TYPE_SUMMARY_SQL = f"WITH {q.CLEANED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, '{'timestamp_ntz' if c in quality.DATE_COLUMNS else 'double'}' "
    f"AS dtype_after_cleaning, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM cleaned"
    for c in CLEANED_TYPE_COLUMNS)

CLEANING_RULE_HITS_BY_MONTH_SQL = f"""WITH {q.CLEANING_INPUT}
SELECT year_month, count(*) AS rows,
  {', '.join(f"count(*) FILTER (WHERE {cond}) AS {name}" for (_, cond), name in zip(q.RULES, ('close_price_rule', 'living_area_rule', 'days_on_market_rule', 'bedrooms_rule', 'bathrooms_rule')))},
  count(*) FILTER (WHERE {q.ANY_RULE}) AS any_rule
FROM cleaning_input GROUP BY year_month"""

COORDINATE_QUALITY_BY_COUNTY_SQL = f"""WITH {q.CLEANING_INPUT}
SELECT CountyOrParish, count(*) AS rows,
  count(*) FILTER (WHERE missing_coordinates_flag) AS missing_coordinates,
  count(*) FILTER (WHERE zero_coordinates_flag) AS zero_coordinates,
  count(*) FILTER (WHERE positive_longitude_flag) AS positive_longitude,
  count(*) FILTER (WHERE implausible_coordinates_flag) AS implausible_coordinates,
  count(*) FILTER (WHERE invalid_coordinates_flag) AS invalid_coordinates,
  {q.pct('count(*) FILTER (WHERE invalid_coordinates_flag)', 'count(*)', 3)} AS invalid_percent
FROM cleaning_input GROUP BY CountyOrParish"""

_LINE_FLAGS = f"""coerced_lines AS (
  SELECT line_id, {', '.join(f'{q.ts(c)} AS {c}' for c in quality.DATE_COLUMNS)},
    {', '.join(f'{q.dbl(c)} AS {c}' for c in quality.NUMERIC_COLUMNS)}
  FROM sold_rows),
flagged_lines AS (SELECT *, {q.FLAGS} FROM coerced_lines)"""

TIMELINE_FLAGS_SQL = f"""WITH {_LINE_FLAGS}
SELECT line_id, {', '.join(_TIMELINE)} FROM flagged_lines"""

COORDINATE_FLAGS_SQL = f"""WITH {_LINE_FLAGS}
SELECT line_id, missing_coordinates_flag, zero_coordinates_flag, positive_longitude_flag,
  implausible_coordinates_flag, {q.INVALID_FLAG} AS invalid_coordinates_flag FROM flagged_lines"""

DROP_INVALID_NUMERIC_SQL = f"""WITH {_LINE_FLAGS}
SELECT line_id, ClosePrice, LivingArea, DaysOnMarket, BedroomsTotal, BathroomsTotalInteger
FROM flagged_lines WHERE NOT {q.ANY_RULE}"""

DROP_CONTACT_COLUMNS_SQL = "SELECT line_id, " + ", ".join(
    c for c in extracts.SOLD_COLUMNS + extracts.FILL_COLUMNS
    if c not in filters.CONTACT_COLUMNS) + ", source_file FROM sold_rows"

COERCE_DATE_TEXT_SQL = f"""WITH {_LINE_FLAGS}
SELECT line_id, {', '.join(quality.DATE_COLUMNS)} FROM coerced_lines"""

COERCE_NUMERIC_TEXT_SQL = f"""WITH {_LINE_FLAGS}
SELECT line_id, {', '.join(quality.NUMERIC_COLUMNS)} FROM coerced_lines"""
