"""Features: market metrics, school districts and segment reports of the cleaned sales.

The enriched table (cleaned sales, metrics and ``DistrictName``) is persisted once and every
report reads it. The district stage fails on a location inside two differently named Unified
districts and checks that the join kept the row count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesale.operators import features, quality, spatial, sqlframe
from homesale.plans import sqltext as q
from homesale.plans.context import REPORT_COLUMNS, MarketData
from homesale.session import fresh_work_dir
from homesale.sources import extracts
from homesale.sources.sinks import read_table, write_report

# The largest county comes first in the written report.
COUNTY_ORDER = ("sold_records DESC", "CountyOrParish NULLS LAST")
DISTRICT_MEDIANS = {"median_close_price": ("ClosePrice", 0.5),
                    "median_price_per_sq_ft": ("PricePerSqFt", 0.5),
                    "median_days_on_market": ("DaysOnMarket", 0.5)}


def exact_mean(column: str) -> F.Column:
    """Mean of rates (three-decimal values) summed exactly, so it is independent of partitioning."""
    return F.avg(F.col(column).cast("decimal(20,8)")).cast("double")


def feature_reports(data: MarketData) -> dict[str, DataFrame]:
    enriched = data.enriched
    return {
        "complete_sample": features.complete_sample(enriched),
        "county_segment_summary": features.segment_summary(enriched),
        "metric_completeness": features.metric_completeness(enriched),
        "district_mapping_summary": features.district_mapping_summary(enriched, data.unified),
    }


def feature_job(data: MarketData, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the enriched table, the sample and the three feature reports."""
    out = {"enriched": data.publish_stage("enriched", os.path.join(out_dir, "sold_enriched"), fmt)}
    for name, df in feature_reports(data).items():
        order = COUNTY_ORDER if name == "county_segment_summary" else ()
        out[name] = write_report(df, os.path.join(out_dir, name), order_by=order)
    return out


def _data(spark, folder) -> MarketData:
    """Stages with the columns that reports read."""
    return MarketData.from_parquet(spark, folder, sold_columns=REPORT_COLUMNS)


def district_polygon_parse(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).districts


def unified_district_selection(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).unified.select("feature_id", "DistrictName")


def district_polygon_edges(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.polygon_edges(_data(spark, folder).unified, extra=())


def usable_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    lines = extracts.ExtractTables.from_parquet(spark, folder).sold_lines
    coerced = quality.coerce_numerics(lines, ("Latitude", "Longitude"))
    return coerced.select("line_id", quality.usable_point().alias("usable"))


def point_projection(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    usable = data.cleaned.where(quality.usable_point())
    projected = spatial.project_points(usable, spatial.layer_crs(data.districts))
    return projected.select("line_id", "x", "y")


def point_in_district_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _data(spark, folder).district_pairs


def ambiguous_district_matches(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.ambiguous_locations(_data(spark, folder).district_pairs)


def assign_unified_district(spark: SparkSession, folder: str) -> DataFrame:
    enriched = _data(spark, folder).enriched
    return enriched.select("line_id", "Longitude", "Latitude", "DistrictName")


def district_mapping_summary(spark: SparkSession, folder: str) -> DataFrame:
    data = _data(spark, folder)
    return features.district_mapping_summary(data.enriched, data.unified)


def district_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per Unified district (null for none): sales and rounded exact medians."""
    return features.grouped_medians(_data(spark, folder).enriched, ["DistrictName"],
                                    DISTRICT_MEDIANS, "sales", digits=3)


def enrich_sold_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature job and return the enriched table it wrote."""
    data = MarketData.from_parquet(spark, folder)
    out = feature_job(data, fresh_work_dir(spark, "features"))
    return read_table(spark, out["enriched"])


def county_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return features.segment_summary(_data(spark, folder).enriched)


def metric_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return features.metric_completeness(_data(spark, folder).enriched)


def complete_feature_sample(spark: SparkSession, folder: str) -> DataFrame:
    return features.complete_sample(_data(spark, folder).enriched)


def _coerced_sold_lines(spark, folder, numbers=(), dates=()) -> DataFrame:
    lines = extracts.ExtractTables.from_parquet(spark, folder).sold_lines
    lines = lines.select("line_id", *numbers, *dates)
    return quality.coerce_dates(quality.coerce_numerics(lines, numbers), dates)


def _metrics_of_lines(spark, folder, metrics: dict[str, str], numbers=(), dates=()) -> DataFrame:
    lines = _coerced_sold_lines(spark, folder, numbers, dates)
    return sqlframe.select(lines, ["line_id"] + [f"{e} AS {n}" for n, e in metrics.items()])


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return _metrics_of_lines(spark, folder, features.calendar_sql(), dates=("CloseDate",))


def price_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _metrics_of_lines(spark, folder, features.price_metric_sql(),
                             numbers=("ClosePrice", "OriginalListPrice", "LivingArea"))


def timeline_durations(spark: SparkSession, folder: str) -> DataFrame:
    return _metrics_of_lines(spark, folder, features.duration_sql(),
                             dates=("CloseDate", "PurchaseContractDate", "ListingContractDate"))


def county_monthly_market_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per county and close month: sales, unrounded exact medians and the mean rate."""
    return features.grouped_medians(
        _data(spark, folder).enriched, ["CountyOrParish", "YrMo"], DISTRICT_MEDIANS, "sales",
        extra_aggs={"mean_rate": exact_mean("rate_30yr_fixed")})


def district_monthly_market_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per Unified district (null for sales outside every district) and close month: sales,
    unrounded exact medians of price, price per square foot and days on market, and the mean
    rate, to follow each district's market month by month."""
    return features.grouped_medians(
        _data(spark, folder).enriched, ["DistrictName", "YrMo"], DISTRICT_MEDIANS, "sales",
        extra_aggs={"mean_rate": exact_mean("rate_30yr_fixed")})


def engineered_metric_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return features.metric_distribution(_data(spark, folder).enriched)


# Reference SQL -----------------------------------------------------------------------------

ENRICH_SOLD_FEATURES_SQL = f"WITH {q.ENRICHED} SELECT * FROM enriched"

DISTRICT_POLYGON_PARSE_SQL = f"""WITH {q.DISTRICT_EDGES}
SELECT feature_id, DistrictName, DistrictType, crs, polygons FROM parsed"""

UNIFIED_DISTRICT_SELECTION_SQL = f"""WITH {q.DISTRICT_EDGES}
SELECT feature_id, DistrictName FROM unified"""

DISTRICT_POLYGON_EDGES_SQL = f"""WITH {q.DISTRICT_EDGES}
SELECT feature_id, part, ring, seq, x1, y1, x2, y2 FROM edges"""

USABLE_COORDINATES_SQL = f"""SELECT line_id,
  coalesce({q.dbl('Latitude')} BETWEEN 32.0 AND 42.1 AND {q.dbl('Longitude')} BETWEEN -124.5 AND -114.0,
           false) AS usable
FROM sold_rows"""

POINT_PROJECTION_SQL = f"""WITH {q.CLEANED}
SELECT line_id, Longitude AS x, Latitude AS y FROM cleaned WHERE {q.USABLE}"""

_PAIRS = f"""WITH {q.CLEANED},
{q.DISTRICT_EDGES},
points AS (SELECT DISTINCT Longitude AS x, Latitude AS y FROM cleaned WHERE {q.USABLE}),
{q.pairs_cte('points')}"""

POINT_IN_DISTRICT_PAIRS_SQL = f"{_PAIRS}\nSELECT * FROM pairs"

AMBIGUOUS_DISTRICT_MATCHES_SQL = f"""{_PAIRS}
SELECT Longitude, Latitude, count(DISTINCT DistrictName) AS district_names
FROM pairs GROUP BY 1, 2 HAVING count(DISTINCT DistrictName) > 1"""

ASSIGN_UNIFIED_DISTRICT_SQL = f"""WITH {q.ENRICHED}
SELECT line_id, Longitude, Latitude, DistrictName FROM enriched"""

DISTRICT_MAPPING_SUMMARY_SQL = f"""WITH {q.ENRICHED},
counts AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE coalesce({q.USABLE}, false)) AS usable,
         count(DistrictName) AS matched FROM enriched),
polys AS (SELECT count(*) AS polygons, count(DISTINCT DistrictName) AS names FROM unified)
SELECT 'Total property rows' AS check, total AS rows FROM counts
UNION ALL SELECT 'Rows with usable California coordinates', usable FROM counts
UNION ALL SELECT 'Rows excluded for unusable coordinates', total - usable FROM counts
UNION ALL SELECT 'Rows matched to a Unified district', matched FROM counts
UNION ALL SELECT 'Usable-coordinate rows without a district match', usable - matched FROM counts
UNION ALL SELECT 'Unified polygon records in source', polygons FROM polys
UNION ALL SELECT 'Unique Unified district names in source', names FROM polys"""


def _median_sql(keys: list[str], medians: dict, count_name: str, digits, extra: str = "") -> str:
    lists = ", ".join(f"{q.sorted_values(f)} AS l_{name}" for name, (f, _) in medians.items())
    picks = ", ".join(
        (q.rnd(q.qlin(f"l_{name}", p), digits) if digits is not None else q.qlin(f"l_{name}", p))
        + f" AS {name}" for name, (_, p) in medians.items())
    k = ", ".join(keys)
    extra_sel = f", {extra}" if extra else ""
    extra_out = ", mean_rate" if extra else ""
    return f"""WITH {q.ENRICHED},
grouped AS (SELECT {k}, count(*) AS {count_name}, {lists}{extra_sel} FROM enriched GROUP BY {k})
SELECT {k}, {count_name}, {picks}{extra_out} FROM grouped"""


DISTRICT_MARKET_SUMMARY_SQL = _median_sql(["DistrictName"], DISTRICT_MEDIANS, "sales", 3)

COUNTY_MONTHLY_MARKET_TREND_SQL = _median_sql(
    ["CountyOrParish", "YrMo"], DISTRICT_MEDIANS, "sales", None,
    extra="CAST(avg(CAST(rate_30yr_fixed AS DECIMAL(20,8))) AS DOUBLE) AS mean_rate")

DISTRICT_MONTHLY_MARKET_TREND_SQL = _median_sql(
    ["DistrictName", "YrMo"], DISTRICT_MEDIANS, "sales", None,
    extra="CAST(avg(CAST(rate_30yr_fixed AS DECIMAL(20,8))) AS DOUBLE) AS mean_rate")

_SEGMENT_LISTS = ", ".join(f"{q.sorted_values(f)} AS l_{name}"
                           for name, (f, _) in features.SEGMENT_MEDIANS.items())
_SEGMENT_PICKS = ", ".join(f"{q.rnd(q.qlin(f'l_{name}', p), 3)} AS {name}"
                           for name, (_, p) in features.SEGMENT_MEDIANS.items())
COUNTY_SEGMENT_SUMMARY_SQL = f"""WITH {q.ENRICHED},
grouped AS (
  SELECT CountyOrParish, count(*) AS sold_records, {_SEGMENT_LISTS},
         count(DISTINCT DistrictName) AS unified_districts_represented,
         count(DistrictName) AS matched
  FROM enriched GROUP BY CountyOrParish)
SELECT CountyOrParish, sold_records, {_SEGMENT_PICKS}, unified_districts_represented,
  {q.pct('matched', 'sold_records', 3)} AS district_match_percent
FROM grouped"""

METRIC_COMPLETENESS_SQL = f"WITH {q.ENRICHED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS metric, count({c}) AS populated_rows, "
    f"{q.pct(f'count({c})', 'count(*)', 3)} AS populated_percent FROM enriched"
    for c in features.ENGINEERED_COLUMNS)

COMPLETE_FEATURE_SAMPLE_SQL = f"""WITH {q.ENRICHED}
SELECT {', '.join(features.SAMPLE_COLUMNS)} FROM enriched
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in features.ENGINEERED_COLUMNS)}
ORDER BY ListingKey ASC NULLS LAST, line_id LIMIT 25"""

CALENDAR_PARTS_SQL = f"""SELECT line_id, CAST(year({q.ts('CloseDate')}) AS BIGINT) AS Year,
  CAST(month({q.ts('CloseDate')}) AS BIGINT) AS Month, strftime({q.ts('CloseDate')}, '%Y-%m') AS YrMo
FROM sold_rows"""

PRICE_METRICS_SQL = f"""WITH v AS (
  SELECT line_id, {q.dbl('ClosePrice')} AS ClosePrice, {q.dbl('OriginalListPrice')} AS OriginalListPrice,
         {q.dbl('LivingArea')} AS LivingArea FROM sold_rows)
SELECT line_id, CASE WHEN OriginalListPrice > 0 THEN ClosePrice / OriginalListPrice END AS PriceRatio,
  CASE WHEN OriginalListPrice > 0 THEN ClosePrice / OriginalListPrice END AS CloseToOriginalListRatio,
  CASE WHEN LivingArea > 0 THEN ClosePrice / LivingArea END AS PricePerSqFt
FROM v"""

TIMELINE_DURATIONS_SQL = f"""WITH v AS (
  SELECT line_id, {q.ts('CloseDate')} AS CloseDate, {q.ts('PurchaseContractDate')} AS PurchaseContractDate,
         {q.ts('ListingContractDate')} AS ListingContractDate FROM sold_rows)
SELECT line_id, {q.floor_days('ListingContractDate', 'PurchaseContractDate')} AS ListingToContractDays,
  {q.floor_days('PurchaseContractDate', 'CloseDate')} AS ContractToCloseDays
FROM v"""

_DIST_METRICS = features.DISTRIBUTION_METRICS
ENGINEERED_METRIC_DISTRIBUTION_SQL = f"WITH {q.ENRICHED}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS metric, count({m}) AS count, min({m}) AS min,
  {q.qlin(q.sorted_values(m), 0.25)} AS p25, {q.qlin(q.sorted_values(m), 0.5)} AS median,
  {q.qlin(q.sorted_values(m), 0.75)} AS p75, max({m}) AS max, avg({m}) AS mean FROM enriched"""
    for m in _DIST_METRICS)
