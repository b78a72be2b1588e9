"""Market metrics of cleaned sales and the reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesale.functions.dates import floor_days_sql, month_key_sql
from homesale.functions.text import ident, percent, round_half_even, sql_literal
from homesale.operators import sqlframe
from homesale.operators.quality import pct_sql, usable_point_sql
from homesale.operators.quantiles import exact_quantiles, join_on_keys, widen, with_quantiles

ENGINEERED_COLUMNS = ("PriceRatio", "CloseToOriginalListRatio", "PricePerSqFt", "Year", "Month",
                      "YrMo", "ListingToContractDays", "ContractToCloseDays", "DistrictName")

# Columns the feature stage needs from the cleaned table.
FEATURE_REQUIRED = ("CloseDate", "PurchaseContractDate", "ListingContractDate", "ClosePrice",
                    "OriginalListPrice", "LivingArea", "DaysOnMarket", "Latitude", "Longitude",
                    "CountyOrParish", "ListingKey")

SAMPLE_COLUMNS = ("line_id", "ListingKey", "CountyOrParish", "CloseDate", "PurchaseContractDate",
                  "ListingContractDate", "ClosePrice", "OriginalListPrice", "LivingArea",
                  "DaysOnMarket", "Latitude", "Longitude") + ENGINEERED_COLUMNS


def _ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN {ident(den)} > 0 THEN {ident(num)} / {ident(den)} END"


def price_metric_sql() -> dict[str, str]:
    ratio = _ratio_sql("ClosePrice", "OriginalListPrice")
    return {"PriceRatio": ratio, "CloseToOriginalListRatio": ratio,
            "PricePerSqFt": _ratio_sql("ClosePrice", "LivingArea")}


def calendar_sql(date: str = "CloseDate") -> dict[str, str]:
    d = ident(date)
    return {"Year": f"CAST(year({d}) AS BIGINT)", "Month": f"CAST(month({d}) AS BIGINT)",
            "YrMo": month_key_sql(d)}


def duration_sql() -> dict[str, str]:
    return {"ListingToContractDays": floor_days_sql("ListingContractDate", "PurchaseContractDate"),
            "ContractToCloseDays": floor_days_sql("PurchaseContractDate", "CloseDate")}


def add_market_metrics(df: DataFrame) -> DataFrame:
    """Price ratios, price per square foot, calendar parts and timeline durations."""
    return sqlframe.with_columns(df, {**price_metric_sql(), **calendar_sql(), **duration_sql()})


MEDIAN = 0.5

SEGMENT_MEDIANS = {
    "median_close_price": ("ClosePrice", MEDIAN),
    "median_original_list_price": ("OriginalListPrice", MEDIAN),
    "median_price_ratio": ("PriceRatio", MEDIAN),
    "median_price_per_sq_ft": ("PricePerSqFt", MEDIAN),
    "median_days_on_market": ("DaysOnMarket", MEDIAN),
    "median_listing_to_contract_days": ("ListingToContractDays", MEDIAN),
    "median_contract_to_close_days": ("ContractToCloseDays", MEDIAN),
}


def segment_summary(enriched: DataFrame, key: str = "CountyOrParish", digits: int = 3
                    ) -> DataFrame:
    """Per segment: rows, seven exact medians, districts represented and district match percent."""
    base = enriched.groupBy(key).agg(
        F.count(F.lit(1)).alias("sold_records"),
        F.count_distinct("DistrictName").alias("unified_districts_represented"),
        F.count("DistrictName").alias("_matched"))
    out = with_quantiles(base, enriched, [key], SEGMENT_MEDIANS)
    cols = [F.col(key), F.col("sold_records").cast("bigint")]
    cols += [round_half_even(name, digits).alias(name) for name in SEGMENT_MEDIANS]
    cols += [F.col("unified_districts_represented").cast("bigint"),
             percent("_matched", "sold_records", digits).alias("district_match_percent")]
    return out.select(*cols)


def grouped_medians(enriched: DataFrame, keys, medians: dict[str, tuple[str, float]],
                    count_name: str, digits: int | None = None,
                    extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """Rows per group and exact medians of the named fields, optionally rounded."""
    keys = list(keys)
    aggs = [F.count(F.lit(1)).cast("bigint").alias(count_name)]
    aggs += [expr.alias(name) for name, expr in (extra_aggs or {}).items()]
    base = enriched.groupBy(*keys).agg(*aggs)
    out = with_quantiles(base, enriched, keys, medians)
    cols = [F.col(k) for k in keys] + [F.col(count_name)]
    for name in medians:
        cols.append(round_half_even(name, digits).alias(name) if digits is not None else F.col(name))
    cols += [F.col(name) for name in (extra_aggs or {})]
    return out.select(*cols)


def metric_completeness(enriched: DataFrame, columns=ENGINEERED_COLUMNS, digits: int = 3
                        ) -> DataFrame:
    """Per engineered column: rows where it is populated and their percent."""
    columns = list(columns)
    agg = sqlframe.aggregate(enriched, ["count(1) AS _rows"] + [
        f"count({ident(c)}) AS _n{i}" for i, c in enumerate(columns)])
    return sqlframe.unpivot(agg, [
        {"metric": sql_literal(c), "populated_rows": f"CAST(_n{i} AS BIGINT)",
         "populated_percent": pct_sql(f"_n{i}", "_rows", digits)} for i, c in enumerate(columns)])


def complete_sample(enriched: DataFrame, rows: int = 25, required=ENGINEERED_COLUMNS,
                    columns=SAMPLE_COLUMNS) -> DataFrame:
    """The first rows, by ListingKey then line_id, whose engineered columns are all present.

    A top-k report: each partition keeps its own first rows before one small final sort.
    """
    complete = enriched.dropna(subset=list(required)).select(*columns)
    return complete.orderBy(F.col("ListingKey").asc_nulls_last(), F.col("line_id")).limit(rows)


def district_mapping_summary(enriched: DataFrame, unified: DataFrame) -> DataFrame:
    """Seven counts: total, usable, unusable, matched and unmatched rows; polygons and names."""
    checks = [
        ("Total property rows", "total"),
        ("Rows with usable California coordinates", "usable"),
        ("Rows excluded for unusable coordinates", "total - usable"),
        ("Rows matched to a Unified district", "matched"),
        ("Usable-coordinate rows without a district match", "usable - matched"),
        ("Unified polygon records in source", "polygons"),
        ("Unique Unified district names in source", "names"),
    ]
    structs = ", ".join(f"named_struct('check', {sql_literal(label)}, 'rows', CAST({expr} AS BIGINT))"
                        for label, expr in checks)
    return sqlframe.run(f"""
        SELECT inline(array({structs}))
        FROM (SELECT count(1) AS total, count_if({usable_point_sql()}) AS usable,
                     count(DistrictName) AS matched FROM {{enriched}})
        CROSS JOIN (SELECT count(1) AS polygons, count(DISTINCT DistrictName) AS names
                    FROM {{unified}})""", enriched=enriched, unified=unified)


DISTRIBUTION_METRICS = ("PriceRatio", "PricePerSqFt", "ListingToContractDays",
                        "ContractToCloseDays")


def metric_distribution(enriched: DataFrame, metrics=DISTRIBUTION_METRICS) -> DataFrame:
    """Per metric over its non-null values: count, min, quartiles, max and mean (exact)."""
    metrics = list(metrics)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x"))
                      for m in metrics])
    long = enriched.select(F.inline(pairs))
    names = F.array(*[F.lit(m) for m in metrics])
    base = (enriched.sparkSession.range(1).select(F.explode(names).alias("metric"))
            .join(long.groupBy("metric").agg(F.count("x").alias("count"), F.min("x").alias("min"),
                                            F.max("x").alias("max"), F.avg("x").alias("mean")),
                  "metric", "left"))
    q = exact_quantiles(long.withColumnRenamed("x", "_value"), ["_value"], [0.25, 0.5, 0.75],
                        ["metric"])
    wide = widen(q, ["metric"], {"p25": ("_value", 0.25), "median": ("_value", 0.5),
                                 "p75": ("_value", 0.75)})
    out = join_on_keys(base, wide, ["metric"], "left")
    return out.select("metric", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                      "min", "p25", "median", "p75", "max", "mean")
