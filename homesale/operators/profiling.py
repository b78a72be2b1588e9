"""Profiles of raw extract lines: inferred types, labels, nulls and numeric distributions.

Each profile is one wide aggregate over the table (every column in the same pass), unpivoted
into one row per column; only the label frequencies group by a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesale.functions.text import (DECIMAL_PATTERN, INTEGER_PATTERN, category_label_sql,
                                     clean_currency_sql, ident, round_half_even,
                                     sql_literal)
from homesale.operators import sqlframe
from homesale.operators.quality import pct_sql
from homesale.operators.quantiles import approx_quantiles, exact_quantiles

PROFILED_FIELDS = ("ClosePrice", "LivingArea", "DaysOnMarket")
DISTRIBUTION_PROBS = {"p01": 0.01, "p05": 0.05, "p10": 0.10, "p25": 0.25, "median_p50": 0.50,
                      "p75": 0.75, "p90": 0.90, "p95": 0.95, "p99": 0.99}
DISTRIBUTION_COLUMNS = ("field", "status", "count", "missing_count", "min", "p01", "p05", "p10",
                        "p25", "median_p50", "mean", "p75", "p90", "p95", "p99", "max")
OK, NO_VALUES, NOT_FOUND = "OK", "NO NUMERIC VALUES", "COLUMN NOT FOUND"
NORMALIZED_FILTER_TEXT = "PropertyType cleaned with strip().lower() == 'residential'"


# What the values of a column are at most: none, integers, decimal numbers or text.
_KIND_SQL = (f"CASE WHEN {{x}} IS NULL THEN 0 WHEN {{x}} RLIKE {sql_literal(INTEGER_PATTERN)} THEN 1 "
             f"WHEN {{x}} RLIKE {sql_literal(DECIMAL_PATTERN)} THEN 2 ELSE 3 END")


def _kind_agg(c: str, i: int) -> str:
    return f"max({_KIND_SQL.replace('{x}', ident(c))}) AS _k{i}"


def _type_name_sql(i: int) -> str:
    return f"element_at(array('double', 'bigint', 'double', 'string'), coalesce(_k{i}, 0) + 1)"


def column_types(lines: DataFrame, columns) -> DataFrame:
    """Per text column, the type a CSV reader would infer: bigint, double or string.

    Missing values are null. A column without any other is double, as a reader infers for an empty column.
    """
    columns = list(columns)
    agg = sqlframe.aggregate(lines, [_kind_agg(c, i) for i, c in enumerate(columns)])
    return sqlframe.unpivot(agg, [{"column": sql_literal(c), "dtype": _type_name_sql(i)}
                                  for i, c in enumerate(columns)])


def category_frequencies(lines: DataFrame, column: str = "PropertyType", digits: int = 2
                         ) -> DataFrame:
    """Rows per report label of ``column`` and their percent of all rows.

    The grand total is summed from the grouped rows (one row per label), never from the lines.
    """
    counts = sqlframe.run(f"""
        SELECT {category_label_sql(ident(column))} AS {ident(column)}, count(1) AS row_count
        FROM {{src}} GROUP BY 1""", src=lines)
    return sqlframe.run(f"""
        SELECT {ident(column)}, CAST(row_count AS BIGINT) AS row_count,
               {pct_sql('row_count', 'sum(row_count) OVER ()', digits)} AS row_percent
        FROM {{counts}}""", counts=counts)


def filter_summary(lines: DataFrame, keep_sql: str, columns_before: int, columns_after: int,
                   text: str = NORMALIZED_FILTER_TEXT) -> DataFrame:
    """One row: rows before and after a filter, rows removed, and column counts."""
    return sqlframe.run(f"""
        SELECT {sql_literal(text)} AS filter_applied,
               CAST(count(1) AS BIGINT) AS rows_before_filter,
               CAST(count_if({keep_sql}) AS BIGINT) AS rows_after_filter,
               CAST(count(1) - count_if({keep_sql}) AS BIGINT) AS rows_removed,
               CAST({columns_before} AS BIGINT) AS columns_before_filter,
               CAST({columns_after} AS BIGINT) AS columns_after_filter
        FROM {{src}}""", src=lines)


def null_profile(lines: DataFrame, columns, with_dtype: bool = True, digits: int = 2,
                 counted: str = "true") -> DataFrame:
    """Per column: the inferred type, missing count, its percent of rows and the present count.

    Missing values are null; any text counts as present. Only rows that meet the SQL condition
    ``counted`` are counted, but types come from all lines, as a reader infers them before any filter.
    """
    columns = list(columns)
    aggs = ["count_if(_counted) AS _rows"]
    for i, c in enumerate(columns):
        aggs.append(f"count_if(_counted AND {ident(c)} IS NULL) AS _m{i}")
        if with_dtype:
            aggs.append(_kind_agg(c, i))
    agg = sqlframe.aggregate(sqlframe.select(lines, [*map(ident, columns), f"{counted} AS _counted"]), aggs)
    rows = []
    for i, c in enumerate(columns):
        row = {"column": sql_literal(c)}
        if with_dtype:
            row["dtype"] = _type_name_sql(i)
        row["null_count"] = f"CAST(_m{i} AS BIGINT)"
        row["null_percent"] = pct_sql(f"_m{i}", "_rows", digits)
        row["non_null_count"] = f"CAST(_rows - _m{i} AS BIGINT)"
        rows.append(row)
    return sqlframe.unpivot(agg, rows)


def high_null_columns(profile: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Columns whose rounded null percent is strictly above the threshold (reported only)."""
    return profile.where(F.col("null_percent") > threshold)


def top_null_columns(profile: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` columns with most missing values (a top-k report)."""
    return profile.orderBy(F.col("null_percent").desc_nulls_last(),
                           F.col("null_count").desc(), F.col("column")).limit(n)


def currency_cleaned(lines: DataFrame, fields=PROFILED_FIELDS) -> DataFrame:
    """Replace the profiled fields present in ``lines`` with their currency-cleaned numbers."""
    present = set(lines.columns)
    return sqlframe.with_columns(lines, {f: clean_currency_sql(ident(f)) for f in fields
                                         if f in present})


def numeric_distribution(values: DataFrame, fields=PROFILED_FIELDS, exact: bool = True,
                         digits: int = 2, accuracy: int | None = None) -> DataFrame:
    """Per field: status, counts, min, mean, max and nine quantiles, rounded.

    ``values`` holds the fields as doubles (see :func:`currency_cleaned`). A field absent from
    ``values`` reports ``COLUMN NOT FOUND``; one without a number ``NO NUMERIC VALUES``.
    """
    fields = list(fields)
    spark = values.sparkSession
    present = [f for f in fields if f in values.columns]
    order = spark.range(1).select(F.posexplode(F.array(*[F.lit(f) for f in fields]))
                                  .alias("_order", "field"))
    if present:
        aggs = ["count(1) AS _rows"]
        for i, f in enumerate(present):
            x = ident(f)
            aggs += [f"count({x}) AS _n{i}", f"min({x}) AS _min{i}", f"max({x}) AS _max{i}",
                     f"avg({x}) AS _mean{i}"]
        agg = sqlframe.aggregate(values, aggs)
        simple = sqlframe.unpivot(agg, [{"field": sql_literal(f), "count": f"_n{i}",
                                         "missing_count": f"_rows - _n{i}", "min": f"_min{i}",
                                         "max": f"_max{i}", "mean": f"_mean{i}"}
                                        for i, f in enumerate(present)])
        quant = exact_quantiles if exact else approx_quantiles
        long = quant(values, present, list(DISTRIBUTION_PROBS.values()),
                     **({"accuracy": accuracy} if accuracy else {}))
        q = long.groupBy(F.col("field").alias("_qf")).agg(*[
            F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(name)
            for name, p in DISTRIBUTION_PROBS.items()])
        stats = simple.join(q, simple["field"] == q["_qf"], "left").drop("_qf")
        out = order.join(stats, "field", "left")
    else:
        out = order
        for c in DISTRIBUTION_COLUMNS[2:]:
            out = out.withColumn(c, F.lit(None).cast("double"))
    found = F.col("count").isNotNull()
    status = (F.when(~found, F.lit(NOT_FOUND)).when(F.col("count") == 0, F.lit(NO_VALUES))
              .otherwise(F.lit(OK)))
    with_values = F.coalesce(F.col("count"), F.lit(0)) > 0
    cols = [F.col("field"), status.alias("status"), F.col("count").cast("bigint").alias("count"),
            F.col("missing_count").cast("bigint").alias("missing_count")]
    for c in DISTRIBUTION_COLUMNS[4:]:
        value = F.col(c)
        if exact or c == "mean":
            value = round_half_even(value, digits)
        cols.append(F.when(with_values, value).cast("double").alias(c))
    return out.orderBy("_order").select(*cols)
