"""IQR outlier fences, flags and the before/after comparison.

Fences are global: one exact (or sketch) quartile pair per field over the whole table. The
fence table has one row, so it is broadcast to every partition and flagging is a narrow map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from homesale.functions.text import ident, sql_literal
from homesale.operators import sqlframe
from homesale.operators.quantiles import approx_quantiles, exact_quantiles, widen

OUTLIER_FIELDS = ("ClosePrice", "LivingArea", "DaysOnMarket")
IQR_MULTIPLIER = 1.5
ANY_FLAG = "any_iqr_outlier_flag"


def flag_name(field: str) -> str:
    return f"{field}_outlier_flag"


def iqr_fences(df: DataFrame, fields=OUTLIER_FIELDS, exact: bool = True,
               accuracy: int | None = None) -> DataFrame:
    """One row per field: ``_order, field, q1, q3, iqr, lower_bound, upper_bound`` (unrounded).

    Fields without a non-null value get null fences and flag nothing.
    """
    fields = list(fields)
    quant = exact_quantiles if exact else approx_quantiles
    long = quant(df, fields, [0.25, 0.75], **({"accuracy": accuracy} if accuracy else {}))
    names = ", ".join(f"named_struct('_order', {i}, 'field', {sql_literal(f)})"
                      for i, f in enumerate(fields))
    m = IQR_MULTIPLIER
    return sqlframe.run(f"""
        SELECT _order, field, q1, q3, q3 - q1 AS iqr, q1 - {m} * (q3 - q1) AS lower_bound,
               q3 + {m} * (q3 - q1) AS upper_bound
        FROM (SELECT inline(array({names})))
        LEFT JOIN (SELECT field AS _f, max(CASE WHEN p = CAST(0.25 AS DOUBLE) THEN value END) AS q1,
                          max(CASE WHEN p = CAST(0.75 AS DOUBLE) THEN value END) AS q3
                   FROM {{long}} GROUP BY field) q ON field = q._f""", long=long)


def flag_outliers(df: DataFrame, fences: DataFrame, fields=OUTLIER_FIELDS) -> DataFrame:
    """Add ``<field>_outlier_flag`` per field and their OR; every row is kept.

    A value on a fence, and a null, is not flagged. The fences are one row, broadcast.
    """
    fields = list(fields)
    bounds = ", ".join(
        f"max(CASE WHEN field = {sql_literal(f)} THEN lower_bound END) AS _lo{i}, "
        f"max(CASE WHEN field = {sql_literal(f)} THEN upper_bound END) AS _hi{i}"
        for i, f in enumerate(fields))
    flags = [f"coalesce(d.{ident(f)} IS NOT NULL AND (d.{ident(f)} < _lo{i} OR "
             f"d.{ident(f)} > _hi{i}), false)" for i, f in enumerate(fields)]
    items = [f"{flag} AS {ident(flag_name(f))}" for flag, f in zip(flags, fields)]
    items.append(f"({' OR '.join(flags)}) AS {ANY_FLAG}")
    return sqlframe.run(f"""
        SELECT /*+ BROADCAST(b) */ d.*, {', '.join(items)}
        FROM {{rows}} d CROSS JOIN (SELECT {bounds} FROM {{fences}}) b""", rows=df, fences=fences)


def drop_outliers(flagged: DataFrame) -> DataFrame:
    """Rows with no outlier flag; the flag columns stay."""
    return flagged.where(f"NOT {ANY_FLAG}")


def threshold_report(flagged: DataFrame, fences: DataFrame, fields=OUTLIER_FIELDS) -> DataFrame:
    """The fences with the number of rows each field's flag marks."""
    fields = list(fields)
    counts = ", ".join(f"named_struct('field', {sql_literal(f)}, 'outlier_rows', "
                       f"CAST(count_if({ident(flag_name(f))}) AS BIGINT))" for f in fields)
    return sqlframe.run(f"""
        SELECT f.field, q1, q3, iqr, lower_bound, upper_bound, c.outlier_rows
        FROM {{fences}} f JOIN (SELECT inline(array({counts})) FROM {{flagged}}) c
          ON f.field = c.field
        ORDER BY f._order""", fences=fences, flagged=flagged)


def before_after(flagged: DataFrame, fields=OUTLIER_FIELDS) -> DataFrame:
    """Row count and each field's exact median over all rows and over unflagged rows."""
    fields = list(fields)
    cols = {}
    for f in fields:
        cols[f"b_{f}"] = ident(f)
        cols[f"a_{f}"] = f"CASE WHEN NOT {ANY_FLAG} THEN {ident(f)} END"
    values = sqlframe.select(flagged, [f"{e} AS {ident(n)}" for n, e in cols.items()])
    long = exact_quantiles(values, list(cols), [0.5])
    med = widen(long, [], {n: (n, 0.5) for n in cols})
    rows = ["named_struct('metric', 'Dataset rows', 'before_filtering', CAST(_before AS DOUBLE), "
            "'after_filtering', CAST(_after AS DOUBLE))"]
    rows += [f"named_struct('metric', {sql_literal('Median ' + f)}, 'before_filtering', "
             f"m.{ident('b_' + f)}, 'after_filtering', m.{ident('a_' + f)})" for f in fields]
    return sqlframe.run(f"""
        SELECT inline(array({', '.join(rows)}))
        FROM (SELECT count(1) AS _before, count_if(NOT {ANY_FLAG}) AS _after FROM {{flagged}})
        CROSS JOIN {{med}} m""", flagged=flagged, med=med)


def outliers_by_group(flagged: DataFrame, key: str = "CountyOrParish", fields=OUTLIER_FIELDS,
                      names=("close_price_outliers", "living_area_outliers",
                             "days_on_market_outliers")) -> DataFrame:
    """Per group: rows, rows flagged per field and rows with any flag (fences stay global)."""
    aggs = ["count(1) AS rows"]
    aggs += [f"count_if({ident(flag_name(f))}) AS {n}" for f, n in zip(fields, names)]
    aggs.append(f"count_if({ANY_FLAG}) AS any_outlier")
    return sqlframe.aggregate(flagged, aggs, [key])
