"""A monthly price index at constant quality.

Prices are explained by living area, county and month in one least-squares fit, so the month
effects don't move when larger homes or dearer counties make up more of the sales. Spark reduces
the sales to one row per county and month, takes the county effects out, and sums what is left to
one equation per month. Only those few equations reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from homesale.operators import sqlframe
from homesale.plans.context import REPORT_COLUMNS, MarketData
from homesale.sources.sinks import materialize

TOLERANCE = 1e-9


def month_effects(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Effects of all months against the first, nan where the equations don't determine them.

    The last row and column stand for the living area. A difference is determined when no
    solution of the equations with a right side of zero changes it.
    """
    scale = np.sqrt(np.maximum(matrix.diagonal(), np.finfo(float).tiny))
    scale[matrix.diagonal() <= TOLERANCE] = 1.0
    values, vectors = np.linalg.eigh(matrix / np.outer(scale, scale))
    free = values <= TOLERANCE * max(1.0, values[-1])
    vectors = vectors / scale[:, None]
    solution = vectors[:, ~free] @ ((vectors[:, ~free].T @ right) / values[~free])
    loose = np.abs(vectors[:-1, free] - vectors[0, free]).max(axis=1, initial=0) > np.sqrt(TOLERANCE)
    return np.where(loose, np.nan, solution[:-1] - solution[0])


def price_index(sales: DataFrame) -> DataFrame:
    """(YrMo, sales, price_index) of ``sales`` (CountyOrParish, YrMo, ClosePrice, LivingArea).

    The earliest month has 100. A month that no chain of shared counties links to it has null.
    """
    cells = materialize(sqlframe.run("""
        SELECT CountyOrParish, YrMo, count(1) AS n, avg(x) AS x, avg(y) AS y,
               count(1) * var_pop(x) AS xx, count(1) * covar_pop(x, y) AS xy
        FROM (SELECT CountyOrParish, YrMo, ln(LivingArea) AS x, ln(ClosePrice) AS y FROM {s}
              WHERE ClosePrice > 0 AND LivingArea > 0 AND YrMo IS NOT NULL)
        GROUP BY CountyOrParish, YrMo""", s=sales), "price-cells")
    # Distances of each cell's means from those of its county.
    swept = materialize(sqlframe.run("""
        SELECT c.CountyOrParish, YrMo, n, total, c.x - m.x AS x, c.y - m.y AS y, xx, xy
        FROM {c} c JOIN (SELECT CountyOrParish, sum(n) AS total, sum(n * x) / sum(n) AS x, sum(n * y) / sum(n) AS y
                         FROM {c} GROUP BY CountyOrParish) m ON c.CountyOrParish <=> m.CountyOrParish""",
                                     c=cells), "price-differences")
    months = sqlframe.run("SELECT YrMo, sum(n) AS sales, sum(n * x) AS x, sum(n * y) AS y, sum(xx + n * x * x) AS xx, "
                          "sum(xy + n * x * y) AS xy FROM {s} GROUP BY YrMo", s=swept).orderBy("YrMo").collect()
    spark = sales.sparkSession
    rows = []
    if months:
        place = {m.YrMo: i for i, m in enumerate(months)}
        matrix = np.diag([*(float(m.sales) for m in months), sum(m.xx for m in months)])
        matrix[:-1, -1] = matrix[-1, :-1] = [m.x for m in months]
        shared = sqlframe.run("SELECT a.YrMo, b.YrMo AS other, sum(a.n * b.n / a.total) AS shared FROM {s} a JOIN {s} b "
                              "ON a.CountyOrParish <=> b.CountyOrParish GROUP BY a.YrMo, b.YrMo", s=swept)
        for r in shared.collect():
            matrix[place[r.YrMo], place[r.other]] -= r.shared
        effects = month_effects(matrix, np.array([*(m.y for m in months), sum(m.xy for m in months)]))
        rows = [(m.YrMo, m.sales, None if np.isnan(e) else float(100 * np.exp(e))) for m, e in zip(months, effects)]
    return spark.createDataFrame(rows, "YrMo STRING, sales BIGINT, price_index DOUBLE")


def constant_quality_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index over the sales that remain once outliers are removed."""
    return price_index(MarketData.from_parquet(spark, folder, sold_columns=REPORT_COLUMNS).filtered)
