"""What homes sell for, learned from earlier sales and without a look at asking prices.

The logarithm of the price for a square foot is explained step by step: by the region as a whole, then
by what each county, postal code, type, size and decade of building adds to it. Each step takes the
median of what the steps before left unexplained, so a price with a digit too many moves nothing.
How far a median is trusted follows from its number of sales, from how much prices scatter around such
medians, and from how much the medians differ beyond that. The last step is the level of the latest months.
"""

from __future__ import annotations

import os
from math import pi

from pyspark.sql import DataFrame, SparkSession

from homesale.functions.text import strip_sql, to_double_sql
from homesale.operators import sqlframe
from homesale.operators.quantiles import exact_quantiles
from homesale.plans.context import REPORT_COLUMNS, MarketData
from homesale.plans.homes import current_lines
from homesale.session import fresh_work_dir
from homesale.sources.sinks import materialize, read_table, write_report, write_table

LATEST = 3  # months of sales that test the estimates, and months before them that set the level
CAUTION = 50  # from so many sales, a change of the level in the latest months counts half
FULL = 10  # values of a trait with so many sales show how much prices scatter and medians differ
NORMAL_IQR = 1.349  # distance of the quartiles of a normal distribution, in standard deviations
MEDIAN_VARIANCE = pi / 2  # that of the median of normal values, as a multiple of the mean's

_COUNTY = f"lower({strip_sql('CountyOrParish')})"
# What the price depends on, in the order of the steps; a missing value is a value like others.
TRAITS = {
    "county": _COUNTY,
    "postal_code": f"concat({_COUNTY}, ' ', left({strip_sql('PostalCode')}, 5))",
    "type": "PropertySubType",
    "size": "CAST(floor(4 * ln(LivingArea)) AS STRING)",
    "decade": "CAST(floor(YearBuilt / 10) AS STRING)",
}


def with_traits(homes: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of homes with a living area above 0, and their traits."""
    return sqlframe.select(homes.where("LivingArea > 0"), [
        *columns, "LivingArea", *(f"coalesce({value}, '') AS {name}" for name, value in TRAITS.items())])


def _less(sales: DataFrame, trait: str, effects: DataFrame) -> DataFrame:
    return sqlframe.run(f"SELECT s.* EXCEPT (unexplained), unexplained - effect AS unexplained FROM {{s}} s JOIN {{e}} e "
                        f"ON s.{trait} = e.{trait}", s=sales, e=effects)


def _trusted(quartiles: DataFrame, trait: str) -> DataFrame:
    """(trait, effect): each value's median, drawn towards 0 as far as chance may explain it."""
    return sqlframe.run(f"""
        WITH medians AS (
          SELECT {trait}, n, max(IF(p = 0.5D, value, NULL)) AS median, (max(value) - min(value)) / {NORMAL_IQR}D AS scatter
          FROM {{q}} GROUP BY {trait}, n),
        noise AS (SELECT {MEDIAN_VARIANCE}D * sum(n * scatter * scatter) / sum(n) AS chance FROM medians WHERE n >= {FULL}),
        spread AS (SELECT any_value(chance) AS chance, greatest(0D, sum(n * median * median - chance) / sum(n)) AS differ
                   FROM medians CROSS JOIN noise WHERE n >= {FULL})
        SELECT {trait}, median * coalesce(try_divide(differ, differ + chance / n), 0D) AS effect
        FROM medians CROSS JOIN spread""", q=quartiles)


def learn_effects(sales: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(level, effects) from ``sales`` (year_month, ClosePrice and the columns of ``with_traits``).

    ``level`` has one row and column, or no row if there are no sales; ``effects`` has for each
    trait a table of its values and what they add.
    """
    general = materialize(exact_quantiles(sqlframe.select(sales, ["ln(ClosePrice / LivingArea) AS unexplained"]),
                                          ["unexplained"], [0.5]), "price-level")
    rest = sqlframe.run("SELECT s.*, ln(ClosePrice / LivingArea) - value AS unexplained FROM {s} s CROSS JOIN {g}",
                        s=sales, g=general)
    effects = {}
    for trait in TRAITS:
        quartiles = materialize(exact_quantiles(rest, ["unexplained"], [0.25, 0.5, 0.75], [trait]), f"{trait}-quartiles")
        effects[trait] = materialize(_trusted(quartiles, trait), f"{trait}-effects")
        rest = _less(rest, trait, effects[trait])
    latest = exact_quantiles(latest_months(rest)[1], ["unexplained"], [0.5])
    level = sqlframe.run(f"SELECT g.value + l.value * l.n / (l.n + {CAUTION}) AS level FROM {{g}} g CROSS JOIN {{l}} l",
                         g=general, l=latest)
    return materialize(level, "latest-price-level"), effects


def latest_months(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``sales`` before the ``LATEST`` months that occur in ``year_month``, and those in them."""
    months = [r[0] for r in sales.select("year_month").distinct().orderBy("year_month", ascending=False).limit(LATEST).collect()]
    first = f"'{months[-1]}'" if months else "''"
    return sales.where(f"year_month < {first}"), sales.where(f"year_month >= {first}")


def estimate_prices(homes: DataFrame, level: DataFrame, effects: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """``columns`` and ``estimated_price`` of homes from ``with_traits``; none if nothing was learned."""
    joins = "\n".join(f"LEFT JOIN {{{t}}} AS {t}_e ON h.{t} = {t}_e.{t}" for t in effects)
    added = " + ".join(["level", *(f"coalesce({t}_e.effect, 0D)" for t in effects)])
    return sqlframe.run(f"SELECT {', '.join(f'h.{c}' for c in columns)}, LivingArea * exp({added}) AS estimated_price "
                        f"FROM {{h}} h CROSS JOIN {{known}} {joins}", h=homes, known=level, **effects)


def value_job(data: MarketData, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Learn from all but the latest sales; write estimates for those and for all active listings.

    The report gives the median error of the estimates for the latest sales, as a share of the price.
    """
    sold = sqlframe.run("SELECT *, date_format(CloseDate, 'yyyy-MM') AS month FROM {c} WHERE CloseDate IS NOT NULL "
                        "AND ClosePrice > 0", c=data.cleaned)
    sales = materialize(with_traits(sold, ["line_id", "month AS year_month", "ClosePrice"]), "sales-with-traits")
    earlier, latest = latest_months(sales)
    level, effects = learn_effects(earlier)
    tested = write_table(estimate_prices(latest, level, effects, ["line_id", "ClosePrice"]),
                         os.path.join(out_dir, "latest_sale_estimates"), fmt)

    active = sqlframe.with_columns(current_lines(data).where("StandardStatus = 'Active'"),
                                   {c: to_double_sql(c) for c in ("LivingArea", "YearBuilt")})
    listed = write_table(estimate_prices(with_traits(active, ["line_id", "ListingKey"]), level, effects, ["line_id", "ListingKey"]),
                         os.path.join(out_dir, "active_listing_estimates"), fmt)

    errors = sqlframe.select(read_table(data.spark, tested, fmt), [
        "abs(CAST(estimated_price AS DOUBLE) - ClosePrice) / ClosePrice AS error"])
    report = sqlframe.select(exact_quantiles(errors, ["error"], [0.5]), ["n AS sales", "value AS median_error"])
    return {"latest_sale_estimates": tested, "active_listing_estimates": listed,
            "estimate_errors": write_report(report, os.path.join(out_dir, "estimate_errors"))}


def home_value_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """The latest sales with the price that earlier sales suggest, as written by ``value_job``."""
    data = MarketData.from_parquet(spark, folder, sold_columns=[*REPORT_COLUMNS, "PropertySubType", "PostalCode"])
    return read_table(spark, value_job(data, fresh_work_dir(spark, "home-values"))["latest_sale_estimates"])
