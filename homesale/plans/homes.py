"""Homes over time: listings as they stand now, repeat sales, supply and comparable sales.

These reports follow one home, known by its ``ListingKey``, through all monthly files. Each first
reduces the lines of a key to one row by aggregation, which combines on every partition before
the shuffle, so a key with very many lines is no burden.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession

from homesale.functions.text import to_double_sql, to_timestamp_iso_sql
from homesale.operators import filters, sqlframe
from homesale.operators.quality import usable_point_sql
from homesale.operators.quantiles import with_quantiles
from homesale.plans import sqltext as q
from homesale.plans.context import REPORT_COLUMNS, MarketData
from homesale.sources.extracts import LISTING_COLUMNS
from homesale.sources.sinks import materialize

# A home with one of these states and no sale left the market on a day that no line tells.
ENDED_STATES = ("Closed", "Expired", "Withdrawn", "Canceled")

EARTH_KM = 6371.0
NEAREST = 5
# Widths in degrees of the cells searched one after the other; then the whole region is.
SEARCH_CELLS = (0.02, 0.1, 0.5, 2.5)
CELL_SALES = 200  # where a cell holds more similar sales than this, smaller cells are searched before
SMALLEST_CELL = 0.0001  # about 10 m; sales in one building can't be told apart by place
AREA_STEP = log(1.5)


def _residential_listings(data: MarketData) -> DataFrame:
    return filters.residential_exact(data.listed_listing_lines(with_file=True))


def newest_lines(listings: DataFrame) -> DataFrame:
    """The newest line of every listing, with ``file_month`` and ``files_seen``.

    A later file wins, then a later modification time, then the greater ``line_id``. A line
    without a ``ListingKey`` is a listing of its own.
    """
    columns = ", ".join(("line_id", *LISTING_COLUMNS, "file_month"))
    return sqlframe.run(f"""
        SELECT line.*, files_seen FROM (
          SELECT max_by(struct({columns}), struct(file_month,
                   {to_timestamp_iso_sql('ModificationTimestamp')} AS modified, line_id)) AS line,
                 CAST(size(collect_set(file_month)) AS BIGINT) AS files_seen
          FROM {{l}} GROUP BY ListingKey, IF(ListingKey IS NULL, line_id, NULL))""", l=listings)


def current_lines(data: MarketData) -> DataFrame:
    """The newest line of every Residential listing of ``data``."""
    return newest_lines(_residential_listings(data))


def current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The current state of every Residential listing: its newest line, columns unchanged."""
    return current_lines(MarketData.from_parquet(spark, folder, persist=False))


def resold_listing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per county: listings sold on two or more days, their later sales and the median days between.

    A listing counts in the first, by code point, of the county texts on its lines.
    """
    data = MarketData.from_parquet(spark, folder, persist=False)
    resold = materialize(sqlframe.run(f"""
        SELECT * FROM (
          SELECT min(CountyOrParish) AS CountyOrParish, sort_array(collect_set(day)) AS days
          FROM (SELECT ListingKey, CountyOrParish, CAST({to_timestamp_iso_sql('CloseDate')} AS DATE) AS day
                FROM {{sold}})
          WHERE ListingKey IS NOT NULL AND day IS NOT NULL GROUP BY ListingKey)
        WHERE size(days) > 1""", sold=data.combined_sold), "resold-listings")
    base = sqlframe.aggregate(resold, ["count(1) AS resold_listings",
                                       "CAST(sum(size(days) - 1) AS BIGINT) AS resales"], ["CountyOrParish"])
    gaps = sqlframe.select(resold, ["CountyOrParish", "explode(transform(slice(days, 2, size(days) - 1), "
                                    "(d, i) -> CAST(datediff(d, days[i]) AS DOUBLE))) AS gap"])
    return with_quantiles(base, gaps, ["CountyOrParish"], {"median_days_between_sales": ("gap", 0.5)})


def listing_sale_match(spark: SparkSession, folder: str) -> DataFrame:
    """Per county: cleaned sales, those with listing lines, those listed in several monthly files,
    and the median changes from the first and the last list price to the close price."""
    data = MarketData.from_parquet(spark, folder, sold_columns=REPORT_COLUMNS)
    price = to_double_sql("ListPrice")
    # Sales without a key match nothing; an inner join leaves them out before the shuffle.
    matched = materialize(sqlframe.run(f"""
        WITH monthly AS (
          SELECT ListingKey, file_month, max(CASE WHEN {price} > 0 THEN {price} END) AS price
          FROM {{listings}} WHERE ListingKey IS NOT NULL GROUP BY ListingKey, file_month),
        listed AS (
          SELECT ListingKey, count(1) AS files, min_by(price, file_month) FILTER (WHERE price > 0) AS first_price,
                 max_by(price, file_month) FILTER (WHERE price > 0) AS last_price
          FROM monthly GROUP BY ListingKey)
        SELECT CountyOrParish, files, 100 * (ClosePrice - first_price) / first_price AS from_first,
               100 * (ClosePrice - last_price) / last_price AS from_last
        FROM {{sales}} s JOIN listed l ON s.ListingKey = l.ListingKey""",
                                        listings=_residential_listings(data), sales=data.cleaned), "matched-sales")
    base = sqlframe.run("""
        SELECT s.CountyOrParish, sales, coalesce(matched_sales, 0L) AS matched_sales,
               coalesce(relisted_sales, 0L) AS relisted_sales
        FROM (SELECT CountyOrParish, count(1) AS sales FROM {sales} GROUP BY CountyOrParish) s
        LEFT JOIN (SELECT CountyOrParish, count(1) AS matched_sales, count_if(files > 1) AS relisted_sales
                   FROM {matched} GROUP BY CountyOrParish) m ON s.CountyOrParish <=> m.CountyOrParish""",
                        sales=data.cleaned, matched=matched)
    return with_quantiles(base, matched, ["CountyOrParish"], {
        "median_change_from_first_percent": ("from_first", 0.5),
        "median_change_from_last_percent": ("from_last", 0.5)})


def county_months_of_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Per county and month: homes on the market at its end, homes sold in it, and their ratio.

    Sold and listing lines with one ``ListingKey`` are one home, listed on its first listing date
    and sold on its first close date.
    """
    data = MarketData.from_parquet(spark, folder, persist=False)
    day = lambda c: f"CAST({to_timestamp_iso_sql(c)} AS DATE)"
    states = ", ".join(f"'{s}'" for s in ENDED_STATES)
    months = ", ".join(f"last_day(DATE '{m[:4]}-{m[4:]}-01')" for m in data.months)
    return sqlframe.run(f"""
        WITH lines AS (
          SELECT ListingKey, CountyOrParish, {day('ListingContractDate')} AS listed, {day('CloseDate')} AS sold,
                 false AS ended FROM {{sold}}
          UNION ALL
          SELECT ListingKey, CountyOrParish, {day('ListingContractDate')}, CAST(NULL AS DATE),
                 coalesce(StandardStatus IN ({states}), false) FROM {{listings}}),
        homes AS (
          SELECT min(CountyOrParish) AS CountyOrParish, min(listed) AS listed, min(sold) AS sold,
                 max(ended) AS ended
          FROM lines WHERE ListingKey IS NOT NULL GROUP BY ListingKey),
        monthly AS (
          SELECT CountyOrParish, month_end, last_day(sold) <=> month_end AS sold_then,
                 coalesce(listed <= month_end AND IF(sold IS NULL, NOT ended, sold > month_end), false) AS active
          FROM homes LATERAL VIEW explode(array({months})) m AS month_end),
        counts AS (
          SELECT CountyOrParish, substr(CAST(month_end AS STRING), 1, 7) AS year_month,
                 count_if(active) AS active_homes, count_if(sold_then) AS sold_homes
          FROM monthly WHERE active OR sold_then GROUP BY CountyOrParish, month_end)
        SELECT *, active_homes / nullif(sold_homes, 0L) AS months_of_supply FROM counts""",
                        sold=data.combined_sold, listings=data.combined_listings)


# Comparable sales --------------------------------------------------------------------------

def _distance_sql() -> str:
    """Great-circle distance in km between a listing ``l`` and a sale ``s``."""
    half = lambda c: f"pow(sin(radians(s.{c} - l.{c}) / 2), 2)"
    return (f"2 * {EARTH_KM}D * asin(sqrt(least(1D, {half('Latitude')} + "
            f"cos(radians(l.Latitude)) * cos(radians(s.Latitude)) * {half('Longitude')})))")


def comparable_candidates(sales: DataFrame) -> DataFrame:
    """Sales with a price, point, type and area, each with the lines that go before it.

    Lines with one key and close day are one sale, and of those that suit a listing the lowest
    ``line_id`` counts. A line that has a lower one of equal type and area can never count;
    ``earlier`` lists type and area of the other lower ones.
    """
    single = sqlframe.run(f"""
        SELECT ListingKey, day, PropertySubType, LivingArea, line.* FROM (
          SELECT ListingKey, CAST(CloseDate AS DATE) AS day, PropertySubType, LivingArea,
                 min(struct(line_id, Latitude, Longitude, ClosePrice)) AS line
          FROM {{s}} WHERE ClosePrice IS NOT NULL AND CloseDate IS NOT NULL AND PropertySubType IS NOT NULL
            AND LivingArea > 0 AND {usable_point_sql()}
          GROUP BY ListingKey, CAST(CloseDate AS DATE), PropertySubType, LivingArea,
                   IF(ListingKey IS NULL, line_id, NULL))""", s=sales)
    return sqlframe.run("""
        SELECT *, IF(ListingKey IS NULL, array(), collect_list(struct(PropertySubType, LivingArea)) OVER (
                 PARTITION BY ListingKey, day, IF(ListingKey IS NULL, line_id, NULL) ORDER BY line_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS earlier
        FROM {s}""", s=single)


def _place_sql(column: str, cell: float | None) -> str:
    return f"CAST(floor({column} / {cell}) AS INT)" if cell else "0"


def _year_sql(day: str) -> str:
    return f"CAST(floor(datediff({day}, DATE '1970-01-01') / 365) AS INT)"


def _area_step_sql(area: str) -> str:
    return f"CAST(floor(ln({area}) / {AREA_STEP}) AS INT)"


def _in_cells(sales: DataFrame, cell: float | None) -> DataFrame:
    """Sales with the keys on which listings meet them."""
    return sqlframe.select(sales, [
        "*", f"{_place_sql('Latitude', cell)} AS cell_y", f"{_place_sql('Longitude', cell)} AS cell_x",
        f"{_year_sql('day')} AS year", f"{_area_step_sql('LivingArea')} AS step"])


def search_cells(sales: DataFrame) -> list[float]:
    """Widths of the cells to search, the smallest first: ``SEARCH_CELLS`` and, where sales are dense, finer ones."""
    cells = [*SEARCH_CELLS]
    while cells[0] / 5 >= SMALLEST_CELL:
        fullest = sqlframe.run("SELECT max(n) FROM (SELECT count(1) AS n FROM {s} GROUP BY PropertySubType, cell_y, cell_x, "
                               "year, step)", s=_in_cells(sales, cells[0])).first()[0]
        if (fullest or 0) <= CELL_SALES:
            break
        cells.insert(0, cells[0] / 5)
    return cells


def _nearest_within(listings: DataFrame, sales: DataFrame, cell: float | None) -> DataFrame:
    """The nearest suitable sales in a listing's cell and the eight around it (None: anywhere).

    Both sides also meet on a year of close dates and a step of areas, of which a listing needs
    two each at most. Both sides are shuffled: sales take far more memory than their files suggest, so
    they must not be sent whole to the driver and every task.
    """
    def around(column: str) -> str:
        place = _place_sql(column, cell)
        return f"sequence({place} - 1, {place} + 1)" if cell else "array(0)"

    return sqlframe.run(f"""
        WITH l AS (
          SELECT * FROM {{listings}}
          LATERAL VIEW explode({around('Latitude')}) a AS cell_y LATERAL VIEW explode({around('Longitude')}) b AS cell_x
          LATERAL VIEW explode(sequence({_year_sql('date_sub(day, 365)')}, {_year_sql('date_sub(day, 1)')})) c AS year
          LATERAL VIEW explode(sequence({_area_step_sql('LivingArea * 0.7999D')}, {_area_step_sql('LivingArea * 1.2001D')})) d
            AS step),
        pairs AS (
          SELECT /*+ MERGE(s) */ l.line_id, l.Latitude, s.line_id AS sale_line_id, {_distance_sql()} AS distance_km, s.ClosePrice
          FROM l JOIN {{sales}} s USING (PropertySubType, cell_y, cell_x, year, step)
          WHERE datediff(l.day, s.day) BETWEEN 1 AND 365 AND 5 * abs(s.LivingArea - l.LivingArea) <= l.LivingArea
            AND NOT exists(s.earlier, e -> e.PropertySubType = PropertySubType
                           AND 5 * abs(e.LivingArea - l.LivingArea) <= l.LivingArea))
        SELECT * FROM (
          SELECT *, CAST(row_number() OVER (PARTITION BY line_id ORDER BY distance_km, sale_line_id) AS BIGINT) AS rank
          FROM pairs) WHERE rank <= {NEAREST}""", listings=listings, sales=_in_cells(sales, cell))


def nearest_comparable_sales(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """(line_id, rank, sale_line_id, distance_km, ClosePrice) of each listing's nearest sales.

    Listings look around in small cells first. One is done when its last sale is nearer than
    anything outside those cells can be; only the others go on to wider cells. The denser the sales,
    the smaller the first cells, so a listing in a large city doesn't meet all sales around it.
    """
    found = None
    for cell in (*search_cells(sales), None):
        nearest = materialize(_nearest_within(listings, sales, cell), "nearest-sales")
        if cell:
            reach = f"{EARTH_KM}D * asin(cos(radians(Latitude)) * sin(radians({cell}D)))"
            done = nearest.where(f"rank = {NEAREST} AND distance_km < {reach}").select("line_id").hint("merge")
            nearest = nearest.join(done, "line_id", "left_semi")
            listings = materialize(listings.join(done, "line_id", "left_anti"), "open-listings")
        nearest = nearest.select("line_id", "rank", "sale_line_id", "distance_km", "ClosePrice")
        found = nearest if found is None else found.unionByName(nearest)
    return found


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """For every active listing, the five nearest sales of the year before with the same type and
    an area within a fifth of its own."""
    data = MarketData.from_parquet(spark, folder, sold_columns=[*REPORT_COLUMNS, "PropertySubType"])
    active = sqlframe.run(f"""
        SELECT line_id, PropertySubType, CAST({to_timestamp_iso_sql('ListingContractDate')} AS DATE) AS day,
               {', '.join(f'{to_double_sql(c)} AS {c}' for c in ('LivingArea', 'Latitude', 'Longitude'))}
        FROM {{l}} WHERE StandardStatus = 'Active'""", l=newest_lines(_residential_listings(data)))
    usable = active.where(f"PropertySubType IS NOT NULL AND day IS NOT NULL AND LivingArea > 0 AND {usable_point_sql()}")
    return nearest_comparable_sales(materialize(usable, "active-listings"),
                                    materialize(comparable_candidates(data.cleaned), "comparable-candidates"))


# Reference SQL -----------------------------------------------------------------------------

_LISTINGS = f"""{q.LISTED_LISTING_FILES},
{q.chosen_lines_cte('listed_listings', 'listing', with_file=True)},
residential_listings AS (SELECT * FROM listed_listings WHERE PropertyType = 'Residential')"""

_CURRENT = f"""{_LISTINGS},
own_key AS (SELECT *, CASE WHEN ListingKey IS NULL THEN line_id END AS alone FROM residential_listings),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY ListingKey, alone ORDER BY file_month DESC,
           {q.ts('ModificationTimestamp')} DESC NULLS LAST, line_id DESC) AS place,
         count(DISTINCT file_month) OVER (PARTITION BY ListingKey, alone) AS files_seen
  FROM own_key),
current_lines AS (SELECT line_id, {', '.join(LISTING_COLUMNS)}, file_month, files_seen FROM ordered WHERE place = 1)"""

CURRENT_LISTINGS_SQL = f"WITH {_CURRENT} SELECT * FROM current_lines"

RESOLD_LISTING_SUMMARY_SQL = f"""WITH {q.CHOSEN_SOLD_FILES},
{q.chosen_lines_cte('chosen_sold', 'sold')},
dated AS (
  SELECT ListingKey, CountyOrParish, CAST({q.ts('CloseDate')} AS DATE) AS day FROM chosen_sold
  WHERE PropertyType = 'Residential'),
valid AS (SELECT * FROM dated WHERE ListingKey IS NOT NULL AND day IS NOT NULL),
counties AS (SELECT ListingKey, min(CountyOrParish) AS CountyOrParish FROM valid GROUP BY ListingKey),
days AS (SELECT DISTINCT ListingKey, day FROM valid),
gaps AS (
  SELECT ListingKey, CAST(day - lag(day) OVER (PARTITION BY ListingKey ORDER BY day) AS DOUBLE) AS gap FROM days),
grouped AS (
  SELECT CountyOrParish, count(DISTINCT ListingKey) AS resold_listings, count(*) AS resales, {q.sorted_values('gap')} AS l
  FROM gaps JOIN counties USING (ListingKey) WHERE gap IS NOT NULL GROUP BY CountyOrParish)
SELECT CountyOrParish, resold_listings, resales, {q.qlin('l', 0.5)} AS median_days_between_sales FROM grouped"""

LISTING_SALE_MATCH_SQL = f"""WITH {q.CLEANED}, {_LISTINGS},
priced AS (
  SELECT ListingKey, file_month, {q.dbl('ListPrice')} AS price FROM residential_listings WHERE ListingKey IS NOT NULL),
months AS (SELECT ListingKey, count(DISTINCT file_month) AS files FROM priced GROUP BY ListingKey),
highest AS (SELECT ListingKey, file_month, max(price) AS price FROM priced WHERE price > 0 GROUP BY ALL),
ends AS (
  SELECT ListingKey, arg_min(price, file_month) AS first_price, arg_max(price, file_month) AS last_price
  FROM highest GROUP BY ListingKey),
matched AS (
  SELECT CountyOrParish, files, 100 * (ClosePrice - first_price) / first_price AS a,
         100 * (ClosePrice - last_price) / last_price AS b
  FROM cleaned LEFT JOIN months USING (ListingKey) LEFT JOIN ends USING (ListingKey)),
grouped AS (
  SELECT CountyOrParish, count(*) AS sales, count(files) AS matched_sales, count(*) FILTER (WHERE files > 1) AS relisted_sales,
         {q.sorted_values('a')} AS a, {q.sorted_values('b')} AS b FROM matched GROUP BY CountyOrParish)
SELECT CountyOrParish, sales, matched_sales, relisted_sales, {q.qlin('a', 0.5)} AS median_change_from_first_percent,
       {q.qlin('b', 0.5)} AS median_change_from_last_percent FROM grouped"""

COUNTY_MONTHS_OF_SUPPLY_SQL = f"""WITH {q.CHOSEN_SOLD_FILES}, {q.chosen_lines_cte('chosen_sold', 'sold')}, {_LISTINGS},
dated AS (
  SELECT ListingKey, CountyOrParish, {q.ts('ListingContractDate')}::DATE AS listed, {q.ts('CloseDate')}::DATE AS sold,
         NULL AS state FROM chosen_sold WHERE PropertyType = 'Residential'
  UNION ALL
  SELECT ListingKey, CountyOrParish, {q.ts('ListingContractDate')}::DATE, NULL, StandardStatus FROM residential_listings),
homes AS (
  SELECT ListingKey, min(CountyOrParish) AS CountyOrParish, min(listed) AS listed, min(sold) AS sold,
         count(*) FILTER (WHERE state IN ('Closed', 'Expired', 'Withdrawn', 'Canceled')) > 0 AS ended
  FROM dated WHERE ListingKey IS NOT NULL GROUP BY ListingKey),
months AS (SELECT unnest(range(DATE '2024-01-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS first_day),
counts AS (
  SELECT CountyOrParish, strftime(first_day, '%Y-%m') AS year_month,
         count(*) FILTER (WHERE listed < first_day + INTERVAL 1 MONTH
           AND (sold >= first_day + INTERVAL 1 MONTH OR sold IS NULL AND NOT ended)) AS active_homes,
         count(*) FILTER (WHERE sold >= first_day AND sold < first_day + INTERVAL 1 MONTH) AS sold_homes
  FROM homes, months GROUP BY ALL)
SELECT *, active_homes / nullif(sold_homes, 0) AS months_of_supply FROM counts WHERE active_homes + sold_homes > 0"""

# Distances are left out: their last digits depend on the engine's trigonometric functions.
COMPARABLE_SALES_SQL = f"""WITH {q.CLEANED}, {_CURRENT},
active AS (
  SELECT line_id, PropertySubType, {q.ts('ListingContractDate')}::DATE AS day, {q.dbl('LivingArea')} AS area,
         {q.dbl('Latitude')} AS Latitude, {q.dbl('Longitude')} AS Longitude
  FROM current_lines WHERE StandardStatus = 'Active'),
pairs AS (
  SELECT a.line_id, c.line_id AS sale_line_id, c.ClosePrice, c.ListingKey, c.CloseDate::DATE AS day,
         2 * 6371 * asin(sqrt(pow(sin(radians(c.Latitude - a.Latitude) / 2), 2) + cos(radians(a.Latitude))
           * cos(radians(c.Latitude)) * pow(sin(radians(c.Longitude - a.Longitude) / 2), 2))) AS distance
  FROM active a JOIN cleaned c ON a.PropertySubType = c.PropertySubType
  WHERE date_diff('day', c.CloseDate::DATE, a.day) BETWEEN 1 AND 365 AND c.ClosePrice IS NOT NULL
    AND 5 * abs(c.LivingArea - a.area) <= a.area AND c.{q.USABLE.strip('()').replace('Longitude', 'c.Longitude')}
    AND a.{q.USABLE.strip('()').replace('Longitude', 'a.Longitude')}),
single AS (
  SELECT *, row_number() OVER (PARTITION BY line_id, ListingKey, day, CASE WHEN ListingKey IS NULL THEN sale_line_id END
                               ORDER BY sale_line_id) AS copy FROM pairs),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY distance, sale_line_id) AS rank FROM single WHERE copy = 1)
SELECT line_id, rank, sale_line_id, ClosePrice FROM placed WHERE rank <= 5"""
