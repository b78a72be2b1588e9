"""What changes from one monthly delivery to the next: the files' columns and reports already given out.

Both reports combine lines on every partition before they are shuffled, and find exact medians
without gathering a file or a month in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesale.functions.text import ident, sql_literal, to_double_sql, to_timestamp_iso_sql
from homesale.operators import filters, sqlframe
from homesale.operators.quantiles import exact_quantiles, with_quantiles
from homesale.plans import sqltext as q
from homesale.plans.context import MarketData
from homesale.sources.extracts import LISTING_COLUMNS, SOLD_COLUMNS, chosen_files
from homesale.sources.sinks import materialize


def column_profile(lines: DataFrame) -> DataFrame:
    """(file_month, column, missing_percent, median_value) of ``lines``, whose missing values are null.

    The median is that of the values that are numbers, null if none is.
    """
    columns = [c for c in lines.columns if c not in ("line_id", "file_month", "variant")]
    filled = ", ".join(f"count({ident(c)}) AS {ident(c)}" for c in columns)
    pairs = ", ".join(f"struct({sql_literal(c)} AS column, 100D * (n - {ident(c)}) / n AS missing_percent)" for c in columns)
    medians = exact_quantiles(sqlframe.select(lines, ["file_month", *(f"{to_double_sql(ident(c))} AS {ident(c)}" for c in columns)]),
                              columns, [0.5], ["file_month"])
    return sqlframe.run(f"""
        SELECT p.*, value AS median_value
        FROM (SELECT file_month, inline(array({pairs}))
              FROM (SELECT file_month, count(1) AS n, {filled} FROM {{lines}} GROUP BY file_month)) p
        LEFT JOIN {{medians}} m ON p.file_month = m.file_month AND column = field""", lines=lines, medians=medians)


def compare_deliveries(files: DataFrame, profile: DataFrame) -> DataFrame:
    """Each file's columns beside those of the file before; see :func:`delivery_drift_report`.

    ``files`` comes from ``chosen_files`` for one dataset, ``profile`` from :func:`column_profile`.
    """
    return sqlframe.run("""
        WITH named AS (
          SELECT *, explode(array_union(read_header, previous_header)) AS column FROM (
            SELECT dataset, file_month, read_header, lag(file_month) OVER (ORDER BY file_month) AS previous_month,
                   lag(read_header) OVER (ORDER BY file_month) AS previous_header FROM {files})
          WHERE previous_month IS NOT NULL),
        changes AS (
          SELECT dataset, file_month, previous_month, column, array_contains(read_header, column) AS now,
                 array_contains(previous_header, column) AS before FROM named)
        SELECT dataset, c.file_month, c.column,
               CASE WHEN NOT before THEN 'added' WHEN NOT now THEN 'removed' ELSE 'kept' END AS change,
               IF(now, p.missing_percent, NULL) AS missing_percent, IF(before, b.missing_percent, NULL) AS previous_missing_percent,
               IF(now, p.median_value, NULL) AS median_value, IF(before, b.median_value, NULL) AS previous_median_value
        FROM changes c LEFT JOIN {profile} p ON c.file_month = p.file_month AND c.column = p.column
        LEFT JOIN {profile} b ON previous_month = b.file_month AND c.column = b.column""", files=files, profile=profile)


def delivery_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that came, went, emptied or changed their unit since the file before.

    One row for each monthly file but the first and each column of its header or the last one's: the
    percent of lines without a value and the median of the numbers, now and before.
    """
    data = MarketData.from_parquet(spark, folder, persist=False)
    reports = []
    for dataset, lines in (("sold", data.chosen_sold_lines(with_file=True)),
                           ("listing", data.listed_listing_lines(with_file=True))):
        profile = materialize(column_profile(lines), f"{dataset}-column-profile")
        files = chosen_files(data.extract.files, dataset, data.months, fallback=dataset == "sold")
        reports.append(compare_deliveries(files, profile))
    return reports[0].unionByName(reports[1])


def monthly_report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How lines that arrive late change a month's number of sales and median price.

    One row for each close month and each monthly file that brings sales of it: those sales, all up to
    that file, their median price and its change since the row before.
    """
    data = MarketData.from_parquet(spark, folder, persist=False)
    sales = sqlframe.run(f"""
        SELECT substr(CAST(day AS STRING), 1, 7) AS year_month, file_month, ClosePrice FROM (
          SELECT {to_timestamp_iso_sql('CloseDate')} AS day, file_month, {to_double_sql('ClosePrice')} AS ClosePrice FROM {{s}})
        WHERE day IS NOT NULL""", s=filters.residential_exact(data.chosen_sold_lines(with_file=True)))
    reports = materialize(sqlframe.run("""
        SELECT year_month, file_month, new_sales,
               sum(new_sales) OVER (PARTITION BY year_month ORDER BY file_month) AS sales
        FROM (SELECT year_month, file_month, count(1) AS new_sales FROM {s} GROUP BY year_month, file_month)""",
                                       s=sales), "monthly-reports")
    known = sqlframe.run("SELECT r.year_month, r.file_month, ClosePrice FROM {s} s JOIN {r} r "
                         "ON s.year_month = r.year_month AND s.file_month <= r.file_month", s=sales, r=reports)
    return sqlframe.run("""
        SELECT *, 100 * (median_close_price / nullif(lag(median_close_price) OVER (PARTITION BY year_month ORDER BY file_month), 0D)
                         - 1) AS median_change_percent FROM {r}""", r=with_quantiles(
        reports, known, ["year_month", "file_month"], {"median_close_price": ("ClosePrice", 0.5)}))


# Reference SQL -----------------------------------------------------------------------------

def _profile_sql(name: str, lines: str, dataset: str, columns: tuple[str, ...]) -> str:
    parts = "\n  UNION ALL ".join(
        f"SELECT '{dataset}' AS dataset, file_month, '{c}' AS name, 100.0::DOUBLE * count(*) FILTER (WHERE {c} IS NULL) / count(*) "
        f"AS missing, {q.sorted_values(q.dbl(c))} AS l FROM {lines} GROUP BY file_month" for c in columns)
    return f"{name} AS (\n  {parts})"


DELIVERY_DRIFT_REPORT_SQL = f"""WITH {q.CHOSEN_SOLD_FILES}, {q.LISTED_LISTING_FILES},
{q.chosen_lines_cte('chosen_sold', 'sold', with_file=True)},
{q.chosen_lines_cte('listed_listings', 'listing', with_file=True)},
{_profile_sql('sold_profile', 'chosen_sold', 'sold', SOLD_COLUMNS)},
{_profile_sql('listing_profile', 'listed_listings', 'listing', LISTING_COLUMNS)},
files AS (
  SELECT 'sold' AS dataset, * FROM chosen_sold_files UNION ALL SELECT 'listing', * FROM listed_listing_files),
held AS (
  SELECT f.dataset, f.file_month, f.name, missing, {q.qlin('l', 0.5)} AS median
  FROM (SELECT dataset, file_month, unnest(read_header) AS name FROM files) f
  LEFT JOIN (FROM sold_profile UNION ALL FROM listing_profile) p
    ON f.dataset = p.dataset AND f.file_month = p.file_month AND f.name = p.name),
steps AS (
  SELECT dataset, file_month, max(file_month) OVER (PARTITION BY dataset ORDER BY file_month
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous FROM files),
now AS (SELECT h.*, previous FROM held h JOIN steps USING (dataset, file_month) WHERE previous IS NOT NULL),
before AS (SELECT s.dataset, s.file_month, name, missing, median FROM held h JOIN steps s
           ON s.dataset = h.dataset AND s.previous = h.file_month)
SELECT dataset, file_month, name AS "column",
       CASE WHEN b.name IS NULL THEN 'added' WHEN n.name IS NULL THEN 'removed' ELSE 'kept' END AS change,
       n.missing AS missing_percent, b.missing AS previous_missing_percent,
       n.median AS median_value, b.median AS previous_median_value
FROM now n FULL JOIN before b USING (dataset, file_month, name)"""

MONTHLY_REPORT_REVISIONS_SQL = f"""WITH {q.CHOSEN_SOLD_FILES},
{q.chosen_lines_cte('chosen_sold', 'sold', with_file=True)},
dated AS (
  SELECT strftime({q.ts('CloseDate')}, '%Y-%m') AS year_month, file_month, {q.dbl('ClosePrice')} AS price
  FROM chosen_sold WHERE PropertyType = 'Residential' AND {q.ts('CloseDate')} IS NOT NULL),
reports AS (SELECT year_month, file_month, count(*) AS new_sales FROM dated GROUP BY ALL),
known AS (
  SELECT r.year_month, r.file_month, new_sales, count(*) AS sales, {q.sorted_values('price')} AS l
  FROM reports r JOIN dated d ON r.year_month = d.year_month AND d.file_month <= r.file_month GROUP BY ALL),
medians AS (SELECT year_month, file_month, new_sales, sales, {q.qlin('l', 0.5)} AS median_close_price FROM known)
SELECT *, 100 * (median_close_price
                 / nullif(lag(median_close_price) OVER (PARTITION BY year_month ORDER BY file_month), 0) - 1) AS median_change_percent
FROM medians"""
