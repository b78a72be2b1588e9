"""Reports for reading: written as files with the most important line first."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from homesale.operators import features, profiling, sqlframe
from homesale.operators.rates import unmatched_months
from homesale.plans.context import REPORT_COLUMNS, MarketData
from homesale.plans.features import COUNTY_ORDER
from homesale.plans.profiling import REPORT_ORDER, null_report
from homesale.plans.rates import UNMATCHED_ORDER
from homesale.session import fresh_work_dir
from homesale.sources.sinks import read_table, write_report


def ranked_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of five written reports in file order: report, position, label and value.

    The files are written first and then read back, so the result shows what a reader finds.
    """
    data = MarketData.from_parquet(spark, folder, persist=False)
    sales = MarketData.from_parquet(spark, folder, sold_columns=REPORT_COLUMNS)
    reports = {
        "property_types": (profiling.category_frequencies(data.profile_lines),
                           REPORT_ORDER["property_type_frequencies"], "PropertyType", "row_count"),
        "null_counts": (null_report(data), REPORT_ORDER["null_profile"], "column", "null_count"),
        "counties": (features.segment_summary(sales.enriched), COUNTY_ORDER, "CountyOrParish", "sold_records"),
        "unmatched_sold_months": (unmatched_months(data.sold_with_rates), UNMATCHED_ORDER,
                                  "year_month", "unmatched_rows"),
        "unmatched_listing_months": (unmatched_months(data.listings_with_rates), UNMATCHED_ORDER,
                                     "year_month", "unmatched_rows"),
    }
    out_dir = fresh_work_dir(spark, "reports")
    lines = []
    for name, (report, order, label, value) in reports.items():
        written = read_table(spark, write_report(report, os.path.join(out_dir, name), order_by=order), "csv")
        lines.append(sqlframe.run(
            f"SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY line) AS BIGINT) AS position, label, value "
            f"FROM (SELECT monotonically_increasing_id() AS line, CAST(`{label}` AS STRING) AS label, "
            f"CAST(`{value}` AS BIGINT) AS value FROM {{r}})", r=written))
    result = lines[0]
    for more in lines[1:]:
        result = result.unionByName(more)
    return result
