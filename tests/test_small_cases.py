"""Hand-written cases with the values that users should get, on tables built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from homesale.functions.text import to_double, to_timestamp_iso
from homesale.operators import features, filters
from homesale.plans import profiling
from homesale.plans.context import MarketData
from homesale.plans.features import REPORT_COLUMNS
from homesale.sources.extracts import ExtractTables
from homesale.sources.sinks import read_table, write_report

FILES = "file_name string, dataset string, file_month string, variant string, header array<string>"
HEADER = ["ListingKey", "PropertyType", "CloseDate", "ClosePrice", "LivingArea", "City"]


@pytest.fixture
def market(spark):
    """A function that makes market data of sold lines (close date, type, price, city)."""
    def build(sold, header=HEADER):
        files = [("Sold202401.csv", "sold", "202401", "normal", header),
                 ("Listing202401.csv", "listing", "202401", "normal", ["ListingKey", "PropertyType", "ListingContractDate"])]
        lines = [(i, "Sold202401.csv", f"K{i}", kind, date, price, None, city)
                 for i, (date, kind, price, city) in enumerate(sold)]
        tables = ExtractTables(
            spark.createDataFrame(files, FILES),
            spark.createDataFrame(lines, "line_id long, source_file string, " + ", ".join(f"{c} string" for c in HEADER)),
            spark.createDataFrame([(1, "Listing202401.csv", "K1", "Residential", "2024-01-09")],
                                  "line_id long, source_file string, ListingKey string, PropertyType string, "
                                  "ListingContractDate string"))
        weekly = spark.createDataFrame([("2024-01-04", "6.5"), ("2024-01-11", "7.0")], "day string, rate string")
        return MarketData(spark, tables, weekly, None, persist=False)

    return build


@pytest.mark.parametrize("zone", ["Africa/Cairo", "America/Havana", "Pacific/Kiritimati"])
def test_dates_ignore_the_session_zone(spark, zone):
    days = [("2024-04-26", "2024-05-10"), ("2024-03-01", "2024-03-15"), ("1994-12-31", "1994-12-30")]
    df = spark.createDataFrame(days, "a string, b string").select(
        *(to_timestamp_iso(c).alias(n) for c, n in (("a", "PurchaseContractDate"), ("b", "CloseDate"))))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = df.selectExpr(features.duration_sql()["ContractToCloseDays"],
                            features.calendar_sql("PurchaseContractDate")["YrMo"]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [(14, "2024-04"), (14, "2024-03"), (-1, "1994-12")]


def test_a_final_line_break_is_no_number_or_date(spark):
    df = spark.createDataFrame([("123", "2024-01-15"), ("123\n", "2024-01-15\n")], "n string, d string")
    got = df.select(to_double("n"), to_timestamp_iso("d")).collect()
    assert [tuple(r) for r in got] == [(123.0, dt.datetime(2024, 1, 15)), (None, None)]


def test_types_come_from_all_lines_and_counts_from_residential(market):
    data = market([("2024-01-02", "Residential", "5", "7"), ("2024-01-02", "Land", "6", "Oakton")])
    got = {r["column"]: r for r in profiling.null_report(data).collect()}
    assert (got["City"]["dtype"], got["City"]["non_null_count"]) == ("string", 1)
    assert got["LivingArea"]["null_percent"] == 100


def test_distribution_statuses(market):
    data = market([("2024-01-02", "Residential", "$5", None)], [c for c in HEADER if c != "DaysOnMarket"])
    got = {r["field"]: r["status"] for r in profiling.profile_reports(data)["numeric_distribution"].collect()}
    assert got == {"ClosePrice": "OK", "LivingArea": "NO NUMERIC VALUES", "DaysOnMarket": "COLUMN NOT FOUND"}


def test_stage_names_every_column_it_lacks(market):
    with pytest.raises(filters.StageInputError) as error:
        market([("2024-01-02", "Residential", "5", None)]).cleaning_input
    assert "cleaning" in str(error.value) and "DaysOnMarket" in str(error.value) and "Latitude" in str(error.value)


def test_reports_do_not_read_remarks(spark, data_root):
    data = MarketData.from_parquet(spark, os.path.join(data_root, "sf0.001"), sold_columns=REPORT_COLUMNS)
    assert "PublicRemarks" not in data.cleaned.columns and "PublicRemarks" not in data.enriched.columns


def test_written_report_reads_back_in_order(spark, tmp_path):
    rows = [(i, 'a "quoted", \\ text\nof two lines ' + "é") for i in range(50, 0, -1)]
    df = spark.createDataFrame(rows, "n int, label string").repartition(6)
    back = read_table(spark, write_report(df, str(tmp_path / "report"), order_by=["n DESC"]), "csv").collect()
    assert [(int(r.n), r.label) for r in back] == rows
