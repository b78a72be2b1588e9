"""Text-to-value expressions on made-up cells, including markers, junk and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from homesale.functions import text


def _eval(spark, sql_builder, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    return [r[0] for r in df.selectExpr(f"{sql_builder('c')} AS v").collect()]


def test_missing_markers_become_null(spark):
    cells = ["NA", "n/a", "", "NULL", "null", "#N/A", "None", "nan", " NA", "na", "value", None]
    got = _eval(spark, text.null_if_missing_sql, cells)
    assert got == [None] * 8 + [" NA", "na", "value", None]


def test_to_double_accepts_plain_decimals_only(spark):
    cells = ["1", "-2.5", "+3.", ".5", "1e3", "1,000", "$5", "inf", "NaN", "1e999", " 7", "abc",
             "NA", None]
    got = _eval(spark, text.to_double_sql, cells)
    assert got == [1.0, -2.5, 3.0, 0.5, 1000.0, None, None, None, None, None, None, None, None,
                   None]


def test_currency_text(spark):
    cells = ["$1,234,000", "650000.00", " $12 ", "$", "", "1,2,3", "-$5", "n/a", None]
    got = _eval(spark, text.clean_currency_sql, cells)
    assert got == [1234000.0, 650000.0, 12.0, None, None, 123.0, -5.0, None, None]


def test_iso_timestamps(spark):
    cells = ["2025-02-28", "2025-02-30", "TBD", "2024-06-01 13:45:00", "2024-06-01T13:45:00",
             "2024-6-1", None]
    got = _eval(spark, text.to_timestamp_iso_sql, cells)
    assert got == [dt.datetime(2025, 2, 28), None, None, dt.datetime(2024, 6, 1, 13, 45),
                   dt.datetime(2024, 6, 1, 13, 45), None, None]


@pytest.mark.parametrize("cell,label", [("Residential", "Residential"), (" Land\t", "Land"),
                                        ("", "(missing)"), ("   ", "(blank)"), (None, "(missing)"),
                                        ("NA", "(missing)")])
def test_category_labels(spark, cell, label):
    assert _eval(spark, text.category_label_sql, [cell]) == [label]
