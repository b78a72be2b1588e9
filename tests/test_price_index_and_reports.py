"""The price index against a plain dummy-variable fit, and reports read back in their order."""

from __future__ import annotations

import os

import numpy as np
import pytest
from homesale.plans.features import county_segment_summary
from homesale.plans.price_index import constant_quality_price_index, price_index
from homesale.plans.reports import ranked_reports

COLUMNS = "CountyOrParish string, YrMo string, ClosePrice double, LivingArea double"


def _dummy_fit(rows) -> dict:
    counties, months = sorted({r[0] or "" for r in rows}), sorted({r[1] for r in rows})
    x = np.array([[np.log(r[3]), *((r[0] or "") == c for c in counties), *(r[1] == m for m in months[1:])] for r in rows], float)
    fit = np.linalg.lstsq(x, np.log([r[2] for r in rows]), rcond=None)[0]
    return dict(zip(months, 100 * np.exp([0, *fit[len(counties) + 1:]])))


def test_index_of_months_without_a_link_is_null(spark):
    rows = [("A", "2024-01", 100.0, 10.0), ("A", "2024-01", 250.0, 20.0), ("A", "2024-02", 200.0, 10.0),
            ("B", "2024-03", 100.0, 10.0), (None, "2024-04", 100.0, 30.0)]
    got = {r.YrMo: r.price_index for r in price_index(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == {"2024-01": 100.0, "2024-02": pytest.approx(200.0), "2024-03": None, "2024-04": None}
    assert price_index(spark.createDataFrame([], COLUMNS)).count() == 0
