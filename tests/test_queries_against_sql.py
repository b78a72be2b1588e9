"""Every query with reference SQL returns exactly what that SQL returns over the same tables.

The SQL states each result independently of the Spark plan (DuckDB over the Parquet tables);
rows are compared as multisets with exact values. ``odd`` is a small copy of the tables with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from sql_compare import assert_same_as_sql
from homesale.plans import  homes


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_comparable_sales(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same_as_sql(homes.comparable_sales(spark, folder).drop("distance_km"), homes.COMPARABLE_SALES_SQL, folder)
