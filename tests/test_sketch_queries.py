"""Queries without exact reference SQL, checked against brute force over the same rows."""

from __future__ import annotations

import math
import os

import pytest

from homesale.operators import features as feature_ops
from homesale.plans import features
from homesale.plans.context import MarketData


@pytest.fixture(scope="module")
def small(spark, data_root):
    folder = os.path.join(data_root, "odd")
    enriched = MarketData.from_parquet(spark, folder, persist=False).enriched
    return folder, enriched.collect()


def _exact(values, p):
    xs = sorted(values)
    pos = (len(xs) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def _rank_ok(values, value, p, accuracy):
    """The sketch value's rank range meets p * n within the sketch's rank error."""
    xs = sorted(values)
    n = len(xs)
    below = sum(1 for x in xs if x < value)
    upto = sum(1 for x in xs if x <= value)
    slack = n / accuracy + 1
    return upto > 0 and below - slack <= p * n <= upto + slack


def test_engineered_metric_distribution_matches_brute_force(spark, small):
    folder, rows = small
    got = {r["metric"]: r for r in features.engineered_metric_distribution(spark, folder).collect()}
    assert set(got) == set(feature_ops.DISTRIBUTION_METRICS)
    for metric, r in got.items():
        values = [float(row[metric]) for row in rows if row[metric] is not None]
        assert r["count"] == len(values)
        assert (r["min"], r["max"]) == (min(values), max(values))
        assert r["mean"] == pytest.approx(sum(values) / len(values), rel=1e-12)
        for name, p in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
            assert r[name] == pytest.approx(_exact(values, p), rel=1e-12, abs=1e-12), (metric, name)
