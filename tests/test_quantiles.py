"""Exact quantiles against a brute-force computation, with one hot group."""

from __future__ import annotations

import random

import numpy as np
import pytest

from homesale.operators.quantiles import approx_quantiles, exact_quantiles

PROBS = (0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0)


def _rows():
    rng = random.Random(7)
    rows = []
    # A hot group holding most rows, with many ties.
    for i in range(3000):
        rows.append(("hot", float(rng.choice([1, 2, 2, 3, 5, 8, 13, 13, 13])) * rng.randint(1, 40),
                     float(rng.gauss(0, 1))))
    # Small groups, a group of one, a null group key and null values.
    for i in range(40):
        rows.append(("small", float(i % 7), None if i % 5 == 0 else float(-i)))
    rows.append(("single", 42.0, None))
    rows += [(None, 1.0, 2.0), (None, 3.0, None), (None, None, None)]
    rows.append(("empty", None, None))
    return rows


def _expected(rows, fields):
    out = {}
    groups = {r[0] for r in rows}
    for g in groups:
        for j, f in enumerate(fields, start=1):
            xs = sorted(r[j] for r in rows if r[0] == g and r[j] is not None)
            if not xs:
                continue
            for p in PROBS:
                pos = (len(xs) - 1) * p
                lo, hi = int(np.floor(pos)), int(np.ceil(pos))
                frac = pos - lo
                if frac == 0:
                    v = xs[lo]
                elif frac == 0.5:
                    v = (xs[lo] + xs[hi]) / 2
                else:
                    v = xs[lo] + (xs[hi] - xs[lo]) * frac
                out[(g, f, p)] = (len(xs), v)
    return out


def test_exact_quantiles_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, a double, b double").repartition(5)
    got = {(r["g"], r["field"], r["p"]): (r["n"], r["value"])
           for r in exact_quantiles(df, ["a", "b"], PROBS, ["g"]).collect()}
    want = _expected(rows, ["a", "b"])
    assert set(got) == set(want)
    for key, (n, v) in want.items():
        assert got[key][0] == n, key
        assert got[key][1] == pytest.approx(v, rel=1e-12, abs=1e-12), key


def test_global_quantiles_without_groups(spark):
    values = [float(v) for v in range(1, 1001)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r["p"]: r["value"] for r in
           exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 250.75, 0.5: 500.5, 0.75: 750.25}


def test_approx_quantiles_within_rank_error(spark):
    xs = list(range(200_000))
    df = spark.createDataFrame([(float(x),) for x in xs], "x double").repartition(7)
    accuracy = 1000
    for r in approx_quantiles(df, ["x"], [0.1, 0.5, 0.9], accuracy=accuracy).collect():
        rank = int(r["value"])
        assert abs(rank - r["p"] * len(xs)) <= len(xs) / accuracy + 1
