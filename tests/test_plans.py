"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os
from homesale.plans.context import MarketData


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_rate_join_broadcasts_the_monthly_table(spark, data_root, capsys):
    data = MarketData.from_parquet(spark, os.path.join(data_root, "sf0.001"), persist=False)
    plan = _plan(data.sold_with_rates, capsys)
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan
    assert "SortMergeJoin" not in plan
