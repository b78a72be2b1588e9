"""The nearest comparable sales against a search through all sales, where most lie in one small area."""

from __future__ import annotations

import datetime as dt
import math
import random

from homesale.plans import homes

DAY = dt.date(2025, 3, 1)


def _km(a, b):
    half = lambda x, y: math.sin(math.radians(y - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half(a[0], b[0]) + math.cos(math.radians(a[0]))
                                          * math.cos(math.radians(b[0])) * half(a[1], b[1])))


def _tables(spark):
    """Made-up sales and listings: a dense town, one building with many sales, and some far away."""
    rng = random.Random(3)
    town = lambda: (34.05 + rng.random() / 100, -118.25 + rng.random() / 100)
    far = lambda: (33 + 4 * rng.random(), -121 + 4 * rng.random())
    places = [town() for _ in range(900)] + [(34.0512, -118.2456)] * 60 + [far() for _ in range(60)]
    sales = [(i, f"K{i}", DAY - dt.timedelta(rng.randrange(400)), rng.choice(["House", "Flat"]), rng.uniform(900, 2000),
              *place, 1e5 + i) for i, place in enumerate(places)]
    listings = [(i, rng.choice(["House", "Flat"]), DAY, rng.uniform(900, 2000), *place)
                for i, place in enumerate([town() for _ in range(60)] + [(34.0512, -118.2456)] * 3 + [far() for _ in range(20)])]
    return (sales, spark.createDataFrame(sales, "line_id long, ListingKey string, CloseDate date, PropertySubType string, "
                                                "LivingArea double, Latitude double, Longitude double, ClosePrice double"),
            listings, spark.createDataFrame(listings, "line_id long, PropertySubType string, day date, LivingArea double, "
                                                      "Latitude double, Longitude double"))


def test_dense_sales_are_searched_in_small_cells(spark, monkeypatch):
    monkeypatch.setattr(homes, "CELL_SALES", 12)
    sales, sold, listings, listed = _tables(spark)
    candidates = homes.comparable_candidates(sold)
    cells = homes.search_cells(candidates)
    assert len(cells) > len(homes.SEARCH_CELLS) and cells == sorted(cells) and cells[0] >= homes.SMALLEST_CELL
    want = set()
    for line_id, kind, day, area, *place in listings:
        near = sorted((_km(place, s[5:7]), s[0]) for s in sales if s[3] == kind and 1 <= (day - s[2]).days <= 365
                      and 5 * abs(s[4] - area) <= area)
        want |= {(line_id, rank, sale) for rank, (_, sale) in enumerate(near[:homes.NEAREST], 1)}
    got = homes.nearest_comparable_sales(listed, candidates).select("line_id", "rank", "sale_line_id").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_few_or_no_sales_need_no_smaller_cells(spark):
    _, sold, _, _ = _tables(spark)
    few = homes.comparable_candidates(sold.where("line_id < 100"))
    assert homes.search_cells(few) == homes.search_cells(few.limit(0)) == [*homes.SEARCH_CELLS]


def test_sales_are_not_sent_whole_to_every_task(spark, capsys):
    _, sold, _, listed = _tables(spark)
    homes._nearest_within(listed, homes.comparable_candidates(sold), 0.1).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
