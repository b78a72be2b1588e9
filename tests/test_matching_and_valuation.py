"""Homes are recognised without their keys, and prices estimated without a look at them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import median

import pytest

from homesale.plans import matching, valuation
from homesale.plans.context import MarketData
from homesale.sources.sinks import read_table

LINE = "dataset STRING, line_id BIGINT, UnparsedAddress STRING, PropertySubType STRING, LivingArea STRING, " \
       "Latitude STRING, Longitude STRING, ListingContractDate STRING"


def _pairs(groups) -> int:
    return sum(math.comb(n, 2) for n in groups.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_homes_agree_with_the_listing_keys_left_out(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    homes = {(r.dataset, r.line_id): r.home_id for r in matching.same_home_matching(spark, path).collect()}
    data = MarketData.from_parquet(spark, path, persist=False)
    keys = {(name, r.line_id): r.ListingKey for name, lines in (("listing", data.combined_listings), ("sold", data.combined_sold))
            for r in lines.select("line_id", "ListingKey").collect()}
    assert homes.keys() == keys.keys() and None not in homes.values()
    both = Counter((homes[line], key) for line, key in keys.items() if key)
    by_home = Counter(homes[line] for line, key in keys.items() if key)
    by_key = Counter(key for key in keys.values() if key)
    assert _pairs(both) >= 0.98 * _pairs(by_home)
    assert _pairs(both) >= 0.95 * _pairs(by_key)


def test_spelling_place_and_missing_values(spark):
    # Addresses made up for this test.
    rows = [("listing", 1, "12 Elm St, Oakton, CA 90001-1234", "House", "900", "34.5", "-118.5", "2024-02-30"),
            ("sold", 1, "  12 ELM St,  Oakton, ca 90001 ", "House", "900", None, None, "2024-03-01"),
            ("listing", 2, None, "House", "900", "34.50", "-118.5", "2024-01-15"),
            ("listing", 3, "14 Elm St, Oakton, CA 90001", "House", "900", "34.6", "-118.5", None),
            ("listing", 4, "16 Elm St, Oakton, CA 90001", "House", "800", "34.6", "-118.5", None),
            ("listing", 5, None, "House", "800", "34.6", "-118.5", None),
            ("listing", 6, None, None, None, None, None, None), ("listing", 7, None, None, None, "0", "0", None),
            ("listing", 8, "to be announced", None, None, None, None, None)]
    found = matching.match_homes(spark.createDataFrame(rows, LINE)).collect()
    homes = defaultdict(set)
    for r in found:
        homes[r.home_id].add((r.dataset, r.line_id))
        assert str(r.first_listed) == ("2024-01-15" if ("sold", 1) in homes[r.home_id] or r.line_id in (1, 2) else "None")
    alone = [{("listing", i)} for i in range(3, 9)]
    assert sorted(homes.values(), key=sorted) == sorted([{("listing", 1), ("sold", 1), ("listing", 2)}, *alone], key=sorted)
    assert matching.match_homes(spark.createDataFrame([], LINE)).count() == 0


def test_estimates_are_as_good_as_county_medians(spark, data_root, tmp_path):
    data = MarketData.from_parquet(spark, f"{data_root}/sf0.01")
    written = valuation.value_job(data, str(tmp_path))
    tested = read_table(spark, written["latest_sale_estimates"]).collect()
    sales = data.cleaned.where("CloseDate IS NOT NULL AND ClosePrice IS NOT NULL AND LivingArea IS NOT NULL").select(
        "line_id", "CountyOrParish", "year_month", "ClosePrice", "LivingArea").collect()
    latest = sorted({r.year_month for r in sales})[-valuation.LATEST:]
    assert {r.line_id for r in tested} == {r.line_id for r in sales if r.year_month in latest}
    assert all(r.estimated_price > 0 for r in tested)

    rates = defaultdict(list)
    for r in sales:
        if r.year_month not in latest:
            rates[r.CountyOrParish].append(r.ClosePrice / r.LivingArea)
    estimates = {r.line_id: r.estimated_price for r in tested}
    known = [r for r in sales if r.year_month in latest and r.CountyOrParish in rates]
    error = median(abs(estimates[r.line_id] - r.ClosePrice) / r.ClosePrice for r in known)
    simple = median(abs(r.LivingArea * median(rates[r.CountyOrParish]) - r.ClosePrice) / r.ClosePrice for r in known)
    assert error <= 1.1 * simple
    report = read_table(spark, written["estimate_errors"], "csv").first()
    assert int(report.sales) == len(tested)
    assert float(report.median_error) == pytest.approx(median(abs(r.estimated_price - r.ClosePrice) / r.ClosePrice for r in tested))
    assert read_table(spark, written["active_listing_estimates"]).where("estimated_price > 0").count() > 0


def test_estimates_without_earlier_sales_and_with_missing_traits(spark):
    homes = spark.createDataFrame(
        [(i, f"2024-0{1 + i % 4}", 100_000.0 + i, None, None, None, 1000.0, None) for i in range(40)],
        "line_id BIGINT, year_month STRING, ClosePrice DOUBLE, CountyOrParish STRING, PostalCode STRING, PropertySubType STRING, "
        "LivingArea DOUBLE, YearBuilt DOUBLE")
    sales = valuation.with_traits(homes, ["line_id", "year_month", "ClosePrice"])
    earlier, latest = valuation.latest_months(sales)
    rows = valuation.estimate_prices(latest, *valuation.learn_effects(earlier), ["line_id"]).collect()
    assert len(rows) == 30 and all(r.estimated_price == pytest.approx(100_018, abs=1) for r in rows)
    nothing, latest = valuation.latest_months(latest)
    assert valuation.estimate_prices(latest, *valuation.learn_effects(nothing), ["line_id"]).count() == 0
