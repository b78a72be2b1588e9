"""Point-in-polygon pairs against a brute-force ray cast, with holes, shared edges and
points on boundaries."""

from __future__ import annotations

import json
import math
import random
from collections import Counter

import pytest

from homesale.operators import spatial
from homesale.sources.districts import parse_district_areas

# Made-up districts for the test: a square with a square hole, its right neighbour sharing an
# edge, a multipolygon, a ring with a repeated vertex, and overlapping non-Unified features.
FEATURES = [
    (1, "West", "Unified", {"type": "Polygon", "coordinates": [
        [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]}),
    (2, "East", "Unified", {"type": "Polygon", "coordinates": [
        [[4, 0], [8, 0], [8, 4], [4, 4], [4, 0]]]}),
    (3, "Islands", "Unified", {"type": "MultiPolygon", "coordinates": [
        [[[10, 10], [11, 10], [11, 11], [10, 11], [10, 10]]],
        [[[12, 10], [13, 10], [13, 11], [12, 10]]]]}),
    (4, "Repeat", "Unified", {"type": "Polygon", "coordinates": [
        [[20, 0], [22, 0], [22, 0], [22, 2], [20, 2], [20, 0]]]}),
    (5, "Overlap", "Elementary", {"type": "Polygon", "coordinates": [
        [[0, 0], [8, 0], [8, 4], [0, 0]]]}),
    (6, None, "Unified", {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}),
    (7, "NoShape", "Unified", None),
]

POINTS = [(0.5, 0.5), (1.5, 1.5), (1.0, 1.5), (3, 3), (4, 2), (6, 2), (8, 2), (10.5, 10.5),
          (12.9, 10.5), (12.2, 10.9), (21, 1), (22, 1), (-1, -1), (4, 4), (2, 0.0), (0.1, 3.9)]


def _inside(px, py, rings):
    """Strictly inside: odd crossings of a ray to +x and not on any edge."""
    crossings, on_edge = 0, False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                on_edge = True
            if (y1 > py) != (y2 > py) and (cross > 0) == (y2 > y1):
                crossings += 1
    return crossings % 2 == 1 and not on_edge


def _expected():
    pairs = set()
    for fid, name, kind, geom in FEATURES:
        if kind != "Unified" or name is None or geom is None:
            continue
        polys = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
        for px, py in POINTS:
            if any(_inside(px, py, rings) for rings in polys):
                pairs.add((float(px), float(py), fid, name))
    return pairs


@pytest.mark.parametrize("rows_of_cells", [1, 7, 64])
def test_pairs_match_brute_force(spark, rows_of_cells):
    areas = spark.createDataFrame(
        [(fid, name, kind, "EPSG:4326", json.dumps(g) if g else None)
         for fid, name, kind, g in FEATURES],
        "feature_id bigint, DistrictName string, DistrictType string, crs string, "
        "geometry string")
    rows = spark.createDataFrame([(str(x), str(y)) for x, y in POINTS] + [(None, "1"), ("0", "0")],
                                 "Longitude string, Latitude string")
    rows = rows.selectExpr("TRY_CAST(Longitude AS DOUBLE) AS Longitude",
                           "TRY_CAST(Latitude AS DOUBLE) AS Latitude")
    districts = parse_district_areas(areas)
    edges = spatial.polygon_edges(spatial.select_unified(districts))
    size = spatial.cell_size(edges, rows_of_cells)
    index = spatial.cell_index(edges, size)
    points = spatial.project_points(rows.where("Longitude IS NOT NULL AND Latitude IS NOT NULL")
                                    .distinct(), "EPSG:4326")
    got = {(r["Longitude"], r["Latitude"], r["feature_id"], r["DistrictName"])
           for r in spatial.point_in_polygon_pairs(points, index, size).collect()}
    assert got == _expected()


def test_ambiguous_location_is_refused(spark):
    pairs = spark.createDataFrame([(1.0, 1.0, 1, "A"), (1.0, 1.0, 2, "B"), (2.0, 2.0, 3, "A"),
                                   (2.0, 2.0, 4, "A")],
                                  "Longitude double, Latitude double, feature_id bigint, "
                                  "DistrictName string")
    rows = spark.createDataFrame([(1.0, 1.0)], "Longitude double, Latitude double")
    assert [tuple(r) for r in spatial.ambiguous_locations(pairs).collect()] == [(1.0, 1.0, 2)]
    with pytest.raises(spatial.AmbiguousDistrictError):
        spatial.assign_district(rows, pairs)


def test_assign_district_keeps_every_row(spark):
    pairs = spark.createDataFrame([(37.0, -120.0, 3, "A"), (37.0, -120.0, 4, "A")],
                                  "Latitude double, Longitude double, feature_id bigint, "
                                  "DistrictName string").select("Longitude", "Latitude",
                                                                "feature_id", "DistrictName")
    rows = spark.createDataFrame([(1, 37.0, -120.0), (2, 37.0, -120.0), (3, None, -120.0),
                                  (4, 0.0, 0.0)], "id int, Latitude double, Longitude double")
    got = sorted(tuple(r) for r in spatial.assign_district(rows, pairs).collect())
    assert got == [(1, 37.0, -120.0, "A"), (2, 37.0, -120.0, "A"), (3, None, -120.0, None),
                   (4, 0.0, 0.0, None)]


@pytest.mark.parametrize("crs", ["EPSG:4326", "EPSG:3857"])
def test_rows_find_their_district_without_a_shuffle(spark, capsys, crs):
    # Made-up districts in the region: a square with a hole, its neighbour, and a triangle of two features.
    west = [[[-120, 35], [-119, 35], [-119, 36], [-120, 36], [-120, 35]],
            [[-119.7, 35.3], [-119.3, 35.3], [-119.3, 35.7], [-119.7, 35.3]]]
    east = [[[-119, 35], [-118, 35], [-118, 36], [-119, 36], [-119, 35]]]
    corner = [[[-117, 34], [-116, 34], [-116, 35], [-117, 34]]]
    lon_lat = spark.createDataFrame([(float(x), float(y)) for s in (west, east, corner) for ring in s for x, y in ring],
                                    "Longitude double, Latitude double")
    moved = {(r.Longitude, r.Latitude): [r.x, r.y] for r in spatial.project_points(lon_lat, crs).collect()}
    shape = lambda rings: json.dumps({"type": "Polygon", "coordinates": [[moved[tuple(map(float, p))] for p in r] for r in rings]})
    districts = parse_district_areas(spark.createDataFrame(
        [(i, name, "Unified", crs, shape(s)) for i, (name, s) in enumerate(
            [("West", west), ("East", east), ("Corner", corner), ("Corner", corner)])],
        "feature_id bigint, DistrictName string, DistrictType string, crs string, geometry string"))
    rng = random.Random(5)
    places = [(rng.uniform(-121, -115.5), rng.uniform(33.5, 36.5)) for _ in range(600)] + [(-119.0, 35.5), (None, 35.5), (0.0, 0.0)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(places * 2)], "id int, Longitude double, Latitude double")
    pairs = spatial.district_pairs(rows, districts).cache()
    got = spatial.assign_district(rows, pairs, districts=districts)
    assert sorted(got.collect()) == sorted(spatial.assign_district(rows, pairs).collect())
    assert {r.DistrictName for r in got.collect()} == {"West", "East", "Corner", None}
    got.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_crowded_region_spreads_over_many_cells(spark):
    # A made-up star with slanted edges; nine tenths of the points lie in one small corner of it.
    star = [[math.cos(a * math.pi / 5) * (10 - 6 * (a % 2)), math.sin(a * math.pi / 5) * (10 - 6 * (a % 2))] for a in range(10)]
    star.append(star[0])
    areas = spark.createDataFrame([(1, "Star", "Unified", "EPSG:4326", json.dumps({"type": "Polygon", "coordinates": [star]}))],
                                  "feature_id bigint, DistrictName string, DistrictType string, crs string, geometry string")
    rng = random.Random(3)
    places = [(rng.uniform(0, 1.5), rng.uniform(0, 0.2)) for _ in range(1800)] + [
        (rng.uniform(-10, 10), rng.uniform(-10, 10)) for _ in range(200)]
    edges = spatial.polygon_edges(spatial.select_unified(parse_district_areas(areas)))
    size = spatial.cell_size(edges)
    index = spatial.cell_index(edges, size).cache()
    found = spatial.point_in_polygon_pairs(spark.createDataFrame(places, "x double, y double"), index, size)
    assert {(r.x, r.y) for r in found.collect()} == {p for p in places if _inside(*p, [star])}
    cells = Counter((x // size, y // size) for x, y in places)
    assert max(cells.values()) < 100 and index.filter("edges IS NULL").count() > 0.9 * index.count()
