"""Point-in-polygon assignment of sale locations to school districts.

Spark has no containment join, and a bare containment test between every point and every
polygon is a nested loop. Here polygons are laid over a grid, and a point meets only the parts of
its own cell:

1. ``polygon_edges``: every ring of every part (holes included) becomes its edges.
2. ``cell_index``: one row for each part and cell that it covers or borders on. Cells that no edge
   touches lie wholly inside and need no edges. The others carry those edges of their row of
   cells that a ray to the right can meet. The index is as large as the polygon layer, not the sales.
3. ``point_in_polygon_pairs``: distinct points join the index on their cell (an equi-join), so the
   points of a crowded region spread over many keys. In cells with edges, a ray-casting test counts
   crossings: a point is strictly inside a part when its ray crosses an odd number of the part's
   edges and it lies on none of them. Even-odd counting handles holes and self-crossing rings.
4. ``assign_district``: a gate rejects points inside differently named districts and each row gets
   one name, so rows are never multiplied. Rows look it up in ``named_cells``, a coarser grid that every
   task gets, since rows with all their columns are far too wide to be shuffled for a name.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesale.functions.text import ident
from homesale.operators import sqlframe
from homesale.operators.quality import usable_point

UNIFIED = "Unified"
EARTH_RADIUS_M = 6378137.0
SUPPORTED_CRS = ("EPSG:4326", "EPSG:3857")

# About how many rows of cells lie over the layer's height.
DEFAULT_ROWS = 512
# The same for the grid that every task gets: a sixteenth of the cells, with more edges in those at boundaries.
SHARED_ROWS = 128


class AmbiguousDistrictError(ValueError):
    """Raised when a location lies inside districts of two different names."""


class RowCountChangedError(RuntimeError):
    """Raised when the district join changed the number of rows."""


def select_unified(districts: DataFrame, district_type: str = UNIFIED) -> DataFrame:
    """Features of exactly the given type (case counts) with a name and a parsed geometry."""
    return districts.where((F.col("DistrictType") == district_type)
                           & F.col("DistrictName").isNotNull()
                           & F.col("polygons").isNotNull())


def polygon_edges(polygons: DataFrame, extra=("DistrictName",)) -> DataFrame:
    """One row per boundary edge: ``feature_id, part, ring, seq, x1, y1, x2, y2``.

    Each ring is treated as closed; zero-length edges (repeated vertices) are left out, and a
    ring with fewer than three distinct vertices gives no edges.
    """
    parts = polygons.select("feature_id", *extra, F.posexplode("polygons").alias("part", "rings"))
    rings = parts.select("feature_id", *extra, "part", F.posexplode("rings").alias("ring", "v"))
    closed = F.expr("CASE WHEN size(v) > 0 AND v[0] = v[size(v) - 1] THEN v "
                    "ELSE concat(v, slice(v, 1, 1)) END")
    rings = (rings.where(F.size(F.array_distinct("v")) >= 3)
             .withColumn("v", closed))
    edges = rings.select(
        "feature_id", *extra, "part", "ring",
        F.expr("inline(filter(transform(sequence(0, size(v) - 2), i -> named_struct("
               "'seq', CAST(i AS BIGINT), 'x1', v[i][0], 'y1', v[i][1], "
               "'x2', v[i + 1][0], 'y2', v[i + 1][1])), e -> e.x1 != e.x2 OR e.y1 != e.y2))"))
    return edges.select("feature_id", *extra, F.col("part").cast("bigint"),
                        F.col("ring").cast("bigint"), "seq", "x1", "y1", "x2", "y2")


def cell_size(edges: DataFrame, rows: int = DEFAULT_ROWS) -> float:
    """Side of square cells that make about ``rows`` rows over the layer's height (one tiny aggregate).

    It is a power of two, so that the borders of cells are exact numbers.
    """
    row = edges.agg(F.min(F.least("y1", "y2")).alias("lo"),
                    F.max(F.greatest("y1", "y2")).alias("hi")).first()
    span = float(row["hi"] - row["lo"]) if row and row["lo"] is not None else 0.0
    return 2.0 ** round(math.log2(span / rows)) if span > 0 else 1.0


# Ray casting to +x: an edge is crossed when it straddles the point's height (half-open, so a
# vertex on the ray counts once) and meets the ray to the right of the point. The sign of the
# cross product c = (x2 - x1)(y - y1) - (y2 - y1)(x - x1) tells the side without a division.
_CROSS = "((e.x2 - e.x1) * (y - e.y1) - (e.y2 - e.y1) * (x - e.x1))"
_CROSSINGS = (f"size(filter(edges, e -> ((e.y1 > y) != (e.y2 > y)) "
              f"AND (({_CROSS} > 0) = (e.y2 > e.y1))))")
_ON_EDGE = (f"exists(edges, e -> {_CROSS} = 0 "
            f"AND x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) "
            f"AND y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))")
STRICTLY_INSIDE = f"(({_CROSSINGS}) % 2 = 1) AND NOT ({_ON_EDGE})"
_INSIDE_PART = STRICTLY_INSIDE.replace("(edges,", "(p.edges,")


def cell_index(edges: DataFrame, size: float, extra=("DistrictName",)) -> DataFrame:
    """(part of a feature, row, col, edges): the cells that each part covers or borders on.

    ``edges`` is null for cells wholly inside the part; parts have no row for cells outside.
    """
    part = ", ".join(("feature_id", *extra, "part"))
    # Where an edge enters and leaves a row of cells, as a share of its length.
    share = f"greatest(0D, least(1D, (({{}}) * {size}D - e.y1) / (e.y2 - e.y1)))"
    at = [f"IF(e.y1 = e.y2, e.{x}, e.x1 + (e.x2 - e.x1) * {share.format(y)}) / {size}D"
          for x, y in (("x1", "row"), ("x2", "row + 1"))]
    touched = (f"array_distinct(flatten(transform(edges, e -> sequence(floor(least({at[0]}, {at[1]}) - 1e-6), "
               f"floor(greatest({at[0]}, {at[1]}) + 1e-6)))))")
    rows = sqlframe.run(f"""
        SELECT {part}, row, collect_list(struct(x1, y1, x2, y2)) AS edges FROM (
          SELECT *, explode(sequence(floor(least(y1, y2) / {size}D), floor(greatest(y1, y2) / {size}D))) AS row FROM {{e}})
        GROUP BY {part}, row""", e=edges)
    # A cell without edges lies inside if its middle does.
    return sqlframe.run(f"""
        SELECT {part}, row, col, IF(bordering, filter(edges, e -> greatest(e.x1, e.x2) >= col * {size}D), NULL) AS edges
        FROM (SELECT *, array_contains(touched, col) AS bordering, (col + 0.5D) * {size}D AS x, (row + 0.5D) * {size}D AS y
              FROM (SELECT *, explode(sequence(array_min(touched), array_max(touched))) AS col
                    FROM (SELECT *, {touched} AS touched FROM {{r}})))
        WHERE bordering OR {_CROSSINGS} % 2 = 1""", r=rows)


def project_points(points: DataFrame, crs: str, lon: str = "Longitude", lat: str = "Latitude"
                   ) -> DataFrame:
    """Add ``x, y``: the point in the polygon layer's CRS (EPSG:4326 or EPSG:3857)."""
    if crs == "EPSG:4326":
        return points.withColumns({"x": F.col(lon), "y": F.col(lat)})
    if crs == "EPSG:3857":
        r = F.lit(EARTH_RADIUS_M)
        return points.withColumns({
            "x": r * F.radians(lon),
            "y": r * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))})
    raise ValueError(f"unsupported coordinate reference {crs!r}; expected one of {SUPPORTED_CRS}")


def layer_crs(districts: DataFrame) -> str:
    """The single CRS of a polygon layer (the distinct values of a small table)."""
    values = [r[0] for r in districts.select("crs").distinct().limit(3).collect()]
    if len(values) != 1 or values[0] is None:
        raise ValueError(f"the district layer must have exactly one CRS, found {values}")
    return values[0]


def point_in_polygon_pairs(points: DataFrame, index: DataFrame, size: float,
                           extra=("DistrictName",)) -> DataFrame:
    """Each (point, feature) with the point strictly inside the feature.

    ``points`` has ``x, y`` in the layer's CRS plus any key columns; ``index`` comes from
    :func:`cell_index`.
    A feature of several parts contains the points that any one part contains.
    """
    keyed = points.withColumns({"row": F.floor(F.col("y") / F.lit(size)), "col": F.floor(F.col("x") / F.lit(size))})
    joined = keyed.join(index, ["row", "col"])
    return (joined.where(f"edges IS NULL OR ({STRICTLY_INSIDE})")
            .select(*points.columns, "feature_id", *extra).distinct())


def named_cells(districts: DataFrame, rows_of_cells: int = SHARED_ROWS) -> tuple[DataFrame, float]:
    """(row, col, parts), one row for each cell that Unified districts touch, and the side of the cells.

    ``parts`` has the name and the edges of every district part there, as in :func:`cell_index`.
    """
    edges = polygon_edges(select_unified(districts))
    size = cell_size(edges, rows_of_cells)
    return sqlframe.run("SELECT row, col, collect_list(struct(DistrictName, edges)) AS parts FROM {i} GROUP BY row, col",
                        i=cell_index(edges, size)), size


def usable_locations(rows: DataFrame, lon: str = "Longitude", lat: str = "Latitude") -> DataFrame:
    """Distinct (Longitude, Latitude) pairs of rows with a usable point."""
    return rows.where(usable_point(lat, lon)).select(lon, lat).distinct()


def district_pairs(rows: DataFrame, districts: DataFrame, rows_of_cells: int = DEFAULT_ROWS
                   ) -> DataFrame:
    """Each distinct usable location with every Unified feature strictly containing it.

    ``districts`` is the parsed layer (:func:`parse_district_areas`). Columns: ``Longitude,
    Latitude, feature_id, DistrictName``.
    """
    crs = layer_crs(districts)
    edges = polygon_edges(select_unified(districts))
    size = cell_size(edges, rows_of_cells)
    index = cell_index(edges, size)
    points = project_points(usable_locations(rows), crs)
    pairs = point_in_polygon_pairs(points, index, size)
    return pairs.select("Longitude", "Latitude", "feature_id", "DistrictName")


def ambiguous_locations(pairs: DataFrame) -> DataFrame:
    """Locations inside features of two or more distinct names, with that number."""
    return (pairs.groupBy("Longitude", "Latitude")
            .agg(F.count_distinct("DistrictName").alias("district_names"))
            .where(F.col("district_names") > 1))


def require_unambiguous(pairs: DataFrame) -> None:
    """Raise when any location lies in districts of different names, naming all of those."""
    names = (pairs.join(ambiguous_locations(pairs), ["Longitude", "Latitude"], "left_semi")
             .groupBy("DistrictName").agg(F.count_distinct("Longitude", "Latitude").alias("n")))
    found = sorted((r["DistrictName"], r["n"]) for r in names.collect())
    if found:
        raise AmbiguousDistrictError("districts of different names share sale locations: "
                                     + ", ".join(f"{name} ({n} shared)" for name, n in found))


def assign_district(rows: DataFrame, pairs: DataFrame, check: bool = True, districts: DataFrame | None = None) -> DataFrame:
    """Add ``DistrictName`` to every row: the containing Unified district, else null.

    Raises :class:`AmbiguousDistrictError` when a location lies inside two different names.
    ``districts`` is the parsed layer that ``pairs`` were made with; rows then find their names in its
    cells and stay where they are. Without it they are joined to the pairs on their coordinates.
    """
    if check:
        require_unambiguous(pairs)
    if districts is not None:
        return _names_from_cells(rows, districts)
    named = pairs.groupBy("Longitude", "Latitude").agg(F.min("DistrictName").alias("DistrictName"))
    usable = usable_point()
    # Rows without a usable point get keys outside the range of longitudes, each its own, so that they
    # match nothing and spread over all partitions.
    keyed = rows.withColumns({
        "_lon": F.when(usable, F.col("Longitude")).otherwise(1000.0 + F.abs(F.hash(*rows.columns).cast("double"))),
        "_lat": F.when(usable, F.col("Latitude")).otherwise(0.0)})
    joined = keyed.join(named.withColumnsRenamed({"Longitude": "_lon", "Latitude": "_lat"}),
                        ["_lon", "_lat"], "left")
    return joined.select(*rows.columns, "DistrictName")


def _names_from_cells(rows: DataFrame, districts: DataFrame) -> DataFrame:
    cells, size = named_cells(districts)
    keys = {"_row": "y", "_col": "x"}  # null without a usable point
    points = project_points(rows, layer_crs(districts)).withColumns(
        {key: F.when(usable_point(), F.floor(F.col(axis) / F.lit(size))) for key, axis in keys.items()})
    return sqlframe.run(f"""
        SELECT /*+ BROADCAST(c) */ {', '.join(f'r.{ident(c)}' for c in rows.columns)},
               array_min(transform(filter(c.parts, p -> p.edges IS NULL OR ({_INSIDE_PART})), p -> p.DistrictName)) AS DistrictName
        FROM {{r}} r LEFT JOIN {{c}} c ON r._row = c.row AND r._col = c.col""", r=points, c=cells)
