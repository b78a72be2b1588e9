"""School-district polygons: GeoJSON geometry text to nested coordinate arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Geometry as parts -> rings -> vertices -> (x, y).
POLYGONS_TYPE = "array<array<array<array<double>>>>"
_RING_LIST_TYPE = "array<array<array<double>>>"


def parse_geometry(geometry_text) -> F.Column:
    """GeoJSON Polygon or MultiPolygon text to a list of parts, each a list of rings.

    A Polygon becomes one part; a MultiPolygon keeps its parts in text order. Null text, or
    another geometry type, gives null.
    """
    g = F.from_json(geometry_text, "struct<type:string,coordinates:string>")
    kind, coords = g["type"], g["coordinates"]
    return (F.when(kind == "Polygon", F.array(F.from_json(coords, _RING_LIST_TYPE)))
            .when(kind == "MultiPolygon", F.from_json(coords, POLYGONS_TYPE))
            .cast(POLYGONS_TYPE))


def parse_district_areas(areas: DataFrame) -> DataFrame:
    """One row per feature with its geometry parsed into ``polygons``."""
    return areas.select("feature_id", "DistrictName", "DistrictType", "crs",
                        parse_geometry(F.col("geometry")).alias("polygons"))


def read_geojson_features(spark: SparkSession, path: str,
                          properties=("DistrictName", "DistrictType")) -> DataFrame:
    """Read a GeoJSON FeatureCollection file into the district-area table shape.

    Columns: ``feature_id`` (position in the file), the named properties, ``crs`` (the
    collection's named CRS, EPSG:4326 when absent, as GeoJSON specifies) and ``geometry`` text.
    """
    raw = (spark.read.option("multiLine", True)
           .schema("type string, crs struct<properties:struct<name:string>>, "
                   "features array<struct<properties:map<string,string>,geometry:string>>")
           .json(path))
    crs_name = F.coalesce(F.col("crs.properties.name"), F.lit("EPSG:4326"))
    crs = F.regexp_replace(crs_name, r"^urn:ogc:def:crs:EPSG::", "EPSG:")
    crs = F.when(crs == "urn:ogc:def:crs:OGC:1.3:CRS84", F.lit("EPSG:4326")).otherwise(crs)
    feats = raw.select(crs.alias("crs"), F.posexplode("features").alias("feature_id", "f"))
    return feats.select(F.col("feature_id").cast("bigint"),
                        *[F.col("f.properties")[p].alias(p) for p in properties],
                        "crs", F.col("f.geometry").alias("geometry"))
