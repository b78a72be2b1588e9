"""Recognise a home among all listings and sales by what it is, not by its listing key.

A home that comes back on the market gets a new key. Its address stays: written in one way, it names the
home. A line without an address is taken for the home at exactly its place, if one address only is known
there. Otherwise place, type and size name it. Homes are numbered by a hash of their name, so no
task has to gather the lines of a home.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homesale.functions.text import to_double_sql, to_timestamp_iso_sql
from homesale.operators import sqlframe
from homesale.operators.quality import usable_point_sql
from homesale.plans.context import MarketData
from homesale.sources.sinks import materialize


def address_name_sql(address: str) -> str:
    """An address in lower case with single spaces for all other signs, and the postal code's first five digits.

    Null if it has no number, since it then names no home.
    """
    words = f"btrim(regexp_replace(lower({address}), '[^\\\\p{{L}}\\\\p{{N}}]+', ' '))"
    return f"CASE WHEN {address} RLIKE '[0-9]' THEN regexp_replace({words}, '( [0-9]{{5}}) [0-9]{{4}}$', '$1') END"


def match_homes(lines: DataFrame) -> DataFrame:
    """(dataset, line_id, home_id, first_listed) of ``lines`` from listings and sales.

    Reads dataset, line_id, UnparsedAddress, PropertySubType, LivingArea, Latitude, Longitude and
    ListingContractDate as text. ``first_listed`` is the home's earliest valid listing day. A line with
    neither an address nor a usable place is a home of its own.
    """
    read = materialize(sqlframe.run(f"""
        SELECT dataset, line_id, address, listed, IF({usable_point_sql()}, concat_ws(' ', Latitude, Longitude), NULL) AS place,
               concat_ws(' ', PropertySubType, LivingArea) AS traits
        FROM (SELECT dataset, line_id, {address_name_sql('UnparsedAddress')} AS address, PropertySubType,
                     CAST({to_timestamp_iso_sql('ListingContractDate')} AS DATE) AS listed,
                     {', '.join(f'{to_double_sql(c)} AS {c}' for c in ('LivingArea', 'Latitude', 'Longitude'))} FROM {{l}})""",
                                     l=lines), "home-lines")
    named = materialize(sqlframe.run("""
        SELECT dataset, line_id, listed, xxhash64('address', address) AS home_id FROM {r} WHERE address IS NOT NULL
        UNION ALL
        SELECT dataset, line_id, listed, xxhash64('line', dataset, line_id) FROM {r} WHERE address IS NULL AND place IS NULL
        UNION ALL
        SELECT dataset, line_id, listed, IF(only IS NULL, xxhash64('place', r.place, traits), xxhash64('address', only))
        FROM (SELECT * FROM {r} WHERE address IS NULL AND place IS NOT NULL) r
        LEFT JOIN (SELECT place, min(address) AS only FROM {r} WHERE address IS NOT NULL AND place IS NOT NULL
                   GROUP BY place HAVING min(address) = max(address)) p ON r.place = p.place""", r=read), "named-homes")
    return sqlframe.run("""
        SELECT dataset, line_id, n.home_id, first_listed
        FROM {n} n JOIN (SELECT home_id, min(listed) AS first_listed FROM {n} GROUP BY home_id) f ON n.home_id = f.home_id""",
                        n=named)


def same_home_matching(spark: SparkSession, folder: str) -> DataFrame:
    """The home behind every Residential listing and sale line, and when it was first listed."""
    data = MarketData.from_parquet(spark, folder, persist=False)
    columns = "line_id, UnparsedAddress, PropertySubType, LivingArea, Latitude, Longitude, ListingContractDate"
    return match_homes(sqlframe.run(f"SELECT 'listing' AS dataset, {columns} FROM {{l}} UNION ALL SELECT 'sold', {columns} FROM {{s}}",
                                    l=data.combined_listings, s=data.combined_sold))
