"""homesale: Spark jobs that prepare residential listing and sale extracts for market analysis.

The library turns monthly listing-service extracts into analysis tables: it combines the
monthly files (whose columns drift), profiles them, attaches monthly mortgage rates, flags and
removes bad records, derives price and timeline metrics, assigns sales to school districts with
a point-in-polygon join, summarises by county and district, and filters IQR outliers.

Every step is a lazy DataFrame transformation built from Spark's own functions, so Catalyst
prunes columns, pushes filters into the Parquet scan and plans the shuffles.
"""

__version__ = "0.1.0"
