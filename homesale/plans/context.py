"""The market-data tables and every stage built from them, lazily and once per context.

``MarketData`` holds the input tables of one extract folder and derives each stage's table on
first use: combined extracts, monthly rates, rate-enriched rows, cleaned sales, enriched
sales and outlier-flagged sales. Stage tables that several reports read are written as Parquet
into the shared checkpoint folder and read back: later jobs scan them instead of recomputing
the stage, lost executors cost no recomputation, and every later plan starts from a short
lineage.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesale.operators import features, filters, outliers, quality, rates, spatial
from homesale.session import fresh_work_dir
from homesale.sources import districts as district_source
from homesale.sources import csv_files, extracts
from homesale.sources.rates import parse_weekly_rates
from homesale.sources.sinks import read_table, write_table

# Columns, with their types, that the cleaning and feature stages start from.
CLEANING_INPUT = dict.fromkeys(quality.DATE_COLUMNS + quality.NUMERIC_COLUMNS, "string")
FEATURE_INPUT = {c: "timestamp_ntz" if c in quality.DATE_COLUMNS else
                 "double" if c in quality.NUMERIC_COLUMNS else "string"
                 for c in features.FEATURE_REQUIRED}
# Everything that the market, district and outlier reports read of a sold line.
REPORT_COLUMNS = ("line_id", "source_file", "PropertyType", *dict.fromkeys(
    [*CLEANING_INPUT, *FEATURE_INPUT]))
CLEANED_TYPE_COLUMNS = quality.DATE_COLUMNS + quality.NUMERIC_COLUMNS + ("rate_30yr_fixed",)


class MarketData:
    """Input tables of one extract folder and the stages derived from them."""

    def __init__(self, spark: SparkSession, extract: extracts.ExtractTables,
                 weekly_rates: DataFrame, district_areas: DataFrame,
                 months: list[str] | None = None, persist: bool = True):
        self.spark = spark
        self.extract = extract
        self.weekly_rates_raw = weekly_rates
        self.district_areas_raw = district_areas
        self.months = months or extracts.month_range()
        self.persist = persist
        self._places: dict[str, tuple[str, str]] = {}  # folder and format of stage tables

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str, sold_columns=None, **kwargs) -> "MarketData":
        """Read ``monthly_files``, ``sold_rows``, ``listing_rows``, ``weekly_rates`` and
        ``district_areas`` stored as ``<folder>/<name>.parquet``.

        With ``sold_columns`` only those columns of sold lines are read, so that the stage tables
        written for a report are no wider than it needs.
        """
        folder = folder.rstrip("/")
        extract = extracts.ExtractTables.from_parquet(spark, folder)
        if sold_columns:
            extract = replace(extract, sold_lines=extract.sold_lines.select(*sold_columns))
        return cls(spark, extract, spark.read.parquet(f"{folder}/weekly_rates.parquet"),
                   spark.read.parquet(f"{folder}/district_areas.parquet"), **kwargs)

    @classmethod
    def from_files(cls, spark: SparkSession, folder: str, rate_file: str, district_file: str,
                   **kwargs) -> "MarketData":
        """Read a folder of monthly CSV files, a rate CSV file and a GeoJSON district file."""
        return cls(spark, csv_files.read_monthly_folder(spark, folder), csv_files.read_rate_file(spark, rate_file),
                   district_source.read_geojson_features(spark, district_file), **kwargs)

    def publish_stage(self, name: str, path: str, fmt: str) -> str:
        """Write a stage table, such as ``enriched``, as output; return the folder of its files.

        If the stage isn't built yet, its only copy is written there. Formats that don't keep the
        types, and stages that were built before, need a copy.
        """
        if name in self.__dict__ or fmt == "csv" or not self.persist:
            return write_table(getattr(self, name), path, fmt)
        self._places[name] = path, fmt
        getattr(self, name)
        return self._places[name][0]

    def _keep(self, df: DataFrame, name: str, check=None) -> DataFrame:
        """Write a stage table that several jobs read (see the module docstring)."""
        if not self.persist:
            return df
        path, fmt = self._places.get(name) or (fresh_work_dir(self.spark, name), "parquet")
        written = write_table(df, path, fmt, check=check)
        self._places[name] = written, fmt
        return read_table(self.spark, written, fmt)

    # Ingest -------------------------------------------------------------------------------

    def chosen_sold_lines(self, keep_missing_tokens: bool = False, with_file: bool = False
                          ) -> DataFrame:
        """Lines of each month's chosen sold file (normal before _filled), aligned by name."""
        return extracts.read_chosen_lines(self.extract, "sold", self.months, fallback=True,
                                          keep_missing_tokens=keep_missing_tokens,
                                          with_file=with_file)

    def listed_listing_lines(self, with_file: bool = False) -> DataFrame:
        """Lines of every listed listing file of the months, aligned by name."""
        return extracts.read_chosen_lines(self.extract, "listing", self.months, fallback=False,
                                          with_file=with_file)

    @cached_property
    def combined_sold(self) -> DataFrame:
        return filters.residential_exact(self.chosen_sold_lines())

    @cached_property
    def combined_listings(self) -> DataFrame:
        return filters.residential_exact(self.listed_listing_lines())

    # Rates --------------------------------------------------------------------------------

    @cached_property
    def weekly_rates(self) -> DataFrame:
        return parse_weekly_rates(self.weekly_rates_raw)

    @cached_property
    def monthly_rates(self) -> DataFrame:
        return rates.monthly_rates(self.weekly_rates)

    @cached_property
    def sold_with_rates(self) -> DataFrame:
        """Combined sales with ``CloseDate`` as a timestamp and the close month's rate."""
        return rates.attach_monthly_rate(self.combined_sold, self.monthly_rates, "CloseDate")

    @cached_property
    def listings_with_rates(self) -> DataFrame:
        """Combined listings with ``ListingContractDate`` as a timestamp and its month's rate."""
        return rates.attach_monthly_rate(self.combined_listings, self.monthly_rates,
                                         "ListingContractDate")

    # Cleaning -----------------------------------------------------------------------------

    @cached_property
    def cleaning_input(self) -> DataFrame:
        """Rate-enriched sales, coerced and flagged, before any row is removed."""
        filters.check_stage_input("cleaning", self.combined_sold, CLEANING_INPUT)
        df = self.sold_with_rates
        df = quality.coerce_numerics(quality.coerce_dates(df),
                                     quality.NUMERIC_COLUMNS + ("rate_30yr_fixed",))
        return self._keep(quality.add_flags(df), "cleaning-input")

    @cached_property
    def cleaned(self) -> DataFrame:
        """Sales that break no numeric rule, without contact columns, with the eight flags."""
        return filters.drop_contact_columns(quality.drop_invalid_numeric(self.cleaning_input))

    # Districts and features -----------------------------------------------------------------

    @cached_property
    def districts(self) -> DataFrame:
        return district_source.parse_district_areas(self.district_areas_raw)

    @cached_property
    def unified(self) -> DataFrame:
        return spatial.select_unified(self.districts)

    @cached_property
    def district_pairs(self) -> DataFrame:
        return self._keep(spatial.district_pairs(self.cleaned, self.districts), "district-pairs")

    @cached_property
    def enriched(self) -> DataFrame:
        """Cleaned sales with market metrics and the containing Unified district's name."""
        base = filters.check_stage_input("feature", self.cleaned, FEATURE_INPUT)
        with_metrics = features.add_market_metrics(base)
        return self._keep(spatial.assign_district(with_metrics, self.district_pairs, districts=self.districts),
                          "enriched", self._check_rows)

    def _check_rows(self, enriched: DataFrame) -> None:
        before, after = self.count_rows(self.cleaned), self.count_rows(enriched)
        if before != after:
            raise spatial.RowCountChangedError(f"the district join changed the row count: {before} -> {after}")

    # Outliers -----------------------------------------------------------------------------

    def fences(self, exact: bool = True) -> DataFrame:
        return outliers.iqr_fences(self.enriched, exact=exact)

    @cached_property
    def exact_fences(self) -> DataFrame:
        return self._keep(self.fences(exact=True), "fences")

    @cached_property
    def flagged(self) -> DataFrame:
        return self._keep(outliers.flag_outliers(self.enriched, self.exact_fences), "flagged")

    @cached_property
    def filtered(self) -> DataFrame:
        return outliers.drop_outliers(self.flagged)

    # Profiling ----------------------------------------------------------------------------

    @cached_property
    def profile_lines(self) -> DataFrame:
        """Chosen raw sold lines (missing markers null), before any filter."""
        return self.chosen_sold_lines()

    @cached_property
    def profile_columns(self) -> list[str]:
        return [c for c in self.profile_lines.columns if c != "line_id"]

    @cached_property
    def profile_residential(self) -> DataFrame:
        return filters.residential_normalized(self.profile_lines)

    def count_rows(self, df: DataFrame) -> int:
        return df.select(F.lit(1)).count()
