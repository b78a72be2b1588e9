"""The whole chain: extracts to the outlier-filtered analysis table, every stage written.

Stages run in order over one :class:`MarketData`, which checkpoints the stage tables that
several reports read. The rate gate is per dataset: a listing table without full rate coverage is
reported and not published, and the sold chain goes on, since no later stage reads listings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from homesale.plans import cleaning, features, ingest, outliers, profiling, rates
from homesale.plans.context import MarketData
from homesale.session import fresh_work_dir
from homesale.sources.sinks import read_table


def run_chain(data: MarketData, out_dir: str, fmt: str = "parquet") -> dict[str, dict]:
    """Run every stage, each writing into its own sub-folder; return the paths per stage."""
    result = {
        "ingest": ingest.ingest_job(data, os.path.join(out_dir, "ingest"), fmt),
        "profile": profiling.profile_job(data, os.path.join(out_dir, "profile"), fmt),
        "rates": rates.rate_job(data, os.path.join(out_dir, "rates"), fmt),
    }
    if "sold_error" in result["rates"]:
        raise result["rates"]["sold_error"]
    if fmt != "csv":  # text files don't keep the types
        data.sold_with_rates = read_table(data.spark, result["rates"]["sold"], fmt)
    return result | sales_stages(data, out_dir, fmt)


def sales_stages(data: MarketData, out_dir: str, fmt: str = "parquet") -> dict[str, dict]:
    """Clean, enrich and filter the sales, writing each stage's table and reports."""
    result = {}
    result["cleaning"] = cleaning.cleaning_job(data, os.path.join(out_dir, "cleaning"), fmt)
    result["features"] = features.feature_job(data, os.path.join(out_dir, "features"), fmt)
    result["outliers"] = outliers.outlier_job(data, os.path.join(out_dir, "outliers"), fmt)
    return result


def analyse_sales(data: MarketData, out_dir: str) -> DataFrame:
    """The outlier-filtered sales, whether or not every sale has a rate."""
    return read_table(data.spark, sales_stages(data, out_dir)["outliers"]["filtered"])


def full_market_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chain into a fresh folder and return the outlier-filtered table it wrote."""
    data = MarketData.from_parquet(spark, folder)
    result = run_chain(data, fresh_work_dir(spark, "chain"))
    return read_table(spark, result["outliers"]["filtered"])
