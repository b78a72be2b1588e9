"""Command line: run one job, or the whole chain, over a folder of input tables.

    spark-submit -m homesale chain <input_folder> <output_folder>
    python -m homesale cleaning <input_folder> <output_folder> --master local[8]

    python -m homesale chain <csv_folder> <output_folder> --rates rates.csv --districts districts.geojson

``input_folder`` holds ``monthly_files``, ``sold_rows``, ``listing_rows``, ``weekly_rates`` and
``district_areas`` as Parquet, or, with ``--rates`` and ``--districts``, the monthly CSV files. Each job writes its tables and reports under ``output_folder``
and prints the written paths as JSON. Tables that only the job itself reads are written under the
folder named by ``spark.checkpoint.dir``, which must be shared storage on a cluster, and removed at its end.
"""

from __future__ import annotations

import argparse
import json

from homesale.plans import chain, cleaning, features, ingest, outliers, profiling, rates, valuation
from homesale.plans.context import MarketData
from homesale.session import build_session, passing_work_files

JOBS = {
    "ingest": ingest.ingest_job,
    "profile": profiling.profile_job,
    "rates": rates.rate_job,
    "cleaning": cleaning.cleaning_job,
    "features": features.feature_job,
    "outliers": outliers.outlier_job,
    "values": valuation.value_job,
    "chain": chain.run_chain,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="homesale", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--format", default="parquet", help="format of the written tables")
    parser.add_argument("--rates", help="CSV file of weekly mortgage rates, for a folder of CSV files")
    parser.add_argument("--districts", help="GeoJSON file of school districts, for a folder of CSV files")
    args = parser.parse_args(argv)
    if bool(args.rates) != bool(args.districts):
        parser.error("--rates and --districts go together")
    spark = build_session(args.master)
    with passing_work_files(spark):
        data = (MarketData.from_files(spark, args.input_folder, args.rates, args.districts) if args.rates
                else MarketData.from_parquet(spark, args.input_folder))
        written = JOBS[args.job](data, args.output_folder, args.format)
    print(json.dumps(written, indent=2, default=str))


if __name__ == "__main__":
    main()
