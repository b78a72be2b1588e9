"""Writing tables and reports."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from homesale.operators import sqlframe
from homesale.sources import editions

# Long texts make up most of a sales table. Larger dictionaries (Parquet's own limit is 1 MB) keep texts that
# come again, as in the lines of several files, from being stored anew in each row.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(8 * 1024 * 1024)}


def write_files(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write a dataset into a new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer = writer.options(**PARQUET_OPTIONS)
    if fmt == "csv":
        writer = (writer.option("header", True).option("escape", '"')
                  .option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False)
                  .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"))
    writer.format(fmt).save(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None,
                check: Callable[[DataFrame], None] | None = None) -> str:
    """Write a dataset and publish it at ``path``; return the folder that holds its files.

    ``read_table`` finds an earlier edition at ``path`` until the new one is complete, also if the
    write breaks off or ``check``, which is given the written table, raises.
    """
    part = editions.new_part(path)
    write_files(df, part, fmt, partition_by)
    if check:
        check(read_table(df.sparkSession, part, fmt))
    editions.publish(df.sparkSession, path, editions.Edition((part,)))
    return part


def write_report(df: DataFrame, path: str, fmt: str = "csv", order_by: Sequence[str] = ()) -> str:
    """Write a small report as one file (reports have one row per column, rule or group).

    ``order_by`` lists SQL sort keys, so that the most important line comes first.
    """
    if order_by:  # sorted inside the one partition; merging sorted ones might mix them up
        df = sqlframe.run(f"SELECT * FROM {{report}} SORT BY {', '.join(order_by)}", report=df.repartition(1))
    return write_table(df.coalesce(1), path, fmt)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The present edition of a published table, or the files of the folder ``path``."""
    edition = editions.present(spark, path)
    paths = [os.path.join(path, p) for p in edition.parts] if edition else [path]
    if fmt == "csv":
        return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(paths))
    return spark.read.format(fmt).load(paths)


def materialize(df: DataFrame, purpose: str, **options) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder under the shared checkpoint folder and read
    it back.

    One job computes the table once; later jobs scan the files (with column pruning and filter
    pushdown) instead of recomputing its lineage, and lost executors cost no recomputation.
    ``options`` go to the Parquet writer.
    """
    from homesale.session import fresh_work_dir

    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.parquet(path)
