"""Monthly extracts, mortgage rates and school districts as the files they are published in.

A folder of monthly CSV files becomes the same file list and line tables that
:mod:`homesale.sources.extracts` describes, so every job runs on them unchanged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesale.operators import sqlframe
from homesale.sources.extracts import LISTING_COLUMNS, SOLD_COLUMNS, ExtractTables
from homesale.sources.sinks import materialize

# File names: Sold202401.csv, Sold202401_filled.csv, Listing202401.csv.
FILE_NAME = r"^(Sold|Listing)([0-9]{6})(_filled)?[.]csv\z"


# Quoted values may hold commas, doubled quotes, backslashes and line breaks.
FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


# Rows that a task turns into Python values at a time.
ROWS_AT_ONCE = 500


def in_small_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``: as Python values, wide rows take several times their size."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _reader(spark: SparkSession):
    return spark.read.options(header=True, multiLine=True, **FORMAT)


def _read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(source_file, record): the data records of CSV files as text, header lines left out.

    Large files are read in blocks by many tasks. A line break ends a record if an even number of
    quotes stands before it, so the quotes of each block are counted first. Then every task
    puts the lines of its blocks together. Only records that go on in the next block are joined across tasks.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).selectExpr(
        "_metadata.file_name AS source_file", "_metadata.file_block_start AS block", "value",
        "length(value) - length(replace(value, '\"', '')) AS quotes")
    # One row for each block. Broadcasting it keeps the lines in their order.
    marked = sqlframe.run("""
        SELECT /*+ BROADCAST(b) */ l.source_file, l.block, b.open, l.value, l.quotes % 2 = 1 AS odd FROM {l} l JOIN (
          SELECT source_file, block, coalesce(sum(quotes) OVER (PARTITION BY source_file ORDER BY block
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 1 AS open
          FROM (SELECT source_file, block, sum(quotes) AS quotes FROM {l} GROUP BY source_file, block)) b
        ON l.source_file = b.source_file AND l.block = b.block""", l=lines)

    def assemble(batches):
        """Records by ``piece``: 0 whole, 1 the end of one that began in an earlier block, 2 the start of another."""
        here, held, inside, goes_on = None, [], False, False
        for batch in in_small_parts(batches):
            out = []
            for file, block, opened, value, odd in zip(*(c.to_pylist() for c in batch.columns)):
                if here != (file, block):
                    if held:
                        out.append((*here, 1 if goes_on else 2, "\n".join(held)))
                    header = block == 0
                    here, held, inside, goes_on = (file, block), [], opened, opened
                held.append(value)
                inside ^= odd
                if not inside:
                    if not header:
                        out.append((file, block, int(goes_on), "\n".join(held)))
                    held, goes_on, header = [], False, False
            yield as_batch(out)
        if held:
            yield as_batch([(*here, 1 if goes_on else 2, "\n".join(held))])

    def as_batch(rows):
        columns = zip(*rows) if rows else [[]] * 4
        kinds = (pa.string(), pa.int64(), pa.int32(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["source_file", "block", "piece", "record"])

    found = materialize(marked.mapInArrow(assemble, "source_file STRING, block BIGINT, piece INT, record STRING"), "records",
                        compression="zstd")  # whole records are long texts
    joined = sqlframe.run("""
        SELECT source_file, array_join(transform(array_sort(collect_list(struct(block, piece, record))), p -> p.record), '\n')
                 AS record
        FROM (SELECT *, last_value(IF(piece = 2, block, NULL)) IGNORE NULLS
                          OVER (PARTITION BY source_file ORDER BY block, piece) AS start FROM {f} WHERE piece > 0)
        GROUP BY source_file, start""", f=found)
    return found.where("piece = 0").select("source_file", "record").union(joined).where("btrim(record, ' \r') <> ''")


def read_monthly_folder(spark: SparkSession, folder: str) -> ExtractTables:
    """The file list and the lines of all monthly CSV files in ``folder``; other files are ignored.

    Files with equal headers are read together. Lines are written to the checkpoint folder once,
    which also fixes their ``line_id``; it is unique, but no file holds it.
    """
    part = lambda i: F.regexp_extract("file_name", FILE_NAME, i)
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
              .select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"))
              .where(F.col("file_name").rlike(FILE_NAME))
              .select("path", "file_name", F.lower(part(1)).alias("dataset"), part(2).alias("file_month"),
                      F.when(part(3) == "", "normal").otherwise("filled").alias("variant"))
              .orderBy("file_name").collect())
    if not any(f.dataset == "sold" for f in listed):
        raise FileNotFoundError(f"no monthly sold file was found in {folder}")
    headers = {f.path: _reader(spark).csv(f.path).columns for f in listed}
    files = spark.createDataFrame(
        [(*f[1:], headers[f.path]) for f in listed],
        "file_name STRING, dataset STRING, file_month STRING, variant STRING, header ARRAY<STRING>")

    def lines(dataset: str, columns: tuple[str, ...]) -> DataFrame:
        alike = defaultdict(list)
        for f in listed:
            if f.dataset == dataset:
                alike[tuple(headers[f.path])].append(f.path)
        empty = spark.createDataFrame([], ", ".join(f"`{c}` STRING" for c in ("source_file", *columns)))
        parts = [_read_records(spark, paths).select("source_file", F.from_csv(
                     F.rtrim("record", F.lit("\r")), ", ".join(f"`{c}` STRING" for c in header), FORMAT).alias("r"))
                 .select("source_file", *(f"r.`{c}`" for c in header if c in columns))
                 for header, paths in alike.items()]
        stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, empty)
        return materialize(stacked.withColumn("line_id", F.monotonically_increasing_id()), f"{dataset}-lines")

    return ExtractTables(files, lines("sold", SOLD_COLUMNS), lines("listing", LISTING_COLUMNS))


def read_rate_file(spark: SparkSession, path: str) -> DataFrame:
    """The weekly rate series as text; its two columns count by position."""
    return _reader(spark).csv(path)
