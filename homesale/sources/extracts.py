"""Monthly listing-service extracts held as line tables.

An extract folder is described by two tables:

* a file list (``file_name, dataset, file_month, variant, header``): one row per monthly CSV
  file, with its header in file order; ``variant`` is ``filled`` for ``_filled`` files, whose
  last two header columns are fill bookkeeping and are never read;
* line tables, one per dataset (``line_id, source_file`` and the extract columns as text):
  one row per data line of a file.

:mod:`homesale.sources.csv_files` builds the same two tables from a folder of CSV files, so
every job below runs unchanged on raw CSV extracts or on line tables stored as Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesale.functions.text import ident, null_if_missing_sql, sql_literal
from homesale.operators import sqlframe

# The months the market study covers, first and last inclusive.
FIRST_MONTH = "202401"
LAST_MONTH = "202606"

# Text columns of a sold extract line, in the order of the newest file header.
SOLD_COLUMNS = (
    "ListingKey", "ListingId", "PropertyType", "PropertySubType", "CountyOrParish", "City",
    "PostalCode", "UnparsedAddress", "ListAgentEmail", "CloseDate", "PurchaseContractDate",
    "ListingContractDate", "ContractStatusChangeDate", "ClosePrice", "ListPrice",
    "OriginalListPrice", "LivingArea", "LotSizeAcres", "BedroomsTotal", "BathroomsTotalInteger",
    "DaysOnMarket", "YearBuilt", "Latitude", "Longitude", "BuyerFinancing", "PublicRemarks",
)

# Text columns of a listing extract line, in the order of the newest file header.
LISTING_COLUMNS = (
    "ListingKey", "ListingId", "PropertyType", "PropertySubType", "StandardStatus",
    "CountyOrParish", "City", "PostalCode", "UnparsedAddress", "ListAgentEmail",
    "ListingContractDate", "ListPrice", "OriginalListPrice", "LivingArea", "BedroomsTotal",
    "BathroomsTotalInteger", "YearBuilt", "Latitude", "Longitude", "DaysOnMarket",
    "ModificationTimestamp",
)

# The two trailing columns that only _filled files carry.
FILL_COLUMNS = ("FillMethod", "FillTimestamp")


def month_range(first: str = FIRST_MONTH, last: str = LAST_MONTH) -> list[str]:
    """All 'YYYYMM' months from first to last inclusive."""
    year, month = int(first[:4]), int(first[4:])
    months = []
    while f"{year:04d}{month:02d}" <= last:
        months.append(f"{year:04d}{month:02d}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return months


@dataclass(frozen=True)
class ExtractTables:
    """The tables of one extract folder."""

    files: DataFrame
    sold_lines: DataFrame
    listing_lines: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str,
                     files: str = "monthly_files", sold: str = "sold_rows",
                     listing: str = "listing_rows") -> "ExtractTables":
        """Read the file list and line tables stored as ``<folder>/<name>.parquet``."""
        def read(name):
            return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
        return cls(read(files), read(sold), read(listing))

    def lines(self, dataset: str) -> DataFrame:
        return self.sold_lines if dataset == "sold" else self.listing_lines


def chosen_files(files: DataFrame, dataset: str, months: list[str] | None = None,
                 fallback: bool = True) -> DataFrame:
    """The file to read for each month of one dataset.

    With ``fallback`` (sold extracts) a month's normal file wins and its ``_filled`` file is read
    only when there is no normal file; without it (listings) only normal files are read. Months
    with no file are skipped. ``read_header`` is the header minus a filled file's two trailing
    columns, which are dropped by position.
    """
    months = months or month_range()
    month_list = ", ".join(sql_literal(m) for m in months)
    pick = ("variant = 'normal' OR NOT EXISTS (SELECT 1 FROM {files} g WHERE g.dataset = f.dataset "
            "AND g.file_month = f.file_month AND g.variant = 'normal')" if fallback
            else "variant = 'normal'")
    return sqlframe.run(f"""
        SELECT file_name, dataset, file_month, variant,
               CASE WHEN variant = 'filled' THEN slice(header, 1, greatest(size(header) - 2, 0))
                    ELSE header END AS read_header
        FROM {{files}} f
        WHERE dataset = {sql_literal(dataset)} AND file_month IN ({month_list}) AND ({pick})""",
                        files=files)


def aligned_columns(chosen: DataFrame, candidates: tuple[str, ...]) -> list[str]:
    """Columns of the union-by-name table of the chosen files, in ``candidates`` order.

    Reads only the file list (one row per file), never the lines.
    """
    present = {r[0] for r in chosen.select(F.explode("read_header")).distinct().collect()}
    return [c for c in candidates if c in present]


def read_chosen_lines(tables: ExtractTables, dataset: str, months: list[str] | None = None,
                      fallback: bool | None = None, keep_missing_tokens: bool = False,
                      with_file: bool = False, with_source: bool = False) -> DataFrame:
    """Lines of the chosen file of each month, aligned by column name.

    ``with_file`` adds the file's month and variant, ``with_source`` its name.

    A column absent from a line's file header (after the filled-file trim) is null on that line;
    missing-value markers become null unless ``keep_missing_tokens``. The chosen-file list has
    at most one file per month, so it is broadcast to the line scan: no shuffle.
    """
    if fallback is None:
        fallback = dataset == "sold"
    candidates = SOLD_COLUMNS if dataset == "sold" else LISTING_COLUMNS
    lines = tables.lines(dataset)
    present = set(lines.columns)
    columns = [c for c in candidates if c in present]
    chosen = chosen_files(tables.files, dataset, months, fallback)
    items = ["l.line_id"]
    for c in columns:
        value = f"l.{ident(c)}" if keep_missing_tokens else null_if_missing_sql(f"l.{ident(c)}")
        items.append(f"CAST(CASE WHEN array_contains(f.read_header, {sql_literal(c)}) "
                     f"THEN {value} END AS STRING) AS {ident(c)}")
    if with_file:
        items += ["f.file_month", "f.variant"]
    if with_source:
        items.append("l.source_file")
    return sqlframe.run(f"""
        SELECT /*+ BROADCAST(f) */ {', '.join(items)}
        FROM {{lines}} l JOIN {{chosen}} f ON l.source_file = f.file_name""",
                        lines=lines, chosen=chosen)


def require_files(tables: ExtractTables, dataset: str, months: list[str] | None = None,
                  fallback: bool | None = None) -> None:
    """Raise when no file of ``dataset`` is listed for the months (reads the file list only)."""
    if fallback is None:
        fallback = dataset == "sold"
    if chosen_files(tables.files, dataset, months, fallback).limit(1).count() == 0:
        raise FileNotFoundError(f"no {dataset} extract file was found for the requested months")


def null_missing_tokens(df: DataFrame, exclude: tuple[str, ...] = ("line_id", "source_file"),
                        drop: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Every text column with missing-value markers turned into null; other columns unchanged."""
    items = []
    for field in df.schema.fields:
        if field.name in drop:
            continue
        if field.name not in exclude and field.dataType.simpleString() == "string":
            items.append(f"{null_if_missing_sql(ident(field.name))} AS {ident(field.name)}")
        else:
            items.append(ident(field.name))
    return sqlframe.select(df, items)


def union_lines_by_name(tables: ExtractTables) -> DataFrame:
    """All sold and listing lines stacked by column name; a column a dataset lacks is null.

    Values are the text as read; no file choice and no filter.
    """
    sold = tables.sold_lines.drop("source_file").withColumn("dataset", F.lit("sold"))
    listing = tables.listing_lines.drop("source_file").withColumn("dataset", F.lit("listing"))
    stacked = sold.unionByName(listing, allowMissingColumns=True)
    order = ["dataset", "line_id"] + list(SOLD_COLUMNS)
    order += [c for c in LISTING_COLUMNS if c not in order] + list(FILL_COLUMNS)
    order += [c for c in stacked.columns if c not in order]
    return stacked.select(*order)
