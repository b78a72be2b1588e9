"""Row filters and column guards."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesale.functions.text import ident, null_if_missing_sql, sql_literal, strip_sql

RESIDENTIAL = "Residential"

# Agent contact and street address: not needed for market analysis.
CONTACT_COLUMNS = ("ListAgentEmail", "UnparsedAddress")


def residential_exact_sql(column: str = "PropertyType") -> str:
    """True when the text is exactly 'Residential'; case, spaces and tabs count; null fails."""
    return f"coalesce({ident(column)} = {sql_literal(RESIDENTIAL)}, false)"


def residential_normalized_sql(column: str = "PropertyType") -> str:
    """True when the text, stripped of outer white space and lower-cased, is 'residential'."""
    text = strip_sql(null_if_missing_sql(ident(column)))
    return f"coalesce(lower({text}) = {sql_literal(RESIDENTIAL.lower())}, false)"


def is_residential_exact(column: str = "PropertyType") -> Column:
    return F.expr(residential_exact_sql(column))


def is_residential_normalized(column: str = "PropertyType") -> Column:
    return F.expr(residential_normalized_sql(column))


def residential_exact(df: DataFrame, column: str = "PropertyType") -> DataFrame:
    """Rows whose text is exactly 'Residential'.

    A plain comparison (a null fails it in a filter) reaches a Parquet scan as a pushed
    filter, so row groups without the value are skipped.
    """
    return df.where(f"{ident(column)} = {sql_literal(RESIDENTIAL)}")


def residential_normalized(df: DataFrame, column: str = "PropertyType") -> DataFrame:
    return df.where(residential_normalized_sql(column))


class StageInputError(ValueError):
    """Raised before a stage starts when its input table lacks columns or has others' types."""


def check_stage_input(stage: str, df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return ``df`` if it has every column of ``types`` with that type; else name all that differ."""
    found = dict(df.dtypes)
    faults = [f"{name} is {found[name]}, not {kind}" if name in found else f"{name} is absent"
              for name, kind in types.items() if found.get(name) != kind]
    if faults:
        raise StageInputError(f"the {stage} stage can't start: {'; '.join(faults)}")
    return df


def drop_contact_columns(df: DataFrame, columns: Iterable[str] = CONTACT_COLUMNS) -> DataFrame:
    """Drop the contact columns that are present; absent ones are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])
