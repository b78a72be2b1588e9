"""Apply SQL text to DataFrames.

Operators with many columns build their projections and aggregates as Spark SQL text and
apply them in one statement: Catalyst plans SQL and DataFrame calls identically, and one
statement is far cheaper to hand to the JVM than hundreds of Column objects.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from homesale.functions.text import ident


def run(text: str, **frames: DataFrame) -> DataFrame:
    """Run SQL text whose ``{name}`` placeholders refer to the given DataFrames.

    Each DataFrame is registered as a uniquely named temporary view for the time it takes to
    analyse the statement; the returned DataFrame keeps the resolved plan, not the view.
    Other braces in the text (such as regular-expression counts) are left alone.
    """
    spark = next(iter(frames.values())).sparkSession
    names = {}
    try:
        for key, df in frames.items():
            name = f"_hs_{key}_{uuid.uuid4().hex}"
            df.createOrReplaceTempView(name)
            names[key] = name
            text = text.replace("{" + key + "}", name)
        return spark.sql(text)
    finally:
        for name in names.values():
            spark.catalog.dropTempView(name)


def select(df: DataFrame, items: Iterable[str]) -> DataFrame:
    """``SELECT items FROM df``; items are SQL select-list entries."""
    return run(f"SELECT {', '.join(items)} FROM {{src}}", src=df)


def with_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace or add columns given as SQL expressions, keeping the column order."""
    existing = df.columns
    items = [f"{columns[c]} AS {ident(c)}" if c in columns else ident(c) for c in existing]
    items += [f"{expr} AS {ident(c)}" for c, expr in columns.items() if c not in existing]
    return select(df, items)


def aggregate(df: DataFrame, aggs: Iterable[str], by: Iterable[str] = ()) -> DataFrame:
    """``SELECT by, aggs FROM df GROUP BY by`` (a global aggregate without ``by``)."""
    by = [ident(c) for c in by]
    group = f" GROUP BY {', '.join(by)}" if by else ""
    return run(f"SELECT {', '.join(by + list(aggs))} FROM {{src}}{group}", src=df)


def unpivot(df: DataFrame, rows: Iterable[Mapping[str, str]]) -> DataFrame:
    """One output row per mapping of column name to SQL expression over each input row."""
    structs = ", ".join(
        "named_struct(" + ", ".join(f"'{name}', {expr}" for name, expr in row.items()) + ")"
        for row in rows)
    return run(f"SELECT inline(array({structs})) FROM {{src}}", src=df)
