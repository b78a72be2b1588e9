"""Record-quality flags, numeric validity rules and their summaries.

Flags are boolean columns that are never null: a comparison with a null value is false.
Summaries are single aggregates over the table (partial aggregation on every partition, one
tiny final merge), unpivoted with ``inline`` into one row per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homesale.functions.text import ident, sql_literal, to_double_sql, to_timestamp_iso_sql
from homesale.operators import sqlframe

DATE_COLUMNS = ("CloseDate", "PurchaseContractDate", "ListingContractDate",
                "ContractStatusChangeDate")
NUMERIC_COLUMNS = ("ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres",
                   "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt",
                   "Latitude", "Longitude")

TIMELINE_FLAGS = ("listing_after_close_flag", "purchase_after_close_flag",
                  "negative_timeline_flag")
COORDINATE_FLAGS = ("missing_coordinates_flag", "zero_coordinates_flag",
                    "positive_longitude_flag", "implausible_coordinates_flag",
                    "invalid_coordinates_flag")

# Approximate bounds of the region's coordinates (California), inclusive.
LATITUDE_BOUNDS = (32.0, 42.1)
LONGITUDE_BOUNDS = (-124.5, -114.0)

# Numeric validity rules: label, column, comparison and threshold. A null value breaks no rule.
INVALID_NUMERIC_RULES = (
    ("ClosePrice <= 0", "ClosePrice", "<=", 0.0),
    ("LivingArea <= 0", "LivingArea", "<=", 0.0),
    ("DaysOnMarket < 0", "DaysOnMarket", "<", 0.0),
    ("BedroomsTotal < 0", "BedroomsTotal", "<", 0.0),
    ("BathroomsTotalInteger < 0", "BathroomsTotalInteger", "<", 0.0),
)
ANY_RULE_LABEL = "Any invalid numeric rule (rows removed)"
RULE_COUNT_NAMES = ("close_price_rule", "living_area_rule", "days_on_market_rule",
                    "bedrooms_rule", "bathrooms_rule")


def _false_if_null(sql: str) -> str:
    return f"coalesce({sql}, false)"


# SQL conditions ---------------------------------------------------------------------------

def usable_point_sql(lat: str = "Latitude", lon: str = "Longitude") -> str:
    """Both coordinates present and inside the region's bounding box; never null."""
    (la0, la1), (lo0, lo1) = LATITUDE_BOUNDS, LONGITUDE_BOUNDS
    return _false_if_null(f"{ident(lat)} BETWEEN {la0} AND {la1} AND "
                          f"{ident(lon)} BETWEEN {lo0} AND {lo1}")


def timeline_flag_sql(listing="ListingContractDate", purchase="PurchaseContractDate",
                      close="CloseDate") -> dict[str, str]:
    l, p, c = ident(listing), ident(purchase), ident(close)
    after_close = _false_if_null(f"{l} > {c}")
    purchase_after = _false_if_null(f"{p} > {c}")
    return {
        "listing_after_close_flag": after_close,
        "purchase_after_close_flag": purchase_after,
        "negative_timeline_flag": f"({after_close} OR {purchase_after} OR "
                                  f"{_false_if_null(f'{l} > {p}')})",
    }


def coordinate_flag_sql(lat="Latitude", lon="Longitude") -> dict[str, str]:
    la, lo = ident(lat), ident(lon)
    (la0, la1), (lo0, lo1) = LATITUDE_BOUNDS, LONGITUDE_BOUNDS
    missing = f"({la} IS NULL OR {lo} IS NULL)"
    zero = f"({_false_if_null(f'{la} = 0')} OR {_false_if_null(f'{lo} = 0')})"
    positive = _false_if_null(f"{lo} > 0")
    implausible = (f"(NOT {missing} AND NOT ({la} BETWEEN {la0} AND {la1} AND "
                   f"{lo} BETWEEN {lo0} AND {lo1}))")
    return {
        "missing_coordinates_flag": missing,
        "zero_coordinates_flag": zero,
        "positive_longitude_flag": positive,
        "implausible_coordinates_flag": implausible,
        "invalid_coordinates_flag": f"({missing} OR {zero} OR {positive} OR {implausible})",
    }


def rule_sql(rules=INVALID_NUMERIC_RULES) -> dict[str, str]:
    """One never-null condition per rule, keyed by the rule's label."""
    return {label: _false_if_null(f"{ident(column)} {op} {threshold}")
            for label, column, op, threshold in rules}


def any_rule_sql(rules=INVALID_NUMERIC_RULES) -> str:
    return "(" + " OR ".join(rule_sql(rules).values()) + ")"


# Column forms ----------------------------------------------------------------------------

def usable_point(lat="Latitude", lon="Longitude") -> Column:
    return F.expr(usable_point_sql(lat, lon))


# Transformations --------------------------------------------------------------------------

def coerce_dates(df: DataFrame, columns=DATE_COLUMNS) -> DataFrame:
    """Date text to timestamp_ntz; invalid text becomes null. Typed columns are cast."""
    types = dict(df.dtypes)
    out = {c: to_timestamp_iso_sql(ident(c)) if types[c] == "string"
           else f"CAST({ident(c)} AS TIMESTAMP_NTZ)" for c in columns if c in types}
    return sqlframe.with_columns(df, out)


def coerce_numerics(df: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Number text to double; anything but a plain decimal literal becomes null."""
    types = dict(df.dtypes)
    out = {c: to_double_sql(ident(c)) if types[c] == "string" else f"CAST({ident(c)} AS DOUBLE)"
           for c in columns if c in types}
    return sqlframe.with_columns(df, out)


def add_flags(df: DataFrame) -> DataFrame:
    """The three timeline and five coordinate flags (dates and coordinates already typed)."""
    return sqlframe.with_columns(df, {**timeline_flag_sql(), **coordinate_flag_sql()})


def drop_invalid_numeric(df: DataFrame, rules=INVALID_NUMERIC_RULES) -> DataFrame:
    """Remove rows that break any validity rule; rows with null values are kept."""
    return df.where(f"NOT {any_rule_sql(rules)}")


# Summaries --------------------------------------------------------------------------------

def pct_sql(part: str, whole: str, digits: int | None) -> str:
    """100 * part / whole, null when whole is 0, rounded half to even when digits is given."""
    value = f"try_divide(CAST({part} AS DOUBLE) * 100.0, CAST({whole} AS DOUBLE))"
    if digits is None:
        return value
    scale = float(10 ** digits)
    return f"(rint({value} * {scale}) / {scale})"


def flag_summary(df: DataFrame, flags) -> DataFrame:
    """Per flag: flagged rows, their percent of all rows (3 decimals) and the row count."""
    flags = list(flags)
    agg = sqlframe.aggregate(df, ["count(1) AS total"] + [
        f"count_if({ident(f)}) AS n{i}" for i, f in enumerate(flags)])
    return sqlframe.unpivot(agg, [
        {"check": sql_literal(f), "flagged_rows": f"CAST(n{i} AS BIGINT)",
         "flagged_percent": pct_sql(f"n{i}", "total", 3), "total_rows": "CAST(total AS BIGINT)"}
        for i, f in enumerate(flags)])


def cleaning_summary(df: DataFrame, rules=INVALID_NUMERIC_RULES,
                     contact_columns=("ListAgentEmail", "UnparsedAddress"),
                     added_flags: int = len(TIMELINE_FLAGS) + len(COORDINATE_FLAGS),
                     key: str = "line_id") -> DataFrame:
    """Rows hit by each rule and by any rule, with the table shape before and after removal.

    ``df`` holds the numeric columns as doubles, before removal.
    """
    hits = rule_sql(rules)
    labels = list(hits) + [ANY_RULE_LABEL]
    conds = list(hits.values()) + [any_rule_sql(rules)]
    agg = sqlframe.aggregate(df, ["count(1) AS total"] + [
        f"count_if({c}) AS n{i}" for i, c in enumerate(conds)])
    columns_before = len([c for c in df.columns if c != key])
    present_contacts = len([c for c in contact_columns if c in df.columns])
    columns_after = columns_before + added_flags - present_contacts
    removed = f"n{len(conds) - 1}"
    return sqlframe.unpivot(agg, [
        {"check": sql_literal(label), "flagged_rows": f"CAST(n{i} AS BIGINT)",
         "flagged_percent": pct_sql(f"n{i}", "total", 3), "rows_before": "CAST(total AS BIGINT)",
         "rows_after": f"CAST(total - {removed} AS BIGINT)",
         "columns_before": f"CAST({columns_before} AS BIGINT)",
         "columns_after": f"CAST({columns_after} AS BIGINT)"}
        for i, label in enumerate(labels)])


def type_and_null_summary(df: DataFrame, columns, type_column: str = "dtype_after_cleaning"
                          ) -> DataFrame:
    """Spark type name and null count of each listed column, in one pass."""
    columns = list(columns)
    types = dict(df.dtypes)
    agg = sqlframe.aggregate(df, [f"count_if({ident(c)} IS NULL) AS n{i}"
                                  for i, c in enumerate(columns)])
    return sqlframe.unpivot(agg, [
        {"column": sql_literal(c), type_column: sql_literal(types[c]),
         "null_count": f"CAST(n{i} AS BIGINT)"} for i, c in enumerate(columns)])


def rule_hits_by_group(df: DataFrame, group: str, rules=INVALID_NUMERIC_RULES,
                       names=RULE_COUNT_NAMES) -> DataFrame:
    """Per group value (null is its own group): rows, rows hitting each rule and any rule."""
    aggs = ["count(1) AS rows"]
    aggs += [f"count_if({c}) AS {n}" for c, n in zip(rule_sql(rules).values(), names)]
    aggs.append(f"count_if({any_rule_sql(rules)}) AS any_rule")
    return sqlframe.aggregate(df, aggs, [group])


def coordinate_quality_by_group(df: DataFrame, group: str = "CountyOrParish") -> DataFrame:
    """Per group: rows, rows with each coordinate flag and the percent with unusable points."""
    flags = coordinate_flag_sql()
    names = ["missing_coordinates", "zero_coordinates", "positive_longitude",
             "implausible_coordinates", "invalid_coordinates"]
    aggs = ["count(1) AS rows"]
    aggs += [f"count_if({flags[f]}) AS {n}" for f, n in zip(COORDINATE_FLAGS, names)]
    out = sqlframe.aggregate(df, aggs, [group])
    return sqlframe.with_columns(out, {"invalid_percent": pct_sql("invalid_coordinates", "rows", 3)})
