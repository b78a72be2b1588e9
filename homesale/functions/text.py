"""Column expressions that turn extract text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
Given a column name, each helper builds its expression as one SQL text parsed by Spark in a
single call; given a Column, it composes Column objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text values a CSV reader with default settings treats as missing (the standard
# missing-value markers of pandas' read_csv), plus the empty string.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# White space removed around labels: every character Python's str.strip() removes.
WHITESPACE_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Patterns end in \z, since $ would also match before a final line break.
# A plain decimal literal: optional sign, digits with optional point and fraction (or a
# fraction alone), optional exponent. Currency marks, separators, 'inf' and 'NaN' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# An ISO calendar date, optionally followed by a time of day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# The largest finite double: a value outside +-MAX (an infinity) or NaN is not a number here.
_MAX_DOUBLE = "1.7976931348623157E308"


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for any text (backslash and unicode escapes)."""
    out = []
    for ch in text:
        if ch in "\\'":
            out.append("\\" + ch)
        elif ch.isprintable() and not ch.isspace() or ch == " ":
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_TOKENS_SQL = ", ".join(sql_literal(t) for t in MISSING_TOKENS)
_WS_SQL = sql_literal(WHITESPACE_CHARS)


# SQL text builders over an SQL expression ------------------------------------------------

def null_if_missing_sql(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS_SQL}) THEN CAST(NULL AS STRING) ELSE {x} END)"


def strip_sql(x: str) -> str:
    return f"btrim({x}, {_WS_SQL})"


def to_double_sql(x: str) -> str:
    t = null_if_missing_sql(x)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return (f"(CASE WHEN {t} RLIKE {sql_literal(DECIMAL_PATTERN)} AND "
            f"{v} BETWEEN -{_MAX_DOUBLE} AND {_MAX_DOUBLE} THEN {v} END)")


def clean_currency_sql(x: str) -> str:
    text = strip_sql(f"translate({null_if_missing_sql(x)}, '$,', '')")
    return to_double_sql(f"(CASE WHEN {text} != '' THEN {text} END)")


def to_timestamp_iso_sql(x: str) -> str:
    t = null_if_missing_sql(x)
    return (f"(CASE WHEN {t} RLIKE {sql_literal(ISO_DATE_PATTERN)} "
            f"THEN TRY_CAST(regexp_replace({t}, 'T', ' ') AS TIMESTAMP_NTZ) END)")


def category_label_sql(x: str) -> str:
    s = strip_sql(null_if_missing_sql(x))
    return f"(CASE WHEN {s} IS NULL THEN '(missing)' WHEN {s} = '' THEN '(blank)' ELSE {s} END)"


# Column helpers ---------------------------------------------------------------------------

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c) -> Column:
    """The text, or null when it is one of the missing-value markers."""
    if isinstance(c, str):
        return F.expr(null_if_missing_sql(ident(c)))
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included."""
    if isinstance(c, str):
        return F.expr(strip_sql(ident(c)))
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def to_double(c) -> Column:
    """Text to double when it is a plain decimal literal, otherwise null."""
    if isinstance(c, str):
        return F.expr(to_double_sql(ident(c)))
    c = null_if_missing(c)
    value = c.try_cast("double")
    finite = value.between(-float("1.7976931348623157e308"), float("1.7976931348623157e308"))
    return F.when(c.rlike(DECIMAL_PATTERN) & finite, value)


def clean_currency(c) -> Column:
    """Strip every '$' and ',' and the outer white space, then read a plain decimal literal."""
    if isinstance(c, str):
        return F.expr(clean_currency_sql(ident(c)))
    text = strip_whitespace(F.translate(null_if_missing(c), "$,", ""))
    return to_double(F.when(text != "", text))


def to_timestamp_iso(c) -> Column:
    """Text to timestamp_ntz when it is a valid ISO date with an optional time, otherwise null.

    The result does not depend on the session time zone.
    """
    if isinstance(c, str):
        return F.expr(to_timestamp_iso_sql(ident(c)))
    c = null_if_missing(c)
    return F.when(c.rlike(ISO_DATE_PATTERN),
                  F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def category_label(c) -> Column:
    """Report label: '(missing)' for missing text, '(blank)' for white space only, else trimmed."""
    if isinstance(c, str):
        return F.expr(category_label_sql(ident(c)))
    text = strip_whitespace(null_if_missing(c))
    return (F.when(text.isNull(), F.lit("(missing)"))
            .when(text == "", F.lit("(blank)"))
            .otherwise(text))


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` decimals by scaling and rounding half to even, as NumPy does."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def percent(part, whole, digits: int | None = None) -> Column:
    """100 * part / whole as a double, null when whole is 0; optionally rounded."""
    value = F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))
    return round_half_even(value, digits) if digits is not None else value
