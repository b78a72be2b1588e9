"""Building blocks of the reference SQL that states, in DuckDB's dialect, what queries return.

The reference SQL runs over the input tables registered as views under their own names
(``monthly_files``, ``sold_rows``, ``listing_rows``, ``weekly_rates``, ``district_areas``). It
restates each rule independently of the Spark code: file choice, missing markers, coercion,
flags, rates, districts and exact quantiles by sorted-list indexing.
"""

from __future__ import annotations

from homesale.functions.text import (DECIMAL_PATTERN, ISO_DATE_PATTERN, MISSING_TOKENS,
                                     WHITESPACE_CHARS)
from homesale.sources.extracts import FIRST_MONTH, LAST_MONTH, LISTING_COLUMNS, SOLD_COLUMNS

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS)
MONTHS = f"BETWEEN '{FIRST_MONTH}' AND '{LAST_MONTH}'"


def nul(c: str) -> str:
    """Missing markers to null."""
    return f"(CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END)"


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({TOKENS}))"


def dbl(c: str) -> str:
    """Plain decimal literal to double."""
    v = f"TRY_CAST({nul(c)} AS DOUBLE)"
    return (f"(CASE WHEN regexp_matches({nul(c)}, '{DECIMAL_PATTERN}') AND NOT isinf({v}) "
            f"THEN {v} END)")


def ts(c: str) -> str:
    """ISO date with optional time to timestamp."""
    return (f"(CASE WHEN regexp_matches({nul(c)}, '{ISO_DATE_PATTERN}') "
            f"THEN TRY_CAST(replace({nul(c)}, 'T', ' ') AS TIMESTAMP) END)")


def strip(c: str) -> str:
    return f"trim({c}, {WS})"


def rnd(x: str, d: int) -> str:
    s = float(10 ** d)
    return f"(round_even(({x}) * {s}, 0) / {s})"


def pct(part: str, whole: str, d: int | None) -> str:
    v = f"(CAST({part} AS DOUBLE) * 100.0 / NULLIF(CAST({whole} AS DOUBLE), 0))"
    return rnd(v, d) if d is not None else v


def qlin(lst: str, p: float) -> str:
    """Exact quantile at fraction p of a sorted list: linear at (n-1)p, mean of two at one half."""
    pos = f"((len({lst}) - 1) * {float(p)!r})"
    f = f"CAST(floor({pos}) AS BIGINT)"
    c = f"CAST(ceil({pos}) AS BIGINT)"
    fr = f"({pos} - {f})"
    lo, hi = f"{lst}[{f} + 1]", f"{lst}[{c} + 1]"
    return (f"(CASE WHEN len({lst}) = 0 THEN NULL WHEN {fr} = 0 THEN {lo} "
            f"WHEN {fr} = 0.5 THEN ({lo} + {hi}) / 2 ELSE {lo} + ({hi} - {lo}) * {fr} END)")


def sorted_values(c: str) -> str:
    return f"list_sort(list({c}) FILTER (WHERE {c} IS NOT NULL))"


def _read_header() -> str:
    return ("CASE WHEN variant = 'filled' THEN header[1:greatest(len(header) - 2, 0)] "
            "ELSE header END")


CHOSEN_SOLD_FILES = f"""chosen_sold_files AS (
  SELECT f.file_name, f.file_month, f.variant, {_read_header()} AS read_header
  FROM monthly_files f
  WHERE f.dataset = 'sold' AND f.file_month {MONTHS}
    AND (f.variant = 'normal' OR NOT EXISTS (
      SELECT 1 FROM monthly_files g
      WHERE g.dataset = 'sold' AND g.variant = 'normal' AND g.file_month = f.file_month)))"""

LISTED_LISTING_FILES = f"""listed_listing_files AS (
  SELECT f.file_name, f.file_month, f.variant, {_read_header()} AS read_header
  FROM monthly_files f
  WHERE f.dataset = 'listing' AND f.file_month {MONTHS} AND f.variant = 'normal')"""


def _aligned(columns, keep_tokens: bool) -> str:
    out = []
    for c in columns:
        v = f"l.{c}" if keep_tokens else nul(f"l.{c}")
        out.append(f"CASE WHEN list_contains(f.read_header, '{c}') THEN {v} END AS {c}")
    return ",\n    ".join(out)


def chosen_lines_cte(name: str, dataset: str, keep_tokens: bool = False,
                     with_file: bool = False) -> str:
    files = "chosen_sold_files" if dataset == "sold" else "listed_listing_files"
    table = "sold_rows" if dataset == "sold" else "listing_rows"
    cols = SOLD_COLUMNS if dataset == "sold" else LISTING_COLUMNS
    extra = ", f.file_month, f.variant" if with_file else ""
    return f"""{name} AS (
  SELECT l.line_id,
    {_aligned(cols, keep_tokens)}{extra}
  FROM {table} l JOIN {files} f ON l.source_file = f.file_name)"""


MONTHLY_RATES = f"""weekly AS (
  SELECT CASE WHEN regexp_matches({nul('observation_date')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN TRY_CAST({nul('observation_date')} AS TIMESTAMP) END AS date,
         {dbl('weekly_rate')} AS rate
  FROM weekly_rates),
monthly_rates AS (
  SELECT strftime(date, '%Y-%m') AS year_month,
         {rnd('CAST(avg(CAST(rate AS DECIMAL(20,8))) AS DOUBLE)', 3)} AS rate_30yr_fixed
  FROM weekly WHERE date IS NOT NULL AND rate IS NOT NULL GROUP BY 1)"""


def _sold_select_list(date_col: str, columns) -> str:
    out = []
    for c in columns:
        out.append(f"{ts('s.' + c)} AS {c}" if c == date_col else f"s.{c}")
    return ", ".join(out)


SOLD_WITH_RATES = f"""{CHOSEN_SOLD_FILES},
{chosen_lines_cte('chosen_sold', 'sold')},
combined_sold AS (SELECT * FROM chosen_sold WHERE PropertyType = 'Residential'),
{MONTHLY_RATES},
sold_keyed AS (
  SELECT s.line_id, {_sold_select_list('CloseDate', SOLD_COLUMNS)}
  FROM combined_sold s),
sold_with_rates AS (
  SELECT k.*, strftime(k.CloseDate, '%Y-%m') AS year_month, r.rate_30yr_fixed
  FROM sold_keyed k LEFT JOIN monthly_rates r ON strftime(k.CloseDate, '%Y-%m') = r.year_month)"""

LISTINGS_WITH_RATES = f"""{LISTED_LISTING_FILES},
{chosen_lines_cte('listed_listings', 'listing')},
combined_listings AS (SELECT * FROM listed_listings WHERE PropertyType = 'Residential'),
listing_keyed AS (
  SELECT s.line_id, {_sold_select_list('ListingContractDate', LISTING_COLUMNS)}
  FROM combined_listings s),
listings_with_rates AS (
  SELECT k.*, strftime(k.ListingContractDate, '%Y-%m') AS year_month, r.rate_30yr_fixed
  FROM listing_keyed k LEFT JOIN monthly_rates r
    ON strftime(k.ListingContractDate, '%Y-%m') = r.year_month)"""

_NUMERIC = ("ClosePrice", "ListPrice", "OriginalListPrice", "LivingArea", "LotSizeAcres",
            "BedroomsTotal", "BathroomsTotalInteger", "DaysOnMarket", "YearBuilt", "Latitude",
            "Longitude")
_DATES = ("PurchaseContractDate", "ListingContractDate", "ContractStatusChangeDate")


def _coerced_list() -> str:
    out = ["line_id"]
    for c in SOLD_COLUMNS:
        if c in _NUMERIC:
            out.append(f"{dbl(c)} AS {c}")
        elif c in _DATES:
            out.append(f"{ts(c)} AS {c}")
        else:
            out.append(c)
    out += ["year_month", "rate_30yr_fixed"]
    return ",\n    ".join(out)


FLAGS = """coalesce(ListingContractDate > CloseDate, false) AS listing_after_close_flag,
    coalesce(PurchaseContractDate > CloseDate, false) AS purchase_after_close_flag,
    (coalesce(ListingContractDate > CloseDate, false) OR coalesce(PurchaseContractDate > CloseDate, false)
      OR coalesce(ListingContractDate > PurchaseContractDate, false)) AS negative_timeline_flag,
    (Latitude IS NULL OR Longitude IS NULL) AS missing_coordinates_flag,
    (coalesce(Latitude = 0, false) OR coalesce(Longitude = 0, false)) AS zero_coordinates_flag,
    coalesce(Longitude > 0, false) AS positive_longitude_flag,
    (Latitude IS NOT NULL AND Longitude IS NOT NULL AND NOT (Latitude BETWEEN 32.0 AND 42.1
      AND Longitude BETWEEN -124.5 AND -114.0)) AS implausible_coordinates_flag"""

INVALID_FLAG = ("(missing_coordinates_flag OR zero_coordinates_flag OR positive_longitude_flag "
                "OR implausible_coordinates_flag)")

RULES = (("ClosePrice <= 0", "coalesce(ClosePrice <= 0, false)"),
         ("LivingArea <= 0", "coalesce(LivingArea <= 0, false)"),
         ("DaysOnMarket < 0", "coalesce(DaysOnMarket < 0, false)"),
         ("BedroomsTotal < 0", "coalesce(BedroomsTotal < 0, false)"),
         ("BathroomsTotalInteger < 0", "coalesce(BathroomsTotalInteger < 0, false)"))
ANY_RULE = "(" + " OR ".join(r for _, r in RULES) + ")"

CLEANING_INPUT = f"""{SOLD_WITH_RATES},
coerced AS (
  SELECT {_coerced_list()}
  FROM sold_with_rates),
flagged_a AS (SELECT *, {FLAGS} FROM coerced),
cleaning_input AS (SELECT *, {INVALID_FLAG} AS invalid_coordinates_flag FROM flagged_a)"""

_CLEANED_COLS = ["line_id"] + [c for c in SOLD_COLUMNS if c not in ("UnparsedAddress", "ListAgentEmail")]
_CLEANED_COLS += ["year_month", "rate_30yr_fixed", "listing_after_close_flag",
                  "purchase_after_close_flag", "negative_timeline_flag",
                  "missing_coordinates_flag", "zero_coordinates_flag",
                  "positive_longitude_flag", "implausible_coordinates_flag",
                  "invalid_coordinates_flag"]
CLEANED_COLUMNS = tuple(_CLEANED_COLS)

CLEANED = f"""{CLEANING_INPUT},
cleaned AS (SELECT {", ".join(CLEANED_COLUMNS)} FROM cleaning_input WHERE NOT {ANY_RULE})"""

USABLE = "(Latitude BETWEEN 32.0 AND 42.1 AND Longitude BETWEEN -124.5 AND -114.0)"

_CROSS = "((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1))"

DISTRICT_EDGES = """parsed AS (
  SELECT feature_id, DistrictName, DistrictType, crs,
    CASE json_extract_string(geometry, '$.type')
      WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
    END AS polygons
  FROM district_areas),
unified AS (
  SELECT * FROM parsed
  WHERE DistrictType = 'Unified' AND DistrictName IS NOT NULL AND polygons IS NOT NULL),
parts AS (
  SELECT feature_id, DistrictName, t.i - 1 AS part, polygons[t.i] AS rings
  FROM unified, range(1, len(polygons) + 1) t(i)),
rings AS (
  SELECT feature_id, DistrictName, part, t.i - 1 AS ring, rings[t.i] AS v
  FROM parts, range(1, len(rings) + 1) t(i)),
closed AS (
  SELECT feature_id, DistrictName, part, ring,
    CASE WHEN v[1] = v[len(v)] THEN v ELSE list_concat(v, [v[1]]) END AS v
  FROM rings WHERE len(list_distinct(v)) >= 3),
edges AS (
  SELECT feature_id, DistrictName, CAST(part AS BIGINT) AS part, CAST(ring AS BIGINT) AS ring,
    CAST(i - 1 AS BIGINT) AS seq, v[i][1] AS x1, v[i][2] AS y1, v[i + 1][1] AS x2, v[i + 1][2] AS y2
  FROM closed, range(1, len(v)) t(i)
  WHERE v[i][1] <> v[i + 1][1] OR v[i][2] <> v[i + 1][2])"""


def pairs_cte(points_cte: str) -> str:
    """Point-in-polygon pairs for the distinct points of ``points_cte`` (columns x, y)."""
    return f"""pairs AS (
  SELECT p.x AS Longitude, p.y AS Latitude, e.feature_id, e.DistrictName
  FROM {points_cte} p JOIN edges e
    ON least(e.y1, e.y2) <= p.y AND greatest(e.y1, e.y2) >= p.y
  GROUP BY p.x, p.y, e.feature_id, e.DistrictName
  HAVING sum(CASE WHEN ((e.y1 > p.y) <> (e.y2 > p.y)) AND (({_CROSS} > 0) = (e.y2 > e.y1))
                  THEN 1 ELSE 0 END) % 2 = 1
     AND NOT bool_or({_CROSS} = 0 AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                     AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)))"""


DAY_US = 86400000000


def floor_days(start: str, end: str) -> str:
    d = f"(epoch_us({end}) - epoch_us({start}))"
    return f"CAST(({d} - ((({d} % {DAY_US}) + {DAY_US}) % {DAY_US})) // {DAY_US} AS BIGINT)"


def engineered(p: str = "") -> str:
    """The eight metric columns over a cleaned row, columns prefixed by ``p``."""
    return f"""CASE WHEN {p}OriginalListPrice > 0 THEN {p}ClosePrice / {p}OriginalListPrice END AS PriceRatio,
    CASE WHEN {p}OriginalListPrice > 0 THEN {p}ClosePrice / {p}OriginalListPrice END AS CloseToOriginalListRatio,
    CASE WHEN {p}LivingArea > 0 THEN {p}ClosePrice / {p}LivingArea END AS PricePerSqFt,
    CAST(year({p}CloseDate) AS BIGINT) AS Year, CAST(month({p}CloseDate) AS BIGINT) AS Month,
    strftime({p}CloseDate, '%Y-%m') AS YrMo,
    {floor_days(p + 'ListingContractDate', p + 'PurchaseContractDate')} AS ListingToContractDays,
    {floor_days(p + 'PurchaseContractDate', p + 'CloseDate')} AS ContractToCloseDays"""


ENRICHED = f"""{CLEANED},
{DISTRICT_EDGES},
points AS (SELECT DISTINCT Longitude AS x, Latitude AS y FROM cleaned WHERE {USABLE}),
{pairs_cte('points')},
named AS (SELECT Longitude, Latitude, min(DistrictName) AS DistrictName FROM pairs GROUP BY 1, 2),
enriched AS (
  SELECT c.*, {engineered('c.')}, n.DistrictName
  FROM cleaned c LEFT JOIN named n
    ON c.Longitude = n.Longitude AND c.Latitude = n.Latitude
   AND c.Latitude BETWEEN 32.0 AND 42.1 AND c.Longitude BETWEEN -124.5 AND -114.0)"""
