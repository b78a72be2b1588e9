"""Exact and approximate quantiles that stay distributed, even for one huge group.

Spark's exact ``percentile`` keeps every value of a group in one aggregation buffer, so a
global quantile, or a county holding a third of all sales, would be computed by one task. Here
equal values are counted first, and values are cut into fixed narrow ranges (``RANGES`` for each
factor e). The counts of the ranges show which range holds a wanted rank, and only that range's
values are put in order. Ranges only divide the work: the result is exact whatever their width.

It interpolates linearly at position ``(n-1)p``: ``lo + (hi - lo) * f``, with the mean of the two
values when ``f`` is one half (the usual median of an even count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from homesale.functions.text import ident, sql_literal
from homesale.operators import sqlframe
from homesale.sources.sinks import materialize

RANGES = 8192
# Partial sketches of one group are merged in this many parts before they meet.
SKETCH_PARTS = 256


def double_list(values) -> str:
    """SQL list of double literals (a bare 0.25 would be a decimal in Spark SQL)."""
    return ", ".join(f"CAST({float(v)!r} AS DOUBLE)" for v in values)


def null_safe_on(keys, left: str, right: str) -> str:
    """Join condition on ``keys`` with null keys equal."""
    return " AND ".join(f"{left}.{ident(k)} <=> {right}.{ident(k)}" for k in keys) or "TRUE"


def long_values(df: DataFrame, fields, group_cols=()) -> DataFrame:
    """One row per (row, field) with a non-null value: ``*group_cols, _field, _x``."""
    groups = [ident(g) for g in group_cols]
    pairs = ", ".join(f"named_struct('_field', {sql_literal(f)}, '_x', CAST({ident(f)} AS DOUBLE))"
                      for f in fields)
    g = ", ".join(groups + [""])
    return sqlframe.run(f"""
        SELECT * FROM (SELECT {g} inline(array({pairs})) FROM {{src}}) WHERE _x IS NOT NULL""",
                        src=df)


def exact_quantiles(df: DataFrame, fields, probs, group_cols=()) -> DataFrame:
    """Exact linearly interpolated quantiles of each field, per group.

    Returns the long table ``*group_cols, field, p, n, value``: one row per group, field with
    at least one non-null value, and fraction. Null group keys form their own group.
    """
    groups = list(group_cols)
    keys = groups + ["_field"]
    key_list = ", ".join(ident(c) for c in keys)
    t_keys = ", ".join(f"t.{ident(c)}" for c in keys)
    out_groups = "".join(f"{ident(g)}, " for g in groups)
    counted = materialize(sqlframe.run(f"""
        SELECT {key_list}, _x, count(1) AS _c,
               CAST(signum(_x) * floor(least(log1p(abs(_x)), 1000D) * {RANGES}) AS BIGINT) AS _range
        FROM {{long}} GROUP BY {key_list}, _x""", long=long_values(df, fields, groups)), "value-counts")
    return sqlframe.run(f"""
        WITH ranges AS (
          SELECT {key_list}, _range, sum(_c) AS _c FROM {{counted}} GROUP BY {key_list}, _range),
        placed AS (
          SELECT *, sum(_c) OVER (PARTITION BY {key_list} ORDER BY _range) - _c AS _before,
                 sum(_c) OVER (PARTITION BY {key_list}) AS _n
          FROM ranges),
        wanted AS (
          SELECT *, CAST(floor(_pos) AS BIGINT) AS _lo, CAST(ceil(_pos) AS BIGINT) AS _hi
          FROM (SELECT *, CAST(_n - 1 AS DOUBLE) * _p AS _pos
                FROM placed LATERAL VIEW explode(array({double_list(probs)})) p AS _p)),
        t AS (
          SELECT * FROM wanted
          WHERE _lo >= _before AND _lo < _before + _c OR _hi >= _before AND _hi < _before + _c),
        inside AS (
          SELECT c.*, sum(_c) OVER (PARTITION BY {key_list}, _range ORDER BY _x) AS _end
          FROM {{counted}} c LEFT SEMI JOIN t ON {null_safe_on(keys, 'c', 't')} AND c._range = t._range),
        picked AS (
          SELECT {t_keys}, t._p, t._n, t._pos, t._lo,
                 max(CASE WHEN t._lo - t._before BETWEEN c._end - c._c AND c._end - 1 THEN c._x END) AS _vlo,
                 max(CASE WHEN t._hi - t._before BETWEEN c._end - c._c AND c._end - 1 THEN c._x END) AS _vhi
          FROM inside c JOIN t ON {null_safe_on(keys, 'c', 't')} AND c._range = t._range
          GROUP BY {t_keys}, t._p, t._n, t._pos, t._lo)
        SELECT {out_groups}_field AS field, _p AS p, _n AS n,
               CASE WHEN _pos - _lo = 0 THEN _vlo
                    WHEN _pos - _lo = 0.5 THEN (_vlo + _vhi) / 2
                    ELSE _vlo + (_vhi - _vlo) * (_pos - _lo) END AS value
        FROM picked""", counted=counted)


def sketch_size(accuracy: int) -> int:
    """KLL sketch size whose usual rank error is a third of ``n / accuracy``."""
    return max(8, min(65_535, int((3 * 2.296 * accuracy) ** (1 / 0.9021))))


def approx_quantiles(df: DataFrame, fields, probs, group_cols=(), accuracy: int = 1_000) -> DataFrame:
    """Sketch quantiles (no interpolation) in the same long shape as :func:`exact_quantiles`.

    Each value's rank is within ``n / accuracy`` of the exact rank; the error is random, and
    beyond that bound only with a negligible chance. Sketches of a group are merged in two steps,
    so no task has to take in those of all partitions.
    """
    groups = list(group_cols)
    keys = ", ".join(ident(c) for c in groups + ["_field"])
    out_groups = "".join(f"{ident(g)}, " for g in groups)
    size, fractions = sketch_size(accuracy), double_list(probs)
    return sqlframe.run(f"""
        WITH parts AS (
          SELECT {keys}, _part, count(1) AS _n, kll_sketch_agg_double(_x, {size}) AS _s
          FROM (SELECT *, pmod(spark_partition_id(), {SKETCH_PARTS}) AS _part FROM {{long}})
          GROUP BY {keys}, _part),
        merged AS (
          SELECT {keys}, sum(_n) AS n, kll_merge_agg_double(_s, {size}) AS _s FROM parts GROUP BY {keys})
        SELECT {out_groups}_field AS field, element_at(array({fractions}), i + 1) AS p, n, value
        FROM merged LATERAL VIEW posexplode(kll_sketch_get_quantile_double(_s, array({fractions}))) q
          AS i, value""",
                        long=long_values(df, fields, groups))


def widen(long: DataFrame, group_cols, columns: dict[str, tuple[str, float]]) -> DataFrame:
    """One row per group with one column per (field, fraction) of a long quantile table."""
    aggs = [f"max(CASE WHEN field = {sql_literal(f)} AND p = CAST({float(p)!r} AS DOUBLE) "
            f"THEN value END) "
            f"AS {ident(name)}" for name, (f, p) in columns.items()]
    return sqlframe.aggregate(long, aggs, list(group_cols))


def with_quantiles(base: DataFrame, source: DataFrame, group_cols,
                   columns: dict[str, tuple[str, float]], exact: bool = True,
                   accuracy: int | None = None) -> DataFrame:
    """``base`` (one row per group) with quantile columns of ``source`` joined on the groups.

    Groups without values get null quantiles.
    """
    groups = list(group_cols)
    fields = sorted({f for f, _ in columns.values()})
    probs = sorted({float(p) for _, p in columns.values()})
    quant = exact_quantiles if exact else approx_quantiles
    long = quant(source, fields, probs, groups, **({"accuracy": accuracy} if accuracy else {}))
    wide = widen(long, groups, columns)
    names = ", ".join(f"w.{ident(n)}" for n in columns)
    if not groups:
        return sqlframe.run(f"SELECT b.*, {names} FROM {{base}} b CROSS JOIN {{wide}} w",
                            base=base, wide=wide)
    return sqlframe.run(f"""
        SELECT b.*, {names} FROM {{base}} b LEFT JOIN {{wide}} w
          ON {null_safe_on(groups, 'b', 'w')}""", base=base, wide=wide)


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
                 ) -> DataFrame:
    """Join on ``keys`` treating null keys as equal; key columns come from ``left``."""
    extra = ", ".join(f"r.{ident(c)}" for c in right.columns if c not in keys)
    extra = ", " + extra if extra else ""
    join = {"inner": "JOIN", "left": "LEFT JOIN"}[how]
    return sqlframe.run(f"""
        SELECT l.*{extra} FROM {{left}} l {join} {{right}} r ON {null_safe_on(keys, 'l', 'r')}""",
                        left=left, right=right)
