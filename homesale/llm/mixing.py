"""Mix sources to target weights by repeating each document a Poisson-distributed number of times.

A source's repetition rate is its target share of the output over its share of the input. Each
document's number of copies inverts the Poisson distribution of that rate at a number drawn from
a hash of the document. The draw needs no shared state and comes out the same when a lost task
runs again. Copies are then dealt to partitions and ordered by another hash, which shuffles the
whole output.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homesale.functions.text import ident
from homesale.operators import sqlframe
from homesale.sources.sinks import materialize

EVENNESS = 0.5  # without given weights: 1 keeps the input's shares, 0 makes all sources equal


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def poisson_steps(rates: pa.Array) -> pa.Array:
    """Cumulative chances of 0, 1, 2... copies, up to where no double is left above them."""
    def steps(rate: float) -> list[float]:
        if rate == 0:
            return [1.0]
        n = np.arange(int(rate + 12 * rate ** 0.5 + 40))
        return np.cumsum(np.exp(n * np.log(rate) - rate - [lgamma(k + 1) for k in n])).tolist()

    return pa.array(map(steps, rates.to_pylist()), pa.list_(pa.float64()))


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """(source, rate) so that the output is about as long as the input and has the target shares.

    ``weights`` maps sources to weights; one that is missing there gets 0. By default a weight is
    the source's number of documents to the power of ``EVENNESS``. Null is a source of its own.
    """
    counts = docs.groupBy("source").count()
    if weights is None:
        weighed = counts.withColumn("weight", F.pow("count", F.lit(EVENNESS)))
    else:
        given = docs.sparkSession.createDataFrame([*weights.items()], "name STRING, weight DOUBLE")
        weighed = (counts.join(given, counts["source"].eqNullSafe(given["name"]), "left")
                   .select("source", "count", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    weighed = materialize(weighed, "source-counts")
    return sqlframe.run("""
        SELECT source, coalesce(weight / nullif(all_weight, 0D) * all_count / count, 0D) AS rate
        FROM {w} CROSS JOIN (SELECT sum(weight) AS all_weight, sum(count) AS all_count FROM {w})""", w=weighed)


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = 0) -> DataFrame:
    """Copies of the rows of ``docs`` in random order, with all their columns and ``copy`` (from 1).

    A column ``copy`` that ``docs`` has already is replaced. Rows alike in id and text are drawn
    alike. An empty table stays empty.
    """
    steps = repetition_rates(docs, weights).select("source", poisson_steps("rate").alias("steps"))
    steps = materialize(steps, "copy-chances").withColumnRenamed("source", "name")
    kept = [ident(c) for c in docs.columns if c.lower() != "copy"]
    # The document's own columns travel as one, so that no name can clash with the ones added here.
    packed = docs.select(F.struct(*kept).alias("doc"), F.expr(
        f"shiftrightunsigned(xxhash64(doc_id, text, {seed}), 11) * pow(2D, -53)").alias("draw"))
    copies = packed.join(steps, F.col("doc.source").eqNullSafe(F.col("name"))).select("doc", "draw", F.expr(
        "explode(filter(sequence(0, size(steps)), k -> k > 0 AND steps[k - 1] <= draw))").alias("copy"))
    return (copies.withColumn("order", F.xxhash64("draw", "copy", F.lit(seed)))
            .repartition("order").sortWithinPartitions("order").select("doc.*", "copy"))
