"""Rank documents by quality, learned from pairs of a good and a poor document.

The Bradley-Terry model says that a good document beats a poor one with a chance that depends on
the difference of their strengths. A strength is a weighted sum of text features, so the weights
are fitted by logistic loss on feature differences. All labelled documents take part: they are dealt into
small groups, in which every good document meets every poor one, so the work grows with their number and
not with its square. The cut lies at the quantile of the training
strengths that equals the share of poor documents, and scores are placed around it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homesale.functions.text import ident
from homesale.operators import sqlframe
from homesale.operators.quantiles import exact_quantiles
from homesale.sources.sinks import materialize

GROUP = 256  # documents of the more frequent quality in a group
OPPONENTS = 64  # documents of the other quality there, at least
CUT_SCORE = 0.3  # score of a document exactly at the cut

_CLASSES = np.zeros((256, 6))
for _i, _chars in enumerate((b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?",
                             b".,;:", b" \t\n\x0b\f\r")):
    _CLASSES[list(_chars), _i] = 1


def text_features(text: bytes) -> np.ndarray:
    """Shares (as square roots, which set small ones apart from none) and the text's length."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n = max(1, len(words))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / max(1, len(text))
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    return np.sqrt([*shares, repeats, 1 - len(set(words)) / n, 1 - len(set(lines)) / max(1, len(lines)),
                    min(1, len(text) / n / 20), max(0, 1 - n / 50), np.log1p(n) / 10])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def features(texts: pa.Array) -> pa.Array:
    rows = [text_features(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
    return pa.array([x.tolist() for x in rows], pa.list_(pa.float64()))


@dataclass(frozen=True)
class Ranking:
    """Feature weights and the strength at the cut."""

    weights: tuple[float, ...]
    cut: float

    def score(self, text: str) -> Column:
        """Score from 0 to 1 of the text column; ``CUT_SCORE`` and more means good."""
        odds = CUT_SCORE / (1 - CUT_SCORE)
        return 1 / (1 + F.exp(F.lit(self.cut) - strength(features(F.col(ident(text))), self.weights)) / odds)


def strength(values: Column, weights) -> Column:
    terms = ", ".join(f"{float(w)!r}D" for w in weights)
    return F.aggregate(F.zip_with(values, F.expr(f"array({terms})"), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)


def dealt_groups(known: DataFrame, good: int, poor: int) -> DataFrame:
    """(good, poor): the features of each group's documents, end to end.

    ``known`` has quality and x, for ``good`` and ``poor`` documents. Each one is in a group; those of the rarer
    quality are in several if there are too few of them.
    """
    groups = -(-max(good, poor) // GROUP)
    copies = min(groups, -(-OPPONENTS * groups // min(good, poor)))
    return sqlframe.run(f"""
        SELECT flatten(sort_array(collect_list(IF(quality = 1, x, NULL)))) AS good,
               flatten(sort_array(collect_list(IF(quality = 0, x, NULL)))) AS poor
        FROM (SELECT *, explode(sequence(1, IF(quality = {int(good < poor)}, {copies}, 1))) AS copy FROM {{k}})
        GROUP BY (pmod(xxhash64(doc_id, x), {groups}) + copy) % {groups}""", k=known)


def _slopes(weights: np.ndarray):
    """For each group: its number of pairs, then slope and curvature of their summed loss at ``weights``."""
    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def slopes(goods: pa.Array, poors: pa.Array) -> pa.Array:
        out = []
        for group in zip(goods, poors):
            good, poor = (side.values.to_numpy().reshape(-1, len(weights)) for side in group)
            lose = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - poor @ weights, -30, 30)))
            slope = lose.sum(1) @ good - lose.sum(0) @ poor
            spread = lose * (1 - lose)
            crossed = good.T @ spread @ poor
            curve = (good.T * spread.sum(1)) @ good + (poor.T * spread.sum(0)) @ poor - crossed - crossed.T
            out.append([float(lose.size), *slope.tolist(), *curve.ravel().tolist()])
        return pa.array(out, pa.list_(pa.float64()))

    return slopes("good", "poor")


def fit_pairs(groups: DataFrame, size: int, ridge: float = 1e-3) -> np.ndarray:
    """Weights of ``size`` features that make good documents beat the poor ones of their group, by Newton steps."""
    weights = np.zeros(size)
    for _ in range(25):
        # Decimal sums don't depend on the order in which groups are added.
        sums = sqlframe.run("SELECT i, CAST(sum(CAST(v AS DECIMAL(28, 12))) AS DOUBLE) FROM {g} LATERAL VIEW posexplode(s) e AS i, v "
                            "GROUP BY i ORDER BY i", g=groups.select(_slopes(weights).alias("s"))).collect()
        pairs, *rest = (r[1] for r in sums)
        slope, curve = np.array(rest[:size]) / pairs, np.array(rest[size:]).reshape(size, size) / pairs
        step = np.linalg.solve(curve + ridge * np.eye(size), slope - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit a ranking from documents (doc_id, text) and all their labels (doc_id, quality 0 or 1).

    Without both good and poor documents there is nothing to learn: every document then scores above the cut.
    """
    marked = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    # Features are taken before the join, which would shuffle whole texts otherwise.
    known = materialize(docs.select("doc_id", features("text").alias("x")).join(marked, "doc_id"), "labelled-features")
    good, poor = known.selectExpr("count_if(quality = 1)", "count_if(quality = 0)").first()
    size = len(text_features(b""))
    if not good or not poor:
        return Ranking((0.0,) * size, -1.0)
    weights = fit_pairs(materialize(dealt_groups(known, good, poor), "quality-groups"), size)
    strengths = known.select(strength(F.col("x"), weights).alias("strength"))
    cut = exact_quantiles(strengths, ["strength"], [poor / (good + poor)]).first()["value"]
    return Ranking(tuple(map(float, weights)), cut)
