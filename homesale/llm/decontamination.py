"""Find benchmark passages in documents by winnowing.

A passage counts when ``SPAN`` consecutive words of a benchmark item stand in a document, or the
whole item if it is shorter. Of the word 4-grams in every span only the one with the least hash
is kept as a fingerprint, on both sides alike. So equal spans always share a fingerprint and no
passage is missed, although only about a quarter of the 4-grams are joined. Each fingerprint
carries the hashes of the few spans around it; a hit is extended to those and counts where whole
spans agree.

Benchmarks are small next to a corpus, so Spark normally broadcasts their fingerprints and the
documents are read once without a shuffle of their words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from homesale.llm.textsql import bind, letter_words
from homesale.operators import sqlframe
from homesale.sources.sinks import materialize

SPAN = 10
GRAM = 4
WINDOW = SPAN - GRAM + 1  # 4-grams in a span

_NONE = "CAST(array() AS ARRAY<STRUCT<place: INT, size: INT, hash: BIGINT, spans: ARRAY<BIGINT>>>)"


def _fingerprints(words: str) -> str:
    """Fingerprints of the word array: first span that keeps it, span size, hash, span hashes.

    A span keeps its leftmost least hash. It is listed when that differs from the span before,
    or when the 4-gram that has just left was the least one.
    """
    grams = (f"transform(slice({words}, 1, size({words}) - {GRAM - 1}), (a, i) -> xxhash64(a, "
             + ", ".join(f"get({words}, i + {k})" for k in range(1, GRAM)) + "))")
    least = f"transform(slice(g, 1, size(g) - {WINDOW - 1}), (a, i) -> array_min(slice(g, i + 1, {WINDOW})))"
    new = "i = 0 OR get(m, i) <> get(m, i - 1) OR get(m, i) = get(g, i - 1)"
    # Three overlapping 4-grams fix all ten words of a span.
    spans = f"transform(slice(m, i + 1, {WINDOW}), (a, k) -> xxhash64(get(g, i + k), get(g, i + k + 3), get(g, i + k + 6)))"
    listed = (f"transform(filter(sequence(0, size(m) - 1), i -> {new}), i -> named_struct("
              f"'place', i, 'size', {SPAN}, 'hash', m[i], 'spans', {spans}))")
    return f"IF(size({words}) < {SPAN}, {_NONE}, " + bind(grams, "g", bind(least, "m", listed)) + ")"


def _whole_spans(words: str, size: int) -> str:
    """Every run of ``size`` words, for items of exactly that many words."""
    following = "".join(f", get({words}, i + {k})" for k in range(1, size))
    return (f"transform(slice({words}, 1, greatest(0, size({words}) - {size - 1})), (a, i) -> named_struct("
            f"'place', i, 'size', {size}, 'hash', xxhash64({size}, a{following}), 'spans', array(0L)))")


def benchmark_fingerprints(items: DataFrame) -> DataFrame:
    """Fingerprints of every item with at least one word; short items have one, of all words."""
    worded = sqlframe.select(items, ["item_id", f"{letter_words('text')} AS w"])
    short = " ".join(f"WHEN {n} THEN {_whole_spans('w', n)}" for n in range(1, SPAN))
    return sqlframe.select(
        sqlframe.select(worded, ["item_id", "inline(CASE size(w) " + short + f" WHEN 0 THEN {_NONE} "
                                 f"ELSE {_fingerprints('w')} END)"]).distinct(),
        ["item_id", "size", "hash", "spans"])


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs``: n_words, n_hit (words inside benchmark passages) and ``items``.

    ``items`` lists the ids of the items found, sorted as strings. A null text has no words and a
    null item is ignored. Repeated document rows each get a row; items that repeat an id count once.
    Words of an item without an id count as hit, but it can't be listed. An empty table of documents gives
    an empty result, without items nothing is hit, and other columns are ignored.
    """
    known = materialize(benchmark_fingerprints(items), "benchmark-fingerprints")
    short = sorted(r[0] for r in known.filter(f"size < {SPAN}").select("size").distinct().collect())
    listed = ", ".join([_fingerprints("w")] + [_whole_spans("w", n) for n in short])
    # One more entry per document, which matches nothing, carries its word count.
    total = "named_struct('place', -1, 'size', size(w), 'hash', xxhash64(row), 'spans', CAST(array() AS ARRAY<BIGINT>))"
    texts = sqlframe.select(docs, ["monotonically_increasing_id() AS row", "doc_id", "text AS t"])
    marks = sqlframe.select(texts, [
        "row", "doc_id", "inline(" + bind(letter_words("t"), "w", f"concat(array({total}), {listed})") + ")"])
    hits = sqlframe.run("""
        SELECT row, doc_id, IF(d.place < 0, d.size, 0) AS n_words, item_id, b.hash IS NOT NULL AS matched, d.size AS size,
               transform(filter(sequence(0, size(d.spans) - 1), k -> array_contains(b.spans, d.spans[k])),
                         k -> d.place + k) AS starts
        FROM {d} d LEFT JOIN {b} b ON d.hash = b.hash AND d.size = b.size
        WHERE d.place < 0 OR arrays_overlap(d.spans, b.spans)""", d=marks, b=known)
    found = sqlframe.run("""
        SELECT row, first(doc_id) AS doc_id, CAST(max(n_words) AS BIGINT) AS n_words,
               sort_array(collect_set(CAST(item_id AS STRING))) AS items,
               sort_array(array_distinct(flatten(collect_list(IF(matched,
                 transform(starts, s -> struct(s AS at, s + size AS end)), NULL))))) AS runs
        FROM {h} GROUP BY row""", h=hits)
    covered = ("aggregate(runs, named_struct('to', 0, 'n', 0), (a, r) -> named_struct('to', "
               "greatest(a.to, r.end), 'n', a.n + greatest(0, r.end - greatest(a.to, r.at))), a -> a.n)")
    return sqlframe.select(found, ["doc_id", "n_words", f"CAST({covered} AS BIGINT) AS n_hit", "items"])
