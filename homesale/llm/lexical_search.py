"""Rank all documents for each query text by the words they share.

A document matters to the queries only by how often it holds their words, and by its length. So
each one is reduced to its counts of query words ("bag"). Documents with equal bags and equal length
factors form a class: Spark groups them by hash and compares them in full. Each class is scored once
against all queries, and only the classes that reach a query's best results are expanded to their
documents again, in the order of their ids. Scores are whole numbers, so they don't depend on the
order of additions.

Queries are dealt into blocks of bounded size, and every block is held against all documents.
"""

from __future__ import annotations

from functools import partial
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from homesale.llm.word_hashes import word_hashes
from homesale.operators import sqlframe
from homesale.sources.sinks import materialize

TOP = 20
BLOCK_QUERIES, BLOCK_WORDS = 500, 20_000  # about how many queries, and words in them, one pass takes
LENGTH_PERCENT = 25  # how much of a document's length factor depends on its length
SCALE = 1_000_000_000
SCORED_NUMBERS = 4_000_000  # products of one word and one query that a task computes at once


def _read_queries(queries: DataFrame) -> DataFrame:
    """(row, words): the hashes of each query's words, repeats included."""
    def hashes(batches):
        for batch in batches:
            words = [w[a:b].tobytes() for w, n in word_hashes(batch.column(1), letters_only=True)
                     for a, b in zip(np.cumsum(n) - n, np.cumsum(n))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], ["row", "words"])

    return queries.select("row", "text").mapInArrow(hashes, "row BIGINT, words BINARY")


def _bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, bag): number of words, and (place in ``vocabulary``, count) pairs as int32."""
    def count(batches):
        for batch in batches:
            sizes, bags = [], []
            for words, n in word_hashes(batch.column(1), letters_only=True):
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[place] == words
                keys = np.repeat(np.arange(len(n)), n)[known] * len(vocabulary) + place[known]
                keys, times = np.unique(keys, return_counts=True)
                pairs = np.stack([keys % len(vocabulary), times], axis=1).astype(np.int32)
                edges = np.searchsorted(keys, np.arange(len(n) + 1) * len(vocabulary))
                bags += [pairs[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                sizes.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(sizes or [[]]), pa.int64()), pa.array(bags, pa.binary())],
                ["doc_id", "n", "bag"])

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n BIGINT, bag BINARY")


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All (word, count) pairs of the bags, and how many each has."""
    held = [np.frombuffer(b, np.int32).reshape(-1, 2) for b in bags.to_pylist()]
    return np.concatenate([np.zeros((0, 2), np.int32), *held]), np.array([len(x) for x in held], np.int64)


def _document_counts(bags: DataFrame, words: int) -> np.ndarray:
    """How many bags hold each word."""
    def count(batches):
        totals = np.zeros(words, np.int64)
        for batch in batches:
            totals += np.bincount(_pairs(batch.column(0))[0][:, 0], minlength=words)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(totals)), pa.array(totals[totals > 0])], ["word", "n"])

    counts = np.zeros(words, np.int64)
    for word, n in bags.select("bag").mapInArrow(count, "word BIGINT, n BIGINT").groupBy("word").sum("n").collect():
        counts[word] = n
    return counts


def _best_classes(weights: np.ndarray, top: int, batches):
    """The ``top`` best classes of a task for each query; ``weights`` has a row per word, a column per query."""
    queries = np.arange(weights.shape[1])
    least = np.ones(len(queries), np.int64)  # scores that still reach a query's best
    held = [np.zeros(0, np.int64)] * 4  # query, score, doc_id, class
    for batch in batches:
        pairs, sizes = _pairs(batch.column(3))
        ids, classes, factor = (batch.column(i).to_numpy() for i in range(3))
        times, edges = pairs[:, 1].astype(np.int64), np.append(0, np.cumsum(sizes))
        gains = SCALE * times // (1000 * times + 12 * np.repeat(factor, sizes))
        first = 0
        while first < len(sizes):
            room = edges[first] + SCORED_NUMBERS // len(queries)
            last = max(first + 1, int(np.searchsorted(edges, room, "right")) - 1)
            part = slice(edges[first], edges[last])
            scores = np.add.reduceat(weights[pairs[part, 0]] * gains[part, None], edges[first:last] - edges[first])
            row, query = np.nonzero(scores >= least)
            found = query, scores[row, query], ids[first:last][row], classes[first:last][row]
            held = [np.concatenate(x) for x in zip(held, found)]
            order = np.lexsort((held[2], -held[1], held[0]))
            held = [x[order] for x in held]
            starts = np.searchsorted(held[0], queries)
            rank = np.arange(len(order)) - starts[held[0]]
            full = rank == top - 1
            least[held[0][full]] = held[1][full]
            held = [x[rank < top] for x in held]
            first = last
    yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["row", "score", "leader", "class"])


def _search_block(docs: DataFrame, queries: list, top: int) -> DataFrame:
    """(row, rank, doc_id, score) for the given queries (row, words)."""
    words = [np.frombuffer(q.words, np.uint64) for q in queries]
    vocabulary, place = np.unique(np.concatenate(words), return_inverse=True)
    bags = materialize(_bags(docs, vocabulary).filter("n > 0"), "query-word-bags")
    count, total = bags.selectExpr("count(*)", "coalesce(sum(n), 0)").first()
    holding = _document_counts(bags, len(vocabulary))
    weight = np.array([floor(1000 * log((2 * count + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    weights = np.zeros((len(vocabulary), len(queries)), np.int64)
    np.add.at(weights, (place, np.repeat(np.arange(len(queries)), [*map(len, words)])), weight[place])

    factor = (f"{100 - LENGTH_PERCENT} + CAST({LENGTH_PERCENT} AS DECIMAL(20, 0)) * n * {count} div {max(total, 1)}")
    known = sqlframe.run(f"SELECT *, xxhash64(factor, bag) AS class FROM (SELECT doc_id, bag, {factor} AS factor "
                         "FROM {b} WHERE bag <> X'' AND doc_id IS NOT NULL)", b=bags)
    leaders = sqlframe.run("SELECT min(doc_id) AS leader, class, factor, bag FROM {k} GROUP BY class, factor, bag", k=known)
    best = leaders.select("leader", "class", "factor", "bag").mapInArrow(
        partial(_best_classes, weights, top), "row BIGINT, score BIGINT, leader BIGINT, class BIGINT")
    best = materialize(sqlframe.run(f"""
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row ORDER BY score DESC, leader) AS place FROM {{b}})
        WHERE place <= {top}""", b=best), "best-classes")
    members = sqlframe.run(f"""
        WITH reached AS (SELECT DISTINCT leader, k.class, factor, bag FROM {{k}} k
                         JOIN (SELECT DISTINCT leader, class FROM {{b}}) b ON k.doc_id = b.leader AND k.class = b.class),
        members AS (SELECT leader, k.class, doc_id FROM {{k}} k JOIN reached r
                    ON k.class = r.class AND k.factor = r.factor AND k.bag = r.bag)
        SELECT leader, class, doc_id FROM (
          SELECT *, row_number() OVER (PARTITION BY leader, class ORDER BY doc_id) AS place FROM members)
        WHERE place <= {top}""", k=known, b=best)
    numbers = docs.sparkSession.createDataFrame([(i, q.row) for i, q in enumerate(queries)], "number BIGINT, query BIGINT")
    return sqlframe.run(f"""
        SELECT query AS row, CAST(rank AS INT) AS rank, doc_id, score FROM (
          SELECT b.row, doc_id, score, row_number() OVER (PARTITION BY b.row ORDER BY score DESC, doc_id) AS rank
          FROM {{b}} b JOIN {{m}} m ON b.leader = m.leader AND b.class = m.class)
        JOIN {{n}} ON row = number WHERE rank <= {top}""", b=best, m=members, n=numbers)


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` best documents for each row of ``queries`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters; the case of A-Z doesn't
    matter. Rare words weigh more, a word's repeats in a document count less and less, and long
    documents have to hold more of them. Equal scores are ordered by ``doc_id``. Documents without
    any word of a query aren't listed, so a query without words has no rows.

    ``doc_id`` is a whole number. Each row of ``docs`` is a document of its own, also if it repeats
    another; rows without an id count in the statistics but can't be listed. Queries that repeat
    both id and text are ranked once. Empty tables give an empty result, other columns are ignored.
    """
    asked = materialize(sqlframe.select(queries.select("item_id", "text").distinct(), [
        "*", "monotonically_increasing_id() AS row"]), "queries")
    read = materialize(_read_queries(asked).filter("words <> X''"), "query-words")
    count, size = read.selectExpr("count(*)", "coalesce(sum(length(words)) DIV 8, 0)").first()
    blocks = max(-(-count // BLOCK_QUERIES), -(-size // BLOCK_WORDS))
    found = asked.sparkSession.createDataFrame([], "row BIGINT, rank INT, doc_id BIGINT, score BIGINT")
    for block in range(blocks):
        held = read.filter(f"pmod(xxhash64(row), {blocks}) = {block}").collect()  # bounded by the block's size
        if held:
            found = found.union(_search_block(docs, held, top))
    return sqlframe.run("SELECT item_id, rank, doc_id, score FROM {f} JOIN {a} USING (row)", f=found, a=asked)
