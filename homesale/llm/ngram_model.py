"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Counting is a Spark job over packed arrays. Map tasks count the pairs of many texts at once and
deal them by the pair's hash, so the many pairs of a frequent word spread over all reducers. Each
reducer merges one range of hashes and sums up, for every word in there, how many pairs it ends
and begins. A second shuffle adds up these few numbers for each word. Each range is stored as
sorted hash arrays in the shared checkpoint folder. Workers map those files into memory and read
only the pages they need, so the model's size is bound by storage and not by an executor's memory.

A reducer holds one range at a time, and the number of ranges grows with the corpus, so the memory it
needs doesn't. Counts that exceed 32 bits are stored apart.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from homesale.llm.word_hashes import mixed, word_hashes
from homesale.session import fresh_work_dir

START, END = np.uint64(1), np.uint64(2)
FLUSH_TOKENS = 3_000_000  # tokens that a map task counts together
RANGE_BYTES = 64 << 20  # text whose pairs make up one range
MOST = 2**32 - 1  # what the table of pairs can hold; larger counts are in the table of frequent pairs
_COUNTS = 5  # how many things occur once, twice, three times, four times and in all
# Of a word: occurrences, different words before it, and words that follow it once, twice and more often.
WORD_COLUMNS = {"occurs": np.int64, "contexts": np.int64, "once": np.int64, "twice": np.int64, "often": np.int64}


def _sequences(texts: pa.Array):
    """(context, token, tokens per text): every text's words and one end, each after its context."""
    for words, counts in word_hashes(texts):
        tokens = np.insert(words, np.cumsum(counts), END)
        before = np.concatenate([[END], tokens[:-1]])
        yield np.where(before == END, START, before), tokens, counts + 1


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts the keys, and the start of each group of equal ones in it."""
    order = np.argsort(keys)
    ranked = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(keys)])


def _ranges(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part, of equal ranges of all hashes, that each hash falls in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.append(np.bincount(np.minimum(counts, 5).astype(int), minlength=6)[1:5], len(counts))


def _pack(part_of: np.ndarray, parts: int, *columns: np.ndarray):
    """(part, columns as bytes) for each part; ``part_of`` ascends."""
    edges = np.searchsorted(part_of, np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(edges)):
        yield int(part), *(c[edges[part]:edges[part + 1]].tobytes() for c in columns)


def _unpack(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _store(folder: str, name: str, keys: np.ndarray, *values: np.ndarray) -> None:
    """Write sorted keys and their values as one file; a task that runs twice leaves one copy."""
    store, path = fs.FileSystem.from_uri(folder)
    order = np.argsort(keys)
    store.create_dir(path, recursive=True)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.array([len(keys)], np.uint64).tobytes())
        out.write(keys[order].tobytes())
        for v in values:
            out.write(v[order].tobytes())
    store.move(part, f"{path}/{name}")


class HashTables:
    """Reads stored tables by mapping their files into memory."""

    def __init__(self, folder: str, parts: int):
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.parts, self.files, self.copies = parts, {}, None

    def _file(self, name: str) -> np.ndarray | None:
        if name not in self.files:
            path = f"{self.path}/{name}"
            if self.store.get_file_info(path).type == fs.FileType.NotFound:
                self.files[name] = None
            else:
                if not isinstance(self.store, fs.LocalFileSystem):  # such files need a copy to be mapped
                    self.copies = self.copies or tempfile.TemporaryDirectory()
                    fs.copy_files(path, os.path.join(self.copies.name, name), source_filesystem=self.store,
                                  destination_filesystem=fs.LocalFileSystem())
                    path = os.path.join(self.copies.name, name)
                self.files[name] = np.memmap(path, np.uint8, "r")
        return self.files[name]

    def find(self, table: str, keys: np.ndarray, *kinds: type) -> list[np.ndarray]:
        """Values of the keys, one array for each kind; 0 where there is none."""
        out = [np.zeros(len(keys), k) for k in kinds]
        order = np.argsort(keys)
        edges = np.searchsorted(_ranges(keys[order], self.parts), np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(edges)):
            data = self._file(f"{table}-{part}")
            if data is None:
                continue
            asked = order[edges[part]:edges[part + 1]]
            n = int(data[:8].view(np.uint64)[0])
            stored, at = data[8:8 + 8 * n].view(np.uint64), 8 + 8 * n
            row = np.minimum(np.searchsorted(stored, keys[asked]), n - 1)
            known = stored[row] == keys[asked]
            for values, kind in zip(out, kinds):
                size = n * np.dtype(kind).itemsize
                values[asked[known]] = data[at:at + size].view(kind)[row[known]]
                at += size
        return out


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more."""
    n = counts[:4].astype(float)
    if not n.all():  # too little text to estimate them
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    k = np.arange(1, 4)
    return np.concatenate([[0], np.clip(k - (k + 1) * y * n[1:] / n[:3], 0.05, k)])


@dataclass(frozen=True)
class NgramModel:
    """Where the tables are, and the totals that scoring needs."""

    folder: str
    parts: int
    tokens: int
    pair_counts: tuple[int, ...]
    context_counts: tuple[int, ...]
    contexts_of_many: int

    @property
    def distinct_tokens(self) -> int:
        return self.context_counts[4]

    def log_probabilities(self, tables: HashTables, context: np.ndarray, token: np.ndarray):
        """(log10 probability, count in the training texts) of each token after its context."""
        words = np.concatenate([[START, END], token])
        count, contexts, *followers = tables.find("words", words, *WORD_COLUMNS.values())
        count[0] = count[1]  # a text starts as often as one ends
        before = np.where(context == START, 0, np.arange(1, len(token) + 1))  # each context's place in words
        total, followers = count[before], [f[before] for f in followers]
        count, contexts = count[2:], contexts[2:]
        names = mixed(context, token)
        pair = tables.find("pairs", names, np.uint32)[0].astype(np.int64)
        if (frequent := pair == MOST).any():
            pair[frequent], = tables.find("frequent", names[frequent], np.int64)
        taken, low = _discounts(np.array(self.pair_counts)), _discounts(np.array(self.context_counts))
        classes = np.array([*self.context_counts[:2], self.contexts_of_many])
        uniform = 1 / (self.distinct_tokens + 1)
        pairs = self.pair_counts[4]
        word = uniform if not pairs else (
            contexts - low[np.minimum(contexts, 3)] + low[1:] @ classes * uniform) / pairs
        left = sum(d * f for d, f in zip(taken[1:], followers))
        chance = np.where(total > 0, (pair - taken[np.minimum(pair, 3)] + left * word) / np.maximum(total, 1), word)
        return np.log10(chance), count


def train(docs: DataFrame) -> NgramModel:
    """Count the texts of ``docs`` and store the model; null is an empty text, an end alone.

    Repeated rows count as often as they occur, an empty table gives a model that knows no word, and
    columns beside the text are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "ngram-model")
    size = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))

    def count_pairs(batches):
        held, size = [], 0
        for batch in batches:
            for context, token, _ in _sequences(batch.column(0)):
                held.append((context, token))
                size += len(token)
                if size >= FLUSH_TOKENS:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def counted(held):
        context, token = map(np.concatenate, zip(*held))
        held.clear()
        pair = mixed(context, token)
        order, starts = _groups(pair)
        times = np.diff(np.append(starts, len(order))).astype(np.uint32)
        first = order[starts]
        part = _ranges(pair[first], parts)
        near = np.lexsort((token[first], context[first], part))  # equal contexts side by side compress well
        rows = _pack(part[near], parts, context[first][near], token[first][near], times[near])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["part", "context", "token", "times"])

    def merge_pairs(table: pa.Table) -> pa.Table:
        context, token = _unpack(table, "context", np.uint64), _unpack(table, "token", np.uint64)
        pair = mixed(context, token)
        order, starts = _groups(pair)
        times = np.add.reduceat(_unpack(table, "times", np.uint32)[order].astype(np.int64), starts)
        first = order[starts]
        part = table["part"][0].as_py()
        _store(folder, f"pairs-{part}", pair[first], np.minimum(times, MOST).astype(np.uint32))
        if (frequent := times >= MOST).any():
            _store(folder, f"frequent-{part}", pair[first][frequent], times[frequent])
        words, place = np.unique(np.concatenate([token[first], context[first]]), return_inverse=True)
        ends, begins = np.split(place, 2)
        sums = [np.bincount(ends, times, len(words)), np.bincount(ends, minlength=len(words)),
                *(np.bincount(begins[x], minlength=len(words)) for x in (times == 1, times == 2, times > 2))]
        rows = list(_pack(_ranges(words, parts), parts, words, *map(np.ndarray.astype, sums, WORD_COLUMNS.values())))
        stats = [_count_of_counts(times).tolist()] + [[0] * _COUNTS] * (len(rows) - 1)
        return pa.table([pa.array(x) for x in zip(*rows)] + [pa.array(stats)], ["part", "word", *WORD_COLUMNS, "pairs"])

    def merge_words(table: pa.Table) -> pa.Table:
        word = _unpack(table, "word", np.uint64)
        order, starts = _groups(word)
        sums = [np.add.reduceat(_unpack(table, name, kind)[order], starts, dtype=kind)
                for name, kind in WORD_COLUMNS.items()]
        _store(folder, f"words-{table['part'][0].as_py()}", word[order[starts]], *sums)
        occurs, contexts = sums[:2]
        return pa.table({"tokens": [int(occurs.sum())], "many": [int((contexts > 2).sum())],
                         "words": [_count_of_counts(contexts[contexts > 0]).tolist()],
                         "pairs": [np.sum(table["pairs"].to_pylist(), axis=0).tolist()]})

    counts = (docs.select("text").mapInArrow(count_pairs, "part BIGINT, context BINARY, token BINARY, times BINARY")
              .groupBy("part").applyInArrow(merge_pairs, f"part BIGINT, word BINARY, {', '.join(f'{c} BINARY' for c in WORD_COLUMNS)}, "
                                                         "pairs ARRAY<BIGINT>")
              .groupBy("part").applyInArrow(merge_words, "tokens BIGINT, many BIGINT, words ARRAY<BIGINT>, "
                                                         "pairs ARRAY<BIGINT>").collect())
    none = [[0] * _COUNTS]
    return NgramModel(folder, parts, sum(r.tokens for r in counts),
                      tuple(map(int, np.sum([r.pairs for r in counts] or none, axis=0))),
                      tuple(map(int, np.sum([r.words for r in counts] or none, axis=0))),
                      sum(r.many for r in counts))


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row of ``docs``.

    Scores are log10 probabilities of the whole text: ``score`` by the model, ``base_score`` by
    single words with half a count added to each. Perplexity is 10 ^ (-score / n_tokens). Repeated rows are
    scored alike, an empty table gives an empty result and other columns are ignored.
    """
    def scored(batches):
        tables = HashTables(model.folder, model.parts)
        for batch in batches:
            rows = []
            for context, token, sizes in _sequences(batch.column(1)):
                chance, count = model.log_probabilities(tables, context, token)
                base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.distinct_tokens + 1)))
                starts = np.cumsum(sizes) - sizes
                rows.append((sizes, *(np.add.reduceat(x, starts) for x in ((count > 0).astype(int), base, chance))))
            columns = map(np.concatenate, zip(*rows)) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens BIGINT, n_known BIGINT, "
                "base_score DOUBLE, score DOUBLE")
