"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint sums up a text's word shingles in 64 bits. Equal fingerprints form one class. To
find the links between classes, the bits are cut into ``max_bits + 2`` blocks: two fingerprints
within ``max_bits`` bits agree on at least two whole blocks, so only classes that share such a
pair of blocks are compared. There, each fingerprint's distances to a table of reference
fingerprints (pivots) rule out most pairs: distances to any pivot of a linked pair differ by at
most ``max_bits``. The rest is verified bit by bit. No link is lost, and of a group of near
copies only links that join separate parts are written, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from homesale.llm.components import smallest_reachable
from homesale.operators import sqlframe
from homesale.sources.sinks import materialize

SEED = 42
CELL = 2048  # classes that one comparison takes from a bucket; larger buckets are split
_PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 8, np.uint64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 majority bits over the XXH64 hashes of all word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    total = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", total)
    ones = np.zeros(64, np.int64)
    for part in np.split(hashes, [*range(1 << 16, total, 1 << 16)]):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``; a null text counts as empty."""
    def compute(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(
        compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint BIGINT")


def _joining_links(group: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_bits: int):
    """Links that join the fingerprints of each group into its parts, as pairs of nodes.

    Rows are sorted by group and then by distance to the first pivot. Row i meets row i + step
    while they are in one group and their distances to that pivot allow a link.
    """
    table = np.bitwise_count(prints[:, None] ^ _PIVOTS).astype(np.int8)
    part = np.arange(len(prints))
    ends = np.searchsorted(group, group, "right")
    left, links, step = part.copy(), [], 1
    while True:
        left = left[left + step < ends[left]]
        left = left[table[left + step, 0] - table[left, 0] <= max_bits]
        if not len(left):
            return np.array(links, np.int64).reshape(-1, 2)
        i = left[part[left] != part[left + step]]
        i = i[np.abs(table[i] - table[i + step]).max(1, initial=0) <= max_bits]
        i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= max_bits]
        for x in i:
            a, b = part[x], part[x + step]
            if a != b:
                same = slice(np.searchsorted(group, group[x]), ends[x])
                part[same][part[same] == max(a, b)] = min(a, b)
                links.append((nodes[x], nodes[x + step]))
        step += 1


def _bucket_keys(max_bits: int) -> str:
    """SQL array of one number for each pair of bit blocks of the column ``fingerprint``."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return "array(" + ", ".join(f"xxhash64({k}, fingerprint & {signed(a | b)}L)" for k, (a, b)
                                in enumerate(combinations(blocks, 2))) + ")"


def class_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between classes (node, fingerprint) that join all near fingerprints."""
    pivot = int(_PIVOTS[:1].view(np.int64)[0])
    keyed = sqlframe.select(classes, [
        "node", "fingerprint", f"bit_count(fingerprint ^ {pivot}L) AS distance",
        f"explode({_bucket_keys(max_bits)}) AS bucket"])
    # A bucket of more than CELL classes is dealt into parts, and every two parts meet in a cell.
    dealt = sqlframe.run(f"""
        SELECT node, fingerprint, distance, explode(IF(parts IS NULL, array(bucket), transform(
                 sequence(0L, parts - 1), p -> xxhash64(bucket, least(p, own), greatest(p, own))))) AS cell
        FROM (SELECT k.*, parts, pmod(xxhash64(fingerprint), parts) AS own FROM {{k}} k LEFT JOIN
              (SELECT bucket, CAST(ceil(count(*) / {CELL}) AS BIGINT) AS parts FROM {{k}}
               GROUP BY bucket HAVING count(*) > {CELL}) USING (bucket))""", k=keyed)

    def compare(batches):
        rest = None
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(3)]
            if rest is not None:
                rows = [np.concatenate(x) for x in zip(rest, rows)]
            last = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            rest = [x[last:] for x in rows]  # the last cell may go on in the next batch
            yield as_batch([x[:last] for x in rows])
        if rest is not None:
            yield as_batch(rest)

    def as_batch(rows):
        cells, prints, nodes = rows
        found = _joining_links(cells, prints.view(np.uint64), nodes, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return (dealt.repartition("cell").sortWithinPartitions("cell", "distance")
            .select("cell", "fingerprint", "node").mapInArrow(compare, "a BIGINT, b BIGINT"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach. Null and empty texts have the
    fingerprint 0 and are linked like others. Rows without a ``doc_id`` link nothing, but get the
    component of equal texts.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    classes = materialize(sqlframe.run(
        "SELECT min(doc_id) AS node, fingerprint FROM {p} GROUP BY fingerprint", p=prints), "fingerprint-classes")
    reached = smallest_reachable(class_links(classes.filter("node IS NOT NULL"), max_bits))
    return sqlframe.run("""
        SELECT p.doc_id, p.fingerprint, c.component_id FROM {p} p JOIN
          (SELECT fingerprint, coalesce(component, c.node) AS component_id
           FROM {c} c LEFT JOIN {r} r ON c.node = r.node) c ON p.fingerprint = c.fingerprint""",
                        p=prints, c=classes, r=reached)


def keep_one(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, the one with the smallest id.

    Of rows that repeat a ``doc_id`` one stays; rows without an id stay.
    """
    found = materialize(near_duplicates(docs, shingle_words, max_bits), "near-duplicates")
    dropped = found.filter("doc_id <> component_id").select("doc_id").distinct()
    repeated = found.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    repeated = materialize(repeated, "repeated-ids")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
