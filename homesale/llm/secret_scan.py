"""Find credentials in texts: known forms, and strings too random to be words.

Strings of one character class are read through a sliding window. The Shannon entropy of its
characters is kept up to date from their counts as the window moves on. Stretches above the
class's limit are reported unless known forms cover all of them. Allow-listed words are cut out before, so
that they don't look random and don't hide what stands beside them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_VALUE = 12
ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

WINDOW = 20
# Character class: strings of it that can fill a window, and the least entropy in bits a character.
CLASSES = {
    "hex": (re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{20,}"), 3.0),
    "base64": (re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"), 3.9),
}
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
# What looks random but is no secret: ordered alphabets, identifiers, placeholders.
ALLOWED = re.compile(r"(?i)abcdefgh|01234567|example|placeholder|xxxx+|"
                     r"(?<![0-9a-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])")

SPANS = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType())
                    .add("kind", T.StringType()))
KINDS = ("assign", "access", "hex", "entropy")


def random_stretches(string: str, least_bits: float) -> list[tuple[int, int]]:
    """Merged (start, end) of all windows with at least ``least_bits`` bits a character."""
    term = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]
    counts, total, found = Counter(), 0.0, []
    for end, char in enumerate(string, 1):
        if end > WINDOW:
            gone = string[end - WINDOW - 1]
            total += term[counts[gone] - 1] - term[counts[gone]]
            counts[gone] -= 1
        total += term[counts[char] + 1] - term[counts[char]]
        counts[char] += 1
        if end >= WINDOW and log2(WINDOW) - total / WINDOW >= least_bits:
            start = end - WINDOW
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
    return found


def merged(spans) -> list[tuple[int, int]]:
    """(start, end) of all ``spans`` in order, those that touch or overlap joined."""
    out = []
    for start, end, *_ in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then kind."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[1]) >= MIN_VALUE]
    spans += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known, stretches = merged(spans), []
    for strings, least_bits in CLASSES.values():
        for m in strings.finditer(text):
            if MIXED.match(m[0]):
                allowed = [a.span() for a in ALLOWED.finditer(m[0])]
                for start, end in zip([0, *(b for _, b in allowed)], [*(a for a, _ in allowed), len(m[0])]):
                    stretches += [(m.start() + start + a, m.start() + start + b)
                                  for a, b in random_stretches(m[0][start:end], least_bits)]
    for start, end in merged(stretches):
        before = bisect_right(known, start, key=lambda k: k[0])
        if not before or known[before - 1][1] < end:
            spans.append((start, end, "entropy"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Spans of each text, ends exclusive, in characters; none for null."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t or "")]
                     for t in texts.to_pylist()], kind)


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """``text`` with ``mark`` in place of every secret; overlapping ones get one mark."""
    out, done = [], 0
    for start, end, _ in find_secrets(text or ""):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array) -> pa.Array:
    return pa.array(map(redact, texts.to_pylist()), pa.string())


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``; null and empty texts have no spans.

    Repeated rows are searched alike, an empty table gives an empty result and other columns are ignored.
    """
    return docs.select("doc_id", secret_spans("text").alias("spans"))
