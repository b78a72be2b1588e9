"""Shared lines, ranked search and conversation repair against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from texts import prose

from homesale.llm import conversation_repair, lexical_search, line_dedup, queries

BLANKS = " \t\n\x0b\f\r"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_line_dedup(rows, min_documents=3):
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(lower_ascii(line.strip(BLANKS)), set()).add(-1 if doc_id is None else doc_id)
    shared = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= min_documents}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if shared.get(lower_ascii(x.strip(BLANKS)), doc_id) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_shared_lines(documents):
    notice, letters = "All rights are with the garden club.", "ÉTÉ à la rivière, été."
    texts = [f"{prose(i, 60)}\n{notice}\n\n{'  ' * i}{notice.upper() if i % 2 else notice}\t\nend" for i in range(5)]
    texts += [f"{letters}\nshort\n\n", letters, f"short\n{letters} ", letters.lower(), notice, f"{notice}\n{notice}"]
    docs = documents(texts)
    got = sorted(map(tuple, line_dedup.drop_shared_lines(docs).collect()), key=repr)
    assert got == plain_line_dedup([(r.doc_id, r.text) for r in docs.collect()])
    assert sum(r[3] for r in got) == 17


def test_shared_lines_in_rows_without_or_with_equal_ids(spark):
    line = "a line that is long enough"
    rows = [(1, line), (1, f"{line}\nx"), (1, line), (None, line), (None, f"y\n{line}"), (2, line)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING")
    got = sorted(map(tuple, line_dedup.drop_shared_lines(docs).collect()), key=repr)
    assert got == plain_line_dedup(rows)
    assert line_dedup.drop_shared_lines(docs.filter("doc_id = 1")).filter("n_dropped > 0").count() == 0
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def plain_search(docs, items, top):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    bags = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_docs, total = len(bags), sum(b.total() for _, b in bags)
    holding = Counter(w for _, b in bags for w in b)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags:
            factor = 75 + 25 * bag.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * (10**9 * bag[w] // (1000 * bag[w] + 12 * factor)) for w in words(text) if w in bag)
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [500, 2])
def test_search(spark, documents, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block)
    monkeypatch.setattr(lexical_search, "SCORED_NUMBERS", 50)
    texts = [prose(i, 20 + i % 7) for i in range(60)] + ["Silver, silver! river", "ÉTÉ 2"] * 6 + ["river silver silver"] * 8
    texts.append(None)
    docs = documents(texts).selectExpr("IF(doc_id = 3, NULL, doc_id) AS doc_id", "text", "1 AS score", "2 AS class")
    items = [(1, "river of silver"), (2, "nothing known"), (None, "ÉTÉ garden garden"), (4, None), (4, "stone"), (5, "...")]
    asked = spark.createDataFrame([*items, items[0]], "item_id INT, text STRING")
    got = lexical_search.search(docs, asked, top=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain_search([tuple(r)[:2] for r in docs.collect()], items, 5)
    assert lexical_search.search(docs.limit(0), asked).count() == lexical_search.search(docs, asked.limit(0)).count() == 0


def plain_repair(turns):
    """Least (cost, edits) from each state on, from the last turn back to the first."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    after = None
    for turn in [None, *reversed(turns)]:
        best = {last: (0, "") if after is None and last in ("", "a") else (math.inf, "") for last in follows}
        if turn:
            role, fault = turn
            for last, roles in follows.items():
                options = [(after[last][0] + 4, "D" + after[last][1])]
                if fault not in ("blank", "duplicate"):
                    extra = 3 * (fault == "truncated")
                    options += [(after[r][0] + extra, "K" + after[r][1]) for r in roles if r == role]
                    options += [(after[r][0] + extra + 3, "R" + after[r][1]) for r in roles if r != "s"]
                best[last] = min(options)
        for _ in range(4):  # turns put in before this one
            for last, roles in follows.items():
                best[last] = min([best[last]] + [(best[r][0] + 3, "I" + best[r][1]) for r in roles if r != "s"])
        after = best
    return after[""]


def test_cheapest_edits_match_all_ways():
    rng = random.Random(5)
    for _ in range(3000):
        turns = [(rng.choice("suuaaat "), rng.choice(["", "", "", "blank", "duplicate", "truncated"]))
                 for _ in range(rng.randrange(12))]
        assert conversation_repair.cheapest_edits(turns) == plain_repair(turns)
    assert conversation_repair.cheapest_edits([("a", "truncated")] * 3000)[0] == 3000 * 4


def test_conversation_repair(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "OUTPUT_ROWS", 2)
    # All turns here are made up for the test.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 3, "assistant", "Hi."),
            (2, 5, "user", "One?"), (2, 4, "user", "Two?"), (2, 4, "user", "Two?"), (2, 9, "assistant", "no end"),
            (3, None, None, None), (3, None, "user", " \t"), (None, 1, "assistant", "Alone."), (None, 2, "user", "Ask?"),
            (4, 1, "tool", "x" * 20_000 + "!"), (4, 2, "assistant", "Done.")]
    turns = spark.createDataFrame(rows, "conv_id INT, turn BIGINT, role STRING, text STRING").selectExpr("*", "1 AS line")
    repairs, repaired = conversation_repair.repair(turns)
    assert {tuple(r) for r in repairs.collect()} == {
        (1, 1, 0, 0, 0, 0, 0, "KKK"), (2, 3, 0, 1, 1, 2, 10, "KDIKK"), (3, 0, 2, 0, 0, 1, 8, "DD"),
        (None, 0, 0, 0, 0, 0, 6, "IKKI"), (4, 0, 0, 0, 0, 1, 3, "RK")}
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[None] == ["user:", "assistant:Alone.", "user:Ask?", "assistant:"]
    assert texts[1] == ["system:Be kind.", "user:Hello!", "assistant:Hi."] and texts[4][0].startswith("user:xxx")
    listed = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 7, None)], "conv_id INT")
    got = {r.conv_id: r for r in queries.conversation_repairs(turns, listed).collect()}
    assert got.keys() == {1, 2, 3, 4, 7, None} and tuple(got[7])[1:-1] == (0, 0, 0, 0, 0, 0, "")
    assert {i: r.repaired_sha256 for i, r in got.items()} == {
        i: hashlib.sha256("\n".join(texts.get(i, [])).encode()).hexdigest() for i in got}
    assert queries.conversation_repairs(turns.limit(0), listed.limit(0)).count() == 0
