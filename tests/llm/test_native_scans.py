"""Quality rules, personal data, licence notices and benchmark passages against plain Python."""

import re
import time
from collections import Counter

from pyspark.sql import functions as F
from texts import prose

from homesale.llm import decontamination, license_scan, personal_data, quality_rules


def letter_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_quality_counts(documents):
    docs = documents([prose(1, 200), "one two three one two three four", "a a a a a", "x\ny\nx\n\n\nx #|",
                      prose(2, 60) + "\n" + prose(2, 60), "THE!! " * 80])
    got = [r.asDict() for r in quality_rules.apply_rules(docs).collect()]
    assert len(got) == docs.count()
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {k for i, w in enumerate(windows) if w in often for k in range(i, i + 3)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = next(g for g in got if g["doc_id"] == r.doc_id)
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert row["n_symbols"] == len(re.findall("[#*$%&|<>]", r.text or ""))
        assert not (row["base_failed"] and row["kept"])
    assert {g["doc_id"]: g["kept"] for g in got}[0] is True


def test_windows_with_nearly_equal_hashes_are_no_repeats(documents):
    # The hashes of "3037601 x y" and "5340590 x y" agree in their high 40 bits.
    docs = documents(["3037601 x y 5340590 x y", "3037601 x y 3037601 x y"], odd=False)
    assert {r.doc_id: r.n_repeat_words for r in quality_rules.profile(docs).collect()} == {0: 0, 1: 6}


def test_every_language_has_a_reference(documents):
    letters = str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувщхыз")
    texts = [prose(i, 150) for i in range(4)] + [prose(i, 150).translate(letters) for i in range(4)]
    texts += [" ".join(f"q{w}" for w in prose(9, 150).split()), prose(5, 150).translate(letters).replace(" ", "$$$$ ")]
    docs = documents(texts, odd=False).withColumn("lang", F.expr("IF(doc_id IN (4, 5, 6, 7, 9), 'ru', 'en')"))
    profiles = quality_rules.profile(docs).cache()
    references = quality_rules.language_references(profiles.filter("doc_id < 8"), min_documents=4)
    assert {r.doc_id for r in quality_rules.judge(profiles, references).filter("kept").collect()} == set(range(8))
    unknown = quality_rules.judge(profiles, references.filter("lang = 'en'")).filter("kept").collect()
    assert {r.doc_id for r in unknown} == set(range(8))
    junk = documents([prose(i, 150) for i in range(20)] + [prose(9, 150).replace(" ", "$$$ ")], odd=False)
    alone = quality_rules.apply_rules(junk.withColumn("lang", F.expr("IF(doc_id < 20, 'en', 'xx')")))
    assert {r.doc_id for r in alone.filter("kept").collect()} == set(range(20))


def test_personal_data(documents):
    # All numbers and addresses here are made up for the test.
    texts = ["Mail a.b@c.example.org, not a@b or x@y.z_q@r.s", "server 10.0.0.1 and 300.1.2.3.4",
             "card 4111 1111 1111 1111 but 4111 1111 1111 1112 not, nor 12 34", "call +49 (30) 1234-5678 now",
             "IBAN DE89 3704 0044 0532 0130 00 ok, DE88 3704 0044 0532 0130 00 wrong", "x" * 5000 + "@", "1" * 5000]
    got = {r.doc_id: [(s.kind, s.text) for s in r.spans]
           for r in personal_data.find_personal_data(documents(texts)).collect()}
    assert got[0] == [("email", "a.b@c.example.org"), ("email", "x@y.z"), ("email", "_q@r.s")]
    assert got[1] == [("ip", "10.0.0.1")]
    assert got[2] == [("card", "4111 1111 1111 1111")]
    assert got[3] == [("phone", "+49 (30) 1234-5678")]
    assert got[4] == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert not any(got[i] for i in range(5, 12))


def test_account_numbers_end_where_their_country_says(documents):
    # Published sample numbers, not real accounts.
    numbers = ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "SE45 5000 0000 0583 9825 7466",
               "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "AT611904300234573201"]
    texts = [f"IBAN {n} {after}" for n in numbers for after in ("BIC OPSKATWW", "2024", "EUR 5")]
    found = personal_data.find_personal_data(documents(texts, odd=False)).collect()
    assert {r.doc_id: [s.text for s in r.spans if s.kind == "iban"] for r in found} == {
        i: [numbers[i // 3]] for i in range(len(texts))}


def test_texts_with_very_many_addresses(documents):
    # All addresses here are made up for the test.
    text = " ".join(f"a{i}@b.example" for i in range(30_000))
    start = time.monotonic()
    spans = personal_data.find_personal_data(documents([text], odd=False)).first().spans
    assert time.monotonic() - start < 60 and len(spans) == 30_000
    assert all(text[s.start:s.end] == s.text for s in spans)


def test_context_raises_the_score(documents):
    spans = personal_data.find_personal_data(documents(["call +49 30 12345678", "x +49 30 12345678"], odd=False))
    scores = {r.doc_id: r.spans[0].score for r in spans.collect()}
    assert scores[0] > scores[1]


def test_license_notices(documents):
    texts = ["Text.\nAll Rights  reserved. all rights reserved", "Licensed under CC BY-NC 4.0.",
             "Intro. This is licensed under the Apache License, Version 2.0.\nMore", "version under the license",
             "GNU General Public License", "released under the old oak"]
    docs = documents(texts)
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert {i: sorted(r.labels) for i, r in got.items() if r.labels} == {1: ["cc-by-nc"], 2: ["apache-2.0"]}
    assert got[0].places["reserved"] == [1, 4] and got[4].places["gpl"] == [1]
    assert [got[i].score for i in (0, 3, 5)] == [1.0, 0.0, 0.0] and got[2].score == 1.0
    assert all(got[r.doc_id].n_words == len(letter_words(r.text)) for r in docs.collect())


def test_wrapped_license_notices(documents):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n{0}of this software and "
           "associated documentation files (the \"Software\"), to deal\n{0}in the Software without restriction")
    bsd = ("Redistribution and use in source and binary forms, with or without\n{0}modification, are permitted "
           "provided that the following conditions are met:\n")
    texts = [f"Copyright (c) A\n{p}\n{p}{t.format(p)}" for t in (mit, bsd) for p in ("", " * ", "# ")]
    texts.append(bsd.format("").replace("without\n", "without\n\n"))  # two paragraphs
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(documents(texts, odd=False)).collect()}
    assert got == {i: ["mit"] if i < 3 else ["bsd"] if i < 6 else [] for i in range(7)}


def test_benchmark_passages(spark, documents):
    item = prose(7, 40)
    items = [(1, item), (2, item), (3, "zebra quartz"), (4, None), (5, "..."), (6, prose(8, 10)), (None, prose(60, 12))]
    texts = [prose(i, 120) + " " + " ".join(item.split()[i:i + 8 + i]) + " " + prose(50 + i, 90) for i in range(6)]
    texts += ["a Zebra, quartz! zebra", item + " " + item, prose(8, 10), "the " * 60, f"x {prose(60, 12)} y"]
    docs = documents(texts)
    windows = {}
    for item_id, text in items:
        words = letter_words(text)
        for i in range(len(words) - min(10, len(words)) + 1):
            if words:
                windows.setdefault(tuple(words[i:i + 10]), set()).add(item_id)
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id INT, text STRING")).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: r for r in found}
    for r in docs.collect():
        words, hit, ids = letter_words(r.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if known := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    ids |= known
        row = by_id[r.doc_id]
        assert (row.n_words, row.n_hit, row["items"]) == (
            len(words), len(hit), sorted(str(i) for i in ids if i is not None))


def test_empty_tables(spark, documents):
    none = documents([], odd=False)
    items = spark.createDataFrame([], "item_id INT, text STRING")
    assert quality_rules.apply_rules(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert decontamination.find_passages(none, items).count() == 0
    assert decontamination.find_passages(documents(["a b"]), items).filter("n_hit > 0").count() == 0
