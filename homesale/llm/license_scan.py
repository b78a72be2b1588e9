"""Find licence notices: fixed phrases, and an exact set-similarity join with notice templates.

A block (a sentence or paragraph, over any line breaks in it) matches a template when it holds at least ``CONTAINMENT`` of the
template's distinct words. The join finds every such pair without comparing all blocks with all
templates. Template words are ordered from the rarest to the most frequent in the corpus; a
matching block must hold one of the first few (prefix filter), must be long enough (length
filter), and must still be able to reach the threshold from where the first common word stands
in it, its words being in the same order (position filter). The survivors are counted exactly.

Texts are read once. The work table keeps each document's few template words, and block word
sets only where the document as a whole holds enough words of some template.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession

from homesale.functions.text import sql_literal
from homesale.llm.textsql import bind, letter_words
from homesale.operators import sqlframe
from homesale.sources.sinks import materialize

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under the Creative Commons Attribution-ShareAlike License"),
    ("gpl", "Licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
)
CONTAINMENT = 0.85
BLOCK_END = r"\n[^\p{L}\p{N}\n]*+\n|[.!?;]\s+"  # a line without letters and digits, or a sentence end


def _template_words(text: str) -> list[str]:
    return sorted(set(re.findall(r"[a-z0-9]+", text.lower())))


def _need(words: list[str]) -> int:
    """Distinct template words that a block must hold."""
    return math.ceil(CONTAINMENT * len(words) - 1e-9)


def _array(words: list[str]) -> str:
    return f"array({', '.join(map(sql_literal, words))})"


def _places(phrase: str) -> str:
    """Starts of ``phrase`` in the word array ``w``."""
    first, *rest = phrase.split()
    follows = " AND ".join(f"get(w, i + {k}) = '{x}'" for k, x in enumerate(rest, 1))
    return (f"IF(array_contains(w, '{first}'), filter(sequence(0, size(w) - 1), "
            f"i -> w[i] = '{first}' AND {follows}), CAST(array() AS ARRAY<INT>))")


def scan_words(docs: DataFrame, templates=TEMPLATES) -> DataFrame:
    """Per document: word count, phrase places, template words and the blocks worth joining."""
    lists = [_template_words(text) for _, text in templates]
    vocabulary = _array(sorted({w for words in lists for w in words}))
    able = " OR ".join(f"size(array_intersect(held, {_array(x)})) >= {_need(x)}" for x in lists)
    texts = sqlframe.select(docs, ["doc_id", "coalesce(text, '') AS t"])
    places = ", ".join(f"'{label}', {_places(phrase)}" for label, phrase in PHRASES.items())
    found = (f"named_struct('n', size(w), 'places', map({places}), "
             f"'held', array_intersect({vocabulary}, w))")
    counted = sqlframe.select(texts, ["doc_id", "t", bind(letter_words("t"), "w", found) + " AS f"])
    blocks = (f"transform(split(t, {sql_literal(BLOCK_END)}), "
              f"b -> array_intersect({vocabulary}, {letter_words('b')}))")
    return sqlframe.select(counted, [
        "doc_id", "CAST(f.n AS BIGINT) AS n_words", "f.places AS places", "f.held AS held",
        bind("f.held", "held", f"IF({able}, filter({blocks}, b -> size(b) >= "
             f"{min(map(_need, lists))}), CAST(array() AS ARRAY<ARRAY<STRING>>))") + " AS blocks"])


def ordered_templates(spark: SparkSession, scanned: DataFrame, templates=TEMPLATES) -> DataFrame:
    """Templates with their words and counts, ordered from rare to frequent over all documents."""
    rows = [(i, label, w, _need(words)) for i, (label, text) in enumerate(templates)
            for words in [_template_words(text)] for w in words]
    listed = spark.createDataFrame(rows, "template INT, label STRING, word STRING, need INT")
    return sqlframe.run(
        "SELECT template, label, need, sort_array(collect_list(struct("
        "coalesce(n, 0L) AS n, word))) AS ranked FROM {t} LEFT JOIN "
        "(SELECT word, count(*) AS n FROM (SELECT explode(held) AS word FROM {s}) GROUP BY word) "
        "USING (word) GROUP BY template, label, need", t=listed, s=scanned)


def join_templates(scanned: DataFrame, templates: DataFrame) -> DataFrame:
    """Every (document, label) whose best block reaches the threshold, with that containment."""
    return sqlframe.run("""
        WITH prefixes AS (
          SELECT label, need, words, explode(slice(words, 1, size(words) - need + 1)) AS word
          FROM (SELECT label, need, transform(ranked, x -> x.word) AS words FROM {t})),
        vocabulary AS (SELECT transform(array_sort(array_distinct(flatten(collect_list(ranked)))), x -> x.word)
                       AS ordered FROM {t}),
        blocks AS (SELECT doc_id, array_intersect(ordered, block) AS block
                   FROM (SELECT doc_id, explode(blocks) AS block FROM {s}) CROSS JOIN vocabulary),
        tokens AS (SELECT doc_id, block, posexplode(block) AS (place, word) FROM blocks)
        SELECT doc_id, label, max(size(array_intersect(words, block)) / size(words)) AS containment
        FROM tokens JOIN prefixes USING (word)
        WHERE size(block) - place >= need
          AND size(array_intersect(words, block)) >= need
        GROUP BY doc_id, label""", s=scanned, t=templates)


def scan_licenses(docs: DataFrame, templates=TEMPLATES) -> DataFrame:
    """One row per row of ``docs`` with phrase places, template labels and a score.

    ``score`` is 1 for a fixed phrase, else the best containment, else 0. A null text has no
    words. Rows that repeat a ``doc_id`` share their template labels.
    """
    scanned = materialize(scan_words(docs, templates), "licence-words")
    matched = join_templates(scanned, ordered_templates(docs.sparkSession, scanned, templates))
    return sqlframe.run("""
        SELECT s.doc_id, n_words, places, coalesce(labels, CAST(array() AS ARRAY<STRING>)) AS labels,
               IF(exists(map_values(places), p -> size(p) > 0), 1D, coalesce(best, 0D)) AS score
        FROM {s} s LEFT JOIN (SELECT doc_id, collect_set(label) AS labels, max(containment) AS best
                              FROM {m} GROUP BY doc_id) m ON s.doc_id <=> m.doc_id""",
                        s=scanned, m=matched)
