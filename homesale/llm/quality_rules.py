"""Heuristic quality rules and distribution checks for documents, on built-in functions only.

A document first has to pass two counting rules (enough words, not mostly repeated three-word
windows). Its character-class and common-word histograms are then compared with references by
Jensen-Shannon distance. References are means over every document of a language that passes the
counting rules, so they follow the corpus and exist for all its languages with enough documents. A document
is held against its own language and those with listed common words, and the nearest counts. Where its
language has no reference, only what all scripts share is compared. The text is read once: the
histograms are a few dozen numbers per document and are kept in a work table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from homesale.functions.text import sql_literal
from homesale.llm.textsql import BLANKS, bind, blank_words
from homesale.operators import sqlframe
from homesale.sources.sinks import materialize

# Frequent function words. Documents of other languages are expected to hold few of them.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une"),
}
# Each class of characters is counted by removing all others.
CHARACTER_CLASSES = {
    "symbols": r"[^#*$%&|<>]+",
    "lower": r"[^a-z]+",
    "upper": r"[^A-Z]+",
    "digits": r"[^0-9]+",
}
MIN_WORDS = 50
MIN_REFERENCE_DOCUMENTS = 20  # fewer could be junk that would then be its own measure
MAX_REPEATED_PERCENT = 50
MIN_WORDS_FOR_COMMON = 100
MAX_CHARACTER_DISTANCE = 0.2
MAX_COMMON_DISTANCE = 0.28

_LEXICON = sorted({w for words in COMMON_WORDS.values() for w in words})


def _covered_by_repeats(words: str) -> str:
    """Words inside three-word windows that occur twice or more in the array ``words``.

    Each window is its hash and its place in the text. Once sorted, equal windows are neighbours.
    """
    windows = (f"sort_array(transform(slice({words}, 1, greatest(size({words}) - 2, 0)), (a, i) -> "
               f"struct(xxhash64(a, get({words}, i + 1), get({words}, i + 2)) AS hash, i AS place)))")
    same = "x.hash = get(win, j {} 1).hash"
    starts = (f"sort_array(transform(filter(win, (x, j) -> {same.format('+')} OR {same.format('-')}), "
              "x -> x.place))")
    covered = ("aggregate(transform(starts, (s, j) -> least(3L, coalesce(get(starts, j + 1) - s, 3L))), "
               "0L, (total, n) -> total + n)")
    return bind(windows, "win", f"IF(exists(sequence(0, size(win)), j -> get(win, j).hash = "
                "get(win, j + 1).hash), " + bind(starts, "starts", covered) + ", 0L)")


def profile(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            language_column: str = "lang") -> DataFrame:
    """Counts and histograms of every document; a null text has no words.

    ``characters`` and ``common`` are shares that sum to 1 (null for texts without words);
    their last entries stand for every other character or word.
    """
    blanks = sql_literal(BLANKS)
    lexicon = ", ".join(sql_literal(w) for w in _LEXICON)
    common = bind(f"filter(w, x -> x IN ({lexicon}))", "seen", f"transform(array({lexicon}), "
                                "k -> size(seen) - size(array_remove(seen, k)))")
    texts = sqlframe.select(docs, [
        f"{id_column} AS doc_id", f"{language_column} AS lang", f"coalesce({text_column}, '') AS t"])
    lines = f"filter(split(t, '\\n'), x -> btrim(x, {blanks}) <> '')"
    classes = ", ".join(f"length(regexp_replace(t, {sql_literal(p)}, ''))"
                        for p in CHARACTER_CLASSES.values())
    counted = sqlframe.select(texts, [
        "doc_id", "lang",
        bind(lines, "l", "size(l) - size(array_distinct(l))") + " AS n_dup_lines",
        f"array({classes}) AS class_counts",
        bind(blank_words("t"), "w", f"named_struct('n', size(w), 'chars', "
                                    f"length(array_join(w, '')), 'repeated', "
                                    f"{_covered_by_repeats('w')}, 'common', {common})") + " AS w"])
    total = "aggregate({0}, 0, (a, b) -> a + b)"
    shares = ("IF({n} = 0, NULL, transform(concat({c}, array({n} - " + total.format("{c}")
              + ")), x -> x / {n}))")
    return sqlframe.select(counted, [
        "doc_id", "lang", "CAST(w.n AS BIGINT) AS n_words",
        "CAST(w.chars AS BIGINT) AS word_chars", "CAST(class_counts[0] AS BIGINT) AS n_symbols",
        "CAST(n_dup_lines AS BIGINT) AS n_dup_lines",
        "CAST(w.repeated AS BIGINT) AS n_repeat_words",
        f"w.n < {MIN_WORDS} OR 100L * w.repeated > {MAX_REPEATED_PERCENT}L * w.n AS base_failed",
        shares.format(n="w.chars", c="class_counts") + " AS characters",
        shares.format(n="w.n", c="w.common") + " AS common"])


def _distance(p: str, q: str) -> str:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms given as arrays."""
    side = "IF({0} > 0, {0} * log2(2 * {0} / ({0} + {1})), 0D)"
    terms = f"zip_with({p}, {q}, (x, y) -> {side.format('x', 'y')} + {side.format('y', 'x')})"
    return f"sqrt(greatest(0D, aggregate({terms}, 0D, (a, b) -> a + b) / 2))"


def language_references(profiles: DataFrame, min_documents: int = MIN_REFERENCE_DOCUMENTS) -> DataFrame:
    """Mean histograms of each language with enough documents that pass the counting rules."""
    means = {name: ", ".join(f"avg({name}[{i}])" for i in range(n)) for name, n in
             (("characters", len(CHARACTER_CLASSES) + 1), ("common", len(_LEXICON) + 1))}
    return sqlframe.run(
        f"SELECT lang, array({means['characters']}) AS characters, array({means['common']}) AS common "
        f"FROM {{p}} WHERE NOT base_failed AND lang IS NOT NULL GROUP BY lang HAVING count(*) >= {min_documents}",
        p=profiles)


def judge(profiles: DataFrame, references: DataFrame) -> DataFrame:
    """Add each document's least distances to the references it is held against, and ``kept``.

    These are its own language's and those of ``COMMON_WORDS``; all of them if its language is
    null. Where its language has no reference, its shares of symbols and digits are held against those
    of all languages, whatever their letters; without any reference the counting rules decide alone.

    The common-word distance counts only from ``MIN_WORDS_FOR_COMMON`` words on, since short
    histograms are noise.
    """
    listed = ", ".join(sql_literal(x) for x in COMMON_WORDS)
    held_against = ("filter(languages, r -> lang IS NULL OR exists(languages, x -> x.lang = lang) "
                    f"AND (r.lang = lang OR r.lang IN ({listed})))")
    least = f"array_min(transform({held_against}, r -> {{}}))"
    symbols, digits = (list(CHARACTER_CLASSES).index(c) for c in ("symbols", "digits"))
    any_script = "array({0}[%d], {0}[%d], greatest(0D, 1D - {0}[%d] - {0}[%d]))" % (symbols, digits, symbols, digits)
    by_script = _distance(any_script.format("characters"), any_script.format("r.characters"))
    measured = sqlframe.run(
        f"SELECT *, coalesce({least.format(_distance('characters', 'r.characters'))}, "
        f"array_min(transform(languages, r -> {by_script}))) AS character_distance, "
        f"{least.format(_distance('common', 'r.common'))} AS common_distance FROM {{p}} CROSS JOIN "
        "(SELECT collect_list(struct(lang, characters, common)) AS languages FROM {refs})",
        p=profiles, refs=references)
    return sqlframe.select(measured.drop("lang", "characters", "common", "languages"), [
        "*", f"NOT base_failed AND coalesce(character_distance <= {MAX_CHARACTER_DISTANCE}, true) "
        f"AND (n_words < {MIN_WORDS_FOR_COMMON} OR "
        f"coalesce(common_distance <= {MAX_COMMON_DISTANCE}, true)) AS kept"])


def apply_rules(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, distances and verdict.

    Repeated rows are judged alike, an empty table gives an empty result, and columns beside
    the id, text and language are ignored.
    """
    profiles = materialize(profile(docs), "quality-profiles")
    return judge(profiles, language_references(profiles))
