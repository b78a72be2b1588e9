"""Spark SQL text fragments shared by the operators that run on built-in functions only."""

from __future__ import annotations

from homesale.functions.text import sql_literal

BLANKS = " \t\n\x0b\f\r"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


_BLANK_CLASS = r" \t-\r"
_SEPARATOR_CLASS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def bind(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is evaluated once.

    Spark has no LET expression, and a column that a lambda refers to may be inlined into it
    and recomputed for every element; a lambda variable never is. Spark copies what a lambda
    returns, so ``body`` should return something small.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def lower_ascii(text: str) -> str:
    """A-Z in lower case, every other letter as it is (``lower`` would also change those)."""
    return (f"IF(octet_length({text}) = length({text}), lower({text}), "
            f"translate({text}, '{ASCII_UPPER}', '{ASCII_UPPER.lower()}'))")


def blank_words(text: str) -> str:
    """Maximal runs of characters other than space, tab and line breaks, as an array."""
    return (f"CASE WHEN {text} RLIKE {sql_literal(f'[^{_BLANK_CLASS}]')} "
            f"THEN split(btrim({text}, {sql_literal(BLANKS)}), {sql_literal(f'[{_BLANK_CLASS}]+')}) "
            "ELSE CAST(array() AS ARRAY<STRING>) END")


def letter_words(text: str) -> str:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case, as an array."""
    edges = "".join(c for c in map(chr, range(128)) if not c.isalnum())
    return (f"CASE WHEN {text} RLIKE {sql_literal(f'[^{_SEPARATOR_CLASS}]')} "
            f"THEN split(btrim({lower_ascii(text)}, {sql_literal(edges)}), "
            f"{sql_literal(f'[{_SEPARATOR_CLASS}]+')}) ELSE CAST(array() AS ARRAY<STRING>) END")
