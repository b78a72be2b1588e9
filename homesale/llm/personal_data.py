"""Find personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is built-in SQL. Payment cards have to pass the Luhn check and bank account numbers
(IBAN) the mod-97 check. Words near a span raise its score; identity numbers, which have no
checksum, count only with such a word nearby.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from homesale.functions.text import sql_literal
from homesale.llm.textsql import bind
from homesale.operators import sqlframe

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2


@dataclass(frozen=True)
class Kind:
    """One kind of span.

    ``pattern`` finds it, with possessive counts and look-behinds where plain ones would scan a
    long run again from each of its characters. ``present`` is a cheap test that a text can
    hold the kind, ``valid`` the condition on a match ``m``; spans scoring under ``least`` go.
    """

    name: str
    pattern: str
    present: str
    valid: str
    context: str
    score: float
    least: float = 0.0


_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS = "regexp_replace(m, '[^0-9]', '')"
# Letters count as 10 to 35; the first four characters move to the end before the division.
_IBAN = bind("regexp_replace(m, ' ', '')", "n",
             bind("concat(substr(n, 5), substr(n, 1, 4))", "n",
                  "aggregate(transform(sequence(1, length(n)), i -> ascii(substr(n, i, 1))), 0, "
                  "(r, c) -> IF(c >= 65, r * 100 + c - 55, r * 10 + c - 48) % 97) = 1"))
# Characters of an account number, by the countries that use so many.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _account(length: int, countries: str) -> str:
    """Pattern of the countries' account numbers, in one piece or in groups of four."""
    groups, rest = divmod(length - 4, 4)
    last = f" [A-Z0-9]{{{rest}}}" if rest else ""
    return (f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:[A-Z0-9]{{{length - 4}}}"
            f"|(?: [A-Z0-9]{{4}}){{{groups}}}{last})")


_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "contains(t, '@')", "true", "mail|contact|write|kontakt|correo|courriel", 0.8),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "contains(t, '.')",
         f"m RLIKE {sql_literal(f'^{_OCTET}([.]{_OCTET}){{3}}$')}",
         "address|server|host|login|adresse|servidor|serveur", 0.6),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", "true",
         f"luhn_check({_DIGITS})", "card|visa|credit|payment|karte|tarjeta|carte", 0.7),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "contains(t, '+')",
         f"length({_DIGITS}) BETWEEN 9 AND 15", "phone|call|tel|mobile|fax|anruf|llame|appel", 0.7),
    Kind("iban", r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
         + "|".join(_account(*x) for x in IBAN_LENGTHS.items()) + ")(?![A-Za-z0-9])",
         "true", _IBAN, "iban|account|bank|konto|cuenta|compte", 0.8),
    Kind("identity", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "contains(t, '-')",
         "m NOT RLIKE '^(000|666|9)|-00-|-0000$'", "ssn|social|security|identity", 0.4, 0.5),
)
BLOCK = 100  # numbers that are added up in one array
_SPAN = "STRUCT<start: INT, rank: INT, end: INT, kind: STRING, text: STRING, score: DOUBLE>"


def _running_sums(numbers: str) -> str:
    """Running sums of an array, in blocks, since every number that is appended copies the array before it."""
    sums = ("aggregate({}, CAST(array() AS ARRAY<INT>), "
            "(a, n) -> array_append(a, coalesce(get(a, size(a) - 1), 0) + n))")
    blocks = f"transform(sequence(0, (size(steps) - 1) DIV {BLOCK}), k -> {sums.format(f'slice(steps, k * {BLOCK} + 1, {BLOCK})')})"
    shifted = "flatten(transform(blocks, (b, k) -> IF(k = 0, b, transform(b, x -> x + totals[k - 1]))))"
    return bind(numbers, "steps", bind(blocks, "blocks", bind(
        sums.format("transform(blocks, b -> element_at(b, -1))"), "totals", shifted)))


def _spans(rank: int, kind: Kind) -> str:
    """Spans of one kind in ``t``: lengths of matches and of the gaps between them give places."""
    pattern = sql_literal(kind.pattern)
    none = f"CAST(array() AS ARRAY<{_SPAN}>)"
    steps = "transform(found, (m, i) -> length(gaps[i]) + IF(i = 0, 0, length(get(found, i - 1))))"
    near = f"lower(concat(right(gaps[i], {CONTEXT_CHARS}), ' ', left(gaps[i + 1], {CONTEXT_CHARS})))"
    score = f"{kind.score}D + IF({near} RLIKE '{kind.context}', {CONTEXT_BONUS}D, 0D)"
    span = (f"named_struct('start', starts[i], 'rank', {rank}, 'end', starts[i] + length(m), "
            f"'kind', IF({kind.valid}, '{kind.name}', ''), 'text', m, 'score', {score})")
    placed = bind(_running_sums(steps), "starts", f"filter(transform(found, (m, i) -> {span}), "
                                    f"s -> s.kind <> '' AND s.score >= {kind.least})")
    return (f"IF({kind.present}, " + bind(
        f"regexp_extract_all(t, {pattern}, 0)", "found",
        f"IF(size(found) = 0, {none}, " + bind(f"split(t, {pattern}, -1)", "gaps", placed) + ")")
        + f", {none})")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                       ) -> DataFrame:
    """``spans`` of every row's text, by start and then kind.

    Each span has start, end (exclusive, in characters), kind, text and score. Null and empty
    texts have no spans; repeated rows are searched alike; other columns are ignored.
    """
    texts = sqlframe.select(docs, [f"{id_column} AS doc_id", f"coalesce({text_column}, '') AS t"])
    found = ", ".join(_spans(i, kind) for i, kind in enumerate(KINDS))
    return sqlframe.select(texts, ["doc_id", f"sort_array(concat({found})) AS spans"])
