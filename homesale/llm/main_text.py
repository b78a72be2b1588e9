"""Extract the main text of web pages.

Markup tells which text a page shows and, on most pages, which of it is the article. What repeats on the
host is then left out. The visible words outside of marked articles are laid end to end, all
places in them are sorted by the words that follow (a suffix array), and neighbours with ``MIN_RUN``
equal words on different pages are boilerplate. Each task sorts the pages it reads and passes on one
row for each different run, which Spark merges, so the result holds for all pages of a host.

Marked articles lose such boilerplate too, if several different articles hold it. Copies of an article
and its teasers on other pages look just like boilerplate, but stand in no other article.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homesale.llm.word_hashes import mixed, word_hashes
from homesale.operators import sqlframe
from homesale.sources.sinks import materialize

MIN_RUN = 16  # words in the shortest passage that counts as repeated; a power of two

_TAG_START = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
_TAG_END = re.compile(r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+>""")
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title noscript template svg".split())
_NEVER = _RAW | frozenset("nav aside footer button select iframe dialog menu head".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IN_HEAD = frozenset("base link meta title noscript style script template".split())

# HTML's rules for omitted end tags. An end tag reaches no element outside of these:
_SCOPE = frozenset("table td th caption object marquee applet template".split())
_TABLE_PARTS = frozenset("table caption colgroup thead tbody tfoot tr td th".split())
_END_SCOPE = {"li": _SCOPE | {"ul", "ol", "menu"}, "p": _SCOPE | {"button"}, "body": frozenset(), "html": frozenset(),
              **dict.fromkeys(_TABLE_PARTS, frozenset({"table"}))}
# A start tag ends the first elements, unless they lie outside of the second ones.
_ROW_PARTS = frozenset("caption colgroup td th tr".split())
_ENDED_BY = {
    **dict.fromkeys("address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
                    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary "
                    "table ul".split(), (frozenset({"p"}), _END_SCOPE["p"])),
    "li": (frozenset({"li", "p"}), _END_SCOPE["li"]),
    **dict.fromkeys(("dt", "dd"), (frozenset({"dt", "dd", "p"}), _SCOPE | {"dl"})),
    **dict.fromkeys(("rt", "rp"), (frozenset({"rt", "rp"}), _SCOPE | {"ruby"})),
    **{name: (frozenset({name}), _SCOPE) for name in ("a", "button", "select")},
    "option": (frozenset({"option"}), frozenset({"select", "datalist"})),
    "optgroup": (frozenset({"option", "optgroup"}), frozenset({"select"})),
    **dict.fromkeys(("td", "th"), (frozenset({"td", "th", "caption"}), frozenset({"table"}))),
    "tr": (_ROW_PARTS, frozenset({"table"})),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_ROW_PARTS | {"thead", "tbody", "tfoot"}, frozenset({"table"}))),
}
_END_OPTIONAL = frozenset("p li dt dd rt rp option optgroup".split())
# Names of elements that are left out, alone or with words that only say where they stand.
_NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+))""", re.I)
_LEFT_OUT = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie "
                      "cookies consent notice popup modal newsletter subscribe sidebar menu nav navbar navigation "
                      "breadcrumb breadcrumbs share sharing social related footer comment comments replies respond "
                      "disqus".split())
_PLACES = frozenset("site page main top bottom left right primary secondary box bar list area section wrapper container "
                    "widget block links buttons form".split())
_NEVER_BY_NAME = frozenset("html body main article".split())


def _left_out_by_name(attributes: str) -> bool:
    for values in _NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            words = set(re.split("[-_]+", name))
            if words & _LEFT_OUT and words <= _LEFT_OUT | _PLACES:
                return True
    return False


class _Tags:
    """Reads a page's tags from left to right, in time proportional to its length."""

    def __init__(self, page: str):
        self.page, self.last, self.quotes_end = page, page.rfind(">"), True

    def after(self, at: int) -> tuple[int, int, bool, str, str] | None:
        """The next tag: start, end, whether it is an end tag, its name ("" for comments) and attributes.

        A tag that the end of the page cuts off is text.
        """
        tag = _TAG_START.search(self.page, at)
        if not tag or tag.start() > self.last and not tag[1]:
            return None
        if tag[1]:
            end = self.page.find("-->", tag.end())
            return tag.start(), end + 3 if end >= 0 else len(self.page), False, "", ""
        whole = _TAG_END.match(self.page, tag.end()) if self.quotes_end else None
        self.quotes_end = bool(whole)  # once a quoted value has no end, every tag ends at the next ">"
        end = whole.end() if whole else self.page.find(">", tag.end()) + 1
        return tag.start(), end, bool(tag[2]), (tag[3] or "").lower(), self.page[tag.end():end - 1]


class _OpenElements:
    """The elements open at one place of a page, and what they mean for the text there."""

    def __init__(self) -> None:
        self.hidden = self.form = self.article = False  # whether text here is left out, in a form, in an article
        self._open: list[tuple[str, tuple[bool, bool, bool]]] = []  # names, and the three values outside of each
        self._places: dict[str, list[int]] = {}

    def last(self) -> str:
        return self._open[-1][0] if self._open else ""

    def innermost(self, names: frozenset[str]) -> int:
        return max([self._places[n][-1] for n in names & self._places.keys()], default=-1)

    def open(self, name: str) -> None:
        self._places.setdefault(name, []).append(len(self._open))
        self._open.append((name, (self.hidden, self.form, self.article)))

    def close(self, place: int = -1) -> None:
        """End the element at ``place`` (the last one without it) and all in it."""
        place %= len(self._open)
        while len(self._open) > place or self._open and not self._open[-1][0]:
            name, (self.hidden, self.form, self.article) = self._open.pop()
            if name:
                self._forget(name)

    def _forget(self, name: str) -> None:
        self._places[name].pop()
        if not self._places[name]:
            del self._places[name]

    def start_tag(self, name: str) -> None:
        """End what the start tag ``name`` ends."""
        if self.last() == "head" and name not in _IN_HEAD or name in _HEADINGS and self.last() in _HEADINGS:
            self.close()
        ended, scope = _ENDED_BY.get(name, (frozenset(), frozenset()))
        while not ended.isdisjoint(self._places) and (place := self.innermost(ended)) > self.innermost(scope):
            self.close(place)

    def end_tag(self, name: str) -> None:
        if name == self.last():
            self.close()
            return
        place = self.innermost(_HEADINGS if name in _HEADINGS else frozenset({name}))
        if place < 0 or place < self.innermost(_END_SCOPE.get(name, _SCOPE)):
            return
        if name == "form":  # ends alone: elements begun in it stay open
            while self.last() in _END_OPTIONAL:
                self.close()
            if place < len(self._open) - 1:
                self._forget(name)
                self._open[place] = "", self._open[place][1]
                return
        self.close(place)


def page_blocks(page: str) -> tuple[bool, list[str], list[str]]:
    """Whether the page marks its article, the blocks of that or else of the whole page, and all other blocks.

    Forms are left out, but not an article in a form. Where forms hold most of the text, they
    are wrapped around the page's content, and their text stays.
    """
    blocks = {True: [], False: []}  # in an article or not: (in a form, text)
    pieces, marked, here, tags, at = [], False, _OpenElements(), _Tags(page), 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks[here.article].append((here.form, text))

    while True:
        tag = tags.after(at)
        text = page[at:tag[0] if tag else len(page)]
        if here.last() == "head" and text.strip():
            here.close()
        if not here.hidden:
            pieces.append(text)
        if not tag:
            end_block()
            free = [text for form, text in blocks[marked] if not form]
            most = 2 * sum(map(len, free)) >= sum(len(text) for _, text in blocks[marked])
            kept = free if most else [text for _, text in blocks[marked]]
            return marked, kept, [text for _, text in blocks[False]] if marked else []
        _, at, closes, name, attributes = tag
        named = bool(attributes and not closes and not here.hidden and name not in _NEVER_BY_NAME
                     and _left_out_by_name(attributes))
        if not name or name in _INLINE and not named and not here.hidden:
            continue
        if not here.hidden:
            end_block()
        if closes:
            here.end_tag(name)
            continue
        here.start_tag(name)
        if (name in _VOID or name == "form" and here.form or name == "svg" and attributes.endswith("/")
                or name in _INLINE and not named and not here.hidden):
            continue
        here.open(name)
        if name in _RAW:  # what looks like a tag in there is none
            end = re.compile(f"</{name}", re.I).search(page, at)
            at = end.start() if end else len(page)
        if name == "form":
            here.form = True
        elif name in ("article", "main"):
            if not here.hidden:
                here.article, here.form, marked = True, False, True
        elif name in _NEVER or name == "header" and not here.article or named:
            here.hidden = True


_PARSED = pa.struct([("marked", pa.bool_()), ("text", pa.string()), ("rest", pa.string())])


@F.arrow_udf(T.StructType().add("marked", T.BooleanType()).add("text", T.StringType()).add("rest", T.StringType()))
def parsed(pages: pa.Array) -> pa.Array:
    found = (page_blocks(p or "") for p in pages.to_pylist())
    return pa.array([{"marked": m, "text": " ".join(text), "rest": " ".join(rest)} for m, text, rest in found], _PARSED)


def _runs(texts: pa.Array, hosts: pa.Array):
    """(names, words in each text): a name for the ``MIN_RUN`` words from each word of some texts on.

    Equal runs of one host have equal names. Runs that would go on in the next text have the name 0.
    """
    hosts, done = pc.fill_null(hosts, "").to_pylist(), 0
    for words, counts in word_hashes(texts):
        names, size = np.append(words, np.zeros(MIN_RUN, np.uint64)), 1
        while size < MIN_RUN:  # from runs of 1 word to runs of 2, 4...
            names[:-size] = mixed(names[:-size], names[size:])
            size *= 2
        seeds = np.array([xxhash.xxh64_intdigest(h) for h in hosts[done:done + len(counts)]], np.uint64)
        names = mixed(names[:len(words)], np.repeat(seeds, counts))
        to_end = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
        yield np.where(to_end >= MIN_RUN, names, 0), counts
        done += len(counts)


def _sorted_runs(batches):
    """One row for every different run of some pages, with the least and largest page that holds it."""
    for batch in batches:
        pages, done = batch.column(0).to_numpy(), 0
        for names, counts in _runs(batch.column(1), batch.column(2)):
            suffixes = np.argsort(names)
            suffixes = suffixes[np.searchsorted(names[suffixes], 1):]
            page, ranked = np.repeat(pages[done:done + len(counts)], counts)[suffixes], names[suffixes]
            starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)])
            edges = (np.minimum.reduceat(page, starts), np.maximum.reduceat(page, starts)) if len(starts) else (page, page)
            yield pa.RecordBatch.from_arrays([pa.array(ranked[starts].view(np.int64)), *map(pa.array, edges)],
                                             ["run", "low", "high"])
            done += len(counts)


@F.arrow_udf(T.ArrayType(T.LongType()))
def run_names(texts: pa.Array, hosts: pa.Array) -> pa.Array:
    """For each text the names of its runs, in order."""
    return pa.array([part[part != 0].view(np.int64) for names, counts in _runs(texts, hosts)
                     for part in np.split(names, np.cumsum(counts)[:-1])], pa.list_(pa.int64()))


@F.arrow_udf(T.StringType())
def without_runs(texts: pa.Array, starts: pa.Array) -> pa.Array:
    """Texts without the runs of ``MIN_RUN`` words that begin at the given words."""
    return pa.array([_without_runs(t.split(" "), s) if s else t for t, s in zip(texts.to_pylist(), starts.to_pylist())],
                    pa.string())


def _without_runs(words: list[str], starts: list[int]) -> str:
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.array(starts) + MIN_RUN, -1)
    return " ".join(w for w, n in zip(words, np.cumsum(change)) if not n)


def drop_repeated(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of all pages, less what their host repeats.

    ``pages`` has page_id, url, marked, text, rest and ``row``, which tells its rows apart. Rows that repeat
    a page don't count as other pages, nor do articles of equal text count as different ones.
    """
    host = "lower(coalesce(regexp_extract(url, '^[a-zA-Z]+://([^/:?#]+)', 1), ''))"
    texts = sqlframe.select(pages, ["*", f"{host} AS host", "xxhash64(page_id, url) AS page"])
    repeated = materialize(sqlframe.run(
        "SELECT run FROM {r} GROUP BY run HAVING min(low) <> max(high)",
        r=sqlframe.select(texts, ["page", "IF(marked, rest, text) AS text", "host"]).where("text <> ''").mapInArrow(
            _sorted_runs, "run BIGINT, low BIGINT, high BIGINT")), "repeated-runs")
    runs = texts.select("row", "marked", F.xxhash64("text").alias("article"),
                        F.posexplode(run_names("text", "host")).alias("start", "run")).join(repeated, "run", "left_semi")
    in_articles = materialize(runs.where("marked"), "runs-in-articles")
    # Written first, so that Spark knows how few pages change and needn't shuffle all texts for them.
    starts = materialize(sqlframe.run("""
        SELECT row, collect_list(start) AS starts FROM (
          SELECT row, start FROM {r} WHERE NOT marked UNION ALL
          SELECT row, start FROM {a} LEFT SEMI JOIN (
            SELECT run FROM {a} GROUP BY run HAVING min(article) <> max(article)) USING (run)) GROUP BY row""",
                                      r=runs, a=in_articles), "run-starts")
    return sqlframe.run("SELECT page_id, url, text, starts FROM {t} LEFT JOIN {s} USING (row)", t=texts, s=starts).select(
        "page_id", "url", without_runs("text", "starts").alias("text"))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``; null and empty html have an empty text.

    Blocks are joined by one space in page order. Repeated rows are read alike, an empty table gives an
    empty result and other columns are ignored.
    """
    split = materialize(sqlframe.select(
        pages.select("page_id", "url", parsed("html").alias("p")),
        ["page_id", "url", "p.*", "monotonically_increasing_id() AS row"]), "page-texts")
    return drop_repeated(split)
