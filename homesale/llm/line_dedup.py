"""Drop lines that many documents share, such as notices and navigation text.

Lines are exploded with their places and compared by a 128-bit hash of their normalised text. The
documents that hold each hash are counted in Spark, which combines them before they are shuffled
and spreads a common line by document, so no task gets all its copies. The last document holding
a shared line keeps it. All others are put together again from the places of their other lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from homesale.functions.text import sql_literal
from homesale.llm.textsql import BLANKS, bind, lower_ascii
from homesale.operators import sqlframe
from homesale.sources.sinks import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3


def _marks(texts: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, digest, place, a, b): the hash of every line long enough to count, and where it stands."""
    lines = sqlframe.select(texts, ["doc_id", "digest", "posexplode(split(text, '\\n', -1)) AS (place, line)"])
    keyed = sqlframe.select(lines, ["doc_id", "digest", "place",
                                    f"{lower_ascii(f'btrim(line, {sql_literal(BLANKS)})')} AS key"])
    return sqlframe.run(f"SELECT doc_id, digest, place, xxhash64(1, key) AS a, xxhash64(2, key) AS b "
                        f"FROM {{k}} WHERE length(key) >= {min_chars}", k=keyed)


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every row of ``docs``; ``n_lines`` counts before dropping.

    Lines count as equal if they differ only in outer white space and the case of A-Z. Those of
    ``min_chars`` characters or more that stand in ``min_documents`` documents or more stay only
    in the document with the largest ``doc_id``. A null or empty text is one empty line. Rows that
    repeat an id are one document, and so are all rows without an id, which come before all others.
    An empty table gives an empty result, and columns beside the id and text are ignored.
    """
    texts = sqlframe.select(docs, ["doc_id", "coalesce(text, '') AS text", "xxhash64(text) AS digest"])
    marks = _marks(texts, min_chars)
    shared = materialize(sqlframe.run(f"""
        SELECT a, b, max(doc_id) AS keeper FROM {{m}} GROUP BY a, b
        HAVING count(DISTINCT doc_id) + max(IF(doc_id IS NULL, 1, 0)) >= {min_documents}""", m=marks), "shared-lines")
    dropped = sqlframe.run("""
        SELECT doc_id AS id, digest AS d, sort_array(collect_set(place)) AS places
        FROM {m} JOIN {s} USING (a, b) WHERE doc_id IS DISTINCT FROM keeper GROUP BY doc_id, digest""",
                           m=marks, s=shared)
    # Between two dropped lines, and before the first and after the last, all lines stay.
    rest = ("flatten(transform(concat(array(-1), places), (p, i) -> "
            "slice(lines, p + 2, coalesce(get(places, i), size(lines)) - p - 1)))")
    return sqlframe.run(f"""
        SELECT doc_id, IF(places IS NULL, text, {bind("split(text, '\\n', -1)", 'lines', f"array_join({rest}, '\\n')")})
                 AS text,
               CAST(length(text) - length(replace(text, '\\n', '')) + 1 AS BIGINT) AS n_lines,
               CAST(coalesce(size(places), 0) AS BIGINT) AS n_dropped
        FROM {{t}} LEFT JOIN {{d}} ON doc_id <=> id AND digest = d""", t=texts, d=dropped)
