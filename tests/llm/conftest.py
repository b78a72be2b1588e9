"""Small document tables that the tests build, with odd rows among ordinary ones."""

import pytest
from texts import prose

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, w STRING, row INT"


@pytest.fixture
def documents(spark):
    """A function that makes a documents table of texts; odd rows come on top."""
    def build(texts, odd=True):
        rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "clash", 0) for i, t in enumerate(texts)]
        if odd:
            n = len(rows)
            rows += [(n, None, None, None, None, None, None), (n + 1, "", "en", "s0", 0, "", 1),
                     (n + 2, " \t\n ", "xx", "s0", 4, "", 1), (n + 3, "Café ÉTÉ 🙂 word", "fr", "s1", 16, "", 1),
                     (n + 4, prose(99, 30_000), "en", "s1", 0, "", 1), rows[0], rows[0]]
        return spark.createDataFrame(rows, SCHEMA)

    return build
