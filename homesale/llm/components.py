"""Connected components of an undirected graph, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from homesale.operators import sqlframe
from homesale.sources.sinks import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every round first links each node's larger neighbours to its smallest neighbour, then does
    the same for its smaller ones. Rounds end when no link changes, after about the logarithm of
    the longest path. Minima are aggregated before the shuffle, so a node with very many
    neighbours is no burden, and each round is written, which keeps the lineage short.
    """
    links = materialize(sqlframe.run(
        "SELECT DISTINCT greatest(a, b) AS a, least(a, b) AS b FROM {l} WHERE a <> b", l=links), "links")
    before = None
    while True:
        state = links.selectExpr("count(*)", "sum(CAST(xxhash64(a, b) AS DECIMAL(38, 0)))").first()
        if state == before or state[0] == 0:
            return sqlframe.run("SELECT a AS node, b AS component FROM {l} UNION "
                                "SELECT b AS node, b AS component FROM {l}", l=links)
        before = state
        larger = sqlframe.run("""
            WITH both AS (SELECT a AS u, b AS v FROM {l} UNION ALL SELECT b AS u, a AS v FROM {l}),
            low AS (SELECT u, least(u, min(v)) AS m FROM both GROUP BY u)
            SELECT DISTINCT v AS a, m AS b FROM both JOIN low USING (u) WHERE v > u""", l=links)
        links = materialize(sqlframe.run("""
            WITH low AS (SELECT a, min(b) AS m FROM {l} GROUP BY a)
            SELECT DISTINCT greatest(x, m) AS a, least(x, m) AS b
            FROM (SELECT inline(array(struct(l.b AS x, m), struct(l.a AS x, m))) FROM {l} l JOIN low USING (a))
            WHERE x <> m""", l=larger), "links")
