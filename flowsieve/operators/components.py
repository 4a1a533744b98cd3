"""Connected components by iterative graph contraction.

Based on Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.joins import Lookup
from flowsieve.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` that shares an edge (columns ``a`` and ``b``) with another node.

    A component is identified by one of its nodes. Each iteration merges every node into the lowest-ranked of itself
    and its neighbours, until no edges remain. The first iteration ranks nodes by value, which contracts cliques in
    one step. Later iterations rank by hash, which removes a constant fraction of nodes regardless of path length.
    """
    contractions: list[Lookup] = []
    edges = checkpoint(_normalize_edges(edges))
    while not contractions or edges.count():
        rank_sql = (
            f"xxhash64({(len(contractions) - 1) // 2}, other)" if contractions else "0"
        )
        adjacency_df = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        contraction = Lookup(
            adjacency_df.groupBy("node").agg(
                F.expr(f"min(struct({rank_sql}, other)).other AS component")
            )
        )
        relabelled_df = contraction.attach(edges.selectExpr("a AS node", "b"), ["node"])
        relabelled_df = contraction.attach(
            relabelled_df.selectExpr("component AS a", "b AS node"), ["node"]
        )
        edges = checkpoint(
            _normalize_edges(relabelled_df.selectExpr("a", "component AS b"))
        )
        contractions.append(contraction)

    labels_df = contractions.pop().rows
    for contraction in reversed(contractions):
        members_df = contraction.rows.selectExpr("node AS member", "component AS node")
        resolved_df = Lookup(labels_df).attach(members_df, ["node"], "left")
        labels_df = resolved_df.selectExpr(
            "member AS node", "coalesce(component, node) AS component"
        )
    return labels_df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
