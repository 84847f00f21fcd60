"""Connected components and PageRank for graphs with highly skewed degree distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.skew import broadcast_or_salted_join
from tickloom.session import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to `root`, the minimum node of its component.

    Roots themselves are omitted. Uses the alternating large-star/small-star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). It iterates until every component
    is a star, which takes about log n iterations even for a chain.
    """
    oriented_edges = materialize(_orient_edges(edges))
    while True:
        n_nodes, n_unconverged, n_endpoints = _compute_convergence_stats(oriented_edges)
        if not n_unconverged:
            return oriented_edges.toDF("node", "root")
        large_star_edges = materialize(
            _large_star(oriented_edges, n_nodes), n_endpoints
        )
        oriented_edges = materialize(
            _small_star(large_star_edges, n_nodes), n_endpoints
        )


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over undirected edges (`a`, `b`, `weight`).

    Returns each `node` with its `neighbours` (degree), `strength` (weighted degree) and `score`.
    """
    directed_edges = materialize(_symmetrize_edges(edges, "weight"))
    degree_aggs = [F.count("*").alias("neighbours"), F.sum("weight").alias("strength")]
    scores = directed_edges.groupBy("b").agg(*degree_aggs)
    n_nodes = max(scores.count(), 1)
    scores = scores.withColumn("score", F.lit(1 / n_nodes))
    next_score = (1 - damping) / n_nodes + damping * F.sum(
        F.col("share") * F.col("weight")
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        shares = scores.selectExpr("b AS a", "score / strength AS share")
        contributions = broadcast_or_salted_join(
            directed_edges, shares, "a", "b", n_nodes
        )
        scores = contributions.groupBy("b").agg(*degree_aggs, next_score.alias("score"))
    return scores.withColumnRenamed("b", "node")


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)", *extra_cols)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that `a` > `b`, dropping self-loops and duplicates."""
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _compute_convergence_stats(oriented_edges: DataFrame) -> tuple[int, int, int]:
    """Count the nodes, unconverged nodes (neither star centres nor leaves) and edge endpoints."""
    return (
        oriented_edges.selectExpr("stack(2, a, true, b, false) AS (node, is_higher)")
        .groupBy("node")
        .agg(F.bool_or("is_higher").alias("is_higher"), F.count("*").alias("ends"))
        .agg(F.count("*"), F.count_if(F.expr("is_higher AND ends > 1")), F.sum("ends"))
        .first()
    )


def _with_min_neighbour(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Add `lowest`, the minimum of `a` and its out-neighbours."""
    min_neighbours = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("lowest"))
    return broadcast_or_salted_join(edges, min_neighbours, "a", "b", n_nodes)


def _large_star(oriented_edges: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(
        _symmetrize_edges(oriented_edges), n_nodes
    ).filter("b > a")
    return _orient_edges(larger_neighbours.selectExpr("b AS a", "lowest AS b"))


def _small_star(oriented_edges: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    star_edges = _with_min_neighbour(oriented_edges, n_nodes).selectExpr(
        "if(b = lowest, a, b) AS a", "lowest AS b"
    )
    return _orient_edges(star_edges)
