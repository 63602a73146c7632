"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.plans.joins import counted_join
from flightlens.plans.staging import materialize


def _canonical_edges(pairs: DataFrame) -> DataFrame:
    """Orient node pairs from the larger node to the smaller, dropping self-loops and duplicates."""
    src, dst = pairs.columns
    oriented = pairs.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("peer")
    )
    return oriented.where(F.col("node") != F.col("peer")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("peer", "node"))


def _neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's out-degree and the minimum ID among the node and its neighbours."""
    node_stats = edges.groupBy("node").agg(
        F.count("*").alias("n_rows"), F.least("node", F.min("peer")).alias("least")
    )
    return materialize(node_stats, "components")


def _contract_stars(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Run large-star then small-star: link larger, then smaller, neighbours to each neighbourhood's minimum.

    A high-degree node may account for most edges, so its task count scales with its degree.
    """
    larger_neighbours = counted_join(edges.toDF("peer", "node"), node_stats, ["node"])
    large_star_edges = materialize(
        _canonical_edges(larger_neighbours.select("peer", "least")), "components"
    )
    smaller_neighbours = counted_join(
        large_star_edges, _neighbourhood_stats(large_star_edges), ["node"]
    )
    return _canonical_edges(
        smaller_neighbours.select(F.explode(F.array("node", "peer")), "least")
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's minimum node ID.

    ``pairs`` is a two-column edge list. The minimum node of each component is omitted. This implements
    the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014): the edge count never grows, and long chains converge in a logarithmic number of iterations.
    """
    edges = materialize(_canonical_edges(pairs), "components")
    while True:
        node_stats = _neighbourhood_stats(_symmetrize_edges(edges))
        # Converged once the graph is a star forest: every node with a smaller neighbour has degree 1.
        if node_stats.where("least < node AND n_rows > 1").isEmpty():
            return edges.withColumnRenamed("peer", "component")
        edges = materialize(_contract_stars(edges, node_stats), "components")
