"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of iterations is roughly logarithmic in the longest path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histmart.operators.joins import join_lookup
from histmart.sources.staging import Staging


def connected_components(edges: DataFrame, staging: Staging | None = None) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have exactly two columns, the endpoints of each edge. Every iteration is written
    to shared storage, which truncates the query plan and protects against executor loss.
    The result is a table in ``staging``, so a caller that passes its own instance can discard it.
    """
    staging = staging or Staging(edges.sparkSession)
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    current = staging.write(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(current):
        previous = current
        current = staging.write(_small_star(_large_star(current), nodes_like=current))
        staging.discard(previous)
    return current


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its smaller endpoint."""
    root_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, root_neighbours, ["root"])
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, nodes_like: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = join_lookup(
        edges, _smallest_neighbours(edges), ["node"], "inner", nodes_like
    )
    redirected = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return redirected.distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_larger)")
    degrees = endpoints.groupBy("id").agg(
        F.expr("bool_or(is_larger) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
