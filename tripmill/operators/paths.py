"""Shortest paths over a table of directed edges: `source`, `target`, `weight`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_add

from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest `distance` from each `source` to every other reachable `target`.

    Node IDs must be integers and weights positive integers. Each iteration doubles the maximum hop
    count by extending paths of exactly the current maximum with paths that are already known.
    Each iteration is materialized, so an executor failure recomputes at most one iteration.
    """
    columns = (col(name).cast("long") for name in ("source", "target", "weight"))
    paths = _keep_shortest_paths(
        edges.select(*columns, lit(1)).toDF("source", "target", "distance", "hops")
    )
    max_hops = 1
    while not (frontier := paths.filter(col("hops") == max_hops)).isEmpty():
        prefixes = frontier.drop("hops").toDF("start", "source", "so_far")
        extended_paths = lookup_join(paths, prefixes, ["source"], "inner").select(
            "start", "target", try_add("so_far", "distance"), col("hops") + max_hops
        )
        paths = _keep_shortest_paths(paths.union(extended_paths))
        max_hops = 2 * max_hops
    return paths.drop("hops")


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    """Keep the shortest path between each pair of distinct nodes, breaking ties by fewest hops."""
    # The first aggregation needs no sort, and leaves only a few rows per pair for the second.
    return materialize(
        paths.filter((col("source") != col("target")) & col("distance").isNotNull())
        .groupBy("source", "target", "hops")
        .agg(F.min("distance").alias("distance"))
        .groupBy("source", "target")
        .agg(F.min(struct("distance", "hops")).alias("best"))
        .select("source", "target", "best.*")
    )
