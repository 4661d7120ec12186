"""Connected components of an edge list, used by the near-duplicate operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from tripmill.llm.frames import salted_lookup_join
from tripmill.llm.tasks import Batches, chunk_by_size, map_batches
from tripmill.operators.sizing import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_CONTRACTION = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum id reachable over undirected edges (`node`, `parent`).

    Returns `node` and `component_id` for every node except each component's minimum. Each iteration
    contracts the edges within a task into stars, then points every node at its grandparent (pointer
    jumping), halving path lengths. No task has to hold a whole component or all edges of a node.
    """
    while True:
        stars = materialize(map_batches(edges, _contract_edges, EDGE_SCHEMA))
        if _are_stars_disjoint(stars):
            return stars.select("node", col("parent").alias("component_id")).distinct()
        min_parents = stars.groupBy(col("node").alias("end")).agg(
            F.min("parent").alias("above")
        )
        # Link a node's other parents to its minimum parent, and the node itself to that parent's
        # minimum parent.
        endpoints = stars.toDF("end", "other").union(min_parents.select("above", "end"))
        edges = (
            salted_lookup_join(
                endpoints, min_parents, ["end"], spread_by="other", how="left"
            )
            .select(
                col("other").alias("node"), coalesce("above", "end").alias("parent")
            )
            .filter(col("node") != col("parent"))
            .distinct()
        )


def compute_star_edges(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest that links each node to its component's minimum id."""
    node_ids, endpoint_indices = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    src = endpoint_indices[: len(src_ids)]
    dst = endpoint_indices[len(src_ids) :]
    roots = np.arange(len(node_ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    is_leaf = roots != np.arange(len(node_ids))
    return node_ids[is_leaf], node_ids[roots[is_leaf]]


def _contract_edges(batches: Batches) -> Batches:
    for chunk in chunk_by_size(batches, len, EDGES_PER_CONTRACTION):
        edges = pa.concat_batches(chunk)
        nodes, parents = compute_star_edges(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "parent": parents})


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return whether every node belongs to exactly one star, as either its root or a leaf."""
    memberships = stars.select(explode(array("node", "parent")).alias("id"), "parent")
    overlap_flags = memberships.groupBy("id").agg(
        (F.min("parent") < F.max("parent")).alias("in_several")
    )
    return overlap_flags.filter("in_several").count() == 0
