"""Weighted PageRank over a table of directed edges: `source`, `target`, `weight`.

Each power iteration is one join and one aggregation. After each round of iterations, reduced rank
extrapolation (Sidi, 2008) combines that round's scores into a much better estimate, which saves
about two thirds of the iterations. Scores stay distributed; only the few aggregates needed to
solve for the extrapolation weights are collected.

Redistributing the score of dangling nodes uniformly only scales every score by the same factor.
The iterations therefore skip it, and the scores are normalized once at the end.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    stack,
    when,
)

from tripmill.operators.joins import lookup_join
from tripmill.operators.sizing import can_broadcast, materialize
from tripmill.operators.skew import find_hot_keys, with_salt_bucket_count

ITERATIONS_PER_ROUND = 10
MAX_ROUNDS = 100

# A node's score at the start of a round and after each iteration, oldest first.
SCORE_HISTORY_COLUMNS = [f"score{step}" for step in range(ITERATIONS_PER_ROUND + 1)]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank `score` of each `node`. Node IDs must not be null.

    Dangling nodes distribute their score uniformly. Scores sum to 1, with an L1 error below
    `tolerance`. Each round is materialized, so an executor failure recomputes at most one round.
    """
    edges = materialize(edges)
    nodes = _build_nodes(edges)
    num_nodes = nodes.count()
    scores = nodes.select("node", lit(1 / max(num_nodes, 1)).alias("score"))
    if not num_nodes:
        return scores

    transitions = materialize(_build_transitions(edges, nodes, damping))
    hot_keys = find_hot_keys(transitions, ["source"])
    for _ in range(MAX_ROUNDS):
        history = materialize(
            _run_power_iterations(
                scores, transitions, hot_keys, (1 - damping) / num_nodes
            )
        )
        weights, residual = _solve_extrapolation_weights(history)
        extrapolated = sum(
            col(name) * float(weight)
            for name, weight in zip(SCORE_HISTORY_COLUMNS[1:], weights)
        )
        scores = history.select("node", extrapolated.alias("score"))
        # This bounds the L1 error, since each iteration shrinks it by a factor of `damping`.
        error_bound = residual * num_nodes**0.5 / (1 - damping)
        if error_bound < tolerance and 2 * error_bound < tolerance * (
            total := _total(scores)
        ):
            return scores.withColumn("score", col("score") / total)
    raise RuntimeError(
        f"PageRank did not settle in {MAX_ROUNDS * ITERATIONS_PER_ROUND} steps"
    )


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Return each `node` with its total outgoing weight as `outflow`, null for dangling nodes."""
    stacked = stack(lit(2), "source", "weight", "target", lit(None))
    endpoints = edges.select(stacked.alias("node", "weight"))
    return endpoints.groupBy("node").agg(F.sum("weight").alias("outflow"))


def _total(scores: DataFrame) -> float:
    return scores.agg(F.sum("score")).first()[0]


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition probability (`chance`) of each edge.

    Each node also gets a self-loop with a null probability, which carries its score history forward.
    """
    edge_transitions = lookup_join(edges, nodes, {"source": "node"}, "inner").select(
        "source", "target", (damping * col("weight") / col("outflow")).alias("chance")
    )
    return edge_transitions.union(nodes.select("node", "node", lit(None)))


def _run_power_iterations(
    scores: DataFrame,
    transitions: DataFrame,
    hot_keys: DataFrame | None,
    teleport_score: float,
) -> DataFrame:
    """Run one round of power iterations and return each node's `SCORE_HISTORY_COLUMNS`.

    Each iteration shifts the history columns by one. The transitions of a hot source node are
    salted by target, and its score is replicated to every salt bucket.
    """
    probability = col("chance")
    shifted_scores = [
        F.max(when(probability.isNull(), col(newer))).alias(older)
        for older, newer in zip(SCORE_HISTORY_COLUMNS, SCORE_HISTORY_COLUMNS[1:])
    ]
    new_score = F.sum(
        coalesce(col(SCORE_HISTORY_COLUMNS[-1]) * probability, lit(teleport_score))
    ).alias(SCORE_HISTORY_COLUMNS[-1])
    salt = pmod(F.hash("target"), "_slices").alias("_slice")
    salted_transitions = with_salt_bucket_count(
        transitions, hot_keys, ["source"]
    ).select(col("source").alias("node"), salt, "target", probability)
    if can_broadcast(transitions):
        salted_transitions = broadcast(salted_transitions)
    all_salts = explode(sequence(lit(0), col("_slices") - 1))
    history = scores.select(
        "node", *(col("score").alias(name) for name in SCORE_HISTORY_COLUMNS)
    )
    for _ in range(ITERATIONS_PER_ROUND):
        history = (
            with_salt_bucket_count(history, hot_keys, ["node"])
            .withColumn("_slice", all_salts)
            .join(salted_transitions, ["node", "_slice"])
            .groupBy(col("target").alias("node"))
            .agg(*shifted_scores, new_score)
        )
    return history


def _solve_extrapolation_weights(history: DataFrame) -> tuple[np.ndarray, float]:
    """Return the weights (summing to 1) that minimize the residual, and the residual's L2 norm."""
    deltas = [
        f"({newer} - {older})"
        for older, newer in zip(SCORE_HISTORY_COLUMNS, SCORE_HISTORY_COLUMNS[1:])
    ]
    rows, columns = np.triu_indices(ITERATIONS_PER_ROUND)
    dot_products = (
        f"sum({deltas[row]} * {deltas[column]})" for row, column in zip(rows, columns)
    )
    gram_matrix = np.empty((ITERATIONS_PER_ROUND, ITERATIONS_PER_ROUND))
    gram_matrix[rows, columns] = gram_matrix[columns, rows] = tuple(
        history.selectExpr(*dot_products).first()
    )
    norms = np.sqrt(gram_matrix.diagonal())
    if not norms.all():
        return np.eye(ITERATIONS_PER_ROUND)[-1], norms[-1]
    # Later deltas are nearly collinear; a small ridge term avoids amplifying rounding errors.
    cosines = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(
        ITERATIONS_PER_ROUND
    )
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum(), abs(weights.sum()) ** -0.5
