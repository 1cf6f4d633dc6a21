"""PageRank of tokens over edges weighted by liquidity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from poolscope.network.links import funded_links
from poolscope.operators.joins import broadcast_if_small, lookup_join
from poolscope.session import checkpoint, checkpoint_and_count

DAMPING = 0.85
_STEPS_PER_CHECKPOINT = 5
# The error nearly halves with every iteration, so this limit is reached only if the weights overflow.
_MAX_STEPS = 500


def token_centrality(
    pairs: DataFrame, history: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return each connected token's degree, liquidity and PageRank ``score``, within relative error ``tolerance``."""
    edge_weights = checkpoint(
        funded_links(pairs, history)
        .groupBy("source", "target")
        .agg(F.sum("liquidity").alias("weight"))
    )
    tokens, num_tokens = checkpoint_and_count(
        edge_weights.groupBy("source").agg(
            count("*").alias("neighbours"), F.sum("weight").alias("liquidity")
        )
    )
    scores = tokens.selectExpr(
        "source", f"1D / {max(num_tokens, 1)} AS score", "0D AS earlier_score"
    )
    if num_tokens:
        with_totals = lookup_join(
            edge_weights, broadcast_if_small(tokens, num_tokens), ["source"]
        )
        # Self-loops carry each token's own scores forward, so an iteration reads the previous result only once.
        self_loops = tokens.selectExpr("source", "source AS target", "0D AS share")
        edges = checkpoint(
            self_loops.union(
                with_totals.selectExpr("source", "target", "weight / liquidity")
            )
        )
        scores = _iterate_until_converged(edges, scores, num_tokens, tolerance)
    return tokens.join(scores, "source").selectExpr(
        "source AS token_id", "neighbours", "liquidity", "score"
    )


def _iterate_until_converged(
    edges: DataFrame, scores: DataFrame, num_tokens: int, tolerance: float
) -> DataFrame:
    """Iterate until the residuals guarantee that every score's relative error is within ``tolerance``.

    A score's relative error is at most the largest relative residual times the mean length of the random
    walks that contribute to it, and ``walk_length_bound`` bounds that mean for any graph of this size.
    """
    teleport_prob = (1 - DAMPING) / num_tokens
    walk_length_bound = math.log(teleport_prob, DAMPING) + 1 / (1 - DAMPING)
    relaxation_factors = _chebyshev_weights()
    for _ in range(_MAX_STEPS // _STEPS_PER_CHECKPOINT):
        for relaxation_factor in islice(relaxation_factors, _STEPS_PER_CHECKPOINT):
            scores = _update_scores(
                edges,
                broadcast_if_small(scores, num_tokens),
                teleport_prob,
                relaxation_factor,
            )
        scores = checkpoint(scores)
        max_residual = col("earlier_score") * (
            tolerance / (1 + tolerance) / walk_length_bound
        )
        if scores.where(F.abs("residual") > max_residual).isEmpty():
            return scores.selectExpr("source", "earlier_score + residual AS score")
    raise ArithmeticError(
        f"Centrality scores did not settle within {_MAX_STEPS} steps."
    )


def _update_scores(
    edges: DataFrame, scores: DataFrame, teleport_prob: float, relaxation_factor: float
) -> DataFrame:
    aggregated = (
        lookup_join(edges, scores, ["source"])
        .groupBy("target")
        .agg(
            expr(f"{teleport_prob}D + {DAMPING}D * sum(score * share) AS plain"),
            expr("max(score) FILTER (WHERE source = target) AS current"),
            expr("max(earlier_score) FILTER (WHERE source = target) AS earlier"),
        )
    )
    return aggregated.selectExpr(
        "target AS source",
        f"earlier + {relaxation_factor}D * (plain - earlier) AS score",
        "current AS earlier_score",
        "plain - current AS residual",
    )


def _chebyshev_weights() -> Iterator[float]:
    """Yield the over-relaxation factors for Chebyshev acceleration.

    This needs under a third of the steps of plain power iteration, and is valid because the graph is undirected.
    """
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - DAMPING**2 * factor / 4)
        yield factor
