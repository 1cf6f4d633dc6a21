"""Connected components of the token graph: tokens that can be swapped for each other through a chain of pools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from poolscope.operators.components import contract_to_stars
from poolscope.operators.joins import lookup_join


def token_components(tokens: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each token's component, identified by its minimum token id, with the component's token and pool counts."""
    edges = pairs.selectExpr(
        "greatest(mint_x_id, mint_y_id) AS high", "least(mint_x_id, mint_y_id) AS low"
    )
    for endpoint in ("high", "low"):
        edges = edges.join(
            tokens.selectExpr(f"id AS {endpoint}"), endpoint, "left_semi"
        )
    roots = contract_to_stars(edges.where("high != low")).selectExpr(
        "high AS token_id", "low AS root"
    )
    pool_counts = edges.groupBy(col("high").alias("token_id")).count()
    members = (
        tokens.selectExpr("id AS token_id")
        .join(roots, "token_id", "left")
        .selectExpr("token_id", "coalesce(root, token_id) AS component_id")
    )
    component_sizes = (
        members.join(pool_counts, "token_id", "left")
        .groupBy("component_id")
        .agg(
            expr("count(*) AS component_tokens"),
            expr("coalesce(sum(count), 0) AS component_pools"),
        )
    )
    return lookup_join(members, component_sizes, ["component_id"]).select(
        "token_id", *component_sizes.columns
    )
