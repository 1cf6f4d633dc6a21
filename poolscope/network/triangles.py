"""Find triangles in the token graph and measure the price discrepancy around each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from poolscope.functions.times import HOUR, time_bucket_start
from poolscope.operators.joins import lookup_join
from poolscope.operators.ranking import first_per_key
from poolscope.reports.markets import MARKET_KEY, get_closing_quotes, with_market_key
from poolscope.session import checkpoint


def find_triangles(markets: DataFrame) -> DataFrame:
    """Return every triangle ``token_a < token_b < token_c`` formed by ``markets``, which must be distinct.

    Each edge is oriented from its lower-degree to its higher-degree token, and only directed paths are
    checked. A high-degree token has very few outgoing edges, which avoids enumerating all its neighbour pairs.
    """
    degrees = (
        markets.select(explode(array(*MARKET_KEY)).alias("token"))
        .groupBy("token")
        .count()
    )
    for token_col in MARKET_KEY:
        markets = lookup_join(
            markets, degrees.toDF(token_col, f"{token_col}_degree"), [token_col]
        )
    directed_edges = markets.selectExpr(
        "if(token_a_degree <= token_b_degree, token_a, token_b)",
        "if(token_a_degree <= token_b_degree, token_b, token_a)",
    )
    directed_edges = checkpoint(directed_edges)
    paths = directed_edges.toDF("first", "second").join(
        directed_edges.toDF("second", "third"), "second"
    )
    triangles = paths.join(
        directed_edges.toDF("first", "third"), ["first", "third"], "left_semi"
    )
    return triangles.selectExpr(
        "sort_array(array(first, second, third)) AS tokens"
    ).selectExpr("tokens[0] AS token_a", "tokens[1] AS token_b", "tokens[2] AS token_c")


def price_gaps(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Multiply the hourly rates around each triangle, using each market's most liquid pool; 1 means no price gap."""
    pools = with_market_key(pairs).where("token_a != token_b")
    hourly = get_closing_quotes(history, pools, HOUR, "hour")
    most_liquid = checkpoint(
        first_per_key(hourly, [*MARKET_KEY, "hour"], [-col("liquidity"), "pair_id"])
    )

    def get_leg_quotes(lower: str, higher: str) -> DataFrame:
        return most_liquid.selectExpr(
            f"token_a AS token_{lower}",
            f"token_b AS token_{higher}",
            "hour",
            f"struct(pair_id, rate, liquidity) AS {lower}{higher}",
        )

    return (
        find_triangles(pools.select(*MARKET_KEY).distinct())
        .join(get_leg_quotes("a", "b"), ["token_a", "token_b"])
        .join(get_leg_quotes("b", "c"), ["token_b", "token_c", "hour"])
        .join(get_leg_quotes("a", "c"), ["token_a", "token_c", "hour"])
        .withColumn("hour_start", time_bucket_start("hour", HOUR))
        .selectExpr(
            "hour_start",
            "token_a",
            "token_b",
            "token_c",
            "ab.pair_id AS pair_ab",
            "bc.pair_id AS pair_bc",
            "ac.pair_id AS pair_ca",
            "ab.rate * bc.rate / ac.rate AS cycle_rate",
            "least(ab.liquidity, bc.liquidity, ac.liquidity) AS least_liquidity",
        )
    )
