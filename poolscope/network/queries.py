"""Entry points that run the network analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolscope.network import centrality, components, hub_prices, lookalikes, triangles
from poolscope.schemas import PAIR_HISTORY, PAIRS, TOKENS
from poolscope.sources.tables import read_tables


def token_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components: groups of tokens that can be swapped for each other through a chain of pools."""
    return components.token_components(*read_tables(spark, data_dir, TOKENS, PAIRS))


def token_hub_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every token in units of the most connected token, along the shortest path of pools."""
    return hub_prices.hub_prices(
        *read_tables(spark, data_dir, TOKENS, PAIRS, PAIR_HISTORY)
    )


def token_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's liquidity-weighted PageRank in the network of pools."""
    return centrality.token_centrality(
        *read_tables(spark, data_dir, PAIRS, PAIR_HISTORY)
    )


def triangle_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly price discrepancy around each cycle of three tokens."""
    return triangles.price_gaps(*read_tables(spark, data_dir, PAIR_HISTORY, PAIRS))


def lookalike_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of distinct mints with lookalike symbols."""
    return lookalikes.lookalike_symbols(*read_tables(spark, data_dir, TOKENS, PAIRS))
