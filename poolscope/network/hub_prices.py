"""Price all tokens in units of the hub, the most connected token.

A plain breadth-first search would take one Spark job per hop. Instead, each chain of pools is traversed in one step.
Finding the chain endpoints and multiplying prices along a path both use pointer jumping, which doubles the distance
covered in every iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from poolscope.network.links import funded_links
from poolscope.operators.joins import lookup_join
from poolscope.operators.ranking import first_per_key
from poolscope.session import stage


def hub_prices(tokens: DataFrame, pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Return each token's ``hops`` from the hub, the most liquid pool leading one hop closer, and its ``hub_price``.

    These columns are null for tokens that are unreachable from the hub.
    """
    for side in ("mint_x_id", "mint_y_id"):
        pairs = pairs.join(tokens.selectExpr(f"id AS {side}"), side, "left_semi")
    edges = stage(funded_links(pairs, history).where("price > 0"), "links")
    most_connected = (
        edges.groupBy("source").count().orderBy(desc("count"), "source").limit(1)
    )
    hub = stage(most_connected.selectExpr("source AS token_id", "0 AS hops"), "hub")
    hops = _compute_min_hops(
        _walks_to_junctions(edges.select("source", "target").distinct(), hub), hub
    )
    shortest_path_edges = (
        edges.join(hops.toDF("source", "nearer"), "source")
        .join(hops.toDF("target", "hops"), "target")
        .where("hops = nearer + 1")
    )
    most_liquid = first_per_key(
        shortest_path_edges, ["target"], [-col("liquidity"), "pair_id"]
    ).selectExpr(
        "target AS token_id",
        "hops",
        "pair_id AS via_pair_id",
        "if(target_is_x, price, 1 / price) AS hub_price",
        "if(hops > 1, source, NULL) AS unit",
    )
    prices = _convert_to_hub_units(stage(most_liquid, "prices")).union(
        hub.selectExpr("*", "NULL", "1D")
    )
    return tokens.selectExpr("id AS token_id").join(prices, "token_id", "left")


def _walks_to_junctions(edges: DataFrame, hub: DataFrame) -> DataFrame:
    """Follow each edge to the next junction, returning that junction as ``end`` along with the path ``length``.

    A junction is the hub or any token whose degree is not 2. Edges in a cycle with no junction are dropped.
    """
    neighbours = edges.groupBy("source").agg(
        count("*").alias("count"), F.min("target"), F.max("target")
    )
    chain_nodes = (
        neighbours.where("count = 2").drop("count").toDF("target", "one", "other")
    )
    chain_nodes = chain_nodes.join(
        hub.selectExpr("token_id AS target"), "target", "left_anti"
    )
    walks = lookup_join(edges, chain_nodes, ["target"], "left").selectExpr(
        "source",
        "target",
        "target AS end",
        "if(source = one, other, one) AS onward",
        "1 AS length",
    )
    prev_pending_count = None
    while True:
        walks = stage(walks, "walks")
        finished = walks.where("onward IS NULL")
        pending = walks.where("onward IS NOT NULL")
        if (pending_count := pending.count()) in (0, prev_pending_count):
            return finished
        continuations = walks.toDF("end", "onward", "next_end", "next_onward", "more")
        extended = pending.join(continuations, ["end", "onward"])
        walks = finished.union(
            extended.selectExpr(
                "source", "target", "next_end", "next_onward", "length + more"
            )
        )
        prev_pending_count = pending_count


def _compute_min_hops(walks: DataFrame, hub: DataFrame) -> DataFrame:
    """Return each reachable token's minimum ``hops``. Each iteration expands the junctions whose distance improved."""
    distances = hub.withColumn("improved", lit(True))
    while not (frontier := distances.where("improved")).isEmpty():
        candidates = walks.join(frontier.withColumnRenamed("token_id", "end"), "end")
        combined = distances.selectExpr("token_id", "hops", "false AS improved").union(
            candidates.selectExpr("source", "hops + length", "true")
        )
        shortest = combined.groupBy("token_id").agg(
            F.min(struct("hops", "improved")).alias("best")
        )
        distances = stage(shortest.select("token_id", "best.*"), "hops")
    return distances.drop("improved")


def _convert_to_hub_units(prices: DataFrame) -> DataFrame:
    """Convert prices quoted in the token ``unit`` to hub units. A null ``unit`` means the price is in hub units."""
    while not (indirect := prices.where("unit IS NOT NULL")).isEmpty():
        rates = prices.selectExpr(
            "token_id AS unit", "hub_price AS rate", "unit AS next_unit"
        )
        converted = lookup_join(indirect, rates, ["unit"]).selectExpr(
            *prices.columns[:3], "hub_price * rate", "next_unit"
        )
        prices = stage(prices.where("unit IS NULL").union(converted), "prices")
    return prices.drop("unit")
