"""K-means segmentation of pools by trading activity, liquidity and fee income."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from poolscope.functions.times import MINUTES_PER_DAY
from poolscope.models.fitting import feature_vector, safe_log1p
from poolscope.plans.history import compute_poll_deltas
from poolscope.session import checkpoint, get_shuffle_partitions

FEATURES = {
    "activity": "count_if(trade_delta > 0) / count(*)",
    "log_liquidity": safe_log1p("avg(liquidity)"),
    "log_fees": safe_log1p(f"{MINUTES_PER_DAY} * sum(fee_delta) / count(*)"),
}


def pool_segments(
    history: DataFrame, num_segments: int = 5, min_polls: int = 5
) -> DataFrame:
    """Return the features and ``segment`` (numbered by ascending fees) of pairs with at least ``min_polls`` polls."""
    features = (
        compute_poll_deltas(history, ["liquidity"])
        .rows()
        .groupBy("pair_id")
        .agg(
            count("*").alias("polls"),
            *(expr(sql).alias(name) for name, sql in FEATURES.items()),
        )
        .where(f"polls >= {min_polls}")
        .drop("polls")
    )
    # K-means initialisation samples by row position, so reproducibility needs a fixed partitioning and sort order.
    ordered = features.repartition(
        get_shuffle_partitions(history.sparkSession), "pair_id"
    ).sortWithinPartitions("pair_id")
    pools = checkpoint(ordered)
    feature_stats = pools.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in FEATURES)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return pools.withColumn("segment", lit(0))
    standardised = {
        name: f"try_divide({name} - ({mean}D), {stddev}D)"
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    }
    points = pools.select("*", feature_vector(standardised))
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=1, maxIter=50, tol=1e-2, solver="row").fit(
        points
    )
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *pools.columns, segment_ids[col("prediction")].alias("segment")
    )
