"""Entry points that train and apply the models on a data directory and log their holdout metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from poolscope.models import anomalies, blacklist, drains, segments
from poolscope.models.fee_forecast import forecast_fees
from poolscope.models.fitting import roc_auc
from poolscope.schemas import PAIR_HISTORY, PAIRS, TOKENS
from poolscope.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)


def fee_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's predicted and actual fees, as ln(1 + fees), for the last six hours."""
    forecast = forecast_fees(read_table(spark, data_dir, PAIR_HISTORY))
    logger.info(
        "Fee forecast: squared error %s; repeating the last hour: %s",
        forecast.error,
        forecast.naive_error,
    )
    return forecast.predictions


def pool_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pools into five segments by trading activity, liquidity and fee income."""
    return segments.pool_segments(read_table(spark, data_dir, PAIR_HISTORY))


def blacklist_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's out-of-fold predicted risk of being blacklisted."""
    scored = blacklist.blacklist_risk(
        *read_tables(spark, data_dir, TOKENS, PAIRS, PAIR_HISTORY)
    )
    logger.info(
        "Blacklist risk: area under the ROC curve %s", roc_auc(scored, "is_blacklisted")
    )
    return scored


def drain_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the last six hours, predict each pool's risk of losing half or more of its liquidity in the next hour."""
    scored = drains.drain_risk(*read_tables(spark, data_dir, PAIR_HISTORY, PAIRS))
    logger.info(
        "Drain warning: area under the ROC curve %s", roc_auc(scored, "drained")
    )
    return scored


def pool_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each pool-hour's volume, fees and price moves deviate from its peer group."""
    return anomalies.anomaly_scores(*read_tables(spark, data_dir, PAIR_HISTORY, PAIRS))
