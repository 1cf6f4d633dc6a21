"""Replay a data folder's tables through the streaming jobs in several batches, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolscope.plans.history import MEASURES
from poolscope.plans.ingest import RECORD_KEY, TOKEN_FIELDS
from poolscope.plans.load import stored_rows_of
from poolscope.schemas import (
    LISTING_PAGES,
    LISTING_RECORDS,
    PAIR_HISTORY,
    PAIRS,
    SOURCE_RESPONSES,
    TOKENS,
)
from poolscope.session import new_scratch_path
from poolscope.sources.archive import Archive
from poolscope.sources.store import create_scratch_store
from poolscope.sources.tables import read_table, read_tables
from poolscope.streaming import alerts, pair_state
