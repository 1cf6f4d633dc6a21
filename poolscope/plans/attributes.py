"""Track names, fees and flags as slowly changing dimensions. The pair table keeps only the first-seen values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from poolscope.operators.ranking import last_per_key
from poolscope.operators.series import Series, last_non_null, total
from poolscope.plans.history import SERIES_ORDER
from poolscope.plans.ingest import deduplicate_by_address, with_poll_timestamp
from poolscope.session import checkpoint
from poolscope.sources.records import cast_records
from poolscope.sources.versioned import VersionedTable

ATTRIBUTES = ("name", "base_fee_percentage", "hide", "is_blacklisted")


def extract_attribute_records(listing_records: DataFrame) -> DataFrame:
    """Return records, active or not, that have an address and all ``attributes``, with their poll's ``created_at``."""
    valid_df = cast_records(listing_records, ["address", *ATTRIBUTES]).dropna()
    attributes_df = valid_df.select(
        "snapshot_id", "page", "pos", "address", struct(*ATTRIBUTES).alias("attributes")
    )
    return with_poll_timestamp(attributes_df, listing_records)


class CurrentAttributes:
    """SCD Type 1 table with one row per address, holding its latest attributes and last merge ``action``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, key=["pair_address"])

    def read(self) -> DataFrame:
        return self._table.read().select(
            "pair_address", "pair_id", "attributes.*", "action"
        )

    def begin(self, pairs: DataFrame) -> CurrentAttributes:
        """Initialise the table from the first-seen values in ``pairs``, unless it already exists."""
        self._table.replace(
            pairs.selectExpr(
                "pair_address",
                "id AS pair_id",
                f"struct({', '.join(ATTRIBUTES)}) AS attributes",
                "'unchanged' AS action",
                "CAST(NULL AS struct<created_at: timestamp, snapshot_id: bigint>) AS seen",
            ),
            version=0,
        )
        return self

    def merge(self, listing_records: DataFrame) -> CurrentAttributes:
        """Upsert the first valid record from each address's latest poll, if that poll is newer than the stored one."""
        latest_df = last_per_key(
            extract_attribute_records(listing_records),
            ["address"],
            [*SERIES_ORDER, -col("page"), -col("pos")],
        ).selectExpr(
            "address AS pair_address",
            "attributes AS incoming",
            "struct(created_at, snapshot_id) AS poll",
        )
        updates_df = latest_df.join(self._table.read(), "pair_address", "left").where(
            "seen IS NULL OR seen < poll"
        )
        self._table.upsert(
            updates_df.selectExpr(
                "pair_address",
                "pair_id",
                "incoming AS attributes",
                """CASE
                    WHEN attributes IS NULL THEN 'inserted'
                    WHEN attributes = incoming THEN 'unchanged'
                    ELSE 'updated'
                END AS action""",
                "poll AS seen",
            )
        )
        return self


def build_attribute_versions(listing_records: DataFrame) -> DataFrame:
    """Build SCD Type 2 attribute versions per address, numbered from 1 and each valid until the next starts."""
    polls_df = checkpoint(
        deduplicate_by_address(extract_attribute_records(listing_records)).drop(
            "page", "pos"
        )
    )
    versioned_df = (
        Series.of(polls_df, ["address"], SERIES_ORDER, has_copies=False)
        .scan(earlier=last_non_null("attributes"))
        .with_columns(starts="NOT attributes <=> earlier")
        .scan(earlier_starts=total("int(starts)"))
        .with_columns(own_version="int(earlier_starts) + int(starts)")
        .rows()
    )
    # Also emit each version's first poll under the previous version, to supply that version's valid_to.
    exploded_df = versioned_df.selectExpr(
        "*",
        "explode(sequence(own_version - int(starts AND own_version > 1), own_version)) AS version",
    )
    versions_df = exploded_df.groupBy("address", "version").agg(
        expr("first(attributes) FILTER (WHERE version = own_version) AS attributes"),
        expr("min(created_at) AS valid_from"),
        expr("max(created_at) FILTER (WHERE version < own_version) AS valid_to"),
        expr("count_if(version = own_version) AS polls"),
    )
    return versions_df.select(
        "address", "version", "attributes.*", "valid_from", "valid_to", "polls"
    )
