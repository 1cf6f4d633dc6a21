"""Polling audits: pagination cutoff, listing completeness and sort order, and retry overhead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, struct

from poolscope.operators.joins import lookup_join
from poolscope.operators.series import Series, last_non_null
from poolscope.plans.ingest import PAGE_KEY, deduplicate_pages
from poolscope.session import checkpoint
from poolscope.sources.fetching import PagingPolicy
from poolscope.sources.listing import summarise_waves, with_page_stats
from poolscope.sources.records import DAILY_VOLUME, parse_pages


def compute_page_cutoff(
    pages: DataFrame, policy: PagingPolicy = PagingPolicy()
) -> DataFrame:
    """Find each poll's first page batch (wave) to reach zero volume, and count pages and active records kept and dropped."""
    page_stats = deduplicate_pages(
        with_page_stats(pages, policy.wave_size).drop("body")
    )
    wave_stats = checkpoint(summarise_waves(page_stats))
    cutoffs = (
        wave_stats.where("runs_out")
        .groupBy("snapshot_id")
        .agg(F.min("wave").alias("stop_wave"))
    )
    return (
        lookup_join(wave_stats, cutoffs, ["snapshot_id"], "left")
        .groupBy("snapshot_id", "stop_wave")
        .agg(
            expr("sum(if(wave > stop_wave, 0, pages)) AS pages_kept"),
            expr("sum(if(wave > stop_wave, pages, 0)) AS pages_cut"),
            expr("sum(if(wave > stop_wave, 0, active_records)) AS active_kept"),
            expr("sum(if(wave > stop_wave, active_records, 0)) AS active_cut"),
        )
    )


def audit_listing_order(pages: DataFrame) -> DataFrame:
    """Summarise each poll's missing pages, reported totals, duplicate addresses and volume sort order violations.

    Violations are counted within each page first, so the cross-page scan needs only each page's first and last volume.
    """
    parsed = parse_pages(pages, ["address", DAILY_VOLUME]).selectExpr(
        *PAGE_KEY,
        "nvl2(records, total, NULL) AS total",
        "array_compact(records.address) AS addresses",
        f"array_compact(records.{DAILY_VOLUME}) AS volumes",
    )
    page_summaries = parsed.selectExpr(
        "* EXCEPT (volumes)",
        "try_element_at(volumes, 1) AS first_volume",
        "try_element_at(volumes, -1) AS last_volume",
        "array_size(filter(volumes, (volume, index) -> volume > get(volumes, index - 1))) AS inner_breaks",
    )
    page_summaries = checkpoint(deduplicate_pages(page_summaries))
    address_counts = (
        page_summaries.select("snapshot_id", explode("addresses").alias("address"))
        .groupBy("snapshot_id", "address")
        .count()
        .groupBy("snapshot_id")
        .agg(
            expr("count(*) AS addresses"),
            expr("count_if(count > 1) AS repeated_addresses"),
        )
    )
    page_stats = page_summaries.selectExpr(
        "* EXCEPT (addresses)", "addresses IS NOT NULL AS is_readable"
    )
    page_series = Series.of(
        page_stats, ["snapshot_id"], ["page"], has_copies=False
    ).scan(before=last_non_null("last_volume"))
    poll_stats = (
        page_series.rows()
        .groupBy("snapshot_id")
        .agg(
            expr("max(page) + 1L - count_if(is_readable) AS lost_pages"),
            expr("min(total) AS min_total"),
            expr("max(total) AS max_total"),
            expr(
                "coalesce(sum(inner_breaks), 0) + count_if(first_volume > before) AS order_breaks"
            ),
        )
    )
    report = poll_stats.join(address_counts, "snapshot_id", "left").fillna(
        0, ["addresses", "repeated_addresses"]
    )
    return report.selectExpr("* EXCEPT (order_breaks)", "order_breaks")


def build_retry_report(
    responses: DataFrame, policy: PagingPolicy = PagingPolicy()
) -> DataFrame:
    """Summarise each poll's attempt outcomes under ``policy`` and its maximum page latency, including backoff."""
    # Rows for the same attempt are duplicates, so collect_set holds at most ``max_attempts`` small structs per page.
    recorded_attempts = (
        responses.where(col("attempt").between(1, policy.max_attempts))
        .groupBy(*PAGE_KEY)
        .agg(collect_set(struct("attempt", "status", "elapsed_ms")).alias("recorded"))
        .selectExpr(
            "*",
            "array_min(filter(recorded, r -> r.status >= 200 AND r.status < 300).attempt) AS success",
        )
    )
    page_attempts = recorded_attempts.selectExpr(
        "*", "filter(recorded, r -> success IS NULL OR r.attempt <= success) AS made"
    )
    backoff_ms_sql = (
        f"bigint({1000 * policy.first_wait_seconds}D * (pow(2, size(made) - 1) - 1))"
    )
    poll_stats = page_attempts.groupBy("snapshot_id").agg(
        expr("count(*) AS pages"),
        expr("sum(size(made)) AS attempts"),
        expr("sum(size(filter(made, r -> r.status = 429))) AS throttled"),
        expr("sum(size(filter(made, r -> r.status IS NULL))) AS unanswered"),
        expr("count(success) AS successes"),
        expr(
            f"max(aggregate(made, {backoff_ms_sql}, (time, r) -> time + r.elapsed_ms)) AS slowest_page_ms"
        ),
    )
    return poll_stats.selectExpr(
        "* EXCEPT (successes, slowest_page_ms)",
        "attempts - successes - throttled - unanswered AS other_failures",
        "pages - successes AS exhausted_pages",
        "slowest_page_ms",
    )
