"""Tests for the query plan properties that determine scalability on a cluster."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, input_file_name, spark_partition_id

from poolscope import files
from poolscope.functions.times import DAY, epoch_date, utc_day
from poolscope.operators.constraints import find_insert_violations
from poolscope.operators.joins import lookup_join
from poolscope.operators.json_documents import with_document
from poolscope.operators.ranking import number_rows, top_per_key
from poolscope.operators.slicing import MIN_HOT_ROWS_SETTING
from poolscope.plans.analysis import analyse, backfill_metrics
from poolscope.plans.history import compute_poll_deltas
from poolscope.plans.ingest import LOAD_COLUMNS, PAGE_KEY, filter_active_records
from poolscope.plans.maintenance import compact_rows
from poolscope.plans.queries import refresh_and_analyse
from poolscope.plans.refresh import refresh
from poolscope.quality import records
from poolscope.quality.queries import history_gaps
from poolscope.reports import rankings, sketches
from poolscope.reports.risk import compute_risk_profile, trading_streaks
from poolscope.reports.totals import aggregate_by_token_day
from poolscope.schemas import (
    LISTING_PAGES,
    LISTING_RECORDS,
    PAIR_HISTORY,
    PAIRS,
    TOKENS,
)
from poolscope.session import new_scratch_path, stage, temporary_scratch
from poolscope.sources.archive import Archive
from poolscope.sources.records import explode_records, parse_pages
from poolscope.sources.store import Store, build_history_view
from poolscope.sources.tables import read_table, get_table_path
from tests.support import (
    START_EPOCH_SECONDS,
    THREE_POLLS,
    make_df,
    make_listing_row,
    make_pair,
    poll,
    settings,
    collect_sorted_tuples,
)

ROW_COUNT = 60_000
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def measure_max_partition_share(df: DataFrame) -> float:
    """Return the largest partition's share of ROW_COUNT, hashing all columns so Spark cannot prune the measured steps."""
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash("*"))).collect()
    )
    return max(stats[1] for stats in partition_stats) / ROW_COUNT


@pytest.mark.parametrize(
    ("second", "snapshot_id"),
    [("id", "id"), ("0", "id"), ("0", "0")],
    ids=["one pair", "one pair in one second", "one row repeated"],
)
def test_single_hot_pair_is_distributed_across_partitions(spark, second, snapshot_id):
    history = spark.range(ROW_COUNT).selectExpr(
        f"timestamp_seconds({START_EPOCH_SECONDS} + {second}) AS created_at",
        "1L AS pair_id",
        *(
            f"double({snapshot_id}) AS {name}"
            for name in list(PAIR_HISTORY.columns)[2:6]
        ),
        f"bigint({snapshot_id}) AS snapshot_id",
    )
    history = stage(history, "skewed")
    with settings(spark, {MIN_HOT_ROWS_SETTING: "2000"}):
        assert measure_max_partition_share(analyse(history, [60])) < 0.3
        assert measure_max_partition_share(compute_poll_deltas(history).rows()) < 0.3


@pytest.mark.parametrize("job", [analyse, trading_streaks])
def test_history_is_scanned_once_after_staging_hot_pair(spark, tmp_path, plan, job):
    rows = [poll(second, pair_id=int(second % 9 == 0)) for second in range(300)]
    files.write_parquet(
        make_df(spark, PAIR_HISTORY, rows), str(tmp_path / "pair_history.parquet")
    )
    with settings(spark, {MIN_HOT_ROWS_SETTING: "50"}):
        plan_text = plan(job(read_table(spark, str(tmp_path), PAIR_HISTORY)))
    assert "hot-rows" in plan_text and plan_text.count("pair_history.parquet") == 1


def test_analysis_prunes_counter_columns_before_window_step(spark, plan):
    plan_text = plan(analyse(make_df(spark, PAIR_HISTORY, [poll(0), poll(60)]), [2]))
    [window_node] = [line for line in plan_text.splitlines() if "MapInArrow" in line]
    assert "cumulative" not in window_node and "snapshot_id" not in window_node


def test_large_backfill_increases_task_count_instead_of_task_size(
    spark, tmp_path, plan
):
    history = make_df(
        spark,
        PAIR_HISTORY,
        [poll(60 * step, n) for n in range(ROW_COUNT // 3) for step in range(3)],
    )
    rows_per_task = ROW_COUNT // (3 * spark.sparkContext.defaultParallelism)
    with mock.patch("poolscope.operators.slicing.ROWS_PER_TASK", rows_per_task):
        assert plan(analyse(history, [2], horizon=None)).count("Exchange") == 1
        stored_metrics = backfill_metrics(history, str(tmp_path), [2])
    file_row_counts = [
        row_count
        for _, row_count in stored_metrics.groupBy(input_file_name()).count().collect()
    ]
    assert (
        sum(file_row_counts) == ROW_COUNT // 3 * 2
        and max(file_row_counts) <= rows_per_task
    )


@pytest.mark.usefixtures("any_slicing")
def test_metrics_are_not_projected_again_after_window_step(spark, plan):
    history = make_df(
        spark, PAIR_HISTORY, [poll(60 * step, fees=step**2) for step in range(6)]
    )
    analysis = analyse(history, [2], horizon=None)
    assert all(
        "MapInArrow" in line
        for line in plan(analysis).splitlines()
        if "fees_2m_avg" in line
    )
    assert collect_sorted_tuples(analysis, "fee_volume", "fees_2m_avg") == [
        (1, None),
        (3, 4),
        (5, 8),
        (7, 12),
        (9, 16),
    ]


@pytest.mark.parametrize("chosen", [None, "2"])
def test_backfill_uses_concurrent_writers_and_restores_session_config(
    spark, tmp_path, chosen
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    write_parquet = files.write_parquet
    writer_limits = []

    def write_spy(*args):
        writer_limits.append(spark.conf.get(config_key))
        write_parquet(*args)

    history = make_df(
        spark, PAIR_HISTORY, [poll(DAY * day, trades=day) for day in range(41)]
    )
    with (
        settings(spark, {config_key: chosen} if chosen else {}),
        mock.patch.object(files, "write_parquet", write_spy),
    ):
        stored_metrics = backfill_metrics(history, str(tmp_path), [2])
        assert spark.conf.get(config_key, None) == chosen
    assert writer_limits == [chosen or "32"]
    assert collect_sorted_tuples(stored_metrics, "day", "trade_volume") == [
        (epoch_date(START_EPOCH_SECONDS + DAY * day), 1) for day in range(1, 41)
    ]


def test_archiving_during_load_does_not_reparse_or_reshuffle_pages(
    spark, tmp_path, plan
):
    archive = Archive(spark, str(tmp_path / "archive"))
    with (
        settings(spark, NO_BROADCAST_SETTINGS),
        mock.patch(
            "poolscope.sources.records.with_document", wraps=with_document
        ) as parse_spy,
        mock.patch.object(Archive, "append", wraps=archive.append) as append_spy,
    ):
        refresh(
            Store(spark, str(tmp_path)),
            make_df(spark, LISTING_PAGES, THREE_POLLS),
            archive,
        )
        assert "Exchange hashpartitioning" not in plan(*append_spy.call_args.args)
    assert parse_spy.call_count == 1 and archive.entries().count() == 6


def test_address_join_does_not_shuffle_analysis(spark, tmp_path, plan):
    for table, rows in (
        (TOKENS, []),
        (PAIRS, []),
        (PAIR_HISTORY, []),
        (LISTING_PAGES, THREE_POLLS),
    ):
        files.write_parquet(
            make_df(spark, table, rows), get_table_path(str(tmp_path), table)
        )
    with settings(spark, NO_BROADCAST_SETTINGS):
        analysis = refresh_and_analyse(spark, str(tmp_path))
        assert "Exchange hashpartitioning" not in plan(analysis)
    assert collect_sorted_tuples(analysis, "pair_address", "trade_volume") == [
        ("ab", 0),
        ("ab", 7.5),
    ]


def test_delisted_pairs_do_not_force_analysis_shuffle(spark, tmp_path, plan):
    delisted_pairs = [make_pair(pair_id, 1, 2) for pair_id in range(1, 50)]
    for table, rows in (
        (TOKENS, []),
        (PAIRS, delisted_pairs),
        (PAIR_HISTORY, []),
        (LISTING_PAGES, THREE_POLLS),
    ):
        files.write_parquet(
            make_df(spark, table, rows), get_table_path(str(tmp_path), table)
        )
    with (
        settings(spark, NO_BROADCAST_SETTINGS),
        mock.patch("poolscope.operators.joins.MAX_BROADCAST_BYTES", 200),
    ):
        analysis = refresh_and_analyse(spark, str(tmp_path))
        assert "Exchange hashpartitioning" not in plan(analysis)
    assert collect_sorted_tuples(analysis, "pair_address", "trade_volume") == [
        ("ab", 0),
        ("ab", 7.5),
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_history_view_uses_hash_join_without_sorting(spark, plan, limit, join):
    tokens = make_df(spark, TOKENS, [(1, "a", "A"), (2, "b", None)])
    pairs = make_df(spark, PAIRS, [make_pair(1, 1, 2)])
    with (
        settings(spark, NO_BROADCAST_SETTINGS),
        mock.patch("poolscope.operators.joins.MAX_BROADCAST_BYTES", limit),
    ):
        view = build_history_view(
            tokens,
            pairs,
            make_df(spark, PAIR_HISTORY, [poll(0), poll(0), poll(0, pair_id=2)]),
        )
        plan_text = plan(view)
    assert join in plan_text and "Sort" not in plan_text
    assert (
        collect_sorted_tuples(view, "pair_address", "symbol_x", "symbol_y")
        == [("pool1", "A", None)] * 2
    )


def test_store_view_uses_shuffled_hash_join_for_pairs(spark, loaded_store, plan):
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert "ShuffledHashJoin [pair_id" in plan(loaded_store.view())


def test_views_do_not_sort_pairs_in_skewed_token_join(spark, loaded_store, plan):
    tokens = make_df(spark, TOKENS, [(1, "a", "A"), (2, "b", "B")])
    pairs = make_df(spark, PAIRS, [make_pair(n, n, 2) for n in (1, 2, 3)])
    history = make_df(spark, PAIR_HISTORY, [poll(0, n) for n in (1, 2, 3)])
    with (
        settings(spark, NO_BROADCAST_SETTINGS),
        mock.patch("poolscope.sources.store.stage", wraps=stage) as stage_spy,
    ):
        view = build_history_view(tokens, pairs, history)
        assert "Sort" not in plan(stage_spy.call_args.args[0]) + plan(
            loaded_store.view()
        )
    assert collect_sorted_tuples(view, "pair_address", "symbol_x", "symbol_y") == [
        ("pool1", "A", "B"),
        ("pool2", "B", "B"),
    ]


def test_risk_profile_with_hot_pair_does_not_reshuffle_other_pairs(spark, plan):
    rows = [
        poll(60 * step, pair_id=int(step >= 290), price=2 - step % 2)
        for step in range(300)
    ]
    with settings(spark, {MIN_HOT_ROWS_SETTING: "50"}):
        profile = compute_risk_profile(make_df(spark, PAIR_HISTORY, rows))
    plan_above_union, union_node, _ = plan(profile).partition("Union")
    assert union_node and "Exchange" not in plan_above_union
    assert collect_sorted_tuples(
        profile, "pair_id", "return_count", "price_drawdown"
    ) == [(0, 289, 0.5), (1, 9, 0.5)]


def test_risk_profile_stages_hot_pair_with_zstd_compression(spark):
    history = make_df(
        spark,
        PAIR_HISTORY,
        [poll(60 * step, price=2 - step % 2) for step in range(100)],
    )
    with settings(spark, {MIN_HOT_ROWS_SETTING: "50"}):
        profile = compute_risk_profile(history)
    staged_files = [file for file in profile.inputFiles() if "hot-rows" in file]
    assert staged_files and all(file.endswith(".zstd.parquet") for file in staged_files)
    assert collect_sorted_tuples(profile, "return_count", "price_drawdown") == [
        (99, 0.5)
    ]


def test_daily_token_totals_find_first_and_last_values_without_sorting_history(
    spark, plan
):
    rows = [
        poll(60, liquidity=7, trades=9, fees=None, snapshot_id=-1),
        poll(60, liquidity=8, trades=5, fees=4, snapshot_id=-(2**63)),
        poll(0, trades=1, fees=1, snapshot_id=2**63 - 1),
    ]
    tokens = make_df(spark, TOKENS, [(1, "a", "A")])
    pairs = make_df(spark, PAIRS, [make_pair(1, 1, 1)])
    daily_totals = aggregate_by_token_day(
        tokens, pairs, make_df(spark, PAIR_HISTORY, rows * 2)
    )
    assert "SortAggregate(key=[pair_id" not in plan(daily_totals)
    assert collect_sorted_tuples(
        daily_totals, "pools", "liquidity", "trade_volume", "fee_volume"
    ) == [(1, 7, 8, 3)]


def test_daily_token_totals_aggregate_only_required_values_per_pair_and_day(
    spark, plan
):
    tokens = make_df(spark, TOKENS, [(1, "a", "A")])
    pairs = make_df(spark, PAIRS, [make_pair(1, 1, 1)])
    plan_text = plan(
        aggregate_by_token_day(
            tokens, pairs, make_df(spark, PAIR_HISTORY, [poll(0), poll(60)])
        )
    )
    [aggregate_node] = [
        line
        for line in plan_text.splitlines()
        if "keys=[pair_id" in line and "partial_" in line
    ]
    assert aggregate_node.count("partial_") == 5 and "price" not in aggregate_node


def test_compaction_shuffles_history_once(spark, plan):
    assert (
        plan(compact_rows(make_df(spark, PAIR_HISTORY, [poll(0), poll(1)]))).count(
            "Exchange"
        )
        == 1
    )


def test_constraint_check_for_small_insert_uses_broadcast_join(spark, plan):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in plan(
            find_insert_violations(
                spark.range(3), spark.range(ROW_COUNT), ["id"], ["id"], {}
            )
        )


def test_fee_reconciliation_filters_readings_before_asof_join(spark):
    history = make_df(
        spark,
        PAIR_HISTORY,
        [poll(600 * step, n) for step in range(-50, 50) for n in (1, 2)],
    )
    listing_records = make_df(
        spark, LISTING_RECORDS, [make_listing_row(1, START_EPOCH_SECONDS)]
    )
    pairs = make_df(spark, PAIRS, [make_pair(1, 1, 2)])
    with mock.patch.object(
        records, "latest_reading", wraps=records.latest_reading
    ) as asof_join_spy:
        records.reconcile_fees(listing_records, pairs, history)
    assert collect_sorted_tuples(
        asof_join_spy.call_args.args[1], "pair_id", "snapshot_id"
    ) == [(1, 600 * step) for step in range(-7, 1)]


def test_pool_ranking_does_not_compute_rolling_metrics(spark, plan):
    history = make_df(spark, PAIR_HISTORY, [poll(0), poll(60)])
    pairs = make_df(spark, PAIRS, [make_pair(1, 1, 2)])
    with mock.patch.object(
        rankings, "number_rows", wraps=number_rows
    ) as number_rows_spy:
        rankings.pool_ranking(history, pairs)
    assert "MapInArrow" not in plan(number_rows_spy.call_args.args[0])


def test_token_counts_use_partial_aggregation_without_coalesce(spark, plan):
    with mock.patch.object(sketches, "stage", wraps=stage) as stage_spy:
        sketches.find_frequent_tokens(
            make_df(
                spark, LISTING_RECORDS, [make_listing_row(1, START_EPOCH_SECONDS)] * 2
            )
        )
    plan_text = plan(stage_spy.call_args.args[0])
    assert "partial_count" in plan_text and "Coalesce" not in plan_text


def test_read_table_does_not_modify_session_config(spark, tmp_path):
    session = spark.newSession()
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    session.conf.unset(config_key)
    read_table(session, Store(session, str(tmp_path)).create().folder, PAIR_HISTORY)
    assert session.conf.get(config_key, None) is None


def test_global_row_numbering_is_distributed_across_partitions(spark):
    with settings(spark, {MIN_HOT_ROWS_SETTING: "2000"}):
        assert (
            measure_max_partition_share(
                number_rows(spark.range(ROW_COUNT), [], ["-id"], "number")
            )
            < 0.3
        )


def test_hot_key_triggers_skew_join_when_joined_to_its_own_aggregate(spark, plan):
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    with settings(spark, skew_join_config):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == ROW_COUNT
        assert "skew=true" in plan(joined_df)


def test_top_rows_are_limited_before_the_shuffle(spark, plan):
    top_df = top_per_key(
        spark.range(ROW_COUNT).selectExpr("id % 2 AS key", "id"),
        ["key"],
        ["id"],
        61,
        "place",
    )
    assert "61, Partial" in plan(top_df).partition("Exchange")[2]


def test_analysis_shuffles_once_and_pushes_down_horizon_filter(spark, data_root, plan):
    history = read_table(spark, f"{data_root}/sf0.001", PAIR_HISTORY)
    full_history_plan = plan(analyse(history, horizon=None))
    assert (
        full_history_plan.count("Exchange"),
        full_history_plan.count("Sort ["),
        full_history_plan.count("MapInArrow"),
    ) == (1, 1, 1)
    assert "GreaterThanOrEqual(created_at" in plan(analyse(history))


def test_old_partitions_are_not_read_when_hour_before_horizon_has_all_counters(
    spark, tmp_path
):
    rows = [
        poll(-9 * DAY, fees=1),
        poll(-60, fees=3),
        poll(0, fees=None),
        poll(DAY, fees=5),
    ]
    history = make_df(spark, PAIR_HISTORY, rows).withColumn(
        "day", utc_day("created_at")
    )
    files.write_parquet(history, str(tmp_path / "history"), ["day"])
    guarded_fees = expr(
        "if(day < '2023-12-31', raise_error('read an old day'), cumulative_fee_volume)"
    )
    stored_history = spark.read.parquet(str(tmp_path / "history")).withColumn(
        "cumulative_fee_volume", guarded_fees
    )
    assert collect_sorted_tuples(analyse(stored_history, [2]), "fee_volume") == [(2,)]


def test_reports_prune_unused_columns(spark, data_root, plan):
    assert "liquidity" not in plan(history_gaps(spark, f"{data_root}/sf0.001"))


def test_each_page_is_parsed_once_even_with_a_filter(spark, data_root, plan):
    parsed_pages = parse_pages(
        read_table(spark, f"{data_root}/sf0.001", LISTING_PAGES), LOAD_COLUMNS
    )
    plan_text = plan(filter_active_records(explode_records(parsed_pages, PAGE_KEY)))
    assert (plan_text.count("parseJson"), plan_text.count("$.pairs")) == (1, 1)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "anything")


def test_temporary_scratch_deletes_only_files_created_in_its_context(spark):
    retained_df = stage(spark.range(3), "kept")
    with temporary_scratch(spark):
        [temp_file, *_] = stage(spark.range(3), "temporary").inputFiles()
        assert files.glob(spark, temp_file)
    assert not files.glob(spark, temp_file)
    assert retained_df.count() == 3
