"""Tests that tasks and batches grow in number rather than size as the feed grows, and that shuffles are limited."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from roadtally.queries import preparation, preparation_sql
from roadtally.schemas import FEED_SCHEMA, HOUR_SCHEMA
from roadtally.settings import tuned
from tests.awkward_tables import make_edge_case_hours, make_edge_case_reports
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    timestamp_at,
    make_feed_row,
)


@pytest.fixture
def tables(tmp_path):
    append_parquet_file(
        tmp_path / "raw_observations.parquet", make_edge_case_reports(), FEED_SCHEMA
    )
    append_parquet_file(
        tmp_path / "station_hours.parquet", make_edge_case_hours(), HOUR_SCHEMA
    )
    return str(tmp_path)


@pytest.fixture
def plans_written_to(monkeypatch, capsys):
    """Capture the physical plans of Parquet writes and return a function that looks them up by path substring."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        writer._df.explain()
        plans[path] = capsys.readouterr().out
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda substring: [plan for path, plan in plans.items() if substring in path]


def test_deduplication_task_count_scales_with_feed_size(spark, tmp_path):
    sc = spark.sparkContext
    num_files = 12 * spark.sparkContext.defaultParallelism
    for i in range(num_files):
        append_parquet_file(
            tmp_path / "raw_observations.parquet",
            [make_feed_row(timestamp_at(i % 5))],
            FEED_SCHEMA,
        )
    sc.setLocalProperty("spark.jobGroup.id", "repeats")
    try:
        counts_df = preparation.exact_dedup(spark, str(tmp_path))
        assert_matches_sql(counts_df, preparation_sql.DELIVERY_COUNTS, tmp_path)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("repeats")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    # Spark counts even the smallest file as 4 MB (the file open cost).
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= num_files / 4
    )


def test_merge_avoids_partial_median_aggregation_and_rebalance(
    spark, tables, plans_written_to
):
    assert_matches_sql(
        preparation.merge_hourly_archive(spark, tables),
        preparation_sql.MERGED_ARCHIVE,
        tables,
    )
    (plan,) = plans_written_to("/archive/changes/")
    assert not re.search("REBALANCE|partial_(median|percentile)", plan)


def test_incremental_loads_shuffle_once_after_union(spark, tables, plans_written_to):
    assert_matches_sql(
        preparation.incremental_clean(spark, tables),
        preparation_sql.YEARLY_LOAD_EFFECTS,
        tables,
    )
    _, *incremental_plans = plans_written_to("/hours/changes/")
    assert incremental_plans and all(
        plan.partition("Union")[0].count("Exchange") == 1 for plan in incremental_plans
    )


@pytest.mark.parametrize(
    ("broadcast_days", "join"), [(1, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_load_shuffles_new_reports_once_and_broadcasts_late_days_within_threshold(
    spark, tmp_path, plans_written_to, monkeypatch, broadcast_days, join
):
    monkeypatch.setattr("roadtally.plans.archive._MAX_BROADCAST_DAYS", broadcast_days)
    on_time_rows = [
        make_feed_row(timestamp_at(i), received_at=timestamp_at(i)) for i in (0, 1, 30)
    ]
    late_rows = [
        make_feed_row(timestamp_at(i), 7.0, received_at=timestamp_at(9000))
        for i in (1, 2, 9000)
    ]
    append_parquet_file(
        tmp_path / "raw_observations.parquet", on_time_rows + late_rows * 2, FEED_SCHEMA
    )
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        load_effects_df = preparation.incremental_clean(spark, str(tmp_path))
    assert_matches_sql(load_effects_df, preparation_sql.YEARLY_LOAD_EFFECTS, tmp_path)
    assert [plan.count("Exchange") for plan in plans_written_to("/reports/")] == [1, 1]
    assert join in plans_written_to("/hours/changes/")[1]
