import json
from pathlib import Path

import pytest
from roadtally.operators import cleaning
from roadtally.plans import archive
from roadtally.sources.versioned import KeyedTable
from tests.awkward_tables import make_edge_case_reports
from tests.support import (
    assert_dataframes_equal,
    timestamp_at,
    create_feed_df,
    hour,
    hours,
    make_feed_row,
    collect_sorted_rows,
)


def test_aggregates_reports_by_hour_and_propagates_holiday_to_whole_day(spark):
    raw_df = create_feed_df(
        spark,
        make_feed_row(timestamp_at(0), 40.5, temp=100.0, rain_1h=-2.0),
        *[
            make_feed_row(
                timestamp_at(5),
                41.5,
                holiday=" Harvest Day",
                temp=274.15,
                weather_main="Snow",
            )
        ]
        * 3,
        make_feed_row("2024-1-1 5:0:0", 41.5, temp=278.15, weather_main="Fog\xa0"),
        make_feed_row(timestamp_at(24), weather_main="nan"),
    )
    columns = (
        "date_time",
        "holiday_name",
        "temp_celsius",
        "rain_1h",
        "weather_main",
        "traffic_volume",
    )
    assert collect_sorted_rows(cleaning.clean(raw_df), *columns) == [
        (timestamp_at(0), "Harvest Day", None, None, "Clouds", 40),
        (timestamp_at(5), "Harvest Day", pytest.approx(3.0), 0.0, "Fog|Snow", 42),
        (timestamp_at(24), "None", pytest.approx(10.0), 0.0, "Unknown", 100),
    ]


def test_merge_is_idempotent_and_rewrites_only_affected_days(spark, out):
    existing_df = hours(
        spark,
        hour(timestamp_at(0), 1),
        hour(timestamp_at(1), 2),
        hour(timestamp_at(2), 3),
        hour(timestamp_at(99), 4, holiday_name=None),
    )
    raw_df = create_feed_df(
        spark,
        make_feed_row(timestamp_at(1), 20.0),
        make_feed_row(timestamp_at(2), 5.0),
        make_feed_row(timestamp_at(2), 6.0),
        make_feed_row(timestamp_at(3), 30.0, holiday="Fair"),
    )

    first_merge_df = archive.merge_into_archive(raw_df, existing_df, out)
    assert collect_sorted_rows(
        first_merge_df, "date_time", "traffic_volume", "holiday_name", "action"
    ) == [
        (timestamp_at(0), 1, "Fair", "kept"),
        (timestamp_at(1), 20, "Fair", "updated"),
        (timestamp_at(2), 3, "Fair", "kept"),
        (timestamp_at(3), 30, "Fair", "inserted"),
        (timestamp_at(99), 4, "None", "kept"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine"), "date_time"
    ) == [(timestamp_at(2),)]

    assert_dataframes_equal(
        archive.merge_into_archive(raw_df, existing_df, out).drop("action"),
        first_merge_df.drop("action"),
    )
    assert spark.read.parquet(f"{out}/archive/changes/version=1").count() == 4


def test_yearly_loads_resume_after_interruption_and_skip_already_loaded_rows(
    spark, out, monkeypatch
):
    raw_df = create_feed_df(spark, *make_edge_case_reports())
    original_upsert = KeyedTable.upsert

    def fail_on_second_load_record(table, df, version=None):
        if "load_year" in df.columns and table.exists():
            raise InterruptedError
        return original_upsert(table, df, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_second_load_record)
        archive.load_by_year(raw_df, out)

    load_stats_df = archive.load_by_year(raw_df, out).filter("station_id = 1")
    assert collect_sorted_rows(
        load_stats_df, "load_year", "hours_added", "hours_withdrawn", "hours_total"
    ) == [
        (2024, 8, 0, 8),
        (2025, 1, 1, 8),
    ]
    hours_table = archive.IncrementalHoursTable(spark, out)
    assert hours_table.reports.next_version() == 3

    hours_table.load(raw_df, version=3, load_id=2026)
    assert_dataframes_equal(hours_table.read(), cleaning.clean(raw_df))
    assert_dataframes_equal(
        hours_table.quarantine.read(),
        cleaning.find_conflicting_timestamps(
            cleaning.deduplicate_and_aggregate(raw_df)
        ),
    )
