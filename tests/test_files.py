"""Tests for CSV ingestion, CSV export and versioned tables."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from roadtally.plans.archive import append_and_read_affected_days, open_daily_journal
from roadtally.settings import tuned
from roadtally.sources import deliveries, folders
from roadtally.sources.versioned import TOMBSTONE_COLUMN, KeyedTable
from tests.support import (
    assert_dataframes_equal,
    timestamp_at,
    create_df,
    hour,
    hours,
    collect_sorted_rows,
)

CSV_LINES = [
    f"None,28{i},0,0,40,Clouds,grey,2024-01-01 0{i // 2}:00:00,{i // 2}"
    for i in range(6)
]


def write_input_files(input_dir: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        content = "\n".join(lines).encode()
        (input_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return str(input_dir)


def get_input_partitions(df):
    return {"/".join(path.split("/")[-3:-1]) for path in df.inputFiles()}


def changes(spark, **values):
    rows = [
        {"key": key, "value": value, TOMBSTONE_COLUMN: value is None}
        for key, value in values.items()
    ]
    return create_df(spark, rows, f"key string, value int, {TOMBSTONE_COLUMN} boolean")


def test_upserts_and_deletes_are_preserved_across_compaction(spark, out):
    table = KeyedTable(spark, out, ["key"], compact_every=3)
    for batch in (
        {"a": 1, "b": 1, "c": 1},
        {"a": 2, "b": None},
        {"d": 3},
        {"b": 4, "c": None},
    ):
        table.upsert(changes(spark, **batch))
    assert get_input_partitions(table.read()) == {
        "compacted=2/part=all",
        "version=3/part=all",
    }
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 4), ("d", 3)]


def test_compacts_only_frequently_updated_partitions(spark, out):
    table = KeyedTable(spark, out, ["key"], F.col("key"), compact_every=2)
    for batch in ({"a": 1, "b": 1, "c": 1}, {"a": 2, "c": None}):
        table.upsert(changes(spark, **batch))
    assert get_input_partitions(table.read()) == {
        "compacted=1/part=a",
        "version=0/part=b",
    }
    assert (
        collect_sorted_rows(table.read(["a", "c"])) == [("a", 2)]
        and table.changes.read().count() == 5
    )


def test_batch_reads_only_affected_month_partitions(spark, out):
    def create_days_df(*days):
        rows = [{"station_id": 1, "day": timestamp_at(24 * day).date()} for day in days]
        return create_df(spark, rows, "station_id bigint, day date")

    journal = open_daily_journal(spark, out)
    append_and_read_affected_days(journal, create_days_df(*range(400)), 0)
    affected_df = append_and_read_affected_days(journal, create_days_df(3, 370), 1)
    assert get_input_partitions(affected_df) == {
        f"version={n}/part={year}-01" for n in (0, 1) for year in (2024, 2025)
    }
    assert_dataframes_equal(affected_df, create_days_df(3, 3, 370, 370))


def test_uncommitted_versions_are_ignored_and_committed_versions_are_immutable(
    spark, out
):
    table = KeyedTable(spark, out, ["key"])
    table.upsert(changes(spark, a=1), version=0)
    changes(spark, a=2, b=2).write.parquet(f"{out}/changes/version=1")
    table.upsert(changes(spark, a=9), version=0)
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(changes(spark, a=3))
    assert collect_sorted_rows(table.read()) == [("a", 3)]


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = folders.new_temp_path(spark, "job")
    second_path = folders.new_temp_path(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_job_config_is_reverted_and_never_overrides_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with tuned(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None
