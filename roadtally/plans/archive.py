"""Incremental loads and upserts of new reports into the cleaned hourly table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.functions.text import NO_HOLIDAY
from roadtally.operators import cleaning
from roadtally.operators.skew import skew_join
from roadtally.schemas import HOUR_COLUMNS, HOUR_KEY
from roadtally.settings import tuned
from roadtally.sources.tables import cached, write_table
from roadtally.sources.versioned import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    PartitionedJournal,
    month_partition,
)

_STATION_DAY_KEY = ["station_id", "day"]

# Roughly 200 MB as a broadcast hash table.
_MAX_BROADCAST_DAYS = 2_000_000


def merge_into_archive(
    raw: DataFrame, initial_hours: DataFrame, output_dir: str
) -> DataFrame:
    """Clean ``raw`` and upsert it into the archive in ``output_dir``; return the archive with each row's ``action``.

    The first merge seeds the archive from ``initial_hours``. Later merges rewrite only the affected days.
    """
    spark = raw.sparkSession
    archive = KeyedTable(
        spark,
        f"{output_dir}/archive",
        HOUR_KEY,
        month_partition("date_time"),
        clustered=True,
    )
    version = archive.next_version()
    day = F.to_date("date_time")
    reports = cleaning.get_valid_reports(raw).repartition(*_STATION_DAY_KEY)
    with tuned(spark), cached(cleaning.aggregate_valid_reports(reports)) as aggregated:
        existing = initial_hours
        if archive.exists():
            months = [
                month
                for (month,) in aggregated.select(month_partition("date_time"))
                .distinct()
                .collect()
            ]
            affected_days = aggregated.select(*_STATION_DAY_KEY)
            existing = archive.read(
                months,
                lambda df: df.withColumn("day", day).join(
                    affected_days, _STATION_DAY_KEY, "semi"
                ),
            )
        merged = cleaning.upsert_hours(
            existing, cleaning.build_cleaned_hours(aggregated)
        )
        write_table(
            cleaning.find_conflicting_timestamps(aggregated),
            f"{output_dir}/quarantine/merge_number={version}",
        )
        archive.upsert(merged.withColumn("merge_number", F.lit(version)), version)
    action = F.when(F.col("merge_number") == version, F.col("action")).otherwise("kept")
    return archive.read().select(*HOUR_COLUMNS, action.alias("action"))


def open_daily_journal(
    spark: SparkSession, path: str, clustered: bool = False
) -> PartitionedJournal:
    """Open a journal for rows with a ``day`` column, partitioned by month and sorted by day and station."""
    return PartitionedJournal(
        spark, path, month_partition("day"), ["day", "station_id"], clustered=clustered
    )


def append_and_read_affected_days(
    journal: PartitionedJournal, rows: DataFrame, version: int
) -> DataFrame:
    """Append ``rows`` to a daily journal and return them with all existing rows for the same station-days.

    Reads are pruned to the affected month partitions, and the day filter is pushed down to the file scan.
    """
    new_rows = journal.append(rows, version)
    if version == 0:
        return new_rows
    months = set(journal.partitions_of(version)).intersection(
        journal.partitions(version - 1)
    )
    affected_days = (
        new_rows.filter(month_partition("day").isin(months))
        .select(*_STATION_DAY_KEY)
        .distinct()
    )
    stations_per_day = dict(affected_days.groupBy("day").count().collect())
    existing = (
        journal.recall(months, version - 1)
        .filter(F.col("day").isin(list(stations_per_day)))
        .drop("version")
    )
    # Late-arriving rows affect most days, but few stations per day. Broadcast to avoid shuffling most of the journal.
    if sum(stations_per_day.values()) <= _MAX_BROADCAST_DAYS:
        return new_rows.unionByName(
            existing.join(F.broadcast(affected_days), _STATION_DAY_KEY, "semi")
        )
    return new_rows.unionByName(
        skew_join(existing, affected_days, _STATION_DAY_KEY, "semi")
    )


class IncrementalHoursTable:
    """Incrementally maintained table of cleaned hours, equivalent to a full refresh from all loaded reports.

    Medians and conflicts cannot be updated from cleaned rows alone, so the valid reports are kept in a
    journal. Each load reprocesses only the affected station-days.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.reports = open_daily_journal(spark, f"{folder}/reports", clustered=True)
        self.hours = KeyedTable(
            spark,
            f"{folder}/hours",
            HOUR_KEY,
            month_partition("date_time"),
            clustered=True,
        )
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", HOUR_KEY)

    def load(self, raw: DataFrame, version: int, load_id: int) -> None:
        """Ingest raw rows. Retrying with the same ``version`` resumes an interrupted load."""
        reports = append_and_read_affected_days(
            self.reports, cleaning.get_valid_reports_by_day(raw), version
        )
        aggregated = cleaning.aggregate_valid_reports(
            cleaning.repartition_by_station_day(reports).distinct()
        )
        changes = cleaning.build_hours_with_conflicts(aggregated).withColumnRenamed(
            "is_conflict", TOMBSTONE_COLUMN
        )
        upserted = self.hours.upsert(
            changes.withColumn("load_id", F.lit(load_id)), version
        )
        self.quarantine.upsert(cleaning.find_conflicting_timestamps(upserted), version)

    def load_next(self, raw: DataFrame, load_id: int) -> None:
        """Ingest raw rows as a new version, first completing any interrupted version."""
        for version in range(
            self.quarantine.next_version(), self.reports.next_version() + 1
        ):
            self.load(raw, version, load_id)

    def read(self) -> DataFrame:
        return self.hours.read().select(*HOUR_COLUMNS)


def load_by_year(raw: DataFrame, output_dir: str) -> DataFrame:
    """Load the feed in yearly batches by ``received_at``, and return statistics per load and station.

    A load is recorded once it completes. A rerun skips the years whose recorded row count still matches.
    """
    spark = raw.sparkSession
    year = F.year("received_at")
    hours_table = IncrementalHoursTable(spark, output_dir)
    loads = KeyedTable(spark, f"{output_dir}/loads", ["load_year", "station_id"])

    def collect_yearly_counts(counts: DataFrame) -> set[tuple[int, int]]:
        return set(
            map(tuple, counts.groupBy("load_year").sum("rows_received").collect())
        )

    received_counts = raw.groupBy(year.alias("load_year"), "station_id").agg(
        F.count("*").alias("rows_received")
    )
    with tuned(spark), cached(received_counts):
        completed_loads = (
            collect_yearly_counts(loads.read()) if loads.exists() else set()
        )
        for load_year, _ in sorted(
            collect_yearly_counts(received_counts) - completed_loads
        ):
            start, end = (
                F.lit(f"{y:04d}-01-01").cast("timestamp_ntz")
                for y in (load_year, load_year + 1)
            )
            batch = raw.filter(
                (F.col("received_at") >= start) & (F.col("received_at") < end)
            )
            hours_table.load_next(batch, load_year)
            loads.upsert(received_counts.filter(F.col("load_year") == load_year))
    return _compute_load_stats(loads.read(), hours_table.hours.changes.read())


def _compute_load_stats(loads: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute deltas and running totals. Loads write whole days, so each day is diffed against its previous version."""
    version_window = Window.partitionBy(*_STATION_DAY_KEY).orderBy("version")

    def null_if_deleted(value: Column) -> Column:
        return F.when(~F.col(TOMBSTONE_COLUMN), value)

    def compute_delta(name: str) -> Column:
        return (F.col(name) - F.lag(name, default=0).over(version_window)).alias(name)

    time_of_day = F.col("date_time") - F.to_date("date_time").cast("timestamp_ntz")
    daily_stats = changes.groupBy(
        "station_id", F.to_date("date_time").alias("day"), "version", "load_id"
    ).agg(
        F.collect_list(null_if_deleted(time_of_day)).alias("times"),
        F.count_if(null_if_deleted(F.col("holiday_name") != NO_HOLIDAY)).alias(
            "holidays"
        ),
        F.sum(F.coalesce(null_if_deleted(F.col("traffic_volume")), F.lit(0))).alias(
            "volume"
        ),
    )
    load_deltas = (
        daily_stats.withColumn(
            "earlier_times", F.coalesce(F.lag("times").over(version_window), F.array())
        )
        .select(
            F.col("load_id").alias("load_year"),
            "station_id",
            F.size(F.array_except("times", "earlier_times")).alias("hours_added"),
            F.size(F.array_except("earlier_times", "times")).alias("hours_withdrawn"),
            compute_delta("holidays"),
            compute_delta("volume"),
        )
        .groupBy("load_year", "station_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("hours_added", "hours_withdrawn", "holidays", "volume")
            )
        )
    )
    cumulative_window = Window.partitionBy("station_id").orderBy("load_year")
    return (
        loads.join(load_deltas, ["load_year", "station_id"], "left")
        .fillna(0)
        .select(
            *loads.columns,
            "hours_added",
            "hours_withdrawn",
            F.sum(F.col("hours_added") - F.col("hours_withdrawn"))
            .over(cumulative_window)
            .alias("hours_total"),
            F.sum("holidays").over(cumulative_window).alias("holiday_hours"),
            F.sum("volume").over(cumulative_window).alias("volume_total"),
        )
    )
