"""Clean raw weather reports into one validated row per station and timestamp.

Cleaning has three steps, and each aggregates before it shuffles:

1. ``deduplicate_reports`` removes duplicate deliveries.
2. ``aggregate_by_timestamp`` aggregates the reports for each timestamp and accounts for every input row.
3. ``build_cleaned_hours`` drops conflicting timestamps and propagates holidays to every hour of their date.

Jobs with downstream per-day processing use ``aggregate_valid_reports`` as the second step, so that later stages
reuse a single shuffle. Jobs that need both the cleaned hours and audit counts use ``aggregate_with_audit``.
Both variants sort the deduplicated reports instead of pre-aggregating them.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.errors import require_columns
from roadtally.functions import clock, readings, text
from roadtally.functions.readings import READING_BOUNDS
from roadtally.schemas import (
    HOUR_COLUMNS,
    HOUR_KEY,
    SOURCE_COLUMNS,
    SOURCE_NUMERIC_COLUMNS,
)

REPORT_COLUMNS = ("station_id", *SOURCE_COLUMNS)
WEATHER_LABELS = ("weather_main", "weather_description")
AGGREGATED_COLUMNS = ("holiday_name", *READING_BOUNDS, *WEATHER_LABELS)

# Optional column with the original text of unparseable numbers. When present, it is part of the deduplication key.
UNPARSEABLE_COLUMN = "unreadable_numbers"

# Target partition size, allowing for the repeated sorts in a task that cleans and writes whole days.
_ROWS_PER_TASK = 400_000


def with_missing_as_null(raw: DataFrame) -> DataFrame:
    """Check that the source columns exist and replace NaN with null, so missing values have one representation."""
    require_columns(raw, REPORT_COLUMNS, "Cleaning")
    return raw.withColumns(
        {name: readings.nan_to_null(name) for name in SOURCE_NUMERIC_COLUMNS}
    )


def with_validity_flags(reports: DataFrame) -> DataFrame:
    """Add the parsed ``observed_at`` and the flags ``bad_time``, ``bad_volume`` and ``usable``."""
    invalid_time = F.isnull("observed_at")
    invalid_volume = ~readings.is_valid_volume()
    return reports.withColumn(
        "observed_at", clock.parse_reported_time(F.col("date_time"))
    ).withColumns(
        {
            "bad_time": invalid_time,
            "bad_volume": invalid_volume,
            "usable": ~(invalid_time | invalid_volume),
        }
    )


def deduplicate_reports(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per distinct report, with its occurrence count in ``copies`` and any extra aggregates."""
    dedup_key = (
        [*REPORT_COLUMNS, UNPARSEABLE_COLUMN]
        if UNPARSEABLE_COLUMN in raw.columns
        else REPORT_COLUMNS
    )
    return (
        with_missing_as_null(raw)
        .groupBy(*dedup_key)
        .agg(F.count("*").alias("copies"), *extra_aggs)
    )


def delivery_counts(raw: DataFrame) -> DataFrame:
    """Return each distinct report with its delivery count and its first and last received times."""
    return deduplicate_reports(
        raw,
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def aggregate_by_timestamp(reports: DataFrame, audit: bool = False) -> DataFrame:
    """Aggregate deduplicated reports to one row per station and timestamp; ``audit`` adds data quality counters.

    A station's invalid reports are counted in one row with a null ``date_time``. The median buffers hold a
    count per distinct reading, so they do not grow just because a station reports very often.
    """
    counters = _audit_counters() if audit else []
    return (
        _prepare_for_aggregation(reports)
        .groupBy(*HOUR_KEY)
        .agg(*_timestamp_aggregates(), *counters)
    )


def aggregate_with_audit(reports: DataFrame) -> DataFrame:
    """Aggregate reports by station and timestamp using a window, including the audit counters.

    This avoids partial median buffers, which cost far more to shuffle than the reports. Each invalid report
    keeps its own row, so a station's invalid reports never have to be shuffled to a single task.
    """
    prepared = _prepare_for_aggregation(
        reports.withColumn("report_hash", F.xxhash64(*SOURCE_COLUMNS))
    )
    prepared = prepared.withColumn(
        "report_hash", F.when(~F.col("usable"), F.col("report_hash"))
    )
    return _aggregate_with_window(
        prepared,
        (*HOUR_KEY, "report_hash"),
        lambda over: [*_timestamp_aggregates(over), *_audit_counters(over)],
    )


def get_valid_reports(raw: DataFrame) -> DataFrame:
    """Return the deduplicated reports that have a valid timestamp and traffic volume, with a ``day`` column."""
    valid = with_validity_flags(deduplicate_reports(raw)).filter("usable")
    return valid.select(*REPORT_COLUMNS, F.to_date("observed_at").alias("day"))


def get_valid_reports_by_day(raw: DataFrame) -> DataFrame:
    """Return the valid reports, partitioned by station and day and deduplicated in the same shuffle."""
    valid = with_validity_flags(with_missing_as_null(raw)).filter("usable")
    return repartition_by_station_day(
        valid.select(*REPORT_COLUMNS, F.to_date("observed_at").alias("day")),
        raw.count(),
    ).distinct()


def aggregate_valid_reports(reports: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_valid_reports`` by station and timestamp, keeping ``day``.

    Input already partitioned by station and day is not reshuffled. A window is used because most timestamps
    have a single report, which is smaller and cheaper to shuffle than its partial median buffers.
    """
    normalised = _strip_and_validate(reports).withColumns(_normalised_columns())
    return _aggregate_with_window(
        normalised,
        ("station_id", "day", "date_time"),
        lambda over: [*_timestamp_aggregates(over), "day"],
    )


def _aggregate_with_window(
    df: DataFrame, keys: tuple[str, ...], build_columns: Callable[[Callable], list]
) -> DataFrame:
    """Return one row per ``keys`` group. ``build_columns`` receives a function that applies the window to an aggregate."""
    ordered_window = Window.partitionBy(*keys).orderBy("traffic_volume")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_columns = build_columns(lambda aggregate: aggregate.over(group_window))
    numbered = df.select(
        *HOUR_KEY, *agg_columns, F.row_number().over(ordered_window).alias("place")
    )
    return numbered.filter("place = 1").drop("place")


def _prepare_for_aggregation(reports: DataFrame) -> DataFrame:
    columns = _normalised_columns() | _reading_quality_flags()
    return _strip_and_validate(reports).withColumns(
        {name: F.when(F.col("usable"), expr) for name, expr in columns.items()}
    )


def _reading_quality_flags() -> dict[str, Column]:
    return {
        **{f"{name}_missing": F.isnull(name) for name in READING_BOUNDS},
        **{
            f"{name}_implausible": readings.is_out_of_bounds(name)
            for name in READING_BOUNDS
        },
    }


def _audit_counters(
    over: Callable[[Column], Column] = lambda aggregate: aggregate,
) -> list[Column]:
    return [
        over(F.sum("copies")).alias("rows_received"),
        over(F.count_if("bad_time")).alias("invalid_datetime_rows"),
        over(F.count_if("bad_volume")).alias("invalid_target_rows"),
        *(over(F.count_if(name)).alias(name) for name in _reading_quality_flags()),
    ]


def _strip_and_validate(reports: DataFrame) -> DataFrame:
    return with_validity_flags(
        reports.withColumns(
            {name: text.strip(F.col(name)) for name in ("holiday", *WEATHER_LABELS)}
        )
    )


def _normalised_columns() -> dict[str, Column]:
    return {
        "date_time": F.col("observed_at"),
        "traffic_volume": F.col("traffic_volume"),
        "holiday": text.holiday_label("holiday"),
        **{name: text.weather_label(name) for name in WEATHER_LABELS},
        **{name: readings.null_if_out_of_bounds(name) for name in READING_BOUNDS},
    }


def _timestamp_aggregates(
    over: Callable[[Column], Column] = lambda aggregate: aggregate,
) -> list[Column]:
    """Return the per-timestamp aggregate expressions. ``over`` optionally applies a window to each aggregate."""
    return [
        over(F.min("holiday")).alias("holiday_name"),
        *(over(F.percentile(name, 0.5)).alias(name) for name in READING_BOUNDS),
        over(F.min("traffic_volume")).alias("min_volume"),
        over(F.max("traffic_volume")).alias("max_volume"),
        over(F.count("*")).alias("distinct_rows"),
        *(
            text.join_conditions(over(F.collect_set(name))).alias(name)
            for name in WEATHER_LABELS
        ),
    ]


def deduplicate_and_aggregate(raw: DataFrame, audit: bool = False) -> DataFrame:
    """Deduplicate raw reports and aggregate them by station and timestamp."""
    return aggregate_by_timestamp(deduplicate_reports(raw), audit)


def has_consistent_volume() -> Column:
    """True for aggregated rows whose reports all have the same traffic volume."""
    return F.expr("min_volume = max_volume")


def is_conflict() -> Column:
    """True for aggregated rows whose reports differ in traffic volume by any amount."""
    return F.expr("min_volume < max_volume")


def convert_units(aggregated: DataFrame) -> DataFrame:
    """Add the temperature in Celsius and, where reports agree, the traffic volume rounded half to even."""
    return aggregated.withColumns(
        {
            "temp_celsius": F.col("temp") - readings.ZERO_CELSIUS_IN_KELVIN,
            "traffic_volume": F.when(
                has_consistent_volume(), F.rint("min_volume").try_cast("bigint")
            ),
        }
    )


def repartition_by_station_day(
    df: DataFrame, max_input_rows: int | None = None
) -> DataFrame:
    """Range-partition by ``day`` and station. Each month spans few partitions, so writing by month needs no shuffle."""
    row_count = df.count() if max_input_rows is None else max_input_rows
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _ROWS_PER_TASK),
    )
    return df.repartitionByRange(num_partitions, "day", "station_id")


def _with_day(aggregated: DataFrame) -> DataFrame:
    """Add ``day`` if missing. An existing column is kept so that Spark retains its partitioning information."""
    return (
        aggregated
        if "day" in aggregated.columns
        else aggregated.withColumn("day", F.to_date("date_time"))
    )


def _propagate_holidays(hours: DataFrame) -> DataFrame:
    """Propagate the first holiday reported for each station and ``day`` to every hour of that day."""
    day_window = (
        Window.partitionBy("station_id", "day")
        .orderBy("date_time")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    first_holiday = F.first(
        F.nullif("holiday_name", F.lit(text.NO_HOLIDAY)), ignorenulls=True
    ).over(day_window)
    return hours.withColumn("holiday_name", text.holiday_or_none(first_holiday)).drop(
        "day"
    )


def build_cleaned_hours(aggregated: DataFrame) -> DataFrame:
    """Build cleaned hours from the timestamps with a consistent traffic volume. Missing hours are never imputed."""
    hours = convert_units(aggregated.filter(has_consistent_volume()))
    return _propagate_holidays(_with_day(hours).select(*HOUR_COLUMNS, "day"))


def build_hours_with_conflicts(aggregated: DataFrame) -> DataFrame:
    """Return cleaned hours together with conflicting timestamps, flagged by ``is_conflict``, in a single pass."""
    flagged = convert_units(aggregated.filter(F.isnotnull("min_volume"))).withColumns(
        {
            "holiday_name": F.when(has_consistent_volume(), F.col("holiday_name")),
            "is_conflict": is_conflict(),
        }
    )
    return _propagate_holidays(_with_day(flagged).drop("temp"))


def upsert_hours(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, record each row's ``action``, and propagate holidays again."""
    combined = repartition_by_station_day(
        existing.select(*HOUR_COLUMNS, F.lit(False).alias("is_fresh"))
        .union(updates.select(*HOUR_COLUMNS, F.lit(True)))
        .withColumn("day", F.to_date("date_time"))
    )
    # Matching within the day uses the same partitioning and ordering as holiday propagation, so they share a shuffle.
    timestamp_window = (
        Window.partitionBy("station_id", "day").orderBy("date_time").rangeBetween(0, 0)
    )
    is_incoming = F.col("is_fresh")
    is_matched = F.col("sides") > 1
    action = (
        F.when(is_matched, "updated").when(is_incoming, "inserted").otherwise("kept")
    )
    merged = combined.withColumn("sides", F.count("*").over(timestamp_window)).filter(
        is_incoming | ~is_matched
    )
    return _propagate_holidays(
        merged.select(*HOUR_COLUMNS, "day", action.alias("action"))
    )


def find_conflicting_timestamps(aggregated: DataFrame) -> DataFrame:
    """Return the conflicting timestamps that cleaning drops, with their minimum and maximum traffic volume."""
    return aggregated.filter(is_conflict()).select(
        *HOUR_KEY, "distinct_rows", "min_volume", "max_volume"
    )


def clean(raw: DataFrame) -> DataFrame:
    """Run all three cleaning steps: deduplicate, aggregate and build the cleaned hours."""
    return build_cleaned_hours(deduplicate_and_aggregate(raw))
