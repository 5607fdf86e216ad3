"""Chronological train/validation/test splits that keep future data from leaking into training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import clock
from roadtally.operators import ordering, skew
from roadtally.operators.features import (
    FEATURE_SOURCES,
    with_compact_features,
    with_indicators,
)
from roadtally.settings import tuned
from roadtally.sources.folders import new_temp_path
from roadtally.sources.tables import write_table

TRAIN, VALIDATION, TEST = PARTITIONS = ("train", "validation", "test")
SIZE_COLUMNS = ("train_rows", "validation_rows", "test_rows")

# Minimum row count for a time series, and for each partition of a calendar-year split.
MIN_ROWS = 20

# Cumulative row fractions at which training and validation end when a series is too short to split by year.
TRAIN_SHARE, FITTED_SHARE = 0.70, 0.85

# Split method descriptions written to metadata.
_YEAR_SPLIT_METHOD = "calendar years: train before %d, validate %d, test %d"
_RATIO_SPLIT_METHOD = "ordered row proportions: 70% train, 15% validation, 15% test"


def in_partition(*names: str) -> Column:
    return F.col("partition_name").isin(*names)


def _partition_name(
    order_column: str, validation_start: str, test_start: str
) -> Column:
    return F.expr(f"""CASE WHEN {order_column} < {validation_start} THEN '{TRAIN}'
            WHEN {order_column} < {test_start} THEN '{VALIDATION}' ELSE '{TEST}' END""")


def _row_fraction_sql(fraction: float) -> str:
    return f"floor(group_rows * double({fraction}))"


def _summarise_station_months(hours: DataFrame) -> DataFrame:
    """Return one row per station and month, with the month's row offset and the station's split sizes."""
    months = hours.groupBy("station_id", "month_start").agg(
        F.count("*").alias("block_rows"), F.min("date_time").alias("first_time")
    )
    over_station = "OVER (PARTITION BY station_id)"
    year = "year(month_start)"
    return (
        ordering.with_block_offsets(months, ["station_id"], "month_start")
        .filter(f"group_rows >= {MIN_ROWS}")
        .selectExpr(
            "*",
            f"max({year}) {over_station} AS test_year",
            f"date(min(first_time) {over_station}) AS first_day",
        )
        .selectExpr(
            "*",
            f"max(if({year} < test_year, {year}, NULL)) {over_station} AS validation_year",
        )
        .selectExpr(
            "*",
            f"sum(if({year} < validation_year, block_rows, 0)) {over_station} AS early_rows",
            f"sum(if({year} < test_year, block_rows, 0)) {over_station} AS fitted_rows",
        )
        .selectExpr(
            "station_id",
            "month_start",
            "first_time",
            "block_offset",
            "block_rows",
            "group_rows",
            f"least(early_rows, fitted_rows - early_rows, group_rows - fitted_rows) >= {MIN_ROWS} AS by_years",
            f"if(by_years, early_rows, {_row_fraction_sql(TRAIN_SHARE)}) AS train_rows",
            f"if(by_years, fitted_rows, {_row_fraction_sql(FITTED_SHARE)}) - train_rows AS validation_rows",
            "group_rows - train_rows - validation_rows AS test_rows",
            "cast(first_day AS timestamp_ntz) AS feature_origin",
        )
    )


def split_by_station(hours: DataFrame, shard_rows: int = skew.SHARD_ROWS) -> DataFrame:
    """Label each station's rows with ``row_position`` and ``partition_name``.

    The last observed year is the test set and the one before it the validation set, provided that all three
    sets have at least 20 rows. Otherwise the rows are split 70/15/15. Stations with fewer than 20 rows are
    dropped. Also adds the station's split sizes, ``by_years``, ``feature_origin`` and the shard columns.
    """
    hours = hours.withColumn("month_start", clock.month_start(F.col("date_time")))
    rows = ordering.number_rows(
        hours,
        _summarise_station_months(hours),
        ["station_id", "month_start"],
        "date_time",
    )
    partition_name = _partition_name(
        "row_position", "train_rows", "train_rows + validation_rows"
    )
    rows = skew.with_shards(rows, "group_rows", shard_rows)
    return rows.withColumn("partition_name", partition_name).drop(
        "month_start", "first_time", "group_rows"
    )


def compute_split_boundaries(hours: DataFrame) -> DataFrame:
    """Return one row per eligible station, with its split sizes and validation and test start timestamps.

    Most boundaries fall between two months, so rows are sorted only for months with a boundary inside them.
    """
    month_key = ["station_id", "month_start"]
    timestamps = hours.select(
        "station_id",
        "date_time",
        clock.month_start(F.col("date_time")).alias("month_start"),
    )
    boundary_months = (
        _summarise_station_months(timestamps)
        .withColumn(
            "position",
            F.expr("explode(array(train_rows, train_rows + validation_rows))"),
        )
        .withColumn("rank", F.expr("position - block_offset + 1"))
        .filter("rank BETWEEN 1 AND block_rows")
    )
    ranked = timestamps.join(
        boundary_months.filter("rank > 1").hint("shuffle_hash"), month_key, "semi"
    ).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*month_key).orderBy("date_time"))
    )
    boundary_time = F.coalesce("date_time", "first_time")
    return (
        boundary_months.join(ranked, [*month_key, "rank"], "left")
        .groupBy(
            "station_id", "group_rows", "by_years", *SIZE_COLUMNS, "feature_origin"
        )
        .agg(
            F.min(boundary_time).alias("validation_start"),
            F.max(boundary_time).alias("test_start"),
        )
    )


def label_partitions(hours: DataFrame) -> DataFrame:
    """Label rows like ``split_by_station``, using materialised boundary timestamps instead of row positions."""
    with tuned(hours.sparkSession):
        boundaries = write_table(
            compute_split_boundaries(hours),
            new_temp_path(hours.sparkSession, "cut-times"),
        )
    rows = skew.with_salt(
        skew.lookup_join(hours, boundaries, ["station_id"], ["date_time"]), "group_rows"
    )
    partition_name = _partition_name("date_time", "validation_start", "test_start")
    return rows.withColumn("partition_name", partition_name).drop(
        "group_rows", "validation_start", "test_start"
    )


def build_model_dataset(
    hours: DataFrame, shard_rows: int = skew.SHARD_ROWS
) -> DataFrame:
    """Build the dataset of split labels and features used to train and evaluate every model."""
    return with_indicators(compact_model_rows(hours, shard_rows))


def compact_model_rows(
    hours: DataFrame, shard_rows: int = skew.SHARD_ROWS
) -> DataFrame:
    """Build the model dataset with the weather indicators packed into a single column."""
    inputs = hours.select("station_id", *FEATURE_SOURCES, "traffic_volume")
    return with_compact_features(
        skew.repartition_by_shard(split_by_station(inputs, shard_rows))
    )


def build_baseline_dataset(hours: DataFrame) -> DataFrame:
    """Add split labels and ``hour_of_week``, the only feature that the median baselines need."""
    return label_partitions(hours).withColumn(
        "hour_of_week", clock.hour_of_week(F.col("date_time"))
    )


def find_undersized_stations(hours: DataFrame) -> DataFrame:
    """Return the stations that have too few rows to be split."""
    row_counts = hours.groupBy("station_id").agg(F.count("*").alias("row_count"))
    return row_counts.filter(F.col("row_count") < MIN_ROWS)


def describe_split(split_hours: DataFrame) -> DataFrame:
    """Summarise each station's split method, row counts and time ranges."""
    timestamps = {
        name: F.when(in_partition(name), F.col("date_time")) for name in PARTITIONS
    }
    periods = (
        F.concat_ws(
            " to ", clock.format_to_minute(F.min(ts)), clock.format_to_minute(F.max(ts))
        ).alias(f"{name}_period")
        for name, ts in timestamps.items()
    )
    validation_year, test_year = (
        F.year(F.max(timestamps[name])) for name in (VALIDATION, TEST)
    )
    method = F.when(
        F.bool_and("by_years"),
        F.format_string(
            _YEAR_SPLIT_METHOD, validation_year, validation_year, test_year
        ),
    )
    return split_hours.groupBy("station_id").agg(
        method.otherwise(_RATIO_SPLIT_METHOD).alias("split_method"),
        *(F.count(ts).alias(f"{name}_rows") for name, ts in timestamps.items()),
        F.max(timestamps[TRAIN]).alias("train_end"),
        F.max(timestamps[VALIDATION]).alias("validation_end"),
        *periods,
    )


def split_network(hours: DataFrame) -> DataFrame:
    """Split the whole network 70/15/15 at shared time boundaries, keeping rows with the same timestamp together."""
    partition_name = _partition_name(
        "time_position", _row_fraction_sql(TRAIN_SHARE), _row_fraction_sql(FITTED_SHARE)
    )
    numbered = ordering.number_across_stations(hours).filter(
        f"group_rows >= {MIN_ROWS}"
    )
    return numbered.withColumn("partition_name", partition_name).drop("time_position")
