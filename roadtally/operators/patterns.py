"""Per-station traffic aggregates by hour, weekday, month and weather.

Quantiles are exact. Spark computes them from a count per distinct value, partially aggregated before the
shuffle, and integer hourly volumes have low cardinality regardless of how long a station's history is.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import clock, text
from roadtally.operators.features import with_calendar_groups

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def volume_quartiles() -> Column:
    """Return an aggregate expression for a struct of the three linearly interpolated ``traffic_volume`` quartiles."""
    percentiles = F.percentile("traffic_volume", list(QUARTILES.values()))
    return F.struct(*(percentiles[i].alias(name) for i, name in enumerate(QUARTILES)))


def _aggregate_volume(hours: DataFrame, group_col: str | Column) -> DataFrame:
    return hours.groupBy("station_id", group_col).agg(
        F.count("*").alias("observations"),
        F.avg("traffic_volume").alias("mean_volume"),
        F.median("traffic_volume").alias("median_volume"),
    )


def _aggregate_volume_dense(
    hours: DataFrame, dimension: str, values: Iterable
) -> DataFrame:
    """Return a row for every station and dimension value, with null measures where there are no observations."""
    measures = ("observations", "mean_volume", "median_volume")
    measures_by_value = F.map_from_entries(
        F.collect_list(F.struct(dimension, F.struct(*measures)))
    )
    return (
        _aggregate_volume(with_calendar_groups(hours), dimension)
        .groupBy("station_id")
        .agg(measures_by_value.alias("cells"))
        .withColumn(dimension, F.explode(F.lit(list(values))))
        .select(
            "station_id",
            dimension,
            *(F.col("cells")[F.col(dimension)][name].alias(name) for name in measures),
        )
    )


def aggregate_by_hour(hours: DataFrame) -> DataFrame:
    """Compute the mean and quartiles of traffic volume per station and observed hour of the day."""
    quartiles = volume_quartiles()
    return hours.groupBy("station_id", F.hour("date_time").alias("hour")).agg(
        F.count("*").alias("observations"),
        F.avg("traffic_volume").alias("mean_volume"),
        quartiles["q25"].alias("lower_quartile"),
        quartiles["q50"].alias("median_volume"),
        quartiles["q75"].alias("upper_quartile"),
    )


def aggregate_by_weekday(hours: DataFrame) -> DataFrame:
    """Aggregate traffic by day of week, returning seven rows per station starting with Monday."""
    day_name = clock.day_name(F.col("day_of_week")).alias("day_name")
    day_stats = _aggregate_volume_dense(hours, "day_of_week", range(7))
    return day_stats.select(
        "station_id",
        "day_of_week",
        day_name,
        "observations",
        "mean_volume",
        "median_volume",
    )


def aggregate_by_month(hours: DataFrame) -> DataFrame:
    """Aggregate traffic by calendar month across all years, returning twelve rows per station."""
    return _aggregate_volume_dense(hours, "month", range(1, 13))


def aggregate_by_weekend(hours: DataFrame) -> DataFrame:
    """Aggregate traffic into two rows per station: weekdays (Monday to Friday) and weekends."""
    return _aggregate_volume_dense(hours, "is_weekend", (False, True))


def aggregate_by_weather(hours: DataFrame) -> DataFrame:
    """Aggregate traffic by station and weather condition, ranked by mean. An hour counts under each of its conditions."""
    conditions = text.split_conditions(
        F.coalesce("weather_main", F.lit(text.UNKNOWN_WEATHER))
    )
    volumes = _aggregate_volume(
        hours.withColumn("weather_condition", F.explode(conditions)),
        "weather_condition",
    )
    rank_window = Window.partitionBy("station_id").orderBy(
        F.desc("mean_volume"), "weather_condition"
    )
    return volumes.withColumn("volume_rank", F.row_number().over(rank_window))


def build_week_heatmap(hours: DataFrame) -> DataFrame:
    """Pivot mean traffic into seven day rows by 24 hour columns per station. Cells without observations are null."""
    hour_of_week_stats = _aggregate_volume(
        hours, clock.hour_of_week(F.col("date_time")).alias("slot")
    )
    mean_by_hour_of_week = F.map_from_entries(
        F.collect_list(F.struct("slot", "mean_volume"))
    )
    return (
        hour_of_week_stats.groupBy("station_id")
        .agg(mean_by_hour_of_week.alias("week"))
        .withColumn("day_of_week", F.explode(F.lit(list(range(7)))))
        .select(
            "station_id",
            "day_of_week",
            clock.day_name(F.col("day_of_week")).alias("day_name"),
            *(
                F.expr(f"week[day_of_week * 24 + {hour}] AS hour_{hour:02d}")
                for hour in range(24)
            ),
        )
    )


def build_monthly_timeline(hours: DataFrame) -> DataFrame:
    """Build a monthly time series of mean traffic per station, omitting months without observations."""
    return _aggregate_volume(
        hours, clock.month_start(F.col("date_time")).alias("month_start")
    ).drop("median_volume")


def summarise_stations(hours: DataFrame) -> DataFrame:
    """Return one row per station with its date range, busiest hour, day and month, and weekday and weekend means."""
    dimensions = ("hour", "day_of_week", "month", "is_weekend")
    dimension_stats = (
        with_calendar_groups(hours)
        .groupingSets(
            [("station_id", dimension) for dimension in dimensions],
            "station_id",
            *dimensions,
        )
        .agg(
            F.count("*").alias("observations"),
            F.avg("traffic_volume").alias("mean_volume"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
        )
    )
    mean_volume = F.col("mean_volume")
    is_weekend = F.col("is_weekend")

    def find_busiest(dimension: str) -> Column:
        return F.min(
            F.when(F.col(dimension).isNotNull(), F.struct(-mean_volume, dimension))
        )[dimension]

    return dimension_stats.groupBy("station_id").agg(
        F.to_date(F.min("first_time")).alias("first_date"),
        F.to_date(F.max("last_time")).alias("last_date"),
        F.sum(F.when(is_weekend.isNotNull(), F.col("observations"))).alias(
            "observations"
        ),
        find_busiest("hour").alias("busiest_hour"),
        clock.day_name(find_busiest("day_of_week")).alias("busiest_day"),
        find_busiest("month").alias("busiest_month"),
        F.max(F.when(~is_weekend, mean_volume)).alias("weekday_mean"),
        F.max(F.when(is_weekend, mean_volume)).alias("weekend_mean"),
    )
