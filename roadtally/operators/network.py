"""Network-wide traffic patterns. Rows are pre-aggregated per station before stations are combined."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import clock, text


def _baseline_comparison_aggregates(baseline_alias: str) -> list[Column]:
    """Return aggregate expressions that compare ``volume_total`` with its baseline, ``norm_total``."""
    row_count = F.sum("observations")
    return [
        (F.sum("volume_total") / row_count).alias("mean_volume"),
        (F.sum("norm_total") / row_count).alias(baseline_alias),
        F.try_divide(F.sum("volume_total"), F.sum("norm_total")).alias("volume_ratio"),
    ]


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("observations"),
        F.sum("traffic_volume").alias("volume_total"),
    ]


def compute_adjusted_weather_pattern(hours: DataFrame) -> DataFrame:
    """Compare traffic in each weather condition with the mean for the same station, hour of week and quarter."""
    timestamp = F.col("date_time")
    aggregated = hours.groupBy(
        "station_id",
        clock.hour_of_week(timestamp).alias("slot"),
        F.quarter(timestamp).alias("quarter"),
        "weather_main",
    ).agg(*_volume_aggregates())
    baseline_window = Window.partitionBy("station_id", "slot", "quarter")
    baseline = F.sum("volume_total").over(baseline_window) / F.sum("observations").over(
        baseline_window
    )
    conditions = text.split_conditions(
        F.lower(F.coalesce("weather_main", F.lit(text.UNKNOWN_WEATHER)))
    )
    return (
        aggregated.withColumn("norm_total", baseline * F.col("observations"))
        .withColumn(
            "weather_condition",
            F.explode(F.array_remove(F.array_distinct(conditions), "")),
        )
        .groupBy("weather_condition")
        .agg(
            F.sum("observations").alias("observations"),
            F.count_distinct("station_id").alias("station_count"),
            *_baseline_comparison_aggregates("mean_usual_volume"),
        )
    )


def compute_holiday_pattern(hours: DataFrame) -> DataFrame:
    """Compare each holiday's hourly traffic with the non-holiday median for the same station and hour of week."""
    is_regular_day = F.col("holiday_name") == text.NO_HOLIDAY
    aggregated = hours.groupBy(
        "station_id",
        clock.hour_of_week(F.col("date_time")).alias("slot"),
        text.holiday_or_none(F.col("holiday_name")).alias("holiday_name"),
    ).agg(*_volume_aggregates(), F.median("traffic_volume").alias("median_volume"))
    baseline = F.max(F.when(is_regular_day, F.col("median_volume"))).over(
        Window.partitionBy("station_id", "slot")
    )
    return (
        aggregated.withColumn("norm_total", baseline * F.col("observations"))
        .filter(~is_regular_day & F.col("norm_total").isNotNull())
        .groupBy("holiday_name", (F.col("slot") % 24).alias("hour"))
        .agg(
            F.sum("observations").alias("observations"),
            *_baseline_comparison_aggregates("mean_ordinary_volume"),
        )
    )


def rollup_by_area(hours: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up yearly traffic by road within district, by district and for the whole network.

    Each station's year is first aggregated to a count per distinct volume. This bounds the rows any station
    contributes to the join, and exact medians can still be computed from these frequencies at every level.
    """
    volume_counts = hours.groupBy(
        "station_id", F.year("date_time").alias("year"), "traffic_volume"
    ).count()
    enriched = volume_counts.join(
        stations.select("station_id", "district", "road"), "station_id", "left"
    ).fillna("Unknown", ["district", "road"])
    area_key = ("year", "district", "road")
    road_volumes = enriched.groupBy(*area_key, "traffic_volume").agg(
        F.sum("count").alias("count")
    )
    road_stations = enriched.groupBy(*area_key).agg(
        F.count_distinct("station_id").alias("station_count"), F.lit(0).alias("count")
    )
    rollup = (
        road_volumes.unionByName(road_stations, allowMissingColumns=True)
        .groupingSets([area_key, area_key[:2], area_key[:1]], *area_key)
        .agg(
            F.sum("station_count").alias("station_count"),
            F.sum("count").alias("observations"),
            (
                F.sum(F.col("traffic_volume").cast("double") * F.col("count"))
                / F.sum("count")
            ).alias("mean_volume"),
            F.percentile("traffic_volume", 0.5, F.col("count")).alias("median_volume"),
        )
    )
    level = (
        F.when(F.col("district").isNull(), "network")
        .when(F.col("road").isNull(), "district")
        .otherwise("road")
    )
    return rollup.select("year", level.alias("area_level"), *rollup.columns[1:]).fillna(
        "All", ["district", "road"]
    )
