"""Exploratory queries for station-level and network-wide traffic patterns."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.models import clusters
from roadtally.operators import network, patterns
from roadtally.plans.explore import explore
from roadtally.sources.folders import new_temp_path
from roadtally.sources.tables import load, table_path, write_table


def explore_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pattern tables and return each station's busiest hour, weekday and month in its training period."""
    return explore(
        spark, table_path(data_dir, "station_hours"), new_temp_path(spark, "explore")
    ).drop("scope")


def explore_full_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every station's traffic over its full history. Intended for use after model selection."""
    return patterns.summarise_stations(load(spark, data_dir, "station_hours"))


def pattern_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and quartiles of each station's traffic by hour of day."""
    return patterns.aggregate_by_hour(load(spark, data_dir, "station_hours"))


def pattern_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's traffic by day of week."""
    return patterns.aggregate_by_weekday(load(spark, data_dir, "station_hours"))


def pattern_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's traffic by weekday versus weekend."""
    return patterns.aggregate_by_weekend(load(spark, data_dir, "station_hours"))


def pattern_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's traffic by month of year."""
    return patterns.aggregate_by_month(load(spark, data_dir, "station_hours"))


def pattern_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's traffic by weather condition."""
    return patterns.aggregate_by_weather(load(spark, data_dir, "station_hours"))


def hour_week_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each station's mean traffic into one row per day of week and one column per hour."""
    return patterns.build_week_heatmap(load(spark, data_dir, "station_hours"))


def monthly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly time series of each station's mean traffic."""
    return patterns.build_monthly_timeline(load(spark, data_dir, "station_hours"))


def adjusted_weather_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic under each weather condition with the expected volume for the station, hour and season."""
    return network.compute_adjusted_weather_pattern(
        load(spark, data_dir, "station_hours")
    )


def holiday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday's hourly traffic with the non-holiday baseline."""
    return network.compute_holiday_pattern(load(spark, data_dir, "station_hours"))


def network_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly traffic to road, district and network level."""
    return network.rollup_by_area(
        load(spark, data_dir, "station_hours"), load(spark, data_dir, "stations")
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their working-day traffic profile."""
    profiles = clusters.working_day_profiles(load(spark, data_dir, "station_hours"))
    return clusters.cluster_profiles(
        write_table(profiles, new_temp_path(spark, "profiles"))
    )
