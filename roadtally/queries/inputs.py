"""Feature engineering, encoding and train/validation/test split queries."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import encoding, features, splitting
from roadtally.plans.guards import validate_hours, checked_model_rows
from roadtally.schemas import HOUR_KEY
from roadtally.sources.folders import new_temp_path
from roadtally.sources.tables import (
    load,
    ensure_min_parallelism,
    write_json,
    write_table,
    write_tables,
)

_SPLIT_COLUMNS = (*HOUR_KEY, "row_position", "partition_name")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 22 calendar and weather features for every archived hour."""
    hours = load(spark, data_dir, "station_hours")
    validate_hours(hours, features.FEATURE_SOURCES, "Building features", unique=False)
    return features.build_feature_table(ensure_min_parallelism(hours, *HOUR_KEY))


def interpretation_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived hour with the calendar grouping columns used in reports."""
    return features.with_calendar_groups(
        load(spark, data_dir, "station_hours").select(*HOUR_KEY, "traffic_volume")
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hour a row position and split within its station. Undersized stations go to a separate table."""
    hours = load(spark, data_dir, "station_hours")
    validate_hours(hours, (), "Splitting")
    write_table(
        splitting.find_undersized_stations(hours),
        new_temp_path(spark, "refused-stations"),
    )
    return splitting.split_by_station(hours).select(*_SPLIT_COLUMNS)


def refused_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for stations excluded from modelling because they have fewer than 20 hourly rows."""
    return splitting.find_undersized_stations(load(spark, data_dir, "station_hours"))


def split_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split method, row counts and date ranges for each station."""
    split_df = splitting.label_partitions(load(spark, data_dir, "station_hours"))
    return write_json(
        splitting.describe_split(split_df), new_temp_path(spark, "splits")
    )


def network_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hour a row position and split, using the same cutoff timestamps for all stations."""
    return splitting.split_network(load(spark, data_dir, "station_hours")).select(
        *_SPLIT_COLUMNS
    )


def fit_numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputation value, mean and scale of each numeric feature on each station's training set."""
    with checked_model_rows(load(spark, data_dir, "station_hours")) as dataset:
        return write_table(
            encoding.fit_scaling(dataset), new_temp_path(spark, "scaling")
        ).drop("shards", "input_index")


def fit_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's category levels, with one-hot indices for those seen in training."""
    dataset = splitting.build_model_dataset(load(spark, data_dir, "station_hours"))
    return write_table(
        encoding.fit_levels(dataset), new_temp_path(spark, "levels")
    ).drop("shards")


def encode_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and one-hot encode every hour's features, fitting the preprocessing on training data only."""
    output_dir = new_temp_path(spark, "encoding")
    with checked_model_rows(load(spark, data_dir, "station_hours")) as dataset:
        encoders = write_tables(
            {
                "scaling": encoding.fit_scaling(dataset),
                "levels": encoding.fit_levels(dataset),
            },
            output_dir,
        )
        return write_table(encoding.encode(dataset, **encoders), f"{output_dir}/inputs")


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in weather readings and traffic volume between each station's training and test sets."""
    return encoding.compute_feature_drift(
        splitting.label_partitions(load(spark, data_dir, "station_hours"))
    )
