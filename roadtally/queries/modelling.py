"""Queries that train and evaluate individual models for each station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.metrics import ACTUAL, METRICS, PREDICTED
from roadtally.models import backtests, baselines, catalog, store
from roadtally.models.fitting import Models, settings_for
from roadtally.operators import evaluation, patterns
from roadtally.operators.splitting import (
    TEST,
    TRAIN,
    VALIDATION,
    in_partition,
    build_baseline_dataset,
)
from roadtally.plans import experiments
from roadtally.schemas import HOUR_KEY
from roadtally.sources.folders import new_temp_path
from roadtally.sources.tables import load, write_table

# The built-in queries limit forest depth because all tree nodes are held in memory on a single
# machine. The jobs in `roadtally.plans` have no depth limit by default.
TREE_DEPTH = 12
SETTINGS = settings_for(fast=True, max_depth=TREE_DEPTH)


def global_median_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's median training volume and the validation metrics of that baseline."""
    dataset = build_baseline_dataset(load(spark, data_dir, "station_hours"))
    models = Models(baselines.fit_global_median(dataset.filter(in_partition(TRAIN))))
    predictions = models.predict(
        dataset.filter(in_partition(VALIDATION))
    ).withColumnRenamed("estimate", "median_volume")
    group_keys = ["station_id", "train_rows", "validation_rows", "median_volume"]
    return evaluation.compute_error_metrics(predictions, group_keys).drop(
        "observations"
    )


def hour_of_week_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each validation hour using the training median for its hour of the week."""
    dataset = build_baseline_dataset(load(spark, data_dir, "station_hours"))
    models = Models(baselines.fit_hour_of_week(dataset.filter(in_partition(TRAIN))))
    training_row_count = F.expr("coalesce(slot_rows[hour_of_week], 0)").alias(
        "training_rows"
    )
    predictions = models.predict(dataset.filter(in_partition(VALIDATION)))
    return predictions.select(
        *HOUR_KEY, ACTUAL, PREDICTED, "hour_of_week", training_row_count
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from the refitted hour-of-week baseline, with context columns."""
    dataset = build_baseline_dataset(load(spark, data_dir, "station_hours"))
    models = Models(
        baselines.fit_hour_of_week(dataset.filter(in_partition(TRAIN, VALIDATION)))
    )
    predictions = evaluation.build_prediction_table(
        models.predict(dataset.filter(in_partition(TEST)))
    )
    return write_table(predictions.drop("model_name"), new_temp_path(spark, "holdout"))


def target_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of each station's training and validation volumes, used as traffic band thresholds."""
    dataset = build_baseline_dataset(load(spark, data_dir, "station_hours")).filter(
        in_partition(TRAIN, VALIDATION)
    )
    station_stats = dataset.groupBy("station_id").agg(
        F.count("*").alias("fitted_rows"), patterns.volume_quartiles().alias("q")
    )
    return station_stats.select("station_id", "fitted_rows", "q.*")


def publish_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each station's hour-of-week baseline to the model store and read it back."""
    saved_models = experiments.publish_weekly_baselines(
        load(spark, data_dir, "station_hours"), new_temp_path(spark, "models")
    )
    return store.prepare_for_scoring(saved_models).select(
        "station_id",
        "model_name",
        "uses_weather",
        "feature_origin",
        "training_through",
        "fitted_rows",
        "target_training_quantiles.*",
        baselines.weekly_predictions().alias("slot_medians"),
    )


def linear_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation metrics for each station's least-squares model."""
    hours = load(spark, data_dir, "station_hours")
    metrics = experiments.validate_linear(
        hours, catalog.LEAST_SQUARES, new_temp_path(spark, "least-squares")
    )
    return metrics.select(
        "station_id", "train_rows", "validation_rows", "train_rmse", "mae", "rmse"
    )


def linear_svr_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for each station's linear support vector regression model."""
    hours = load(spark, data_dir, "station_hours")
    metrics = experiments.validate_linear(
        hours, catalog.SUPPORT_VECTOR, new_temp_path(spark, "support-vector")
    )
    return metrics.select("station_id", "train_rows", "validation_rows", *METRICS)


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation hour with the prediction of the fast random forest."""
    hours = load(spark, data_dir, "station_hours")
    return experiments.validate_model(
        hours, catalog.FOREST, new_temp_path(spark, "forest"), SETTINGS
    )


def neural_network_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation predictions from the neural network trained in fast mode."""
    hours = load(spark, data_dir, "station_hours")
    return experiments.validate_model(
        hours, catalog.NEURAL_NETWORK, new_temp_path(spark, "network"), SETTINGS
    )


def forest_setting_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest validation error and runtime across three minimum leaf sizes."""
    hours = load(spark, data_dir, "station_hours")
    return experiments.search_leaf_sizes(
        hours, new_temp_path(spark, "leaf-sizes"), settings=SETTINGS
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance for each station's support vector model."""
    hours = load(spark, data_dir, "station_hours")
    return experiments.support_vector_importance(
        hours, new_temp_path(spark, "importance")
    )


def weather_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's validation error with and without weather features."""
    return experiments.weather_ablation(
        load(spark, data_dir, "station_hours"), new_temp_path(spark, "ablation")
    )


def median_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-station errors after each of five backfitting iterations over hour, month and holiday effects."""
    return experiments.median_effects(
        load(spark, data_dir, "station_hours"), new_temp_path(spark, "effects")
    )


def network_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-station validation metrics for a single linear model pooled across all stations."""
    metrics = experiments.network_linear_model(
        load(spark, data_dir, "station_hours"), new_temp_path(spark, "pooled")
    )
    return metrics.drop("r_squared", "wape_percent")


def rolling_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hour-of-week baseline on each year, training on all earlier years."""
    return backtests.backtest_by_year(load(spark, data_dir, "station_hours"))


def station_transfer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's validation error using its own baseline and a neighbouring station's."""
    hours = load(spark, data_dir, "station_hours")
    stations = load(spark, data_dir, "stations")
    return experiments.transfer_check(hours, stations, new_temp_path(spark, "transfer"))
