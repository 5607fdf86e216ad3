"""Error analysis queries for forecasts logged by deployed models."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.functions.metrics import ACTUAL, PREDICTED
from roadtally.operators import evaluation, selection
from roadtally.sources.folders import new_temp_path
from roadtally.sources.tables import load, write_table


def logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest valid forecasts to actual volumes. The other queries in this module build on the result."""
    joined = evaluation.join_forecasts_to_actuals(
        load(spark, data_dir, "forecast_log"), load(spark, data_dir, "station_hours")
    )
    return evaluation.build_prediction_table(joined)


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest valid forecasts with their actual volumes, errors and context columns."""
    return write_table(
        logged_predictions(spark, data_dir), new_temp_path(spark, "predictions")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, R-squared and WAPE per station and model."""
    return evaluation.compute_error_metrics(logged_predictions(spark, data_dir))


def error_by_calendar_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors by travel period, hour, weekend and month, and write one partition per dimension."""
    errors = evaluation.compute_errors_by_group(
        logged_predictions(spark, data_dir), evaluation.CALENDAR_GROUPS
    )
    return write_table(
        errors, new_temp_path(spark, "errors"), partition_by="group_column"
    )


def error_by_weather_and_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's network-wide errors by weather and by holiday."""
    predictions = logged_predictions(spark, data_dir)
    return evaluation.compute_errors_by_group(
        predictions, ["weather_main", "holiday_name"], keys=["model_name"]
    )


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's best logged model and the reason it was selected."""
    selected_models = selection.choose_models(regression_metrics(spark, data_dir))
    return selected_models.select("station_id", *selection.CHOICE_COLUMNS)


def selection_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each selected model's highest-MAE travel period; compare with the lowest-RMSE and best weather models."""
    predictions = logged_predictions(spark, data_dir)
    period_metrics = evaluation.compute_error_metrics(
        predictions, [*evaluation.STATION_MODEL_KEY, "travel_period"]
    )
    return selection.findings(
        selection.choose_models(evaluation.compute_error_metrics(predictions)),
        period_metrics,
    )


def first_fortnight_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 14 days of actual and predicted traffic per station and model."""
    return evaluation.get_initial_time_series(logged_predictions(spark, data_dir))


def even_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 3,000 evenly spaced predictions per model for a predicted-versus-actual scatter plot."""
    predictions = logged_predictions(spark, data_dir).select(
        *evaluation.STATION_MODEL_KEY, "date_time", ACTUAL, PREDICTED
    )
    return evaluation.sample_network_scatter(
        write_table(predictions, new_temp_path(spark, "pairs"))
    )


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the largest absolute error per station and model."""
    return evaluation.get_largest_errors(logged_predictions(spark, data_dir))


def error_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's error with the error over all prior months, per station and model."""
    return evaluation.compute_error_drift(logged_predictions(spark, data_dir))
