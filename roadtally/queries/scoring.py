"""Queries that validate saved models and use them to score scenario requests."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.models import store
from roadtally.operators import scenarios
from roadtally.plans import score
from roadtally.sources.folders import new_temp_path
from roadtally.sources.tables import load, table_path


def _load_assessed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    models = scenarios.in_service(
        store.load_models(spark, table_path(data_dir, "saved_models"))
    )
    return scenarios.assess_requests(load(spark, data_dir, "scenario_requests"), models)


def check_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved model's missing required fields and whether it is the current version."""
    return store.check_models(
        store.read_saved_models(spark, table_path(data_dir, "saved_models"))
    )


def validate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against its station's model and list all errors that prevent scoring."""
    return _load_assessed_requests(spark, data_dir).select(
        "request_id", "model_id", "errors", "is_valid"
    )


def scenario_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which inputs the model uses and ignores for each valid request, and whether it extrapolates."""
    return (
        _load_assessed_requests(spark, data_dir)
        .filter("is_valid")
        .select("request_id", "model_id", *scenarios.NOTE_COLUMNS)
    )


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the traffic volume and volume band for each valid request."""
    requests_path = table_path(data_dir, "scenario_requests")
    models_path = table_path(data_dir, "saved_models")
    return score.score_requests(
        spark, requests_path, models_path, new_temp_path(spark, "score")
    ).select(*score.ANSWER_COLUMNS)


def confirm_frozen_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each station's saved model, without retraining, on all hours observed since it was saved."""
    hours = load(spark, data_dir, "station_hours")
    models_path = table_path(data_dir, "saved_models")
    return score.confirm_models(hours, models_path, new_temp_path(spark, "confirm"))


def replay_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with both the model active at request time and the current model."""
    requests_path = table_path(data_dir, "scenario_requests")
    models_path = table_path(data_dir, "saved_models")
    return score.replay_requests(
        spark, requests_path, models_path, new_temp_path(spark, "replay")
    )


def forecast_from_outlooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's traffic for the hours covered by its district's weather outlooks."""
    stations = load(spark, data_dir, "stations")
    outlooks = load(spark, data_dir, "weather_outlooks")
    models_path = table_path(data_dir, "saved_models")
    return score.publish_forecasts(
        stations, outlooks, models_path, new_temp_path(spark, "forecasts")
    )
