"""Candidate model names and the features each model uses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.operators.features import MODEL_FEATURES

SEED = 42

# Model names as they appear in every table, simplest first. Ties in a comparison go to the simpler model.
GLOBAL_MEDIAN = "Global median baseline"
HOUR_OF_WEEK = "Historical hour-of-week baseline"
LEAST_SQUARES = "Linear regression"
SUPPORT_VECTOR = "Linear support vector regression"
FOREST = "Random forest"
NEURAL_NETWORK = "Small neural network (MLP)"

BASELINES = (GLOBAL_MEDIAN, HOUR_OF_WEEK)
CLASSICAL_MODELS = (*BASELINES, LEAST_SQUARES, SUPPORT_VECTOR, FOREST)
ALL_MODELS = (*CLASSICAL_MODELS, NEURAL_NETWORK)


def uses_weather(model_name: Column) -> Column:
    return ~model_name.isin(*BASELINES)


def inputs_used(model_name: Column) -> Column:
    return (
        F.when(model_name == GLOBAL_MEDIAN, F.lit(["no scenario input"]))
        .when(model_name == HOUR_OF_WEEK, F.lit(["hour_of_week"]))
        .otherwise(F.lit(list(MODEL_FEATURES)))
    )


def prediction_task(model_name: Column) -> Column:
    return (
        F.when(
            model_name == GLOBAL_MEDIAN, "Constant estimate of the vehicles in any hour"
        )
        .when(
            model_name == HOUR_OF_WEEK,
            "Schedule-only estimate of the vehicles in an hour of the week",
        )
        .otherwise(
            "Same-hour estimate of vehicles from the calendar and that hour's weather"
        )
    )
