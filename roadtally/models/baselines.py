"""The two median baselines used to benchmark all other models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import HOURS_PER_WEEK
from roadtally.models import catalog
from roadtally.models.additive import WEIGHT_TYPES, weight_map
from roadtally.operators.skew import STATION_GROUP_KEY


def fit_global_median(train: DataFrame) -> DataFrame:
    """Fit a constant model per station that predicts its median volume."""
    return train.groupBy(*STATION_GROUP_KEY).agg(
        F.lit(catalog.GLOBAL_MEDIAN).alias("model_name"),
        F.median("traffic_volume").alias("intercept"),
    )


def fit_hour_of_week(train: DataFrame) -> DataFrame:
    """Fit each station's median per hour of the week, falling back to its overall median for unseen hours.

    Also returns the station's ``mean_volume`` and ``slot_rows``, the training row count per hour of the week.
    """
    medians = train.groupingSets(
        [STATION_GROUP_KEY, (*STATION_GROUP_KEY, "hour_of_week")],
        *STATION_GROUP_KEY,
        "hour_of_week",
    ).agg(
        F.median("traffic_volume").alias("median"),
        F.avg("traffic_volume").alias("mean"),
        F.count("*").alias("rows"),
    )
    is_station_level = F.col("hour_of_week").isNull()
    models = medians.groupBy(*STATION_GROUP_KEY).agg(
        F.lit(catalog.HOUR_OF_WEEK).alias("model_name"),
        F.max(F.when(is_station_level, F.col("median"))).alias("intercept"),
        weight_map("hour_of_week", "median").alias("hour_of_week_weights"),
        F.max(F.when(is_station_level, F.col("mean"))).alias("mean_volume"),
        weight_map("hour_of_week", "rows").alias("slot_rows"),
    )
    offsets = F.transform_values(
        "hour_of_week_weights", lambda _, median: median - F.col("intercept")
    )
    return models.withColumn("hour_of_week_weights", offsets)


def weekly_predictions() -> Column:
    """Return the 168 hourly predictions of an hour-of-week model, starting at Monday 00:00."""
    fallback = f"map_from_arrays(sequence(0, {HOURS_PER_WEEK - 1}), array_repeat(intercept, {HOURS_PER_WEEK}))"
    return F.expr(
        f"map_values(map_zip_with({fallback}, hour_of_week_weights, (h, base, gain) -> base + nvl(gain, 0)))"
    )


def fit_baselines(
    train: DataFrame, model_names: Sequence[str] = catalog.BASELINES
) -> DataFrame:
    """Fit the requested baselines in one pass. The global median is the hour-of-week model without its weights."""
    if list(model_names) == [catalog.GLOBAL_MEDIAN]:
        null_weights = F.lit(None).cast(WEIGHT_TYPES["hour_of_week_weights"])
        return fit_global_median(train).withColumn("hour_of_week_weights", null_weights)
    is_hour_of_week = F.col("model_name") == catalog.HOUR_OF_WEEK
    return (
        fit_hour_of_week(train)
        .drop("mean_volume", "slot_rows")
        .withColumn("model_name", F.explode(F.lit(list(model_names))))
        .withColumn(
            "hour_of_week_weights",
            F.when(is_hour_of_week, F.col("hour_of_week_weights")),
        )
    )
