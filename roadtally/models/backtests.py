"""Yearly backtests and cross-station transfer evaluation for the hour-of-week baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import clock
from roadtally.functions.metrics import (
    ACTUAL,
    METRICS,
    PREDICTED,
    error_metrics,
    residual,
)
from roadtally.models.fitting import Models
from roadtally.operators import skew
from roadtally.operators.splitting import MIN_ROWS


def backtest_by_year(hourly_traffic: DataFrame) -> DataFrame:
    """Run an expanding-window backtest, predicting each station-year from the medians of all prior years.

    The medians are window aggregates, so rows are not duplicated per test year. The station-level fallback
    is computed from counts per year and distinct volume rather than from individual rows.
    """
    observations = hourly_traffic.select(
        "station_id",
        F.year("date_time").alias("test_year"),
        clock.hour_of_week(F.col("date_time")).alias("slot"),
        F.col("traffic_volume").cast("double").alias(ACTUAL),
    )

    def prior_years_window(*keys: str):
        return (
            Window.partitionBy(*keys)
            .orderBy("test_year")
            .rangeBetween(Window.unboundedPreceding, -1)
        )

    fold_key = ["station_id", "test_year"]
    folds = (
        observations.groupBy(*fold_key, ACTUAL)
        .count()
        .withColumns(
            {
                "train_rows": F.sum("count").over(prior_years_window("station_id")),
                "fallback": F.percentile(ACTUAL, 0.5, F.col("count")).over(
                    prior_years_window("station_id")
                ),
            }
        )
        .groupBy(*fold_key, "train_rows", "fallback")
        .agg(F.sum("count").alias("test_rows"))
        .filter(F.least("test_rows", F.coalesce("train_rows", F.lit(0))) >= MIN_ROWS)
    )
    weekly = observations.withColumn(
        "weekly",
        F.percentile(ACTUAL, 0.5).over(prior_years_window("station_id", "slot")),
    )
    return (
        skew.salted_join(weekly, folds, fold_key, ["slot"])
        .withColumn(PREDICTED, F.coalesce("weekly", "fallback"))
        .groupBy(*fold_key, "train_rows", "test_rows")
        .agg(
            F.count_if(F.col("weekly").isNull()).alias("fallback_rows"),
            *error_metrics(),
        )
        .select(*fold_key, "train_rows", "test_rows", "fallback_rows", *METRICS)
    )


def transfer_errors(
    validation: DataFrame, weekly_models: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute each station's validation error with its own model and with a donor station's model.

    The donor is the other station in the district with the most training rows. Only a district's top two
    stations can be donors, which avoids a pairwise self-join.
    """
    train_rows = F.aggregate(
        F.map_values("slot_rows"),
        F.lit(0).cast("bigint"),
        lambda acc, count: acc + count,
    )
    district_models = weekly_models.join(
        stations.select("station_id", "district").dropna(), "station_id"
    )
    rank = F.row_number().over(
        Window.partitionBy("district").orderBy(F.desc("train_rows"), "station_id")
    )
    model = F.struct("station_id", "mean_volume", "intercept", "hour_of_week_weights")
    donor_candidates = (
        district_models.withColumn("train_rows", train_rows)
        .withColumn("rank", rank)
        .filter("rank <= 2")
        .groupBy("district")
        .agg(
            F.min_by(model, "rank").alias("best"),
            F.max_by(model, "rank").alias("runner_up"),
        )
        .filter("best.station_id != runner_up.station_id")
    )
    donor = F.when(
        F.col("station_id") == F.col("best.station_id"), F.col("runner_up")
    ).otherwise(F.col("best"))
    local_and_donor_models = (
        skew.salted_join(
            district_models, donor_candidates, ["district"], ["station_id"]
        )
        .select(
            *skew.STATION_GROUP_KEY,
            "mean_volume",
            F.explode(F.array(model, donor)).alias("model"),
        )
        .select(
            *skew.STATION_GROUP_KEY,
            F.nullif(F.col("model.station_id"), F.col("station_id")).alias(
                "donor_station_id"
            ),
            F.try_divide("mean_volume", "model.mean_volume").alias("ratio"),
            "model.intercept",
            "model.hour_of_week_weights",
        )
    )
    is_donor_model = F.col("donor_station_id").isNotNull()
    return (
        Models(local_and_donor_models)
        .predict(validation)
        .groupBy("station_id")
        .agg(
            F.max("donor_station_id").alias("donor_station_id"),
            F.count_if(is_donor_model).alias("validation_rows"),
            F.avg(F.when(~is_donor_model, F.abs(residual()))).alias("local_mae"),
            F.avg(F.when(is_donor_model, F.abs(residual()))).alias("borrowed_mae"),
            F.avg(
                F.when(
                    is_donor_model,
                    F.abs(F.col(ACTUAL) - F.col(PREDICTED) * F.col("ratio")),
                )
            ).alias("rescaled_mae"),
        )
    )
