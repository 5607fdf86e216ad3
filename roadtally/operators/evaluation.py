"""Join predictions to observed traffic volumes and compute error metrics and diagnostics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.errors import require_columns
from roadtally.functions import clock, readings, text
from roadtally.functions.metrics import ACTUAL, PREDICTED, error_metrics, residual
from roadtally.operators import ordering
from roadtally.operators.features import with_calendar_groups
from roadtally.schemas import HOUR_KEY

STATION_MODEL_KEY = ("station_id", "model_name")
CALENDAR_GROUPS = ("travel_period", "hour", "is_weekend", "month")
TRACE_DAYS = 14
SCATTER_POINTS = 3000


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest finite forecast for each station, model and hour, breaking ties by largest volume."""
    key = (*STATION_MODEL_KEY, "date_time")
    finite_forecasts = forecast_log.filter(readings.is_finite("forecast_volume"))
    latest = F.max(F.struct("issued_at", "forecast_volume"))
    return (
        finite_forecasts.groupBy(*key).agg(latest.alias("last")).select(*key, "last.*")
    )


def join_forecasts_to_actuals(forecast_log: DataFrame, hours: DataFrame) -> DataFrame:
    """Join the latest forecasts, floored at 0, to the observed hours."""
    joined = get_latest_forecasts(forecast_log).join(hours, list(HOUR_KEY))
    return joined.withColumns(
        {
            ACTUAL: F.col("traffic_volume").cast("double"),
            PREDICTED: readings.floor_at_zero(F.col("forecast_volume")),
        }
    )


def build_prediction_table(predictions: DataFrame) -> DataFrame:
    """Return each prediction with its error and its calendar, holiday and weather context."""
    return with_calendar_groups(predictions).select(
        *STATION_MODEL_KEY,
        "date_time",
        ACTUAL,
        PREDICTED,
        residual().alias("residual"),
        F.abs(residual()).alias("absolute_error"),
        "hour",
        "day_name",
        "month",
        "is_weekend",
        "travel_period",
        text.holiday_or_none(F.col("holiday_name")).alias("holiday_name"),
        "weather_main",
    )


def compute_error_metrics(
    predictions: DataFrame, keys: Sequence[str] = STATION_MODEL_KEY
) -> DataFrame:
    """Compute the row count and the four error metrics, grouped by ``keys``."""
    return predictions.groupBy(*keys).agg(*error_metrics())


def compute_errors_by_group(
    predictions: DataFrame,
    group_cols: Sequence[str],
    keys: Sequence[str] = STATION_MODEL_KEY,
) -> DataFrame:
    """Compute error metrics for each of ``group_cols`` separately, in one pass. Nulls form their own group."""
    require_columns(
        predictions, (*keys, *group_cols, ACTUAL, PREDICTED), "An error table"
    )
    stringified = predictions.withColumns(
        {name: F.col(name).cast("string") for name in group_cols}
    )
    return (
        stringified.unpivot(
            [*keys, ACTUAL, PREDICTED], list(group_cols), "group_column", "group_value"
        )
        .groupBy(*keys, "group_column", "group_value")
        .agg(*error_metrics(), F.avg(residual()).alias("mean_error"))
    )


def get_initial_time_series(
    predictions: DataFrame, days: int = TRACE_DAYS
) -> DataFrame:
    """Return actual and predicted traffic for ``days`` * 24 hours from the first prediction per station and model."""
    series_window = Window.partitionBy(*STATION_MODEL_KEY)
    # The rank limit lets every map task discard later dates before the shuffle.
    date_rank = F.dense_rank().over(series_window.orderBy(F.to_date("date_time")))
    return (
        predictions.withColumn("date_rank", date_rank)
        .filter(F.col("date_rank") <= days + 1)
        .select(
            *STATION_MODEL_KEY,
            "date_time",
            F.min("date_time").over(series_window).alias("trace_start"),
            ACTUAL,
            PREDICTED,
        )
        .filter(F.col("date_time") < F.col("trace_start") + clock.hours(24 * days))
    )


def _sample_scatter_points(
    numbered: DataFrame, key: str, sample_size: int
) -> DataFrame:
    sample = numbered.filter(
        ordering.is_evenly_sampled(
            F.col("row_position"), F.col("group_rows"), sample_size
        )
    )
    axis_max = F.max(F.greatest(ACTUAL, PREDICTED)).over(Window.partitionBy(key))
    return sample.select(
        "model_name",
        "row_position",
        *HOUR_KEY,
        ACTUAL,
        PREDICTED,
        axis_max.alias("axis_max"),
    )


def sample_network_scatter(
    predictions: DataFrame, sample_size: int = SCATTER_POINTS
) -> DataFrame:
    """Sample ``sample_size`` predictions per model, evenly spaced over time and stations, and add the axis limit."""
    return _sample_scatter_points(
        ordering.number_across_stations(predictions, ["model_name"]),
        "model_name",
        sample_size,
    )


def sample_station_scatter(
    predictions: DataFrame, sample_size: int = SCATTER_POINTS
) -> DataFrame:
    """Sample evenly spaced predictions per station and add the axis limit. Expects one model per station."""
    return _sample_scatter_points(
        ordering.number_within_station(predictions), "station_id", sample_size
    )


def get_largest_errors(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest absolute errors per station and model, breaking ties by earliest timestamp."""
    rank_window = Window.partitionBy(*STATION_MODEL_KEY).orderBy(
        F.desc("absolute_error"), "date_time"
    )
    ranked = predictions.select(
        *STATION_MODEL_KEY,
        F.row_number().over(rank_window).alias("error_rank"),
        "date_time",
        ACTUAL,
        PREDICTED,
        "residual",
        "absolute_error",
        "travel_period",
        "holiday_name",
        "weather_main",
    )
    return ranked.filter(F.col("error_rank") <= top_n)


def compute_error_drift(predictions: DataFrame) -> DataFrame:
    """Compare each month's MAE with the MAE over all prior months, per station and model."""
    prior_window = (
        Window.partitionBy(*STATION_MODEL_KEY)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_count = F.count("*")
    total_abs_error = F.sum("absolute_error")
    prior_row_count = F.sum(row_count).over(prior_window)
    return (
        predictions.withColumn("month_start", clock.month_start(F.col("date_time")))
        .groupBy(*STATION_MODEL_KEY, "month_start")
        .agg(
            row_count.alias("observations"),
            (total_abs_error / row_count).alias("mae"),
            F.avg("residual").alias("mean_error"),
            F.coalesce(prior_row_count, F.lit(0)).alias("prior_observations"),
            (F.sum(total_abs_error).over(prior_window) / prior_row_count).alias(
                "prior_mae"
            ),
        )
        .withColumn("mae_ratio", F.try_divide("mae", "prior_mae"))
    )
