"""Calendar and weather features for the models. None is derived from the target, traffic volume."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.errors import require_columns
from roadtally.functions import clock, readings, text
from roadtally.schemas import HOUR_KEY

# Broad weather conditions that each get an indicator column.
CONDITIONS = (
    "clear",
    "clouds",
    "drizzle",
    "fog",
    "haze",
    "mist",
    "rain",
    "smoke",
    "snow",
    "squall",
    "thunderstorm",
)

# Model features in column order. Only the reading features are nullable.
READING_FEATURES = ("temp_celsius", "rain_1h_log", "snow_1h_log", "clouds_all")
CALENDAR_FEATURES = ("days_since_start", "day_of_year_sin", "day_of_year_cos")
CONDITION_FEATURES = (
    *(f"weather_{condition}" for condition in CONDITIONS),
    "weather_other",
)
NUMERIC_FEATURES = (*READING_FEATURES, *CALENDAR_FEATURES, *CONDITION_FEATURES)
CATEGORY_TYPES = {"hour_of_week": "int", "month": "int", "holiday_name": "string"}
CATEGORICAL_FEATURES = tuple(CATEGORY_TYPES)
MODEL_FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

FEATURE_SOURCES = (
    "date_time",
    "holiday_name",
    "temp_celsius",
    "rain_1h",
    "snow_1h",
    "clouds_all",
    "weather_main",
)

_SECONDS_PER_DAY = 86_400
_DAYS_PER_YEAR = 365.25


def with_feature_origin(hours: DataFrame) -> DataFrame:
    """Add ``feature_origin``, midnight of the station's first day. The join key includes the month to limit skew."""
    hours = hours.withColumn("month_start", clock.month_start(F.col("date_time")))
    first_time = F.min(F.min("date_time")).over(Window.partitionBy("station_id"))
    origins = hours.groupBy("station_id", "month_start").agg(
        clock.day_start(first_time).alias("feature_origin")
    )
    return hours.join(origins, ["station_id", "month_start"]).drop("month_start")


def with_features(hours: DataFrame) -> DataFrame:
    """Add the model features to rows that have a ``feature_origin``. No shuffle is needed."""
    return with_indicators(with_compact_features(hours))


def with_compact_features(hours: DataFrame) -> DataFrame:
    """Add the model features, packing the weather indicators into a ``condition_code`` bitmask for cheaper caching."""
    require_columns(hours, (*FEATURE_SOURCES, "feature_origin"), "Building features")
    timestamp = F.col("date_time")
    temp, rain, snow, clouds = map(
        readings.nan_to_null, ("temp_celsius", "rain_1h", "snow_1h", "clouds_all")
    )
    angle = 2 * math.pi * F.dayofyear(timestamp) / _DAYS_PER_YEAR
    features = {
        "temp_celsius": temp,
        "rain_1h_log": F.log1p(readings.floor_at_zero(rain)),
        "snow_1h_log": F.log1p(readings.floor_at_zero(snow)),
        "clouds_all": clouds,
        "days_since_start": clock.seconds_between(F.col("feature_origin"), timestamp)
        / _SECONDS_PER_DAY,
        "day_of_year_sin": F.sin(angle),
        "day_of_year_cos": F.cos(angle),
        "condition_code": pack_indicators(
            [f"contains(conditions, '|{name}|')" for name in CONDITIONS]
        ),
        "hour_of_week": clock.hour_of_week(timestamp),
        "month": F.month(timestamp),
        "holiday_name": text.holiday_or_none(F.col("holiday_name")),
    }
    label = F.lower(F.coalesce("weather_main", F.lit("")))
    # Fast path: most hours report a single known condition, which needs no stripping.
    single_condition = F.when(
        label.isin(*CONDITIONS), F.concat(F.lit("|"), label, F.lit("|"))
    )
    delimited_conditions = single_condition.otherwise(text.wrap_conditions(label))
    return (
        hours.withColumn("conditions", delimited_conditions)
        .withColumns(features)
        .drop("conditions")
    )


def pack_indicators(indicators: Sequence[str] = CONDITION_FEATURES) -> Column:
    """Pack indicators into an integer bitmask, with the first as the least significant bit."""
    return F.expr(
        " + ".join(
            f"shiftleft(int({indicator}), {bit})"
            for bit, indicator in enumerate(indicators)
        )
    )


def with_indicators(df: DataFrame) -> DataFrame:
    """Replace the ``condition_code`` bitmask with the individual weather indicator columns."""
    indicators = {
        f"weather_{name}": F.expr(f"shiftright(condition_code, {bit}) & 1")
        for bit, name in enumerate(CONDITIONS)
    }
    return df.withColumns(
        {**indicators, "weather_other": F.expr("int(condition_code = 0)")}
    ).drop("condition_code")


def build_feature_table(hours: DataFrame, origin: str | None = None) -> DataFrame:
    """Build the 22 model features for every hour, with categorical features cast to string.

    The trend feature starts at ``origin``, which defaults to the station's first day.
    """
    if origin is None:
        hours = with_feature_origin(hours)
    else:
        hours = hours.withColumn("feature_origin", F.lit(origin).cast("timestamp_ntz"))
    categories = (F.col(name).cast("string") for name in CATEGORICAL_FEATURES)
    return with_features(hours).select(*HOUR_KEY, *NUMERIC_FEATURES, *categories)


def with_calendar_groups(hours: DataFrame) -> DataFrame:
    """Add hour, weekday, month, weekend flag and travel period."""
    return hours.withColumns(clock.calendar_columns(F.col("date_time")))
