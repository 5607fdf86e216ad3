"""Preprocessing and scoring helpers for the forest and the neural network, the models shared by all stations.

A shared model is trained across all partitions, so a station's rows need not be colocated in one task. It uses
the 22 features and the station's *baseline*, its mean training volume, and predicts volume relative to that baseline.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.models.additive import FILLED_INPUTS
from roadtally.models.in_task import weather_indicators
from roadtally.operators import ordering, skew
from roadtally.operators.features import (
    CONDITION_FEATURES,
    NUMERIC_FEATURES,
    READING_FEATURES,
    pack_indicators,
)
from roadtally.schemas import HOUR_KEY
from roadtally.sources.tables import run_concurrently, write_table

# Length of the `numbers` array: the numeric features plus the station baseline.
NUM_NUMERIC_FEATURES = len(NUMERIC_FEATURES) + 1

# Position of the weather indicators within `numbers`.
INDICATOR_SLICE = slice(
    len(NUMERIC_FEATURES) - len(CONDITION_FEATURES), len(NUMERIC_FEATURES)
)

# Predicts the relative volume for each example in a matrix from `build_feature_matrix`.
Scorer = Callable[[np.ndarray], np.ndarray]

_NAME_BLOCKS = 64


class SharedModel(Protocol):
    """A model shared by all stations. An optional ``scorer`` method returns a ``Scorer`` for NumPy input."""

    kind: ClassVar[str]
    holidays: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``relative_volume`` to the output of ``with_shared_features``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, excluding its holiday lookup table, to a new directory."""


@dataclass(frozen=True)
class TrainingSet:
    """Training rows, their row count, and the holiday lookup table used to encode them."""

    rows: DataFrame
    size: int
    holidays: DataFrame

    def tasks(self, min_rows_per_task: int, max_rows_per_task: int) -> int:
        """Return the smallest task count that loads all cores evenly, as task startup is costly in iterative jobs."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(
            math.ceil(self.size / min_rows_per_task),
            cores * math.ceil(self.size / max_rows_per_task / cores),
        )


def fit_preprocessing(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Compute the station context and holiday codes concurrently and write them under ``folder``.

    The context holds each station's baseline as ``intercept`` and its fill values: the station medians, falling
    back to the global medians.
    """
    stats_df = skew.compute_station_medians(
        rows, READING_FEATURES, F.avg("traffic_volume").alias("intercept")
    )
    global_medians, stats_df, holidays = run_concurrently(
        rows.sparkSession,
        lambda: F.lit(skew.compute_global_medians(rows, READING_FEATURES)).cast(
            "array<double>"
        ),
        partial(write_table, stats_df, f"{folder}/own_medians"),
        lambda: write_table(fit_holiday_codes(rows), f"{folder}/holidays"),
    )
    fill_values = F.zip_with(
        "fill_values", global_medians, lambda median, fallback: F.nvl(median, fallback)
    )
    return (
        write_table(
            stats_df.withColumn("fill_values", fill_values), f"{folder}/context"
        ),
        holidays,
    )


def fit_holiday_codes(rows: DataFrame) -> DataFrame:
    """Map each ``holiday_name`` to a ``holiday_code``, its 1-based frequency rank."""
    block_key = F.struct(
        -F.col("count"), F.pmod(F.xxhash64("holiday_name"), F.lit(_NAME_BLOCKS))
    )
    names_df = (
        rows.groupBy("holiday_name")
        .count()
        .select("holiday_name", block_key.alias("block"))
    )
    offsets_df = ordering.with_block_offsets(
        names_df.groupBy("block").agg(F.count("*").alias("block_rows")), [], "block"
    )
    ranked_df = ordering.number_rows(names_df, offsets_df, ["block"], "holiday_name")
    return ranked_df.selectExpr("holiday_name", "row_position + 1 AS holiday_code")


def with_shared_features(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``numbers`` and ``holiday_code`` (0 for unseen holidays) to rows already joined to the station context.

    A reading remains null only if it was missing for every station in the training data.
    """
    # Join on a copy of the key to preserve the column order.
    keyed_df = df.withColumn("name", F.col("holiday_name"))
    codes_df = holidays.withColumnRenamed("holiday_name", "name")
    encoded_df = skew.lookup_join(
        keyed_df, codes_df, ["name"], ["station_id", "days_since_start"], "left"
    ).drop("name")
    numeric_features = F.expr(f"array({', '.join(FILLED_INPUTS)}, log1p(intercept))")
    return encoded_df.withColumns(
        {"numbers": numeric_features, "holiday_code": F.expr("nvl(holiday_code, 0)")}
    )


def build_feature_columns() -> list[Column]:
    """Build the feature columns sent to Python workers, packing the indicators into one to cut serialisation cost."""
    numeric_exprs = [f"numbers[{i}]" for i in range(NUM_NUMERIC_FEATURES)]
    columns = [*map(F.expr, (*numeric_exprs, "hour_of_week", "month", "holiday_code"))]
    columns[INDICATOR_SLICE] = [pack_indicators(numeric_exprs[INDICATOR_SLICE])]
    return [column.alias(f"shared_{i}") for i, column in enumerate(columns)]


def build_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert the columns from ``build_feature_columns`` to a matrix with one row per feature.

    The numeric features come first, followed by hour of week, month and holiday code. Missing values are NaN.
    """
    arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
    arrays[INDICATOR_SLICE.start] = weather_indicators(arrays[INDICATOR_SLICE.start])
    return np.vstack(arrays, dtype=float)


def with_relative_volume(rows: DataFrame, score: Scorer) -> DataFrame:
    @F.arrow_udf("double")
    def predict_relative_volume(*columns: pa.Array) -> pa.Array:
        return pa.array(score(build_feature_matrix(columns)))

    return rows.withColumn(
        "relative_volume", predict_relative_volume(*build_feature_columns())
    )


def training_examples(
    rows: DataFrame, context: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build training examples with ``numbers``, the categorical features and ``label``.

    Stations with zero traffic are excluded: their relative volume is undefined and their prediction is always 0.
    """
    return with_shared_features(
        skew.join_station_lookup(rows, context.filter("intercept > 0")), holidays
    ).selectExpr(
        *HOUR_KEY,
        "hour_of_week",
        "month",
        "holiday_code",
        "numbers",
        "traffic_volume / intercept AS label",
    )
