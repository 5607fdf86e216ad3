"""Median polish: a station's median plus one effect each for hour of week, month and holiday.

Each sweep updates the three effects in turn with the median residual per category. Single-shard stations
run all sweeps in one task. For larger stations, every update is a Spark aggregation.
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.models import additive
from roadtally.models.baselines import fit_global_median
from roadtally.models.in_task import Columns, fit_small_stations
from roadtally.operators import skew
from roadtally.operators.features import CATEGORICAL_FEATURES
from roadtally.sources.tables import write_table

SWEEPS = 5


def fit_median_effects(
    df: DataFrame, checkpoint_dir: str, sweeps: int = SWEEPS
) -> DataFrame:
    """Return the model after each sweep, numbered by ``round_number``. Intermediate tables go to ``checkpoint_dir``."""
    df = df.select(
        *skew.STATION_GROUP_KEY, "lane", "traffic_volume", *CATEGORICAL_FEATURES
    )
    models_df = fit_small_stations(
        df,
        partial(_median_polish, sweeps=sweeps),
        additive.model_schema(df, "round_number int"),
    )
    multi_shard_df = df.filter("shards > 1")
    if multi_shard_df.isEmpty():
        return models_df
    return models_df.unionByName(
        _median_polish_distributed(multi_shard_df, checkpoint_dir, sweeps),
        allowMissingColumns=True,
    )


def _median_polish(columns: Columns, sweeps: int) -> list[dict]:
    model = {
        "station_id": columns["station_id"][0],
        "shards": 1,
        "intercept": np.median(columns["traffic_volume"]),
    }
    residuals = columns["traffic_volume"] - model["intercept"]
    encodings = {
        feature: np.unique(columns[feature], return_inverse=True)
        for feature in CATEGORICAL_FEATURES
    }
    effects = dict.fromkeys(CATEGORICAL_FEATURES, 0.0)
    history = []
    for sweep in range(1, sweeps + 1):
        for feature, (categories, codes) in encodings.items():
            delta = _median_per_code(residuals, codes)
            residuals -= delta[codes]
            effects[feature] += delta
            model[f"{feature}_weights"] = list(
                zip(categories.tolist(), effects[feature].tolist(), strict=True)
            )
        history.append(model | {"round_number": sweep})
    return history


def _median_per_code(values: np.ndarray, codes: np.ndarray) -> np.ndarray:
    sorted_values = values[np.lexsort((values, codes))]
    counts = np.bincount(codes)
    offsets = np.cumsum(counts) - counts
    return (
        sorted_values[offsets + (counts - 1) // 2]
        + sorted_values[offsets + counts // 2]
    ) / 2


def _median_polish_distributed(
    df: DataFrame, checkpoint_dir: str, sweeps: int
) -> DataFrame:
    """Run median polish in Spark. Only the small effects table changes per update; writing it truncates the lineage."""
    model_df = fit_global_median(df).drop("model_name")
    history = []
    for sweep in range(1, sweeps + 1):
        for feature in CATEGORICAL_FEATURES:
            base_df = model_df.drop(f"{feature}_weights")
            effects_df = (
                additive.with_estimate(skew.join_station_lookup(df, base_df))
                .groupBy(*skew.STATION_GROUP_KEY, feature)
                .agg(F.expr("median(traffic_volume - estimate) AS effect"))
                .groupBy(*skew.STATION_GROUP_KEY)
                .agg(additive.weight_map(feature, "effect").alias(f"{feature}_weights"))
            )
            model_df = write_table(
                base_df.join(effects_df, list(skew.STATION_GROUP_KEY)),
                f"{checkpoint_dir}/sweep-{sweep}-{feature}",
            )
        history.append(model_df.withColumn("round_number", F.lit(sweep)))
    return reduce(DataFrame.unionByName, history)
