"""Tests comparing the linear models with closed-form solutions on an explicit design matrix."""

import numpy as np
import pandas as pd
import pytest

from roadtally.functions.metrics import PREDICTED
from roadtally.models import effects, linear
from roadtally.models.fitting import Models
from roadtally.operators import encoding, splitting
from roadtally.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from roadtally.operators.splitting import TRAIN, in_partition
from roadtally.settings import tuned
from roadtally.sources.tables import cached
from tests.support import (
    timestamp_at,
    hour,
    hours,
    generate_seasonal_hours,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def archive(spark):
    """Build five station time series: four sparse years, one dense month, short, constant and all-zero."""
    constant_rows = [
        hour(timestamp_at(i), volume, station_id=station)
        for station, volume in ((4, 77), (5, 0))
        for i in range(40)
    ]
    seasonal_rows = (
        generate_seasonal_hours(1, 2000, step_hours=17)
        + generate_seasonal_hours(2, 800, level=90)
        + generate_seasonal_hours(3, 30)
    )
    return hours(spark, *seasonal_rows, *constant_rows)


@pytest.fixture(scope="module")
def stations(archive):
    return dict(
        list(
            splitting.build_model_dataset(archive)
            .toArrow()
            .to_pandas()
            .groupby("station_id")
        )
    )


def build_design_matrix(
    train_df: pd.DataFrame, df: pd.DataFrame, numeric_features
) -> np.ndarray:
    medians = train_df[list(numeric_features)].dropna(axis=1, how="all").median()
    imputed_df = train_df[medians.index].fillna(medians)
    scaled_df = (
        df[medians.index].fillna(medians) - imputed_df.mean()
    ) / imputed_df.std(ddof=0).where(imputed_df.nunique() > 1, 1)
    indicators = [
        df[name] == level
        for name in CATEGORICAL_FEATURES
        for level in train_df[name].unique()
    ]
    return np.column_stack([scaled_df, *indicators, np.ones(len(df))])


def predict_svr(
    train_df: pd.DataFrame, df: pd.DataFrame, numeric_features=NUMERIC_FEATURES
) -> np.ndarray:
    x = build_design_matrix(train_df, train_df, numeric_features)
    volume = train_df.traffic_volume
    scale = volume.std(ddof=0) or 1
    weights = np.linalg.solve(
        x.T @ x + np.eye(x.shape[1]) / 2, x.T @ ((volume - volume.mean()) / scale)
    )
    return np.maximum(
        build_design_matrix(train_df, df, numeric_features) @ weights * scale
        + volume.mean(),
        0,
    )


def part(df: pd.DataFrame, *split_names: str) -> pd.DataFrame:
    return df[df.partition_name.isin(split_names)]


def approx_mae(df: pd.DataFrame, predicted: np.ndarray):
    return pytest.approx(
        np.abs(df.traffic_volume - predicted).mean(), rel=1e-8, abs=1e-9
    )


@pytest.mark.parametrize(
    "fit",
    [
        lambda df, _: linear.fit_linear(
            df, [linear.LEAST_SQUARES, linear.SUPPORT_VECTOR]
        ),
        lambda df, out: effects.fit_median_effects(df, out, 2).withColumnRenamed(
            "round_number", "model_name"
        ),
    ],
    ids=["linear", "median effects"],
)
def test_sharded_and_unsharded_predictions_match(archive, fit, out):
    def fit_and_predict(rows_per_shard: int):
        with cached(
            splitting.build_model_dataset(archive, rows_per_shard)
        ) as dataset_df:
            models = Models(fit(dataset_df.where(in_partition(TRAIN)), out))
            return collect_sorted_rows(
                models.predict(dataset_df),
                "station_id",
                "model_name",
                "date_time",
                PREDICTED,
            )

    with tuned(
        archive.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        unsharded = fit_and_predict(10_000)
        sharded = fit_and_predict(300)
    assert [row[:3] for row in sharded] == [row[:3] for row in unsharded]
    assert [row[3] for row in sharded] == pytest.approx(
        [row[3] for row in unsharded], rel=1e-6, abs=1e-4
    )
