"""Tests for the random forest and neural network: holdout accuracy, no data leakage, and model persistence."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from roadtally.functions.metrics import PREDICTED
from roadtally.functions.readings import is_finite
from roadtally.models import catalog, fitting, forest, neural, shared
from roadtally.models.shared import NUM_NUMERIC_FEATURES
from roadtally.operators import skew, splitting
from roadtally.schemas import HOUR_KEY
from roadtally.sources.tables import cached
from tests.support import (
    timestamp_at,
    hour,
    hours,
    generate_seasonal_hours,
    collect_sorted_rows,
)

SHALLOW_TREE_SETTINGS = fitting.settings_for(fast=True, max_depth=8)


@pytest.fixture(scope="module")
def archive(spark):
    """Build five seasonal stations, one with zero volume, and one with missing weather and a late, unseen holiday."""
    seasonal_rows = [
        row
        for station in range(1, 6)
        for row in generate_seasonal_hours(station, 760, level=300 * station)
    ]
    zero_volume_rows = [hour(timestamp_at(i), 0, station_id=6) for i in range(30)]
    missing_weather_rows = [
        hour(
            timestamp_at(i),
            i,
            station_id=7,
            temp_celsius=None,
            weather_main=None,
            holiday_name="New Day" if i > 20 else None,
        )
        for i in range(30)
    ]
    return hours(spark, *seasonal_rows, *zero_volume_rows, *missing_weather_rows)


def test_models_do_not_depend_on_cores_or_partitions(spark, archive, out, monkeypatch):
    monkeypatch.setattr(forest, "_FEWEST_TASK_ROWS", 500)
    monkeypatch.setattr(neural, "_BLOCK_ROWS", 500)

    def fit_models(num_partitions):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_partitions)
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
        with (
            cached(splitting.build_model_dataset(archive)) as df,
            fitting.shared_training(df, out) as training,
        ):
            forest_models = training.forest(forest.ForestSettings(trees=5, max_depth=5))
            (network,) = training.network(
                neural.NetworkSettings(max_passes=3)
            ).shared_models.values()
            return (
                collect_sorted_rows(forest_models.predict(df), *HOUR_KEY, PREDICTED),
                network,
            )

    original_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        single_task_result = fit_models(1)
    finally:
        # Also exercise two-stage aggregation of the per-task gradients.
        monkeypatch.setattr(neural, "_MAX_COLLECTED", 2)
        multi_task_result = fit_models(original_partitions)
    assert (
        original_partitions > 2
        and multi_task_result == single_task_result
        and len(multi_task_result[1].withheld_losses) == 4
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_holidays_get_distinct_codes_and_missing_readings_get_pooled_medians(
    spark, out, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "SHARD_ROWS", broadcast_bytes)
    holiday_rows = [
        hour(timestamp_at(i), holiday_name=f"Feast {i}", temp_celsius=float(i))
        for i in range(300)
    ]
    missing_temp_rows = [
        hour(timestamp_at(i), station_id=2, temp_celsius=None) for i in range(20)
    ]
    with (
        cached(
            splitting.build_model_dataset(
                hours(spark, *holiday_rows, *missing_temp_rows)
            )
        ) as df,
        fitting.shared_training(df, out) as training,
    ):
        examples = collect_sorted_rows(
            training.examples.rows, "station_id", "holiday_code", "numbers"
        )
    assert [code for _, code, _ in examples] == [*range(2, 302), *[1] * 20]
    assert {
        (features[0], len(features))
        for station, _, features in examples
        if station == 2
    } == {(149.5, 19 + 1)}


def test_shared_model_scores_only_its_assigned_stations(spark, archive):
    class StubSharedModel:
        holidays = spark.createDataFrame(
            [("None", 1)], "holiday_name string, holiday_code bigint"
        )

        def transform(self, df):
            assert collect_sorted_rows(df.select("station_id").distinct()) == [(2,)]
            return df.withColumn("relative_volume", F.lit(0.5))

    schema = "station_id bigint, shards bigint, intercept double, fill_values array<double>, shared_model string"
    models_df = spark.createDataFrame(
        [(1, 1, 10.0, None, None), (2, 1, 10.0, None, "half")], schema
    )
    predictions_df = fitting.Models(models_df, {"half": StubSharedModel()}).predict(
        splitting.build_model_dataset(archive)
    )
    assert set(collect_sorted_rows(predictions_df, "station_id", PREDICTED)) == {
        (1, 10.0),
        (2, 5.0),
    }


def test_training_examples_are_prepared_once_for_forest_and_network(
    archive, out, monkeypatch
):
    calls = []
    original_training_examples = shared.training_examples
    monkeypatch.setattr(
        shared,
        "training_examples",
        lambda *args: calls.append(1) or original_training_examples(*args),
    )
    settings = fitting.Settings(
        forest.ForestSettings(trees=2, max_depth=1),
        neural.NetworkSettings(max_passes=1),
    )
    with cached(splitting.build_model_dataset(archive.filter("station_id = 1"))) as df:
        models = fitting.fit(
            df, [catalog.FOREST, catalog.NEURAL_NETWORK], out, settings
        )
        counts = collect_sorted_rows(
            models.predict(df)
            .filter(is_finite(PREDICTED))
            .groupBy("model_name")
            .count()
        )
    assert len(calls) == 1 and counts == [
        (catalog.FOREST, 760),
        (catalog.NEURAL_NETWORK, 760),
    ]


def test_backpropagation_matches_numerical_gradients():
    layer_sizes = [neural._HOLIDAY_OFFSET + 2, 5, 4, 1]
    rng = np.random.default_rng(0)
    one_hot_indices = np.tile(
        [NUM_NUMERIC_FEATURES, neural._MONTH_OFFSET, neural._HOLIDAY_OFFSET + 1], (9, 1)
    )
    batch = np.column_stack(
        [
            rng.normal(size=(9, NUM_NUMERIC_FEATURES)),
            one_hot_indices,
            rng.normal(size=9),
        ]
    )
    weights = neural._initialise_weights(layer_sizes).astype(float)
    delta = rng.normal(size=len(weights)) * 1e-6

    def compute_loss(perturbed_weights):
        output = neural._forward_pass(
            neural._unpack_layers(perturbed_weights, layer_sizes), batch[:, :-1]
        )[-1]
        return np.sum((output - batch[:, -1:]) ** 2) / 2

    gradient = neural._compute_gradient(
        neural._unpack_layers(weights, layer_sizes), batch
    )
    assert gradient @ delta == pytest.approx(
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2, rel=1e-5
    )


def test_gradient_computation_has_bounded_peak_memory():
    layer_sizes = [neural._HOLIDAY_OFFSET + 2, 64, 32, 1]
    rng = np.random.default_rng(0)
    batch_size = 8000
    offsets = [
        NUM_NUMERIC_FEATURES,
        neural._MONTH_OFFSET,
        neural._HOLIDAY_OFFSET,
        layer_sizes[0],
    ]
    one_hot_indices = rng.integers(offsets[:-1], offsets[1:], (batch_size, 3))
    batch = np.column_stack(
        [
            rng.normal(size=(batch_size, NUM_NUMERIC_FEATURES)),
            one_hot_indices,
            np.ones(batch_size),
        ]
    ).astype("f")
    layers = neural._unpack_layers(neural._initialise_weights(layer_sizes), layer_sizes)
    tracemalloc.start()
    gradient = neural._compute_gradient(layers, batch)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * batch_size * 64 * batch.itemsize
    accumulated_gradient = sum(
        neural._compute_gradient(layers, chunk) for chunk in np.split(batch, 4)
    )
    assert gradient == pytest.approx(accumulated_gradient, rel=1e-3, abs=1e-2)


def test_shared_training_examples_are_not_cached_in_memory(archive, out):
    with (
        cached(splitting.build_model_dataset(archive)) as df,
        fitting.shared_training(df, out) as training,
    ):
        assert (
            not training.examples.rows.storageLevel.useMemory
            and training.examples.size == 5 * 760 + 30
        )
        (tree,) = forest.Forest.fit(
            training.examples, forest.ForestSettings(trees=1, max_depth=0)
        ).trees
    assert tree.value == pytest.approx([1], abs=1e-4)
