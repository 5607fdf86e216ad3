"""A small neural network shared by all stations, with data-parallel training.

MLlib has no neural network regressor. Each epoch is one Spark job that sums the gradient over all training rows,
followed by one Adam step. Rows are hashed into fixed blocks whose gradients are summed as fixed-point integers,
so the weights do not depend on the number of tasks. An epoch transfers only weights and gradients, never rows.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.clock import HOURS_PER_WEEK
from roadtally.models.catalog import SEED
from roadtally.models.shared import (
    INDICATOR_SLICE,
    NUM_NUMERIC_FEATURES,
    TrainingSet,
    Scorer,
    with_relative_volume,
)
from roadtally.schemas import HOUR_KEY
from roadtally.sources import folders
from roadtally.sources.tables import cached


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters. Training stops once validation loss has not improved by ``tolerance`` in ``patience`` epochs."""

    max_passes: int = 250
    hidden_units: tuple[int, ...] = (64, 32)
    withheld_share: float = 0.15
    patience: int = 10
    tolerance: float = 5e-4
    learning_rate: float = 0.02


FAST_NETWORK_SETTINGS = NetworkSettings(max_passes=80)

# Offsets of the one-hot features in the input layer. Each row stores the indices of its three active indicators.
_MONTH_OFFSET = NUM_NUMERIC_FEATURES + HOURS_PER_WEEK
_HOLIDAY_OFFSET = _MONTH_OFFSET + 12

# Decay rates of Adam's moment estimates (beta1 and beta2).
_MOMENTUM_DECAY, _VARIANCE_DECAY = 0.8, 0.99

# Indicators are sparse, so their weights need larger steps than those of standardised numeric features.
_INDICATOR_STEP_MULTIPLIER = 4

_BLOCK_ROWS = 8192
_MAX_ROWS_PER_TASK = 500_000
_ROWS_IN_CPU_CACHE = 448
_FIXED_POINT_SCALE = 2.0**48
_MAX_COLLECTED = 64


@dataclass(frozen=True)
class Network:
    """A fitted network. ``means`` and ``scales`` standardise the numeric features and the label (last element)."""

    kind: ClassVar[str] = "network"
    layer_sizes: list[int]
    weights: list[float]
    means: list[float]
    scales: list[float]
    withheld_losses: list[float]
    holidays: DataFrame = field(compare=False)

    @classmethod
    def fit(cls, training_set: TrainingSet, settings: NetworkSettings) -> Self:
        """Train the network and keep the weights with the lowest validation loss."""
        df = training_set.rows
        means, scales = _compute_scaling_stats(df).first()

        row_hash = F.xxhash64(*HOUR_KEY, F.lit(SEED))
        num_blocks = math.ceil(training_set.size / _BLOCK_ROWS)
        points_df = df.select(
            row_hash.alias("draw"),
            F.pmod(row_hash, F.lit(num_blocks)).cast("int").alias("block"),
            _encode_features(means, scales).alias("inputs"),
            ((F.col("label") - means[-1]) / scales[-1]).cast("float").alias("label"),
        )
        num_tasks = training_set.tasks(_BLOCK_ROWS, _MAX_ROWS_PER_TASK)
        packed_df = (
            points_df.repartitionById(num_tasks, "block")
            .groupBy("block")
            .applyInArrow(_pack, "points binary")
        )
        layer_sizes = [
            _HOLIDAY_OFFSET + 1 + training_set.holidays.count(),
            *settings.hidden_units,
            1,
        ]
        with cached(packed_df) as blocks_df:
            weights, losses = _Trainer(
                blocks_df, num_tasks, training_set.size, layer_sizes, settings
            ).run()
        return cls(
            layer_sizes, weights.tolist(), means, scales, losses, training_set.holidays
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        return with_relative_volume(rows, self.scorer())

    def scorer(self) -> Scorer:
        layers = _unpack_layers(np.array(self.weights), self.layer_sizes)
        (*means, label_mean), (*scales, label_scale) = self.means, self.scales
        # Shifting a categorical value converts it to its one-hot index.
        shifts = np.array(
            [*means, -NUM_NUMERIC_FEATURES, 1 - _MONTH_OFFSET, -_HOLIDAY_OFFSET]
        )
        divisors = np.array([*scales, 1, 1, 1])

        def predict(features: np.ndarray) -> np.ndarray:
            encoded = ((features.T - shifts) / divisors).astype(np.float32, order="C")
            encoded[np.isnan(encoded)] = 0
            batches = np.split(encoded, range(_BLOCK_ROWS, len(encoded), _BLOCK_ROWS))
            return (
                np.concatenate(
                    [_forward_pass(layers, batch)[-1][:, 0] for batch in batches]
                )
                * label_scale
                + label_mean
            )

        return predict

    def save(self, spark: SparkSession, path: str) -> None:
        params = {
            name: value for name, value in vars(self).items() if name != "holidays"
        }
        folders.write_text_file(spark, f"{path}/network.json", json.dumps(params))

    @classmethod
    def load(cls, spark: SparkSession, path: str, holidays: DataFrame) -> Self:
        return cls(
            **json.loads(folders.read_text_file(spark, f"{path}/network.json")),
            holidays=holidays,
        )


@dataclass(frozen=True)
class _Trainer:
    blocks: DataFrame
    tasks: int
    size: int
    layer_sizes: list[int]
    settings: NetworkSettings

    def run(self) -> tuple[np.ndarray, list[float]]:
        """Train with Adam. Return the best weights and the validation loss before training and after each epoch."""
        best_weights = weights = _initialise_weights(self.layer_sizes)
        momentum, variance = np.zeros((2, len(weights)))
        step_sizes = np.full(len(weights), self.settings.learning_rate)
        _unpack_layers(step_sizes, self.layer_sizes)[0][
            NUM_NUMERIC_FEATURES:_MONTH_OFFSET
        ] *= _INDICATOR_STEP_MULTIPLIER
        losses, stalled_epochs = [], 0
        # Each job evaluates the weights before updating them, so the last epoch needs one extra job.
        while (
            len(losses) <= self.settings.max_passes
            and stalled_epochs < self.settings.patience
        ):
            gradient, loss = self._sum_over_blocks(weights)
            best_loss = min(losses, default=math.inf)
            stalled_epochs = (
                0 if loss < best_loss - self.settings.tolerance else stalled_epochs + 1
            )
            best_weights = weights if loss < best_loss else best_weights
            losses.append(loss)

            momentum = _MOMENTUM_DECAY * momentum + (1 - _MOMENTUM_DECAY) * gradient
            variance = _VARIANCE_DECAY * variance + (1 - _VARIANCE_DECAY) * gradient**2
            rms = np.sqrt(variance / (1 - _VARIANCE_DECAY ** len(losses))) + 1e-8
            weights = (
                weights
                - step_sizes * momentum / (1 - _MOMENTUM_DECAY ** len(losses)) / rms
            ).astype(np.float32)
        return best_weights, losses

    def _sum_over_blocks(self, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the gradient on the training split and the mean squared error on the validation split."""
        layers = _unpack_layers(weights, self.layer_sizes)
        num_rows = self.size
        val_fraction = self.settings.withheld_share

        def evaluate_block(block: pa.BinaryScalar) -> np.ndarray:
            points = np.frombuffer(block.as_buffer(), np.float32).reshape(
                -1, NUM_NUMERIC_FEATURES + 4
            )
            val_points, train_points = np.split(
                points, [math.ceil(len(points) * val_fraction)]
            )
            loss = len(points) * np.mean(
                (_forward_pass(layers, val_points[:, :-1])[-1] - val_points[:, -1:])
                ** 2
            )
            partial_sum = np.append(
                _compute_gradient(layers, train_points), loss
            ).astype(float)
            return np.rint(partial_sum / num_rows * _FIXED_POINT_SCALE).astype(np.int64)

        def evaluate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _sum_partials(
                evaluate_block(block) for batch in batches for block in batch["points"]
            )

        partials_df = self.blocks.mapInArrow(evaluate_partition, "part binary")
        if self.tasks > _MAX_COLLECTED:
            num_reducers = min(_MAX_COLLECTED, math.ceil(self.tasks / _MAX_COLLECTED))
            partials_df = partials_df.repartition(num_reducers).mapInArrow(
                _sum_partial_batches, "part binary"
            )
        total = (
            sum(np.frombuffer(row.part, np.int64) for row in partials_df.collect())
            / _FIXED_POINT_SCALE
        )
        return total[:-1], float(total[-1])


def _compute_scaling_stats(rows: DataFrame) -> DataFrame:
    """Return one row of means and scales for the numeric features and label. Indicator scales derive from the means."""
    values = [*(f"numbers[{i}]" for i in range(NUM_NUMERIC_FEATURES)), "label"]
    names = [f"value_{i}" for i in range(len(values))]
    scales = [f"if(min({x}) < max({x}), stddev_pop({x}), 1)" for x in names]
    scales[INDICATOR_SLICE] = [
        f"if(avg({x}) NOT IN (0, 1), sqrt(avg({x}) * (1 - avg({x}))), 1)"
        for x in names[INDICATOR_SLICE]
    ]
    # Round to mask floating-point differences caused by the order in which partitions are summed.
    means = F.array(*(F.expr(f"float(round(coalesce(avg({x}), 0), 6))") for x in names))
    return (
        rows.selectExpr(*values)
        .toDF(*names)
        .agg(means, F.array(*(F.expr(f"float({scale})") for scale in scales)))
    )


def _encode_features(means: list[float], scales: list[float]) -> Column:
    """Build an array of the standardised numeric features followed by the three active one-hot indices."""
    scaled = (
        f"(numbers[{i}] - ({means[i]}D)) / {scales[i]}D"
        for i in range(NUM_NUMERIC_FEATURES)
    )
    indices = (
        f"{NUM_NUMERIC_FEATURES} + hour_of_week",
        f"{_MONTH_OFFSET} + month - 1",
        f"{_HOLIDAY_OFFSET} + holiday_code",
    )
    return F.array(
        *(F.expr(f"coalesce({value}, 0)") for value in (*scaled, *indices))
    ).cast("array<float>")


def _pack(block: pa.Table) -> pa.Table:
    """Serialise a block, in random row order, as one binary matrix that each epoch can read without conversion."""
    block = block.sort_by("draw")
    features = (
        block["inputs"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    return pa.table(
        {"points": [np.column_stack([features, block["label"].to_numpy()]).tobytes()]}
    )


def _sum_partial_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_partials(
        np.frombuffer(part.as_buffer(), np.int64)
        for batch in batches
        for part in batch["part"]
    )


def _sum_partials(partials: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(partials)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"part": [total.tobytes()]})


def _initialise_weights(layer_sizes: list[int]) -> np.ndarray:
    """Return Glorot-uniform weights. One-hot weights start at 0 so that unseen categories have no effect."""
    rng = np.random.default_rng(SEED)
    weights = np.concatenate(
        [
            rng.uniform(-1, 1, (m + 1) * n) * math.sqrt(6 / (m + n))
            for m, n in pairwise(layer_sizes)
        ]
    )
    _unpack_layers(weights, layer_sizes)[0][NUM_NUMERIC_FEATURES:-1] = 0
    return weights.astype(np.float32)


def _unpack_layers(weights: np.ndarray, layer_sizes: list[int]) -> list[np.ndarray]:
    """Split a flat weight vector into one matrix view per layer, with the bias in the last row."""
    shapes = [(m + 1, n) for m, n in pairwise(layer_sizes)]
    parts = np.split(weights, np.cumsum([m * n for m, n in shapes[:-1]]))
    return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]


def _forward_pass(layers: list[np.ndarray], features: np.ndarray) -> list[np.ndarray]:
    """Return the hidden and output layer activations. One-hot features are applied as embedding lookups."""
    first_layer, *remaining_layers = layers
    activations = [
        features[:, :NUM_NUMERIC_FEATURES] @ first_layer[:NUM_NUMERIC_FEATURES]
    ]
    one_hot_indices = features[:, NUM_NUMERIC_FEATURES:].T.astype(int, order="C")
    for start in range(0, len(features), _ROWS_IN_CPU_CACHE):
        chunk = activations[0][start : start + _ROWS_IN_CPU_CACHE]
        chunk += first_layer[-1]
        for indices in one_hot_indices[:, start : start + _ROWS_IN_CPU_CACHE]:
            chunk += first_layer.take(indices, axis=0)
    for layer in remaining_layers:
        np.maximum(activations[-1], 0, out=activations[-1])
        activations.append(activations[-1] @ layer[:-1])
        activations[-1] += layer[-1]
    return activations


def _compute_gradient(layers: list[np.ndarray], points: np.ndarray) -> np.ndarray:
    """Compute the gradient of half the sum of squared errors on ``points``, whose last column is the label."""
    *hidden, output = _forward_pass(layers, points[:, :-1])
    error, layer_grads = output - points[:, -1:], []
    for activations, layer in zip(hidden[::-1], layers[:0:-1], strict=True):
        layer_grads = [(activations.T @ error).ravel(), error.sum(axis=0), *layer_grads]
        # The activations are no longer needed, so reuse their buffer for the backpropagated error.
        relu_mask = activations > 0
        error = np.dot(error, layer[:-1].T, out=activations)
        error *= relu_mask

    first_grad = np.zeros(layers[0].shape)
    first_grad[:NUM_NUMERIC_FEATURES], first_grad[-1] = points[
        :, :NUM_NUMERIC_FEATURES
    ].T @ error, np.einsum("ij->j", error)
    hours, months, holidays = points[:, NUM_NUMERIC_FEATURES:-1].T.astype(int)
    hour_indices, sums = _sum_by_key(hours, error)
    first_grad[hour_indices] = sums
    # There are few distinct (holiday, month) pairs, so aggregate the errors once on a composite key.
    pair_keys, sums = _sum_by_key(
        (holidays - _HOLIDAY_OFFSET) * 12 + months - _MONTH_OFFSET, error
    )
    np.add.at(first_grad, _MONTH_OFFSET + pair_keys % 12, sums)
    np.add.at(first_grad, _HOLIDAY_OFFSET + pair_keys // 12, sums)
    return np.concatenate([first_grad.ravel(), *layer_grads])


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys`` and the sum of ``rows`` for each key."""
    order = keys.astype(np.min_scalar_type(keys.max(initial=0))).argsort(kind="stable")
    counts = np.bincount(keys)
    distinct_keys = np.flatnonzero(counts)
    sums = np.empty((len(distinct_keys), rows.shape[1]))
    for total, (start, end) in zip(
        sums, pairwise([0, *counts[distinct_keys].cumsum().tolist()]), strict=True
    ):
        np.einsum("ij->j", rows.take(order[start:end], axis=0).astype(float), out=total)
    return distinct_keys, sums
