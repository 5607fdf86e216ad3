"""Per-station least squares and linear support vector regression, solved exactly in one pass.

Both need only the feature cross-products (the Gram matrix), which has at most about 210 columns. A single-shard
station is solved within one task. For a larger station, cross-products are computed per shard and aggregated by
Spark, so only their sum is passed to the solver.

Values are shifted by an anchor: the median for a reading, otherwise the minimum. This imputes missing readings
(they become 0), makes a constant feature exactly 0, and avoids catastrophic cancellation in the variances.

The 168 hour-of-week indicators are mutually exclusive, so they are aggregated per hour and eliminated from the
normal equations, leaving a system of about 40 unknowns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally.functions.clock import HOURS_PER_WEEK
from roadtally.models import catalog
from roadtally.models.additive import model_schema
from roadtally.models.in_task import (
    Columns,
    to_numpy_columns,
    fit_small_stations,
    weather_indicators,
)
from roadtally.operators import skew
from roadtally.operators.features import (
    CATEGORICAL_FEATURES,
    CONDITION_FEATURES,
    NUMERIC_FEATURES,
    READING_FEATURES,
    pack_indicators,
)


@dataclass(frozen=True)
class LinearSpec:
    """Squared-error model configuration. ``penalty`` is the L2 penalty on all standardised weights, bias included."""

    name: str
    penalty: float
    numeric_inputs: tuple[str, ...] = NUMERIC_FEATURES


LEAST_SQUARES = LinearSpec(catalog.LEAST_SQUARES, penalty=0.0)

# With squared loss and epsilon = 0, support vector regression is ridge regression with penalty 1/(2C); C = 1.
SUPPORT_VECTOR = LinearSpec(catalog.SUPPORT_VECTOR, penalty=0.5)

# Every possible design matrix column has a code: numeric features, target, intercept, then the indicators.
_VALUE_COLUMNS = (*NUMERIC_FEATURES, "traffic_volume")
_NUM_READINGS = len(READING_FEATURES)
_TARGET_INDEX = len(NUMERIC_FEATURES)
_INTERCEPT_INDEX = _TARGET_INDEX + 1
_HOUR_OF_WEEK_OFFSET = _INTERCEPT_INDEX + 1
_MONTH_OFFSET = _HOUR_OF_WEEK_OFFSET + HOURS_PER_WEEK
_HOLIDAY_OFFSET = _MONTH_OFFSET + 12

# Eigenvalues below this fraction of the largest one indicate linearly dependent features.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class _StationMetadata:
    """Metadata shared by all shards of a station. A reading's anchor is None if all its values are missing."""

    station_id: object
    shards: int
    anchors: list[float | None]
    holidays: list[str]


def fit_linear(df: DataFrame, specs: Sequence[LinearSpec]) -> DataFrame:
    """Fit one ``traffic_volume`` model per station and spec. ``df`` should be cached."""
    schema = model_schema(df, "model_name string")
    arrow_schema = to_arrow_schema(schema)
    df = df.select(
        *skew.STATION_GROUP_KEY, "lane", "shard", *_VALUE_COLUMNS, *CATEGORICAL_FEATURES
    )
    packed_df = df.withColumn("condition_code", pack_indicators()).drop(
        *CONDITION_FEATURES
    )

    def fit_single_shard(columns: Columns) -> list[dict]:
        columns = _with_indicators(columns)
        station = _compute_station_metadata(columns)
        codes, gram = _compute_cross_products(columns, station)
        return [_build_model_row(station, codes, gram, spec) for spec in specs]

    def fit_from_cross_products(entries: pa.Table, metadata: pa.Table) -> pa.Table:
        station = _StationMetadata(**metadata.to_pylist()[0])
        codes = np.union1d(np.arange(_HOUR_OF_WEEK_OFFSET), entries["column"])
        row, column = np.searchsorted(codes, [entries["row"], entries["column"]])
        gram = np.zeros((len(codes), len(codes)))
        gram[row, column] = gram[column, row] = entries["product"].to_numpy()
        return pa.Table.from_pylist(
            [_build_model_row(station, codes, gram, spec) for spec in specs],
            arrow_schema,
        )

    models_df = fit_small_stations(packed_df.drop("shard"), fit_single_shard, schema)
    sharded_df = df.where("shards > 1")
    if sharded_df.isEmpty():
        return models_df
    metadata_df = _compute_sharded_station_metadata(sharded_df)
    grouped = _aggregate_cross_products(
        packed_df.where("shards > 1"), metadata_df
    ).groupBy("station_id")
    return models_df.union(
        grouped.cogroup(metadata_df.groupBy("station_id")).applyInArrow(
            fit_from_cross_products, schema
        )
    )


def _with_indicators(columns: Columns) -> Columns:
    return columns | dict(
        zip(
            CONDITION_FEATURES,
            weather_indicators(columns["condition_code"]),
            strict=True,
        )
    )


def _compute_station_metadata(columns: Columns) -> _StationMetadata:
    anchors = [_median_ignoring_missing(columns[name]) for name in READING_FEATURES]
    anchors += (
        np.array(
            [columns[name] for name in _VALUE_COLUMNS[_NUM_READINGS:]], dtype=float
        )
        .min(axis=1)
        .tolist()
    )
    return _StationMetadata(
        columns["station_id"][0], 1, anchors, sorted(set(columns["holiday_name"]))
    )


def _median_ignoring_missing(values: np.ndarray) -> float | None:
    """Return the non-NaN median, or None. Sorting is much faster than ``np.median`` for typical, small stations."""
    sorted_values = np.sort(values[~np.isnan(values)])
    if not len(sorted_values):
        return None
    middle, is_odd = divmod(len(sorted_values), 2)
    return (
        sorted_values[middle]
        if is_odd
        else (sorted_values[middle - 1] + sorted_values[middle]) / 2
    )


def _compute_sharded_station_metadata(df: DataFrame) -> DataFrame:
    minima = F.expr(
        f"array({', '.join(f'min({name})' for name in _VALUE_COLUMNS[_NUM_READINGS:])}) AS minima"
    )
    holidays = F.sort_array(F.collect_set("holiday_name")).alias("holidays")
    stats_df = skew.compute_station_medians(df, READING_FEATURES, minima, holidays)
    return stats_df.selectExpr(
        *skew.STATION_GROUP_KEY, "concat(fill_values, minima) AS anchors", "holidays"
    )


def _compute_cross_products(
    columns: Columns, station: _StationMetadata
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes of the design matrix columns present in the data, and their Gram matrix."""
    holiday_codes = {
        name: code for code, name in enumerate(station.holidays, _HOLIDAY_OFFSET)
    }
    indicators = np.array(
        [
            _MONTH_OFFSET + columns["month"] - 1,
            [*map(holiday_codes.get, columns["holiday_name"])],
        ]
    )
    present_codes = np.flatnonzero(np.bincount(indicators.ravel()))
    design = np.ones((_HOUR_OF_WEEK_OFFSET + len(present_codes), indicators.shape[1]))
    values = np.array([columns[name] for name in _VALUE_COLUMNS], dtype=float)
    design[:_INTERCEPT_INDEX] = np.nan_to_num(
        values - np.array(station.anchors, dtype=float)[:, None], copy=False
    )
    design[_HOUR_OF_WEEK_OFFSET:] = (indicators[0] == present_codes[:, None]) | (
        indicators[1] == present_codes[:, None]
    )

    counts = np.bincount(columns["hour_of_week"])
    hours = np.flatnonzero(counts)
    sorted_design = design.take(columns["hour_of_week"].argsort(kind="stable"), axis=1)
    hour_sums = np.add.reduceat(
        sorted_design, (counts.cumsum() - counts)[hours], axis=1
    )

    codes = np.concatenate(
        [np.arange(_HOUR_OF_WEEK_OFFSET), _HOUR_OF_WEEK_OFFSET + hours, present_codes]
    )
    hour_idx = slice(_HOUR_OF_WEEK_OFFSET, _HOUR_OF_WEEK_OFFSET + len(hours))
    other_idx = np.flatnonzero(~_is_hour_of_week(codes))
    gram = np.zeros((len(codes), len(codes)))
    gram[other_idx[:, None], other_idx] = design @ design.T
    gram[other_idx, hour_idx], gram[hour_idx, other_idx] = hour_sums, hour_sums.T
    np.fill_diagonal(gram[hour_idx, hour_idx], counts[hours])
    return codes, gram


def _is_hour_of_week(codes: np.ndarray) -> np.ndarray:
    return (codes >= _HOUR_OF_WEEK_OFFSET) & (codes < _MONTH_OFFSET)


def _aggregate_cross_products(df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Sum the non-zero upper-triangle Gram matrix entries across each station's shards, indexed by column code."""
    schema = StructType.fromDDL(
        f"station_id {dict(df.dtypes)['station_id']}, row int, column int, product double"
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_shard_entries(table: pa.Table, metadata: pa.Table) -> pa.Table:
        if not table:
            return arrow_schema.empty_table()
        station = _StationMetadata(**metadata.drop("shard").to_pylist()[0])
        codes, gram = _compute_cross_products(
            _with_indicators(to_numpy_columns(table)), station
        )
        row, column = np.nonzero(np.triu(gram))
        entries = [
            [station.station_id] * len(row),
            codes[row],
            codes[column],
            gram[row, column],
        ]
        return pa.table(entries, schema=arrow_schema)

    replicated_df = metadata_df.toDF(*metadata_df.columns).withColumn(
        "shard", F.expr("explode(sequence(0, shards - 1))")
    )
    cogrouped = df.groupBy("station_id", "shard").cogroup(
        replicated_df.groupBy("station_id", "shard")
    )
    entries_df = cogrouped.applyInArrow(compute_shard_entries, schema)
    return entries_df.groupBy("station_id", "row", "column").agg(
        F.sum("product").alias("product")
    )


def _build_model_row(
    station: _StationMetadata, codes: np.ndarray, gram: np.ndarray, spec: LinearSpec
) -> dict:
    """Build a model table row: standardise, solve, and convert the weights back to the original feature units."""
    num_rows = gram[_INTERCEPT_INDEX, _INTERCEPT_INDEX]
    mean = gram[_INTERCEPT_INDEX] / num_rows
    stddev = np.sqrt(np.maximum(np.diag(gram) / num_rows - mean**2, 0))
    is_indicator = codes >= _HOUR_OF_WEEK_OFFSET
    scale = np.where(is_indicator | (stddev == 0), 1.0, stddev)
    feature_mask = codes >= _MONTH_OFFSET
    feature_mask[:_TARGET_INDEX] = [
        name in spec.numeric_inputs for name in NUMERIC_FEATURES
    ] & (stddev[:_TARGET_INDEX] > 0)

    hour_idx = np.flatnonzero(_is_hour_of_week(codes))
    other_idx = np.append(np.flatnonzero(feature_mask), _TARGET_INDEX)
    counts = gram[_INTERCEPT_INDEX, hour_idx]
    means = mean[other_idx]
    scales = np.append(scale[feature_mask], 1)
    centred_gram = (
        gram[other_idx[:, None], other_idx] - num_rows * np.outer(means, means)
    ) / np.outer(scales, scales)
    hour_means = (gram[hour_idx[:, None], other_idx] / counts[:, None] - means) / scales
    weights, shift = np.zeros(len(codes)), 0.0
    if spec.penalty:
        frequencies = (mean * is_indicator)[feature_mask]
        weights[feature_mask], weights[hour_idx], shift = _solve_ridge(
            centred_gram, hour_means, counts, frequencies, spec.penalty
        )
    else:
        weights[feature_mask], weights[hour_idx] = _solve_least_squares(
            centred_gram, hour_means, counts
        )
    weights /= scale
    mean[:_INTERCEPT_INDEX] += np.nan_to_num(np.array(station.anchors, dtype=float))

    def get_category_weights(offset: int, categories: Sequence) -> list[tuple]:
        span = slice(*codes.searchsorted([offset, offset + len(categories)]))
        return list(
            zip(
                [categories[i] for i in (codes[span] - offset).tolist()],
                weights[span].tolist(),
                strict=True,
            )
        )

    return {
        "station_id": station.station_id,
        "shards": station.shards,
        "model_name": spec.name,
        "intercept": mean[_TARGET_INDEX] + shift - weights @ mean,
        "numeric_weights": weights[:_TARGET_INDEX],
        "hour_of_week_weights": get_category_weights(
            _HOUR_OF_WEEK_OFFSET, range(HOURS_PER_WEEK)
        ),
        "month_weights": get_category_weights(_MONTH_OFFSET, range(1, 13)),
        "holiday_name_weights": get_category_weights(_HOLIDAY_OFFSET, station.holidays),
        "fill_values": station.anchors[:_NUM_READINGS],
        "mean_values": mean[:_TARGET_INDEX],
        "scale_values": scale[:_TARGET_INDEX],
    }


def _solve_least_squares(
    centred_gram: np.ndarray, hour_means: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-norm least squares solution as (non-hour feature weights, hour-of-week weights).

    ``centred_gram`` holds the cross-products of the non-hour features, with the target last. ``hour_means`` holds
    their means per hour of week, and ``counts`` the row count per hour.
    """
    within_hour_gram = centred_gram - (hour_means.T * counts) @ hour_means
    # An hour's weight is its mean residual. A common shift does not affect predictions, so the weights sum to 0.
    offsets = hour_means - hour_means.mean(axis=0)
    features, target = offsets[:, :-1], offsets[:, -1]
    # In this basis, a vector's norm covers both the feature weights and the hour weights they imply.
    basis = np.linalg.inv(
        np.linalg.cholesky(np.eye(features.shape[1]) + features.T @ features)
    ).T
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ within_hour_gram[:-1, :-1] @ basis
    )
    basis = basis @ eigenvectors
    is_nonzero = eigenvalues > _RANK_TOLERANCE * max(
        np.linalg.eigvalsh(centred_gram[:-1, :-1])[-1], counts.max()
    )
    coordinates = basis.T @ (features.T @ target)
    coordinates[is_nonzero] = (
        basis.T[is_nonzero] @ within_hour_gram[:-1, -1] / eigenvalues[is_nonzero]
    )
    weights = basis @ coordinates
    return weights, target - features @ weights


def _solve_ridge(
    centred_gram: np.ndarray,
    hour_means: np.ndarray,
    counts: np.ndarray,
    frequencies: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the ridge solution as (non-hour feature weights, hour-of-week weights, mean prediction - mean target)."""
    # Indicators are not centred (their means are their relative frequencies), and the bias is also penalised.
    means = np.concatenate([[1], frequencies, [0]])
    num_rows = counts.sum()
    system = num_rows * np.outer(means, means)
    hour_sums = np.outer(counts, means)
    system[1:, 1:] += centred_gram
    hour_sums[:, 1:] += counts[:, None] * hour_means
    shrunk_means = hour_sums / (counts + penalty)[:, None]
    system += penalty * np.eye(len(means)) - hour_sums.T @ shrunk_means
    weights = np.linalg.solve(system[:-1, :-1], system[:-1, -1])
    hour_weights = shrunk_means[:, -1] - shrunk_means[:, :-1] @ weights
    return (
        weights[1:],
        hour_weights,
        means[:-1] @ weights + counts @ hour_weights / num_rows,
    )
