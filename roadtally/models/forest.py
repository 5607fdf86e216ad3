"""A random forest over all stations, grown data-parallel with one pass over the rows for each level of its trees.

The rows are binned once and cached in blocks. For a level, every block sums up its share of each tree's bootstrap
sample by node and possible split; Spark groups the sums by tree, and only the best splits are collected. Draws
follow from a row's key and sums are whole numbers, so the trees are the same on any number of tasks.

Of two siblings only the smaller is summed. The other has its parent's sums, kept from the level before, less those.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.clock import HOURS_PER_WEEK
from roadtally.models.catalog import SEED
from roadtally.models.shared import (
    NUM_NUMERIC_FEATURES,
    TrainingSet,
    Scorer,
    build_feature_columns,
    build_feature_matrix,
    with_relative_volume,
)
from roadtally.schemas import HOUR_KEY
from roadtally.sources.folders import scratch_folder
from roadtally.sources.tables import cached, read_table, write_table


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Without ``max_depth``, trees grow to the minimum leaf size, so model size scales with the data."""

    trees: int = 250
    min_leaf_rows: int = 2
    input_share: float = 0.7
    max_depth: int | None = None


FAST_FOREST = ForestSettings(trees=60)

# Trees split ordinal features well, so hour of week is encoded as hour and weekday rather than 168 one-hot columns.
_CATEGORICAL_INPUTS = (
    "hour_of_week % 24",
    "hour_of_week div 24",
    "month",
    "holiday_code",
)
_INPUTS = (
    *(f"numbers[{i}]" for i in range(NUM_NUMERIC_FEATURES)),
    *_CATEGORICAL_INPUTS,
)

# Features that are constant within an hour of the week.
_TIME_INPUT_SLICE = slice(NUM_NUMERIC_FEATURES, NUM_NUMERIC_FEATURES + 2)

_MAX_DEPTH = 30

# Approximate sample size for estimating quantile bin edges. All rows are then binned and used for training.
_QUANTILE_ROWS = 10_000
_BIN_BITS = 5
_BINS = 2**_BIN_BITS

# Labels are quantized to integers so that their sums, and hence the trees, never depend on task order.
_LABEL_SCALE = 4096

_FEWEST_TASK_ROWS = 5000
_MOST_TASK_ROWS = 1_000_000
_NODES_PER_GROUP = 2048
_ROWS_IN_CPU_CACHE = 16_384
_MAX_COMBINATIONS = 256

_BLOCK_SCHEMA = (
    "draws binary, labels binary, bins binary, codes binary, bundles array<array<int>>"
)
_HISTOGRAM_SCHEMA = (
    "tree int, first_node int, of_parents boolean, nodes binary, sums binary"
)
_LEVEL_SCHEMA = "tree int, first_node int, nodes binary, chosen binary, means binary, smaller binary, sums binary"

_BINNED_ROW_DTYPE = np.dtype(
    [("draw", np.int64), ("label", float), ("bins", np.uint8, len(_INPUTS))]
)


class _Tree(NamedTuple):
    """An array-backed tree. A row goes to a node's ``child``, or to ``child + 1`` if its ``input`` exceeds ``threshold``.

    A leaf is its own child and has an infinite threshold. Nodes are numbered breadth-first.
    """

    input: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray


class _BinnedTree(NamedTuple):
    """A tree for binned rows. The next node is ``(step + bin) >> _BIN_BITS``; bins above the threshold carry into the node ID."""

    input: np.ndarray
    step: np.ndarray
    depth: int


class _Frontier(NamedTuple):
    """The leaves on a tree's deepest level: sibling pairs starting at node ``first``, and the ``smaller`` of each pair."""

    first: int
    smaller: np.ndarray


class _CandidateSplits(NamedTuple):
    """All candidate splits, ordered by feature, each with its ``threshold`` and the last ``bin`` that does not exceed it."""

    input: np.ndarray
    bin: np.ndarray
    threshold: np.ndarray


@dataclass(frozen=True)
class Forest:
    kind: ClassVar[str] = "forest"
    trees: list[_Tree]
    holidays: DataFrame

    @classmethod
    def fit(cls, training_set: TrainingSet, settings: ForestSettings) -> Self:
        points = training_set.rows.withColumns(
            {
                "draw": F.xxhash64(*HOUR_KEY, F.lit(SEED)),
                "label": F.expr(f"rint(label * {_LABEL_SCALE})"),
            }
        )
        splits = _find_candidate_splits(
            points.select("draw", *_input_columns()), training_set.size
        )
        frontiers = dict.fromkeys(range(settings.trees), _Frontier(0, np.zeros(1, int)))
        level_df = None
        num_tasks = training_set.tasks(_FEWEST_TASK_ROWS, _MOST_TASK_ROWS)
        with (
            cached(_build_binned_blocks(points, num_tasks, splits)) as blocks_df,
            scratch_folder(points.sparkSession, "forest-levels") as checkpoint_dir,
        ):
            trees = [
                _make_leaves(
                    0,
                    np.array(
                        [_sum_labels(blocks_df) / training_set.size / _LABEL_SCALE]
                    ),
                )
            ] * settings.trees
            max_depth = _MAX_DEPTH if settings.max_depth is None else settings.max_depth
            for depth in range(1, max_depth + 1):
                histograms_df = _node_histograms(blocks_df, trees, frontiers, splits)
                if level_df is not None:
                    histograms_df = histograms_df.union(
                        _parent_histograms(level_df, trees, frontiers)
                    )
                best_splits_df = _find_best_splits(
                    histograms_df, splits, settings, keep_sums=depth < max_depth
                )
                level_df = write_table(best_splits_df, f"{checkpoint_dir}/{depth % 2}")
                frontiers = _grow_level(trees, level_df, splits)
                if not frontiers:
                    break
        return cls(trees, training_set.holidays)

    def transform(self, rows: DataFrame) -> DataFrame:
        return with_relative_volume(rows, self.scorer())

    def scorer(self) -> Scorer:
        nodes = _Tree(*map(np.concatenate, zip(*self.trees, strict=True)))
        thresholds = _thresholds_by_input(nodes.input, nodes.threshold)
        trees = [(_to_binned_tree(tree, thresholds), tree.value) for tree in self.trees]

        def predict(features: np.ndarray) -> np.ndarray:
            bins, inverse_indices = _distinct_rows(_bin_inputs(features, thresholds))
            total = sum(
                values.take(_find_leaves(binned_tree, bins))
                for binned_tree, values in trees
            )
            return total.take(inverse_indices) / len(trees)

        return predict

    def save(self, spark: SparkSession, path: str) -> None:
        node_tables = (
            pa.table(
                {
                    "tree": np.full(len(tree.child), tree_id),
                    "node": np.arange(len(tree.child)),
                    **tree._asdict(),
                }
            )
            for tree_id, tree in enumerate(self.trees)
        )
        spark.createDataFrame(pa.concat_tables(node_tables)).write.parquet(
            f"{path}/nodes"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, holidays: DataFrame) -> Self:
        nodes_pdf = (
            read_table(spark, f"{path}/nodes", "the forest's nodes")
            .toArrow()
            .to_pandas()
            .sort_values("node")
        )
        trees = [
            _Tree(*(tree_pdf[name].to_numpy() for name in _Tree._fields))
            for _, tree_pdf in nodes_pdf.groupby("tree")
        ]
        return cls(trees, holidays)


def _input_columns() -> list[Column]:
    return [
        F.expr(f"double(coalesce({expr}, 0)) AS input_{i}")
        for i, expr in enumerate(_INPUTS)
    ]


def _make_leaves(first_node: int, values: np.ndarray) -> _Tree:
    num_leaves = len(values)
    return _Tree(
        np.zeros(num_leaves, int),
        np.full(num_leaves, np.inf),
        first_node + np.arange(num_leaves),
        values,
    )


def _apply_splits(
    tree: _Tree,
    nodes: np.ndarray,
    chosen: np.ndarray,
    leaf_values: np.ndarray,
    splits: _CandidateSplits,
) -> _Tree:
    """Return a copy of the tree with the ``chosen`` splits applied at ``nodes``, adding two leaves per split."""
    new_tree = _Tree(
        *map(
            np.concatenate,
            zip(tree, _make_leaves(len(tree.child), leaf_values), strict=True),
        )
    )
    new_tree.input[nodes], new_tree.threshold[nodes] = (
        splits.input[chosen],
        splits.threshold[chosen],
    )
    new_tree.child[nodes] = len(tree.child) + 2 * np.arange(len(nodes))
    return new_tree


def _grow_level(
    trees: list[_Tree], level: DataFrame, splits: _CandidateSplits
) -> dict[int, _Frontier]:
    """Add a level to ``trees`` in place and return the frontiers of the trees that grew."""
    frontiers = {}
    for tree_id, tree_pdf in (
        level.drop("sums")
        .toArrow()
        .to_pandas()
        .sort_values("first_node")
        .groupby("tree")
    ):
        nodes, chosen, smaller_side = (
            np.frombuffer(b"".join(tree_pdf[name]), int)
            for name in ("nodes", "chosen", "smaller")
        )
        first_node = len(trees[tree_id].child)
        leaf_values = np.frombuffer(b"".join(tree_pdf["means"])) / _LABEL_SCALE
        trees[tree_id] = _apply_splits(
            trees[tree_id], nodes, chosen, leaf_values, splits
        )
        frontiers[tree_id] = _Frontier(
            first_node, trees[tree_id].child[nodes] + smaller_side
        )
    return frontiers


def _bin_inputs(features: np.ndarray, thresholds: list[np.ndarray]) -> np.ndarray:
    """Bin a ``build_feature_matrix`` result for each of ``_INPUTS``. A value's bin is the number of thresholds it exceeds."""
    *numeric_features, hour_of_week, month, holiday = np.where(
        np.isnan(features), 0, features
    )
    weekday, hour = np.divmod(hour_of_week.astype(np.uint8), 24)
    bins = np.zeros((len(_INPUTS), len(month)), np.uint8)
    for feature_bins, column, edges in zip(
        bins,
        (*numeric_features, hour, weekday, month, holiday),
        thresholds,
        strict=True,
    ):
        # With so few thresholds, comparing against all of them is faster than a binary search.
        (column.astype(float, copy=False) > edges[:, None]).sum(
            axis=0, dtype=np.uint8, out=feature_bins
        )
    return bins.T.copy()


def _as_binary(bins: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(len(_INPUTS)), len(bins), [None, pa.py_buffer(bins.tobytes())]
    )


def _distinct_rows(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated binned rows and their inverse indices. Duplicates always reach the same leaves."""
    encoded = _as_binary(bins).dictionary_encode()
    inverse_indices = encoded.indices.to_numpy()
    unique_indices = np.zeros(len(encoded.dictionary), int)
    unique_indices[inverse_indices] = np.arange(len(bins))
    return bins.take(unique_indices, axis=0), inverse_indices


def _thresholds_by_input(
    feature_ids: np.ndarray, thresholds: np.ndarray
) -> list[np.ndarray]:
    return [
        np.unique(thresholds[(feature_ids == i) & (thresholds < np.inf)])
        for i in range(len(_INPUTS))
    ]


def _to_binned_tree(tree: _Tree, thresholds: list[np.ndarray]) -> _BinnedTree:
    is_split = tree.threshold < np.inf
    step = tree.child << _BIN_BITS
    for i, edges in enumerate(thresholds):
        node_mask = is_split & (tree.input == i)
        step[node_mask] += _BINS - 1 - edges.searchsorted(tree.threshold[node_mask])
    depth, level_end = 0, 1
    while level_end < len(step):
        depth = depth + 1
        level_end = 1 + 2 * is_split[:level_end].sum()
    return _BinnedTree(tree.input, step, depth)


def _find_leaves(tree: _BinnedTree, bins: np.ndarray) -> np.ndarray:
    """Return the leaf of each binned row. Indices are always in range; wrapping is just cheaper than bounds checking."""
    leaves = np.zeros(len(bins), int)
    for start in range(0, len(bins), _ROWS_IN_CPU_CACHE):
        chunk = bins[start : start + _ROWS_IN_CPU_CACHE]
        row_offsets = np.arange(0, chunk.size, len(_INPUTS))
        nodes = tree.step[0] + chunk[:, tree.input[0]] >> _BIN_BITS
        for _ in range(1, tree.depth):
            flat_indices = tree.input.take(nodes, mode="wrap")
            flat_indices += row_offsets
            nodes = tree.step.take(nodes, mode="wrap")
            nodes += chunk.take(flat_indices, mode="wrap")
            nodes >>= _BIN_BITS
        leaves[start : start + len(chunk)] = nodes
    return leaves


def _build_hourly_shortcuts(
    tree: _BinnedTree, hour_bins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve the hour and weekday splits in advance, given one binned row per hour of the week.

    For each hour, return the node that every node skips to and the maximum number of splits left on any path.
    """
    num_nodes = len(tree.step)
    num_hours = len(hour_bins)
    is_split = tree.step >> _BIN_BITS != np.arange(num_nodes)
    uses_time = np.isin(tree.input, range(len(_INPUTS))[_TIME_INPUT_SLICE])
    targets = np.tile(np.arange(num_nodes)[:, None], num_hours)
    depths = np.zeros((num_nodes, num_hours), np.uint8)
    level_ends = [0, 1]
    for _ in range(tree.depth - 1):
        level_ends.append(1 + 2 * is_split[: level_ends[-1]].sum())
    for end, start in pairwise(reversed(level_ends)):
        nodes = start + np.flatnonzero(is_split[start:end])
        children = tree.step[nodes] >> _BIN_BITS
        depths[nodes] = 1 + np.maximum(depths[children], depths[children + 1])
        nodes = nodes[uses_time[nodes]]
        flat_indices = (
            tree.step[nodes, None] + hour_bins.T[tree.input[nodes]] >> _BIN_BITS
        ) * num_hours + np.arange(num_hours)
        targets[nodes], depths[nodes] = targets.take(flat_indices), depths.take(
            flat_indices
        )
    return targets.T.copy(), depths[0]


def _find_candidate_splits(points: DataFrame, size: int) -> _CandidateSplits:
    """Place thresholds midway between adjacent sampled values, only at the quantiles for high-cardinality features."""
    sample = points.where(
        F.pmod(F.xxhash64("draw"), F.lit(size)) < _QUANTILE_ROWS
    ).toArrow()
    feature_splits = []
    for i in range(len(_INPUTS)):
        values, counts = np.unique(sample[f"input_{i}"].to_numpy(), return_counts=True)
        bin_ends = (
            np.arange(len(values) - 1)
            if len(values) <= _BINS
            else _equal_frequency_bin_ends(counts.cumsum())
        )
        finite = np.nan_to_num(values)
        feature_splits.append(
            (
                np.full(len(bin_ends), i),
                np.arange(len(bin_ends)),
                finite[bin_ends] / 2 + finite[bin_ends + 1] / 2,
            )
        )
    return _CandidateSplits(*map(np.concatenate, zip(*feature_splits, strict=True)))


def _equal_frequency_bin_ends(cum_counts: np.ndarray) -> np.ndarray:
    """Return bin ends that divide the remaining rows equally, so a very frequent value uses only one bin."""
    bin_ends, num_binned = [], 0
    for remaining_bins in range(_BINS, 1, -1):
        bin_ends.append(
            min(
                cum_counts.searchsorted(
                    num_binned + (cum_counts[-1] - num_binned) / remaining_bins
                ),
                len(cum_counts) - 2,
            )
        )
        num_binned = cum_counts[bin_ends[-1]]
    return np.unique(bin_ends)


def _build_binned_blocks(
    points: DataFrame, num_tasks: int, splits: _CandidateSplits
) -> DataFrame:
    """Bin the training rows and pack them into one row of binary arrays per task.

    A block emits a histogram for every node its rows reach. Rows with the same hour of day mostly reach the same
    nodes, so co-locating them keeps the histogram output small.
    """
    range_key = (
        "hour_of_week % 24 * 7 + hour_of_week div 24 + pmod(draw, 65536) / 65536"
    )
    thresholds = _thresholds_by_input(splits.input, splits.threshold)

    def bin_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = np.empty(len(batch), _BINNED_ROW_DTYPE)
            block_ids = batch["block"].to_numpy()
            rows["draw"], rows["label"] = (
                batch["draw"].to_numpy(),
                batch["label"].to_numpy(),
            )
            rows["bins"] = _bin_inputs(
                build_feature_matrix(
                    batch.drop_columns(["block", "draw", "label"]).columns
                ),
                thresholds,
            )
            unique_block_ids, counts = np.unique(block_ids, return_counts=True)
            chunks = np.split(rows.take(block_ids.argsort()), counts.cumsum()[:-1])
            yield pa.record_batch(
                {
                    "block": unique_block_ids,
                    "rows": [chunk.tobytes() for chunk in chunks],
                }
            )

    def pack_block(chunks: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(chunks["rows"].to_pylist()), _BINNED_ROW_DTYPE)
        rows = rows.take(np.lexsort(rows["bins"][:, : _TIME_INPUT_SLICE.stop].T))
        return _pack(
            pa.table(
                {
                    "draw": rows["draw"],
                    "label": rows["label"],
                    "bins": _as_binary(rows["bins"]),
                }
            )
        )

    keyed_df = points.withColumn(
        "block", F.expr(f"int(({range_key}) * {num_tasks} / {HOURS_PER_WEEK})")
    )
    chunks_df = keyed_df.select(
        "block", "draw", "label", *build_feature_columns()
    ).mapInArrow(bin_and_serialize, "block int, rows binary")
    return (
        chunks_df.repartitionById(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, _BLOCK_SCHEMA)
    )


def _sum_labels(blocks_df: DataFrame) -> float:
    @F.arrow_udf("double")
    def sum_block_labels(labels: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(block_labels.as_buffer()).sum() for block_labels in labels],
            pa.float64(),
        )

    return sum(
        block_sum
        for (block_sum,) in blocks_df.select(sum_block_labels("labels")).collect()
    )


def _pack(block: pa.Table) -> pa.Table:
    """Serialize a block. Features with few bin combinations, such as weather indicators, are bundled and aggregated as one."""
    bins = b"".join(block["bins"].to_numpy(zero_copy_only=False))
    bundles, codes = [], []
    for i, column in enumerate(np.frombuffer(bins, np.uint8).reshape(len(block), -1).T):
        for bundle_id in reversed(range(len(bundles))):
            combined_codes = codes[bundle_id].astype(int) * _BINS + column
            seen = np.bincount(combined_codes) > 0
            if seen.sum() <= _MAX_COMBINATIONS:
                bundles[bundle_id].append(i)
                codes[bundle_id] = (seen.cumsum() - 1).astype(np.uint8)[combined_codes]
                break
        else:
            bundles.append([i])
            codes.append(column)
    arrays = {
        "draws": block["draw"].to_numpy(),
        "labels": block["label"].to_numpy(),
        "codes": np.array(codes),
    }
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table(
        {
            **packed,
            "bins": [bins],
            "bundles": pa.array([bundles], pa.list_(pa.list_(pa.int32()))),
        }
    )


class _Block:
    """The binned rows of one task. Sums are complex: the real part is the sample count, the imaginary part the label sum."""

    def __init__(self, packed: dict, splits: _CandidateSplits):
        self.draws = np.frombuffer(packed["draws"], np.uint64)
        self.labels = 1 + 1j * np.frombuffer(packed["labels"])
        self.bins = np.frombuffer(packed["bins"], np.uint8).reshape(len(self.draws), -1)
        self.codes = np.frombuffer(packed["codes"], np.uint8).reshape(
            -1, len(self.draws)
        )
        self.width = len(splits.input) + 1
        is_new_hour = np.diff(self.bins[:, _TIME_INPUT_SLICE], axis=0).any(axis=1)
        self.hour_starts = [
            0,
            *(np.flatnonzero(is_new_hour) + 1).tolist(),
            len(self.draws),
        ]
        # Bootstrap weights follow a Poisson(1) distribution. Precompute its inverse CDF as a lookup table.
        poisson_cdf = np.cumsum(
            [1 / math.e / math.factorial(count) for count in range(12)]
        )
        self.copies = poisson_cdf.searchsorted(
            (np.arange(2**16) + 0.5) / 2**16
        ).astype(np.uint8)
        # For each bundle: its split IDs, and a mask of the codes that each split sends left.
        self.sides = []
        for feature_ids, codes in zip(packed["bundles"], self.codes, strict=True):
            row_by_code = np.zeros(int(codes.max()) + 1, int)
            row_by_code[codes] = np.arange(len(codes))
            split_ids = np.flatnonzero(np.isin(splits.input, feature_ids))
            self.sides.append(
                (
                    split_ids,
                    (
                        self.bins[row_by_code][:, splits.input[split_ids]]
                        <= splits.bin[split_ids]
                    ).T.astype(float),
                )
            )

    def bootstrap(
        self, tree: int, row_indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return this tree's bootstrap sample as positions in ``row_indices`` (default: all rows) and weighted labels."""
        row_indices = np.arange(len(self.draws)) if row_indices is None else row_indices
        hash_multiplier = (
            np.random.default_rng([SEED, tree]).integers(2**64, dtype=np.uint64) | 1
        )
        weights = self.copies.take(
            (self.draws.take(row_indices) * hash_multiplier >> 48).view(np.int64)
        )
        sample_indices = np.flatnonzero(weights > 0)
        return sample_indices, self.labels.take(
            row_indices.take(sample_indices)
        ) * weights.take(sample_indices)

    def rows_in(
        self, tree: _BinnedTree, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows that reach one of ``leaves``, and the leaf of each row."""
        leaf_mask = np.zeros(len(tree.step), bool)
        row_chunks = [np.zeros(0, int)]
        leaf_chunks = [np.zeros(0, int)]
        leaf_mask[leaves] = True
        shortcuts = _build_hourly_shortcuts(tree, self.bins[self.hour_starts[:-1]])
        for (hour_start, hour_end), targets, depth in zip(
            pairwise(self.hour_starts), *shortcuts, strict=True
        ):
            if not depth and not leaf_mask[targets[0]]:
                continue
            hour_tree = _BinnedTree(
                tree.input.take(targets), tree.step.take(targets), depth
            )
            target_mask = leaf_mask.take(targets)
            for start in range(hour_start, hour_end, _ROWS_IN_CPU_CACHE):
                nodes = _find_leaves(
                    hour_tree,
                    self.bins[start : min(start + _ROWS_IN_CPU_CACHE, hour_end)],
                )
                match_indices = np.flatnonzero(target_mask.take(nodes))
                row_chunks.append(start + match_indices)
                leaf_chunks.append(targets.take(nodes.take(match_indices)))
        return np.concatenate(row_chunks), np.concatenate(leaf_chunks)

    def sums(
        self, rows: np.ndarray, nodes: np.ndarray, weighted_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ``nodes`` and one column per node: the left-side sum of every split, then the node total."""
        seen = np.zeros(nodes.max() + 1, bool)
        seen[nodes] = True
        node_indices = (seen.cumsum() - 1).take(nodes)
        num_nodes = seen.sum()
        sums = np.empty((self.width, num_nodes), complex)
        for codes, (split_ids, left_mask) in zip(self.codes, self.sides, strict=True):
            histogram = np.zeros((left_mask.shape[1], num_nodes), complex)
            for start in range(0, len(rows), _ROWS_IN_CPU_CACHE):
                chunk = slice(start, start + _ROWS_IN_CPU_CACHE)
                np.add.at(
                    histogram.ravel(),
                    codes.take(rows[chunk]) * num_nodes + node_indices[chunk],
                    weighted_labels[chunk],
                )
            sums[split_ids] = (left_mask @ histogram.view(float)).view(complex)
        sums[-1] = histogram.sum(axis=0)
        return np.flatnonzero(seen), sums


def _iter_node_groups(
    nodes: np.ndarray, frontier: _Frontier
) -> Iterator[tuple[int, np.ndarray | slice]]:
    """Split a frontier into bounded groups that keep siblings together. Yield each first node and a selector into ``nodes``."""
    group_size = _NODES_PER_GROUP + _NODES_PER_GROUP % 2
    for first_node in range(frontier.first, frontier.smaller[-1] + 1, group_size):
        in_group = (nodes >= first_node) & (nodes < first_node + group_size)
        if in_group.any():
            yield first_node, slice(None) if in_group.all() else in_group


def _histogram_batch(
    tree: int, first_node: int, nodes: np.ndarray, sums: np.ndarray, of_parents: bool
) -> pa.RecordBatch:
    keys = {
        "tree": np.array([tree], np.int32),
        "first_node": np.array([first_node], np.int32),
    }
    return pa.record_batch(
        {
            **keys,
            "of_parents": [of_parents],
            "nodes": [nodes.tobytes()],
            "sums": [sums.tobytes()],
        }
    )


def _node_histograms(
    blocks_df: DataFrame,
    trees: list[_Tree],
    frontiers: dict[int, _Frontier],
    splits: _CandidateSplits,
) -> DataFrame:
    """Compute per-block histograms for the smaller node of each sibling pair on the frontiers."""
    thresholds = _thresholds_by_input(splits.input, splits.threshold)
    active_trees = {
        tree_id: _to_binned_tree(trees[tree_id], thresholds) for tree_id in frontiers
    }

    def aggregate_block(block: _Block, tree_id: int) -> Iterator[pa.RecordBatch]:
        rows, leaves = block.rows_in(active_trees[tree_id], frontiers[tree_id].smaller)
        sample_indices, weighted_labels = block.bootstrap(tree_id, rows)
        rows = rows.take(sample_indices)
        leaves = leaves.take(sample_indices)
        for first_node, in_group in _iter_node_groups(leaves, frontiers[tree_id]):
            nodes, sums = block.sums(
                rows[in_group], leaves[in_group] - first_node, weighted_labels[in_group]
            )
            yield _histogram_batch(tree_id, first_node, nodes, sums.T, of_parents=False)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            _Block(packed, splits) for batch in batches for packed in batch.to_pylist()
        ):
            for tree_id in active_trees:
                yield from aggregate_block(block, tree_id)

    return blocks_df.mapInArrow(aggregate_partition, _HISTOGRAM_SCHEMA)


def _parent_histograms(
    level: DataFrame, trees: list[_Tree], frontiers: dict[int, _Frontier]
) -> DataFrame:
    """Return the histograms of the nodes split in the previous ``level``, each keyed by its larger child."""
    children = {
        tree_id: trees[tree_id].child[: frontier.first]
        for tree_id, frontier in frontiers.items()
    }

    def key_by_larger_child(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in _iter_rows(batches):
            tree_id = group["tree"]
            frontier = frontiers[group["tree"]]
            left_children = children[tree_id][np.frombuffer(group["nodes"], int)]
            larger_children = (
                2 * left_children
                + 1
                - frontier.smaller[(left_children - frontier.first) // 2]
            )
            sums = np.frombuffer(group["sums"], complex).reshape(
                len(larger_children), -1
            )
            for first_node, in_group in _iter_node_groups(larger_children, frontier):
                yield _histogram_batch(
                    tree_id,
                    first_node,
                    larger_children[in_group] - first_node,
                    sums[in_group],
                    of_parents=True,
                )

    return level.mapInArrow(key_by_larger_child, _HISTOGRAM_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _find_best_splits(
    histograms_df: DataFrame,
    splits: _CandidateSplits,
    settings: ForestSettings,
    keep_sums: bool,
) -> DataFrame:
    """Return, per node group, the ``nodes`` whose best split on a random feature subset has positive gain.

    Each node has its ``chosen`` split, the ``means`` of both sides, the ``smaller`` side and, with ``keep_sums``, its ``sums``.
    """
    width = len(splits.input) + 1
    max_features = math.ceil(settings.input_share * len(_INPUTS))

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (smaller_sums, left), larger_children, num_nodes = (
            np.zeros((2, _NODES_PER_GROUP + 1, width), complex),
            [],
            0,
        )
        for histogram in _iter_rows(batches):
            tree_id = histogram["tree"]
            first_node = histogram["first_node"]
            nodes = np.frombuffer(histogram["nodes"], int)
            sums = np.frombuffer(histogram["sums"], complex).reshape(-1, width)
            if histogram["of_parents"]:
                left[nodes] = sums
                larger_children.append(nodes)
            else:
                smaller_sums[nodes] += sums
            num_nodes = max(num_nodes, nodes[-1] + 1)
        left = left[:num_nodes]
        left += smaller_sums[:num_nodes]
        for nodes in larger_children:
            left[nodes] -= smaller_sums[nodes ^ 1]
        right = left[:, -1:] - left
        left_mean, right_mean = (
            side.imag / np.maximum(side.real, 1) for side in (left, right)
        )
        # Within a node, this is proportional to the reduction in squared error.
        gain = left.real * right.real * (left_mean - right_mean) ** 2
        gain *= np.minimum(left.real, right.real) >= settings.min_leaf_rows
        feature_ranks = (
            np.random.default_rng([SEED, tree_id, first_node + 1])
            .random((len(left), len(_INPUTS)))
            .argsort(axis=1)
        )
        gain[:, :-1] *= (feature_ranks < max_features)[:, splits.input]
        nodes = np.flatnonzero(gain.max(axis=1) > 0)
        best_splits = gain.argmax(axis=1)[nodes]
        arrays = {
            "nodes": first_node + nodes,
            "chosen": best_splits,
            "means": np.column_stack(
                [left_mean[nodes, best_splits], right_mean[nodes, best_splits]]
            ),
            "smaller": (
                right.real[nodes, best_splits] < left.real[nodes, best_splits]
            ).astype(int),
            "sums": left[nodes] if keep_sums else left[:0],
        }
        keys = {
            "tree": np.array([tree_id], np.int32),
            "first_node": np.array([first_node], np.int32),
        }
        result = pa.record_batch(
            keys | {name: [array.tobytes()] for name, array in arrays.items()}
        )
        yield result if len(nodes) else result[:0]

    num_tasks = histograms_df.sparkSession.sparkContext.defaultParallelism
    partition_id = F.expr(
        f"int((tree + first_node div {_NODES_PER_GROUP}) % {num_tasks})"
    )
    partitioned_df = histograms_df.withColumn("lane", partition_id).repartitionById(
        num_tasks, "lane"
    )
    return partitioned_df.groupBy("lane", "tree", "first_node").applyInArrow(
        select_splits, _LEVEL_SCHEMA
    )
