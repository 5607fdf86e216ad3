"""Data layout helpers for the corpus operators: intermediate tables, range partitioning and bounded broadcasts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.settings import tuned
from roadtally.sources import folders

# About 200 MB as a hash table with two 64-bit key columns.
MAX_BROADCAST_KEYS = 2_000_000

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# monotonically_increasing_id() stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33


def shuffle_partitions(spark: SparkSession) -> int:
    with tuned(spark, {}):
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 6 MB instead of 64 MB, unless the session already sets a limit.

    Each batch has several off-heap copies. The setting is not restored because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "6m")


def broadcast_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size along with its class, and return a loader to call once per task."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(pickled.value)


def save(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fails if the path already exists."""
    spark = rows.sparkSession
    use_small_batches(spark)
    with tuned(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**(options or {})).parquet(
            path, partitionBy=partition_by, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage by writing a table to shared storage, which survives executor loss."""
    return save(rows, folders.new_temp_path(rows.sparkSession, label))


@contextmanager
def interim(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but for a temporary table scoped to the ``with`` block."""
    with folders.scratch_folder(rows.sparkSession, label) as path:
        yield save(rows, path)


def filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on the columns of ``keys``.

    Counts ``keys`` first and broadcasts them if they are small enough, to avoid shuffling ``rows``.
    """
    with tuned(rows.sparkSession, {}):
        can_broadcast = keys.count() <= MAX_BROADCAST_KEYS
    return rows.join(F.broadcast(keys) if can_broadcast else keys, keys.columns, how)


def shard_for_key(key: str, upper_bounds: Sequence[int]) -> Column:
    """Binary search the ascending ``upper_bounds`` for the index of the first bound >= the key. Null maps to 0."""
    bounds = F.from_json(F.lit(str(list(upper_bounds))), "array<bigint>")
    steps = F.lit(
        [1 << power for power in range(len(upper_bounds).bit_length(), -1, -1)]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) < F.col(key), acc + step
        ).otherwise(acc),
    )


def compute_shard_bounds(
    rows: DataFrame, key: str, shards: int | None = None
) -> list[int]:
    """Return the maximum key of each of up to ``shards`` ranges with similar row counts. Reads only the key column."""
    shards = shards or shuffle_partitions(rows.sparkSession)
    keys = rows.select(key).dropna()
    quantiles = keys.approxQuantile(
        key, [n / shards for n in range(1, shards + 1)], 0.05 / shards
    )
    with tuned(rows.sparkSession, {}):
        bounds = (
            keys.groupBy(
                shard_for_key(key, [min(int(q), 2**63 - 1) for q in quantiles[:-1]])
            )
            .agg(F.max(key))
            .collect()
        )
    return sorted(bound for _, bound in bounds)


def partition_by_id_range(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """Range-partition by ``doc_id``, adding a ``shard`` column and sorting each partition by id and text."""
    upper_bounds = compute_shard_bounds(docs, "doc_id", shards)
    sharded = docs.withColumn("shard", shard_for_key("doc_id", upper_bounds))
    return sharded.repartitionById(
        max(len(upper_bounds), 1), "shard"
    ).sortWithinPartitions("doc_id", "text")


def exclusive_cumsum(value_col: str, *order: Column | str) -> Column:
    """Sum ``value_col`` over all preceding rows. Runs in a single task, so use it only with a few rows per shard."""
    running_window = (
        Window.partitionBy(F.lit(0))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(running_window) - F.col(value_col)


@contextmanager
def numbered(rows: DataFrame, name: str, *order: Column | str) -> Iterator[DataFrame]:
    """Add a zero-based global row number in the given order. Range partitions are numbered in parallel, then offset."""
    sorted_rows = rows.repartitionByRange(
        shuffle_partitions(rows.sparkSession), *order
    ).sortWithinPartitions(*order)
    with interim(
        sorted_rows.withColumn(name, F.monotonically_increasing_id()), "ranges"
    ) as staged:
        staged = staged.withColumn("range", F.shiftright(name, _ROW_BITS))
        offsets = (
            staged.groupBy("range")
            .count()
            .select("range", exclusive_cumsum("count", "range").alias("shift"))
        )
        row_number = F.col("shift") + F.col(name) % (1 << _ROW_BITS)
        yield staged.join(F.broadcast(offsets), "range").select(
            *rows.columns, row_number.alias(name)
        )
