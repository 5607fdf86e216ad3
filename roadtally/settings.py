"""Default Spark settings applied while a job runs. Values set explicitly on the session always take precedence."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, and whole-stage codegen for scoring 22 features can exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Count data compresses so well that even a 1 MB partition takes a second to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # 1 MB of Parquet holds over 100,000 reports, and a deduplication task keeps its whole partition in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
}

STREAM_DEFAULTS = JOB_DEFAULTS | {
    # Keep state on disk in RocksDB, with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_INPUT_BYTES_PER_PARTITION = 8 * 1024 * 1024


@contextmanager
def tuned(
    spark: SparkSession, defaults: dict[str, str] = JOB_DEFAULTS
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys. Local mode defaults to one shuffle partition per core."""
    if spark.sparkContext.master.startswith("local"):
        defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            **defaults,
        }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def sized_for(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Apply the job defaults, scaling the shuffle partition count with the Parquet input to bound partition size."""
    with tuned(spark):
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            input_bytes // _INPUT_BYTES_PER_PARTITION,
        )
        partition_conf = {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
        }
        with tuned(spark, partition_conf):
            yield
