"""Helpers for reading input tables and writing output tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from roadtally.sources.folders import require_path

_ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a Parquet table. ``description`` identifies it in the error raised if it is missing."""
    require_path(spark, path, description)
    return spark.read.parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables from a data folder."""
    return read_table(spark, table_path(data_dir, name), f"the table {name}")


def ensure_min_parallelism(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism if the input has fewer partitions; otherwise return it unchanged."""
    min_partitions = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if frame.rdd.getNumPartitions() >= min_partitions
        else frame.repartition(min_partitions, *keys)
    )


def write_table(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and read it back, truncating the lineage of the returned DataFrame."""
    frame.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def write_json(frame: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per row, with ISO timestamps and explicit nulls, and read them back."""
    options = {"timestampNTZFormat": _ISO_TIMESTAMP_FORMAT, "ignoreNullFields": False}
    frame.write.mode("overwrite").options(**options).json(path)
    return frame.sparkSession.read.schema(frame.schema).options(**options).json(path)


def write_tables(frames: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the DataFrames concurrently, each to a subfolder named after its key."""
    spark = next(iter(frames.values())).sparkSession
    writes = [
        partial(write_table, frame, f"{folder}/{name}")
        for name, frame in frames.items()
    ]
    return dict(zip(frames, run_concurrently(spark, *writes), strict=True))


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
