"""Joins and exact medians that handle data skew, where one key holds a large share of the rows.

AQE skew join optimisation does not apply when the other side of a join is an aggregate on the join key,
which is the usual case here, so hot keys are salted explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of rows per station passed to Python at once.
SHARD_ROWS = 50_000

# Group by these columns to build a per-station lookup that `join_station_lookup` can replicate.
STATION_GROUP_KEY = ("station_id", "shards")

_MAX_REPLICATION = 4096
_MAX_HOT_KEYS = 1000
_MAX_BROADCAST_BYTES = 64 << 20

# At this sketch accuracy, these two approximate quantiles are lower and upper bounds on the median.
_SKETCH_ACCURACY = 10_000
_MEDIAN_BOUND_QUANTILES = (0.5 - 3 / _SKETCH_ACCURACY, 0.5 + 3 / _SKETCH_ACCURACY)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Inner or left join, salting the hot keys of ``rows`` by ``salt_columns`` and replicating their lookup rows.

    The broadcast hot key list is capped at the 1,000 most frequent keys. Any key beyond that cap has
    under 0.1% of the rows and is joined unsalted.
    """
    key_hash_sql = f"xxhash64({', '.join(keys)})"
    hot_keys = F.broadcast(
        rows.groupBy(F.expr(f"{key_hash_sql} AS hot_key"))
        .count()
        .filter(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"), "hot_key")
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            "hot_key",
            f"least(ceil(count / {rows_per_salt}), {_MAX_REPLICATION}) AS salts",
        )
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.join(
            hot_keys, F.expr(f"{key_hash_sql} = hot_key"), "left"
        )
        return with_salt_counts.withColumn("salt", F.expr(salt_sql)).drop(
            "hot_key", "salts"
        )

    salted_rows = add_salt(
        rows, f"pmod(xxhash64({', '.join(salt_columns)}), coalesce(salts, 1))"
    )
    replicated_lookup = add_salt(lookup, "explode(sequence(0, coalesce(salts, 1) - 1))")
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a materialised lookup table if it is at most 64 MB as JSON; otherwise use ``salted_join``."""
    (size_bytes,) = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    if (size_bytes or 0) <= _MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, salt_columns, how)


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join arbitrarily skewed ``rows`` to an aggregate on the join key, scanning ``rows`` only once.

    AQE splits a skewed join partition only if both sides come directly from a shuffle. Coalescing
    discards the aggregate's known partitioning by the key, which forces that shuffle.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.join(lookup.coalesce(max(num_partitions, 2)), keys, how)


def with_salt(rows: DataFrame, count_column: str) -> DataFrame:
    """Salt unnumbered rows by timestamp for ``join_station_lookup``; ``count_column`` is the station's row count."""
    salt = F.expr(f"pmod(xxhash64(date_time), least(shards, {_MAX_REPLICATION}))")
    return rows.withColumn(
        "shards", F.expr(f"ceil({count_column} / {SHARD_ROWS})")
    ).withColumn("lane", salt)


def with_shards(
    rows: DataFrame, count_column: str, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Assign each station's numbered rows to shards of at most ``shard_rows`` rows.

    ``count_column`` is the station's row count. ``lane`` is the join key salt, derived from the shard number.
    """
    return rows.selectExpr(
        "*",
        f"row_position div {shard_rows} AS shard",
        f"row_position div {shard_rows} % {_MAX_REPLICATION} AS lane",
        f"ceil({count_column} / {shard_rows}) AS shards",
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before expensive work. The explicit count stops AQE from coalescing small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_shard(rows: DataFrame) -> DataFrame:
    """Repartition and sort by station and salt, so later joins and per-shard steps need no further shuffle or sort."""
    return repartition_by_keys(rows, "station_id", "lane").sortWithinPartitions(
        "station_id", "lane"
    )


def join_station_lookup(
    rows: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join sharded rows to a per-station lookup table, replicating it for each salt value (``lane``)."""
    replicated_lookup = lookup.withColumn(
        "lane", F.expr(f"explode(sequence(0, least(shards, {_MAX_REPLICATION}) - 1))")
    )
    return rows.join(replicated_lookup.drop("shards"), ["station_id", "lane"], how)


def compute_station_medians(
    rows: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each station's exact medians of continuous ``columns`` as ``fill_values``, plus any ``extra_aggs``.

    Spark's median keeps a count for each distinct value. For a multi-shard station, a quantile sketch first
    bounds the median, and values are clamped to those bounds. This preserves the median and reduces
    the distinct values to a few per ten thousand rows.
    """
    bounds = (
        rows.filter("shards > 1")
        .groupBy(*STATION_GROUP_KEY)
        .agg(_approx_median_bounds(columns))
    )
    return (
        join_station_lookup(rows, bounds, "left")
        .groupBy(*STATION_GROUP_KEY)
        .agg(_exact_medians(columns), *extra_aggs)
    )


def compute_global_medians(
    rows: DataFrame, columns: Sequence[str]
) -> list[float | None]:
    """Compute the exact medians of ``columns`` across all stations."""
    row_count, bounds = rows.agg(F.count("*"), _approx_median_bounds(columns)).first()
    bounds_column = F.lit(bounds if row_count > SHARD_ROWS else None).cast(
        "array<array<double>>"
    )
    return (
        rows.withColumn("brackets", bounds_column)
        .agg(_exact_medians(columns))
        .first()
        .fill_values
    )


def _approx_median_bounds(columns: Sequence[str]) -> Column:
    sketches = (
        f"percentile_approx({name}, array{_MEDIAN_BOUND_QUANTILES}, {_SKETCH_ACCURACY})"
        for name in columns
    )
    return F.expr(f"array({', '.join(sketches)}) AS brackets")


def _exact_medians(columns: Sequence[str]) -> Column:
    medians = (
        f"median(if({name} IS NULL, NULL, least(greatest({name}, brackets[{i}][0]), brackets[{i}][1])))"
        for i, name in enumerate(columns)
    )
    return F.expr(f"array({', '.join(medians)}) AS fill_values")
