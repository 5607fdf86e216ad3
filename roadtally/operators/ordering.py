"""Row numbering, lag and as-of joins that never sort a whole group in one task.

Each splits a group into consecutive time blocks, processes the blocks in parallel, and passes only
one or two rows per block through a window over the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import clock

_STATION_BAND_BITS = 16


def with_block_offsets(
    blocks: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Sum ``block_rows`` over the preceding blocks (``block_offset``) and over the whole group (``group_rows``)."""
    running_window = Window.partitionBy(*keys).orderBy(order_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return blocks.withColumns(
        {
            "block_offset": F.sum("block_rows").over(running_window)
            - F.col("block_rows"),
            "group_rows": F.sum("block_rows").over(group_window),
        }
    )


def number_rows(
    df: DataFrame, blocks: DataFrame, block_key: Sequence[str], order_col: str
) -> DataFrame:
    """Join each row to its block and add ``row_position``, a zero-based index across the blocks."""
    row_number = F.row_number().over(Window.partitionBy(*block_key).orderBy(order_col))
    return (
        df.withColumn("row_position", row_number - 1)
        # The window has already partitioned and sorted the rows, so a sort-merge join adds no shuffle or sort for them.
        .join(blocks.hint("merge"), list(block_key))
        .withColumn("row_position", F.col("block_offset") + F.col("row_position"))
        .drop("block_offset", "block_rows")
    )


def number_within_station(df: DataFrame) -> DataFrame:
    """Number each station's rows by time, using monthly blocks. Adds ``row_position`` and ``group_rows``."""
    block_key = ["station_id", "month_start"]
    df = df.withColumn("month_start", clock.month_start(F.col("date_time")))
    month_blocks = df.groupBy(*block_key).agg(F.count("*").alias("block_rows"))
    month_blocks = with_block_offsets(month_blocks, ["station_id"], "month_start")
    return number_rows(df, month_blocks, block_key, "date_time").drop("month_start")


def number_across_stations(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Number each group's rows by time, then station.

    Adds ``row_position``, ``group_rows`` and ``time_position``, the position of the first row with the
    same timestamp. Counts are rolled up from station id ranges to days to the group, so neither a long
    history nor a timestamp shared by very many stations ends up in one task.
    """
    day_key = [*keys, "day"]
    block_key = [*keys, "day", "date_time", "band"]
    df = df.withColumns(
        {
            "day": F.to_date("date_time"),
            "band": F.shiftright("station_id", _STATION_BAND_BITS),
        }
    ).filter("band IS NOT NULL AND date_time IS NOT NULL")
    blocks = df.groupBy(*block_key).agg(F.count("*").alias("block_rows"))
    day_offsets = with_block_offsets(
        blocks.groupBy(*day_key).agg(F.sum("block_rows").alias("block_rows")),
        keys,
        "day",
    )

    day_window = Window.partitionBy(*day_key).orderBy("date_time", "band")
    offset_within_day = F.sum("block_rows").over(day_window) - F.col("block_rows")
    blocks = (
        blocks.join(day_offsets.drop("block_rows"), day_key)
        .withColumn("block_offset", F.col("block_offset") + offset_within_day)
        .withColumn(
            "time_position",
            F.min("block_offset").over(Window.partitionBy(*day_key, "date_time")),
        )
    )
    return number_rows(df, blocks, block_key, "station_id").drop("day", "band")


def is_evenly_sampled(position: Column, row_count: Column, sample_size: int) -> Column:
    """True at ``sample_size`` evenly spaced positions out of ``row_count``, including the first and last.

    The positions are ``trunc(i * step)``. Each row tests the three values of ``i`` that could map to it,
    so no list of positions has to be built and joined.
    """
    if sample_size == 1:
        return position == 0
    step = (row_count - 1) / F.lit(float(sample_size - 1))
    nearest_index = F.ceil(F.try_divide(position, step))
    is_sampled = (row_count <= sample_size) | (position == row_count - 1)
    for index in (nearest_index - 1, nearest_index, nearest_index + 1):
        is_sampled |= (index < sample_size - 1) & (F.floor(index * step) == position)
    return is_sampled


def filter_with_lag(
    df: DataFrame, order_col: str, block: Column, value_col: str, predicate: Column
) -> DataFrame:
    """Filter by ``predicate``, which can reference ``previous``: the ``value_col`` of the station's preceding row.

    ``order_col`` must be unique within a station, and ``block`` must be non-decreasing in that order.
    """
    block_window = Window.partitionBy("station_id", "block").orderBy(order_col)
    is_boundary = (
        F.lag(order_col).over(block_window).isNull()
        | F.lead(order_col).over(block_window).isNull()
    )
    candidates = (
        df.withColumn("block", block)
        .withColumns(
            {"previous": F.lag(value_col).over(block_window), "at_edge": is_boundary}
        )
        .filter(F.col("at_edge") | predicate)
    )
    # Only the first and last row of each block share a cross-block partition; the others already have their lag value.
    boundary_window = Window.partitionBy(
        "station_id", F.when(~F.col("at_edge"), F.col("block"))
    ).orderBy(order_col)
    return (
        candidates.withColumn(
            "previous", F.coalesce("previous", F.lag(value_col).over(boundary_window))
        )
        .filter(predicate)
        .drop("block", "at_edge")
    )


def join_as_of(
    df: DataFrame,
    time_col: str,
    versions: DataFrame,
    version_time_col: str,
    version_id_col: str,
) -> DataFrame:
    """Add ``then_id``, the station's latest version as of the row's time, and ``now_id``, its latest version overall.

    Ties on version time are broken by id. Rows and versions are unioned into one timeline instead of being
    joined pairwise, so the cost grows with the sum of their row counts rather than the product.
    """
    version_key = F.struct(F.col(version_time_col), F.col(version_id_col).alias("id"))
    timeline = (
        df.withColumn("moment", F.col(time_col))
        .unionByName(
            versions.select(
                "station_id",
                F.col(version_time_col).alias("moment"),
                version_key.alias("stamp"),
            ),
            allowMissingColumns=True,
        )
        .withColumn("day", F.to_date("moment"))
    )
    station_window = Window.partitionBy("station_id").orderBy("day")
    prior_window, full_window = (
        station_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, Window.unboundedFollowing)
    )
    daily_versions = (
        timeline.groupBy("station_id", "day")
        .agg(F.max("stamp").alias("stamp"))
        .select(
            "station_id",
            "day",
            F.max("stamp").over(prior_window)["id"].alias("carried_id"),
            F.max("stamp").over(full_window)["id"].alias("now_id"),
        )
    )
    intraday_window = Window.partitionBy("station_id", "day").orderBy("moment")
    return (
        timeline.withColumn("then_id", F.max("stamp").over(intraday_window)["id"])
        .filter(F.col("stamp").isNull())
        .join(daily_versions.hint("merge"), ["station_id", "day"], "left")
        .select(
            *df.columns, F.coalesce("then_id", "carried_id").alias("then_id"), "now_id"
        )
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_cols: Column
) -> DataFrame:
    """Return the first row of each group. Spark applies the rank limit both before and after the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter("rank = 1").drop("rank")
