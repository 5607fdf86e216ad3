"""Aggregate individual events into hourly counts, so that other datasets can be analysed like road traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.errors import require_columns
from roadtally.functions import clock
from roadtally.schemas import HOUR_TYPES


def count_events_by_hour(
    events: DataFrame, series_col: str, time_col: str, id_col: str
) -> DataFrame:
    """Count distinct events per series and clock hour, using ``series_col`` as the station id.

    The result has the cleaned hours schema, with null weather and holiday columns. Hours without events are
    not zero-filled, since a gap could also be an outage.
    """
    require_columns(events, (series_col, time_col, id_col), "Counting events")
    hour = clock.hour_start(F.col(time_col).cast("timestamp_ntz"))
    counts = (
        events.select(series_col, time_col, id_col)
        .dropna(subset=[series_col, time_col])
        .distinct()
        .groupBy(F.col(series_col).alias("station_id"), hour.alias("date_time"))
        .agg(F.count("*").alias("traffic_volume"))
    )
    return counts.select(
        *(
            name if name in counts.columns else F.lit(None).cast(dtype).alias(name)
            for name, dtype in HOUR_TYPES.items()
        )
    )
