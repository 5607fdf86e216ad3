"""Synthetic test data builders and assertions that ignore row order."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally.schemas import FEED_SCHEMA, HOUR_SCHEMA

MONDAY = datetime(2024, 1, 1)


def timestamp_at(hours: float, start: datetime = MONDAY) -> datetime:
    return start + timedelta(hours=hours)


def make_feed_row(date_time, traffic_volume=100.0, **overrides) -> dict:
    """Build a raw feed row with optional field overrides."""
    return {
        "station_id": 1,
        "holiday": "None",
        "temp": 283.15,
        "rain_1h": 0.0,
        "snow_1h": 0.0,
        "clouds_all": 50.0,
        "weather_main": "Clouds",
        "weather_description": "grey",
        "date_time": None if date_time is None else str(date_time),
        "traffic_volume": traffic_volume,
        "received_at": (
            timestamp_at(1, date_time) if isinstance(date_time, datetime) else MONDAY
        ),
    } | overrides


def hour(date_time, traffic_volume=100, **overrides) -> dict:
    """Build a cleaned hourly observation with optional field overrides."""
    return {
        "station_id": 1,
        "date_time": date_time,
        "holiday_name": "None",
        "temp_celsius": 10.0,
        "rain_1h": 0.0,
        "snow_1h": 0.0,
        "clouds_all": 50.0,
        "weather_main": "Clouds",
        "weather_description": "grey",
        "traffic_volume": traffic_volume,
    } | overrides


def generate_seasonal_hours(
    station_id: int, count: int, step_hours: int = 1, level: float = 1000
) -> list[dict]:
    """Generate a time series with daily and weekly seasonality, rain and holiday dips, and some null readings."""
    rng, rows = np.random.default_rng(station_id), []
    for i in range(count):
        timestamp = timestamp_at(i * step_hours)
        rain = float(rng.choice([0, 0, 0, 4.5]))
        holiday = "Lantern Day" if timestamp.day == 9 else None
        daily_seasonality = 1.1 + math.sin(
            (timestamp.hour - 7 - station_id % 3) * math.pi / 12
        )
        factor = (
            (0.6 if timestamp.weekday() >= 5 else 1)
            * (0.7 if rain else 1)
            * (0.5 if holiday else 1)
        )
        rows.append(
            hour(
                timestamp,
                round(level * daily_seasonality * factor * rng.uniform(0.95, 1.05)),
                station_id=station_id,
                holiday_name=holiday,
                temp_celsius=None if i % 11 == 0 else round(rng.normal(8, 6), 1),
                rain_1h=rain,
                snow_1h=None,
                clouds_all=float(rng.integers(0, 101)),
                weather_main="Rain|Mist" if rain else "Clear",
            )
        )
    return rows


def create_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_feed_df(spark, *rows: dict) -> DataFrame:
    return create_df(spark, list(rows), FEED_SCHEMA)


def hours(spark, *rows: dict) -> DataFrame:
    return create_df(spark, list(rows), HOUR_SCHEMA)


def append_parquet_file(table_dir, rows: list[dict], schema: str) -> str:
    """Write the rows as a new Parquet file in the table directory."""
    table_dir = Path(table_dir)
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as a sorted list of tuples."""
    return _get_sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_duckdb_query(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir) -> None:
    _assert_tables_equal(actual_df.toArrow(), run_duckdb_query(sql, data_dir))


def assert_dataframes_equal(
    actual_df: DataFrame, expected_df: DataFrame, tolerance: float = 1e-9
) -> None:
    _assert_tables_equal(actual_df.toArrow(), expected_df.toArrow(), tolerance)


def _assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected), strict=True
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-double columns first, so floating-point error cannot change the order."""
    column_order = sorted(
        range(table.num_columns), key=lambda i: "double" in str(table.schema[i].type)
    )

    def sort_key(row: tuple) -> list:
        values = (row[i] for i in column_order)
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in values
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return a == b or (
            len(a) == len(b)
            and all(_is_close(x, y, tolerance) for x, y in zip(a, b, strict=True))
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
