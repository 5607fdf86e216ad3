"""Query tests using small tables and hand-calculated expected values."""

from datetime import date, datetime
from math import sqrt

import pytest
from pytest import approx

from roadtally.models.catalog import (
    GLOBAL_MEDIAN,
    HOUR_OF_WEEK,
    LEAST_SQUARES,
    NEURAL_NETWORK,
)
from roadtally.queries import exploration, forecasts, inputs, modelling, scoring
from roadtally.schemas import FORECAST_SCHEMA, HOUR_SCHEMA, REQUEST_SCHEMA
from tests.awkward_tables import MODEL_SCHEMA, STATION_SCHEMA, make_saved_model
from tests.support import append_parquet_file, timestamp_at, hour, collect_sorted_rows

SCHEMAS = {
    "station_hours": HOUR_SCHEMA,
    "stations": STATION_SCHEMA,
    "forecast_log": FORECAST_SCHEMA,
    "saved_models": MODEL_SCHEMA,
    "scenario_requests": REQUEST_SCHEMA,
}

# Three Monday mornings in January and a Saturday evening in February.
TIMES = [
    timestamp_at(8),
    timestamp_at(8 + 168),
    timestamp_at(8.5 + 336),
    datetime(2024, 2, 3, 20),
]
STATION_HOUR_ROWS = [
    hour(TIMES[0], 100, weather_main="Rain| Mist"),
    hour(TIMES[1], 200, weather_main="Rain"),
    hour(TIMES[2], 600, weather_main="Rain"),
    hour(TIMES[3], 50, weather_main=None, holiday_name="Lantern Day"),
]


@pytest.fixture
def tables(tmp_path):
    def write_tables(**rows_by_table):
        for name, rows in rows_by_table.items():
            append_parquet_file(tmp_path / f"{name}.parquet", rows, SCHEMAS[name])
        return str(tmp_path)

    return write_tables


def make_forecast_rows(model_name, residuals, station_id=1):
    """Build forecasts for the first rows of ``STATION_HOUR_ROWS`` with the given ``residuals`` (actual - forecast)."""
    return [
        {
            "station_id": station_id,
            "model_name": model_name,
            "date_time": row["date_time"],
            "issued_at": timestamp_at(0),
        }
        | {"forecast_volume": row["traffic_volume"] - residual}
        for row, residual in zip(STATION_HOUR_ROWS, residuals, strict=False)
    ]


def test_pattern_tables(spark, tables):
    data_dir = tables(station_hours=STATION_HOUR_ROWS)

    def run_query(query):
        return collect_sorted_rows(query(spark, data_dir).drop("station_id"))

    assert run_query(exploration.pattern_by_hour) == [
        (8, 3, 300, 150, 200, 400),
        (20, 1, 50, 50, 50, 50),
    ]
    assert run_query(exploration.pattern_by_weekend) == [
        (False, 3, 300, 200),
        (True, 1, 50, 50),
    ]
    assert run_query(exploration.monthly_timeline) == [
        (date(2024, 1, 1), 3, 300),
        (date(2024, 2, 1), 1, 50),
    ]
    empty_months = [(month, None, None, None) for month in range(3, 13)]
    assert run_query(exploration.pattern_by_month) == [
        (1, 3, 300, 200),
        (2, 1, 50, 50),
        *empty_months,
    ]
    assert run_query(exploration.pattern_by_weather) == [
        ("Mist", 1, 100, 100, 2),
        ("Rain", 3, 300, 200, 1),
        ("Unknown", 1, 50, 50, 3),
    ]
    monday, *_, saturday, sunday = run_query(exploration.pattern_by_weekday)
    assert (monday, saturday) == (
        (0, "Monday", 3, 300, 200),
        (5, "Saturday", 1, 50, 50),
    )
    assert sunday == (6, "Sunday", None, None, None)
    cells = {
        (row[0], h): mean
        for row in run_query(exploration.hour_week_heatmap)
        for h, mean in enumerate(row[2:])
    }
    assert cells == {(day, h): None for day in range(7) for h in range(24)} | {
        (0, 8): 300,
        (5, 20): 50,
    }


def test_network_rollup(spark, tables):
    stations = [
        {"station_id": n, "district": "North", "road": road}
        for n, road in ((1, "A"), (2, None))
    ]
    other_station_rows = [
        hour(timestamp_at(0), 1000, station_id=2),
        hour(timestamp_at(0), 0, station_id=3),
    ]
    assert collect_sorted_rows(
        exploration.network_rollup(
            spark,
            tables(
                station_hours=STATION_HOUR_ROWS + other_station_rows, stations=stations
            ),
        )
    ) == [
        (2024, "district", "North", "All", 2, 5, 390, 200),
        (2024, "district", "Unknown", "All", 1, 1, 0, 0),
        (2024, "network", "All", "All", 3, 6, 325, 150),
        (2024, "road", "North", "A", 1, 4, 237.5, 150),
        (2024, "road", "North", "Unknown", 1, 1, 1000, 1000),
        (2024, "road", "Unknown", "Unknown", 1, 1, 0, 0),
    ]


def test_errors_by_group_and_over_time(spark, tables):
    data_dir = tables(
        station_hours=STATION_HOUR_ROWS,
        forecast_log=make_forecast_rows(LEAST_SQUARES, [10, -20, 60, -15]),
    )
    # For the morning rows, the residual sum of squares is 4,100 and the total sum of squares (mean 300) is 140,000.
    morning_metrics = approx((3, 30, sqrt(4100 / 3), 1 - 4100 / 140_000, 10, 50 / 3))
    evening_metrics = (1, 15, 15, None, 30, -15)

    assert {
        row[2:4]: row[4:]
        for row in collect_sorted_rows(
            forecasts.error_by_calendar_group(spark, data_dir)
        )
    } == {
        ("hour", "8"): morning_metrics,
        ("hour", "20"): evening_metrics,
        ("is_weekend", "false"): morning_metrics,
        ("is_weekend", "true"): evening_metrics,
        ("month", "1"): morning_metrics,
        ("month", "2"): evening_metrics,
        ("travel_period", "Morning commute"): morning_metrics,
        ("travel_period", "Evening"): evening_metrics,
    }
    assert collect_sorted_rows(
        forecasts.error_by_weather_and_holiday(spark, data_dir),
        "group_value",
        "observations",
        "mae",
    ) == [
        (None, 1, 15),
        ("Lantern Day", 1, 15),
        ("None", 3, 30),
        ("Rain", 2, 40),
        ("Rain| Mist", 1, 10),
    ]
    assert collect_sorted_rows(
        forecasts.error_drift(spark, data_dir).drop("station_id", "model_name")
    ) == [
        (date(2024, 1, 1), 3, 30, approx(50 / 3), 0, None, None),
        (date(2024, 2, 1), 1, 15, -15, 3, 30, 0.5),
    ]


def test_replayed_requests(spark, tables):
    models = [
        make_saved_model(9, 1, saved_at=timestamp_at(10)),
        make_saved_model(5, 1, ("temp_celsius", None, 2.0), saved_at=timestamp_at(20)),
    ]
    requests = [
        {
            "request_id": n,
            "station_id": 1,
            "requested_at": timestamp_at(n),
            "date_time": "2025-06-02 08:00",
            "temp_celsius": 3.0,
        }
        for n in (9, 10, 20)
    ]
    assert collect_sorted_rows(
        scoring.replay_scenarios(
            spark, tables(saved_models=models, scenario_requests=requests)
        )
    ) == [
        (9, None, 5, None, 106),
        (10, 9, 5, 100, 106),
        (20, 5, 5, 106, 106),
    ]


def test_frozen_models_are_evaluated_on_later_hours_only(spark, tables):
    temperature_term = ("temp_celsius", None, 2.0)
    models = [
        make_saved_model(1, 1, temperature_term),
        make_saved_model(
            2,
            2,
            temperature_term,
            ("weather_other", None, -300.0),
            uses_weather=False,
            saved_at=timestamp_at(9),
        ),
        make_saved_model(3, 3, saved_at=timestamp_at(99)),
        make_saved_model(4, 4),
        make_saved_model(5, 4, model_name=None),
    ]
    hourly_rows = [
        hour(timestamp_at(8), 999),
        hour(timestamp_at(8.5), 150),
        hour(timestamp_at(10), 50, temp_celsius=None),
    ]
    data_dir = tables(
        saved_models=models,
        station_hours=[
            row | {"station_id": n} for n in range(1, 6) for row in hourly_rows
        ],
    )
    assert collect_sorted_rows(
        scoring.confirm_frozen_models(spark, data_dir).drop("model_name")
    ) == [
        (
            1,
            1,
            2,
            timestamp_at(8.5),
            timestamp_at(10),
            40,
            approx(sqrt(1700)),
            approx(1 - 3400 / 5000),
            40,
            -10,
        ),
        (2, 2, 1, timestamp_at(10), timestamp_at(10), 50, 50, None, 100, 50),
        (3, 3, 0, *[None] * 7),
    ]


def test_rolling_year_backtest(spark, tables):
    train_rows = [hour(timestamp_at(i), 10 * i) for i in range(20)]
    # Monday volumes for hours 2 to 19 exceed the previous year's by 5; hours 20 and 21 fall back to the median, 95.
    test_rows = [
        hour(timestamp_at(i, datetime(2025, 1, 6)), 10 * i + 5) for i in range(2, 22)
    ]
    sum_squared_errors = 18 * 25 + 110**2 + 120**2
    assert collect_sorted_rows(
        modelling.rolling_year_backtest(
            spark, tables(station_hours=train_rows + test_rows)
        )
    ) == [
        approx(
            (
                1,
                2025,
                20,
                20,
                2,
                16,
                sqrt(sum_squared_errors / 20),
                1 - sum_squared_errors / 66_500,
                100 * 320 / 2400,
            )
        )
    ]


def test_station_transfer_and_feature_drift(spark, tables):
    # The train/validation/test split is 14/3/3 for 20 hours and 28/6/6 for 40 hours.
    low_volume_rows = [
        hour(timestamp_at(i), volume)
        for i, volume in enumerate([90, 110] * 7 + [120] * 3 + [130] * 3)
    ]
    high_volume_rows = [hour(timestamp_at(i), 400, station_id=2) for i in range(40)]
    data_dir = tables(
        station_hours=low_volume_rows + high_volume_rows,
        stations=[{"station_id": n, "district": "North"} for n in (1, 2)],
    )
    assert collect_sorted_rows(modelling.station_transfer_check(spark, data_dir)) == [
        (1, 2, 3, 20, 280, 20),
        (2, 1, 6, 0, 300, 0),
    ]
    assert collect_sorted_rows(
        inputs.input_drift(spark, data_dir).filter(
            "station_id = 1 AND column_name LIKE 't%'"
        )
    ) == [
        (1, "temp_celsius", 14, 3, 10, 10, 0, None),
        (1, "traffic_volume", 14, 3, 100, 130, approx(10), approx(3)),
    ]
