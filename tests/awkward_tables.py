"""Small edge-case datasets for every table. All data, including the malformed text, is synthetic."""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from roadtally.models import catalog
from roadtally.schemas import (
    FEED_SCHEMA,
    FORECAST_SCHEMA,
    HOUR_SCHEMA,
    REQUEST_SCHEMA,
    SOURCE_COLUMNS,
)
from tests.support import (
    MONDAY,
    append_parquet_file,
    timestamp_at,
    hour,
    make_feed_row,
    generate_seasonal_hours,
)

HEADER = ",".join(SOURCE_COLUMNS)

# DST transitions in the test session's time zone: 02:00 is skipped in spring and 01:00 is repeated in autumn.
SPRING = datetime(2024, 3, 10)
AUTUMN = datetime(2024, 11, 3)

MODEL_SCHEMA = (
    "model_id bigint, station_id bigint, saved_at timestamp_ntz, model_name string, feature_origin timestamp_ntz, "
    "training_through timestamp_ntz, uses_weather boolean, inputs_used array<string>, "
    "target_training_quantiles struct<q25: double, q50: double, q75: double>, "
    "model struct<intercept: double, terms: array<struct<feature: string, category: string, weight: double>>>"
)
OUTLOOK_SCHEMA = (
    "outlook_id bigint, district string, date_time timestamp_ntz, issued_at timestamp_ntz, temp_celsius double, "
    "rain_mm double, snow_mm double, cloud_percent double, weather_main string, holiday_name string"
)
UPLOAD_SCHEMA = "upload_id bigint, station_id bigint, file_name string, received_at timestamp_ntz, body string"
STATION_SCHEMA = "station_id bigint, station_name string, district string, road string, direction string"


def make_edge_case_reports() -> list[dict]:
    malformed_times = [
        None,
        "",
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00\n",
        "2024-02-30 01:00:00",
    ]
    malformed_times += [
        "2024-01-01 24:00:00",
        "2024-01-01T03:00:00",
        "0000-01-01 00:00:00",
        "２０２４-01-01 00:00:00",
    ]
    one_microsecond = timedelta(microseconds=1)
    next_year = datetime(2025, 2, 1)
    return [
        *(make_feed_row(text) for text in malformed_times),
        *(
            make_feed_row(timestamp_at(50), volume)
            for volume in (None, nan, inf, -inf, -1.0)
        ),
        make_feed_row("never", nan, station_id=2),
        make_feed_row(timestamp_at(0), holiday=" NaT "),
        make_feed_row(timestamp_at(1), holiday="Zither Day", temp=nan),
        make_feed_row(timestamp_at(1), holiday="Zither Day", temp=None),
        make_feed_row(
            "2024-1-1 1:0:0",
            holiday="\xa0Écluse Day",
            temp=180.0,
            weather_main="\tRain ",
        ),
        make_feed_row(
            timestamp_at(1),
            holiday="nOnE",
            temp=340.0,
            weather_main="Unknown",
            weather_description="NULL",
        ),
        make_feed_row(
            timestamp_at(1),
            temp=340.01,
            rain_1h=inf,
            weather_main="unknown",
            weather_description="b|a",
        ),
        make_feed_row(timestamp_at(2), 2.5, holiday="Apple Day", rain_1h=-0.0),
        make_feed_row(timestamp_at(2), 2.5, holiday="Apple Day", rain_1h=0.0),
        make_feed_row(
            timestamp_at(3),
            3.5,
            temp=-inf,
            snow_1h=200.5,
            clouds_all=-1.0,
            weather_main=None,
            weather_description="  ",
        ),
        make_feed_row(timestamp_at(3.5), -0.0),
        make_feed_row(timestamp_at(3.5), 0.0, weather_main="Mist"),
        make_feed_row(timestamp_at(24), holiday="Withdrawn Day"),
        make_feed_row(timestamp_at(25)),
        make_feed_row(timestamp_at(24), 100.25, received_at=next_year),
        make_feed_row(
            timestamp_at(0), holiday="Late Day", temp=290.0, received_at=next_year
        ),
        make_feed_row(timestamp_at(30), received_at=timestamp_at(78)),
        make_feed_row(
            timestamp_at(30), 7.0, received_at=timestamp_at(78) + one_microsecond
        ),
        make_feed_row(timestamp_at(32)),
        make_feed_row(timestamp_at(31), received_at=next_year),
        make_feed_row(datetime(2099, 1, 1), received_at=timestamp_at(2), station_id=3),
        make_feed_row(timestamp_at(5), 1.0, station_id=4),
        make_feed_row(timestamp_at(5), 2.0, station_id=4),
        *(
            make_feed_row(timestamp_at(i, day), station_id=5)
            for day in (SPRING, AUTUMN)
            for i in (0, 1, 2, 2.5, 3, 5)
        ),
    ]


def make_edge_case_hours() -> list[dict]:
    labels = [
        None,
        "",
        "Rain|Rain",
        " rain |\xa0SNOW",
        "Fog||",
        'say "hi",\r\n twice \\',
        "\r",
        "Grésil",
        "𝄞",
    ]
    return [
        *generate_seasonal_hours(1, 400, step_hours=61),
        *(
            hour(timestamp_at(i, datetime(y, 6, 1)), i * y % 97, station_id=2)
            for y in (2019, 2021, 2024)
            for i in range(20)
        ),
        *(
            hour(timestamp_at(i, datetime(y, 6, 1)), i, station_id=3)
            for y in (2022, 2023, 2024)
            for i in range(19)
        ),
        *(
            hour(
                timestamp_at(i, SPRING),
                0,
                station_id=4,
                temp_celsius=None,
                rain_1h=-1.0,
            )
            for i in range(90)
        ),
        *(
            hour(
                timestamp_at(i / 2, AUTUMN),
                i % 5,
                station_id=5,
                weather_main=text,
                weather_description=text,
                holiday_name=text,
            )
            for i, text in enumerate(labels * 4)
        ),
        hour(timestamp_at(18.5, AUTUMN) + timedelta(microseconds=1), station_id=5),
        *(hour(timestamp_at(i), station_id=-6) for i in range(19)),
        *(
            hour(timestamp_at(i), 70, station_id=2**40, temp_celsius=0.1)
            for i in range(20)
        ),
    ]


def make_edge_case_forecasts() -> list[dict]:
    def make_forecast(station_id, model_name, date_time, volume, issued_hour=0):
        values = (station_id, model_name, date_time, timestamp_at(issued_hour), volume)
        return dict(
            zip(
                (
                    "station_id",
                    "model_name",
                    "date_time",
                    "issued_at",
                    "forecast_volume",
                ),
                values,
                strict=True,
            )
        )

    return [
        *(
            make_forecast(1, name, timestamp_at(61 * i), 90.0 * (i % 17) - 50)
            for name in catalog.ALL_MODELS[:3]
            for i in range(60)
        ),
        *(
            make_forecast(1, catalog.FOREST, timestamp_at(0), volume, issued_hour=9)
            for volume in (None, nan, inf)
        ),
        *(
            make_forecast(1, catalog.FOREST, timestamp_at(0), volume, issued_hour)
            for volume, issued_hour in ((9.0, 1), (5.0, 2), (7.0, 2))
        ),
        make_forecast(1, catalog.FOREST, timestamp_at(1), 5.0),
        *(
            make_forecast(4, catalog.NEURAL_NETWORK, timestamp_at(i, SPRING), -3.0)
            for i in range(5)
        ),
        make_forecast(-6, catalog.HOUR_OF_WEEK, timestamp_at(0), 200.0),
        make_forecast(-6, catalog.NEURAL_NETWORK, timestamp_at(0), 198.0),
        make_forecast(2**40, catalog.FOREST, timestamp_at(0), 170.0),
        make_forecast(2**40, catalog.NEURAL_NETWORK, timestamp_at(0), 168.01),
        *(
            make_forecast(5, "random forest", timestamp_at(i / 2, AUTUMN), 2.0)
            for i in range(12)
        ),
    ]


def make_saved_model(
    model_id: int, station_id: int, *terms: tuple, intercept=100.0, **overrides
) -> dict:
    return {
        "model_id": model_id,
        "station_id": station_id,
        "saved_at": MONDAY,
        "model_name": catalog.LEAST_SQUARES,
        "feature_origin": datetime(2020, 1, 1),
        "training_through": timestamp_at(8),
        "uses_weather": True,
        "inputs_used": ["month", None, "temp_celsius"],
        "target_training_quantiles": {"q25": 100.0, "q50": 150.0, "q75": 200.0},
        "model": {"intercept": intercept, "terms": list(terms)},
    } | overrides


def make_edge_case_models() -> list[dict]:
    terms = [
        ("temp_celsius", None, 2.0),
        ("temp_celsius", None, 0.5),
        ("rain_1h_log", None, nan),
        ("clouds_all", None, inf),
        ("clouds_all", None, 1e308),
        ("days_since_start", None, 0.03125),
        ("weather_snow", None, -500.0),
        ("weather_other", None, 3.0),
        ("hour_of_week", "8", 10.25),
        ("hour_of_week", "8", 20.0),
        ("hour_of_week", "08", 1000.0),
        ("hour_of_week", None, 1000.0),
        ("month", "1", None),
        ("holiday_name", "None", 1.0),
        ("holiday_name", "Fair Day", 300.0),
        ("wind", None, 1000.0),
        (None, "8", 1000.0),
        None,
    ]
    return [
        make_saved_model(11, 1, *terms),
        make_saved_model(10, 1, intercept=5.0),
        make_saved_model(12, 1, intercept=7.0, saved_at=timestamp_at(-100)),
        make_saved_model(
            20, 2, *terms, uses_weather=False, model_name=catalog.HOUR_OF_WEEK
        ),
        make_saved_model(30, 3, intercept=12.25, saved_at=timestamp_at(-3)),
        make_saved_model(31, 3, model=None, uses_weather=None),
        make_saved_model(
            40,
            4,
            intercept=nan,
            uses_weather=False,
            model_name=catalog.GLOBAL_MEDIAN,
            inputs_used=[],
        ),
        make_saved_model(
            50,
            5,
            model={"intercept": 200.04, "terms": None},
            target_training_quantiles={"q75": 200.0},
        ),
    ]


def _make_scenario_inputs() -> list[dict]:
    return [
        {"temp_celsius": 4.0},
        {"temp_celsius": None},
        {
            "temp_celsius": -93.15,
            "rain_mm": 500.0,
            "snow_mm": 200.0,
            "cloud_percent": 0.0,
        },
        {"temp_celsius": 66.85, "weather_main": "Hail", "holiday_name": "Fair Day"},
        {
            "temp_celsius": 280.0,
            "rain_mm": -1.0,
            "snow_mm": inf,
            "cloud_percent": 101.0,
        },
        {"temp_celsius": 0.0, "cloud_percent": nan},
        {
            "temp_celsius": 0.0,
            "weather_main": "Mist | SNOW\xa0",
            "holiday_name": "fair day",
        },
    ]


def make_edge_case_requests() -> list[dict]:
    times = [
        None,
        "2024-01-01 08:30",
        "2024-01-01 08:00\n",
        "2024-1-1 8:00",
        "2024-01-01 24:00",
        "2023-02-29 08:00",
    ]
    times += [
        "2024-01-01 08:00:00",
        "2019-12-31 23:00",
        "2020-01-01 00:00",
        "2024-01-01 09:00",
        "2024-03-10 02:00",
    ]
    variants = [
        {"date_time": "2024-01-01 08:00"} | inputs for inputs in _make_scenario_inputs()
    ]
    variants += [{"date_time": time, "temp_celsius": 1.0} for time in times]
    requests = [
        variant | {"station_id": station_id}
        for station_id in (None, 1, 2, 3, 4, 5, 99)
        for variant in variants
    ]
    request_times = (
        timestamp_at(-200),
        timestamp_at(-100),
        timestamp_at(-1),
        timestamp_at(0),
        timestamp_at(500),
    )
    requests = [
        request | {"request_id": i, "requested_at": request_times[i % 5]}
        for i, request in enumerate(requests)
    ]
    return requests + requests[20:40]


def make_edge_case_outlooks() -> list[dict]:
    outlooks = [
        {"date_time": timestamp_at(i), "issued_at": timestamp_at(-1)} | inputs
        for i, inputs in enumerate(_make_scenario_inputs())
    ]
    outlooks += [
        {
            "date_time": timestamp_at(1),
            "issued_at": timestamp_at(-2),
            "temp_celsius": 1.0,
        },
        {
            "date_time": timestamp_at(2),
            "issued_at": timestamp_at(-1),
            "temp_celsius": 2.0,
        },
        {
            "date_time": timestamp_at(9) + timedelta(seconds=1),
            "issued_at": timestamp_at(-1),
        },
    ]
    outlooks = [
        outlook | {"outlook_id": i, "district": "North"}
        for i, outlook in enumerate(outlooks)
    ]
    return outlooks + outlooks[:2]


def make_edge_case_uploads() -> list[dict]:
    numbers = ["0", "0.0", " 1e2 ", "+.5", "7.", "-INF", "Infinity"]
    numbers += ["1d", '"1,204"', "True", "+NaN", "NA", '""', "0x1p3"]
    bodies = [
        None,
        "",
        "\ufeff\r\n\n",
        HEADER,
        HEADER.replace("temp", "Temp") + "\n1,2,3",
        f"\ufeff\r\n{HEADER}\r\n\r\n"
        + "\r\n".join(
            f"N/A,280,{n},0,1,Rain,wet,2024-01-01 00:00:00,5" for n in numbers
        ),
        f'"crew, name",{HEADER},temp\n'
        + '"a ""b""","Fair, Day",281,0,0,1," Fog ","""x""",2024-01-01 01:00:00,6,999,surplus\n',
        f"{HEADER}\n{HEADER}\n \nnone,282\n,,,,,,,2024-01-01 02:00:00,7\n",
        ",".join(reversed(SOURCE_COLUMNS))
        + "\n8,2024-01-01 02:00:00\n9,2024-1-1 3:00:00,None,null,1,0,0,abc,NULL",
    ]
    return [
        {
            "upload_id": i,
            "station_id": 1,
            "file_name": f"x.csv{'.gz' * (i % 2)}",
            "received_at": MONDAY,
            "body": body,
        }
        for i, body in enumerate(bodies * 2)
    ]


def make_edge_case_events() -> list[dict]:
    events = [
        {
            "event_id": i,
            "ts": timestamp_at(i * i % 701 / 10, SPRING),
            "event_type": ("view", "View", "view", None)[i % 4],
        }
        for i in range(400)
    ]
    incomplete_events = [
        {"event_id": 0, "event_type": "view"},
        {"event_id": 1, "ts": MONDAY, "event_type": ""},
    ]
    return events + events[:50] + incomplete_events


def make_edge_case_stations() -> list[dict]:
    locations = {
        1: ("North", "A1"),
        2: ("North", None),
        3: ("All", "All"),
        4: ("North", "Unknown"),
        5: (None, "A1"),
    }
    return [
        {
            "station_id": station_id,
            "station_name": "s",
            "district": district,
            "road": road,
        }
        for station_id, (district, road) in locations.items()
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    tables = {
        "raw_observations": (make_edge_case_reports(), FEED_SCHEMA),
        "station_hours": (make_edge_case_hours(), HOUR_SCHEMA),
        "forecast_log": (make_edge_case_forecasts(), FORECAST_SCHEMA),
        "saved_models": (make_edge_case_models(), MODEL_SCHEMA),
        "scenario_requests": (make_edge_case_requests(), REQUEST_SCHEMA),
        "weather_outlooks": (make_edge_case_outlooks(), OUTLOOK_SCHEMA),
        "csv_uploads": (make_edge_case_uploads(), UPLOAD_SCHEMA),
        "stations": (make_edge_case_stations(), STATION_SCHEMA),
        "events": (
            make_edge_case_events(),
            "event_id bigint, ts timestamp_ntz, event_type string",
        ),
    }
    for name, (rows, schema) in tables.items():
        for batch in (rows[::2], rows[1::2]):
            append_parquet_file(output_dir / f"{name}.parquet", batch, schema)
    return str(output_dir)
