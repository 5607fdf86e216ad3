"""Column lists and declared schemas of the tables that the library reads and writes."""

# What a count station reports, with the type of each field.
SOURCE_TYPES = {
    "holiday": "string",
    "temp": "double",
    "rain_1h": "double",
    "snow_1h": "double",
    "clouds_all": "double",
    "weather_main": "string",
    "weather_description": "string",
    "date_time": "string",
    "traffic_volume": "double",
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)
SOURCE_NUMERIC_COLUMNS = tuple(
    name for name, kind in SOURCE_TYPES.items() if kind == "double"
)

# A cleaned hour.
HOUR_TYPES = {
    "station_id": "bigint",
    "date_time": "timestamp_ntz",
    "holiday_name": "string",
    "temp_celsius": "double",
    "rain_1h": "double",
    "snow_1h": "double",
    "clouds_all": "double",
    "weather_main": "string",
    "weather_description": "string",
    "traffic_volume": "bigint",
}
HOUR_COLUMNS = tuple(HOUR_TYPES)
HOUR_KEY = ("station_id", "date_time")


def _to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in types.items())


HOUR_SCHEMA = _to_ddl(HOUR_TYPES)
FEED_SCHEMA = f"station_id bigint, {_to_ddl(SOURCE_TYPES)}, received_at timestamp_ntz, feed_note string"
FORECAST_SCHEMA = (
    "station_id bigint, model_name string, date_time timestamp_ntz, issued_at timestamp_ntz, "
    "forecast_volume double"
)
REQUEST_SCHEMA = (
    "request_id bigint, station_id bigint, requested_at timestamp_ntz, date_time string, "
    "temp_celsius double, rain_mm double, snow_mm double, cloud_percent double, weather_main string, "
    "holiday_name string"
)
