"""DuckDB SQL equivalents of the ``exploration`` queries."""

from roadtally.queries.inputs_sql import (
    HOURS_WITH_CALENDAR,
    HOUR_OF_WEEK_SQL,
    split_ctes,
)
from roadtally.queries.preparation_sql import strip_sql

_VOLUME_AGGREGATES = """nullif(count(traffic_volume), 0) AS observations, avg(traffic_volume) AS mean_volume,
    median(traffic_volume) AS median_volume"""
_WEEKDAYS = "SELECT range::INT AS day_of_week, dayname(DATE '2024-01-01' + range::INT) AS day_name FROM range(7)"


def _dense_aggregate_sql(dimension_sql: str, measures: str = _VOLUME_AGGREGATES) -> str:
    return f"""WITH grid AS (SELECT * FROM (SELECT DISTINCT station_id FROM station_hours), ({dimension_sql}))
    SELECT grid.*, {measures} FROM grid NATURAL LEFT JOIN ({HOURS_WITH_CALENDAR}) GROUP BY ALL"""


def _summary_sql(table: str) -> str:
    def peak_sql(date_part: str) -> str:
        return f"""(SELECT min(date_time) FROM {table} other WHERE other.station_id = own.station_id
            GROUP BY {date_part}(date_time) ORDER BY sum(traffic_volume) / count(*) DESC, {date_part}(date_time) LIMIT 1)"""

    return f"""SELECT station_id, first_date, last_date, observations, hour({peak_sql("hour")})::INT AS busiest_hour,
        dayname({peak_sql("isodow")}) AS busiest_day, month({peak_sql("month")})::INT AS busiest_month,
        weekday_mean, weekend_mean
    FROM (
        SELECT station_id, min(date_time)::DATE AS first_date, max(date_time)::DATE AS last_date,
            count(*) AS observations, avg(traffic_volume) FILTER (isodow(date_time) <= 5) AS weekday_mean,
            avg(traffic_volume) FILTER (isodow(date_time) > 5) AS weekend_mean
        FROM {table} GROUP BY 1) own"""


TRAINING_SUMMARY = f"""WITH {split_ctes()}, train AS (SELECT * FROM split WHERE partition_name = 'train')
{_summary_sql("train")}"""

FULL_RECORD_SUMMARY = _summary_sql("station_hours")

VOLUME_BY_HOUR = """
SELECT station_id, hour(date_time)::INT AS hour, count(*) AS observations, avg(traffic_volume) AS mean_volume,
    quantile_cont(traffic_volume, 0.25) AS lower_quartile, median(traffic_volume) AS median_volume,
    quantile_cont(traffic_volume, 0.75) AS upper_quartile
FROM station_hours GROUP BY ALL"""

VOLUME_BY_WEEKDAY = _dense_aggregate_sql(_WEEKDAYS)

VOLUME_BY_MONTH = _dense_aggregate_sql("SELECT range::INT AS month FROM range(1, 13)")

VOLUME_BY_WEEKEND = _dense_aggregate_sql("SELECT unnest([false, true]) AS is_weekend")

WEEK_HEATMAP = _dense_aggregate_sql(
    _WEEKDAYS,
    ", ".join(
        f"avg(traffic_volume) FILTER (hour = {hour}) AS hour_{hour:02d}"
        for hour in range(24)
    ),
)

MONTHLY_TIMELINE = """
SELECT station_id, date_trunc('month', date_time)::DATE AS month_start, count(*) AS observations,
    avg(traffic_volume) AS mean_volume
FROM station_hours GROUP BY ALL"""

VOLUME_BY_WEATHER = f"""WITH
pieces AS (SELECT *, unnest(string_split(coalesce(weather_main, 'Unknown'), '|')) AS piece FROM station_hours),
volumes AS (SELECT station_id, {strip_sql("piece")} AS weather_condition, {_VOLUME_AGGREGATES} FROM pieces GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY mean_volume DESC, weather_condition)::INT AS volume_rank
FROM volumes"""

ADJUSTED_WEATHER_PATTERN = f"""WITH
usual AS (
    SELECT *, avg(traffic_volume) OVER (PARTITION BY station_id, {HOUR_OF_WEEK_SQL}, quarter(date_time)) AS usual_volume,
        string_split(coalesce(weather_main, 'unknown'), '|') AS pieces
    FROM station_hours),
conditions AS (
    SELECT *, unnest(list_distinct(list_transform(pieces, lambda p: lower({strip_sql("p")})))) AS weather_condition
    FROM usual)
SELECT weather_condition, count(*) AS observations, count(DISTINCT station_id) AS station_count,
    avg(traffic_volume) AS mean_volume, avg(usual_volume) AS mean_usual_volume,
    mean_volume / nullif(mean_usual_volume, 0) AS volume_ratio
FROM conditions WHERE weather_condition <> '' GROUP BY 1"""

HOLIDAY_PATTERN = f"""WITH
hours AS (SELECT *, {HOUR_OF_WEEK_SQL} AS slot FROM station_hours),
ordinary AS (
    SELECT station_id, slot, median(traffic_volume) AS volume FROM hours
    WHERE coalesce(holiday_name, 'None') = 'None' GROUP BY ALL)
SELECT holiday_name, hour(date_time)::INT AS hour, count(*) AS observations, avg(traffic_volume) AS mean_volume,
    avg(volume) AS mean_ordinary_volume, mean_volume / nullif(mean_ordinary_volume, 0) AS volume_ratio
FROM hours JOIN ordinary USING (station_id, slot) WHERE holiday_name <> 'None' GROUP BY 1, 2"""

AREA_ROLLUP = f"""WITH
located AS (
    SELECT station_id, traffic_volume, year(date_time)::INT AS year,
        unnest(['road', 'district', 'network']) AS area_level,
        unnest([coalesce(s.district, 'Unknown'), coalesce(s.district, 'Unknown'), 'All']) AS district,
        unnest([coalesce(s.road, 'Unknown'), 'All', 'All']) AS road
    FROM station_hours LEFT JOIN stations s USING (station_id))
SELECT year, area_level, district, road, count(DISTINCT station_id) AS station_count, {_VOLUME_AGGREGATES}
FROM located GROUP BY ALL"""
