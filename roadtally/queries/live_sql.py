"""DuckDB SQL batch equivalents of the streaming jobs in ``live``."""

from roadtally.queries.forecasts_sql import FORECAST_ACTUAL_CTES
from roadtally.queries.inputs_sql import HOUR_OF_WEEK_SQL
from roadtally.queries.preparation_sql import (
    FEED_CTES,
    SOURCE_COLUMNS_SQL,
    aggregate_by_timestamp_sql,
)
from roadtally.queries.scoring_sql import CURRENT_SCORING_CTES

DISTINCT_REPORTS = (
    f"WITH {FEED_CTES} SELECT station_id, {SOURCE_COLUMNS_SQL} FROM reports"
)

TIMELY_HOURS = f"""WITH {FEED_CTES},
timely AS (SELECT DISTINCT station_id, {SOURCE_COLUMNS_SQL}, ts, usable FROM feed WHERE received_at <= ts + INTERVAL 48 HOURS)
SELECT * REPLACE (coalesce(holiday_name, 'None') AS holiday_name) FROM ({aggregate_by_timestamp_sql("timely")})"""

DAILY_FAULT_COUNTS = f"""WITH {FEED_CTES}
SELECT station_id, received_at::DATE AS received_date, count(*) AS rows_received,
    count(*) - count(ts) AS invalid_datetime_rows, count(*) FILTER (NOT good_volume) AS invalid_target_rows,
    count(*) FILTER (temp NOT BETWEEN 180 AND 340 OR rain_1h NOT BETWEEN 0 AND 500
        OR snow_1h NOT BETWEEN 0 AND 200 OR clouds_all NOT BETWEEN 0 AND 100) AS implausible_rows,
    count(*) FILTER (received_at > ts + INTERVAL 48 HOURS) AS late_rows
FROM feed GROUP BY ALL"""

REPORTING_RUNS = f"""WITH {FEED_CTES},
breaks AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY station_id ORDER BY ts) + INTERVAL 1 HOUR AS after_break
    FROM (SELECT DISTINCT station_id, ts FROM feed WHERE usable))
SELECT station_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS timestamp_count
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY station_id ORDER BY ts) AS run FROM breaks)
GROUP BY station_id, run"""

DAILY_FORECAST_ERRORS = f"""WITH {FORECAST_ACTUAL_CTES}
SELECT station_id, model_name, date_time::DATE AS forecast_date, count(*) AS observations,
    avg(absolute_error) AS mae, sqrt(avg(residual ** 2)) AS rmse, avg(residual) AS mean_error
FROM predictions GROUP BY ALL"""

REQUEST_ANSWERS = f"""WITH {CURRENT_SCORING_CTES}
SELECT id AS request_id, model_id, errors, predicted_traffic_volume, historical_volume_band, extrapolation
FROM answers"""

WEEKLY_MEDIANS = f"""
SELECT station_id, {HOUR_OF_WEEK_SQL} AS hour_of_week, count(*) AS observations, median(traffic_volume) AS median_volume,
    max(date_time) AS fitted_through
FROM station_hours GROUP BY ALL"""
