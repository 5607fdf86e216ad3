"""DuckDB SQL equivalents of the baseline studies."""

from roadtally.queries.forecasts_sql import ERROR_METRICS
from roadtally.queries.inputs_sql import split_ctes
from roadtally.queries.modelling_sql import BASELINE_CTES

_STUDY_CTES = f"""{BASELINE_CTES},
choices AS (
    SELECT station_id, fitted_rows AS train_rows, count(*) AS validation_rows,
        avg(abs(actual - overall)) AS global_mae, avg(abs(actual - weekly)) AS hour_of_week_mae,
        round(hour_of_week_mae, 6) < round(global_mae, 6) AS weekly_wins,
        if(weekly_wins, 'Historical hour-of-week baseline', 'Global median baseline') AS selected_model
    FROM validated GROUP BY 1, 2),
finals AS (
    SELECT station_id, count(*) AS test_rows, {ERROR_METRICS}
    FROM (SELECT *, if(weekly_wins, weekly, overall) AS predicted FROM tested JOIN choices USING (station_id))
    GROUP BY 1)"""

BASELINE_STUDY = f"""WITH {split_ctes()}, {_STUDY_CTES}
SELECT station_id, global_mae, hour_of_week_mae, selected_model, test_rows, mae, rmse, r_squared, wape_percent
FROM choices JOIN finals USING (station_id)"""

EVENT_COUNTS_STUDY = f"""WITH
counts AS (
    SELECT event_type AS station_id, date_trunc('hour', ts) AS date_time, count(*) AS traffic_volume
    FROM (SELECT DISTINCT event_id, ts, event_type FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL)
    GROUP BY ALL),
{split_ctes("counts")}, {_STUDY_CTES}
SELECT station_id AS event_type, train_rows, validation_rows, test_rows, selected_model,
    if(weekly_wins, hour_of_week_mae, global_mae) AS validation_mae, mae AS test_mae
FROM choices JOIN finals USING (station_id)"""
