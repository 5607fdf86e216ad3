"""DuckDB SQL equivalents of the ``forecasts`` queries."""

from roadtally.queries.inputs_sql import CALENDAR_GROUPS

# Aggregate expressions that require the columns `actual` and `predicted`.
MAE = "avg(abs(actual - predicted))"
ERROR_METRICS = f"""{MAE} AS mae, sqrt(avg((actual - predicted) ** 2)) AS rmse,
    CASE WHEN count(*) = 1 THEN NULL WHEN min(actual) = max(actual) THEN bool_and(actual = predicted)::DOUBLE
        ELSE 1 - avg((actual - predicted) ** 2) / var_pop(actual) END AS r_squared,
    100 * sum(abs(actual - predicted)) / nullif(sum(abs(actual)), 0) AS wape_percent"""

PREDICTION_CONTEXT = """actual AS actual_traffic_volume, predicted AS predicted_traffic_volume,
    actual - predicted AS residual, abs(actual - predicted) AS absolute_error, hour, day_name, month, is_weekend,
    travel_period, coalesce(holiday_name, 'None') AS holiday_name, weather_main"""

FORECAST_ACTUAL_CTES = f"""
standing AS (
    SELECT * FROM forecast_log WHERE isfinite(forecast_volume)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, model_name, date_time ORDER BY issued_at DESC, forecast_volume DESC) = 1),
pairs AS (
    SELECT *, traffic_volume::DOUBLE AS actual, greatest(forecast_volume, 0) AS predicted, {CALENDAR_GROUPS}
    FROM standing JOIN station_hours USING (station_id, date_time)),
predictions AS (SELECT station_id, model_name, date_time, {PREDICTION_CONTEXT} FROM pairs),
metrics AS (SELECT station_id, model_name, count(*) AS observations, {ERROR_METRICS} FROM pairs GROUP BY 1, 2)"""

PREDICTIONS = f"WITH {FORECAST_ACTUAL_CTES} SELECT * FROM predictions"

MODEL_METRICS = f"WITH {FORECAST_ACTUAL_CTES} SELECT * FROM metrics"


def _grouped_errors_sql(keys: str, group_exprs: dict[str, str]) -> str:
    queries = (
        f"""SELECT {keys}, '{name}' AS group_column, ({expr})::VARCHAR AS group_value, count(*) AS observations,
            {ERROR_METRICS}, avg(actual - predicted) AS mean_error
        FROM pairs GROUP BY {keys}, group_value"""
        for name, expr in group_exprs.items()
    )
    return f"WITH {FORECAST_ACTUAL_CTES} {' UNION ALL '.join(queries)}"


ERRORS_BY_CALENDAR = _grouped_errors_sql(
    "station_id, model_name",
    {name: name for name in ("travel_period", "hour", "is_weekend", "month")},
)

ERRORS_BY_WEATHER_AND_HOLIDAY = _grouped_errors_sql(
    "model_name",
    {"weather_main": "weather_main", "holiday_name": "coalesce(holiday_name, 'None')"},
)


def _best_model_sql(metric: str, predicate: str) -> str:
    return f"""(SELECT * FROM metrics WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round({metric}, 6), model_name) = 1)"""


_NEURAL = "'Small neural network (MLP)'"
_BASELINES = "('Global median baseline', 'Historical hour-of-week baseline')"

_SELECTION_CTES = f"""{FORECAST_ACTUAL_CTES},
contest AS (
    SELECT station_id, candidates, c.model_name AS classical, c.mae AS classical_mae, n.mae AS neural_mae,
        CASE WHEN NOT coalesce(round(n.mae, 6) < round(c.mae, 6), false) THEN 'lowest_mae'
            WHEN (round(c.mae, 6) - round(n.mae, 6)) / round(c.mae, 6) >= 0.02 THEN 'neural_above_threshold'
            ELSE 'neural_below_threshold' END AS reason,
        classical IS NULL OR reason = 'neural_above_threshold' AS neural_wins
    FROM (SELECT station_id, count(*)::INT AS candidates FROM metrics GROUP BY 1)
    LEFT JOIN {_best_model_sql("mae", f"model_name <> {_NEURAL}")} c USING (station_id)
    LEFT JOIN {_best_model_sql("mae", f"model_name = {_NEURAL}")} n USING (station_id)),
choices AS (
    SELECT station_id, candidates, if(neural_wins, {_NEURAL}, classical) AS selected_model,
        if(neural_wins, neural_mae, classical_mae) AS selected_mae, classical_mae, neural_mae, reason
    FROM contest)"""

MODEL_CHOICES = f"WITH {_SELECTION_CTES} SELECT * FROM choices"

SELECTION_FINDINGS = f"""WITH {_SELECTION_CTES},
hardest AS (
    SELECT station_id, model_name AS selected_model, travel_period, {MAE} AS error FROM pairs GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY station_id, model_name ORDER BY round(error, 6) DESC, travel_period) = 1)
SELECT station_id, selected_model, travel_period AS hardest_period, error AS hardest_period_mae,
    r.model_name AS lowest_rmse_model, r.model_name = selected_model AS metrics_agree,
    selected_model NOT IN {_BASELINES} AS uses_weather, w.model_name AS best_weather_model,
    w.mae - selected_mae AS weather_mae_gap
FROM choices JOIN hardest USING (station_id, selected_model) JOIN {_best_model_sql("rmse", "true")} r USING (station_id)
LEFT JOIN {_best_model_sql("mae", f"model_name NOT IN {_BASELINES}")} w USING (station_id)"""

OPENING_TRACE = f"""WITH {FORECAST_ACTUAL_CTES}
SELECT station_id, model_name, date_time, min(date_time) OVER (PARTITION BY station_id, model_name) AS trace_start,
    actual_traffic_volume, predicted_traffic_volume
FROM predictions QUALIFY date_time < trace_start + INTERVAL 336 HOURS"""

SCATTER_SAMPLE = f"""WITH {FORECAST_ACTUAL_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY date_time, station_id) - 1 AS row_position
    FROM predictions),
sizes AS (SELECT model_name, count(*) AS n, least(3000, n) AS k FROM predictions GROUP BY 1),
wanted AS (
    SELECT model_name, if(i = k - 1, n - 1, floor(i * ((n - 1) / greatest(k - 1, 1)))::BIGINT) AS row_position
    FROM (SELECT *, unnest(range(k)) AS i FROM sizes))
SELECT model_name, row_position, station_id, date_time, actual_traffic_volume, predicted_traffic_volume,
    max(greatest(actual_traffic_volume, predicted_traffic_volume)) OVER (PARTITION BY model_name) AS axis_max
FROM wanted JOIN numbered USING (model_name, row_position)"""

LARGEST_ERRORS = f"""WITH {FORECAST_ACTUAL_CTES}
SELECT station_id, model_name,
    row_number() OVER (PARTITION BY station_id, model_name ORDER BY absolute_error DESC, date_time)::INT AS error_rank,
    date_time, actual_traffic_volume, predicted_traffic_volume, residual, absolute_error, travel_period,
    holiday_name, weather_main
FROM predictions QUALIFY error_rank <= 10"""

ERROR_DRIFT = f"""WITH {FORECAST_ACTUAL_CTES},
months AS (
    SELECT station_id, model_name, date_trunc('month', date_time)::DATE AS month_start, count(*) AS observations,
        avg(absolute_error) AS mae, avg(residual) AS mean_error
    FROM predictions GROUP BY ALL)
SELECT m.*, count(p.date_time) AS prior_observations, avg(p.absolute_error) AS prior_mae,
    any_value(m.mae) / nullif(avg(p.absolute_error), 0) AS mae_ratio
FROM months m LEFT JOIN predictions p
    ON p.station_id = m.station_id AND p.model_name = m.model_name AND p.date_time < m.month_start
GROUP BY ALL"""
