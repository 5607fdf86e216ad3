"""DuckDB SQL equivalents of the ``scoring`` queries."""

from roadtally.models.store import REQUIRED_FIELDS
from roadtally.operators.features import NUMERIC_FEATURES
from roadtally.queries.inputs_sql import NUMERIC_FEATURES_SQL, features_sql

_MODEL_CTES = f"""
models AS (
    SELECT *,
        list_filter([{", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in REQUIRED_FIELDS)}],
            lambda name: name IS NOT NULL) AS missing_fields,
        len(missing_fields) = 0 AS is_complete,
        row_number() OVER (PARTITION BY station_id ORDER BY saved_at DESC, model_id DESC) = 1 AS is_current
    FROM saved_models),
current_models AS (SELECT station_id, model_id, is_complete FROM models WHERE is_current)"""

_REQUEST_CTES = rf"""{_MODEL_CTES},
requests AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN regexp_full_match(date_time, '\d{{4}}-\d\d-\d\d \d\d:\d\d') AND date_time[:4] <> '0000'
            THEN try_strptime(date_time, '%Y-%m-%d %H:%M') END AS date_time)
    FROM scenario_requests)"""

# Scores the `cases` CTE (scenarios with a unique `id` and a `model_id`) to produce the `answers` CTE.
_SCORING_CTES = f"""
supplied AS (
    SELECT id, model_id, date_time, temp_celsius AS t, coalesce(rain_mm, 0) AS r, coalesce(snow_mm, 0) AS s,
        coalesce(cloud_percent, 40) AS c, coalesce(weather_main, 'Clouds') AS weather, holiday_name,
        models.* EXCLUDE (model_id), is_complete AND uses_weather AS checked
    FROM cases LEFT JOIN models USING (model_id)),
judged AS (
    SELECT *, list_filter([
        if(model_id IS NULL, 'no_model', NULL),
        if(NOT is_complete, 'incomplete_model', NULL),
        if(date_time IS NULL, 'bad_date_time', NULL),
        if(date_time <> date_trunc('hour', date_time), 'not_on_hour', NULL),
        if(checked AND (t IS NULL OR NOT (isfinite(t) AND isfinite(r) AND isfinite(s) AND isfinite(c))),
            'not_finite', NULL),
        if(checked AND isfinite(r) AND r NOT BETWEEN 0 AND 500, 'rain_range', NULL),
        if(checked AND isfinite(s) AND s NOT BETWEEN 0 AND 200, 'snow_range', NULL),
        if(checked AND isfinite(c) AND c NOT BETWEEN 0 AND 100, 'cloud_range', NULL),
        if(checked AND isfinite(t) AND t NOT BETWEEN -93.15 AND 66.85, 'temp_range', NULL)
        ], lambda e: e IS NOT NULL) AS errors
    FROM supplied),
masked AS (
    SELECT *, if(uses_weather, t, 0) AS temp_celsius, if(uses_weather, r, 0) AS rain_1h,
        if(uses_weather, s, 0) AS snow_1h, if(uses_weather, c, 0) AS clouds_all,
        if(uses_weather, weather, 'Unknown') AS weather_main
    FROM judged WHERE len(errors) = 0),
inputs AS (SELECT *, [{NUMERIC_FEATURES_SQL}] AS numbers FROM ({features_sql("masked", "id, model")})),
estimates AS (
    SELECT id, greatest(0, list_sum(list_filter(list_prepend(model.intercept, list_transform(model.terms, lambda term:
        term.weight * if(term.category IS NULL, numbers[list_position({list(NUMERIC_FEATURES)}, term.feature)],
            (term.category = CASE term.feature WHEN 'hour_of_week' THEN hour_of_week WHEN 'month' THEN month
                WHEN 'holiday_name' THEN holiday_name END)::INT))), lambda x: isfinite(x)))) AS estimate
    FROM inputs),
answers AS (
    SELECT *, round_even(estimate::VARCHAR::DECIMAL(30, 18), 1)::DOUBLE AS predicted_traffic_volume,
        CASE WHEN estimate < target_training_quantiles.q25 THEN 'lower quarter'
            WHEN estimate > target_training_quantiles.q75 THEN 'upper quarter'
            WHEN estimate IS NOT NULL THEN 'middle half' END || ' of historical hourly traffic'
            AS historical_volume_band,
        CASE WHEN estimate IS NULL THEN NULL WHEN date_time < feature_origin THEN 'before'
            WHEN date_time > training_through THEN 'after' ELSE 'within' END AS extrapolation
    FROM judged LEFT JOIN estimates USING (id))"""

CURRENT_SCORING_CTES = f"""{_REQUEST_CTES},
cases AS (SELECT requests.*, request_id AS id, model_id FROM requests LEFT JOIN current_models USING (station_id)),
{_SCORING_CTES}"""

MODEL_CHECKS = f"WITH {_MODEL_CTES} SELECT model_id, station_id, missing_fields, is_complete, is_current FROM models"

REQUEST_ERRORS = f"""WITH {CURRENT_SCORING_CTES}
SELECT id AS request_id, model_id, errors, len(errors) = 0 AS is_valid FROM judged"""

REQUEST_NOTES = f"""WITH {CURRENT_SCORING_CTES}
SELECT id AS request_id, model_id, uses_weather, coalesce(array_to_string(inputs_used, ', '), '') AS inputs_used,
    CASE WHEN model_name = 'Global median baseline' THEN 'all scenario inputs, including date/time'
        WHEN uses_weather THEN 'None' ELSE 'temperature, rain, snow, clouds, weather condition, and holiday'
        END AS ignored_inputs,
    extrapolation,
    CASE extrapolation WHEN 'before' THEN feature_origin WHEN 'after' THEN training_through END::DATE AS boundary_date
FROM answers WHERE len(errors) = 0"""

REQUEST_ESTIMATES = f"""WITH {CURRENT_SCORING_CTES}
SELECT id AS request_id, station_id, model_id, model_name, date_time, predicted_traffic_volume, historical_volume_band
FROM answers WHERE len(errors) = 0"""

REPLAYED_ESTIMATES = f"""WITH {_REQUEST_CTES},
cases AS (
    SELECT requests.*, {{'request': request_id, 'era': era}} AS id, (
        SELECT model_id FROM saved_models m
        WHERE m.station_id = requests.station_id AND (era = 'now' OR saved_at <= requested_at)
        ORDER BY saved_at DESC, model_id DESC LIMIT 1) AS model_id
    FROM requests, (VALUES ('then'), ('now')) eras(era)),
{_SCORING_CTES}
SELECT id.request AS request_id,
    max(model_id) FILTER (id.era = 'then') AS then_model_id, max(model_id) FILTER (id.era = 'now') AS now_model_id,
    max(predicted_traffic_volume) FILTER (id.era = 'then') AS then_volume,
    max(predicted_traffic_volume) FILTER (id.era = 'now') AS now_volume
FROM answers GROUP BY 1"""

OUTLOOK_FORECASTS = f"""WITH {_MODEL_CTES},
newest AS (
    SELECT * FROM weather_outlooks
    QUALIFY row_number() OVER (PARTITION BY district, date_time ORDER BY issued_at DESC, outlook_id DESC) = 1),
cases AS (
    SELECT newest.*, {{'station': station_id, 'outlook': outlook_id}} AS id, model_id
    FROM stations JOIN current_models USING (station_id) JOIN newest USING (district) WHERE is_complete),
{_SCORING_CTES}
SELECT station_id, date_time, id.outlook AS outlook_id, model_id, errors[1] AS first_error,
    predicted_traffic_volume, historical_volume_band
FROM answers"""
