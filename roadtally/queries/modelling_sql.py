"""DuckDB SQL equivalents of the median model queries in ``modelling``."""

from roadtally.queries.forecasts_sql import ERROR_METRICS, MAE, PREDICTION_CONTEXT
from roadtally.queries.inputs_sql import CALENDAR_GROUPS, HOUR_OF_WEEK_SQL, split_ctes


def _baseline_ctes(name: str, train_splits: str, eval_split: str) -> str:
    return f"""
{name}_overall AS (
    SELECT station_id, count(*) AS fitted_rows, median(traffic_volume) AS overall, avg(traffic_volume) AS level
    FROM split WHERE partition_name IN ({train_splits}) GROUP BY 1),
{name}_slots AS (
    SELECT station_id, slot, count(*) AS slot_rows, median(traffic_volume) AS slot_median
    FROM split WHERE partition_name IN ({train_splits}) GROUP BY 1, 2),
{name} AS (
    SELECT *, traffic_volume::DOUBLE AS actual, coalesce(slot_median, overall) AS weekly
    FROM split JOIN {name}_overall USING (station_id) LEFT JOIN {name}_slots USING (station_id, slot)
    WHERE partition_name = '{eval_split}')"""


# The `validated` and `tested` CTEs hold the validation and test rows with predictions from both
# baselines: `overall` (global median) and `weekly` (hour-of-week median).
BASELINE_CTES = (
    _baseline_ctes("validated", "'train'", "validation")
    + ","
    + _baseline_ctes("tested", "'train', 'validation'", "test")
)

_COMMON_CTES = f"{split_ctes()}, {BASELINE_CTES}"
_QUARTILES = """quantile_cont(traffic_volume, 0.25) AS q25, quantile_cont(traffic_volume, 0.5) AS q50,
    quantile_cont(traffic_volume, 0.75) AS q75"""

GLOBAL_MEDIAN_ERRORS = f"""WITH {_COMMON_CTES}
SELECT station_id, fitted_rows AS train_rows, count(*) AS validation_rows, overall AS median_volume, {ERROR_METRICS}
FROM (SELECT *, overall AS predicted FROM validated) GROUP BY station_id, fitted_rows, overall"""

WEEKLY_VALIDATION_PREDICTIONS = f"""WITH {_COMMON_CTES}
SELECT station_id, date_time, actual AS actual_traffic_volume, weekly AS predicted_traffic_volume,
    slot AS hour_of_week, coalesce(slot_rows, 0) AS training_rows
FROM validated"""

WEEKLY_TEST_PREDICTIONS = f"""WITH {_COMMON_CTES}
SELECT station_id, date_time, {PREDICTION_CONTEXT}
FROM (SELECT *, weekly AS predicted, {CALENDAR_GROUPS} FROM tested)"""

FITTED_QUARTILES = f"""WITH {split_ctes()}
SELECT station_id, count(*) AS fitted_rows, {_QUARTILES} FROM split WHERE partition_name <> 'test' GROUP BY 1"""

PUBLISHED_BASELINES = f"""WITH {_COMMON_CTES},
facts AS (
    SELECT station_id, 'Historical hour-of-week baseline' AS model_name, false AS uses_weather,
        min(feature_origin)::TIMESTAMP AS feature_origin, max(date_time) AS training_through,
        count(*) AS fitted_rows, {_QUARTILES}
    FROM split WHERE partition_name <> 'test' GROUP BY 1),
weeks AS (
    SELECT station_id, list(coalesce(slot_median, q50) ORDER BY slot) AS slot_medians
    FROM (SELECT *, unnest(range(168)) AS slot FROM facts) LEFT JOIN tested_slots USING (station_id, slot)
    GROUP BY 1)
SELECT * FROM facts JOIN weeks USING (station_id)"""

ROLLING_YEAR_ERRORS = f"""WITH
hours AS (SELECT station_id, year(date_time)::INT AS y, {HOUR_OF_WEEK_SQL} AS slot, traffic_volume AS volume FROM station_hours),
years AS (SELECT station_id, y AS test_year FROM hours GROUP BY ALL HAVING count(*) >= 20),
past AS (SELECT * FROM years JOIN hours USING (station_id) WHERE y < test_year),
overall AS (
    SELECT station_id, test_year, count(*) AS train_rows, median(volume) AS fallback FROM past GROUP BY ALL
    HAVING train_rows >= 20),
slots AS (SELECT station_id, test_year, slot, median(volume) AS weekly FROM past GROUP BY ALL),
scored AS (
    SELECT *, volume::DOUBLE AS actual, coalesce(weekly, fallback) AS predicted
    FROM (SELECT *, y AS test_year FROM hours) JOIN overall USING (station_id, test_year)
    LEFT JOIN slots USING (station_id, test_year, slot))
SELECT station_id, test_year, train_rows, count(*) AS test_rows, count(*) - count(weekly) AS fallback_rows,
    {ERROR_METRICS}
FROM scored GROUP BY 1, 2, 3"""

TRANSFER_ERRORS = f"""WITH {_COMMON_CTES},
members AS (SELECT * FROM validated_overall JOIN stations USING (station_id)),
donors AS (
    SELECT own.station_id, other.station_id AS donor_station_id, other.overall AS fallback,
        own.level / nullif(other.level, 0) AS ratio
    FROM members own JOIN members other ON own.district = other.district AND own.station_id <> other.station_id
    QUALIFY row_number() OVER (PARTITION BY own.station_id ORDER BY other.fitted_rows DESC, other.station_id) = 1),
scored AS (
    SELECT v.station_id, donor_station_id, actual, weekly, ratio, coalesce(s.slot_median, fallback) AS predicted
    FROM validated v JOIN donors USING (station_id)
    LEFT JOIN validated_slots s ON s.station_id = donor_station_id AND s.slot = v.slot)
SELECT station_id, donor_station_id, count(*) AS validation_rows, avg(abs(actual - weekly)) AS local_mae,
    {MAE} AS borrowed_mae, avg(abs(actual - predicted * ratio)) AS rescaled_mae
FROM scored GROUP BY 1, 2"""

_ITERATION_CTES = ",".join(
    f"""
turn_{step} AS MATERIALIZED (
    SELECT * REPLACE (estimate + coalesce(
        median(actual - estimate) FILTER (in_train) OVER (PARTITION BY station_id, {feature}), 0) AS estimate)
    FROM turn_{step - 1})"""
    for step, feature in enumerate(["slot", "month", "holiday"] * 5, 1)
)

MEDIAN_EFFECT_ERRORS = f"""WITH {split_ctes()},
turn_0 AS (
    SELECT station_id, slot, month(date_time) AS month, coalesce(holiday_name, 'None') AS holiday,
        partition_name = 'train' AS in_train, traffic_volume AS actual,
        median(traffic_volume) FILTER (partition_name = 'train') OVER (PARTITION BY station_id) AS estimate
    FROM split WHERE partition_name <> 'test'),
{_ITERATION_CTES}
SELECT station_id, round_number, avg(abs(actual - estimate)) FILTER (in_train) AS train_mae,
    avg(abs(actual - greatest(estimate, 0))) FILTER (NOT in_train) AS validation_mae
FROM ({" UNION ALL ".join(f"SELECT *, {n} AS round_number FROM turn_{3 * n}" for n in range(1, 6))})
GROUP BY 1, 2"""
