"""DuckDB SQL equivalents of the queries in ``inputs``."""

from roadtally.operators.features import CONDITIONS, NUMERIC_FEATURES
from roadtally.queries.preparation_sql import strip_sql

HOUR_OF_WEEK_SQL = "((isodow(date_time) - 1) * 24 + hour(date_time))::INT"
NUMERIC_FEATURES_SQL = ", ".join(NUMERIC_FEATURES)

CALENDAR_GROUPS = """hour(date_time)::INT AS hour, (isodow(date_time) - 1)::INT AS day_of_week,
    dayname(date_time) AS day_name, month(date_time)::INT AS month, isodow(date_time) > 5 AS is_weekend,
    CASE WHEN hour(date_time) <= 5 THEN 'Overnight' WHEN hour(date_time) <= 9 THEN 'Morning commute'
        WHEN hour(date_time) <= 14 THEN 'Midday' WHEN hour(date_time) <= 18 THEN 'Evening commute'
        ELSE 'Evening' END AS travel_period"""


def split_ctes(source: str = "station_hours") -> str:
    """Build CTEs ending in ``split``, which holds the rows of ``source`` with their position and split label."""
    return f"""
placed AS (
    SELECT *, {HOUR_OF_WEEK_SQL} AS slot, row_number() OVER (station ORDER BY date_time) - 1 AS row_position,
        count(*) OVER station AS n, date_trunc('day', min(date_time) OVER station) AS feature_origin,
        dense_rank() OVER (station ORDER BY year(date_time) DESC) AS years_back
    FROM {source} WINDOW station AS (PARTITION BY station_id)),
judged AS (
    SELECT *, least(count(*) FILTER (years_back = 1) OVER station, count(*) FILTER (years_back = 2) OVER station,
        count(*) FILTER (years_back > 2) OVER station) >= 20 AS by_years
    FROM placed WHERE n >= 20 WINDOW station AS (PARTITION BY station_id)),
split AS (
    SELECT *, CASE WHEN by_years THEN coalesce(['test', 'validation'][years_back], 'train')
        WHEN row_position < floor(n * 0.70::DOUBLE) THEN 'train'
        WHEN row_position < floor(n * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS partition_name
    FROM judged)"""


def features_sql(source: str, passthrough_columns: str) -> str:
    """Build a query that selects ``passthrough_columns`` followed by the 22 features derived from ``source``."""
    weather_flags = ", ".join(
        f"list_contains(pieces, '{name}')::INT AS weather_{name}" for name in CONDITIONS
    )
    return f"""SELECT {passthrough_columns}, temp_celsius,
        ln(1 + if(rain_1h < 0, 0, rain_1h)) AS rain_1h_log, ln(1 + if(snow_1h < 0, 0, snow_1h)) AS snow_1h_log,
        clouds_all, (epoch_us(date_time) - epoch_us(feature_origin)) / 86400e6 AS days_since_start,
        sin(2 * pi() * dayofyear(date_time) / 365.25) AS day_of_year_sin,
        cos(2 * pi() * dayofyear(date_time) / 365.25) AS day_of_year_cos,
        {weather_flags}, (NOT list_has_any(pieces, {list(CONDITIONS)}))::INT AS weather_other,
        {HOUR_OF_WEEK_SQL}::VARCHAR AS hour_of_week, month(date_time)::VARCHAR AS month,
        coalesce(holiday_name, 'None') AS holiday_name
    FROM (
        SELECT *, list_transform(string_split(coalesce(weather_main, ''), '|'), lambda p: lower({strip_sql("p")}))
            AS pieces
        FROM {source})"""


_WITH_ORIGIN = """(
    SELECT *, date_trunc('day', min(date_time) OVER (PARTITION BY station_id)) AS feature_origin FROM station_hours)"""

FEATURES = features_sql(_WITH_ORIGIN, "station_id, date_time")

HOURS_WITH_CALENDAR = f"SELECT station_id, date_time, traffic_volume, {CALENDAR_GROUPS} FROM station_hours"

STATION_SPLIT = f"WITH {split_ctes()} SELECT station_id, date_time, row_position, partition_name FROM split"

SHORT_STATIONS = "SELECT station_id, count(*) AS row_count FROM station_hours GROUP BY 1 HAVING row_count < 20"

SPLIT_METADATA = f"""WITH {split_ctes()},
parts AS (
    SELECT station_id, by_years, partition_name, count(*) AS n, max(date_time) AS last,
        strftime(min(date_time), '%Y-%m-%d %H:%M') || ' to ' || strftime(max(date_time), '%Y-%m-%d %H:%M') AS period
    FROM split GROUP BY ALL)
SELECT station_id,
    if(a.by_years, printf('calendar years: train before %d, validate %d, test %d', year(b.last), year(b.last),
        year(c.last)), 'ordered row proportions: 70% train, 15% validation, 15% test') AS split_method,
    a.n AS train_rows, b.n AS validation_rows, c.n AS test_rows, a.last AS train_end, b.last AS validation_end,
    a.period AS train_period, b.period AS validation_period, c.period AS test_period
FROM parts a JOIN parts b USING (station_id) JOIN parts c USING (station_id)
WHERE a.partition_name = 'train' AND b.partition_name = 'validation' AND c.partition_name = 'test'"""

NETWORK_SPLIT = """
SELECT station_id, date_time, row_position,
    CASE WHEN first < floor(n * 0.70::DOUBLE) THEN 'train' WHEN first < floor(n * 0.85::DOUBLE) THEN 'validation'
        ELSE 'test' END AS partition_name
FROM (
    SELECT *, row_number() OVER (ORDER BY date_time, station_id) - 1 AS row_position,
        rank() OVER (ORDER BY date_time) - 1 AS first, count(*) OVER () AS n
    FROM station_hours)
WHERE n >= 20"""

_PREPROCESSING_CTES = f"""{split_ctes()},
inputs AS ({features_sql("split", "station_id, date_time, partition_name, traffic_volume")}),
numbers AS (
    SELECT station_id, date_time, partition_name, traffic_volume, unnest(range({len(NUMERIC_FEATURES)})) AS place,
        unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{NUMERIC_FEATURES_SQL}]) AS x
    FROM inputs),
filled AS (
    SELECT *, median(x) OVER (PARTITION BY station_id, feature) AS fill_value, coalesce(x, fill_value) AS y
    FROM numbers WHERE partition_name = 'train'),
scaling AS (
    SELECT station_id, feature, count(*) - count(x) AS missing_rows, fill_value, avg(y) AS mean_value,
        if(min(y) = max(y), 1, stddev_pop(y)) AS scale_value
    FROM filled GROUP BY ALL),
categories AS (
    SELECT station_id, date_time, partition_name, unnest([1, 2, 3]) AS place,
        unnest(['hour_of_week', 'month', 'holiday_name']) AS feature,
        unnest([hour_of_week, month, holiday_name]) AS category
    FROM inputs),
counted AS (
    SELECT station_id, place, feature, category, count(*) FILTER (partition_name = 'train') AS train_rows,
        count(*) FILTER (partition_name <> 'train') AS later_rows
    FROM categories GROUP BY ALL),
levels AS (
    SELECT * EXCLUDE (place), CASE WHEN train_rows > 0 THEN
        row_number() OVER (PARTITION BY station_id, train_rows > 0 ORDER BY place, category) - 1
        END::INT AS indicator_index
    FROM counted)"""

NUMERIC_SCALING = f"WITH {_PREPROCESSING_CTES} SELECT * FROM scaling"

CATEGORY_LEVELS = f"WITH {_PREPROCESSING_CTES} SELECT * FROM levels"

ENCODED_INPUTS = f"""WITH {_PREPROCESSING_CTES},
scaled AS (
    SELECT *, (coalesce(x, fill_value) - mean_value) / scale_value AS z
    FROM numbers JOIN scaling USING (station_id, feature)),
vectors AS (
    SELECT station_id, date_time, partition_name, traffic_volume,
        list(if(abs(z) > 1e-9, z, 0) ORDER BY place) AS numeric_inputs
    FROM scaled GROUP BY ALL),
indicators AS (
    SELECT station_id, date_time,
        coalesce(list_sort(list(indicator_index) FILTER (indicator_index IS NOT NULL)), []) AS active_indicators
    FROM categories JOIN levels USING (station_id, feature, category) GROUP BY ALL)
SELECT station_id, date_time, partition_name, numeric_inputs, active_indicators, traffic_volume
FROM vectors JOIN indicators USING (station_id, date_time)"""

INPUT_DRIFT = f"""WITH {split_ctes()},
long AS (
    SELECT station_id, partition_name,
        unnest(['temp_celsius', 'rain_1h', 'snow_1h', 'clouds_all', 'traffic_volume']) AS column_name,
        unnest([temp_celsius, rain_1h, snow_1h, clouds_all, traffic_volume]) AS x
    FROM split),
sides AS (SELECT *, if(partition_name = 'train', x, NULL) AS a, if(partition_name = 'test', x, NULL) AS b FROM long)
SELECT station_id, column_name, count(a) AS train_values, count(b) AS test_values, avg(a) AS train_mean,
    avg(b) AS test_mean, if(min(a) = max(a), 0, stddev_pop(a)) AS train_std,
    (test_mean - train_mean) / nullif(train_std, 0) AS standardised_shift
FROM sides GROUP BY 1, 2"""
