"""DuckDB SQL equivalents of the queries in ``preparation``. Names ending in ``_CTES`` are shared ``WITH`` clauses."""

SOURCE_COLUMNS_SQL = "holiday, temp, rain_1h, snow_1h, clouds_all, weather_main, weather_description, date_time, traffic_volume"
_NUMERIC_COLUMNS = ("temp", "rain_1h", "snow_1h", "clouds_all", "traffic_volume")
_READING_LIMITS = """(VALUES ('temp', 180, 340), ('rain_1h', 0, 500), ('snow_1h', 0, 200), ('clouds_all', 0, 100))
    limits(reading, low, high)"""
_READING_VALUE = """CASE reading WHEN 'temp' THEN temp WHEN 'rain_1h' THEN rain_1h WHEN 'snow_1h' THEN snow_1h
    ELSE clouds_all END"""


def strip_sql(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')"
    )


def _merge_conditions_sql(column: str) -> str:
    label = strip_sql(column)
    return f"""coalesce(array_to_string(list_sort(list(DISTINCT {label})
        FILTER ({label} <> 'Unknown' AND lower({label}) NOT IN ('', 'nan', 'null'))), '|'), 'Unknown')"""


def _validity_sql(source: str) -> str:
    return rf"""SELECT *,
        CASE WHEN regexp_full_match(date_time, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND date_time[:4] <> '0000'
            THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS ts,
        coalesce(isfinite(traffic_volume) AND traffic_volume >= 0, false) AS good_volume,
        ts IS NOT NULL AND good_volume AS usable
    FROM {source}"""


def aggregate_by_timestamp_sql(source: str, group_keys: str = "station_id") -> str:
    """Build a query that aggregates the deduplicated reports in ``source`` by ``group_keys`` and timestamp."""
    return f"""SELECT {group_keys}, ts AS date_time,
        min({strip_sql("holiday")}) FILTER (lower({strip_sql("holiday")}) NOT IN ('', 'none', 'nan', 'nat', 'null'))
            AS holiday_name,
        median(temp) FILTER (temp BETWEEN 180 AND 340) - 273.15::DOUBLE AS temp_celsius,
        median(rain_1h) FILTER (rain_1h BETWEEN 0 AND 500) AS rain_1h,
        median(snow_1h) FILTER (snow_1h BETWEEN 0 AND 200) AS snow_1h,
        median(clouds_all) FILTER (clouds_all BETWEEN 0 AND 100) AS clouds_all,
        {_merge_conditions_sql("weather_main")} AS weather_main,
        {_merge_conditions_sql("weather_description")} AS weather_description,
        CASE WHEN count(DISTINCT traffic_volume) = 1 THEN min(traffic_volume)::BIGINT END AS traffic_volume,
        count(*) AS distinct_rows,
        count(DISTINCT traffic_volume) > 1 AS is_conflict
    FROM {source} WHERE usable GROUP BY {group_keys}, ts"""


def _cleaned_hours_sql(source: str, group_keys: str = "station_id") -> str:
    return f"""SELECT * EXCLUDE (distinct_rows, is_conflict) REPLACE (
        coalesce(arg_min(holiday_name, date_time) FILTER (holiday_name IS NOT NULL)
            OVER (PARTITION BY {group_keys}, date_time::DATE), 'None') AS holiday_name)
    FROM {source} WHERE NOT is_conflict"""


FEED_CTES = f"""
without_nan AS (
    SELECT * REPLACE ({", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in _NUMERIC_COLUMNS)})
    FROM raw_observations),
feed AS ({_validity_sql("without_nan")}),
reports AS (SELECT DISTINCT station_id, {SOURCE_COLUMNS_SQL}, ts, good_volume, usable FROM feed),
stamps AS ({aggregate_by_timestamp_sql("reports")}),
cleaned AS ({_cleaned_hours_sql("stamps")})"""

CLEANED_HOURS = f"WITH {FEED_CTES} SELECT * FROM cleaned"

DELIVERY_COUNTS = f"""WITH {FEED_CTES}
SELECT station_id, {SOURCE_COLUMNS_SQL}, count(*) AS copies,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM feed GROUP BY ALL"""

QUALITY_REPORT = f"""WITH {FEED_CTES},
received AS (SELECT station_id, count(*) AS rows_received FROM feed GROUP BY 1),
kept AS (
    SELECT station_id, count(*) AS kept_rows, count(*) FILTER (ts IS NULL) AS invalid_datetime_rows,
        count(*) FILTER (NOT good_volume) AS invalid_target_rows
    FROM reports GROUP BY 1),
shared AS (
    SELECT station_id, count(*) AS times, sum(distinct_rows)::BIGINT AS n, count(*) FILTER (is_conflict) AS conflicts
    FROM stamps WHERE distinct_rows > 1 GROUP BY 1),
spans AS (
    SELECT station_id, count(*) AS hours, min(date_time) AS start_time, max(date_time) AS end_time,
        (epoch_us(end_time) - epoch_us(start_time)) // 3600000000 + 1 AS expected,
        count(*) FILTER (date_time > previous + INTERVAL 1 HOUR) AS gaps
    FROM (SELECT *, lag(date_time) OVER (PARTITION BY station_id ORDER BY date_time) AS previous FROM cleaned)
    GROUP BY 1)
SELECT station_id, rows_received, rows_received - kept_rows AS exact_duplicate_rows,
    invalid_datetime_rows, invalid_target_rows, coalesce(times, 0) AS shared_timestamps,
    coalesce(n, 0) AS shared_timestamp_rows, coalesce(conflicts, 0) AS conflicting_timestamps,
    coalesce(hours, 0) AS clean_rows, start_time, end_time, coalesce(expected, 0) AS expected_hours,
    coalesce(expected - hours, 0) AS unobserved_hours, coalesce(gaps, 0) AS time_gaps,
    CASE WHEN conflicts > 0 THEN 'conflicting_targets' WHEN hours IS NULL THEN 'no_usable_rows' ELSE 'ok' END AS status
FROM received JOIN kept USING (station_id) LEFT JOIN shared USING (station_id) LEFT JOIN spans USING (station_id)"""

READING_AUDIT = f"""WITH {FEED_CTES},
seen AS (
    SELECT station_id, reading, count(*) FILTER (usable) AS usable_rows,
        count(*) FILTER (usable AND {_READING_VALUE} IS NULL) AS missing_values,
        count(*) FILTER (usable AND {_READING_VALUE} NOT BETWEEN low AND high) AS implausible_values
    FROM reports, {_READING_LIMITS} GROUP BY ALL),
holes AS (
    SELECT station_id, reading, count(*) - count({_READING_VALUE}) AS n
    FROM (SELECT *, temp_celsius AS temp FROM cleaned), {_READING_LIMITS} GROUP BY ALL)
SELECT seen.*, coalesce(n, 0) AS remaining_missing FROM seen LEFT JOIN holes USING (station_id, reading)"""

REJECTED_ROWS = f"""WITH {FEED_CTES}
SELECT * FROM (
    SELECT f.station_id, received_at, f.date_time, f.traffic_volume,
        list_filter([if(ts IS NULL, 'invalid_datetime', NULL), if(good_volume, NULL, 'invalid_target'),
            if(usable AND is_conflict, 'conflicting_target', NULL)], lambda r: r IS NOT NULL) AS reasons
    FROM feed f LEFT JOIN stamps s ON s.station_id = f.station_id AND s.date_time = f.ts)
WHERE len(reasons) > 0"""

SHARED_TIMESTAMPS = f"""WITH {FEED_CTES}
SELECT station_id, ts AS date_time, count(*) AS distinct_rows, count(DISTINCT traffic_volume) AS distinct_volumes,
    min(traffic_volume) AS min_volume, max(traffic_volume) AS max_volume, distinct_volumes > 1 AS is_conflict
FROM reports WHERE usable GROUP BY station_id, ts HAVING distinct_rows > 1"""

TRAINING_VERDICTS = f"""WITH {FEED_CTES},
ordered AS (
    SELECT *, lag(ts) OVER (PARTITION BY station_id, ts IS NULL ORDER BY received_at, ts) AS previous FROM feed)
SELECT station_id, count(*) AS row_count, count(*) - count(ts) AS invalid_timestamps,
    count(*) FILTER (NOT good_volume) AS invalid_targets, count(ts) - count(DISTINCT ts) AS repeated_timestamps,
    count(*) FILTER (ts < previous) AS backward_steps,
    CASE WHEN invalid_timestamps > 0 THEN 'invalid_timestamp' WHEN invalid_targets > 0 THEN 'invalid_target'
        WHEN row_count < 20 THEN 'too_few_rows' WHEN backward_steps > 0 THEN 'unsorted'
        WHEN repeated_timestamps > 0 THEN 'repeated_timestamp' ELSE 'ok' END AS verdict
FROM ordered GROUP BY 1"""

TIME_GAPS = """
SELECT *, (epoch_us(next_seen) - epoch_us(last_seen)) / 3600e6 AS gap_hours,
    ceil(gap_hours)::BIGINT - 1 AS missing_hours
FROM (
    SELECT station_id, lag(date_time) OVER (PARTITION BY station_id ORDER BY date_time) AS last_seen,
        date_time AS next_seen
    FROM station_hours)
WHERE next_seen > last_seen + INTERVAL 1 HOUR"""

MONTHLY_COVERAGE = """WITH
days AS (SELECT station_id, date_time::DATE AS d, count(DISTINCT hour(date_time)) AS n FROM station_hours GROUP BY ALL),
spans AS (SELECT station_id, date_trunc('month', min(d)) AS a, max(d)::TIMESTAMP AS b FROM days GROUP BY 1),
months AS (SELECT station_id, unnest(generate_series(a, b, INTERVAL 1 MONTH))::DATE AS month_start FROM spans)
SELECT m.station_id, month_start, coalesce(sum(n), 0)::BIGINT AS observed_hours, count(n) AS observed_days,
    count(*) FILTER (n = 24) AS complete_days, 24 * day(last_day(month_start)) AS expected_hours,
    100 * observed_hours / expected_hours AS coverage_percent
FROM months m LEFT JOIN days ON days.station_id = m.station_id AND date_trunc('month', d) = month_start
GROUP BY 1, 2"""

CONTROL_TOTALS = """
SELECT station_id, year(date_time)::INT AS year, count(*) AS row_count,
    date_trunc('second', min(date_time)) AS first_time, date_trunc('second', max(date_time)) AS last_time,
    sum(traffic_volume)::BIGINT AS volume_total, count(*) FILTER (holiday = 'None') AS ordinary_rows,
    4 * count(*) - count(temp_celsius) - count(rain_1h) - count(snow_1h) - count(clouds_all) AS null_readings,
    sum(length(concat(holiday, weather_main, weather_description)))::BIGINT AS text_characters
FROM (SELECT *, coalesce(nullif(holiday_name, ''), 'None') AS holiday FROM station_hours) GROUP BY 1, 2"""

MERGED_ARCHIVE = f"""WITH {FEED_CTES},
merged AS (
    SELECT cleaned.*, if(old.traffic_volume IS NULL, 'inserted', 'updated') AS action
    FROM cleaned LEFT JOIN station_hours old USING (station_id, date_time)
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM station_hours ANTI JOIN cleaned USING (station_id, date_time))
SELECT * REPLACE (
    coalesce(arg_min(holiday_name, date_time) FILTER (holiday_name <> 'None')
        OVER (PARTITION BY station_id, date_time::DATE), 'None') AS holiday_name)
FROM merged"""

YEARLY_LOAD_EFFECTS = f"""WITH {FEED_CTES},
loads AS (SELECT year(received_at)::INT AS load_year, station_id, count(*) AS rows_received FROM feed GROUP BY ALL),
known AS (
    SELECT DISTINCT load_year, station_id, {SOURCE_COLUMNS_SQL}, ts, usable
    FROM loads JOIN feed USING (station_id) WHERE year(received_at) <= load_year),
known_stamps AS ({aggregate_by_timestamp_sql("known", "load_year, station_id")}),
stored AS ({_cleaned_hours_sql("known_stamps", "load_year, station_id")}),
states AS (
    SELECT load_year, station_id, rows_received, coalesce(list(date_time) FILTER (date_time IS NOT NULL), []) AS times,
        count(*) FILTER (holiday_name <> 'None') AS holiday_hours,
        coalesce(sum(traffic_volume), 0)::BIGINT AS volume_total
    FROM loads LEFT JOIN stored USING (load_year, station_id) GROUP BY ALL),
steps AS (SELECT *, coalesce(lag(times) OVER (PARTITION BY station_id ORDER BY load_year), []) AS earlier FROM states)
SELECT load_year, station_id, rows_received, list_unique(times || earlier)::BIGINT - len(earlier) AS hours_added,
    list_unique(times || earlier)::BIGINT - len(times) AS hours_withdrawn, len(times) AS hours_total,
    holiday_hours, volume_total
FROM steps"""


def _fields(line: str) -> str:
    return f"""list_transform(regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))"""


def _parse_field_sql(column: str) -> str:
    value = f"fields[list_position(names, '{column}')]"
    return f"CASE WHEN {value} NOT IN ('', 'None', 'NULL', 'null', 'NA', 'N/A', 'n/a', 'NaN', 'nan') THEN {value} END"


def _parse_number_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *')
        THEN try_cast(ltrim(trim({column}), '+') AS DOUBLE) END"""


_UPLOAD_CTES = rf"""
files AS (
    SELECT upload_id, station_id,
        list_filter(regexp_split_to_array(regexp_replace(coalesce(body, ''), '^\x{{FEFF}}', ''), '\r?\n'),
            lambda line: line <> '') AS lines
    FROM csv_uploads),
headers AS (
    SELECT *, coalesce({_fields("lines[1]")}, []) AS names, list_sort(string_split('{SOURCE_COLUMNS_SQL}', ', ')) AS required
    FROM files),
record_lines AS (
    SELECT upload_id, station_id, names, unnest(lines[2:]) AS line FROM headers WHERE list_has_all(names, required)),
texts AS (
    SELECT upload_id, station_id, {", ".join(f"{_parse_field_sql(name)} AS {name}" for name in SOURCE_COLUMNS_SQL.split(", "))}
    FROM (SELECT *, {_fields("line")} AS fields FROM record_lines)),
records AS (
    SELECT * REPLACE ({", ".join(f"{_parse_number_sql(name)} AS {name}" for name in _NUMERIC_COLUMNS)}),
        [{", ".join(f"if({_parse_number_sql(f'texts.{name}')} IS NULL, texts.{name}, NULL)" for name in _NUMERIC_COLUMNS)}] AS unreadable
    FROM texts)"""

UPLOAD_VERDICTS = f"""WITH {_UPLOAD_CTES}
SELECT upload_id, station_id,
    CASE WHEN len(lines) = 0 THEN 'empty' WHEN list_has_all(names, required) THEN 'accepted'
        ELSE 'missing_columns' END AS status,
    list_filter(required, lambda name: NOT list_contains(names, name)) AS missing_columns,
    list_sort(list_distinct(list_filter(names, lambda name: NOT list_contains(required, name)))) AS extra_columns,
    greatest(len(lines) - 1, 0) AS data_lines
FROM headers"""

UPLOADED_RECORDS = f"WITH {_UPLOAD_CTES} SELECT * EXCLUDE (unreadable) FROM records"

CLEANED_UPLOADS = f"""WITH {_UPLOAD_CTES},
reports AS ({_validity_sql("(SELECT DISTINCT * EXCLUDE (upload_id) FROM records)")}),
stamps AS ({aggregate_by_timestamp_sql("reports")})
{_cleaned_hours_sql("stamps")}"""
