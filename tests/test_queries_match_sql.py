"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from roadtally.queries import (
    exploration,
    exploration_sql,
    forecasts,
    forecasts_sql,
    inputs,
    inputs_sql,
    modelling,
    modelling_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
)
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    preparation.csv_schema_check: preparation_sql.UPLOAD_VERDICTS,
    preparation.ingest_csv_files: preparation_sql.UPLOADED_RECORDS,
    preparation.prepare_data_from_files: preparation_sql.CLEANED_UPLOADS,
    preparation.clean_hourly_observations: preparation_sql.CLEANED_HOURS,
    preparation.exact_dedup: preparation_sql.DELIVERY_COUNTS,
    preparation.quality_report: preparation_sql.QUALITY_REPORT,
    preparation.weather_reading_audit: preparation_sql.READING_AUDIT,
    preparation.rejected_observations: preparation_sql.REJECTED_ROWS,
    preparation.shared_timestamp_audit: preparation_sql.SHARED_TIMESTAMPS,
    preparation.training_input_check: preparation_sql.TRAINING_VERDICTS,
    preparation.time_gaps: preparation_sql.TIME_GAPS,
    preparation.monthly_coverage: preparation_sql.MONTHLY_COVERAGE,
    preparation.export_cleaned_csv: preparation_sql.CONTROL_TOTALS,
    preparation.merge_hourly_archive: preparation_sql.MERGED_ARCHIVE,
    preparation.incremental_clean: preparation_sql.YEARLY_LOAD_EFFECTS,
    inputs.build_features: inputs_sql.FEATURES,
    inputs.interpretation_columns: inputs_sql.HOURS_WITH_CALENDAR,
    inputs.chronological_split: inputs_sql.STATION_SPLIT,
    inputs.refused_stations: inputs_sql.SHORT_STATIONS,
    inputs.split_metadata: inputs_sql.SPLIT_METADATA,
    inputs.network_split: inputs_sql.NETWORK_SPLIT,
    inputs.fit_numeric_scaling: inputs_sql.NUMERIC_SCALING,
    inputs.fit_category_levels: inputs_sql.CATEGORY_LEVELS,
    inputs.encode_model_inputs: inputs_sql.ENCODED_INPUTS,
    inputs.input_drift: inputs_sql.INPUT_DRIFT,
    exploration.explore_traffic: exploration_sql.TRAINING_SUMMARY,
    exploration.explore_full_record: exploration_sql.FULL_RECORD_SUMMARY,
    exploration.pattern_by_hour: exploration_sql.VOLUME_BY_HOUR,
    exploration.pattern_by_weekday: exploration_sql.VOLUME_BY_WEEKDAY,
    exploration.pattern_by_weekend: exploration_sql.VOLUME_BY_WEEKEND,
    exploration.pattern_by_month: exploration_sql.VOLUME_BY_MONTH,
    exploration.pattern_by_weather: exploration_sql.VOLUME_BY_WEATHER,
    exploration.hour_week_heatmap: exploration_sql.WEEK_HEATMAP,
    exploration.monthly_timeline: exploration_sql.MONTHLY_TIMELINE,
    exploration.adjusted_weather_pattern: exploration_sql.ADJUSTED_WEATHER_PATTERN,
    exploration.holiday_pattern: exploration_sql.HOLIDAY_PATTERN,
    exploration.network_rollup: exploration_sql.AREA_ROLLUP,
    modelling.global_median_model: modelling_sql.GLOBAL_MEDIAN_ERRORS,
    modelling.hour_of_week_model: modelling_sql.WEEKLY_VALIDATION_PREDICTIONS,
    modelling.holdout_predictions: modelling_sql.WEEKLY_TEST_PREDICTIONS,
    modelling.target_quartiles: modelling_sql.FITTED_QUARTILES,
    modelling.publish_baseline_models: modelling_sql.PUBLISHED_BASELINES,
    modelling.median_effects_model: modelling_sql.MEDIAN_EFFECT_ERRORS,
    modelling.rolling_year_backtest: modelling_sql.ROLLING_YEAR_ERRORS,
    modelling.station_transfer_check: modelling_sql.TRANSFER_ERRORS,
    forecasts.prediction_table: forecasts_sql.PREDICTIONS,
    forecasts.regression_metrics: forecasts_sql.MODEL_METRICS,
    forecasts.error_by_calendar_group: forecasts_sql.ERRORS_BY_CALENDAR,
    forecasts.error_by_weather_and_holiday: forecasts_sql.ERRORS_BY_WEATHER_AND_HOLIDAY,
    forecasts.select_model: forecasts_sql.MODEL_CHOICES,
    forecasts.selection_findings: forecasts_sql.SELECTION_FINDINGS,
    forecasts.first_fortnight_trace: forecasts_sql.OPENING_TRACE,
    forecasts.even_scatter_sample: forecasts_sql.SCATTER_SAMPLE,
    forecasts.largest_errors: forecasts_sql.LARGEST_ERRORS,
    forecasts.error_drift: forecasts_sql.ERROR_DRIFT,
    scoring.check_saved_models: scoring_sql.MODEL_CHECKS,
    scoring.validate_scenarios: scoring_sql.REQUEST_ERRORS,
    scoring.scenario_notes: scoring_sql.REQUEST_NOTES,
    scoring.score_scenarios: scoring_sql.REQUEST_ESTIMATES,
    scoring.replay_scenarios: scoring_sql.REPLAYED_ESTIMATES,
    scoring.forecast_from_outlooks: scoring_sql.OUTLOOK_FORECASTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
