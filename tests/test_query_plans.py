"""Tests for physical plan properties that matter when tables are too large to broadcast."""

import re

import pytest

from roadtally.queries import (
    exploration,
    forecasts,
    inputs,
    modelling,
    preparation,
    scoring,
)
from roadtally.settings import tuned


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain(query) -> str:
        with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        preparation.time_gaps,
        preparation.monthly_coverage,
        preparation.training_input_check,
        inputs.build_features,
        inputs.network_split,
        exploration.pattern_by_month,
        exploration.network_rollup,
        modelling.hour_of_week_model,
        modelling.rolling_year_backtest,
        modelling.station_transfer_check,
        forecasts.even_scatter_sample,
        scoring.replay_scenarios,
    ],
    ids=lambda query: query.__name__,
)
def test_queries_use_equi_joins_avoid_python_udfs_and_prune_text_columns(plan, query):
    plan_text = plan(query)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)
    assert not re.search("ReadSchema: .*(weather_description|feed_note)", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        forecasts.largest_errors,
        forecasts.first_fortnight_trace,
        scoring.check_saved_models,
    ],
    ids=lambda query: query.__name__,
)
def test_window_group_limit_is_applied_before_shuffle(plan, query):
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan(query))
