"""Tests for encoding weather labels as indicator features."""

from roadtally.functions.text import WHITE_SPACE
from roadtally.operators import features
from tests.support import timestamp_at, hour, hours, collect_sorted_rows


def test_encodes_weather_indicators_without_higher_order_functions(spark, capsys):
    # The malformed labels are synthetic test data.
    labels = [
        None,
        "",
        "|",
        "Clear",
        " RAIN\u3000| \tmist\n",
        "fog| | |haze ",
        "rainy",
        "s now",
        "x snow|",
        "smoke|x",
    ]
    hours_df = hours(
        spark,
        *(hour(timestamp_at(i), weather_main=label) for i, label in enumerate(labels))
    )
    features_df = features.build_feature_table(hours_df, "2024-01-01")
    features_df.explain(extended=True)
    assert "lambdafunction" not in capsys.readouterr().out
    for label, (_, *actual_flags) in zip(
        labels,
        collect_sorted_rows(features_df, "date_time", *features.CONDITION_FEATURES),
        strict=True,
    ):
        tokens = [
            token.strip(WHITE_SPACE) for token in (label or "").lower().split("|")
        ]
        expected_flags = [int(name in tokens) for name in features.CONDITIONS]
        assert actual_flags == [*expected_flags, int(not any(expected_flags))]
