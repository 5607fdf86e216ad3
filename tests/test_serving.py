"""Tests for serving predictions from a shared model."""

import numpy as np
from roadtally.models import shared
from tests.support import timestamp_at, hour, hours


def test_shared_features_round_trip_through_twelve_arrow_columns(spark):
    numeric_values = [
        None,
        0.5,
        0.0,
        75.0,
        3.25,
        -0.1,
        0.9,
        *map(float, "100001000001"),
        6.5,
    ]
    schema = "numbers array<double>, hour_of_week int, month int, holiday_code bigint"
    df = spark.createDataFrame(
        [(numeric_values, 167, 12, 300), (numeric_values, None, None, 0)], schema
    )
    arrow_table = df.select(*shared.build_feature_columns()).toArrow()
    expected = np.array(
        [[*numeric_values, 167, 12, 300], [*numeric_values, None, None, 0]], float
    )
    assert arrow_table.num_columns == 12
    np.testing.assert_array_equal(
        shared.build_feature_matrix(arrow_table.columns), expected.T
    )
