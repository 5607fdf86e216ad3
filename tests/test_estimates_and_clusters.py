"""Tests that approximate or non-unique results satisfy their invariants."""

import math

import numpy as np
import pytest
from roadtally.models import clusters
from roadtally.queries import exploration
from roadtally.queries.forecasts_sql import PREDICTIONS
from tests.support import (
    assert_dataframes_equal,
    timestamp_at,
    hour,
    hours,
    collect_sorted_rows,
)


def assert_quantiles(
    rows: list[tuple],
    groups: dict,
    probabilities: tuple[float, ...],
    relative_error: float = 0.001,
):
    """Check rows of two key columns, an exact count and one approximate quantile per probability."""
    assert {row[:2] for row in rows} == set(groups)
    for row in rows:
        values = np.sort(groups[row[:2]])
        assert row[2] == len(values)
        for probability, estimate in zip(probabilities, row[3:], strict=True):
            min_rank, max_rank = (
                (probability + offset) * (len(values) - 1)
                for offset in (-relative_error, relative_error)
            )
            assert (
                values[math.floor(min_rank)] <= estimate <= values[math.ceil(max_rank)]
            )


def test_assigns_each_station_to_nearest_centroid(spark, data_dir):
    result_df = exploration.station_profile_clusters(spark, data_dir)
    assert_dataframes_equal(
        result_df, exploration.station_profile_clusters(spark, data_dir)
    )
    stations = result_df.toPandas().sort_values("station_id")
    profiles = np.stack(stations.profile)
    labels = stations.cluster_number.to_numpy()
    assert list(stations.cluster_number.unique()) == [1, 2, 3, 4]
    assert profiles.sum(axis=1) == pytest.approx(1) and list(
        profiles.argmax(axis=1)
    ) == list(stations.peak_hour)
    distances = np.stack(
        [
            np.linalg.norm(profiles - profiles[labels == n].mean(axis=0), axis=1)
            for n in (1, 2, 3, 4)
        ]
    )
    assert list(distances.argmin(axis=0) + 1) == list(labels)
    assert list(stations.centre_distance) == pytest.approx(
        distances.min(axis=0), abs=1e-9
    )


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    volume_fns = {1: lambda h: h, 2: lambda h: 5, 3: lambda h: 2 * h, 4: lambda h: 0}
    rows = [
        hour(timestamp_at(h), volume_fn(h), station_id=station)
        for station, volume_fn in volume_fns.items()
        for h in range(24)
    ]
    profiles_df = clusters.working_day_profiles(
        hours(spark, *rows, hour(timestamp_at(0), station_id=5))
    )
    assert collect_sorted_rows(
        clusters.cluster_profiles(profiles_df),
        "station_id",
        "peak_hour",
        "cluster_number",
    ) == [
        (1, 23, 1),
        (2, 0, 2),
        (3, 23, 1),
    ]
    assert clusters.cluster_profiles(profiles_df.where("station_id > 9")).isEmpty()
