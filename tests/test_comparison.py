"""Tests for shared model comparison."""

import numpy as np
import pytest

from roadtally.models import forest, neural, shared
from tests.support import hours


def test_indicator_scale_is_derived_from_mean(spark):
    values = (
        np.random.default_rng(0).random((50, 21)) < np.linspace(-1, 2, 21)
    ).astype(float)
    df = spark.createDataFrame(
        [(v[:-1], v[-1]) for v in values.tolist()],
        "numbers array<double>, label double",
    )
    means, scales = neural._compute_scaling_stats(df).first()
    assert means == pytest.approx(values.mean(axis=0))
    assert scales == pytest.approx([std or 1 for std in values.std(axis=0)])
