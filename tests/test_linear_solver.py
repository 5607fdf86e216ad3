"""Tests comparing the linear solvers with a dense solution on the full one-hot design matrix."""

import numpy as np
import pytest

from roadtally.models import linear
from roadtally.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@pytest.mark.parametrize("count", [14, 175, 900])
@pytest.mark.parametrize("spec", [linear.LEAST_SQUARES, linear.SUPPORT_VECTOR])
def test_hour_of_week_elimination_preserves_weights(spec, count, monkeypatch):
    rng = np.random.default_rng(count)
    hour_offsets = np.arange(count)
    numeric_values = rng.normal(size=(count, len(NUMERIC_FEATURES)))
    volumes = rng.integers(3000, size=count)
    numeric_values[:, 5] = 2 * numeric_values[:, 4]
    categories = [
        hour_offsets % 168,
        hour_offsets // 400 + 1,
        np.where(hour_offsets % 50 < 5, "Lantern Day", "None").astype(object),
    ]
    indicators = [values[:, None] == np.unique(values) for values in categories]
    design = np.column_stack(
        [
            (numeric_values - numeric_values.mean(axis=0)) / numeric_values.std(axis=0),
            *indicators,
            np.ones(count),
        ]
    )
    target = volumes - volumes.mean()
    if spec.penalty:
        expected = np.linalg.solve(
            design.T @ design + spec.penalty * np.eye(design.shape[1]),
            design.T @ target,
        )
    else:
        expected = np.linalg.lstsq(design - design.mean(axis=0), target, rcond=1e-8)[0]

    matrix_sizes = []
    for name in ("solve", "pinv", "eigh"):
        solve = getattr(np.linalg, name)
        monkeypatch.setattr(
            np.linalg,
            name,
            lambda a, *args, solve=solve, **kwargs: matrix_sizes.append(len(a))
            or solve(a, *args, **kwargs),
        )
    columns = dict(
        zip(
            (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES),
            (*numeric_values.T, *categories),
            strict=True,
        )
    )
    columns |= {"station_id": np.ones(count, int), "traffic_volume": volumes}
    station_metadata = linear._compute_station_metadata(columns)
    model = linear._build_model_row(
        station_metadata,
        *linear._compute_cross_products(columns, station_metadata),
        spec,
    )
    categorical_weights = [
        weight
        for name in CATEGORICAL_FEATURES
        for _, weight in model[f"{name}_weights"]
    ]
    assert [
        *model["numeric_weights"] * numeric_values.std(axis=0),
        *categorical_weights,
    ] == pytest.approx(expected[:-1], abs=1e-6)
    assert max(matrix_sizes) < 40
