"""Tests that baseline fitting computes only what the requested models need."""

from roadtally.models import catalog
from roadtally.models.baselines import fit_baselines
from roadtally.operators import splitting
from tests.support import assert_dataframes_equal, hours, generate_seasonal_hours


def test_fitting_only_global_median_skips_weekly_medians(spark, capsys):
    dataset_df = splitting.build_model_dataset(
        hours(
            spark,
            *generate_seasonal_hours(1, 50),
            *generate_seasonal_hours(2, 25, level=300),
        )
    )
    global_median_df = fit_baselines(dataset_df, [catalog.GLOBAL_MEDIAN])
    global_median_df.explain()
    assert "Expand" not in capsys.readouterr().out
    assert_dataframes_equal(
        global_median_df,
        fit_baselines(dataset_df).filter(f"model_name = '{catalog.GLOBAL_MEDIAN}'"),
    )
