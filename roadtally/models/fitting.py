"""Common interface for fitting and applying any combination of the candidate models."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.metrics import ACTUAL, PREDICTED
from roadtally.models import additive, catalog, linear, shared
from roadtally.models.baselines import fit_baselines
from roadtally.models.forest import FAST_FOREST, Forest, ForestSettings
from roadtally.models.neural import FAST_NETWORK_SETTINGS, Network, NetworkSettings
from roadtally.operators.skew import join_station_lookup
from roadtally.sources.tables import run_concurrently, write_table

# Models in the same family are fitted in a single pass over the data.
FAMILIES = {
    "baselines": catalog.BASELINES,
    "linear": (catalog.LEAST_SQUARES, catalog.SUPPORT_VECTOR),
    "forest": (catalog.FOREST,),
    "network": (catalog.NEURAL_NETWORK,),
}
SHARED_FAMILIES = ("forest", "network")


@dataclass(frozen=True)
class Settings:
    forest: ForestSettings = field(default_factory=ForestSettings)
    network: NetworkSettings = field(default_factory=NetworkSettings)


FULL_SETTINGS = Settings()
FAST_SETTINGS = Settings(FAST_FOREST, FAST_NETWORK_SETTINGS)


def settings_for(fast: bool, max_depth: int | None = None) -> Settings:
    """Return the training settings. Fast mode uses fewer trees and passes; ``max_depth`` applies in either mode."""
    settings = FAST_SETTINGS if fast else FULL_SETTINGS
    return replace(settings, forest=replace(settings.forest, max_depth=max_depth))


@dataclass(frozen=True)
class Models:
    """A model table and the shared models referenced by its ``shared_model`` column."""

    table: DataFrame
    shared_models: dict[str, shared.SharedModel] = field(default_factory=dict)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Score sharded rows with each of their station's models, adding the actual and predicted volume."""
        return self.apply(join_station_lookup(rows, self.table)).withColumn(
            ACTUAL, F.col("traffic_volume").cast("double")
        )

    def apply(self, joined_df: DataFrame) -> DataFrame:
        """Add the unclipped ``estimate`` and the prediction to rows already joined with the model table.

        Each row is scored only by its own model.
        """
        model_id_col = F.col("shared_model")
        scored_dfs = [
            additive.with_estimate(
                joined_df.filter(model_id_col.isNull())
                if self.shared_models
                else joined_df
            )
        ]
        for model_id, model in self.shared_models.items():
            scored_df = model.transform(
                shared.with_shared_features(
                    joined_df.filter(model_id_col == model_id), model.holidays
                )
            )
            scored_df = scored_df.withColumn(
                "estimate", F.expr("intercept * relative_volume")
            )
            scored_dfs.append(
                scored_df.drop("numbers", "holiday_code", "relative_volume")
            )
        estimates_df = reduce(
            DataFrame.union, (df.drop(*additive.WEIGHT_TYPES) for df in scored_dfs)
        )
        return estimates_df.withColumn(PREDICTED, F.greatest("estimate", F.lit(0.0)))


def combine_models(model_sets: Sequence[Models]) -> Models:
    table = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (models.table for models in model_sets),
    )
    return Models(
        table,
        {
            model_id: model
            for models in model_sets
            for model_id, model in models.shared_models.items()
        },
    )


def group_by_family(model_names: Sequence[str]) -> dict[str, list[str]]:
    groups = {
        family: [name for name in members if name in model_names]
        for family, members in FAMILIES.items()
    }
    return {family: members for family, members in groups.items() if members}


def group_by_preprocessing(model_names: Sequence[str]) -> dict[str, list[str]]:
    """Group like ``group_by_family``, but merge the shared models because they use the same training set."""
    groups = group_by_family(model_names)
    if all(family in groups for family in SHARED_FAMILIES):
        groups["forest"] += groups.pop("network")
    return groups


def fit(
    rows: DataFrame,
    model_names: Sequence[str],
    folder: str,
    settings: Settings = FULL_SETTINGS,
) -> Models:
    """Fit one ``group_by_preprocessing`` group on cached rows and write its model table to ``folder``."""
    (family,) = group_by_preprocessing(model_names)
    if family in SHARED_FAMILIES:
        with shared_training(rows, folder) as trainer:
            return combine_models(
                run_concurrently(
                    rows.sparkSession,
                    *(partial(trainer.fit, name, settings) for name in model_names),
                )
            )
    if family == "linear":
        specs = [
            spec
            for spec in (linear.LEAST_SQUARES, linear.SUPPORT_VECTOR)
            if spec.name in model_names
        ]
        return Models(write_table(linear.fit_linear(rows, specs), folder))
    return Models(write_table(fit_baselines(rows, model_names), folder))


@dataclass(frozen=True)
class SharedTraining:
    """Station context and training set, reusable for fitting any number of shared models."""

    context: DataFrame
    examples: shared.TrainingSet

    def fit(self, model_name: str, settings: Settings) -> Models:
        return (
            self.forest(settings.forest)
            if model_name == catalog.FOREST
            else self.network(settings.network)
        )

    def forest(self, settings: ForestSettings) -> Models:
        return self._fit(catalog.FOREST, partial(Forest.fit, settings=settings))

    def network(self, settings: NetworkSettings) -> Models:
        return self._fit(
            catalog.NEURAL_NETWORK, partial(Network.fit, settings=settings)
        )

    def _fit(
        self,
        model_name: str,
        fit_fn: Callable[[shared.TrainingSet], shared.SharedModel],
    ) -> Models:
        table = self.context.withColumn("model_name", F.lit(model_name))
        if self.examples.size == 0:
            return Models(table)
        model = fit_fn(self.examples)
        model_id = f"{model.kind}-{uuid.uuid4().hex}"
        return Models(
            table.withColumn("shared_model", F.lit(model_id)), {model_id: model}
        )


@contextmanager
def shared_training(rows: DataFrame, folder: str) -> Iterator[SharedTraining]:
    """Yield a ``SharedTraining`` that reads from the cached ``rows``. Each model caches its own, much smaller encoding."""
    context_df, holidays_df = shared.fit_preprocessing(rows, folder)
    examples_df = shared.training_examples(rows, context_df, holidays_df)
    yield SharedTraining(
        context_df, shared.TrainingSet(examples_df, examples_df.count(), holidays_df)
    )
