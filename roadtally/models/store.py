"""Model store for fitted models and the metadata required for scoring."""

import platform
from datetime import UTC, datetime
from importlib.metadata import version

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally import __version__
from roadtally.errors import InvalidInputError, require_columns
from roadtally.functions.text import matching_names
from roadtally.models import additive, catalog
from roadtally.models.fitting import Models
from roadtally.models.forest import Forest
from roadtally.models.neural import Network
from roadtally.models.shared import SharedModel
from roadtally.operators.features import MODEL_FEATURES
from roadtally.operators.ordering import first_per_group
from roadtally.operators.patterns import volume_quartiles
from roadtally.sources import folders
from roadtally.sources.tables import read_table, write_table
from roadtally.sources.versioned import TOMBSTONE_COLUMN, KeyedTable

# A saved model cannot be used for scoring if any of these is null.
REQUIRED_FIELDS = (
    "feature_origin",
    "inputs_used",
    "model",
    "model_name",
    "target_training_quantiles",
    "training_through",
    "uses_weather",
)

# Model selection metadata. These fields are null for models saved without a comparison.
SELECTION_FIELDS = ("selected_using", "selection_reason", "split_method")

_SHARED_MODEL_CLASSES = {
    model_class.kind: model_class for model_class in (Forest, Network)
}


def software_versions(spark: SparkSession) -> Column:
    """Return a sorted array of ``name=version`` strings for the training dependencies."""
    versions = {
        "python": platform.python_version(),
        "pyspark": spark.version,
        "roadtally": __version__,
    }
    versions |= {name: version(name) for name in ("numpy", "pandas", "pyarrow")}
    return F.lit(
        sorted(
            f"{name}={package_version}" for name, package_version in versions.items()
        )
    )


def missing_fields() -> Column:
    return matching_names({name: F.isnull(name) for name in REQUIRED_FIELDS})


def get_current_models(models_df: DataFrame) -> DataFrame:
    """Return the latest saved model for each station, even if it is incomplete."""
    return first_per_group(
        models_df, ["station_id"], F.desc("saved_at"), F.desc("model_id")
    )


def check_models(models_df: DataFrame) -> DataFrame:
    """Report each saved model's missing required fields and whether it is the station's current model."""
    current_df = get_current_models(models_df).select(
        "model_id", F.lit(True).alias("is_current")
    )
    return (
        models_df.select(
            "model_id", "station_id", missing_fields().alias("missing_fields")
        )
        .withColumn("is_complete", F.size("missing_fields") == 0)
        .join(current_df, "model_id", "left")
        .fillna(False, "is_current")
    )


def prepare_for_scoring(models_df: DataFrame) -> DataFrame:
    """Add ``is_complete`` to saved models and convert their terms to weight columns."""
    return additive.from_terms(
        models_df.withColumn("is_complete", F.size(missing_fields()) == 0)
    )


def publish_models(
    models: Models,
    training_df: DataFrame,
    path: str,
    selections_df: DataFrame | None = None,
) -> None:
    """Upsert one model per station, leaving other stations' models unchanged.

    Shared models are written to new directories before the table that references them is committed atomically, so
    a failed run has no effect on scoring. ``selections_df`` holds each station's ``SELECTION_FIELDS``.
    """
    spark = training_df.sparkSession
    model_name = F.col("model_name")
    for model_id, model in models.shared_models.items():
        model.save(spark, f"{path}/shared/{model_id}")
        write_table(model.holidays, f"{path}/shared/{model_id}/holidays")
    metadata_df = training_df.groupBy("station_id").agg(
        F.min("feature_origin").alias("feature_origin"),
        F.max("date_time").alias("training_through"),
        volume_quartiles().alias("target_training_quantiles"),
        F.count("*").alias("fitted_rows"),
    )
    if selections_df is None:
        metadata_df = metadata_df.withColumns(
            dict.fromkeys(SELECTION_FIELDS, F.lit(None).cast("string"))
        )
    else:
        metadata_df = metadata_df.join(
            selections_df.select("station_id", *SELECTION_FIELDS), "station_id"
        )
    table = KeyedTable(spark, path, ["station_id"])
    records_df = (
        additive.with_missing_weight_columns(models.table)
        .join(metadata_df, "station_id")
        .select(
            F.xxhash64(F.lit(table.next_version()), "station_id").alias("model_id"),
            *metadata_df.columns,
            F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}")
            .cast("timestamp_ntz")
            .alias("saved_at"),
            model_name,
            catalog.uses_weather(model_name).alias("uses_weather"),
            catalog.inputs_used(model_name).alias("inputs_used"),
            additive.to_terms().alias("model"),
            *additive.PREPROCESSING_COLUMNS,
            "shared_model",
            F.lit(list(MODEL_FEATURES)).alias("model_features"),
            catalog.prediction_task(model_name).alias("prediction_task"),
            software_versions(spark).alias("software_versions"),
        )
    )
    table.upsert(records_df)


def read_saved_models(
    spark: SparkSession, path: str, history: bool = False
) -> DataFrame:
    """Read a model store written by ``publish_models``, or a plain table of externally fitted models.

    If ``history`` is true, include the store's superseded models.
    """
    table = KeyedTable(spark, path, ["station_id"])
    if folders.exists(spark, table.changes.path):
        models_df = (
            table.changes.read().drop("version", TOMBSTONE_COLUMN)
            if history
            else table.read()
        )
    else:
        models_df = read_table(spark, path, "the model store")
    require_columns(
        models_df,
        ("model_id", "station_id", "saved_at", *REQUIRED_FIELDS),
        "A model store",
    )
    return models_df


def load_models(
    spark: SparkSession,
    path: str,
    history: bool = False,
    stations_df: DataFrame | None = None,
) -> Models:
    """Load saved models, optionally filtered to ``stations_df``, and their shared models (at most two per run)."""
    models_df = read_saved_models(spark, path, history)
    if stations_df is not None:
        models_df = models_df.join(stations_df, "station_id", "semi")
    if "shared_model" not in models_df.columns:
        return Models(models_df)

    def load_shared(name: str) -> SharedModel:
        holidays = read_table(
            spark, f"{path}/shared/{name}/holidays", f"the shared model {name}"
        )
        return _SHARED_MODEL_CLASSES[name.partition("-")[0]].load(
            spark, f"{path}/shared/{name}", holidays
        )

    return Models(
        models_df,
        {
            name: load_shared(name)
            for (name,) in models_df.select("shared_model")
            .dropna()
            .distinct()
            .collect()
        },
    )


def require_complete(models_df: DataFrame) -> None:
    incomplete = (
        models_df.select("station_id", missing_fields().alias("missing"))
        .where("size(missing) > 0")
        .first()
    )
    if incomplete:
        raise InvalidInputError(
            f"The saved model of station {incomplete.station_id} lacks {', '.join(incomplete.missing)}"
        )
