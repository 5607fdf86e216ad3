"""Streaming jobs that score scenario requests and refresh baselines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions import clock
from roadtally.models import store
from roadtally.operators import scenarios
from roadtally.sources.tables import cached
from roadtally.sources.versioned import Journal, KeyedTable
from roadtally.streaming.running import commit_batches, once, run


def answer_requests(
    requests: DataFrame,
    store_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Deduplicate requests by id and append an estimate or the validation errors for each to ``answers``."""
    spark = requests.sparkSession
    models = scenarios.in_service(store.load_models(spark, store_path))
    answers = Journal(spark, f"{output_dir}/answers")

    def score_batch(batch: DataFrame) -> DataFrame:
        columns = (
            "request_id",
            "model_id",
            "errors",
            *scenarios.ESTIMATE_COLUMNS,
            "extrapolation",
        )
        return scenarios.answer_requests(batch, models).select(*columns)

    with cached(models.table):
        writer = commit_batches(
            once(requests, ["request_id"]), answers, score_batch, cache=True
        )
        run(spark, {"answers": writer}, output_dir, trigger_interval)
    return answers.read().drop("version")


def refresh_baselines(
    hourly_records: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain the exact median traffic volume per station and hour of week in ``baselines``.

    The aggregation state holds a count per distinct volume. Each micro-batch upserts only the medians it affects.
    """
    group_keys = ["station_id", "hour_of_week"]
    medians = (
        hourly_records.withColumn(
            "hour_of_week", clock.hour_of_week(F.col("date_time"))
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("observations"),
            F.median("traffic_volume").alias("median_volume"),
            F.max("date_time").alias("fitted_through"),
        )
    )
    baselines = KeyedTable(
        hourly_records.sparkSession, f"{output_dir}/baselines", group_keys
    )
    run(
        hourly_records.sparkSession,
        {"baselines": commit_batches(medians, baselines)},
        output_dir,
        trigger_interval,
    )
    return baselines.read()
