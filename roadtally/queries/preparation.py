"""Queries that ingest, clean, audit and archive observations."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadtally.operators import audit, cleaning, coverage
from roadtally.plans import archive, prepare
from roadtally.sources import csv_export, deliveries
from roadtally.sources.folders import new_temp_path
from roadtally.sources.tables import load, table_path, write_table


def _audit_feed(
    spark: SparkSession, data_dir: str, audit_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return prepare.audit_feed(
        spark,
        table_path(data_dir, "raw_observations"),
        new_temp_path(spark, "audit"),
        audit_fn,
    )


def stage_uploads(spark: SparkSession, data_dir: str) -> str:
    """Write the uploads to a new landing directory and return its path."""
    landing_dir = new_temp_path(spark, "deliveries")
    deliveries.land_uploads(load(spark, data_dir, "csv_uploads"), landing_dir)
    return landing_dir


def csv_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's schema and report missing or extra columns."""
    return deliveries.validate_uploads(load(spark, data_dir, "csv_uploads"))


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads that pass schema validation into one typed table."""
    return prepare.ingest_files(
        spark, stage_uploads(spark, data_dir), new_temp_path(spark, "ingest")
    )


def prepare_data_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the uploaded files into one row per station and hour."""
    return prepare.prepare_from_files(
        spark, stage_uploads(spark, data_dir), new_temp_path(spark, "prepare")
    )


def clean_hourly_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed into one row per station and hour, excluding hours with conflicting traffic volumes."""
    return prepare.prepare_from_feed(
        spark, table_path(data_dir, "raw_observations"), new_temp_path(spark, "clean")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, returning each report with its delivery count and first and last arrival times."""
    return _audit_feed(spark, data_dir, cleaning.delivery_counts)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw data quality per station: duplicates, invalid rows, conflicts, coverage and gaps."""
    raw = load(spark, data_dir, "raw_observations")
    source_path = table_path(data_dir, "raw_observations")
    return prepare.report_quality(
        raw, new_temp_path(spark, "quality"), source_path
    ).drop("readings", "source", "notes")


def weather_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-range values per station and weather reading."""
    return _audit_feed(
        spark,
        data_dir,
        lambda raw: audit.reading_audit(
            cleaning.deduplicate_and_aggregate(raw, audit=True)
        ),
    )


def rejected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected raw rows with their rejection reasons. Full records are written to the quarantine table."""
    rejected = audit.rejected_rows(load(spark, data_dir, "raw_observations"))
    quarantine = write_table(rejected, new_temp_path(spark, "rejected"))
    return quarantine.select(
        "station_id", "received_at", "date_time", "traffic_volume", "reasons"
    )


def shared_timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station hours with multiple distinct reports and flag conflicting traffic volumes."""
    return _audit_feed(
        spark,
        data_dir,
        lambda raw: audit.shared_timestamps(cleaning.deduplicate_reports(raw)),
    )


def training_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation failures that would prevent training on each station's raw rows."""
    return audit.training_verdicts(load(spark, data_dir, "raw_observations"))


def time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all gaps longer than one hour in the archive."""
    return coverage.time_gaps(load(spark, data_dir, "station_hours"))


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly data coverage over each station's observed date range."""
    return coverage.monthly_coverage(load(spark, data_dir, "station_hours"))


def export_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive to CSV, read it back and return its control totals."""
    export_dir = new_temp_path(spark, "export")
    csv_export.write_hourly_csv(load(spark, data_dir, "station_hours"), export_dir)
    return csv_export.control_totals(csv_export.read_hourly_csv(spark, export_dir))


def merge_hourly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned feed into a copy of the archive."""
    raw = load(spark, data_dir, "raw_observations")
    hours = load(spark, data_dir, "station_hours")
    return archive.merge_into_archive(raw, hours, new_temp_path(spark, "merge"))


def incremental_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed incrementally by year, counting the rows each load adds to and removes from the cleaned table."""
    return archive.load_by_year(
        load(spark, data_dir, "raw_observations"), new_temp_path(spark, "loads")
    )
