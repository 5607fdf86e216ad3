"""Ingestion of count files delivered by field crews: plain or gzip CSV, with column order varying by file.

Spark's CSV source applies one schema to all files. Instead, small files are read whole, so the task that scans
a file also has its header. Large files are read line by line and joined to their headers, so they do not have
to fit in memory. Files are named ``station-<id>_upload-<id>.csv`` or ``.csv.gz`` and may be in any subfolder.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions import csv_text, readings
from roadtally.operators.cleaning import UNPARSEABLE_COLUMN
from roadtally.operators.skew import salted_join
from roadtally.schemas import SOURCE_COLUMNS, SOURCE_NUMERIC_COLUMNS
from roadtally.settings import tuned
from roadtally.sources import folders
from roadtally.sources.tables import cached, ensure_min_parallelism

_WHOLE_FILE_BYTES = 8 << 20
_GZIP_RATIO = 32

# With the default file open cost of 4 MB, Spark would start a task for every few kilobyte-sized files.
_MANY_FILES_PER_TASK = {"spark.sql.files.openCostInBytes": "8k"}


@dataclass(frozen=True)
class Deliveries:
    """The typed ``records`` of the accepted files, and all ``files`` with their status."""

    records: DataFrame
    files: DataFrame

    @property
    def refused(self) -> DataFrame:
        return self.files.filter(F.col("status") != csv_text.ACCEPTED)


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Validate the headers of files stored as table rows, reporting status and missing or extra columns."""
    header_checks = csv_text.validate_header(F.col("names"))
    return (
        uploads.withColumn("lines", _split_lines("body"))
        .withColumn("names", csv_text.split_fields(F.get("lines", 0)))
        .withColumns(header_checks)
        .withColumn(
            "data_lines", F.greatest(F.size("lines") - 1, F.lit(0)).cast("bigint")
        )
        .select("upload_id", "station_id", *header_checks, "data_lines")
    )


def land_uploads(uploads: DataFrame, folder: str) -> None:
    """Write uploads stored as table rows to files in a delivery folder. The writes run on the executors."""
    uri = folders.make_folder(uploads.sparkSession, folder).replace(
        "s3a://", "s3://", 1
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, body in zip(
                batch["name"].to_pylist(), batch["body"], strict=True
            ):
                # Readers skip dot-prefixed files, so a failed task never exposes a partial file.
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(
                    temp_path, "gzip" if name.endswith(".gz") else None
                ) as stream:
                    stream.write(body.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    suffix = F.when(F.col("file_name").endswith(".gz"), ".gz").otherwise("")
    files = ensure_min_parallelism(uploads, "upload_id").select(
        F.format_string(
            "station-%d_upload-%d.csv%s", "station_id", "upload_id", suffix
        ).alias("name"),
        F.coalesce("body", F.lit("")).alias("body"),
    )
    files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


@contextmanager
def open_deliveries(
    spark: SparkSession, folder: str, station_id: int | None = None
) -> Iterator[Deliveries]:
    """Read a delivery folder. Files with no station in their name use ``station_id``, or are rejected if it is None."""
    folders.require_path(spark, folder, "the delivered files")
    path = _strip_uri_scheme(F.col("_metadata.file_path"))
    compression_ratio = F.when(
        F.col("_metadata.file_name").endswith(".gz"), _GZIP_RATIO
    ).otherwise(1)
    is_small = F.col("_metadata.file_size") * compression_ratio <= _WHOLE_FILE_BYTES
    is_plain_csv = F.col("_metadata.file_name").endswith(".csv")

    text_files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    # The text reader reinitializes every codec for each file, so read uncompressed files as binary.
    binary_files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    ).filter(is_small & is_plain_csv)
    bodies = text_files.filter(is_small & ~is_plain_csv).select(path, "value")
    bodies = bodies.union(binary_files.select(path, F.col("content").cast("string")))
    small_files = _judge(
        bodies.withColumn("lines", _split_lines("value")).withColumn(
            "header", F.get("lines", 0)
        ),
        station_id,
    )
    small_files = small_files.select(
        "file_path", "header", "upload_id", "station_id", "status", "places", "lines"
    )
    large_file_lines = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True
    ).filter(~is_small)
    large_file_lines = large_file_lines.select(
        path,
        F.when(
            F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
        ).alias("line_id"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
        ).alias("line"),
    ).filter("line != ''")
    headers = (
        large_file_lines.filter("line_id IS NOT NULL")
        .groupBy("file_path")
        .agg(
            F.min("line_id").alias("header_id"),
            F.min_by("line", "line_id").alias("header"),
        )
        .unionByName(
            small_files.select("file_path", "header"), allowMissingColumns=True
        )
    )
    files = _judge(
        _list_input_files(text_files).join(headers, "file_path", "left"), station_id
    )

    # Caching pins the input splits, stabilizing the line ids that distinguish a header from a later duplicate.
    # It also means each small file is opened only once for both its header and its records.
    with cached(small_files), cached(large_file_lines), cached(files):
        with tuned(spark, _MANY_FILES_PER_TASK):
            small_files.count()
        data_line = F.expr("explode(slice(lines, 2, size(lines)))")
        joined = salted_join(
            large_file_lines, files, ["file_path"], ["line", "line_id"]
        ).filter("NOT line_id <=> header_id")
        records = _parse_records(small_files.withColumn("line", data_line)).union(
            _parse_records(joined)
        )
        file_statuses = files.select(
            "file_path",
            "file_name",
            "upload_id",
            "station_id",
            "status",
            "missing_columns",
        )
        yield Deliveries(records, file_statuses)


def _split_lines(text_column: str) -> Column:
    return F.array_remove(
        F.split(F.regexp_replace(text_column, "\\A\ufeff", ""), r"\r?\n|\r\z"), ""
    )


def _strip_uri_scheme(uri: Column) -> Column:
    return F.regexp_replace(uri, r"\A[^/]*/+", "/").alias("file_path")


def _list_input_files(frame: DataFrame) -> DataFrame:
    """Return Spark's input file listing without leaving the JVM. It includes empty files, which a scan skips."""
    spark = frame.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        frame._jdf.inputFiles()
    )
    path_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(path_dataset.toDF(), spark).select(
        _strip_uri_scheme(F.col("value"))
    )


def _judge(files: DataFrame, station_id: int | None) -> DataFrame:
    """Derive each file's ids, validation status and column indexes (``places``) from ``file_path`` and ``header``."""
    file_name = F.url_decode(
        F.replace(F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B"))
    )

    def extract_id(prefix: str) -> Column:
        return F.regexp_extract("file_name", rf"{prefix}-(-?\d+)", 1).try_cast("bigint")

    resolved_station_id = F.coalesce(extract_id("station"), F.lit(station_id))
    header_checks = csv_text.validate_header(F.col("names"))
    header_checks["status"] = F.when(
        resolved_station_id.isNull(), "unknown_station"
    ).otherwise(header_checks["status"])
    indexes = F.transform(
        F.lit(list(SOURCE_COLUMNS)),
        lambda column: F.array_position("names", column).cast("int") - 1,
    )
    return files.withColumns(
        {"file_name": file_name, "names": csv_text.split_fields(F.col("header"))}
    ).withColumns(
        {
            "upload_id": extract_id("upload"),
            "station_id": resolved_station_id,
            "places": indexes,
            **header_checks,
        }
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    parsed_numbers = {
        name: readings.parse_number(name) for name in SOURCE_NUMERIC_COLUMNS
    }
    unparseable_values = F.array(
        *(
            F.when(number.isNull(), F.col(name))
            for name, number in parsed_numbers.items()
        )
    )
    fields = {
        name: F.expr(f"get(fields, places[{i}])")
        for i, name in enumerate(SOURCE_COLUMNS)
    }
    return (
        lines.filter(F.col("status") == csv_text.ACCEPTED)
        .withColumn("fields", csv_text.split_fields(F.col("line")))
        .withColumns(
            {name: csv_text.null_if_missing(field) for name, field in fields.items()}
        )
        .withColumns({**parsed_numbers, UNPARSEABLE_COLUMN: unparseable_values})
        .select("upload_id", "station_id", *SOURCE_COLUMNS, UNPARSEABLE_COLUMN)
    )
