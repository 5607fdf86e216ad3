"""Tests that many small input files need few tasks, are read once each and are cleaned without partial medians."""

import re
from pathlib import Path
from pyspark.sql import functions as F

from roadtally.functions.csv_text import split_fields
from roadtally.settings import tuned
from roadtally.sources.deliveries import open_deliveries
from tests.awkward_tables import HEADER
from tests.support import collect_sorted_rows
from tests.test_files import CSV_LINES, write_input_files


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    file_names = [
        f"station-{i}.{extension}"
        for i in range(20 * parallelism)
        for extension in ("csv", "csv.gz")
    ]
    input_dir = write_input_files(
        tmp_path / "in", dict.fromkeys(file_names, [HEADER, *CSV_LINES])
    )
    with tuned(spark), open_deliveries(spark, input_dir) as deliveries:
        assert deliveries.records.rdd.getNumPartitions() <= 2 * parallelism + 8
        assert deliveries.records.count() == len(file_names) * len(CSV_LINES)
        assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_small_files_are_read_once_for_header_and_records(spark, tmp_path):
    file_names = ("station-1.csv", "station-2.csv.gz", "station-3.txt")
    input_dir = write_input_files(
        tmp_path / "in", dict.fromkeys(file_names, [HEADER, CSV_LINES[2]])
    )
    with open_deliveries(spark, input_dir) as deliveries:
        assert deliveries.files.count() == 3
        write_input_files(
            Path(input_dir), dict.fromkeys(file_names, [HEADER, CSV_LINES[4]])
        )
        assert collect_sorted_rows(
            deliveries.records, "station_id", "traffic_volume"
        ) == [(1, 1), (2, 1), (3, 1)]


def test_preserves_empty_fields_in_quoted_and_unquoted_lines(spark):
    expected = {
        "": [""],
        ",": ["", ""],
        " a,,é ,": [" a", "", "é ", ""],
        '"a,""b",,': ['a,"b', "", ""],
        None: None,
    }
    lines_df = spark.createDataFrame([(line,) for line in expected], "line string")
    assert (
        dict(lines_df.select("line", split_fields(F.col("line"))).collect()) == expected
    )
