import hashlib
import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from roadtally.llm.warc import read_index, read_records, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_row_counts, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_page_row(page_id):
    return (
        page_id,
        f"https://example.org/{page_id}",
        f"<html><nav>{generate_text(0, 60)}</nav><p>{generate_text(page_id, 30)}</p>",
    )


def test_payloads_round_trip_and_duplicates_become_revisit_records(spark, out):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (n, None, text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, below_threshold, below_threshold, embedded_header]
        )
    ]
    rows += [
        (n, "http://example.org/a b\r\nX: é", at_threshold) for n in (52, 50, 51, None)
    ]
    pages_df = spark.createDataFrame(rows + rows[-4:], PAGE_SCHEMA).withColumns(
        {"digest": F.lit(1), "original": F.lit(1)}
    )
    write_archives(pages_df, out, archive_bytes=2000)
    records_df = read_records(read_index(spark, out), out)

    def build_expected_record(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = page_id in (51, 52)
        target_uri = (
            "http://example.org/a%20b%0D%0AX:%20%C3%A9" if url else "about:blank"
        )
        type_and_reference = ("revisit", 50) if is_revisit else ("response", None)
        stored_payload = None if is_revisit else payload
        return (
            page_id,
            target_uri,
            *type_and_reference,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            stored_payload,
        )

    assert collect_row_counts(records_df) == Counter(
        build_expected_record(*row) for row in rows
    )


def test_archive_has_dictionary_frame_then_one_frame_per_record(spark, out):
    pages_df = spark.createDataFrame(
        [make_page_row(n) for n in range(1, 600)], PAGE_SCHEMA
    )
    index_df = write_archives(
        pages_df, out, captured_at=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    )
    records, stored_bytes = [], 0
    for path in Path(out, "archives").glob("*.warc.zst"):
        content = path.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        assert magic == 0x184D2A5D and dictionary.dict_id()
        remaining = content[8 + size :]
        stored_bytes = stored_bytes + len(content)
        while remaining:
            assert (
                zstandard.get_frame_parameters(remaining).dict_id
                == dictionary.dict_id()
            )
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(records) == 599 and stored_bytes < 0.5 * sum(
        len(zstandard.compress(record)) for record in records
    )
    for record in records:
        header, block = record.split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-06T07:08:09Z" in header
        )
        assert header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        ) and block.endswith(b"\r\n\r\n")
    assert [
        row.payload
        for row in read_records(index_df.filter("page_id = 77"), out).collect()
    ] == [make_page_row(77)[2].encode()]


def test_ignores_unindexed_files_and_detects_corruption(spark, out):
    index_df = write_archives(
        spark.createDataFrame([make_page_row(1)], PAGE_SCHEMA), out
    )
    (archive,) = Path(out, "archives").glob("*.warc.zst")
    content = archive.read_bytes()
    archive.with_name("lost-attempt.warc.zst").write_bytes(content)
    assert read_records(index_df, out).count() == 1
    # Flip one bit so that the frame fails checksum validation.
    archive.write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(PythonException, match="checksum"):
        read_records(index_df, out).collect()


def test_empty_input_produces_no_records(spark, out):
    assert (
        read_records(
            write_archives(spark.createDataFrame([], PAGE_SCHEMA), out), out
        ).collect()
        == []
    )
