"""Read and write web pages as WARC 1.1 archives in the ``.warc.zst`` format.

Each archive starts with a skippable frame containing a Zstandard dictionary trained on its records.
Each record is compressed as a separate frame for random access by offset, while the dictionary captures
shared headers and markup. Payloads are deduplicated: duplicate pages are stored as revisit records.

Tasks write the archives under ``archives``. Spark commits the ``index`` table only after all tasks succeed,
and readers locate records through it, so orphaned files from failed task attempts are never read.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadtally.llm.batches import MAX_BATCH_BYTES, lengths_to_offsets
from roadtally.llm.expressions import text_or_empty
from roadtally.llm.files import ensure_folder_uri, open_file, write_file_atomic
from roadtally.llm.layout import interim, save, shuffle_partitions
from roadtally.operators.skew import skew_join
from roadtally.sources.tables import read_table

# Defined by the WARC 1.1 standard and its Zstandard extension.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

_DICTIONARY_BYTES = 64 << 10
_TRAINING_BYTES = 50 * _DICTIONARY_BYTES
_MIN_SAMPLES = 16

_INDEX_SCHEMA = "page_id bigint, archive string, offset bigint, length bigint"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class _Record(NamedTuple):
    page_id: int | None
    content: bytes


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives in a new folder and return the record index.

    When pages share a payload of at least ``min_revisit_bytes``, the one with the smallest id is the response
    record and the rest are revisits. Archives roll over once they reach ``archive_bytes`` uncompressed.

    Null html becomes an empty payload, a null or empty URL becomes ``about:blank``, and invalid URL characters
    are percent-encoded. A page with a null id is always a response. Rows that match on all three columns are
    deduplicated into one record. Other columns are ignored.
    """
    spark = pages.sparkSession
    uri = ensure_folder_uri(spark, f"{folder}/archives")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for page in _iter_rows(batches):
            records.append(_Record(page["page_id"], _serialise(page, warc_date)))
            buffered_bytes += len(records[-1].content)
            if buffered_bytes >= archive_bytes:
                yield _write_archive(records, uri, compression_level)
                records, buffered_bytes = [], 0
        if records:
            yield _write_archive(records, uri, compression_level)

    capture_key = ["page_id", "digest", "url"]
    revisit_candidates = captures.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    with interim(
        revisit_candidates.select(capture_key).distinct(), "payload-digests"
    ) as digests:
        deduplicated = (
            captures.withColumn(
                "copy",
                F.row_number().over(Window.partitionBy(capture_key).orderBy("page_id")),
            )
            .where("copy = 1")
            .join(_find_revisits(digests), capture_key, "left")
        )
        return save(
            deduplicated.mapInArrow(write_partition, _INDEX_SCHEMA), f"{folder}/index"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations: ``page_id``, ``archive``, ``offset`` and ``length``."""
    return read_table(spark, f"{folder}/index", "the index of the archives")


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records referenced by ``index``, which may be any subset of the index rows.

    All columns come from the archive. For a revisit, ``payload`` is null, and ``payload_bytes`` and the
    hex-encoded ``payload_digest`` describe the payload of page ``refers_to``. Corrupt records raise an error.
    If ``payloads`` is false, payloads are verified but not returned.
    """
    spark = index.sparkSession
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    uri = ensure_folder_uri(spark, f"{folder}/archives")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for content in _fetch_records(_iter_rows(batches), uri):
            records.append(_parse_record(content))
            buffered_bytes += len(content)
            if buffered_bytes >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    locations = index.select("archive", "offset", "length")
    partitioned = locations.repartitionByRange(
        shuffle_partitions(spark), "archive", "offset"
    )
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    return skew_join(digests, originals.where("n > 1").drop("n"), "digest").where(
        "page_id != original.page_id"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + _BLANK_LINE


def _serialise(page: dict, warc_date: str) -> bytes:
    def format_target_uri(capture: dict) -> str:
        return quote(capture["url"], _URI_PUNCTUATION) or "about:blank"

    def build_record_id(capture: dict) -> str:
        record_key = (
            f"{warc_date} {capture['page_id']} {page['digest'].hex()} {capture['url']}"
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"

    original = page["original"]
    payload = page["payload"]
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": format_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{base64.b32encode(page['digest']).decode()}",
        "Page-ID": page["page_id"],
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": format_target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    warc_headers |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _train_dictionary(
    records: list[_Record], compression_level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on evenly spaced records, repeating samples if there are too few for the trainer."""
    total_bytes = sum(len(record.content) for record in records)
    samples = [
        record.content[:_DICTIONARY_BYTES]
        for record in records[:: total_bytes // _TRAINING_BYTES + 1]
    ]
    samples *= -(-_MIN_SAMPLES // len(samples))
    dict_size = min(max(total_bytes // 50, 1024), _DICTIONARY_BYTES)
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, level=compression_level
    )


def _write_archive(
    records: list[_Record], uri: str, compression_level: int
) -> pa.RecordBatch:
    """Write one archive and return its index rows. The file name is a content hash, so task retries are idempotent."""
    dictionary = _train_dictionary(records, compression_level)
    compressed_dict = zstandard.ZstdCompressor(
        compression_level, write_checksum=True
    ).compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(
        compression_level, dictionary, write_checksum=True
    )
    dict_frame = (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    frames = [compressor.compress(record.content) for record in records]
    content = b"".join([dict_frame, *frames])
    archive_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    write_file_atomic(uri, archive_name, content)
    lengths = [len(frame) for frame in frames]
    return pa.record_batch(
        {
            "page_id": pa.array([record.page_id for record in records], pa.int64()),
            "archive": [archive_name] * len(records),
            "offset": len(dict_frame) + lengths_to_offsets(lengths)[:-1],
            "length": lengths,
        }
    )


def _fetch_records(locations: Iterator[dict], uri: str) -> Iterator[bytes]:
    for archive_name, archive_locations in groupby(
        locations, lambda location: location["archive"]
    ):
        with open_file(uri, archive_name) as archive:
            magic, dict_size = struct.unpack(
                _FRAME_HEADER_FORMAT,
                archive.read(struct.calcsize(_FRAME_HEADER_FORMAT)),
            )
            if magic != _DICTIONARY_MAGIC:
                raise ValueError(f"{archive_name} does not begin with a dictionary")
            dictionary = zstandard.ZstdCompressionDict(
                zstandard.decompress(archive.read(dict_size))
            )
            decompressor = zstandard.ZstdDecompressor(dictionary)
            # Read ahead so that adjacent records share a single storage request.
            buffer_start, buffer = 0, b""
            for location in archive_locations:
                offset, end = (
                    location["offset"],
                    location["offset"] + location["length"],
                )
                if end > buffer_start + len(buffer):
                    buffer_start, buffer = offset, archive.read_at(
                        max(location["length"], 1 << 20), offset
                    )
                yield decompressor.decompress(
                    buffer[offset - buffer_start : end - buffer_start]
                )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _parse_record(record: bytes) -> dict:
    headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha256:"))
    is_response = headers["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).digest() != digest:
        raise ValueError(
            f"The payload of record {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }
