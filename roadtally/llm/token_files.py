"""Store a tokenised corpus as Parquet files optimised for selective reads.

``documents`` has one file per ``doc_id`` range, sorted ascending, with each document's token ids as an array.
Small row groups and pages, plus Parquet page indexes on the sorted ``doc_id``, let readers fetch a few
documents without decoding the rest, and read lengths and offsets without scanning tokens. ``shards`` has
one row per file with that file's start offset in the global token stream.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.batches import flatten_lists
from roadtally.llm.layout import save, exclusive_cumsum
from roadtally.llm.tokenizing import EncodedBatches, map_encoded_shards
from roadtally.sources.tables import read_table

_SCHEMA = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, token_ids array<int>"


@dataclass(frozen=True)
class FileLayout:
    """Parquet writer settings for token files.

    ``encoding`` is "dictionary" or "delta". A page ends at ``page_bytes`` or ``page_rows``, whichever comes first.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def writer_options(self) -> dict:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError('encoding must be "dictionary" or "delta"')
        return {
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    layout: FileLayout = FileLayout(),
    shards: int | None = None,
) -> None:
    """Tokenise each ``text`` in full, append ``end_id``, and write the token ids to a new folder in ``doc_id`` order.

    Null text is treated as empty and yields only ``end_id``. No rows are dropped: null ``doc_id`` values sort
    first, and duplicates are ordered by text. Other columns are ignored. ``shards`` defaults to the number of
    shuffle partitions and does not affect token ids or offsets.
    """
    encoded = map_encoded_shards(
        docs, tokenizer_path, end_id, shards, _add_shard_offsets, _SCHEMA
    )
    documents = save(encoded, f"{folder}/documents", options=layout.writer_options())
    shard_stats = documents.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    save(
        shard_stats.withColumn("start", exclusive_cumsum("n_tokens", "shard")),
        f"{folder}/shards",
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Supports predicate pushdown on ``doc_id`` and column pruning. The broadcast table has one row per file.
    """
    shard_offsets = read_table(
        spark, f"{folder}/shards", "the list of token files"
    ).select("shard", "start")
    documents = spark.read.schema(_SCHEMA).parquet(f"{folder}/documents")
    return documents.join(F.broadcast(shard_offsets), "shard").selectExpr(
        "doc_id", "start + shard_start AS start", "n_tokens", "token_ids"
    )


def _add_shard_offsets(encoded: EncodedBatches) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch, token_ids in encoded:
        _, offsets = flatten_lists(token_ids)
        spans = {
            "shard_start": tokens_written + offsets[:-1],
            "n_tokens": np.diff(offsets),
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                **spans,
                "token_ids": token_ids,
            }
        )
        tokens_written += offsets[-1]
