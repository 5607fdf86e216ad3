"""Build unpadded, single-document training sequences (dataset decomposition, Pouransari et al.).

Each document is split by the binary decomposition of its length: 5,000 tokens become
2048 + 2048 + 512 + 256 + 128 + 8. Each chunk is one sequence, and sequences are bucketed by length so that a
trainer can draw each batch from one bucket. ``pieces`` has one partition directory per bucket; ``buckets``
records the number of sequences per bucket and shard.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.batches import to_list_array, lengths_to_offsets, flatten_lists
from roadtally.llm.layout import save, exclusive_cumsum
from roadtally.llm.token_files import FileLayout
from roadtally.llm.tokenizing import EncodedBatches, map_encoded_shards
from roadtally.sources.tables import read_table

_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, shard int, place bigint, token_ids array<int>, length bigint"
_LAYOUT = FileLayout(page_rows=4096)


def pack(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, write the buckets to a new folder and read them back.

    Each token belongs to exactly one sequence. Null text is treated as empty and produces one sequence
    containing only ``end_id``. Every row is packed: null document ids sort first, and rows with the same id
    are ordered by text. Other columns are ignored. ``shards`` defaults to the number of shuffle partitions
    and does not affect the result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    split_shard = partial(_split_shard_into_sequences, max_length=max_length)
    sequences = map_encoded_shards(
        docs, tokenizer_path, end_id, shards, split_shard, _SCHEMA
    )
    saved_sequences = save(
        sequences, f"{folder}/pieces", "length", _LAYOUT.writer_options()
    )
    buckets = saved_sequences.groupBy("length", "shard").agg(
        F.count("*").alias("n_sequences")
    )
    first_sequence_id = exclusive_cumsum("n_sequences", F.desc("length"), "shard")
    save(
        buckets.withColumn("first_sequence_id", first_sequence_id), f"{folder}/buckets"
    )
    return read_sequences(docs.sparkSession, folder)


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per packed sequence. Filtering on ``length`` prunes the other buckets' partitions.

    ``start`` is the sequence's token offset in its document, and ``doc_tokens`` is the document's token count.
    ``sequence_id`` is contiguous from 0, ordered by descending length, then document and start. Each sequence
    holds exactly one document chunk, so ``offset`` is always 0. The broadcast table has one row per file.
    """
    buckets = read_table(spark, f"{folder}/buckets", "the list of buckets")
    sequences = spark.read.schema(_SCHEMA).parquet(f"{folder}/pieces")
    return sequences.join(F.broadcast(buckets), ["length", "shard"]).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (F.col("first_sequence_id") + F.col("place")).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
        "token_ids",
    )


def _split_shard_into_sequences(
    encoded: EncodedBatches, max_length: int
) -> Iterator[pa.RecordBatch]:
    lengths = max_length >> np.arange(max_length.bit_length())
    bucket_counts = np.zeros(len(lengths), np.int64)
    for batch, token_ids in encoded:
        flat_ids, doc_offsets = flatten_lists(token_ids)
        doc_lengths = np.diff(doc_offsets)
        chunk_counts = doc_lengths[:, None] // lengths
        chunk_counts[:, 1:] %= 2
        doc_indices, buckets = np.divmod(
            np.repeat(np.arange(chunk_counts.size), chunk_counts.ravel()), len(lengths)
        )
        offsets = lengths_to_offsets(lengths[buckets])

        positions = np.empty(len(buckets), np.int64)
        for bucket, count in enumerate(chunk_counts.sum(axis=0)):
            positions[buckets == bucket] = bucket_counts[bucket] + np.arange(count)
            bucket_counts[bucket] += count
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": offsets[:-1] - doc_offsets[doc_indices],
                "doc_tokens": doc_lengths[doc_indices],
                "shard": batch["shard"].take(doc_indices),
                "place": positions,
                "token_ids": to_list_array(flat_ids, offsets),
                "length": lengths[buckets],
            }
        )
