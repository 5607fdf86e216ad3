"""Encode a corpus as blocks of word ids, where id 0 is the most frequent training word.

Words are counted and looked up once per block rather than per occurrence, so even the most frequent word
contributes only one row per block to any shuffle. The vocabulary is a table, and lookups are joins.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import to_list_array, split_batches
from roadtally.llm.expressions import text_or_empty
from roadtally.llm.layout import numbered, save, shuffle_partitions
from roadtally.llm.words import split_lowercase_words

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

_DOCUMENT_FIELDS = "doc_ids array<bigint>, learn array<boolean>, lengths array<bigint>"
_MATRIX_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded training counts, indexed by word id. N tokens produce at most sqrt(2 N) runs."""

    counts: np.ndarray
    run_lengths: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "WordCounts":
        runs = (
            vocabulary.groupBy("count")
            .agg(F.count("*").alias("words"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        return cls(runs["count"].to_numpy(), runs["words"].to_numpy())

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.run_lengths)

    @property
    def n_words(self) -> int:
        """The vocabulary size, which is also the id of out-of-vocabulary words."""
        return int(self.run_lengths.sum())

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return np.append(self.counts, 0)[
            np.searchsorted(np.cumsum(self.run_lengths), ids, "right")
        ]


def tokenize_into_blocks(
    docs: DataFrame, is_train: Column, block_bytes: int
) -> DataFrame:
    """Return one row per ``block`` of whole texts, with its distinct ``words``, training ``counts`` and ``tokens``."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, block_bytes):
            yield _build_block(batch)
            # Otherwise Arrow's pool holds freed memory for the worker's lifetime, and NumPy cannot reuse it.
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        F.coalesce(is_train, F.lit(False)).alias("learn"),
    )
    blocks = texts.mapInArrow(
        build_blocks,
        f"{_DOCUMENT_FIELDS}, words array<string>, counts array<bigint>, tokens binary",
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _build_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_lowercase_words(batch["text"])
    tokens = np.insert(words.codes + 1, words.bounds[1:], 0)
    lengths = np.diff(words.bounds) + 1
    train_tokens = tokens[
        np.repeat(batch["learn"].to_numpy(zero_copy_only=False), lengths)
    ]
    array_columns = {
        "doc_ids": batch["doc_id"],
        "learn": batch["learn"],
        "lengths": lengths,
        "words": pa.concat_arrays(
            [pa.array([END_TOKEN]), words.distinct.cast(pa.string())]
        ),
        "counts": np.bincount(train_tokens, minlength=len(words.distinct) + 1),
    }
    row = {
        name: to_list_array(values, [0, len(values)])
        for name, values in array_columns.items()
    }
    return pa.record_batch(row | {"tokens": [pack_matrix(tokens[None])]})


def write_vocabulary(blocks: DataFrame, path: str) -> DataFrame:
    """Write each training ``word`` in the materialised blocks with its ``count`` and ``id``."""
    block_counts = blocks.select(F.inline(F.arrays_zip("words", "counts"))).toDF(
        "word", "count"
    )
    word_counts = (
        block_counts.filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    with numbered(word_counts, "id", F.desc("count"), "word") as vocabulary:
        return save(vocabulary, path)


def look_up_words(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """For each materialised block, collect the local index (``place``) and ``id`` of every in-vocabulary word."""
    matched = blocks.select("block", F.posexplode("words").alias("place", "word")).join(
        vocabulary, "word"
    )
    by_block = matched.select("block", "place", "id").repartition(
        shuffle_partitions(blocks.sparkSession), "block"
    )
    return by_block.groupBy("block").agg(
        F.collect_list(F.struct("place", "id")).alias("known")
    )


def with_word_ids(
    blocks: DataFrame, id_lookup: DataFrame, unknown_id: int
) -> DataFrame:
    """Remap each block's ``tokens`` to vocabulary ids and drop its ``words`` and ``counts``."""
    passthrough_columns = ["block", "doc_ids", "learn", "lengths"]

    def remap_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            tokens = unpack_matrix(block["tokens"][0])
            entries = block["known"].flatten()
            ids = np.full(
                int(tokens.max()) + 1, unknown_id, np.min_scalar_type(unknown_id)
            )
            ids[entries.field("place").to_numpy()] = entries.field("id").to_numpy()
            yield block.select(passthrough_columns).append_column(
                "tokens", pa.array([pack_matrix(ids[tokens])])
            )

    joined = blocks.select(*passthrough_columns, "tokens").join(
        id_lookup.hint("merge"), "block", "left"
    )
    return joined.mapInArrow(
        remap_tokens, f"block bigint, {_DOCUMENT_FIELDS}, tokens binary"
    )


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Compress a non-negative integer matrix.

    Each byte plane of each row is entropy-coded separately, which suits skewed id distributions.
    """
    width = np.min_scalar_type(matrix.max(initial=0)).itemsize
    planes = (
        np.ascontiguousarray(matrix, f"<u{width}")
        .view(np.uint8)
        .reshape(*matrix.shape, width)
    )
    stream = zstandard.ZstdCompressor(1).compressobj(planes.size)
    parts = [struct.pack(_MATRIX_HEADER_FORMAT, width, *matrix.shape)]
    for plane in (row[:, byte] for row in planes for byte in range(width)):
        parts += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*parts, stream.flush()])


def unpack_matrix(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress a packed matrix to int32, or to int64 if any value would overflow."""
    content = memoryview(packed.as_buffer())
    width, n_rows, n_columns = struct.unpack_from(_MATRIX_HEADER_FORMAT, content)
    decompressed = zstandard.decompress(
        content[struct.calcsize(_MATRIX_HEADER_FORMAT) :]
    )
    planes = np.frombuffer(decompressed, np.uint8).reshape(n_rows, width, n_columns)
    itemsize = 8 if width > 4 or planes[:, 3:].max(initial=0) > 127 else 4
    matrix = np.zeros((n_rows, n_columns, itemsize), np.uint8)
    for byte in range(width):
        matrix[:, :, byte] = planes[:, byte]
    return matrix.view(f"<i{itemsize}")[:, :, 0]
