"""Batch text tokenisation. Most words repeat, so each task caches the token ids of distinct words."""

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from roadtally.llm.batches import (
    to_list_array,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    split_batches,
)
from roadtally.llm.expressions import text_or_empty
from roadtally.llm.layout import partition_by_id_range

EncodeFn = Callable[[pa.Array], pa.ListArray]
EncodedBatches = Iterator[tuple[pa.RecordBatch, pa.ListArray]]

_MAX_REMEMBERED_BYTES = 32 << 20

# Byte-level BPE alphabet: visible Latin-1 characters map to themselves, other bytes to code points from U+0100 up.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
_BYTE_ALPHABET = np.where(
    _IS_VISIBLE, np.arange(256), 0xFF + np.cumsum(~_IS_VISIBLE)
).astype("<u2")

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets, 0 to ``len(data)``, where the byte-level pre-tokenizer always splits.

    It splits between an ASCII letter and a following ASCII non-letter, and before a word's leading space.
    Chunks between these boundaries produce the same token ids in isolation as in the full text.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == 0x20) & ~_MAY_BEGIN_SPACE[data[1:]]
    return is_boundary


def are_single_words(chunks: pa.Array) -> list[bool]:
    """Flag chunks that are only letters with an optional leading space, which the pre-tokenizer never splits."""
    matches = pc.match_substring_regex(chunks.cast(pa.large_string()), r"\A ?\p{L}+\z")
    return matches.to_numpy(zero_copy_only=False).tolist()


class ChunkEncoder:
    """Caching encoder that splits texts at safe boundaries and calls ``encode_chunks`` only on cache misses."""

    def __init__(self, encode_chunks: EncodeFn):
        self._encode_chunks = encode_chunks
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        is_miss = cache_indices < 0
        if is_miss.any():
            new_chunks = chunks.filter(is_miss)
            cache_indices[is_miss] = len(self._chunks) + np.arange(len(new_chunks))
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._ids = pa.concat_arrays([self._ids, self._encode_chunks(new_chunks)])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )


def library_encoder(tokenizer_json: str) -> EncodeFn:
    """Build an encoder from a ``tokenizers`` JSON definition.

    No special tokens are added, and special token strings in the input are encoded as ordinary text.
    """
    # Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_texts(texts: pa.Array) -> pa.ListArray:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    return (
        ChunkEncoder(_byte_level_chunk_encoder(tokenizer))
        if _is_plain_byte_level(tokenizer)
        else encode_full_texts
    )


def map_encoded_shards(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    shards: int | None,
    shard_fn: Callable[[EncodedBatches], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, and apply ``shard_fn`` to each shard in ``doc_id`` order.

    Sorting happens before tokenisation because texts are smaller than their token ids.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> EncodedBatches:
        encode = library_encoder(tokenizer_json)
        for batch in split_batches(batches):
            ids, offsets = flatten_lists(encode(batch["text"]))
            yield batch, to_list_array(
                np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return partition_by_id_range(texts, shards).mapInArrow(
        lambda batches: shard_fn(encode_batches(batches)), schema
    )


def ids_checksum(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of a token id array as little-endian int32, so data loaders can verify their reads."""

    @F.arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        ids = ids.astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
            pa.int64(),
        )

    return checksum(token_ids)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _byte_level_chunk_encoder(tokenizer: Tokenizer) -> EncodeFn:
    """Build a chunk encoder that bypasses the pre-tokenizer for single words, which need no splitting."""
    tokenize_word = tokenizer.model.tokenize
    get_id = attrgetter("id")

    def encode_chunks(chunks: pa.Array) -> pa.ListArray:
        data, byte_offsets = flatten_bytes(chunks)
        byte_level_text = _BYTE_ALPHABET[data].tobytes().decode("utf-16-le")
        ids = []
        token_offsets = [0]
        for (start, end), is_word in zip(
            pairwise(byte_offsets.tolist()), are_single_words(chunks), strict=True
        ):
            if is_word:
                ids += map(get_id, tokenize_word(byte_level_text[start:end]))
            else:
                ids += tokenizer.encode(
                    data[start:end].tobytes().decode(), add_special_tokens=False
                ).ids
            token_offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(token_offsets))

    return encode_chunks
