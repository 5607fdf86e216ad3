"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded alone, yields the
same two tokens (Berglund and van der Merwe, 2023). Each prefix of a text therefore has one valid last token: the
one compatible with the last token of the prefix preceding it. The table of last tokens is append-only, and
backtracking through it gives the encoding.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from roadtally.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    iter_text_slices,
)
from roadtally.llm.expressions import text_or_empty
from roadtally.llm.layout import broadcast_value, use_small_batches
from roadtally.llm.tokenizing import (
    ChunkEncoder,
    are_single_words,
    find_safe_boundaries,
)

# Pre-tokenization pattern. Merges never cross the boundaries of the pieces it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PAIRS = 1 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class Vocabulary:
    """BPE tokens indexed by rank, with the pair of lower-ranked tokens that merges into each multi-byte token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token: rank for token, rank in ranks.items() if token}
        if any(self.ranks.get(bytes([byte]), 256) > 255 for byte in range(256)):
            raise ValueError("The first 256 ranks must be the single bytes")
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for token, rank in sorted(self.ranks.items(), key=lambda entry: entry[1]):
            self.tokens[rank] = token
            if len(token) > 1:
                self.halves[rank] = self._last_merge(token, rank)
                self.merges[self.halves[rank]] = rank

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the token pair is the BPE encoding of its own bytes.

        Undoes both tokens' merges in reverse order, checking that no merge across their boundary takes priority.
        """
        rank_limit = len(self.tokens)
        while self.merges.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self.halves[left][1]
            else:
                # Equal-rank merges apply left to right, so the boundary merge also wins a tie here.
                rank_limit = right + 1
                right = self.halves[right][0]
        return False

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        for split_index in range(1, len(token)):
            pair = self.ranks.get(token[:split_index], rank), self.ranks.get(
                token[split_index:], rank
            )
            if max(pair) < rank and self.stay_apart(*pair):
                return pair
        raise ValueError(f"Token {rank} is not a merge of two earlier tokens")


class PrefixTable:
    """Table of the last token of each prefix of a piece. Consecutive pieces reuse entries for their common prefix."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._piece, self._last = b"", []
        self._verdicts: dict[tuple[int, int], bool] = {}
        # This regex engine classifies letters as tiktoken does; Python's engines use different Unicode versions.
        self._splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")

    def encode_text(self, text: str) -> list[int]:
        return [
            token
            for piece, _ in self._splitter.pre_tokenize_str(text)
            for token in self.encode(piece.encode())
        ]

    def encode(self, piece: bytes) -> list[int]:
        last_tokens = self._last
        tokens = self.vocabulary.tokens
        common_prefix_len = 0
        for old_byte, new_byte in zip(self._piece, piece, strict=False):
            if old_byte != new_byte:
                break
            common_prefix_len += 1
        del last_tokens[common_prefix_len:]
        self._piece = piece
        self._extend()

        ids, end = [], len(piece)
        while end:
            ids.append(last_tokens[end - 1])
            end -= len(tokens[ids[-1]])
        return ids[::-1]

    def _extend(self) -> None:
        piece = self._piece
        last_tokens = self._last
        pair_cache = self._verdicts
        get_rank = self.vocabulary.ranks.get
        for end in range(len(last_tokens) + 1, len(piece) + 1):
            for start in range(end - 1, 0, -1):
                if (token := get_rank(piece[start:end])) is not None:
                    pair = last_tokens[start - 1], token
                    if pair_cache[pair] if pair in pair_cache else self._judge(pair):
                        break
            else:
                token = get_rank(piece[:end])
            last_tokens.append(token)

    def _judge(self, pair: tuple[int, int]) -> bool:
        if len(self._verdicts) >= _MAX_CACHED_PAIRS:
            self._verdicts.clear()
        self._verdicts[pair] = is_compatible = self.vocabulary.stay_apart(*pair)
        return is_compatible


def text_encoder(vocabulary: Vocabulary) -> ChunkEncoder:
    """Build an encoder for text arrays. New chunks are encoded in sorted order to maximize prefix table reuse."""
    table = PrefixTable(vocabulary)

    def encode_chunks(chunks: pa.Array) -> pa.ListArray:
        sort_order = pc.sort_indices(chunks)
        sorted_chunks = chunks.take(sort_order)
        flagged = zip(
            sorted_chunks.to_numpy(zero_copy_only=False),
            are_single_words(sorted_chunks),
            strict=True,
        )
        ids = [
            table.encode(chunk) if is_word else table.encode_text(chunk.decode())
            for chunk, is_word in flagged
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE).take(pc.sort_indices(sort_order))

    return ChunkEncoder(encode_chunks)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``token_ids`` by encoding each full ``text``. Null text is treated as empty; all rows are kept."""
    use_small_batches(docs.sparkSession)
    fetch_vocabulary = broadcast_value(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(fetch_vocabulary())
        for texts in batches:
            yield from (
                encoder(texts[row_slice]) for row_slice in iter_text_slices(texts)
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every expression that uses the ids.
    return docs.withColumn(
        "token_ids", encode_udf.asNondeterministic()(text_or_empty())
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids`` to bytes. All rows are kept.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    use_small_batches(docs.sparkSession)
    tokens = pa.array(vocabulary.tokens, pa.large_binary())

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from (
                _decode_token_ids(id_lists[i : i + 1024], tokens)
                for i in range(0, len(id_lists), 1024)
            )

    return docs.withColumn("decoded", decode_udf("token_ids"))


def apply_edits(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Update ``token_ids`` by replacing the code points in ``[edit_start, edit_end)`` with ``replacement``.

    Only the words around the edit are re-encoded, but the result matches a full encoding of the new text.
    Positions are zero-based and clamped to the text. A null start appends, a null end inserts, a null
    replacement deletes, and null ids are treated as empty text. All rows are kept.
    """
    use_small_batches(docs.sparkSession)
    fetch_vocabulary = broadcast_value(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def apply_edits_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PrefixTable(fetch_vocabulary())
        for edits in batches:
            yield pa.array(
                [_apply_edit(table, **edit.as_py()) for edit in edits], _TOKEN_IDS_TYPE
            )

    edit = F.struct(
        "token_ids",
        "edit_start",
        "edit_end",
        text_or_empty("replacement").alias("replacement"),
    )
    return docs.withColumn("token_ids", apply_edits_udf(edit))


def _decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    in_vocab = (ids >= 0) & (ids < len(tokens))
    data, token_offsets = flatten_bytes(
        tokens.take(np.where(in_vocab, ids, 0).astype(np.int32))
    )
    is_valid = (
        np.diff(lengths_to_offsets(~in_vocab)[offsets]) == 0
    ) & id_lists.is_valid().to_numpy(zero_copy_only=False)
    return (
        to_binary_array(data, token_offsets[offsets])
        .take(pa.array(np.arange(len(id_lists)), mask=~is_valid))
        .cast(pa.binary())
    )


def _apply_edit(
    table: PrefixTable,
    token_ids: list[int] | None,
    edit_start: int | None,
    edit_end: int | None,
    replacement: str,
) -> np.ndarray:
    ids = token_ids or []
    token_bytes = [table.vocabulary.tokens[token] for token in ids]
    data = b"".join(token_bytes)
    text = data.decode()
    char_start = len(text) if edit_start is None else max(edit_start, 0)
    start, end = (
        len(text[:index].encode())
        for index in (char_start, max(edit_end or 0, char_start))
    )

    # A boundary depends on one byte before it and two after it, so the edit cannot invalidate the two chosen here.
    boundaries = np.flatnonzero(find_safe_boundaries(np.frombuffer(data, np.uint8)))
    left = boundaries[boundaries < start - 1].max(initial=0)
    right = boundaries[boundaries > end].min(initial=len(data))
    new_ids = table.encode_text(
        data[left:start].decode() + replacement + data[end:right].decode()
    )
    token_start, token_end = np.searchsorted(
        lengths_to_offsets([len(token) for token in token_bytes]), [left, right]
    )
    return np.array(ids[:token_start] + new_ids + ids[token_end:], np.int32)
