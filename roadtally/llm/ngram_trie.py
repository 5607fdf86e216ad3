"""A trie of word ids with each level stored as Elias-Fano sequences (Pibiri and Venturini, 2017).

The nodes of a level are sorted by path. ``pointers`` holds the offset of each parent node's first child.
``words`` holds each node's id plus the last value before its sibling group, which makes the whole level
non-decreasing. To look up a child, add that value to the target id and run a successor search within the
group. Each node stores a few one-byte codes. The file contains one Arrow row per level and is read
in place.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from roadtally.llm.batches import lengths_to_offsets

# Must be a multiple of 8 so that each chunk's low bits are byte-aligned.
_VALUES_PER_CHUNK = 32_768


class EliasFano:
    """A non-decreasing sequence stored as packed low bits and unary-coded gaps between the high bits."""

    def __init__(self, encoded: pa.StructScalar):
        self._width = encoded["width"].as_py()
        low = encoded["low"].as_buffer()
        self._low_words = np.ndarray(len(low) - 7, "<i8", low, strides=1)
        # Index the high bits so that a "select" query takes a single lookup.
        bits = np.unpackbits(np.frombuffer(encoded["high"].as_buffer(), np.uint8)).view(
            bool
        )
        self._high = _count_preceding_zeros(bits)
        self._bucket_starts = np.insert(_count_preceding_zeros(~bits), 0, 0)

    @staticmethod
    def encode(values: np.ndarray) -> dict:
        """Encode a non-empty sequence. The last bucket is an empty sentinel for out-of-range searches."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        high = np.zeros(len(values) + (values[-1] >> width) + 2, bool)
        low = []
        for start in range(0, len(values), _VALUES_PER_CHUNK):
            chunk = values[start : start + _VALUES_PER_CHUNK].astype("<i8")
            high[(chunk >> width) + np.arange(start, start + len(chunk))] = True
            bits = np.unpackbits(
                chunk.view(np.uint8).reshape(-1, 8),
                axis=1,
                count=width,
                bitorder="little",
            )
            low.append(np.packbits(bits.ravel(), bitorder="little").tobytes())
        return {
            "width": width,
            "high": np.packbits(high).tobytes(),
            "low": b"".join([*low, bytes(8)]),
        }

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._high[places].astype(np.int64) << self._width) | self._low(places)

    def successor(
        self, values: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """For each value, return the index of the first element >= it in its range, or ``stop`` if there is none."""
        bucket = np.minimum(values >> self._width, len(self._bucket_starts) - 2)
        left, right = (
            np.clip(self._bucket_starts[bucket + step], start, stop) for step in (0, 1)
        )
        target_low = values & ((1 << self._width) - 1)
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            is_below = self._low(middle) < target_low[active]
            left[active[is_below]] = middle[is_below] + 1
            right[active[~is_below]] = middle[~is_below]
            active = active[left[active] < right[active]]
        return left

    def _low(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._width
        return (self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._width) - 1
        )


def _count_preceding_zeros(bits: np.ndarray) -> np.ndarray:
    """Return the number of unset bits before each set bit."""
    positions = np.flatnonzero(bits).astype(np.uint32)
    positions -= np.arange(len(positions), dtype=np.uint32)
    return positions


def node_starts(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the index of each node's first n-gram, level by level. Expects sorted n-grams, one per column."""
    is_new = np.arange(ngrams.shape[1]) == 0
    for words in ngrams:
        is_new[1:] |= words[1:] != words[:-1]
        yield np.flatnonzero(is_new)


def serialise(ngrams: np.ndarray, codes: Sequence[Sequence[np.ndarray]]) -> pa.Buffer:
    """Serialise sorted, distinct ``ngrams`` as Arrow IPC. ``codes`` holds per-level arrays of one byte per node."""
    levels, parent_starts = [], np.zeros(1, np.int64)
    for ids, starts, level_codes in zip(
        ngrams, node_starts(ngrams), codes, strict=True
    ):
        first_child = np.searchsorted(starts, parent_starts)
        words = ids[starts]
        gaps = np.diff(words, prepend=0)
        gaps[first_child] = words[first_child]
        levels.append(
            {
                "pointers": EliasFano.encode(np.append(first_child, len(starts))),
                "words": EliasFano.encode(lengths_to_offsets(gaps)),
                "codes": [values.tobytes() for values in level_codes],
            }
        )
        parent_starts = starts
    batch = pa.RecordBatch.from_pylist(levels)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


class Trie:
    """Reader for a serialised trie. With a memory-mapped source, access to the low bits and codes is zero-copy."""

    def __init__(self, source: pa.NativeFile | pa.Buffer):
        batch = pa.ipc.open_file(source).get_batch(0)
        self._levels = [
            (
                EliasFano(pointers),
                EliasFano(words),
                [np.frombuffer(values.as_buffer(), np.uint8) for values in codes],
            )
            for pointers, words, codes in zip(
                batch["pointers"], batch["words"], batch["codes"], strict=True
            )
        ]

    def codes_along(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the node codes on each n-gram's path as one column, zero-filled from the first missing node."""
        count = ngrams.shape[1]
        active = np.arange(count)
        nodes = np.zeros(count, np.int64)
        path_codes = []
        for ids, (pointers, words, codes) in zip(ngrams, self._levels, strict=True):
            # Node i is stored at index i + 1, so index `first` holds the last value before the sibling group.
            first, last = pointers[nodes], pointers[nodes + 1]
            targets = words[first] + ids[active]
            positions = words.successor(targets, first + 1, last)
            exists = words[positions] == targets
            active = active[exists]
            nodes = positions[exists] - 1
            for values in codes:
                path_codes.append(np.zeros(count, np.uint8))
                path_codes[-1][active] = values[nodes]
        return np.stack(path_codes)
