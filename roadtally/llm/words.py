"""Split batches of texts into dictionary-encoded words for operators that run inside Arrow tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadtally.llm.batches import lengths_to_offsets


class EncodedWords(NamedTuple):
    """Dictionary-encoded words, where text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit word hash for each entry of ``codes``. Unlike codes, hashes are stable across batches."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def split_lowercase_words(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters, split on ASCII whitespace, and dictionary-encode the words."""
    fields = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(fields.values).to_numpy() > 0
    words = fields.values.filter(is_word).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(is_word)[fields.offsets.to_numpy()],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
