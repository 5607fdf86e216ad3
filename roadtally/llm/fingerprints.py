"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' word shingles.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash in each
bin. Optimal densification (Shrivastava, 2017) fills each empty bin from the first non-empty bin in its own random
probe sequence. Only the lowest bits of each bin are stored (b-bit MinHash; Li and Koenig, 2010). Everything
uses built-in row-level expressions, so no shuffle or Python UDF is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.llm.expressions import let, text_or_empty, window_hashes, split_words

_WORD_BITS, _WORD_DIGITS = 32, 8
_PROBES = 16


@dataclass(frozen=True)
class MinHasher:
    """Builds fingerprints of ``bins * bits / 4`` hex digits, comparable only when built with the same settings."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < _WORD_BITS
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8)
        ):
            raise ValueError(
                "bins must be a power of two from 32, and bits one of 1, 2, 4 and 8"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, ignoring differences in case and whitespace.

        A text shorter than a shingle forms one shingle. Null texts and texts without words share one fingerprint.
        """
        words = split_words(F.lower(text_or_empty(text)))
        hashes = let(
            words, lambda bound_words: window_hashes(bound_words, self.shingle_words)
        )
        return let(let(self._bin_minima(hashes), self._densify), self._pack)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) as the fraction of matching bins, corrected for chance collisions."""
        low_bit_mask = sum(1 << offset for offset in range(0, _WORD_BITS, self.bits))

        def count_mismatches(xor_word: Column) -> Column:
            folded = xor_word
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftright(xor_word, shift))
            return F.bit_count(folded.bitwiseAND(low_bit_mask))

        def estimate_similarity(mismatches: Column) -> Column:
            baseline_mismatches = self.bins * (1 - 2.0**-self.bits)
            return F.when(mismatches > baseline_mismatches, 0.0).otherwise(
                1 - mismatches / baseline_mismatches
            )

        xor_words = F.zip_with(
            let(left, self._unpack),
            let(right, self._unpack),
            lambda a, b: a.bitwiseXOR(b),
        )
        return F.aggregate(
            xor_words,
            F.lit(0),
            lambda acc, word: acc + count_mismatches(word),
            estimate_similarity,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for an empty bin.

        The high bits identify the bin, so a single sort groups the hashes by bin. Hashes are made even and each
        bin ends with an odd sentinel, which sorts first only if the bin is empty.
        """
        bin_width = 2**64 // self.bins
        sentinels = F.lit(
            list(range(bin_width - 2**63 - 1, 2**63, bin_width))
        ).cast("array<bigint>")
        sorted_hashes = F.sort_array(
            F.concat(F.transform(hashes, lambda value: value.bitwiseAND(-2)), sentinels)
        )

        def get_first_per_bin(values: Column) -> Column:
            return F.filter(
                values,
                lambda _, index: (index == 0) | (F.get(values, index - 1) % 2 != 0),
            )

        return F.transform(
            let(sorted_hashes, get_first_per_bin),
            lambda value: F.when(value % 2 == 0, value),
        )

    def _densify(self, minima: Column) -> Column:
        """Fill each empty bin from a non-empty bin.

        The search tries a few hashed probes, then falls back to ranking all non-empty bins by hash, so it always
        terminates. Values are rehashed with their bin index so bins with the same source get independent low bits.
        """

        def fill_bin(value: Column, index: Column, sources: Column) -> Column:
            probes = (
                F.get(minima, F.pmod(F.hash(index, F.lit(n)), F.lit(self.bins)))
                for n in range(_PROBES)
            )
            ranked = F.transform(
                sources,
                lambda source: F.xxhash64(index, source).bitwiseAND(-self.bins)
                + source,
            )
            fallback = F.get(
                minima, F.pmod(F.array_min(ranked), F.lit(self.bins)).cast("int")
            )
            return F.xxhash64(F.coalesce(value, *probes, fallback), index)

        non_empty = F.array_compact(
            F.transform(minima, lambda value, index: F.when(value.isNotNull(), index))
        )
        return let(
            non_empty,
            lambda sources: F.transform(
                minima, lambda value, index: fill_bin(value, index, sources)
            ),
        )

    def _pack(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits
        base = 1 << self.bits

        def pack_word(word_index: Column) -> Column:
            word_bins = F.slice(values, word_index * bins_per_word + 1, bins_per_word)
            packed = F.aggregate(
                word_bins,
                F.lit(0).cast("bigint"),
                lambda acc, x: acc * base + x.bitwiseAND(base - 1),
            )
            return F.lpad(F.hex(packed), _WORD_DIGITS, "0")

        return F.lower(F.concat_ws("", F.transform(self._words(), pack_word)))

    def _unpack(self, fingerprint: Column) -> Column:
        def unpack_word(word_index: Column) -> Column:
            return F.conv(
                F.substring(fingerprint, word_index * _WORD_DIGITS + 1, _WORD_DIGITS),
                16,
                10,
            ).cast("bigint")

        return F.transform(self._words(), unpack_word)

    def _words(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _WORD_BITS - 1))


def add_fingerprints(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Add or replace ``fingerprint``, computed from each row's ``text``. All rows are kept."""
    return docs.withColumn("fingerprint", hasher.fingerprint("text"))


def compare_edits(docs: DataFrame, hasher: MinHasher = MinHasher()) -> DataFrame:
    """Estimate the Jaccard similarity between each ``text`` and its ``edited_text``.

    Adds or replaces ``fingerprint``, ``edited_fingerprint`` and their similarity score, ``near_edited``.
    """
    hashed_docs = add_fingerprints(docs, hasher).withColumn(
        "edited_fingerprint", hasher.fingerprint("edited_text")
    )
    return hashed_docs.withColumn(
        "near_edited",
        hasher.likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
    )
