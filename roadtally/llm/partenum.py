"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

A Jaccard threshold bounds the Hamming distance between two sets of similar size. The domain is hashed into
enough partitions that at least one contains no more than ``tolerance`` differing elements. Each partition is
split into ``subparts`` subpartitions, and each way of excluding ``tolerance`` of them yields a signature: a
hash of the set's elements in the remaining ones. At least one such combination excludes all the differences.
"""

from bisect import bisect_left
from itertools import combinations
from math import ceil, comb

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.llm.words import splitmix64

# The lowest byte of a signature identifies its size band.
BAND_MASK = 0xFF

_SMALLEST_BAND, _BAND_GROWTH = 8, 1.5

# Extra partitions make similar sets share many signatures, so the most frequent signatures can be skipped.
_SPARE_SHARE, _SPARE_DIFFERENCES = 0.2, 4


class PartEnum:
    """Signature scheme for a Jaccard similarity of at least ``percent``.

    A set gets signatures in its own size band and in the bands of all larger sets that it could match, so
    every similar pair shares a signature in the band of its larger set.
    """

    def __init__(self, percent: int, subparts: int = 3, tolerance: int = 1):
        if not (0 < percent <= 100 and 0 <= tolerance < subparts):
            raise ValueError(
                "percent must be from 1 to 100, and tolerance below subparts"
            )
        self.percent = percent
        self.subparts = subparts
        self.tolerance = tolerance
        self.largest = [_SMALLEST_BAND]
        while self.largest[-1] < 2**31 * 100 // percent:
            self.largest.append(ceil(self.largest[-1] * _BAND_GROWTH))
        max_distances = (
            2 * size * (100 - percent) // (100 + percent) for size in self.largest
        )
        self.parts = [
            ceil((n * (1 + _SPARE_SHARE) + _SPARE_DIFFERENCES) / (tolerance + 1))
            for n in max_distances
        ]
        exclusions = list(combinations(range(subparts), tolerance))
        self._subsets = np.array(
            [[i not in excluded for excluded in exclusions] for i in range(subparts)],
            np.uint64,
        )

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Return the signatures of a non-empty set of 64-bit hashes across all its bands."""
        first, last = (
            bisect_left(self.largest, n)
            for n in (len(elements), len(elements) * 100 // self.percent)
        )
        band_signatures = [
            self._sign(elements.view(np.uint64), band)
            for band in range(first, last + 1)
        ]
        return np.concatenate(band_signatures).view(np.int64)

    def bands(self, size: Column) -> Column:
        """Return an array of (``band``, ``probes``) structs for a set of the given size.

        A similar set shares at least one of any ``probes`` signatures in that band. This allows prefix
        filtering: under any global ordering, each set's first ``probes`` signatures suffice to find the pair.
        """
        max_sizes, part_counts = (
            F.lit(values).cast("array<bigint>") for values in (self.largest, self.parts)
        )
        max_match_size = F.floor(size * 100 / self.percent)

        def build_band_struct(band: Column) -> Column:
            combined_size = size + F.least(max_match_size, max_sizes[band])
            max_distance = F.floor(
                combined_size * (100 - self.percent) / (100 + self.percent)
            )
            # A differing element only affects subsets that include its subpartition, and a partition with
            # d differences has at least tolerance + 1 - d unchanged signatures.
            max_mismatches = F.least(
                max_distance * comb(self.subparts - 1, self.tolerance),
                max_distance
                + part_counts[band]
                * (comb(self.subparts, self.tolerance) - self.tolerance - 1),
            )
            return F.struct(band.alias("band"), (max_mismatches + 1).alias("probes"))

        def find_band(set_size: Column) -> Column:
            return F.size(F.filter(max_sizes, lambda max_size: max_size < set_size))

        return F.transform(
            F.sequence(find_band(size), find_band(max_match_size)), build_band_struct
        )

    def _sign(self, elements: np.ndarray, band: int) -> np.ndarray:
        sums = np.zeros(self.parts[band] * self.subparts, np.uint64)
        np.add.at(sums, (elements % len(sums)).view(np.int64), elements)
        projections = (sums.reshape(-1, self.subparts) @ self._subsets).ravel()
        return (
            splitmix64(projections + np.arange(len(projections), dtype=np.uint64)) << 8
        ) | band
