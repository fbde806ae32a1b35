"""Weighted shingle sets and their DartMinHash signatures.

Follows Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). For each element, a
Poisson process generates points ("darts") in a weight-by-rank plane. The process is seeded by the
element's hash, so it is the same for every set. A dart hits a set if it falls below the set's
weight for that element. Each dart hashes to one signature bucket, which keeps its lowest-ranked
hit. The probability that two sets match in a bucket equals their weighted Jaccard similarity.

A signature of size k takes about k log k darts per set plus one per element, not k per element.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa

from histmart.llm.arrays import (
    GOLDEN_GAMMA,
    hash_words,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    slice_by_size,
)

_WHITE_SPACE = bytes(range(0x09, 0x0E))
# Number of low key bits that store the shingle hash; the high bits store the text index.
_ELEMENT_BITS = 44
_DARTS_AT_ONCE = 2**16


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty sets stored as sorted, packed (set index, element) ``keys`` with ``weights``."""

    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> "WeightedSets":
        """Build each text's set of lowercased word shingles, weighted by occurrence count.

        A text with fewer than ``shingle_size`` words, even zero, has one shingle of all its words.
        """
        word_hashes, word_counts = hash_words(texts, _WHITE_SPACE)
        starts = sizes_to_offsets(np.maximum(word_counts, shingle_size))
        padded = np.zeros(starts[-1] + shingle_size, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(shingle_size):
            hashes += padded[shift : shift + len(hashes)]
            hashes *= GOLDEN_GAMMA

        shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
        elements = mix64(hashes[concat_ranges(starts[:-1], shingle_counts)]) >> (
            64 - _ELEMENT_BITS
        )
        keys = np.sort(
            segment_ids(shingle_counts) << _ELEMENT_BITS | elements.view(np.int64)
        )
        first_idx, weights = find_runs(keys)
        return cls(
            keys[first_idx],
            weights,
            np.searchsorted(first_idx, sizes_to_offsets(shingle_counts)),
        )

    @property
    def totals(self) -> np.ndarray:
        """The total weight of each set."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact weighted Jaccard similarity for each pair of set indices."""
        pair_idx, key_idx = self._members(right)
        lookup_keys = self.keys[key_idx] + ((left - right) << _ELEMENT_BITS)[pair_idx]
        match_idx = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        min_weights = np.minimum(self.weights[key_idx], self.weights[match_idx])
        intersection = np.bincount(
            pair_idx, min_weights * (self.keys[match_idx] == lookup_keys), len(left)
        )
        totals = self.totals
        return intersection / (totals[left] + totals[right] - intersection)

    def signatures(self, size: int, seed: int = 0) -> np.ndarray:
        """Compute a signature of ``size`` 32-bit dart hashes for each set."""
        signatures = np.zeros((len(self.offsets) - 1, size), np.uint32)
        # This many darts usually fill every bucket. Retry incomplete sets with twice as many.
        n_darts = int(size * (log(size) + 2))
        totals = self.totals
        pending = np.arange(len(signatures))
        while len(pending):
            is_complete = []
            for chunk in slice_by_size(
                np.diff(self.offsets)[pending] + n_darts, _DARTS_AT_ONCE
            ):
                set_ids = pending[chunk]
                set_idx, ranks, hashes = self._throw(
                    set_ids, n_darts / totals[set_ids], seed
                )
                buckets = set_idx * size + ((hashes >> 32) * size >> 32).view(np.int64)
                min_ranks = np.full(len(set_ids) * size, np.inf)
                np.minimum.at(min_ranks, buckets, ranks)
                min_idx = np.flatnonzero(ranks == min_ranks[buckets])
                signatures[set_ids[set_idx[min_idx]], buckets[min_idx] % size] = hashes[
                    min_idx
                ]
                is_complete.append(np.isfinite(min_ranks).reshape(-1, size).all(axis=1))
            pending = pending[~np.concatenate(is_complete)]
            n_darts = 2 * n_darts
        return signatures

    def _members(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``set_ids`` and ``keys`` for every element of the given sets."""
        sizes = self.offsets[set_ids + 1] - self.offsets[set_ids]
        return segment_ids(sizes), concat_ranges(self.offsets[set_ids], sizes)

    def _throw(
        self, set_ids: np.ndarray, max_ranks: np.ndarray, seed: int
    ) -> tuple[np.ndarray, ...]:
        """Return the index into ``set_ids``, rank and hash of each dart hit up to ``max_ranks``."""
        set_idx, key_idx = self._members(set_ids)
        # Split each element's weight axis into dyadic regions: 0 to 1, 1 to 2, 2 to 4 and so on.
        n_regions = 1 + np.ceil(np.log2(np.maximum(self.weights[key_idx], 1))).astype(
            np.int64
        )
        set_idx = np.repeat(set_idx, n_regions)
        key_idx = np.repeat(key_idx, n_regions)
        level = concat_ranges(0, n_regions)
        lower_bound = (1 << level) >> 1
        region_height = np.maximum(lower_bound, 1)
        hit_threshold = (self.weights[key_idx] - lower_bound) / region_height
        element = self.keys[key_idx] & (2**_ELEMENT_BITS - 1)
        region_seeds = mix64(
            mix64((level << _ELEMENT_BITS | element).view(np.uint64)) + np.uint64(seed)
        )

        # Within a region, the area between consecutive darts is exponentially distributed. Batch
        # sizes double so that low-weight sets, which need many darts per region, take few steps.
        area = np.zeros(len(region_seeds))
        max_area = max_ranks[set_idx] * region_height
        active = np.arange(len(region_seeds))
        n_drawn = 0
        candidates = []
        while len(active):
            counters = np.arange(
                n_drawn, n_drawn := max(1, 2 * n_drawn), dtype=np.uint64
            )
            hashes = mix64(
                region_seeds[active] + (counters[:, None] + 1) * GOLDEN_GAMMA
            )
            areas = area - np.cumsum(np.log(_hash_to_uniform(hashes)), axis=0)
            within_limit = areas <= max_area[active]
            dart_idx = np.flatnonzero(within_limit)
            candidates.append(
                (
                    active[dart_idx % len(active)],
                    areas.take(dart_idx),
                    hashes.take(dart_idx),
                )
            )
            still_active = np.flatnonzero(within_limit[-1])
            active = active[still_active]
            area = areas[-1][still_active]

        region, area, hashes = map(np.concatenate, zip(*candidates, strict=True))
        weight_hashes = mix64(hashes)
        is_hit = _hash_to_uniform(weight_hashes) <= hit_threshold[region]
        region = region[is_hit]
        return (
            set_idx[region],
            area[is_hit] / region_height[region],
            mix64(weight_hashes[is_hit]),
        )


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to uniform floats in (0, 1]."""
    return ((hashes >> 11).view(np.int64) + 1) * 2.0**-53
