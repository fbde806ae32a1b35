"""Exact k-nearest-neighbour search over binary codes within a single task.

Implements Norouzi et al., "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014).
Codes are split into m segments, each with its own hash table. Step s probes table s mod m for all
values at a Hamming distance of exactly s div m from the query's segment. Any code not found in
steps 0 to s differs from the query in more than s bits, so a query is complete as soon as its
k-th verified distance is at most s.
"""

from dataclasses import dataclass

import numpy as np

from histmart.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    slice_by_size,
)

# Number of lookups, and of candidates, held in memory at a time.
_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class _Table:
    """Hash table for one segment: row indices sorted by segment value, plus bucket offsets."""

    bits: np.ndarray
    rows: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(cls, codes: np.ndarray, bits: np.ndarray) -> "_Table":
        values = _extract_bits(codes, bits)
        sizes = np.bincount(values, minlength=2 ** len(bits))
        return cls(bits, np.argsort(values), sizes_to_offsets(sizes))

    def probe(self, queries: np.ndarray, radius: int):
        """Yield bounded batches of (query, row) indices whose segments differ in ``radius`` bits."""
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(2 ** len(self.bits))) == radius
        )
        values = _extract_bits(queries, self.bits)
        for batch in slice_by_size(np.full(len(queries), len(flip_masks)), _BATCH_SIZE):
            probe_keys = (values[batch, None] ^ flip_masks).ravel()
            starts = self.starts[probe_keys]
            sizes = self.starts[probe_keys + 1] - starts
            query_ids = np.repeat(np.arange(batch.start, batch.stop), len(flip_masks))
            for chunk in slice_by_size(sizes, _BATCH_SIZE):
                candidates = self.rows[concat_ranges(starts[chunk], sizes[chunk])]
                yield np.repeat(query_ids[chunk], sizes[chunk]), candidates


def search(
    codes: np.ndarray, queries: np.ndarray, bits: int, k: int
) -> tuple[np.ndarray, ...]:
    """Return the distances and row indices of each query's ``k`` nearest codes.

    ``codes`` and ``queries`` hold one code per row, as 64-bit words zero-padded beyond ``bits``.
    Ties are broken by lowest row index. Requires at least ``k`` codes.
    """
    n_codes = len(codes)
    # Segments of about log2(n_codes) bits give roughly one row per bucket.
    segments = np.array_split(np.arange(bits), -(-bits // max(4, n_codes.bit_length())))
    tables = [_Table.build(codes, segment) for segment in segments]

    # Encode each neighbour as a single integer: distance * n_codes + row.
    top_k = np.tile((bits + 1) * n_codes + np.arange(k), (len(queries), 1))
    active, step = np.arange(len(queries)), 0
    while len(active):
        radius, table_index = divmod(step, len(tables))
        for query_ids, rows in tables[table_index].probe(queries[active], radius):
            query_ids = active[query_ids]
            popcounts = np.bitwise_count(
                queries.take(query_ids, 0) ^ codes.take(rows, 0)
            )
            candidates = popcounts.sum(axis=1, dtype=np.int64) * n_codes + rows
            is_closer = candidates < top_k[:, -1][query_ids]
            _merge_top_k(
                top_k, query_ids[is_closer], candidates[is_closer], (bits + 2) * n_codes
            )
        active = active[top_k[active, -1] // n_codes > step]
        step += 1
    return np.divmod(top_k, n_codes)


def _extract_bits(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Extract a contiguous range of bits from each code as an integer."""
    word, shift = divmod(int(bits[0]), 64)
    values = codes[:, word] >> shift
    if shift + len(bits) > 64:
        values |= codes[:, word + 1] << (64 - shift)
    return (values & (2 ** len(bits) - 1)).astype(np.int64)


def _merge_top_k(
    top_k: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, limit: int
) -> None:
    """Merge candidates (all below ``limit``) into the sorted ``top_k`` rows, dropping duplicates."""
    affected = np.unique(query_ids)
    existing = affected[:, None] * limit + top_k[affected]
    merged = np.sort(np.concatenate([existing.ravel(), query_ids * limit + candidates]))
    merged = merged[find_runs(merged)[0]]
    starts = np.searchsorted(merged, affected * limit)
    top_k[affected] = merged[starts[:, None] + np.arange(top_k.shape[1])] % limit
