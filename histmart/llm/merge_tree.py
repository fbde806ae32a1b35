"""Byte-pair encoding (BPE) merges, selected by a segment tree over the ranks of adjacent pairs.

Leaf i stores the rank of the pair starting at symbol i, with i in its low bits. Each internal node
stores the minimum of its children, so the root is the leftmost merge with the lowest rank. A merge
updates three leaves and their paths to the root, so n symbols take O(n log n) time.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from histmart.llm.arrays import sizes_to_offsets

# Marks an empty position: padding past the end of a piece, or a symbol removed by a merge.
_TOMBSTONE = -1
# Pieces up to this length are merged in vectorized batches; the rare longer ones individually.
_MAX_BATCHED_LENGTH = 64


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules by rank: each pair packed as ``left << 32 | right``, and its merged symbol."""

    pairs: pd.Index
    results: np.ndarray

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each piece until no rule applies. Return new symbols and offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        for n_leaves in (
            2**depth for depth in range(1, _MAX_BATCHED_LENGTH.bit_length())
        ):
            piece_ids = np.flatnonzero(
                (n_leaves // 2 < lengths) & (lengths <= n_leaves)
            )
            mask = np.arange(n_leaves) < lengths[piece_ids, None]
            positions = (offsets[piece_ids, None] + np.arange(n_leaves))[mask]
            matrix = np.full(mask.shape, _TOMBSTONE)
            matrix[mask] = symbols[positions]
            symbols[positions] = self._merge_rows(matrix)[mask]
        for piece_id in np.flatnonzero(lengths > _MAX_BATCHED_LENGTH):
            span = slice(offsets[piece_id], offsets[piece_id + 1])
            symbols[span] = self._merge_one(symbols[span])
        is_live = symbols != _TOMBSTONE
        return symbols[is_live].astype(np.int32), sizes_to_offsets(is_live)[offsets]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair. Pairs with no merge rule rank after all others."""
        ranks = self.pairs.get_indexer((left << 32 | right).ravel()).reshape(left.shape)
        return np.where(ranks < 0, len(self.pairs), ranks)

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build a segment tree for each row of 2**k symbols plus a sentinel. Node 1 is the root."""
        n_leaves = rows.shape[1] - 1
        levels = [
            self._ranks(rows[:, :-1], rows[:, 1:]) * n_leaves + np.arange(n_leaves)
        ]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, 0::2], levels[0][:, 1::2]))
        return np.hstack([levels[0], *levels])

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Merge all rows in lockstep, applying the merge at each unfinished row's tree root."""
        n_rows, n_leaves = matrix.shape
        symbols = np.pad(matrix, ((0, 0), (0, 1)), constant_values=_TOMBSTONE)
        trees = self._trees(symbols).ravel()
        unranked_key = len(self.pairs) * n_leaves
        # Index -1 and the index after the last symbol both refer to the row's trailing sentinel.
        prev_pos = np.tile(np.arange(-1, n_leaves), (n_rows, 1))
        next_pos = prev_pos + 2
        rows = np.arange(n_rows)
        while len(rows := rows[trees[rows * 2 * n_leaves + 1] < unranked_key]):
            tree_offsets = rows * 2 * n_leaves
            rank, left = np.divmod(trees[tree_offsets + 1], n_leaves)
            before = prev_pos[rows, left]
            right = next_pos[rows, left]
            after = next_pos[rows, right]
            merged = self.results[rank]
            symbols[rows, left], symbols[rows, right] = merged, _TOMBSTONE
            next_pos[rows, left], prev_pos[rows, after] = after, left

            before = np.where(before < 0, right, before)
            positions = np.stack([before, left, right])
            ranks = self._ranks(
                symbols[rows, positions], symbols[rows, next_pos[rows, positions]]
            )
            nodes = positions + n_leaves
            trees[tree_offsets + nodes] = ranks * n_leaves + positions
            for _ in range(n_leaves.bit_length() - 1):
                nodes >>= 1
                child = tree_offsets + 2 * nodes
                trees[tree_offsets + nodes] = np.minimum(trees[child], trees[child + 1])
        return symbols[:, :-1]

    def _merge_one(self, piece: np.ndarray) -> list[int]:
        """Merge one piece like ``_merge_rows``, but on lists, which are faster for a single tree."""
        n_leaves = 1 << (len(piece) - 1).bit_length()
        unranked = len(self.pairs)
        padded = np.pad(
            piece, (0, n_leaves + 1 - len(piece)), constant_values=_TOMBSTONE
        )
        tree = self._trees(padded[None])[0].data
        symbols = padded.tolist()
        prev_pos = np.arange(-1, n_leaves).data
        next_pos = np.arange(1, n_leaves + 2).data

        def update_tree(pos: int) -> None:
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            node = pos + n_leaves
            min_key = self._rank_by_pair.get(pair, unranked) * n_leaves + pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        while tree[1] < unranked * n_leaves:
            rank, left = divmod(tree[1], n_leaves)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self.results[rank]), _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], right, left):
                if pos >= 0:
                    update_tree(pos)
        return symbols[: len(piece)]
