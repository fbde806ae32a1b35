"""Suffix array construction using the difference cover {1, 2} modulo 3.

Implements the DC3 algorithm from Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array
Construction" (2006).
"""

import numpy as np

from histmart.llm.arrays import (
    BYTE_PREFIX_MASKS,
    uint64_windows,
    segment_ids,
    concat_ranges,
    run_start_mask,
)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a positive integer sequence, in lexicographic order."""
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    alphabet_size = int(symbols.max()) + 1
    rank_base = length + 1
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size**2 * max(alphabet_size, rank_base) >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort and rank the triples at the sampled positions. Where needed, pad with an empty suffix
    # so that comparisons of the mod-1 ranks do not continue into the mod-2 ranks.
    padding = int(length % 3 == 1)
    mod1_positions = np.arange(1, length + padding, 3)
    sample = np.concatenate([mod1_positions, np.arange(2, length, 3)])
    triples = pairs[sample] * alphabet_size + text[2:][sample]
    order = _argsort(triples)
    is_new_triple = run_start_mask(triples[order])
    if not is_new_triple.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new_triple)
        order = suffix_array(triple_ranks)
    order = order[padding:]
    sorted_sample = sample[order]
    rank = np.zeros(length + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    # A mod-0 suffix and a sampled suffix both reach sampled positions after one or two symbols.
    def symbol_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] * rank_base + rank[1:][positions]

    def pair_key(positions: np.ndarray) -> np.ndarray:
        return pairs[positions] * rank_base + rank[2:][positions]

    sorted_mod0 = 3 * _argsort(symbol_key(np.arange(0, length, 3)))
    is_mod1 = order < len(mod1_positions)
    slots = np.arange(len(sorted_mod0))
    slots += np.searchsorted(
        symbol_key(sorted_sample.compress(is_mod1)), symbol_key(sorted_mod0)
    )
    slots += np.searchsorted(
        pair_key(sorted_sample.compress(~is_mod1)), pair_key(sorted_mod0)
    )

    merged = np.full(length, -1)
    merged[slots] = sorted_mod0
    merged[np.flatnonzero(merged < 0)] = sorted_sample
    return merged


def sorted_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Sort all ``width``-byte substrings. Each input string must have at least ``width`` bytes.

    Returns each window's string index, its offset in that string, and whether it differs from
    the previous window.
    """
    lengths = np.diff(offsets)
    # Terminate each string with a unique sentinel to keep the recursion shallow.
    text = np.insert(
        data.astype(np.int64) + 1, offsets[1:], 257 + np.arange(len(lengths))
    )
    starts = offsets[:-1] + np.arange(len(lengths))
    is_window_start = np.zeros(len(text), bool)
    is_window_start[concat_ranges(starts, lengths - width + 1)] = True

    suffixes = suffix_array(text)
    suffixes = suffixes.compress(is_window_start[suffixes])
    string_ids = segment_ids(lengths + 1)[suffixes]

    positions = suffixes - string_ids
    words = uint64_windows(data)
    prefixes = (
        words[positions + i] & BYTE_PREFIX_MASKS[min(8, width - i)]
        for i in range(0, width, 8)
    )
    return string_ids, suffixes - starts[string_ids], run_start_mask(*prefixes)


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort by packing indices into the keys' low bits, which is much faster than ``np.argsort``."""
    index_bits = len(keys).bit_length()
    if int(keys.max()) >> (63 - index_bits):
        return np.argsort(keys)
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1)
