"""Numpy helpers for the work on batches of texts inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# At index n, the mask that keeps the first n bytes of a little-endian 64-bit number.
BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

# By its first byte, the size of a UTF-8 character.
_UTF8_CHAR_LENGTHS = 1 + np.digitize(np.arange(256), [0xC0, 0xE0, 0xF0])

_ROW_OVERHEAD_BYTES = 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that each bit depends on all others."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each item of consecutive pieces of these sizes, the number of its piece."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start to just before start + size, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the row before it."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices of at most ``limit`` in size, or of one larger item."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text in bytes, 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Slices of about ``limit`` bytes of text, in which even an empty text takes some room."""
    return slice_by_size(byte_lengths(texts) + _ROW_OVERHEAD_BYTES, limit)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, all in one array, and the offsets of the texts in it."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The lists that the offsets cut ``values`` into."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as one number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of ``data``."""
    pieces = (lengths + 7) >> 3
    skipped = concat_ranges(0, pieces) << 3
    values = uint64_windows(data)[np.repeat(starts, pieces) + skipped]
    values &= BYTE_PREFIX_MASKS[np.minimum(np.repeat(lengths, pieces) - skipped, 8)]
    values += skipped.view(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(
        mix64(values), sizes_to_offsets(pieces)[:-1]
    ) + lengths.astype(np.uint64)


def find_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, ...]:
    """The texts' bytes in lower case, each word's start and size there, and the words per text.

    ``separators`` are the ASCII characters, beside the space, that belong to no word.
    """
    in_word = np.ones(256, bool)
    in_word[list(separators + b" ")] = False
    data, offsets = flatten_texts(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    edges = np.flatnonzero(np.diff(in_word.take(data), prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    return data, starts, ends - starts, np.diff(np.searchsorted(starts, offsets))


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words that ``find_words`` finds, and how many words each text has."""
    data, starts, sizes, counts = find_words(texts, separators)
    return hash_spans(data, starts, sizes), counts


def utf8_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, characters: int
) -> np.ndarray:
    """How many bytes so many UTF-8 characters take from each start on."""
    ends = starts
    for _ in range(characters):
        ends = ends + _UTF8_CHAR_LENGTHS.take(data.take(ends, mode="clip"))
    return ends - starts
