"""Task-level functions for ``substrings``: split texts into fragments and compare them.

A *window* is a ``width``-byte substring of a text. Its *anchor* (minimizer) is the minimum hash of
its half-width substrings, so identical windows have the same anchor regardless of position. A
*fragment* is a run of consecutive windows sharing an anchor, about 14 windows at a width of 50.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from histmart.llm import arrays
from histmart.llm.arrays import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    slice_by_size,
)
from histmart.llm.suffix_array import sorted_windows

# The location of a fragment. ``row`` is a hash of the document's id and text. Fragments are
# compared within a ``group``, which is one of ``pieces`` salt buckets for their anchor.
LOCATION_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int16(),
        "group": pa.int64(),
        "pieces": pa.int32(),
    }
)
LOCATION_LIST_SCHEMA = pa.schema(
    [
        LOCATION_SCHEMA.field("row"),
        *(f.with_type(pa.list_(f.type)) for f in LOCATION_SCHEMA if f.name != "row"),
    ]
)
# A substring awaiting comparison. ``starts`` lists all of its offsets in the document.
FRAGMENT_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "row": pa.int64(),
        "starts": pa.list_(pa.int32()),
        "text": pa.binary(),
        "group": pa.int64(),
        "pieces": pa.int32(),
    }
)
# A byte range whose content also occurs in an earlier document.
SPAN_SCHEMA = pa.schema(
    {"doc": pa.int64(), "row": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)
SPAN_LIST_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "row": pa.int64(),
        "spans": pa.list_(pa.struct([*SPAN_SCHEMA][2:])),
    }
)
COMPARISON_SCHEMA = pa.unify_schemas([SPAN_SCHEMA, FRAGMENT_SCHEMA])

_MAX_WINDOWS = 256
# Chunk sizes in bytes for hashing, copying and suffix sorting. Small arrays fit in the CPU cache.
_HASH_BYTES = 2**16
_COPY_BYTES = 2**19
_SORT_BYTES = 2**16
_COMPARE_BYTES = 2**21


def find_fragment_locations(
    docs: pa.RecordBatch, width: int, anchor_bits: int
) -> pa.RecordBatch:
    """Split each text's windows into fragments and return their locations, keyed by anchor."""
    data, offsets = arrays.flatten_texts(docs["text"])
    past_last_window = np.maximum(offsets[:-1], offsets[1:] - width + 1)
    # Split at fixed intervals to cap fragment length in periodic text, whose anchor never changes.
    split_counts = np.diff(offsets) // _MAX_WINDOWS + 1
    forced_splits = np.zeros(len(data) + 1, bool)
    forced_splits[
        np.repeat(offsets[:-1], split_counts)
        + concat_ranges(0, split_counts) * _MAX_WINDOWS
    ] = True
    forced_splits[past_last_window] = True

    start_chunks = [np.zeros(0, np.int64)]
    anchor_chunks = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data) - width + 1, _HASH_BYTES):
        # Overlap by one window to detect an anchor change at the chunk boundary.
        overlap = min(offset, 1)
        anchors = _compute_anchors(
            data[offset - overlap : offset + _HASH_BYTES + width - 1], width
        )
        is_run_start = arrays.run_start_mask(anchors)[overlap:]
        splits = np.flatnonzero(
            is_run_start | forced_splits[offset : offset + len(is_run_start)]
        )
        start_chunks.append(offset + splits)
        anchor_chunks.append(anchors[overlap:][splits])

    start = np.concatenate(start_chunks)
    window_counts = np.diff(start, append=len(data) - width + 1)
    doc_idx = np.searchsorted(offsets, start, "right") - 1
    group = (mix64(np.concatenate(anchor_chunks)) >> (64 - anchor_bits)).view(np.int64)
    columns = (
        docs["row"].to_numpy()[doc_idx],
        start - offsets[doc_idx],
        window_counts,
        group,
        np.ones_like(doc_idx),
    )
    in_bounds = start < past_last_window[doc_idx]
    return pa.record_batch([column[in_bounds] for column in columns], LOCATION_SCHEMA)


def split_groups(locations: pa.RecordBatch, num_buckets: np.ndarray) -> pa.RecordBatch:
    """Salt each group into ``num_buckets`` buckets. Already salted groups keep their bucket count."""
    row, start, window_counts, group, prev_buckets = (
        column.to_numpy() for column in locations.columns
    )
    group = _salt_group_key(group, row + start, num_buckets)
    return pa.record_batch(
        [
            row,
            start,
            window_counts,
            group,
            np.where(prev_buckets > 1, prev_buckets, num_buckets),
        ],
        LOCATION_SCHEMA,
    )


def filter_candidate_locations(
    locations: pa.RecordBatch, group_size: int
) -> pa.RecordBatch:
    """Keep locations that may match another row, and salt oversized groups.

    The batch must contain every location of each group in it.
    """
    locations = locations.take(np.argsort(locations["group"].to_numpy()))
    run_starts, sizes = find_runs(locations["group"].to_numpy())
    row = locations["row"].to_numpy()
    has_multiple_rows = np.minimum.reduceat(row, run_starts) != np.maximum.reduceat(
        row, run_starts
    )
    is_candidate = np.repeat(has_multiple_rows, sizes) | (
        locations["pieces"].to_numpy() > 1
    )
    return split_groups(
        locations.filter(is_candidate),
        np.repeat(-(-sizes // group_size), sizes)[is_candidate],
    )


def group_locations_by_row(locations: pa.RecordBatch) -> pa.RecordBatch:
    """Collect locations into lists per row, deduplicating those from repeated rows.

    The batch must contain every location of each row in it.
    """
    locations = locations.take(
        np.lexsort((locations["start"].to_numpy(), locations["row"].to_numpy()))
    )
    locations = locations.take(
        find_runs(*(column.to_numpy() for column in locations.columns))[0]
    )
    run_starts, sizes = find_runs(locations["row"].to_numpy())
    list_columns = (
        list_array(column, sizes_to_offsets(sizes)) for column in locations.columns[1:]
    )
    return pa.record_batch(
        [locations["row"].take(run_starts), *list_columns], LOCATION_LIST_SCHEMA
    )


def extract_fragments(docs: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of fragments from documents joined with their location lists."""
    data, offsets = arrays.flatten_texts(docs["text"])
    doc_idx = segment_ids(docs["start"].value_lengths().to_numpy())
    start, window_counts, group, num_buckets = (
        docs[name].flatten().to_numpy() for name in LOCATION_SCHEMA.names[1:]
    )
    lengths = window_counts.astype(np.int64) + width - 1
    # On a row hash collision, documents also get each other's locations. This only adds work.
    valid_idx = np.flatnonzero(start + lengths <= np.diff(offsets)[doc_idx])
    for chunk in slice_by_size(lengths[valid_idx], _COPY_BYTES):
        indices = valid_idx[chunk]
        text = _extract_substrings(
            data, offsets[doc_idx[indices]] + start[indices], lengths[indices]
        )
        starts = list_array(start[indices], np.arange(len(text) + 1))
        ids = docs["doc"].take(doc_idx[indices]), docs["row"].take(doc_idx[indices])
        yield pa.record_batch(
            [*ids, starts, text, group[indices], num_buckets[indices]], FRAGMENT_SCHEMA
        )


def compare_fragments(
    fragments: pa.RecordBatch, width: int, group_size: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows by suffix sorting, and yield ``COMPARISON_SCHEMA`` batches.

    A window that also occurs in an earlier document of its group becomes part of a span. The
    remaining windows of a salted group are emitted as fragments for comparison across buckets.
    """
    fragments = fragments.take(np.argsort(fragments["group"].to_numpy()))
    for chunk in _group_aligned_slices(
        fragments["text"], fragments["group"].to_numpy(), _COMPARE_BYTES
    ):
        batch = fragments[chunk]
        counts = arrays.byte_lengths(batch["text"]) - width + 1
        fragment_idx = segment_ids(counts)
        window_offsets = concat_ranges(0, counts)
        window_ids = _assign_window_ids(batch, width)

        doc = np.repeat(batch["doc"].to_numpy(), counts)
        earliest_doc = np.full(len(window_ids), doc.max())
        np.minimum.at(earliest_doc, window_ids, doc)
        is_duplicate = doc > earliest_doc[window_ids]
        yield _to_comparison_batch(
            _windows_to_spans(
                batch, fragment_idx[is_duplicate], window_offsets[is_duplicate], width
            )
        )
        if (
            is_pending := ~is_duplicate & (batch["pieces"].to_numpy()[fragment_idx] > 1)
        ).any():
            pending_windows = (
                fragment_idx[is_pending],
                window_offsets[is_pending],
                window_ids[is_pending],
            )
            yield _to_comparison_batch(
                _build_next_round_fragments(batch, *pending_windows, width, group_size)
            )


def merge_spans_by_row(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans into one sorted list per row.

    The batch must contain every span of each row in it.
    """
    doc, row, start, end = (column.to_numpy() for column in spans.columns)
    order = np.lexsort((start, doc, row))
    doc, row = doc[order], row[order]
    keys = np.cumsum(arrays.run_start_mask(doc, row))
    first_idx, start, end = _merge_intervals(keys, start[order], end[order])
    run_starts, sizes = find_runs(keys[first_idx])
    merged = pa.record_batch(
        [start, end], pa.schema([*SPAN_SCHEMA][2:])
    ).to_struct_array()
    span_lists = list_array(merged, sizes_to_offsets(sizes))
    return pa.record_batch(
        [doc[first_idx[run_starts]], row[first_idx[run_starts]], span_lists],
        SPAN_LIST_SCHEMA,
    )


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor of the window at each byte offset."""
    ngram_size = (width + 1) // 2
    words = arrays.uint64_windows(data) & arrays.BYTE_PREFIX_MASKS[min(8, ngram_size)]
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in (*range(0, ngram_size - 8, 8), max(0, ngram_size - 8)):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> 32
    hashes *= GOLDEN_GAMMA

    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _salt_group_key(
    group: np.ndarray, salt_source: np.ndarray, num_buckets: np.ndarray
) -> np.ndarray:
    """Salt group keys by hashing ``salt_source`` into buckets. Bucket 0 keeps the original key."""
    bucket = mix64(salt_source.view(np.uint64)) % num_buckets.astype(np.uint64)
    return group + (bucket * GOLDEN_GAMMA).view(np.int64)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return arrays.binary_array(
        data[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
    )


def _group_aligned_slices(
    texts: pa.Array, group: np.ndarray, target_bytes: int
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` that keep groups whole. Input must be sorted by group."""
    run_starts, _ = find_runs(group)
    bounds = np.append(run_starts, len(texts))
    for chunk in slice_by_size(
        np.add.reduceat(arrays.byte_lengths(texts), run_starts), target_bytes
    ):
        yield slice(int(bounds[chunk.start]), int(bounds[chunk.stop]))


def _assign_window_ids(fragments: pa.RecordBatch, width: int) -> np.ndarray:
    """Assign each window an id that identifies its run of equal prefixes in the suffix array.

    Identical fragments have the same suffixes, so they are deduplicated before sorting.
    """
    encoded = fragments["text"].dictionary_encode()
    unique_texts = encoded.dictionary
    dict_indices = encoded.indices.to_numpy()
    group = fragments["group"].to_numpy()[
        find_runs(np.maximum.accumulate(dict_indices))[0]
    ]
    counts = arrays.byte_lengths(unique_texts) - width + 1
    offsets = sizes_to_offsets(counts)
    window_ids = np.empty(offsets[-1], np.int64)
    for chunk in _group_aligned_slices(unique_texts, group, _SORT_BYTES):
        text_idx, window_offsets, is_run_start = sorted_windows(
            *arrays.flatten_texts(unique_texts[chunk]), width
        )
        window_ids[offsets[chunk][text_idx] + window_offsets] = (
            offsets[chunk.start] + np.cumsum(is_run_start) - 1
        )
    return window_ids[concat_ranges(offsets[dict_indices], counts[dict_indices])]


def _merge_intervals(
    keys: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sorted intervals per key. Return each result's first input index, start and end."""
    running_max_end = np.maximum.accumulate(keys << 32 | end)
    first_idx = np.flatnonzero(
        (keys << 32 | start) > np.append(-1, running_max_end)[:-1]
    )
    return first_idx, start[first_idx], np.maximum.reduceat(end, first_idx)


def _locate_occurrences(
    fragments: pa.RecordBatch, fragment_idx: np.ndarray, relative_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document offsets and occurrence count for each fragment-relative offset."""
    starts = fragments["starts"].take(fragment_idx)
    counts = starts.value_lengths().to_numpy()
    return (starts.flatten().to_numpy() + np.repeat(relative_offsets, counts)).astype(
        np.int32
    ), counts


def _windows_to_spans(
    fragments: pa.RecordBatch, fragment_idx: np.ndarray, offsets: np.ndarray, width: int
) -> pa.RecordBatch:
    """Return the spans covered by the given windows, which must be in ascending order."""
    first_idx, offsets, end = _merge_intervals(fragment_idx, offsets, offsets + width)
    start, counts = _locate_occurrences(fragments, fragment_idx[first_idx], offsets)
    ids = fragments.select(["doc", "row"]).take(
        np.repeat(fragment_idx[first_idx], counts)
    )
    return pa.record_batch(
        [*ids.columns, start, start + np.repeat(end - offsets, counts)], SPAN_SCHEMA
    )


def _build_next_round_fragments(
    fragments: pa.RecordBatch,
    fragment_idx: np.ndarray,
    window_offsets: np.ndarray,
    window_ids: np.ndarray,
    width: int,
    group_size: int,
) -> pa.RecordBatch:
    """Build one fragment per distinct window and row, keyed by content hash with fewer buckets."""
    doc, row = (fragments[name].to_numpy()[fragment_idx] for name in ("doc", "row"))
    order = np.lexsort((row, window_ids))
    run_starts, sizes = find_runs(window_ids[order], row[order])
    starts, counts = _locate_occurrences(
        fragments, fragment_idx[order], window_offsets[order]
    )
    starts = list_array(starts, sizes_to_offsets(counts)[sizes_to_offsets(sizes)])

    unique_idx = order[run_starts]
    data, offsets = arrays.flatten_texts(fragments["text"])
    positions = offsets[fragment_idx[unique_idx]] + window_offsets[unique_idx]
    lengths = np.full(len(unique_idx), width)
    num_buckets = -(
        -fragments["pieces"].to_numpy()[fragment_idx[unique_idx]] // group_size
    )
    group = _salt_group_key(
        arrays.hash_spans(data, positions, lengths).view(np.int64),
        row[unique_idx],
        num_buckets,
    )
    text = _extract_substrings(data, positions, lengths)
    return pa.record_batch(
        [doc[unique_idx], row[unique_idx], starts, text, group, num_buckets],
        FRAGMENT_SCHEMA,
    )


def _to_comparison_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = [
        (
            batch[field.name]
            if field.name in batch.schema.names
            else pa.nulls(len(batch), field.type)
        )
        for field in COMPARISON_SCHEMA
    ]
    return pa.record_batch(columns, COMPARISON_SCHEMA)
