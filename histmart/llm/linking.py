"""Connected components of similar nodes within groups of any size, without materializing pairs.

Members are compared in bounded-size blocks called *cells*. A cell skips pairs that it already
knows to be connected, and emits at most one edge per member.

A group that is too large for one cell is hashed into splits, and a sample of each split is
replicated to another split. This connects a large cluster of duplicates in linear time. If the
group still has multiple components, its splits are then compared pairwise, unless both belong to
its largest component. Every similar pair in every group therefore ends up in the same component.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histmart.llm.arrays import byte_lengths, concat_ranges, find_runs, slice_by_size
from histmart.llm.columns import BATCH_BYTES, map_batches
from histmart.operators.components import connected_components
from histmart.operators.joins import join_lookup
from histmart.sources.staging import Staging

# Takes node payloads and returns a vectorized similarity predicate over pairs of their indices.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Splits form a tree with fan-out _CHILDREN. One in _VISITOR_STEP members is copied to the parent.
_VISITOR_STEP = 32
_CHILDREN = 16


@dataclass(frozen=True)
class SimilarityClusterer:
    """Clusters nodes into connected components under a similarity predicate.

    Attributes:
        payloads: The ``payload`` that the matcher compares for each ``node``.
        contenders: Candidate filter over the ``node`` and ``class`` of members of large groups.
            Drops nodes that provably cannot match any node in another component.
    """

    payloads: DataFrame
    matcher: Matcher
    staging: Staging
    contenders: Callable[[DataFrame], DataFrame] = lambda nodes: nodes

    def classes(self, members: DataFrame) -> DataFrame:
        """Map each non-root ``node`` to its ``root``, the smallest node in its component.

        ``members`` has the columns ``group``, ``node`` and ``load``, the fraction of a cell's
        capacity that the node uses.
        """
        group_stats = members.groupBy("group").agg(
            F.count("*").alias("size"), _split_count()
        )
        groups = self.staging.write(group_stats.filter("size > 1").drop("size"))
        candidates = self.staging.write(
            join_lookup(members, groups, ["group"], "inner")
        )

        split = F.pmod(F.xxhash64("node"), F.col("pieces"))
        is_replicated = (split > 0) & (F.pmod(F.hash("node"), _VISITOR_STEP) == 0)
        splits = F.array_compact(
            F.array(split, F.when(is_replicated, F.floor(split / _CHILDREN)))
        )
        cells = F.explode(
            F.transform(splits, lambda split_id: F.xxhash64("group", split_id))
        )
        assignments = candidates.select(
            cells.alias("cell"), "node", F.col("node").alias("class")
        )
        components = connected_components(self._compare(assignments), self.staging)
        if groups.filter("pieces > 1").isEmpty():
            return components
        return self._settle(candidates.filter("pieces > 1").drop("pieces"), components)

    def _settle(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Update ``components`` with the missing edges between splits of large groups."""
        labels = join_lookup(members.select("node").distinct(), components, ["node"])
        labels = self.staging.write(
            labels.select("node", F.coalesce("root", "node").alias("class"))
        )
        members = self.staging.write(members.join(self.contenders(labels), "node"))

        loads = members.groupBy("group", "class").agg(F.sum("load").alias("load"))
        groups = loads.groupBy("group").agg(
            F.max(F.struct("load", "class"))["class"].alias("largest"),
            F.ceil(F.max("load")).alias("inner"),
            F.ceil(F.sum("load") - F.max("load")).alias("outer"),
        )
        groups = self.staging.write(groups.filter("outer > 0"))
        if groups.isEmpty():
            return components

        # Splits outside the largest component are numbered first and paired with every other split.
        n_inner = F.col("inner")
        n_outer = F.col("outer")
        node_hash = F.xxhash64("node")
        in_largest = F.col("class") == F.col("largest")
        split = F.when(in_largest, n_outer + F.pmod(node_hash, n_inner)).otherwise(
            F.pmod(node_hash, n_outer)
        )
        paired_splits = F.sequence(
            F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
        )
        split_pairs = join_lookup(members, groups, ["group"], "inner").select(
            "group",
            "node",
            "class",
            split.alias("piece"),
            F.explode(paired_splits).alias("partner"),
        )
        cell = F.xxhash64(
            "group", F.least("piece", "partner"), F.greatest("piece", "partner")
        )
        assignments = split_pairs.filter("piece != partner").select(
            cell.alias("cell"), "node", "class"
        )
        edges = self.staging.write(self._compare(assignments))
        if edges.isEmpty():
            return components
        return connected_components(components.union(edges), self.staging)

    def _compare(self, assignments: DataFrame) -> DataFrame:
        """Find edges between components by comparing (``cell``, ``node``, ``class``) rows."""
        matcher = self.matcher

        def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _cell_aligned_batches(batches):
                yield _link_cells(batch, matcher)

        with_payloads = join_lookup(assignments, self.payloads, ["node"], "inner").drop(
            "node"
        )
        sorted_df = with_payloads.repartition("cell").sortWithinPartitions(
            "cell", "class"
        )
        return map_batches(sorted_df, find_edges, "node long, root long")


def _split_count() -> Column:
    return F.ceil(F.sum("load")).alias("pieces")


def _cell_aligned_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by cell into small batches, never splitting a cell across batches."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts, sizes = find_runs(rows["cell"].to_numpy())
        cell_bytes = np.add.reduceat(byte_lengths(rows["payload"]), starts) + 16 * sizes
        for chunk in slice_by_size(cell_bytes[:-1], BATCH_BYTES):
            yield rows[starts[chunk.start] : starts[chunk.stop]]
        pending = rows[starts[-1] :]
    if pending is not None:
        yield pending


def _link_cells(batch: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    """Link each component to the lowest component ID it is connected to within its cell.

    Step i compares the i-th member of every cell with the later members it is not yet connected
    to. ``roots`` maps each member to the first member it is connected to.
    """
    cell_ids = batch["cell"].to_numpy()
    labels = batch["class"].to_numpy()
    is_similar = matcher(batch["payload"])
    pivots, sizes = find_runs(cell_ids)
    ends = pivots + sizes
    component_starts, component_sizes = find_runs(cell_ids, labels)
    roots = np.repeat(component_starts, component_sizes)
    while len(pivots):
        remaining = ends - pivots - 1
        left = np.repeat(pivots, remaining)
        right = concat_ranges(pivots + 1, remaining)
        disconnected = roots[left] != roots[right]
        left = left[disconnected]
        right = right[disconnected]
        # A cell is finished once all its remaining members are connected.
        active = np.isin(pivots, left) & (remaining > 1)
        if len(matched := np.flatnonzero(is_similar(left, right))):
            left_roots = roots[left[matched]]
            right_roots = roots[right[matched]]
            new_roots = np.arange(len(cell_ids))
            np.minimum.at(new_roots, left_roots, right_roots)
            new_roots[right_roots] = new_roots[left_roots]
            roots = new_roots[roots]
        pivots, ends = pivots[active] + 1, ends[active]
    linked = component_starts[roots[component_starts] != component_starts]
    return pa.record_batch([labels[linked], labels[roots[linked]]], ["node", "root"])
