"""A Parquet table store with atomic multi-table commits.

Plain Parquet cannot be updated in place, and overwriting a folder breaks its readers,
including the job that computes its replacement. A job therefore writes only to new folders and
then publishes a *release*: a small JSON manifest that lists each table's folders and records
the job's progress. Readers use the latest release, so they never see an interrupted job's
output, and a restart can resume from stored state alone. Unchanged folders are referenced by
the new manifest rather than copied.

A store supports one writer at a time. This module never deletes published folders;
``TableStore.unused_folders`` lists the unreferenced ones for cleanup.
"""

import copy
import json
import logging
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from histmart.errors import ConcurrentPublishError, MissingTableError
from histmart.sources import patches
from histmart.sources.files import conform_to_schema, require_columns
from histmart.sources.folders import Folder, SubfolderAllocator
from histmart.sources.staging import Staging

_log = logging.getLogger(__name__)

_RELEASES_FOLDER = "_releases"
_REJECTED = "rejected"
_PARTITION_COL = "partition_label"
_DATA_FOLDER_PATTERN = re.compile(r"(?P<release>[0-9]{8})-[0-9a-f]{32}")
_RUN_LABEL_FORMAT = "%Y%m%dT%H%M%S%f"

# Hex row hashes dominate the size of history and fact tables. Snappy cannot compress them,
# while Zstandard halves their size even at its fastest regular level.
_COMPRESSION = "zstd"
_WRITE_OPTIONS = {
    "compression": _COMPRESSION,
    "parquet.compression.codec.zstd.level": "1",
}

# Above this count, a table's patches are compacted into one. If the compacted patch exceeds
# this fraction of the table's rows, the table is rewritten instead.
MOST_PATCHES = 32
_MAX_PATCH_RATIO = 0.2

# A column of labels, or one label for all rows. Labels consist of letters, digits and hyphens.
Partition = Column | str | None


def run_label(run_ts: datetime) -> str:
    """Format a run timestamp as a partition label. Labels sort chronologically."""
    return run_ts.strftime(_RUN_LABEL_FORMAT)


def labelled_run(label: str) -> datetime:
    """Parse a label produced by ``run_label`` into its run timestamp."""
    return datetime.strptime(label, _RUN_LABEL_FORMAT)


def run_label_expr(column: str) -> Column:
    """Return the column expression equivalent of ``run_label``."""
    digits = F.translate(F.col(column).cast("string"), " -:.", "T")
    return F.rpad(digits, len("yyyyMMddTHHmmssSSSSSS"), "0")


class Release:
    """A point-in-time snapshot of a store's tables.

    Attributes:
        progress: State recorded by publishing jobs, such as completed runs or micro-batches.
    """

    def __init__(
        self, spark: SparkSession, folder: Folder, number: int, content: dict[str, Any]
    ):
        self.spark = spark
        self.number = number
        self.progress: dict[str, Any] = content["progress"]
        self._folder = folder
        self._tables: dict[str, Any] = content["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        """The sorted table names."""
        return sorted(self._tables)

    def schema(self, table: str) -> StructType:
        """Return a table's declared schema."""
        if table not in self:
            raise MissingTableError(f"{self._folder.path} has no table {table}")
        return StructType.fromJson(self._tables[table]["schema"])

    def partitions(self, table: str) -> set[str | None]:
        """Return a table's partition labels. ``None`` represents unpartitioned rows."""
        return {part["partition"] for part in self._parts(table)} | self.patched(table)

    def patched(self, table: str) -> set[str | None]:
        """Return the partitions in which patches insert, update or delete rows."""
        return {
            label for patch in self._patches(table) for label in patch["partitions"]
        }

    def paths(self, table: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return a table's data paths, optionally pruned to those that may hold ``partitions``."""
        return [
            part.get("attached") or self._folder / part["folder"]
            for part in self._parts(table)
            if partitions is None
            or part["partition"] is None
            or part["partition"] in partitions
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read ``paths(table, partitions)`` with the declared schema and apply all patches."""
        df = self._read_paths(self.paths(table, partitions), self.schema(table))
        if not self._patches(table):
            return df
        return patches.apply_patches(
            df, self._read_patches(table), self._patches(table)[0]["key"]
        )

    def read_added(
        self, table: str, since: "Release", partitions: Collection[str]
    ) -> DataFrame:
        """Read the rows appended to the given partitions since an earlier release."""
        new_paths = set(self.paths(table, partitions)) - set(since.paths(table))
        return self._read_paths(sorted(new_paths), self.schema(table))

    def patch_paths(self, table: str) -> list[str]:
        """Return the paths of a table's patches."""
        return [self._folder / patch["folder"] for patch in self._patches(table)]

    def _read_patches(self, table: str) -> DataFrame:
        row_schema = self.schema(table)
        key_schema = StructType(
            [row_schema[name] for name in self._patches(table)[0]["key"]]
        )
        patch_schema = key_schema.add(patches.NEW_COL, row_schema).add(
            patches.ORDER_COL, LongType()
        )
        return self._read_paths(self.patch_paths(table), patch_schema)

    def _read_paths(self, paths: list[str], schema: StructType) -> DataFrame:
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(0).select(null_cols).filter(F.lit(False))

    def _parts(self, table: str) -> list[dict[str, Any]]:
        return self._tables[table]["parts"] if table in self else []

    def _patches(self, table: str) -> list[dict[str, Any]]:
        return self._tables.get(table, {}).get("patches", [])

    def _content(self) -> dict[str, Any]:
        return {"tables": self._tables, "progress": self.progress}


class Draft(Release):
    """An unpublished release that a job is writing. Reads reflect the draft's own writes.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Release, staging: Staging):
        super().__init__(
            base.spark, base._folder, base.number + 1, copy.deepcopy(base._content())
        )
        self._written = SubfolderAllocator(self._folder)
        self._staging = staging

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if table not in self:
            self._define(table, schema, [])

    def attach(self, table: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as a table. The files are never copied or modified."""
        part = {"attached": Folder(self.spark, path).absolute(), "partition": None}
        self._define(table, schema, [part])

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition: Partition = None,
        keep: Collection[str] = (),
        notes: Collection[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Create or replace a table from ``df``, and return the rows read back from storage.

        Args:
            keep: Existing partitions to retain alongside ``df``. They must not be ``patched``.
            notes: Auxiliary columns that are written and returned but not in the table schema.
            rebalance: Whether to shuffle rows by partition before writing. Unnecessary if each
                task holds rows for only a few partitions.
        """
        if not self.patched(table).isdisjoint(keep):
            raise ValueError(
                f"keeping a patched partition of {table} would undo its patches"
            )
        schema = StructType([field for field in df.schema if field.name not in notes])
        retained_parts = [
            part for part in self._parts(table) if part["partition"] in keep
        ]
        if retained_parts:
            require_columns(schema, self.schema(table))
        new_parts = self._write(table, df, partition, rebalance)
        self._define(table, schema, retained_parts + new_parts)
        return self._read_back(new_parts, df.schema)

    def append(
        self, table: str, df: DataFrame, partition: Partition = None
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them read back from storage.

        An empty DataFrame leaves no folder behind unless ``partition`` is a literal label.
        """
        self.declare(table, df.schema)
        if self._patches(table):
            # Apply patches first, or they would mask appended rows with the same key.
            self.replace(table, self.read(table))
        schema = self.schema(table)
        new_parts = self._write(table, conform_to_schema(df, schema), partition)
        if partition is None and self._read_back(new_parts, schema).isEmpty():
            self._written.remove(new_parts.pop()["folder"])
        self._define(table, schema, self._parts(table) + new_parts)
        return self._read_back(new_parts, schema)

    def patch(
        self,
        table: str,
        key: Sequence[str],
        before_df: DataFrame,
        after_df: DataFrame,
        partition: Column | None = None,
    ) -> None:
        """Replace the stored rows in ``before_df`` with ``after_df``, writing only the diff.

        The table must be unique on ``key``, and unpartitioned or partitioned by ``partition``.
        """
        diff_df = patches.diff_by_key(
            before_df, conform_to_schema(after_df, self.schema(table)), key
        )
        sequence_number = (
            max((patch["order"] for patch in self._patches(table)), default=0) + 1
        )
        diff_df = diff_df.withColumn(
            patches.ORDER_COL, F.lit(sequence_number).cast("long")
        )
        (part,) = self._write(table, diff_df.hint("rebalance"), None)
        affected_df = self._read_back([part], diff_df.schema).select(
            F.inline(F.array_compact(F.array(patches.OLD_COL, patches.NEW_COL)))
        )
        label_col = F.lit(None) if partition is None else partition
        labels = [
            label
            for (label,) in affected_df.select(label_col.cast("string"))
            .distinct()
            .collect()
        ]
        if not labels:
            self._written.remove(part["folder"])
            return
        patch = {
            "folder": part["folder"],
            "key": list(key),
            "order": sequence_number,
            "partitions": labels,
        }
        self._tables[table].setdefault("patches", []).append(patch)
        if len(self._patches(table)) > MOST_PATCHES:
            self._compact(table, partition)

    def filter(self, table: str, keep: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite a table with the rows returned by ``keep``, preserving their partitions."""
        labels = self.partitions(table)
        schema = self.schema(table)
        if None in labels or not labels or self._patches(table):
            self.replace(table, keep(self.read(table)))
            return
        partition_dfs = (
            self.read(table, [label]).withColumn(_PARTITION_COL, F.lit(label))
            for label in labels
        )
        new_parts = self._write(
            table, keep(reduce(DataFrame.union, partition_dfs)), F.col(_PARTITION_COL)
        )
        # Preserve emptied partitions, because they record that their run took place.
        for label in labels - {part["partition"] for part in new_parts}:
            new_parts += self._write(table, self._read_paths([], schema), label)
        self._define(table, schema, new_parts)

    def refill(self, table: str, df: DataFrame) -> None:
        """Truncate an existing table and reload it from ``df``, preserving its schema."""
        schema = self.schema(table)
        self._define(
            table, schema, self._write(table, conform_to_schema(df, schema), None)
        )

    def append_sorted_out(
        self,
        table: str,
        df: DataFrame,
        partition: Column,
        rejects_table: str,
        accepted: Column,
    ) -> None:
        """Append ``accepted`` rows to ``table`` and the rest to ``rejects_table`` in one pass.

        Rejected rows retain all columns of ``df``, including those not declared by ``table``.
        """
        self.declare(rejects_table, df.schema)
        require_columns(df.schema, self.schema(table))
        for part in self._write(
            table, df, F.when(accepted, partition).otherwise(_REJECTED)
        ):
            self._parts(
                rejects_table if part["partition"] == _REJECTED else table
            ).append(part)

    def redeclare(self, table: str, schema: StructType) -> None:
        """Evolve a table's schema by dropping columns or adding null ones, without a rewrite."""
        self._tables[table]["schema"] = schema.toNullable().jsonValue()

    def drop(self, table: str) -> None:
        """Drop a table from the release if it exists."""
        self._tables.pop(table, None)

    def drop_partitions(self, table: str, predicate: Callable[[str], bool]) -> None:
        """Drop the partitions whose labels match ``predicate``, without reading them."""
        if table in self:
            dropped_labels = set(filter(predicate, self.partitions(table) - {None}))
            retained_parts = [
                part
                for part in self._parts(table)
                if part["partition"] not in dropped_labels
            ]
            self._tables[table]["parts"] = retained_parts

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a staging table that lasts as long as the draft."""
        return self._staging.write(df, _COMPRESSION)

    def _compact(self, table: str, partition: Partition) -> None:
        last_patch = self._patches(table)[-1]
        merged_df = patches.latest(self._read_patches(table), last_patch["key"])
        base_df = self._read_paths(self.paths(table), self.schema(table))
        if merged_df.count() > _MAX_PATCH_RATIO * base_df.count():
            self.replace(table, self.read(table), partition)
        else:
            (part,) = self._write(table, merged_df, None)
            overrides = {
                "folder": part["folder"],
                "partitions": list(self.patched(table)),
            }
            self._tables[table]["patches"] = [last_patch | overrides]

    def _define(
        self, table: str, schema: StructType, parts: list[dict[str, Any]]
    ) -> None:
        self._tables[table] = {
            "schema": schema.toNullable().jsonValue(),
            "parts": parts,
        }

    def _read_back(self, parts: list[dict], schema: StructType) -> DataFrame:
        return self._read_paths(
            [self._folder / part["folder"] for part in parts], schema
        )

    def _write(
        self, table: str, df: DataFrame, partition: Partition, rebalance: bool = True
    ) -> list[dict]:
        folder = self._written.new(f"{table}/{self.number:08d}-")
        if not isinstance(partition, Column):
            df.write.options(**_WRITE_OPTIONS).parquet(self._folder / folder)
            return [{"folder": folder, "partition": partition}]
        labelled_df = df.withColumn(_PARTITION_COL, partition.cast("string"))
        # Rebalancing keeps every task from writing a small file to every partition, and still
        # splits a partition that is too large for one task.
        output_df = (
            labelled_df.hint("rebalance", _PARTITION_COL) if rebalance else labelled_df
        )
        writer = output_df.write.options(**_WRITE_OPTIONS)
        writer.partitionBy(_PARTITION_COL).parquet(self._folder / folder)
        subfolders = self._folder.names(folder)
        if not subfolders:
            self._written.remove(folder)
        return [
            {"folder": f"{folder}/{n}", "partition": n.partition("=")[2]}
            for n in subfolders
        ]


class TableStore:
    """A storage location for a set of tables, such as a history or a mart.

    Args:
        audit: Validation hook called on each draft just before it is published. If it raises,
            the draft is discarded and readers continue to see the previous release.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        audit: Callable[[Draft], None] | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._audit = audit

    @property
    def path(self) -> str:
        """The root path of the store."""
        return self._folder.path

    def latest(self) -> Release:
        """Return the latest release, or an empty release 0 if none has been published."""
        manifest_name = self._folder.last_match(f"{_RELEASES_FOLDER}/[0-9]*.json")
        return self.release(
            int(manifest_name.removesuffix(".json")) if manifest_name else 0
        )

    def release(self, number: int) -> Release:
        """Load a release by number. Old releases are readable until their folders are deleted."""
        if not number:
            return Release(self.spark, self._folder, 0, {"tables": {}, "progress": {}})
        content = json.loads(
            self._folder.read_text(f"{_RELEASES_FOLDER}/{number:08d}.json")
        )
        return Release(self.spark, self._folder, number, content)

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.latest().read(table)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft, and publish it if the block succeeds and the draft has changes."""
        base = self.latest()
        with Staging.for_job(self.spark) as staging:
            draft = Draft(base, staging)
            try:
                yield draft
                if draft._content() == base._content():
                    return
                if self._audit:
                    self._audit(draft)
            except Exception:
                draft._written.remove_all()
                raise
        manifest_name = f"{_RELEASES_FOLDER}/{draft.number:08d}.json"
        if not self._folder.create_text(manifest_name, json.dumps(draft._content())):
            draft._written.remove_all()
            raise ConcurrentPublishError(
                f"another job has published to {self.path}; run again"
            )
        changed_tables = [
            t for t in draft.tables if draft._tables[t] != base._tables.get(t)
        ]
        _log.info(
            "published release %d of %s: %s",
            draft.number,
            self.path,
            ", ".join(changed_tables),
        )

    def unused_folders(self) -> list[str]:
        """List folders from old releases or killed jobs that the latest release doesn't reference.

        Purged rows stay on disk until these folders are deleted, which is safe once no reader is
        using an earlier release. Folders belonging to an in-progress draft are excluded.
        """
        release = self.latest()
        used_paths = {
            path
            for t in release.tables
            for path in release.paths(t) + release.patch_paths(t)
        }
        unused_paths = []
        for table in self._folder.names():
            for name in self._folder.names(table):
                path, match = (
                    self._folder / f"{table}/{name}",
                    _DATA_FOLDER_PATTERN.fullmatch(name),
                )
                if (
                    match
                    and int(match["release"]) <= release.number
                    and path not in used_paths
                ):
                    child_paths = {
                        f"{path}/{n}" for n in self._folder.names(f"{table}/{name}")
                    }
                    unused_paths += (
                        [path]
                        if used_paths.isdisjoint(child_paths)
                        else sorted(child_paths - used_paths)
                    )
        return unused_paths
