"""Tests for table stores, declared schemas, delimited file ingestion and databases."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from histmart import TableStore, read_declared
from histmart.errors import (
    ConcurrentPublishError,
    MissingTableError,
    SchemaError,
)
from histmart.plans import layout
from histmart.plans.archive import ingest_deliveries
from histmart.queries import tables
from histmart.runtime import get_shared_folder
from histmart.sales import MART
from histmart.sources.folders import Folder, SubfolderAllocator
from histmart.sources.store import run_label, run_label_expr
from tests.comparison import assert_same_rows
from tests.samples import ITEMS, at, make_df

HEADER = "id;colour;owner;run_ts\n"


def make_ids_df(spark, *values):
    return make_df(spark, [(value,) for value in values], "id long")


def write_delivery(inbox: Path, name: str, text: str) -> None:
    (inbox / name).mkdir(parents=True)
    (inbox / name / "part.csv").write_bytes(text.encode())


def test_publish_is_atomic_across_tables(spark, store):
    with store.publish() as draft:
        draft.replace("a", make_ids_df(spark, 1))
    files_before = set(Path(store.path).rglob("*.parquet"))
    with pytest.raises(ZeroDivisionError), store.publish() as draft:
        draft.replace("a", draft.read("a").selectExpr("id + 1 AS id"))
        draft.replace("b", make_ids_df(spark, 3))
        assert_same_rows(draft.read("a"), [(2,)])
        assert_same_rows(store.read("a"), [(1,)])
        raise ZeroDivisionError
    assert store.latest().tables == ["a"]
    assert set(Path(store.path).rglob("*.parquet")) == files_before


def test_uncommitted_files_from_killed_job_are_ignored(spark, store):
    with pytest.raises(SystemExit), store.publish() as killed_draft:
        killed_draft.append("a", make_ids_df(spark, 1))
        raise SystemExit
    with store.publish() as retry_draft:
        retry_draft.append("a", make_ids_df(spark, 1))
    assert_same_rows(store.read("a"), [(1,)])
    assert store.unused_folders() == killed_draft.paths("a")


def test_concurrent_publish_rejects_second_commit(spark, store):
    with pytest.raises(ConcurrentPublishError), store.publish() as stale_draft:
        stale_draft.replace("a", make_ids_df(spark, 1))
        with TableStore(spark, store.path).publish() as concurrent_draft:
            concurrent_draft.replace("a", make_ids_df(spark, 2))
    assert_same_rows(store.read("a"), [(2,)])


def test_append_and_refill_preserve_schema(spark, store):
    for df in (make_ids_df(spark, 1), make_ids_df(spark), make_ids_df(spark, 1, 2)):
        with store.publish() as draft:
            draft.append("a", df)
    assert store.latest().number == len(list(Path(store.path, "a").iterdir())) == 2
    assert_same_rows(store.read("a"), [(1,), (1,), (2,)])
    with store.publish() as draft:
        with pytest.raises(SchemaError, match="column id is string, not bigint"):
            draft.refill("a", make_df(spark, [], "id string"))
        with pytest.raises(MissingTableError):
            draft.refill("b", make_ids_df(spark))
        draft.refill("a", make_ids_df(spark).withColumn("extra", F.lit(0)))
    assert store.read("a").columns == ["id"] and store.read("a").isEmpty()


def test_replaced_data_stays_readable_and_is_listed_as_unused(spark, store, tmp_path):
    external_path = str(tmp_path / "outside")
    make_ids_df(spark, 1, 2).write.parquet(external_path)
    with store.publish() as draft:
        draft.attach("a", external_path, make_ids_df(spark).schema)
        draft.replace("a", draft.read("a"), partition=F.col("id"))
    previous_release = store.latest()
    with store.publish() as draft:
        draft.replace("a", make_ids_df(spark, 3), partition=F.col("id"), keep=["1"])
        assert store.unused_folders() == []
    assert_same_rows(store.read("a"), [(1,), (3,)])
    assert_same_rows(previous_release.read("a"), spark.read.parquet(external_path))
    assert store.unused_folders() == previous_release.paths("a", ["2"])


def test_allocator_only_removes_folders_it_allocated(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(KeyError):
        SubfolderAllocator(Folder(spark, str(tmp_path))).remove("theirs")
    assert (tmp_path / "theirs").exists()


def mock_session_without_shared_folder(master: str) -> Mock:
    session = Mock(conf={})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_local_session_does_not_require_shared_folder(spark):
    session = mock_session_without_shared_folder("local[2]")
    session._jvm, session._jsc = spark._jvm, spark._jsc
    folder = get_shared_folder(session)
    assert Path(folder).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_run_labels_match_between_python_and_spark(spark):
    runs = [at("2025-03-09 02:30"), at("2026-03-05 06:02:41.25")]
    labels_df = make_df(spark, zip(runs), "run timestamp_ntz").select(
        run_label_expr("run")
    )
    assert_same_rows(labels_df, [(run_label(run),) for run in runs])


def test_read_declared_rejects_type_mismatch_and_missing_column(spark, tmp_path):
    path = str(tmp_path / "source")
    make_df(spark, [(1, 2)], "id long, colour long").write.orc(path)
    with pytest.raises(
        SchemaError, match="colour is bigint, not string; column owner is missing"
    ):
        read_declared(spark, path, ITEMS.source, "orc")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
@pytest.mark.parametrize("lacking", ["id", "text", "day", "flag"])
def test_read_declared_rejects_column_missing_from_any_file(
    spark, tmp_path, lacking, file_format
):
    path = str(tmp_path / "a source")
    # Valid files that could be false positives: one all nulls, one all missing-column sentinels.
    sentinel_row = (1 - 2**63, "\U0010fffd", date(9999, 12, 29), True)
    for index, row in enumerate([(None,) * 4, sentinel_row]):
        df = make_df(spark, [row], "id long, text string, day date, flag boolean")
        df.write.save(f"{path}/part={index}", file_format)
    schema = df.withColumn("part", F.lit(0)).schema
    assert read_declared(spark, path, schema, file_format).count() == 2

    for folder in (f"{path}/part=0", f"{path}/part=1"):
        df.drop(lacking).write.save(folder, file_format, "overwrite")
        with pytest.raises(SchemaError, match=f"column {lacking} is missing"):
            read_declared(spark, path, schema, file_format)
        df.write.save(folder, file_format, "overwrite")


def test_patches_are_merged_on_read_until_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("histmart.sources.store.MOST_PATCHES", 2)
    state = dict.fromkeys(range(20), 0)
    with store.publish() as draft:
        draft.replace("a", make_df(spark, state.items(), "id long, value long"))
    base_paths = store.latest().paths("a")
    steps = [
        ({1: 1, 2: None}, 1),
        ({1: 1}, 1),
        ({2: 2, 30: 2}, 2),
        ({1: None}, 1),
        ({1: 4}, 2),
    ]
    for changes, expected_patch_count in [*steps, (dict.fromkeys(range(9), 5), 0)]:
        assert store.latest().paths("a") == base_paths
        state = {
            key: value for key, value in (state | changes).items() if value is not None
        }
        with store.publish() as draft:
            updated_df = make_df(spark, state.items(), draft.schema("a"))
            draft.patch("a", ["id"], draft.read("a"), updated_df)
        assert_same_rows(store.read("a"), list(state.items()))
        assert len(store.latest().patch_paths("a")) == expected_patch_count
        assert set(store.unused_folders()).isdisjoint(store.latest().patch_paths("a"))


def test_ingestion_is_idempotent_and_retains_malformed_records(store, tmp_path):
    inbox = tmp_path / "inbox"
    run = "2025-03-09 02:30:00"
    valid_csv = f'1;;"";{run}\n2; NULL ;"a;""b""\r\n\\";{run}.000250\n'
    # Synthetic schema violations: invalid key, too few fields, too many fields, missing run_ts.
    malformed_csv = f"unknown;red;;{run}\n4;red\n5;red;;{run};extra\n6;red;;\n"
    write_delivery(inbox, "first", HEADER + valid_csv + malformed_csv)
    assert ingest_deliveries(str(inbox), store, ITEMS.archive_schema, "run_ts") == [
        "first"
    ]
    assert ingest_deliveries(str(inbox), store, ITEMS.archive_schema, "run_ts") == []
    write_delivery(inbox, "late", f"{HEADER}7;007;ü;{run}\n")
    assert ingest_deliveries(str(inbox), store, ITEMS.archive_schema, "run_ts") == [
        "late"
    ]

    expected = [
        (1, None, "", at(run)),
        (2, " NULL ", 'a;"b"\r\n\\', at(f"{run}.000250")),
        (7, "007", "ü", at(run)),
    ]
    assert_same_rows(store.read(layout.SNAPSHOTS), expected)
    assert store.latest().partitions(layout.SNAPSHOTS) == {
        run_label(row[-1]) for row in expected
    }
    bad_rows = store.read(layout.BROKEN_RECORDS).collect()
    assert_same_rows([(row.id,) for row in bad_rows], [(None,), (4,), (5,), (6,)])
    assert all(row.source_file.endswith("first/part.csv") for row in bad_rows)
    assert next(row.raw_record for row in bad_rows if row.id is None).startswith(
        "unknown;red"
    )


def test_delivery_with_mismatched_header_is_rejected(store, tmp_path):
    write_delivery(
        tmp_path / "inbox",
        "swapped",
        "id;owner;colour;run_ts\n1;a;b;2025-01-01 06:00:00\n",
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="swapped"):
        ingest_deliveries(
            str(tmp_path / "inbox"), store, ITEMS.archive_schema, "run_ts"
        )
    assert store.latest().number == 0


@pytest.fixture
def jvm_in_berlin(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Europe/Berlin"))
    yield
    timezone_cls.setDefault(original_timezone)
