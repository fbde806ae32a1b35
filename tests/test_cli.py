"""End-to-end tests for the command-line interface."""

import pytest

from histmart import TableStore
from histmart.cli import COMMANDS, main
from histmart.plans.layout import CHANGE_FEED, CUSTOMERS, FACT, HISTORY
from tests import by_hand
from tests.comparison import assert_same_rows, data_folder
from tests.samples import ITEMS, at, make_df, item_version


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, spec: str = "ITEM_MART") -> int:
        args = [arg.replace("~", str(tmp_path)) for arg in command.split()]
        return main(["--spec", f"tests.samples:{spec}", *args])

    return run_command


def test_attach_run_and_roll_back_existing_history(spark, run, tmp_path, capsys):
    stored = [item_version(1, "red", at("2025-01-06 06:00"))]
    make_df(spark, stored, ITEMS.history_schema).write.parquet(str(tmp_path / "export"))
    make_df(spark, [(1, "blue", None)], ITEMS.source).write.parquet(
        str(tmp_path / "today")
    )
    history_store = TableStore(spark, str(tmp_path / "h"))
    target_args = "--history ~/h --run-time 2025-01-07"

    assert run("attach --source ~/export --store ~/h --table history", "ITEMS") == 0
    assert run(f"history-run --source ~/today {target_args}", "ITEMS") == 0
    release = history_store.latest()
    assert release.read(HISTORY).count() == 2
    assert run(f"mart-refresh --mart ~/m {target_args}", "ITEMS") == 1
    assert run(f"history-rollback {target_args}", "ITEMS") == 0
    assert_same_rows(history_store.read(HISTORY), stored)

    assert run("unused-folders --store ~/h") == 0
    unused_folders = tuple(capsys.readouterr().out.split())
    assert set(unused_folders) == {
        str(path) for path in tmp_path.glob(f"h/*/{release.number:08d}-*")
    }
    assert all(
        path.startswith(unused_folders)
        for table in release.tables
        for path in release.paths(table)
    )


@pytest.mark.parametrize(
    "lines",
    [
        ["history-backlog --source ~/all"],
        ["history-stream --source ~/all"],
        ["history-backfill --source ~/punctual", "history-restate --source ~/all"],
    ],
    ids=["backlog", "stream", "restated"],
)
def test_all_load_modes_produce_same_history(spark, run, tmp_path, lines):
    monday = at("2025-01-06 06:00")
    tuesday = at("2025-01-07 06:00")
    rows = [(1, "red", None, monday, monday), (1, "blue", None, tuesday, tuesday)]
    late_row = (2, "red", None, monday, tuesday)
    schema = f"{ITEMS.archive_schema.toDDL()}, landed_at timestamp_ntz"
    make_df(spark, rows, schema).write.parquet(str(tmp_path / "punctual"))
    make_df(spark, [*rows, late_row], schema).write.parquet(str(tmp_path / "all"))
    assert [run(f"{command} --history ~/h") for command in lines] == [0] * len(lines)
    expected = by_hand.expected_history_after_runs(
        {monday: [rows[0][:3], late_row[:3]], tuesday: [rows[1][:3]]}
    )
    assert_same_rows(TableStore(spark, str(tmp_path / "h")).read(HISTORY), expected)


def test_warehouse_pipeline_end_to_end(spark, run, tmp_path):
    monday = at("2025-01-06")
    tuesday = at("2025-01-07")
    rows = [
        (1, "red", "ann", monday),
        (2, "red", "bob", monday),
        (1, "blue", "cyd", tuesday),
    ]
    make_df(spark, rows, ITEMS.archive_schema).write.parquet(str(tmp_path / "all"))
    store_args = "--history ~/h --mart ~/m"
    for command in (
        "history-load --source ~/all --history ~/h --run-time 2025-01-06",
        f"mart-load {store_args}",
        "history-run --source ~/all --history ~/h --run-time 2025-01-07",
        f"mart-refresh {store_args} --run-time 2025-01-07",
        f"mart-refresh {store_args} --run-time 2025-01-07",
        f"mart-resolve-keys {store_args}",
        "history-repair --history ~/h",
        f"mart-catch-up {store_args} --run-time 2026-06-01",
        f"mart-purge-customers {store_args} --run-time 2026-06-01",
        "change-feed --source ~/all --store ~/feed",
    ):
        assert run(command) == 0, command
    mart_store, feed_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("m", "feed")
    )
    assert_same_rows(
        mart_store.read(FACT).select("id", "colour_id", "valid_from"), [(1, 2, tuesday)]
    )
    assert_same_rows(mart_store.read(CUSTOMERS), [(1, "cyd")])
    expected_changes = [
        (tuesday, 1, "update", "colour,owner"),
        (tuesday, 2, "delete", None),
    ]
    assert_same_rows(feed_store.read(CHANGE_FEED), expected_changes)


def test_missing_column_in_one_source_file_publishes_nothing(
    spark, run, tmp_path, capsys
):
    df = make_df(spark, [(1, "red", "ann", at("2025-01-06"))], ITEMS.archive_schema)
    for part_df in (df, df.drop("owner"), df):
        part_df.write.parquet(str(tmp_path / "all"), mode="append")
    assert run("history-backfill --source ~/all --history ~/h") == 1
    assert "column owner is missing" in capsys.readouterr().err
    assert not (tmp_path / "h").exists()


def test_lists_and_runs_builtin_queries(spark, run, tmp_path, capsys):
    assert run("queries") == 0
    assert "daily_stock: The number of entities" in capsys.readouterr().out
    assert (
        run(
            f"query --name daily_stock --source {data_folder('sf0.001')} --output ~/stock"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "stock")).count() == 426


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert f"usage: histmart {name}" in capsys.readouterr().out
