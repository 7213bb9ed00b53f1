"""Tests for table storage: file layout, upserts and recovery from interrupted writes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.storage.files import JsonStateStore
from shoptrail.storage.journal import Journal
from shoptrail.storage.scratch import materialize, new_folder, scratch_scope
from shoptrail.storage.table import Table, daily_partitioning
from tests.support import assert_rows_equal, at, list_data_files, create_df

SCHEMA = "id int, time timestamp_ntz, note string"


@pytest.fixture
def table(warehouse):
    return warehouse.table("notes", SCHEMA, daily_partitioning("time"), ["id"])


@pytest.fixture
def notes(spark):
    """Return a factory that builds a DataFrame from (id, day, note) tuples."""
    return lambda *rows: create_df(
        spark, [(row_id, at(24 * day), note) for row_id, day, note in rows], SCHEMA
    )


def test_unwritten_table_is_empty(table):
    assert table.read().columns == ["id", "time", "note"]
    assert table.read().isEmpty()


def test_files_are_partitioned_and_sorted(table, notes):
    table.append(notes(*((key * 7 % 20, key % 2, "") for key in range(20))))
    assert {file.parent.name for file in list_data_files(table)} == {
        "day=2025-03-30",
        "day=2025-03-31",
    }
    for file in list_data_files(table):
        ids = pq.read_table(file)["id"].to_pylist()
        assert ids == sorted(ids)


def test_scan_lists_only_requested_partitions(table, notes):
    table.append(notes((1, 0, ""), (2, 1, "")))
    pruned_df = table.scan(["2025-03-31", "2030-01-01"])
    assert len(pruned_df.inputFiles()) == 1
    assert_rows_equal(pruned_df.select("id", "day"), [(2, at(24).date())])
    assert table.scan([]).isEmpty()


def test_overwrite_also_replaces_partitions_without_new_rows(table, notes):
    table.overwrite(notes((1, 0, "old")))
    table.overwrite(notes((2, 1, "new")))
    assert_rows_equal(table.read(), notes((2, 1, "new")))
    table.overwrite(notes())
    assert table.read().isEmpty()


def test_append_duplicates_rows_unless_load_id_is_reused(table, notes):
    table.append(notes((1, 0, "a")))
    table.append(notes((1, 0, "a")), "load")
    table.append(notes((1, 0, "a"), (2, 1, "b")), "load")
    assert_rows_equal(table.read(), notes((1, 0, "a"), (1, 0, "a"), (2, 1, "b")))


def test_upsert_rewrites_only_affected_partitions(table, notes):
    table.overwrite(
        notes((1, 0, "kept"), (2, 0, "old"), (2, 0, "older"), (3, 1, "apart"))
    )
    files_before = list_data_files(table)
    table.upsert(notes((2, 0, "new"), (4, 2, "added")), ["id"])
    expected = notes((1, 0, "kept"), (2, 0, "new"), (3, 1, "apart"), (4, 2, "added"))
    assert_rows_equal(table.read(), expected)
    assert {file.parent.name for file in files_before & list_data_files(table)} == {
        "day=2025-03-31"
    }


def test_upsert_moves_key_across_partitions(table, notes):
    table.overwrite(notes((1, 0, "old")))
    table.upsert(notes((1, 1, "moved")), ["id"])
    assert_rows_equal(table.read(), notes((1, 1, "moved")))


def test_interrupted_rewrite_is_recovered_from_journal(table, notes, monkeypatch):
    table.overwrite(notes((1, 0, "kept"), (2, 0, "old")))

    def fail_mid_rewrite(self, *_):
        self.clear_partition("2025-03-30")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_writer", fail_mid_rewrite)
        table.upsert(notes((2, 0, "new")), ["id"], "load")

    assert table.has_applied("load")
    assert not table.has_applied("another load")
    assert_rows_equal(table.read(), notes((1, 0, "kept"), (2, 0, "new")))


def test_rewrite_interrupted_during_staging_has_no_effect(table, notes, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "announce", raise_interrupted)
        table.upsert(notes((1, 0, "lost")), ["id"], "load")

    assert not table.has_applied("load")
    assert table.read().isEmpty()
    table.upsert(notes((1, 0, "again")), ["id"], "load")
    assert_rows_equal(table.read(), notes((1, 0, "again")))


def test_journal_size_stays_bounded_across_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shoptrail.storage.journal.REMEMBERED_LOADS", 3)
    journal = Journal(spark, str(tmp_path / "table"))
    assert all(journal.begin_append(f"load{i}") for i in range(20))
    assert not journal.begin_append("load18")
    assert [file.stat().st_size < 60 for file in Path(journal.path).glob("*.json")] == [
        True
    ] * 2


def test_truncated_state_file_falls_back_to_previous_version(spark, tmp_path):
    state_store = JsonStateStore(spark, str(tmp_path), "state")
    state_store.write({"step": 1})
    state_store.write({"step": 2})
    latest_file = tmp_path / "state-even.json"
    latest_file.write_bytes(latest_file.read_bytes()[:5])
    assert state_store.read() == {"step": 1}
    state_store.write({"step": 3})
    assert state_store.read() == {"step": 3}


def test_append_does_not_commit_files_from_killed_job(table, notes):
    table.append(notes((1, 0, "first")))
    (data_file,) = list_data_files(table)
    # Completed task output is staged in this directory until the job commits.
    stale_task_dir = Path(
        table.path, "_temporary/0/task_0_0000_m_000000", data_file.parent.name
    )
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "stale.parquet").write_bytes(data_file.read_bytes())

    table.append(notes((2, 0, "second")))
    assert_rows_equal(table.read(), notes((1, 0, "first"), (2, 0, "second")))


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_folder(spark, "label")).parent == checkpoint_dir
    assert all(
        str(checkpoint_dir) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        materialize(spark.range(3))
        scope_dir = Path(new_folder(spark, "label")).parent
        assert any(scope_dir.iterdir())
    assert not scope_dir.exists()
    assert unscoped_df.count() == 3
