from datetime import datetime, timedelta
from pathlib import Path

import pytest

from driftloom.sources.folders import ManagedFolder
from driftloom.sources.outputs import publish_version, write_output
from driftloom.sources.stores import (
    KeyedTable,
    StoredTable,
    partition_by_day,
    partition_by_hash,
)
from tests.helpers import assert_rows

CALL_SCHEMA = "id bigint, ts timestamp_ntz"


def call(number):
    return number, datetime(2024, 1, 1) + timedelta(hours=6 * number)


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def crash(*_):
        raise OSError("made-up crash")

    def open_store():
        return StoredTable(spark, str(tmp_path), "id bigint")

    assert open_store().read().isEmpty()
    open_store().append(spark.range(1), batch=0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(ManagedFolder, "reveal", crash)
        open_store().append(spark.range(5, 9), batch=1)
    assert_rows(open_store().read(), [(0,)])

    open_store().append(spark.range(1, 2), batch=1)
    open_store().append(spark.range(7, 8), batch=1)
    assert_rows(open_store().read(), [(0,), (1,)])
    assert_rows(
        spark.read.parquet(*open_store().unreferenced()), [(5,), (6,), (7,), (8,)]
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first, second = (StoredTable(spark, str(tmp_path), "id bigint") for _ in range(2))
    second.read()
    first.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second.append(spark.range(1))


def test_late_row_lookup_prunes_unrelated_partitions(spark, table, tmp_path):
    store = StoredTable(
        spark, str(tmp_path), CALL_SCHEMA, partition_by_day("ts"), sort_by="id"
    )
    store.append(table(CALL_SCHEMA, map(call, range(80))))
    pruned_df = store.around(
        table(CALL_SCHEMA, [call(1), call(78), call(79), call(80)])
    )
    assert len(pruned_df.inputFiles()) == 2
    assert len(store.read().inputFiles()) == 20
    assert_rows(pruned_df, [call(1), call(78), call(79)])


def test_compaction_limits_file_count_across_batches(spark, tmp_path):
    store = StoredTable(spark, str(tmp_path), "id bigint", "id % 2", fan_in=3)
    max_files = 0
    for batch_id in range(28):
        store.append(spark.range(2 * batch_id, 2 * batch_id + 2), batch_id)
        max_files = max(max_files, len(list(tmp_path.rglob("*.parquet"))))
    assert max_files <= 14
    assert len(list(tmp_path.rglob("*.parquet"))) == 4
    assert len(list(tmp_path.glob("manifests/*.json"))) == 2
    reopened = StoredTable(spark, str(tmp_path), "id bigint", layout="id % 5")
    assert_rows(reopened.read(), [(row_id,) for row_id in range(56)])
    assert_rows(
        reopened.around(spark.range(3, 4)), [(row_id,) for row_id in range(1, 56, 2)]
    )


def test_previous_run_files_are_listed_as_unreferenced_but_not_deleted(spark, tmp_path):
    StoredTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    [old_file] = tmp_path.rglob("*.parquet")
    reopened = StoredTable(spark, str(tmp_path), "id bigint")
    for size in range(2, 6):
        reopened.replace(spark.range(size))
    assert reopened.read().count() == 5
    assert old_file.exists() and old_file.parent in map(Path, reopened.unreferenced())


@pytest.mark.parametrize("fan_in", [2, 8])
def test_upsert_keeps_highest_version_regardless_of_arrival_order(
    spark, table, tmp_path, fan_in
):
    schema = "k string, version int, x int"
    layout = partition_by_hash(spark, "k")
    store_options = {"layout": layout, "fan_in": fan_in}
    store = KeyedTable(
        spark, str(tmp_path), schema, ["k"], ["version"], **store_options
    )
    new_rows = [("a", 2, None), (None, 1, 5)]
    old_rows = [("a", 1, 7), ("b", 1, 8)]
    for batch in (
        new_rows,
        old_rows,
        old_rows,
        [(None, 3, 6)],
        old_rows,
        new_rows,
        old_rows,
    ):
        store.merge(table(schema, batch))
        assert_rows(store.read().filter("k = 'a'"), [("a", 2, None)])
    assert_rows(store.read(), [("a", 2, None), ("b", 1, 8), (None, 3, 6)])
    assert_rows(store.rows_for(table("k string", ["b", "z"])), [("b", 1, 8)])


def test_new_version_is_published_only_when_data_changes(spark, table, tmp_path):
    for rows in ([(1, None)], [(1, None)], [(None, 1)]):
        assert_rows(publish_version(str(tmp_path), table("a int, b int", rows)), rows)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_earlier", "version=2"]
    assert_rows(spark.read.parquet(str(tmp_path)), [(None, 1, 2)])
    [archived_dir] = tmp_path.glob("_earlier/*/version=1")
    assert_rows(spark.read.parquet(str(archived_dir)), [(1, None)])


def test_overwrite_archives_entire_previous_output_directory(spark, table, tmp_path):
    original_df = write_output(str(tmp_path), "report", table("a int", [1]))
    (tmp_path / "report" / "_remarks.txt").write_text("checked")
    assert_rows(
        write_output(str(tmp_path), "report", original_df.selectExpr("a + 1 AS a")),
        [(2,)],
    )
    [archived_dir] = tmp_path.glob("_earlier/*/report")
    assert_rows(spark.read.parquet(str(archived_dir)), [(1,)])
    assert (archived_dir / "_remarks.txt").read_text() == "checked"


def test_failed_write_preserves_previous_output(spark, table, tmp_path):
    write_output(str(tmp_path), "report", table("a int", [1]))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_output(
            str(tmp_path), "report", spark.range(1).selectExpr("1 div id AS a")
        )
    assert_rows(spark.read.parquet(f"{tmp_path}/report"), [(1,)])
