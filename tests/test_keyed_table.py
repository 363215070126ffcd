"""Upserts are applied exactly once and do not read or rewrite unaffected data."""

import pytest

from jobtrail.sources import keyed_table, workspace
from jobtrail.sources.folders import Folder
from jobtrail.sources.keyed_table import KeyedTable, earliest, read_keyed_table
from tests.comparing import as_tuples, assert_same_rows


def create_keyed_table(spark, path, keys):
    table = KeyedTable(
        Folder(spark, path), "key string, at timestamp, n bigint", keys, "at", "day"
    )
    table.upsert(0, rows(spark, ("a", 1, 1), ("b", 1, 1), ("c", 2, 1), ("d", 3, 1)))
    return table


@pytest.fixture
def table(spark, tmp_path):
    return create_keyed_table(spark, tmp_path / "table", ["key"])


def rows(spark, *values):
    df = spark.sql(f"VALUES {', '.join(map(str, values))} AS t (key, day, n)")
    return df.selectExpr(
        "key", "timestamp_seconds(day * 86400) AS at", "bigint(n) AS n"
    )


def content(table):
    return as_tuples(table.read().select("key", "n"))


def add_up(both):
    return both.groupBy("key", "at").sum("n").toDF("key", "at", "n")


def test_upsert_updates_moves_inserts_and_deletes_rows(spark, table):
    table.upsert(
        1, rows(spark, ("a", 1, 5), ("c", 9, 6), ("d", 3, 0), ("e", 1, 7)), keep="n > 0"
    )
    assert content(table) == [("a", 5), ("b", 1), ("c", 6), ("e", 7)]
    assert_same_rows(read_keyed_table(spark, table.folder.path), table.read())


def test_incremental_update_does_not_read_or_rewrite_old_partitions(spark, tmp_path):
    table = create_keyed_table(spark, tmp_path, ["key", "at"])
    snapshot = {file: file.read_bytes() for file in tmp_path.glob("*/*/*.parquet")}
    old_partition_files = [
        file for file in snapshot if file.parent.name != "period=1970-01-04"
    ]
    for file in old_partition_files:
        file.write_bytes(b"made unreadable for the test")
    late_df = rows(spark, ("d", 3, 10))
    table.merge(1, late_df, ["key"], add_up, since=earliest(late_df, "at"))
    table.upsert(2, rows(spark, ("a", 1, 5)))
    for file in old_partition_files:
        file.write_bytes(snapshot[file])

    new_files = set(tmp_path.glob("*/*/*.parquet")) - set(snapshot)
    assert spark.read.parquet(*map(str, new_files)).count() == 2
    assert content(table) == [("a", 5), ("b", 1), ("c", 1), ("d", 11)]


def test_merge_is_idempotent_per_epoch(spark, table):
    for epoch in (1, 1, 2, 2):
        table.merge(epoch, rows(spark, ("a", 1, 10)), ["key"], add_up)
    assert content(table) == [("a", 21), ("b", 1), ("c", 1), ("d", 1)]


def test_uncommitted_epoch_is_invisible_and_rewritten_on_retry(
    spark, table, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "touch", lambda _: 1 / 0)
        table.merge(1, rows(spark, ("a", 1, 10)), ["key"], add_up)
    for file in tmp_path.glob("table/run=1/*/*.parquet"):
        file.write_bytes(b"")
    assert content(table)[0] == ("a", 1)
    table.merge(1, rows(spark, ("a", 1, 10)), ["key"], add_up)
    assert content(table) == [("a", 11), ("b", 1), ("c", 1), ("d", 1)]


def test_compaction_limits_runs_and_leaves_no_scratch_files(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_FAN_IN", 3)
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path / "scratch"))
    for epoch in range(1, 21):
        table.replace(
            epoch, rows(spark, ("a", 1, epoch), ("b", 1, 1), (f"passing {epoch}", 1, 0))
        )
    assert content(table) == [("a", 20), ("b", 1), ("passing 20", 0)]
    assert len(list(tmp_path.glob("table/run=*"))) == 6
    assert not (tmp_path / "scratch").exists()
    # The latest run compacts three epochs and omits keys both inserted and deleted within them.
    latest_run_df = spark.read.parquet(str(tmp_path / "table" / "run=3"))
    assert as_tuples(latest_run_df.select("key")) == [
        ("a",),
        ("passing 17",),
        ("passing 20",),
    ]


def test_restarting_at_epoch_zero_discards_previous_epochs(spark, table):
    table.upsert(1, rows(spark, ("a", 1, 5)))
    table.upsert(0, rows(spark, ("x", 1, 1)))
    table.upsert(1, rows(spark, ("y", 1, 2)))
    assert content(table) == [("x", 1), ("y", 2)]
