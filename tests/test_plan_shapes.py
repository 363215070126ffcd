"""Tests for physical plan properties that determine scalability on large inputs."""

import json
import re

import pytest
from pyspark.sql import DataFrameWriter

from jobtrail.catalog import JOBS
from jobtrail.operators import joins, landing, logs, statuses
from jobtrail.operators.joins import skew_join, tiled_join
from jobtrail.operators.ordered import SLICE_ROWS_SETTING, OrderedGroups, total
from jobtrail.sources.outputs import find_latest_snapshot
from tests.building import (
    at,
    make_command,
    make_page,
    polls,
    make_response,
    write_tables,
)
from tests.comparing import assert_same_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_partition_fraction(df) -> float:
    partition_ids = (
        df.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas().task
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def folder(sample_tables, configure):
    configure(
        {
            "spark.sql.debug.maxToStringFields": 1000,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    return str(sample_tables / "sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "parse_submissions",
        "classify_submissions",
        "explode_dependencies",
        "effective_conf",
        "requested_resources",
        "decode_statuses",
    ],
)
def test_row_wise_reports_avoid_shuffles_and_python_udfs(spark, folder, name):
    plan = get_executed_plan(JOBS[name](spark, folder))
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "latest_status",
        "job_outcomes",
        "state_transitions",
        "server_instance_health",
        "peak_concurrency",
        "assemble_logs",
        "parse_log_events",
        "search_logs",
        "log_fetch_audit",
        "log_refetch_plan",
    ],
)
def test_bodies_are_scanned_and_decoded_once(spark, folder, tiny_slices, name):
    plan = get_executed_plan(JOBS[name](spark, folder))
    assert plan.count("FileScan") == 1
    assert plan.count("from_json") == 1


def test_error_streaks_prunes_body_column(spark, folder):
    assert "body" not in get_executed_plan(JOBS["error_streaks"](spark, folder))


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


def test_submit_and_follow_scans_each_table_once(spark, folder, written_plans):
    JOBS["submit_and_follow"](spark, folder)
    for table in ("commands", "command_responses", "status_polls", "log_pages"):
        assert "".join(written_plans).count(f"{folder}/{table}.parquet") == 1


def test_kill_requests_prune_body_and_lookups_filter_before_decoding(
    spark, folder, written_plans
):
    JOBS["kill_requests"](spark, folder)
    assert "body" not in "".join(written_plans)
    JOBS["status_lookups"](spark, folder)
    (lookup_plan,) = (plan for plan in written_plans if "from_json" in plan)
    assert (
        lookup_plan.index("from_json")
        < lookup_plan.index("LeftSemi")
        < lookup_plan.index("command_responses")
    )


@pytest.mark.parametrize("name", ["parse_log_events", "search_logs"])
def test_log_text_reports_prune_observed_at_column(spark, folder, name):
    assert "observed_at" not in get_executed_plan(JOBS[name](spark, folder))


def test_log_term_index_shuffles_only_by_block_and_line(spark, folder, written_plans):
    JOBS["log_term_index"](spark, folder)
    (term_count_plan,) = (plan for plan in written_plans if "from_json" in plan)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+, (\w+)#", term_count_plan
    )
    assert shuffle_keys == [("batch_id", "block"), ("batch_id", "line_no")]


def test_batch_id_filter_is_pushed_down_to_scan(spark, folder):
    filtered_df = JOBS["job_outcomes"](spark, folder).where("batch_id > '5'")
    assert "GreaterThan(batch_id,5)" in get_executed_plan(filtered_df)


def test_ordered_scan_spreads_hot_key_across_partitions(spark, configure):
    configure(NO_BROADCAST | NO_COALESCING | {SLICE_ROWS_SETTING: 100})
    df = spark.range(20_000).selectExpr("'hot' AS key", "id")
    assert (
        largest_partition_fraction(
            OrderedGroups.by_number(df, ["key"], "id").scan(n=total("1"))
        )
        < 0.25
    )


def test_ordered_scan_spreads_identical_timestamps_across_partitions(spark, configure):
    configure(
        NO_BROADCAST
        | NO_COALESCING
        | {SLICE_ROWS_SETTING: 100, "spark.sql.shuffle.partitions": 32}
    )
    df = spark.range(20_000).selectExpr(
        "'hot' AS key", "timestamp_seconds(0) AS at", "id"
    )
    running_count_df = OrderedGroups.by_sorting(df, ["key"], "at", "id").scan(
        n=total("1")
    )
    assert running_count_df.columns == ["key", "at", "id", "n"]
    assert running_count_df.where("n = id").count() == 20_000
    assert largest_partition_fraction(running_count_df) < 0.25


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    configure(
        NO_BROADCAST
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "IF(id % 50 > 0, 0, id) AS key", "id"
    )
    joined_df = skew_join(df, df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(joined_df.groupBy("key").max("id", "count"))


def test_tiled_join_returns_all_pairs_spread_across_partitions(spark, configure):
    configure(NO_BROADCAST | NO_COALESCING)
    left_df = spark.range(50).selectExpr("'hot' AS key", "id AS a")
    right_df = spark.range(600).selectExpr("'hot' AS key", "id AS b")
    pairs_df = tiled_join(left_df, right_df, "key", tile_rows=5)
    assert pairs_df.count() == pairs_df.distinct().count() == 50 * 600
    assert largest_partition_fraction(pairs_df) < 0.25


@pytest.fixture
def long_job_dir(tmp_path, configure) -> str:
    """Write input tables for one long-running failed job with a kill request and a late poll."""
    configure(NO_BROADCAST | NO_COALESCING | {SLICE_ROWS_SETTING: 10})
    late_poll = json.dumps(
        {"batch_id": "long", "seq": 1, "observed_at": at(2).isoformat()}
    )
    return write_tables(
        tmp_path / "in",
        commands=[make_command(1, "--kill long")],
        command_responses=[make_response(1)],
        status_polls=polls("long", "RUNNING " * 1999 + "ERROR"),
        log_pages=[make_page("long", i, i, ["line"]) for i in range(2000)],
        landing_lines=[(1, "status_polls", at(0), late_poll)],
    )


@pytest.mark.parametrize(
    ("name", "module", "next_step"),
    [
        ("refresh_job_outcomes", landing, "merge_records"),
        ("kill_latency", statuses, "decode_polls"),
        ("failed_job_log_tails", logs, "log_lines"),
    ],
)
def test_selected_records_of_long_job_are_spread_across_partitions(
    spark, long_job_dir, monkeypatch, name, module, next_step
):
    captured_dfs = []
    original_step = getattr(module, next_step)

    def step_spy(df, *args):
        captured_dfs.append(df)
        return original_step(df, *args)

    monkeypatch.setattr(module, next_step, step_spy)
    JOBS[name](spark, long_job_dir)
    (df,) = captured_dfs
    assert df.count() == 2000
    assert largest_partition_fraction(df) < 0.25


@pytest.mark.parametrize(
    ("cutoff", "part"), [("2025-01-01", "kept"), ("2026-01-01", "archive")]
)
def test_expiry_spreads_long_job_across_output_files(
    spark, long_job_dir, tmp_path, cutoff, part
):
    output_dir = str(tmp_path / "out")
    JOBS["expire_job_records"](spark, long_job_dir, output_dir, cutoff)
    for table in ("status_polls", "log_pages"):
        df = spark.read.parquet(
            f"{find_latest_snapshot(spark, output_dir)}/{part}/{table}.parquet"
        )
        rows_per_file = [
            row["count"] for row in df.groupBy("_metadata.file_name").count().collect()
        ]
        assert sum(rows_per_file) == 2000
        assert max(rows_per_file) < 500


@pytest.mark.parametrize("fingerprints", [1, 1000])
def test_skew_semi_and_anti_joins_handle_nulls_duplicates_and_hash_collisions(
    spark, tiny_slices, monkeypatch, fingerprints
):
    monkeypatch.setattr(joins, "_FINGERPRINTS", fingerprints)
    rows = [(key, n) for key in ("a", "b", None) for n in (None, -4, 0, 1, 1, 7)]
    df = spark.createDataFrame(rows, "key string, n bigint")
    keys_df = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "key string")
    assert_same_rows(
        joins.skew_semi_join(df, keys_df, "key", along="n"), df.where("NOT key <=> 'b'")
    )
    assert_same_rows(
        joins.skew_anti_join(df, keys_df, "key", along="n"), df.where("key = 'b'")
    )
