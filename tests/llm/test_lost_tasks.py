"""Test that tasks writing their own files can fail and be retried without affecting the output."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from jobtrail.llm import token_shards, warc
from jobtrail.llm.files import create_file
from tests.comparing import as_tuples
from tests.llm.corpus import random_prose, table


def write_and_read(spark: SparkSession, folder: Path) -> dict[str, list[tuple]]:
    rng = Random(0)
    rows = list(enumerate([random_prose(rng, 60) for _ in range(30)] * 2))
    docs = table(spark, rows, "doc_id long, text string").repartition(2)
    shards = token_shards.write_token_shards(
        docs, f"{folder}/shards", 2, shard_tokens=500
    )
    pages = docs.selectExpr("doc_id AS page_id", "string(NULL) AS url", "text AS html")
    warc.write_warc(pages, f"{folder}/archives")
    records = warc.read_warc(spark, f"{folder}/archives")
    return {
        "shards": as_tuples(shards.documents(packed=True)),
        "archives": as_tuples(records.select("record_id", "refers_to", "payload")),
    }


def with_and_without_losses(folder: Path) -> tuple[dict, dict]:
    """Return baseline and retried outputs. Needs its own process: the shared session has no task retries."""

    @contextmanager
    def create_file_with_crashes(uri: str):
        """Kill the worker mid-write on the first attempt and just after finishing a file on the second."""
        attempt = TaskContext.get().attemptNumber()
        with create_file(uri) as stream:
            yield stream
            if attempt == 0:
                os._exit(1)
        if attempt == 1:
            os._exit(1)

    spark = (
        SparkSession.builder.master("local[2, 3]")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.checkpoint.dir", f"{folder}/scratch")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with spark:
        spark.sparkContext.setLogLevel("OFF")
        baseline = write_and_read(spark, folder / "calm")
        token_shards.create_file = warc.create_file = create_file_with_crashes
        return baseline, write_and_read(spark, folder / "troubled")


@pytest.fixture(scope="module")
def runs(tmp_path_factory) -> tuple[Path, dict, dict]:
    folder = tmp_path_factory.mktemp("losses")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return folder, *pool.submit(with_and_without_losses, folder).result()


@pytest.mark.parametrize("output", ["shards", "archives"])
def test_task_retries_do_not_drop_or_duplicate_records(runs, output):
    folder, baseline, retried = runs
    partial_files = list((folder / "troubled" / output).glob(".*"))
    assert partial_files and len(baseline[output]) == 60
    assert retried[output] == baseline[output]
