"""Job output tables and snapshots."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from jobtrail.sources.folders import Folder
from jobtrail.sources.workspace import new_workspace_path

T = TypeVar("T")

_COMPLETE_MARKER = "_COMPLETE"


class Outputs:
    """The output folder of one job, with a subfolder per table.

    Each write overwrites only its own table, so writes are idempotent and an interrupted job can
    be rerun safely.
    """

    def __init__(self, root: Folder):
        self.root = root
        self.spark = root.spark

    @classmethod
    def of(
        cls, spark: SparkSession, job_name: str, input_dir: str, output_dir: str | None
    ) -> "Outputs":
        """The outputs in ``output_dir``, or else in a new folder under ``spark.checkpoint.dir``."""
        if output_dir is None:
            return cls(Folder(spark, new_workspace_path(spark, job_name)))
        root = Folder(spark, output_dir)
        if root.holds(Folder(spark, input_dir)):
            raise ValueError(
                f"the output folder {output_dir} must not hold the input {input_dir}"
            )
        return cls(root)

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a Parquet table, or return an empty DataFrame if it does not exist."""
        folder = self.root / name
        if not folder.exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder.path)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        path = (self.root / name).path
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def tables(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently and read them back."""
        writes = (partial(self.table, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def json_lines(self, name: str, df: DataFrame, schema: str) -> DataFrame:
        """Overwrite a folder of UTF-8 JSON Lines and read it back with ``schema``."""
        path = (self.root / name).path
        df.write.json(path, mode="overwrite", encoding="UTF-8", ignoreNullFields=True)
        return self.spark.read.json(path, schema=schema, mode="FAILFAST")

    @contextmanager
    def snapshot(self) -> Iterator["Outputs"]:
        """Commit a set of tables atomically as the next ``snapshot-NNNNNN``.

        A marker is added once all tables are written, and :func:`find_latest_snapshot` skips
        snapshots without one. Unlike a rename, this is also atomic on an object store. Earlier
        snapshots are left unchanged.
        """
        folder = (
            self.root / f"snapshot-{max(_list_snapshots(self.root), default=0) + 1:06d}"
        )
        yield Outputs(folder)
        (folder / _COMPLETE_MARKER).touch()


def _list_snapshots(root: Folder) -> dict[int, Folder]:
    matches = filter(
        None, (re.fullmatch(r"snapshot-(\d+)", name) for name in root.names())
    )
    return {int(match[1]): root / match[0] for match in matches}


def find_latest_snapshot(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the latest complete snapshot in a job's output folder."""
    snapshots = _list_snapshots(Folder(spark, output_dir))
    for snapshot_id in sorted(snapshots, reverse=True):
        if (snapshots[snapshot_id] / _COMPLETE_MARKER).exists():
            return snapshots[snapshot_id].path
    raise FileNotFoundError(f"{output_dir} holds no complete snapshot")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not idle the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
