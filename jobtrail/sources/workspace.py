"""Shared scratch storage that survives executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from jobtrail.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobtrail-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_root(spark)}/jobtrail/{purpose}-{uuid.uuid4().hex}"


def _create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder for intermediate data that is deleted on application exit."""
    folder = Folder(spark, new_workspace_path(spark, purpose))
    folder.create_temporary()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back for reuse by multiple steps.

    This truncates lineage like a checkpoint. It also gives Spark accurate size statistics for
    choosing broadcast joins, and enables column pruning for each reader.
    """
    path = f"{_create_scratch_folder(rows.sparkSession, 'rows')}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints each state of an iterative algorithm as a table in the shared folder.

    Writes alternate between two folders, so a state may depend on the previous one but no earlier.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = _create_scratch_folder(spark, purpose)
        self._saved = 0

    def save(self, state: DataFrame) -> DataFrame:
        """Write the next state and read it back."""
        path = f"{self._folder}/{self._saved % 2}"
        self._saved += 1
        state.write.parquet(path, mode="overwrite")
        return self._spark.read.schema(state.schema).parquet(path)
