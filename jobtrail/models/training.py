"""Shared utilities for model training jobs."""

import math

from pyspark.sql import DataFrame

# Jobs before this timestamp are used for training; jobs at or after it are scored.
CUTOFF = "2025-06-01"

# Each task sends a dense aggregate per iteration, so tasks must be large to amortize the cost.
_ROWS_PER_TASK = 200_000
_MIN_TASKS = 4


def repartition_deterministically(df: DataFrame, row_count: int, key: str) -> DataFrame:
    """Repartition and sort ``row_count`` rows using only their unique ``key``.

    MLlib samples and aggregates per partition, so the same rows would otherwise produce a
    different model whenever the input file layout or row order changes.
    """
    num_partitions = max(math.ceil(row_count / _ROWS_PER_TASK), _MIN_TASKS)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
