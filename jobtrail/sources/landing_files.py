"""Reader for landing lines delivered as raw files rather than a table."""

from pyspark.sql import DataFrame, SparkSession


def read_line_files(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Read the JSON Lines files in ``lines_dir/<feed>/`` as unparsed text, one row per line.

    Returns ``feed``, ``line``, ``received_at`` (the file's modification time) and two ordering
    columns: ``split``, which identifies the file split, and ``position`` within that split.
    """
    return spark.read.text(
        f"{str(lines_dir).rstrip('/')}/*/*", lineSep="\n"
    ).selectExpr(
        "split_part(_metadata.file_path, '/', -2) AS feed",
        "_metadata.file_modification_time AS received_at",
        "value AS line",
        "struct(received_at, _metadata.file_path, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS position",
    )
