"""Batch and streaming readers for the input tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from jobtrail.sources.schemas import Table


class SchemaMismatch(ValueError):
    """A declared column is missing from a stored table or has a different type."""


def check_table(spark: SparkSession, input_dir: str, table: Table) -> None:
    """Raise :class:`SchemaMismatch` if a declared column is missing or has the wrong type.

    Spark would read a missing column as nulls, and fail on a mistyped one only at task execution.
    Timestamps stored without a time zone are accepted and read as UTC.
    """
    path = table.path(input_dir)
    actual_types = {
        name: dtype.removesuffix("_ntz")
        for name, dtype in spark.read.parquet(path).dtypes
    }
    mismatches = [
        (
            f"column {name} is {actual_types[name]}, expected {dtype}"
            if name in actual_types
            else f"column {name} ({dtype}) is missing"
        )
        for name, dtype in table.columns.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatch(f"table {table.name} at {path}: {'; '.join(mismatches)}")


def read_table(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.ddl).parquet(table.path(input_dir))


def stream_table(
    spark: SparkSession, input_dir: str, table: Table, **options: str | int
) -> DataFrame:
    """Read a table's files as a stream, with its declared schema and file source ``options``."""
    try:
        check_table(spark, input_dir, table)
    except AnalysisException as error:
        has_no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not has_no_files_yet:
            raise
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    pattern = table.path(input_dir).removesuffix("parquet") + "{parquet}"
    return spark.readStream.schema(table.ddl).options(**options).parquet(pattern)
