"""Small synthetic test corpora generated from random syllables."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "an en er ing tion th re ou st ly é ö".split()

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """count size copies score label statistics class_id kept rank row node bucket length
    payload content cell direction mass start n_hit sections weight target""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "x",
    "İstanbul ǅ 😀 日本語   it's",
    "a\x00b",
    "é" * 70,
]


def random_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_prose(rng: Random, num_words: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=num_words)
    return "".join(
        word + sep for word, sep in zip(random_words(rng, num_words), separators)
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to two partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` that the DataFrame does not already have."""
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0 and the conflicting columns added."""
    return with_conflicting_columns(
        table(spark, list(enumerate(texts)), "doc_id long, text string")
    )


def read_sample_texts(spark: SparkSession, data_dir: str) -> dict[int, str]:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return dict(docs.select("doc_id", "text").collect())
