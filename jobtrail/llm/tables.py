"""Schema definitions for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.sources.schemas import Table
from jobtrail.sources.tables import check_table, read_table

DOCUMENTS = Table(
    name="documents",
    columns={
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    key=("doc_id",),
    required=("doc_id",),
)

LABELS = Table(
    name="labels",
    columns={"doc_id": "bigint", "quality": "int", "toxic": "int"},
    key=("doc_id",),
    required=("doc_id",),
)

BENCHMARK = Table(
    name="benchmark",
    columns={"item_id": "bigint", "text": "string"},
    key=("item_id", "text"),
    required=(),
)

PAGES = Table(
    name="pages",
    columns={"page_id": "bigint", "url": "string", "html": "string"},
    key=("page_id",),
    required=("page_id",),
)

EMBEDDINGS = Table(
    name="embeddings",
    columns={"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
    key=("vec_id",),
    required=("vec_id",),
)


def load(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Validate that a table in ``folder`` has the declared columns, then read it."""
    check_table(spark, folder, table)
    return read_table(spark, folder, table)
