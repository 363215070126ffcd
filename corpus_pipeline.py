"""Turn raw documents into token shards: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the previous stage's output and the directory containing the other input tables.
"""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.llm import decontamination, mixing, near_duplicates, quality, queries
from jobtrail.llm.files import require_empty_folder
from jobtrail.llm.tables import BENCHMARK, DOCUMENTS, load
from jobtrail.sources.outputs import Outputs


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents and drop the documents it rejects.

    Texts that are null or have no words are dropped. Duplicate rows are kept or dropped together.
    If there are no labels, all other rows are kept.
    """
    statistics = quality.document_statistics(docs)
    model = quality.fit_quality_model(
        statistics, queries.training_labels(spark, sf_dir)
    )
    return quality.drop_low_quality(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each cluster.

    Null and empty texts form one cluster. Identical rows are kept once, and rows with a null id
    are dropped.
    """
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or a whole shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, BENCHMARK))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so that each source's share of words matches its weight.

    Upsampled rows keep their ``doc_id``. A null source is treated as its own source, and texts
    with no words are dropped.
    """
    return mixing.apply_mix(docs, queries.plan_standard_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shard_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token shards.

    Shards are written to ``shard_dir``, or to a new shared directory by default. Returns each
    row's ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, read back from the shards. A null
    or empty text is encoded as only the end-of-document token.
    """
    return queries.stored_token_digests(docs, shard_dir)


STAGES = [
    ("quality_filter", keep_good_prose),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each output is written as a Parquet table named after its stage and read back for the next
    stage. Tables are stored in ``output_dir``, or in a new shared directory by default. Shards are
    written to its ``shards`` subdirectory, which must not already contain any. All stages except
    the last preserve every column, and empty input produces empty output.
    """
    outputs = Outputs.of(spark, "corpus", sf_dir, output_dir)
    stage_kwargs = {
        write_tokens: {
            "shard_dir": require_empty_folder(spark, (outputs.root / "shards").path)
        }
    }
    docs = load(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = outputs.table(
            name, stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {}))
        )
    return docs
