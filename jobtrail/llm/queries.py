"""Queries that run each operator with its production settings on a directory of corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from jobtrail.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    quality,
    surrogates,
    token_counts,
    token_shards,
    vector_duplicates,
    warc,
)
from jobtrail.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES, load
from jobtrail.operators.joins import skew_join
from jobtrail.sources.workspace import new_workspace_path, materialize

EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
STANDARD_MIX_CONFIG = mixing.MixConfig(scale=1.0, max_copies=3, last_fraction="nearest")

# Spark redacts config values from logs and listings when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.jobtrail.surrogateSecret"
_PUBLIC_DEMO_KEY = "a public key that is only fit for trials"

_QUALITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 = 2"
_LANGUAGE_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 = 0"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    overlaps = decontamination.find_benchmark_passages(
        load(spark, input_dir, DOCUMENTS), load(spark, input_dir, BENCHMARK)
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def line_token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count tokens per line, tokenizing each full document once."""
    counts = token_counts.count_section_tokens(load(spark, input_dir, DOCUMENTS))
    return counts.drop("name").withColumn("tokens", counts["tokens"].cast("long"))


def duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return near_duplicates.near_duplicate_classes(load(spark, input_dir, DOCUMENTS))


def training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the quality labels, excluding the 25% held out to evaluate the classifier."""
    return load(spark, input_dir, LABELS).filter(f"NOT ({_QUALITY_HOLDOUT_FILTER})")


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's probability of being high quality and flag those that pass."""
    statistics = materialize(
        quality.document_statistics(load(spark, input_dir, DOCUMENTS))
    )
    model = quality.fit_quality_model(statistics, training_labels(spark, input_dir))
    return statistics.withColumn("score", model.score_statistics()).selectExpr(
        "doc_id",
        f"{_QUALITY_HOLDOUT_FILTER} AS held_out",
        "score",
        f"int(score >= {quality.MIN_QUALITY_SCORE}D) AS predicted",
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents.

    ``rejected`` flags predictions whose margin is too small to be reliable.
    """
    docs = load(spark, input_dir, DOCUMENTS)
    dictionaries = language.fit_language_dictionaries(
        docs.filter(f"NOT ({_LANGUAGE_HOLDOUT_FILTER})")
    )
    return language.identify_languages(docs, dictionaries).selectExpr(
        "doc_id",
        f"{_LANGUAGE_HOLDOUT_FILTER} AS held_out",
        "best_guess AS lang_pred",
        "score",
        "margin",
        "lang != best_guess AS rejected",
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return per-page metadata.

    A revisit record takes its payload length and digest from the response it refers to.
    """
    folder = output_dir or new_workspace_path(spark, "warc")
    warc.write_warc(load(spark, input_dir, PAGES), folder)
    records = materialize(
        warc.read_warc(spark, folder).selectExpr(
            f"bigint(headers['{warc.PAGE_ID_HEADER.lower()}']) AS page_id",
            "record_type",
            "nvl(refers_to, record_id) AS response",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS sha1",
        )
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "response", "page_id AS response_page", "payload_bytes", "sha1"
    )
    # Convert the digest in 20-bit chunks: five hex digits map to four Base32 digits.
    chunks = (
        f"lpad(conv(substr(sha1, {pos}, 5), 16, 32), 4, '0')" for pos in range(1, 40, 5)
    )
    translate_args = f"concat({', '.join(chunks)}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', '{_BASE32_DIGITS}'"
    pages = records.select("page_id", "record_type", "response")
    return skew_join(pages, responses.distinct(), "response", how="left").selectExpr(
        "page_id",
        "payload_bytes",
        f"translate({translate_args}) AS payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response_page, NULL) AS refers_to",
    )


def stored_token_digests(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token shards, then read them back and return each document's position and checksum."""
    folder = output_dir or new_workspace_path(docs.sparkSession, "tokens")
    stored_docs = token_shards.write_token_shards(docs, folder, EOS_TOKEN_ID).documents(
        packed=True
    )
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def sharded_tokens(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards; see :func:`stored_token_digests`."""
    return stored_token_digests(load(spark, input_dir, DOCUMENTS), output_dir)


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a corpus-sized data mix, assigning source weights 1, 2 and 3 round-robin."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(docs, SOURCE_WEIGHTS), STANDARD_MIX_CONFIG
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the word count each document contributes to the standard mix and its source's target."""
    return plan_standard_mix(load(spark, input_dir, DOCUMENTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def pseudonymized_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the PII and secrets in every document with surrogates.

    The key is read from ``spark.jobtrail.surrogateSecret``. If it is unset, a public demo key is
    used, which lets anyone verify a guess at an original value.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, _PUBLIC_DEMO_KEY).encode()
    return surrogates.replace_personal_data(
        load(spark, input_dir, DOCUMENTS), key
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(replacements)) AS n_replaced",
        "array_join(sort_array(array_distinct(replacements.kind)), ',') AS kinds",
    )


def embedding_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, with a keep flag."""
    components = vector_duplicates.vector_components(load(spark, input_dir, EMBEDDINGS))
    return components.selectExpr("*", "vec_id = component_id AS kept")
