"""Cluster diagnostic messages into failure categories."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.text import ascii_words, diagnostic_signature
from jobtrail.models.training import repartition_deterministically
from jobtrail.operators.joins import skew_join
from jobtrail.plans.records import Records
from jobtrail.sources.outputs import Outputs
from jobtrail.sources.workspace import materialize

_NUM_FEATURES = 2**12
_FINE_CLUSTERS_PER_CLUSTER = 10
_NUM_TOP_WORDS = 8


def _ward_labels(centroids: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Merge fine clusters down to ``k`` by Ward (minimum variance) linkage and return labels."""
    dot_products = centroids @ centroids.T
    labels = np.arange(len(centroids))
    while len(cluster_ids := np.unique(labels)) > k:
        member_sizes = (labels == cluster_ids[:, None]) * sizes
        cluster_sizes = member_sizes.sum(axis=1)
        weights = member_sizes / cluster_sizes[:, None]
        gram = weights @ dot_products @ weights.T
        sq_distances = np.add.outer(gram.diagonal(), gram.diagonal()) - 2 * gram
        costs = (
            sq_distances
            * np.outer(cluster_sizes, cluster_sizes)
            / np.add.outer(cluster_sizes, cluster_sizes)
        )
        np.fill_diagonal(costs, np.inf)
        i, j = np.unravel_index(costs.round(9).argmin(), costs.shape)
        labels[labels == cluster_ids[j]] = cluster_ids[i]
    return np.searchsorted(cluster_ids, labels)


def _cluster_signatures(signatures: DataFrame, k: int) -> DataFrame:
    """Add ``words`` and ``cluster`` columns to distinct signatures.

    K-means alone performs poorly on short texts, as it rarely moves far from its random
    initialization. It is only used to produce ten fine clusters per requested cluster, whose
    centroids are then merged by Ward linkage.
    """
    tokenized = signatures.selectExpr(
        "*", f"array_distinct({ascii_words('signature')}) AS all_words"
    )
    remover = StopWordsRemover(
        inputCol="all_words", outputCol="words", caseSensitive=True
    )
    signature_words = materialize(remover.transform(tokenized).drop("all_words"))
    count = signature_words.count()
    if min(count, k) < 2:
        return signature_words.selectExpr("*", "0 AS cluster")
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=_NUM_FEATURES, binary=True
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    features_df = normalizer.transform(
        hashing_tf.transform(
            repartition_deterministically(signature_words, count, "signature")
        )
    )
    # The block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=min(count, k * _FINE_CLUSTERS_PER_CLUSTER), seed=1, initSteps=3, solver="row"
    )
    model = kmeans.fit(features_df)
    sizes = np.maximum(model.summary.clusterSizes[: len(model.clusterCenters())], 1)
    labels_sql = ", ".join(
        map(str, _ward_labels(np.array(model.clusterCenters()), sizes, k))
    )
    return model.transform(features_df).selectExpr(
        *signature_words.columns, f"array({labels_sql})[prediction] AS cluster"
    )


def _summarize_clusters(clustered: DataFrame) -> DataFrame:
    sizes = clustered.groupBy("cluster").agg(
        *parse_exprs("sum(jobs) AS jobs", "count(*) AS signatures")
    )
    top_words = (
        clustered.selectExpr("cluster", "jobs", "explode(words) AS word")
        .groupBy("cluster", "word")
        .agg(*parse_exprs("sum(jobs) AS uses"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY cluster ORDER BY uses DESC, word) AS rank",
        )
        .filter(f"rank <= {_NUM_TOP_WORDS}")
        .groupBy("cluster")
        .agg(
            *parse_exprs(
                "sort_array(collect_list(struct(rank, word))).word AS typical_words"
            )
        )
    )
    return sizes.join(top_words, "cluster", "left")


def cluster_diagnostics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Group failed jobs into at most ``k`` clusters by the words in their diagnostic signatures.

    Different messages about the same problem share words, so they cluster together. Signatures are
    deduplicated before clustering. Writes each cluster's size and top words to ``clusters``.
    """
    outputs = Outputs.of(spark, "cluster_diagnostics", input_dir, output_dir)
    failures = materialize(
        Records(spark, input_dir)
        .jobs.filter("outcome = 'FAILED' AND diagnostic IS NOT NULL")
        .selectExpr("batch_id", f"{diagnostic_signature('diagnostic')} AS signature")
    )
    clustered = _cluster_signatures(
        failures.groupBy("signature").agg(*parse_exprs("count(*) AS jobs")), k
    )
    outputs.table("clusters", _summarize_clusters(clustered))
    return skew_join(
        failures, clustered.selectExpr("signature", "cluster"), "signature"
    )
