"""Cluster exact and near-duplicate documents into equivalence classes.

Texts with a matching Order MinHash sketch entry share an LSH bucket and become candidates, which
are verified by banded alignment. A bucket may hold a third of the corpus, so its pairs are never
enumerated. Three steps produce the same classes as aligning every candidate pair:

1. Deduplicate texts with identical word sequences.
2. Align each bucket member with the bucket's pivot, its most representative member. This connects
   a cluster of duplicates with about one alignment per document.
3. Align bucket members that are still in different classes, unless prefix filtering on shingles
   rules them out. The filter prunes texts that only share a passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from jobtrail.functions.sql import parse_exprs
from jobtrail.llm.batches import (
    select_id_and_text,
    list_array,
    lengths_to_offsets,
    slice_rows_by_bytes,
    split_batches,
)
from jobtrail.llm.components import find_components
from jobtrail.llm.order_minhash import (
    edit_similarity,
    label_occurrences,
    compute_minhash_sketch,
)
from jobtrail.llm.words import Words, hash_shingles
from jobtrail.operators.joins import skew_join
from jobtrail.sources.workspace import materialize

_TILE_ROWS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Each text is converted to a sequence of shingles of ``shingle_words`` words, ignoring case and
    ASCII punctuation. Two texts are near duplicates if the edit similarity of their sequences is at
    least ``threshold``. A sketch has ``orders`` entries of ``picks`` shingles each. The default
    false negative rate is about 2 in 10,000 pairs at the threshold, and 1 in 100 million at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    orders: int = 24
    picks: int = 3

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.orders, self.picks) < 1
        ):
            raise ValueError(
                f"the threshold must be in (0, 1] and the counts positive: {self}"
            )


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows by their full text and return ``(doc_id, class_id, kept)``.

    A class is a connected component of the near-duplicate graph. Its ID is its smallest
    ``doc_id``, and that document is marked as ``kept``.

    A text shorter than a shingle matches only texts with the same words. A text without words
    matches only identical texts, with null treated as empty. Duplicate rows are collapsed, rows
    with a null ID are dropped, and other columns are ignored.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    schema = "doc_id long, wording binary, length long, buckets array<long>"
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, likeness), schema)
    )
    unique_sketches = materialize(
        sketches.groupBy("wording").agg(
            *parse_exprs(
                "min(doc_id) AS doc_id",
                "min(length) AS length",
                "first(buckets) AS buckets",
            )
        )
    )
    colliding_docs = _find_bucket_collisions(unique_sketches).join(texts, "doc_id")
    candidates = materialize(colliding_docs.dropDuplicates(["doc_id"]))
    pivot_components = find_components(
        _verify_candidate_pairs(
            _pivot_pairs(candidates, likeness), candidates, likeness
        )
    )

    def assign_pivot_classes(df: DataFrame) -> DataFrame:
        return _relabel_classes(
            df.selectExpr("*", "doc_id AS class_id"), pivot_components
        )

    cross_class_pairs = _cross_class_candidate_pairs(
        assign_pivot_classes(candidates.filter("crowded")), likeness
    )
    merged_components = find_components(
        _verify_candidate_pairs(cross_class_pairs, candidates, likeness)
    )
    class_assignments = _relabel_classes(
        assign_pivot_classes(unique_sketches), merged_components
    ).select("wording", "class_id")
    return (
        skew_join(sketches.select("doc_id", "wording"), class_assignments, "wording")
        .groupBy("doc_id")
        .agg(*parse_exprs("min(class_id) AS class_id"))
        .selectExpr("*", "doc_id = class_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per class from :func:`near_duplicate_classes`."""
    canonical_ids = (
        near_duplicate_classes(docs, likeness).filter("kept").select("doc_id")
    )
    return docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return the documents that share a bucket, with their shared buckets and total bucket size.

    A document is flagged as ``crowded`` if any of its buckets has more than two members.
    """
    bucket_members = sketches.selectExpr(
        "doc_id", "length", "explode(buckets) AS bucket"
    )
    bucket_sizes = bucket_members.groupBy("bucket").count().filter("count > 1")
    return (
        skew_join(bucket_members, bucket_sizes, "bucket")
        .groupBy("doc_id")
        .agg(
            *parse_exprs(
                "min(length) AS length",
                "collect_list(bucket) AS buckets",
                "sum(count) AS collisions",
                "max(count) > 2 AS crowded",
            )
        )
    )


def _pivot_pairs(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Pair each bucket member with the bucket's pivot, unless their lengths differ too much.

    The pivot is the member with the most collisions overall. A cluster of duplicates therefore has
    the same pivot in most of its buckets: the copy with the fewest edits.
    """
    bucket_members = candidates.selectExpr(
        "doc_id", "length", "collisions", "explode(buckets) AS bucket"
    )
    pivots = bucket_members.groupBy("bucket").agg(
        *parse_exprs("min(struct(-collisions, doc_id, length)) AS pivot")
    )
    min_overlap = _min_shared_shingles("greatest(length, pivot.length)", likeness)
    return (
        skew_join(bucket_members, pivots, "bucket")
        .filter("doc_id != pivot.doc_id")
        .filter(f"least(length, pivot.length) >= {min_overlap}")
        .selectExpr(
            "doc_id AS one",
            "pivot.doc_id AS two",
            "doc_id AS node",
            "pivot.doc_id AS other",
        )
    )


def _min_shared_shingles(length_expr: str, likeness: SimilarityConfig) -> str:
    """Return SQL for the minimum number of shingles a text must share with a near duplicate."""
    return f"ceil({length_expr} * {float(likeness.threshold)}D - 1e-6)"


def _relabel_classes(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``class_id`` with the smallest ID in its connected component."""
    joined = skew_join(
        df, components.toDF("class_id", "component"), "class_id", how="left"
    )
    return joined.withColumn("class_id", *parse_exprs("nvl(component, class_id)")).drop(
        "component"
    )


def _cross_class_candidate_pairs(
    candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the pairs of documents from different classes that pass prefix filtering.

    Near duplicates share at least ``threshold`` of the longer text's shingles. With each text's
    shingles ranked by descending frequency, the rarest shared one has a rank of at least that count
    in both. Only such shingles are used as join keys; those confined to one class are not ranked.
    """
    min_overlap = f"{_min_shared_shingles('length', likeness)} AS needed"
    schema = (
        "doc_id long, class_id long, collisions long, needed long, shingles array<long>"
    )
    doc_shingles = materialize(
        candidates.selectExpr(
            "doc_id", "class_id", "collisions", min_overlap, "text"
        ).mapInArrow(partial(_label_shingles, likeness), schema)
    ).selectExpr("* EXCEPT (shingles)", "explode(shingles) AS shingle")
    cross_class_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(
            *parse_exprs(
                "count(*) AS holders",
                "min(class_id) < max(class_id) AS spans",
                "max(struct(collisions, class_id)).class_id AS main_class",
            )
        )
        .filter("spans")
    )
    prefix_shingles = materialize(
        skew_join(doc_shingles, cross_class_shingles, "shingle")
        .selectExpr(
            "shingle",
            f"ceil(holders / {_TILE_ROWS}) AS tiles",
            "class_id != main_class AS is_outsider",
            """struct(doc_id, class_id, needed, row_number() OVER (
                PARTITION BY doc_id ORDER BY holders DESC, shingle) AS reach) AS holder""",
        )
        .filter("holder.reach >= holder.needed")
    )
    # Keep the class of each shingle's most representative text on one side of the join to avoid
    # self-joining a large cluster. Frequent shingles are salted with a tile number to reduce skew.
    replicated_side = prefix_shingles.filter("is_outsider").selectExpr(
        "shingle", "explode(sequence(0, tiles - 1)) AS tile", "holder AS outsider"
    )
    salted_side = prefix_shingles.selectExpr(
        "*", "pmod(xxhash64(holder.doc_id), tiles) AS tile"
    )
    return (
        skew_join(replicated_side, salted_side, "shingle", "tile")
        .filter("holder.class_id != outsider.class_id")
        .filter("NOT is_outsider OR holder.doc_id < outsider.doc_id")
        .filter("holder.reach >= outsider.needed AND outsider.reach >= holder.needed")
        .selectExpr("least(holder, outsider) AS a", "greatest(holder, outsider) AS b")
        .select("a.doc_id", "b.doc_id", "a.class_id", "b.class_id")
        .toDF("one", "two", "node", "other")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return class edges ``(node, other)`` where documents ``one`` and ``two`` share a bucket and align."""
    pairs = pairs.distinct()
    for side in ("one", "two"):
        texts = candidates.select("doc_id", "buckets", "text")
        pairs = skew_join(
            pairs, texts.toDF(side, f"{side}_buckets", f"{side}_text"), side
        )
    return (
        pairs.filter("arrays_overlap(one_buckets, two_buckets)")
        .select("node", "other", "one_text", "two_text")
        .mapInArrow(partial(_align_pairs, likeness), "node long, other long")
    )


def _shingle_texts(
    texts: pa.Array, likeness: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, Words]:
    words = Words.of(pc.utf8_lower(texts))
    return *hash_shingles(words.hashes(), words.bounds, likeness.shingle_words), words


def _compute_sketches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets, words = _shingle_texts(batch["text"], likeness)
        has_words = np.diff(words.bounds) > 0
        content_hashes = [
            xxhash.xxh3_128_digest(
                shingles[start:stop] if has_words[row] else text.as_py()
            )
            for row, (text, (start, stop)) in enumerate(
                zip(batch["text"], pairwise(offsets))
            )
        ]
        buckets = compute_minhash_sketch(
            shingles, offsets, likeness.orders, likeness.picks
        )[has_words].view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "wording": content_hashes,
                "length": np.diff(offsets),
                "buckets": list_array(
                    buckets.ravel(), lengths_to_offsets(has_words * likeness.orders)
                ),
            }
        )


def _label_shingles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets, _ = _shingle_texts(batch["text"], likeness)
        labels = label_occurrences(shingles, offsets).view(np.int64)
        yield batch.drop_columns("text").append_column(
            "shingles", list_array(labels, offsets)
        )


def _align_pairs(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_shingle_sequences(texts: pa.Array) -> Iterator[list[int]]:
        for row_slice in slice_rows_by_bytes(texts):
            shingles, offsets, _ = _shingle_texts(texts[row_slice], likeness)
            yield from (
                shingles[start:stop].tolist() for start, stop in pairwise(offsets)
            )

    for batch in batches:
        pairs = zip(
            iter_shingle_sequences(batch["one_text"]),
            iter_shingle_sequences(batch["two_text"]),
        )
        is_match = [
            edit_similarity(*pair, likeness.threshold) is not None for pair in pairs
        ]
        yield batch.select(["node", "other"]).filter(pa.array(is_match, pa.bool_()))
