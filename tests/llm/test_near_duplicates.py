"""Test near-duplicate classes against brute-force pairwise edit distance."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from jobtrail.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from jobtrail.llm.order_minhash import (
    banded_edit_distance,
    edit_similarity,
    compute_minhash_sketch,
)
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import documents, random_words


def reference_edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for left_symbol in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_symbol != right_symbol),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        i = rng.randrange(len(edited))
        edited[i : i + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return edited


def brute_force_classes(texts: list[str]) -> list[int]:
    tokenized = (re.findall(r"\w+", text.lower()) for text in texts)
    shingles = [
        [tuple(words[i : i + 5]) for i in range(len(words) - 4)] for words in tokenized
    ]
    shingle_sets, classes = list(map(set, shingles)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        max_length = max(len(shingles[a]), len(shingles[b]))
        if classes[a] != classes[b] and 2 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= len(shingle_sets[a]):
            if 5 * reference_edit_distance(shingles[a], shingles[b]) <= max_length:
                low, high = sorted([classes[a], classes[b]])
                classes = [
                    low if class_id == high else class_id for class_id in classes
                ]
    return classes


def test_banded_edit_distance_is_exact_or_none_above_limit():
    rng = Random(0)
    for _ in range(3000):
        alphabet = range(rng.choice([1, 2, 4, 30]))
        left, right = (rng.choices(alphabet, k=rng.randrange(16)) for _ in range(2))
        distance = reference_edit_distance(left, right)
        limit = rng.randrange(18)
        assert banded_edit_distance(left, right, limit) == (
            distance if distance <= limit else None
        )


def test_similarity_threshold_is_inclusive():
    sequence = list(range(100))
    assert edit_similarity(sequence, sequence[20:], 0.8) == 0.8
    assert edit_similarity(sequence, sequence[21:], 0.8) is None
    assert edit_similarity([7], [7], 1) == 1
    long_sequence = list(range(2000))
    assert (
        edit_similarity(long_sequence, long_sequence[150:] + long_sequence[:150], 0.8)
        == 0.85
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    def collision_rate(left: np.ndarray, right: np.ndarray) -> float:
        bounds = np.array([0, len(left), len(left) + len(right)])
        left_sketch, right_sketch = compute_minhash_sketch(
            np.concatenate([left, right]), bounds, orders=2000, picks=3
        )
        return (left_sketch == right_sketch).mean()

    items = np.arange(300, dtype=np.uint64)
    assert collision_rate(items, items) == 1
    assert collision_rate(items, items[::-1]) == 0
    assert collision_rate(items, np.roll(items, 150)) == pytest.approx(1 / 4, abs=0.04)
    assert collision_rate(items[:250], items[50:]) == pytest.approx(
        (2 / 3) ** 3, abs=0.04
    )
    assert collision_rate(items, np.tile(items, 2)) == pytest.approx(1 / 8, abs=0.04)


def test_classes_match_brute_force(spark):
    rng = Random(1)
    base = random_words(rng, 70)
    prefix = random_words(rng, 40)
    edit_chain = [random_words(rng, 60)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    shared_prefix_docs = [
        prefix + random_words(rng, rng.randint(5, 40)) for _ in range(60)
    ]
    word_lists = [
        *(apply_random_edits(rng, base, rng.randint(2, 5)) for _ in range(90)),
        *edit_chain,
        *shared_prefix_docs,
        *(apply_random_edits(rng, words, 1) for words in shared_prefix_docs[:20]),
        base[35:] + base[:35],
        *(["echo"] * count for count in (20, 23, 27, 60)),
        *(random_words(rng, 50) for _ in range(20)),
    ]
    texts = [" ".join(words) for words in word_lists + word_lists[::9]]
    rng.shuffle(texts)
    expected = brute_force_classes(texts)
    assert 50 < len(set(expected)) < 190
    assert as_tuples(near_duplicate_classes(documents(spark, texts))) == [
        (doc_id, class_id, doc_id == class_id)
        for doc_id, class_id in enumerate(expected)
    ]


def test_deduplicates_edge_case_rows_and_large_cluster(spark):
    rng = Random(2)
    long_doc = random_words(rng, 60_000)
    base = random_words(rng, 80)
    unique_texts = [
        None,
        "?!",
        "...",
        "one two",
        "two one",
        " ".join(long_doc),
        " ".join(base),
    ]
    unique_texts.append(" ".join(long_doc[:30_000] + random_words(rng, 30_000)))
    duplicates = [
        "",
        "?!",
        "One, TWO.",
        " ".join(apply_random_edits(rng, long_doc, 50)),
    ]
    duplicates += [" ".join(apply_random_edits(rng, base, 2)) for _ in range(1500)]
    docs = documents(spark, unique_texts + duplicates)
    assert_same_rows(
        drop_near_duplicates(docs.union(docs)),
        docs.filter(f"doc_id < {len(unique_texts)}"),
    )


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
