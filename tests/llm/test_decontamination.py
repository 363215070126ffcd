"""Test benchmark decontamination against a brute-force sliding-window search."""

import re
from random import Random

import numpy as np
import pytest

from jobtrail.llm import queries
from jobtrail.llm.decontamination import drop_contaminated, find_benchmark_passages
from jobtrail.llm.wu_manber import PatternTable
from tests.comparing import as_tuples, assert_same_rows, run_reference_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def split(text: str | None) -> tuple[str, ...]:
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_search(text: str | None, items: list[tuple]) -> tuple:
    words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split(item)
        width = min(10, len(item))
        windows = {item[i : i + width] for i in range(len(item) - width + 1)} - {()}
        for i in range(len(words)):
            if words[i : i + width] in windows:
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_search_finds_all_matches_in_binary_alphabet(length):
    rng = np.random.default_rng(length)
    patterns = np.unique(rng.integers(0, 2, (20, length)), axis=0)
    text = rng.integers(0, 2, 3000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert (
        sorted(np.column_stack(PatternTable(patterns).search(text)).tolist())
        == expected
    )


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    patterns = PatternTable(rng.integers(0, 5000, (2000, 10)))
    assert len(patterns.possible_ends(rng.integers(0, 5000, 100_000))) < 1000


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_benchmark_search_matches_brute_force(spark, shard_bytes):
    rng = Random(1)
    long_item = random_prose(rng, 30)
    other_item = random_prose(rng, 12)
    items = [
        (2, long_item),
        (10, long_item[40:]),
        (3, other_item),
        (3, other_item),
        (4, "Short ITEM!"),
        (5, "é" * 70),
    ]
    items += [(6, None), (7, "..."), (None, "no id here"), (8, "ha " * 12)]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_prose(rng, 9)}{long_item.upper()}{long_item[:110]} {random_prose(rng, 5)}short, item {other_item}",
        other_item[:30],
        other_item[30:],
        "no id HERE " + "ha " * 30,
        random_prose(rng, 70_000) + other_item,
    ]
    docs = documents(spark, texts)
    benchmark = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    result = find_benchmark_passages(
        docs.union(docs), benchmark, shard_bytes=shard_bytes
    )
    assert as_tuples(result.drop("passages")) == [
        (doc_id, *brute_force_search(text, items)) for doc_id, text in enumerate(texts)
    ]


def test_passages_are_merged_and_use_character_offsets(spark):
    text = "é😀 x One, two three! y two three"
    benchmark = table(spark, [(1, "one two"), (2, "two three")], ITEMS_SCHEMA)
    result = find_benchmark_passages(
        documents(spark, ["ö", text]), benchmark, shard_bytes=1
    )
    passages = result.filter("doc_id = 1").first().passages
    assert [
        (p.start_word, p.end_word, text[p.start_char : p.end_char]) for p in passages
    ] == [
        (2, 5, "One, two three"),
        (6, 8, "two three"),
    ]


def test_drops_contaminated_docs_and_handles_empty_inputs(spark):
    docs = documents(spark, ["a leak", None, "fine"])
    benchmark = table(spark, [(1, "leak")], ITEMS_SCHEMA)
    assert_same_rows(drop_contaminated(docs, benchmark), docs.filter("doc_id > 0"))
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), docs)
    assert find_benchmark_passages(docs.limit(0), benchmark).isEmpty()


def test_benchmark_overlap_matches_reference_sql(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    expected = run_reference_sql("benchmark_overlap", data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, str(data_dir)), expected)
