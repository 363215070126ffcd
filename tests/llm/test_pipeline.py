"""Test that each pipeline stage's output propagates to the token shards."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from jobtrail.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from jobtrail.llm.token_shards import TokenShards
from tests.comparing import as_tuples
from tests.llm.corpus import random_prose, table, with_conflicting_columns, random_words

CLEAN_DOC_COUNT = 30


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write clean docs followed by low-quality, exact/near-duplicate, contaminated and blank docs."""
    rng = Random(0)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    clean = [
        random_prose(rng, rng.choice([80, 200, 3000])) for _ in range(CLEAN_DOC_COUNT)
    ]
    low_quality = [
        f"{word} " * rng.choice([80, 200, 3000])
        for word in random_words(rng, CLEAN_DOC_COUNT)
    ]
    benchmark_text = random_prose(rng, 20)
    texts = [
        *clean,
        *low_quality,
        clean[0],
        f"so {clean[1]}",
        random_prose(rng, 100) + benchmark_text,
        None,
        "",
    ]
    sources = ["a", "b", "b", None, None, None]
    rows_by_table = {
        DOCUMENTS.name: [
            (doc_id, text, None, sources[doc_id % 6], None)
            for doc_id, text in enumerate(texts)
        ],
        LABELS.name: [
            (doc_id, int(doc_id < CLEAN_DOC_COUNT), None)
            for doc_id in range(2 * CLEAN_DOC_COUNT)
        ],
        BENCHMARK.name: [(1, benchmark_text)],
    }
    for table_spec in (DOCUMENTS, LABELS, BENCHMARK):
        table(spark, rows_by_table[table_spec.name], table_spec.ddl).write.parquet(
            table_spec.path(data_dir)
        )
    return data_dir


def test_pipeline_end_to_end(spark, corpus_dir, tmp_path):
    result = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))

    def read_doc_ids(stage: str) -> list[int]:
        df = spark.read.parquet(str(tmp_path / stage))
        assert df.columns == list(DOCUMENTS.columns)
        return sorted(row.doc_id for row in df.collect())

    assert read_doc_ids("quality_filter") == [*range(CLEAN_DOC_COUNT), 60, 61, 62]
    assert read_doc_ids("near_dedup") == [*range(CLEAN_DOC_COUNT), 62]
    assert read_doc_ids("decontamination") == [*range(CLEAN_DOC_COUNT)]
    assert set(read_doc_ids("source_mix")) <= set(range(CLEAN_DOC_COUNT))
    assert 1 < max(Counter(read_doc_ids("source_mix")).values()) <= 3
    assert [doc_id for doc_id, *_ in as_tuples(result)] == read_doc_ids("source_mix")
    stored_docs = TokenShards(spark, str(tmp_path / "shards")).documents()
    assert as_tuples(stored_docs.drop("ids")) == as_tuples(result.drop("ids_crc32"))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    long_doc = (1003, random_prose(Random(1), 50_000), None, None, None)
    rows = [
        (1001, None, None, None, None),
        (1002, "", None, None, 0),
        long_doc,
        long_doc,
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS.ddl))
    expected_ids = {
        "quality_filter": [1003, 1003],
        "near_dedup": [1001, 1003],
        "source_mix": [1003, 1003],
    }.get(name, [1001, 1002, 1003, 1003])
    result = stage(spark, docs, corpus_dir).toArrow()
    assert sorted(result["doc_id"].to_pylist()) == expected_ids
    assert name == "token_shards" or set(as_tuples(result)) <= set(as_tuples(docs))
    assert stage(spark, docs.limit(0), corpus_dir).isEmpty()
