"""Test token IDs, spans, counts and shards against the tokenizers library."""

import io
import os
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from jobtrail.llm import queries, tokenizing
from jobtrail.llm.token_counts import count_section_tokens, concat_fields
from jobtrail.llm.token_shards import write_token_shards
from jobtrail.llm.tokenizing import DEFAULT_VOCABULARY, TextEncoder
from jobtrail.llm.wavelet import Shard, WaveletMatrix
from tests.comparing import as_dicts, as_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose, table

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r.,'!-a7Zé日😀\x00\x1c\x85\xa0 　",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path())


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_word_cache_does_not_change_tokens(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 8)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 12_000)
    rng = Random(0)
    encoder = TextEncoder(vocabulary_path(name))
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    for size in [1, *[100] * 40]:
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(size)))
            for _ in range(size)
        ]
        expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
        ids, bounds = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [
            encoding.ids for encoding in expected
        ]
        starts, ends, _ = encoder.spans(pa.array(texts))
        text_offsets = np.cumsum([0, *map(len, texts)])
        spans = [
            (offset + a, offset + b)
            for offset, encoding in zip(text_offsets, expected)
            for a, b in encoding.offsets
        ]
        assert list(zip(starts, ends)) == spans


@pytest.mark.parametrize("rule", ["largest", "first", "proportional"])
def test_section_token_counts_match_brute_force(spark, library, rule):
    rng = Random(2)
    texts = [*EDGE_CASE_TEXTS, *(random_prose(rng, 40) + "😀日本" for _ in range(10))]
    rows, expected = [], Counter()
    for doc_id, text in enumerate(texts):
        bounds = sorted(rng.choices(range(len(text or "") + 1), k=40))
        sections = [
            ("s", start, end) for start, end in pairwise(bounds) if rng.random() < 0.8
        ]
        rows.append((doc_id, text, sections))
        for token_start, token_end in library.encode(text or "").offsets:
            overlaps = [
                max(0, min(token_end, end) - max(token_start, start))
                for _, start, end in sections
            ]
            overlapping_sections = np.flatnonzero(overlaps).tolist()
            if rule == "proportional" and overlapping_sections:
                expected.update(
                    {
                        (doc_id, i): overlaps[i] / sum(overlaps)
                        for i in overlapping_sections
                    }
                )
            else:
                sort_key = (lambda i: -overlaps[i]) if rule == "largest" else None
                expected[
                    doc_id, min(overlapping_sections, key=sort_key, default=None)
                ] += 1
    schema = "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
    counts = count_section_tokens(
        table(spark, rows, schema), "parts", rule=rule
    ).collect()
    assert {
        (row.doc_id, row.section_no): row.tokens for row in counts if row.tokens
    } == (pytest.approx(dict(expected)))


def test_handles_null_overlapping_and_out_of_range_sections(spark):
    sections = [
        ("late", 4, 99),
        None,
        ("open", 0, None),
        ("early", -5, 7),
        ("inner", 1, 2),
    ]
    schema = "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
    docs = table(spark, [(1, "one two three", sections), (2, "one two", None)], schema)
    counts = count_section_tokens(docs, "parts").select(
        "doc_id", "name", "start", "end", "tokens"
    )
    assert as_tuples(counts) == [
        (1, None, None, None, 0),
        (1, "early", 0, 7, 2),
        (1, "inner", 7, 7, 0),
        (1, "late", 7, 13, 1),
        (2, None, None, None, 2),
    ]


def test_counts_tokens_crossing_field_boundaries(spark):
    schema = "doc_id long, a string, b string, c string"
    docs = table(spark, [(1, "the inform", None, "ation age")], schema)
    counts = count_section_tokens(
        concat_fields(docs, "a", "b", "c", separator=""), "sections"
    )
    assert as_tuples(
        counts.select("name", "tokens", "crossing_tokens", "doc_tokens")
    ) == [
        (None, 0, 0, 3),
        ("a", 2, 1, 3),
        ("b", 0, 0, 3),
        ("c", 1, 1, 3),
    ]


def test_line_token_counts_sum_to_document_totals(spark, library):
    texts = [*EDGE_CASE_TEXTS, random_prose(Random(3), 70_000), "a" * 200_000]
    docs = documents(spark, texts)
    totals = count_section_tokens(docs.union(docs)).groupBy("doc_id").sum("tokens")
    assert dict(totals.collect()) == {
        doc_id: 2 * len(library.encode(text or "")) for doc_id, text in enumerate(texts)
    }
    assert count_section_tokens(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("length, levels", [(1, 1), (512, 3), (70_001, 9), (3000, 17)])
def test_deserialized_wavelet_matrix_matches_source_array(length, levels):
    rng = np.random.default_rng(length)
    ids = (rng.zipf(1.3, length) * 40_503) % (1 << levels)
    stream = io.BytesIO()
    doc_index = pa.record_batch({"doc_id": [1], "n_tokens": [length]})
    Shard(doc_index, WaveletMatrix.of(ids)).write(stream)
    matrix = Shard.read(io.BytesIO(stream.getvalue())).matrix
    positions = rng.integers(0, length, 500)
    assert next(matrix.decode([0, length])).tolist() == ids.tolist()
    assert matrix.access(positions).tolist() == ids[positions].tolist()
    for token in {*ids[:8].tolist(), 0, 1, (1 << levels) - 1, 1 << levels, -1}:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert (
            matrix.rank(token, positions + 1).tolist()
            == np.cumsum(ids == token)[positions].tolist()
        )
    for corrupt_bytes in (stream.getvalue()[:-2], stream.getvalue()[1:], b""):
        with pytest.raises(ValueError):
            Shard.read(io.BytesIO(corrupt_bytes))


def test_shards_round_trip_and_can_be_searched(spark, library, tmp_path):
    rng = Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng, 30) for _ in range(60)),
        random_prose(rng, 50_000),
        "last",
    ]
    docs = documents(spark, texts)
    docs = docs.union(docs.filter("doc_id = 9")).repartition(3)
    shards = write_token_shards(
        docs, str(tmp_path / "the shards"), end_id=2, shard_tokens=500
    )

    expected, token_stream = [], []
    for doc_id in sorted([*range(len(texts)), 9]):
        ids = [*library.encode(texts[doc_id] or "").ids, 2]
        expected.append((doc_id, len(token_stream), len(ids), ids))
        token_stream += [(token, doc_id, offset) for offset, token in enumerate(ids)]
    assert shards.manifest.count() > 5
    assert as_tuples(shards.documents()) == expected

    comma_id = library.token_to_id(",")
    comma_locations = [
        (i, *location)
        for i, (token, *location) in enumerate(token_stream)
        if token == comma_id
    ]
    counts = [
        (token, doc[0], doc[3].count(token))
        for token in (2, comma_id)
        for doc in expected
    ]
    assert as_tuples(shards.locate(comma_id)) == comma_locations
    assert as_tuples(shards.count([comma_id, 2])) == [row for row in counts if row[2]]
    assert as_tuples(shards.window(400, 1700)) == [
        (i, token_stream[i][0]) for i in range(400, 1700)
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(tmp_path / "the shards"), end_id=2)


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), end_id=2)
        .documents()
        .isEmpty()
    )


def test_queries_match_reference_tokenizer_on_sample_data(
    spark, library, sample_tables, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data_dir = str(sample_tables / "sf0.001")
    expected, start = [], 0
    for row in as_dicts(
        spark.read.parquet(f"{data_dir}/documents.parquet").orderBy("doc_id")
    ):
        ids = np.array([*library.encode(row["text"]).ids, 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert as_tuples(queries.sharded_tokens(spark, data_dir)) == expected
    totals = queries.line_token_counts(spark, data_dir).groupBy("doc_id").sum("tokens")
    assert as_tuples(totals) == [
        (doc_id, n_tokens - 1) for doc_id, _, n_tokens, _ in expected
    ]
