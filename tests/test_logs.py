"""Test cases for assembling and reading logs. The malformed pages are synthetic."""

import hashlib

import pytest

from jobtrail.operators import joins, log_events, logs
from jobtrail.plans.logs import assembly, reading
from jobtrail.sources.schemas import LOG_PAGES
from tests.building import at, make_dataframe, make_page, write_tables
from tests.comparing import as_dicts, as_tuples

HEADER_LINE = "2025-05-31 22:00:01.500 ERROR App: broke"


def test_assemble_logs_keeps_earliest_fetch_and_counts_missing_lines(spark):
    pages = [
        make_page("j", 7, 3, ["later", "c"]),
        make_page("j", 2, 2, ["a", None]),
        make_page("j", 8, 9, ["", 17]),
        make_page("j", 9, 50, []),
        ("j", 0, at(0), 0, 503, '{"logRowSet":["refused"]}'),
        ("j", 1, at(0), 0, 200, '{"logRowSet":["mistyped"],"rowCount":"1"}'),
    ]
    assert as_tuples(
        logs.assemble_logs(make_dataframe(spark, LOG_PAGES, pages * 2))
    ) == [
        ("j", 2, "a", 2),
        ("j", 3, None, 0),
        ("j", 4, "c", 0),
        ("j", 9, "", 4),
        ("j", 10, "17", 0),
    ]


def test_log_lines_takes_text_and_timestamp_from_earliest_fetch_even_if_null(spark):
    pages = [
        make_page("j", 5, 0, ["later", "later", "c"], seconds=1),
        make_page("j", 2, 0, [None, ""], seconds=9),
        ("untimed", 0, None, 0, 200, '{"logRowSet":["a"]}'),
        make_page("untimed", 1, 0, ["later"]),
        make_page(None, 0, 0, ["no job"]),
        make_page("j", 0, None, ["no number"]),
    ]
    assert as_tuples(logs.log_lines(make_dataframe(spark, LOG_PAGES, pages * 2))) == [
        ("j", 0, None, at(9)),
        ("j", 1, "", at(9)),
        ("j", 2, "c", at(1)),
        ("untimed", 0, "a", None),
    ]


def test_row_count_must_fit_in_int32(spark):
    counts = [2**31 - 1, 2**31, "null", 1.0]
    pages = [
        ("j", seq, at(0), 0, 200, f'{{"rowCount":{n}}}') for seq, n in enumerate(counts)
    ]
    decoded_df = logs.decode_pages(make_dataframe(spark, LOG_PAGES, pages))
    assert as_tuples(decoded_df.select("fetch_seq", "kind", "row_count")) == [
        (0, "ok", 2**31 - 1),
        (1, "malformed", None),
        (2, "ok", None),
        (3, "malformed", None),
    ]


def test_stack_traces_group_with_header_across_pages_but_not_gaps(spark, tiny_slices):
    pages = [
        make_page("j", 0, 0, ["preamble", HEADER_LINE, "\tat a"]),
        make_page(
            "j", 1, 3, [None, HEADER_LINE.replace("05-31", "06-31"), HEADER_LINE]
        ),
        make_page("j", 2, 7, ["\tat b"]),
    ]
    events_df = log_events.group_log_events(
        logs.log_lines(make_dataframe(spark, LOG_PAGES, pages))
    )
    assert [row[1:] for row in as_tuples(events_df)] == [
        (0, 1, None, None, None, None, "preamble"),
        (
            1,
            4,
            at(1.5),
            "ERROR",
            "App",
            "broke",
            "\tat a\n\n" + HEADER_LINE.replace("05-31", "06-31"),
        ),
        (5, 1, at(1.5), "ERROR", "App", "broke", None),
        (7, 1, None, None, None, None, "\tat b"),
    ]


def test_search_phrase_is_matched_literally(spark, tmp_path):
    lines = ["aXb", "before", "A.B' \\E(k", "after", "far", "a.b' \\e(\u212a"]
    folder = write_tables(tmp_path, log_pages=[make_page("j", 0, 0, lines)])
    hits_df = reading.search_logs(spark, folder, phrase="a.b' \\e(K", context=1)
    assert as_tuples(hits_df.drop("batch_id", "line")) == [
        (1, False, 1),
        (2, True, 1),
        (3, False, 1),
    ]


def test_refetch_plan_fully_covers_large_gap(spark, tmp_path):
    folder = write_tables(
        tmp_path, log_pages=[make_page("j", 0, 2_500_050, ["a"] * 100)]
    )
    counts_df = (
        assembly.log_refetch_plan(spark, folder).groupBy("reason", "size").count()
    )
    assert as_tuples(counts_df) == [
        ("hole", 50, 1),
        ("hole", 100, 25_000),
        ("tail", 100, 1),
    ]


def test_archive_round_trips_log_and_matches_manifest(spark, tmp_path):
    lines = [f"line {number} 报" for number in range(2300)]
    pages = [make_page("j", i, i, lines[i : i + 100]) for i in range(0, 2300, 50)]
    pages += [
        make_page("other", 0, 0, [None]),
        ("j", 1, at(0), 0, None, None),
        ("j", 2, at(0), 0, 200, ""),
    ]
    folder = write_tables(tmp_path / "in", log_pages=pages)
    output = str(tmp_path / "out")
    assembly.archive_job_logs(spark, folder, output)
    manifest = as_dicts(
        assembly.archive_job_logs(spark, folder, output).filter("batch_id = 'j'")
    )

    blocks = [
        row.content for row in assembly.read_archived_log(spark, output, "j").collect()
    ]
    assert "".join(blocks) == "".join(f"{line}\n" for line in lines)
    assert {row["block"]: row["sha256"] for row in manifest} == {
        number: hashlib.sha256(text.encode()).hexdigest()
        for number, text in enumerate(blocks)
    }
    quarantined_df = spark.read.parquet(f"{output}/unusable_pages").select(
        "fetch_seq", "reason"
    )
    assert as_tuples(quarantined_df) == [(1, "fetch_error"), (2, "malformed")]


def test_index_lookup_by_term(spark, tmp_path):
    pages = [
        make_page("a", 0, 0, ["Heap heap2HEAP", "no", "heap"]),
        make_page("b", 0, 5, ["heap", "heaps"]),
    ]
    output = str(tmp_path / "out")
    reading.log_term_index(
        spark, write_tables(tmp_path / "in", log_pages=pages), output
    )
    assert as_tuples(reading.find_jobs_by_term(spark, output, "Heap")) == [
        ("heap", "a", 4, 2, 0, 2),
        ("heap", "b", 1, 1, 5, 2),
    ]


@pytest.fixture
def odd_logs(tmp_path) -> str:
    """Write logs with duplicate/overlapping pages, gaps, null/tokenless lines and a null job ID."""
    pages = [make_page(f"job {number}", 0, 0, ["heap"]) for number in range(8)]
    pages += [
        make_page("long", 0, 0, ["heap heap", None, "", "12 é", "Heap rare"]),
        make_page("long", 1, 4, ["superseded", "heap " + "z" * 65]),
        make_page("long", 2, 5000, ["heap"]),
        make_page("late", 0, 3000, ["z" * 65]),
        make_page(None, 0, 0, ["heap"]),
    ]
    return write_tables(tmp_path / "in", log_pages=pages * 2)


EDGE_CASE_POSTINGS = [
    *(("heap", f"job {number}", 1, 1, 0, 9) for number in range(8)),
    ("heap", "long", 5, 4, 0, 9),
    ("rare", "long", 1, 1, 4, 1),
    ("z" * 65, "late", 1, 1, 3000, 2),
    ("z" * 65, "long", 1, 1, 5, 2),
]


def test_term_counts_shuffle_only_rare_and_very_long_terms(
    spark, odd_logs, monkeypatch
):
    shuffled_terms = []
    original_with_group_totals = reading.with_group_totals

    def with_group_totals_spy(df, *args):
        shuffled_terms.extend(row.term for row in df.collect())
        return original_with_group_totals(df, *args)

    monkeypatch.setattr(reading, "with_group_totals", with_group_totals_spy)
    monkeypatch.setattr(reading, "_COMMON_TERMS", 6)
    assert as_tuples(reading.log_term_index(spark, odd_logs)) == EDGE_CASE_POSTINGS
    assert set(shuffled_terms) == {"rare", "z" * 65}


def test_term_counts_aggregate_across_blocks_despite_fingerprint_collisions(
    spark, odd_logs, tiny_slices, monkeypatch
):
    monkeypatch.setattr(joins, "_FINGERPRINTS", 1)
    assert as_tuples(reading.log_term_index(spark, odd_logs)) == EDGE_CASE_POSTINGS


def test_empty_input_returns_empty_index(spark, empty_dir):
    assert reading.log_term_index(spark, empty_dir).collect() == []
