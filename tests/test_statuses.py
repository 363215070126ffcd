"""Tests for status decoding and job tracking. The malformed response bodies are synthetic."""

import itertools

import pytest

from jobtrail.operators import following, statuses
from jobtrail.operators.ordered import SLICE_ROWS_SETTING
from jobtrail.plans.records import Records
from jobtrail.sources.schemas import STATUS_POLLS
from tests.brute_force import replay_job_polls
from tests.building import at, make_dataframe, make_poll, polls
from tests.comparing import as_dicts, as_tuples, assert_same_rows

VALID_BODIES = {
    "{}": None,
    ' {"state":"A"}\n': "A",
    '{"state":"A","state":"B"}': "B",
    '{"State":"A","extra":{"state":"B"}}': None,
    '{"state":17}': "17",
    '{"state":{"a":[true]}}': '{"a":[true]}',
    '{"state":"A","endTime":-9223372036854775808,"createTime":null}': "A",
    '{"state":"A","_end_marker":"x","_unreadable":"x"}': "A",
    '{"state":"A","endTime":"x","endTime":1}': "A",
}
MALFORMED_BODIES = [
    *[None, "", " ", "null", "17", '"text"', "[]", "[{}]", "<html>", '{"state":"A"'],
    *["{} junk", "{}{}", "{},{}", "{}}", "{}]}", '{},"state":"A"'],
    '{"state":"FINISHED"},{"_end_marker":true}]} <html>',
    *["{state:1}", "{'state':1}", '{"a":1,}', '{"a":NaN}', '{"a":01}', '{"a":"\t"}'],
    *[
        '{"endTime":"1"}',
        '{"endTime":""}',
        '{"endTime":1.5}',
        '{"endTime":9223372036854775808}',
    ],
]


def decode_poll_rows(spark, rows):
    return statuses.decode_statuses(make_dataframe(spark, STATUS_POLLS, rows))


def test_status_body_must_be_single_strict_json_object(spark):
    bodies = [*VALID_BODIES, *MALFORMED_BODIES]
    decoded_df = decode_poll_rows(
        spark, [("j", seq, at(0), 200, body) for seq, body in enumerate(bodies)]
    )
    actual = {
        bodies[row["seq"]]: (row["kind"], row["state"]) for row in as_dicts(decoded_df)
    }
    expected_valid = {body: ("ok", state) for body, state in VALID_BODIES.items()}
    assert actual == expected_valid | dict.fromkeys(
        MALFORMED_BODIES, ("malformed", None)
    )


def test_integer_fields_are_decoded_as_bigint(spark):
    body = '{"appStartTime":null,"endTime":"x","endTime":-9223372036854775808}'
    decoded_df = decode_poll_rows(spark, [("j", 0, at(0), 200, body)])
    times_df = decoded_df.select("app_start_time", "create_time", "end_time")
    assert {dtype for _, dtype in times_df.dtypes} == {"bigint"}
    assert as_tuples(times_df) == [(None, None, -(2**63))]


def test_body_is_ignored_unless_http_status_is_2xx(spark):
    status_codes = [None, 199, 200, 299, 300]
    decoded_df = decode_poll_rows(
        spark, [("j", 1, at(0), code, '{"state":"ERROR"}') for code in status_codes]
    )
    assert as_tuples(decoded_df.select("http_status", "kind", "is_terminal")) == [
        (None, "fetch_error", False),
        (199, "fetch_error", False),
        (200, "ok", True),
        (299, "ok", True),
        (300, "fetch_error", False),
    ]


def test_decode_polls_matches_deduplicated_decode_statuses(
    spark, messy_dir, tiny_slices
):
    raw_df = Records(spark, messy_dir).polls
    assert_same_rows(
        statuses.decode_polls(raw_df), statuses.decode_statuses(raw_df).distinct()
    )


def test_job_outcomes_apply_stop_conditions(spark):
    cases = {
        "PENDING PENDING RUNNING FINISHED": ("SUCCEEDED", 0, 3),
        "FINISHED": ("OPEN", None, None),
        "PENDING finished": ("OPEN", None, None),
        "PENDING ERROR FINISHED": ("FAILED", 1, 1),
        "PENDING CANCELED": ("CANCELED", 1, 1),
        "PENDING ?": ("BAD_RESPONSE", 1, 1),
        "PENDING x x x x RUNNING x x x x FINISHED": ("SUCCEEDED", 0, 10),
        "PENDING x x x x x FINISHED": ("LOST_CONTACT", 1, 5),
        "x x x x x": ("OPEN", None, None),
        "_ x x _ _ x x x": ("LOST_CONTACT", 1, 7),
    }
    outcomes_df = following.job_outcomes(
        decode_poll_rows(spark, [row for c in cases for row in polls(c, c)])
    )
    assert {row[0]: row[1:4] for row in as_tuples(outcomes_df)} == cases


@pytest.mark.parametrize(
    ("max_errors", "block"), [(1, 2), (2, 1), (3, 2), (3, 4), (4, 100)]
)
def test_job_events_match_sequential_replay_for_all_short_histories(
    spark, configure, max_errors, block
):
    configure({SLICE_ROWS_SETTING: block})
    histories = [
        " ".join(tokens)
        for tokens in itertools.product(["A", "x", "_", "ERROR"], repeat=6)
    ]
    histories += [
        " ".join(tokens)
        for tokens in itertools.product(["A", "B", "null", "?"], repeat=4)
    ]
    decoded_df = decode_poll_rows(
        spark, [row for history in histories for row in polls(history, history)]
    )
    actual = as_tuples(following.job_events(decoded_df, max_errors).drop("observed_at"))
    expected = [
        (h, *event) for h in histories for event in replay_job_polls(h, max_errors)
    ]
    assert len(actual) == len(expected)
    assert set(actual) == set(expected)


def test_blank_diagnostic_is_preserved_in_latest_status_but_null_in_outcomes(spark):
    decoded_df = decode_poll_rows(
        spark, [make_poll("j", 1, "ERROR", appDiagnostic=" ")]
    )
    assert statuses.latest_status(decoded_df).first().diagnostic == " "
    assert following.job_outcomes(decoded_df).first().diagnostic is None


@pytest.mark.parametrize(
    ("url", "link"),
    [
        ("http://h", "http://h/history/a/1/"),
        (" http://h/\t", "http://h/history/a/1/"),
        ("http://h//", "http://h//history/a/1/"),
        ("http://h/it's ${x}", "http://h/it's ${x}/history/a/1/"),
        (" ", "/history/a/1/"),
        ("", None),
        (None, None),
    ],
)
def test_history_links(spark, url, link):
    apps_df = spark.sql("VALUES ('a'), (''), (NULL) AS apps (app_id)")
    assert as_tuples(statuses.with_history_link(apps_df, url)) == [
        (None, None),
        ("", None),
        ("a", link),
    ]


def test_max_errors_must_be_positive(spark):
    with pytest.raises(ValueError, match="max_errors"):
        following.track_jobs(decode_poll_rows(spark, polls("j", "A")), max_errors=0)
