"""Tests for command-line parsing rules."""

import json

import pytest

from jobtrail.operators import requests, submissions
from jobtrail.plans.records import Records
from jobtrail.sources.schemas import COMMANDS
from tests.building import make_command, make_dataframe
from tests.comparing import as_dicts, as_tuples, assert_same_rows

SUBMITTED_BY_KEY = "spark.kubernetes.driver.label.submitted-by"

CASES = {
    "--name n --class M a.jar": {
        "action": "submit",
        "batch_type": "SPARK",
        "name": "n",
    },
    "--py-files x.py,y.zip m.py p q": {
        "batch_type": "PYSPARK",
        "resource": "m.py",
        "args": ["p", "q"],
        "py_files": ["x.py", "y.zip"],
    },
    "m.py --arg1 v": {"args": [], "dropped_tokens": ["--arg1", "v"]},
    "--verbose m.py": {"reject_reason": "MISSING_RESOURCE"},
    "--name=x m.py": {"reject_reason": "MISSING_RESOURCE", "name": None},
    "--verbose -x m.py": {"resource": "m.py", "args": ["-x"]},
    "--verbose -x.py m.py": {"resource": "-x.py", "args": ["m.py"]},
    "--verbose '' m.py": {"resource": "m.py", "dropped_tokens": ["--verbose", ""]},
    "--name --class m.py": {"name": "--class", "class_name": None, "action": "submit"},
    "--name --verbose m.py": {"name": "--verbose", "resource": "m.py"},
    "--name a m.py --name b --name": {"name": "b", "dropped_tokens": ["--name"]},
    "--name,--class x m.py": {"name": None, "dropped_tokens": ["--name,--class", "x"]},
    "-c k=v a.jar": {"class_name": "k=v", "conf": []},
    "--class A -c B a.jar": {"class_name": "B"},
    "--conf a=b=c --conf d= --conf =e --conf f m.py": {
        "conf": [("a", "b=c"), ("d", "")],
        "dropped_tokens": ["--conf", "=e", "--conf", "f"],
    },
    "--conf spark.cores.max=4 --total-executor-cores 1 m.py": {
        "conf": [("spark.cores.max", "1")]
    },
    "--total-executor-cores 1 --conf spark.cores.max=4 m.py": {
        "conf": [("spark.cores.max", "4")]
    },
    "--jars ' a,\t,b\n,' --jars a m.py": {"jars": ["a", "b", "a"]},
    "--archives 'e.tgz#env,\u00a0' m.py": {"archives": ["e.tgz#env", "\u00a0"]},
    "x m.py b.jar m.py": {"resource": "m.py", "args": ["x", "b.jar", "m.py"]},
    "--class M A.JAR": {"reject_reason": "MISSING_RESOURCE"},
    "local:///app": {"reject_reason": "MISSING_CLASS"},
    "--class '' oss://bucket/app": {"reject_reason": "MISSING_CLASS"},
    "--status a --kill b": {"action": "reject", "reject_reason": "STATUS_AND_KILL"},
    "--status '' m.py": {"action": "status", "status_batch_id": ""},
    "--kill b --deploy-mode client": {"action": "kill", "deploy_warning": None},
    "": {"action": "help", "args": [], "batch_type": "SPARK"},
    "--help": {"action": "help"},
    "-h m.py": {"action": "submit", "args": ["-h"]},
    "--deploy-mode CLIENT m.py": {"deploy_warning": "CLIENT_UNSUPPORTED"},
    "--deploy-mode 'cluster\n' m.py": {"deploy_warning": "INVALID_MODE"},
    "--conf spark.submit.deployMode=client m.py": {"deploy_warning": None},
    "--properties-file p.py m.py": {
        "resource": "m.py",
        "dropped_tokens": ["--properties-file", "p.py"],
    },
}


def classify_command_lines(spark, *lines):
    commands_df = make_dataframe(
        spark, COMMANDS, [make_command(i, line) for i, line in enumerate(lines)]
    )
    return submissions.classify_submissions(submissions.parse_submissions(commands_df))


@pytest.fixture(scope="module")
def parsed_cases(spark):
    return dict(
        zip(
            CASES,
            as_dicts(classify_command_lines(spark, *CASES).orderBy("submission_id")),
        )
    )


@pytest.mark.parametrize("line", CASES)
def test_parses_command_line(parsed_cases, line):
    assert {field: parsed_cases[line][field] for field in CASES[line]} == CASES[line]


def test_every_option_takes_one_value(spark):
    assert len(submissions.KNOWN_OPTIONS) == 24
    argv = [
        token
        for option in submissions.KNOWN_OPTIONS
        for token in (option, f"k={option}")
    ]
    (row,) = as_dicts(classify_command_lines(spark, argv))
    for option, field in submissions.SCALAR_OPTIONS.items():
        assert row[field] == f"k={option}"
    for option, field in submissions.LIST_OPTIONS.items():
        assert row[field] == [f"k={option}"]
    shorthand_conf = {
        key: f"k={option}" for option, key in submissions.SETTING_OPTIONS.items()
    }
    assert dict(row["conf"]) == shorthand_conf | {"k": "--conf"}
    assert row["args"] == []


def test_null_tokens_are_dropped_before_option_parsing(spark):
    submissions_df = classify_command_lines(
        spark, None, [None, "-h"], ["--name", None, "n", "m.py"]
    )
    assert as_tuples(submissions_df.select("submission_id", "action", "name")) == [
        (0, "help", None),
        (1, "help", None),
        (2, "submit", "n"),
    ]


def test_long_command_line_is_parsed_without_truncation(spark):
    argv = [token for i in range(20_000) for token in ("--conf", f"k{i % 15_000}={i}")]
    (row,) = as_dicts(
        classify_command_lines(spark, [*argv, "m.py"]).select("conf", "resource")
    )
    assert len(row["conf"]) == 15_000
    assert dict(row["conf"])["k0"] == "15000"
    assert row["resource"] == "m.py"


def test_effective_conf_precedence(spark):
    line = f"--proxy-user u --conf hive.server2.proxy.user=v --conf {SUBMITTED_BY_KEY}=me m.py"
    assert as_tuples(
        requests.effective_conf(classify_command_lines(spark, "m.py", line, "a.jar"))
    ) == [
        (0, SUBMITTED_BY_KEY, "spark-submit", "default"),
        (0, "spark.submit.deployMode", "cluster", "forced"),
        (1, "hive.server2.proxy.user", "u", "forced"),
        (1, SUBMITTED_BY_KEY, "me", "user"),
        (1, "spark.submit.deployMode", "cluster", "forced"),
    ]


def test_request_json_omits_empty_fields(spark, configure):
    configure({"spark.sql.jsonGenerator.ignoreNullFields": False})
    argv = ["--queue", "", "--name", "", "--jars", ",", "m.py", 'say "hi"\n\x00报']
    (row,) = as_dicts(requests.build_requests(classify_command_lines(spark, argv)))
    assert json.loads(row["request_json"]) == {
        "batchType": "PYSPARK",
        "resource": "m.py",
        "name": "spark-submit-job",
        "conf": {
            SUBMITTED_BY_KEY: "spark-submit",
            "spark.submit.deployMode": "cluster",
            "spark.yarn.queue": "",
        },
        "args": ['say "hi"\n\x00报'],
    }


def test_canonical_commands_produce_identical_requests(spark, messy_dir):
    original_df = Records(spark, messy_dir).submissions
    canonical_df = submissions.build_canonical_commands(original_df)
    reparsed_df = submissions.classify_submissions(
        submissions.parse_submissions(canonical_df)
    )
    assert_same_rows(
        requests.build_requests(reparsed_df), requests.build_requests(original_df)
    )
    assert reparsed_df.filter("size(dropped_tokens) > 0").count() == 0
