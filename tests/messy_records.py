"""Generate random records covering the edge cases the table schemas allow.

All data is synthetic, including the credentials and malformed bodies. Values are drawn from very
small pools so that ties, duplicates, gaps and boundary values occur frequently.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from jobtrail.operators.statuses import STATUS_FIELDS
from jobtrail.sources.schemas import FEEDS
from tests.building import at

FIELD_BY_COLUMN = {column: field for field, (column, _) in STATUS_FIELDS.items()}

NAMES = [
    "nightly",
    "nightly",
    "nightly",
    "Nightly",
    "报表",
    "𝒳",
    "ｚ",
    "a b",
    "load",
    "sync",
    "",
]
LOGINS = ["scheduler", "scheduler", "ana", "Ana", "", None]
SETTINGS = [
    "a=1",
    "a=2",
    "a.b=",
    "a-b=x=y",
    "=lost",
    "bare",
    " a=1",
    "spark.executor.memory=4G",
    "spark.yarn.queue=root.b",
    "spark.submit.deployMode=client",
    "hive.server2.proxy.user=eve",
    "hive.server2.proxy.user=",
    "spark.kubernetes.driver.label.submitted-by=me",
    "db.Password=made-up",
    "api.token=made-up",
    "url=x?SECRET=made-up",
    "note=token",
    "secret=",
]
PACKAGES = [
    "g:a:1.2",
    "g:a:1.10",
    "g:a:1.02",
    "g:a:1.2.0",
    "g:b:1",
    "g:b:2",
    "g:c:1-beta",
    "G:a:9",
    "g:a",
    "g::1",
    "g:d:1234567890",
]
OPTIONS = {
    "--conf": SETTINGS,
    "--queue": ["root.a.x", "root.a", "root..b.", ".hidden", "Root", ""],
    "--executor-memory": ["4g", "512", "1TB", "1.5g", " 2g", "", "0004mb", "4g\n"],
    "--num-executors": ["2", "007", "-1", "1234567", "0"],
    "--driver-cores": ["2", "two"],
    "--proxy-user": ["eve", "bob", ""],
    "--deploy-mode": ["cluster", "CLIENT", "local", "", " cluster"],
    "--jars": ["a.jar", " b.jar ,,a.jar\t", "c.jar", "d.jar ", ","],
    "--files": ["a.jar", "e.txt#e", "f.txt"],
    "--properties-file": ["p.py"],
    "-c": ["Main", ""],
    "--master": ["k8s", "lost.jar", "-x"],
}
EDGE_CASE_TOKENS = [
    None,
    "",
    "-h",
    "--verbose",
    "--name=x",
    "--",
    "-odd.py",
    "--conf",
    "other.jar",
]
PATHS = [
    "input=/a",
    "input=/b",
    "input=/c",
    "input=",
    "output=/a",
    "output=/b",
    "output=/c",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    '{"state":"FINI',
    "<html>",
    '{"createTime":"1"}',
]
DIAGNOSTICS = [
    None,
    "",
    " \n",
    "Out of heap on node-7",
    " Out of heap on node-8\nat x",
    "No  folder",
]
LOG_LINES = [
    None,
    "",
    "  ",
    "\tat a.B(B.java:1)",
    "Caused by: a.BError: why: TimeOut ",
    "a.$CException",
    "Error: ",
    "a.BErrors: no",
    " a.BError",
    "İK Größe abc1def ABC abc",
    "two\nlines\r",
    "2025-02-30 10:00:00.000 ERROR App: no such day",
    "2025-06-01 10:00:00.000 info App: lower",
    "2025-06-01 10:00:00.000 INFO App: ",
    "2025-06-01 10:00:01.500 WARN A\tb: ERROR timeout 7",
    "2025-06-01 10:00:59.999 ERROR App: broke\r",
    "2025-06-01 10:00:30.000 ERROR App: a: b",
    "2025-06-01 10:01:00.000 FATAL App: gone",
    "2025-06-01 10:00:00.000 ERROR a b: spaced",
]
URLS = [None, None, "", " ", "http://h", " http://h/ ", "http://h//", "http://h/api/v1"]


def _random_argv(rng: random.Random, job_ids: list[str]) -> list | None:
    if rng.random() < 0.3:
        job_id = rng.choice([*job_ids, "", "unknown"])
        control_commands = [["--status", job_id], ["--kill", job_id]] * 5
        return rng.choice(
            [
                *control_commands,
                ["--kill", job_id, "--status", ""],
                None,
                [None, "-h"],
                [],
            ]
        )
    arg_groups = [
        ["--name", rng.choice(NAMES)],
        [rng.choice(["m.py"] * 5 + ["a.jar", "oss://x", "x"])],
    ]
    for option in rng.choices([*OPTIONS, *["--conf"] * 8], k=rng.choice([0, 0, 2, 9])):
        arg_groups.append([option, rng.choice(OPTIONS[option])])
    if len(arg_groups) > 2:
        arg_groups.append(["--packages", ",".join(rng.choices(PACKAGES, k=3))])
        arg_groups.append(
            rng.sample(PATHS, 3) + rng.sample(EDGE_CASE_TOKENS, rng.choice([0, 1, 2]))
        )
    rng.shuffle(arg_groups)
    return [token for group in arg_groups for token in group]


def _random_status_body(
    rng: random.Random, job_id: str, state: str | None, name: str | None = None
) -> str:
    fields = {
        "id": rng.choice([job_id] * 12 + [job_id.upper(), "", None]),
        "user": rng.choice(LOGINS),
        "name": rng.choice([name] * 3 + [None]),
        "appId": rng.choice(["app"] * 6 + ["", None]),
        "appState": rng.choice([None] * 6 + ["FAILED", "KILLED", ""]),
        "appDiagnostic": rng.choice(DIAGNOSTICS),
        FIELD_BY_COLUMN["server_instance"]: rng.choice(["one"] * 6 + ["two", "", None]),
        "state": state,
    }
    return json.dumps(fields)


def _random_polls(
    rng: random.Random, job_id: str, start: float, count: int
) -> list[tuple]:
    rows = []
    name = rng.choice(NAMES)
    remaining_failures = 0
    seconds = start
    for seq in range(count):
        seconds += rng.choice([0, 10, 10, 10, 20, 60, 60.000001, 300, -20])
        if not remaining_failures and rng.random() < 0.08:
            remaining_failures = rng.randint(1, 4 if seq < count - 20 else 7)
        if remaining_failures:
            remaining_failures -= 1
            response = rng.choice([None, 199, 300, 503]), '{"state":"FINISHED"}'
        elif seq >= count - 2 or (count < 20 and rng.random() < 0.03):
            state = rng.choice(
                ["FINISHED"] * 6 + ["ERROR"] * 4 + ["CANCELED", "finished"]
            )
            response = 200, _random_status_body(rng, job_id, state, name)
        elif count < 20 and rng.random() < 0.03:
            response = 299, rng.choice(MALFORMED_BODIES)
        else:
            response = 200, _random_status_body(
                rng, job_id, rng.choice(["RUNNING"] * 5 + ["PENDING", "", None]), name
            )
        rows += [(job_id, seq, at(seconds), *response)] * rng.choice(
            [0] + [1] * 25 + [2, 3]
        )
    return rows


def _random_pages(
    rng: random.Random, job_id: str, start: float, count: int
) -> list[tuple]:
    rows, offset = [], rng.choice([0, 0, 0, 2])
    for fetch_seq in rng.sample(range(2 * count), count):
        lines = rng.choices(LOG_LINES, k=rng.choice([0, 1, 3, 6, 9] * 9 + [100]))
        page = {
            "logRowSet": lines or None,
            "rowCount": rng.choice([len(lines)] * 5 + [None, 5]),
        }
        invalid_bodies = [
            *MALFORMED_BODIES,
            '{"logRowSet":"gone"}',
            '{"rowCount":2147483648}',
        ]
        body = json.dumps(page) if rng.random() < 0.9 else rng.choice(invalid_bodies)
        row = job_id, fetch_seq, at(start + 10 * rng.randint(0, 9)), offset
        rows += [(*row, rng.choice([200] * 15 + [None, 404]), body)] * rng.choice(
            [1, 1, 1, 2]
        )
        offset = max(
            0, offset + len(lines) + rng.choice([0] * 12 + [-4, -2, 1, 3, 250])
        )
    return rows


def _random_landing_lines(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    tz = timezone(timedelta(hours=-7, minutes=-30))
    rows = []
    for line_id in rng.sample(range(1000), 250):
        feed = rng.choice(FEEDS)
        record = dict(zip(feed.columns, rng.choice(tables[feed.name][:60])))
        other_record = dict(zip(feed.columns, rng.choice(tables[feed.name])))
        column = rng.choice(list(record))
        edge_case_values = [
            None,
            -1,
            1.5,
            True,
            "new",
            [1],
            2**31,
            "2025-02-30T10:00:00Z",
            "2025-06-01T10:00:00",
        ]
        record[column] = rng.choice(
            [
                record[column],
                other_record[column],
                other_record[column],
                rng.choice(edge_case_values),
            ]
        )
        line = json.dumps(
            record,
            default=lambda timestamp: datetime.isoformat(timestamp.astimezone(tz)),
        )
        line = rng.choice(
            [line] * 12 + [f" {line}\t", line[:-1], f"{line}x", f"[{line}]", None, ""]
        )
        rows.append(
            (line_id, rng.choice([feed.name] * 20 + [None, "Commands"]), at(0), line)
        )
    return rows


def _random_settings_layer(rng: random.Random) -> dict | None:
    layer = {
        "server_url": rng.choice(URLS),
        "username": rng.choice(LOGINS),
        "history_url": rng.choice(URLS),
    }
    return rng.choice([layer, layer, None])


def _random_executor_usage(rng: random.Random, job_ids: list[str]) -> list[tuple]:
    metric_values = [None, -1, 0, 0, 500, 500, 2048, 9000, 3_600_000]
    rows = [
        (usage_id, rng.choice(job_ids), at(0), *rng.choices(metric_values, k=4))
        for usage_id in range(4 * len(job_ids))
    ]
    return rows + rows[::7]


def generate_messy_tables(seed: int, num_jobs: int = 120) -> dict[str, list[tuple]]:
    """Generate rows for all tables, with polls and log pages skewed towards the first job."""
    rng = random.Random(seed)
    job_ids = [f"job-{i}" for i in range(num_jobs)]
    start_by_job = {job_id: 300 * rng.randint(0, 50) for job_id in job_ids}
    tables = {
        "commands": [],
        "command_responses": [],
        "status_polls": [],
        "log_pages": [],
    }
    for job_id, start in start_by_job.items():
        is_hot_key = job_id == job_ids[0]
        tables["status_polls"] += _random_polls(
            rng, job_id, start, 300 if is_hot_key else rng.randint(0, 12)
        )
        tables["log_pages"] += _random_pages(
            rng, job_id, start, 100 if is_hot_key else rng.randint(0, 4)
        )
    for command_id, job_id in zip(
        rng.sample(range(10 * num_jobs), 2 * num_jobs), job_ids * 2
    ):
        seconds = start_by_job[job_id] + rng.choice([0, 0, 0, 20, 600])
        host_id = rng.choice([None, *range(14)])
        tables["commands"].append(
            (
                command_id,
                _random_argv(rng, [job_id] * 8),
                at(seconds),
                rng.choice(LOGINS),
                host_id,
            )
        )
        status_body = _random_status_body(
            rng, job_id, rng.choice(["PENDING", "FINISHED", "ERROR"])
        )
        response = rng.choice([200] * 12 + [None, 500]), rng.choice(
            [status_body] * 70 + MALFORMED_BODIES
        )
        delay = rng.choice([0, 10, 10, 10, 60, 60.000001, -1])
        tables["command_responses"] += [
            (command_id, at(seconds + delay), *response)
        ] * rng.choice([0] + [1] * 9 + [2])
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {
        "landing_lines": _random_landing_lines(rng, tables),
        "host_settings": [
            (
                n,
                f"h{n}",
                _random_settings_layer(rng),
                _random_settings_layer(rng),
                _random_settings_layer(rng),
            )
            for n in range(12)
        ],
        "executor_usage": _random_executor_usage(
            rng, [*job_ids, "unpolled", *job_ids[:1] * 40]
        ),
    }
