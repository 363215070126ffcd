"""Helpers for building small test tables."""

import json
import shlex
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from jobtrail.sources import schemas

START = datetime(2025, 5, 31, 22, 0, tzinfo=timezone.utc)

_TABLES = [
    schemas.COMMANDS,
    schemas.COMMAND_RESPONSES,
    schemas.STATUS_POLLS,
    schemas.LOG_PAGES,
    schemas.LANDING_LINES,
    schemas.HOST_SETTINGS,
    schemas.EXECUTOR_USAGE,
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    schemas.HOST_SETTINGS.columns["conf_file"]: pa.struct(
        dict.fromkeys(["server_url", "username", "history_url"], pa.string())
    ),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_command(
    command_id: int, command_line: str | list | None, seconds=0, login="ana", host=1
) -> tuple:
    argv = shlex.split(command_line) if isinstance(command_line, str) else command_line
    return command_id, argv, at(seconds), login, host


def make_response(command_id: int, seconds=1, http_status=200, **body_fields) -> tuple:
    return command_id, at(seconds), http_status, json.dumps(body_fields)


def make_poll(
    batch_id: str, seq: int, state: str | None, seconds=None, **body_fields
) -> tuple:
    """Build a poll row; state ``x`` simulates a failed request and ``?`` a malformed body."""
    body = "{broken" if state == "?" else json.dumps({"state": state, **body_fields})
    return (
        batch_id,
        seq,
        at(2 * seq if seconds is None else seconds),
        503 if state == "x" else 200,
        body,
    )


def polls(batch_id: str, states: str) -> list[tuple]:
    """Build one poll per token, starting at seq 0; ``_`` skips a seq and ``null`` has no state."""
    return [
        make_poll(batch_id, seq, None if state == "null" else state)
        for seq, state in enumerate(states.split())
        if state != "_"
    ]


def make_page(
    batch_id: str, fetch_seq: int, offset: int, lines: list | None, seconds=None
) -> tuple:
    body = json.dumps({"logRowSet": lines, "rowCount": len(lines or [])})
    return (
        batch_id,
        fetch_seq,
        at(fetch_seq if seconds is None else seconds),
        offset,
        200,
        body,
    )


def _to_arrow_table(table: schemas.Table, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, table: schemas.Table, rows: list[tuple]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Append a Parquet file to each given table in ``data_dir``; create other missing tables empty."""
    for table in _TABLES:
        table_dir = Path(table.path(data_dir))
        if table.name in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = (
                table_dir
                / f"part-{len(list(table_dir.iterdir())):04d}-{uuid.uuid4().hex}.parquet"
            )
            pq.write_table(
                _to_arrow_table(table, rows_by_table.get(table.name, [])), part_file
            )
    return str(data_dir)
