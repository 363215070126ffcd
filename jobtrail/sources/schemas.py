"""Schema definitions for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """An input table definition. Rows with the same ``key`` are exact duplicates."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...]
    event_time: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def path(self, base_dir: str) -> str:
        """Return the table's path under ``base_dir``, which may be a single file or a folder."""
        return f"{str(base_dir).rstrip('/')}/{self.name}.parquet"


COMMANDS = Table(
    name="commands",
    columns={
        "submission_id": "bigint",
        "argv": "array<string>",
        "invoked_at": "timestamp",
        "login": "string",
        "host_id": "bigint",
    },
    key=("submission_id",),
    required=("submission_id", "invoked_at"),
    event_time="invoked_at",
)

COMMAND_RESPONSES = Table(
    name="command_responses",
    columns={
        "submission_id": "bigint",
        "observed_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    key=("submission_id",),
    required=("submission_id", "observed_at"),
    event_time="observed_at",
)

STATUS_POLLS = Table(
    name="status_polls",
    columns={
        "batch_id": "string",
        "seq": "bigint",
        "observed_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    key=("batch_id", "seq"),
    required=("batch_id", "seq", "observed_at"),
    event_time="observed_at",
)

LOG_PAGES = Table(
    name="log_pages",
    columns={
        "batch_id": "string",
        "fetch_seq": "bigint",
        "observed_at": "timestamp",
        "from_offset": "bigint",
        "http_status": "int",
        "body": "string",
    },
    key=("batch_id", "fetch_seq"),
    required=("batch_id", "fetch_seq", "observed_at", "from_offset"),
    event_time="observed_at",
)

LANDING_LINES = Table(
    name="landing_lines",
    columns={
        "line_id": "bigint",
        "feed": "string",
        "received_at": "timestamp",
        "line": "string",
    },
    key=("line_id",),
    required=("line_id", "received_at"),
    event_time="received_at",
)

_SETTINGS_LAYER = "struct<server_url:string,username:string,history_url:string>"

HOST_SETTINGS = Table(
    name="host_settings",
    columns={
        "host_id": "bigint",
        "host_name": "string",
        "sys_props": _SETTINGS_LAYER,
        "env_vars": _SETTINGS_LAYER,
        "conf_file": _SETTINGS_LAYER,
    },
    key=("host_id",),
    required=("host_id",),
)

EXECUTOR_USAGE = Table(
    name="executor_usage",
    columns={
        "executor_id": "bigint",
        "batch_id": "string",
        "observed_at": "timestamp",
        "alive_ms": "bigint",
        "tasks": "bigint",
        "task_ms": "bigint",
        "peak_mib": "bigint",
    },
    key=("executor_id",),
    required=("executor_id", "batch_id", "observed_at"),
    event_time="observed_at",
)

# Tables whose records can be ingested from landing lines.
FEEDS = (COMMANDS, STATUS_POLLS, LOG_PAGES)
