"""Parse log lines into headers and their continuation lines, such as stack traces and output."""

from pyspark.sql import DataFrame

from jobtrail.functions.sql import with_columns_computed_once, parse_exprs
from jobtrail.operators.ordered import OrderedGroups, total

LEVELS = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")

# Header line format: "yyyy-MM-dd HH:mm:ss.SSS LEVEL Logger: message".
_TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSS")
_HEADER_PATTERN = rf"\A{_TIME_PATTERN} (?:{'|'.join(LEVELS)}) [^ :]++: "

# Group 1 captures the exception class; group 2 captures the separator before the message, if any.
_EXCEPTION_PATTERN = r"\A(?:Caused by: )?([A-Za-z0-9_$.]++)(?<=Exception|Error)(: |\z)"


def parse_log_headers(lines: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``level``, ``logger`` and ``message`` columns. Supports streaming.

    All four are null unless ``line`` is a header line with a valid timestamp, parsed as UTC.
    """
    headers = lines.selectExpr(
        "*", f"regexp_extract(line, r'{_HEADER_PATTERN}', 0) AS _match"
    )
    timestamp_expr = f"try_cast(concat(left(_match, {_TIME_LENGTH}), 'Z') AS TIMESTAMP)"
    field_exprs = {
        "level": "substring_index(_source, ' ', 1)",
        "logger": "substring_index(substring_index(_source, ':', 1), ' ', -1)",
        "message": f"substr(line, {_TIME_LENGTH + 2} + length(_source))",
    }
    timestamped = with_columns_computed_once(
        headers,
        _source=f"substr(_match, {_TIME_LENGTH + 2})",
        logged_at=f"IF(_match != '', {timestamp_expr}, NULL)",
    )
    return timestamped.selectExpr(
        "* EXCEPT (_match, _source)",
        *(
            f"IF(logged_at IS NULL, NULL, {expr}) AS {name}"
            for name, expr in field_exprs.items()
        ),
    )


def group_log_events(lines: DataFrame) -> DataFrame:
    """Group numbered lines into multiline events: a header line and its continuation lines.

    Continuation lines at the start of a log or after a gap form an event without a header. Only
    continuation lines are sorted; each consecutive run is then joined to the preceding line.
    """
    parsed = parse_log_headers(lines.selectExpr("batch_id", "line_no", "line"))
    headers = parsed.filter("logged_at IS NOT NULL").drop("line")
    continuation_lines = parsed.filter("logged_at IS NULL").selectExpr(
        "batch_id", "line_no", "coalesce(line, '') AS line"
    )
    # Gaps and islands: line_no - rank is constant within a run of consecutive lines.
    details = (
        OrderedGroups.by_number(continuation_lines, ["batch_id"], "line_no")
        .scan(rank=total("1"))
        .groupBy(*parse_exprs("batch_id", "line_no - rank AS stretch"))
        .agg(
            *parse_exprs(
                "min(line_no) - 1 AS line_no",
                "count(*) AS detail_lines",
                r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n') AS detail",
            )
        )
    )
    return headers.join(details, ["batch_id", "line_no"], "full").selectExpr(
        "batch_id",
        "line_no + int(logged_at IS NULL) AS first_line_no",
        "coalesce(detail_lines, 0) + int(logged_at IS NOT NULL) AS lines",
        "logged_at",
        "level",
        "logger",
        "message",
        "detail",
    )


def get_last_exceptions(lines: DataFrame) -> DataFrame:
    """Return each job's exception count and the class and message of its last exception.

    Jobs without exceptions are omitted. The last exception in a stack trace is the root cause.
    """
    header, class_name, separator = (
        f"regexp_extract(line, r'{_EXCEPTION_PATTERN}', {i})" for i in range(3)
    )
    return (
        lines.filter(f"line RLIKE r'{_EXCEPTION_PATTERN}'")
        .groupBy("batch_id")
        .agg(
            *parse_exprs(
                "count(*) AS found",
                "max(line_no) AS line_no",
                "max_by(line, line_no) AS line",
            )
        )
        .selectExpr(
            "batch_id",
            "found AS exception_lines",
            "line_no",
            f"{class_name} AS exception_class",
            f"IF({separator} != '', substr(line, length({header}) + 1), NULL) AS message",
        )
    )
