"""Reconstruct each job's numbered log lines from overlapping log pages."""

from pyspark.sql import DataFrame

from jobtrail.functions.documents import is_http_success, parse_json_object
from jobtrail.functions.sql import with_columns_computed_once, parse_exprs
from jobtrail.operators.joins import skew_semi_join
from jobtrail.operators.ordered import OrderedGroups, running_max

# The schema of a log page response, and the number of lines in a full page.
PAGE_FIELDS = {"logRowSet": "array<string>", "rowCount": "int"}
PAGE_SIZE = 100

# The response body returned when a job has no new log lines.
_EMPTY_PAGE = '{"logRowSet":[],"rowCount":0}'


def decode_pages(log_pages: DataFrame) -> DataFrame:
    """Add ``kind``, ``lines`` and the reported ``row_count`` to each page. Supports streaming.

    ``kind`` is ``fetch_error``, ``malformed`` or ``ok``. ``lines`` is never null, and is empty
    unless the page is ``ok``.
    """
    page_expr = (
        f"IF({is_http_success()}, {parse_json_object('body', PAGE_FIELDS)}, NULL)"
    )
    return with_columns_computed_once(log_pages, _page=page_expr).selectExpr(
        "* EXCEPT (_page)",
        f"""CASE WHEN NOT {is_http_success()} THEN 'fetch_error'
                 WHEN _page IS NULL THEN 'malformed' ELSE 'ok' END AS kind""",
        "coalesce(_page.logRowSet, array()) AS lines",
        "_page.rowCount AS row_count",
    )


def _decode_non_empty_pages(log_pages: DataFrame) -> DataFrame:
    """Decode the pages that contain lines. Predicate pushdown skips most of the other pages."""
    candidate_pages = log_pages.filter(
        f"http_status BETWEEN 200 AND 299 AND body != '{_EMPTY_PAGE}'"
    )
    return decode_pages(candidate_pages).filter("size(lines) > 0")


def fetched_lines(log_pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid pages into lines with a ``line_no``, keeping duplicates. Supports streaming."""
    return (
        _decode_non_empty_pages(log_pages)
        .selectExpr("*", "from_offset + size(lines) AS to_offset")
        .selectExpr("* EXCEPT (lines)", "posexplode(lines) AS (_position, line)")
        .selectExpr("*", "from_offset + _position AS line_no")
        .select(
            "batch_id", "line_no", "line", "fetch_seq", "observed_at", *extra_columns
        )
    )


def log_lines(log_pages: DataFrame) -> DataFrame:
    """Return ``(batch_id, line_no, line, observed_at)`` from the earliest fetch of each line."""
    # Aggregate text and timestamp separately so an unused column is pruned before the shuffle.
    return _deduplicate_lines(
        fetched_lines(log_pages), line="line", observed_at="observed_at"
    )


def _deduplicate_lines(lines: DataFrame, **columns: str) -> DataFrame:
    """Keep the earliest fetch per job and line number. This key spreads large logs across tasks."""
    agg_exprs = (
        f"min_by({expr}, fetch_seq) AS {name}" for name, expr in columns.items()
    )
    # Filter null keys explicitly so a downstream join cannot infer the filter for just one branch.
    # Branches that read the same columns can then reuse one shuffle.
    return (
        lines.filter("batch_id IS NOT NULL AND line_no IS NOT NULL")
        .groupBy("batch_id", "line_no")
        .agg(*parse_exprs(*agg_exprs))
    )


def log_lines_for_jobs(log_pages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return :func:`log_lines` for the given jobs, without decoding the pages of other jobs."""
    return log_lines(skew_semi_join(log_pages, jobs, "batch_id", along="fetch_seq"))


def find_line_gaps(page_ranges: OrderedGroups) -> DataFrame:
    """Return missing line ranges as ``(batch_id, hole_start, hole_end)``, with an exclusive end.

    ``page_ranges`` holds page start and end offsets, ordered by ``from_offset`` (``to_offset`` is
    null for an empty page). The lines themselves do not need to be exploded or shuffled.
    """
    return (
        page_ranges.scan(reach=running_max("to_offset"))
        .filter("to_offset IS NOT NULL AND from_offset > coalesce(reach, 0)")
        .selectExpr(
            "batch_id", "coalesce(reach, 0) AS hole_start", "from_offset AS hole_end"
        )
    )


def assemble_logs(log_pages: DataFrame) -> DataFrame:
    """Return each job's deduplicated lines, with the preceding gap's size as ``missing_before``."""
    offset_columns = "from_offset", "to_offset"
    # Neither branch can prune the struct's fields, so both reuse the same shuffle.
    lines = _deduplicate_lines(
        fetched_lines(log_pages, *offset_columns),
        first="struct(line, from_offset, to_offset)",
    ).select("batch_id", "line_no", "first.*")
    page_ranges = lines.select("batch_id", *offset_columns)
    gaps = find_line_gaps(
        OrderedGroups.by_number(
            page_ranges, ["batch_id"], "from_offset", "to_offset", distinct=True
        )
    ).selectExpr("batch_id", "hole_end AS line_no", "hole_end - hole_start AS missing")
    return lines.join(gaps, ["batch_id", "line_no"], "left").selectExpr(
        "batch_id", "line_no", "line", "coalesce(missing, 0) AS missing_before"
    )
