"""Assemble logs from fetched pages and check them for completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtrail.functions.sql import parse_exprs
from jobtrail.operators import logs
from jobtrail.operators.logs import PAGE_SIZE
from jobtrail.operators.ordered import OrderedGroups
from jobtrail.plans.records import Records
from jobtrail.sources.outputs import Outputs

BLOCK_LINES = 1000


def assemble_logs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each job's numbered, deduplicated log lines, with gaps marked."""
    return logs.assemble_logs(Records(spark, input_dir).pages)


def archive_job_logs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every log as text blocks of up to 1,000 lines, and return their manifest.

    Writes ``archive`` (read it with :func:`read_archived_log`), ``manifest``, whose sizes and
    checksums are computed from the stored blocks, and ``unusable_pages``. Blocks are stored as
    table rows rather than files, since millions of short logs would create too many small files.
    """
    records = Records(spark, input_dir)
    outputs = Outputs.of(spark, "archive_job_logs", input_dir, output_dir)
    sorted_lines_expr = r"sort_array(collect_list(struct(line_no, concat(nvl(line, 'null'), '\n') AS text)))"
    blocks = (
        records.lines.groupBy(
            *parse_exprs("batch_id", f"line_no DIV {BLOCK_LINES} AS block")
        )
        .agg(
            *parse_exprs(
                "min(line_no) AS first_line_no",
                "max(line_no) AS last_line_no",
                "count(*) AS lines",
                f"array_join({sorted_lines_expr}.text, '') AS content",
            )
        )
        .sortWithinPartitions("batch_id", "block")
    )
    unusable_pages = (
        logs.decode_pages(records.pages)
        .filter("kind != 'ok'")
        .selectExpr(*records.pages.columns, "kind AS reason")
        .distinct()
    )
    archive = outputs.tables({"archive": blocks, "unusable_pages": unusable_pages})[
        "archive"
    ]
    manifest = archive.selectExpr(
        "* EXCEPT (content)",
        "bigint(octet_length(content)) AS bytes",
        "sha2(content, 256) AS sha256",
    )
    return outputs.table("manifest", manifest)


def read_archived_log(spark: SparkSession, output_dir: str, batch_id: str) -> DataFrame:
    """Read one job's ``(block, content)`` rows, in order, from the ``archive_job_logs`` output."""
    archive = spark.read.parquet(f"{output_dir}/archive")
    return (
        archive.filter(col("batch_id") == batch_id)
        .select("block", "content")
        .orderBy("block")
    )


def log_fetch_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit each job's log fetches for redundancy, errors and inconsistencies.

    ``refetched`` counts duplicate line fetches, and ``conflicts`` counts the line numbers whose
    text differs between pages.
    """
    # Emit one row per page plus one per line, so that each page is decoded only once.
    entries = (
        logs.decode_pages(Records(spark, input_dir).pages)
        .selectExpr("*", "size(lines) AS size")
        .selectExpr("*", "posexplode(array_prepend(lines, '')) AS (pos, line)")
        .selectExpr(
            "batch_id",
            "IF(pos = 0, struct(fetch_seq, kind, size, row_count), NULL) AS page",
            "IF(pos > 0, from_offset + pos - 1, NULL) AS line_no",
            "xxhash64(line, line IS NULL) AS version",
        )
    )
    return (
        entries.groupBy("batch_id", "page", "line_no")
        .agg(*parse_exprs("min(version) != max(version) AS disputed"))
        .groupBy("batch_id")
        .agg(
            *parse_exprs(
                "count(page) AS pages",
                "count_if(page.kind = 'fetch_error') AS failed",
                "count_if(page.kind = 'malformed') AS malformed",
                "count_if(page.kind = 'ok' AND page.size = 0) AS empty",
                "count_if(page.row_count != page.size) AS miscounted",
                "count(line_no) AS lines",
                "sum(page.size) - count(line_no) AS refetched",
                "count_if(disputed) AS conflicts",
            )
        )
    )


def log_refetch_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the page requests needed to fill gaps in stored logs and recover truncated tails.

    A log may be truncated if the job's last page is unusable or full. Nothing is fetched.
    """
    page_ranges = (
        logs.decode_pages(Records(spark, input_dir).pages)
        .selectExpr("*", f"kind != 'ok' OR size(lines) = {PAGE_SIZE} AS may_go_on")
        .groupBy("batch_id", "from_offset")
        .agg(
            *parse_exprs(
                "from_offset + nullif(max(size(lines)), 0) AS to_offset",
                "max(fetch_seq) AS fetch_seq",
                "max_by(may_go_on, fetch_seq) AS may_go_on",
            )
        )
    )
    ordered_ranges = OrderedGroups.by_number(page_ranges, ["batch_id"], "from_offset")
    # Split gaps into pages in two stages, so that a large gap never produces one huge array.
    stride = PAGE_SIZE * 10_000
    gap_requests = (
        logs.find_line_gaps(ordered_ranges)
        .selectExpr(
            "*", f"explode(sequence(hole_start, hole_end - 1, {stride})) AS start"
        )
        .selectExpr("*", f"least(hole_end, start + {stride}) - 1 AS stop")
        .selectExpr("*", f"explode(sequence(start, stop, {PAGE_SIZE})) AS from_offset")
        .selectExpr(
            "batch_id",
            "from_offset",
            f"int(least(hole_end - from_offset, {PAGE_SIZE})) AS size",
            "'hole' AS reason",
        )
    )
    tail_requests = (
        ordered_ranges.rows()
        .groupBy("batch_id")
        .agg(
            *parse_exprs(
                "max_by(may_go_on, fetch_seq) AS may_go_on", "max(to_offset) AS reach"
            )
        )
        .filter("may_go_on")
        .selectExpr("batch_id", "coalesce(reach, 0)", f"{PAGE_SIZE}", "'tail'")
    )
    return gap_requests.union(tail_requests)
