"""Access to an input folder's tables and the derived views shared by most plans."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import (
    calls,
    following,
    hosts,
    landing,
    logs,
    statuses,
    submissions,
)
from jobtrail.sources import schemas
from jobtrail.sources.landing_files import read_line_files
from jobtrail.sources.tables import check_table, read_table


class Records:
    """Lazy views over a folder of tables. Each table's schema is validated on first use."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.input_dir = input_dir

    def table(self, table: schemas.Table) -> DataFrame:
        """Validate an input table and read it with its declared schema."""
        check_table(self.spark, self.input_dir, table)
        return read_table(self.spark, self.input_dir, table)

    @cached_property
    def responses(self) -> DataFrame:
        """The server's raw responses to commands."""
        return self.table(schemas.COMMAND_RESPONSES)

    @cached_property
    def polls(self) -> DataFrame:
        """The raw status responses."""
        return self.table(schemas.STATUS_POLLS)

    @cached_property
    def pages(self) -> DataFrame:
        """The raw log pages."""
        return self.table(schemas.LOG_PAGES)

    @cached_property
    def hosts(self) -> DataFrame:
        """Each host's resolved connection settings."""
        return hosts.resolve_hosts(self.table(schemas.HOST_SETTINGS))

    @cached_property
    def parsed(self) -> DataFrame:
        """Every command with its parsed command-line fields."""
        return submissions.parse_submissions(self.table(schemas.COMMANDS))

    @cached_property
    def submissions(self) -> DataFrame:
        """Every command, parsed and classified."""
        return submissions.classify_submissions(self.parsed)

    @cached_property
    def submits(self) -> DataFrame:
        """The commands that are valid submissions."""
        return self.submissions.filter("action = 'submit'")

    @cached_property
    def answered(self) -> DataFrame:
        """Every command joined with its server response."""
        return calls.join_command_responses(self.submissions, self.responses)

    @cached_property
    def statuses(self) -> DataFrame:
        """The decoded, deduplicated status responses."""
        return statuses.decode_polls(self.polls)

    @cached_property
    def jobs(self) -> DataFrame:
        """Every polled job, tracked up to its stop row."""
        return following.track_jobs(self.statuses)

    @cached_property
    def lines(self) -> DataFrame:
        """Every job's numbered, deduplicated log lines."""
        return logs.log_lines(self.pages)

    def origins(self, *extra_exprs: str) -> DataFrame:
        """Return every started job with its command's main fields and any ``extra_exprs``."""
        return calls.job_origins(self.submissions, self.responses, *extra_exprs)

    def landing_lines(self, lines_dir: str | None = None) -> DataFrame:
        """Read the lines to ingest from the landing table or the files in ``lines_dir/<feed>/``."""
        if lines_dir is None:
            return self.table(schemas.LANDING_LINES)
        return landing.assign_line_ids(read_line_files(self.spark, lines_dir))
