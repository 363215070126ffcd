"""Parquet upserts whose cost scales with the size of the change rather than the table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobtrail.functions.sql import parse_exprs
from jobtrail.functions.times import MICROS_PER_SECOND, truncate_utc_date
from jobtrail.sources.folders import Folder

_FAN_IN = 8
_KEYS_MARK, _CHANGE_MARK = "_keys-", "_change-"
# Per-row metadata: the timestamp in microseconds, the commit number that wrote the row, whether it
# is live (false for a tombstone), and whether its key is known to be absent from all older runs.
_METADATA_COLUMNS = {
    "_time": "bigint",
    "_change": "bigint",
    "_stands": "boolean",
    "_is_new": "boolean",
}


class KeyedTable:
    """A merge-on-read table stored as LSM-style sorted *runs*, exposing the latest row per key.

    Writes happen in numbered epochs, such as streaming micro-batches; epoch 0 resets the table.
    Each epoch writes one run. Every eighth also compacts the previous seven, every 64th the seven
    compacted runs before those, and so on, so write amplification is logarithmic.

    A run is written to an inactive folder and committed with a marker file, so epochs are atomic
    and replayed epochs are skipped. Only a single writer is supported.

    Runs are partitioned by ``time_col`` truncated to ``period``, and sorted by ``time_col``. If it
    is a key, ``since`` (in microseconds) limits a read to rows with a null or at least that time.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        time_col: str,
        period: str,
    ):
        self.folder = folder
        self.keys = list(keys)
        self._spark = folder.spark
        self._schema = schema
        self._time = time_col
        self._period = period

    @property
    def next_epoch(self) -> int:
        """The epoch after the last committed one, or 0 if the table has never been written."""
        return _read_last_change(self.folder)[1] + 1

    def read(self, since: int | None = None) -> DataFrame:
        """Return the table's current rows."""
        runs = _get_active_runs(_read_last_change(self.folder)[0])
        versions = self._versions(runs)
        if since is not None:
            if self._time not in self.keys:
                raise ValueError(f"{self._time} must be a key to read from a time on")
            start_period = truncate_utc_date(
                f"timestamp_micros({since:d}L)", self._period
            )
            versions = versions.filter(f"period IS NULL OR period >= {start_period}")
            versions = versions.filter(f"_time IS NULL OR _time >= {since:d}L")
        return _get_current_rows(versions, self.keys, len(runs))

    def upsert(self, epoch: int, df: DataFrame, keep: str = "true") -> None:
        """Upsert ``df`` by key with no lookup of existing rows. Rows failing ``keep`` are deletes."""
        if self._is_due(epoch):
            flags = f"({keep}) IS TRUE AS _stands", "false AS _is_new"
            self._write_run(epoch, df.selectExpr("*", *flags))

    def merge(
        self,
        epoch: int,
        df: DataFrame,
        group_cols: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        since: int | None = None,
    ) -> None:
        """Replace each group present in ``df`` with ``combine`` applied to its old and new rows.

        Rows before ``since`` are neither read nor replaced, and ``combine`` must not return any.
        """
        if self._is_due(epoch):
            groups = df.select(*group_cols).distinct()
            existing = self._before(epoch, since).join(
                groups, list(group_cols), "left_semi"
            )
            combined = combine(existing.unionByName(df, allowMissingColumns=True))
            self._write_run(epoch, self._difference(existing, combined))

    def replace(self, epoch: int, df: DataFrame, since: int | None = None) -> None:
        """Replace all rows from ``since`` onward with ``df``, writing only the differences."""
        if self._is_due(epoch):
            self._write_run(epoch, self._difference(self._before(epoch, since), df))

    def _is_due(self, epoch: int) -> bool:
        return epoch == 0 or epoch >= self.next_epoch

    def _before(self, epoch: int, since: int | None) -> DataFrame:
        return (
            self.read(since)
            if epoch
            else _get_current_rows(self._versions([]), self.keys, 0)
        )

    def _versions(self, runs: Sequence[str]) -> DataFrame:
        metadata_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in _METADATA_COLUMNS.items()
        )
        schema = f"{self._schema}, {metadata_ddl}, period date"
        if not runs:
            return self._spark.createDataFrame([], schema).limit(0)
        paths = [(self.folder / run).path for run in runs]
        reader = self._spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).drop("run")

    def _difference(self, old: DataFrame, new: DataFrame) -> DataFrame:
        row_struct = f"struct({', '.join(old.columns)})"
        combined = old.selectExpr(
            *self.keys, f"{row_struct} AS old", "NULL AS new"
        ).union(new.selectExpr(*self.keys, "NULL", row_struct))
        return (
            combined.groupBy(*self.keys)
            .agg(*parse_exprs("first(old, true) AS old", "first(new, true) AS new"))
            .filter("NOT old <=> new")
            .selectExpr("coalesce(new, old) AS row", "new", "old")
            .selectExpr("row.*", "new IS NOT NULL AS _stands", "old IS NULL AS _is_new")
        )

    def _write_run(self, epoch: int, changes: DataFrame) -> None:
        last_commit, _ = _read_last_change(self.folder)
        commit = last_commit + 1
        if epoch == 0:
            # Skip to the next commit number with a single active run, invalidating all old runs.
            commit = next(
                _FAN_IN**level for level in range(64) if _FAN_IN**level > last_commit
            )
        *older_runs, target_run = _get_active_runs(commit)
        runs_to_compact = (
            [run for run in _get_active_runs(last_commit) if run not in older_runs]
            if epoch
            else []
        )
        versions = changes.selectExpr(
            "*",
            f"unix_micros({self._time}) AS _time",
            f"{commit:d}L AS _change",
            f"{truncate_utc_date(self._time, self._period)} AS period",
        )
        versions = self._versions(runs_to_compact).unionByName(versions)
        if runs_to_compact:
            versions = _get_latest_versions(versions, self.keys)
        output_df = versions.filter(
            "_stands OR NOT _is_new" if older_runs else "_stands"
        )
        writer = (
            output_df.hint("rebalance", "period")
            .sortWithinPartitions("period", "_time")
            .write
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            (self.folder / target_run).path, mode="overwrite", partitionBy="period"
        )
        if not (
            keys_marker := self.folder / f"{_KEYS_MARK}{'-'.join(self.keys)}"
        ).exists():
            keys_marker.touch()
        (self.folder / target_run / f"{_CHANGE_MARK}{commit}-{epoch}").touch()


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a non-empty :class:`KeyedTable`, e.g. a running stream's output."""
    folder = Folder(spark, path)
    keys = folder.matches(f"{_KEYS_MARK}*")[0].removeprefix(_KEYS_MARK).split("-")
    paths = [
        (folder / run).path for run in _get_active_runs(_read_last_change(folder)[0])
    ]
    versions = spark.read.option("basePath", folder.path).parquet(*paths).drop("run")
    return _get_current_rows(versions, keys, len(paths))


def earliest(df: DataFrame, time_col: str, lookback_seconds: int = 0) -> int:
    """Return the minimum ``time_col`` minus the lookback, in microseconds, for use as ``since``."""
    min_row = df.selectExpr(
        f"unix_micros(coalesce(min({time_col}), TIMESTAMP '9999-01-01'))"
    ).first()
    return min_row[0] - lookback_seconds * MICROS_PER_SECOND


def _read_last_change(folder: Folder) -> tuple[int, int]:
    """Return the latest commit number and its epoch, or ``(0, -1)`` if there are no commits."""
    markers = (
        name.removeprefix(_CHANGE_MARK)
        for name in folder.matches(f"run=*/{_CHANGE_MARK}*")
    )
    return max(
        (tuple(map(int, marker.split("-"))) for marker in markers), default=(0, -1)
    )


def _get_active_runs(commit: int) -> list[str]:
    """Return the active runs as of ``commit``, oldest first.

    Each base-``_FAN_IN`` digit of the commit number is the number of runs at that level.
    """
    runs, level = [], 0
    while commit:
        commit, digit = divmod(commit, _FAN_IN)
        runs[:0] = [f"run={level * _FAN_IN + slot}" for slot in range(digit)]
        level += 1
    return runs


def _get_latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = ", ".join(name for name in versions.columns if name != "_is_new")
    agg_exprs = (
        f"max_by(struct({columns}), _change) AS _last",
        "min_by(_is_new, _change) AS _is_new",
    )
    return (
        versions.groupBy(*keys)
        .agg(*parse_exprs(*agg_exprs))
        .select("_last.*", "_is_new")
    )


def _get_current_rows(
    versions: DataFrame, keys: Sequence[str], num_runs: int
) -> DataFrame:
    current = _get_latest_versions(versions, keys) if num_runs > 1 else versions
    return current.filter("_stands").drop(*_METADATA_COLUMNS, "period")
