"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from jobtrail.functions.sql import parse_exprs
from jobtrail.operators.ordered import get_rows_per_slice
from jobtrail.sources.workspace import materialize

# Number of possible key fingerprints (hash buckets), which bounds the broadcast size.
_FINGERPRINTS = 1 << 20


def skew_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys`` that lets adaptive execution (AQE) split hot keys.

    Spark only splits a skewed join partition if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A plain join to an aggregate on the same
    key violates the first condition, and one followed by such an aggregate violates the second.
    Joining on a struct of the keys, which no adjacent operator shares, satisfies both. Spark still
    broadcasts ``lookup`` if it is small enough.
    """
    key_struct = f"struct({', '.join(keys)})"
    left = rows.selectExpr("*", f"{key_struct} AS _join_key")
    right = lookup.selectExpr(
        f"* EXCEPT ({', '.join(keys)})", f"{key_struct} AS _fact_key"
    )
    return left.join(right, expr("_join_key = _fact_key"), how).drop(
        "_join_key", "_fact_key"
    )


def skew_semi_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, along: str | None = None
) -> DataFrame:
    """Return the ``rows`` whose keys occur in ``lookup``. Either side may be skewed.

    AQE detects skew by compressed size, so it misses wide, repetitive rows such as a job's raw
    polls. For those, set ``along`` to the per-key sequence column: the rows are then distributed
    across tasks in blocks of consecutive sequence numbers.
    """
    if along is None:
        return skew_join(rows, lookup.select(*keys).distinct(), *keys, how="left_semi")
    return _block_join(
        _prefilter_by_fingerprint(rows, lookup, keys), lookup, keys, along, "left_semi"
    )


def skew_anti_join(
    rows: DataFrame, excluded: DataFrame, *keys: str, along: str | None = None
) -> DataFrame:
    """Return the ``rows`` with no match in ``excluded``; the complement of :func:`skew_semi_join`."""
    if along is None:
        return skew_join(
            rows, excluded.select(*keys).distinct(), *keys, how="left_anti"
        )
    return _block_join(rows, excluded, keys, along, "left_anti")


def _prefilter_by_fingerprint(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the ``rows`` whose key fingerprint occurs in ``lookup``, without shuffling them."""
    string_keys = ", ".join(f"string({key})" for key in keys)
    fingerprint = f"pmod(xxhash64({string_keys}), {_FINGERPRINTS})"
    lookup_hashes = lookup.selectExpr(f"{fingerprint} AS _fingerprint").distinct()
    return rows.join(
        broadcast(lookup_hashes), expr(f"{fingerprint} = _fingerprint"), "left_semi"
    )


def split_by_fingerprint(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` in two without a shuffle, with every key in ``lookup`` in the first part.

    The first part also includes false positives from hash collisions. No key is in both parts.
    """
    fingerprint = f"pmod(xxhash64(string({key})), {_FINGERPRINTS})"
    lookup_hashes = broadcast(
        materialize(lookup.selectExpr(f"{fingerprint} AS _fingerprint").distinct())
    )
    condition = expr(f"{fingerprint} = _fingerprint")
    return rows.join(lookup_hashes, condition, "left_semi"), rows.join(
        lookup_hashes, condition, "left_anti"
    )


def _block_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], along: str, how: str
) -> DataFrame:
    """Perform a semi or anti join that shuffles only one narrow row per block by key alone.

    The matching blocks are distinct and evenly distributed, so each task builds a hash table from
    its partition of them and streams the wide rows through it without sorting.
    """
    rows_with_block = rows.selectExpr(
        "*", f"{along} DIV {get_rows_per_slice(rows.sparkSession)} AS _block"
    )
    blocks = skew_semi_join(
        rows_with_block.select(*keys, "_block").distinct(), lookup, *keys
    )
    return skew_join(
        rows_with_block, blocks.hint("shuffle_hash"), *keys, "_block", how=how
    ).drop("_block")


def tiled_join(
    left: DataFrame, right: DataFrame, *keys: str, tile_rows: int = 1024
) -> DataFrame:
    """Perform a salted inner join for keys that may have many rows on both sides.

    The cost of such a key grows with the product of its row counts, which AQE cannot detect from
    the input sizes. Its ``right`` rows are salted into tiles of about ``tile_rows`` rows and its
    ``left`` rows are replicated to every tile, so no task computes the whole cross product.
    """
    tile_counts = (
        right.groupBy(*keys)
        .agg(expr(f"ceil(count(*) / {tile_rows:d}) AS _tiles"))
        .filter("_tiles > 1")
    )
    salted_right = skew_join(right, tile_counts, *keys, how="left").selectExpr(
        *right.columns,
        f"pmod(xxhash64({', '.join(right.columns)}), nvl(_tiles, 1)) AS _tile",
    )
    replicated_left = skew_join(left, tile_counts, *keys, how="left").selectExpr(
        *left.columns, "explode(sequence(0, nvl(_tiles, 1) - 1)) AS _tile"
    )
    return skew_join(replicated_left, salted_right, *keys, "_tile").drop("_tile")


def with_group_totals(rows: DataFrame, key: str, *aggregates: str) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one task.

    ``rows`` is read twice, so materialize it first unless it is cheap to recompute.
    """
    return skew_join(rows, rows.groupBy(key).agg(*parse_exprs(*aggregates)), key)
