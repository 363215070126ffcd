"""Upsample and downsample whole documents so that each source reaches a target share of the corpus.

All documents in a source have the same, usually fractional, sampling rate. The fractional parts are
rounded by size-weighted pivotal sampling (Deville and Tillé, 1998): two documents randomly
transfer mass until one is rounded up or down, which preserves their expected copy counts and total
mass. The other is paired with the next document. Each node of a fixed tree over hashed IDs does
this in one pass and sends a single residual to the next level. A source of any size is therefore
distributed across tasks, and deviates from its target by less than one document.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, greatest, lit, regexp_count

from jobtrail.functions.sql import double_array_literal, parse_exprs
from jobtrail.operators.joins import skew_join
from jobtrail.operators.ordered import OrderedGroups, total
from jobtrail.sources.workspace import materialize

# Number of nodes per source at each level of the reduction tree, from leaves to root.
_TREE_LEVEL_SIZES = (1 << 14, 1 << 7, 1)
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class MixConfig:
    """Size and rounding settings for a data mix.

    The mix is ``scale`` times the corpus size, with at most ``max_copies`` copies of any document.
    ``last_fraction`` sets how each source's final residual is rounded: ``random`` keeps the
    expected copy counts unbiased, while ``nearest`` rounds to the nearest integer and halves the
    worst-case error.
    """

    scale: float = 1.0
    max_copies: int = 3
    last_fraction: Literal["random", "nearest"] = "random"
    seed: int = 0

    def __post_init__(self):
        if (
            self.scale < 0
            or self.max_copies < 1
            or self.last_fraction not in ("random", "nearest")
        ):
            raise ValueError(f"not a usable recipe: {self}")


def word_count(column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(column, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling ``weights`` over sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = OrderedGroups.by_sorting(sources, [], "source IS NULL", "source").scan(
        rank=total("1")
    )
    return ranked.selectExpr(
        "source", f"{double_array_literal(weights)}[rank % {len(weights)}] AS weight"
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute ``(source, source_size, target)`` from ``(source, size)`` and ``(source, weight)`` rows.

    The total size is allocated by weight. Each source is capped at ``max_copies``, and the excess is
    iteratively redistributed to the others. Null is treated as a regular source. A source without a
    positive weight gets a target of 0, and a source with multiple weights uses the largest.
    """
    sources = materialize(
        skew_join(
            sizes.groupBy("source").agg(*parse_exprs("sum(size) AS source_size")),
            weights.groupBy("source").agg(
                *parse_exprs("max(double(weight)) AS weight")
            ),
            "source",
            how="left",
        ).selectExpr(
            "source",
            "source_size",
            "greatest(nanvl(weight, 0), 0) AS weight",
            f"source_size * {config.max_copies:d} AS ceiling",
        )
    )
    # Water-filling: the allocation per unit of weight increases as more sources reach their cap.
    size_per_weight = 0.0
    while True:
        is_capped = f"ceiling <= weight * {size_per_weight!r}D"
        corpus_size, capped_size, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(IF({is_capped}, ceiling, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        next_size_per_weight = (
            (config.scale * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight * (1 + 1e-14):
            target_expr = (
                f"least(double(ceiling), weight * {size_per_weight!r}D) AS target"
            )
            return sources.selectExpr("source", "source_size", target_expr)
        size_per_weight = next_size_per_weight


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` for ``(doc_id, source, text)`` rows.

    ``size`` is the document size, word count by default; see :func:`source_targets` for ``weights``.
    Random draws depend only on IDs and the seed, so results are independent of partitioning.

    A null text has size 0, and documents of size 0 get no copies. Rows with the same ID and source
    are treated as one sampling unit, with their sizes summed. Other columns are ignored.
    """
    size_col = greatest((word_count() if size is None else size).cast("long"), lit(0))
    doc_sizes = materialize(
        docs.select(col("doc_id").cast("long"), "source", size_col.alias("size"))
        .groupBy("doc_id", "source")
        .agg(*parse_exprs("sum(size) AS size"))
    )
    doc_rates = skew_join(
        doc_sizes, source_targets(doc_sizes, weights, config), "source"
    ).selectExpr("*", "IF(size > 0, target / source_size, 0) AS rate")
    residuals = doc_rates.selectExpr(
        "doc_id", "source", "size", "size * (rate - floor(rate)) AS mass"
    )
    rounded_up = _select_rounded_up_docs(
        residuals.filter("mass > 0"), config
    ).selectExpr("*", "1 AS extra")
    return skew_join(doc_rates, rounded_up, "doc_id", "source", how="left").selectExpr(
        "* EXCEPT (rate, extra)", "int(floor(rate) + nvl(extra, 0)) AS copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row, unchanged, by its copy count in a plan from :func:`plan_mix`."""
    copy_counts = (
        plan.filter("copies > 0").select("doc_id", "source", "copies").alias("plan")
    )
    join_condition = expr("docs.doc_id <=> plan.doc_id AND docs.source <=> plan.source")
    return (
        docs.alias("docs")
        .join(copy_counts, join_condition)
        .selectExpr("inline(array_repeat(struct(docs.*), plan.copies))")
    )


def _select_rounded_up_docs(residuals: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(doc_id, source)`` for the units whose ``mass`` is rounded up to their ``size``."""

    def uniform_expr(level: int) -> str:
        return f"shiftrightunsigned(xxhash64(doc_id, {config.seed:d}, {level}), 11) / pow(2, 53)"

    rounded_up = []
    for level, num_nodes in enumerate(_TREE_LEVEL_SIZES):
        node_expr = f"pmod(xxhash64(doc_id, {config.seed:d}), {num_nodes}) AS node"
        # Process large documents first so that the residual tends to be small.
        reduced = materialize(
            residuals.selectExpr("*", node_expr, f"{uniform_expr(level)} AS draw")
            .repartition("source", "node")
            .sortWithinPartitions("source", "node", desc("size"), "doc_id")
            .mapInArrow(_reduce_nodes, residuals.schema.toNullable())
        )
        rounded_up.append(reduced.filter("mass >= size"))
        residuals = reduced.filter("mass < size")
    threshold = (
        uniform_expr(len(_TREE_LEVEL_SIZES))
        if config.last_fraction == "random"
        else "0.5"
    )
    rounded_up.append(residuals.filter(f"mass > size * ({threshold})"))
    return reduce(DataFrame.union, rounded_up).select("doc_id", "source")


def pivotal_round(units: Iterable[dict]) -> Iterator[dict]:
    """Run pivotal sampling on one node, yielding the rounded-up units followed by the residual.

    Each unit has a ``size``, a ``mass`` between 0 and that size, and a uniform random ``draw``.
    """
    units = iter(units)
    residual = next(units)
    for unit in units:
        gain = min(residual["size"] - residual["mass"], unit["mass"])
        loss = min(residual["mass"], unit["size"] - unit["mass"])
        recipient, donor = (
            (residual, unit)
            if unit["draw"] * (gain + loss) < loss
            else (unit, residual)
        )
        total_mass = residual["mass"] + unit["mass"]
        if total_mass >= recipient["size"]:
            yield recipient | {"mass": recipient["size"]}
            residual = donor | {"mass": total_mass - recipient["size"]}
        else:
            residual = recipient | {"mass": total_mass}
    yield residual


def _reduce_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"doc_id": "int64", "source": "string", "size": "int64", "mass": "double"}
    )
    units = (unit for batch in batches for unit in batch.to_pylist())
    nodes = groupby(units, itemgetter("source", "node"))
    reduced = (unit for _, node_units in nodes for unit in pivotal_round(node_units))
    while rows := list(islice(reduced, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)
