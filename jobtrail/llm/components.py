"""Connected components for graphs that consist mostly of small, dense clusters."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobtrail.llm.cover_tree import union_sets
from jobtrail.operators.graphs import connected_components
from jobtrail.sources.workspace import materialize

_LOCAL_PASSES = 2
_BATCHES_PER_CHUNK = 100


def find_components(edges: DataFrame) -> DataFrame:
    """Compute :func:`connected_components` for ``(node, other)`` edges with fewer shuffles.

    Each task first finds the components of its own edges and replaces each with a star graph.
    This shrinks the table, so a task in the next pass reads the output of several earlier tasks.
    The distributed algorithm then only has to merge components that still span tasks.
    """
    for _ in range(_LOCAL_PASSES):
        edges = materialize(edges).mapInArrow(
            _contract_local_components, "node long, other long"
        )
    return connected_components(edges)


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(pa.concat_batches(chunk).columns).to_numpy()
        ids, endpoint_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(ids))
        union_sets(roots, *endpoint_indices.reshape(2, -1))
        yield pa.record_batch({"node": ids, "other": ids[roots]}).filter(
            ids != ids[roots]
        )
