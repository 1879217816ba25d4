"""Connected components of arbitrarily large graphs, computed by iterative contraction."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from hazelot.llm.batches import mix64
from hazelot.session import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` that ``edges`` (``a``, ``b``) connects to another node.

    A component is identified by one of its nodes. Each iteration repartitions the edges evenly, so
    high-degree nodes do not become hot keys. Each task contracts its local components, and edges that still
    span different components carry over to the next iteration. Representatives are chosen by a new
    pseudorandom order each time, which shrinks even a long chain by a constant factor. The loop ends after
    the first iteration whose edges fit in a single task.
    """
    labels = None
    for iteration in count():
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(edges.filter("a <> b").select(*endpoints).distinct())
        num_tasks = max(1, -(-edges.count() // links_per_task))
        merge = partial(_merge_partition, iteration)
        merged = edges.repartition(num_tasks).mapInArrow(
            merge, "node bigint, component bigint, rank bigint"
        )
        if num_tasks > 1:
            merged = merged.groupBy("node").agg(
                min_by("component", "rank").alias("component")
            )
        merged = materialize(merged.select("node", "component"))
        labels = (
            merged
            if labels is None
            else materialize(relabel(labels, "component", merged))
        )
        if num_tasks == 1:
            return labels
        edges = relabel(relabel(edges, "a", merged), "b", merged)


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unmatched nodes keep their own id."""
    joined = df.join(
        components.select(col("node").alias(column), col("component").alias("_to")),
        column,
        "left",
    )
    return joined.withColumn(column, coalesce("_to", column)).select(df.columns)


def _merge_partition(
    iteration: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    node_hashes = mix64(mix64(nodes.view(np.uint64)) + np.uint64(iteration)).view(
        np.int64
    )
    ranks, first_indices, dense_ids = np.unique(
        node_hashes, return_index=True, return_inverse=True
    )

    root = np.arange(len(ranks))
    a, b = np.split(dense_ids, 2)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[a] != root[b]
        a, b = root[a[unmerged]], root[b[unmerged]]
    yield pa.record_batch(
        {
            "node": nodes[first_indices],
            "component": nodes[first_indices][root],
            "rank": ranks[root],
        }
    )
