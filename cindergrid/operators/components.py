"""Connected components for graphs that may have very long paths and very large components."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.arrays import union_find_roots
from cindergrid.frames import hint_shuffle_join
from cindergrid.workspace import checkpoint

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, partition_by: Sequence[str] = (), chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of the bigint edges (``a``, ``b``) with its ``component``: the minimum reachable node ID.

    Each pass contracts chunks of edges independently. Nodes that appear in several chunks connect those
    chunks' roots, and these edges form the next pass's graph. The first pass co-locates edges on the
    ``partition_by`` columns, which should leave few cross-chunk edges. Later passes group edges around random
    nodes, so the number of passes is logarithmic in the graph's size and independent of its diameter.
    Already contracted edges can omit ``partition_by`` to skip the first pass, but should be a checkpoint or a table.
    """
    passes, active_edges = [], edges
    if partition_by:
        parents, active_edges = _contract(_colocate_edges(edges, partition_by), chunk)
        passes.append(parents)
    while (edge_count := active_edges.count()) or not passes:
        if edge_count <= chunk:
            passes.append(
                _local_roots(active_edges.coalesce(1), chunk).toDF("node", "component")
            )
            break
        min_hash = F.least(
            *[F.xxhash64(endpoint, F.lit(len(passes))) for endpoint in ("a", "b")]
        )
        parents, active_edges = _contract(
            _colocate_edges(active_edges.withColumn("hub", min_hash), ["hub"]), chunk
        )
        passes.append(parents)

    components = passes.pop()
    while passes:
        final_labels = components.toDF("component", "final")
        joined = passes.pop().join(final_labels, "component", "left")
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
        if passes:
            components = checkpoint(components)
    return components


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component``. An isolated node is its own component."""
    labelled = nodes.join(hint_shuffle_join(components), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _colocate_edges(edges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Partition and sort edges by ``columns``. The rebalance hint splits skewed keys across tasks."""
    return edges.hint("rebalance", *columns).sortWithinPartitions(*columns)


def _contract(edges: DataFrame, chunk: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction pass, returning each node's minimum root and the edges from it to the node's other roots."""
    roots = checkpoint(_local_roots(edges, chunk))
    parents = roots.groupBy("node").agg(
        F.min("root").alias("component"), F.max("root").alias("greatest")
    )
    root_edges = (
        roots.join(parents.filter("component < greatest"), "node")
        .filter("component < root")
        .select(F.col("component").alias("a"), F.col("root").alias("b"))
        .distinct()
    )
    return parents.drop("greatest"), checkpoint(root_edges)


def _local_roots(edges: DataFrame, chunk: int) -> DataFrame:
    return edges.select("a", "b").mapInArrow(
        partial(_find_roots_by_chunk, chunk), "node bigint, root bigint"
    )


def _find_roots_by_chunk(
    chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= chunk:
            yield _find_roots(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _find_roots(pa.Table.from_batches(buffer))


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[union_find_roots(len(nodes), *endpoints.reshape(2, -1))],
        }
    )
