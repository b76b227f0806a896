"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportburst.llm.storage import stored

ONE_TASK_EDGES = 1_000_000  # two 64-bit numbers each; about 100 MB while they are joined


def _minimum(edges: DataFrame) -> DataFrame:
    """Per node ``u`` the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of a graph given whole: every root joins its smallest neighbour's until no edge crosses."""
    edges = [np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches if b.num_rows]
    if not edges:
        return
    nodes, ends = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    u, v = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[u] != root[v]).any():
        low = np.minimum(root[u], root[v])
        joined = root.copy()
        np.minimum.at(joined, root[u], low)
        np.minimum.at(joined, root[v], low)
        while (joined != joined[joined]).any():
            joined = joined[joined]
        root = joined[root]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(nodes[root], pa.int64())], ["node", "component"])


def connected_components(links: DataFrame, one_task_edges: int = ONE_TASK_EDGES) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    At most ``one_task_edges`` different edges are joined by one task, which saves dozens of small Spark jobs. More are
    joined by all tasks together, with the same result.

    That alternates two steps until nothing changes: each node links its larger neighbours to its smallest
    one, then its smaller neighbours and itself to that. Edges never grow in number, and the steps
    needed grow with the logarithm of the node count. A node with very many neighbours is reduced by
    partial aggregation and by a join that Spark may split.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "edges")
    if edges.count() <= one_task_edges:
        return edges.coalesce(1).mapInArrow(_joined, "node long, component long")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = both.where("v > u").join(_minimum(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.u", "e.v").where("u <> v").distinct(), "edges")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v")).distinct()
        before = after
