"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import stored


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 joined by the edges (a, b): the smallest node of each one's component."""
    parent = np.arange(n)
    while len(a):
        low, high = np.minimum(a, b), np.maximum(a, b)
        np.minimum.at(parent, high, low)
        while True:
            above = parent[parent]
            if np.array_equal(above, parent):
                break
            parent = above
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return parent


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by one edge from every node to its smallest known peer."""
    for batch in batches:
        a, b = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
        low = nodes[roots(index[: len(a)], index[len(a) :], len(nodes))]
        far = low != nodes
        yield pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(low[far])], names=["node", "root"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that is not the smallest of its component.

    ``edges`` has two columns of long node ids, in any order, repeated edges and loops allowed.
    Rounds of two steps go on until every node has one edge, to a root: every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones. The number of rounds grows with the
    logarithm of the longest path. Each round's edges are stored in the shared folder, and no
    step gathers a node's neighbours in one place.
    """
    a, b = edges.columns
    pairs = edges.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("root")).where("node is not null and root is not null")
    # A round reads its edges several times, and these can be costly to find.
    pairs = stored(pairs.mapInArrow(_contract, "node long, root long"), "component_edges")
    while True:
        pairs = pairs.mapInArrow(_contract, "node long, root long").distinct()
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.col("node"), F.min("root")).alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("edge")
        )
        pairs = stored(smaller.select("edge.*").where("node != root").distinct(), "components")
        ends = pairs.select(F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("up")), F.struct(F.col("root").alias("id"), F.lit(0).alias("up")))).alias("end")).select("end.*")
        unfinished = ends.groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where("up > 1 or (up = 1 and least = 0)")
        if unfinished.isEmpty():
            return pairs
