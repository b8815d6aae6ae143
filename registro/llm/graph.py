"""Connected components of a large graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registro.sources.storage import shared_folder

# Edges that one task connects by itself.
EDGES_IN_A_TASK = 1_000_000


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first of ``n`` members that the links (a, b) lead to, for each of them."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie every node of this task's edges to the smallest one that they lead to."""
    ends = [np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]) for batch in batches]
    if ends:
        ids, places = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
        label = smallest_linked(len(ids), *places.reshape(2, -1))
        tied = label != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[label[tied]])], names=["a", "b"])


def _towards_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Tie the ``other`` ends at each ``node`` to the smallest one there."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("_least"))
    tied = edges.join(smallest, "node").withColumn("_least", F.least("node", "_least"))
    return tied.where(keep).select(F.col("other").alias("a"), F.col("_least").alias("b")).where("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in ``edges`` (a, b), where component is
    the smallest id that can be reached.

    Tasks first connect their own edges, which is all there is to do if one task holds
    them.  Otherwise two steps alternate until nothing changes: every node ties its
    larger neighbours to its smallest one, then its smaller neighbours and itself.
    That takes about log(n) squared rounds at worst, on chains too.  Each round
    is checkpointed, so a lost executor costs one round.  Self loops and
    repeated edges are fine; an id without an edge to another is left out."""
    shared_folder(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    tasks = 1 + edges.count() // EDGES_IN_A_TASK
    edges = edges.coalesce(tasks).mapInArrow(_connect, "a long, b long").checkpoint()
    before = None
    while tasks > 1:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        edges = _towards_smallest(both, "other > node").distinct()
        down = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
        itself = down.select("node", F.col("node").alias("other"))
        edges = _towards_smallest(down.union(itself), "true").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
