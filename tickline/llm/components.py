"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.text import map_texts
from tickline.session import materialize

FEW_EDGES = 1_000_000


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges from the higher node a to the lower node b."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def lowest_connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of a graph that fits into memory, and the lowest node that each is connected to.

    Every node takes the lowest label among its neighbours until none changes.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (label[a], label[b], a, b):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label]
        label = new


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label a graph that fits into one task."""
    parts = [(np.asarray(batch.column(0)), np.asarray(batch.column(1))) for batch in batches]
    if not sum(len(a) for a, _ in parts):
        return
    a, b = (np.concatenate(side) for side in zip(*parts, strict=True))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in lowest_connected(a, b)], ["node", "component"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The lowest node that each node of ``edges`` (a, b) is connected to: node, component.

    Alternates two steps until nothing changes: every node passes the lowest
    node it knows to its higher neighbours, then to its lower ones.  The
    number of rounds grows with the logarithm of a component's size.  Once
    there are no more than ``FEW_EDGES`` edges, one task finishes the rest.
    Edges with a null end are ignored; a node with an edge to itself alone is not
    returned.
    """
    edges = materialize(_tidy(edges))
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] <= FEW_EDGES:
            return map_texts(edges.coalesce(1), _finish, "node long, component long")
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upward = _tidy(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(_tidy(upward.join(lowest, "a").select("b", "low").toDF("a", "b").union(lowest.toDF("a", "b"))))
