"""Connected components of a graph whose edges don't fit one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import map_batches, stored


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of the edges of one task, each as links to its smallest node."""
    parts = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches if b.num_rows]
    if not parts:
        return
    ends = np.stack([np.concatenate(x) for x in zip(*parts)])
    nodes, places = np.unique(ends, return_inverse=True)
    a, b = places.reshape(2, -1)
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        lowest = np.minimum(label[a], label[b])
        for end in (a, b):
            np.minimum.at(label, before[end], lowest)
            np.minimum.at(label, end, lowest)
        label = label[label]
        if (label == before).all():
            break
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (a, b: long): the smallest node it can reach.

    First each task joins what its own share of the edges connects; a graph that fits one task is then done but for
    one round. In each round every node joins its smallest neighbour, and the edges are drawn anew between the nodes that
    are left, so the graph shrinks fast and is gone after a few rounds. All tables are written out between rounds; a
    neighbour of very many nodes is a skewed key of a plain join, which Spark splits."""
    links = stored(map_batches(edges.select("a", "b").repartition("a", "b"), _contract, "a long, b long"), "links")
    components = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")), "components")
    links = links.where("a != b")
    while links.limit(1).count():
        ends = links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("to"))
        joined = stored(ends.select(F.col("a").alias("from"), F.least("a", "to").alias("to")), "joined")
        components = stored(components.join(joined, F.col("component") == F.col("from"), "left")
                            .select("node", F.coalesce("to", "component").alias("component")), "components")
        first = links.join(joined, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        links = stored(first.join(joined, F.col("b") == F.col("from")).select("a", F.col("to").alias("b")).where("a != b")
                       .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    return components
