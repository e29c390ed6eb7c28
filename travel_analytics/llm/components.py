"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_analytics.llm.storage import stored


# Links that one task joins at once, when contraction has left no more.
TASK_LINKS = 1_000_000


def joined(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `size` nodes the smallest node that links (a, b) lead to."""
    least = np.arange(size)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            return least


def _joined_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest linked node of each node of a bounded number of links."""
    table = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    ids, at = np.unique(np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]), return_inverse=True)
    least = joined(len(ids), at[:len(table)], at[len(table):])
    yield pa.RecordBatch.from_pydict({"node": ids, "to": ids[least]})


def _first_neighbours(links: DataFrame, turn: int) -> DataFrame:
    """For each node, which of its neighbours and itself comes first in the order of this turn."""
    def drawn(node: str):
        return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("draw"), F.col(node).alias("to"))

    both = links.select("a", drawn("b").alias("next"), drawn("a").alias("own")).union(
        links.select("b", drawn("a"), drawn("b")))
    return (both.groupBy("a").agg(F.least(F.min("next"), F.min("own")).alias("first"))
            .select(F.col("a").alias("node"), F.col("first.to").alias("to")))


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of `links` (a, b).

    In each round every node joins the neighbour that comes first in an order
    drawn anew, which removes a fixed share of the nodes on average, whatever
    the shape of the graph; so the rounds grow with the logarithm of its size.
    Only minima and joins are taken over a node's links, never their list.  Once
    no more than TASK_LINKS are left, one task ends the search.
    """
    links = stored(links.where("a != b").select(F.least("a", "b").cast("long").alias("a"),
                                                F.greatest("a", "b").cast("long").alias("b")).distinct(), "links")
    nodes = None
    turn = 0
    while (left := links.count()):
        if left <= TASK_LINKS:
            moves = stored(links.coalesce(1).mapInArrow(_joined_links, "node long, to long"), "moves")
        else:
            moves = stored(_first_neighbours(links, turn), "moves")
        if nodes is None:
            nodes = moves
        else:
            nodes = stored(nodes.join(moves.select(F.col("node").alias("to"), F.col("to").alias("next")),
                                      "to", "left")
                           .select("node", F.coalesce("next", "to").alias("to")), "nodes")
        if left <= TASK_LINKS:
            break
        links = stored(links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("c")), "a")
                       .join(moves.select(F.col("node").alias("b"), F.col("to").alias("d")), "b")
                       .where("c != d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
                       .distinct(), "links")
        turn += 1
    if nodes is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = nodes.groupBy("to").agg(F.min("node").alias("component"))
    return nodes.join(smallest, "to").select("node", "component")
