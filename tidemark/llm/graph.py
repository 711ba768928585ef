"""Connected components of links, within one task and over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved


class Forest:
    """Joins positions 0 to n-1 by arrays of pairs and keeps only the pairs that joined something."""

    def __init__(self, n: int):
        import numpy as np

        self.root, self.kept = np.arange(n), []

    def join(self, a, b) -> None:
        import numpy as np

        while True:
            apart = self.root[a] != self.root[b]
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            x, y = self.root[a], self.root[b]
            high, first = np.unique(np.maximum(x, y), return_index=True)
            self.root[high] = np.minimum(x, y)[first]  # to a smaller root: never a ring
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]
            self.kept.append((a[first], b[first]))

    def edges(self):
        """Two arrays: the pairs that joined something, fewer than there are positions."""
        import numpy as np

        return tuple(np.concatenate([np.zeros(0, int), *(pair[i] for pair in self.kept)]) for i in (0, 1))


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """The component of every node: ``node``, ``component`` (its smallest node).

    ``edges`` has the long columns ``a`` and ``b``; rows with a NULL and loops are
    ignored. Nodes are joined to the smallest node around them, first for larger and
    then for smaller neighbours, until every component is a star; the number of
    rounds grows with the logarithm of a component's width. No node's neighbours are
    ever gathered in one place: minima are aggregated and joined back.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = saved(edges.where("a != b").select(a, b).distinct(), name)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), name)
        large = saved(edges.select(F.col("b").alias("a"), F.col("a").alias("other")).join(around, "a")
                      .select(F.col("other").alias("a"), F.col("low").alias("b")).distinct(), name)
        below = saved(large.groupBy("a").agg(F.min("b").alias("low")), name)
        small = large.join(below, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        edges = saved(small.select("col.*").where("a != b").distinct(), name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
