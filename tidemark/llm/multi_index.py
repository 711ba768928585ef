"""Near-duplicate vectors through an inverted multi-index.

Each half of a unit vector has a codebook of its own; the pairs of their centres
form a grid of cells that holds the vectors. A vector's partners lie in its own
cell or in cells near it. The cells are visited in order of how far the vector
would have to move to enter them, until those visited hold a partner with the
wanted probability. Vectors of visited cells are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import Forest, connected_components
from tidemark.llm.tables import in_tiles, saved
from tidemark.llm.vectors import codebook, distances, lengths, matrix, packed, sample

#: Vectors that the codebooks are fitted on, and most centres of a half.
SAMPLE = 8192
CENTRES = 128
#: Labels are dealt into so many groups, which share no cells.
LABEL_GROUPS = 64


def _moves(half, centres):
    """Squared distances that points would have to move to be nearest to each centre (0: their own)."""
    import numpy as np

    to = distances(half, centres)
    own = to.argmin(1)
    between = np.sqrt(distances(centres, centres))[own]
    rows = np.arange(len(half))
    return own, (np.maximum(0, to - to[rows, own][:, None]) / np.maximum(2 * between, 1e-12)) ** 2


def visited_cells(units, codebooks, reach: float):
    """The own cell of each unit vector, and the cells it visits: nearest first, within ``reach``.

    Both halves' centres are taken in ascending order of the move to them. A cell needs
    the sum of two moves, so each run through the second order stops at the first
    sum beyond ``reach``.
    """
    import numpy as np

    middle = units.shape[1] // 2
    (own1, move1), (own2, move2) = _moves(units[:, :middle], codebooks[0]), _moves(units[:, middle:], codebooks[1])
    order1, order2 = move1.argsort(1), move2.argsort(1)
    cells = []
    for m1, m2, o1, o2 in zip(move1, move2, order1, order2):
        sorted2, found = m2[o2], []
        for i in o1:
            stop = np.searchsorted(sorted2, reach - m1[i], "right")
            if not stop:
                break
            found.append(i * len(m2) + o2[:stop])
        cells.append(np.concatenate(found))
    return own1 * move2.shape[1] + own2, cells


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least_cosine: float = 0.93, recall: float = 0.9999,
                           tile: int = 512) -> DataFrame:
    """Per row: its id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their labels are equal and the cosine of their vectors, in
    double precision, is at least ``least_cosine``. ``n_links`` counts the other rows
    linked directly; ``component_id`` is the smallest id reachable over links, the
    row's own included; ``kept`` marks the row that has it. A partner at exactly the
    least cosine in a random direction is visited with probability ``recall``, nearer
    ones more surely; with ``recall=1`` none is missed.

    Rows whose label is NULL or whose vector is NULL, zero or holds a NULL or non-finite
    component are linked with nothing, nor are vectors of different lengths. Repeated rows are
    linked rows like others. A NULL id stays NULL and names no component. Other
    columns are ignored; an empty table gives an empty result.
    """
    base = saved(packed(rows, vector_col, F.col(id_col).alias("id"), F.col(label_col).alias("label")), "vectors")
    fit = F.col("label").isNotNull() & F.col("vector").isNotNull()
    out = base.where(~fit).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    for length in lengths(base.where(fit)):
        out = out.union(_linked(base.where(fit & (F.length("vector") == length)), least_cosine, recall, tile))
    return out.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def _linked(base: DataFrame, least_cosine: float, recall: float, tile: int) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of rows with labels and equally long vectors."""
    # Equal vectors are compared once.
    groups = saved(base.groupBy("label", "vector").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
                   .withColumn("group", F.monotonically_increasing_id()), "vector-groups")
    n, labels = groups.agg(F.count("*"), F.approx_count_distinct("label")).first()
    points = [r.vector for r in sample(groups, n, SAMPLE)] or [b"\0" * 16]
    points = matrix(points)
    points = points / (points ** 2).sum(1, keepdims=True).clip(1e-300) ** 0.5
    k = min(CENTRES, max(1, round((n / max(1, min(labels, LABEL_GROUPS)) / tile) ** 0.5)))
    middle = points.shape[1] // 2
    codebooks = (codebook(points[:, :middle], k), codebook(points[:, middle:], k))
    # Of a move in a random direction, two fixed orthogonal directions hold more than the share t of the
    # squared length with probability (1 - t) ** (dimensions / 2 - 1).
    share = 1 - (1 - recall) ** (1 / max(1e-9, points.shape[1] / 2 - 1))
    reach = (2 - 2 * least_cosine) * share + 1e-12

    def place(batches):
        for batch in batches:
            if len(batch):
                units = matrix(batch["vector"])
                units = units / (units ** 2).sum(1, keepdims=True) ** 0.5
                own, cells = visited_cells(units, codebooks, reach)
                yield batch.assign(cell=own, visits=[c.astype("int32") for c in cells])

    part = F.pmod(F.xxhash64("label"), F.lit(LABEL_GROUPS)).cast("int").alias("part")
    placed = saved(groups.select("group", part, F.xxhash64("label").alias("label"), "vector", "copies").mapInPandas(
        place, "group long, part int, label long, vector binary, copies long, cell int, visits array<int>"), "placed")
    tiles = saved(in_tiles(placed, ["part", "cell"], ["group", "label", "vector", "copies"], tile), "tiles")
    visits = saved(placed.select("part", "cell", F.explode("visits").alias("other")).select(
        "part", F.least("cell", "other").alias("cell"), F.greatest("cell", "other").alias("other")).distinct(), "visits")
    columns = ["tile", "group", "label", "vector", "copies"]
    side = lambda cell, name: tiles.select("part", F.col("cell").alias(cell), F.struct(*columns).alias(name))
    pairs = (visits.join(side("cell", "left"), ["part", "cell"]).join(side("other", "right"), ["part", "other"])
             .where("cell != other or left.tile <= right.tile")
             .select("left", "right", (F.expr("cell = other and left.tile = right.tile")).alias("same")))

    def compare(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            for left, right, same in zip(batch["left"], batch["right"], batch["same"]):
                a, b = matrix(left["vector"]), matrix(right["vector"])
                cosine = (a @ b.T) / np.sqrt((a ** 2).sum(1)[:, None] * (b ** 2).sum(1))
                near = (cosine >= least_cosine) & (np.asarray(left["label"])[:, None] == np.asarray(right["label"]))
                if same:
                    np.fill_diagonal(near, False)
                x, y = near.nonzero()
                if not len(x):
                    continue
                groups = np.concatenate([left["group"], right["group"]])
                found = [near @ np.asarray(right["copies"]), np.asarray(left["copies"]) @ near * (not same)]
                forest = Forest(len(groups))
                forest.join(x, y if same else len(a) + y)
                i, j = forest.edges()
                links = np.concatenate(found)
                some = links > 0
                yield pd.DataFrame({"a": np.concatenate([groups[some], groups[i]]),
                                    "b": np.concatenate([np.full(some.sum(), -1), groups[j]]),
                                    "links": np.concatenate([links[some], np.zeros(len(i), int)])})

    found = saved(pairs.mapInPandas(compare, "a long, b long, links long"), "vector-links")
    parts = connected_components(found.where("b >= 0").select("a", "b"))
    counts = found.where("b < 0").groupBy(F.col("a").alias("group")).agg(F.sum("links").alias("links"))
    named = saved(groups.join(counts, "group", "left").join(parts.withColumnRenamed("node", "group"), "group", "left").select(
        "label", "vector", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "group").alias("component")), "vector-groups")
    least = saved(named.groupBy("component").agg(F.min("least").alias("component_id")), "components")
    named = saved(named.join(least, "component").drop("component", "least"), "vector-groups")
    return base.join(named, ["label", "vector"]).select("id", "n_links", "component_id")
