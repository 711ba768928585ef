"""Approximate nearest neighbours by inner product, with candidates abandoned from partial distances.

Vectors are kept in lists around centres, and a query probes the lists nearest to it.
Within a list the vectors are rotated at random and read in blocks of columns: a
candidate whose distance so far is already too long, for what a random rotation
leaves to be expected of the other columns, is abandoned. The largest inner
product becomes the smallest distance by one more component that makes all
candidates equally long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.tables import in_tiles, saved
from tidemark.llm.vectors import codebook, distances, lengths, matrix, packed, sample

#: Vectors that the lists are fitted and the number of probes is measured on, and most lists.
SAMPLE = 8192
LISTS = 2048
#: Columns read at a time, and how many standard deviations short of the bound a candidate must be to stay out.
COLUMNS = 16
DOUBT = 2.6


def scan(queries, bounds, candidates, rotation):
    """Positions (query, candidate) that survive: squared distance within each query's bound, as far as tests tell."""
    import numpy as np

    d = rotation.shape[1]
    queries, candidates = queries @ rotation, candidates @ rotation
    so_far = distances(queries[:, :COLUMNS], candidates[:, :COLUMNS])
    limit = lambda seen: bounds * min(1.0, seen / d * (1 + DOUBT / seen ** 0.5) ** 2) * (1 + 1e-9) + 1e-12
    q, c = (so_far <= limit(min(COLUMNS, d))[:, None]).nonzero()
    so_far = so_far[q, c]
    for at in range(COLUMNS, d, COLUMNS):
        step = slice(at, at + COLUMNS)
        so_far = so_far + ((queries[q, step] - candidates[c, step]) ** 2).sum(1)
        stays = so_far <= limit(min(at + COLUMNS, d))[q]
        q, c, so_far = q[stays], c[stays], so_far[stays]
    return q, c


def nearest(rows: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = 0.97, tile: int = 1024) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, the query itself excepted.

    ``is_query`` is a condition on ``rows``. Returns ``query_id``, ``rank`` (from 1),
    the candidate's id and ``score``, the inner product in double precision; ties go
    to the smaller id. The number of lists that a query probes is the least that
    finds the share ``recall`` of the neighbours among a bounded sample of the rows;
    every query probes lists that hold at least ``k`` other rows, or all lists.

    Rows whose id is NULL or whose vector is NULL, zero or holds a NULL or non-finite
    component take no part. Vectors have neighbours of their own length only. A row equal to the query in
    its id is the query itself; rows that share an id count once, by their largest
    product. Other columns are ignored; an empty table gives an empty result.
    """
    base = packed(rows.where(F.col(id_col).isNotNull()), vector_col, F.col(id_col).cast("long").alias("id"),
                  F.coalesce(is_query, F.lit(False)).alias("asks"))
    base = saved(base.where("vector is not null"), "vectors")
    schema = "query_id long, rank int, id long, score double"
    out = rows.sparkSession.createDataFrame([], schema)
    for length in lengths(base):
        out = out.union(_nearest(base.where(F.length("vector") == length), length, k, recall, tile))
    return out.withColumnRenamed("id", id_col)


def _nearest(base: DataFrame, length: int, k: int, recall: float, tile: int) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` among equally long vectors."""
    import numpy as np

    n = base.count()
    seen = sample(base, n, SAMPLE, "id")
    points = matrix([r.vector for r in seen] or [b"\0" * 8])
    longest = saved(base.select("vector").mapInPandas(_norms, "square double"), "norms").agg(F.max("square")).first()[0] or 0.0
    level = lambda v: np.column_stack([v, np.sqrt(np.maximum(0, longest - (v ** 2).sum(1)))])
    lists = codebook(level(points), max(1, min(LISTS, n // 1000)))
    flat = lambda v: np.column_stack([v, np.zeros(len(v))])
    probes = _probes(flat(points[:256]), level(points), lists, k, recall)

    def place(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(list=distances(level(matrix(batch["vector"])), lists).argmin(1))

    placed = saved(base.mapInPandas(place, "id long, asks boolean, vector binary, list int"), "placed")
    sizes = np.zeros(len(lists), int)
    for r in placed.groupBy("list").count().collect():  # at most LISTS rows
        sizes[r["list"]] = r["count"]
    sampled = level(points)

    def probe(batches):
        for batch in batches:
            if not len(batch):
                continue
            vectors = flat(matrix(batch["vector"]))
            order = distances(vectors, lists).argsort(1)
            enough = (np.cumsum(sizes[order], 1) <= k).sum(1) + 1
            # The k-th neighbour in the sample (one more, for the query itself) is no nearer than that in all rows.
            near = distances(vectors, sampled)
            bound = np.partition(near, k, 1)[:, k] if len(sampled) > k else np.full(len(near), np.inf)
            yield batch.assign(list=[o[:max(probes, e)].astype("int32") for o, e in zip(order, enough)], bound=bound)

    asked = placed.where("asks").select("id", "vector").mapInPandas(
        probe, "id long, vector binary, list array<int>, bound double").withColumn("list", F.explode("list"))
    questions = saved(in_tiles(saved(asked, "probes"), ["list"], ["id", "vector", "bound"], tile), "questions")
    tiles = saved(in_tiles(placed, ["list"], ["id", "vector"], tile), "tiles")
    pairs = questions.select("list", F.struct("id", "vector", "bound").alias("left")).join(
        tiles.select("list", F.struct("id", "vector").alias("right")), "list")
    width = length // 8 + 1
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0]

    def search(batches):
        import pandas as pd

        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                a, b = matrix(left["vector"]), matrix(right["vector"])
                q, c = scan(flat(a), np.asarray(left["bound"]), level(b), rotation)
                asks, ids = np.asarray(left["id"])[q], np.asarray(right["id"])[c]
                found = pd.DataFrame({"query_id": asks, "id": ids, "score": (a[q] * b[c]).sum(1)})[asks != ids]
                found = found.sort_values(["query_id", "score", "id"], ascending=[True, False, True])
                yield found.groupby("query_id").head(k)

    def seeds(batches):
        import pandas as pd

        known = np.array([r["id"] for r in seen])
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                vectors = matrix(part["vector"])
                near = distances(flat(vectors), sampled).argsort(1)[:, :k + 1]
                out = pd.DataFrame({"query_id": np.repeat(part["id"].to_numpy(), near.shape[1]), "id": known[near].ravel(),
                                    "score": (vectors[:, None] * points[near]).sum(2).ravel()})
                yield out[out["query_id"] != out["id"]]

    # With the sample's nearest rows no query is left with too few, whatever the tests abandon.
    schema = "query_id long, id long, score double"
    found = pairs.select("left", "right").mapInPandas(search, schema).unionByName(
        placed.where("asks").select("id", "vector").mapInPandas(seeds, schema))
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def _norms(batches):
    import pandas as pd

    for batch in batches:
        if len(batch):
            yield pd.DataFrame({"square": [(matrix(batch["vector"]) ** 2).sum(1).max()]})


def _probes(queries, points, lists, k: int, recall: float) -> int:
    """The least number of lists that hold the share ``recall`` of the queries' ``k`` nearest points."""
    import numpy as np

    near = distances(queries, points).argsort(1)[:, 1:k + 1]
    order = distances(queries, lists).argsort(1)
    rank = order.argsort(1)
    own = distances(points, lists).argmin(1)
    ranks = np.sort(np.take_along_axis(rank, own[near], 1).ravel())
    return int(ranks[min(len(ranks) - 1, int(np.ceil(recall * len(ranks))))]) + 1 if len(ranks) else 1
