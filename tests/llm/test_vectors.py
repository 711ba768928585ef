import math

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.multi_index import near_duplicate_vectors
from tidemark.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, id int"
ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [math.nan] * 16, 1), (9004, [None] * 16, 1), (9005, [1.0], 1),
       (9006, [math.inf] + [1.0] * 15, 1), (9007, [], 1)]


def clouds(seed, centres, n):
    """Rows in clouds of near copies, with some equal vectors, some labels NULL, and odd vectors."""
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(centres, 16))
    rows = []
    for i in range(n):
        v = middle[rng.integers(centres)] + rng.normal(size=16) * rng.choice([0, 0.02, 0.2, 0.4])
        rows.append((i, [float(x) for x in np.float32(v * rng.uniform(0.1, 5))], [None, 1, 2, 3][rng.integers(4)]))
    return rows + ODD + rows[:3]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA)


def test_links_match_all_pairs(spark):
    rows = clouds(5, 40, 900)
    usable = [v is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v) for _, v, _ in rows]
    vectors = np.array([v if u else [0] * 16 for (_, v, _), u in zip(rows, usable)], float)
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    near = (vectors @ vectors.T) / norms / norms[:, None] >= 0.93
    labels = np.array([x[2] or 0 for x in rows])
    near &= (labels[:, None] == labels) & (labels > 0)
    np.fill_diagonal(near, False)
    least = [r[0] for r in rows]
    for _ in rows:
        new = [min([m, *(least[j] for j in np.flatnonzero(row))]) for m, row in zip(least, near)]
        if new == least:
            break
        least = new
    want = sorted((r[0], int(row.sum()), m, r[0] == m) for r, row, m in zip(rows, near, least))
    got = near_duplicate_vectors(frame(spark, rows), recall=1.0, tile=16)
    assert sorted(map(tuple, got.collect())) == want
    links = near_duplicate_vectors(frame(spark, rows), tile=16).agg(F.sum("n_links")).first()[0]
    assert links >= 0.999 * sum(x[1] for x in want)


def test_nearest_matches_brute_force(spark):
    rows = clouds(6, 300, 2500)
    good = [(i, np.array(v)) for i, v, _ in rows if i < 9000]
    got = {}
    for r in nearest(frame(spark, rows), F.col("vec_id") % 20 == 0, k=7).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = total = 0
    for i in range(0, 2500, 20):
        own = good[i][1]
        best = sorted({(-float(v @ own), j) for j, v in good if j != i})[:7]
        assert sorted(got[i]) == list(range(1, 8))
        found = [got[i][rank] for rank in range(1, 8)]
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(abs(score - good[j][1] @ own) < 1e-9 for j, score in found)
        hits += len({j for _, j in best} & {j for j, _ in found})
        total += 7
    assert hits >= 0.9 * total


def test_few_and_no_rows(spark):
    few = frame(spark, [(20, [1.0, 2.0], 1), (21, [2.0, 1.0], 1), (None, [2.0, 1.0], 1), *ODD])
    assert [tuple(r) for r in nearest(few, F.col("vec_id") == 20).collect()] == [(20, 1, 21, 4.0)]
    empty = frame(spark, [])
    assert nearest(empty, F.col("vec_id") == 20).collect() == [] == near_duplicate_vectors(empty).collect()
    only_odd = frame(spark, ODD[:4])
    assert nearest(only_odd, F.lit(True)).collect() == []
    assert {(r.vec_id, r.n_links, r.kept) for r in near_duplicate_vectors(only_odd).collect()} == {
        (i, 0, True) for i in range(9001, 9005)}


def test_each_length_is_a_table_of_its_own(spark):
    big = 2 ** 60 + 1
    rows = frame(spark, [(big, [1.0, 2.0], 1), (big + 2, [1.0, 2.0], 1), (3, [1.0, 2.0, 0.0], 1), (4, [2.0, 4.0, 0.0], 1), (5, [1.0, 2.0, 0.1], 1),
                         (None, [5.0, -1.0], 1), (6, [1.0, 2.0], None)])
    links = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(rows).collect()}
    assert links == {big: (1, big), big + 2: (1, big), 3: (2, 3), 4: (2, 3), 5: (2, 3), None: (0, None), 6: (0, 6)}
    found = {(r.query_id, r.vec_id) for r in nearest(rows, F.lit(True), k=5).collect()}
    ids = [[big, big + 2, 6], [3, 4, 5]]
    assert found == {(a, b) for own in ids for a in own for b in own if a != b}
