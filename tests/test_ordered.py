"""Running counts and neighbours per group equal a brute-force computation, hot groups included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import ordered
from tidemark.operators.ordered import count_before, neighbor_value


def _data(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None]), rnd.randint(0, 300), rnd.randint(1, 3))
            for _ in range(2500)]
    return spark.createDataFrame(rows, "g string, o int, w int").groupBy("g", "o").agg(F.sum("w").alias("w"))


def test_count_before_descending(spark):
    df = _data(spark)
    rows = [tuple(r) for r in df.collect()]
    got = {(r["g"], r["o"]): r["b"] for r in count_before(df, ["g"], "o", "w", descending=True, out="b").collect()}
    assert len(got) == len(rows)
    for g, o, _ in rows:
        assert got[(g, o)] == sum(w for g2, o2, w in rows if g2 == g and o2 > o)


def test_neighbors_both_ways(spark):
    df = _data(spark).select("g", "o")
    rows = [tuple(r) for r in df.collect()]
    prev = {(r["g"], r["o"]): r["p"] for r in neighbor_value(df, ["g"], "o", "p").collect()}
    nxt = {(r["g"], r["o"]): r["n"] for r in neighbor_value(df, ["g"], "o", "n", "next").collect()}
    for g, o in rows:
        smaller = [o2 for g2, o2 in rows if g2 == g and o2 < o]
        greater = [o2 for g2, o2 in rows if g2 == g and o2 > o]
        assert prev[(g, o)] == (max(smaller) if smaller else None)
        assert nxt[(g, o)] == (min(greater) if greater else None)


@pytest.mark.parametrize("rows_per_cut", [1, 100])
def test_neighbors_of_tied_copied_and_null_rows(spark, monkeypatch, rows_per_cut):
    """Rows sharing an order value get the same neighbour, also where their group is cut; each row comes back once."""
    monkeypatch.setattr(ordered, "ROWS_PER_CUT", rows_per_cut)
    rnd = random.Random(11)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", None]), rnd.choice([None, "", *(f"{i:03d}" for i in range(60))]), rnd.randint(0, 2))
            for _ in range(600)] + [("single", None, 1), ("single", None, 1)]
    df = spark.createDataFrame(rows, "g string, o string, v int")
    for direction in ("previous", "next"):
        expected = []
        for g, o, v in rows:
            others = [o2 for g2, o2, _ in rows if g2 == g and None not in (o, o2) and (o2 < o if direction == "previous" else o2 > o)]
            expected.append((g, o, v, (max if direction == "previous" else min)(others, default=None)))
        got = [tuple(r) for r in neighbor_value(df, ["g"], "o", "n", direction).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_neighbors_of_a_hot_group_spread_over_tasks(spark):
    df = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("g"), F.col("id").alias("o"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = neighbor_value(df, ["g"], "o", "n").where("g = -1")
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(per_task) == 20_000 and len(per_task) >= 4 and max(per_task) < 12_000


def test_global_positions(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("o"), F.lit(1).alias("w"))
    got = sorted((r["o"], r["b"]) for r in count_before(df, [], "o", "w", out="b").collect())
    assert got == [(i, i) for i in range(500)]


def test_max_before(spark):
    from tidemark.operators.ordered import max_before
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 1000)) for i in range(0, 3000, 3)]
    df = spark.createDataFrame(rows, "o int, v int")
    got = {r["o"]: r["m"] for r in max_before(df, [], "o", "v", "m").collect()}
    for o, _ in rows:
        earlier = [v for o2, v in rows if o2 < o]
        assert got[o] == (max(earlier) if earlier else None)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_equal_a_plain_window_on_many_rows(spark, reuse):
    df = spark.range(400_000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("g"),
                                     F.pmod(F.xxhash64("id"), F.lit(10 ** 12)).alias("o"), F.lit(1).alias("w"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        total = lambda rows: rows.agg(F.count("*"), F.sum(F.xxhash64("g", "o", F.col("b").cast("long")).cast("decimal(38,0)"))).first()
        plain = df.withColumn("b", F.row_number().over(Window.partitionBy("g").orderBy("o")) - 1)
        assert total(count_before(df, ["g"], "o", "w", out="b")) == total(plain)
        previous = df.withColumn("b", F.lag("o").over(Window.partitionBy("g").orderBy("o")))
        assert total(neighbor_value(df, ["g"], "o", "b")) == total(previous)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
