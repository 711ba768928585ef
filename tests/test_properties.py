"""Properties of the reduction on generated logs, checked against a brute-force reducer."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from tidemark.operators import reduce as R
from tidemark.operators.merge import apply_changes
from tidemark.spec import ChangeSpec

SCHEMA = "k string, v string, op string, s string"
SPEC = ChangeSpec(keys="k", sequence="s")
# Keys include NULL and one hot key; operations include a lower-case delete and NULL.
row = st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.sampled_from(["x", "y", None]),
                st.sampled_from(["I", "U", "D", "", "d", None]), st.sampled_from(["1", "2", "10", "3", "", None]))
logs = st.lists(row, min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _split(spark, rows, spec=SPEC):
    ch = R.split_batch(spark.createDataFrame(rows, SCHEMA), spec)
    return {r["k"] for r in ch.deletes.collect()}, {tuple(r) for r in ch.upserts.collect()}


@SETTINGS
@given(logs, st.sampled_from(["delete_wins", "latest_wins"]))
def test_split_matches_brute_force(spark, rows, conflict):
    got = _split(spark, rows, SPEC.with_options(conflict=conflict))
    assert got == brute.split(rows, 0, 3, 2, conflict)


@SETTINGS
@given(logs, st.randoms())
def test_order_and_redelivery_do_not_matter(spark, rows, rnd):
    again = rows + [r for r in rows if rnd.random() < 0.5]
    rnd.shuffle(again)
    assert _split(spark, rows) == _split(spark, again)


@SETTINGS
@given(logs)
def test_steps_compose_to_split(spark, rows):
    batch = spark.createDataFrame(rows, SCHEMA)
    latest = R.latest_per_key(R.live_rows(batch, SPEC), SPEC)
    ranked = R.rank_versions(R.live_rows(batch, SPEC), SPEC)
    assert sorted(map(tuple, latest.collect()), key=repr) == sorted(
        (tuple(r)[:4] for r in ranked.collect() if r["version_rank"] == 1), key=repr)
    deletes = R.delete_per_key(R.delete_rows(batch, SPEC), SPEC)
    upserts = R.distinct_upserts(R.suppress_deleted(latest, deletes, SPEC))
    ch = R.split_batch(batch, SPEC)
    assert {tuple(r) for r in upserts.collect()} == {tuple(r) for r in ch.upserts.collect()}
    assert sorted(map(tuple, deletes.collect()), key=repr) == sorted(map(tuple, ch.deletes.collect()), key=repr)


@SETTINGS
@given(logs, st.lists(st.tuples(st.sampled_from(["hot", "a", "c"]), st.just("t"), st.just("I"), st.just("0")),
                      max_size=3, unique_by=lambda r: r[0]))
def test_apply_matches_brute_force_and_is_idempotent(spark, rows, target_rows):
    log = spark.createDataFrame(rows, SCHEMA)
    target = spark.createDataFrame(target_rows, SCHEMA)
    ch = R.split_batch(log, SPEC)
    once = apply_changes(target, ch, SPEC)
    assert sorted(map(tuple, once.collect()), key=repr) == brute.apply(target_rows, rows, 0, 3, 2)
    twice = apply_changes(once, ch, SPEC)
    keyed = lambda df: sorted((tuple(r) for r in df.collect() if r["k"] is not None), key=repr)
    assert keyed(once) == keyed(twice)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.sampled_from(["x", "y"]),
                          st.sampled_from(["I", "U", "D"]), st.sampled_from(["1", "2", "3", "4", "5"])),
                max_size=20), st.sampled_from(["1", "2", "3", "4"]))
def test_latest_wins_loads_in_slices_equal_one_load(spark, rows, cut):
    spec = SPEC.with_options(conflict="latest_wins")
    log = spark.createDataFrame(rows, SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    whole = apply_changes(empty, R.split_batch(log, spec), spec)
    first = apply_changes(empty, R.split_batch(log.where(f"s <= '{cut}'"), spec), spec)
    second = apply_changes(first, R.split_batch(log.where(f"s > '{cut}'"), spec), spec)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, second.collect()))


def test_hot_key_rank_is_exact(spark):
    rnd = random.Random(7)
    rows = [("hot", None, "U", f"{rnd.randint(0, 400):05d}") for _ in range(3000)]
    rows += [(k, None, "U", f"{rnd.randint(0, 9):05d}") for k in "abc" for _ in range(20)]
    ranked = R.rank_versions(spark.createDataFrame(rows, SCHEMA), SPEC).collect()
    for r in ranked[:200]:
        expected = 1 + sum(1 for x in rows if x[0] == r["k"] and x[3] > r["s"])
        assert r["version_rank"] == expected


def _brute_composite(rows, conflict):
    """Brute-force split for rows (k1, k2, attrs, op, s) with a composite key and a map payload."""
    from collections import defaultdict
    groups = defaultdict(list)
    for r in rows:
        if r[3] is not None:
            groups[(r[0], r[1])].append(r)
    deleted, upserts = set(), set()
    for key, rs in groups.items():
        key_null = key[0] is None or key[1] is None
        dels = [r for r in rs if r[3] == "D"]
        live = [r for r in rs if r[3] != "D"]
        if conflict == "delete_wins":
            if dels:
                deleted.add(key)
            if live and (not dels or key_null):
                t = brute.top(r[4] for r in live)
                upserts |= {r for r in live if r[4] == t}
        else:
            t = brute.top(r[4] for r in rs)
            if any(r[4] == t for r in dels):
                deleted.add(key)
            else:
                upserts |= {r for r in live if r[4] == t}
    return deleted, upserts


composite_row = st.tuples(st.sampled_from(["o1", "o1", None]), st.sampled_from([1, 2, None]),
                          st.sampled_from([(), (("a", "1"),), (("a", "1"), ("b", "2")), None]),
                          st.sampled_from(["I", "U", "D", None]), st.sampled_from([1, 2, 3, None]))


@SETTINGS
@given(st.lists(composite_row, max_size=20), st.sampled_from(["delete_wins", "latest_wins"]))
def test_composite_key_with_map_payload(spark, rows, conflict):
    data = [(a, b, None if m is None else dict(m), op, s) for a, b, m, op, s in rows]
    df = spark.createDataFrame(data, "k1 string, k2 int, attrs map<string,string>, op string, s bigint")
    ch = R.split_batch(df, ChangeSpec(keys=("k1", "k2"), sequence="s", conflict=conflict))

    def back(r):
        m = r["attrs"]
        return (r["k1"], r["k2"], None if m is None else tuple(sorted(m.items())), r["op"], r["s"])

    got_del = {(r["k1"], r["k2"]) for r in ch.deletes.collect()}
    got_up = [back(r) for r in ch.upserts.collect()]
    assert len(got_up) == len(set(got_up))
    exp_del, exp_up = _brute_composite([(a, b, None if m is None else tuple(sorted(m)), op, s)
                                        for a, b, m, op, s in rows], conflict)
    assert got_del == exp_del and set(got_up) == exp_up
