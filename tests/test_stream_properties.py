"""Applying a change stream gives the same table however the stream is cut into batches."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.plans.versioned import VersionedTable
from tidemark.session import fresh_location
from tidemark.spec import ChangeSpec
from tidemark.streaming.jobs import fold_changes, stream_apply, unfolded

SCHEMA = "k string, v string, op string, s string"
SPEC = ChangeSpec(keys="k", sequence="s")
row = st.tuples(st.sampled_from(["a", "b", "hot", None]), st.sampled_from(["x", "y", None]),
                st.sampled_from(["I", "U", "D", None]), st.sampled_from(["1", "2", "3", "", None]))


def brute(target, rows):
    """Per key: the greatest sequence wins; a target row keeps an equal sequence;
    tied log rows go to the first by the other columns (NULLs first)."""
    def order(r):
        return tuple((x is not None, x or "") for x in (r[1], r[2]))
    state = {t[0]: (t, False) for t in target}
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[3] is not None]
    for r in sorted(usable, key=lambda r: (r[3], order(r))):
        cur = state.get(r[0])
        if cur is None or r[3] > cur[0][3] or (r[3] == cur[0][3] and cur[1] and order(r) < order(cur[0])):
            state[r[0]] = (r, True)
    return sorted((v[0] for v in state.values() if v[0][2] != "D"), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, max_size=16), st.lists(st.tuples(st.sampled_from(["a", "c"]), st.just("t"), st.just("I"),
                                                       st.sampled_from(["1", ""])), max_size=2, unique_by=lambda r: r[0]),
       st.integers(min_value=1, max_value=4))
def test_cuts_do_not_matter(spark, rows, target_rows, parts):
    folder = fresh_location(spark, "cuts")
    size = max(1, len(rows) // parts)
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)] or [[]]
    for chunk in chunks:
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    target = spark.createDataFrame(target_rows, SCHEMA)
    got = stream_apply(spark, folder, target, fresh_location(spark, "work"), max_files_per_trigger=1,
                       spec=SPEC, log_schema=SCHEMA)
    assert sorted(map(tuple, got.collect()), key=repr) == brute(target_rows, rows)


def test_folding_between_landings_changes_no_result(spark):
    folder, work = fresh_location(spark, "landings"), fresh_location(spark, "work")
    target_rows = [("a", "t", "I", "1"), ("c", "t", "I", "")]
    target = spark.createDataFrame(target_rows, SCHEMA)
    landings = [[("a", "x", "D", "3"), ("b", "y", "I", "2"), (None, "x", "I", "9")],
                [("a", "late", "U", "2"), ("b", "x", "U", "2")],  # older than the delete; tied, and first by its other columns
                [("c", "x", "U", "0"), ("b", None, "U", "1"), ("d", "x", "I", None)],
                [("a", "back", "I", "4")]]
    assert fold_changes(spark, work, SPEC, SCHEMA) is None
    for n, rows in enumerate(landings, start=1):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        got = stream_apply(spark, folder, target, work, spec=SPEC, log_schema=SCHEMA, fold_after=1)
        assert sorted(map(tuple, got.collect()), key=repr) == brute(target_rows, sum(landings[:n], []))
        assert len(unfolded(spark, work)) == 1
    folded = VersionedTable(spark, f"{work}/folded")
    assert sorted(r["k"] for r in folded.read().collect()) == ["a", "b", "c"]  # a row for each key, however many changes it had
    assert fold_changes(spark, work, SPEC, SCHEMA) == folded.latest()  # nothing new: nothing is written
    assert len(folded.versions()) == len(landings) - 1
