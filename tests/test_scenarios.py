"""The worked scenarios of the change-log reducer, on rows built here."""

from __future__ import annotations

import datetime
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rows import change, keyed, log_df, target_df
from tidemark.operators import reduce as R
from tidemark.operators.merge import apply_changes, current_state, incremental_load
from tidemark.operators.watermarks import changes_since, high_watermark, watermark_pair
from tidemark.plans.versioned import VersionedTable
from tidemark.spec import ChangeSpec

SPEC = ChangeSpec(keys=["identificator"], sequence="transact_id")


def snap(key):
    return change(key, "", "")


# Made-up orders: p is never changed, q is updated twice, r is deleted, s arrives and is updated, t arrives.
FULL_LOG = [snap("p"), snap("q"), snap("r"), change("q", "U", "11"), change("s", "I", "12"), change("r", "D", "13"),
            change("q", "U", "14"), change("s", "U", "15"), change("t", "I", "17")]
TARGET = [snap("p"), change("q", "U", "14"), change("s", "U", "15"), change("t", "I", "17")]


def split(spark, rows, spec=SPEC):
    ch = R.split_batch(log_df(spark, rows), spec)
    return keyed(ch.deletes, "Identificator", "op", "transact_id"), keyed(ch.upserts, "Identificator", "op", "transact_id")


def test_full_log_watermarks_and_extract(spark):
    log = log_df(spark, FULL_LOG)
    assert high_watermark(log, "Identificator") == "t"
    assert high_watermark(log, "transact_id") == "17"
    assert keyed(changes_since(log, "transact_id", "13"), "transact_id") == [("14",), ("15",), ("17",)]


def test_full_log_reduces_to_conformed_target(spark):
    state = current_state(log_df(spark, FULL_LOG), SPEC)
    assert keyed(state, "Identificator", "op", "transact_id") == sorted((r[0], r[6], r[7]) for r in TARGET)


def test_watermark_pair(spark):
    assert watermark_pair(log_df(spark, FULL_LOG), target_df(spark, TARGET[:3]), "transact_id") == ("17", "15")


def test_repeated_updates_keep_the_newest(spark):
    assert split(spark, [snap("m")] + [change("m", "U", str(i)) for i in (21, 25, 23)]) == ([], [("m", "U", "25")])


def test_update_then_delete(spark):
    assert split(spark, [change("m", "U", "31"), change("m", "D", "32")]) == ([("m", "D", "32")], [])


def test_copies_count_once(spark):
    rows = [change("m", "U", "41"), change("n", "D", "42"), change("o", "I", "43")]
    assert split(spark, rows * 3) == ([("n", "D", "42")], [("m", "U", "41"), ("o", "I", "43")])


def test_changes_applied_to_target(spark):
    rows = [change("p", "D", "18"), change("u", "I", "19"), change("q", "U", "20"), change("absent", "D", "21")]
    out = apply_changes(target_df(spark, TARGET), R.split_batch(log_df(spark, rows), SPEC), SPEC)
    assert keyed(out, "Identificator", "transact_id") == [("q", "20"), ("s", "15"), ("t", "17"), ("u", "19")]


def test_empty_target_loads_whole_log(spark):
    empty = target_df(spark, [])
    assert high_watermark(empty, "transact_id") is None
    assert keyed(incremental_load(log_df(spark, FULL_LOG), empty, SPEC), "Identificator") == [("p",), ("q",), ("s",), ("t",)]


def test_text_order_and_numeric_order(spark):
    rows = [change("a", "U", "9"), change("a", "U", "10")]
    assert split(spark, rows)[1] == [("a", "U", "9")]
    assert split(spark, rows, SPEC.with_options(order_as="decimal(38,0)"))[1] == [("a", "U", "10")]


def test_strict_bound_and_inclusive_until(spark):
    log = log_df(spark, [change("a", "U", str(i)) for i in range(1, 5)])
    assert keyed(changes_since(log, "transact_id", "2", until="3"), "transact_id") == [("3",)]


def test_operation_codes(spark):
    rows = [change("a", "d", "1"), change("b", None, "1"), change("c", "u", "1")]
    deletes, upserts = split(spark, rows)
    assert deletes == [] and upserts == [("a", "d", "1"), ("c", "u", "1")]


def test_delete_then_insert(spark):
    rows = [change("a", "D", "1"), change("a", "I", "2")]
    assert split(spark, rows) == ([("a", "D", "1")], [])
    assert split(spark, rows, SPEC.with_options(conflict="latest_wins")) == ([], [("a", "I", "2")])


def test_newest_tombstone(spark):
    assert split(spark, [change("a", "D", "1"), change("a", "D", "2")])[0] == [("a", "D", "2")]


def test_conflicting_ties(spark):
    rows = [change("a", "U", "1", name="x"), change("a", "U", "1", name="y")]
    ch = R.split_batch(log_df(spark, rows), SPEC)
    assert sorted(r["stringvar"] for r in ch.upserts.collect()) == ["x", "y"]
    picked = R.split_batch(log_df(spark, rows), SPEC.with_options(ties="pick"))
    assert [r["stringvar"] for r in picked.upserts.collect()] == ["x"]


def test_null_keys_are_on_both_sides_and_refused_by_writer(spark, scratch):
    rows = [change(None, "U", "1"), change(None, "D", "2")]
    deletes, upserts = split(spark, rows)
    assert deletes == [(None, "D", "2")] and upserts == [(None, "U", "1")]
    spec2 = ChangeSpec(keys=["k1", "k2"], sequence="s")
    df = spark.createDataFrame([("a", None, "U", "1"), ("a", None, "D", "2")], "k1 string, k2 string, op string, s string")
    ch = R.split_batch(df, spec2)
    assert ch.deletes.count() == 1 and ch.upserts.count() == 1
    table = VersionedTable(spark, scratch)
    with pytest.raises(ValueError):
        table.commit(ch.upserts, 1, unique_keys=["k1", "k2"])
    assert table.latest() is None


def test_null_sequence_loses_to_any_sequence(spark):
    rows = [change("a", "U", None, name="old"), change("a", "U", "1", name="new")]
    ch = R.split_batch(log_df(spark, rows), SPEC)
    assert [r["stringvar"] for r in ch.upserts.collect()] == ["new"]
    only_null = R.split_batch(log_df(spark, [change("a", "U", None)]), SPEC)
    assert only_null.upserts.count() == 1


def test_column_order_and_helper_names(spark):
    df = spark.createDataFrame([("x", 5, "U", "1", "k"), ("y", 6, "U", "2", "k")],
                               "rank string, n int, op string, s string, key string")
    spec = ChangeSpec(keys="KEY", sequence="S")
    up = R.split_batch(df, spec).upserts
    assert up.columns == df.columns
    assert [tuple(r) for r in up.collect()] == [("y", 6, "U", "2", "k")]
    ranked = R.rank_versions(df, spec)
    assert ranked.columns == df.columns + ["version_rank"]
    assert sorted((r["rank"], r["version_rank"]) for r in ranked.collect()) == [("x", 2), ("y", 1)]


def test_key_as_string_in_other_case(spark):
    rows = [change("a", "U", "1"), change("a", "U", "2")]
    as_list = split(spark, rows, ChangeSpec(keys=["Identificator"], sequence="transact_id"))
    as_text = split(spark, rows, ChangeSpec(keys="IDENTIFICATOR", sequence="TRANSACT_ID"))
    assert as_list == as_text


def test_trailing_delete_loaded_twice_changes_nothing(spark):
    rows = [change("a", "I", "1"), change("b", "I", "2"), change("a", "D", "3")]
    log, target = log_df(spark, rows), target_df(spark, [])
    once = incremental_load(log, target, SPEC)
    twice = incremental_load(log, once, SPEC)
    assert keyed(once, "Identificator", "transact_id") == keyed(twice, "Identificator", "transact_id") == [("b", "2")]


def test_nested_and_exact_types_pass_through(spark):
    schema = T.StructType([
        T.StructField("k", T.StringType()), T.StructField("op", T.StringType()), T.StructField("s", T.LongType()),
        T.StructField("amount", T.DecimalType(12, 2)), T.StructField("at", T.TimestampNTZType()),
        T.StructField("addr", T.StructType([T.StructField("city", T.StringType())])),
        T.StructField("tags", T.ArrayType(T.StringType())), T.StructField("attrs", T.MapType(T.StringType(), T.StringType()))])
    at = datetime.datetime(2026, 1, 1, 12, 0, 0, 123456)
    row = ("a", "U", 2, decimal.Decimal("12.34"), at, ("Oslo",), ["x", "x", None], {"b": "2", "a": "1"})
    copy = ("a", "U", 2, decimal.Decimal("12.34"), at, ("Oslo",), ["x", "x", None], {"a": "1", "b": "2"})
    df = spark.createDataFrame([("a", "U", 1, None, None, None, [], {}), row, copy], schema)
    ch = R.split_batch(df, ChangeSpec(keys="k", sequence="s"))
    got = ch.upserts.collect()
    assert len(got) == 1
    assert tuple(got[0])[:7] == row[:7] and got[0]["attrs"] == row[7]


def test_variant_payloads_deduplicate(spark):
    df = spark.createDataFrame([("a", "U", 1, '{"x": 1}'), ("a", "U", 1, '{"x": 1}'), ("a", "U", 1, '{"x": 2}')],
                               "k string, op string, s long, j string").selectExpr("k", "op", "s", "parse_json(j) AS v")
    ch = R.split_batch(df, ChangeSpec(keys="k", sequence="s"))
    assert sorted(r["v"].toJson() for r in ch.upserts.collect()) == ['{"x":1}', '{"x":2}']


def test_numeric_order_through_a_whole_load(spark):
    spec = SPEC.with_options(order_as="decimal(38,0)")
    target = target_df(spark, [change("a", "U", "9")])
    assert high_watermark(target_df(spark, [change("a", "U", "9"), change("b", "U", "10")]),
                          "transact_id", "decimal(38,0)") == "10"
    log = log_df(spark, [change("a", "U", "9"), change("a", "U", "10", name="new"), change("b", "", "")])
    out = incremental_load(log, target, spec)
    assert keyed(out, "Identificator", "transact_id", "stringvar") == [("a", "10", "new")]
    first = changes_since(log, "transact_id", None, until="9", order_as="decimal(38,0)")
    assert keyed(first, "Identificator", "transact_id") == [("a", "9"), ("b", "")]


def test_payload_columns_named_like_helpers(spark):
    cols = "k string, __top_live string, __tk0 string, __jk0 string, op string, s string"
    rows = [("a", "x", "y", "z", "U", "1"), ("a", "x2", "y2", "z2", "U", "2"), ("b", "q", "q", "q", "D", "1")]
    df = spark.createDataFrame(rows, cols)
    spec = ChangeSpec(keys="k", sequence="s")
    ch = R.split_batch(df, spec)
    assert [tuple(r) for r in ch.upserts.collect()] == [rows[1]]
    target = spark.createDataFrame([("b", "t", "t", "t", "I", "0"), ("c", "t", "t", "t", "I", "0")], cols)
    out = apply_changes(target, ch, spec)
    assert out.columns == df.columns
    assert sorted(r["k"] for r in out.collect()) == ["a", "c"]
