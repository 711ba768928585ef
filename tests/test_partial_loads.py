"""Partial updates: small cases, and loading in steps equals one load."""

import datetime as dt

from compare import rows_of_spark
from tidemark.plans import partial_loads
from tidemark.plans.versioned import VersionedTable
from tidemark.session import fresh_location
from tidemark.sources.tables import PARTIAL_LOG_SCHEMA, TARGET_SCHEMA, read_table

AT = dt.datetime(2026, 1, 1)


def row(key, seq, op="U", at=AT, **values):
    names = ["stringvar", "numvar", "Boolvar", "timevar", "datevar"]
    changed = [n.upper() for n in names if n in values] or None
    return (key, *(values.get(n) for n in names), op, seq, at, changed)


def load(spark, rows, loaded):
    target = spark.createDataFrame([r[:9] for r in loaded], TARGET_SCHEMA)
    found = partial_loads.merged(spark.createDataFrame(rows, PARTIAL_LOG_SCHEMA), target).collect()
    return {r[0]: (r.stringvar, r.numvar, r.op, r.transact_id) for r in found}


def test_columns_come_from_their_own_newest_change(spark):
    loaded = [row(k, "1", "I", stringvar="old", numvar=1) for k in ("a", "b", "c", "d", "e")]
    rows = [row("a", "3", stringvar=None), row("a", "2", stringvar="x", numvar=2),  # a NULL that is set counts
            row("b", "3", "D"), row("b", "2", numvar=5), row("b", "4", numvar=7),  # after a delete nothing of before is left
            row("c", "3", "D"), row("c", "3", "I", stringvar="tied"),
            row("d", "2", stringvar="s"), row("d", "2", numvar=9), row("d", "2", stringvar="t"),  # one change in several rows
            row("new", "2", numvar=4), row(None, "2", numvar=4), row("e", None, numvar=4), row("e", "1", numvar=4)]
    assert load(spark, rows, loaded) == {
        "a": (None, 2, "U", "3"), "b": (None, 7, "U", "4"), "d": ("t", 9, "U", "2"), "e": ("old", 1, "I", "1"), "new": (None, 4, "U", "2")}


def test_two_steps_equal_one(spark, data_dir):
    log, target = (read_table(spark, f"{data_dir}/odd", f"partial_{t}") for t in ("log", "target"))
    once = rows_of_spark(partial_loads.merged(log, target))
    newer = [r[0] for r in log.where(f"transact_id > '{target.agg({'transact_id': 'max'}).first()[0]}'").select(
        "transact_id").distinct().orderBy("transact_id").collect()]
    half = partial_loads.merged(log, target, until=newer[len(newer) // 2])
    # A deleted key leaves no trace in the table, so the second step starts from the first one's bound.
    from tidemark.operators.partial import merge_partial
    rest = partial_loads.loadable(log).where(f"transact_id > '{newer[len(newer) // 2]}'")
    assert rows_of_spark(merge_partial(half, rest, "Identificator", "transact_id", partial_loads.PAYLOAD)) == once


def test_rejects_are_set_aside(spark):
    table = VersionedTable(spark, fresh_location(spark, "partial"))
    log = spark.createDataFrame([row(None, "2", numvar=1), row("a", None), row("a", "3", numvar=1)], PARTIAL_LOG_SCHEMA)
    version = partial_loads.write_partial_load(log, spark.createDataFrame([], TARGET_SCHEMA), table)
    assert table.read(version).count() == 1
    rejects = VersionedTable(spark, f"{table.root}/quarantine").read()
    assert sorted(r.reason for r in rejects.collect()) == ["null_key", "null_sequence"]
