"""Scheduled loads: complete versions, restarts after a stop, landing reruns, day-by-day replay."""

from __future__ import annotations

import datetime

import pytest

from rows import change, log_df, target_df
from tidemark.plans import loads
from tidemark.plans.versioned import VersionedTable
from tidemark.session import fresh_location
from tidemark.sources.tables import SchemaMismatch, TARGET_SCHEMA, table_path


class Stop(Exception):
    pass


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_restart_after_stops_equals_one_load(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    log = spark.read.parquet(table_path(root, "change_log"))
    target = spark.read.parquet(table_path(root, "conformed_target"))
    expected = _rows(loads.daily_table(log, target, loads.high_watermark(target, "transact_id")))
    table = VersionedTable(spark, fresh_location(spark, "restart"))

    def stop():
        raise Stop()

    with pytest.raises(Stop):
        loads.restartable_daily_load(spark, log, target, table, before_record=stop)
    assert table.latest() is None and table.plans(1)
    with pytest.raises(Stop):
        loads.restartable_daily_load(spark, log, target, table, before_record=stop)
    done = loads.restartable_daily_load(spark, log, target, table)
    assert _rows(table.read(done, TARGET_SCHEMA)) == expected
    again = loads.restartable_daily_load(spark, log, target, table)
    assert again == done and len(table.versions()) == 1


def test_daily_load_report_laws(spark, data_dir):
    report = loads.cdc_write_target(spark, f"{data_dir}/odd").first()
    before = spark.read.parquet(table_path(f"{data_dir}/odd", "conformed_target")).count()
    assert report["rows_after"] == report["rows_unchanged"] + report["rows_updated"] + report["rows_inserted"]
    assert before == report["rows_unchanged"] + report["rows_updated"] + report["rows_deleted"]


def test_landing_twice_writes_once_and_checks_schema(spark, data_dir):
    dest = fresh_location(spark, "land")
    src = table_path(f"{data_dir}/odd", "change_log")
    clean, rejects = loads.land(spark, src, dest)
    n = clean.count()
    clean2, _ = loads.land(spark, src, dest)
    assert clean2.count() == n and len(VersionedTable(spark, f"{dest}/clean").versions()) == 1
    files = spark.read.parquet(VersionedTable(spark, f"{dest}/clean").latest().path).inputFiles()
    assert files and all("/commit_date=" in f for f in files)
    assert n + rejects.count() == spark.read.parquet(src).count()
    wrong = fresh_location(spark, "wrong")
    spark.read.parquet(src).withColumnRenamed("op", "operation").write.parquet(wrong)
    with pytest.raises(SchemaMismatch):
        loads.land(spark, wrong, fresh_location(spark, "land2"))


def test_replay_resumes_after_a_stop(spark):
    day = datetime.timedelta(days=1)
    rows = [change("a", "I", "00000000000000000001"), change("b", "I", "00000000000000000002"),
            change("a", "U", "00000000000000000003"), change("b", "D", "00000000000000000004"),
            change("c", "I", "00000000000000000005"), change("b", "I", "00000000000000000006")]
    rows = [r[:8] + (r[8] + day * i, r[9] + day * i) for i, r in enumerate(rows)]
    log = log_df(spark, rows)
    target = target_df(spark, [change("z", "", "")])
    whole = VersionedTable(spark, fresh_location(spark, "whole"))
    last = loads.replay_by_day(spark, log, target, whole)
    part = VersionedTable(spark, fresh_location(spark, "part"))
    loads.replay_by_day(spark, log, target, part, stop_after=2)
    assert len(part.versions()) == 2
    resumed = loads.replay_by_day(spark, log, target, part)
    assert len(part.versions()) == 6
    assert _rows(part.read(resumed, TARGET_SCHEMA)) == _rows(whole.read(last, TARGET_SCHEMA))
    assert sorted(r[0] for r in whole.read(last).collect()) == ["a", "b", "c", "z"]


def test_replay_writes_only_the_changes_of_each_later_day(spark):
    day = datetime.timedelta(days=1)
    rows = [change("k1", "U", "00000000000000000001"), change("k2", "D", "00000000000000000002"),
            change("new", "I", "00000000000000000003"), change("k2", "I", "00000000000000000004"), change("new", "D", "00000000000000000005")]
    log = log_df(spark, [r[:8] + (r[8] + day * i, r[9] + day * i) for i, r in enumerate(rows)])
    target = target_df(spark, [change(f"k{i}", "I", "") for i in range(50)])
    table = VersionedTable(spark, fresh_location(spark, "days"))
    loads.replay_by_day(spark, log, target, table)
    versions = table.versions()
    assert [spark.read.parquet(v.path).count() for v in versions] == [50, 1, 1, 1, 1]
    keys = [{r[0] for r in table.read(v, TARGET_SCHEMA).collect()} for v in versions]
    old = {f"k{i}" for i in range(50)}
    assert keys == [old, old - {"k2"}, old - {"k2"} | {"new"}, old | {"new"}, old]
    assert {r["Identificator"]: r["transact_id"][-1:] for r in table.read().collect() if r["transact_id"]} == {"k1": "1", "k2": "4"}


def test_write_changes_with_a_composite_key(spark, data_dir):
    from tidemark.operators.reduce import split_batch
    from tidemark.plans.lines import LINE_SPEC, current_lines
    root = f"{data_dir}/odd"
    log = spark.read.parquet(table_path(root, "line_changes"))
    start = current_lines(log.where("change_seq <= 200000"))
    spec = LINE_SPEC.with_options(tie_order=None, ties="pick", conflict="latest_wins")
    changes = split_batch(log.where("change_seq > 200000 AND order_ref IS NOT NULL AND line_no IS NOT NULL"), spec)
    version, report = loads.write_changes(spark, fresh_location(spark, "lines"), start, changes, spec)
    r = report.first()
    before = start.count()
    assert r["rows_after"] == r["rows_unchanged"] + r["rows_updated"] + r["rows_inserted"]
    assert before == r["rows_unchanged"] + r["rows_updated"] + r["rows_deleted"]
    assert r["rows_after"] == spark.read.parquet(version.path).count()


def _log(spark, *keys):
    return log_df(spark, [change(k, "I", f"{i:020d}") for i, k in enumerate(keys, start=1)]).coalesce(1)


def _keys(df):
    return sorted(r["Identificator"] for r in df.select("Identificator").collect())


def test_only_new_and_changed_files_are_landed(spark):
    source, dest = fresh_location(spark, "files"), fresh_location(spark, "land")
    write = lambda name, *keys: _log(spark, *keys).write.mode("overwrite").parquet(f"{source}/part={name}")
    read = lambda: _keys(loads.land(spark, f"{source}/*", dest)[0])
    clean = VersionedTable(spark, f"{dest}/clean")
    write("a", "a1", "a2")
    assert read() == ["a1", "a2"]
    write("b", "b1")
    assert read() == ["a1", "a2", "b1"]
    assert _keys(clean.read(clean.latest())) == ["b1"]  # the first file's rows were not written again
    write("a", "a1", "a3", "a4")
    assert read() == ["a1", "a3", "a4", "b1"] == read()
    assert len(clean.versions()) == 3


@pytest.mark.parametrize("wrong", ["renamed", "retyped", "missing"])
@pytest.mark.parametrize("bad", ["a", "z"])
def test_one_bad_file_fails_the_landing(spark, wrong, bad):
    source = fresh_location(spark, "files")
    good = _log(spark, "k")
    good.write.parquet(f"{source}/part=m")
    {"renamed": good.withColumnRenamed("op", "operation"), "retyped": good.withColumn("numvar", good["numvar"].cast("string")),
     "missing": good.drop("op")}[wrong].write.parquet(f"{source}/part={bad}")
    with pytest.raises(SchemaMismatch):
        loads.land(spark, f"{source}/*", fresh_location(spark, "land"))


def test_file_that_lands_between_stop_and_restart_is_loaded_next(spark):
    source = fresh_location(spark, "files")
    log = lambda: spark.read.parquet(source)
    _log(spark, "a", "b").write.parquet(source)
    target, table = target_df(spark, [change("z", "", "")]), VersionedTable(spark, fresh_location(spark, "restart"))

    def stop():
        raise Stop()

    with pytest.raises(Stop):
        loads.restartable_daily_load(spark, log(), target, table, before_record=stop)
    log_df(spark, [change("late", "I", f"{9:020d}")]).write.mode("append").parquet(source)
    loads.restartable_daily_load(spark, log(), target, table)
    done = loads.restartable_daily_load(spark, log(), target, table)
    assert _keys(table.read(done)) == ["a", "b", "late", "z"]
    assert loads.restartable_daily_load(spark, log(), target, table) == done


def test_daily_load_keeps_rejects_and_counts(spark, monkeypatch):
    rows = [change("a", "U", "2"), change("b", "I", "3"), change("c", "D", "4"), change(None, "U", "5"), change("d", None, "6")]
    target = target_df(spark, [change(k, "", "1") for k in "acx"])
    table = VersionedTable(spark, fresh_location(spark, "daily"))
    version = loads.write_daily_load(spark, log_df(spark, rows), target, table)
    assert [version.props[f"rows_{c}"] for c in ("inserted", "updated", "deleted", "unchanged", "after")] == [1, 1, 1, 1, 3]
    rejects = VersionedTable(spark, f"{table.root}/quarantine").read()
    assert sorted(r["reason"] for r in rejects.collect()) == ["null_key", "null_op"]
    # A key that the reduction should never repeat is refused before any file of the table is written.
    once = loads.one_change_per_key
    monkeypatch.setattr(loads, "one_change_per_key", lambda *given: once(*given).unionByName(once(*given)))
    bad = VersionedTable(spark, fresh_location(spark, "daily"))
    with pytest.raises(ValueError):
        loads.write_daily_load(spark, log_df(spark, rows), target, bad)
    import os
    assert not os.path.exists(bad.root.removeprefix("file:") + "/data")


def test_snapshot_rows_are_spread_over_files(spark):
    source, dest = fresh_location(spark, "files"), fresh_location(spark, "land")
    log_df(spark, [change(f"k{i}", "", "") for i in range(8000)]).write.parquet(source)  # one commit time
    loads.land(spark, source, dest)
    rows = spark.read.parquet(VersionedTable(spark, f"{dest}/clean").latest().path)
    sizes = sorted(r["count"] for r in rows.groupBy("_metadata.file_path").count().collect())
    assert len(sizes) > 4 and sizes[-1] <= 2 * sizes[len(sizes) // 2]


def test_only_rejects_of_new_files_are_quarantined(spark):
    import time

    source = fresh_location(spark, "files")
    target, table = target_df(spark, [change("z", "", "0")]), VersionedTable(spark, fresh_location(spark, "daily"))
    rejects = lambda: [r["stringvar"] for r in VersionedTable(spark, f"{table.root}/quarantine").read().select("stringvar").collect()]
    for name in ("first", "second"):
        row = change(None, "U", "5")
        log_df(spark, [row[:1] + (name,) + row[2:]]).write.mode("append").parquet(source)
        loads.write_daily_load(spark, spark.read.parquet(source), target, table)
        assert rejects() == [name]
        time.sleep(0.05)


@pytest.mark.parametrize("conflict", ["delete_wins", "latest_wins"])
def test_one_pass_equals_the_reduction_by_steps(spark, conflict):
    import random

    from tidemark.operators.reduce import one_change_per_key, split_batch
    random.seed(conflict)
    rows = [change(random.choice("abcdefgh"), random.choice(["I", "U", "D", "", "d"]), str(random.randint(1, 6))) for _ in range(120)]
    rows = [r[:1] + (random.choice([None, "x", "y"]), random.choice([None, 1, 2])) + r[3:] for r in rows]
    spec = loads.DAILY_SPEC.with_options(conflict=conflict)
    log = log_df(spark, rows)
    assert _rows(one_change_per_key(log, spec)) == _rows(split_batch(log, spec).with_action())
