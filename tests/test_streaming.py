"""Streams cut into several micro-batches, and restarted midway, give the whole-stream result."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.session import fresh_location
from tidemark.sources.tables import table_path
from tidemark.streaming import jobs

PARTS = 4


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    """The smallest change log rewritten as several files in landing order, one write each."""
    src = spark.read.parquet(table_path(f"{data_dir}/sf0.001", "change_log"))
    ordered = src.withColumn("__n", F.ntile(PARTS).over(Window.orderBy("landed_ts")))
    folder = fresh_location(spark, "landed")
    for i in range(1, PARTS + 1):
        ordered.where(F.col("__n") == i).drop("__n").coalesce(1).write.mode("append").parquet(folder)
    return folder, src


def test_apply_in_batches_and_after_restart(spark, data_dir, landed):
    folder, _ = landed
    target = spark.read.parquet(table_path(f"{data_dir}/sf0.001", "conformed_target"))
    whole = jobs.stream_apply(spark, table_path(f"{data_dir}/sf0.001", "change_log"), target,
                              fresh_location(spark, "one"))
    batched = jobs.stream_apply(spark, folder, target, fresh_location(spark, "many"), max_files_per_trigger=1)
    assert _rows(whole) == _rows(batched)
    # First half of the files, then the rest, with the same checkpoint and state.
    partial = fresh_location(spark, "partial")
    files = sorted(f for f in spark.read.parquet(folder).inputFiles())
    half = fresh_location(spark, "half")
    for f in files[:2]:
        spark.read.parquet(f).write.mode("append").parquet(half)
    work = fresh_location(spark, "restart")
    jobs.stream_apply(spark, half, target, work, max_files_per_trigger=1)
    for f in files[2:]:
        spark.read.parquet(f).write.mode("append").parquet(half)
    resumed = jobs.stream_apply(spark, half, target, work, max_files_per_trigger=1)
    assert _rows(resumed) == _rows(whole)


def test_counts_dedup_and_late_rows_do_not_depend_on_cuts(spark, data_dir, landed):
    folder, _ = landed
    single = table_path(f"{data_dir}/sf0.001", "change_log")
    for job in (jobs.change_counts_hourly, jobs.dedup_redelivery, jobs.late_rows):
        one = job(spark, single, fresh_location(spark, "one"))
        many = job(spark, folder, fresh_location(spark, "many"), max_files_per_trigger=1)
        assert _rows(one) == _rows(many), job.__name__


def test_statement_status_in_batches(spark, data_dir):
    events = spark.read.parquet(table_path(f"{data_dir}/odd", "statement_events"))
    folder = fresh_location(spark, "events")
    events.repartition(3).write.parquet(folder)
    one = jobs.statement_status(spark, table_path(f"{data_dir}/odd", "statement_events"), fresh_location(spark, "a"))
    many = jobs.statement_status(spark, folder, fresh_location(spark, "b"), max_files_per_trigger=1)
    assert _rows(one) == _rows(many)


def test_line_stream_in_batches(spark, data_dir):
    from tidemark.plans.lines import LINE_SPEC
    from tidemark.sources.tables import LINE_CHANGES_SCHEMA
    src = table_path(f"{data_dir}/odd", "line_changes")
    folder = fresh_location(spark, "lines")
    spark.read.parquet(src).repartition(3).write.parquet(folder)
    empty = spark.createDataFrame([], LINE_CHANGES_SCHEMA)
    spec = LINE_SPEC.with_options(tie_order=None)

    def rows(df):
        return sorted((tuple(r)[:11] + (sorted((r["attrs"] or {}).items()),) for r in df.collect()), key=repr)

    one = jobs.stream_apply(spark, src, empty, fresh_location(spark, "a"), spec=spec, log_schema=LINE_CHANGES_SCHEMA)
    many = jobs.stream_apply(spark, folder, empty, fresh_location(spark, "b"), max_files_per_trigger=1, spec=spec,
                             log_schema=LINE_CHANGES_SCHEMA)
    assert rows(one) == rows(many)


def test_overdue_statements_whatever_arrives_first(spark):
    """The statements and responses are made up for the test."""
    import datetime as dt

    from tidemark.sources.tables import SQL_STATEMENTS_SCHEMA, STATEMENT_EVENTS_SCHEMA
    at = lambda s: dt.datetime(2026, 1, 4) + dt.timedelta(seconds=s)
    submitted = [("quick", 0), ("slow", 0), ("silent", 5), ("limit", 10), ("young", 100)]
    responses = [(1, "quick", 30, "FINISHED"), (2, "slow", 59, "STARTED"), (3, "slow", 61, "FINISHED"), (4, "limit", 70, "FAILED"),
                 (5, "slow", 20, "PICKED"), (5, "slow", 20, "PICKED"), (6, "unknown", 159, "STARTED"), (7, "young", 101, "STARTED")]
    statements = [spark.createDataFrame([(i, "job", "me", "SELECT 1", at(s))], SQL_STATEMENTS_SCHEMA) for i, s in submitted]
    events = [spark.createDataFrame([(n, i, at(s), status, None, -1)], STATEMENT_EVENTS_SCHEMA) for n, i, s, status in responses]
    expected = [("silent", "job", at(5), None), ("slow", "job", at(0), "STARTED")]
    for order in (1, -1):
        folder, work = fresh_location(spark, "statements"), fresh_location(spark, "overdue")
        for half in (slice(0, 3), slice(3, None)):  # the second half arrives after a stop
            for name, rows in (("statements", statements), ("events", events)):
                for df in rows[::order][half]:
                    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
            found = jobs.overdue_statements(spark, f"{folder}/statements", f"{folder}/events", work, max_files_per_trigger=1)
        assert _rows(found) == expected
        again = jobs.overdue_statements(spark, f"{folder}/statements", f"{folder}/events", work, max_files_per_trigger=1)
        assert _rows(again) == expected
