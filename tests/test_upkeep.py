"""Laws of repair, compaction and erasure, and small cases of schedules and concurrency."""

import datetime as dt
import time

import pytest

from compare import rows_of_spark
from tidemark.operators.merge import current_state
from tidemark.plans import cdc, schedules, statement_analytics, upkeep
from tidemark.plans.cdc import LOG_SPEC, TARGET_COLUMNS

LATEST = LOG_SPEC.with_options(conflict="latest_wins")


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = f"{data_dir}/odd"
    return cdc.change_log(spark, root), cdc.conformed_target(spark, root)


def state(log):
    return rows_of_spark(current_state(log, LATEST, TARGET_COLUMNS))


def test_compaction_keeps_what_later_loads_need(tables):
    log, target = tables
    short = upkeep.compacted(log, target)
    assert short.count() < log.count()
    assert state(short) == state(log)
    assert rows_of_spark(upkeep.compacted(short, target)) == rows_of_spark(short)
    assert rows_of_spark(upkeep.compacted(log, target.limit(0))) == rows_of_spark(log)


def test_erasure_keeps_rows_and_live_keys(tables):
    log, _ = tables
    clean = upkeep.erased(log)
    assert clean.count() == log.count()
    assert state(clean) == state(log)
    assert rows_of_spark(upkeep.erased(clean)) == rows_of_spark(clean)


def test_repair_is_settled_after_once(tables):
    log, target = tables
    once = upkeep.repaired(log, target)
    assert rows_of_spark(upkeep.repaired(log, once)) == rows_of_spark(once)
    assert upkeep.repaired(log, target.limit(0)).count() == 0


@pytest.mark.parametrize("schedule,due", [
    ("0 */12 * * *", ["01-04 12:00", "01-05 00:00", "01-05 12:00"]),
    (" 30  5 * * 7 ", ["01-04 05:30"]),  # a Sunday
    ("30 5 */2 * *", ["01-05 05:30"]),  # days 1, 3, 5
    ("0 0 5 * 1", []), ("0 0 5 *", []), ("0 0 1-5 * *", []), ("*/0 * * * *", []), (None, []), ("0 25 * * *", [])])
def test_due_times(spark, schedule, due):
    jobs = spark.createDataFrame([("job", schedule)], "job_name string, schedule string")
    day = lambda d: schedules.F.lit(dt.date(2026, 1, d))
    found = [r.due_ts.strftime("%m-%d %H:%M") for r in schedules.due_times(jobs, day(4), day(5)).orderBy("due_ts").collect()]
    assert [f for f in found if f != "01-04 00:00"] == due


def test_a_run_counts_from_its_due_minute_to_the_next(spark):
    catalog = spark.createDataFrame([("job", None, "0 * * * *", True), ("off", None, "0 * * * *", False)],
                                    "job_name string, owner string, schedule string, active boolean")
    at = lambda h, m, s=0: dt.datetime(2026, 1, 4, h, m, s)
    runs = [("other", at(0, 30)), ("job", at(1, 0)), ("job", at(2, 59, 59)), ("Job", at(3, 5)), ("other", at(5, 0))]
    statements = spark.createDataFrame(runs, "job_name string, submitted_ts timestamp_ntz")
    assert [r.due_ts for r in schedules.missed_runs(catalog, statements).orderBy("due_ts").collect()] == [at(3, 0), at(4, 0)]


def test_a_job_with_very_many_runs_takes_little_time(spark):
    catalog = spark.createDataFrame([("job", None, "* * * * *", True)], "job_name string, owner string, schedule string, active boolean")
    minute = "timestamp_ntz'2026-01-01' + make_dt_interval(0, 0, int(id), 0)"
    statements = spark.range(30 * 24 * 60).where("id % 10000 <> 7").selectExpr("'job' job_name", f"{minute} submitted_ts")
    start = time.monotonic()
    missed = schedules.missed_runs(catalog, statements).orderBy("due_ts").collect()
    assert [r.due_ts for r in missed] == [dt.datetime(2026, 1, 1) + dt.timedelta(minutes=10000 * i + 7) for i in range(5)]
    assert time.monotonic() - start < 60  # comparing each run with all later ones takes minutes


def test_statements_that_touch_do_not_overlap(spark):
    at = lambda h, m: dt.datetime(2026, 1, 4, h, m)
    spans = [("a", at(1, 30), at(2, 0)), ("b", at(2, 0), at(4, 30)), ("c", at(4, 0), at(4, 15)), ("d", at(6, 0), at(6, 0))]
    events = [(i, when, status) for i, s, e in spans for when, status in ((s, "STARTED"), (e, "FINISHED"))]
    found = statement_analytics.concurrency_hourly(
        spark.createDataFrame(events, "statement_id string, polled_ts timestamp_ntz, status string"))
    assert sorted(map(tuple, found.collect())) == [
        (at(1, 0), 1, 1800.0), (at(2, 0), 1, 3600.0), (at(3, 0), 1, 3600.0), (at(4, 0), 2, 2700.0)]


def test_undoing_restores_the_payloads_of_before(tables):
    from tidemark.operators.merge import state_as_of

    log, _ = tables
    start, end = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    changes = upkeep.undone(log, start, end).cache()
    assert {r.action for r in changes.select("action").distinct().collect()} == {"upsert", "delete", "conflict"}
    payload = ["Identificator", *upkeep.PAYLOAD]
    spec = LATEST.with_options(tie_order=cdc.PICK_ORDER)
    now = state_as_of(log, spec, None, payload)
    put_back = changes.where("action <> 'conflict'")
    after = now.join(put_back, "Identificator", "left_anti").unionByName(put_back.where("action = 'upsert'").select(payload))
    usable = log.where("Identificator is not null and op is not null and transact_id is not null")
    keys = changes.where("action <> 'conflict'").select("Identificator")
    # These keys have no sound change after their first faulty one, so all their sound changes lie before it.
    sound = usable.where(f"commit_ts < '{start}' or commit_ts >= '{end}'")
    faulty = usable.where(f"commit_ts >= '{start}' and commit_ts < '{end}'").groupBy("Identificator").agg({"transact_id": "min"})
    before = sound.join(faulty, "Identificator").where("transact_id < `min(transact_id)`").drop("min(transact_id)")
    expected = state_as_of(before, spec, None, payload).join(keys, "Identificator", "left_semi")
    assert rows_of_spark(after.join(keys, "Identificator", "left_semi")) == rows_of_spark(expected)


def test_overlapping_loads_equal_all_pairs(spark):
    import random

    random.seed(6)
    at = lambda s: dt.datetime(2026, 1, 4) + dt.timedelta(seconds=s)
    runs = [(random.choice("ab"), f"s{i}", s, s + random.choice([1, 5, 30, 400])) for i in range(60) for s in [random.randint(0, 300)]]
    found = statement_analytics.overlapping_loads(spark.createDataFrame(
        [(t, i, at(s), at(e)) for t, i, s, e in runs], "target_table string, statement_id string, started timestamp_ntz, ended timestamp_ntz"))
    expected = [(t, i, j, float(min(e, f) - r)) for t, i, s, e in runs for u, j, r, f in runs if t == u and (s, i) < (r, j) and r < e]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
