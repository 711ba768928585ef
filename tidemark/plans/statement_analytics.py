"""Jobs over the statement log: submissions (``sql_statements``), polled status
responses (``statement_events``) and the job catalog (``job_catalog``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import leading_keyword, mask_quoted
from tidemark.operators import statements as S
from tidemark.operators.ordered import sums_before
from tidemark.sources.tables import read_table


def _statements(spark, root):
    return read_table(spark, root, "sql_statements")


def _events(spark, root):
    return read_table(spark, root, "statement_events")


def _seconds_between(start: str, end: str):
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(1_000_000.0)


def statement_final_status(spark: SparkSession, root: str) -> DataFrame:
    """Final status, message and time of every polled statement."""
    return S.final_status(_events(spark, root))


def poll_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The status log with responses logged twice (same event id) kept once."""
    return _events(spark, root).dropDuplicates(["event_id"])


def statement_latency(spark: SparkSession, root: str) -> DataFrame:
    """Queue and total time of each statement with a final status."""
    events = _events(spark, root)
    started = (events.where(F.col("status") == "STARTED").groupBy("statement_id")
               .agg(F.min("polled_ts").alias("__started")))
    done = S.final_events(events, finals_only=True)
    return (_statements(spark, root).join(done, "statement_id").join(started, "statement_id", "left")
            .select("statement_id", "job_name", F.col("status").alias("final_status"),
                    _seconds_between("submitted_ts", "__started").alias("queue_seconds"),
                    _seconds_between("submitted_ts", "final_ts").alias("total_seconds")))


def job_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per job: statements finished, failed, aborted, open, and the failure rate."""
    rows = S.with_outcome(_statements(spark, root), _events(spark, root))
    return (rows.groupBy("job_name").agg(*S.outcome_counts(F.col("outcome")))
            .select("job_name", "n_statements", "n_finished", "n_failed", "n_aborted", "n_open",
                    (F.col("n_failed") / F.col("n_statements")).alias("failure_rate")))


def stuck_statements(spark: SparkSession, root: str) -> DataFrame:
    """Statements that never reached a final status, with their latest response."""
    events = _events(spark, root)
    finished = events.where(S.is_final(F.col("status"))).select("statement_id")
    open_ = _statements(spark, root).join(finished, "statement_id", "left_anti")
    return (open_.join(S.latest_events(events), "statement_id", "left")
            .select("statement_id", "job_name", "submitted_ts", "last_status", "last_polled_ts"))


def error_classes(spark: SparkSession, root: str) -> DataFrame:
    """Failure messages grouped with their quoted names masked."""
    failed = S.final_events(_events(spark, root)).where(F.col("status") == "FAILED")
    return (failed.groupBy(mask_quoted(F.col("error")).alias("error_class"))
            .agg(F.count(F.lit(1)).alias("n_statements"), F.min("statement_id").alias("example_statement_id")))


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Responses of statements that have no submission record."""
    events = _events(spark, root)
    orphans = events.join(_statements(spark, root).select("statement_id"), "statement_id", "left_anti")
    return S.latest_events(orphans).select("statement_id", "n_events", "first_polled_ts", "last_polled_ts",
                                           "last_status")


def owner_health(spark: SparkSession, root: str) -> DataFrame:
    """Per owning team: jobs, statements, failures, aborts and open statements."""
    rows = S.with_outcome(_statements(spark, root), _events(spark, root))
    catalog = read_table(spark, root, "job_catalog").select("job_name", "owner")
    return (rows.join(catalog, "job_name").groupBy("owner")
            .agg(F.count_distinct("job_name").alias("n_jobs"), *S.outcome_counts(F.col("outcome")))
            .select("owner", "n_jobs", "n_statements", "n_failed", "n_aborted", "n_open"))


def latest_run_per_job(spark: SparkSession, root: str) -> DataFrame:
    """Each job's latest statement and how it ended."""
    statements = _statements(spark, root)
    latest = (statements.groupBy("job_name")
              .agg(F.max_by(F.struct("statement_id", "submitted_ts"),
                            F.struct("submitted_ts", "statement_id")).alias("s"))
              .select("job_name", F.col("s.statement_id").alias("statement_id"),
                      F.col("s.submitted_ts").alias("submitted_ts")))
    done = S.final_events(_events(spark, root), finals_only=True).select("statement_id", "status")
    return (latest.join(done, "statement_id", "left")
            .select("job_name", "statement_id", "submitted_ts", F.col("status").alias("final_status")))


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per job: longest and current run of consecutive failures, and number of runs."""
    return S.failure_streaks(S.with_outcome(_statements(spark, root), _events(spark, root)))


def hourly_statement_load(spark: SparkSession, root: str) -> DataFrame:
    """Per submission hour: statements, failures, aborts and distinct jobs."""
    rows = S.with_outcome(_statements(spark, root), _events(spark, root))
    return (rows.groupBy(F.date_trunc("hour", "submitted_ts").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_submitted"),
                 F.count_if(F.col("outcome") == "FAILED").alias("n_failed"),
                 F.count_if(F.col("outcome") == "ABORTED").alias("n_aborted"),
                 F.count_distinct("job_name").alias("n_distinct_jobs")))


def running_times(events: DataFrame) -> DataFrame:
    """``statement_id``, ``started`` and ``ended`` of every statement that ran for some time."""
    return events.groupBy("statement_id").agg(
        F.min(F.when(F.col("status") == "STARTED", F.col("polled_ts"))).alias("started"),
        F.max(F.when(S.is_final(F.col("status")), F.col("polled_ts"))).alias("ended")).where("ended > started")


def overlapping_loads(runs: DataFrame) -> DataFrame:
    """Pairs of ``runs`` (``target_table``, ``statement_id``, ``started``, ``ended``) of one table that overlap in time.

    Time is cut into slots as long as the average run. A run lies in every slot that it
    touches, about two of them, and meets only runs that start in the same slot.
    """
    micros = lambda c: F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {c})")
    runs = runs.withColumns({"s": micros("started"), "e": micros("ended")})
    slot = int(runs.agg(F.avg(F.col("e") - F.col("s"))).first()[0] or 0) + 1
    earlier = runs.select("target_table", F.col("statement_id").alias("first_statement_id"), F.col("s").alias("s1"), F.col("e").alias("e1"),
                          F.explode(F.sequence(F.floor(F.col("s") / slot), F.floor((F.col("e") - 1) / slot))).alias("slot"))
    later = runs.select("target_table", F.col("statement_id").alias("second_statement_id"), F.col("s").alias("s2"), F.col("e").alias("e2"),
                        F.floor(F.col("s") / slot).alias("slot"))
    meet = F.expr("s2 < e1 AND (s1 < s2 OR s1 = s2 AND first_statement_id < second_statement_id)")
    return earlier.join(later, ["target_table", "slot"]).where(meet).select(
        "target_table", "first_statement_id", "second_statement_id",
        ((F.least("e1", "e2") - F.col("s2")) / 1_000_000.0).alias("overlap_seconds"))


def concurrent_table_loads(spark: SparkSession, root: str) -> DataFrame:
    """Statements that loaded the same table at the same time."""
    tables = read_table(spark, root, "job_catalog").select("job_name", "target_table")
    loads = _statements(spark, root).select("statement_id", "job_name").join(tables, "job_name").drop("job_name")
    return overlapping_loads(running_times(_events(spark, root)).join(loads, "statement_id"))


def concurrency_hourly(events: DataFrame) -> DataFrame:
    """Per hour with a running statement: the most at one instant, and their time in it.

    Starts count +1 and ends -1; their running sum over time is the number running. Every
    hour's start is a point of its own with 0, so hours in which nothing starts or ends
    are counted too. Points are spread over tasks by time, not by hour.
    """
    runs = running_times(events)
    ends = runs.select(F.explode(F.array(F.struct(F.col("started").alias("at"), F.lit(1).alias("change")),
                                         F.struct(F.col("ended").alias("at"), F.lit(-1).alias("change")))).alias("p")).select("p.*")
    hour = F.to_date("at").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("at"))
    ends = ends.groupBy("at").agg(F.sum("change").alias("change"))
    hours = ends.agg(F.min(hour).alias("first"), F.max(hour).alias("last")).select(
        F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("at"), F.lit(0).cast("long").alias("change"))
    points = ends.unionByName(hours).groupBy("at").agg(F.sum("change").alias("change"))
    points = sums_before(points, [], "at", {"before": "change"}).withColumn("hour_start", hour)
    length = 3_600_000_000
    left = F.lit(length) - F.expr("timestampdiff(MICROSECOND, hour_start, at)")
    busy = F.col("change") * left + F.when(F.col("at") == F.col("hour_start"), F.col("before") * length).otherwise(0)
    return (points.groupBy("hour_start")
            .agg(F.max(F.col("before") + F.col("change")).alias("peak_running"), (F.sum(busy) / 1_000_000.0).alias("busy_seconds"))
            .where("peak_running > 0"))


def statement_concurrency_hourly(spark: SparkSession, root: str) -> DataFrame:
    """How many statements ran at the same time in each hour, and how long they kept it busy."""
    return concurrency_hourly(_events(spark, root))


def statement_text_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per leading keyword: statements and their text lengths."""
    text = F.col("sql_text")
    return (_statements(spark, root).groupBy(leading_keyword(text).alias("keyword"))
            .agg(F.count(F.lit(1)).alias("n_statements"), F.avg(F.char_length(text)).alias("avg_chars"),
                 F.max(F.char_length(text)).cast("bigint").alias("max_chars")))


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Run-time percentiles per job from a quantile sketch (rank error 1/10000)."""
    lat = statement_latency(spark, root).where(F.col("total_seconds").isNotNull())
    q = F.percentile_approx("total_seconds", [0.5, 0.9, 0.99], 10000)
    return (lat.groupBy("job_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("job_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def rows_loaded_by_job_day(spark: SparkSession, root: str) -> DataFrame:
    """Per job and submit day: statements, finished ones and rows affected."""
    rows = S.with_outcome(_statements(spark, root), _events(spark, root))
    loaded = F.when((F.col("outcome") == "FINISHED") & (F.col("final_result_rows") >= 0), F.col("final_result_rows"))
    return (rows.groupBy("job_name", F.to_date("submitted_ts").alias("submit_date"))
            .agg(F.count(F.lit(1)).alias("n_statements"),
                 F.count_if(F.col("outcome") == "FINISHED").alias("n_finished"),
                 F.coalesce(F.sum(loaded), F.lit(0)).cast("bigint").alias("rows_affected")))
