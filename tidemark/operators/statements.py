"""Statement outcomes from a log of polled status responses.

A statement's final event is its FINISHED, FAILED or ABORTED response with the
greatest poll time (ties: greatest event id), or, if it has none, its latest
response of any status. One ``max_by`` aggregate per statement finds it; copies
of a response carry the same ranking, so they need no de-duplication first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import sums_before

FINAL_STATUSES = ("FINISHED", "FAILED", "ABORTED")
# Messages reported for a final status, as the status client words them.
FINISHED_MESSAGE = "Statement finished sucsessfully"
ABORTED_MESSAGE = "Query was Canceled"
NO_ERROR_MESSAGE = "No error message provided by Redshift"


def is_final(status: Column) -> Column:
    """Whether a status is FINISHED, FAILED or ABORTED."""
    return status.isin(*FINAL_STATUSES)


def status_message(status: Column, error: Column) -> Column:
    """The message reported for a final status."""
    return (F.when(status == "FINISHED", F.lit(FINISHED_MESSAGE))
            .when(status == "ABORTED", F.lit(ABORTED_MESSAGE))
            .when(status == "FAILED", F.coalesce(error, F.lit(NO_ERROR_MESSAGE))))


def final_events(events: DataFrame, finals_only: bool = False) -> DataFrame:
    """One row per statement: status, error, result_rows and poll time of its final event.

    With ``finals_only`` only FINISHED, FAILED and ABORTED responses are
    considered, so statements without one are absent.
    """
    src = events.where(is_final(F.col("status"))) if finals_only else events
    ranking = F.struct(is_final(F.col("status")).alias("f"), F.col("polled_ts"), F.col("event_id"))
    picked = F.struct("status", "error", "result_rows", "polled_ts", "event_id")
    return (src.groupBy("statement_id").agg(F.max_by(picked, ranking).alias("e"))
            .select("statement_id", F.col("e.status").alias("status"), F.col("e.error").alias("error"),
                    F.col("e.result_rows").alias("result_rows"), F.col("e.polled_ts").alias("final_ts")))


def latest_events(events: DataFrame) -> DataFrame:
    """One row per statement: its latest response of any status (ties: greatest event id)."""
    ranking = F.struct(F.col("polled_ts"), F.col("event_id"))
    return (events.groupBy("statement_id")
            .agg(F.max_by(F.struct("status", "polled_ts"), ranking).alias("e"),
                 F.count_distinct("event_id").alias("n_events"),
                 F.min("polled_ts").alias("first_polled_ts"))
            .select("statement_id", "n_events", "first_polled_ts",
                    F.col("e.polled_ts").alias("last_polled_ts"), F.col("e.status").alias("last_status")))


def final_status(events: DataFrame) -> DataFrame:
    """Per statement: final status, its message and its poll time."""
    fe = final_events(events)
    return fe.select("statement_id", "status", status_message(F.col("status"), F.col("error")).alias("message"),
                     "final_ts")


def with_outcome(statements: DataFrame, events: DataFrame) -> DataFrame:
    """Statements with ``outcome``: the final status if it is FINISHED, FAILED or ABORTED, else NULL,
    and ``final_result_rows`` of that event."""
    fe = final_events(events, finals_only=True).select(
        "statement_id", F.col("status").alias("outcome"), F.col("result_rows").alias("final_result_rows"),
        F.col("final_ts"))
    return statements.join(fe, "statement_id", "left")


def outcome_counts(outcome: Column) -> list[Column]:
    """Statements counted by final outcome (NULL outcome counts as open)."""
    return [F.count(F.lit(1)).alias("n_statements"),
            F.count_if(outcome == "FINISHED").alias("n_finished"),
            F.count_if(outcome == "FAILED").alias("n_failed"),
            F.count_if(outcome == "ABORTED").alias("n_aborted"),
            F.count_if(outcome.isNull()).alias("n_open")]


def failure_streaks(statements: DataFrame) -> DataFrame:
    """Per job: longest run, current run and number of runs of consecutive FAILED statements.

    ``statements`` has job_name, statement_id, submitted_ts and outcome; rows
    without an outcome are skipped. Each statement's position and number of
    earlier failures come from one range-partitioned pass of running counts (no
    per-job window), so a job submitting most statements is still processed in
    parallel. A run of failures is an "island": its rows share position minus
    number of earlier failures.
    """
    done = (statements.where(F.col("outcome").isNotNull())
            .select("job_name", F.struct("submitted_ts", "statement_id").alias("__o"),
                    (F.col("outcome") == "FAILED").cast("int").alias("__failed"), F.lit(1).alias("__one")))
    pos = sums_before(done, ["job_name"], "__o", {"__pos": "__one", "__fpos": "__failed"})
    runs = (pos.where(F.col("__failed") == 1)
            .groupBy("job_name", (F.col("__pos") - F.col("__fpos")).alias("__island"))
            .agg(F.count(F.lit(1)).alias("__len"), F.max("__pos").alias("__end")))
    last = pos.groupBy("job_name").agg(F.max("__pos").alias("__last"))
    per_job = (runs.join(last, "job_name")
               .groupBy("job_name")
               .agg(F.max("__len").alias("longest_streak"), F.count(F.lit(1)).alias("n_streaks"),
                    F.max(F.when(F.col("__end") == F.col("__last"), F.col("__len"))).alias("current_streak")))
    jobs = statements.select("job_name").distinct()
    return (jobs.join(per_job, "job_name", "left")
            .select("job_name", F.coalesce("longest_streak", F.lit(0)).cast("bigint").alias("longest_streak"),
                    F.coalesce("current_streak", F.lit(0)).cast("bigint").alias("current_streak"),
                    F.coalesce("n_streaks", F.lit(0)).cast("bigint").alias("n_streaks")))
