"""Streaming jobs: apply changes, count per hour, drop copies, flag late rows, track statements.

Each job reads its log as a stream, keeps its state through Structured
Streaming checkpoints (or, for jobs that merge into a table, through versions
committed once per micro-batch id), and returns its final result over the
whole stream. Results do not depend on where micro-batches are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import comparable, comparable_columns
from tidemark.operators.ordered import max_before
from tidemark.operators.statements import final_events, is_final, status_message
from tidemark.plans.versioned import Version, VersionedTable
from tidemark.session import fresh_location
from tidemark.sources.tables import CHANGE_LOG_SCHEMA, SQL_STATEMENTS_SCHEMA, STATEMENT_EVENTS_SCHEMA, TARGET_SCHEMA
from tidemark.spec import ChangeSpec
from tidemark.streaming.runner import parquet_stream, run_until_caught_up

KEY, SEQ = "Identificator", "transact_id"
TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields]
LOG_COLUMNS = [f.name for f in CHANGE_LOG_SCHEMA.fields]
LOG_SPEC = ChangeSpec(keys=(KEY,), sequence=SEQ)
LATE_MARGIN = "INTERVAL 1 HOUR"


def _keys_match(keys, left: str, right: str):
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"{left}.{k}") == F.col(f"{right}.{k}"))
    return cond


def first_by_order(rows: DataFrame, spec: ChangeSpec, order_cols: list[str]) -> DataFrame:
    """One row per key: greatest sequence, ties to the first by ``order_cols`` ascending, NULLs first.

    The top sequence comes from a partial aggregate and the rows at it from a
    join on (key, sequence), so a hot key is spread over tasks by sequence.
    """
    top = rows.groupBy(*spec.keys).agg(F.max(spec.order()).alias("__top")).alias("t")
    at_top = (rows.alias("r").join(top, _keys_match(spec.keys, "r", "t") & (spec.order() == F.col("t.__top")))
              .select("r.*"))
    ranking = F.struct(*comparable_columns(at_top, order_cols))
    return (at_top.groupBy(*spec.keys).agg(F.min_by(F.struct(*[F.col(c) for c in rows.columns]), ranking).alias("__r"))
            .select(*[F.col(f"__r.{c}").alias(c) for c in rows.columns]))


def newest_changes(batch: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The newest usable change of every key, tied ones told apart by their other columns."""
    spec = spec.resolve(batch)
    usable = batch.where(~spec.key_has_null() & F.col(spec.op).isNotNull() & F.col(spec.sequence).isNotNull())
    return first_by_order(usable, spec, [c for c in batch.columns if c not in (*spec.keys, spec.sequence)])


def merge_newest(state: DataFrame, batch: DataFrame, spec: ChangeSpec = LOG_SPEC,
                 columns: list[str] | None = None) -> DataFrame:
    """State after a batch: per key, a batch row applies only if its sequence is greater
    than the state's; on an equal sequence a row of the starting table stays. Among
    log rows tied on key and sequence the first by the other columns applies,
    whichever micro-batch brought it, so the result does not depend on batch cuts.
    The state keeps tombstones, so older late rows cannot revive a deleted key.

    ``state`` has ``columns`` plus ``__from_log`` (whether the row came from the log).
    """
    spec = spec.resolve(batch)
    columns = columns or [c for c in state.columns if c != "__from_log"]
    best = newest_changes(batch, spec).select(*columns, F.lit(True).alias("__new")).alias("n")
    cur = state.select(*columns, "__from_log", F.lit(True).alias("__cur")).alias("s")
    joined = cur.join(best, _keys_match(spec.keys, "s", "n"), "full_outer")
    seq = spec.sequence
    if spec.order_as:
        new_seq = F.expr(f"try_cast(n.`{seq}` AS {spec.order_as})")
        cur_seq = F.expr(f"try_cast(s.`{seq}` AS {spec.order_as})")
    else:
        new_seq, cur_seq = F.col(f"n.{seq}"), F.col(f"s.{seq}")
    tie_cols = [c for c in columns if c not in (*spec.keys, spec.sequence)]
    types = {f.name: f.dataType for f in state.schema.fields}
    order_new = F.struct(*[comparable(F.col(f"n.{c}"), types[c]).alias(c) for c in tie_cols])
    order_cur = F.struct(*[comparable(F.col(f"s.{c}"), types[c]).alias(c) for c in tie_cols])
    first_tie = (new_seq == cur_seq) & F.col("s.__from_log") & (order_new < order_cur)
    take_new = F.col("s.__cur").isNull() | (F.col("n.__new").isNotNull() & ((new_seq > cur_seq) | first_tie))
    return joined.select(*[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in columns],
                         F.when(take_new, F.lit(True)).otherwise(F.col("s.__from_log")).alias("__from_log"))


def unfolded(spark: SparkSession, work_root: str) -> list[Version]:
    """What holds the changes that a stream has applied so far: the last fold, if any, and the micro-batches after it."""
    fold = VersionedTable(spark, f"{work_root}/folded").latest()
    batches = VersionedTable(spark, f"{work_root}/changes").versions()
    return [fold, *(v for v in batches if v.version > fold.version)] if fold else batches


def fold_changes(spark: SparkSession, work_root: str, spec: ChangeSpec = LOG_SPEC, log_schema=CHANGE_LOG_SCHEMA) -> Version | None:
    """Reduce the changes of all micro-batches to the newest of each key, deletes included, in one new version.

    It has the number of the last micro-batch in it. A fold that stops before its commit changes
    nothing, and the folded micro-batches stay where they are. Without any changes, or with
    none since the last fold, nothing is written.
    """
    parts = unfolded(spark, work_root)
    if len(parts) < 2:
        return parts[0] if parts else None
    rows = spark.read.schema(log_schema).parquet(*(v.path for v in parts))
    return VersionedTable(spark, f"{work_root}/folded").commit(newest_changes(rows, spec), parts[-1].version)


def stream_apply(spark: SparkSession, log_path: str, target: DataFrame, work_root: str,
                 max_files_per_trigger: int | None = None, spec: ChangeSpec = LOG_SPEC,
                 log_schema=CHANGE_LOG_SCHEMA, fold_after: int = 100) -> DataFrame:
    """Apply a change-log stream to a table; returns the live rows after the whole stream.

    A micro-batch writes one row for each key that it changes, the newest, deletes
    included, and reads nothing that was written before. The table is read as
    ``target`` merged with the newest of these rows. Micro-batch ``b`` commits version ``b``;
    a replayed batch whose version is already committed is skipped, so a restart
    neither loses nor applies a batch twice. Once more than ``fold_after`` micro-batches
    have been written, they are folded, so reading the table does not slow down as the stream goes on.
    """
    changes = VersionedTable(spark, f"{work_root}/changes")

    def keep_newest(batch: DataFrame, batch_id: int) -> None:
        if changes.find(batch_id) is None:
            changes.commit(newest_changes(batch, spec), batch_id)

    stream = parquet_stream(spark, log_path, log_schema, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(keep_newest), f"{work_root}/checkpoint")
    written = unfolded(spark, work_root)
    if len(written) > fold_after:
        written = [fold_changes(spark, work_root, spec, log_schema)]
    if not written:
        return target
    state = target.withColumn("__from_log", F.lit(False))
    final = merge_newest(state, spark.read.schema(log_schema).parquet(*(v.path for v in written)), spec, target.columns)
    return final.where(F.col(spec.op) != spec.delete_code).select(*target.columns)


def _latest_updates(table: VersionedTable, keys: list[str]) -> DataFrame:
    """Rows emitted in update mode across micro-batches: the newest per group."""
    rows = table.spark.read.parquet(*[v.path for v in table.versions()])
    cols = [c for c in rows.columns if c != "__batch"]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("__batch")).alias("__r"))
            .select(*[F.col(f"__r.{c}").alias(c) for c in cols]))


def _collect_updates(table: VersionedTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        if table.find(batch_id) is None:
            table.commit(batch.withColumn("__batch", F.lit(batch_id)), batch_id)
    return write


def change_counts_hourly(spark: SparkSession, log_path: str, work_root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly change counts per operation; windows are kept open, so late rows count in their hour.

    The streaming state holds one count per (hour, operation, key); the final
    counts per (hour, operation) are summed from it.
    """
    stream = parquet_stream(spark, log_path, CHANGE_LOG_SCHEMA, max_files_per_trigger)
    per_key = (stream.where(F.col("op").isin("I", "U", "D"))
               .groupBy(F.window("commit_ts", "1 hour").alias("w"), "op", KEY)
               .agg(F.count(F.lit(1)).alias("n"))
               .select(F.col("w.start").alias("window_start"), "op", KEY, "n"))
    updates = VersionedTable(spark, f"{work_root}/updates")
    writer = per_key.writeStream.outputMode("update").foreachBatch(_collect_updates(updates))
    run_until_caught_up(writer, f"{work_root}/checkpoint")
    if not updates.versions():
        return spark.createDataFrame([], "window_start timestamp_ntz, op string, n_rows bigint, n_keys bigint")
    latest = _latest_updates(updates, ["window_start", "op", KEY])
    return (latest.groupBy("window_start", "op")
            .agg(F.sum("n").alias("n_rows"), F.count(F.col(KEY)).alias("n_keys")))


def dedup_redelivery(spark: SparkSession, log_path: str, work_root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct row once; identical rows arriving later, however late, are dropped."""
    stream = parquet_stream(spark, log_path, CHANGE_LOG_SCHEMA, max_files_per_trigger)
    out = f"{work_root}/rows"
    writer = stream.dropDuplicates().writeStream.format("parquet").option("path", out).outputMode("append")
    run_until_caught_up(writer, f"{work_root}/checkpoint")
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(out)


def late_rows(spark: SparkSession, log_path: str, work_root: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows whose commit time is more than an hour behind the greatest commit time of
    rows that landed strictly earlier; written to a side table for review.

    Rows arrive in landing order, so a batch needs two facts about all before it: the
    newest landing time with its greatest commit time, and the greatest commit time
    of anything that landed earlier. These two rows are the state, committed once per
    micro-batch; the running maximum over a batch's landing times is a range-partitioned
    prefix, not one global window.
    """
    marks = VersionedTable(spark, f"{work_root}/marks")
    side = VersionedTable(spark, f"{work_root}/late")

    def saved_marks(new: DataFrame) -> DataFrame:
        path = fresh_location(spark, "marks")
        new.write.parquet(path)
        return spark.read.schema(new.schema).parquet(path)

    def flag_batch(batch: DataFrame, batch_id: int) -> None:
        if side.find(batch_id) is not None:
            return
        seen = marks.find(batch_id - 1)
        new = batch.groupBy("landed_ts").agg(F.max("commit_ts").alias("max_commit"))
        if seen:
            new = (marks.read(seen).unionByName(new).groupBy("landed_ts")
                   .agg(F.max("max_commit").alias("max_commit")))
        merged = saved_marks(new)
        newest = merged.agg(F.max("landed_ts")).first()[0]
        if marks.find(batch_id) is None:
            earlier = F.col("landed_ts") < F.lit(newest)
            marks.commit(merged.groupBy(earlier).agg(F.max("landed_ts").alias("landed_ts"), F.max("max_commit").alias("max_commit"))
                         .select("landed_ts", "max_commit"), batch_id)
        wm = (max_before(merged, [], "landed_ts", "max_commit", "__prev")
              .select("landed_ts", (F.col("__prev") - F.expr(LATE_MARGIN)).alias("watermark_ts")))
        flagged = (batch.join(wm, "landed_ts").where(F.col("commit_ts") < F.col("watermark_ts"))
                   .select(*LOG_COLUMNS, F.col("watermark_ts").cast("timestamp_ntz")))
        side.commit(flagged, batch_id)

    stream = parquet_stream(spark, log_path, CHANGE_LOG_SCHEMA, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(flag_batch), f"{work_root}/checkpoint")
    versions = side.versions()
    if not versions:
        return spark.createDataFrame([], T.StructType([*CHANGE_LOG_SCHEMA.fields,
                                                       T.StructField("watermark_ts", T.TimestampNTZType())]))
    return spark.read.parquet(*[v.path for v in versions])


def statement_status(spark: SparkSession, events_path: str, work_root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Each statement's final status kept current as responses stream in.

    The streaming state is one ranked event per statement (final statuses
    first, then poll time, then event id); a late response never replaces a
    later final one.
    """
    stream = parquet_stream(spark, events_path, STATEMENT_EVENTS_SCHEMA, max_files_per_trigger)
    current = final_events(stream)
    updates = VersionedTable(spark, f"{work_root}/updates")
    writer = current.writeStream.outputMode("update").foreachBatch(_collect_updates(updates))
    run_until_caught_up(writer, f"{work_root}/checkpoint")
    if not updates.versions():
        return spark.createDataFrame([], "statement_id string, status string, message string, final_ts timestamp_ntz")
    latest = _latest_updates(updates, ["statement_id"])
    return latest.select("statement_id", "status", status_message(F.col("status"), F.col("error")).alias("message"),
                         "final_ts")


def overdue_statements(spark: SparkSession, statements_path: str, events_path: str, work_root: str, limit_seconds: int = 60,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Statements without a final status ``limit_seconds`` after their submission, with their last status until then.

    Submissions and responses are joined as streams, so either may arrive first, and only responses
    polled in time are let through. A submission also joins itself, which puts
    statements without any response into the result. A deadline has passed when a later response of
    any statement has been seen. Responses may be logged however late, so the
    stream's state keeps all of them.
    """
    statements = parquet_stream(spark, statements_path, SQL_STATEMENTS_SCHEMA, max_files_per_trigger).select(
        "statement_id", "job_name", "submitted_ts")
    events = parquet_stream(spark, events_path, STATEMENT_EVENTS_SCHEMA, max_files_per_trigger)
    own = parquet_stream(spark, statements_path, SQL_STATEMENTS_SCHEMA, max_files_per_trigger).select(
        "statement_id", F.lit(None).cast("timestamp_ntz").alias("polled_ts"), F.lit(None).cast("long").alias("event_id"),
        F.lit(None).cast("string").alias("status"))
    seen = events.select("statement_id", "polled_ts", "event_id", "status").unionByName(own)
    in_time = F.col("polled_ts").isNull() | (F.col("polled_ts") <= F.col("submitted_ts") + F.expr(f"INTERVAL {int(limit_seconds)} SECOND"))
    joined = statements.join(seen, "statement_id").where(in_time)
    rows, clock = f"{work_root}/rows", VersionedTable(spark, f"{work_root}/clock")
    run_until_caught_up(joined.writeStream.format("parquet").option("path", rows).outputMode("append"), f"{work_root}/checkpoint")
    newest = events.groupBy().agg(F.max("polled_ts").alias("newest")).writeStream.outputMode("complete")
    run_until_caught_up(newest.foreachBatch(lambda batch, number: clock.commit(batch, number)), f"{work_root}/clock-checkpoint")
    now = clock.read().first()[0] if clock.latest() else None
    found = spark.read.schema(joined.schema).parquet(rows)
    latest = found.groupBy("statement_id", "job_name", "submitted_ts").agg(
        F.max(F.struct("polled_ts", "event_id", "status")).alias("last"), F.max(F.coalesce(is_final(F.col("status")), F.lit(False))).alias("ended"))
    passed = F.col("submitted_ts") + F.expr(f"INTERVAL {int(limit_seconds)} SECOND") < F.lit(None if now is None else str(now)).cast("timestamp_ntz")
    return latest.where(~F.col("ended") & passed).select("statement_id", "job_name", "submitted_ts", F.col("last.status").alias("last_status"))
