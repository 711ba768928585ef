"""Upkeep of a change log and its loaded table: repair, compaction, erasure and undoing faulty changes.

Each job writes its result as a complete new version and leaves its inputs alone, so
a run that stops half-way changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.reduce import distinct_upserts, key_flags, latest_per_key, one_change_per_key, split_batch
from tidemark.functions.columns import ntz_literal
from tidemark.operators.watermarks import high_watermark
from tidemark.plans.cdc import LOG_SPEC, PICK_ORDER, TARGET_COLUMNS, change_log, conformed_target
from tidemark.plans.versioned import VersionedTable
from tidemark.session import fresh_location

KEY, SEQ = "Identificator", "transact_id"
PAYLOAD = ("stringvar", "numvar", "Boolvar", "timevar", "datevar")
#: The day that a faulty release of the source wrote.
FAULTY = (datetime.datetime(2026, 2, 10), datetime.datetime(2026, 2, 11))


def _written(df: DataFrame, name: str) -> DataFrame:
    table = VersionedTable(df.sparkSession, fresh_location(df.sparkSession, name))
    return table.read(table.commit(df, 1), df.schema)


def _complete():
    return F.col(KEY).isNotNull() & F.col("op").isNotNull() & F.col(SEQ).isNotNull()


def repaired(log: DataFrame, target: DataFrame) -> DataFrame:
    """``target`` as the log says it should be at the target's own watermark.

    Per key the newest change up to the watermark decides, unless the target holds a
    newer one. Keys that the log does not mention keep their rows.
    """
    mark = high_watermark(target, SEQ)
    if mark is None:
        return target
    spec = LOG_SPEC.with_options(conflict="latest_wins", ties="pick", tie_order=PICK_ORDER)
    changes = split_batch(log.where(_complete() & (F.col(SEQ) <= mark)).select(*TARGET_COLUMNS), spec)
    decided = changes.deletes.unionByName(changes.upserts).alias("d")
    both = target.alias("t").join(decided, F.col(f"t.{KEY}") == F.col(f"d.{KEY}"), "full_outer")
    stays = F.col(f"d.{KEY}").isNull() | F.coalesce(F.col(f"t.{SEQ}") > F.col(f"d.{SEQ}"), F.lit(False))
    return both.where(stays | (F.col("d.op") != "D")).select(
        *(F.when(stays, F.col(f"t.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in TARGET_COLUMNS))


def compacted(log: DataFrame, target: DataFrame) -> DataFrame:
    """``log`` without the loaded changes that a later one of the same key supersedes.

    Rows above the target's watermark and rows that cannot be keyed, ordered or
    classified all stay. Of the others each key keeps its newest, deletes included.
    """
    mark = high_watermark(target, SEQ)
    if mark is None:
        return log
    loaded = F.coalesce(_complete() & (F.col(SEQ) <= mark), F.lit(False))
    return log.where(~loaded).unionByName(distinct_upserts(latest_per_key(log.where(loaded), LOG_SPEC)))


def erased(log: DataFrame) -> DataFrame:
    """``log`` with the payload of every row blanked whose key ends deleted.

    A key's rows are joined to one row for the key; adaptive execution splits the
    partition of a key with very many rows, because only that side is large.
    """
    flags, (key,) = key_flags(log.where(_complete()), LOG_SPEC)
    gone = flags.where(F.col("__top_del") == F.col("__top_any")).select(F.col(key).alias("__gone"))
    deleted = F.col("__gone").isNotNull()
    return log.join(gone, F.col(KEY) == F.col("__gone"), "left").select(
        *(F.when(~deleted, F.col(c)).alias(c) if c in PAYLOAD else F.col(c) for c in log.columns))


def undone(log: DataFrame, start: datetime.datetime, end: datetime.datetime) -> DataFrame:
    """The changes that put every key back that was changed from ``start`` until just before ``end``.

    ``action`` is ``upsert`` with the payload that the key had before its first faulty change,
    ``delete`` if it had none, and ``conflict``, without a payload, if a later change of another time has
    corrected the key already.
    """
    usable = log.where(_complete())
    faulty = (F.col("commit_ts") >= ntz_literal(start)) & (F.col("commit_ts") < ntz_literal(end))
    keys = usable.groupBy(F.col(KEY).alias("__key")).agg(
        F.min(F.when(faulty, F.col(SEQ))).alias("__first"), F.max(F.when(~faulty, F.col(SEQ))).alias("__sound")).where("__first is not null")
    keys = keys.select("__key", "__first", F.coalesce(F.col("__sound") > F.col("__first"), F.lit(False)).alias("__conflict"))
    # One row for a key on this side: adaptive execution splits the partition of a key with very many changes.
    before = usable.join(keys.where("not __conflict"), (F.col(KEY) == F.col("__key")) & (F.col(SEQ) < F.col("__first"))).select(*TARGET_COLUMNS)
    spec = LOG_SPEC.with_options(conflict="latest_wins", ties="pick", tie_order=PICK_ORDER)
    old = one_change_per_key(before, spec).where(F.col("action") == "upsert").drop("action")
    action = F.when(F.col("__conflict"), "conflict").when(F.col(KEY).isNotNull(), "upsert").otherwise("delete")
    return keys.join(old, F.col(KEY) == F.col("__key"), "left").select(F.col("__key").alias(KEY), *PAYLOAD, action.alias("action"))


def undo_faulty_period(spark: SparkSession, root: str) -> DataFrame:
    """The changes that undo what the source's faulty release wrote, without touching keys corrected since."""
    return undone(change_log(spark, root), *FAULTY)


def target_repair(spark: SparkSession, root: str) -> DataFrame:
    """The loaded table with hand edits undone and missed changes applied, newer changes left out."""
    return _written(repaired(change_log(spark, root), conformed_target(spark, root)), "target-repair")


def change_log_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The change log without superseded changes that are already loaded."""
    return _written(compacted(change_log(spark, root), conformed_target(spark, root)), "compacted-log")


def erase_deleted_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole change log with the data of deleted keys erased."""
    return _written(erased(change_log(spark, root)), "erased-log")
