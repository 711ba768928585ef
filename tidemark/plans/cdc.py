"""Load-cycle jobs over the change log of one source table and its conformed target.

The log (``change_log``) is keyed by ``Identificator`` and ordered by
``transact_id`` compared as text; the target (``conformed_target``) has the same
columns without ``landed_ts``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ntz_literal
from tidemark.operators import reduce as R
from tidemark.operators.merge import apply_changes, current_state, state_as_of
from tidemark.operators.watermarks import (changes_since, high_watermark, watermark_frame,
                                           watermark_pair_frame)
from tidemark.sources.tables import TARGET_SCHEMA, read_table
from tidemark.spec import ChangeSpec

LOG_SPEC = ChangeSpec(keys=("Identificator",), sequence="transact_id")
TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields]
# Order in which tied rows are picked by the scheduled load and by time travel.
PICK_ORDER = ("stringvar", "numvar", "Boolvar", "timevar", "datevar", "op", "commit_ts")


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """The change log under ``root``, read with its declared schema."""
    return read_table(spark, root, "change_log")


def conformed_target(spark: SparkSession, root: str) -> DataFrame:
    """The conformed target under ``root``, read with its declared schema."""
    return read_table(spark, root, "conformed_target")


def newer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change rows strictly above the target's watermark."""
    mark = high_watermark(conformed_target(spark, root), LOG_SPEC.sequence)
    return changes_since(change_log(spark, root), LOG_SPEC.sequence, mark)


def source_watermark(spark: SparkSession, root: str) -> DataFrame:
    """One row: the greatest sequence of the change log."""
    return watermark_frame(change_log(spark, root), LOG_SPEC.sequence, "source_watermark")


def target_watermark(spark: SparkSession, root: str) -> DataFrame:
    """One row: the greatest sequence of the target, i.e. how far it has been loaded."""
    return watermark_frame(conformed_target(spark, root), LOG_SPEC.sequence, "target_watermark")


def watermark_pair(spark: SparkSession, root: str) -> DataFrame:
    """One row: both watermarks, each over its own table."""
    return watermark_pair_frame(change_log(spark, root), conformed_target(spark, root), LOG_SPEC.sequence)


def changes_since_target(spark: SparkSession, root: str) -> DataFrame:
    """Every change row strictly above the target's watermark, copies kept."""
    return newer_changes(spark, root)


def commit_time_fraction(log: DataFrame, numerator: int, denominator: int):
    """The commit time ``numerator/denominator`` of the way from the log's first to
    its last commit, in whole microseconds; None for an empty log."""
    span = log.agg(F.min("commit_ts").alias("lo"), F.max("commit_ts").alias("hi")).first()
    if span["lo"] is None:
        return None
    step = datetime.timedelta(microseconds=1)
    width = (span["hi"] - span["lo"]) // step
    return span["lo"] + step * (width * numerator // denominator)


def sequence_at_fraction(log: DataFrame, numerator: int, denominator: int):
    """The greatest sequence among rows committed by that fraction of the log's time span."""
    cut = commit_time_fraction(log, numerator, denominator)
    if cut is None:
        return None
    return log.where(F.col("commit_ts") <= ntz_literal(cut)).agg(F.max(LOG_SPEC.sequence)).first()[0]


def default_until(spark: SparkSession, root: str):
    """A bound three quarters of the way through the log's commit times."""
    return sequence_at_fraction(change_log(spark, root), 3, 4)


def changes_until(spark: SparkSession, root: str, until=None) -> DataFrame:
    """Changes above the target's watermark up to and including ``until``."""
    if until is None:
        until = default_until(spark, root)
    mark = high_watermark(conformed_target(spark, root), LOG_SPEC.sequence)
    return changes_since(change_log(spark, root), LOG_SPEC.sequence, mark, until)


def delete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Tombstones (operation exactly 'D') among the newer changes."""
    return R.delete_rows(newer_changes(spark, root), LOG_SPEC)


def delete_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The newest tombstone of each deleted key among the newer changes."""
    return R.delete_per_key(R.delete_rows(newer_changes(spark, root), LOG_SPEC), LOG_SPEC)


def live_rows(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates and snapshot rows among the newer changes (any non-NULL operation but 'D')."""
    return R.live_rows(newer_changes(spark, root), LOG_SPEC)


def rank_versions(spark: SparkSession, root: str) -> DataFrame:
    """Live newer changes with their rank among the key's rows, newest first, ties sharing a rank."""
    return R.rank_versions(R.live_rows(newer_changes(spark, root), LOG_SPEC), LOG_SPEC)


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Each key's live newer changes at its greatest sequence, ties and copies kept."""
    return R.latest_per_key(R.live_rows(newer_changes(spark, root), LOG_SPEC), LOG_SPEC)


def suppress_deleted(spark: SparkSession, root: str) -> DataFrame:
    """Top live rows whose key has no delete among the newer changes."""
    batch = newer_changes(spark, root)
    latest = R.latest_per_key(R.live_rows(batch, LOG_SPEC), LOG_SPEC)
    deletes = R.delete_per_key(R.delete_rows(batch, LOG_SPEC), LOG_SPEC)
    return R.suppress_deleted(latest, deletes, LOG_SPEC)


def distinct_upserts(spark: SparkSession, root: str) -> DataFrame:
    """The distinct rows of the top live rows of keys without a delete: the upserts."""
    return R.distinct_upserts(suppress_deleted(spark, root))


def split_batch(spark: SparkSession, root: str) -> DataFrame:
    """Net deletes and upserts of the newer changes under delete-wins, tagged by action."""
    return R.split_batch(newer_changes(spark, root), LOG_SPEC).with_action()


def split_latest_wins(spark: SparkSession, root: str) -> DataFrame:
    """Net deletes and upserts of the newer changes when each key's newest change decides."""
    spec = LOG_SPEC.with_options(conflict="latest_wins")
    return R.split_batch(newer_changes(spark, root), spec).with_action()


def split_pick_ties(spark: SparkSession, root: str) -> DataFrame:
    """Net changes under delete-wins with one upsert per key among different tied rows."""
    spec = LOG_SPEC.with_options(ties="pick")
    return R.split_batch(newer_changes(spark, root), spec).with_action()


def split_by_number(log: DataFrame, target: DataFrame) -> DataFrame:
    """Net deletes and upserts of the newer changes when sequences are numbers written as text.

    Texts of other characters than 1 to 38 digits have no number and rank lowest.
    Among different tombstones tied at a key's top number the first by its columns is taken.
    """
    number = F.when(F.col("transact_id").rlike(r"\A[0-9]{1,38}\z"), F.col("transact_id").try_cast("decimal(38,0)"))
    mark = target.agg(F.max(number)).first()[0]
    batch = log.withColumn("__number", number).where(
        F.col("transact_id").isNotNull() if mark is None else F.col("__number") > F.lit(mark))
    spec = ChangeSpec(keys=("Identificator",), sequence="__number", tie_order=(*PICK_ORDER[:5], "transact_id", "commit_ts"))
    deletes = R.pick_one(R.latest_per_key(R.delete_rows(batch, spec), spec), spec)
    return R.Changes(deletes, R.split_batch(batch, spec).upserts).with_action().drop("__number")


def split_numeric_order(spark: SparkSession, root: str) -> DataFrame:
    """Net changes of the table whose source counts its changes in plain numbers."""
    return split_by_number(read_table(spark, root, "unpadded_log"), read_table(spark, root, "unpadded_target"))


def current_state_delete_wins(spark: SparkSession, root: str) -> DataFrame:
    """The whole log reduced to the current table; any delete anywhere removes its key."""
    return current_state(change_log(spark, root), LOG_SPEC, TARGET_COLUMNS)


def current_state_latest_wins(spark: SparkSession, root: str) -> DataFrame:
    """The whole log reduced to the current table, each key's newest change deciding."""
    return current_state(change_log(spark, root), LOG_SPEC.with_options(conflict="latest_wins"),
                         TARGET_COLUMNS)


def apply_whole_log(spark: SparkSession, root: str) -> DataFrame:
    """The net changes of the whole log, no watermark, merged into the target."""
    changes = R.split_batch(change_log(spark, root), LOG_SPEC)
    return apply_changes(conformed_target(spark, root), changes, LOG_SPEC)


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """The target after one load cycle under delete-wins."""
    changes = R.split_batch(newer_changes(spark, root), LOG_SPEC)
    return apply_changes(conformed_target(spark, root), changes, LOG_SPEC)


def incremental_load_latest_wins(spark: SparkSession, root: str) -> DataFrame:
    """The target after one load cycle in which each key's newest change decides."""
    spec = LOG_SPEC.with_options(conflict="latest_wins")
    changes = R.split_batch(newer_changes(spark, root), spec)
    return apply_changes(conformed_target(spark, root), changes, spec)


def default_point(spark: SparkSession, root: str):
    """A time-travel point halfway through the log's commit times."""
    return sequence_at_fraction(change_log(spark, root), 1, 2)


def point_in_time(spark: SparkSession, root: str, point=None) -> DataFrame:
    """The table as it stood after sequence ``point``, rebuilt from the log."""
    if point is None:
        point = default_point(spark, root)
    spec = LOG_SPEC.with_options(tie_order=PICK_ORDER)
    return state_as_of(change_log(spark, root), spec, point, TARGET_COLUMNS)


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """One monitoring row for the next load's batch: its size, copies, unusable rows,
    deletes, upserts and keys with several tied upserts."""
    target = conformed_target(spark, root)
    mark = high_watermark(target, LOG_SPEC.sequence)
    batch = changes_since(change_log(spark, root), LOG_SPEC.sequence, mark)
    changes = R.split_batch(batch, LOG_SPEC)
    key = F.col("Identificator")
    sizes = batch.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_keys"),
                      F.count_if(key.isNull()).alias("n_null_key_rows"),
                      F.count_if(F.col("op").isNull()).alias("n_null_op_rows"),
                      F.max(LOG_SPEC.sequence).alias("batch_watermark"))
    distinct = batch.distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    deletes = changes.deletes.agg(F.count_if(key.isNotNull()).alias("n_delete_keys"))
    per_key = changes.upserts.where(key.isNotNull()).groupBy("Identificator").agg(F.count(F.lit(1)).alias("__n"))
    upserts = per_key.agg(F.count(F.lit(1)).alias("n_upsert_keys"), F.count_if(F.col("__n") > 1).alias("n_tied_keys"))
    return (sizes.crossJoin(distinct).crossJoin(deletes).crossJoin(upserts)
            .select(F.lit(mark).cast("string").alias("target_watermark"), "batch_watermark", "n_rows",
                    "n_distinct_rows", "n_keys", "n_null_key_rows", "n_null_op_rows", "n_delete_keys",
                    "n_upsert_keys", "n_tied_keys"))
