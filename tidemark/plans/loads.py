"""Scheduled loads of the conformed table, written as versions of a Parquet table.

The daily load validates the landed changes (rows without a key, operation or
sequence go to a quarantine table), takes the changes above the target's watermark,
reduces them per key under delete-wins with one row per key (ties picked by the
payload columns) and writes the new table as a complete new version. It refuses
to write NULL or repeated keys and reports rows inserted, updated and deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import apply_changes
from tidemark.operators.ordered import count_before
from tidemark.operators.reduce import Changes, one_change_per_key, split_batch
from tidemark.operators.validate import split_valid
from tidemark.operators.watermarks import changes_since, high_watermark
from tidemark.plans.cdc import LOG_SPEC, PICK_ORDER, TARGET_COLUMNS, change_log, conformed_target
from tidemark.plans.versioned import Version, VersionedTable, refuse_bad_keys
from tidemark.session import fresh_location
from tidemark.sources.tables import CHANGE_LOG_SCHEMA, TARGET_SCHEMA, read_declared, read_declared_files

DAILY_SPEC = LOG_SPEC.with_options(ties="pick", tie_order=PICK_ORDER)
KEY = "Identificator"
SEQ = "transact_id"


def loadable(log: DataFrame) -> DataFrame:
    """Rows with a key, an operation and a sequence; the others are set aside."""
    return log.where(F.col(KEY).isNotNull() & F.col("op").isNotNull() & F.col(SEQ).isNotNull())


def set_aside(log: DataFrame) -> DataFrame:
    """The rows that ``loadable`` leaves out, with the first thing they lack as ``reason``."""
    reason = (F.when(F.col(KEY).isNull(), "null_key").when(F.col("op").isNull(), "null_op")
              .when(F.col(SEQ).isNull(), "null_sequence"))
    return log.withColumn("reason", reason).where("reason is not null")


def input_state(log: DataFrame) -> str:
    """A short text that differs when the log's files differ in path, size or modification time.

    For a log that is not read from files it differs when the rows differ.
    """
    try:
        found = log.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    except AnalysisException:
        found = log
    n, total = found.agg(F.count("*"), F.sum(F.xxhash64(*found.columns).cast("decimal(38,0)"))).first()
    return f"{n}-{total}"


def decided_keys(target: DataFrame, changes: DataFrame) -> dict[str, int]:
    """Rows that ``changes`` (net changes with their ``action``) insert, update and delete, and that stay unchanged.

    NULL or repeated upsert keys are refused. Only the changed keys are looked up in the target.
    """
    keys = changes.groupBy(KEY).agg(F.count_if(F.col("action") == "upsert").alias("upserts"))
    there = F.col("__there").isNotNull()
    found = keys.join(target.select(F.col(KEY).alias("__there")), F.col(KEY) == F.col("__there"), "left").agg(
        F.max(F.struct((F.col("upserts") > F.when(F.col(KEY).isNull(), 0).otherwise(1)).alias("bad"), KEY)).alias("worst"),
        F.count_if((F.col("upserts") > 0) & ~there).alias("rows_inserted"),
        F.count_if((F.col("upserts") > 0) & there).alias("rows_updated"),
        F.count_if((F.col("upserts") == 0) & there).alias("rows_deleted")).first().asDict()
    worst = found.pop("worst")
    if worst and worst["bad"]:
        raise ValueError(f"refusing to write: key {worst[KEY]} is NULL or repeated")
    found["rows_unchanged"] = target.count() - found["rows_updated"] - found["rows_deleted"]
    return found | {"rows_after": found["rows_unchanged"] + found["rows_updated"] + found["rows_inserted"]}


def daily_changes(log: DataFrame, mark, bound=None, spec=DAILY_SPEC) -> Changes:
    """Net changes of the loadable rows above ``mark`` (up to ``bound``) under the daily rules."""
    return split_batch(changes_since(loadable(log), SEQ, mark, bound), spec)


def daily_table(log: DataFrame, target: DataFrame, mark, bound=None, spec=DAILY_SPEC) -> DataFrame:
    """The target after the daily load, in the target's columns (lazy)."""
    table = apply_changes(target, daily_changes(log, mark, bound, spec), spec)
    return table.select(*TARGET_COLUMNS)


def change_set(target: DataFrame, changes: Changes) -> DataFrame:
    """Keys the load inserts, updates or deletes, with their old and new sequences.

    Deleting a key the target lacks changes nothing and gives no row.
    """
    old = target.select(F.col(KEY).alias("__k"), F.col(SEQ).alias("old_transact_id"))
    deleted = (changes.deletes.select(KEY).join(old, F.col(KEY) == F.col("__k"), "inner")
               .select(KEY, F.lit("delete").alias("change"), "old_transact_id",
                       F.lit(None).cast("string").alias("new_transact_id")))
    upserted = (changes.upserts.select(KEY, F.col(SEQ).alias("new_transact_id"))
                .join(old, F.col(KEY) == F.col("__k"), "left")
                .select(KEY, F.when(F.col("__k").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
                        "old_transact_id", "new_transact_id"))
    return deleted.unionByName(upserted)


def write_daily_load(spark: SparkSession, log: DataFrame, target: DataFrame, table: VersionedTable) -> Version:
    """Run the daily load and commit the new table as the next version of ``table``."""
    mark = high_watermark(target, SEQ)
    latest = table.latest()
    return _commit_load(log, target, table, (latest.version if latest else 0) + 1, mark, None, {"watermark": mark})


def _commit_load(log, target, table, version, mark, bound, props, before_record=None) -> Version:
    """Write new rejects to quarantine, then the target with the net changes; counts are recorded with the version.

    The net changes are computed once, from one pass over the newer rows, and kept in the table's
    staging folder. The target's own keys are unique, so checking the upserts before the write is enough.
    """
    latest = table.latest()
    rejects, until = _new_rejects(log, latest.props.get("checked_until") if latest else None)
    VersionedTable(table.spark, f"{table.root}/quarantine").commit(rejects, version)
    net = one_change_per_key(changes_since(loadable(log), SEQ, mark, bound), DAILY_SPEC)
    path = f"{table.root}/_staged/{uuid.uuid4().hex[:12]}"
    net.write.parquet(path)
    net = table.spark.read.schema(net.schema).parquet(path)
    counts = decided_keys(target, net)
    changes = Changes(*(net.where(F.col("action") == side).drop("action") for side in ("delete", "upsert")))
    new = apply_changes(target, changes._replace(touched=net.select(F.col(KEY).alias("__tk0"))), DAILY_SPEC).select(*TARGET_COLUMNS)
    return table.commit(new, version, props | counts | {"checked_until": until}, before_record=before_record)


def _new_rejects(log: DataFrame, checked_until: str | None) -> tuple[DataFrame, str | None]:
    """The rows that ``loadable`` leaves out, of files newer than ``checked_until``, and the time of the newest file.

    Older files are not opened. A log that is not read from files has all its rejects returned.
    """
    written = F.col("_metadata.file_modification_time")
    try:
        until = log.select(written.alias("t")).agg(F.max("t").cast("string")).first()[0]
    except AnalysisException:
        return set_aside(log), None
    return set_aside(log.where(written > F.lit(checked_until).cast("timestamp")) if checked_until else log), until


def write_changes(spark: SparkSession, table_root: str, target: DataFrame, changes: Changes,
                  spec) -> tuple[Version, DataFrame]:
    """Merge ``changes`` into ``target`` and commit the result as the next version under
    ``table_root``; returns the version and a one-row report of rows inserted,
    updated, deleted, unchanged and after.

    NULL or repeated upsert keys refuse the version before anything is written. The report
    compares keys: an upserted key is an insert when the target lacks it and an
    update otherwise (even if the row is equal); a deleted key counts only when
    the target has it.
    """
    spec = spec.resolve(target)
    table = VersionedTable(spark, table_root)
    new = apply_changes(target, changes, spec).select(*target.columns)
    latest = table.latest()
    refuse_bad_keys(changes.upserts.select(*spec.keys), list(spec.keys))
    version = table.commit(new, (latest.version if latest else 0) + 1)
    written = table.read(version, target.schema)
    names = [f"__k{i}" for i in range(len(spec.keys))]

    def keys_of(df, flag):
        dspec = spec.resolve(df)
        return df.select(*[F.col(k).alias(n) for k, n in zip(dspec.keys, names)], F.lit(flag).alias("__what"))

    decided = keys_of(changes.deletes, "delete").unionByName(keys_of(changes.upserts, "upsert")).distinct()
    old = target.select(*[F.col(k).alias(f"__o{i}") for i, k in enumerate(spec.keys)])
    cond = F.lit(True)
    for i, n in enumerate(names):
        cond = cond & (F.col(n) == F.col(f"__o{i}"))
    present = decided.join(old, cond, "left").select("__what", F.col("__o0").isNotNull().alias("__present"))
    counts = present.agg(
        F.count_if((F.col("__what") == "upsert") & ~F.col("__present")).alias("rows_inserted"),
        F.count_if((F.col("__what") == "upsert") & F.col("__present")).alias("rows_updated"),
        F.count_if((F.col("__what") == "delete") & F.col("__present")).alias("rows_deleted"))
    before = target.agg(F.count(F.lit(1)).alias("__before"))
    after = written.agg(F.count(F.lit(1)).alias("rows_after"))
    report = (counts.crossJoin(before).crossJoin(after)
              .select("rows_inserted", "rows_updated", "rows_deleted",
                      (F.col("__before") - F.col("rows_updated") - F.col("rows_deleted")).alias("rows_unchanged"),
                      "rows_after"))
    return version, report


def cdc_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled load, written as a new version; returns that version's rows."""
    table = VersionedTable(spark, fresh_location(spark, "daily_load"))
    version = write_daily_load(spark, change_log(spark, root), conformed_target(spark, root), table)
    return table.read(version, TARGET_SCHEMA)


def cdc_write_target(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled load, written as a new version, and its row counts."""
    log, target = change_log(spark, root), conformed_target(spark, root)
    table = VersionedTable(spark, fresh_location(spark, "write_target"))
    version = write_daily_load(spark, log, target, table)
    counts = ["rows_inserted", "rows_updated", "rows_deleted", "rows_unchanged", "rows_after"]
    return spark.createDataFrame([[version.props[c] for c in counts]], ", ".join(f"{c} long" for c in counts))


def load_change_set(spark: SparkSession, root: str) -> DataFrame:
    """Keys the scheduled load inserts, updates or deletes, with old and new sequences."""
    log, target = change_log(spark, root), conformed_target(spark, root)
    return change_set(target, daily_changes(log, high_watermark(target, SEQ)))


def restartable_daily_load(spark: SparkSession, log: DataFrame, target: DataFrame, table: VersionedTable,
                           before_record=None) -> Version:
    """The daily load as a job that can be stopped anywhere and started again.

    Before writing, a run records the watermark and the batch's upper bound it
    will use. A restart continues from the last committed version and reuses a
    recorded plan instead of recomputing it, so the result equals one
    uninterrupted load. Once a version for the current inputs is committed,
    starting again writes nothing.
    """
    valid = loadable(log)
    bound = high_watermark(valid, SEQ)
    fingerprint = input_state(log)
    latest = table.latest()
    if latest is not None and latest.props.get("inputs") == fingerprint:
        return latest
    version = (latest.version if latest else 0) + 1
    base = table.read(latest, TARGET_SCHEMA) if latest else target
    plans = table.plans(version)
    if plans:
        # With the recorded inputs: what landed since then is left to the next run.
        mark, bound, fingerprint = (plans[0].props[k] for k in ("watermark", "bound", "inputs"))
    else:
        mark = high_watermark(base, SEQ)
        table.record_plan(version, {"watermark": mark, "bound": bound, "inputs": fingerprint})
    props = {"watermark": mark, "bound": bound, "inputs": fingerprint}
    return _commit_load(log, base, table, version, mark, bound, props, before_record)


def cdc_rerun_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """The restartable daily load run to completion, then started again (which writes nothing)."""
    log, target = change_log(spark, root), conformed_target(spark, root)
    table = VersionedTable(spark, fresh_location(spark, "rerun_daily_load"))
    restartable_daily_load(spark, log, target, table)
    done = restartable_daily_load(spark, log, target, table)
    return table.read(done, TARGET_SCHEMA)


def replay_by_day(spark: SparkSession, log: DataFrame, target: DataFrame, table: VersionedTable,
                  stop_after: int | None = None) -> Version | None:
    """Apply the newer changes one commit day at a time, one committed version per day.

    Within a day the daily load's per-key rules apply: any delete removes the
    key, otherwise the day's newest row (ties picked by the payload) replaces or
    inserts it. The decisions of all days come from one aggregation over the
    batch keyed by (day, key), written once partitioned by day. The first version is written
    whole, each later one as its own day's changes to the one before, so the days write no more than
    the batch holds. Days are committed in order, so a stopped replay has no gaps and a restart goes on
    with the next day.
    """
    batch = changes_since(loadable(log), SEQ, high_watermark(target, SEQ)).withColumn("__day", F.to_date("commit_ts"))
    days = [r[0] for r in batch.select("__day").distinct().orderBy("__day").collect()]
    last = table.latest()
    todo = list(enumerate(days, start=1))[last.version if last else 0:stop_after]
    if not todo:
        return last
    staged = f"{table.root}/_staged/{uuid.uuid4().hex[:12]}"
    split_batch(batch, DAILY_SPEC.with_options(keys=("__day", KEY))).with_action().write.partitionBy("__day").parquet(staged)
    decisions = spark.read.parquet(staged)
    for version, day in todo:
        own = decisions.where(F.col("__day") == F.lit(day))
        if last:
            last = table.commit_changes(own.select(*TARGET_COLUMNS, "action"), version, KEY, {"day": str(day)})
        else:
            sides = [own.where(F.col("action") == side).drop("action", "__day") for side in ("delete", "upsert")]
            new = apply_changes(target, Changes(*sides), DAILY_SPEC).select(*TARGET_COLUMNS)
            last = table.commit(new, version, {"day": str(day)})
    return last


def daily_replay_delete_wins(spark: SparkSession, root: str) -> DataFrame:
    """The table after replaying the newer changes one commit day at a time."""
    target = conformed_target(spark, root)
    table = VersionedTable(spark, fresh_location(spark, "daily_replay"))
    last = replay_by_day(spark, change_log(spark, root), target, table)
    return table.read(last, TARGET_SCHEMA) if last else target


def sequence_slices(batch: DataFrame, slices: int) -> list[str]:
    """Upper bounds of ``slices`` consecutive runs of equal size of the batch's distinct
    sequence values (the first runs one larger when it does not divide)."""
    seqs = batch.select(F.col(SEQ).alias("__s")).where(F.col("__s").isNotNull()).distinct()
    positions = count_before(seqs.withColumn("__one", F.lit(1)), [], "__s", "__one", out="__pos")
    n = seqs.count()
    if n == 0:
        return []
    k = min(slices, n)
    q, r = divmod(n, k)
    big = r * (q + 1)
    run = (F.when(F.col("__pos") < big, F.floor(F.col("__pos") / (q + 1)))
           .otherwise(F.lit(r) + F.floor((F.col("__pos") - big) / q)))
    bounds = positions.groupBy(run.alias("__run")).agg(F.max("__s").alias("__b")).orderBy("__run").collect()
    return [b["__b"] for b in bounds]


def batched_replay_latest_wins(spark: SparkSession, root: str, slices: int = 10) -> DataFrame:
    """Load the newer changes in consecutive slices, each applied to the previous result."""
    log, target = change_log(spark, root), conformed_target(spark, root)
    spec = LOG_SPEC.with_options(conflict="latest_wins")
    mark = high_watermark(target, SEQ)
    batch = changes_since(log, SEQ, mark)
    table = VersionedTable(spark, fresh_location(spark, "batched_replay"))
    current, low = target, mark
    for i, high in enumerate(sequence_slices(batch, slices), start=1):
        slice_ = changes_since(log, SEQ, low, high)
        new = apply_changes(current, split_batch(slice_, spec), spec).select(*TARGET_COLUMNS)
        current = table.read(table.commit(new, i), TARGET_SCHEMA)
        low = high
    return current


FILE_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def land(spark: SparkSession, source_path: str, dest_root: str) -> tuple[DataFrame, DataFrame]:
    """Land change files: enforce the declared schema, split valid rows from rejects.

    A table of landed files keeps each one's path, size and modification time, and
    which landing holds its rows. Only new and changed files are read; their
    valid rows go to a new version under ``<dest_root>/clean``, partitioned by commit
    date, and their rejects with the reason under ``<dest_root>/quarantine``. All become
    visible together, when the new table of files is committed. Rows of a file
    that has since been replaced are not returned, nor those of a deleted one.
    """
    files = VersionedTable(spark, f"{dest_root}/files")
    clean, quarantine = (VersionedTable(spark, f"{dest_root}/{name}") for name in ("clean", "quarantine"))
    latest = files.latest()
    # A stopped run may have left a version that no table of files names: its number is not used again.
    version = max((v.version for v in (latest, clean.latest(), quarantine.latest()) if v), default=0) + 1
    there = spark.read.schema(CHANGE_LOG_SCHEMA).parquet(source_path).select(*(f"_metadata.{c}" for c in FILE_COLUMNS)).distinct()
    known = files.read(latest) if latest else there.limit(0).withColumn("landing", F.lit(0).cast("long"))
    new = there.join(known, FILE_COLUMNS, "left_anti")
    paths = [r[0] for r in new.select("file_path").collect()]  # only those that landed since the last run
    if paths or latest is None:
        log = read_declared_files(spark, paths, CHANGE_LOG_SCHEMA) if paths else read_declared(spark, source_path, CHANGE_LOG_SCHEMA)
        log = log.select("*", F.col("_metadata.file_path").alias("source_file"))
        valid, rejects = split_valid(log)
        quarantine.commit(rejects.withColumn("landing", F.lit(version).cast("long")), version)
        # Ranges by time first give a task few days to write; key and sequence split the
        # snapshot rows, which all have one commit time.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        by_time = valid.repartitionByRange(parts, "commit_ts", KEY, SEQ).withColumns(
            {"landing": F.lit(version).cast("long"), "commit_date": F.to_date("commit_ts")})
        clean.commit(by_time, version, partition_by=["commit_date"])
    gone = not known.join(there, FILE_COLUMNS, "left_anti").isEmpty()
    if paths or gone or latest is None:
        held = there.join(known, FILE_COLUMNS).unionByName(new.withColumn("landing", F.lit(version).cast("long")))
        replaced = gone or bool(latest and latest.props["replaced"])
        latest = files.commit(held.select(*FILE_COLUMNS, "landing"), version, {"replaced": replaced})
    return tuple(_landed(table, files.read(latest), latest.props["replaced"], columns)
                 for table, columns in ((clean, []), (quarantine, ["reason"])))


def _landed(table: VersionedTable, files: DataFrame, replaced: bool, columns: list[str]) -> DataFrame:
    """The rows of all landings that ``files`` names, without those of replaced files."""
    landings = {r[0] for r in files.select("landing").distinct().collect()}
    versions = table.versions()
    # One read of all landings; their rows tell which one they came with.
    paths = [v.path for v in versions if v.version in landings] or [versions[0].path]
    schema = T.StructType(CHANGE_LOG_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in ("source_file", *columns)]
                          + [T.StructField("landing", T.LongType())])
    rows = table.spark.read.schema(schema).option("basePath", f"{table.root}/data").parquet(*paths).select(*schema.names)
    rows = rows if landings else rows.limit(0)
    if replaced:
        rows = rows.join(files.select(F.col("file_path").alias("source_file"), "landing"), ["source_file", "landing"], "left_semi")
    return rows.drop("source_file", "landing")


def land_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Land the change log into a fresh location; returns the valid rows."""
    from tidemark.sources.tables import table_path
    clean, _ = land(spark, table_path(root, "change_log"), fresh_location(spark, "landed_change_log"))
    return clean
