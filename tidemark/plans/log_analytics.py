"""Monitoring and data-quality jobs over the change log."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ntz_literal
from tidemark.functions.text import parse_date, parse_timevar, simple_lower
from tidemark.operators import history as H
from tidemark.operators import profile as P
from tidemark.operators.merge import state_as_of
from tidemark.operators.reduce import key_flags
from tidemark.operators.validate import split_valid
from tidemark.operators.watermarks import high_watermark
from tidemark.plans.cdc import LOG_SPEC, PICK_ORDER, TARGET_COLUMNS, change_log, conformed_target

PAYLOAD = ["stringvar", "numvar", "Boolvar", "timevar", "datevar"]
LATE_AFTER_SECONDS = 3600
DORMANT_DAYS = 30


def _keyed(log: DataFrame) -> DataFrame:
    return log.where(F.col("Identificator").isNotNull())


def _complete(log: DataFrame) -> DataFrame:
    return log.where(F.col("Identificator").isNotNull() & F.col("op").isNotNull()
                     & F.col("transact_id").isNotNull())


def change_row_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing landing validation, each with the first rule it breaks."""
    return split_valid(change_log(spark, root))[1]


def change_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per commit day and operation: rows, distinct rows and distinct keys."""
    log = change_log(spark, root).withColumn("commit_date", F.to_date("commit_ts"))
    return P.volume_by(log, ["commit_date", "op"], "Identificator")


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column: rows, NULL values and exact empty strings."""
    return P.null_profile(change_log(spark, root))


def hottest_keys(spark: SparkSession, root: str) -> DataFrame:
    """The twenty keys with the most distinct non-snapshot change rows."""
    log = _keyed(change_log(spark, root)).where(F.col("op").isNull() | (F.col("op") != ""))
    return P.top_keys(log, "Identificator", "n_changes", 20)


def key_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per key: versions, deletes, snapshot presence, first and last commit, last operation."""
    return H.key_summary(_keyed(change_log(spark, root)), LOG_SPEC, "commit_ts")


def delete_reinsert_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys written again after their first delete."""
    return H.reinserted_keys(_complete(change_log(spark, root)), LOG_SPEC)


def mode_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Keys kept by a newest-change-wins load but lost under delete-wins."""
    log = change_log(spark, root)
    flags, (key,) = key_flags(log.where(F.col("Identificator").isNotNull()), LOG_SPEC)
    rewritten = (F.col("__has_live") == 1) & ~F.col("__top_del").eqNullSafe(F.col("__top_any"))
    return flags.where((F.col("__has_del") == 1) & rewritten).select(
        F.col(key).alias("Identificator"), F.col("__top_live").alias("last_live_seq"), F.col("__top_del").alias("last_delete_seq"))


def tie_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Key and sequence pairs carrying different row images."""
    log = change_log(spark, root).where(F.col("Identificator").isNotNull() & F.col("transact_id").isNotNull())
    return H.tie_conflicts(log, LOG_SPEC, [*PAYLOAD, "op"])


def redelivered_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered more than once, with their copy counts."""
    return P.redelivered(change_log(spark, root))


def lag_profile_daily(spark: SparkSession, root: str) -> DataFrame:
    """Commit-to-landing delay per commit day, with rows landing over an hour late."""
    log = change_log(spark, root).where(F.col("op").isNull() | (F.col("op") != ""))
    lag = F.expr("timestampdiff(MICROSECOND, commit_ts, landed_ts)") / F.lit(1_000_000.0)
    return (log.withColumn("__lag", lag).groupBy(F.to_date("commit_ts").alias("commit_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("__lag") > LATE_AFTER_SECONDS).alias("n_late"),
                 F.avg("__lag").alias("avg_lag_seconds"), F.max("__lag").alias("max_lag_seconds")))


def _distinct_keyed_sequenced(spark: SparkSession, root: str) -> DataFrame:
    return (change_log(spark, root)
            .where(F.col("Identificator").isNotNull() & F.col("transact_id").isNotNull()).distinct())


def noop_updates(spark: SparkSession, root: str) -> DataFrame:
    """Updates that repeat the previous version's payload unchanged."""
    return H.noop_updates(_distinct_keyed_sequenced(spark, root), LOG_SPEC, PAYLOAD)


def column_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per payload column: updates compared with a single previous version, and changes."""
    return H.column_changes(_distinct_keyed_sequenced(spark, root), LOG_SPEC, PAYLOAD)


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history: every live version with the sequence range it was current."""
    rows = _complete(change_log(spark, root)).drop("landed_ts")
    return H.version_ranges(rows, LOG_SPEC, PAYLOAD, "commit_ts")


def target_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Keys missing on one side, or differing, between the target and the log as of its watermark."""
    target = conformed_target(spark, root)
    mark = high_watermark(target, "transact_id")
    spec = LOG_SPEC.with_options(tie_order=PICK_ORDER)
    state = state_as_of(change_log(spark, root), spec, mark, TARGET_COLUMNS)
    t, s = target.alias("t"), state.alias("s")
    joined = t.join(s, F.col("t.Identificator") == F.col("s.Identificator"), "full_outer")
    same = F.lit(True)
    for c in PAYLOAD:
        same = same & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    status = (F.when(F.col("s.Identificator").isNull(), F.lit("only_target"))
              .when(F.col("t.Identificator").isNull(), F.lit("only_log"))
              .when(~same, F.lit("differs")))
    return (joined.select(F.coalesce(F.col("t.Identificator"), F.col("s.Identificator")).alias("Identificator"),
                          status.alias("status"))
            .where(F.col("status").isNotNull()))


def timevar_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct business-time text with its parsed timestamp and separator."""
    values = change_log(spark, root).select("timevar").where(F.col("timevar").isNotNull()).distinct()
    parsed, separator = parse_timevar("timevar")
    return values.select("timevar", parsed.alias("parsed"), separator.alias("separator"))


def datevar_validate(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text with its parsed date and whether it is valid."""
    values = change_log(spark, root).select("datevar").where(F.col("datevar").isNotNull()).distinct()
    parsed = parse_date("datevar")
    return values.select("datevar", parsed.alias("parsed"), parsed.isNotNull().alias("valid"))


def key_churn_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per commit day: distinct keys inserted, updated and deleted."""
    log = _keyed(change_log(spark, root)).where(F.col("op").isin("I", "U", "D"))
    key = F.col("Identificator")
    return (log.groupBy(F.to_date("commit_ts").alias("commit_date"))
            .agg(F.count_distinct(F.when(F.col("op") == "I", key)).alias("n_inserted_keys"),
                 F.count_distinct(F.when(F.col("op") == "U", key)).alias("n_updated_keys"),
                 F.count_distinct(F.when(F.col("op") == "D", key)).alias("n_deleted_keys")))


def dormant_keys(spark: SparkSession, root: str, days: int = DORMANT_DAYS) -> DataFrame:
    """Live keys whose last change is more than ``days`` days before the log's end."""
    log = change_log(spark, root)
    end = log.agg(F.max("commit_ts")).first()[0]
    if end is None:
        return spark.createDataFrame([], "Identificator string, last_commit_ts timestamp_ntz, idle_days int")
    flags, (key,) = key_flags(log.where(F.col("Identificator").isNotNull()), LOG_SPEC)
    gone = (F.col("__has_del") == 1) & F.col("__top_del").eqNullSafe(F.col("__top_any"))
    live = flags.where((F.col("__has_live") == 1) & ~gone).select(F.col(key).alias("Identificator"))
    last = _keyed(log).groupBy("Identificator").agg(F.max("commit_ts").alias("last_commit_ts"))
    cutoff = end - datetime.timedelta(days=days)
    idle = F.floor(F.expr("timestampdiff(MICROSECOND, last_commit_ts, __end)") / F.lit(86_400_000_000))
    return (live.join(last.where(F.col("last_commit_ts") < ntz_literal(cutoff)), "Identificator")
            .withColumn("__end", ntz_literal(end))
            .select("Identificator", "last_commit_ts", idle.cast("int").alias("idle_days")))


def approx_distinct_keys_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys per commit day estimated with HyperLogLog++ (1 % standard error)."""
    log = _keyed(change_log(spark, root))
    return (log.groupBy(F.to_date("commit_ts").alias("commit_date"))
            .agg(F.approx_count_distinct("Identificator", 0.01).alias("approx_keys"),
                 F.count(F.lit(1)).alias("n_rows")))


def approx_change_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Rows-per-key distribution: exact count and maximum, approximate percentiles."""
    per_key = _keyed(change_log(spark, root)).groupBy("Identificator").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    return (per_key.agg(F.count(F.lit(1)).alias("n_keys"), F.max("n").alias("max_rows"), q.alias("q"))
            .select("n_keys", "max_rows", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def approx_heavy_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys holding at least one percent of all change rows."""
    return P.heavy_hitters(change_log(spark, root), "Identificator", 0.01)


def label_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Names spelled several ways that differ only in letter case."""
    names = change_log(spark, root).select("stringvar").where(F.col("stringvar").isNotNull())
    per_spelling = (names.groupBy(simple_lower(F.col("stringvar")).alias("label"), "stringvar")
                    .agg(F.count(F.lit(1)).alias("__n")))
    return (per_spelling.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("__n").alias("n_rows"),
                 F.min(F.struct((-F.col("__n")).alias("n"), F.col("stringvar").alias("s"))).alias("__top"))
            .where(F.col("n_spellings") >= 2)
            .select("label", "n_spellings", "n_rows", F.col("__top.s").alias("top_spelling")))


def case_insensitive_counts(spark: SparkSession, root: str) -> DataFrame:
    """Names counted with case ignored; the label is the lower-case form."""
    names = change_log(spark, root).select("stringvar").where(F.col("stringvar").isNotNull())
    return names.groupBy(simple_lower(F.col("stringvar")).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))


def report_accuracy(log: DataFrame) -> DataFrame:
    """Per commit date: the table by what had been committed, against the table by what had landed.

    A key's deciding change only moves on days that bring one, so each key gives one row for
    such a day, and what it adds to or takes from the day's totals. Running sums over the days, of which
    there are few, give the totals.
    """
    rows = log.where(F.col("Identificator").isNotNull() & F.col("op").isNotNull() & F.col("transact_id").isNotNull())
    change = F.struct("transact_id", (F.col("op") == "D").alias("gone"))  # a delete wins a tie
    none = F.lit(None).cast("struct<transact_id: string, gone: boolean>")
    sides = [rows.select(F.col("Identificator").alias("k"), F.to_date(at).alias("day"), (change if at == "commit_ts" else none).alias("t"),
                         (change if at == "landed_ts" else none).alias("r")) for at in ("commit_ts", "landed_ts")]
    moves = sides[0].unionByName(sides[1]).groupBy("k", "day").agg(F.max("t").alias("t"), F.max("r").alias("r"), F.count("t").alias("commits"))
    key = Window.partitionBy("k").orderBy("day")
    state = moves.select("k", "day", "commits", F.max("t").over(key).alias("t"), F.max("r").over(key).alias("r"))
    true, reported = (F.coalesce(~F.col(f"{c}.gone"), F.lit(False)) for c in "tr")
    flags = {"n_true": true, "n_reported": reported, "n_missing": true & ~reported, "n_extra": reported & ~true,
             "n_outdated": true & reported & (F.col("t.transact_id") != F.col("r.transact_id"))}
    state = state.select("k", "day", "commits", *(f.cast("long").alias(n) for n, f in flags.items()))
    steps = state.select("day", "commits", *((F.col(n) - F.coalesce(F.lag(n).over(key), F.lit(0))).alias(n) for n in flags))
    days = steps.groupBy("day").agg(F.sum("commits").alias("commits"), *(F.sum(n).alias(n) for n in flags))
    return days.select(F.col("day").alias("report_date"), "commits", *(F.sum(n).over(Window.orderBy("day")).alias(n) for n in flags)).where(
        "commits > 0").drop("commits")


def daily_report_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How wrong each day's table was at midnight because changes landed late."""
    return report_accuracy(change_log(spark, root))
