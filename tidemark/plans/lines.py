"""Jobs over the order-line change log: composite key, numeric sequence, nested payloads."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ntz_literal
from tidemark.operators.merge import apply_changes, state_as_of
from tidemark.operators.reduce import split_batch
from tidemark.plans.versioned import VersionedTable
from tidemark.session import fresh_location
from tidemark.sources.tables import LINE_CHANGES_SCHEMA, read_table
from tidemark.spec import ChangeSpec

LINE_SPEC = ChangeSpec(keys=("order_ref", "line_no"), sequence="change_seq",
                       tie_order=("qty", "unit_price", "discount", "sku"))
LINE_COLUMNS = [f.name for f in LINE_CHANGES_SCHEMA.fields]


def line_changes(spark: SparkSession, root: str) -> DataFrame:
    """The order-line change log under ``root``."""
    return read_table(spark, root, "line_changes")


def current_lines(changes: DataFrame) -> DataFrame:
    """One current row per line: the newest change decides; a delete there removes the line."""
    return state_as_of(changes, LINE_SPEC, None, LINE_COLUMNS)


def default_bound(spark: SparkSession, root: str):
    """The greatest sequence committed by the midpoint of the line log's commit times."""
    log = line_changes(spark, root)
    span = log.agg(F.min("commit_ts").alias("lo"), F.max("commit_ts").alias("hi")).first()
    if span["lo"] is None:
        return None
    step = datetime.timedelta(microseconds=1)
    cut = span["lo"] + step * (((span["hi"] - span["lo"]) // step) // 2)
    return log.where(F.col("commit_ts") <= ntz_literal(cut)).agg(F.max("change_seq")).first()[0]


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    table = VersionedTable(spark, fresh_location(spark, name))
    version = table.commit(df, 1)
    return table.read(version, LINE_CHANGES_SCHEMA)


def line_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Initial load: the whole log reduced to current lines, written as a complete new version."""
    return _written(spark, current_lines(line_changes(spark, root)), "line_current_state")


def line_split(changes: DataFrame, bound) -> DataFrame:
    """Net deletes and upserts of line changes above ``bound`` under delete-wins."""
    batch = changes.where(F.col("change_seq") > F.lit(bound))
    return split_batch(batch, LINE_SPEC.with_options(tie_order=None)).with_action()


def line_split_batch(spark: SparkSession, root: str, bound=None) -> DataFrame:
    """Net deletes and upserts of order-line changes above a sequence bound."""
    if bound is None:
        bound = default_bound(spark, root)
    return line_split(line_changes(spark, root), bound)


def line_split_latest_wins(spark: SparkSession, root: str, bound=None) -> DataFrame:
    """Net changes of order lines above the bound when each line's newest change decides."""
    if bound is None:
        bound = default_bound(spark, root)
    batch = line_changes(spark, root).where(F.col("change_seq") > F.lit(bound))
    spec = LINE_SPEC.with_options(tie_order=None, conflict="latest_wins")
    return split_batch(batch, spec).with_action()


def line_load(changes: DataFrame, bound) -> DataFrame:
    """The line table as of ``bound``, then the newer changes applied under delete-wins."""
    start = current_lines(changes.where(F.col("change_seq") <= F.lit(bound)))
    batch = changes.where(F.col("change_seq") > F.lit(bound))
    return apply_changes(start, split_batch(batch, LINE_SPEC.with_options(tie_order=None)), LINE_SPEC)


def line_incremental_load(spark: SparkSession, root: str, bound=None) -> DataFrame:
    """The line table as of a bound, then the newer changes applied; written as a version."""
    if bound is None:
        bound = default_bound(spark, root)
    return _written(spark, line_load(line_changes(spark, root), bound), "line_incremental_load")


def line_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per order: current lines, priced lines and value after discount."""
    lines = current_lines(line_changes(spark, root))
    priced = F.col("qty").isNotNull() & F.col("unit_price").isNotNull()
    value = (F.col("qty").cast("double") * F.col("unit_price").cast("double")
             * (F.lit(1.0) - F.coalesce(F.col("discount"), F.lit(0.0))))
    return (lines.groupBy("order_ref")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(priced).alias("n_priced"),
                 F.coalesce(F.sum(F.when(priced, value)), F.lit(0.0)).alias("amount")))


def daily_order_value(changes: DataFrame) -> DataFrame:
    """Open orders, lines and their value at the end of each commit day.

    The row that decides about a line is the least of its rows in a fixed order (newest
    sequence, deletes, then the tied columns), so it can be found per day and carried on
    as a running minimum. Each day then adds only what changed: no day's whole table is
    built, and a line or an order has at most one row a day. Values are summed as
    decimals, so that what is added and later taken away cancels out.
    """
    usable = changes.where(F.col("op").isNotNull() & F.col("change_seq").isNotNull() & ~LINE_SPEC.key_has_null())
    rank = F.struct(F.bitwise_not("change_seq").alias("newest"), (F.col("op") != "D").cast("int").alias("open"),
                    "qty", "unit_price", "discount")
    days = usable.groupBy("order_ref", "line_no", F.to_date("commit_ts").alias("commit_date")).agg(F.min(rank).alias("row"))
    line = Window.partitionBy("order_ref", "line_no").orderBy("commit_date")
    now = days.select("order_ref", "line_no", "commit_date",
                      F.min("row").over(line.rowsBetween(Window.unboundedPreceding, 0)).alias("row"))
    value = (F.col("row.qty").cast("double") * F.col("row.unit_price").cast("double")
             * (F.lit(1.0) - F.coalesce(F.col("row.discount"), F.lit(0.0))))
    now = now.select("order_ref", "line_no", "commit_date", F.col("row.open").alias("lines"),
                     F.coalesce(F.when(F.col("row.open") == 1, value.try_cast("decimal(38,10)")), F.lit(0)).alias("value"))
    changed = now.select("order_ref", "commit_date", *(
        (F.col(c) - F.coalesce(F.lag(c).over(line), F.lit(0))).alias(c) for c in ("lines", "value")))
    orders = changed.groupBy("order_ref", "commit_date").agg(F.sum("lines").alias("lines"), F.sum("value").alias("value"))
    order = Window.partitionBy("order_ref").orderBy("commit_date")
    orders = orders.withColumn("open", (F.sum("lines").over(order) > 0).cast("int"))
    orders = orders.withColumn("open", F.col("open") - F.coalesce(F.lag("open").over(order), F.lit(0)))
    totals = orders.groupBy("commit_date").agg(*(F.sum(c).alias(c) for c in ("open", "lines", "value")))
    so_far = Window.orderBy("commit_date")  # a row for each calendar day
    return totals.select("commit_date", F.sum("open").over(so_far).alias("n_orders"), F.sum("lines").over(so_far).alias("n_lines"),
                         F.sum("value").over(so_far).cast("double").alias("amount"))


def order_value_daily(spark: SparkSession, root: str) -> DataFrame:
    """Number and value of all open order lines at the end of each day."""
    return daily_order_value(line_changes(spark, root))


def line_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: current lines carrying it and its occurrences."""
    lines = current_lines(line_changes(spark, root))
    per_line = (lines.select("order_ref", "line_no", F.explode("tags").alias("tag"))
                .where(F.col("tag").isNotNull())
                .groupBy("order_ref", "line_no", "tag").agg(F.count(F.lit(1)).alias("__n")))
    return per_line.groupBy("tag").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("__n").alias("n_occurrences"))


def line_key_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of line change rows that cannot be keyed, ordered or classified, by reason."""
    log = line_changes(spark, root)
    reason = (F.when(F.col("order_ref").isNull() | F.col("line_no").isNull(), F.lit("null_key_part"))
              .when(F.col("change_seq").isNull(), F.lit("null_sequence"))
              .when(F.col("op").isNull() | ~F.col("op").isin("I", "U", "D"), F.lit("bad_op")))
    return (log.withColumn("reason", reason).where(F.col("reason").isNotNull()).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("order_ref").alias("n_orders")))
