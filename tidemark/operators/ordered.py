"""Ordered per-group computations that stay parallel on hot groups.

A window ``PARTITION BY key ORDER BY seq`` sends every row of a key to one
task, so a key holding a third of the data would be processed by one core.
These helpers range-partition the rows by (group, order) instead, so a hot group
is spread over consecutive partitions. Each partition computes its local result
with a window over (partition, group), and a small table with one row per
(partition, group) carries the running totals across partition borders.

For running totals, rows must be unique per (group, order); callers aggregate to that
grain first (for example to one row per key and sequence with a count). Range bounds come
from a sample that differs between evaluations of a plan, so the partitioned rows are
written once to the shared scratch folder, and everything after reads those files.

Neighbors need no totals from other tasks, only the rows next to their own. For them large
groups are cut into slices that share the rows at each cut, and one exchange deals out the
slices with all columns of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import fresh_location

#: Groups are cut at one row in so many at most, and at so many rows for each shuffle partition at most.
ROWS_PER_CUT = 100
CUTS_PER_PARTITION = 4


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sorted_by(order_col: str, descending: bool) -> Column:
    col = F.col(order_col)
    return col.desc_nulls_last() if descending else col.asc_nulls_first()


def _range_partitioned(df: DataFrame, sort_cols: list[Column]) -> DataFrame:
    """``df`` dealt out by ranges of ``sort_cols``, with each row's range as ``__pid``; written once."""
    spark = df.sparkSession
    ranged = df.repartitionByRange(_partitions(df), *sort_cols).withColumn("__pid", F.spark_partition_id())
    path = fresh_location(spark, "ranges")
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def _group_match(groups: list[str], other: list[str]) -> Column:
    cond = F.col("__pid") == F.col("__opid")
    for g, o in zip(groups, other):
        cond = cond & F.col(g).eqNullSafe(F.col(o))
    return cond


def count_before(df: DataFrame, groups: list[str], order_col: str, weight: str,
                 descending: bool = False, out: str = "before") -> DataFrame:
    """Add ``out`` = sum of ``weight`` over the rows of the same group that come
    strictly before this row in ``order_col`` order (greater values first when
    ``descending``; NULL orders come last in descending and first in ascending order).
    """
    return _running_before(df, groups, order_col, weight, descending, out, "sum")


def sums_before(df: DataFrame, groups: list[str], order_col: str, weights: dict[str, str],
                descending: bool = False) -> DataFrame:
    """Several running sums at once: for each ``out -> weight`` in ``weights``, the sum of
    ``weight`` over the group's rows strictly before this one, from one range exchange."""
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + [_sorted_by(order_col, descending)]
    ranged = _range_partitioned(df, sort_cols)
    local_w = (Window.partitionBy("__pid", *groups).orderBy(_sorted_by(order_col, descending))
               .rowsBetween(Window.unboundedPreceding, -1))
    names = list(weights)
    whole = Window.partitionBy("__pid", *groups)
    local = ranged.select("*", *[F.coalesce(F.sum(weights[n]).over(local_w), F.lit(0)).alias(f"__l_{n}")
                                 for n in names],
                          *[F.sum(weights[n]).over(whole).alias(f"__p_{n}") for n in names])
    other = [f"__og{i}" for i in range(len(groups))]
    totals = (local.groupBy("__pid", *groups).agg(*[F.max(f"__p_{n}").alias(f"__t_{n}") for n in names])
              .select(F.col("__pid").alias("__opid"), *[F.col(g).alias(o) for g, o in zip(groups, other)],
                      *[f"__t_{n}" for n in names]))
    carry_w = Window.partitionBy(*other).orderBy("__opid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__opid", *other, *[F.coalesce(F.sum(f"__t_{n}").over(carry_w), F.lit(0)).alias(f"__c_{n}")
                                               for n in names])
    joined = local.join(offsets, _group_match(groups, other), "inner")
    return joined.select(*df.columns, *[(F.col(f"__l_{n}") + F.col(f"__c_{n}")).alias(n) for n in names])


def max_before(df: DataFrame, groups: list[str], order_col: str, value: str, out: str = "max_before") -> DataFrame:
    """Add ``out`` = greatest ``value`` over the rows of the same group with a smaller
    ``order_col``; NULL for the first row of a group."""
    return _running_before(df, groups, order_col, value, False, out, "max")


def _running_before(df: DataFrame, groups: list[str], order_col: str, value: str, descending: bool,
                    out: str, how: str) -> DataFrame:
    agg = F.sum if how == "sum" else F.max
    zero = F.lit(0) if how == "sum" else F.lit(None)
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + [_sorted_by(order_col, descending)]
    ranged = _range_partitioned(df, sort_cols)
    local_w = (Window.partitionBy("__pid", *groups).orderBy(_sorted_by(order_col, descending))
               .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy("__pid", *groups)
    local = ranged.select("*", F.coalesce(agg(value).over(local_w), zero).alias("__local"),
                          agg(value).over(whole).alias("__part_tot"))
    other = [f"__og{i}" for i in range(len(groups))]
    # Grouping the window's output by its own partitioning needs no further shuffle.
    totals = (local.groupBy("__pid", *groups).agg(F.max("__part_tot").alias("__tot"))
              .select(F.col("__pid").alias("__opid"), *[F.col(g).alias(o) for g, o in zip(groups, other)], "__tot"))
    carry_w = Window.partitionBy(*other).orderBy("__opid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__carry", F.coalesce(agg("__tot").over(carry_w), zero))
    joined = local.join(offsets.select("__opid", *other, "__carry"), _group_match(groups, other), "inner")
    if how == "sum":
        combined = F.col("__local") + F.col("__carry")
    else:
        combined = F.greatest(F.col("__local"), F.col("__carry"))
    return joined.select(*df.columns, combined.alias(out))


def in_slices(df: DataFrame, groups: list[str], order_col: str) -> DataFrame:
    """``df`` with the slice of its group that each row belongs to, from ``__from`` up to ``__to``.

    Groups are cut at some of their own ``order_col`` values. A hash picks these evenly, so a group gets slices
    in proportion to its size and nearly all small ones stay whole (NULL ends). However large the data, there
    are at most ``CUTS_PER_PARTITION`` cuts for each shuffle partition. Rows at a cut stand in both slices
    beside it, so that in each slice the rows after ``__from`` have their predecessors with them and the rows
    before ``__to`` their successors.
    """
    names = [f"__og{i}" for i in range(len(groups))]
    mark = F.xxhash64(*groups, order_col)
    cut = F.struct(mark.alias("mark"), *[F.col(g).alias(n) for g, n in zip(groups, names)], F.col(order_col).alias("__cut"))
    cuts = (df.where(F.col(order_col).isNotNull() & (F.pmod(mark, F.lit(ROWS_PER_CUT)) == 0))
            .groupBy(F.pmod(F.hash(*groups, order_col), F.lit(CUTS_PER_PARTITION * _partitions(df))))
            .agg(F.min(cut).alias("cut")).select("cut.*"))
    ends = cuts.select(*names, F.explode(F.array("__cut", F.lit(None))).alias("__to")).distinct()
    in_order = Window.partitionBy(*names).orderBy(F.col("__to").asc_nulls_last())
    slices = ends.withColumn("__from", F.lag("__to").over(in_order))
    order, start, end = F.col(order_col), F.col("__from"), F.col("__to")
    inside = (start.isNull() | (order >= start)) & (end.isNull() | (order <= end))
    for g, n in zip(groups, names):
        inside = inside & F.col(g).eqNullSafe(F.col(n))
    return df.join(F.broadcast(slices), inside, "left").select(*df.columns, "__from", "__to")


def _nearest(df: DataFrame, groups: list[str], order_col: str, descending: bool, values: dict[str, Column]) -> DataFrame:
    """Add ``values`` as they are in the last row before each row of its group that has another ``order_col`` value."""
    order = F.col(order_col)
    w = Window.partitionBy(*groups).orderBy(_sorted_by(order_col, descending))
    beside = df.withColumns({"__beside": F.lag(order_col).over(w)} | {f"{n}__beside": F.lag(v).over(w) for n, v in values.items()})
    # Of rows with one order value only the first has another value beside it; the others take it from there.
    first = F.col("__beside") != order
    taken = {n: F.when(order.isNotNull(), F.last(F.when(first, F.col(f"{n}__beside")), ignorenulls=True).over(w)) for n in values}
    return beside.withColumns(taken).drop("__beside", *[f"{n}__beside" for n in values])


def neighbor_value(df: DataFrame, groups: list[str], order_col: str, out: str,
                   direction: str = "previous", equal_in: Sequence[str] = (), single: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = the nearest smaller (``previous``) or greater (``next``)
    ``order_col`` value within the group; NULL at the group's end.

    Rows may share an ``order_col`` value and then get the same neighbor. Rows with a NULL
    ``order_col`` get NULL and are nobody's neighbor. With ``equal_in``, only those rows are returned
    that equal one of the rows at the neighboring value in these columns (NULL equals NULL).
    With ``single``, ``out``_row holds these columns of the row at the neighboring value, NULL unless there is just one.
    All columns of ``df`` go through one exchange.
    """
    descending = direction == "next"
    order, slices, added = F.col(order_col), [*groups, "__from"], [out]
    found, values = in_slices(df, groups, order_col), {out: order}
    if equal_in or single:
        peers = Window.partitionBy(*slices).orderBy(_sorted_by(order_col, descending)).rangeBetween(Window.currentRow, Window.currentRow)
        found = found.withColumn("__tied", F.count(F.lit(1)).over(peers))
        values |= {"__neighbors": F.col("__tied")}
        values |= {name: F.struct(*columns) for name, columns in (("__neighbor", equal_in), (f"{out}_row", single)) if columns}
    found = _nearest(found, slices, order_col, descending, values)
    if equal_in:
        # A single neighbor is compared at once. Only rows that share an order value, and those next to them, are searched.
        # These few go to tasks of their own, so that no task holds two sorts of its rows.
        one, same = F.col("__neighbors") == 1, F.struct(*equal_in) == F.col("__neighbor")
        few = found.withColumn("__equal", one & same).where(F.col("__equal") | (F.col("__tied") > 1) | (F.col("__neighbors") > 1))
        found = (_nearest(few.repartition(*slices, *equal_in), [*slices, *equal_in], order_col, descending, {"__like": order})
                 .where(F.col("__equal") | (~one & (F.col("__like") == F.col(out)))))
    if single:
        found = found.withColumn(f"{out}_row", F.when(F.col("__neighbors") == 1, F.col(f"{out}_row")))
        added.append(f"{out}_row")
    elsewhere = order.eqNullSafe(F.col("__to" if descending else "__from")) & order.isNotNull()
    return found.where(~elsewhere).select(*df.columns, *added)
