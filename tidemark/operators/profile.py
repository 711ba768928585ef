"""Monitoring profiles of a change log: volumes, NULLs, delays, copies and hot keys.

All are grouped aggregates. Where a measure counts distinct rows, the rows are
first collapsed in a partial aggregate keyed by the whole row, so copies are
removed map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_copies(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Each distinct row (NULL equals NULL) with its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_column))


def redelivered(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their copy counts."""
    return row_copies(df).where(F.col("copies") >= 2)


def volume_by(df: DataFrame, group_cols: list, key: str) -> DataFrame:
    """Per group: all rows, distinct rows, distinct non-NULL keys."""
    copies = row_copies(df, "__copies")
    return (copies.groupBy(*group_cols)
            .agg(F.sum("__copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
                 F.count_distinct(F.col(key)).alias("n_keys")))


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, and exact empty strings (NULL for non-text columns)."""
    measures = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(df.schema.fields):
        measures.append(F.count_if(F.col(f.name).isNull()).alias(f"__null{i}"))
        if isinstance(f.dataType, T.StringType):
            measures.append(F.count_if(F.col(f.name) == "").alias(f"__empty{i}"))
    totals = df.agg(*measures)
    rows = []
    for i, f in enumerate(df.schema.fields):
        empty = F.col(f"__empty{i}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("bigint")
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.col("__n").alias("n_rows"),
                             F.col(f"__null{i}").alias("n_null"), empty.alias("n_empty")))
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def top_keys(df: DataFrame, key: str, count_column: str, limit: int = 20) -> DataFrame:
    """The ``limit`` keys with the most distinct rows, ties by key; rank 1..limit.

    Counting is a partial aggregate; the top-k is taken per partition before the
    final merge, so only ``limit`` rows per partition reach one task.
    """
    counts = (df.distinct().groupBy(key).agg(F.count(F.lit(1)).alias(count_column)))
    top = counts.orderBy(F.col(count_column).desc(), F.col(key).asc()).limit(limit)
    from pyspark.sql import Window
    w = Window.orderBy(F.col(count_column).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count_column)


def heavy_hitters(df: DataFrame, key: str, share: float, count_column: str = "est_rows") -> DataFrame:
    """Keys holding at least ``share`` of all rows (NULL keys count in the total only).

    One aggregation pass produces both the per-key counts and the grand total
    (a rollup); the counts are exact, so the error bound is zero.
    """
    rolled = (df.select(F.col(key).alias("__k"), F.lit(1).alias("__one"))
              .rollup("__k").agg(F.count(F.lit(1)).alias("__n"), F.grouping_id().alias("__g")))
    total = rolled.where(F.col("__g") == 1).select(F.col("__n").alias("__total"))
    per_key = rolled.where((F.col("__g") == 0) & F.col("__k").isNotNull())
    return (per_key.crossJoin(F.broadcast(total))
            .where(F.col("__n") >= F.col("__total") * F.lit(share))
            .select(F.col("__k").alias(key), F.col("__n").alias(count_column)))
