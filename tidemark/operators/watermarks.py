"""High watermarks and incremental extracts.

A high watermark is the greatest value of the sequence column, NULLs ignored.
It is a batch bookmark held as one Python value, not a streaming watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _column(df: DataFrame, name: str) -> str:
    by_lower = {c.lower(): c for c in df.columns}
    if name.lower() not in by_lower:
        raise ValueError(f"column {name!r} not in {df.columns}")
    return by_lower[name.lower()]


def watermark_frame(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row, one column: the greatest ``column`` value, NULL if there is none."""
    return df.select(F.max(F.col(_column(df, column))).alias(alias))


def _ordered(col, order_as: str | None):
    return col.try_cast(order_as) if order_as else col


def high_watermark(df: DataFrame, column: str, order_as: str | None = None):
    """The greatest value of ``column`` as a Python value; None for an empty or all-NULL input.

    With ``order_as`` the stored value whose ``try_cast`` to that type is
    greatest is returned (so ``'10'`` beats ``'9'`` as ``decimal(38,0)``).
    Only the partial maxima of each partition cross the shuffle, so the cost is
    one scan of the column.
    """
    if not order_as:
        return watermark_frame(df, column, "w").first()[0]
    col = F.col(_column(df, column))
    return df.select(F.max_by(col, _ordered(col, order_as)).alias("w")).first()[0]


def watermark_pair_frame(source: DataFrame, target: DataFrame, column: str) -> DataFrame:
    """Source and target watermarks side by side, each computed on its own table."""
    return (watermark_frame(source, column, "source_watermark")
            .crossJoin(watermark_frame(target, column, "target_watermark")))


def watermark_pair(source: DataFrame, target: DataFrame, column: str) -> tuple:
    """Source and target watermarks as Python values."""
    row = watermark_pair_frame(source, target, column).first()
    return row["source_watermark"], row["target_watermark"]


def changes_since(log: DataFrame, column: str, mark, until=None, order_as: str | None = None) -> DataFrame:
    """Rows whose ``column`` is strictly above ``mark`` (and at most ``until`` when given).

    ``mark=None`` means no lower bound: a first load takes every row with a
    non-NULL sequence. A NULL sequence never passes. Without ``order_as`` the
    bound is a literal of the column's type, so it is pushed down to the Parquet
    scan. With ``order_as`` both sides are compared through ``try_cast``; rows
    whose sequence does not cast (snapshot rows with ``''``) pass only a first
    load, which keeps them even when ``until`` is set.
    """
    col = F.col(_column(log, column))
    order = _ordered(col, order_as)

    def bound(value):
        return _ordered(F.lit(value), order_as)

    cond = col.isNotNull() if mark is None else order > bound(mark)
    if until is not None:
        upper = order <= bound(until)
        cond = cond & ((upper | order.isNull()) if mark is None else upper)
    return log.where(cond)
