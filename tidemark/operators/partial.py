"""Merging changes that carry only the columns they set into a table, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import ASCII_LOWER, ASCII_UPPER


def sets_column(changed: str, name: str) -> Column:
    """Whether the list column ``changed`` names ``name``, the case of ASCII letters ignored."""
    named = F.transform(F.col(changed), lambda c: F.translate(c, ASCII_UPPER, ASCII_LOWER))
    return F.coalesce(F.array_contains(named, name.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))), F.lit(False))


def merge_partial(target: DataFrame, batch: DataFrame, key: str, sequence: str, payload: list[str], op: str = "op",
                  delete_code: str = "D", changed: str = "changed") -> DataFrame:
    """``target`` after ``batch``, whose rows set only the ``payload`` columns that their list ``changed`` names.

    A delete removes the target row and cancels the key's changes up to its own sequence.
    Each payload column then has the value that the newest change gave it, else the
    target's. The remaining columns come from the newest change. Of tied changes the
    greatest value wins, column by column (NULL lowest). Rows of ``batch`` need a key, an operation
    and a sequence; the target's keys are unique.

    All decisions are maxima, so each task sends one row for a key, however many
    changes it has: if a column's newest change is cancelled, so are its older ones.
    """
    rest = [c for c in target.columns if c not in (key, sequence, *payload)]
    alive = F.col(op) != delete_code
    newest = lambda c, when: F.max(F.when(when, F.struct(F.col(sequence).alias("at"), F.col(c).alias("value")))).alias(f"__{c}")
    net = batch.groupBy(F.col(key).alias("__key")).agg(
        F.max(F.when(~alive, F.col(sequence))).alias("__deleted"), F.max(F.when(alive, F.col(sequence))).alias("__last"),
        *(newest(c, alive & sets_column(changed, c)) for c in payload), *(newest(c, alive) for c in rest))
    joined = target.join(net, F.col(key) == F.col("__key"), "full_outer")
    counts = lambda at: at.isNotNull() & (F.col("__deleted").isNull() | (at > F.col("__deleted")))
    merged = counts(F.col("__last"))
    stays = F.col("__deleted").isNull()

    def value(c: str) -> Column:
        if c == key:
            return F.coalesce(key, "__key")
        if c == sequence:
            return F.when(merged, F.col("__last")).otherwise(F.col(c))
        own = F.when(stays, F.col(c))
        return F.when(counts(F.col(f"__{c}.at")), F.col(f"__{c}.value")).otherwise(own)

    return joined.where(merged | stays).select(*(value(c).alias(c) for c in target.columns))
