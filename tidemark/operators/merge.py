"""Apply net changes to a target table, and rebuild tables from a log.

Parquet tables cannot be changed in place, so applying changes produces the
whole new table: target rows of untouched keys (a left anti join on the key,
shuffled by key on both sides; keys are unique there, so it has no hot keys)
plus the upsert rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import helper_name
from tidemark.operators.reduce import Changes, split_batch
from tidemark.operators.watermarks import changes_since, high_watermark
from tidemark.spec import ChangeSpec


def touched_keys(changes: Changes, spec: ChangeSpec) -> DataFrame:
    """Keys the changes decide about, in helper columns ``__tk0..``."""
    if changes.touched is not None:
        return changes.touched
    dspec = spec.resolve(changes.deletes)
    uspec = spec.resolve(changes.upserts)
    names = [f"__tk{i}" for i in range(len(spec.keys))]
    return (changes.deletes.select(*[F.col(k).alias(n) for k, n in zip(dspec.keys, names)])
            .unionByName(changes.upserts.select(*[F.col(k).alias(n) for k, n in zip(uspec.keys, names)])))


def untouched_rows(target: DataFrame, changes: Changes, spec: ChangeSpec) -> DataFrame:
    """Target rows whose key is neither deleted nor upserted (NULL keys match nothing)."""
    tspec = spec.resolve(target)
    names = [helper_name(target, f"tk{i}") for i in range(len(tspec.keys))]
    keys = touched_keys(changes, spec)
    keys = keys.select(*[F.col(c).alias(n) for c, n in zip(keys.columns, names)])
    cond = F.lit(True)
    for k, n in zip(tspec.keys, names):
        cond = cond & (F.col(k) == F.col(n))
    return target.join(keys, cond, "left_anti")


def apply_changes(target: DataFrame, changes: Changes, spec: ChangeSpec) -> DataFrame:
    """The target after the changes: untouched rows plus every upsert, in the target's columns.

    Deleting a key the target lacks does nothing; a NULL-key upsert is added.
    """
    kept = untouched_rows(target, changes, spec)
    by_lower = {c.lower(): c for c in changes.upserts.columns}
    upserts = changes.upserts.select(*[F.col(by_lower[c.lower()]).alias(c) for c in target.columns])
    return kept.unionByName(upserts)


def current_state(log: DataFrame, spec: ChangeSpec, columns: list[str] | None = None) -> DataFrame:
    """Reduce a whole log, snapshot rows included, to the current table (the upsert side)."""
    upserts = split_batch(log, spec).upserts
    return upserts.select(*(columns or upserts.columns))


def incremental_load(log: DataFrame, target: DataFrame, spec: ChangeSpec, until=None) -> DataFrame:
    """One load cycle: target watermark, newer changes, net changes, merged into the target."""
    spec = spec.resolve(log)
    mark = high_watermark(target, spec.sequence, spec.order_as)
    batch = changes_since(log, spec.sequence, mark, until, spec.order_as)
    return apply_changes(target, split_batch(batch, spec), spec)


def state_as_of(log: DataFrame, spec: ChangeSpec, point, columns: list[str] | None = None) -> DataFrame:
    """The table as it stood after sequence ``point``: rows up to it, newest change deciding.

    Rows with a NULL key, operation or sequence are left out.
    """
    spec = spec.resolve(log)
    valid = log.where(F.col(spec.op).isNotNull() & F.col(spec.sequence).isNotNull() & ~spec.key_has_null())
    if point is not None:
        valid = valid.where(spec.order() <= F.lit(point))
    upserts = split_batch(valid, spec.with_options(conflict="latest_wins", ties="pick")).upserts
    return upserts.select(*(columns or upserts.columns))
