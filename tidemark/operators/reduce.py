"""Reduce a batch of changes to net deletes and upserts per key.

The per-key decisions come from one aggregate over the batch (greatest live
sequence, greatest delete sequence, whether any delete exists, the newest
tombstone). Spark computes it partially on each map task, so a key holding a
large share of the batch crosses the shuffle as one row per task. The winning
live rows are then found with a null-safe equi-join on (key, sequence), which
spreads even a hot key's rows over many tasks by their sequence.

The single steps (``delete_rows`` ... ``distinct_upserts``) are exposed as well;
composed, they give the same result as ``split_batch``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import comparable_columns, distinct_rows, helper_name
from tidemark.operators.ordered import count_before
from tidemark.spec import ChangeSpec


class Changes(NamedTuple):
    """Net changes of a batch: one tombstone per deleted key, and the upsert rows.

    ``touched`` optionally lists every key the batch decides about (deleted or
    upserted) in helper columns ``__tk0..``; it is cheaper to compute from the
    batch than from the two sides.
    """

    deletes: DataFrame
    upserts: DataFrame
    touched: DataFrame | None = None

    def with_action(self, action_column: str = "action") -> DataFrame:
        """Both sides in one frame, tagged ``delete`` or ``upsert``."""
        return (self.deletes.withColumn(action_column, F.lit("delete"))
                .unionByName(self.upserts.withColumn(action_column, F.lit("upsert"))))


def delete_rows(batch: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Tombstones: rows whose operation is exactly the delete code."""
    spec = spec.resolve(batch)
    return batch.where(spec.is_delete())


def live_rows(batch: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Inserts, updates and snapshot rows: any non-NULL operation but the delete code."""
    spec = spec.resolve(batch)
    return batch.where(spec.is_live())


def _row_struct(df: DataFrame):
    return F.struct(*[F.col(c) for c in df.columns])


def _unpack(df: DataFrame, struct_col: str, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(f"{struct_col}.{c}").alias(c) for c in columns])


def newest_per_key(rows: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One row per key: the one with the greatest sequence.

    Rows tied at that sequence are told apart by their other columns, so the
    choice is deterministic; NULL keys form one group.
    """
    spec = spec.resolve(rows)
    cols = rows.columns
    w = helper_name(rows, "winner")
    ranking = F.struct(spec.order().alias("o"), F.struct(*comparable_columns(rows)).alias("r"))
    picked = rows.groupBy(*[F.col(k) for k in spec.keys]).agg(F.max_by(_row_struct(rows), ranking).alias(w))
    return _unpack(picked, w, cols)


def delete_per_key(tombstones: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One tombstone per deleted key: the newest."""
    return newest_per_key(tombstones, spec)


def rank_versions(live: DataFrame, spec: ChangeSpec, rank_column: str = "version_rank") -> DataFrame:
    """Every row with 1 + the number of its key's rows with a greater sequence.

    NULL sequences rank after all others and tie with each other; copies share a
    rank and each counts. Computed from per-(key, sequence) counts and a
    range-partitioned running count, so a hot key is split over many tasks.
    """
    spec = spec.resolve(live)
    cols = live.columns
    o = helper_name(live, "ord")
    with_order = live.withColumn(o, spec.order())
    hk = [helper_name(with_order, f"k{i}") for i in range(len(spec.keys))]
    n = helper_name(with_order, "n")
    before = helper_name(with_order, "before")
    po = helper_name(with_order, "po")
    pairs = (with_order.groupBy(*[F.col(k).alias(h) for k, h in zip(spec.keys, hk)], F.col(o).alias(po))
             .agg(F.count(F.lit(1)).alias(n)))
    ranked = count_before(pairs, hk, po, weight=n, descending=True, out=before)
    cond = F.lit(True)
    for k, h in zip(spec.keys, hk):
        cond = cond & F.col(k).eqNullSafe(F.col(h))
    cond = cond & F.col(o).eqNullSafe(F.col(po))
    joined = with_order.join(ranked, cond, "inner")
    return joined.select(*[F.col(c) for c in cols],
                         (F.col(before) + F.lit(1)).cast("int").alias(rank_column))


def _top_join(rows: DataFrame, flags: DataFrame, spec: ChangeSpec, flag_keys: list[str],
              top: str, keep) -> DataFrame:
    """Rows of ``rows`` whose sequence equals their key's ``top`` in ``flags`` (null-safe)."""
    o = helper_name(rows, "ord")
    with_order = rows.withColumn(o, spec.order())
    chosen = flags.where(keep) if keep is not None else flags
    jk = [helper_name(with_order, f"jk{i}") for i in range(len(flag_keys))]
    jt = helper_name(with_order, "jtop")
    chosen = chosen.select(*[F.col(k).alias(n) for k, n in zip(flag_keys, jk)], F.col(top).alias(jt))
    cond = F.lit(True)
    for k, n in zip(spec.keys, jk):
        cond = cond & F.col(k).eqNullSafe(F.col(n))
    cond = cond & F.col(o).eqNullSafe(F.col(jt))
    return with_order.join(chosen, cond, "inner").select(*rows.columns)


def key_flags(batch: DataFrame, spec: ChangeSpec, key_prefix: str = "__fk") -> tuple[DataFrame, list[str]]:
    """Per key (helper-named key columns): greatest live, delete and overall
    sequence, and whether any delete or live row exists.

    Only the key, sequence and operation columns enter this aggregate. Its
    partial step sorts map-side (maxima of text need a sort-based aggregate), so
    keeping it narrow keeps the sort of the whole batch cheap.
    """
    spec = spec.resolve(batch)
    hk = [f"{key_prefix}{i}" for i in range(len(spec.keys))]
    order = spec.order()
    is_del = spec.is_delete()
    is_live = spec.is_live()
    flags = (batch.where(F.col(spec.op).isNotNull())
             .groupBy(*[F.col(k).alias(h) for k, h in zip(spec.keys, hk)])
             .agg(F.max(F.when(is_live, order)).alias("__top_live"),
                  F.max(F.when(is_del, order)).alias("__top_del"),
                  F.max(order).alias("__top_any"),
                  F.max(is_del.cast("int")).alias("__has_del"),
                  F.max(is_live.cast("int")).alias("__has_live")))
    key_null = F.lit(False)
    for h in hk:
        key_null = key_null | F.col(h).isNull()
    flags = flags.withColumn("__key_null", key_null)
    return flags, hk


def latest_per_key(live: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Each key's rows at its greatest sequence, ties and copies kept (rank 1)."""
    spec = spec.resolve(live)
    hk = [f"__lk{i}" for i in range(len(spec.keys))]
    top = (live.groupBy(*[F.col(k).alias(h) for k, h in zip(spec.keys, hk)])
           .agg(F.max(spec.order()).alias("__top")))
    return _top_join(live, top, spec, hk, "__top", None)


def suppress_deleted(latest: DataFrame, deletes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Rows whose key equals no deleted key. NULL keys equal nothing and stay.

    The delete's sequence does not matter: an older delete still removes the row.
    Column order is kept.
    """
    spec = spec.resolve(latest)
    dspec = spec.resolve(deletes)
    hk = [helper_name(latest, f"dk{i}") for i in range(len(spec.keys))]
    keys = deletes.select(*[F.col(k).alias(h) for k, h in zip(dspec.keys, hk)])
    cond = F.lit(True)
    for k, h in zip(spec.keys, hk):
        cond = cond & (F.col(k) == F.col(h))
    return latest.join(keys, cond, "left_anti")


def distinct_upserts(rows: DataFrame) -> DataFrame:
    """Identical rows collapse to one; rows differing in any column all stay."""
    return distinct_rows(rows)


def pick_one(upserts: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One upsert per key: the first by the tie-order columns, NULLs first."""
    cols = upserts.columns
    w = helper_name(upserts, "pick")
    order_cols = spec.tie_columns(upserts)
    ranking = F.struct(*comparable_columns(upserts, order_cols), F.struct(*comparable_columns(upserts)))
    picked = (upserts.groupBy(*[F.col(k) for k in spec.keys])
              .agg(F.min_by(_row_struct(upserts), ranking).alias(w)))
    return _unpack(picked, w, cols)


def split_batch(batch: DataFrame, spec: ChangeSpec) -> Changes:
    """Net deletes and upserts of ``batch`` under ``spec``'s conflict and tie rules.

    delete_wins: deletes are the newest tombstone of every key with one; upserts
    are each key's distinct live rows at its greatest live sequence, for keys
    with no delete in the batch. NULL keys form one group but never match a
    delete, so they may appear on both sides.

    latest_wins: each key's greatest sequence decides. A delete there (winning
    a tie) gives the key's tombstone; otherwise its distinct live rows at that
    sequence are upserts. No key is on both sides.
    """
    spec = spec.resolve(batch)
    flags, hk = key_flags(batch, spec)
    # The newest tombstone of every key with a delete, from the delete rows alone.
    tombstones = newest_per_key(batch.where(spec.is_delete()), spec)
    if spec.conflict == "delete_wins":
        deletes = tombstones
        keep = (F.col("__has_del") == 0) | F.col("__key_null")
        top = "__top_live"
    else:
        deleted = (F.col("__has_del") == 1) & F.col("__top_del").eqNullSafe(F.col("__top_any"))
        keep = ~deleted
        top = "__top_any"
        decided = flags.where(deleted).select(*hk)
        cond = F.lit(True)
        for k, h in zip(spec.keys, hk):
            cond = cond & F.col(k).eqNullSafe(F.col(h))
        deletes = tombstones.join(decided, cond, "left_semi")
    winners = _top_join(batch.where(spec.is_live()), flags.where(F.col("__has_live") == 1), spec, hk, top, keep)
    # Picking one row per key drops copies as well.
    upserts = pick_one(winners, spec) if spec.ties == "pick" else distinct_rows(winners)
    # Every key with a non-NULL operation is either deleted or upserted, under both rules.
    touched = flags.select(*[F.col(h).alias(f"__tk{i}") for i, h in enumerate(hk)])
    return Changes(deletes, upserts, touched)


def one_change_per_key(batch: DataFrame, spec: ChangeSpec, action_column: str = "action") -> DataFrame:
    """The net change of every key in one pass: its tombstone or its one upsert, tagged ``delete`` or ``upsert``.

    Equals both sides of ``split_batch`` with ``ties="pick"`` for rows with a key, an
    operation and a sequence whose columns can be ordered (no maps). Rows are first
    reduced per key and sequence, so a hot key is spread over tasks, and then per key,
    where each task sends one row.
    """
    spec = spec.resolve(batch)
    keys, seq = list(spec.keys), spec.sequence
    first = spec.tie_columns(batch)
    payload = [*first, *(c for c in batch.columns if c not in (*keys, seq, *first))]
    row, order = F.struct(*payload), helper_name(batch, "ord")
    at_sequence = batch.withColumn(order, spec.order()).groupBy(*keys, order, seq).agg(
        F.min(F.when(spec.is_live(), row)).alias("__live"), F.max(F.when(spec.is_delete(), row)).alias("__dead"))
    newest = lambda side: F.max(F.when(F.col(side).isNotNull(), F.struct(order, seq, F.col(side).alias("row")))).alias(side)
    per_key = at_sequence.groupBy(*keys).agg(newest("__live"), newest("__dead"))
    deleted = F.col("__dead").isNotNull()
    if spec.conflict == "latest_wins":
        deleted = deleted & (F.col("__live").isNull() | (F.col(f"__dead.{order}") >= F.col(f"__live.{order}")))
    chosen = per_key.select(*keys, F.when(deleted, F.col("__dead")).otherwise(F.col("__live")).alias("__row"),
                            F.when(deleted, "delete").otherwise("upsert").alias(action_column))
    return chosen.select(*(F.col(c) if c in keys else F.col(f"__row.{c}") if c == seq else F.col(f"__row.row.{c}").alias(c)
                           for c in batch.columns), action_column)
