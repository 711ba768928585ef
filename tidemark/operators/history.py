"""Version history of keys: ranges of validity, previous versions and key summaries.

Questions about a key's neighbouring versions ("the version before this one")
are answered with the helpers of ``ordered``, which cut the history of a hot key
into slices, so no step sends the whole of it to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import neighbor_value
from tidemark.spec import ChangeSpec


def _eq_all(cols: list[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def sequence_neighbors(rows: DataFrame, spec: ChangeSpec, out: str, direction: str, equal_in: Sequence[str] = (),
                       single: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the key's previous or next sequence; ``equal_in`` and ``single`` as in ``neighbor_value``."""
    return neighbor_value(rows, list(spec.keys), spec.sequence, out, direction, equal_in, single)


def version_ranges(rows: DataFrame, spec: ChangeSpec, payload: list[str], time_col: str) -> DataFrame:
    """Type-2 history: every distinct live version with the sequence range it was current.

    ``rows`` must have non-NULL keys, operations and sequences. A version is
    valid from its own sequence to the key's next greater sequence (any row,
    deletes included), open-ended if there is none.
    """
    versions = rows.select(*spec.keys, *payload, spec.op, spec.sequence, time_col).distinct()
    ranged = sequence_neighbors(versions, spec, "valid_to_seq", "next").where(spec.is_live())
    return ranged.select(*spec.keys, *payload, spec.op, F.col(spec.sequence).alias("valid_from_seq"),
                         F.col(time_col).alias("valid_from_ts"), "valid_to_seq",
                         F.col("valid_to_seq").isNull().alias("is_current"))


def with_previous(rows: DataFrame, spec: ChangeSpec, equal_in: Sequence[str] = (), single: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``prev_seq``, the key's greatest sequence below the row's own.

    With ``equal_in``, only those equal to a row there in these columns; with ``single``,
    ``prev_seq_row`` has these columns of the row there, if it is the only one.
    """
    return sequence_neighbors(rows, spec, "prev_seq", "previous", equal_in, single)


def noop_updates(rows: DataFrame, spec: ChangeSpec, payload: list[str], update_code: str = "U") -> DataFrame:
    """(key, sequence) of updates whose previous version has the same payload.

    ``rows`` have non-NULL keys and sequences. Previous rows
    are the key's rows at the greatest smaller sequence; one of them must be
    live and equal in every payload column (NULL equals NULL).
    """
    images = rows.select(*spec.keys, spec.sequence, *payload, (F.col(spec.op) == update_code).alias("__update"),
                         spec.is_live().alias("__live")).distinct()
    found = with_previous(images, spec, [*payload, "__live"]).where("__update")
    return found.select(*spec.keys, spec.sequence).distinct()


def column_changes(rows: DataFrame, spec: ChangeSpec, payload: list[str], update_code: str = "U") -> DataFrame:
    """Per payload column: updates compared with a single previous version, and how many changed it.

    ``rows`` are distinct with non-NULL keys and sequences. An update is
    compared only when its previous sequence holds exactly one distinct row and
    that row is live.
    """
    images = rows.select(*spec.keys, spec.sequence, *payload, (F.col(spec.op) == update_code).alias("__update"),
                         spec.is_live().alias("__live"))
    pairs = with_previous(images, spec, single=["__live", *payload]).where(F.col("__update") & F.col("prev_seq_row.__live"))
    measures = [F.count(F.lit(1)).alias("__compared")]
    for i, c in enumerate(payload):
        measures.append(F.count_if(~F.col(c).eqNullSafe(F.col(f"prev_seq_row.{c}"))).alias(f"__chg{i}"))
    totals = pairs.agg(*measures)
    per_column = [F.struct(F.lit(c).alias("column_name"), F.col("__compared").alias("n_compared"),
                           F.col(f"__chg{i}").alias("n_changed")) for i, c in enumerate(payload)]
    return totals.select(F.explode(F.array(*per_column)).alias("r")).select("r.*")


def key_summary(rows: DataFrame, spec: ChangeSpec, time_col: str) -> DataFrame:
    """Per key: distinct versions, deletes, snapshot presence, first and last commit, last operation.

    The last operation is taken at the key's greatest non-NULL sequence among
    rows with an operation: the delete code if a delete is there, otherwise the
    least operation there. It is found by joining the key's top sequence back
    on (key, sequence).
    """
    d = rows.distinct()
    has_op_seq = F.col(spec.op).isNotNull() & F.col(spec.sequence).isNotNull()
    stats = (d.groupBy(*spec.keys)
             .agg(F.count(F.lit(1)).alias("n_versions"),
                  F.count_if(spec.is_delete()).alias("n_deletes"),
                  F.coalesce(F.max(F.col(spec.op) == ""), F.lit(False)).alias("has_snapshot"),
                  F.min(time_col).alias("first_commit_ts"), F.max(time_col).alias("last_commit_ts"),
                  F.max(F.when(has_op_seq, F.col(spec.sequence))).alias("__top")))
    at_top = (d.where(has_op_seq).alias("r")
              .join(stats.select(*spec.keys, "__top").alias("t"),
                    _eq_all(list(spec.keys), "r", "t") & (F.col(f"r.{spec.sequence}") == F.col("t.__top")))
              .groupBy(*[F.col(f"r.{k}").alias(k) for k in spec.keys])
              .agg(F.max(F.when(F.col(f"r.{spec.op}") == spec.delete_code, F.lit(1))).alias("__del"),
                   F.min(F.col(f"r.{spec.op}")).alias("__least")))
    last_op = F.when(F.col("__del") == 1, F.lit(spec.delete_code)).otherwise(F.col("__least"))
    return (stats.join(at_top, list(spec.keys), "left")
            .select(*spec.keys, "n_versions", "n_deletes", "has_snapshot", "first_commit_ts",
                    "last_commit_ts", last_op.alias("last_op")))


def reinserted_keys(rows: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Keys written again after their first delete: first delete, last live sequence, deletes."""
    is_del = spec.is_delete()
    stats = (rows.groupBy(*spec.keys)
             .agg(F.min(F.when(is_del, F.col(spec.sequence))).alias("first_delete_seq"),
                  F.max(F.when(~is_del, F.col(spec.sequence))).alias("last_live_seq"),
                  F.count_distinct(F.when(is_del, F.col(spec.sequence))).alias("n_deletes")))
    return stats.where(F.col("last_live_seq") > F.col("first_delete_seq"))


def tie_conflicts(rows: DataFrame, spec: ChangeSpec, version_cols: list[str]) -> DataFrame:
    """(key, sequence) pairs carrying at least two different row images."""
    per_version = (rows.groupBy(*spec.keys, spec.sequence, *version_cols)
                   .agg(F.count(F.lit(1)).alias("__rows")))
    return (per_version.groupBy(*spec.keys, spec.sequence)
            .agg(F.count(F.lit(1)).alias("n_versions"), F.sum("__rows").alias("n_rows"))
            .where(F.col("n_versions") >= 2))
