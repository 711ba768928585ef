"""The description of a change log: its key, sequence and operation columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONFLICT_RULES = ("delete_wins", "latest_wins")
TIE_RULES = ("keep", "pick")


@dataclass(frozen=True)
class ChangeSpec:
    """How to read a change log.

    keys        the unique key, one column name or several.
    sequence    the column that orders versions and marks load progress.
    op          the operation column; only ``delete_code`` deletes, any other
                non-NULL value upserts, a NULL operation counts nowhere.
    order_as    optional SQL type the sequence is ordered as (through
                ``try_cast``), e.g. ``"decimal(38,0)"``; by default the column
                is compared as it is stored, so text sequences order as text.
    conflict    ``"delete_wins"``: any delete in a batch removes its key,
                whatever its sequence (so a delete followed by a re-insert in
                one batch loses the row). ``"latest_wins"``: each key's newest
                change decides and a delete wins a tie.
    ties        ``"keep"``: different rows tied at a key's top sequence all stay.
                ``"pick"``: one stays, the first by ``tie_order`` ascending with
                NULLs first.
    tie_order   columns that order tied rows; by default every non-key,
                non-sequence column in table order.
    """

    keys: tuple[str, ...]
    sequence: str
    op: str = "op"
    delete_code: str = "D"
    order_as: str | None = None
    conflict: str = "delete_wins"
    ties: str = "keep"
    tie_order: tuple[str, ...] | None = field(default=None)

    def __post_init__(self):
        keys = (self.keys,) if isinstance(self.keys, str) else tuple(self.keys)
        if not keys:
            raise ValueError("a change spec needs at least one key column")
        object.__setattr__(self, "keys", keys)
        if self.tie_order is not None and not isinstance(self.tie_order, tuple):
            object.__setattr__(self, "tie_order", tuple(self.tie_order))
        if self.conflict not in CONFLICT_RULES:
            raise ValueError(f"conflict must be one of {CONFLICT_RULES}")
        if self.ties not in TIE_RULES:
            raise ValueError(f"ties must be one of {TIE_RULES}")

    def with_options(self, **changes) -> "ChangeSpec":
        values = {f: getattr(self, f) for f in self.__dataclass_fields__}
        values.update(changes)
        return ChangeSpec(**values)

    # Column resolution is case-insensitive, as in Spark SQL.
    def resolve(self, df: DataFrame) -> "ChangeSpec":
        """The same spec with every name spelled as in ``df``."""
        by_lower = {c.lower(): c for c in df.columns}

        def name(n: str) -> str:
            try:
                return by_lower[n.lower()]
            except KeyError:
                raise ValueError(f"column {n!r} not in {df.columns}") from None

        return self.with_options(
            keys=tuple(name(k) for k in self.keys),
            sequence=name(self.sequence),
            op=name(self.op),
            tie_order=None if self.tie_order is None else tuple(name(c) for c in self.tie_order))

    def order(self) -> Column:
        """The expression versions are ordered by."""
        col = F.col(self.sequence)
        if self.order_as:
            return F.expr(f"try_cast(`{self.sequence}` AS {self.order_as})")
        return col

    def is_delete(self) -> Column:
        return F.col(self.op) == F.lit(self.delete_code)

    def is_live(self) -> Column:
        return F.col(self.op).isNotNull() & (F.col(self.op) != F.lit(self.delete_code))

    def key_has_null(self) -> Column:
        cond = F.lit(False)
        for k in self.keys:
            cond = cond | F.col(k).isNull()
        return cond

    def tie_columns(self, df: DataFrame) -> list[str]:
        if self.tie_order is not None:
            return list(self.tie_order)
        skip = {c.lower() for c in (*self.keys, self.sequence)}
        return [c for c in df.columns if c.lower() not in skip]


def change_spec(keys: str | Sequence[str], sequence: str, **options) -> ChangeSpec:
    """A ``ChangeSpec`` from a key (or keys) and a sequence column."""
    return ChangeSpec(keys=keys if isinstance(keys, str) else tuple(keys), sequence=sequence, **options)
