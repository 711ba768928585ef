"""Landing validation of change rows: each invalid row gets the first rule it breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import TWENTY_DIGITS

VALID_OPS = ("I", "U", "D", "")


def reject_reason(key: str = "Identificator", op: str = "op", sequence: str = "transact_id") -> Column:
    """'null_key', 'bad_op', 'bad_sequence' or NULL for a valid row, checked in that order.

    A valid row has a key, an operation that is exactly one of I, U, D or ''
    (snapshot), and a sequence that is '' on snapshot rows and twenty ASCII
    digits otherwise.
    """
    o, s = F.col(op), F.col(sequence)
    good_seq = F.when(o == "", s == "").otherwise(s.rlike(TWENTY_DIGITS))
    return (F.when(F.col(key).isNull(), F.lit("null_key"))
            .when(o.isNull() | ~o.isin(*VALID_OPS), F.lit("bad_op"))
            .when(s.isNull() | ~good_seq, F.lit("bad_sequence")))


def split_valid(log: DataFrame, reason_column: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, invalid rows with their reason); together they are the input."""
    tagged = log.withColumn(reason_column, reject_reason())
    valid = tagged.where(F.col(reason_column).isNull()).drop(reason_column)
    return valid, tagged.where(F.col(reason_column).isNotNull())
