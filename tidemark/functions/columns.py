"""Helpers for comparing, ordering and de-duplicating whole rows.

Spark cannot sort, group or ``DISTINCT`` map or variant columns. ``comparable``
turns a value into an equivalent orderable one (a map becomes its entries sorted
by key, a variant its JSON text), so that two maps holding the same pairs compare
equal wherever they are nested.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive ``datetime``, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def has_map(dtype: T.DataType) -> bool:
    """Whether a type holds a map or variant anywhere, which Spark cannot group or sort."""
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return True
    if isinstance(dtype, T.ArrayType):
        return has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(has_map(f.dataType) for f in dtype.fields)
    return False


def comparable(col: Column, dtype: T.DataType) -> Column:
    """An orderable stand-in for ``col`` that is equal exactly when ``col`` is."""
    if not has_map(dtype):
        return col
    if isinstance(dtype, T.VariantType):
        return F.to_json(col)
    if isinstance(dtype, T.MapType):
        entries = F.map_entries(col)
        if has_map(dtype.valueType):
            entries = F.transform(entries, lambda e: F.struct(
                e["key"].alias("key"), comparable(e["value"], dtype.valueType).alias("value")))
        return F.array_sort(entries)
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: comparable(x, dtype.elementType))
    fields = [comparable(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]
    return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def comparable_columns(df: DataFrame, names: list[str] | None = None) -> list[Column]:
    """``comparable`` forms of the named columns, keeping their names."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [comparable(F.col(n), types[n]).alias(n) for n in (names or df.columns)]


def helper_name(df: DataFrame, base: str) -> str:
    """A column name that is not in ``df``, so helper columns never collide."""
    taken = {c.lower() for c in df.columns}
    name = f"__{base}"
    while name.lower() in taken:
        name = f"__{base}_{uuid.uuid4().hex[:6]}"
    return name


def distinct_rows(df: DataFrame) -> DataFrame:
    """``df.distinct()`` that also accepts map columns (NULL equals NULL).

    Identical rows collapse in a partial aggregate before the shuffle, so even a
    group of copies holding a large share of the input is cut down map-side.
    """
    if not any(has_map(f.dataType) for f in df.schema.fields):
        return df.distinct()
    cols = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    plain = [c for c in cols if not has_map(types[c])]
    shadow = {c: helper_name(df, f"cmp_{i}") for i, c in enumerate(cols) if has_map(types[c])}
    wide = df.select(*[F.col(c) for c in cols],
                     *[comparable(F.col(c), types[c]).alias(h) for c, h in shadow.items()])
    return wide.dropDuplicates(plain + list(shadow.values())).select(*cols)


def null_safe_match(left_cols: list[str], right_cols: list[str]) -> Column:
    """Null-safe equality of two lists of columns, pairwise."""
    cond = F.lit(True)
    for lc, rc in zip(left_cols, right_cols):
        cond = cond & F.col(lc).eqNullSafe(F.col(rc))
    return cond


def rows_equal(cols: list[str], left: str, right: str) -> Column:
    """Null-safe equality of the named columns of two aliased sides."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond
