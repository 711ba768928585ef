"""Shared steps of the vector operators: usable vectors, a bounded sample, and codebooks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import smallest_hashes


def packed(rows: DataFrame, vector_col: str, *others) -> DataFrame:
    """``others`` and ``vector``: the components as little-endian 64-bit floats in one binary value.

    ``vector`` is NULL for vectors that are NULL, empty, zero or hold a NULL or
    non-finite component.
    """
    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        def one(v):
            if v is None or len(v) == 0:
                return None
            v = np.asarray(v, "<f8") + 0.0  # a NULL becomes NaN, -0.0 becomes 0.0
            return v.tobytes() if np.isfinite(v).all() and v.any() else None

        return pd.Series([one(v) for v in vectors], dtype=object)

    return rows.select(*others, pack(F.col(vector_col).cast("array<double>")).alias("vector"))


def matrix(vectors):
    """The array with one row for each packed vector."""
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def lengths(rows: DataFrame) -> list[int]:
    """The lengths in bytes of the packed vectors. Only equally long ones can be compared, so each length is a table of its own."""
    return sorted(r[0] for r in rows.where("vector is not null").select(F.length("vector")).distinct().collect())


def sample(rows: DataFrame, n: int, size: int, *others: str) -> list:
    """At most ``size`` of the ``n`` rows, those with the smallest hashes: the same ones on every run."""
    return smallest_hashes(rows.select("vector", *others), F.xxhash64("vector"), n, size).collect()


def codebook(points, k: int, rounds: int = 12, seed: int = 7):
    """``k`` centres of ``points`` by Lloyd's method; fewer if there are fewer different points."""
    points = np.unique(points, axis=0)
    k = max(1, min(k, len(points)))
    centres = points[np.random.default_rng(seed).choice(len(points), k, replace=False)]
    for _ in range(rounds):
        own = distances(points, centres).argmin(1)
        counts = np.bincount(own, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def distances(points, centres):
    """Squared distances of every point to every centre."""
    square = (points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T
    return np.maximum(square, 0)
