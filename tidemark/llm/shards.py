"""Files written by tasks: rows in key order, dealt into shards of similar size, and a manifest of what counts."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import smallest_hashes

#: Rows that shard bounds are taken from.
SAMPLE = 16384


def in_key_order(rows: DataFrame, key: str, content: str, shard_bytes: int) -> DataFrame:
    """``rows`` sorted by ``key`` (NULL first), one partition for each ``shard`` of about ``shard_bytes`` of ``content``.

    Bounds come from the rows with the smallest hashes, so the same rows give the same
    shards on every run. Rows with equal keys may be split over shards by a hash of
    all their columns.
    """
    rows = rows.withColumn("_tie", F.xxhash64(*rows.columns)).withColumn("_size", F.coalesce(F.octet_length(content), F.lit(0)) + 64)
    total, n = rows.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    place = F.struct(F.coalesce(key, F.lit(-2 ** 63)).alias("key"), "_tie")
    seen = smallest_hashes(rows.select(place.alias("p"), "_size"), F.xxhash64("p"), n, SAMPLE).select("p.*", "_size").collect()
    seen.sort()
    sizes = np.cumsum([r["_size"] for r in seen] or [0])
    shards = max(1, min(-(-total // shard_bytes), len(seen)))
    at = np.searchsorted(sizes, sizes[-1] * np.arange(1, shards) / shards)
    bounds = np.array([tuple(seen[i])[:2] for i in sorted(set(at.tolist()))], dtype=[("key", "<i8"), ("tie", "<i8")])

    @F.pandas_udf("int")
    def shard(key: pd.Series, tie: pd.Series) -> pd.Series:
        place = np.empty(len(key), bounds.dtype)
        place["key"], place["tie"] = key, tie
        first = np.searchsorted(bounds["key"], place["key"], "left")
        last = np.searchsorted(bounds["key"], place["key"], "right")
        for i in np.flatnonzero(first < last):  # keys that are bounds themselves
            first[i] += np.searchsorted(bounds["tie"][first[i]:last[i]], place["tie"][i], "left")
        return pd.Series(first.astype("int32"))

    return (rows.withColumn("shard", shard(F.coalesce(key, F.lit(-2 ** 63)), "_tie"))
            .repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions("shard", key, "_tie").drop("_tie", "_size"))


def open_input(path: str):
    """A readable stream of a file in any store that pyarrow knows."""
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


@contextmanager
def new_file(path: str):
    """A writable stream; the file gets its name only when it is complete."""
    from pyarrow import fs

    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rpartition("/")[0])
    started = f"{inner}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(started) as out:
        yield out
    store.move(started, inner)
