"""Reading inputs, and writing intermediate tables to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_location
from tidemark.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared scratch location, and read from there.

    What follows then reads files that every executor sees, so a lost executor costs
    only its running tasks and nothing before this point is computed again.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_tiles(rows: DataFrame, keys: list[str], columns: list[str], size: int) -> DataFrame:
    """Rows gathered in tiles of about ``size`` with equal ``keys``: the keys, ``tile`` and a list of each column.

    A larger group is spread over several tiles by a hash of its rows, so no tile grows
    with the data. The number of different keys must have a fixed bound: their counts
    are broadcast.
    """
    tiles = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("_tiles"))
    return (rows.join(F.broadcast(tiles), keys)
            .groupBy(*keys, F.pmod(F.xxhash64(*columns), "_tiles").cast("int").alias("tile"))
            .agg(*(F.collect_list(c).alias(c) for c in columns)))


def smallest_hashes(rows: DataFrame, order, n: int, size: int) -> DataFrame:
    """At most ``size`` of the ``n`` rows, those with the smallest values of the hash ``order``.

    The same rows are taken on every run. A threshold on the hash keeps tasks from sending
    ``size`` rows each; only if all rows are few or equal does the limit decide.
    """
    share = min(1.0, 1.5 * size / max(1, n))
    return rows.where(order <= min(2 ** 63 - 1, int(share * 2 ** 64) - 2 ** 63)).orderBy(order, *rows.columns).limit(size)
