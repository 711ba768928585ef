"""The load of a source that sends only the changed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.partial import merge_partial
from tidemark.operators.watermarks import changes_since, high_watermark
from tidemark.plans.loads import KEY, SEQ, loadable, set_aside
from tidemark.plans.versioned import Version, VersionedTable
from tidemark.session import fresh_location
from tidemark.sources.tables import TARGET_SCHEMA, read_table

PAYLOAD = ["stringvar", "numvar", "Boolvar", "timevar", "datevar"]


def merged(log: DataFrame, target: DataFrame, until=None) -> DataFrame:
    """``target`` with the changes above its own watermark, up to ``until`` if given.

    Loading in several steps, cut between sequences, gives the same table.
    """
    batch = changes_since(loadable(log), SEQ, high_watermark(target, SEQ), until)
    return merge_partial(target, batch, KEY, SEQ, PAYLOAD)


def write_partial_load(log: DataFrame, target: DataFrame, table: VersionedTable) -> Version:
    """Write rejects to the table's quarantine and the merged rows as its next version, complete or not at all."""
    latest = table.latest()
    version = (latest.version if latest else 0) + 1
    VersionedTable(table.spark, f"{table.root}/quarantine").commit(set_aside(log), version)
    return table.commit(merged(log, target), version)


def partial_update_load(spark: SparkSession, root: str) -> DataFrame:
    """The loaded table after its newer partial updates, written as a new version."""
    table = VersionedTable(spark, fresh_location(spark, "partial_load"))
    version = write_partial_load(read_table(spark, root, "partial_log"), read_table(spark, root, "partial_target"), table)
    return table.read(version, TARGET_SCHEMA)
