"""Streaming jobs over the landed tables, each run until it has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import fresh_location
from tidemark.plans.lines import LINE_SPEC
from tidemark.sources.tables import LINE_CHANGES_SCHEMA, read_table, table_path
from tidemark.streaming import jobs


def cdc_stream_apply(spark: SparkSession, root: str) -> DataFrame:
    """The conformed table kept current from the change-log stream."""
    target = read_table(spark, root, "conformed_target")
    return jobs.stream_apply(spark, table_path(root, "change_log"), target, fresh_location(spark, "stream_apply"))


def line_stream_apply(spark: SparkSession, root: str) -> DataFrame:
    """Initial load of the order-line table as a stream: starting empty, each line keeps
    its newest change; nested payloads pass through."""
    empty = spark.createDataFrame([], LINE_CHANGES_SCHEMA)
    return jobs.stream_apply(spark, table_path(root, "line_changes"), empty, fresh_location(spark, "line_stream"),
                             spec=LINE_SPEC.with_options(tie_order=None), log_schema=LINE_CHANGES_SCHEMA)


def stream_change_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly change counts per operation from the change-log stream."""
    return jobs.change_counts_hourly(spark, table_path(root, "change_log"), fresh_location(spark, "stream_counts"))


def stream_dedup_redelivery(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct change row once, from the change-log stream."""
    return jobs.dedup_redelivery(spark, table_path(root, "change_log"), fresh_location(spark, "stream_dedup"))


def stream_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows landing behind the capture stream's watermark."""
    return jobs.late_rows(spark, table_path(root, "change_log"), fresh_location(spark, "stream_late"))


def stream_statement_status(spark: SparkSession, root: str) -> DataFrame:
    """Final status per statement kept current from the status stream."""
    return jobs.statement_status(spark, table_path(root, "statement_events"), fresh_location(spark, "stream_status"))


def stream_overdue_statements(spark: SparkSession, root: str) -> DataFrame:
    """Submitted statements that had not ended within a minute, from both statement streams."""
    return jobs.overdue_statements(spark, table_path(root, "sql_statements"), table_path(root, "statement_events"),
                                   fresh_location(spark, "stream_overdue"))
