"""Declared schemas of the input tables and a reader that enforces them.

Each table is stored as Parquet under ``<root>/<name>.parquet`` (a file or a
folder of part files). ``read_declared`` fails when the stored schema differs
from the declared one instead of silently reading NULLs for renamed or retyped
columns.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHANGE_LOG_SCHEMA = T.StructType([
    T.StructField("Identificator", T.StringType()),
    T.StructField("stringvar", T.StringType()),
    T.StructField("numvar", T.LongType()),
    T.StructField("Boolvar", T.BooleanType()),
    T.StructField("timevar", T.StringType()),
    T.StructField("datevar", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("transact_id", T.StringType()),
    T.StructField("commit_ts", T.TimestampNTZType()),
    T.StructField("landed_ts", T.TimestampNTZType()),
])

TARGET_SCHEMA = T.StructType(CHANGE_LOG_SCHEMA.fields[:-1])

PARTIAL_LOG_SCHEMA = T.StructType([*TARGET_SCHEMA.fields, T.StructField("changed", T.ArrayType(T.StringType()))])

TABLE_SOURCES_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("source_table", T.StringType()),
])

LINE_CHANGES_SCHEMA = T.StructType([
    T.StructField("order_ref", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("change_seq", T.LongType()),
    T.StructField("commit_ts", T.TimestampNTZType()),
    T.StructField("sku", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("discount", T.DoubleType()),
    T.StructField("ship_to", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("country", T.StringType())])),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
])

SQL_STATEMENTS_SCHEMA = T.StructType([
    T.StructField("statement_id", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("db_user", T.StringType()),
    T.StructField("sql_text", T.StringType()),
    T.StructField("submitted_ts", T.TimestampNTZType()),
])

STATEMENT_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("statement_id", T.StringType()),
    T.StructField("polled_ts", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("result_rows", T.LongType()),
])

JOB_CATALOG_SCHEMA = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("schedule", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("key_columns", T.ArrayType(T.StringType())),
    T.StructField("sequence_column", T.StringType()),
    T.StructField("conflict", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

DECLARED = {
    "change_log": CHANGE_LOG_SCHEMA,
    "conformed_target": TARGET_SCHEMA,
    "unpadded_log": TARGET_SCHEMA,
    "unpadded_target": TARGET_SCHEMA,
    "partial_log": PARTIAL_LOG_SCHEMA,
    "partial_target": TARGET_SCHEMA,
    "table_sources": TABLE_SOURCES_SCHEMA,
    "line_changes": LINE_CHANGES_SCHEMA,
    "sql_statements": SQL_STATEMENTS_SCHEMA,
    "statement_events": STATEMENT_EVENTS_SCHEMA,
    "job_catalog": JOB_CATALOG_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    # Nullability is not compared: Parquet writers mark columns nullable inconsistently.
    def strip(dt: T.DataType) -> str:
        return dt.simpleString()
    return [(f.name.lower(), strip(f.dataType)) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; fail if the files disagree with it."""
    stored = spark.read.parquet(path).schema
    if _shape(stored) != _shape(schema):
        raise SchemaMismatch(f"{path}: stored schema {stored.simpleString()} "
                             f"differs from declared {schema.simpleString()}")
    return spark.read.schema(schema).parquet(path)


def read_declared_files(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read Parquet files with ``schema``; fail if any single one disagrees with it."""
    with ThreadPoolExecutor(16) as pool:  # one footer each
        list(pool.map(lambda path: read_declared(spark, path, schema), paths))
    return spark.read.schema(schema).parquet(*paths)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``, enforcing its declared schema if it has one."""
    path = table_path(root, name)
    schema = DECLARED.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return read_declared(spark, path, schema)
