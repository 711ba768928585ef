"""Readers for the change logs, target tables and statement logs."""

from tidemark.sources.tables import (CHANGE_LOG_SCHEMA, JOB_CATALOG_SCHEMA, LINE_CHANGES_SCHEMA,
                                     SQL_STATEMENTS_SCHEMA, STATEMENT_EVENTS_SCHEMA,
                                     TARGET_SCHEMA, SchemaMismatch, read_declared, read_table,
                                     table_path)

__all__ = ["CHANGE_LOG_SCHEMA", "JOB_CATALOG_SCHEMA", "LINE_CHANGES_SCHEMA", "SQL_STATEMENTS_SCHEMA",
           "STATEMENT_EVENTS_SCHEMA", "TARGET_SCHEMA", "SchemaMismatch", "read_declared",
           "read_table", "table_path"]
