"""Versioned tables on plain Parquet: each version is written to a new folder, whole or as its changes to the one before.

A version becomes visible only when its commit record is written, after Spark
has committed every data file of the version, so a reader never sees a partly
written version and the previous version stays readable throughout. Folders of
an attempt that stopped before its commit record are ignored, never reused and
never deleted.

Layout under the table root::

    data/v=00000003-<run>/   the files of version 3 written by one run
    _log/v=00000003-<run>/   its commit record (written last)
    _plan/v=00000003-<run>/  what the run intends to write, recorded first

Commit and plan records are small JSON tables written and read with Spark, so
the layout works on any file system Spark can write to. It assumes one writer
per table at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = "version BIGINT, path STRING, run_id STRING, props STRING"


@dataclass(frozen=True)
class Version:
    version: int
    path: str
    run_id: str
    props: dict


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _records(self, kind: str, names: str = "*") -> list[Version]:
        try:
            rows = self.spark.read.schema(RECORD_SCHEMA).json(f"{self.root}/{kind}/{names}").collect()
        except AnalysisException:
            return []
        out = [Version(r["version"], r["path"], r["run_id"], json.loads(r["props"] or "{}")) for r in rows]
        return sorted(out, key=lambda v: (v.version, v.run_id))

    def _write_record(self, kind: str, rec: Version) -> None:
        row = {"version": rec.version, "path": rec.path, "run_id": rec.run_id, "props": json.dumps(rec.props, sort_keys=True)}
        (self.spark.range(0, 1, 1, 1).select(*(F.lit(v).alias(k) for k, v in row.items())).write
         .json(f"{self.root}/{kind}/v={rec.version:08d}-{rec.run_id}"))

    def versions(self) -> list[Version]:
        """Committed versions, oldest first (one per version number)."""
        seen: dict[int, Version] = {}
        for v in self._records("_log"):
            seen.setdefault(v.version, v)
        return [seen[k] for k in sorted(seen)]

    def find(self, version: int) -> Version | None:
        """The committed version of that number, or None; reads only its own record."""
        found = self._records("_log", f"v={version:08d}-*")
        return found[0] if found else None

    def latest(self) -> Version | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def plans(self, version: int) -> list[Version]:
        return [p for p in self._records("_plan") if p.version == version]

    def record_plan(self, version: int, props: dict) -> Version:
        """Record what the next write of ``version`` will be based on, before writing it."""
        rec = Version(version, "", uuid.uuid4().hex[:12], props)
        self._write_record("_plan", rec)
        return rec

    def commit(self, df: DataFrame, version: int, props: dict | Callable[[DataFrame], dict] | None = None,
               partition_by: list[str] | None = None, before_record=None,
               unique_keys: list[str] | None = None) -> Version:
        """Write ``df`` as ``version`` to a new folder, then record the commit.

        With ``unique_keys`` the keys are checked before anything is written: a NULL
        or repeated one refuses the version. ``props`` may be a function of the
        written rows, for counts to be recorded with them. ``before_record`` is
        called just before the commit record, so a test can stop a run there.
        """
        if unique_keys:
            refuse_bad_keys(df.select(*unique_keys), unique_keys)
        run_id = uuid.uuid4().hex[:12]
        path = f"{self.root}/data/v={version:08d}-{run_id}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if callable(props):
            props = props(self.spark.read.schema(df.schema).parquet(path))
        if before_record is not None:
            before_record()
        rec = Version(version, path, run_id, props or {})
        self._write_record("_log", rec)
        return rec

    def commit_changes(self, changes: DataFrame, version: int, key: str, props: dict | None = None) -> Version:
        """Write ``version`` as its changes to the version before it, so that only the changed rows are written.

        ``changes`` has the table's columns and an ``action``, ``delete`` or ``upsert``, with one row per
        key. ``read`` returns the whole table of such a version too.
        """
        return self.commit(changes.withColumn("__version", F.lit(version)), version, (props or {}) | {"changes_by": key})

    def read(self, version: Version | None = None, schema=None) -> DataFrame:
        """All rows of ``version``, or of the latest one."""
        v = version or self.latest()
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        if "changes_by" in v.props:
            return self._with_changes(v, schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(v.path)

    def _with_changes(self, version: Version, schema) -> DataFrame:
        """The last version written whole, with the newest of the later changes to each key up to ``version``."""
        until = [v for v in self.versions() if v.version <= version.version]
        start = max(i for i, v in enumerate(until) if "changes_by" not in v.props)
        whole, key = self.read(until[start], schema), version.props["changes_by"]
        fields = T.StructType([*whole.schema.fields, T.StructField("action", T.StringType()), T.StructField("__version", T.IntegerType())])
        changes = self.spark.read.schema(fields).parquet(*(v.path for v in until[start + 1:]))
        newest = changes.groupBy(F.col(key).alias("__key")).agg(F.max_by(F.struct(*whole.columns, "action"), "__version").alias("__row"))
        kept = whole.join(newest.select("__key"), F.col(key) == F.col("__key"), "left_anti")
        return kept.unionByName(newest.where("__row.action = 'upsert'").select("__row.*").drop("action"))


def refuse_bad_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise before writing if any key is NULL or repeated."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.max(null_key.cast("int")).alias("__null"))
           .where((F.col("__n") > 1) | (F.col("__null") == 1)).limit(1).collect())
    if bad:
        raise ValueError(f"refusing to write: key {list(bad[0])[:len(keys)]} is NULL or repeated")
