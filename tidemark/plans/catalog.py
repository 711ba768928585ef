"""Jobs driven by the job catalog: each named job declares its key, sequence and conflict rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.reduce import split_batch
from tidemark.operators.watermarks import changes_since, high_watermark
from tidemark.sources.tables import read_table
from tidemark.spec import ChangeSpec

# Which landed log a catalog job reads, and the loaded table whose watermark bounds it
# (order lines have no loaded table yet, so all their changes are pending).
LOGS = (("change_log", "conformed_target"), ("line_changes", None))


def _log_for(spark: SparkSession, root: str, keys, sequence):
    for name, target in LOGS:
        log = read_table(spark, root, name)
        cols = {c.lower() for c in log.columns}
        if all(k.lower() in cols for k in keys) and sequence.lower() in cols:
            return name, log, (read_table(spark, root, target) if target else None)
    raise ValueError(f"no log has columns {list(keys)} and {sequence}")


def catalog_pending_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per active catalog job: what its next load would do under its own key, sequence
    and conflict rule — pending change rows, keys it deletes and keys it upserts.

    The work is done once per distinct (keys, sequence, conflict) in the catalog,
    then joined back to the jobs; keys with a NULL part are not counted.
    """
    catalog = read_table(spark, root, "job_catalog").where(F.col("active"))
    specs = catalog.select("key_columns", "sequence_column", "conflict").distinct().collect()
    frames = []
    for row in specs:
        keys, sequence = tuple(row["key_columns"]), row["sequence_column"]
        name, log, target = _log_for(spark, root, keys, sequence)
        mark = high_watermark(target, sequence) if target is not None else None
        batch = changes_since(log, sequence, mark)
        spec = ChangeSpec(keys=keys, sequence=sequence, conflict=row["conflict"]).resolve(batch)
        changes = split_batch(batch, spec)
        whole_key = F.lit(True)
        for k in spec.keys:
            whole_key = whole_key & F.col(k).isNotNull()
        stats = (batch.agg(F.count(F.lit(1)).alias("n_pending_rows"))
                 .crossJoin(changes.deletes.where(whole_key).agg(F.count(F.lit(1)).alias("n_delete_keys")))
                 .crossJoin(changes.upserts.where(whole_key).select(*spec.keys).distinct()
                            .agg(F.count(F.lit(1)).alias("n_upsert_keys"))))
        frames.append(stats.select(F.array(*[F.lit(k) for k in keys]).alias("__keys"), F.lit(sequence).alias("__seq"),
                                   F.lit(row["conflict"]).alias("__conflict"), F.lit(name).alias("log_table"),
                                   "n_pending_rows", "n_delete_keys", "n_upsert_keys"))
    if not frames:
        return spark.createDataFrame([], "job_name string, target_table string, log_table string, conflict string, "
                                         "n_pending_rows bigint, n_delete_keys bigint, n_upsert_keys bigint")
    per_spec = reduce(DataFrame.unionByName, frames)
    cond = ((catalog["key_columns"] == per_spec["__keys"]) & (catalog["sequence_column"] == per_spec["__seq"])
            & (catalog["conflict"] == per_spec["__conflict"]))
    return (catalog.join(F.broadcast(per_spec), cond)
            .select("job_name", "target_table", "log_table", "conflict", "n_pending_rows", "n_delete_keys",
                    "n_upsert_keys"))
