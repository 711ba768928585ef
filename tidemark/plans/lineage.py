"""Which tables are affected by failed loads, through the tables that they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.statement_analytics import latest_run_per_job
from tidemark.session import fresh_location
from tidemark.sources.tables import read_table


def next_wave(newest: DataFrame, links: DataFrame, found: DataFrame) -> DataFrame:
    """``failed_table`` and ``table_name`` one link further on than ``newest``, without those in ``found``.

    Every side is joined where it lies: gathering one on the driver, to copy it to all workers, would be repeated in each wave.
    """
    reached = (newest.withColumnRenamed("table_name", "source_table").hint("merge").join(links, "source_table")
               .select("failed_table", "table_name").distinct())
    return reached.join(found.hint("merge"), ["failed_table", "table_name"], "left_anti")


def affected(failed: DataFrame, sources: DataFrame) -> DataFrame:
    """``failed_table``, ``table_name`` and ``steps``: every table built from a failed one, and the least number of links to it.

    ``failed`` has a column ``failed_table``; ``sources`` says that ``table_name`` is built from
    ``source_table``. Tables are found in waves, each a link further on, until one brings no new table. Every wave is
    written once, so no plan grows with the number of waves. The links are dealt out and sorted once, for all waves.
    """
    spark = failed.sparkSession
    folder = fresh_location(spark, "affected")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (sources.where("table_name is not null and source_table is not null").select("source_table", "table_name")
             .repartition(parts, "source_table").distinct().sortWithinPartitions("source_table").persist())
    schema = "failed_table string, table_name string, steps int"
    wave = failed.select("failed_table", F.col("failed_table").alias("table_name"), F.lit(0).alias("steps")).where("failed_table is not null").distinct()
    step = 0
    try:
        while True:
            wave.write.parquet(f"{folder}/wave={step}")
            newest = spark.read.schema(schema).parquet(f"{folder}/wave={step}")
            found = spark.read.schema(schema).parquet(*(f"{folder}/wave={i}" for i in range(step + 1)))
            if newest.isEmpty():
                return found
            step += 1
            wave = next_wave(newest, links, found).withColumn("steps", F.lit(step))
    finally:
        links.unpersist()


def stale_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables that hold outdated data because a job that loads them, or a table they are built from, failed last."""
    failed = latest_run_per_job(spark, root).where(F.col("final_status").isin("FAILED", "ABORTED"))
    jobs = read_table(spark, root, "job_catalog").where("active")
    return affected(jobs.join(failed, "job_name").select(F.col("target_table").alias("failed_table")), read_table(spark, root, "table_sources"))
