"""Plan shape: bounds reach the Parquet scan, no Python runs per row, aggregation is partial."""

import pytest

from tidemark.plans import cdc, loads, log_analytics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watermark_bound_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(cdc.changes_since_target(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(transact_id), GreaterThan(transact_id," in plan


def test_load_has_no_python_and_aggregates_partially(spark, data_dir):
    for job in (cdc.incremental_load, cdc.split_batch, cdc.rank_versions, loads.load_change_set):
        plan = _plan(job(spark, f"{data_dir}/sf0.001"))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(cdc.split_batch(spark, f"{data_dir}/sf0.001"))
    assert "partial_max" in plan


def test_extract_reads_only_needed_columns(spark, data_dir):
    plan = _plan(cdc.source_watermark(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<transact_id:string>" in plan


def test_reduction_spreads_hot_keys(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    split = _plan(cdc.split_batch(spark, root))
    assert "Window" not in split
    assert "coalesce(__ord" in split and "coalesce(Identificator" in split
    ranked = _plan(cdc.rank_versions(spark, root))
    assert "__pid" in ranked  # ranks are counted within ranges of the sorted rows
    for line in ranked.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            assert "__pid" in line or "__og0" in line


@pytest.mark.parametrize("job", [log_analytics.scd2_history, log_analytics.noop_updates, log_analytics.column_change_counts])
def test_versions_are_compared_without_joining_the_log(spark, data_dir, job):
    """Whole rows are read once; no join brings them together again."""
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert sum("FileScan" in line and "stringvar" in line for line in plan.splitlines()) == 1


def test_hot_key_rows_spread_over_tasks(spark):
    """A key holding a third of the rows is split over many tasks by its sequence."""
    from pyspark.sql import functions as F

    from tidemark.operators.reduce import rank_versions
    from tidemark.spec import ChangeSpec
    spec = ChangeSpec(keys="k", sequence="s")
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("k"),
        F.lit("U").alias("op"), F.lpad((F.col("id") % 500).cast("string"), 5, "0").alias("s"))
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = rank_versions(rows, spec).where(F.col("k") == "hot")
        per_task = ranked.groupBy(F.spark_partition_id().alias("p")).count().collect()
        total = sum(r["count"] for r in per_task)
        assert total == 10000
        assert len(per_task) >= 4 and max(r["count"] for r in per_task) < 0.5 * total
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
