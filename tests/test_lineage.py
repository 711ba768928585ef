"""Affected tables, with circles, repeated links and several failed tables."""

from tidemark.plans.lineage import affected, next_wave


def test_least_number_of_links(spark):
    links = [("b", "a"), ("c", "b"), ("c", "a"), ("d", "c"), ("a", "d"), ("b", "b"), ("b", "a"), ("x", None), ("y", "x"), ("y", "d")]
    sources = spark.createDataFrame(links, "table_name string, source_table string")
    failed = spark.createDataFrame([("a",), ("a",), ("x",), ("alone",), (None,)], "failed_table string")
    found = sorted(map(tuple, affected(failed, sources).collect()))
    assert found == [("a", "a", 0), ("a", "b", 1), ("a", "c", 1), ("a", "d", 2), ("a", "y", 3), ("alone", "alone", 0), ("x", "x", 0), ("x", "y", 1)]


def test_waves_are_not_gathered_on_the_driver(spark, scratch, capsys):
    spark.createDataFrame([("a", "a", 0)], "failed_table string, table_name string, steps int").write.parquet(f"{scratch}/wave")
    spark.createDataFrame([("b", "a"), ("a", "a")], "table_name string, source_table string").write.parquet(f"{scratch}/links")
    wave, links = (spark.read.parquet(f"{scratch}/{name}") for name in ("wave", "links"))
    found = next_wave(wave, links, wave)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert found.collect() == [("a", "b")]
