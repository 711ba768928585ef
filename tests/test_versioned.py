"""Versioned tables: a version is visible only once committed; earlier versions stay readable."""

import pytest

from tidemark.plans.versioned import VersionedTable


class Stop(Exception):
    pass


def test_uncommitted_writes_are_invisible(spark, scratch):
    table = VersionedTable(spark, scratch)
    assert table.latest() is None
    v1 = table.commit(spark.createDataFrame([("a", 1)], "k string, n int"), 1)

    def stop():
        raise Stop()

    with pytest.raises(Stop):
        table.commit(spark.createDataFrame([("b", 2)], "k string, n int"), 2, before_record=stop)
    # A folder left by a write that never finished (made up for the test) is ignored as well.
    spark.createDataFrame([("c", 3)], "k string, n int").write.parquet(f"{scratch}/data/v=00000003-partial")
    assert table.latest() == v1
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]
    v2 = table.commit(spark.createDataFrame([("b", 2)], "k string, n int"), 2)
    assert [v.version for v in table.versions()] == [1, 2]
    assert [tuple(r) for r in table.read(v1).collect()] == [("a", 1)]
    assert [tuple(r) for r in table.read(v2).collect()] == [("b", 2)]


def test_plans_are_recorded_before_writing(spark, scratch):
    table = VersionedTable(spark, scratch)
    table.record_plan(1, {"watermark": "5", "bound": None})
    assert [p.props for p in table.plans(1)] == [{"watermark": "5", "bound": None}]
    assert table.plans(2) == []


def test_refused_keys_never_commit(spark, scratch):
    table = VersionedTable(spark, scratch)
    with pytest.raises(ValueError):
        table.commit(spark.createDataFrame([("a", 1), ("a", 2)], "k string, n int"), 1, unique_keys=["k"])
    with pytest.raises(ValueError):
        table.commit(spark.createDataFrame([(None, 1)], "k string, n int"), 1, unique_keys=["k"])
    assert table.latest() is None
