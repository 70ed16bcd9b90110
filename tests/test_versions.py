import datetime as dt

import pytest
from pyspark.sql import types as T

from marketlens.plans import history
from marketlens.sinks.versions import VersionedTable
from tests.compare import assert_same, norm_rows, spark_rows

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()), T.StructField("day", T.DateType())])
A, B, C = (dt.date(2020, 1, d) for d in (1, 2, 3))


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def held(table):
    return sorted(map(tuple, table.read().collect()))


def test_changes_count_only_after_the_switch(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA, "day")
    assert held(table) == []
    table.upsert(rows(spark, (1, "a", A), (2, "b", A), (3, "c", B)), ["k", "day"])
    before, number = held(table), table.manifest()[0]
    opened = table.read()

    staged = table.stage(rows(spark, (1, "new", A), (9, "new", C)))  # a job that stops here changes nothing
    assert held(table) == before

    table.switch(number, staged)
    assert held(table) == [(1, "new", A), (3, "c", B), (9, "new", C)]
    assert sorted(map(tuple, opened.collect())) == before
    with pytest.raises(RuntimeError):
        table.switch(number, staged)


def test_upsert_replaces_rows_of_equal_keys(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA, "day")
    table.upsert(rows(spark, (1, "a", A), (2, "b", A), (1, "c", B)), ["k", "day"])
    untouched = table.manifest()[1][f"day={B}"]
    for _ in range(2):
        table.upsert(rows(spark, (2, "x", A), (3, "y", A)), ["k", "day"])
        assert held(table) == [(1, "a", A), (1, "c", B), (2, "x", A), (3, "y", A)]
    assert table.manifest()[1][f"day={B}"] == untouched


def test_standing_history(spark, sf001, duck001, odd, duck_odd, scratch):
    for i, (root, duck) in enumerate(((sf001, duck001), (odd, duck_odd))):
        path = f"{scratch}/history{i}"
        got = history.standing_history_runs(spark, root, table=path)
        assert_same(got, duck, history.STANDING_HISTORY_RUNS_SQL)
        once = norm_rows(spark_rows(got))
        again = history.standing_history_runs(spark, root, "2020-01-05", "2020-01-06", table=path)
        assert norm_rows(spark_rows(again)) == once
