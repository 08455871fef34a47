"""Totals over tables stored in buckets of a key, some of whose keys hold many rows."""

from __future__ import annotations

import re

import pytest

from autoledger.operators.buckets import store_bucketed, write_buckets


def made_up_rows():
    """Rows made up for the test: key 7 holds a third, a few have none."""
    return [(7 if i % 3 == 0 else None if i % 50 == 1 else i % 40, i) for i in range(600)]


def test_frequent_keys_are_stored_apart_and_no_row_is_lost(spark, tmp_path):
    rows = made_up_rows()
    stored = store_bucketed(spark.createDataFrame(rows, "key long, value long"), "key", str(tmp_path), 8)
    assert [r["key"] for r in stored.frequent.collect()] == [7]
    assert {r["key"] for r in stored.apart.collect()} == {7, None}
    both = [tuple(r) for r in stored.rows.unionByName(stored.apart).collect()]
    assert sorted(both, key=lambda r: r[1]) == rows


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_join_and_totals_move_no_row(spark, tmp_path, adaptive):
    stored = store_bucketed(spark.createDataFrame(made_up_rows(), "key long, value long"), "key", f"{tmp_path}/rows", 8)
    names = write_buckets(spark.createDataFrame([(i, str(i)) for i in range(40)], "key long, name string"), "key", f"{tmp_path}/names", 8)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": adaptive}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = stored.rows.groupBy("key").count().join(names, "key")
        assert joined.count() == 39
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "SortMergeJoin" in plan and not re.search("Exchange", plan)


def test_an_empty_table(spark, tmp_path):
    stored = store_bucketed(spark.createDataFrame([], "key long, value long"), "key", str(tmp_path), 4)
    assert stored.rows.count() == stored.apart.count() == stored.frequent.count() == 0
