"""Load gates and the all-or-nothing publish of a rebuild."""

from __future__ import annotations

import re

import pytest
from autoledger.operators.audit import check_non_empty
from autoledger.plans.normalize import WarehouseBuild, descriptor_rollup
from autoledger.plans.profile import raw_fact_reconciliation
from autoledger.sources.tables import read_raw_sales, read_warehouse


def test_empty_table_stops_the_check(spark, small_dir):
    tables = read_warehouse(spark, small_dir).tables()
    assert all(r["non_empty"] for r in check_non_empty(tables).collect())
    tables["colors"] = tables["colors"].limit(0)
    with pytest.raises(Exception, match="table colors is empty"):
        check_non_empty(tables).collect()


def test_dropped_rows_are_told_from_the_rollup_without_another_scan(spark):
    # Made-up sales: without a color, a person, a descriptor, or several of them.
    rows = [("Acme One, red", "Ann"), ("Acme One, red", None), ("Acme One, red", None), ("Acme One", "Ann"), ("Acme One", None), (None, "Ann"), (None, None), ("", None)]
    for some, expected in ((rows, (8, 1, 5, 2)), ([], (0, 0, 0, 0))):
        raw = spark.createDataFrame(some, "auto string, person string").selectExpr("*", "7.5 as gasoline_consumption", "'Japan' as brand_origin")
        counted = raw_fact_reconciliation(raw, descriptor_rollup(raw))
        assert not re.search(r"\bperson#", counted._jdf.queryExecution().optimizedPlan().toString())
        assert tuple(counted.first()) == tuple(raw_fact_reconciliation(raw).first()) == expected


def test_cars_of_descriptors_are_looked_up_once(spark, small_dir):
    lookup = WarehouseBuild(read_raw_sales(spark, small_dir)).lookup
    assert "Join" not in lookup._jdf.queryExecution().optimizedPlan().toString()
