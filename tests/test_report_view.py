"""Sales read without the customers join are the same sales, minus ``customer_id``."""

from __future__ import annotations

import pytest

from autoledger import catalog
from autoledger.plans import normalize


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_buyerless_sales_equal_sales_without_customer(spark, small_dir):
    build = normalize.WarehouseBuild(catalog.read_raw_sales(spark, small_dir))
    full = build.unnumbered_sales
    buyerless = build.report_view(customer_ids=False).sales
    assert "customer_id" not in buyerless.columns
    assert _rows(buyerless) == _rows(full.drop("customer_id"))


def test_view_builds_tables_on_first_read(spark, small_dir):
    build = normalize.WarehouseBuild(catalog.read_raw_sales(spark, small_dir))
    view = build.report_view(customer_ids=False)
    view.models
    assert "customers" not in vars(build)
    with pytest.raises(AttributeError):
        view.not_a_table
