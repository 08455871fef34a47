"""Purchases in customer order, where one customer's sales lie in many slices."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from autoledger.plans import histories


def made_up_sales(count: int) -> list[tuple]:
    """Sales made up for the test; customer 3 holds most of them."""
    rng = random.Random(2)
    day = datetime.date(2020, 1, 1)
    return [(i, 3 if rng.random() < 0.8 else rng.randint(1, 6), None if rng.random() < 0.1 else day + datetime.timedelta(rng.randint(0, 50)),
             rng.randint(1, 900)) for i in range(count)]


def typed(spark, rows):
    return spark.createDataFrame([(*r[:3], float(r[3])) for r in rows], "id long, customer_id long, order_date date, price double").select(
        "id", "customer_id", "order_date", F.col("price").cast("decimal(9,2)").alias("final_price"))


def test_a_customer_in_many_slices_has_one_history(spark, tmp_path):
    rows = made_up_sales(600)
    rows += rows[:20]  # repeated sales are purchases of their own
    # Small partitions are kept apart, as large ones would be.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = histories.store_by_customer(spark, typed(spark, rows), str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert stored.where("customer_id = 3").select("slice").distinct().count() > 3
    customers = spark.createDataFrame([(i, f"name {i}") for i in range(1, 6)], "id long, full_name string")
    found = sorted(map(tuple, histories.purchase_history(stored, customers).collect()), key=lambda r: r[:2])

    expected = []
    for customer in range(1, 6):
        own = sorted((r for r in rows if r[1] == customer), key=lambda r: (r[2] is None, r[2] or datetime.date.min, r[0]))
        spend, previous = 0, None
        for place, (sale, _, date, price) in enumerate(own, 1):
            spend += price
            days = (date - previous).days if date and previous else None
            expected.append((customer, place, f"name {customer}", sale, date, days, price, spend))
            previous = date
    assert found == expected


def test_one_customer_is_read_by_a_pushed_filter_and_a_rerun_replaces(spark, tmp_path):
    rows = made_up_sales(200)
    for _ in range(2):
        histories.store_by_customer(spark, typed(spark, rows), str(tmp_path))
    one = histories.sales_of_customer(spark, str(tmp_path), 6)
    assert [r["id"] for r in one.collect()] == [r[0] for r in sorted(
        (r for r in rows if r[1] == 6), key=lambda r: (r[2] is None, r[2] or datetime.date.min, r[0]))]
    assert "EqualTo(customer_id,6)" in one._jdf.queryExecution().toString()
