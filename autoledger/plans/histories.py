"""Purchases in each customer's own order.

One customer can hold a large share of all sales, so no customer is handled as
one group. Sales are range-partitioned by customer, date and id into slices,
and a customer's order is worked out inside each slice. As slices are ranges,
each continues at most one customer of the slice before it: what has to be
carried over is at most one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from autoledger.functions import exact_sum, percentage
from autoledger.operators import publish
from autoledger.operators.buckets import store_bucketed, write_buckets
from autoledger.operators.staging import written
from autoledger.plans.reports import car_brands
from autoledger.schema import TOTAL, Warehouse

STORED = "sales_by_customer"


def in_slice() -> WindowSpec:
    """A customer's sales of one slice, in order."""
    return Window.partitionBy("customer_id", "slice").orderBy(F.col("order_date").asc_nulls_last(), "id")


def sliced(sales: DataFrame) -> DataFrame:
    """``sales`` sorted by customer, date (NULL last) and id over all partitions, with the partition's number as ``slice``."""
    order = [F.col("customer_id"), F.col("order_date").asc_nulls_last(), F.col("id")]
    return sales.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("slice", F.spark_partition_id())


def carried(slices: DataFrame, ends: dict[str, Column], before: dict[str, Column]) -> DataFrame:
    """What each slice that continues a customer needs from the slices before it.

    ``ends`` aggregates a customer's rows in one slice. ``before`` are window
    functions over those, which see the customer's earlier slices only.
    """
    per_slice = slices.groupBy("customer_id", "slice").agg(*[value.alias(name) for name, value in ends.items()])
    ordered = Window.partitionBy("customer_id").orderBy("slice")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return (
        per_slice.select("customer_id", "slice", F.row_number().over(ordered).alias("_place"),
                         *[value.over(earlier).alias(name) for name, value in before.items()])
        .where("_place > 1")
        .drop("_place")
    )


def store_by_customer(spark: SparkSession, sales: DataFrame, target: str) -> DataFrame:
    """Publish all sales in the order of their customers; a rerun replaces the table.

    Every file covers a narrow range of customers, so a filter on
    ``customer_id`` skips the other files by their statistics.
    """
    version = publish.new_version()
    paths = publish.stage({STORED: sliced(sales)}, target, version)
    stored = spark.read.parquet(paths[STORED])
    publish.commit(spark, target, version, paths)
    return stored


def sales_of_customer(spark: SparkSession, target: str, customer_id: int) -> DataFrame:
    """One customer's stored sales, in order, read without scanning the others'."""
    found = publish.read_current(spark, target, STORED).where(F.col("customer_id") == customer_id)
    return found.drop("slice").orderBy(F.col("order_date").asc_nulls_last(), "id")


def purchase_history(stored: DataFrame, customers: DataFrame) -> DataFrame:
    """Every purchase of a known customer with its number, the days since the one before and the spend so far.

    ``stored`` comes from :func:`store_by_customer`.
    """
    earlier = carried(
        stored,
        {"n": F.count(F.lit(1)), "spend": F.sum("final_price"), "last_date": F.max("order_date")},
        {"n_before": F.sum("n"), "spend_before": F.sum("spend"), "date_before": F.max("last_date")},
    )
    placed = stored.select(
        "customer_id", "slice", F.col("id").alias("sale_id"), "order_date", "final_price",
        F.row_number().over(in_slice()).alias("place"),
        F.sum("final_price").over(in_slice().rowsBetween(Window.unboundedPreceding, 0)).alias("spend"),
        F.lag("order_date").over(in_slice()).alias("previous"),
    )
    # At most one row per slice, so the broadcast stays small at any number of sales.
    joined = placed.join(F.broadcast(earlier), ["customer_id", "slice"], "left")
    previous = F.when(F.col("place") == 1, F.col("date_before")).otherwise(F.col("previous"))
    names = customers.select(F.col("id").alias("customer_id"), "full_name")
    return joined.join(names, "customer_id").select(
        "customer_id",
        (F.col("place") + F.coalesce("n_before", F.lit(0))).cast("long").alias("purchase_no"),
        "full_name", "sale_id", "order_date",
        F.date_diff("order_date", previous).alias("days_since_previous"),
        "final_price",
        (F.col("spend") + F.coalesce("spend_before", F.lit(0))).cast(TOTAL).alias("spend_to_date"),
    )


def brand_switching(wh: Warehouse) -> DataFrame:
    """How often buyers of each brand chose each brand next, and the share of that brand's next purchases.

    Copies of a sale count once; sales without a date have no place in the order.
    """
    dated = wh.sales.where(F.col("order_date").isNotNull()).select("id", "customer_id", "order_date", "car_id").dropDuplicates(["id"])
    brands = car_brands(wh).select("car_id", "brand_name")
    stored = written(sliced(dated.join(brands, "car_id").drop("car_id")))
    earlier = carried(
        stored,
        {"last_brand": F.max_by("brand_name", F.struct("order_date", "id"))},
        {"brand_before": F.last("last_brand")},
    )
    placed = stored.select("customer_id", "slice", "brand_name", F.lag("brand_name").over(in_slice()).alias("previous"),
                           F.row_number().over(in_slice()).alias("place"))
    joined = placed.join(F.broadcast(earlier), ["customer_id", "slice"], "left")
    chosen_before = F.when(F.col("place") == 1, F.col("brand_before")).otherwise(F.col("previous"))
    pairs = joined.select(chosen_before.alias("brand_name"), F.col("brand_name").alias("next_brand_name")).where(chosen_before.isNotNull())
    counted = pairs.groupBy("brand_name", "next_brand_name").agg(F.count(F.lit(1)).alias("purchases"))
    of_brand = F.sum("purchases").over(Window.partitionBy("brand_name"))
    return counted.withColumn("share_pct", percentage(F.col("purchases"), of_brand))


def spend_by_year(wh: Warehouse, folder: str, buckets: int) -> DataFrame:
    """Purchases and total paid of every known customer and year of sale; sales without a date have a NULL year.

    Sales and customers are stored in buckets of the customer below ``folder``,
    so totals and join take place bucket by bucket. Customers with more sales
    than a bucket should hold are added up over all tasks instead.
    """

    def totals(sales: DataFrame) -> DataFrame:
        return sales.groupBy("customer_id", F.year("order_date").alias("order_year")).agg(
            F.count(F.lit(1)).alias("purchases"), exact_sum("final_price").alias("total_spend"))

    sales = store_bucketed(wh.sales.select("customer_id", "order_date", "final_price"), "customer_id", f"{folder}/sales", buckets)
    names = wh.customers.select(F.col("id").alias("customer_id"), "full_name")
    customers = write_buckets(names, "customer_id", f"{folder}/customers", buckets)
    frequent = customers.join(F.broadcast(sales.frequent), "customer_id", "left_semi")
    found = totals(sales.rows).join(customers, "customer_id").unionByName(totals(sales.apart).join(F.broadcast(frequent), "customer_id"))
    return found.select("customer_id", "full_name", "order_year", "purchases", "total_spend")
