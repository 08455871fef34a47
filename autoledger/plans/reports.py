"""Pricing, customer and completeness reports over the curated warehouse.

Every report takes a :class:`~autoledger.schema.Warehouse` and returns a lazy
DataFrame. Where a report walks the snowflake from sales to brands, the fact
is first reduced to one row per car (and any other key the report needs):
partial aggregation shrinks it on the map side, so the joins to the small
dimension chain move one row per car instead of one per sale, and a car or
customer that holds a large share of the sales costs no more than any other.
Means are exact decimal ``sum / count`` rounded once (see
:mod:`autoledger.functions.money`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autoledger.functions import (
    exact_sum,
    final_from_base,
    mean_of,
    percentage,
    phone_digits,
)
from autoledger.schema import MONEY, TOTAL, UNKNOWN_COUNTRY, UNKNOWN_LABEL, Warehouse


def car_brands(wh: Warehouse) -> DataFrame:
    """car_id -> brand_id, brand_name, model_name along the cars, models, brands chain.

    Inner joins: a car whose model or brand is missing has no row.
    """
    cars = wh.cars.select(F.col("id").alias("car_id"), F.col("model_id"))
    models = wh.models.select(
        F.col("id").alias("model_id"), "brand_id", F.col("name").alias("model_name")
    )
    brands = wh.brands.select(
        F.col("id").alias("brand_id"),
        F.col("name").alias("brand_name"),
        "country_id",
    )
    return cars.join(models, "model_id").join(brands, "brand_id").select(
        "car_id", "brand_id", "brand_name", "model_name", "country_id"
    )


def report_missing_consumption(wh: Warehouse) -> DataFrame:
    """Percentage of model rows (not sales) with NULL consumption; fails on no models."""
    m = wh.models
    return m.agg(
        percentage(
            F.count_if(F.col("gasoline_consumption").isNull()), F.count(F.lit(1))
        ).alias("nulls_percentage_gasoline_consumption")
    )


def report_brand_year_price(wh: Warehouse) -> DataFrame:
    """Mean final price per brand name and year of sale, sorted by both."""
    per_car = (
        wh.sales.where(F.col("order_date").isNotNull())
        .groupBy("car_id", F.year("order_date").alias("year"))
        .agg(F.sum("final_price").alias("total"), F.count("final_price").alias("n"))
    )
    joined = per_car.join(car_brands(wh).select("car_id", "brand_name"), "car_id")
    return (
        joined.groupBy("brand_name", "year")
        .agg(mean_of(F.sum("total"), F.sum("n")).alias("price_avg"))
        .orderBy(F.col("brand_name").asc_nulls_last(), "year")
    )


def report_monthly_price(wh: Warehouse, year: int = 2022) -> DataFrame:
    """Mean final price per month of one year; no join, so orphan sales count.

    The year is a half-open date range, so it reaches the Parquet scan as two
    pushed-down bounds instead of a ``year()`` test on every row.
    """
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    d = F.col("order_date")
    in_year = wh.sales.where((d >= start) & (d < end))
    return (
        in_year.groupBy(F.month(d).alias("month"))
        .agg(mean_of(F.sum("final_price"), F.count("final_price")).alias("price_avg"))
        .select("month", F.lit(year).cast("int").alias("year"), "price_avg")
        .orderBy("month")
    )


def report_customer_cars(wh: Warehouse, sep: str = ", ") -> DataFrame:
    """Per buyer name, every car bought as ``brand model``, joined by ``sep``.

    Items are sorted by code point and repeats kept. Sales are first counted
    per (customer, car), then per (name, item): a buyer's group holds one row
    per distinct item, however many purchases it stands for, and the list is
    expanded from those counts only when the final string is built.
    """
    per_pair = wh.sales.groupBy("customer_id", "car_id").agg(F.count(F.lit(1)).alias("n"))
    items = car_brands(wh).select(
        "car_id", F.concat_ws(" ", "brand_name", "model_name").alias("item")
    )
    customers = wh.customers.select(F.col("id").alias("customer_id"), "full_name")
    per_item = (
        per_pair.join(items, "car_id")
        .join(customers, "customer_id")
        .groupBy("full_name", "item")
        .agg(F.sum("n").alias("n"))
    )
    grouped = per_item.groupBy(F.col("full_name").alias("person")).agg(
        F.array_sort(F.collect_list(F.struct("item", "n"))).alias("items")
    )
    expanded = F.flatten(
        F.transform("items", lambda s: F.array_repeat(s["item"], s["n"].cast("int")))
    )
    return grouped.select("person", F.array_join(expanded, sep).alias("cars")).orderBy(
        F.col("person").asc_nulls_last()
    )


def _country_price_range(wh: Warehouse, extra_keys: tuple = ()) -> DataFrame:
    """Base-price extremes per country name (NULL a group) and any extra keys."""
    sales = wh.sales
    if extra_keys:
        sales = sales.where(F.col("order_date").isNotNull())
    per_car = sales.groupBy("car_id", *extra_keys).agg(
        F.max("base_price").alias("hi"), F.min("base_price").alias("lo")
    )
    countries = wh.countries.select(F.col("id").alias("country_id"), F.col("name").alias("country"))
    brands = car_brands(wh).select("car_id", "country_id").join(countries, "country_id", "left")
    key_names = [c for c in per_car.columns if c not in ("car_id", "hi", "lo")]
    grouped = (
        per_car.join(brands, "car_id")
        .groupBy("country", *key_names)
        .agg(F.max("hi").cast(MONEY).alias("price_max"), F.min("lo").cast(MONEY).alias("price_min"))
    )
    unknown = F.col("country").isNull() | (F.col("country") == UNKNOWN_COUNTRY)
    return grouped.select(
        F.when(unknown, F.lit(UNKNOWN_LABEL)).otherwise(F.col("country")).alias("brand_origin"),
        *key_names,
        "price_max",
        "price_min",
        unknown.alias("_unknown"),
    )


def report_country_price_range(wh: Warehouse) -> DataFrame:
    """Highest and lowest list price per brand country, unknown countries last."""
    ranged = _country_price_range(wh)
    return ranged.orderBy("_unknown", F.col("brand_origin").asc_nulls_last()).select(
        "brand_origin", "price_max", "price_min"
    )


def report_us_customers(wh: Warehouse, prefix: str = "1") -> DataFrame:
    """Customer rows whose phone digits start with ``prefix`` (rows, not people)."""
    return phone_prefix_count(wh.customers, prefix)


def phone_prefix_count(customers: DataFrame, prefix: str = "1") -> DataFrame:
    """Rows of a customers table whose phone digits start with ``prefix``."""
    c = customers.where(F.col("phone").isNotNull())
    return c.agg(
        F.count_if(phone_digits("phone").startswith(prefix)).alias("persons_from_usa_count")
    )


def country_year_price_range(wh: Warehouse) -> DataFrame:
    """Report 5 split by the year of sale; sales without a date are left out."""
    ranged = _country_price_range(wh, (F.year("order_date").alias("year"),))
    return ranged.select("brand_origin", "year", "price_max", "price_min")


def monthly_price_all_years(wh: Warehouse) -> DataFrame:
    """Sales and mean final price for every calendar month that has dated sales."""
    d = F.col("order_date")
    return (
        wh.sales.where(d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            mean_of(F.sum("final_price"), F.count("final_price")).alias("price_avg"),
        )
    )


def brand_sales_summary(wh: Warehouse) -> DataFrame:
    """Per brand: sales, exact revenue after discount and mean price paid."""
    per_car = wh.sales.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("final_price").alias("total")
    )
    joined = per_car.join(car_brands(wh).select("car_id", "brand_name"), "car_id")
    return joined.groupBy("brand_name").agg(
        F.sum("n").alias("sales"),
        F.sum("total").cast(TOTAL).alias("revenue"),
        mean_of(F.sum("total"), F.sum("n")).alias("price_avg"),
    )


def color_sales_by_year(wh: Warehouse) -> DataFrame:
    """Cars sold per color name and year; sales without a date are left out."""
    per_car = (
        wh.sales.where(F.col("order_date").isNotNull())
        .groupBy("car_id", F.year("order_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cars = wh.cars.select(F.col("id").alias("car_id"), "color_id")
    colors = wh.colors.select(F.col("id").alias("color_id"), F.col("name").alias("color_name"))
    return (
        per_car.join(cars, "car_id")
        .join(colors, "color_id")
        .groupBy("color_name", "year")
        .agg(F.sum("n").alias("sales"))
    )


def customer_purchase_counts(wh: Warehouse) -> DataFrame:
    """Per customer record with sales: purchases and exact total paid.

    The fact is reduced to one row per customer before the join, so the
    join moves one row per buyer, not per sale.
    """
    per_customer = wh.sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), exact_sum("final_price").alias("total_spend")
    )
    customers = wh.customers.select(F.col("id").alias("customer_id"), "full_name")
    return per_customer.join(customers, "customer_id").select(
        "customer_id", "full_name", "purchases", "total_spend"
    )


def top_customers_by_spend(wh: Warehouse, k: int = 100) -> DataFrame:
    """The ``k`` customer records with the largest total paid; ties to the smaller id.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition, so no task sees every customer.
    """
    totals = customer_purchase_counts(wh)
    top = totals.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()).limit(k)
    return top.select(
        F.row_number()
        .over(Window.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()))
        .cast("int")
        .alias("rank"),
        "customer_id",
        "full_name",
        "total_spend",
    )


def model_missing_consumption_by_brand(wh: Warehouse) -> DataFrame:
    """Per brand name with models: model rows and the percentage lacking consumption."""
    brands = wh.brands.select(F.col("id").alias("brand_id"), F.col("name").alias("brand_name"))
    return (
        wh.models.join(brands, "brand_id")
        .groupBy("brand_name")
        .agg(
            F.count(F.lit(1)).alias("models"),
            percentage(
                F.count_if(F.col("gasoline_consumption").isNull()), F.count(F.lit(1))
            ).alias("nulls_percentage"),
        )
    )


def models_with_two_consumptions(wh: Warehouse) -> DataFrame:
    """Model names listed more than once under one brand, with their consumption range."""
    c = F.col("gasoline_consumption")
    return (
        wh.models.groupBy("brand_id", "name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(c).alias("min_consumption"),
            F.max(c).alias("max_consumption"),
            (F.count_if(c.isNull()) > 0).alias("has_null"),
        )
        .where(F.col("rows") >= 2)
    )


def sales_price_consistency(wh: Warehouse) -> DataFrame:
    """Sales whose final price is not base * (100 - discount) / 100 to the cent."""
    s = wh.sales.select(
        "id", "base_price", "discount", "final_price",
        final_from_base("base_price", "discount").alias("expected_final"),
    )
    return s.where(~F.col("final_price").eqNullSafe(F.col("expected_final")))


def phone_prefix_counts(wh: Warehouse) -> DataFrame:
    """Customer rows with a phone, counted by the first digit of its digits ('' if none)."""
    digits = phone_digits("phone")
    return (
        wh.customers.where(F.col("phone").isNotNull())
        .groupBy(F.substring(digits, 1, 1).alias("first_digit"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def clean_phone(wh: Warehouse) -> DataFrame:
    """Each customer with a phone, reduced to the phone's ASCII digits."""
    return wh.customers.where(F.col("phone").isNotNull()).select(
        "id", phone_digits("phone").alias("phone_digits")
    )


def approx_price_median_by_brand(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Per brand: exact sale count and an approximate median final price.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    brand's sales are summarised on the map side and never gathered in one
    task. Its rank error is at most n / ``accuracy``.
    """
    joined = wh.sales.select("car_id", "final_price").join(
        car_brands(wh).select("car_id", "brand_name"), "car_id"
    )
    return joined.groupBy("brand_name").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("final_price", 0.5, accuracy).cast(MONEY).alias("median_price"),
    )


def customer_namesakes(wh: Warehouse) -> DataFrame:
    """Buyer names held by two or more customer records, with their records' sales.

    Sales are counted per customer first, so the join moves one row per
    buyer record and a fleet buyer's sales are one partial count.
    """
    per_customer = wh.sales.groupBy(F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    records = wh.customers.select("id", "full_name").join(per_customer, "id", "left")
    return (
        records.groupBy("full_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("sales"),
        )
        .where(F.col("records") >= 2)
    )


def discount_summary_by_brand(wh: Warehouse) -> DataFrame:
    """Per brand: sales, discounted sales, mean discount, list and paid revenue, discount given.

    ``mean_discount`` is the exact mean of the non-NULL discounts, rounded
    once; ``discount_given`` is list revenue minus paid revenue. The fact is
    summed per car first, so the brand joins move one row per car.
    """
    per_car = wh.sales.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("discount") > 0).alias("discounted"),
        F.sum("discount").alias("discount_total"),
        F.count("discount").alias("discount_n"),
        F.sum("base_price").alias("list_total"),
        F.sum("final_price").alias("paid_total"),
    )
    joined = per_car.join(car_brands(wh).select("car_id", "brand_name"), "car_id")
    summed = joined.groupBy("brand_name").agg(
        F.sum("n").alias("sales"),
        F.sum("discounted").alias("discounted_sales"),
        mean_of(F.sum("discount_total"), F.sum("discount_n"), out="decimal(5,2)").alias(
            "mean_discount"
        ),
        F.sum("list_total").cast(TOTAL).alias("list_revenue"),
        F.sum("paid_total").cast(TOTAL).alias("paid_revenue"),
    )
    return summed.withColumn(
        "discount_given", (F.col("list_revenue") - F.col("paid_revenue")).cast(TOTAL)
    )


def repeat_buyers_by_year(wh: Warehouse) -> DataFrame:
    """Per year of sale: buyers, buyers with two or more purchases, and their share.

    Buyers are customer records with a stored row; sales are first counted
    per (year, customer), so the semi join to customers moves one row per
    buyer and year, and a fleet buyer is one partial count.
    """
    d = F.col("order_date")
    per_buyer = (
        wh.sales.where(d.isNotNull())
        .groupBy(F.year(d).alias("year"), "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = per_buyer.join(
        wh.customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"
    )
    return known.groupBy("year").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
        percentage(F.count_if(F.col("n") >= 2), F.count(F.lit(1))).alias("repeat_share"),
    )


def top_models_by_brand(wh: Warehouse, k: int = 3) -> DataFrame:
    """The ``k`` model names of each brand with the most sales; ties to the smaller name.

    Model rows that share a name under one brand count together. The window
    ranks per-model totals, one row per model name, so a brand's partition
    holds its models, never its sales.
    """
    per_car = wh.sales.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("final_price").alias("total")
    )
    per_model = (
        per_car.join(car_brands(wh).select("car_id", "brand_name", "model_name"), "car_id")
        .groupBy("brand_name", "model_name")
        .agg(F.sum("n").alias("sales"), F.sum("total").cast(TOTAL).alias("revenue"))
    )
    order = Window.partitionBy("brand_name").orderBy(F.col("sales").desc(), F.col("model_name"))
    ranked = per_model.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "brand_name", "rank", "model_name", "sales", "revenue"
    )


def all_reports(wh: Warehouse) -> DataFrame:
    """The six reports in one table: ``report, name, year, month, value, value_min, cars``; columns a report lacks are NULL."""
    parts = {
        "missing_consumption": (report_missing_consumption(wh), {"value": "nulls_percentage_gasoline_consumption"}),
        "brand_year_price": (report_brand_year_price(wh), {"name": "brand_name", "year": "year", "value": "price_avg"}),
        "monthly_price": (report_monthly_price(wh), {"year": "year", "month": "month", "value": "price_avg"}),
        "customer_cars": (report_customer_cars(wh), {"name": "person", "cars": "cars"}),
        "country_price_range": (report_country_price_range(wh), {"name": "brand_origin", "value": "price_max", "value_min": "price_min"}),
        "us_customers": (report_us_customers(wh), {"value": "persons_from_usa_count"}),
    }
    types = {"name": "string", "year": "int", "month": "int", "value": "decimal(20,2)", "value_min": "decimal(9,2)", "cars": "string"}
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(report).alias("report"), *[(F.col(columns[c]) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()])
        for report, (df, columns) in parts.items()])


def brand_price_index(wh: Warehouse) -> DataFrame:
    """Price change per brand and year over the models sold in that year and the one before; 100 is no change.

    The sales of the year before are valued at this year's mean price of their
    model, so a changed mix of models does not move the index.
    """
    sold = wh.sales.where(F.col("order_date").isNotNull() & (F.col("final_price") > 0))
    per_car = sold.groupBy("car_id", F.year("order_date").alias("year")).agg(
        F.sum("final_price").alias("total"), F.count(F.lit(1)).alias("n")
    )
    cars = wh.cars.select(F.col("id").alias("car_id"), "model_id")
    per_model = per_car.join(cars, "car_id").groupBy("model_id", "year").agg(
        F.sum("total").cast("double").alias("total"), F.sum("n").alias("n")
    )
    before = per_model.select("model_id", (F.col("year") + 1).alias("year"), F.col("total").alias("total_before"), F.col("n").alias("n_before"))
    models = wh.models.select(F.col("id").alias("model_id"), "brand_id")
    brands = wh.brands.select(F.col("id").alias("brand_id"), F.col("name").alias("brand_name"))
    return (
        per_model.join(before, ["model_id", "year"])
        .join(models, "model_id")
        .join(brands, "brand_id")
        .groupBy("brand_name", "year")
        .agg(
            F.count(F.lit(1)).alias("models"),
            (100 * F.sum(F.col("total") / F.col("n") * F.col("n_before")) / F.sum("total_before")).alias("price_index"),
        )
    )
