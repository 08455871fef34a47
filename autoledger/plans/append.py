"""Add newly delivered sales to an existing warehouse.

Dimension rows are found by their natural keys and reused; only missing ones
are added, numbered above every id that a table holds or another table refers
to, so an id that once pointed nowhere still does. Existing rows never change.

Added rows are published as further parts of their tables, never as copies of
what is there already. The files they came from are published with them, so
appending the same files again adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.operators import publish
from autoledger.operators.keys import dense_ids
from autoledger.operators.staging import written
from autoledger.plans import normalize
from autoledger.schema import CURATED, FOREIGN_KEYS, TABLES, Warehouse

#: Files whose sales were appended.
FILES = "appended_files"


def highest_id(wh: Warehouse, table: str) -> int:
    """The largest id that ``table`` holds or that another table refers to; 0 if there is none."""
    used = [wh.table(table).agg(F.max("id").alias("id"))]
    used += [wh.table(child).agg(F.max(col).alias("id")) for child, col, parent in FOREIGN_KEYS if parent == table]
    return reduce(DataFrame.unionByName, used).agg(F.max("id")).first()[0] or 0


def matched(existing: DataFrame, wanted: DataFrame, keys: Sequence[str], order: Sequence[str], highest: int) -> DataFrame:
    """``wanted`` with the smallest ``id`` of the existing rows that are equal in ``keys``, NULL matching NULL, or else a new one.

    New ids continue after ``highest`` in the given order.
    """
    known = existing.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min("id").alias("id"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    found = written(wanted.join(known, same, "left").select("id", *wanted.columns))
    added = dense_ids(found.where("id is null").drop("id"), order).withColumn("id", F.col("id") + highest)
    return found.where("id is not null").unionByName(added)


def append_sales(spark: SparkSession, base: Warehouse, rows: DataFrame, target: str) -> DataFrame:
    """Append the sales of typed feed rows (with ``file_id, line_no``) to a warehouse; return them with their file and line.

    The warehouse is ``base`` with all parts published to ``target`` before.
    Rows of files that are among those parts are skipped. Raises where a
    rebuild from the same rows would, and then publishes nothing.
    """
    wh = appended(spark, base, target)
    done = publish.read_parts(spark, target, FILES)
    if done is not None:
        rows = rows.join(done.select("file_id").distinct(), "file_id", "left_anti")
    rollup = normalize.descriptor_rollup(rows)
    top = {name: highest_id(wh, name) for name in TABLES}
    names = {"countries": rollup.select(F.col("country").alias("name")),
             "colors": rollup.where("auto is not null and color <> ''").select(F.col("color").alias("name"))}
    dims = {name: matched(wh.table(name), named.distinct(), ["name"], ["name"], top[name]) for name, named in names.items()}
    dims["brands"] = matched(wh.brands, normalize.named_brands(rollup, dims["countries"]), ["name"], ["name"], top["brands"])
    dims["models"] = matched(wh.models, normalize.described_models(rollup, dims["brands"]), normalize.MODELS_ORDER, normalize.MODELS_ORDER, top["models"])
    lookup = written(normalize.car_lookup(rollup, dims["brands"], dims["models"], dims["colors"]))
    pair = ["model_id", "color_id"]
    dims["cars"] = matched(wh.cars, lookup.select(*pair).distinct(), pair, pair, top["cars"])
    buyer = ["full_name", "phone"]
    dims["customers"] = matched(wh.customers, normalize.named_buyers(rows), buyer, buyer, top["customers"])

    described = written(normalize.descriptor_cars(lookup, dims["cars"]))
    sales = normalize.priced_sales(rows, described, dims["customers"], keep=["file_id", "line_no"])
    sales = dense_ids(sales, [*normalize.SALES_ORDER, "file_id", "line_no"]).withColumn("id", F.col("id") + top["sales"])
    sales = sales.withColumns({"new_car": F.col("car_id") > top["cars"], "new_customer": F.col("customer_id") > top["customers"]})
    frames = {name: dims[name].where(F.col("id") > top[name]).select(*CURATED[name].fieldNames()) for name in TABLES if name != "sales"}
    version = publish.new_version()
    paths = publish.stage(frames | {"sales": sales, FILES: rows.select("file_id").distinct()}, target, version)
    publish.commit(spark, target, version, paths)
    return spark.read.parquet(paths["sales"]).drop("id")


def appended(spark: SparkSession, base: Warehouse, target: str) -> Warehouse:
    """``base`` with everything that was appended to it under ``target``."""
    parts = {name: publish.read_parts(spark, target, name) for name in TABLES}
    return base.replace(**{name: base.table(name).unionByName(part.select(*CURATED[name].fieldNames())) for name, part in parts.items() if part is not None})
