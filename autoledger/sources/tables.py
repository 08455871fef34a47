"""Readers for the tables the jobs start from.

Every job takes a data folder and table names, never a fixed path. Tables are
Parquet, one folder (or file) per table, named ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autoledger.schema import TABLES, Warehouse

# Prefix of the stored tables of an earlier warehouse build.
SHOP_PREFIX = "shop_"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw_sales(spark: SparkSession, data_dir: str, name: str = "raw_car_sales") -> DataFrame:
    """The loaded flat sales feed."""
    return read_table(spark, data_dir, name)


def read_warehouse(spark: SparkSession, data_dir: str, prefix: str = SHOP_PREFIX) -> Warehouse:
    """The seven curated tables stored as ``<prefix><table>``."""
    return Warehouse(**{t: read_table(spark, data_dir, prefix + t) for t in TABLES})
