"""Named jobs over a data folder, each a function of ``(spark, data_dir)``.

A data folder holds the project's Parquet tables: the loaded feed
``raw_car_sales``, the delivered files ``feed_files`` and ``feed_lines``, and an
earlier warehouse build stored as ``shop_<table>``. Every job here reads the
whole of the tables it names and returns a lazy DataFrame; jobs that write
(rebuild, load, layout, ingest) write to a new folder under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.

Reference SQL for many of the jobs lies beside this module as
``<job>.sql`` (DuckDB dialect, with the tables registered as views under their
names); the tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.functions import phone_digits
from autoledger.operators import audit
from autoledger.operators.components import connected_components
from autoledger.operators.keys import dense_ids
from autoledger.operators.staging import written
from autoledger.plans import append, histories, normalize, profile, repair, reports
from autoledger.schema import Warehouse
from autoledger.session import shared_dir
from autoledger.sources import feed
from autoledger.sources.csv_files import feed_tables, unpack
from autoledger.sources.tables import SHOP_PREFIX, read_raw_sales, read_table, read_warehouse
from autoledger.streaming import ingest

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """The reference SQL of a job, or None if it has none."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def _shop_label(name: str) -> str:
    return SHOP_PREFIX + name


def _shop(spark: SparkSession, data_dir: str) -> Warehouse:
    return read_warehouse(spark, data_dir)


def _shop_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return _shop(spark, data_dir).tables()


def _built(spark: SparkSession, data_dir: str) -> normalize.WarehouseBuild:
    return normalize.WarehouseBuild(read_raw_sales(spark, data_dir))


# Audits of the stored warehouse.

def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every stored table and whether it has any; a rebuild refuses to publish if one has none."""
    return audit.check_non_empty(_shop_tables(spark, data_dir), _shop_label, fail=False)


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_not_null(_shop_tables(spark, data_dir), _shop_label)


def audit_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_unique(_shop_tables(spark, data_dir), _shop_label)


def audit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_check(_shop_tables(spark, data_dir), _shop_label)


def audit_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_foreign_key(_shop_tables(spark, data_dir), _shop_label)


def warehouse_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_summary(_shop_tables(spark, data_dir), _shop_label)


# Deletes under the declared referential actions.


# Cleansing of the raw feed.

def parse_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.parse_auto(read_raw_sales(spark, data_dir))


def clean_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.clean_countries(read_raw_sales(spark, data_dir))


def derive_base_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.derive_base_price(read_raw_sales(spark, data_dir))


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clean_phone(_shop(spark, data_dir))


# The curated tables built from the raw feed.

def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built(spark, data_dir).countries


def dim_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built(spark, data_dir).colors


def dim_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built(spark, data_dir).brands


def dim_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built(spark, data_dir).models


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built(spark, data_dir).customers


def dim_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built(spark, data_dir).cars


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _built(spark, data_dir).sales


# Delivered files: checks, quarantine, batch load and streaming ingest.

def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_files"), read_table(spark, data_dir, "feed_lines")


def feed_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    files, lines = _feed(spark, data_dir)
    return feed.file_checks(files, lines).drop("received_at")


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    _files, lines = _feed(spark, data_dir)
    return feed.line_quarantine(lines)


def dealer_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dealer code: deliveries by status, rows loaded and bad lines sent."""
    files, lines = _feed(spark, data_dir)
    return feed.dealer_summary(files, lines)


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    files, lines = _feed(spark, data_dir)
    return feed.late_rows(files, lines)


# Reports over the stored warehouse.

def report_missing_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_missing_consumption(_shop(spark, data_dir))


def report_brand_year_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_brand_year_price(_shop(spark, data_dir))


def report_monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_monthly_price(_shop(spark, data_dir), 2022)


def report_customer_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_customer_cars(_shop(spark, data_dir))


def report_country_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_country_price_range(_shop(spark, data_dir))


def report_us_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_us_customers(_shop(spark, data_dir))


def model_missing_consumption_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_missing_consumption_by_brand(_shop(spark, data_dir))


def models_with_two_consumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.models_with_two_consumptions(_shop(spark, data_dir))


def sales_price_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_price_consistency(_shop(spark, data_dir))


def customer_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_purchase_counts(_shop(spark, data_dir))


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_by_spend(_shop(spark, data_dir), 100)


def color_sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.color_sales_by_year(_shop(spark, data_dir))


def phone_prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.phone_prefix_counts(_shop(spark, data_dir))


def brand_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_sales_summary(_shop(spark, data_dir))


def monthly_price_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_price_all_years(_shop(spark, data_dir))


def country_year_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_year_price_range(_shop(spark, data_dir))


def discount_summary_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_summary_by_brand(_shop(spark, data_dir))


def repeat_buyers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_buyers_by_year(_shop(spark, data_dir))


def top_models_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_models_by_brand(_shop(spark, data_dir), 3)


def brand_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_price_index(_shop(spark, data_dir))


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.brand_switching(_shop(spark, data_dir))


def approx_price_median_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_price_median_by_brand(_shop(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense new id for every stored customer record, by name, phone, then old id."""
    customers = _shop(spark, data_dir).customers.select("id", "full_name", "phone")
    numbered = dense_ids(customers, ["full_name", "phone", "id"], id_col="new_id")
    return numbered.select("id", "new_id")


def buyer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records linked by an equal non-empty name or equal 7+ digit phone."""
    customers = _shop(spark, data_dir).customers
    digits = phone_digits("phone")
    keys = {
        "name": F.when(F.col("full_name") != "", F.col("full_name")),
        "phone": F.when(F.length(digits) >= 7, digits),
    }
    return connected_components(customers, "id", keys)


# Profiles of the raw feed.

def approx_distinct_buyers_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_buyers_by_brand(read_raw_sales(spark, data_dir))


def approx_top_autos(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_top_autos(read_raw_sales(spark, data_dir))


def raw_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.raw_fact_reconciliation(read_raw_sales(spark, data_dir))


def brand_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.brand_country_conflicts(read_raw_sales(spark, data_dir))


def descriptor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.descriptor_anomalies(read_raw_sales(spark, data_dir))


def raw_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.raw_duplicate_rows(read_raw_sales(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_completeness(read_raw_sales(spark, data_dir))


# End-to-end reports: the warehouse is built from the raw feed first.

def customer_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_namesakes(_built(spark, data_dir).report_view())


def raw_brand_year_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_year_price_of_feed(read_raw_sales(spark, data_dir))


def brand_year_price_of_feed(raw: DataFrame) -> DataFrame:
    """Mean price paid per brand and year of any raw feed, built through the warehouse."""
    return reports.report_brand_year_price(
        normalize.WarehouseBuild(raw).report_view(customer_ids=False)
    )


def raw_missing_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_missing_consumption(_built(spark, data_dir).report_view())


def raw_country_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_country_price_range(
        _built(spark, data_dir).report_view(customer_ids=False)
    )


def raw_us_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Needs only the customers dimension, so NULL descriptors do not stop it."""
    return reports.phone_prefix_count(_built(spark, data_dir).customers)



# CSV files on storage.

def _unpacked(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The delivered files of ``csv_files``, written as files to ``folder`` and read from there."""
    return unpack(read_table(spark, data_dir, "csv_files"), f"{folder}/delivered")
