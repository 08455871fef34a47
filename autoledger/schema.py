"""Schemas, fixed labels and declared rules of the dealership warehouse.

The raw feed is one flat table of sales. The curated warehouse is one fact
(``sales``) and six dimensions; every table carries a dense ``id`` numbered
1..n in a fixed sort order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Labels that end up in the data (Russian, as the dealership's feed uses them):
# the stored country for a missing origin ("not specified"), the stored model
# name for a descriptor without a model ("unnamed"), and the report label for
# brands without a known country ("country not specified").
UNKNOWN_COUNTRY = "Не указана"
UNNAMED_MODEL = "Без названия"
UNKNOWN_LABEL = "страна не указана"

MONEY = T.DecimalType(9, 2)
PERCENT = T.DecimalType(5, 2)
CONSUMPTION = T.DecimalType(5, 2)
TOTAL = T.DecimalType(19, 2)

# Column order of a CSV delivery; fields bind by position.
CSV_COLUMNS = (
    "id",
    "auto",
    "gasoline_consumption",
    "price",
    "date",
    "person_name",
    "phone",
    "discount",
    "brand_origin",
)

RAW_SALES = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("auto", T.StringType()),
        T.StructField("gasoline_consumption", CONSUMPTION),
        T.StructField("price", MONEY),
        T.StructField("order_date", T.DateType()),
        T.StructField("person", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("discount", PERCENT),
        T.StructField("brand_origin", T.StringType()),
    ]
)

RAW_COLUMNS = tuple(f.name for f in RAW_SALES.fields)

# Curated tables, parents first (the order a rebuild fills them in).
TABLES = ("countries", "colors", "brands", "models", "customers", "cars", "sales")

CURATED = {
    "countries": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
    ),
    "colors": T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
    ),
    "brands": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("country_id", T.LongType()),
        ]
    ),
    "models": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("brand_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("gasoline_consumption", CONSUMPTION),
        ]
    ),
    "customers": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("full_name", T.StringType()),
            T.StructField("phone", T.StringType()),
        ]
    ),
    "cars": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("model_id", T.LongType()),
            T.StructField("color_id", T.LongType()),
        ]
    ),
    "sales": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("car_id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("base_price", MONEY),
            T.StructField("discount", PERCENT),
            T.StructField("final_price", MONEY),
        ]
    ),
}

# Declared rules of the curated tables.
# Required (NOT NULL) columns, per table.
NOT_NULL = (
    ("countries", "id"),
    ("countries", "name"),
    ("brands", "id"),
    ("brands", "name"),
    ("models", "id"),
    ("models", "brand_id"),
    ("models", "name"),
    ("colors", "id"),
    ("colors", "name"),
    ("customers", "id"),
    ("customers", "full_name"),
    ("cars", "id"),
    ("cars", "model_id"),
    ("cars", "color_id"),
    ("sales", "id"),
    ("sales", "car_id"),
    ("sales", "customer_id"),
    ("sales", "order_date"),
    ("sales", "base_price"),
    ("sales", "final_price"),
)

# Primary keys and unique names.
UNIQUE = (
    ("countries", "id"),
    ("brands", "id"),
    ("models", "id"),
    ("colors", "id"),
    ("customers", "id"),
    ("cars", "id"),
    ("sales", "id"),
    ("countries", "name"),
    ("brands", "name"),
    ("colors", "name"),
)

# Value-range rules as (rule name, table, SQL predicate that must not be FALSE).
CHECKS = (
    ("models_consumption_positive", "models", "gasoline_consumption > 0"),
    ("sales_base_price_positive", "sales", "base_price > 0"),
    ("sales_discount_range", "sales", "discount BETWEEN 0 AND 100"),
    ("sales_final_price_positive", "sales", "final_price > 0"),
)

# Foreign keys as (child table, column, parent table).
FOREIGN_KEYS = (
    ("brands", "country_id", "countries"),
    ("models", "brand_id", "brands"),
    ("cars", "model_id", "models"),
    ("cars", "color_id", "colors"),
    ("sales", "car_id", "cars"),
    ("sales", "customer_id", "customers"),
)


@dataclass(frozen=True)
class Warehouse:
    """The seven curated tables as DataFrames."""

    countries: DataFrame
    colors: DataFrame
    brands: DataFrame
    models: DataFrame
    customers: DataFrame
    cars: DataFrame
    sales: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    def replace(self, **changes: DataFrame) -> "Warehouse":
        return Warehouse(**{**self.tables(), **changes})
