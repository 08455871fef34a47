"""Fitting frames to a target table: order, casts and defaults of omitted columns."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from autoledger.operators.conform import conform

TARGET = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("discount", DecimalType(5, 2)),
])


def test_omitted_column_gets_default_and_explicit_null_stays(spark):
    omitted = spark.createDataFrame([("a", 1)], "name string, id int")
    rows = conform(omitted, TARGET, {"discount": 0}).collect()
    assert rows[0].asDict() == {"id": 1, "name": "a", "discount": Decimal("0.00")}
    explicit = spark.createDataFrame([(2, "b", None)], "id int, name string, discount double")
    assert conform(explicit, TARGET, {"discount": 0}).collect()[0]["discount"] is None
    assert conform(omitted, TARGET).schema == TARGET


def test_overflow_and_unknown_columns_raise(spark):
    too_big = spark.createDataFrame([(1, "c", 1234.5)], "id int, name string, discount double")
    with pytest.raises(Exception):
        conform(too_big, TARGET).collect()
    with pytest.raises(ValueError, match="not in the target"):
        conform(spark.createDataFrame([(1, 2)], "id int, other int"), TARGET)
