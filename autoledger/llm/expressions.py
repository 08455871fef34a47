"""Small builders for Spark column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside the lambda of an array function the optimizer may put an
    expression in place of its name, which would compute it once per element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
