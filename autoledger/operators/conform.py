"""Fit a DataFrame to a target table's columns, as an insert into it would.

Columns are taken by name in the target's order and cast to its types (in
ANSI mode an overflowing cast raises, as an insert would). A target column
the frame does not have gets its declared default, or NULL; a column the
frame has keeps its values, NULLs included, so an explicit NULL is never
replaced by the default.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, target: StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """``df`` as rows of ``target``: its columns by name, cast, omitted ones defaulted."""
    defaults = defaults or {}
    present = set(df.columns)
    extra = present - set(target.fieldNames())
    if extra:
        raise ValueError(f"columns not in the target: {sorted(extra)}")
    cols = []
    for field in target.fields:
        if field.name in present:
            value = F.col(field.name)
        else:
            value = F.lit(defaults.get(field.name))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
