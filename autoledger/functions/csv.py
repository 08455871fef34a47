"""Typing one CSV record held in a string column, with built-in expressions.

Delivered files arrive as one row per line, so a record is parsed where it
lies instead of re-reading files through a CSV reader. Fields split on commas
outside double quotes; a quoted field may hold commas and doubled quotes. An
unquoted ``NULL`` is null; any other text, ``''`` included, is a value.
Numbers and dates must match their full pattern and fit the target type,
so a blank, a lower-case ``null``, ``41 875,82`` or ``18.01.2015`` fail
instead of being read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.schema import CONSUMPTION, CSV_COLUMNS, MONEY, PERCENT

# One field after its leading comma: unquoted characters and quoted segments
# (a doubled quote is two adjacent segments), which may hold line breaks.
# Possessive quantifiers keep the match linear.
_FIELD = ',((?:[^,"]++|"[^"]*+")*+)'
_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Typed fields: (CSV name, typed column name, Spark type, pattern, failure reason).
TYPED_FIELDS = (
    ("id", "id", "int", _INT, "bad_id"),
    ("gasoline_consumption", "gasoline_consumption", CONSUMPTION, _DECIMAL, "bad_consumption"),
    ("price", "price", MONEY, _DECIMAL, "bad_price"),
    ("date", "order_date", "date", _DATE, "bad_date"),
    ("discount", "discount", PERCENT, _DECIMAL, "bad_discount"),
)
# Text fields and the typed column names they load into.
TEXT_FIELDS = (
    ("auto", "auto"),
    ("person_name", "person"),
    ("phone", "phone"),
    ("brand_origin", "brand_origin"),
)
# Failure reasons, first match wins.
REASONS = ("field_count",) + tuple(f[4] for f in TYPED_FIELDS)


def split_record(line: Column) -> Column:
    """The raw fields of a record, quotes still on.

    A comma is put in front of the line so every field is matched with its
    leading comma and no match is ever empty.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def quote_left_open(text: Column) -> Column:
    """Whether a double quote in the text is not closed."""
    return (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2 == 1


def field_value(raw: Column) -> Column:
    """A raw field's value: quotes removed and doubled quotes made single; unquoted NULL is null."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).when(raw == "NULL", F.lit(None)).otherwise(raw)


def _typed(value: Column, dtype, pattern: str) -> Column:
    """A field value as its type; NULL if it cannot be typed."""
    return F.when(value.rlike(pattern), value.try_cast(dtype))


def parse_records(df: DataFrame, line_col: str = "line", out_col: str = "rec") -> DataFrame:
    """``df`` with a struct column ``out_col``: field count, typed columns, first failure.

    ``reason`` in the struct is NULL when the record can be typed. An unclosed
    quote leaves the number of fields open, so it counts as a wrong one. The work
    is four projections (split, unquote, type, judge): each field is split,
    unquoted and typed once per line, since Catalyst does not merge a projection
    whose costly outputs the next one reads several times. Each is kept short
    too, as Java never compiles a long method and then runs it many times slower.
    """
    keep = [F.col(c) for c in df.columns]
    split = df.select(*keep, split_record(F.col(line_col)).alias("_fields"))
    values = split.select(
        *keep,
        F.when(~quote_left_open(F.col(line_col)), F.size("_fields")).otherwise(0).alias("_count"),
        *[field_value(F.get(F.col("_fields"), F.lit(i))).alias(f"_v_{name}")
          for i, name in enumerate(CSV_COLUMNS)],
    )
    typed = values.select(
        *keep, "_count", *[f"_v_{name}" for name in CSV_COLUMNS],
        *[_typed(F.col(f"_v_{name}"), dtype, pattern).alias(f"_t_{name}")
          for name, _, dtype, pattern, _ in TYPED_FIELDS],
    )
    reason = F.when(F.col("_count") != len(CSV_COLUMNS), F.lit("field_count"))
    for name, _, _, _, why in TYPED_FIELDS:
        reason = reason.when(F.col(f"_v_{name}").isNotNull() & F.col(f"_t_{name}").isNull(), F.lit(why))
    rec = F.struct(
        F.col("_count").alias("fields"),
        reason.alias("reason"),
        F.col("_t_id").alias("id"),
        F.col("_v_auto").alias("auto"),
        F.col("_t_gasoline_consumption").alias("gasoline_consumption"),
        F.col("_t_price").alias("price"),
        F.col("_t_date").alias("order_date"),
        F.col("_v_person_name").alias("person"),
        F.col("_v_phone").alias("phone"),
        F.col("_t_discount").alias("discount"),
        F.col("_v_brand_origin").alias("brand_origin"),
    )
    return typed.select(*keep, rec.alias(out_col))
