"""Column expressions that clean and split the feed's free-text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on every row of a table; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from autoledger.schema import UNKNOWN_COUNTRY, UNNAMED_MODEL

def _space() -> Column:
    return F.lit(" ")


def _comma() -> Column:
    return F.lit(",")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 spaces (only those) from both ends."""
    return F.btrim(_col(c), _space())


def brand_of(auto: Column | str) -> Column:
    """Text before the first space of the descriptor, cut again before its first comma.

    Not trimmed: a descriptor that starts with a space has the empty brand.
    """
    a = _col(auto)
    return F.split_part(F.split_part(a, _space(), F.lit(1)), _comma(), F.lit(1))


def model_of(auto: Column | str) -> Column:
    """Model name of a descriptor ``<brand> <model>, <color>``.

    ``head`` is the descriptor before its first comma and ``tok`` the
    descriptor before its first space. The model is the text of ``head`` after
    the first ``tok`` up to the next one; an empty result becomes the unnamed
    model, and only then are the ends trimmed. So ``Orbis, green`` is unnamed
    (``Orbis,`` is not in ``Orbis``), ``Orbis , green`` is the empty name and
    ``Orbis Orbis3, green`` is cut where the brand recurs. An empty ``tok``
    does not split, so the field is empty and the model unnamed.
    """
    a = _col(auto)
    head = F.split_part(a, _comma(), F.lit(1))
    tok = F.split_part(a, _space(), F.lit(1))
    field = F.split_part(head, tok, F.lit(2))
    return trim_spaces(F.when(field == "", F.lit(UNNAMED_MODEL)).otherwise(field))


def color_of(auto: Column | str) -> Column:
    """Text between the first and second commas, trimmed; '' without a comma."""
    return trim_spaces(F.split_part(_col(auto), _comma(), F.lit(2)))


def clean_country(origin: Column | str) -> Column:
    """Trimmed brand origin; NULL, blank or any-case 'null' becomes the unknown country."""
    o = _col(origin)
    t = trim_spaces(o)
    return (
        F.when(o.isNull() | (t == "") | (F.lower(t) == "null"), F.lit(UNKNOWN_COUNTRY))
        .otherwise(t)
    )


def phone_digits(phone: Column | str) -> Column:
    """The ASCII digits of a phone in order, extensions included ('' if none)."""
    return F.regexp_replace(_col(phone), "[^0-9]", "")
