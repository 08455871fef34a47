"""Repeated rows of the feed against plain counts. All sales are made up for the tests."""

from __future__ import annotations

import datetime
from collections import Counter
from decimal import Decimal

from autoledger.plans import profile
from autoledger.schema import RAW_SALES


def sale(i: int, auto: str | None = "Acme One, red", person: str | None = "Ann Example") -> tuple:
    return i, auto, Decimal("7.50"), Decimal("100.00"), datetime.date(2020, 1, 1 + i % 28), person, None, None, "Japan"


def test_few_whole_rows_are_compared(spark):
    rows = [sale(i) for i in range(5000)] + [sale(i) for i in range(0, 5000, 100)]
    compared = profile.possible_repeats(spark.createDataFrame(rows, RAW_SALES)).count()
    assert 100 <= compared < 200


def test_repeats_are_equal_in_all_columns_with_nulls_equal(spark):
    rows = [sale(1), sale(1), sale(1, person=None), sale(1, auto=None), sale(1, auto=""), sale(2, None, None), sale(2, None, None), sale(2, None, None), sale(3)]
    got = {tuple(r) for r in profile.raw_duplicate_rows(spark.createDataFrame(rows, RAW_SALES)).collect()}
    assert got == {(*row, n) for row, n in Counter(rows).items() if n > 1}


def test_a_feed_without_repeats_gives_no_rows(spark):
    for rows in ([], [sale(1), sale(2)]):
        assert profile.raw_duplicate_rows(spark.createDataFrame(rows, RAW_SALES)).isEmpty()
