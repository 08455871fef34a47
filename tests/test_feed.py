"""Delivered-file jobs against a plain-Python statement of the same rules."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import feed_model
from autoledger import catalog
from compare import compare_rows


def _tables(data_dir: str) -> tuple[list[dict], list[dict]]:
    files = pq.read_table(Path(data_dir) / "feed_files.parquet").to_pylist()
    lines = pq.read_table(Path(data_dir) / "feed_lines.parquet").to_pylist()
    return files, lines


@pytest.fixture(scope="module", params=["small", "odd"])
def feed_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_line_quarantine(spark, feed_dir):
    _, lines = _tables(feed_dir)
    df = catalog.feed_line_quarantine(spark, feed_dir)
    assert compare_rows(df, feed_model.quarantine(lines)) == []


def test_file_checks(spark, feed_dir):
    files, lines = _tables(feed_dir)
    df = catalog.feed_file_checks(spark, feed_dir)
    assert df.columns == ["file_id", "file_name", "data_lines", "bad_lines", "declared_rows", "status"]
    assert compare_rows(df, feed_model.file_checks(files, lines)) == []


def test_late_rows(spark, feed_dir):
    files, lines = _tables(feed_dir)
    df = catalog.stream_late_rows(spark, feed_dir)
    assert compare_rows(df, feed_model.late(files, lines)) == []


def test_dealer_summary(spark, feed_dir):
    files, lines = _tables(feed_dir)
    df = catalog.dealer_delivery_summary(spark, feed_dir)
    assert df.columns == ["dealer_code", "deliveries", "loaded", "duplicate", "rejected",
                          "count_mismatch", "empty", "rows_loaded", "bad_lines"]
    assert compare_rows(df, feed_model.dealer_summary(files, lines)) == []


def test_quoted_fields_and_null_words():
    # Made-up records covering the quoting and NULL rules.
    reason, v = feed_model.parse('7,"Orbis X, ""red""",NULL,100.5,2020-01-02,"",n/a,NULL,Japan')
    assert reason is None
    assert v["auto"] == 'Orbis X, "red"' and v["person_name"] == "" and v["discount"] is None
    assert feed_model.parse("7,a,,1,2020-01-02,p,q,0,c")[0] == "bad_consumption"
    assert feed_model.parse("7,a,null,1,2020-01-02,p,q,0,c")[0] == "bad_consumption"
    assert feed_model.parse("7,a,1,1,18.01.2015,p,q,0,c")[0] == "bad_date"
    assert feed_model.parse("x,a,1,1,18.01.2015,p,q,0,c")[0] == "bad_id"
    assert feed_model.parse("1,a,b")[0] == "field_count"
