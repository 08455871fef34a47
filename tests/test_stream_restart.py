"""Streaming ingest stopped and restarted as deliveries keep arriving."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

import feed_model
from autoledger.sources.tables import read_table
from autoledger.streaming import ingest
from compare import compare_rows


def test_restart_loads_each_delivery_once(spark, odd_dir, tmp_path):
    files = pq.read_table(Path(odd_dir) / "feed_files.parquet").sort_by(
        [("received_at", "ascending"), ("file_id", "ascending")]
    )
    half = files.num_rows // 2
    arrivals = tmp_path / "deliveries"
    arrivals.mkdir()
    pq.write_table(files.slice(0, half), arrivals / "part-0.parquet")
    lines = read_table(spark, odd_dir, "feed_lines")
    root = str(tmp_path / "ingest")

    rows_path, _ = ingest.run_ingest(spark, str(arrivals), lines, root)
    first = ingest.read_batches(spark, rows_path).select(*ingest.ROWS_SCHEMA.fieldNames()).count()
    first_files = files.slice(0, half).to_pylist()
    all_lines = pq.read_table(Path(odd_dir) / "feed_lines.parquet").to_pylist()
    assert first == len(feed_model.loaded(first_files, all_lines))

    pq.write_table(files.slice(half), arrivals / "part-1.parquet")
    ingest.run_ingest(spark, str(arrivals), lines, root)
    ingest.run_ingest(spark, str(arrivals), lines, root)  # nothing new: writes nothing
    rows = ingest.read_batches(spark, rows_path).select(*ingest.ROWS_SCHEMA.fieldNames())
    assert compare_rows(rows, feed_model.loaded(files.to_pylist(), all_lines)) == []
    assert rows.select("file_id", "line_no").distinct().count() == rows.count()

    want = feed_model.monthly(files.to_pylist(), all_lines)
    assert compare_rows(ingest.monthly_price(spark, root), want) == []
    # A batch stopped between its writes and its commit is written again.
    first_batch = spark.read.parquet(str(arrivals / "part-0.parquet"))
    ingest.write_batch(first_batch, 0, lines, root)
    assert compare_rows(ingest.monthly_price(spark, root), want) == []
