"""CSV files on storage: exact line numbers across splits, and a load through the feed rules."""

from __future__ import annotations

import datetime as dt
import random

import feed_model
import pytest
from autoledger.sources import csv_files, feed
from autoledger.sources.csv_files import feed_tables, records, unpack

HEADER = "id,auto,gasoline_consumption,price,date,person_name,phone,discount,brand_origin"


def _write(folder, name, lines):
    path = folder / name
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return path


def test_line_numbers_survive_splits(spark, tmp_path):
    # Made-up sales records, long enough that each file spans several splits.
    body = [f'{i},"Orbis X{i % 7}, red",7.5,{1000 + i}.25,2021-03-04,Anna {i},+1-555-{i:07d},5,Japan'
            for i in range(1, 3001)]
    _write(tmp_path, "a.csv", [HEADER] + body)
    _write(tmp_path, "b.csv", [HEADER] + body[:10] + ["1,broken"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        files, lines = feed_tables(spark, str(tmp_path))
        got = lines.collect()
        names = {r["file_id"]: r["file_name"] for r in files.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file: dict[str, dict[int, str]] = {}
    for r in got:
        by_file.setdefault(names[r["file_id"]], {})[r["line_no"]] = r["line"]
    assert sorted(by_file["a.csv"]) == list(range(1, 3002))
    assert by_file["a.csv"][1] == HEADER and by_file["a.csv"][3001] == body[-1]
    assert by_file["b.csv"][12] == "1,broken"


def _archive(spark, rows):
    return spark.createDataFrame([(i, p, dt.datetime(2024, 1, 1 + day), c) for i, p, day, c in rows], "file_id long, path string, received_at timestamp, content string")


def _row(number, person, price="99.99", discount="10"):
    return f"{number},Kite A1,6.1,{price},2020-01-03,{person},555.1,{discount},Japan"


def test_records_span_lines_and_splits(spark, tmp_path):
    # Made-up persons with line breaks, commas and doubled quotes inside quotes, in a file of many splits.
    rng = random.Random(3)
    pieces = ["Ann", "\n", "\r\n", ",", '""', " ", "é"]
    body = [_row(i, '"' + "".join(rng.choices(pieces, k=rng.randint(1, 9))) + '"') for i in range(1, 1_500)]
    whole = "\r\n".join([HEADER, *body])
    broken = "\n".join([HEADER, *body[:200], _row(5, '"never closed'), *body[200:400]])
    archive = _archive(spark, [(1, "a.csv", 0, whole), (2, "b.csv", 0, broken), (3, "c.csv", 0, whole[:9_000])])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        _, lines = unpack(archive, str(tmp_path / "in"))
        got = {(r["file_id"], r["line_no"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {no: line for (i, no), line in got.items() if i == 1} == dict(feed_model.records(whole))
    # Of a record whose quote never closes, only the first line is there.
    *closed, (no, text) = feed_model.records(broken)
    assert {no: line for (i, no), line in got.items() if i == 2} == dict(closed) | {no: text.split("\n")[0]}


def test_every_delivery_becomes_one_file_without_a_folder_of_its_own(spark, tmp_path):
    # Made-up deliveries, one with a negative id, one with a line end of its own, one without text.
    texts = {-5: f"{HEADER}\n{_row(1, 'Zoë')}", 7: f"{HEADER}\r\n{_row(2, 'Bo')}\r\n", 8: ""}
    archive = _archive(spark, [(i, "a.csv", 0, text) for i, text in texts.items()])
    folder = tmp_path / "file_id=3" / "in"
    expected = {(r["file_id"], r["line_no"], r["line"]) for r in unpack(archive, str(folder))[1].collect()}
    assert expected == {(i, no, line) for i, text in texts.items() if text for no, line in feed_model.records(text)}
    assert {f.name: f.read_bytes().decode() for f in folder.iterdir()} == {"file_id=-5.csv": texts[-5] + "\n", "file_id=7.csv": texts[7]}
    with pytest.raises(FileExistsError):
        unpack(archive, str(folder))
    # A store that only Spark reaches holds the same records.
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.far.link./in", f"file://{tmp_path}")
    assert {tuple(r) for r in unpack(archive, "viewfs://far/in/far")[1].collect()} == expected


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    # Made-up deliveries, each of which Spark would give a task of its own.
    texts = {i: f"{HEADER}\n{_row(i, 'Ann')}\n{_row(i, 'Bo')}" for i in range(60)}
    for i, text in texts.items():
        _write(tmp_path, f"{i}.csv", text.split("\n"))
    most = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        assert most < len(texts) <= spark.read.text(str(tmp_path)).rdd.getNumPartitions()
        assert csv_files._lines(spark, str(tmp_path)).rdd.getNumPartitions() <= most
        files, lines = feed_tables(spark, str(tmp_path))
        names = {r["file_id"]: int(r["file_name"].removesuffix(".csv")) for r in files.collect()}
        found = {(names[r["file_id"]], r["line_no"], r["line"]) for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {(i, no, line) for i, text in texts.items() for no, line in feed_model.records(text)}


def test_lines_are_read_from_their_files_once(spark):
    # Made-up lines of one file in two splits, with a quoted field that spans both.
    read = spark.sparkContext.accumulator(0)
    rows = [(1, 0, 0, "a,b"), (1, 0, 1, '1,"x'), (1, 9, 2, 'y",2'), (1, 9, 3, "3,4")]
    lines = spark.sparkContext.parallelize(rows, 2).map(lambda row: read.add(1) or row)
    found = records(spark.createDataFrame(lines, "file_id long, block long, pos long, value string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, "a,b"), (1, 2, '1,"x\ny",2'), (1, 4, "3,4")]
    assert read.value == len(rows)
