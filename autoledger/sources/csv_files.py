"""Delivered CSV files read straight from storage into the feed tables.

``feed_tables`` turns a folder (or glob) of CSV files into the two tables
the feed jobs take: one row per file (``file_id``, ``file_name``,
``received_at``, ``declared_rows``) and one row per record (``file_id``,
``line_no``, ``line``). A file is named by its path below the folder, so
files of two dealers may share a base name, and a file of no bytes is listed
though it has no record. The files are read as text, so every record is then
typed by the same rules as any other delivery (:mod:`autoledger.sources.feed`).

A quoted field may span lines, and a large file is read as several splits, so
neither a line nor a split tells by itself where records begin. Each line is
numbered within its split, and quotes and record starts are counted there
for both cases: that the split begins outside or inside a quote. One row per
split then tells which case holds and how many lines and records came before.
The windows hold one split, so no task ever needs a whole file.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from autoledger.functions.csv import quote_left_open
from autoledger.operators.staging import written

#: A file's address as Spark's own listing writes it.
FILE_PATH = "regexp_replace(_metadata.file_path, '^file:///', 'file:/')"


def _name_below(spark: SparkSession, path: str) -> Column:
    """A file's path below the folder ``path`` names, or below the part of a glob before its first wildcard."""
    folder = re.split(r"[*?\[{]", path, maxsplit=1)[0]
    if folder != path:
        folder = folder.rpartition("/")[0] or "/"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    start = file_system.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/") + "/"
    place = F.locate(start, F.col("file_path"))
    below = F.substr(F.col("file_path"), place + F.lit(len(start)))
    return F.when(place > 0, below).otherwise(F.regexp_extract("file_path", "([^/]*)$", 1))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``, with the split it was read in and its place there.

    Spark gives a task only a few small files, and each task then writes a
    block for every task of the next step, so blocks would grow with the square
    of the deliveries. Here there are no more tasks than the next step has, or cores.
    """
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return spark.read.option("lineSep", "\n").text(path).select(
        "*",
        F.expr(FILE_PATH).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    ).coalesce(tasks)


def records(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, line``: the CSV records of some files, each with the line it starts on.

    ``lines`` holds ``file_id, block, pos, value``. Records end at a line end
    outside double quotes. If a file's last quote never closes, its record is
    cut after the line that opens it, and what follows is left out: the
    record cannot be typed, so neither can the file.
    """
    split = ["file_id", "block"]
    place = Window.partitionBy(*split).orderBy("pos")
    earlier = place.rowsBetween(Window.unboundedPreceding, -1)
    flips = quote_left_open(F.col("value")).cast("int")
    numbered = written(  # read twice below, where opening many small files again would cost most
        lines.select(*split, "pos", "value", flips.alias("flips"))
        .withColumn("n", F.row_number().over(place))
        .withColumn("inside", F.coalesce(F.sum("flips").over(earlier), F.lit(0)) % 2)
        .withColumn("starts", F.sum(1 - F.col("inside")).over(place))
    )
    by_file = Window.partitionBy("file_id").orderBy("block")
    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_id")
    sum_before = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    splits = (
        numbered.groupBy(*split).agg(F.count("*").alias("size"), F.sum("flips").alias("flips"), F.max("starts").alias("starts"))
        .withColumn("turned", sum_before("flips") % 2)
        .withColumn("starts", F.when(F.col("turned") == 0, F.col("starts")).otherwise(F.col("size") - F.col("starts")))
        .select(*split, "turned", sum_before("size").alias("lines_before"), sum_before("starts").alias("records_before"),
                F.when(F.sum("flips").over(whole) % 2 == 1, F.sum("starts").over(whole)).alias("open_record"))
    )
    own = F.when(F.col("turned") == 0, F.col("starts")).otherwise(F.col("n") - F.col("starts"))
    placed = written(numbered.join(splits, split).select(
        "file_id", (F.col("lines_before") + F.col("n")).cast("int").alias("line_no"), (F.col("records_before") + own).alias("record"), "open_record",
        "value", F.col("flips").alias("flips"), ((F.col("inside") + F.col("turned")) % 2).alias("inside")))

    unclosed = F.coalesce(F.col("record") == F.col("open_record"), F.lit(False))
    alone = placed.where((F.col("inside") == 0) & ((F.col("flips") == 0) | unclosed)).select("file_id", "line_no", "value")
    parts = F.sort_array(F.collect_list(F.struct("line_no", "value")))
    spanning = placed.where(((F.col("inside") == 1) | (F.col("flips") == 1)) & ~unclosed).groupBy("file_id", "record").agg(
        F.min("line_no").alias("line_no"), F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value"))
    found = alone.unionByName(spanning.select("file_id", "line_no", "value"))
    return found.select("file_id", "line_no", F.regexp_replace("value", r"\r\z", "").alias("line"))


def _write_files(texts: DataFrame, folder: str) -> None:
    """Write ``file_id, value`` as one text file per row, with ``file_id=<id>`` in its address below ``folder``.

    On a local or mounted disk Hadoop starts a process for every file and
    folder it makes, to set its mode, which takes far longer than writing a
    delivery. There the tasks write the files themselves; a file gets its name
    once it is complete, so one that a failed attempt began is never read.
    """
    spark = texts.sparkSession
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if file_system.getUri().getScheme() != "file":
        texts.write.partitionBy("file_id").text(folder)
        return
    if file_system.exists(place):
        raise FileExistsError(folder)
    directory = file_system.makeQualified(place).toUri().getPath()

    def write(rows: Iterable[Row]) -> None:
        os.makedirs(directory, exist_ok=True)
        begun = f"{directory}/_{uuid.uuid4().hex}"  # readers skip names that begin so
        for row in rows:
            with open(begun, "wb") as file:
                file.write(row["value"] + b"\n")
            os.replace(begun, f"{directory}/file_id={row['file_id']}.csv")

    texts.select("file_id", F.col("value").cast("binary")).foreachPartition(write)


def unpack(archive: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write files that a table holds whole to ``folder``, and read them back as (files, records).

    ``archive`` has one row per file: ``file_id, path, received_at, content``.
    Each file is named by its id, as paths repeat.
    A missing last line end is added; a file without any text is not written,
    but stays in the list of files.
    """
    text = F.when(F.endswith("content", F.lit("\n")), F.expr("left(content, length(content) - 1)")).otherwise(F.col("content"))
    files = archive.select("file_id", F.col("path").alias("file_name"), "received_at")
    if archive.where("content <> ''").isEmpty():
        return files, archive.sparkSession.createDataFrame([], "file_id long, line_no int, line string")
    _write_files(archive.where("content <> ''").select("file_id", text.alias("value")), folder)
    lines = _lines(archive.sparkSession, folder).withColumn("file_id", F.regexp_extract("file_path", ".*file_id=(-?[0-9]+)", 1).cast("long"))
    return files, records(lines)


def feed_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(files, records) of every CSV file under ``path``."""
    file_id = F.xxhash64("file_path")
    lines = records(_lines(spark, path).withColumn("file_id", file_id))
    # Spark lists files of no bytes but never scans them, so they have no time.
    names = spark.createDataFrame([(p,) for p in spark.read.text(path).inputFiles()], "file_path string").withColumn("file_path", F.regexp_replace("file_path", "^file:///", "file:/"))
    times = spark.read.format("binaryFile").load(path).select(  # contents are not read
        F.expr(FILE_PATH).alias("file_path"), F.col("modificationTime").alias("received_at")
    )
    listed = names.join(times, "file_path", "left")
    files = listed.select(
        file_id.alias("file_id"),
        _name_below(spark, path).alias("file_name"),
        F.lit(None).cast("string").alias("dealer_code"),
        "received_at",
        F.lit(None).cast("int").alias("declared_rows"),
    )
    return files, lines
