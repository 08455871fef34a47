"""Streaming ingest of delivered files, in arrival order, exactly once.

The stream's rows are deliveries (the files table as it grows), read with a
bound on files per micro-batch. Each micro-batch is decided and written in
``foreachBatch``, touching only its own deliveries:

1. the range of the batch's file ids becomes a filter on the lines table,
   which reaches the Parquet scan, and a semi join picks the batch's own lines.
   No list of ids passes through the driver, so a batch may be of any size;
2. each delivery is judged on its own (empty, rejected, count mismatch), and
   re-sends are decided against the statuses of earlier micro-batches (a
   table with one folder per batch, read only for batches before this one
   and only for the batch's file names) and earlier deliveries of the same
   name in this batch, in arrival order. A delivery's status therefore
   depends on itself and on earlier arrivals only, and never changes;
3. statuses, typed rows of loaded deliveries and bad lines of rejected ones
   are written to folders named by the batch id, with overwrite. A batch
   replayed after a failure reads the same earlier statuses, reaches the same
   decisions and rewrites the same folders, so nothing is emitted twice;
   the stream's checkpoint records which batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from autoledger.functions import mean_of
from autoledger.operators.staging import path_exists
from autoledger.schema import RAW_SALES
from autoledger.sources.feed import intrinsic_status, line_counts, line_quarantine, typed_rows

ROWS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + list(RAW_SALES.fields)
)
BATCH_COL = "ingest_batch"
TOTALS_SCHEMA = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
     T.StructField("sales", T.LongType()), T.StructField("price_total", T.DecimalType(19, 2)),
     T.StructField("priced", T.LongType())]
)
STATUS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()),
     T.StructField("status", T.StringType())]
)


def _make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` on its file system (a no-op if it exists), so a stream can watch it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of some files. The scan skips row groups outside the range of their ids."""
    first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
    return lines.where(F.col("file_id").between(first, last)).join(files.select("file_id"), "file_id", "left_semi")


def decide_batch(deliveries: DataFrame, lines: DataFrame, earlier: DataFrame) -> DataFrame:
    """Statuses of one micro-batch of deliveries: ``file_id, file_name, status``.

    ``earlier`` holds the statuses of earlier micro-batches (``file_name``, ``status``).
    """
    counts = line_counts(lines_of(lines, deliveries))
    loaded_before = (
        earlier.where(F.col("status") == "loaded")
        .join(deliveries.select("file_name"), "file_name", "left_semi")
        .select("file_name", F.lit(True).alias("loaded_before"))
        .distinct()
    )
    judged = deliveries.join(counts, "file_id", "left").join(loaded_before, "file_name", "left")
    own = intrinsic_status(
        F.coalesce("data_lines", F.lit(0)),
        F.coalesce("bad_lines", F.lit(0)),
        F.col("declared_rows"),
    )
    in_batch = Window.partitionBy("file_name").orderBy("received_at", "file_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    passed_in_batch = F.coalesce(F.max(own.isNull()).over(in_batch), F.lit(False))
    duplicate = F.coalesce(F.col("loaded_before"), F.lit(False)) | passed_in_batch
    status = F.coalesce(own, F.when(duplicate, F.lit("duplicate")).otherwise(F.lit("loaded")))
    return judged.select("file_id", "file_name", status.alias("status"))


def write_batch(deliveries: DataFrame, batch_id: int, lines: DataFrame, root: str) -> None:
    """Decide one micro-batch and write its statuses, rows, monthly totals and bad lines.

    Outputs go to folders named by the batch id and are overwritten, so a
    batch replayed after a failure rewrites the same rows instead of adding
    them again.
    """
    spark = deliveries.sparkSession
    deliveries = deliveries.persist()
    try:
        earlier = read_batches(spark, f"{root}/statuses", STATUS_SCHEMA).where(
            F.col(BATCH_COL) < batch_id
        )
        decided = decide_batch(deliveries, lines, earlier)
        decided.write.mode("overwrite").parquet(_batch_folder(f"{root}/statuses", batch_id))
        written = spark.read.schema(STATUS_SCHEMA).parquet(
            _batch_folder(f"{root}/statuses", batch_id)
        )
        for status, name, make in (("loaded", "rows", typed_rows), ("rejected", "quarantine", line_quarantine)):
            own = lines_of(lines, written.where(F.col("status") == status))
            make(own).write.mode("overwrite").parquet(_batch_folder(f"{root}/{name}", batch_id))
        rows = spark.read.schema(ROWS_SCHEMA).parquet(_batch_folder(f"{root}/rows", batch_id))
        monthly_totals(rows).write.mode("overwrite").parquet(_batch_folder(f"{root}/monthly_totals", batch_id))
    finally:
        deliveries.unpersist()


def start_ingest(deliveries: DataFrame, lines: DataFrame, root: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a streaming DataFrame of deliveries into ``root``.

    Statuses, rows and bad lines land under ``root`` in ``statuses``,
    ``rows`` and ``quarantine``, one folder per micro-batch (read them with
    :func:`read_batches`); the stream's progress is checkpointed under
    ``root/_checkpoints``. Restarting with the same ``root`` resumes after
    the last committed micro-batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, lines, root)

    writer = (
        deliveries.writeStream.option("checkpointLocation", f"{root}/_checkpoints/deliveries")
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: T.StructType = None) -> DataFrame:
    """Everything written by the ingest under ``path``, with its ``ingest_batch`` column."""
    schema = schema or ROWS_SCHEMA
    with_batch = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
    if not path_exists(spark, path):  # nothing ingested yet
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(path)


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Sales, price total and priced rows per year and month of the sale date."""
    d = F.col("order_date")
    return (
        rows.where(d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("price").alias("price_total"),
            F.count("price").alias("priced"),
        )
    )


def monthly_price(spark: SparkSession, root: str) -> DataFrame:
    """Sales and exact mean price per sales month over everything ingested into ``root``.

    Adds up the totals of the micro-batches, a row per month and batch. Late
    rows count in the month of their sale date whenever they arrive.
    """
    totals = read_batches(spark, f"{root}/monthly_totals", TOTALS_SCHEMA).groupBy("year", "month").agg(
        F.sum("sales").alias("sales"), F.sum("price_total").alias("price_total"), F.sum("priced").alias("priced")
    )
    return totals.select("year", "month", "sales", mean_of(F.col("price_total"), F.col("priced")).alias("price_avg"))


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single file as a one-match glob."""
    if path.endswith("/") or not path.endswith(".parquet"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def run_ingest(spark: SparkSession, deliveries_path: str, lines: DataFrame,
               root: str, max_files_per_batch: int = 1000) -> tuple[str, str]:
    """Ingest every delivery registered under ``deliveries_path`` and stop when caught up.

    Output and progress live under ``root``: rows in ``rows``, bad lines in
    ``quarantine``, checkpoints in ``_checkpoints``. Running it again with the
    same ``root`` picks up only deliveries registered since.
    """
    schema = spark.read.parquet(deliveries_path).schema
    deliveries = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(stream_path(deliveries_path))
    )
    outputs = f"{root}/rows", f"{root}/quarantine"
    for path in outputs:
        _make_folder(spark, path)
    start_ingest(deliveries, lines, root).awaitTermination()
    return outputs
