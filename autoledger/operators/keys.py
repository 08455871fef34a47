"""Dense sequential ids (1..n) in a fixed sort order, at any data size.

A global ``row_number()`` window sends every row to one task, and
``monotonically_increasing_id`` leaves gaps that depend on partitioning. This
operator numbers rows in two passes instead:

1. range-partition on the full sort key and sort each partition;
2. tag every row with its partition and its position inside it, and write
   that once as a Parquet table in the shared folder, so both later passes
   see the same partition boundaries (they are sampled, hence not
   repeatable) even if an executor is lost. Unlike a reliable checkpoint,
   which counts the rows in one job and recomputes and re-sorts them in a
   second to save them, the write is one job, and the next pass reads one
   column of it. The input is persisted for the length of this step, so the
   sampling pass and the partitioning pass do not both compute it;
3. count the rows of each partition and take a running total over that
   table, whose size is bounded by the partition count, not the data;
4. broadcast those offsets and add them to the positions.

Rows that tie on the whole key can optionally be spread with a random salt,
so a hot key does not end up in one range partition. Use that only where tied
rows are identical in every output column, so their ids are interchangeable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autoledger.operators.staging import written
from autoledger.session import shared_dir

_PID = "__range_part"
_POS = "__range_pos"
_SALT = "__range_salt"


def _sort_col(c: Column | str) -> Column:
    return F.col(c).asc_nulls_last() if isinstance(c, str) else c


def dense_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str = "id",
    num_partitions: int | None = None,
    salt_ties: bool = False,
) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..n in ``order_by`` order (NULLs last for names).

    The result puts ``id_col`` first, followed by the input columns.
    """
    spark = df.sparkSession
    staged = f"{shared_dir(spark)}/dense_ids/{uuid.uuid4().hex}"
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [_sort_col(c) for c in order_by]
    if salt_ties:
        # Written out, so that a task run again after a lost executor finds the same salts.
        df = written(df.withColumn(_SALT, F.rand(17)))
        keys.append(F.col(_SALT).asc())
    source = df.persist(StorageLevel.MEMORY_AND_DISK) if not salt_ties else df
    ranged = source.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    try:
        ranged.select(
            "*",
            pid.alias(_PID),
            (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias(_POS),
        ).write.mode("errorifexists").parquet(staged)
    finally:
        if not salt_ties:
            source.unpersist()
    tagged = spark.read.parquet(staged)
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), _PID)
    out_cols = [c for c in df.columns if c != _SALT]
    return numbered.select(
        (F.col("__offset") + F.col(_POS) + F.lit(1)).cast("long").alias(id_col),
        *[F.col(c) for c in out_cols if c != id_col],
    )
