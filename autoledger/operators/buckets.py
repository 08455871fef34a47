"""Tables stored in buckets of a key, so joins and totals by that key need no shuffle.

One task reads a whole bucket, so no key may hold many rows of it. Keys with
more than an even bucket's rows are therefore stored apart, unbucketed. There
are fewer of them than buckets, so what joins with them can be broadcast.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.operators.staging import written


@dataclass(frozen=True)
class Bucketed:
    """A table split by how frequent its keys are."""

    #: Rows of all other keys, in buckets.
    rows: DataFrame
    #: Rows of frequent keys and those without a key, in no order.
    apart: DataFrame
    #: The frequent keys, fewer than there are buckets.
    frequent: DataFrame


def write_buckets(df: DataFrame, key: str, path: str, buckets: int) -> DataFrame:
    """``df`` as a table of one file per bucket, for keys that do not repeat much.

    The session's catalog records the buckets, under a new name; two tables
    with equally many buckets are joined on their keys bucket by bucket.
    """
    name = f"by_{key}_{uuid.uuid4().hex}"
    parts = df.repartition(buckets, key).write.mode("errorifexists").format("parquet")
    parts.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def store_bucketed(df: DataFrame, key: str, folder: str, buckets: int) -> Bucketed:
    """Store ``df`` in buckets of ``key`` below the new folder ``folder``, frequent keys apart."""
    even = df.count() / buckets
    frequent = written(df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > even).select(key))
    apart = df.join(F.broadcast(frequent), key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    apart.write.mode("errorifexists").parquet(f"{folder}/apart")
    rest = df.where(F.col(key).isNotNull()).join(F.broadcast(frequent), key, "left_anti")
    return Bucketed(write_buckets(rest, key, f"{folder}/buckets", buckets), df.sparkSession.read.parquet(f"{folder}/apart"), frequent)
