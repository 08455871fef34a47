"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from autoledger.session import shared_dir


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Like a checkpoint it cuts the lineage and outlives lost executors. It also
    gives the planner the table's true size, where a checkpoint keeps the
    estimate of the plan behind it; in loops that join their own results those
    estimates would multiply without bound.
    """
    path = f"{shared_dir(df.sparkSession)}/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there; any other trouble with its file system raises."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))
