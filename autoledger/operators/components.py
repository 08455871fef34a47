"""Connected components of records linked by pairs or through shared values.

Records that share a value (a name, a phone number) are linked to the smallest
record with that value, never to each other, so a popular value costs one link
per record. Two steps then alternate: every record hands its larger neighbours,
then its smaller ones, to the smallest record it knows. Each component shrinks to a
star around its smallest record, in a number of rounds that grows with the
logarithm of its longest chain. The loop ends when only stars are left.
Each step is written to the shared folder, so the lineage stays short and
the join on a popular record can be split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autoledger.operators.staging import written


def _handed_over(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link each neighbour ``b`` of ``a`` to the smallest of ``a`` and all that ``links`` ties it to."""
    smallest = written(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")))
    moved = neighbours.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return written(moved.unionByName(smallest.select("a", F.col("low").alias("b"))).where("a > b").distinct())


def _settled(links: DataFrame) -> bool:
    """Whether each component is a star: every linked record has one smaller record, which has none itself."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("smaller")).unionByName(
        links.select(F.col("b").alias("id"), F.lit(0).alias("smaller")))
    seen = ends.groupBy("id").agg(F.sum("smaller").alias("smaller"), F.min("smaller").alias("is_low"))
    return seen.where("smaller > 1 or smaller = 1 and is_low = 0").isEmpty()


def component_labels(pairs: DataFrame) -> DataFrame:
    """``id, label`` for every id of the linked pairs ``(a, b)``: the smallest id it is connected to.

    Ids are integers. Pairs may repeat and stand in either order; a NULL or an
    id paired with itself links nothing and gets no row of its own.
    """
    links = written(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _handed_over(both, both.where("b > a"))
        links = _handed_over(links, links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())


def connected_components(records: DataFrame, id_col: str, keys: dict[str, Column]) -> DataFrame:
    """Label each record with the smallest id of its component and the component size.

    ``keys`` maps a key kind to a column expression over ``records``; a NULL
    key value links nothing. Returns ``id_col, cluster_id, cluster_size``.
    """
    ids = records.select(F.col(id_col).alias("id")).distinct()
    valued = reduce(DataFrame.unionByName, [
        records.select(F.col(id_col).alias("a"), F.concat(F.lit(kind + ":"), value).alias("value")) for kind, value in keys.items()
    ]).where("value is not null")
    first = written(valued.groupBy("value").agg(F.min("a").alias("b")))
    labels = ids.join(component_labels(valued.join(first, "value").select("a", "b")), "id", "left").select(
        "id", F.coalesce("label", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("id").alias(id_col), F.col("label").alias("cluster_id"), "cluster_size")
