"""Approximate nearest neighbours by cosine, over balanced posting lists.

Centroids come from a balanced clustering of a bounded sample. A vector goes
to the list of its nearest centroid and, near a boundary, also to those of
other close centroids. Centroids are found through a small in-memory graph. A
query reads the lists whose centroids are not much farther than the nearest
one. Equal vectors are indexed once, lists are searched in blocks of bounded
size, and scores are exact cosines of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from autoledger.llm import sampling
from autoledger.session import shared_dir
from autoledger.sources.tables import read_table

#: Distinct vectors the centroids are fitted on; more are sampled down to about this many.
SAMPLE = 50_000
#: Vectors a list should hold, and sampled vectors each centroid needs at least.
LIST_SIZE, SAMPLED_PER_LIST = 500, 12
#: A vector joins up to this many lists whose centroids are at most this much farther than its nearest.
COPIES, COPY_RATIO = 4, 1.15
#: A query reads at least and at most so many lists, those in between if within the ratio.
LEAST_LISTS, MOST_LISTS, READ_RATIO = 12, 48, 1.25
#: Vectors and queries compared in one step.
BLOCK, QUERY_BLOCK = 4_000, 2_000
LINKS, ENTRIES = 16, 8


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def balanced_centroids(points: np.ndarray, lists: int, seed: int = 7) -> np.ndarray:
    """Split the largest cluster in two until there are ``lists``; no part gets under 30 % of its parent."""
    rng = np.random.default_rng(seed)
    clusters = [np.arange(len(points))]
    while len(clusters) < lists:
        largest = max(range(len(clusters)), key=lambda i: len(clusters[i]))
        members = clusters.pop(largest)
        own = points[members]
        ends = own[rng.choice(len(own), 2, replace=False)]
        for _ in range(8):
            side = own @ (ends[1] - ends[0])
            low, high = np.quantile(side, [0.3, 0.7])
            cut = np.clip((ends[1] @ ends[1] - ends[0] @ ends[0]) / 2, low, high)
            right = side > cut
            if not 0 < right.sum() < len(own):
                right = np.arange(len(own)) % 2 == 0
            ends = np.stack([own[~right].mean(axis=0), own[right].mean(axis=0)])
        clusters += [members[~right], members[right]]
    means = np.stack([points[c].mean(axis=0) for c in clusters])
    return (means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)).astype(np.float32)


@dataclass(frozen=True)
class Graph:
    """Centroids, each linked to its nearest ones and to a few far ones."""

    centroids: np.ndarray
    links: np.ndarray

    @staticmethod
    def over(centroids: np.ndarray, seed: int = 7) -> Graph:
        count = len(centroids)
        near = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, 1 : LINKS + 1]
        far = np.random.default_rng(seed).integers(0, count, (count, 4))
        return Graph(centroids, np.concatenate([near, far], axis=1))

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` close centroids per vector, nearest first, and their distances (infinite where none).

        Each step follows the links of every vector's best centroid not yet followed.
        """
        count, width = len(self.centroids), min(width, len(self.centroids))
        rows = np.arange(len(vectors))
        entries = np.linspace(0, count - 1, max(width, min(ENTRIES, count))).astype(int)
        best, seen = np.tile(entries, (len(vectors), 1)), np.zeros((len(vectors), count), bool)
        near = vectors @ self.centroids[entries].T
        near[:, np.flatnonzero(np.diff(entries, prepend=-1) == 0)] = -np.inf
        seen[:, entries] = True
        followed = np.isneginf(near)
        while True:
            open_near = np.where(followed, -np.inf, near)
            pick = open_near.argmax(axis=1)
            active = rows[open_near[rows, pick] > -np.inf]
            if not len(active):
                break
            followed[active, pick[active]] = True
            there = self.links[best[active, pick[active]]]
            close = np.einsum("qd,qld->ql", vectors[active], self.centroids[there])
            close[seen[active[:, None], there]] = -np.inf
            order = np.argsort(there, axis=1, kind="stable")
            again = np.zeros_like(there, bool)
            np.put_along_axis(again, order[:, 1:], np.diff(np.take_along_axis(there, order, 1), axis=1) == 0, 1)
            close[again] = -np.inf
            seen[active[:, None], there] = True
            all_near = np.concatenate([near[active], close], axis=1)
            keep = np.argsort(-all_near, axis=1, kind="stable")[:, : near.shape[1]]
            near[active] = np.take_along_axis(all_near, keep, 1)
            best[active] = np.take_along_axis(np.concatenate([best[active], there], axis=1), keep, 1)
            followed[active] = np.take_along_axis(np.concatenate([followed[active], np.isneginf(close)], axis=1), keep, 1)
        order = np.argsort(-near, axis=1, kind="stable")[:, :width]
        near = np.take_along_axis(near, order, 1)
        return np.take_along_axis(best, order, 1), np.sqrt(np.maximum(2 - 2 * near.astype(np.float64), 0))

    def lists_to_join(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The nearest centroid and close others, unless one already joined is closer to them than the vector is."""
        found, distance = self.nearest(vectors, COPIES * 4)
        joined = []
        for ids, far in zip(found, distance, strict=True):
            chosen = [ids[0]]
            for i, d in zip(ids[1:], far[1:], strict=True):
                if d > COPY_RATIO * far[0] or len(chosen) == COPIES:
                    break
                if np.sqrt(np.maximum(2 - 2 * self.centroids[chosen] @ self.centroids[i], 0)).min() > d:
                    chosen.append(i)
            joined.append(np.array(chosen, np.int32))
        return joined

    def lists_to_read(self, vectors: np.ndarray) -> list[np.ndarray]:
        found, distance = self.nearest(vectors, MOST_LISTS)
        near = (distance <= READ_RATIO * distance[:, :1]) | (np.arange(found.shape[1]) < LEAST_LISTS)
        return [ids[n].astype(np.int32) for ids, n in zip(found, near & np.isfinite(distance), strict=True)]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row pair in double precision; rows are scaled first, so squares stay finite."""
    a, b = (x / np.abs(x).max(axis=1, keepdims=True) for x in (a.astype(np.float64), b.astype(np.float64)))
    return np.einsum("ij,ij->i", a, b) / (np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b)))


def best_in_block(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """The ``k`` entries nearest to each query, ties to the smaller id."""
    names = ["query", "entry", "score"]
    if not len(queries) or not len(entries):
        return pa.Table.from_arrays([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
    q, e = as_matrix(queries["vector"]), as_matrix(entries["vector"])
    ids = entries["id"].to_numpy()
    found = []
    for first in range(0, len(q), 200):
        near = unit(q[first : first + 200]) @ unit(e).T
        edge = np.partition(near, -min(k, near.shape[1]), axis=1)[:, -min(k, near.shape[1])]
        row, column = np.nonzero(near >= edge[:, None] - 1e-5)
        exact = cosines(q[first + row], e[column])
        order = np.lexsort([ids[column], -exact, row])
        row, column, exact = row[order], column[order], exact[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        keep = rank < k
        found.append((first + row[keep], column[keep], exact[keep]))
    row, column, exact = map(np.concatenate, zip(*found, strict=True))
    return pa.Table.from_arrays([pa.array(queries["id"].to_numpy()[row]), pa.array(ids[column]), pa.array(exact)], names)


def usable(vector: Column) -> Column:
    """Finite components only, and not all zero."""
    return (F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
            & F.exists(vector, lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``k`` nearest other rows of each query row: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on the key column. Null, zero and non-finite
    vectors, rows without a key and vectors of another length than most take
    no part. Ties go to the smaller key; rows that repeat a key and vector count once.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(usable(F.col("vector")), F.lit(False)))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (common["n"] if common else 0))

    # Only the k + 1 smallest ids of equal vectors can be among the k nearest of anything.
    smallest = Window.partitionBy("vector").orderBy("id")
    classes = (rows.select("id", "vector").withColumn("place", F.dense_rank().over(smallest)).where(F.col("place") <= k + 1)
               .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("members"))
               .select(F.get("members", F.lit(0)).alias("id"), "vector", "members").checkpoint())
    asked = rows.where("asks").select(F.col("id").alias("query_id"), "vector").distinct()
    asked = asked.join(classes.select("id", "vector"), "vector").select("query_id", "id", "vector").checkpoint()

    total = classes.count()
    sample = sampling.about(classes.select("id", "vector"), "id", SAMPLE).orderBy("id").toArrow()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = max(1, min(total // LIST_SIZE, len(sample) // SAMPLED_PER_LIST))
    graph = spark.sparkContext.broadcast(Graph.over(balanced_centroids(unit(as_matrix(sample["vector"])), lists)))

    def placed(df: DataFrame, choose: str) -> DataFrame:
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, len(batch), 1_000):
                    some = batch.slice(first, 1_000)
                    chosen = getattr(graph.value, choose)(unit(as_matrix(some["vector"])))
                    take = pa.array(np.repeat(np.arange(len(some)), [len(c) for c in chosen]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(chosen)), some["id"].take(take), some["vector"].take(take)], ["list", "id", "vector"])

        kind = df.schema["vector"].dataType.simpleString()
        return df.select("id", "vector").mapInArrow(place, f"list int, id long, vector {kind}").checkpoint()

    entries, queries = placed(classes, "lists_to_join"), placed(asked.dropDuplicates(["id"]), "lists_to_read")
    # One row per list, and the number of lists is bounded by the sample.
    blocks = (entries.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
              .join(queries.groupBy("list").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks")), "list"))
    blocks = F.broadcast(blocks)

    def dealt(df: DataFrame, own: str, other: str, own_name: str, other_name: str) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        return df.join(blocks, "list").select(
            "list", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own_name),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other_name), "id", "vector")

    part = ["list", "block", "query_block"]
    found = (
        dealt(queries, "query_blocks", "blocks", "query_block", "block").groupBy(*part)
        .cogroup(dealt(entries, "blocks", "query_blocks", "block", "query_block").groupBy(*part))
        .applyInArrow(lambda q, e: best_in_block(q, e, k + 1), "query long, entry long, score double")
        .groupBy("query", "entry").agg(F.max("score").alias("score"))
    )
    first = Window.partitionBy("query").orderBy(F.desc("score"), "entry")
    found = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    members = classes.select(F.col("id").alias("entry"), "members")
    answers = (found.join(members, "entry").join(asked.select("query_id", F.col("id").alias("query")), "query")
               .select("query_id", "score", F.explode("members").alias("vec_id")).where("vec_id <> query_id"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
