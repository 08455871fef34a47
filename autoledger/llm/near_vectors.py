"""Near-duplicate vectors by randomised binary codes.

A random rotation turns a vector into signs: its binary code. The cosine of the
code with its own vector is stored as a correction factor; with it, the cosine
of the code with any other vector gives an unbiased estimate of the true one,
and a bound on the estimate's error. Only pairs whose upper bound reaches the
threshold are computed again from the vectors themselves, in double precision.

Vectors are compared if they fall into one bucket of some band of signs. The
number of bands follows from the number of vectors, so that a pair right at the
threshold is missed with a chance of at most ``MISSED``, at every table size.
Large buckets are compared block by block. A block returns a count for each
vector and a link to the smallest vector it is connected to there, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.llm.neighbours import as_matrix, cosines, unit, usable
from autoledger.operators.components import component_labels
from autoledger.operators.staging import written
from autoledger.session import shared_dir
from autoledger.sources.tables import read_table

SIMILAR_FROM = 0.95
#: Chance of missing a pair whose cosine is exactly the threshold; closer pairs are missed less.
MISSED = 1e-3
#: Vectors a bucket should hold, and the most that are compared in one block.
BUCKET, BLOCK = 500, 2_000
#: Signs of a code at least; longer vectors get as many as they have components.
LEAST_SIGNS = 128
#: Width of the error bound in standard deviations of the estimate.
CERTAINTY = 4.5
#: Vectors of a block that meet all others of it in one step, and pairs computed exactly in one step.
ROWS, PAIRS = 200, 50_000


def band_shape(vectors: int, threshold: float) -> tuple[int, int]:
    """Number of bands and signs per band."""
    signs = max(0, math.ceil(math.log2(max(vectors, 1) / BUCKET)))
    agree = (1 - math.acos(threshold) / math.pi) ** signs
    return (1 if agree == 1 else math.ceil(math.log(MISSED) / math.log(1 - agree))), signs


def rotations(dimensions: int, signs: int, seed: int = 11) -> np.ndarray:
    """Columns to multiply vectors with: as many whole random rotations as ``signs`` need, side by side."""
    width = max(LEAST_SIGNS, dimensions)
    rng = np.random.default_rng(seed)
    frames = [np.linalg.qr(rng.normal(size=(width, width)))[0][:dimensions] for _ in range(max(1, -(-signs // width)))]
    return np.concatenate(frames, axis=1).astype(np.float32)


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after linking ``a`` with ``b``: every position's label is the smallest position it is tied to."""
    while True:
        left, right = labels[a], labels[b]
        if (left == right).all():
            return labels
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]


def links_in_block(rows: pa.Table, rotation: np.ndarray, threshold: float) -> pa.Table:
    """``node, linked, tied``: how many vectors each one is linked to here, and the smallest node it is connected to."""
    rows = rows.sort_by("node")
    band, first, second = (rows[c][0].as_py() for c in ("band", "first", "second"))
    own, node, copies = (rows[c].to_numpy() for c in ("own", "node", "copies"))
    vectors, buckets = as_matrix(rows["vector"]), as_matrix(rows["buckets"])
    width = max(LEAST_SIGNS, vectors.shape[1])
    left, right = np.flatnonzero(own == first), np.flatnonzero(own == second)
    turned = unit(vectors[right]) @ rotation[:, :width]
    code = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
    factor = rows["factor"].to_numpy()
    linked, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for start in range(0, len(left), ROWS):
        some = left[start : start + ROWS]
        signs = np.unpackbits(code[some], axis=1, count=width).astype(np.float32) * 2 - 1
        estimate = signs @ turned.T / (math.sqrt(width) * factor[some, None])
        error = CERTAINTY * np.sqrt((1 - factor[some] ** 2) / factor[some] ** 2 / (width - 1))
        a, b = np.nonzero(estimate + error[:, None] >= threshold)
        a, b = some[a], right[b]
        if first == second:
            a, b = a[a < b], b[a < b]
        for at in range(0, len(a), PAIRS):
            x, y = a[at : at + PAIRS], b[at : at + PAIRS]
            # A pair counts in the first band that it shares.
            here = (buckets[x] == buckets[y]).argmax(axis=1) == band
            x, y = x[here], y[here]
            near = cosines(vectors[x], vectors[y]) >= threshold if len(x) else np.zeros(0, bool)
            x, y = x[near], y[near]
            np.add.at(linked, x, copies[y])
            np.add.at(linked, y, copies[x])
            labels = merged(labels, x, y)
    found = np.flatnonzero(linked)
    return pa.table({"node": node[found], "linked": linked[found], "tied": node[labels[found]]})


def linked_vectors(vectors: DataFrame, threshold: float = SIMILAR_FROM, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``key, n_links, component_id, kept``.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``;
    ``component_id`` is the smallest key that such links lead to, and ``kept``
    marks the row that has it. Null, zero and non-finite vectors, and those of
    another length than most, are linked to nothing. Equal vectors are compared
    once and count one by one. A repeated row is a vector of its own. A row
    without a key is linked like any other but has no name to give: its
    component is null only if no member has a key, and then it is kept.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    fit = F.coalesce(usable(F.col("vector")), F.lit(False))
    common = rows.where(fit).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    fit = fit & (F.size("vector") == common["n"])

    distinct = written(rows.where(fit).groupBy("vector").agg(F.min("id").alias("lowest"), F.count("*").alias("copies"))
                       .withColumn("node", F.monotonically_increasing_id()))
    bands, signs = band_shape(distinct.count(), threshold)
    rotation = spark.sparkContext.broadcast(rotations(common["n"], bands * signs))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = max(LEAST_SIGNS, common["n"])
        places = np.int64(1) << np.arange(signs, dtype=np.int64)
        for batch in batches:
            turned = unit(as_matrix(batch["vector"])) @ rotation.value
            positive = turned > 0
            buckets = positive[:, : bands * signs].reshape(len(batch), bands, signs) @ places if signs else np.zeros((len(batch), 1), np.int64)
            code = np.packbits(positive[:, :width], axis=1)
            factor = np.abs(turned[:, :width]).sum(axis=1) / math.sqrt(width)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("node", "copies", "vector")), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(factor.astype(np.float64)),
                 pa.FixedSizeListArray.from_arrays(pa.array(buckets.ravel()), bands).cast(pa.list_(pa.int64()))],
                ["node", "copies", "vector", "code", "factor", "buckets"])

    kind = distinct.schema["vector"].dataType.simpleString()
    coded = written(distinct.select("node", "copies", "vector").mapInArrow(
        encode, f"node long, copies long, vector {kind}, code binary, factor double, buckets array<long>"))
    placed = coded.select("*", F.posexplode("buckets").alias("band", "bucket"))
    large = written(placed.groupBy("band", "bucket").count().where(F.col("count") > BLOCK)
                    .select("band", "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    # A vector of a large bucket meets its own block and every other one there.
    dealt = (
        placed.join(large, ["band", "bucket"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", "bucket", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                "own", "node", "copies", "vector", "code", "factor", "buckets")
    )
    found = written(dealt.groupBy("band", "bucket", "first", "second").applyInArrow(
        lambda block: links_in_block(block, rotation.value, threshold), "node long, linked long, tied long"))

    counts = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    labels = component_labels(found.select(F.col("node").alias("a"), F.col("tied").alias("b")))
    labelled = written(distinct.join(labels, distinct["node"] == labels["id"], "left").join(counts, "node", "left").select(
        "vector", "lowest", F.coalesce("label", "node").alias("label"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")))
    names = written(labelled.groupBy("label").agg(F.min("lowest").alias("component_id")))
    classes = written(labelled.join(names, "label").select("vector", "n_links", "component_id"))
    apart = rows.where(~fit).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return rows.where(fit).join(classes, "vector").select("id", "n_links", "component_id").unionByName(apart).select(
        F.col("id").alias(key), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near copies and component of every embedding."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
