"""Neighbour search against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from autoledger.llm import neighbours


def test_neighbours_match_brute_force_with_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(30, 16))
    vectors = (centers[rng.integers(0, 30, 3_000)] + 0.5 * rng.normal(size=(3_000, 16))).astype(np.float32)
    vectors[1_000:2_000] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5_000, None), (5_050, [0.0] * 16), (5_100, [float("nan")] * 16), (5_150, [None] * 16), (5_200, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    scaled = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert set(got) == set(range(0, 3_000, 50))
    hits = 0
    for query, found in got.items():
        scores = scaled @ scaled[query]
        scores[query] = -2
        best = np.lexsort([np.arange(3_000), -scores.round(12)])[:5]
        hits += len({i for i, _ in found} & set(best.tolist()))
        assert len(found) == 5 and all(abs(scores[i] - s) < 1e-12 for i, s in found)
    assert hits / (5 * len(got)) >= 0.9


def test_few_vectors_give_all_there_are(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 1), (2, 2)]
    assert neighbours.nearest(table.where("false"), F.col("vec_id") == 0).isEmpty()
