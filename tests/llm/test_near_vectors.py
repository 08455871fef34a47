"""Linked vectors against all pairs computed directly. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from autoledger.llm import near_vectors

TABLE = "vec_id long, embedding array<float>, component_id string"


def brute_force(vectors: np.ndarray, ids: np.ndarray) -> dict[int, tuple[int, int]]:
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= near_vectors.SIMILAR_FROM
    low = ids.copy()
    while True:
        lower = np.where(links, low[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == low).all():
            return {int(i): (int(n), int(c)) for i, n, c in zip(ids, links.sum(axis=1) - 1, low, strict=True)}
        low = lower


def found(rows) -> dict[int, tuple[int, int]]:
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows}


def test_links_match_all_pairs_with_a_crowded_bucket_and_equal_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(3_000, 32))
    crowd = base[0] + 0.22 * rng.normal(size=(2_500, 32))
    chains = base[1:400] + 0.28 * rng.normal(size=(399, 32))
    vectors = np.concatenate([base, crowd, chains, np.repeat(base[5:6], 700, axis=0)]).astype(np.float32)
    ids = rng.permutation(len(vectors)).astype(np.int64)
    table = spark.createDataFrame([(int(i), v.tolist(), "own") for i, v in zip(ids, vectors, strict=True)], TABLE)
    got = near_vectors.linked_vectors(table).collect()
    expected = brute_force(vectors, ids)
    assert len(got) == len(expected)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    # No link is invented; of those at or above the threshold under one in a thousand may be missed.
    mine = found(got)
    assert all(mine[i][0] <= expected[i][0] for i in mine)
    assert sum(n for n, _ in mine.values()) >= 0.999 * sum(n for n, _ in expected.values())
    assert np.mean([mine[i][1] == expected[i][1] for i in mine]) >= 0.999


def test_unusable_vectors_and_odd_rows_are_linked_to_nothing(spark):
    nan, endless = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], None), (2, [2.0, 0.0], None), (3, None, None), (4, [0.0, 0.0], None), (5, [nan, 1.0], None), (6, [None, 1.0], None),
            (7, [endless, 1.0], None), (8, [1.0], None), (9, [], None), (10, [0.0, 1.0], None), (10, [0.0, 1.0], None), (None, [1.0, 0.01], None)]
    got = near_vectors.linked_vectors(spark.createDataFrame(rows, TABLE)).collect()
    assert len(got) == len(rows)
    linked = {(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in got}
    assert linked == {(1, 2, 1, True), (2, 2, 1, False), (None, 2, 1, False), (10, 1, 10, True)} | {(i, 0, i, True) for i in range(3, 10)}
    assert near_vectors.linked_vectors(spark.createDataFrame([], TABLE)).isEmpty()


def test_estimates_are_unbiased_and_bounds_hold():
    rng = np.random.default_rng(9)
    a = rng.normal(size=(400, 48))
    b = a + rng.normal(size=(400, 48)) * rng.uniform(0, 2, (400, 1))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    true, errors, outside = (a * b).sum(axis=1), [], 0
    for seed in range(40):
        rotation = near_vectors.rotations(48, 1, seed)
        width = rotation.shape[1]
        code = np.sign(a @ rotation) / np.sqrt(width)
        factor = (code * (a @ rotation)).sum(axis=1)
        estimate = (code * (b @ rotation)).sum(axis=1) / factor
        outside += (np.abs(estimate - true) > near_vectors.CERTAINTY * np.sqrt((1 - factor**2) / factor**2 / (width - 1))).sum()
        errors.append(estimate - true)
    assert np.abs(np.mean(errors, axis=0)).max() < 0.06
    assert outside <= 2
