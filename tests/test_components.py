"""Components of long chains, popular values and random pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from autoledger.operators.components import component_labels, connected_components


def test_a_chain_of_300_records_is_one_cluster(spark):
    order = random.Random(3).sample(range(300), 300)
    chain = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:], strict=False)], "a long, b long")
    labels = component_labels(chain).collect()
    assert len(labels) == 300 and {r["label"] for r in labels} == {0}


def test_random_pairs_match_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    got = {r["id"]: r["label"] for r in component_labels(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {x: find(x) for x in linked}


def test_records_cluster_through_shared_values_and_null_links_nothing(spark):
    rows = [(1, "Ann", "1"), (2, "Ann", None), (3, "Bo", "1"), (4, None, None), (5, "Cy", None), (6, None, None)]
    records = spark.createDataFrame(rows, "id long, name string, phone string")
    got = connected_components(records, "id", {"name": F.col("name"), "phone": F.col("phone")}).collect()
    assert {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in got} == {
        1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_no_pairs_give_no_labels(spark):
    assert component_labels(spark.createDataFrame([], "a long, b long")).isEmpty()
