"""Approximate jobs within their stated error, identity clusters against union-find."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from autoledger import catalog
from compare import duck_with_tables


@pytest.fixture(scope="module", params=["small", "mid", "odd"])
def data_dir(request, small_dir, mid_dir, odd_dir):
    return {"small": small_dir, "mid": mid_dir, "odd": odd_dir}[request.param]


def _brand(auto: str) -> str:
    return auto.split(" ", 1)[0].split(",", 1)[0]


def test_distinct_buyers_within_five_percent(spark, data_dir):
    rows = duck_with_tables(data_dir).sql(
        "SELECT auto, person, phone FROM raw_car_sales WHERE auto IS NOT NULL AND person IS NOT NULL"
    ).fetchall()
    exact = defaultdict(set)
    for auto, person, phone in rows:
        exact[_brand(auto)].add((person, phone))
    got = {r["brand"]: r["buyers"] for r in catalog.approx_distinct_buyers_by_brand(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for brand, buyers in exact.items():
        assert abs(got[brand] - len(buyers)) <= 0.05 * len(buyers), brand


def test_median_rank_within_one_percent(spark, small_dir):
    con = duck_with_tables(small_dir)
    prices = defaultdict(list)
    for brand, price in con.sql(
        "SELECT b.name, s.final_price FROM shop_sales s JOIN shop_cars c ON s.car_id = c.id "
        "JOIN shop_models m ON c.model_id = m.id JOIN shop_brands b ON m.brand_id = b.id"
    ).fetchall():
        prices[brand].append(price)
    got = catalog.approx_price_median_by_brand(spark, small_dir).collect()
    assert {r["brand_name"] for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r["brand_name"]])
        n = len(values)
        assert r["sales"] == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["median_price"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_autos_bounds(spark, data_dir):
    autos = [a for (a,) in duck_with_tables(data_dir).sql(
        "SELECT auto FROM raw_car_sales WHERE auto IS NOT NULL").fetchall()]
    n = len(autos)
    exact = Counter(autos)
    got = {r["auto"]: r["rows"] for r in catalog.approx_top_autos(spark, data_dir).collect()}
    for auto, count in exact.items():
        if count >= 0.01 * n:
            assert auto in got
    for auto, rows in got.items():
        assert exact[auto] >= 0.005 * n
        assert abs(rows - exact[auto]) <= 0.001 * n


def _union_find_clusters(customers):
    parent = {c[0]: c[0] for c in customers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for cid, name, phone in customers:
        keys = []
        if name != "":
            keys.append(("name", name))
        digits = re.sub(r"[^0-9]", "", phone) if phone is not None else ""
        if len(digits) >= 7:
            keys.append(("phone", digits))
        for k in keys:
            if k in first:
                union(first[k], cid)
            else:
                first[k] = cid
    roots = {cid: find(cid) for cid in parent}
    sizes = Counter(roots.values())
    return [(cid, root, sizes[root]) for cid, root in roots.items()]


def test_identity_clusters_match_union_find(spark, data_dir):
    customers = duck_with_tables(data_dir).sql(
        "SELECT id, full_name, phone FROM shop_customers").fetchall()
    expected = {row[0]: row for row in _union_find_clusters(customers)}
    got = {r["id"]: (r["id"], r["cluster_id"], r["cluster_size"])
           for r in catalog.buyer_identity_clusters(spark, data_dir).collect()}
    assert got == expected


def test_surrogate_keys_ignore_partitioning(spark, small_dir):
    base = {r["id"]: r["new_id"] for r in catalog.surrogate_keys(spark, small_dir).collect()}
    assert sorted(base.values()) == list(range(1, len(base) + 1))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r["id"]: r["new_id"] for r in catalog.surrogate_keys(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base
