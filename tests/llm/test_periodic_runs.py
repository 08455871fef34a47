"""Runs of words against a plain search over all starts and periods. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa

from autoledger.llm import periodic_runs


def plain_runs(words: list[str], least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period and ends on both sides, with its smallest period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= 2 * period:
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items() if e - s >= max(least_words, least_repeats * p)), key=lambda r: (r[0], r[2]))


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_match_a_plain_search_on_short_alphabets():
    rng = random.Random(7)
    texts = [None, "", " \n", "a", "b " * 40, "ab " * 3_000 + "c"]
    for _ in range(1_500):
        words = rng.choices(["a", "b", "cé"][: rng.randint(1, 3)], k=rng.randint(1, 24))
        at, period = rng.randrange(len(words)), rng.randint(1, 5)
        words += (words[at : at + period] * rng.randint(1, 6))[: rng.randint(1, 30)]
        texts.append(rng.choice([" ", "\t ", "\n"]).join(words))
    for least_words, least_repeats in ((periodic_runs.LEAST_WORDS, periodic_runs.LEAST_REPEATS), (2, 2)):
        got = periodic_runs.collapse(pa.array(texts), least_words, least_repeats).to_pylist()
        for text, row in zip(texts, got, strict=True):
            words = (text or "").split()
            expected = plain_runs(words, least_words, least_repeats)
            assert [(r["start"], r["length"], r["period"]) for r in row["runs"]] == expected, text
            assert row["collapsed"] == plain_collapse(words, expected), text


def test_digests_state_the_longest_run_and_keep_every_row(spark):
    twice = "x y x y x y x y then z z z z z z z z"
    rows = [(1, twice, "own"), (1, twice, "own"), (2, None, None), (3, "no repeats here", None), (None, "word " * 30_000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r["doc_id"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]): r for r in periodic_runs.run_digests(table).collect()}
    assert set(got) == {(1, 2, 0, 8, 2, 4000), (2, 0, None, None, None, None), (3, 0, None, None, None, None), (None, 1, 0, 30_000, 1, 30_000_000)}
    row = got[(1, 2, 0, 8, 2, 4000)]
    assert row["runs_sha256"] == hashlib.sha256(b"0,8,2\n9,8,1\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"x y then z").hexdigest()
    assert got[(2, 0, None, None, None, None)]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.run_digests(table.where("false")).isEmpty()
