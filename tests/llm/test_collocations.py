"""Collocations against plain counts of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

from autoledger.llm import collocations

TABLE = "doc_id long, text string, lang string, phrase string"


def plain_counts(rows) -> tuple[collections.Counter, collections.Counter]:
    counts, words_of = collections.Counter(), collections.Counter()
    for _, text, lang, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i : i + size])] += 1
    return counts, words_of


def plain_collocations(rows, often: int, most: int) -> set[tuple]:
    counts, words_of = plain_counts(rows)
    frequent = {p: a for p, a in counts.items() if a >= often and len(p[1]) > 1}
    out = set()
    for lang in words_of:
        found = []
        for (own, words), a in frequent.items():
            if own != lang:
                continue
            inside = any(o == lang and b >= a and len(w) > len(words) and any(w[i : i + len(words)] == words for i in range(len(w))) for (o, w), b in frequent.items())
            if not inside:
                cuts = [(counts[lang, words[:k]], counts[lang, words[k:]], k) for k in range(1, len(words))]
                score, _, left, right = min((1000 * a * words_of[lang] // (lo * r), k, lo, r) for lo, r, k in cuts)
                found.append((-score, -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return out


def rows_of(count: int) -> list[tuple]:
    rng, vocabulary = random.Random(5), ["New", "york", "City", "of", "the", "é", "a", "A", "x" * 70, "x" * 69 + "y"]
    fixed = ["new York city hall is", "of the \t the of", "rock and\tROLL", "one, two"]
    rows = [(0, None, "aa", None), (1, "", None, None), (None, "rock and roll of the", "aa", "own"), (None, "of the", None, None), (2, " ,.\n", "bb", None)]
    for i in range(count):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=rng.randint(0, 7))) for _ in range(rng.randint(1, 12))]
        rows.append((i // 2, rng.choice([" ", ". ", "\n", "\t"]).join(parts), rng.choice(["aa", "bb", None]), None))
    return rows


def test_collocations_match_plain_counts_with_repeated_and_null_keys(spark):
    rows = rows_of(600)
    got = collocations.collocations(spark.createDataFrame(rows, TABLE).repartition(5), most=40, often=12).collect()
    assert len(got) > 80
    assert {tuple(r) for r in got} == plain_collocations(rows, 12, 40)


def test_phrases_that_share_a_fingerprint_are_told_apart(spark):
    rows = rows_of(60)
    found = collocations.frequent_phrases(spark.createDataFrame(rows, TABLE), often=3, fingerprint_bits=3).collect()
    counts, words_of = plain_counts(rows)
    expected = {(lang, " ".join(w), len(w), a) for (lang, w), a in counts.items() if a >= 3} | {(lang, "", 0, n) for lang, n in words_of.items() if n}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_rare_pairs_of_frequent_words_are_held_back(spark):
    rng, words = random.Random(8), [f"w{i}" for i in range(200)]
    rows = [(i, i % 2, " ".join([*rng.choices(words, k=60), "often", "seen"])) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc long, language long, text string")
    pairs = collections.Counter((lang, *p) for _, lang, text in rows for p in zip(text.split(), text.split()[1:]))
    rough = collocations.rough_counts(texts, 2, 64).where("count >= 50")
    counted = collocations.phrase_counts(texts, (0, 1, 2), collocations.bitmap(rough), 2, 64).where("size = 2")
    assert len(pairs) > 10_000
    assert sorted(r["count"] for r in counted.collect()) == sorted(n for n in pairs.values() if n >= 50) == [200, 200]


def test_no_texts_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], TABLE)).isEmpty()
