"""Text operators against plain statements of what they compute. All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import textwrap
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from autoledger.llm import byte_pairs, chat, language, licences, mixing, near_duplicates, page_text, quality_model, quality_rules

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENT = "doc_id long, text string, lang string, source string, score string"


def prose(rng, syllables, count):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count))


@pytest.fixture(scope="module")
def odd_texts(spark):
    rows = [(1, None, None, None, "kept"), (2, "", "xx", "a", None), (3, " \n\t", "xx", "a", None), (4, "one two", "xx", None, None),
            (4, "one two", "xx", None, None), (5, "word " * 50_000, None, "a", None), (None, "no key here at all", "xx", "a", None)]
    return spark.createDataFrame(rows, DOCUMENT)


# Token ids

@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_token_ids_match_tiktoken_on_awkward_strings(ranks):
    words = byte_pairs.vocabulary(ranks)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    rng, parts = random.Random(1), ["'", *"strevlmdaS5!", " ", "  ", "\n", "\t", "é", " ", "　", "漢", "😀", "²", "\x00", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(5_000)] + [None, "", "ab" * 3_000, " " * 900 + "x"]
    ids, ends = byte_pairs.encode(pa.array(texts), words)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [library.encode_ordinary(t or "") for t in texts]


def test_token_ids_decode_to_the_text(spark, ranks, odd_texts):
    encoded = byte_pairs.with_token_ids(odd_texts, ranks).withColumn("ids", F.col("tokens.ids"))
    back = encoded.withColumn("back", byte_pairs.decoded_bytes(spark, ranks, F.col("ids"))).collect()
    assert len(back) == 7
    assert all(bytes(r["back"]).decode() == (r["text"] or "") for r in back)
    assert all((r["tokens"]["ends"] or [0])[-1] == len((r["text"] or "").encode()) for r in back)


def test_digests_and_checked_ids_match_tiktoken(spark, ranks, odd_texts):
    words = byte_pairs.vocabulary(ranks)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    ids = {t: library.encode_ordinary(t or "") for t in {r["text"] for r in odd_texts.collect()}}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    rows = byte_pairs.token_digests(spark, odd_texts).collect()
    assert len(rows) == 7
    assert all((r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) ==
               (len(ids[r["text"]]), digest(" ".join(map(str, ids[r["text"]])).encode()), digest((r["text"] or "").encode())) for r in rows)
    checked = byte_pairs.checked_ids(odd_texts.withColumnRenamed("score", "ids"), ranks)
    assert checked.columns == ["doc_id", "lang", "source", "ids", "n_tokens", "decodes"]
    assert sorted(r["ids"] for r in checked.collect()) == sorted(ids[r["text"]] for r in rows)
    assert checked.where("not decodes or n_tokens <> size(ids)").isEmpty()
    assert byte_pairs.checked_ids(odd_texts.where("false"), ranks).isEmpty() and byte_pairs.token_digests(spark, odd_texts.where("false")).isEmpty()


def test_a_full_cache_starts_anew_and_changes_no_ids(ranks, monkeypatch):
    words, rng = byte_pairs.vocabulary(ranks), random.Random(9)
    texts = pa.array([prose(rng, ["ka", "lo", "mi", "schung"], 40_000) for _ in range(8)])
    before = byte_pairs.encode(texts, words)
    monkeypatch.setattr(byte_pairs, "CACHED_BYTES", 10_000)
    after = byte_pairs.encode(texts, words)
    assert all((a == b).all() for a, b in zip(before, after, strict=True))


# Learned models

def test_languages_are_told_apart_and_texts_without_letters_are_undetermined(spark, odd_texts):
    rng = random.Random(2)
    kinds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "en", "ung"]}
    rows = [(i, prose(rng, kinds[lang], 30), lang, None, None) for i, lang in enumerate(["aa", "bb"] * 100)]
    texts = spark.createDataFrame(rows, DOCUMENT)
    model = language.fit(texts.where("doc_id < 100"))
    found = language.with_language(texts.where("doc_id >= 100"), model).collect()
    assert all(r["language"]["lang"] == r["lang"] for r in found)
    odd = language.with_language(odd_texts, model).where("doc_id <= 3").collect()
    assert {(r["language"]["lang"], r["language"]["score"]) for r in odd} == {("und", 0.0)}
    untaught = language.with_language(texts, language.fit(texts.where("false"))).select("language.lang").distinct().collect()
    assert [r["lang"] for r in untaught] == ["und"]


def test_quality_is_learned_and_every_row_is_scored(spark, odd_texts):
    rng = random.Random(3)
    rows = [(i, prose(rng, ["ka", "lo", "mi"], 40) if i % 4 else "BUY!! " + prose(rng, ["KA", "LO"], 20) + " NOW!!", None, None, None)
            for i in range(400)]
    texts = spark.createDataFrame(rows, DOCUMENT)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(0, 1), (None, 1)], "doc_id long, quality int")
    model = quality_model.fit(texts, labels)
    held_out = quality_model.with_score(texts.where("doc_id >= 300"), model).collect()
    assert np.mean([(r["score"] >= 0.3) == (r["doc_id"] % 4 > 0) for r in held_out]) > 0.95
    scored = quality_model.with_score(odd_texts, model).collect()
    assert len(scored) == 7 and all(0 <= r["score"] <= 1 for r in scored)
    assert quality_model.fit(texts, labels.where("false")).bias == 0


def test_rare_poor_texts_score_low_though_few_are_labelled(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, ["ka", "lo", "mi"], 40) if i % 10 else prose(rng, ["ka", "lo", "mi"], 20) + " ka## lo## mi##" * 4, None, None, None)
            for i in range(600)]
    texts = spark.createDataFrame(rows, DOCUMENT)
    model = quality_model.fit(texts, spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(300)], "doc_id long, quality int"))
    unseen = quality_model.with_score(texts.where("doc_id >= 300"), model).collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 10 > 0) for r in unseen)


def test_scores_of_unseen_texts_are_placed_by_their_labels():
    labels = np.repeat([0.0, 1.0], [20, 180])
    slope, shift = quality_model.placement(np.where(labels == 1, 2.0, 1.5), labels)
    assert slope * 1.5 + shift < -2 and slope * 2.0 + shift > 2
    assert quality_model.placement(np.where(labels == 1, 1.0, 2.0), labels) == (1.0, 0.0)


# Quality rules

def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, covered = collections.Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered |= set(range(i, i + 5))
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_rule_measures_match_a_plain_count(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a b c d e a b c d e", "x " * 300, "é é | <b>\n" * 4]
    texts += ["".join(rng.choice(["a", "b", "c", " ", " ", "\n", "#", "\x0b"]) for _ in range(rng.randint(0, 200))) for _ in range(300)]
    rows = quality_rules.judged(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_measures(texts[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_votes_keep_prose_and_drop_symbol_noise(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, ["ka", "lo", "mi", "ne"], 80).replace(" ", " " if i % 10 else "*** ")) for i in range(300)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(kept[i] == bool(i % 10) for i in kept)


def test_a_bad_vote_counts_by_what_other_rules_say_of_such_texts(spark):
    rng = random.Random(6)
    words = ["ka", "lo", "mitu", "nebora", "sulinave"]

    def text(i):
        if i % 10 == 0:  # noise that several rules see
            return prose(rng, words, 80).replace(" ", "$$ ")
        return prose(rng, words, 15 if i % 10 == 1 else 80)  # short, but otherwise sound

    rows = quality_rules.judged(spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")).collect()
    one_bad = [r for r in rows if sum(r[c] == -1 for c in r.asDict() if c.startswith("vote_")) == 1]
    assert one_bad and all(r["kept"] for r in one_bad if r["doc_id"] % 10 == 1)
    assert not any(r["kept"] for r in rows if r["doc_id"] % 10 == 0)


def test_no_texts_give_no_verdicts(spark):
    assert quality_rules.judged(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# Chat

def test_conversations_read_back_as_they_were(spark):
    tricky = ["<|end|>", "<\\|end|>", "\\", "\\\\<|text|>x", "<", "|turn|>", None, "", "a\nb <|turn|>assistant<|text|>"]
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "<|end|>"]), rng.choice(tricky)) for c in range(30) for t in range(8)]
    shaped = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in shaped.withColumn("turns", chat.read_back(F.col("segments"))).collect():
        want = [(role, text or "") for c, _, role, text in rows if c == r["conv_id"]]
        assert [(t["role"], t["text"]) for t in r["turns"]] == want
        assert len([s for s in r["segments"] if s["loss"]]) == sum(role == "assistant" for role, _ in want)


# Web pages

def test_main_text_leaves_out_the_frame_of_the_page(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><div class="page has-sidebar"><p>Welcome to the site
    <div id="post-%d"><h1>Title %d</h1><p>One &amp; <b>%d</b><br> three<p>Four %d<script>var a="</p>"</script></div></div>
    <aside>Side</aside><div class="comments"><article class="comment">Nice!</article></div><form>Mail</form><footer>End</footer></body></html>"""
    rows = [(i, "http://a.example/%d" % i, page % (i, i, i, i)) for i in range(12)] + [(90, None, None), (91, "no url", ""), (92, "http://b.example/", "plain text < here")]
    texts = {r["page_id"]: r["text"] for r in page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "Title 3\nOne & 3 three\nFour 3"
    assert (texts[90], texts[91], texts[92]) == ("", "", "plain text < here")


def test_broken_pages_take_no_longer_and_lose_no_items():
    started = time.monotonic()
    items = "".join(f"<li>item {i}" for i in range(3_000))
    assert page_text.main_text(f'<ul><li class="share">Share{items}</ul><p>End', None, set()).split("\n") == [f"item {i}" for i in range(3_000)] + ["End"]
    table = "<table><tr><td class='ads'>Ad<td>One<tr><td>Two<table><tr><td>Inner</table>Rest</table>"
    assert page_text.main_text(table, None, set()) == "One\nTwo\nInner\nRest"
    cut = "<p>Text</p><b " + " ".join(f'a{i}="x"' for i in range(400))
    assert page_text.main_text(cut, None, set()) == page_text.main_text(cut + ' c="', None, set()) == "Text"
    assert page_text.main_text("<p>Text</p>" + "<b " * 60_000, None, set()) == "Text"
    assert page_text.main_text('<a title=5">Five</a> <a href="x>y">six</a>', None, set()) == "Five six"
    assert time.monotonic() - started < 4


def test_deeply_nested_pages_take_linear_time():
    page = "<div>x" * 30_000 + "</b></p></i>" * 30_000
    started = time.monotonic()
    assert page_text.main_text(page, None, set()) == "\n".join("x" * 30_000)
    assert time.monotonic() - started < 3


@pytest.mark.parametrize("count", [3, 12])
def test_templates_alone_tell_the_frame_where_no_name_does(spark, count):
    page = "<body><div>Home</div><div>Offers</div><div><div>Title {0}</div><div>{1}</div></div><div>All rights reserved</div></body>"
    texts = [" ".join(f"word{i}x{k}" for k in range(40)) for i in range(count)]
    rows = [(i, "http://plain.example/", page.format(i, text)) for i, text in enumerate(texts)]
    found = page_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Title {i}\n{text}" for i, text in enumerate(texts)}
    assert page_text.main_text(rows[0][2], None, set()).startswith("Home\nOffers\nTitle 0")


def test_copies_of_a_page_are_no_template_and_other_columns_stay(spark):
    page = "<p>One story</p><p>told in full</p>"
    rows = [(i, "http://copies.example/", page, "a", "b") for i in range(9)]
    found = page_text.with_main_text(spark.createDataFrame(rows, "`page.id` long, url string, html string, _site string, _template string"))
    assert found.columns == ["page.id", "url", "html", "_site", "_template", "text"]
    assert {tuple(r)[3:] for r in found.collect()} == {("a", "b", "One story\ntold in full")}
    assert page_text.with_main_text(found.limit(0)).count() == 0


def test_main_text_keeps_what_stands_beside_a_long_element(spark):
    body = "word " * 200 + "%d"
    layouts = {"div": "<body><h1>Title %d</h1><div><p>" + body + "</p></div><p>Footnote %d</p></body>",
               "article": "<body><article><h1>Title %d</h1><p>" + body + "</p><p>Footnote %d</p></article><div>Latest %d</div></body>",
               "outside": "<body><h1>Title %d</h1><article><p>" + body + "</p><p>Footnote %d</p></article></body>",
               "fragment": "<h1>Title %d</h1><div>" + body + "</div><p>Footnote %d</p>"}
    rows = [(f"{name} {i}", f"http://{name}{pages}.example/{i}", layout.replace("%d", str(i)))
            for name, layout in layouts.items() for pages in (1, 12) for i in range(pages * 10, pages * 11)]
    for r in page_text.with_main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect():
        i = r["page_id"].split()[1]
        assert r["text"] == f"Title {i}\n{body % int(i)}\nFootnote {i}", r["page_id"]


# Near duplicates

def test_classes_match_all_pairs_of_texts_around_one_passage(spark):
    rng = random.Random(12)
    passage, rows = prose(rng, ["ka", "lo", "mi", "ne", "tu"], 160).split(), []
    for _ in range(260):
        own = prose(rng, ["sa", "ri", "po", "du"], rng.randint(10, 70))
        rows.append((len(rows), " ".join(passage) + " " + own))
        if rng.random() < 0.5:
            cut = own.split()[: rng.randint(0, 12)]
            rows.append((len(rows), " ".join(passage[rng.randint(0, 12):]) + " " + own + " " + " ".join(cut)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    levels = near_duplicates.rarity_levels(table.withColumnRenamed("doc_id", "id"))
    first, second = np.triu_indices(len(rows), 1)
    texts = pa.array([text for _, text in rows])
    linked = near_duplicates.similarities(texts.take(pa.array(first)), texts.take(pa.array(second)), levels) >= near_duplicates.SIMILAR_FROM
    label = list(range(len(rows)))
    for a, b in sorted(zip(first[linked].tolist(), second[linked].tolist(), strict=True)):
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(table).collect()}
    assert 100 < len(set(label)) < len(rows) - 50
    # Bands miss a pair at exactly the threshold with a chance of about 0.2 %.
    assert sum(found[i] != label[i] for i in range(len(rows))) <= 2


# Licences

def test_equivalent_licence_texts_share_a_digest(spark):
    mit = "MIT LICENCE\n\nCopyright (c) 2020 Somebody\n\n" + licences.MIT_GRANT.replace("COPYRIGHT HOLDERS", "copyright   holders").replace('"', "'")
    rows = [(1, mit), (2, mit + " And more."), (3, "Some prose.\nReleased under the MIT licence!"), (4, None), (5, ""), (6, mit + "\n" + "-=" * 60_000)]
    found = {r["doc_id"]: (r["license_id"], r["notices"]) for r in licences.scan(
        spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).collect()}
    assert found == {1: ("MIT", []), 2: (None, []), 3: (None, ["MIT"]), 4: (None, []), 5: (None, []), 6: ("MIT", [])}


def test_whole_licences_are_known_in_any_line_breaks(spark):
    isc = licences.ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies."
    isc = f"ISC License\n\nCopyright Somebody\n\n{textwrap.fill(isc, 72)}\n\n{textwrap.fill(licences.ISC_DISCLAIMER, 72)}"
    assert "\ncopyright notice and" in isc
    rows = [("ISC", isc)]
    for name, text in licences.long_licences():
        for width in (60, 72, 79, 100_000):
            rows.append((name, "\n\n".join(textwrap.fill(p, width) if "opyright (" not in p else p for p in text.split("\n\n"))))
    rows = [(i, *row) for i, row in enumerate(rows)]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, name string, text string"), licences.known_licences(spark))
    assert {r["doc_id"]: r["license_id"] for r in found.collect()} == {i: name for i, name, _ in rows}
    assert {"Apache-2.0", "GPL-3.0-only", "CC-BY-SA-4.0"} <= {name for _, name, _ in rows}


# Mixing

def test_texts_weigh_by_their_words_however_these_are_parted(spark):
    rows = [("one two three", 3.0), ("one\ntwo\n\nthree", 3.0), ("one\ttwo,  three.", 3.0), ("漢字仮名", 4.0), ("a" * 160, 10.0), ("", 1.0), (None, 1.0)]
    found = spark.createDataFrame(rows, "text string, words double").select(mixing.words(F.col("text")), "words").collect()
    assert all(got == want for got, want in found)


def test_raking_meets_all_targets(spark):
    rng = random.Random(7)
    cells = spark.createDataFrame([(s, t, rng.uniform(1, 100)) for s in "abc" for t in "xy"], "source string, topic string, tokens double")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.3), ("c", 0.2)], "source string, target double"),
               "topic": spark.createDataFrame([("x", 0.6), ("y", 0.4)], "topic string, target double")}
    raked = mixing.rake(cells, targets)
    for name, target in targets.items():
        sums = {r[0]: r[1] for r in raked.groupBy(name).agg(F.sum("weight")).collect()}
        assert all(abs(sums[r[0]] - r["target"]) < 0.01 for r in target.collect())


def test_raking_goes_on_until_settled_and_refuses_what_no_mix_can_meet(spark):
    def shares(name, **values):
        return spark.createDataFrame(list(values.items()), f"{name} string, target double")

    # Cells made up so that sources and topics nearly coincide, which takes many sweeps.
    cells = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 2.0), ("b", "x", 2.0), ("b", "y", 100.0)], "source string, topic string, tokens double")
    raked = mixing.rake(cells, {"source": shares("source", a=0.9, b=0.1), "topic": shares("topic", x=0.2, y=0.8)})
    assert abs(raked.where("source = 'a'").agg(F.sum("weight")).first()[0] - 0.9) < 0.01
    apart = cells.where("tokens > 2")
    targets = {"source": shares("source", a=0.9, b=0.1), "topic": shares("topic", x=0.2, y=0.8)}
    with pytest.raises(ValueError, match="no mix meets all targets"):
        mixing.rake(apart, targets)
    with pytest.warns(UserWarning, match="no mix meets all targets"):
        assert mixing.rake(apart, targets, strict=False).count() == 2


def test_the_sample_keeps_columns_named_like_its_own(spark):
    rows = [(i, "one two", "xx", "web", "own", 5) for i in range(50)]
    found = mixing.sample(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rate string, copies int"))
    assert {tuple(r)[4:] for r in found.collect()} == {("own", 5)}


def test_the_sample_has_the_target_shares_of_rare_groups_too(spark):
    rows = [(i, "one two three four", "xx", "rare" if i % 50 == 0 else "common", None) for i in range(10_000)]
    sample = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, DOCUMENT), "")
    assert sample.columns == ["doc_id", "text", "lang", "source", "score"]
    found = {r["source"]: r["count"] for r in sample.groupBy("source").count().collect()}
    target = 0.02**mixing.DAMPING / (0.02**mixing.DAMPING + 0.98**mixing.DAMPING)
    assert abs(found["rare"] / sum(found.values()) / target - 1) < 0.05
    assert abs(sum(found.values()) / len(rows) / mixing.KEPT_SHARE - 1) < 0.05


def test_mixing_scores_every_row(odd_texts):
    rows = mixing.mixed(odd_texts).collect()
    assert len(rows) == 7 and all(0 < r["probability"] <= 1 for r in rows)
    assert mixing.mixed(odd_texts.where("false")).isEmpty()


# Near duplicates

def test_near_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(8)
    rows = []
    for group in range(25):
        words = prose(rng, ["ka", "lo", "mi", "ne", "tu", "ris"], 200).split()
        for _ in range(12):
            edited = list(words)
            edited[rng.randrange(200)] = "edited"
            rows.append((len(rows), " ".join(edited)))
    rows += [(1_000, None), (1_001, ""), (1_002, "two words"), (1_003, "two words"), (1_004, "words two")]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == i // 12 * 12 for i in range(300))
    assert [found[i] for i in range(1_000, 1_005)] == [1_000, 1_001, 1_002, 1_002, 1_004]


def test_one_row_of_each_class_stays(odd_texts):
    kept = near_duplicates.one_per_class(odd_texts)
    assert kept.columns == odd_texts.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5]
    assert near_duplicates.one_per_class(odd_texts.where("false")).isEmpty()
