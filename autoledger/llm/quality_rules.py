"""Quality rules that vote, weighed by how well they turn out to judge.

No rule alone decides. Each votes that a text is good (1) or bad (-1), or
abstains (0). Several rules look at each kind of fault from different sides,
so expectation-maximisation over the counts of vote patterns can tell, with no
labels, how each rule votes on good and on bad texts: a rule whose bad votes
no other rule shares comes to count for little. A text is kept if its
posterior probability of being good is at least one half. Texts that fail the
two base limits are dropped whatever the votes, and the estimate leaves them
out. The rules suit scripts that part words with blanks. Everything is built
from Spark's own column functions.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.llm.expressions import bind
from autoledger.session import shared_dir
from autoledger.sources.tables import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Words of letters with at most one closing mark, words of up to three small letters, and words that end a sentence.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}[\p{L}\p{M}\p{N}'’-]*+[.,;:?!]?+(?![^\x20\x09-\x0D])"
SHORT_WORD = r"(?<![^\x20\x09-\x0D])\p{Ll}{1,3}+(?![^\x20\x09-\x0D])"
SENTENCE_END = r"\p{L}[.?!](?![^\x20\x09-\x0D])"

#: Share of good texts, and chances of a good, an absent and a bad vote, before any text is seen.
START = {"share": 0.8, "good": (0.80, 0.15, 0.05), "bad": (0.40, 0.20, 0.40)}
#: The start counts as much as this many texts, however large the corpus is.
START_TEXTS = 100.0
#: The estimate is settled once no chance moves by more than this.
SETTLED = 1e-4


def words_in_repeats(words: Column) -> Column:
    """Number of words inside a window of five words that occurs more than once, the first time included."""
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.cast("long").alias("at"))))
        again = bind(ordered, lambda o: F.filter(o, lambda w, i: (F.get(o, i - 1)["value"] == w["value"])
                                                 | (F.get(o, i + 1)["value"] == w["value"])))
        places = F.sort_array(F.transform(again, lambda w: w["at"]))
        start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
        return F.aggregate(places, start, lambda done, at: F.struct(
            (done["words"] + at + WINDOW - F.greatest(done["end"], at)).alias("words"), (at + WINDOW).alias("end")))["words"]

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = bind(hashes, lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, WINDOW)])))
    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long")))


def measures(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the counts the rules judge by; a null text has no words.

    Words are runs of characters other than white space. Columns of the same
    names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bind(F.array_remove(F.split(whole, BLANKS), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        words_in_repeats(words).alias("n_repeat_words")))
    line_counts = bind(lines, lambda kept: F.struct(
        F.size(kept).cast("long").alias("n_lines"), (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines")))
    return (
        df.withColumns({
            "_words": counts, "_lines": line_counts,
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
            "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long"),
            "n_plain_words": F.regexp_count(whole, F.lit(PLAIN_WORD)).cast("long"),
            "n_short_words": F.regexp_count(whole, F.lit(SHORT_WORD)).cast("long"),
            "n_sentence_ends": F.regexp_count(whole, F.lit(SENTENCE_END)).cast("long"),
        })
        .withColumns({n: F.col(f"_words.{n}") for n in ("n_words", "word_chars", "n_repeat_words")}
                     | {n: F.col(f"_lines.{n}") for n in ("n_lines", "n_dup_lines")})
        .drop("_words", "_lines")
    )


def vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """One column per rule: 1 good, -1 bad, 0 no opinion."""
    words, chars = F.nullif(F.col("n_words"), F.lit(0)), F.nullif(F.col("word_chars"), F.lit(0))
    length, symbols, capitals = F.col("word_chars") / words, F.col("n_symbols") / words, F.col("n_capitals") / chars
    lines, repeats = F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)), F.col("n_repeat_words") / words
    plain, short, ends = F.col("n_plain_words") / words, F.col("n_short_words") / words, F.col("n_sentence_ends") / words
    return {
        "word_count": vote(words, words >= 50, words < 20),
        "word_length": vote(length, length.between(3, 12), ~length.between(2, 20)),
        "symbols": vote(symbols, symbols < 0.05, symbols > 0.3),
        "capitals": vote(capitals, capitals < 0.1, capitals > 0.5),
        "repeated_lines": vote(lines, lines < 0.05, lines > 0.3),
        "repeated_words": vote(repeats, repeats < 0.05, repeats > 0.1),
        "plain_words": vote(plain, plain >= 0.8, plain < 0.6),
        "short_words": vote(short, short >= 0.1, short < 0.05),
        "sentences": vote(ends, ends.between(0.02, 0.2), ~ends.between(0.01, 0.3)),
    }


def posterior(names: list[str], share: float, good: dict, bad: dict) -> Column:
    """Probability that a text with these votes is good."""
    odds = [F.when(F.col(n) == 1, math.log(good[n][0] / bad[n][0])).when(F.col(n) == 0, math.log(good[n][1] / bad[n][1]))
            .otherwise(math.log(good[n][2] / bad[n][2])) for n in names]
    return 1 / (1 + F.exp(-reduce(Column.__add__, odds, F.lit(math.log(share / (1 - share))))))


def weigh(patterns: DataFrame, names: list[str]) -> Column:
    """Estimate by expectation-maximisation how each rule votes on good and on bad texts.

    ``patterns`` holds each combination of votes with its number ``n`` of
    texts: three to the power of the rules at most, however many texts there are.
    Every round raises the likelihood, so the chances settle.
    """
    share, good, bad = START["share"], dict.fromkeys(names, START["good"]), dict.fromkeys(names, START["bad"])
    while True:
        chance = posterior(names, share, good, bad)
        sums = [F.sum(F.col("n") * chance).alias("good"), F.sum(F.col("n") * (1 - chance)).alias("bad")]
        for name in names:
            for value in (1, 0, -1):
                here = F.when(F.col(name) == value, F.col("n")).otherwise(0)
                sums += [F.sum(here * chance).alias(f"good_{name}_{value}"), F.sum(here * (1 - chance)).alias(f"bad_{name}_{value}")]
        seen = {k: v or 0.0 for k, v in patterns.agg(*sums).first().asDict().items()}
        before = [share, *chain(*good.values(), *bad.values())]
        share = (seen["good"] + START_TEXTS * START["share"]) / (seen["good"] + seen["bad"] + START_TEXTS)
        for kind, chances in (("good", good), ("bad", bad)):
            for name in names:
                chances[name] = tuple((seen[f"{kind}_{name}_{value}"] + START_TEXTS * first) / (seen[kind] + START_TEXTS)
                                      for value, first in zip((1, 0, -1), START[kind], strict=True))
        now = [share, *chain(*good.values(), *bad.values())]
        if max(abs(a - b) for a, b in zip(now, before, strict=True)) < SETTLED:
            break
    return posterior(names, share, good, bad)


def judged(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its text, with the measures, ``base_failed``, ``good_probability`` and ``kept``.

    The measures are computed once and checkpointed, a few numbers per text.
    An empty table gives an empty result.
    """
    shared_dir(df.sparkSession)
    rules = votes()
    measured = measures(df, text).drop(text).withColumns({f"vote_{n}": v for n, v in rules.items()}).checkpoint()
    names = [f"vote_{n}" for n in rules]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    patterns = measured.where(~failed).groupBy(*names).agg(F.count("*").alias("n")).coalesce(1).checkpoint()
    return (measured.withColumn("base_failed", failed).withColumn("good_probability", weigh(patterns, names))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5)))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judged(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")
