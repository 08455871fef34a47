"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every letter, lower-cased, counts once with both neighbours and once with the
letter before it; anything that is no letter reads as a gap. Spark sums the
counts per language, the log-probability matrix (languages by buckets) is
broadcast, and a batch of texts is scored by summing matrix rows in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.llm import arrays, sampling
from autoledger.sources.tables import read_table

BUCKETS = 1 << 16
#: Labelled texts the model learns from; more are sampled down to about this many.
TRAINING_TEXTS = 20_000
SMOOTHING = 0.5
UNDETERMINED = "und"
GAP = 32


@dataclass(frozen=True)
class Model:
    """Log probability of each bucket (rows) in each language (columns), and of each language."""

    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray


@cache
def folded() -> np.ndarray:
    """Code point to lower-case letter, or to a gap if it is no letter."""
    table = np.full(0x110000, GAP, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of a chunk's character n-grams and the text of each."""
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = folded()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    inner = heads[:-1][heads[:-1] < len(letters)]
    before[inner], after[inner - 1] = GAP, GAP
    at = np.flatnonzero(letters != GAP)
    owner = np.searchsorted(heads, at, "right") - 1
    pair = before[at].astype(np.uint64) << np.uint64(21) | letters[at]
    triple = pair << np.uint64(21) | after[at]
    grams = np.concatenate([pair * arrays.STEP, (triple + np.uint64(1)) * arrays.MIX])
    return (grams >> np.uint64(48)).astype(np.int64), np.concatenate([owner, owner])


def fit(texts: DataFrame, language: str = "lang", key: str = "doc_id", text: str = "text",
        bound: int = TRAINING_TEXTS) -> Model:
    """Learn from the rows with a language; a null text counts as an empty one.

    Counts travel as one row per language and bucket in use, so what reaches
    the planning process is bounded by the matrix, not by the texts.
    """
    labelled = texts.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(language).alias("lang"))
    sample = sampling.about(labelled.where(F.col("lang").isNotNull()), "_key", bound)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            codes = batch["lang"].dictionary_encode()
            names, codes = codes.dictionary.to_pylist(), codes.indices.to_numpy()
            for i, name in enumerate(names):
                counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))[BUCKETS] += np.count_nonzero(codes == i)
            for first, data, offsets in arrays.text_chunks(batch["_text"]):
                buckets, owner = gram_buckets(data, offsets)
                spoken = codes[first + owner]
                for i, name in enumerate(names):
                    counts[name][:BUCKETS] += np.bincount(buckets[spoken == i], minlength=BUCKETS)
        for name, n in counts.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "bucket": used.astype(np.int32), "n": n[used]})

    totals = (sample.select("lang", "_text").mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(totals["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[totals["bucket"], np.searchsorted(languages, totals["lang"])] = totals["n"]
    grams, texts_seen = counts[:BUCKETS] + SMOOTHING, counts[BUCKETS]
    return Model(languages, np.log(grams / grams.sum(axis=0)), np.log(texts_seen / max(texts_seen.sum(), 1)))


def identify(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Index of the likeliest language per text (-1: no letter, or nothing learned) and its posterior probability."""
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    if not model.languages:
        return best, score
    for first, data, offsets in arrays.text_chunks(texts):
        count = len(offsets) - 1
        buckets, owner = gram_buckets(data, offsets)
        logs = np.stack([arrays.sums_by_text(owner, column[buckets], count) for column in model.log_probabilities.T], 1)
        logs += model.log_priors
        odds = np.exp(logs - logs.max(axis=1, keepdims=True))
        found = np.bincount(owner, minlength=count) > 0
        best[first : first + count] = np.where(found, odds.argmax(axis=1), -1)
        score[first : first + count] = np.where(found, odds.max(axis=1) / odds.sum(axis=1), 0.0)
    return best, score


def with_language(df: DataFrame, model: Model, text: str = "text", into: str = "language") -> DataFrame:
    """``df`` with a struct of the likeliest language and its probability.

    Texts that are null or hold no letter are ``und`` with probability 0. Ties
    go to the language first in name order. A column already called ``into``
    is replaced; all others are kept.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        best, score = identify(texts, shared.value)
        names = pa.array([*shared.value.languages, UNDETERMINED], pa.string())
        return pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(score)], ["lang", "score"])

    return df.withColumn(into, identified(F.col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out third."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = sampling.fold(F.col("doc_id"), 3) == 1
    model = fit(documents.where(~held_out))
    return with_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
