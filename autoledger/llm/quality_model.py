"""Quality classifier: logistic regression over hashed word n-grams.

Words and symbol runs, their pairs, and a shared mark for a token that repeats
the one before it are hashed to a fixed number of weights. The weights are
learned by follow-the-regularised-leader updates (per-weight step sizes with
L1 and L2 terms, so most weights are exactly zero) on a bounded sample of
labelled texts. A score is one sparse dot product per text, placed so that it
is a probability on texts the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.llm import arrays, sampling
from autoledger.sources.tables import read_table

BITS = 18
#: Labelled texts the model learns from; more are sampled down to about this many.
TRAINING_TEXTS = 20_000
#: Texts scoring at least this are predicted to be of good quality.
GOOD_FROM = 0.3
EPOCHS, STEP, RATE_FLOOR, L1, L2 = 3, 3.0, 1.0, 0.1, 0.1
#: Parts of the labelled texts; each is scored by a model that learned from the others.
PARTS = 4


@dataclass(frozen=True)
class Model:
    """One weight per hashed feature, and the intercept."""

    weights: np.ndarray
    bias: float


def feature_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` pairs without repeats, in text order."""
    tokens, owner = arrays.token_hashes(data, offsets, symbols=True)
    pairs, pair_owner = arrays.window_hashes(tokens, owner, 2)
    same = (tokens[1:] == tokens[:-1])[owner[1:] == owner[:-1]]
    pairs[same] = 0
    rows = np.concatenate([owner, pair_owner]).astype(np.uint64) << np.uint64(BITS)
    keys = arrays.distinct_sorted(rows | np.concatenate([tokens, pairs]) >> np.uint64(64 - BITS))
    return (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int32)


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of good quality per text; a text without tokens gets the intercept alone."""
    out = np.empty(len(texts))
    for first, data, offsets in arrays.text_chunks(texts):
        rows, features = feature_keys(data, offsets)
        count = len(offsets) - 1
        sums = arrays.sums_by_text(rows, model.weights[features], count)
        sizes = np.bincount(rows, minlength=count)
        out[first : first + count] = sums / np.sqrt(np.maximum(sizes, 1)) + model.bias
    return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def follow_the_leader(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """FTRL-proximal updates over the texts in the given order, ``EPOCHS`` times.

    Several models learn side by side, one per column: each of the first
    ``PARTS`` leaves out one part of the texts, the last learns from all. The
    scores of the texts left out tell how to place those of the last model.
    """
    z, roots = np.zeros((1 << BITS, PARTS + 1), np.float32), np.zeros((1 << BITS, PARTS + 1), np.float32)
    bias_z, bias_n = np.zeros(PARTS + 1), np.zeros(PARTS + 1)
    part = np.arange(len(rows)) % PARTS
    scales = [1 / np.sqrt(max(len(features), 1)) for features in rows]

    def leader(z, roots):
        """Weights by the sums of gradients and the roots of the sums of their squares."""
        return (np.clip(z, -L1, L1) - z) / (roots / STEP + (RATE_FLOOR / STEP + L2))

    def intercepts():
        return -bias_z * STEP / (RATE_FLOOR + np.sqrt(bias_n))

    for _ in range(EPOCHS):
        for i, features in enumerate(rows):
            seen, before = z[features], roots[features]
            weights, bias = leader(seen, before), intercepts()
            error = 1 / (1 + np.exp(-np.clip(weights.sum(axis=0) * scales[i] + bias, -500, 500))) - labels[i]
            error[part[i]] = 0
            gradient = (error * scales[i]).astype(np.float32)
            after = np.sqrt(before * before + gradient * gradient)
            z[features] = seen + gradient - (after - before) * weights / STEP
            roots[features] = after
            bias_z += error - (np.sqrt(bias_n + error**2) - np.sqrt(bias_n)) / STEP * bias
            bias_n += error**2
    weights, bias = leader(z, roots), intercepts()
    unseen = np.array([weights[features, part[i]].sum() * scales[i] + bias[part[i]] for i, features in enumerate(rows)])
    slope, shift = placement(unseen, labels)
    return Model((slope * weights[:, PARTS]).astype(np.float32), float(slope * bias[PARTS] + shift))


def placement(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins of unseen texts into log-odds of a good one.

    A logistic fit by Newton steps, to labels drawn in a little by their
    number, so that it stays finite where the margins part the labels fully.
    Where margins do not rise with quality, as with very few labels, they stay
    as they are.
    """
    good = labels.sum()
    aims = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss(at):
        return (np.logaddexp(0, inputs @ at) - aims * (inputs @ at)).sum()

    found = np.array([1.0, 0.0])
    for _ in range(100):
        chances = 1 / (1 + np.exp(-np.clip(inputs @ found, -500, 500)))
        bend = (inputs * (chances * (1 - chances))[:, None]).T @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(bend, inputs.T @ (chances - aims))
        while loss(found - step) > loss(found) and np.abs(step).max() > 1e-6:
            step /= 2
        found = found - step
        if np.abs(step).max() <= 1e-6:
            break
    return (float(found[0]), float(found[1])) if found[0] > 0 else (1.0, 0.0)


def fit(texts: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
        text: str = "text", bound: int = TRAINING_TEXTS) -> Model:
    """Learn from ``texts`` that have one agreed 0/1 label in ``labels``.

    Keys with conflicting or null labels are left out. Without any usable
    label every text scores 0.5. Features are made where the texts lie; only
    the bounded sample's labels are broadcast and only its features travel.
    """
    agreed = labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias("low"), F.max(label).alias("high"))
    agreed = agreed.where("low = high").select(F.col(key).alias("_key"), F.col("low").cast("double").alias("_label"))
    sample = sampling.about(agreed, "_key", bound)
    rows = texts.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in arrays.text_chunks(batch["_text"]):
                owner, features = feature_keys(data, offsets)
                count = len(offsets) - 1
                cuts = np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["_order"][first : first + count], batch["_label"][first : first + count],
                     pa.ListArray.from_arrays(pa.array(cuts), pa.array(features))], ["_order", "_label", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema(
            [("_order", pa.int64()), ("_label", pa.float64()), ("features", pa.list_(pa.int32()))])).sort_by("_order")
        rows = [row for chunk in table["features"].chunks if len(chunk)
                for row in np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())[:-1])]
        if rows:
            model = follow_the_leader(rows, table["_label"].to_numpy())
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    learned = (
        rows.select(F.xxhash64("_key", F.lit(1)).alias("_order"), "_label", "_text")
        .mapInArrow(featurise, "_order long, _label double, features array<int>")
        .repartition(1)
        .mapInArrow(learn, "weights binary, bias double")
        .collect()
    )
    if not learned:
        return Model(np.zeros(1 << BITS, np.float32), 0.0)
    return Model(np.frombuffer(bytes(learned[0]["weights"]), np.float32), learned[0]["bias"])


def with_score(df: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with the probability of good quality; a null text scores as an empty one.

    A column already called ``score`` is replaced; all others are kept.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(scores(texts, shared.value))

    return df.withColumn(score, scored(F.col(text)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out fifth of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = sampling.fold(F.col("doc_id"), 5) == 0
    model = fit(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return with_score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
