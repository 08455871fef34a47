"""Near-duplicate texts by weighted MinHash.

A text is the multiset of its five-word shingles, each weighted by how rare it
is in the corpus. Improved consistent weighted sampling draws samples that two
texts share with a probability equal to their weighted Jaccard similarity.
Samples are grouped into bands, texts that agree on a band are candidates, and
candidates are verified by their exact weighted similarity. Linked texts form
classes. Exact copies are one text throughout.

Inside a band value, all texts are first compared with a leading one, which
joins most copies into one class. Then every text outside the largest class of
a band value is compared with the texts of other classes there. Many texts can
meet there that share a passage but are no copies, so these comparisons use many
more samples, a byte each, block by block, and only close pairs leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.llm import arrays
from autoledger.operators.components import component_labels
from autoledger.operators.staging import written
from autoledger.session import shared_dir
from autoledger.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_FROM = 0.8
BANDS, BAND_ROWS = 12, 4
SAMPLES = BANDS * BAND_ROWS
#: Candidates sharing under this part of their samples are not verified: at a true 0.8 that is over three standard deviations.
SHARED_FROM = 0.6

#: Samples that tell classes of a band value apart, and the part of them that pairs must share: four standard deviations below 0.8.
FINE_SAMPLES, FINE_FROM = 384, 0.72
#: Texts of a band value that are compared in one block, and those that meet all others of it in one step.
BLOCK, ROWS = 2_000, 40

PAIRS_PER_TASK = 2_000

#: Counters for document frequencies; shingles share them by hash.
COUNTER_BITS, COUNTER_BLOCK = 20, 1 << 12
#: Part of a shingle's weight that depends on its rarity. Small, so that an edit to a
#: text with many copies is not magnified because its other shingles became common.
RARITY = 0.15
LEVELS = 16

#: Draws per sample; shingles pick theirs by hash.
DRAW_BITS = 16


def level_weights() -> np.ndarray:
    return 1 - RARITY * np.arange(LEVELS) / (LEVELS - 1)


def draw_table(seed: int = 5) -> np.ndarray:
    """Sampling keys by weight level and draw: the smallest key of a text's shingles is its sample.

    With r and c from Gamma(2, 1) and b uniform, a weight w gets
    ``ln c - r (floor(ln w / r + b) - b) - r``, here mapped to integers of the same order.
    """
    rng = np.random.default_rng(seed)
    r, c, b = rng.gamma(2, 1, 1 << DRAW_BITS), rng.gamma(2, 1, 1 << DRAW_BITS), rng.random(1 << DRAW_BITS)
    step = np.floor(np.log(level_weights())[:, None] / r + b)
    keys = (np.log(c) - r * (step - b) - r).astype(np.float32).view(np.int32).astype(np.int64)
    ordered = np.where(keys < 0, ~keys, keys + (1 << 31)) & 0xFFFFFFFF
    return (ordered.astype(np.uint64) << np.uint64(32)).ravel()


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes in lower case with the text of each; a text of one to four words is one shingle."""
    words, owner = arrays.token_hashes(arrays.ASCII_LOWER[data], offsets, symbols=False)
    found, found_owner = arrays.window_hashes(words, owner, SHINGLE_WORDS)
    sizes = np.bincount(owner, minlength=len(offsets) - 1)
    short = (sizes[owner] < SHINGLE_WORDS) if len(owner) else np.zeros(0, bool)
    if short.any():
        few, first = np.unique(owner[short], return_index=True)
        place = np.arange(short.sum()) - np.repeat(first, np.diff(first, append=short.sum()))
        whole = arrays.mixed(np.add.reduceat(words[short] * (2 * place.astype(np.uint64) + np.uint64(1)), first))
        found, found_owner = np.concatenate([found, whole]), np.concatenate([found_owner, few])
        order = np.argsort(found_owner, kind="stable")
        found, found_owner = found[order], found_owner[order]
    return found, found_owner


def weighted_set(data: np.ndarray, offsets: np.ndarray, levels: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, element, level)``, sorted: the n-th occurrence of a shingle in a text is an element of its own."""
    found, owner = shingles(data, offsets)
    keys = np.sort(owner.astype(np.uint64) << np.uint64(44) | found >> np.uint64(20))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    times = np.arange(len(keys)) - np.repeat(new, np.diff(new, append=len(keys)))
    shingle = keys & np.uint64((1 << 44) - 1)
    level = levels[shingle >> np.uint64(44 - COUNTER_BITS)] if levels is not None else np.zeros(len(keys), np.uint8)
    return (keys >> np.uint64(44)).astype(np.int64), arrays.mixed(shingle + times.astype(np.uint64) * arrays.STEP), level


def rarity_levels(texts: DataFrame) -> np.ndarray:
    """Weight level of each counter, from the number of texts with a shingle that falls into it.

    The counters' size is fixed. What chance alone puts into a counter is
    taken off, so rare shingles stay rare however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in arrays.text_chunks(batch["text"]):
                found, owner = shingles(data, offsets)
                keys = arrays.distinct_sorted(owner.astype(np.uint64) << np.uint64(44) | found >> np.uint64(20))
                slots = (keys >> np.uint64(44 - COUNTER_BITS) & np.uint64((1 << COUNTER_BITS) - 1)).astype(np.int64)
                counts += np.bincount(slots, minlength=len(counts))
        blocks = counts.reshape(-1, COUNTER_BLOCK)
        yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks), dtype=np.int32), "counts": [b.tobytes() for b in blocks]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = 0, np.zeros(COUNTER_BLOCK, np.int64)
        for batch in batches:
            block = batch["block"][0].as_py()
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"block": np.array([block], np.int32), "counts": [total.tobytes()]})

    counted = texts.select("text").mapInArrow(count, "block int, counts binary").groupBy("block").applyInArrow(add, "block int, counts binary")
    counts = np.zeros((1 << COUNTER_BITS) // COUNTER_BLOCK * COUNTER_BLOCK, np.float64).reshape(-1, COUNTER_BLOCK)
    for row in counted.collect():
        counts[row["block"]] = np.frombuffer(bytes(row["counts"]), np.int64)
    counts = np.maximum(counts.ravel() - counts.mean(), 1)
    commonness = np.log(counts) / max(np.log(max(texts.count(), 2)), 1)
    return np.minimum(np.round(commonness * (LEVELS - 1)), LEVELS - 1).astype(np.uint8)


def samples(data: np.ndarray, offsets: np.ndarray, levels: np.ndarray, table: np.ndarray, count: int = SAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have words, and ``count`` samples of each."""
    owner, elements, level = weighted_set(data, offsets, levels)
    if not len(owner):
        return np.zeros(0, np.int64), np.zeros((0, count), np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    rows, low = level.astype(np.int64) << DRAW_BITS, elements & np.uint64(0xFFFFFFFF)
    drawn = np.empty((len(starts), count), np.uint64)
    for i, multiplier in enumerate(arrays.mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)):
        draw = (elements * multiplier >> np.uint64(64 - DRAW_BITS)).astype(np.int64)
        drawn[:, i] = np.minimum.reduceat(table[rows | draw] | low, starts)
    return owner[starts], drawn


def similarities(left: pa.Array, right: pa.Array, levels: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts."""
    out, weights = np.zeros(len(left)), level_weights()
    for first in range(0, len(left), 64):
        sides = []
        for side in (left, right):
            parts = [(start + o, e, v) for start, data, offsets in arrays.text_chunks(side.slice(first, 64))
                     for o, e, v in [weighted_set(data, offsets, levels)]]
            sides.append([np.concatenate(p) for p in zip(*parts, strict=True)])
        owner, element, level = (np.concatenate(p) for p in zip(*sides, strict=True))
        keys = owner.astype(np.uint64) << np.uint64(56) | element >> np.uint64(8)
        order = np.argsort(keys)
        both = order[1:][keys[order][1:] == keys[order][:-1]]
        count = min(64, len(left) - first)
        total = np.bincount(owner, weights[level], count)
        shared = np.bincount(owner[both], weights[level[both]], count)
        out[first : first + count] = shared / np.maximum(total - shared, 1e-12)
    return out


def classes(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key with ``class_id``, the smallest key among the texts it is linked to.

    Texts are linked if they are equal or at least ``SIMILAR_FROM`` similar.
    Null texts and texts without words are linked to nothing. Keys are
    integers; a row without one has a null class unless its text has a copy with a key.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    levels, table = spark.sparkContext.broadcast(rarity_levels(texts)), spark.sparkContext.broadcast(draw_table())

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in arrays.text_chunks(batch["text"]):
                owner, drawn = samples(data, offsets, levels.value, table.value)
                salts = np.arange(1, BANDS + 1, dtype=np.uint64)
                bands = np.zeros((len(drawn), BANDS), np.uint64) + salts
                for i in range(BAND_ROWS):
                    bands = arrays.mixed(bands * arrays.STEP + drawn[:, i::BAND_ROWS])
                # Tagged by place, so that samples agree only in the same place.
                tagged = arrays.mixed(drawn + np.arange(SAMPLES, dtype=np.uint64) * arrays.STEP)
                take = pa.array(first + owner)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(a.ravel()), n).cast(pa.list_(a_type)) for a, n, a_type in (
                    (bands.view(np.int64), BANDS, pa.int64()), (tagged.astype(np.uint32).view(np.int32), SAMPLES, pa.int32()))]
                yield pa.RecordBatch.from_arrays([batch["id"].take(take), batch["copy"].take(take), *lists], ["id", "copy", "bands", "samples"])

    copy = F.unhex(F.md5(F.col("text").cast("binary")))
    sketched = texts.withColumn("copy", copy).mapInArrow(sketch, "id long, copy binary, bands array<long>, samples array<int>").checkpoint()
    nodes = sketched.groupBy("copy").agg(F.min("id").alias("node"), F.first("bands").alias("bands"), F.first("samples").alias("samples"))
    nodes = nodes.where("node is not null").checkpoint()

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    alike = written(banded.join(shared, "band"))
    # From here on only texts that share a band value with another one are read.
    # The text that others were copied from agrees with most of them, so it leads wherever it occurs.
    ranks = written(alike.groupBy("node").agg(F.sum("size").alias("rank")))
    sketches = written(nodes.join(ranks, "node").select("node", "bands", "samples"))
    members = written(alike.join(ranks, "node").select("band", "node", "rank"))
    candidates = written(texts.join(ranks.select(F.col("node").alias("id")), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")))

    leaders = written(members.groupBy("band").agg(F.max(F.struct("rank", "node"))["node"].alias("leader")))
    led = written(leaders.join(members, "band").where(F.col("leader") != F.col("node"))
                  .select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct())
    for side in ("a", "b"):
        led = led.join(sketches.select(F.col("node").alias(side), F.col("samples").alias(f"samples_{side}")), side)
    led = written(led.where(close("samples_a", "samples_b", SHARED_FROM)).select("a", "b"))
    labels = written(component_labels(verified(led, candidates, levels)))

    def fine_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in arrays.text_chunks(batch["text"]):
                owner, drawn = samples(data, offsets, levels.value, table.value, FINE_SAMPLES)
                bytes_of = arrays.mixed(drawn).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(first + owner)), pa.array([b.tobytes() for b in bytes_of], pa.binary())], ["node", "fine"])

    mixed = mixed_bands(members, labels)
    fine = candidates.join(mixed.select(F.col("node").alias("id")).distinct(), "id", "left_semi").mapInArrow(fine_sketch, "node long, fine binary")
    rest = written(across_classes(mixed, written(sketches.select("node", "bands").join(fine, "node"))).join(led, ["a", "b"], "left_anti"))
    links = labels.select(F.col("id").alias("a"), F.col("label").alias("b")).unionByName(verified(rest, candidates, levels))
    labels = written(component_labels(links))
    classed = nodes.join(labels, nodes["node"] == labels["id"], "left").select("copy", F.coalesce("label", "node").alias("class_id"))
    known = sketched.select("id", "copy").join(classed, "copy").groupBy("id").agg(F.min("class_id").alias("class_id"))
    return documents.select(F.col(key)).join(known, F.col(key).eqNullSafe(F.col("id")), "left").select(
        key, F.coalesce("class_id", F.col(key).cast("long")).alias("class_id"))


def close(left: str, right: str, part: float) -> Column:
    """Whether two texts share at least this part of their samples."""
    return F.size(F.array_intersect(left, right)) >= part * SAMPLES


def mixed_bands(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``band, node, label, main`` of the band values that hold several classes; ``main`` is the label of the largest one there."""
    labelled = written(members.join(labels.withColumnRenamed("id", "node"), "node", "left").select("band", "node", F.coalesce("label", "node").alias("label")))
    sizes = labelled.groupBy("band", "label").agg(F.count("*").alias("size"))
    main = sizes.groupBy("band").agg(F.max(F.struct("size", "label"))["label"].alias("main"), F.count("*").alias("classes"))
    return written(labelled.join(main.where("classes > 1").select("band", "main"), "band"))


def across_classes(mixed: DataFrame, fine: DataFrame) -> DataFrame:
    """Candidates ``(a, b)`` that share a band value but no class yet.

    Texts outside the largest class of a band value are compared with all
    others there, so a large group that is one class already costs nothing.
    A pair is taken from the first band value it shares only.
    """
    blocks = written(mixed.groupBy("band").agg(*[F.greatest(F.lit(1), F.ceil(n / BLOCK)).cast("int").alias(name) for name, n in (
        ("outer_blocks", F.count_if(F.col("label") != F.col("main"))), ("blocks", F.count("*")))]))
    rows = mixed.join(blocks, "band")

    def dealt(side: DataFrame, outer: bool) -> DataFrame:
        """Each text in one block of its own side, once for every block of the other side."""
        own, other = ("outer_blocks", "blocks") if outer else ("blocks", "outer_blocks")
        names = ("outer_block", "block") if outer else ("block", "outer_block")
        return side.select("band", "node", "label", "main", F.lit(outer).alias("outer"), F.pmod(F.xxhash64("node"), own).cast("int").alias(names[0]),
                           F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(names[1]))

    placed = dealt(rows.where("label <> main"), True).unionByName(dealt(rows, False))
    return placed.join(fine, "node").groupBy("band", "outer_block", "block").applyInArrow(close_pairs, "a long, b long").distinct()


def close_pairs(rows: pa.Table) -> pa.Table:
    """Pairs of an outer text and another one of the block that share enough samples, but neither a class nor an earlier band value."""
    node, label, outer = (rows[c].to_numpy() for c in ("node", "label", "outer"))
    band, main = rows["band"][0].as_py(), rows["main"][0].as_py()
    bands = np.stack(rows["bands"].to_numpy())
    fine = np.frombuffer(b"".join(rows["fine"].to_pylist()), np.uint8).reshape(len(rows), -1)
    left, right, found = np.flatnonzero(outer), np.flatnonzero(~outer), [np.zeros((2, 0), np.int64)]
    for start in range(0, len(left), ROWS):
        some = left[start : start + ROWS]
        wanted = (label[some, None] != label[right]) & ((label[right] == main) | (node[some, None] < node[right]))
        shared = np.count_nonzero(fine[some, None] == fine[right], axis=2)
        a, b = np.nonzero(wanted & (shared >= FINE_FROM * fine.shape[1]))
        a, b = some[a], right[b]
        same = bands[a] == bands[b]
        first = bands[a, same.argmax(axis=1)] == band if len(a) else np.zeros(0, bool)
        found.append(np.stack([np.minimum(node[a], node[b]), np.maximum(node[a], node[b])])[:, first])
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": a, "b": b})


def verified(pairs: DataFrame, texts: DataFrame, levels) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar enough."""
    # A pair is small but costly to verify, so pairs are dealt out by number, not by size.
    pairs = pairs.repartition(pairs.count() // PAIRS_PER_TASK + 1)

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(similarities(left, right, levels.value))

    return (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "left"}), "a").join(texts.withColumnsRenamed({"id": "b", "text": "right"}), "b")
            .where(similarity("left", "right") >= SIMILAR_FROM).select("a", "b"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return classes(read_table(spark, data_dir, "documents"))


def one_per_class(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest key of each class, with all its columns.

    Rows without a key have nothing to be told apart by and are kept.
    """
    found = classes(documents, key, text).select(F.col(key).alias("_key"), "class_id").distinct()
    leading = found.where(F.col("_key").isNotNull()).groupBy("class_id").agg(F.min("_key").alias("_key"))
    kept = documents.join(leading.select("_key"), F.col(key) == F.col("_key"), "left_semi")
    # Keys are normally unique; only a table that repeats one pays for a shuffle of whole rows.
    if not documents.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([key])
    return kept.unionByName(documents.where(F.col(key).isNull()))
