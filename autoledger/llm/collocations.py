"""Collocations: phrases whose words stand together more often than their parts would by chance.

Every n-gram gets a Rabin-Karp fingerprint: words are hashed, prefix
polynomials over the word hashes are summed up once for a whole batch, and the
fingerprint of any phrase is a difference of two prefix sums. Tasks count
fingerprints before they shuffle them, each with a pointer to one occurrence.
A second, independent fingerprint tells phrases apart that share the first.

Most pairs of words are rare, even pairs of frequent words. So pairs are first
counted roughly, by half a fingerprint and without pointers, and only those that
can be frequent are counted exactly. Short phrases are counted before longer
ones: a phrase can only be frequent if all phrases inside it are. Those are
looked up in a bitmap of fixed size, which lets some rare phrases through but
holds back no frequent one. Frequent phrases alone are read from their texts,
and each must give its fingerprints again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from autoledger.llm import arrays
from autoledger.operators.staging import written
from autoledger.session import shared_dir
from autoledger.sources.tables import read_table

#: Longest phrase in words, least number of occurrences, and phrases returned per language.
LONGEST, OFTEN, MOST = 5, 100, 2_000
#: A phrase gives way to one that is a word longer and has at least this part of its occurrences, in percent.
ABSORBED_FROM = 100
#: The bitmap of frequent phrases has two to this power bits.
FILTER_BITS = 26
#: Counts a task holds before it puts equal ones together, and halves of fingerprints, which take a tenth of the memory.
HELD, HALVES_HELD = 1_000_000, 4_000_000

UNDETERMINED = "und"
#: Inside a piece, words are separated by spaces and tabs only.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
BLANK, WORD, BREAK = 0, 1, 2
KINDS = np.array([BREAK if i in BREAKS else BLANK if i in BLANKS else WORD for i in range(256)], np.uint8)
PHRASE = r"^[^\x20\x09.,;:!?\x0A-\x0D]+(?:[\x20\x09]+[^\x20\x09.,;:!?\x0A-\x0D]+){%d}"

ENTRY = "fingerprint long, second int, count long, doc long, place int"
#: The last bits of the second fingerprint hold the number of words.
SIZES = 15


def tables(seed: int) -> tuple[np.ndarray, np.uint64, np.uint64]:
    """A random value for each byte and place in a word, the base of the polynomials over words, and its inverse."""
    rng = np.random.default_rng(seed)
    base = int(rng.integers(1 << 60)) * 8 + 3
    values = rng.integers(1 << 63, size=(256, 64), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return (values * (KINDS == WORD)[:, None].astype(np.uint64)).ravel(), np.uint64(base), np.uint64(pow(base, -1, 1 << 64))


HASHES = [tables(21), tables(22)]


def powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)]))


class Words:
    """The words of some texts laid end to end, ready to give the fingerprint of any phrase."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, hashes: Sequence[tuple[np.ndarray, np.uint64, np.uint64]] = HASHES):
        kind, first = KINDS[data], np.zeros(len(data), bool)
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        word = kind == WORD
        starts = word.copy()
        starts[1:] &= first[1:] | ~word[:-1]
        self.starts = np.flatnonzero(starts)
        self.piece = np.cumsum(first | (kind == BREAK))[self.starts]
        self.owner = np.searchsorted(offsets, self.starts, "right") - 1
        begin = self.starts[0] if len(self.starts) else len(data)
        place = np.arange(begin, len(data)) - np.repeat(self.starts, np.diff(self.starts, append=len(data)))
        # What stands between words counts as zero. Places repeat after 64 bytes, with another factor.
        places, blocks = (arrays.ASCII_LOWER[data[begin:]].astype(np.int64) << 6) + (place & 63), place >> 6 & 0xFFFF
        self.prefixes = []
        for table, base, inverse in hashes:
            values = table[places] * arrays.POWERS[blocks] if blocks.any() else table[places]
            sums = np.add.reduceat(values, self.starts - begin) if len(self.starts) else np.zeros(0, np.uint64)
            prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(arrays.mixed(sums) * powers(base, len(sums))[:-1])])
            self.prefixes.append((prefix, powers(inverse, len(sums))))

    def __len__(self) -> int:
        return len(self.starts)

    def phrases(self, size: int) -> np.ndarray:
        """The first word of every phrase of ``size`` words."""
        first = np.arange(max(0, len(self) - size + 1))
        return first[self.piece[first] == self.piece[first + size - 1]]

    def fingerprint(self, i: int, first: np.ndarray, size: int | np.ndarray, language: np.ndarray) -> np.ndarray:
        """Fingerprint ``i`` of the phrases of ``size`` words from word ``first`` on, in a language given by a number."""
        prefix, inverse = self.prefixes[i]
        return arrays.mixed((prefix[first + size] - prefix[first]) * inverse[first] + language * (2 * np.uint64(i) + arrays.STEP) + np.uint64(size))

    def fingerprints(self, first: np.ndarray, size: int | np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Both fingerprints; the second one ends with the number of words."""
        one, two = (self.fingerprint(i, first, size, language) for i in range(2))
        return [one, (two.astype(np.uint32) & np.uint32(~SIZES & 0xFFFFFFFF) | np.asarray(size).astype(np.uint32)).view(np.int32)]


def slots(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def summed(entries: list[np.ndarray]) -> np.ndarray:
    """Entries with equal fingerprints put together; the first one's pointer stays."""
    entries = np.concatenate(entries, axis=1)
    order = np.argsort(entries[0], kind="stable")
    entries = entries[:, order]
    new = np.concatenate([[True], (entries[:2, 1:] != entries[:2, :-1]).any(axis=0)])[: entries.shape[1]]
    starts = np.flatnonzero(new)
    out = entries[:, starts]
    if len(starts):
        out[2] = np.add.reduceat(entries[2], starts)
    return out


def rough_counts(texts: DataFrame, size: int, fingerprint_bits: int) -> DataFrame:
    """Occurrences of the phrases of ``size`` words by the upper half of their fingerprint, the lower half being zero.

    Phrases that share a half are counted together, so no phrase has more occurrences than its half.
    """
    mask = np.uint64((1 << fingerprint_bits) - 1 << 64 - fingerprint_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(held: list[np.ndarray]) -> pa.RecordBatch:
            halves, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(halves.view(np.int32)), pa.array(counts)], ["half", "count"])

        held = [np.zeros(0, np.uint32)]
        for texts in batches:
            languages = texts["language"].to_numpy().view(np.uint64)
            for at, data, offsets in arrays.text_chunks(texts["text"]):
                words = Words(data, offsets, HASHES[:1])
                first = words.phrases(size)
                one = words.fingerprint(0, first, size, languages[at + words.owner[first]])
                held.append(((one & mask) >> np.uint64(32)).astype(np.uint32))
                if sum(map(len, held)) > HALVES_HELD:
                    yield batch(held)
                    held = [np.zeros(0, np.uint32)]
        yield batch(held)

    # Tasks have put equal halves together already; doing it again before the shuffle would take more memory than it saves rows.
    # There are many rows of few bytes, so partitions are twice as many as usual, and as their number is given, they are not merged.
    partitions = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = texts.select("language", "text").mapInArrow(count, "half int, count long").repartition(partitions, "half")
    return dealt.groupBy("half").agg(F.sum("count").alias("count")).select(F.shiftleft(F.col("half").cast("long"), 32).alias("fingerprint"), "count")


def phrase_counts(texts: DataFrame, sizes: Sequence[int], frequent: np.ndarray, known_size: int, fingerprint_bits: int) -> DataFrame:
    """Occurrences of the phrases of these sizes; the phrase of no words occurs once per word.

    Phrases of ``known_size`` words or more are only counted if all their parts of that size are in the bitmap ``frequent``.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequent)
    mask = np.uint64((1 << fingerprint_bits) - 1 << 64 - fingerprint_bits)

    def entries(texts: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids, languages = texts["doc"].to_numpy(), texts["language"].to_numpy().view(np.uint64)
        for at, data, offsets in arrays.text_chunks(texts["text"]):
            words = Words(data, offsets)
            language, doc, place = languages[at + words.owner], ids[at + words.owner], words.starts - offsets[words.owner]
            parts = np.arange(max(0, len(words) - known_size + 1))
            part = slots(words.fingerprint(0, parts, known_size, language[parts]) & mask)
            held = (known.value[part >> 3] >> (part & 7).astype(np.uint8) & 1).astype(bool)
            for size in sizes:
                if size == 0:
                    sums = np.bincount(words.owner, minlength=1)
                    first = np.flatnonzero(np.diff(words.owner, prepend=-1))
                    count = sums[words.owner[first]]
                else:
                    first = words.phrases(size)
                    if size >= known_size:
                        first = first[np.logical_and.reduce([held[first + i] for i in range(size - known_size + 1)])]
                    count = np.ones(len(first), np.int64)
                one, two = words.fingerprints(first, size, language[first])
                yield np.stack([(one & mask).view(np.int64), two, count, doc[first], place[first]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(held: np.ndarray) -> pa.RecordBatch:
            columns = [c.astype(np.int32) if i in (1, 4) else c for i, c in enumerate(held)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["fingerprint", "second", "count", "doc", "place"])

        held, size = [np.zeros((5, 0), np.int64)], 0
        for texts in batches:
            for some in entries(texts):
                held.append(some)
                size += some.shape[1]
                if size > HELD:
                    held = [summed(held)]
                    size = held[0].shape[1]
                    if size > HELD / 2:
                        yield batch(held[0])
                        held, size = [np.zeros((5, 0), np.int64)], 0
        yield batch(summed(held))

    return texts.select("doc", "language", "text").mapInArrow(count, ENTRY).groupBy("fingerprint", "second").agg(
        F.sum("count").alias("count"), F.min("doc").alias("doc"), F.min_by("place", "doc").alias("place")).withColumn("size", F.col("second").bitwiseAND(SIZES))


def bitmap(phrases: DataFrame) -> np.ndarray:
    """The slots of the phrases' fingerprints as a bitmap; its size does not depend on their number."""
    slot = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS) + 1
    blocks = phrases.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8).reshape(-1, 4096)
    for row in blocks.collect():
        out[row["block"] - 1] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return out.ravel()


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, often: int = OFTEN, key: str = "doc_id", text: str = "text", lang: str = "lang",
                     fingerprint_bits: int = 64) -> DataFrame:
    """``lang, phrase, size, count`` of every phrase of up to ``longest`` words with at least ``often`` occurrences.

    The empty phrase stands for any word: its count is the number of words of a
    language. Letters A to Z count as a to z. A null language is ``und``, a null
    text is empty. Keys only point to texts; they may repeat or be null.
    """
    if longest > SIZES:
        raise ValueError(f"phrases can have up to {SIZES} words")
    shared_dir(documents.sparkSession)
    language = F.coalesce(F.col(lang).cast("string"), F.lit(UNDETERMINED))
    texts = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(-1 << 63)).alias("doc"), language.alias("lang"), F.xxhash64(language).alias("language"), F.col(text).alias("text"))
    known = bitmap(rough_counts(texts, 2, fingerprint_bits).where(F.col("count") >= often))
    levels = [written(phrase_counts(texts, range(min(3, longest) + 1), known, 2, fingerprint_bits).where((F.col("count") >= often) | (F.col("size") == 0)))]
    # Few long phrases have frequent parts of three words only, so they are counted in one go.
    if longest > 3:
        known = bitmap(levels[0].where(F.col("size") == 3))
        levels.append(written(phrase_counts(texts, range(4, longest + 1), known, 3, fingerprint_bits).where(F.col("count") >= often)))
    found = reduce(DataFrame.unionByName, levels).withColumnRenamed("doc", "in_doc")

    # The text from the pointer on starts with the phrase. A pointer may also meet another text with the same key.
    rest = F.expr("cast(substring(cast(text as binary), place + 1) as string)")
    phrase = reduce(lambda other, size: F.when(F.col("size") == size, F.regexp_extract(rest, PHRASE % (size - 1), 0)).otherwise(other), range(1, longest + 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    phrase = F.regexp_replace(F.translate(phrase, upper, lower), r"[\x20\x09]+", " ")
    read = texts.join(found, F.col("doc") == F.col("in_doc")).select("lang", "language", phrase.alias("phrase"), "size", "fingerprint", "second", "count")
    mask = np.uint64((1 << fingerprint_bits) - 1 << 64 - fingerprint_bits)

    @F.arrow_udf("boolean")
    def verified(phrases: pa.Array, languages: pa.Array, size: pa.Array, fingerprint: pa.Array, second: pa.Array) -> pa.Array:
        out = [np.zeros(0, bool)]
        for at, data, offsets in arrays.text_chunks(phrases):
            words = Words(data, offsets)
            to = slice(at, at + len(offsets) - 1)
            first, count = np.searchsorted(words.owner, np.arange(len(offsets) - 1)), size.to_numpy()[to]
            right = np.bincount(words.owner, minlength=len(count)) == count
            one, two = words.fingerprints(first, np.where(right, count, 0), languages.to_numpy()[to].view(np.uint64))
            out.append(right & ((one & mask).view(np.int64) == fingerprint.to_numpy()[to]) & (two == second.to_numpy()[to]))
        return pa.array(np.concatenate(out))

    return written(read.where(verified("phrase", "language", "size", "fingerprint", "second")).select("lang", "phrase", "size", "count").distinct())


def collocations(documents: DataFrame, most: int = MOST, longest: int = LONGEST, often: int = OFTEN, **columns: str) -> DataFrame:
    """Each language's strongest phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase with ``a`` occurrences is cut in two where that speaks least for
    it: ``l`` and ``r`` count its parts, ``n`` all words, and the score is
    ``1000 a n / (l r)``, rounded down. Phrases that occur only inside one longer
    phrase are left out. Ties go to the more frequent, then to the smaller phrase.
    """
    phrases = frequent_phrases(documents, longest, often, **columns)
    words = F.split("phrase", " ")
    counted = lambda part, name: phrases.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    cuts = phrases.where("size > 1").select("lang", "phrase", F.col("count").alias("a"), "size", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("first"),
                       F.array_join(F.slice("words", F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("rest"))
    totals = phrases.where("size = 0").select("lang", F.col("count").alias("n"))
    scored = cuts.join(counted("first", "l"), ["lang", "first"]).join(counted("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    scored = scored.withColumn("above", wide["a"] * wide["n"] * 1000).withColumn("below", wide["l"] * wide["r"]).withColumn("score", F.expr("above div below"))
    scored = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))

    # Any longer phrase that takes the place of one also has a part that is one word longer and does.
    longer = phrases.where("size > 2").select("lang", "count", F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("size") - 1), " "), F.array_join(F.slice(words, F.lit(2), F.col("size") - 1), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("inside"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("inside") < ABSORBED_FROM * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
