"""Byte-level BPE: text to token ids by a rank file, and back to bytes.

Texts are split as the usual pattern of these vocabularies does:
contractions (``'s 't 're 've 'm 'll 'd``), runs of letters, of numbers or of
other symbols, each with one leading space, and white space, whose last
character is left to the next piece. No regular expression runs. Every code
point becomes a class; a class is a function from the splitter's state before
it to the state after it; and as composing functions is associative, all
prefixes are composed in blocks side by side. Pieces start where state and
class say so. Each distinct piece is merged once and then found in a cache.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import itertools
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from autoledger.llm import arrays
from autoledger.sources.tables import read_table

#: Memory for merged pieces and their ids per worker process; when full, the cache starts anew.
CACHED_BYTES = 48_000_000
#: What a cached piece takes besides its own bytes and ids.
PIECE_OVERHEAD = 170
#: Pieces longer than this many bytes are merged with a priority queue.
SHORT_PIECE = 64

LETTER, NUMBER, OTHER, SHORT_END, LONG_END, LAST_SPACE, LAST_BLANK, BLANK = range(8)
FRESH, LED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_BLANKS, ONE_LEFT, TWO_LEFT = range(8)
#: White space as the pattern's \\s means it.
BLANKS = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def step(state: int, kind: int) -> tuple[int, bool]:
    """State after a character of this class, and whether a piece starts at it."""
    if state in (ONE_LEFT, TWO_LEFT) and kind == LETTER:
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, BLANK: IN_BLANKS}
    if kind in (SHORT_END, LONG_END):
        if state in (LED, IN_OTHER):
            return IN_OTHER, False
        return (ONE_LEFT if kind == SHORT_END else TWO_LEFT), True
    if kind == LAST_SPACE:
        return LED, True
    if kind == LAST_BLANK:
        return FRESH, True
    return run[kind], not (state == run[kind] or state == LED and kind != BLANK)


@cache
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that runs of classes can compose to, their products, and the piece starts.

    Functions 0-7 are the classes; 8-15 are the same classes at a text's first
    character, where the state before does not matter.
    """
    functions = [tuple(step(s, kind)[0] for s in range(8)) for kind in range(8)]
    functions += [(step(FRESH, kind)[0],) * 8 for kind in range(8)]
    known = {f: i for i, f in reversed([*enumerate(functions)])}
    for f in functions:
        for g in functions[:16]:
            product = tuple(g[s] for s in f)
            if product not in known:
                known[product] = len(functions)
                functions.append(product)
    products = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    starts = np.array([[step(s, kind)[1] for kind in range(8)] + [True] * 8 for s in range(8)])
    return np.array(functions, np.uint8), products, starts


@cache
def code_point_classes() -> np.ndarray:
    table = np.full(0x110000, OTHER, np.uint8)
    for i in range(0x110000):
        major = unicodedata.category(chr(i))[0]
        if major in "LN":
            table[i] = LETTER if major == "L" else NUMBER
    table[BLANKS] = BLANK
    return table


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pieces start, for texts laid end to end."""
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    firsts = np.searchsorted(heads, offsets[:-1][np.diff(offsets) > 0])
    kinds = code_point_classes()[points].astype(np.uint16)

    padded = np.concatenate([points, np.zeros(3, np.uint32)])
    first = np.zeros(len(padded), bool)
    first[firsts] = True
    first[len(points):] = True
    one, two = padded[1:-2], padded[2:-1]
    here = (points == ord("'")) & ~first[1:-2]
    short = here & np.isin(one, [ord(c) for c in "stmd"])
    long = here & ~first[2:-1] & (np.isin(one, [ord("r"), ord("v")]) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
    kinds[short], kinds[long] = SHORT_END, LONG_END
    last = (kinds == BLANK) & ~first[1:-2] & (np.concatenate([kinds[1:], [BLANK]]) != BLANK)
    kinds[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BLANK)
    kinds[firsts] += 8
    return heads[starts_by_scan(kinds)]


def starts_by_scan(kinds: np.ndarray) -> np.ndarray:
    """Compose the classes' functions over all prefixes, block by block, and read off the starts."""
    functions, products, starts = automaton()
    width = int(np.sqrt(len(kinds))) + 1
    blocks = -(-len(kinds) // width)
    scan = np.zeros(blocks * width, np.uint16)
    scan[: len(kinds)] = kinds
    scan = np.ascontiguousarray(scan.reshape(blocks, width).T)
    for i in range(1, width):
        scan[i] = products[scan[i - 1], scan[i]]
    entry = list(itertools.accumulate(scan[-1, :-1], lambda state, f: functions[f, state], initial=FRESH))
    after = functions[scan, np.array(entry)].T.reshape(-1)[: len(kinds)]
    return np.flatnonzero(starts[np.concatenate([[FRESH], after[:-1]]), kinds])


class Vocabulary:
    """Ranks of a vocabulary, its tokens laid end to end, and the pieces merged so far."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, i in ranks.items():
            tokens[i] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(t) for t in tokens])
        self.sizes = np.diff(self.ends, prepend=0)
        self.forget()

    def forget(self) -> None:
        self.pieces = Pieces(self)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the adjacent pair of lowest rank is joined first, the leftmost on a tie."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > SHORT_PIECE:
            return self.merge_long(piece)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        never = len(self.sizes)
        pairs = [ranks.get(a + b, never) for a, b in itertools.pairwise(parts)]
        while pairs and (least := min(pairs)) < never:
            i = pairs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], never)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], never)
        return [ranks[p] for p in parts]

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges in time n log n, for pieces of any length."""
        ranks, n = self.ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(queue)

        def offer(left: int) -> None:
            if left >= 0 and end[left] < n and (rank := ranks.get(piece[left : end[end[left]]])) is not None:
                heapq.heappush(queue, (rank, left, end[end[left]]))

        while queue:
            _, left, stop = heapq.heappop(queue)
            if end[left] is None or end[left] == n or end[end[left]] != stop:
                continue
            middle, end[left] = end[left], stop
            end[middle] = None
            if stop < n:
                before[stop] = left
            offer(left)
            offer(before[left])
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return ids


class Pieces(dict):
    """Number of each piece seen; ``ids[ends[k - 1]:ends[k]]`` are the ids of piece ``k``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.new_ids, self.new_ends = [], []
        self.characters = 0

    def __missing__(self, piece: bytes) -> int:
        self.new_ids += self.vocabulary.merge(piece)
        self.new_ends.append(len(self.new_ids))
        self.characters += len(piece)
        number = self[piece] = len(self) + 1
        return number

    def full(self) -> bool:
        return self.characters + 4 * len(self.ids) + PIECE_OVERHEAD * len(self) > CACHED_BYTES

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` and ``ends``, with what was merged since the last call."""
        if self.new_ends:
            self.ends = np.concatenate([self.ends, len(self.ids) + np.array(self.new_ends)])
            self.ids = np.concatenate([self.ids, np.array(self.new_ids, np.int32)])
            self.new_ids, self.new_ends = [], []
        return self.ids, self.ends


@cache
def vocabulary(content: bytes) -> Vocabulary:
    """Parse a rank file: one base64 token and its id per line."""
    lines = (line.split() for line in content.splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(i) for token, i in lines})


def encoded_chunks(texts: pa.Array, words: Vocabulary) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first text, bytes, offsets, ids, cuts)`` of runs of whole texts: text ``i`` has the ids from ``cuts[i]`` to ``cuts[i + 1]``."""
    for at, data, offsets in arrays.text_chunks(texts):
        if words.pieces.full():
            words.forget()
        starts, found, raw = piece_starts(data, offsets) if len(data) else np.zeros(0, np.int64), words.pieces, data.tobytes()
        edges = [*starts.tolist(), len(raw)]
        pieces = np.fromiter((found[raw[a:b]] for a, b in itertools.pairwise(edges)), np.int64, len(starts))
        known, known_ends = found.tables()
        lengths = known_ends[pieces] - known_ends[pieces - 1]
        ends = np.cumsum(lengths)
        ids = known[np.repeat(known_ends[pieces] - ends, lengths) + np.arange(lengths.sum())]
        yield at, data, offsets, ids, np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]


def encode(texts: pa.Array, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and where each text's ids end."""
    chunks = [(ids, np.diff(cuts)) for _, _, _, ids, cuts in encoded_chunks(texts, words)] or [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
    ids, sizes = map(np.concatenate, zip(*chunks, strict=True))
    return ids, np.cumsum(sizes)


def decode(ids: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the tokens end to end, and where each token ends in them."""
    lengths = words.sizes[ids]
    ends = np.cumsum(lengths)
    return words.bytes[np.repeat(words.ends[ids] - ends, lengths) + np.arange(lengths.sum())], ends


def with_token_ids(df: DataFrame, rank_file: bytes, text: str = "text", into: str = "tokens") -> DataFrame:
    """``df`` with a struct of each text's token ``ids`` and the byte position where each token ``ends``.

    A null text encodes as an empty one. No special tokens are added or
    recognised. A column already called ``into`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("ids array<int>, ends array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        words = vocabulary(shared.value)
        ids, text_ends = encode(texts, words)
        cuts = np.concatenate([[0], text_ends])
        ends = np.concatenate([[0], np.cumsum(words.sizes[ids])])
        inside = ends[1:] - np.repeat(ends[cuts[:-1]], np.diff(cuts))
        cuts = pa.array(cuts.astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(cuts, pa.array(ids)), pa.ListArray.from_arrays(cuts, pa.array(inside.astype(np.int32)))],
            ["ids", "ends"])

    return df.withColumn(into, encoded(F.col(text)))


def decoded_bytes(spark: SparkSession, rank_file: bytes, ids: Column) -> Column:
    """The bytes that arrays of token ids stand for; null for a null array."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        words, out = vocabulary(shared.value), []
        for i in range(0, len(lists), 256):
            some = lists.slice(i, 256)
            data, ends = decode(some.flatten().to_numpy(), words)
            cuts = np.concatenate([[0], ends])[np.cumsum(some.value_lengths().fill_null(0).to_numpy())].tolist()
            raw = data.tobytes()
            out += [raw[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]
        return pa.array(out, pa.binary(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return joined(ids)


def read_rank_file(path: str) -> bytes:
    """A rank file beside the program that plans the job; workers get its content by broadcast."""
    with open(path, "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    return token_digests(spark, read_table(spark, data_dir, "documents"), rank_file).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def token_digests(spark: SparkSession, documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``documents`` with ``n_tokens`` and the digests of ids and decoded bytes.

    A worker encodes, decodes and digests some texts at a time, so only digests leave it.
    """
    shared = spark.sparkContext.broadcast(read_rank_file(rank_file or default_rank_file()))

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digested(texts: pa.Array) -> pa.Array:
        words, counts, of_ids, of_bytes = vocabulary(shared.value), [], [], []
        for _, _, _, ids, cuts in encoded_chunks(texts, words):
            data, ends = decode(ids, words)
            decoded, edges, numbers = data.tobytes(), np.concatenate([[0], ends])[cuts].tolist(), ids.tolist()
            counts += np.diff(cuts).tolist()
            of_ids += [hashlib.sha256(" ".join(map(str, numbers[a:b])).encode()).hexdigest() for a, b in itertools.pairwise(cuts.tolist())]
            of_bytes += [hashlib.sha256(decoded[a:b]).hexdigest() for a, b in itertools.pairwise(edges)]
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return documents.withColumn("_digests", digested(F.col("text"))).withColumns({c: F.col("_digests")[c] for c in names}).drop("_digests")


def checked_ids(df: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """``df`` with ``ids``, ``n_tokens`` and whether the ids decode to the text (``decodes``) in place of the text.

    Rows come back some at a time, so the ids of a large batch are never held at once. Columns with one of the new names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(rank_file)
    kept = [c for c in df.columns if c not in (text, "ids", "n_tokens", "decodes")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        for batch in batches:
            for at, data, offsets, ids, cuts in encoded_chunks(batch[text], words):
                decoded, ends = decode(ids, words)
                edges = np.concatenate([[0], ends])[cuts].tolist()
                raw, back, count = data.tobytes(), decoded.tobytes(), len(cuts) - 1
                right = [raw[a:b] == back[c:d] for (a, b), (c, d) in zip(itertools.pairwise(offsets.tolist()), itertools.pairwise(edges), strict=True)]
                new = [pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids)), pa.array(np.diff(cuts).astype(np.int32)), pa.array(right, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(at, count) for c in kept), *new], [*kept, "ids", "n_tokens", "decodes"])

    schema = StructType([*df.select(*kept).schema, StructField("ids", ArrayType(IntegerType())), StructField("n_tokens", IntegerType()), StructField("decodes", BooleanType())])
    return df.select(*kept, text).mapInArrow(encoded, schema)


def default_rank_file() -> str:
    """The 50k vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
