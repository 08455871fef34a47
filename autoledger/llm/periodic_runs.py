"""Runs: stretches of words that repeat with a period, found by enhanced suffix arrays.

All texts of a batch share one suffix array, in which no two suffixes of
different texts begin alike. A boundary between neighbouring suffixes with a
common prefix of some depth splits an interval in two. For each suffix ``i`` of
the smaller part, the inverse array tells whether ``i + depth`` or
``i - depth`` lies in the other part; if so, two copies of one word sequence
stand side by side: a square that cannot be moved to the right. Squares are
then rotated to the left as far as they go, and squares that end in the same
stretch merge into one run with the smallest period. No tree is built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm import arrays

#: A run has at least so many words and so many repeats of its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def first_equal(values: np.ndarray) -> np.ndarray:
    """For each of some sorted values, the place of the first one equal to it."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return np.repeat(starts, np.diff(starts, append=len(values)))


def rank_levels(symbols: np.ndarray) -> list[np.ndarray]:
    """``levels[k][i]``: rank of the ``2**k`` symbols from place ``i``, equal for equal ones; the last level has no ties.

    Only places that are still tied are sorted again. Every text must end in a symbol of its own.
    """
    order = np.argsort(symbols, kind="stable")
    first, ranks = first_equal(symbols[order]), np.empty(len(symbols), np.int64)
    ranks[order] = first
    levels, width = [ranks], 1
    while True:
        tied = np.bincount(first, minlength=1)[first] > 1
        places = order[tied]
        if not len(places):
            return levels
        old = ranks[places]
        keys = old * len(symbols) + ranks[places + width]
        by_key = np.argsort(keys)
        order, old = places[by_key], old[by_key]
        first = first_equal(keys[by_key])
        ranks = ranks.copy()
        ranks[order] = old + first - first_equal(old)
        levels.append(ranks)
        width *= 2


def common_after(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Number of equal symbols from two different places on."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        length += (levels[k][a + length] == levels[k][b + length]).astype(np.int64) << k
    return length


def common_before(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Number of equal symbols that end right before two places, of which ``a`` is the smaller."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        back = length + (1 << k)
        same = levels[k][np.maximum(a - back, 0)] == levels[k][b - np.minimum(back, a)]
        length += (same & (back <= a)).astype(np.int64) << k
    return length


def splits(boundaries: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """``low, boundary, high, depth`` of every boundary: it parts ranks ``low..boundary - 1`` from ``boundary..high``.

    Two suffixes whose common prefix has this depth lie on both sides of exactly one boundary of that depth.
    """
    found, stack, previous = [], [], -1
    for at, depth in zip([*boundaries.tolist(), -2], [*depths.tolist(), 0], strict=True):
        low = at - 1
        if at != previous + 1:
            found += [(start, place, previous, deep) for deep, place, start in stack]
            stack = []
        while stack and stack[-1][0] > depth:
            deep, place, low = stack.pop()
            found.append((low, place, at - 1, deep))
        stack.append((depth, at, low))
        previous = at
    return np.array(found, np.int64).reshape(-1, 4).T


def squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose two halves are followed by different symbols."""
    place_of = levels[-1]
    suffixes = np.empty(len(place_of), np.int64)
    suffixes[place_of] = np.arange(len(place_of))
    alike = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    low, middle, high, depth = splits(alike, common_after(suffixes[alike - 1], suffixes[alike], levels))
    left = middle - low <= high - middle + 1
    first, size = np.where(left, low, middle), np.where(left, middle - low, high - middle + 1)
    other_low, other_high = np.where(left, middle, low), np.where(left, high, middle - 1)
    ends = np.cumsum(size)
    some = np.repeat(np.arange(len(size)), size)
    suffix = suffixes[np.arange(len(some)) + (first - ends + size)[some]]
    depth = depth[some]
    after, before = place_of[suffix + depth], place_of[np.maximum(suffix - depth, 0)]
    opens = (after >= other_low[some]) & (after <= other_high[some])
    closes = (before >= other_low[some]) & (before <= other_high[some]) & (suffix >= depth)
    return np.concatenate([suffix[opens], suffix[closes] - depth[closes]]), np.concatenate([depth[opens], depth[closes]])


def runs_of(symbols: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """``start, end, period`` of all runs, by start, then period."""
    levels = rank_levels(symbols)
    start, period = squares(levels)
    end = start + 2 * period
    start = start - common_before(start, start + period, levels)
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    # A stretch also repeats with multiples of its period; the smallest comes first.
    new = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[: len(start)]
    kept = new & (end - start >= np.maximum(least_words, least_repeats * period))
    found = np.stack([start, end, period])[:, kept]
    return found[:, np.lexsort([found[2], found[0]])]


def collapse(texts: pa.Array, least_words: int, least_repeats: int) -> pa.Array:
    """Runs of each text, and its words without the repeats."""
    starts, lengths, periods, counts, collapsed = [], [], [], [], []
    for _, data, offsets in arrays.text_chunks(texts):
        raw, edges, numbers = data.tobytes(), offsets.tolist(), {}
        words = [raw[a:b].split() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        sizes = np.array([len(w) for w in words])
        flat = np.fromiter((numbers.setdefault(w, len(numbers)) for text in words for w in text), np.int64, sizes.sum())
        # Each text's words are followed by a symbol that occurs nowhere else.
        closing = np.cumsum(sizes + 1) - 1
        owner = np.repeat(np.arange(len(words)), sizes + 1)
        symbols = owner * (len(numbers) + 1) + len(numbers)
        inside = np.ones(len(symbols), bool)
        inside[closing] = False
        symbols[inside] += flat - len(numbers)
        start, end, period = runs_of(symbols, least_words, least_repeats)

        change = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        kept, text, first = np.cumsum(change[:-1]) == 0, owner[start], closing - sizes
        thinned = set(text.tolist())
        for i, own in enumerate(words):
            if i in thinned:
                own = [own[j] for j in np.flatnonzero(kept[first[i] : closing[i]]).tolist()]
            collapsed.append(b" ".join(own))
        starts.append(start - first[text])
        lengths.append(end - start)
        periods.append(period)
        counts.append(np.bincount(text, minlength=len(words)))
    if not collapsed:
        return pa.array([], pa.struct({"runs": pa.list_(pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))), "collapsed": pa.string()}))
    fields = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (starts, lengths, periods)], ["start", "length", "period"])
    ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), fields), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def with_runs(df: DataFrame, text: str = "text", into: str = "repeats", least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """``df`` with a struct of each text's ``runs`` and the text ``collapsed``.

    Words end at ASCII white space. A run is a stretch of at least
    ``least_words`` words in which words one period apart are equal, with at
    least ``least_repeats`` periods (two or more), that no neighbouring word continues. ``start``
    is a word number from 0. The collapsed text keeps the first period of each
    run and has one space between words. A null or blank text has no runs and
    collapses to an empty one. A column already called ``into`` is replaced.
    """
    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        return collapse(texts, least_words, least_repeats)

    return df.withColumn(into, found(F.col(text)))


def run_digests(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run is the first of those with most words; a text without runs has nulls there.
    """
    runs, found = F.col("_found.runs"), with_runs(df.select(key, text), text, "_found")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(key, F.size(runs).cast("long").alias("n_runs"), longest.alias("_longest"),
                        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("_found.collapsed").cast("binary"), 256).alias("collapsed_sha256")).select(
        key, "n_runs", (-F.col("_longest.before")).alias("start"), F.col("_longest.length").alias("length"), (-F.col("_longest.finer")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.finer").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
