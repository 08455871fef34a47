"""Mix sources to target weights.

Iterative proportional fitting rakes the corpus's tokens, summed by source,
language and topic, until each of the three has its target shares. A document
then stands in the mix as often as its cell needs for that: those of common
cells at most once, those of rare cells several times if their tokens would not
suffice. Without given targets, large groups are damped: a group's target is
its share to the power ``DAMPING``, scaled to sum to one.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.operators.staging import written
from autoledger.sources.tables import read_table

DAMPING = 0.7
#: Tokens of the mix, repeats included, as a share of all tokens.
KEPT_SHARE = 0.8
#: Raking ends when no share is off its target by more than this part of it.
TOLERANCE = 0.01
#: Targets contradict each other if two sweeps leave more than this part of the largest miss.
SETTLED = 0.95


#: A word, or a part of a long one; in scripts written without blanks, a letter.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}\p{M}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]]{1,16}"


def words(text: Column) -> Column:
    """Words, as a cheap stand-in for tokens; at least one, so that every text has weight."""
    return F.greatest(F.lit(1), F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD))).cast("double")


def topic(text: Column) -> Column:
    """What kind of text it is: a table, marked-up text, or prose by length."""
    size = F.length(F.coalesce(text, F.lit("")))
    bars = size - F.length(F.replace(F.coalesce(text, F.lit("")), F.lit(" | "), F.lit("")))
    return (F.when(bars * 10 > size, "table").when(size < 500, "note").when(size < 3_000, "article").otherwise("long read"))


def damped_targets(cells: DataFrame, dimension: str, damping: float = DAMPING) -> DataFrame:
    """``dimension, target``: each value's share of the tokens to the power ``damping``, scaled to sum to one."""
    shares = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(damping)).alias("_power"))
    total = shares.agg(F.sum("_power")).first()[0] or 1.0
    return shares.select(dimension, (F.col("_power") / total).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], strict: bool = True) -> DataFrame:
    """``cells`` (dimensions and ``tokens``) with ``weight``, the share of the mix each cell should have.

    ``targets`` gives ``<dimension>, target`` for each dimension. A value
    without a target gets no weight. Sums travel pre-aggregated by value, and
    each step is written out, so neither a common value nor the number of
    sweeps makes a task or a plan large.

    Sweeps go on until all targets are met. If they come no closer, as no mix
    of the cells can meet all targets, this raises; with ``strict`` off it
    warns and returns the last sweep's weights.
    """
    cells = cells.withColumn("weight", F.col("tokens"))
    for dimension, target in targets.items():
        cells = cells.join(target.select(dimension, F.col("target").alias(f"_{dimension}")), dimension)
    cells = written(cells)
    misses = []
    while True:
        worst = 0.0
        for dimension in targets:
            sums = written(cells.groupBy(dimension).agg(F.sum("weight").alias("_sum"), F.first(f"_{dimension}").alias("_target")))
            off = sums.agg(F.max(F.abs(F.col("_sum") / F.nullif(F.col("_target"), F.lit(0.0)) - 1))).first()[0]
            worst = max(worst, off or 0.0)
            factor = F.coalesce(F.col("_target") / F.nullif(F.col("_sum"), F.lit(0.0)), F.lit(0.0))
            cells = written(cells.join(sums, dimension).withColumn("weight", F.col("weight") * factor).drop("_sum", "_target"))
        if worst <= TOLERANCE:
            break
        misses.append(worst)
        # The first sweep starts from plain tokens, so its miss says nothing.
        if len(misses) > 3 and worst > SETTLED * misses[-3]:
            missed = f"no mix meets all targets: one is missed by {worst:.0%} of it"
            if strict:
                raise ValueError(missed)
            warnings.warn(missed, stacklevel=2)
            break
    return cells.drop(*[f"_{d}" for d in targets])


def rates(cells: DataFrame, kept_share: float) -> DataFrame:
    """``cells`` with the ``rate`` at which the mix holds their documents, in proportion to weight over tokens.

    The mix is expected to hold ``kept_share`` as many tokens as the cells.
    Rates above one are not cut, as the mix would miss its targets then.
    """
    sums = cells.agg(F.sum("tokens"), F.sum("weight")).first()
    scale = kept_share * sums[0] / sums[1] if sums[1] else 0.0
    return cells.withColumn("rate", F.col("weight") / F.col("tokens") * scale)


def with_probability(documents: DataFrame, dimensions: dict[str, Column], tokens: Column, key: str = "doc_id",
                     targets: dict[str, DataFrame] | None = None, kept_share: float = KEPT_SHARE) -> DataFrame:
    """``documents`` with ``rate``, ``copies``, ``probability`` and ``sampled``.

    ``dimensions`` names the groupings; a null value is a group of its own.
    ``copies`` is how often the mix holds a document: its rate, rounded up if a
    hash of its key falls below the fraction and down otherwise, so reruns
    choose the same documents. ``probability`` is the chance of at least one
    copy, ``sampled`` whether there is one. Columns of these names are replaced.
    Given targets must be possible together; damped ones are met as far as they are.
    """
    named = {f"_{name}": F.coalesce(value.cast("string"), F.lit("")) for name, value in dimensions.items()}
    cells = documents.select(*[v.alias(k) for k, v in named.items()], tokens.alias("tokens"))
    cells = written(cells.groupBy(*named).agg(F.sum("tokens").alias("tokens")))
    strict = bool(targets)
    targets = {f"_{name}": t.withColumnRenamed(name, f"_{name}") for name, t in (targets or {}).items()}
    targets = {name: targets[name] if name in targets else damped_targets(cells, name) for name in named}
    cells = written(rates(rake(cells, targets, strict), kept_share).select(*named, F.col("rate").alias("_rate")))
    draw = F.pmod(F.xxhash64(F.lit(11), F.col(key)), F.lit(1 << 40)) / float(1 << 40)
    return (documents.withColumns(named).join(cells, [*named], "left")
            .withColumn("rate", F.coalesce("_rate", F.lit(0.0)))
            .withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
            .withColumn("probability", F.least(F.lit(1.0), F.col("rate")))
            .withColumn("sampled", F.col("copies") > 0).drop(*named, "_rate"))


def mixed(documents: DataFrame, kept_share: float = KEPT_SHARE, inside: str = "") -> DataFrame:
    """Documents with how often the mix holds them, raked by source, language and topic.

    ``inside`` is the prefix of their columns, if those are fields of a struct.
    """
    text = F.col(f"{inside}text")
    dimensions = {"source": F.col(f"{inside}source"), "lang": F.col(f"{inside}lang"), "topic": topic(text)}
    return with_probability(documents, dimensions, words(text), f"{inside}doc_id", kept_share=kept_share)


def sample(documents: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """The mix itself: each document as many times as the mix holds it, with its own columns only."""
    rows = documents.select(F.struct("*").alias("_row"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy")
    return mixed(rows, kept_share, "_row.").select("_row", copies).select("_row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability, choice and number of copies for every document."""
    return mixed(read_table(spark, data_dir, "documents")).select("doc_id", "source", "lang", "probability", "sampled", "copies")
