"""Prepare a text corpus for training, in five stages.

Each stage takes the documents its predecessor kept. ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor
never makes an earlier stage run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.llm import byte_pairs, language, mixing, near_duplicates, quality_model
from autoledger.operators.staging import written
from autoledger.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language the corpus has; the rest keep their columns."""
    found = language.with_language(docs, language.fit(docs), into="_language")
    return found.where(F.col("_language.lang") != language.UNDETERMINED).select(*docs.columns)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality classifier, learned from the labels, rates as poor."""
    model = quality_model.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality_model.with_score(docs, model, score="_score").where(F.col("_score") >= quality_model.GOOD_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target weights; rare ones can repeat."""
    return mixing.sample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with a check that they decode to it."""
    ranks = byte_pairs.read_rank_file(byte_pairs.default_rank_file())
    return byte_pairs.checked_ids(docs.select("doc_id", "lang", "source", "text"), ranks)


STAGES = [
    ("language", identify_language),
    ("quality", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
