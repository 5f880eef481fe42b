"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes all documents that the one before it kept.  All but the last
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxsavings.llm import decontamination, quality, sampled_pieces, simhash, suffix_dedup
from fxsavings.llm.stages import read_table, stage


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.first_of_groups(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    return suffix_dedup.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with one sampled segmentation each."""
    return sampled_pieces.encode_sampled(docs, sampled_pieces.default_model())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), "corpus")
    return docs
