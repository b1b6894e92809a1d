"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` applies them in
order and writes every stage's result to shared storage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake.llm.exact_dedup import drop_exact_copies
from creditlake.llm.mixing import mix_sources
from creditlake.llm.packing import pack_documents
from creditlake.llm.quality import score_quality
from creditlake.llm.simhash import drop_near_copies
from creditlake.llm.tables import written
from creditlake.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return scored.where("predicted = 1").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of exact copies."""
    return drop_exact_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_copies(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice, so that no source dominates."""
    return mix_sources(docs).select("doc.*")


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result is the packing of what they kept."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
