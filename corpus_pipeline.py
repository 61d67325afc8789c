"""From raw documents to packed training sequences, as stages over saved tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from xmpforge.llm import packing, quality, secrets, simhash, substrings
from xmpforge.llm.common import save_table
from xmpforge.llm.queries import quality_model
from xmpforge.session import ship_package


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts."""
    model = quality_model(spark, docs, sf_dir)
    return quality.with_scores(docs, model).where(f"score >= {quality.ACCEPTED}D").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    ship_package(spark)
    return simhash.drop_near_duplicates(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go."""
    ship_package(spark)
    kept = substrings.remove_repeated_passages(docs)
    return kept.where("n_removed < n_words or n_words = 0").selectExpr(
        *(f"if(n_removed > 0, length(text), {c}) as {c}" if c == "n_chars" else c for c in docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with credentials masked."""
    masked = secrets.mask_secrets(docs, secrets.train(secrets.labelled_findings(spark)))
    return masked.selectExpr(
        *("if(exists(findings, f -> f.score >= 0.5D), length(text), n_chars) as n_chars" if c == "n_chars" else c
          for c in docs.columns))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token sequences with their places in training windows."""
    ship_package(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("substring dedup", fresh_passages),
    ("secret scans", without_secrets),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
