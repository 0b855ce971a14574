"""The corpus pipeline: raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps with all
their columns; the last one returns packed pieces.  Every stage's result is written to
the shared work folder and read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadfeed.llm import decontaminate, exact_dedup, language, packing, simhash
from roadfeed.session import written


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are in some language."""
    return language.identify_documents(docs).where("accepted").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.unique_rows(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return simhash.unique_documents(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark items."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    pieces = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", in_a_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontaminate", without_benchmarks),
    ("pack", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
