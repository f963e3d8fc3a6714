"""From raw documents to training sequences, stage by stage.

Each stage takes what the one before it kept. All but the last return rows
with the columns of ``documents``; the last returns packed pieces of token ids.

    spark-submit --py-files stowage.zip corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.common import saved
from stowage.llm.decontaminate import drop_contaminated
from stowage.llm.line_dedup import drop_repeated_lines
from stowage.llm.packing import pack_documents
from stowage.llm.quality_rules import keep_good_documents
from stowage.llm.simhash import one_of_each_group
from stowage.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the basic rules or come from a rejected source."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that earlier documents hold, and count each text's characters anew."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
