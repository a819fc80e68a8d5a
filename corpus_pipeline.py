"""Turns raw documents into packed token sequences for training, stage by stage.

Each stage takes (spark, docs, folder of tables) and works on all that the stage
before it kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    language_id,
    near_duplicates,
    packing,
    quality,
    queries,
    repeated_passages,
)
from tillroll.sources.tables import new_version, read_table, shared_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic and poor documents, by a model of the labelled ones."""
    model = quality.train(docs, queries.grades(read_table(spark, sf_dir, "labels")))
    return quality.keep_good(docs, model)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the documents name."""
    return language_id.keep_known(docs, language_id.train(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicates.group_near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of twenty words or more that occurred before out of the texts."""
    cut = repeated_passages.cut_repeats(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack_documents(docs, f"{queries.TOKENIZER_DIR}/byte_bpe_50k.json", end_id=0)


STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage."""
    folder = new_version(shared_root(spark, "corpus_pipeline"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
