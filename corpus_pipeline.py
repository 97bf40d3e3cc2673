"""From raw documents to packed training sequences, in five stages that each work on what the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlake.llm import language, mixing, packing, quality, simhash
from parlake.llm.queries import tokenizer_file
from parlake.session import work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those in no language that the labels teach."""
    return language.known_language(docs, "text", "lang")


def keep_well_written(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.well_written(docs, "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each(docs, "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents so that sources get their target weights."""
    return mixing.mixed(docs, "doc_id", "source", mixing.word_count(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in a training sequence."""
    return packing.pack(docs, "doc_id", "text", tokenizer_file())


STAGES = [
    ("language ID", keep_known_languages),
    ("quality rules", keep_well_written),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is written and read again."""
    home = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{home}/{k}")
        docs = spark.read.parquet(f"{home}/{k}")
    return docs
