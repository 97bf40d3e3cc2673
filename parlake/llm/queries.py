"""The corpus operators applied to whole tables with production settings, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlake.llm import alignment, chosen_paths, compression, hosts, language, licenses, merkle, mixing, neighbours, packing, quality, simhash, tokens
from parlake.llm.text import id_remainder, read_table


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a byte model learnt from six sevenths of them; the rest is held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 7) == 2
    scored = compression.score_texts(documents, "doc_id", "text", ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents from two thirds of the labels; the rest is held out."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = language.fit(documents.where(~held_out), "text", "lang")
    found = language.identify(documents, "text", model, ["doc_id"])
    doc_id = F.col("kept.doc_id").alias("doc_id")
    return found.select(doc_id, "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


#: Verdicts that don't depend on reputation, with the hosts and paths they hold for.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block all pages; a page is bad if the document of its number is toxic or of low quality."""
    labels = read_table(spark, folder, "labels")
    bad = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    return hosts.judge_pages(read_table(spark, folder, "pages"), "page_id", "url",
                             labels.select(F.col("doc_id").alias("id"), bad.alias("bad")), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents and tell which ones to keep."""
    found = quality.measure_quality(read_table(spark, folder, "documents"), "doc_id", "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to source weights 5, 2, 1 and report how many words each one gives."""
    taken = mixing.mix(read_table(spark, folder, "documents"), "doc_id", "source", mixing.word_count(F.col("text")))
    return taken.select("kept.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all documents and mark those that are over a context of 1024."""
    found = tokens.count_tokens(read_table(spark, folder, "documents"), "text", tokenizer_file(), ["doc_id"])
    return found.select("kept.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), "doc_id", "text", tokenizer_file())


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents with their near copies."""
    found = simhash.near_copies(read_table(spark, folder, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("id") % 50 == 0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that all documents name or carry notices of."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"), "text", ["doc_id"])
    return found.select("kept.doc_id", *found.columns[1:])


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Check all documents against their manifest, after every second one may have lost its line breaks."""
    documents = read_table(spark, folder, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    damaged = F.when(id_remainder("doc_id", 2) == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    found = merkle.check_rows(documents, "doc_id", "source", merkle.row_digest([*fields, text]), merkle.row_digest([*fields, damaged]))
    return found.withColumnRenamed("id", "doc_id")


def shingle_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share most of their word shingles; the first of each group stays."""
    found = chosen_paths.near_copies(read_table(spark, folder, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens that two tokenizers make of all documents."""
    documents = read_table(spark, folder, "documents")
    found = alignment.align_tokens(documents, "doc_id", "text", tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")
