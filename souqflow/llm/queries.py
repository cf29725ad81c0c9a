"""Corpus reports over a folder of tables, one function per operator.

Each reads whole tables and runs one operator with the settings used in production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from . import (collocations, language_id, line_dedup, packing, page_text, quality_model, quality_rules, simhash,
               suffix_dedup, unigram, vector_dedup)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document goes in training sequences of 1,024 tokens.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(_documents(spark, folder), ranks)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50-byte passages of earlier ones."""
    return suffix_dedup.passage_report(_documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.simhash_groups(_documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document stand in an earlier one."""
    return line_dedup.line_report(_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether the adaptive rules keep it."""
    return quality_rules.apply_quality_rules(_documents(spark, folder))


def unigram_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Subword ids of each document by the best unigram segmentation, and the text that they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return unigram.decode_documents(unigram.encode_documents(_documents(spark, folder), model), model)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return vector_dedup.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, and whether it stands out from the next one.

    A quarter of the documents, chosen by the CRC-32 of their id, is held out from learning.
    """
    docs = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    dictionaries = language_id.learn_dictionaries(docs.where(~held_out))
    return language_id.identify_languages(docs, dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones."""
    docs = _documents(spark, folder)
    model = quality_model.fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_model.score_quality(docs, model)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_collocations(_documents(spark, folder))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page without anything around it."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return page_text.extract_main_text(pages, page_text.fit_page_model()).withColumn(
        "n_chars", F.char_length("text").cast("long"))
