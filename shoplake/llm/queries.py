"""Reports of the text operators over a folder of tables.

Each is a function of the session and the folder that holds
``documents.parquet``. Tokenizer files are read from ``tokenizer_dir``, by
default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    byte_repeats,
    exact_dedup,
    filter_audit,
    language,
    licenses,
    ngram_join,
    packing,
    quality,
    sanitise,
    token_counts,
    unigram,
    word_repeats,
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per document, and which documents exceed 4,096 tokens."""
    return token_counts.count_tokens(documents(spark, data_dir), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each group that stays."""
    return exact_dedup.copy_groups(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 2,048 tokens."""
    return packing.pack(documents(spark, data_dir), _tokenizer("word_bpe_49k.json", tokenizer_dir), with_ids=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge(documents(spark, data_dir))


def document_encoding(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as token ids, and a digest of the text that they decode to."""
    model = _tokenizer("piece_bpe_32k.model", tokenizer_dir)
    decoded = unigram.encode(documents(spark, data_dir), model, ranked=True, decoded=True)
    return decoded.select("doc_id", "ids", F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of four fifths of them."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predicted = language.identify(docs, language.learn_profiles(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing words in every document, as counts and spans."""
    found = sanitise.find_spans(documents(spark, data_dir), carry=["doc_id"])
    listed = F.concat_ws(",", F.transform("spans", lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    words = F.concat_ws(",", F.transform("terms", lambda t: F.concat_ws(":", F.lit("term"), t.start, t.end)))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in sanitise.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"),
        F.concat_ws(",", F.when(F.size("spans") > 0, listed), F.when(F.size("terms") > 0, words)).alias("spans"),
    )


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by near-equal sets of five-word shingles."""
    return ngram_join.similar_documents(documents(spark, data_dir)).withColumnRenamed("n_ngrams", "n_shingles")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents."""
    left = byte_repeats.remove_repeated_bytes(documents(spark, data_dir))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 20-word sequences that occur earlier."""
    left = word_repeats.remove_repeated_words(documents(spark, data_dir))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove per language, at each step of every order."""
    return filter_audit.audit(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return licenses.find_licenses(documents(spark, data_dir))
