"""Ready-made jobs over the text tables of a source folder.

Each takes ``(spark, source_dir)``.  Tokenizer files are looked up in
``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.config import run_dir
from ledgerrisk.llm import (alignment, exact_duplicates, language, near_duplicates, packing, repeated_passages, sentencepiece_codec,
                            token_counts, token_files, vector_search)
from ledgerrisk.llm.storage import stored


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document with a SentencePiece model and decodes it again.

    Returns doc_id, n_tokens, ids_crc32, parity (the sentencepiece library
    gives the same ids) decoded_chars and decoded_sha256 of the text that decoding gives.
    """
    model = _tokenizer(tokenizer_dir, "piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode_texts(_table(spark, source_dir, "documents").withColumn("text", F.coalesce("text", F.lit(""))), model)
    decoded = sentencepiece_codec.decode_texts(encoded.withColumn("ids_crc32", F.crc32("ids")), model)
    return decoded.select("doc_id", "n_tokens", "ids_crc32", "parity", F.length("text").alias("decoded_chars"),
                          F.lower(F.sha2("text", 256)).alias("decoded_sha256"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of 5-word shingles share at least 85 % of their union."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"), percent=85, words=5)


def token_file_index(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files in a new folder and returns what the files hold per document."""
    folder = run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), folder, _tokenizer(tokenizer_dir, "byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third that the model never saw, for measuring accuracy.
    """
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit_languages(docs.filter(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score", F.size("spans").alias("n_spans")).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_spans")


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens; one row per piece of a document."""
    return pack_documents(_table(spark, source_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies; the ids themselves stay in the stored pieces."""
    pieces = stored(packing.token_pieces(docs, _tokenizer(tokenizer_dir, "word_bpe_49k.json"), end_id=0, capacity=2048), "token-pieces")
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages that an earlier document holds."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return repeated_passages.remove_repeated_passages(docs, length=50).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others, in steps of 1/64 per component."""
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = (_table(spark, source_dir, "embeddings").filter(F.col("embedding").isNotNull()).filter(~unusable)
               .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector")))
    return vector_search.top_inner_products(vectors.filter("id % 20 = 0"), vectors, k=20)


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the one of equal text that stays, and how many share the text."""
    return exact_duplicates.exact_duplicates(_table(spark, source_dir, "documents"))


def shared_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in every document."""
    aligned = alignment.align_tokenizers(_table(spark, source_dir, "documents").select("doc_id", "text"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"),
                                         _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))
    return aligned.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """The tokens of every document, and whether they are more than ``limit``."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
