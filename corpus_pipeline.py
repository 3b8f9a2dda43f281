"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and works on what the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.llm.exact_duplicates import drop_exact_duplicates
from ledgerrisk.llm.language import UNDETERMINED, fit_languages, identify_languages
from ledgerrisk.llm.near_duplicates import drop_near_duplicates
from ledgerrisk.llm.queries import pack_documents
from ledgerrisk.llm.repeated_passages import remove_repeated_passages
from ledgerrisk.llm.storage import stored

#: A document stays if this share of its letters is in known languages.
LANGUAGE_SHARE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops texts without letters or in no known language, and fills in missing labels.

    The languages are those that the documents' own labels name; if none has a
    label, every text with letters stays.
    """
    model = fit_languages(docs)
    found = identify_languages(docs, model).filter(F.size("spans") > 0)
    if model.languages == [UNDETERMINED]:
        return found.select("row.*")
    return found.filter(F.col("known") >= LANGUAGE_SHARE).select(
        *(F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each distinct text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its 5-word shingles."""
    return drop_near_duplicates(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes out passages of 50 words and more that an earlier document holds, and documents left without words."""
    cut = remove_repeated_passages(docs, length=50).filter("n_removed = 0 OR n_removed < n_words")
    return cut.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places the tokens of all documents in sequences of at most 2048."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
