"""Exact duplicates by deterministic block naming.

Texts are cut into fixed-size blocks.  Equal blocks get one integer name, by
their place in a sorted order.  Then adjacent names are paired and each distinct
pair gets a name of its own, level by level, until one name is left per
document.  Names come from comparing contents and never from a hash of them, so
two documents share an identity only if their texts are equal.

Only the first level moves text, and no step gathers a group of copies: copies
meet as partial minimums, and every row looks its name up in a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.llm.storage import stored


def _named(frame: DataFrame, columns: list[str]) -> DataFrame:
    """Replaces ``columns`` by the integer ``name`` of their values, numbered in sorted order.

    The names are written before use, so a task that runs again finds the same ones.
    """
    names = stored(frame.select(*columns).distinct().orderBy(*columns)
                   .withColumn("name", F.monotonically_increasing_id()), "block-names")
    return frame.join(names, columns).drop(*columns)


def _identities(texts: DataFrame, block_bytes: int) -> DataFrame:
    """(document, level, name): documents with equal texts, and only those, agree in level and name."""
    last = F.greatest(F.lit(0), F.expr(f"(octet_length(text) - 1) div {block_bytes}").cast("int"))
    pieces = F.transform(F.sequence(F.lit(0), last),
                         lambda i: F.substring(F.col("text").cast("binary"), i * block_bytes + 1, F.lit(block_bytes)))
    blocks = texts.select("document", F.posexplode(pieces).alias("place", "block"))
    firsts = blocks.groupBy("block").agg(F.min(F.struct("document", "place")).alias("first"))
    # From here on a block is represented by the first place where it occurs.
    places = stored(blocks.join(firsts, "block").select("document", "place", "first"), "block-places")
    rows = _named(places, ["first"])

    finished, level = [], 0
    longest = places.agg(F.max("place")).first()[0] or 0
    while True:
        blocks_left = rows.groupBy("document").agg(F.max("place").alias("last"))
        single = blocks_left.filter("last = 0").select("document")
        finished.append(rows.join(single, "document").select("document", F.lit(level).alias("level"), "name"))
        if longest == 0:
            return reduce(DataFrame.union, finished)
        half = rows.join(single, "document", "left_anti").groupBy("document", F.expr("place div 2").cast("int").alias("pair"))
        pairs = half.agg(F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                         F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        pairs = stored(pairs.withColumnRenamed("pair", "place"), "block-pairs")
        rows, longest, level = _named(pairs, ["left", "right"]), longest // 2, level + 1


def text_key(text_column: str = "text") -> F.Column:
    """SHA-256 of a text in UTF-8, with null as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256))


def exact_duplicates(docs: DataFrame, block_bytes: int = 16384, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """For each document its group of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts, the one with the largest id stays (``keep_id``).  A null
    text equals the empty text.  ``group_size`` counts rows; rows that repeat
    both id and text count there but are returned once.  A row without an id
    stays only if no equal text has one.  An empty table gives an empty result.
    """
    texts = docs.select(F.struct(F.col(id_column).cast("long").alias("doc_id"), text_key(text_column).alias("sha")).alias("document"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    copies = texts.groupBy("document").agg(F.count("*").alias("copies"))
    members = stored(_identities(texts, block_bytes).distinct().join(copies, "document"), "text-identities")
    groups = members.groupBy("level", "name").agg(
        F.max("document.doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return members.join(groups, ["level", "name"]).select(
        "document.doc_id", "keep_id", "group_size",
        F.col("document.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("document.sha")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, chosen as in :func:`exact_duplicates`."""
    kept = exact_duplicates(docs, id_column=id_column, text_column=text_column).filter("kept")
    kept = kept.select(F.struct("doc_id", F.unhex("text_sha256").alias("sha")).alias("document"))
    rows = docs.select(F.struct(F.col(id_column).cast("long").alias("doc_id"), text_key(text_column).alias("sha")).alias("document"),
                       F.struct(*docs.columns).alias("row"))
    return (rows.join(kept, "document", "left_semi").dropDuplicates(["document"])
            .select(*(F.col("row").getField(c).alias(c) for c in docs.columns)))
