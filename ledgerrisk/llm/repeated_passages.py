"""Passages that repeat across documents, found by level-wise doubling of word windows.

A passage of ``length`` words can only repeat if the shorter windows inside it
do.  So each ``length``-word window is first represented by one window of a
fraction of its length: the one with the smallest hash, which equal passages
choose alike and neighbouring passages mostly share.  Only passages whose
representative occurs in more than one document are extended to a
representative of twice the length, and so on up to the full length.  The last
level names the first document of each passage, and every later document
loses the words that such a passage covers.  There a passage is known by two
independent hashes of 96 bits in all, so that one collision deletes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerrisk.llm.storage import stored
from ledgerrisk.llm.words import split_words, window_hashes, word_hashes

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def levels(length: int, shortest: int = 20) -> list[int]:
    """Window lengths from the first level to ``length``, each at most twice the one before."""
    found = [length]
    while -(-found[0] // 2) >= shortest:
        found.insert(0, -(-found[0] // 2))
    return found


def representatives(hashes: np.ndarray, size: int, length: int) -> np.ndarray:
    """For each ``length``-word passage, the smallest hash of the ``size``-word windows inside it."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    least, reach, width = window_hashes(hashes, size), 1, length - size + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def second_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 32-bit hash of every run of ``length`` words; runs that collide in ``window_hashes`` differ here.

    Nearly all that the last level moves are hashes, so its size counts.
    """
    return (window_hashes(hashes * _SECOND, length) >> np.uint64(32)).astype(np.uint32)


def _alive(hashes: np.ndarray, found: pa.Scalar, size: int, length: int) -> np.ndarray:
    """Which passages have a representative of ``size`` words among ``found``."""
    known = found.values.to_numpy(zero_copy_only=False).view(np.uint64)
    return np.isin(representatives(hashes, size, length), known)


def _candidates(size: int, before: int | None, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From (id, text, found, doc): the representatives (id, window) of passages that survived the level ``before``.

    At the last level these are the passages themselves, and their second hash follows.
    """
    last = size == length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, windows, seconds = [], [], []
            for row in range(len(batch)):
                hashes = word_hashes(split_words(batch.column(1)[row].as_py()))
                chosen = representatives(hashes, size, length)
                second = second_hashes(hashes, length) if last else chosen
                if before and len(chosen):
                    alive = _alive(hashes, batch.column(2)[row], before, length)
                    chosen, second = chosen[alive], second[alive]
                distinct, places = np.unique(chosen, return_index=True)
                windows.append(distinct)
                seconds.append(second[places])
                ids.append(np.full(len(distinct), batch.column(0)[row].as_py(), np.int64))
            if ids:
                columns = [np.concatenate(ids), np.concatenate(windows).view(np.int64)]
                columns += [np.concatenate(seconds).view(np.int32)] if last else []
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_id", "window", "second"][:len(columns)])
    return run


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(text: str, found: pa.Scalar) -> tuple[str, int, int]:
        data = text.encode("utf-8", "surrogatepass")
        spans = [m.span() for m in _WORD.finditer(data)]
        repeated = _alive(word_hashes([data[a:b] for a, b in spans]), found, length, length)
        edges = np.zeros(len(spans) + 1, np.int64)
        starts = np.flatnonzero(repeated)
        edges[starts] += 1
        edges[starts + length] -= 1  # starts are distinct, and so are their ends
        covered = np.cumsum(edges)[:-1] > 0
        starts = [a for a, _ in spans] + [len(data)]
        head = data[: starts[0]]
        kept = b"".join(data[starts[i] : starts[i + 1]] for i in np.flatnonzero(~covered))
        return (head + kept).decode("utf-8", "surrogatepass"), len(spans), int(covered.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words, removed = [], [], []
            for text, found in zip(batch.column(0), batch.column(1), strict=True):
                text = text.as_py()
                row = cut(text, found) if found.is_valid and text else (text, len(split_words(text)), 0)
                for column, value in zip((texts, words, removed), row, strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), batch.column(2)],
                ["text", "n_words", "n_removed", "doc"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """``docs`` without the passages that an earlier document holds, plus n_words and n_removed.

    A word goes, with the white space after it, if any ``length`` consecutive
    words around it also occur in a document with a smaller id.  All passages
    are judged on the texts as given, so the first document keeps its words.
    ``n_words`` counts the words before, ``n_removed`` those taken out; columns
    of these names in ``docs`` are replaced.

    Null texts stay null and count no words.  Texts under ``length`` words and
    rows without an id are unchanged.  Rows that share an id are never compared
    with each other.  An empty table gives an empty result.
    """
    # Under its own name the text needs no alias, and Spark sees that the joins below read the same rows.
    rows = docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column),
                       F.struct(*(docs[c] for c in docs.columns if c != text_column)).alias("_doc"))
    # All levels and the last step join these rows by id, so the texts are moved once.
    texts, nothing = rows.filter("_id IS NOT NULL"), F.lit(None).cast("array<long>").alias("_found")
    alive, before = texts.select("_id", text_column, nothing, "_doc"), None
    for size in levels(length):
        keys = ["window", "second"] if size == length else ["window"]
        windows = alive.mapInArrow(_candidates(size, before, length), "_id long, window long" + ", second int" * (size == length))
        if before is None:
            windows = stored(windows, "passage-seeds")
        firsts = windows.groupBy(*keys).agg(F.min("_id").alias("first"))
        if size < length:
            firsts = windows.groupBy("window").agg(F.min("_id").alias("first"), F.max("_id").alias("last")).filter("first < last")
        shared = windows.join(firsts.select(*keys, "first"), keys)
        if size == length:
            shared = shared.filter("_id > first")
        found = shared.groupBy("_id").agg(F.collect_set("window").alias("_found"))
        alive, before = texts.join(found, "_id").select("_id", text_column, "_found", "_doc"), size

    added = {"n_words", "n_removed"}
    kept = [f for f in docs.schema if f.name != text_column]
    schema = StructType([StructField("text", docs.schema[text_column].dataType), *(StructField(c, LongType()) for c in ("n_words", "n_removed")),
                         StructField("doc", StructType(kept))])
    without_id = rows.filter("_id IS NULL").select(text_column, nothing, "_doc")
    done = (texts.join(found, "_id", "left").select(text_column, "_found", "_doc").union(without_id)
            .mapInArrow(_cut(length), schema))
    columns = [F.col("text").alias(c) if c == text_column else F.col("doc").getField(c).alias(c)
               for c in docs.columns if c not in added]
    return done.select(*columns, "n_words", "n_removed")
