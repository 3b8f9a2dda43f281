"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures.

Each text becomes its set of word shingles and a signature of 40 MinHash
values, cut to 16 bits each.  The signature is split into 8 chunks of 5 values.
If two signatures differ in at most 15 values, some chunk differs in at most
one (pigeonhole), so every chunk is indexed five times, each time leaving
another value out.  Signatures that share such a key are candidates, and a
candidate becomes a link only if the full shingle sets are similar enough.

Groups of any size stay linear.  Texts with equal sets are one node.  In a
bucket, members are first compared with one pivot, the text that shares keys with
the most others: it lies in the middle of a family of edited copies, whichever of
them are in the table.  Pairs whose ends are already connected are never compared,
since they cannot change a component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerrisk.config import materialize
from ledgerrisk.llm.words import shingle_set

CHUNKS, CHUNK_VALUES = 8, 5
_BINS = [f"bins{i}" for i in range(16)]
_SEEDS = np.random.default_rng(20240607).integers(1, 2**63, (2, CHUNKS * CHUNK_VALUES), np.uint64)
_XOR, _TIMES = _SEEDS[0][:, None], _SEEDS[1][:, None] * np.uint64(2) + np.uint64(1)
_BLOCK = 1 << 14


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 40 MinHash values of a shingle set, 16 bits of each."""
    least = np.full(CHUNKS * CHUNK_VALUES, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), _BLOCK):
        block = (shingles[None, start : start + _BLOCK] ^ _XOR) * _TIMES
        np.minimum(least, block.min(axis=1), out=least)
    return (least >> np.uint64(16)).astype(np.uint16)


def _profiles(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(signature(shingles).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature"])
    return run


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key per chunk and left-out value: the four values that remain, and which four they are."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).astype(np.uint64)
        values = values.reshape(-1, CHUNKS, CHUNK_VALUES)
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for chunk in range(CHUNKS):
            keys = []
            for left_out in range(CHUNK_VALUES):
                key = np.zeros(len(values), np.uint64)
                for value in range(CHUNK_VALUES):
                    if value != left_out:
                        key = (key << np.uint64(16)) | values[:, chunk, value]
                tag = np.uint64(chunk * CHUNK_VALUES + left_out + 1)
                keys.append(((key ^ (key >> np.uint64(29))) * _TIMES[0] + tag * _XOR[1]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.tile(ids, CHUNK_VALUES))], ["key", "id"])


def _sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])
    return run


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def confirm_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets share at least ``percent`` of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b")
            .mapInArrow(_confirm(percent), "a long, b long"))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Labels spread along links and then jump to their label's own label, so
    the number of passes grows with the logarithm of a chain's length.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct()
    both = materialize(both)
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                         .select("id", F.least("id", "near").alias("component")))
    while True:
        heard = (both.join(labels, both.b == labels.id).groupBy(F.col("a").alias("id"))
                 .agg(F.min("component").alias("heard")))
        spread = labels.join(heard, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "heard").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        after = materialize(spread.join(jump, "component", "left").select(
            "id", "before", F.least("component", "further").alias("component")))
        settled = after.filter("component <> before").isEmpty()
        labels = after.select("id", "component")
        if settled:
            return labels


def _named(frame: DataFrame, components: DataFrame, column: str, to: str) -> DataFrame:
    """Adds the component of ``column``; an id without links is its own component."""
    names = components.select(F.col("id").alias(column), F.col("component").alias("_component"))
    return (frame.join(names, column, "left")
            .withColumn(to, F.coalesce("_component", F.col(column))).drop("_component"))


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, shingles in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            values = np.frombuffer(shingles.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(np.full(len(values), key))], ["shingle", "text"])


def _bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size of each text's set, and which of 1024 bins its shingles fall into, as the bits of 16 integers."""
    for batch in batches:
        sizes, filled = np.zeros(len(batch), np.int64), np.zeros((len(batch), 64 * len(_BINS)), bool)
        for row, shingles in enumerate(batch.column(2)):
            values = np.frombuffer(shingles.as_buffer(), np.uint64)
            sizes[row] = len(values)
            filled[row, values % np.uint64(filled.shape[1])] = True
        bits = np.packbits(filled, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes), *(pa.array(x) for x in bits.T)],
                                         ["id", "text", "size", *_BINS])


def _possible_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one bucket but of two components that could still be similar enough.

    A shingle that no other member has cannot be shared.  So two texts share at
    most the smaller number of their other shingles, which rules out nearly
    all pairs in a large family of loosely similar texts.  A bin that only one of
    two texts fills holds a shingle that the other lacks; that rules out pairs in
    a family just under the limit.  An id with several texts has the loosest limits
    of those that can have a link.
    """
    ids = members.select("id").distinct()
    texts = sets.join(ids, "id", "left_semi").withColumn("text", F.xxhash64("id", "shingles"))
    lonely = (texts.select("text", "shingles").mapInArrow(_shingle_rows, "shingle long, text long").groupBy("shingle")
              .agg(F.count("*").alias("texts"), F.min("text").alias("text")).filter("texts = 1")
              .groupBy("text").agg(F.count("*").alias("own_shingles")))
    sized = texts.select("id", "text", "shingles").mapInArrow(_bins, ", ".join(f"{c} long" for c in ("id", "text", "size", *_BINS)))
    limits = (sized.join(lonely, "text", "left")
              .withColumn("shareable", F.col("size") - F.coalesce("own_shingles", F.lit(0)))
              .filter((100 + percent) * F.col("shareable") >= percent * F.col("size"))
              .groupBy("id").agg(F.min("size").alias("size"), F.max("shareable").alias("shareable"),
                                 F.array(*(F.bit_and(b) for b in _BINS)).alias("always"), F.array(*(F.bit_or(b) for b in _BINS)).alias("ever")))
    shared_keys = members.groupBy("id").agg(F.collect_set("key").alias("keys"))  # at most one per index
    members = materialize(members.join(limits, "id").join(shared_keys, "id"))
    strangers = members.filter("own <> main")
    others = members.select("key", *(F.col(c).alias(f"{c}_b") for c in ("id", "own", "main", "size", "shareable", "always", "ever", "keys")))
    most = F.least("shareable", "shareable_b")
    similar = (100 + percent) * most >= percent * (F.col("size") + F.col("size_b"))
    apart = sum(F.bit_count(F.col(a)[i].bitwiseAND(F.bitwise_not(F.col(b)[i])))
                for i in range(len(_BINS)) for a, b in (("always", "ever_b"), ("always_b", "ever")))
    close = (100 - percent) * most >= percent * apart
    once = F.col("key") == F.array_min(F.array_intersect("keys", "keys_b"))  # a pair shares many keys but counts in one bucket
    return (strangers.join(others, "key").filter("own <> own_b AND (own_b = main_b OR id < id_b)").filter(similar).filter(close).filter(once)
            .select(F.col("id").alias("a"), F.col("id_b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 85, words: int = 5,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked if ``100 * intersection >= percent * union`` for
    their sets of distinct ``words``-word shingles.  ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the document that has it.

    Null and empty texts, and texts of white space, have no shingles and no
    links.  Rows without an id take no part: their component is null and they
    are kept.  Rows that share an id are one document that has the links of
    all its texts.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    profiles = materialize(texts.mapInArrow(
        _profiles(words), "doc_id long, n_shingles long, set_key binary, signature binary"))
    linkable = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(linkable.groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature")))

    keys = classes.select("id", "signature").mapInArrow(_index_keys, "key long, id long")
    shared = keys.groupBy("key").agg(F.count("*").alias("members"), F.min("id").alias("first"), F.max("id").alias("last"))
    buckets = materialize(keys.join(shared.filter("first < last").select("key", "members"), "key"))
    neighbours = buckets.groupBy("id").agg(F.sum("members").alias("near"))
    pivots = materialize(buckets.join(neighbours, "id").groupBy("key").agg(
        F.max_by("id", "near").alias("pivot"), F.max("near").alias("near")))
    buckets = materialize(buckets.select("key", "id").join(pivots, "key"))
    members = buckets.filter("id <> pivot")

    # Only texts that share a key with another are ever compared.
    involved = buckets.select("id").distinct()
    sets = materialize(texts.join(involved, texts.doc_id == involved.id).select("id", "text")
                       .mapInArrow(_sets(words), "id long, shingles binary").distinct())

    # First one comparison per text, with its most central pivot: this connects most of each group.
    first = members.groupBy(F.col("id").alias("a")).agg(F.max_by("pivot", "near").alias("b"))
    links = materialize(confirm_links(first, sets, percent))
    components = connected_components(links)

    # Then the candidate pairs whose ends are still apart, in the buckets that hold any.
    apart = materialize(_named(_named(buckets, components, "id", "own"), components, "pivot", "main"))
    mixed = apart.filter("own <> main").select("key").distinct()
    rest = _possible_pairs(materialize(apart.join(mixed, "key", "left_semi")), sets, percent)
    more = materialize(confirm_links(rest, sets, percent))

    # Equal sets under different ids, and one id with several texts, are links as well.
    same = (linkable.join(classes.select("set_key", "id"), "set_key").filter("doc_id <> id")
            .select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    components = connected_components(links.union(more).union(same))
    named = _named(profiles.select("doc_id", "n_shingles"), components, "doc_id", "component_id")
    return named.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group that :func:`near_duplicates` finds."""
    kept = (near_duplicates(docs, percent, id_column=id_column, text_column=text_column)
            .filter("kept").select(F.col("doc_id").alias("_kept_id")).distinct())
    return docs.join(kept, docs[id_column].cast("long").eqNullSafe(kept["_kept_id"]), "left_semi")
