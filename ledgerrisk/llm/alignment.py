"""Which tokens of two tokenizers stand for the same text, and how often across a corpus.

Both tokenizers encode the same bytes.  Byte offsets where a token of each ends
cut a document into groups; within a group, every token of the first tokenizer is
linked with every token of the second.  The work inside a task is done on Arrow
columns: token lists are flattened beside the indices of their documents, running
sums of token lengths give end offsets, a hash join on (document, end) finds the
shared ones, and a grouped table counts the links.  Spark adds up the counts.

Statistics of a pair of ids need the whole corpus.  The most frequent pairs go to
every task as a table of at most ``FREQUENT`` rows; links of all other pairs are
joined with their counts in a shuffle, which has no hot keys left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerrisk.llm.segments import SegmentEncoder, before_spaces, encoder, nowhere, read_tokenizer, slices
from ledgerrisk.llm.sentencepiece_codec import BYTE, MARK, NORMAL, USER_DEFINED, parse_model, read_model
from ledgerrisk.llm.storage import stored

FREQUENT = 1 << 19
_SLICE = 1 << 19  # tokens take about a hundred times the memory of their text
_ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, place long, "
            "links array<long>, weights array<long>, held array<struct<link: long, documents: long>>")


@dataclass
class Side:
    """One tokenizer: its encoder, the bytes of each id, their lengths, and the ids as decimal text."""

    encode: SegmentEncoder
    pieces: pa.Array
    lengths: np.ndarray
    decimals: pa.Array


def _side(encode: SegmentEncoder, pieces: list[bytes]) -> Side:
    return Side(encode, pa.array(pieces, pa.large_binary()), np.array([len(p) for p in pieces]), pa.array(map(str, range(len(pieces))), pa.string()))


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is visible, else the next from U+0100."""
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + place): b for place, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_level_side(definition: str) -> Side:
    from tokenizers import Tokenizer

    characters, tokenizer = _byte_characters(), Tokenizer.from_str(definition)
    special = tokenizer.get_added_tokens_decoder()
    vocabulary = {number: piece for piece, number in tokenizer.get_vocab().items()}
    return _side(encoder(definition, special_strings=False), [
        piece.encode() if number in special else bytes(characters[c] for c in piece)
        for number, piece in ((n, vocabulary.get(n, "")) for n in range(max(vocabulary) + 1))])


@lru_cache(maxsize=2)
def sentencepiece_side(data: bytes) -> Side:
    """The sentencepiece library on texts that start with the space that it would add."""
    model, library = parse_model(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    own = [piece for piece, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)]
    apart = (model.byte_fallback and model.prefix_space and not model.character_map and not model.remove_extra_spaces
             and not any(MARK in piece.lstrip(MARK) for piece in own))

    def encode(segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = library.encode([s[1:] for s in segments], num_threads=1)
        return np.array([i for ids in coded for i in ids], np.uint32), np.fromiter(map(len, coded), np.int64, len(coded))

    return _side(SegmentEncoder(encode, before_spaces if apart else nowhere), [
        bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(MARK, " ").encode() for piece, _, kind in model.pieces])


def _buffer(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The joined bytes of a large binary or string column and where each value starts."""
    return (memoryview(texts.buffers()[2] or b""),
            np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1])


def _spells(side: Side, ids: np.ndarray, first: np.ndarray, texts: pa.Array) -> np.ndarray:
    """For each text whether its tokens' bytes are those of the text."""
    (want, start), (got, ends) = _buffer(texts), _buffer(side.pieces.take(pa.array(ids)))
    own = ends[first]
    return np.array([want[a:b] == got[c:d] for a, b, c, d in zip(start, start[1:], own, own[1:])], bool)


def _ends(lists: pa.LargeListArray, side: Side) -> pa.Table:
    """The tokens of all documents: document, id, end offset in it, and place in the column."""
    document, ids = pc.list_parent_indices(lists), pc.list_flatten(lists)
    reached = pc.cumulative_sum(pa.array(side.lengths).take(ids)).to_numpy()
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    before = np.concatenate([[0], reached])[offsets[:-1]]
    return pa.table({"document": document, "id": ids, "end": reached - before[document.to_numpy()], "place": np.arange(len(ids))})


def _joined_ids(tokens: pa.Table, first: np.ndarray, side: Side) -> pa.Array:
    """The ids of each group in decimal with commas in between."""
    return pc.binary_join(pa.ListArray.from_arrays(first.astype(np.int32), side.decimals.take(tokens["id"].combine_chunks())), ",")


def align(texts: pa.Array, a: Side, b: Side) -> tuple[dict[str, np.ndarray | list], pa.Table]:
    """Counts and digests of each text, and a table (document, link, weight) of its distinct pairs of ids.

    A link is the first id times 2**32 plus the second; its weight is how many pairs of tokens it stands for.
    """
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), filled, pa.scalar("", pa.large_string()))
    usable, lists = pc.not_equal(filled, "").to_numpy(zero_copy_only=False), []
    for side in (a, b):
        ids, first = side.encode.encode(spaced)
        usable = usable & _spells(side, ids, first, spaced)
        lists.append(pa.LargeListArray.from_arrays(first, pa.array(ids)))
    tokens_a, tokens_b = (_ends(column.filter(pa.array(usable)), side) for column, side in zip(lists, (a, b)))

    shared = tokens_a.select(["document", "end", "place"]).join(
        tokens_b.select(["document", "end", "place"]), ["document", "end"], join_type="inner", right_suffix="_b", use_threads=False)
    groups, firsts = [], []
    for tokens, column in ((tokens_a, "place"), (tokens_b, "place_b")):
        last = np.sort(shared[column].to_numpy())
        firsts.append(np.concatenate([[0], last + 1]))
        groups.append(np.repeat(np.arange(len(last)), np.diff(firsts[-1])))
    document = tokens_a["document"].to_numpy()[firsts[0][1:] - 1]  # of each group

    spelled = pc.binary_join_element_wise(_joined_ids(tokens_a, firsts[0], a), _joined_ids(tokens_b, firsts[1], b), "|")
    count = int(usable.sum())
    of_document = np.searchsorted(document, np.arange(count + 1)).astype(np.int32)
    digests = [hashlib.sha256(s).hexdigest() for s in pc.binary_join(pa.ListArray.from_arrays(of_document, spelled), ";").cast(pa.binary()).to_pylist()]

    sides = [pa.table({"group": group, "id": tokens["id"]}).group_by(["group", "id"], use_threads=False).aggregate([([], "count_all")])
             for group, tokens in zip(groups, (tokens_a, tokens_b))]
    pairs = sides[0].join(sides[1], "group", join_type="inner", right_suffix="_b", use_threads=False)
    link = (pairs["id"].to_numpy().astype(np.int64) << 32) + pairs["id_b"].to_numpy()
    rows = np.flatnonzero(usable)
    links = pa.table({"document": rows[document[pairs["group"].to_numpy()]], "link": link,
                      "weight": pairs["count_all"].to_numpy() * pairs["count_all_b"].to_numpy()})
    links = links.group_by(["document", "link"], use_threads=False).aggregate([("weight", "sum")]).rename_columns(["document", "link", "weight"])

    def spread(values: np.ndarray) -> np.ndarray:
        column = np.zeros(len(texts), np.int64)
        column[rows] = values
        return column

    of_text = {"n_a": spread(np.bincount(document_of(tokens_a), minlength=count)), "n_b": spread(np.bincount(document_of(tokens_b), minlength=count)),
               "n_groups": spread(np.diff(of_document)),
               "n_links": np.bincount(links["document"].to_numpy(), links["weight"].to_numpy(), len(texts)).astype(np.int64)}
    found = iter(digests)
    return of_text | {"groups_sha256": [next(found) if own else "" for own in usable]}, links


def document_of(tokens: pa.Table) -> np.ndarray:
    return tokens["document"].to_numpy()


def _align(definition: str, model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_side(definition), sentencepiece_side(model)
        place = TaskContext.get().partitionId() << 40  # a task has fewer rows than this
        for batch in slices(batches, size=_SLICE):
            columns, links = align(batch.column(1), a, b)
            order = np.argsort(links["document"].to_numpy(), kind="stable")
            links = links.take(pa.array(order))
            first = np.searchsorted(links["document"].to_numpy(), np.arange(len(batch) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(first, links[c].combine_chunks().cast(pa.int64())) for c in ("link", "weight")]
            names = ["row", *columns, "place", "links", "weights", "held"]
            counts = pa.list_(pa.struct({"link": pa.int64(), "documents": pa.int64()}))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns.values()), pa.array(place + np.arange(len(batch))),
                                              *lists, pa.nulls(len(batch), counts)], names)
            place += len(batch)
            # How many of these documents hold each link: one row for the slice.
            held = links.group_by("link", use_threads=False).aggregate([([], "count_all")])
            held = pa.StructArray.from_arrays([column.combine_chunks() for column in held.columns], ["link", "documents"])
            yield pa.RecordBatch.from_arrays([
                pa.nulls(1, batch.column(0).type), *(pa.nulls(1, pa.array(values).type) for values in columns.values()),
                pa.nulls(1, pa.int64()), *(pa.nulls(1, column.type) for column in lists),
                pa.ListArray.from_arrays([0, len(held)], held)], names)
        a.encode.forget()
        b.encode.forget()
    return run


def _look_up(table: pa.Table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.append(table["link"].to_numpy(), np.iinfo(np.int64).max)
        documents, best = np.append(table["documents"].to_numpy(), 0), np.append(table["best"].to_numpy(), False)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                lists, weights = batch.column(1), pc.list_flatten(batch.column(2)).to_numpy()
                owner, links = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()
                at = np.searchsorted(known, links)
                hit = known[at] == links
                weight = np.where(hit, weights, 0)
                sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
                np.add.at(sums[0], owner, weight * best[at])
                np.add.at(sums[1], owner, weight * documents[at])
                first = np.searchsorted(owner[~hit], np.arange(len(batch) + 1)).astype(np.int32)
                rest = [pa.ListArray.from_arrays(first, pa.array(column[~hit])) for column in (links, weights)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums), *rest], ["row", "n_best", "count_sum", "links", "weights"])
    return run


def _pair_counts(counts: DataFrame) -> DataFrame:
    """For each link: documents that hold it, and whether no other link of its first id is in more."""
    summed = counts.select(F.inline("held")).groupBy("link").agg(F.sum("documents").alias("documents"))
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("link", 32)))
    return stored(summed.withColumn("best", F.col("documents") == highest), "link-counts")


def _frequent(pairs: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` links reach in documents."""
    sizes = pairs.groupBy(F.floor(F.log2("documents")).alias("power")).count().collect()
    power = 64
    for size in sorted(sizes, key=lambda r: -r["power"]):
        most -= size["count"]
        if most < 0:
            break
        power = size["power"]
    return 1 << power if power < 63 else (1 << 63) - 1


def align_tokenizers(docs: DataFrame, byte_level: str, sentencepiece_model: str, frequent: int = FREQUENT, text_column: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text as the struct ``row``, with what its tokens under two tokenizers share.

    ``byte_level`` is a tokenizers file of a byte-level BPE, which encodes a
    space and the text; ``sentencepiece_model`` is a model file that adds that
    space itself.  Strings of special tokens are plain text.  Columns: n_a and
    n_b (tokens), n_groups, n_links (pairs of tokens in one group), n_best
    (links whose pair of ids is in as many documents as any other pair of its
    first id), count_sum (over links, the documents that hold their pair) and
    groups_sha256 of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, or one whose tokens do not spell it, has zeros and an
    empty digest.  Repeated rows are documents of their own.  An empty table
    gives an empty result.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c != text_column)).alias("row"), F.col(text_column).alias("text"))
    schema = StructType().add("row", rows.schema["row"].dataType)
    aligned = rows.mapInArrow(_align(read_tokenizer(byte_level), read_model(sentencepiece_model)),
                              StructType([*schema.fields, *StructType.fromDDL(_ALIGNED).fields]))
    aligned = stored(aligned, "token-links")

    pairs = _pair_counts(aligned.filter("held IS NOT NULL"))
    least = _frequent(pairs, frequent)
    table = pairs.filter(F.col("documents") >= least).toArrow().sort_by("link")
    of_document = aligned.filter("place IS NOT NULL")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    whole = of_document.select(F.struct("row", *numbers, "place").alias("row"), "links", "weights")
    schema = (StructType().add("row", whole.schema["row"].dataType).add("n_best", LongType()).add("count_sum", LongType())
              .add("links", whole.schema["links"].dataType).add("weights", whole.schema["weights"].dataType))
    seen = stored(whole.mapInArrow(_look_up(table), schema), "token-links-seen")
    rare = (seen.select(F.col("row.place").alias("place"), F.inline(F.arrays_zip("links", "weights")))
            .join(pairs.filter(F.col("documents") < least).withColumnRenamed("link", "links"), "links")
            .groupBy("place").agg(F.sum(F.when(F.col("best"), F.col("weights")).otherwise(0)).alias("rare_best"),
                                  F.sum(F.col("weights") * F.col("documents")).alias("rare_sum")))
    return (seen.withColumn("place", F.col("row.place")).join(rare, "place", "left")
            .select("row.row", "row.n_a", "row.n_b", "row.n_groups", "row.n_links",
                    (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "row.groups_sha256"))
