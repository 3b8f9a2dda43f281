"""Token counts of whole texts by a two-tier lookup inside the tasks.

Texts are cut into pre-tokens, of which a few are very frequent.  Their lengths
in tokens are looked up in a small table that every task receives.  All others
are encoded where they occur, at most once while a worker's cache holds them.
So neither pre-tokens nor texts are shuffled.

The table is found in one pass over all texts.  Each slice of a few megabytes
reports the pre-tokens that make up at least one in ``FREQUENT`` of it, and those
whose reports together reach that share of the corpus enter the table.  It
therefore has at most ``FREQUENT`` rows, however large the corpus is, and holds
every pre-token with twice that share.  It changes the speed only, never a count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerrisk.llm.segments import beside_text, encoder, read_tokenizer, slices

FREQUENT = 1 << 16
CACHE_ENTRIES = 400_000

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _reports(definition: str, frequent: int) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=0):
            cut = encoder(definition).cut(batch.column(0))
            counts = np.bincount(cut.codes, minlength=len(cut.distinct))
            often = np.flatnonzero(counts * frequent >= len(cut.codes))
            # The null row carries the size of the slice.
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([cut.distinct.take(pa.array(often)).cast(pa.binary()), pa.nulls(1, pa.binary())]),
                pa.array(np.append(counts[often], len(cut.codes)))], ["pre_token", "n"])
    return run


def frequent_pre_tokens(docs: DataFrame, tokenizer: str, frequent: int = FREQUENT, text_column: str = "text") -> pa.Table:
    """At most ``frequent`` pre-tokens (bytes) with their lengths in tokens."""
    definition = read_tokenizer(tokenizer)
    reports = (docs.select(F.col(text_column).alias("text")).mapInArrow(_reports(definition, frequent), "pre_token binary, n long")
               .groupBy("pre_token").agg(F.sum("n").alias("n")).persist())
    total = reports.filter("pre_token IS NULL").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    table = reports.filter(F.col("pre_token").isNotNull() & (F.col("n") * frequent >= total)).select("pre_token").toArrow()
    reports.unpersist()
    own = encoder(definition)
    return table.append_column("length", pa.array(_lengths(own, table["pre_token"].to_pylist()), pa.int32()))


def _lengths(own, pre_tokens: list[bytes]) -> np.ndarray:
    lengths = np.ones(len(pre_tokens), np.int32)  # the string of a special token is one token
    plain = [place for place, piece in enumerate(pre_tokens) if piece not in own.special]
    lengths[plain] = own.encode_segments([pre_tokens[p] for p in plain])[1]
    return lengths


def _count(definition: str, table: pa.Table, text_column: str) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, cache = encoder(definition), {}
        frequent = table["pre_token"].combine_chunks().cast(pa.large_binary())
        frequent_lengths = table["length"].to_numpy()
        for batch in slices(beside_text(batches, text_column)):
            cut = own.cut(batch.column(1))
            place = pc.index_in(cut.distinct, frequent).fill_null(-1).to_numpy(zero_copy_only=False)
            lengths = np.zeros(len(place), np.int64)
            lengths[place >= 0] = frequent_lengths[place[place >= 0]]
            rare = np.flatnonzero(place < 0)
            pre_tokens = cut.distinct.take(pa.array(rare)).to_pylist()
            new = [p for p in pre_tokens if p not in cache]
            if len(cache) + len(new) > CACHE_ENTRIES:
                new, cache = pre_tokens, {}
            cache.update(zip(new, _lengths(own, new).tolist(), strict=True))
            lengths[rare] = [cache[p] for p in pre_tokens]
            before = np.concatenate([[0], np.cumsum(lengths[cut.codes])])
            n_bytes = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(np.diff(before[cut.first]))], ["row", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, frequent: int = FREQUENT, text_column: str = "text") -> DataFrame:
    """``docs`` with n_bytes (of the text in UTF-8) and n_tokens, as the tokenizers library counts them.

    ``tokenizer`` is a file of a byte-level or word BPE.  No begin, end or other
    tokens are added, and a special token's string inside a text is one token.
    A null or empty text has no tokens.  Repeated rows stay, and columns named
    n_bytes or n_tokens are replaced.  An empty table gives an empty result.
    """
    table = frequent_pre_tokens(docs, tokenizer, frequent, text_column)
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in ("n_bytes", "n_tokens"))).alias("row"))
    schema = StructType().add("row", rows.schema["row"].dataType).add("n_bytes", LongType()).add("n_tokens", LongType())
    return rows.mapInArrow(_count(read_tokenizer(tokenizer), table, text_column), schema).select("row.*", "n_bytes", "n_tokens")
