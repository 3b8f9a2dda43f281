"""Exact top-k inner products, in order of descending vector length.

Vectors are sorted by norm and cut into blocks.  Every query block first meets the
longest vectors, which gives each query a score that its answers must reach.  A
further block is only joined to query blocks that its norms could still serve.
Inside a pair of blocks, an orthogonal rotation puts most of each vector's length
into its first components: the product of those, plus the Cauchy-Schwarz bound on
the rest, rules out most candidates, and only the others are computed in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerrisk.llm.storage import stored

VECTOR_BLOCK, QUERY_BLOCK = 2048, 512
_BLOCK = "block long, norm double, ids binary, vectors binary"


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Integer vectors as rows; short ones end in zeros."""
    rows = np.zeros((len(column), size), np.int64)
    lengths = np.diff(column.offsets.to_numpy())
    rows[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _products(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _matrix(batch.column(0), size).astype(float)
            total += rows.T @ rows
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "value"])
    return run


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Right singular vectors of the whole table, from size x size sums of products."""
    sums = vectors.select("vector").mapInArrow(_products(size), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(size * size)
    for row in sums.collect():
        total[row.cell] = row.value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def _blocks(size: int, rows_in_block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, vector, norm, partition) as one row per block of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, block = [], 0

        def made(table: pa.Table) -> pa.RecordBatch:
            norms = table["norm"].to_numpy()
            ids, vectors = table["id"].to_numpy(), _matrix(table["vector"].combine_chunks(), size)
            return pa.RecordBatch.from_pydict({
                "block": [table["partition"][0].as_py() * (1 << 32) + block], "norm": [norms.max()],
                "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})

        for batch in batches:
            waiting.append(batch)
            while sum(map(len, waiting)) >= rows_in_block:
                table = pa.Table.from_batches(waiting)
                yield made(table.slice(0, rows_in_block))
                waiting, block = table.slice(rows_in_block).to_batches(), block + 1
        if sum(map(len, waiting)):
            yield made(pa.Table.from_batches(waiting))
    return run


def best_products(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of up to ``k`` best vectors per query that reach the query's floor."""
    head = max(1, rotation.shape[0] // 4)
    turned_q, turned_v = queries @ rotation, vectors @ rotation
    rest_q, rest_v = (np.sqrt((x[:, head:] ** 2).sum(axis=1)) for x in (turned_q, turned_v))
    bound = turned_q[:, :head] @ turned_v[:, :head].T + np.outer(rest_q, rest_v)
    slack = 1e-9 * np.sqrt((queries.astype(float) ** 2).sum(axis=1).max() * (vectors.astype(float) ** 2).sum(axis=1).max()) + 1e-6
    alive = (bound >= floors[:, None] - slack) & (query_ids[:, None] != ids[None, :])
    query, vector = np.nonzero(alive)
    # Integer products are exact in floating point as long as they fit in 53 bits.
    exact = np.float64 if slack < 2**52 * 1e-9 else np.int64
    left, right = queries.astype(exact), vectors.astype(exact)
    if len(query) > alive.size // 16:
        scores = (left @ right.T)[query, vector].astype(np.int64)
    else:
        scores = np.concatenate([np.zeros(0, exact), *(np.einsum("ij,ij->i", left[query[i : i + 65536]], right[vector[i : i + 65536]])
                                                       for i in range(0, len(query), 65536))]).astype(np.int64)
    order = np.lexsort((ids[vector], -scores, query))
    query, vector, scores = query[order], vector[order], scores[order]
    place = np.arange(len(query)) - np.searchsorted(query, query, "left")
    first = place < k
    return query[first], ids[vector[first]], scores[first]


_ANSWER = "array<struct<query_id: bigint, vec_id: bigint, score: bigint>>"
_OPENED = f"q_block long, q_ids binary, q_vectors binary, floors binary, need double, found {_ANSWER}"


def _search(rotation: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joined blocks in, query blocks out: each with its answers here and the scores that later ones must reach."""
    size = len(rotation)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, own, rows, floors, ids, vectors in zip(*batch.columns, strict=True):
                query_ids, ids = (np.frombuffer(x.as_buffer(), np.int64) for x in (own, ids))
                queries, vectors = (np.frombuffer(x.as_buffer(), np.int64).reshape(-1, size) for x in (rows, vectors))
                opening = not floors.is_valid
                floors = np.full(len(query_ids), -np.inf) if opening else np.frombuffer(floors.as_buffer())
                query, found, scores = best_products(queries, query_ids, floors, vectors, ids, rotation, k)
                answers = pa.StructArray.from_arrays([pa.array(query_ids[query]), pa.array(found), pa.array(scores)],
                                                     ["query_id", "vec_id", "score"])
                last = np.flatnonzero(np.bincount(query, minlength=len(query_ids)) >= k)
                floors = floors.copy()
                floors[last] = np.maximum(floors[last], scores[np.searchsorted(query, last, "right") - 1])
                lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
                # The shortest vector that could still answer any query of the block.
                need = np.divide(floors, lengths, out=np.zeros(len(floors)), where=(floors > 0) & (lengths > 0)).min()
                yield pa.RecordBatch.from_arrays([
                    pa.array([block.as_py()]), pa.array([own.as_py() if opening else None], pa.binary()),
                    pa.array([rows.as_py() if opening else None], pa.binary()), pa.array([floors.tobytes()]),
                    pa.array([need * (1 - 1e-9)]), pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), answers)],
                    ["q_block", "q_ids", "q_vectors", "floors", "need", "found"])
    return run


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product: query_id, rank, vec_id, score.

    Both tables have the columns id (long) and vector (array<long>).  A query's
    own id is no answer to it; equal scores go to the smaller id.  Null ids and
    vectors take no part.  Vectors of unequal size are compared as if the
    shorter one ended in zeros.  Of queries that share an id, one counts.  With
    fewer than ``k`` other vectors all are returned, and an empty table gives an
    empty result.  Scores must fit in 64 bits.
    """
    part = F.spark_partition_id().cast("long").alias("partition")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))).alias("norm")
    vectors = stored(vectors.dropna().select("id", "vector", norm), "vectors")
    queries = stored(queries.dropna().groupBy("id").agg(F.min("vector").alias("vector")).select("id", "vector", norm), "queries")
    size = max(1, *(t.agg(F.max(F.size("vector"))).first()[0] or 0 for t in (vectors, queries)))
    rotation = _rotation(vectors, size)

    longest_first = vectors.repartitionByRange(F.desc("norm"), "id").sortWithinPartitions(F.desc("norm"), "id")
    blocks = stored(longest_first.select("id", "vector", "norm", part).mapInArrow(_blocks(size, VECTOR_BLOCK), _BLOCK), "vector-blocks")
    asked = stored(queries.select("id", "vector", "norm", part).mapInArrow(_blocks(size, QUERY_BLOCK), _BLOCK), "query-blocks")
    search = _search(rotation, k)

    # Every query block meets the longest vectors first, and then the blocks that its floors leave open.
    numbered = stored(blocks.select("block", "norm").withColumn("place", F.row_number().over(Window.orderBy(F.desc("norm"), "block"))), "block-order")
    blocks = blocks.drop("norm").join(numbered, "block").select("place", "ids", "vectors")
    asked = asked.select(F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    opened = stored(asked.withColumn("place", F.lit(1)).join(blocks.filter("place = 1"), "place")
                    .select("q_block", "q_ids", "q_vectors", F.lit(None).cast("binary"), "ids", "vectors")
                    .mapInArrow(search, _OPENED), "first-answers")
    # Blocks lie in order of norm, so those that a query block still needs end at one place: the last norm before its need.
    marks = numbered.select("norm", "place", F.lit(None).cast("long").alias("q_block")).union(
        opened.select("need", F.lit(None).cast("int"), "q_block"))
    so_far = Window.orderBy(F.desc("norm"), F.col("q_block").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = marks.withColumn("end", F.max("place").over(so_far)).filter("q_block IS NOT NULL AND end >= 2")
    pairs = ends.select("q_block", F.explode(F.sequence(F.lit(2), "end")).alias("place"))
    further = (pairs.join(blocks, "place").join(opened, "q_block").repartition("q_block", "place")
               .select("q_block", "q_ids", "q_vectors", "floors", "ids", "vectors").mapInArrow(search, _OPENED))
    answers = opened.select(F.inline("found")).union(further.select(F.inline("found")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
