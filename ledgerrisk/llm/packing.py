"""Packing token sequences: a grouping genetic algorithm over the histogram of piece lengths.

Documents are cut into pieces of at most the capacity, and pieces are placed
whole into sequences.  Which document a piece comes from does not matter for the
number of sequences, so the search works on how many pieces there are of each
length.  That table has at most ``capacity`` rows however large the corpus is.

A solution is a list of bin patterns with the number of bins of each pattern.
Crossover injects well-filled bins of one parent whole, drops the bins of the
other parent whose pieces are now placed twice, and puts the displaced pieces
back best-fit.  Spark tasks evolve separate islands; after each epoch every
island receives the best solution of its neighbour.  Every piece then takes one
slot of its length in the best solution.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerrisk.llm.segments import encoder, read_tokenizer, slices

#: A pattern lists (length, copies) from long to short; a solution counts bins by pattern.
Pattern = tuple[tuple[int, int], ...]
Solution = Counter

ISLANDS, GENERATIONS, POPULATION = 4, 40, 8
#: The search ends after so many epochs in a row without a gain, or at the lower bound.
PATIENCE = 3


def _size(pattern: Pattern) -> int:
    return sum(length * copies for length, copies in pattern)


def best_fit(waiting: Counter, bins: Solution, capacity: int, random: np.random.Generator | None = None) -> Solution:
    """Puts the ``waiting`` lengths, from long to short, each where the least space is left.

    Equal bins are filled together, so the work depends on how many different
    lengths there are and not on how many pieces.  With ``random``, order and
    copies in a bin vary, which mutation uses to find other patterns.
    """
    spaces: dict[int, list[list]] = {}
    for pattern, count in bins.items():
        spaces.setdefault(capacity - _size(pattern), []).append([pattern, count])
    order = sorted(spaces)

    def put(pattern: Pattern, count: int) -> None:
        space = capacity - _size(pattern)
        if space not in spaces:
            spaces[space] = []
            insort(order, space)
        spaces[space].append([pattern, count])

    queue = sorted(waiting.items(), key=lambda item: item[0] * (random.uniform(0.5, 1.5) if random else 1), reverse=True)
    for length, left in queue:
        while left:
            place = bisect_left(order, length)
            if place < len(order):
                space = order[place]
                pattern, count = spaces[space].pop()
                if not spaces[space]:
                    del spaces[space], order[place]
            else:
                space, pattern, count = capacity, (), left
            copies = min(space // length, left)
            if random:
                copies = int(random.integers(1, copies, endpoint=True))
            used = min(count, left // copies)
            put((*pattern, (length, copies)), used)
            if pattern and used < count:
                put(pattern, count - used)
            left -= used * copies
    packed = Counter()
    for group in spaces.values():
        for pattern, count in group:
            merged = Counter()
            for length, copies in pattern:
                merged[length] += copies
            packed[tuple(sorted(merged.items(), reverse=True))] += count
    return packed


def cross(giver: Solution, taker: Solution, demand: Counter, capacity: int, random: np.random.Generator) -> Solution:
    """``taker`` with some of the best-filled bins of ``giver`` in place of its own."""
    fullest = sorted(giver, key=_size, reverse=True)
    chosen = [p for p in fullest[: max(1, len(fullest) // 2)] if random.random() < 0.5] or fullest[:1]
    child, left = Counter(), Counter(demand)
    for source, patterns in ((giver, chosen), (taker, sorted(taker, key=_size, reverse=True))):
        for pattern in patterns:
            bins = min(source[pattern], *(left[length] // copies for length, copies in pattern))
            if bins:
                child[pattern] += bins
                left.subtract({length: copies * bins for length, copies in pattern})
    return best_fit(+left, child, capacity)


def _loosen(solution: Solution, capacity: int, random: np.random.Generator) -> Solution:
    """Takes the worst-filled bins and some others apart and packs their pieces again."""
    worst = sorted(solution, key=_size)[: 1 + len(solution) // 20]
    freed, kept = Counter(), Counter(solution)
    for pattern in {*worst, *(p for p in solution if random.random() < 0.3)}:
        for length, copies in pattern:
            freed[length] += copies * kept[pattern]
        del kept[pattern]
    return best_fit(freed, kept, capacity, random)


def _rank(solution: Solution, capacity: int) -> tuple[int, float]:
    """Fewer bins first, then the more unevenly filled, which leaves more room to gain."""
    return solution.total(), -sum(count * (_size(p) / capacity) ** 2 for p, count in solution.items())


def evolve(population: list[Solution], demand: Counter, capacity: int, seed: int, generations: int = GENERATIONS) -> list[Solution]:
    random = np.random.default_rng(seed)
    least = -(-sum(length * count for length, count in demand.items()) // capacity)
    population = sorted(population, key=lambda s: _rank(s, capacity))
    while len(population) < POPULATION:
        population.append(_loosen(population[-1], capacity, random))
    for _ in range(generations):
        population.sort(key=lambda s: _rank(s, capacity))
        if population[0].total() == least:
            break
        giver, taker = random.choice(len(population), 2, replace=False)
        child = cross(population[giver], population[taker], demand, capacity, random)
        population[-2:] = [child, _loosen(population[0], capacity, random)]
    return sorted(population, key=lambda s: _rank(s, capacity))


def solve(spark, demand: Counter, capacity: int) -> Solution:
    """The best packing that the islands find for ``demand`` (pieces by length)."""
    if not demand:
        return Counter()
    least = -(-sum(length * count for length, count in demand.items()) // capacity)
    islands = [[best_fit(demand, Counter(), capacity)]] * ISLANDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for island in batch.to_pylist():
                evolved = evolve(pickle.loads(island["population"]), demand, capacity, island["seed"])
                yield pa.RecordBatch.from_pydict({"seed": [island["seed"]], "population": [pickle.dumps(evolved)]})

    best, epoch, last_gain = islands[0][0].total(), 0, 0
    while best > least and epoch - last_gain < PATIENCE:
        rows = [(epoch * ISLANDS + k, pickle.dumps(island)) for k, island in enumerate(islands)]
        frame = spark.createDataFrame(rows, "seed long, population binary").repartition(ISLANDS, "seed")
        evolved = [pickle.loads(r.population) for r in sorted(frame.mapInArrow(run, frame.schema).collect())]
        islands = [[*own[:-1], neighbour[0]] for own, neighbour in zip(evolved, [*evolved[1:], evolved[0]], strict=True)]
        epoch += 1
        found = min(island[0].total() for island in islands)
        if found < best:
            best, last_gain = found, epoch
    return min((s for island in islands for s in island), key=lambda s: _rank(s, capacity))


def slots(solution: Solution) -> np.ndarray:
    """Rows (length, first rank, first sequence, copies in a bin, offset), sorted.

    The pieces of one length have ranks from 0; ``copies`` consecutive ranks
    share a sequence, starting at ``offset``.
    """
    rows, taken, sequence = [], Counter(), 0
    for pattern, bins in sorted(solution.items(), reverse=True):
        offset = 0
        for length, copies in pattern:
            rows.append((length, taken[length], sequence, copies, offset))
            taken[length] += copies * bins
            offset += length * copies
        sequence += bins
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place(table: np.ndarray, length: int, rank: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    spread = np.int64(1) << np.int64(40)  # a length has fewer pieces than this

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] * spread + table[:, 1]
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy() for c in (length, rank))
            row = table[np.searchsorted(keys, lengths * spread + ranks, "right") - 1]
            bins, copy = np.divmod(ranks - row[:, 1], row[:, 3])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(row[:, 2] + bins), pa.array(row[:, 4] + copy * lengths)],
                ["piece", "sequence_id", "offset"])
    return run


def pack(pieces: DataFrame, capacity: int = 2048, length_column: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset: where each lies, gapless, in a sequence of at most ``capacity``.

    ``pieces`` must give the same rows when read again, as stored tables do;
    lengths are from 1 to ``capacity``.  Columns named sequence_id or offset are
    replaced.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    rows = pieces.select(F.struct(*(c for c in pieces.columns if c not in ("sequence_id", "offset"))).alias("piece"),
                         F.col(length_column).cast("long").alias("length"))
    demand = Counter({r.length: r["count"] for r in rows.groupBy("length").count().collect()})
    table = slots(solve(spark, demand, capacity))

    # Ranks within a length: counted in shares, so that a common length is not one task's work.
    shares = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shared = rows.withColumn("share", F.pmod(F.xxhash64("piece"), F.lit(shares)))
    sizes = shared.groupBy("length", "share").count()
    before = sizes.select("length", "share", (F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "share").orderBy(F.xxhash64("piece"))) - 1
    ranked = (shared.withColumn("own", own).join(before, ["length", "share"])
              .select("piece", "length", (F.col("before") + F.col("own")).alias("rank")))
    piece = rows.schema["piece"].dataType
    schema = StructType().add("piece", piece).add("sequence_id", LongType()).add("offset", LongType())
    return ranked.mapInArrow(_place(table, 1, 2), schema).select("piece.*", "sequence_id", "offset")


def _pieces(definition: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in slices(batches):
            ids, starts = encode(batch.column(1))
            ids = np.insert(ids, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
            counts = -(-np.diff(starts) // capacity)
            owner = np.repeat(np.arange(len(counts)), counts)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = starts[owner] + number * capacity
            end = np.minimum(first + capacity, starts[owner + 1])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(owner)), pa.array(number.astype(np.int32)), pa.array(number * capacity),
                pa.array(end - first), pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(first, end)], pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids of each document and ``end_id``, cut into pieces of ``capacity`` with a shorter last one.

    Columns: doc_id, piece (from 0), start (ids before it in its document),
    length and ids (little-endian unsigned 32-bit integers).  A null or empty
    text is ``end_id`` alone; rows without an id, or that repeat one, are
    documents like any other.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_pieces(read_tokenizer(tokenizer), end_id, capacity),
                            "doc_id long, piece int, start long, length long, ids binary")
