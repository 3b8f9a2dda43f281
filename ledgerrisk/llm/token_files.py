"""Token ids of a corpus as flat binary files that can be memory-mapped.

A corpus folder holds ``part-*.ids`` (unsigned little-endian integers, 16 bits
wide if the vocabulary allows it, else 32), beside each a ``part-*.index`` with
one row of 64-bit integers per document (id, first token, end token, 1 if the id
is null) and a table ``manifest``: each file's width, its documents and tokens,
and ``base``, the number of tokens in all files before it.  Together the files
hold the documents in ascending id order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.llm.segments import encoder, read_tokenizer, slices

_MANIFEST = "place long, file string, width int, documents long, tokens long"


def _writer(folder: str, definition: str, end_id: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        # A task that runs twice writes two files; the manifest names that of the run that counts.
        place = TaskContext.get().partitionId()
        name = f"part-{place:06d}-{uuid.uuid4().hex[:12]}"
        encode, tokens, documents = encoder(definition).encode, 0, 0
        with store.open_output_stream(f"{path}/{name}.ids") as ids_file, store.open_output_stream(f"{path}/{name}.index") as index_file:
            for batch in slices(batches):
                ids, starts = encode(batch.column(1))
                ids = np.insert(ids, starts[1:], end_id)
                starts = starts + np.arange(len(starts))
                ids_file.write(ids.astype(f"<u{width}").tobytes())
                doc_ids = batch.column(0)
                index = np.stack([doc_ids.fill_null(0).to_numpy(zero_copy_only=False), starts[:-1] + tokens, starts[1:] + tokens,
                                  doc_ids.is_null().to_numpy(zero_copy_only=False)], axis=1)
                index_file.write(index.astype("<i8").tobytes())
                tokens, documents = tokens + len(ids), documents + len(batch)
        if documents:
            yield pa.RecordBatch.from_pydict({
                "place": [place], "file": [name], "width": pa.array([width], pa.int32()), "documents": [documents], "tokens": [tokens]})
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes every text with the tokenizers file ``tokenizer`` and writes a new corpus folder.

    Each document ends with ``end_id``, so a null or empty text is that id
    alone.  Rows without an id come first; rows that share an id follow each
    other in an order that depends on their texts alone.  ``folder`` is a URI or
    path that all executors can write to.
    """
    definition = read_tokenizer(tokenizer)
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    highest = max(end_id, *encoder_ids(definition))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order, "text"))
    written = ordered.mapInArrow(_writer(folder, definition, end_id, 2 if highest < 1 << 16 else 4), _MANIFEST)
    # One row per file: their prefix sums place each file in the corpus.
    files = sorted(written.collect())
    bases = accumulate((f.tokens for f in files), initial=0)
    spark = docs.sparkSession
    rows = [(*file, base) for file, base in zip(files, bases)]
    spark.createDataFrame(rows, f"{_MANIFEST}, base long").coalesce(1).write.parquet(f"{folder}/manifest")


def encoder_ids(definition: str) -> tuple[int, int]:
    """Smallest and largest id of a tokenizer."""
    from tokenizers import Tokenizer

    ids = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values()
    return min(ids), max(ids)


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if store.get_file_info(path).size else np.empty(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def _reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                index = _mapped(store, f"{path}/{file['file']}.index", "<i8").reshape(-1, 4)
                ids = _mapped(store, f"{path}/{file['file']}.ids", f"<u{file['width']}")
                first = 0
                while first < len(index):
                    end = max(first + 1, int(np.searchsorted(index[:, 2], index[first, 1] + (1 << 20), "right")))
                    rows = index[first:end]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(rows[:, 0], mask=rows[:, 3] == 1), pa.array(rows[:, 1] + file["base"]),
                        pa.array(rows[:, 2] - rows[:, 1]),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in rows[:, 1:3]], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    first = end
    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a corpus folder: doc_id, start, n_tokens and ids.

    ``start`` counts the tokens of all documents before it.  ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(f"{folder}/manifest")
    return (files.repartition(max(1, files.count()), "file")
            .mapInArrow(_reader(folder), "doc_id long, start long, n_tokens long, ids binary"))
