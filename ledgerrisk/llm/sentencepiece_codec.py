"""SentencePiece models run by the tokenizers library.

The model file is a protobuf message.  Its pieces, scores and settings are read
here and rebuilt as a tokenizer: the normaliser with its character map, the
prefix space, the marker for spaces, unigram scores or merges in order of score,
and byte fallback.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

from ledgerrisk.llm.segments import SegmentEncoder, before_spaces, nowhere, slices

MARK = "▁"
_BYTE = re.compile("<0x([0-9A-Fa-f]{2})>")
_SLICE = 1 << 20  # both libraries return Python lists, many times larger than their texts
UNIGRAM, BPE = 1, 2
#: Kinds of pieces in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message; nested messages and floats stay bytes."""
    place = 0

    def varint() -> int:
        nonlocal place
        value = shift = 0
        while True:
            byte = message[place]
            place += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while place < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield key >> 3, message[place : place + size]
        place += size


@dataclass
class Model:
    """What encoding needs from a model file; defaults are those of the format."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    prefix_space: bool = True
    remove_extra_spaces: bool = True
    unknown_surface: str = " ⁇ "


def parse_model(data: bytes) -> Model:
    model = Model()
    for number, value in fields(data):
        if number == 1:
            piece = {1: b"", 2: b"\0\0\0\0", 3: NORMAL} | dict(fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
        elif number == 2:
            settings = dict(fields(value))
            model.kind = settings.get(3, UNIGRAM)
            model.byte_fallback = bool(settings.get(35, 0))
            model.unknown_surface = settings.get(44, model.unknown_surface.encode()).decode()
        elif number == 3:
            settings = dict(fields(value))
            model.character_map = settings.get(2, b"")
            model.prefix_space, model.remove_extra_spaces = bool(settings.get(3, 1)), bool(settings.get(4, 1))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models can be rebuilt")
    return model


def _merges(model: Model) -> list[tuple[str, str]]:
    """Pairs of pieces that make a piece, best score first."""
    ids = {piece: place for place, (piece, _, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED)}
    found = [(-score, ids[piece[:cut]], ids[piece[cut:]], piece[:cut], piece[cut:])
             for piece, score, kind in model.pieces if kind == NORMAL
             for cut in range(1, len(piece)) if piece[:cut] in ids and piece[cut:] in ids]
    return [(left, right) for *_, left, right in sorted(found)]


class SentencePieceCodec:
    """Encodes and decodes texts as the model in ``data`` does."""

    def __init__(self, data: bytes, threads: int = 2):
        # The library reads these once, before its first batch in this process.
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        self.model, self.threads = parse_model(data), threads
        model = self.model
        unknown = next((place for place, piece in enumerate(model.pieces) if piece[2] == UNKNOWN), None)
        # Control and unused pieces keep their ids but match no text: encoded text has markers instead of spaces.
        names = [piece if kind not in (CONTROL, UNUSED) else f" {place}" for place, (piece, _, kind) in enumerate(model.pieces)]
        if model.kind == BPE:
            core = models.BPE({name: place for place, name in enumerate(names)}, _merges(model), fuse_unk=True,
                              unk_token=names[unknown] if unknown is not None else None, byte_fallback=model.byte_fallback)
        else:
            core = models.Unigram([(name, score) for name, (_, score, _) in zip(names, model.pieces)], unknown, model.byte_fallback)
        self.tokenizer = Tokenizer(core)
        # User-defined pieces are found before anything else.
        self.tokenizer.add_tokens([AddedToken(piece, normalized=True) for piece, _, kind in model.pieces if kind == USER_DEFINED])
        self.tokenizer.normalizer = normalizers.Replace(" ", MARK)
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
        if model.remove_extra_spaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
        self._clean = normalizers.Sequence(steps).normalize_str if steps else None
        self._written = pa.array([self._bytes(self.tokenizer.id_to_token(place) or "") for place in range(len(names))], pa.large_binary())
        # Words can be encoded apart if no piece reaches over the start of a run of spaces.
        apart = model.byte_fallback and not any(MARK in piece.lstrip(MARK) for piece, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED))
        self._segments = SegmentEncoder(self._encode_segments, before_spaces if apart else nowhere)

    def _encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(segments, add_special_tokens=False)]
        return np.concatenate(coded), np.fromiter(map(len, coded), np.int64, len(coded))

    def forget(self) -> None:
        """Empties the cache of encoded words."""
        self._segments.forget()

    def normalize(self, text: str | None) -> str:
        """The text that is encoded, with spaces instead of markers."""
        text = self._clean(text or "") if self._clean else text or ""
        return " " + text if text and self.model.prefix_space else text

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the place of each text's first one, with the total at the end."""
        return self._segments.encode(pa.array([self.normalize(t) for t in texts], pa.large_string()))

    @staticmethod
    def _bytes(piece: str) -> bytes:
        """What a piece stands for in a decoded text."""
        byte = _BYTE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace(MARK, " ").encode()

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The text of each run of ids, joined from the bytes of its pieces."""
        known = ids < len(self._written)
        parts = self._written.take(pa.array(np.where(known, ids, 0)))
        data = memoryview(parts.buffers()[2] or b"")
        places = np.frombuffer(parts.buffers()[1], np.int64)[: len(ids) + 1][starts].tolist() if len(ids) else [0] * len(starts)
        texts = []
        for row, (start, end) in enumerate(zip(places[:-1], places[1:])):
            own = slice(starts[row], starts[row + 1])
            try:
                text = str(data[start:end], "utf-8") if known[own].all() else None
            except UnicodeDecodeError:
                text = None
            if text is None:  # the library leaves out unknown ids and marks bytes that form no character
                text = self.tokenizer.decode(ids[own].tolist(), skip_special_tokens=False)
            texts.append(text.removeprefix(" ") if self.model.prefix_space else text)
        return texts


@lru_cache(maxsize=4)
def codec(data: bytes, threads: int) -> SentencePieceCodec:
    return SentencePieceCodec(data, threads)


@lru_cache(maxsize=4)
def _original(data: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=data)


def _encode(data: bytes, threads: int, verify: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_SLICE):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids, starts = codec(data, threads).encode(texts)
            rows = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[:-1], starts[1:])]
            parity = [None] * len(rows)
            if verify:
                parity = [np.array(own, "<u4").tobytes() == row
                          for own, row in zip(_original(data).encode(texts, num_threads=threads), rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(starts)), pa.array(rows, pa.binary()),
                                              pa.array(parity, pa.bool_())], ["doc_id", "n_tokens", "ids", "parity"])
        codec(data, threads).forget()
    return run


def _decode(data: bytes, threads: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_SLICE):
            parts = [x or b"" for x in batch.column(1).to_pylist()]
            starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in parts])]).astype(np.int64)
            texts = codec(data, threads).decode(np.frombuffer(b"".join(parts), "<u4"), starts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])
    return run


def read_model(path: str) -> bytes:
    """The model file, read where the job starts and sent to its tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: str, threads: int = 2, verify: bool = True,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and parity for each row.

    ``parity`` tells whether the sentencepiece library gives the same ids; it is
    null without ``verify``.  Null and empty texts have no ids.  Rows without an
    id, or that repeat one, are encoded like any other.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_encode(read_model(model), threads, verify), "doc_id long, n_tokens long, ids binary, parity boolean")


def decode_texts(encoded: DataFrame, model: str, threads: int = 2, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with the text of its ids in ``text``; null ids give the empty text."""
    rows = encoded.select(F.struct(*(c for c in encoded.columns if c not in ("text", ids_column))).alias("row"), F.col(ids_column).alias("ids"))
    schema = StructType().add("row", rows.schema["row"].dataType).add("text", StringType())
    return rows.mapInArrow(_decode(read_model(model), threads), schema).select("row.*", "text")
