"""Whole-text tokenization that encodes each distinct segment once.

A text is cut only where the tokenizer itself always starts a new word, so
joining the ids of its segments gives exactly the ids of the whole text.  Words
repeat a lot, and most segments are found in a cache.
"""

from __future__ import annotations

import ctypes
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SLICE_BYTES = 4 << 20
#: Segments kept from slice to slice; the least recently used half goes when it is full.
CACHE_ENTRIES = 400_000
#: Segments that one call of a tokenizer encodes; its result objects are large.
CALL_SEGMENTS = 1000

_SPACE = np.zeros(256, bool)
_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
# Also the first UTF-8 bytes of white space beyond ASCII: a run with such a character is not cut.
_NO_WORD = _SPACE.copy()
_NO_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = True

_LETTER, _DIGIT, _MARK, _APOSTROPHE = 1, 2, 3, 4
_KIND = np.array([_LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _APOSTROPHE if chr(b) == "'" else
                  _MARK if chr(b).isprintable() and b > 0x20 else 0 for b in range(128)] + [0] * 128, np.uint8)
# A word ends between these kinds of ASCII characters; an apostrophe may open an ending such as 's.
_CHANGE = np.zeros((5, 5), bool)
for _pair in [(_LETTER, _DIGIT), (_LETTER, _MARK), (_DIGIT, _LETTER), (_DIGIT, _MARK), (_MARK, _LETTER), (_MARK, _DIGIT),
              (_LETTER, _APOSTROPHE), (_DIGIT, _APOSTROPHE)]:
    _CHANGE[_pair] = True
_CHANGE = _CHANGE.ravel()


_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def before_words(data: np.ndarray) -> np.ndarray:
    """Marks the bytes where byte-level and word BPE start a word.

    These are the last white-space character ahead of a word, and changes
    between ASCII letters, digits and punctuation.
    """
    kinds = _KIND[data]
    start = np.zeros(len(data), bool)
    start[1:] = _CHANGE[kinds[:-1] * 5 + kinds[1:]]
    start[:-1] |= _SPACE[data[:-1]] & ~_NO_WORD[data[1:]]
    return start


def before_spaces(data: np.ndarray) -> np.ndarray:
    """Marks the start of each run of spaces, for vocabularies where only the start of a piece holds spaces."""
    space = data == 0x20
    start = np.zeros(len(data), bool)
    start[1:] = space[1:] & ~space[:-1]
    return start


def nowhere(data: np.ndarray) -> np.ndarray:
    """For tokenizers that must see each text whole."""
    return np.zeros(len(data), bool)


@dataclass
class Segments:
    """The segments of a column of texts: the distinct ones, their codes in order, and each text's first place."""

    distinct: pa.Array
    codes: np.ndarray
    first: np.ndarray


class SegmentEncoder:
    """Encodes columns of texts.

    ``encode_new`` takes distinct segments and returns all their ids in order
    and the number of ids of each.  ``special`` maps strings that stand for one
    id wherever they occur.  ``fold`` tells that A-Z and a-z are the same to the
    tokenizer.
    """

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 cuts: Callable[[np.ndarray], np.ndarray] = before_words, special: dict[str, int] | None = None, fold: bool = False):
        self._encode, self._cuts, self._known, self._older = encode_new, cuts, {}, {}
        self._fold = fold
        self.special = {text.encode(): number for text, number in (special or {}).items()}
        self._find = re.compile(b"|".join(map(re.escape, sorted(self.special, reverse=True)))) if special else None

    def cut(self, texts: pa.Array) -> Segments:
        """Cuts the texts; null counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        edge = np.append(self._cuts(data), True) if len(data) else np.ones(1, bool)
        spans = [found.span() for found in self._find.finditer(data)] if self._find else []
        spans = [(start, end) for start, end in spans if np.searchsorted(ends, start, "right") == np.searchsorted(ends, end, "left")]
        for start, end in spans:
            edge[start:end] = False
        # White space that ends a text or stands before a special string is one run: no word follows it there.
        stops = np.concatenate([ends[ends > 0], np.array([start for start, _ in spans if start], np.int64)])
        edge[stops[_SPACE[data[stops - 1]]] - 1] = False
        edge[[place for span in spans for place in span]] = True
        edge[ends] = True
        edges = np.flatnonzero(edge)
        data = _LOWER[data] if self._fold else data
        segments = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1,
                                         [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
        coded = segments.dictionary_encode()
        return Segments(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(edges, ends))

    def encode_segments(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the segments in order and the number of each one's ids, without a look at the cache."""
        parts = [(np.empty(0, np.uint32), np.empty(0, np.int64))]
        for start in range(0, len(segments), CALL_SEGMENTS):
            parts.append(self._encode([s.decode("utf-8", "surrogatepass") for s in segments[start : start + CALL_SEGMENTS]]))
        ids, counts = zip(*parts, strict=True)
        return np.concatenate(ids), np.concatenate(counts)

    def _ids(self, segments: list[bytes]) -> list[bytes]:
        found = [self._known.get(s) or self._older.get(s) for s in segments]
        new = [place for place, ids in enumerate(found) if ids is None and segments[place] not in self.special]
        flat, counts = self.encode_segments([segments[p] for p in new])
        flat, ends = flat.astype(np.uint32).tobytes(), (4 * np.cumsum(counts)).tolist()
        for place, start, end in zip(new, [0, *ends], ends):
            found[place] = flat[start:end]
        if self.special:
            found = [np.uint32(self.special[s]).tobytes() if ids is None else ids for s, ids in zip(segments, found)]
        self._known.update(zip(segments, found))
        if len(self._known) > CACHE_ENTRIES // 2:
            self._known, self._older = {}, self._known
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and for each text the place of its first id, with the total at the end."""
        cut = self.cut(texts)
        coded = self._ids(cut.distinct.to_pylist())
        lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        lists = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]),
                                              pa.array(np.frombuffer(b"".join(coded), np.uint32)))
        ids = lists.take(pa.array(cut.codes)).flatten().to_numpy()
        before = np.concatenate([[0], np.cumsum(lengths[cut.codes])])
        return ids, before[cut.first]

    def forget(self) -> None:
        """Empties the cache, so that a Python worker keeps no memory for tasks of other kinds."""
        self._known, self._older = {}, {}


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``size`` bytes, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            limit = size + (sizes[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(sizes, limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def beside_text(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches of one struct column as (struct, its text), so that Spark sends each text once."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(0).field(column)], ["row", "text"])


_ENCODERS: dict[tuple[str, bool], SegmentEncoder] = {}


def read_tokenizer(path: str) -> str:
    """Definition of the tokenizer at ``path``, read where the job starts and sent to its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _joined(tokenizer: Tokenizer, separator: str, number: int) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes many segments as one text with a special token in between, which the tokenizer never merges."""
    def encode(segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenizer.encode_special_tokens = False
        ids = np.array(tokenizer.encode_batch_fast([separator.join(segments)], add_special_tokens=False)[0].ids, np.uint32)
        between = ids == number
        ends = np.append(np.flatnonzero(between), len(ids))
        return ids[~between], np.diff(ends, prepend=-1) - 1

    def apart(segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not any(separator in s for s in segments):
            return encode(segments)
        tokenizer.encode_special_tokens = True
        coded = [e.ids for e in tokenizer.encode_batch_fast(segments, add_special_tokens=False)]
        return np.array([i for ids in coded for i in ids], np.uint32), np.array([len(ids) for ids in coded])
    return apart


def encoder(definition: str, special_strings: bool = True) -> SegmentEncoder:
    """One encoder for each Python worker and tokenizer; only the one in use keeps its cache, from task to task.

    With ``special_strings``, the string of a special token inside a text
    becomes its id, as the library does by default; otherwise it is ordinary text.
    """
    key = definition, special_strings
    if key not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        added = tokenizer.get_added_tokens_decoder()
        if not added or any(t.single_word or t.lstrip or t.rstrip or t.normalized or not t.special for t in added.values()):
            raise ValueError("texts can be cut only for tokenizers whose added tokens are plain special ones")
        number, separator = min((number, token.content) for number, token in added.items())
        strings = {t.content: n for n, t in added.items()}
        normalizer = str(json.loads(definition)["normalizer"])
        _ENCODERS[key] = SegmentEncoder(_joined(tokenizer, separator, number), special=strings if special_strings else None,
                                        fold="'Lowercase'" in normalizer and all(text == text.lower() for text in strings))
    for other in _ENCODERS.keys() - {key}:
        _ENCODERS[other].forget()
    return _ENCODERS[key]


def release_memory() -> None:
    """Gives back what earlier tasks of other kinds left in this Python worker, which Spark uses again."""
    _ENCODERS.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library keeps freed memory this way
    if trim:
        trim(0)
