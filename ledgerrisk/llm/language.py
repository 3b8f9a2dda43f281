"""Language of texts and of the spans inside them.

A word is a run of letters.  Its Unicode script narrows the languages that it
can be in, and letter triples score it under each of those.  Viterbi decoding
then labels all words of a text together: changing the language from one word to
the next costs a penalty, so a switch needs several words that speak for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from ledgerrisk.llm.segments import beside_text, release_memory, slices

UNDETERMINED = "und"
FEATURES = 1 << 15

#: Unicode ranges of scripts: first character, last character, script.
SCRIPTS = (
    (0x0041, 0x024F, "Latin"), (0x0250, 0x02AF, "Latin"), (0x0370, 0x03FF, "Greek"), (0x0400, 0x052F, "Cyrillic"),
    (0x0530, 0x058F, "Armenian"), (0x0590, 0x05FF, "Hebrew"), (0x0600, 0x06FF, "Arabic"), (0x0750, 0x077F, "Arabic"),
    (0x0900, 0x097F, "Devanagari"), (0x0980, 0x09FF, "Bengali"), (0x0A00, 0x0A7F, "Gurmukhi"), (0x0A80, 0x0AFF, "Gujarati"),
    (0x0B80, 0x0BFF, "Tamil"), (0x0C00, 0x0C7F, "Telugu"), (0x0C80, 0x0CFF, "Kannada"), (0x0D00, 0x0D7F, "Malayalam"),
    (0x0E00, 0x0E7F, "Thai"), (0x10A0, 0x10FF, "Georgian"), (0x1100, 0x11FF, "Hangul"), (0x1E00, 0x1EFF, "Latin"),
    (0x1F00, 0x1FFF, "Greek"), (0x3040, 0x30FF, "Kana"), (0x3400, 0x9FFF, "Han"), (0xAC00, 0xD7AF, "Hangul"),
    (0xFB50, 0xFDFF, "Arabic"), (0xFE70, 0xFEFF, "Arabic"), (0x20000, 0x323AF, "Han"),
)
_NAMES = ["other", *sorted({name for *_, name in SCRIPTS})]
_LAST_LETTER = 0x323AF
_SLICE = 1 << 19
_DRAWS = 1 << 40


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the lower-case letter, or 0 for what is no letter; and the script's number."""
    letters = np.array([0 if not c.isalpha() else ord(c.lower()) if len(c.lower()) == 1 else ord(c)
                        for c in map(chr, range(_LAST_LETTER + 2))], np.uint32)
    scripts = np.zeros(_LAST_LETTER + 2, np.int64)
    for first, last, name in SCRIPTS:
        scripts[first : last + 1] = _NAMES.index(name)
    return letters, scripts


@dataclass
class Words:
    """Letter runs of several texts: place in the joined text, length, owner, and features by letter."""

    start: np.ndarray
    length: np.ndarray
    text: np.ndarray
    script: np.ndarray
    first_letter: np.ndarray
    features: np.ndarray


def read_words(texts: list[str]) -> Words:
    letters, scripts = _characters()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.minimum(points, _LAST_LETTER + 1)
    folded = letters[points].astype(np.uint64)
    inside = folded > 0
    edges = np.diff(inside.astype(np.int8))
    start, end = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    at = np.flatnonzero(inside)
    mixed = (folded[at - 1] * np.uint64(0x9E3779B1) + folded[at]) * np.uint64(0x85EBCA77) + folded[at + 1]
    features = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int64)
    before = np.cumsum(sizes) - sizes
    text = np.searchsorted(before, start - 1, "right") - 1
    length = end - start
    return Words(start - 1 - before[text], length, text, scripts[points[start]], np.cumsum(length) - length, features)


@dataclass
class LanguageModel:
    """Log probability of each letter triple by language, and which languages use which script."""

    languages: list[str]
    log_probability: np.ndarray
    uses: np.ndarray
    commonest: int


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_memory()
    for batch in slices(batches, text=0):
        texts, languages = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
        for language in dict.fromkeys(languages):
            words = read_words([t for t, own in zip(texts, languages, strict=True) if own == language])
            counts = np.concatenate([np.bincount(words.features, minlength=FEATURES),
                                     np.bincount(words.script, words.length, len(_NAMES)).astype(np.int64)])
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "feature", "n"])


def fit_languages(labelled: DataFrame, texts_per_language: int = 20_000, text_column: str = "text",
                  label_column: str = "lang") -> LanguageModel:
    """Learns every language that labels a text with letters, however rare it is.

    A language with up to about ``texts_per_language`` different texts is learned
    from all of them, a larger one from about so many, chosen by a hash.  Copies
    of a chosen text all count.  Rows without letters or label are left out.  The
    driver receives at most one count per language and feature.
    """
    rows = (labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("string").alias("lang")).dropna()
            .filter(F.col("text").rlike(r"\p{L}")).withColumn("draw", F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(_DRAWS))))
    found = rows.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("draw").alias("texts"), F.min("draw").alias("least")).collect()
    # The least draw is always chosen, so no language is left without a text.
    last = [(r.lang, max(r.least, _DRAWS * texts_per_language // max(r.texts, texts_per_language))) for r in found]
    limits = labelled.sparkSession.createDataFrame(last, "lang string, last long")
    chosen = rows.join(F.broadcast(limits), "lang").filter("draw <= last").select("text", "lang")
    counted = (chosen.mapInArrow(_counts, "lang string, feature long, n long").groupBy("lang", "feature")
               .agg(F.sum("n").alias("n")).toArrow())
    names = counted["lang"].to_pylist()
    languages = sorted(set(names)) or [UNDETERMINED]
    order = {language: place for place, language in enumerate(languages)}
    counts = np.zeros((FEATURES + len(_NAMES), len(languages)))
    counts[counted["feature"].to_numpy(), [order[name] for name in names]] = counted["n"].to_numpy()
    triples, scripts = counts[:FEATURES] + 0.5, counts[FEATURES:]
    labels = {r.lang: r.n for r in found}
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32), scripts > 0.01 * scripts.sum(axis=0),
                         max(range(len(languages)), key=lambda place: labels.get(languages[place], 0)))


def score_words(words: Words, model: LanguageModel) -> np.ndarray:
    """Log likelihood of each word by language; a script that no language uses says nothing."""
    if not len(words.start):
        return np.zeros((0, len(model.languages)), np.float32)
    scores = np.add.reduceat(model.log_probability[words.features], words.first_letter, axis=0)
    uses = model.uses[words.script]
    scores = np.where(uses, scores - scores.max(axis=1, keepdims=True), np.float32(-50))
    return np.where(uses.any(axis=1, keepdims=True), np.maximum(scores, -50), 0).astype(np.float32)


def viterbi(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, for texts of ``sizes`` words each, all decoded side by side."""
    order = np.argsort(-sizes, kind="stable")
    longest = sizes[order]
    first = (np.cumsum(sizes) - sizes)[order]
    steps = int(longest[0]) if len(sizes) else 0
    active = np.searchsorted(-longest, -np.arange(steps), "left")
    value = np.zeros((len(sizes), scores.shape[1]), np.float32)
    stay, leader = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int64)
    for step in range(steps):
        count = active[step]
        now, word = value[:count], first[:count] + step
        best = now.argmax(axis=1)
        switched = now.max(axis=1, keepdims=True) - penalty
        stay[word], leader[word] = now >= switched, best
        value[:count] = np.maximum(now, switched) + scores[word]
    label, labels = value.argmax(axis=1), np.zeros(len(scores), np.int64)
    for step in range(steps - 1, -1, -1):
        count = active[step]
        word, now = first[:count] + step, label[:count]
        labels[word] = now
        label[:count] = np.where(stay[word, now], now, leader[word])
    return labels


def _label(model: LanguageModel, penalty: float, text_column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = pa.array(model.languages, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slices(beside_text(batches, text_column)):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            parts, first, size = [], 0, 0
            for place, text in enumerate(texts):
                size += len(text)
                if size >= _SLICE or place == len(texts) - 1:
                    words = read_words(texts[first : place + 1])
                    parts.append((words.start, words.length, words.text + first, model.uses[words.script].any(axis=1),
                                  score_words(words, model)))
                    first, size = place + 1, 0
            if not texts:
                continue
            start, length, text, known, scores = map(np.concatenate, zip(*parts, strict=True))
            label = viterbi(scores, np.bincount(text, minlength=len(texts)), penalty)
            told = length * known  # letters of words in the script of a known language
            count = len(model.languages)
            shares = np.bincount(text * count + label, told, len(texts) * count).reshape(-1, count)
            letters = np.bincount(text, length, len(texts))
            best = np.where(shares.any(axis=1), shares.argmax(axis=1), model.commonest)
            new = np.ones(len(start), bool)
            new[1:] = (text[1:] != text[:-1]) | (label[1:] != label[:-1])
            opening = np.flatnonzero(new)
            closing = np.append(opening[1:], len(start)) - 1 if len(opening) else opening
            spans = pa.StructArray.from_arrays(
                [pa.array(start[opening]), pa.array(start[closing] + length[closing]), names.take(pa.array(label[opening]))],
                ["start", "end", "lang"])
            offsets = np.searchsorted(text[opening], np.arange(len(texts) + 1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), names.take(pa.array(best, mask=letters == 0)).fill_null(UNDETERMINED),
                pa.array(shares.max(axis=1) / np.maximum(letters, 1)), pa.array(shares.sum(axis=1) / np.maximum(letters, 1)),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans)], ["row", "lang_pred", "score", "known", "spans"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 20.0, text_column: str = "text") -> DataFrame:
    """``docs`` as the struct ``row``, with lang_pred, score, known and spans.

    ``spans`` lists stretches of one language: start and end in characters, and
    lang.  ``lang_pred`` is the language of most letters and ``score`` its share
    of all letters, from 0 to 1.  ``known`` is the share of all known languages
    together.  A null text or one without letters is ``und`` with score 0 and no spans.  A model that has
    seen no labelled text calls every text ``und``.  A
    text in a script that no known language uses gets the commonest language
    with score 0.  Only the text decides.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    span = StructType().add("start", LongType()).add("end", LongType()).add("lang", StringType())
    schema = (StructType().add("row", rows.schema["row"].dataType).add("lang_pred", StringType())
              .add("score", DoubleType()).add("known", DoubleType()).add("spans", ArrayType(span)))
    return rows.mapInArrow(_label(model, penalty, text_column), schema)
