"""Token counts, token alignment and rebuilt models against the tokenizer libraries, on texts made up here."""

import hashlib
import os
import random
import struct
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerrisk.llm.alignment import align_tokenizers
from ledgerrisk.llm.segments import encoder, read_tokenizer
from ledgerrisk.llm.sentencepiece_codec import SentencePieceCodec
from ledgerrisk.llm.token_counts import count_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, WORDS, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, n_tokens string, links int, row string"
PARTS = ["a", "B", "'s", "'", "word", "ed", " ", "  ", "\n", "\t", "\n\n", "5", "42", ".", ",", "!?", "<|endoftext|>", "<|startoftext|>", "<|", "|>",
         "endoftext", "é", "é", " ", "　", "中文", "🙂", "\x01", "\x1c", "\u0085", "'LL", "don't", "İ", "ß", "</s>", "▁", "aaaaaaaa"]


def texts(seed: int, count: int) -> list[str | None]:
    draw = random.Random(seed)
    made = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 16))) for _ in range(count)]
    return [*made, None, "", " ", "<|endof", "text|>", "the cat sat on the mat. " * 3000, "the", "the", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(place if place % 50 else None, text, "x", place, None) for place, text in enumerate(texts(1, 2000))]
    return spark.createDataFrame([*rows, *rows[:5]], SCHEMA).repartition(3)


@pytest.mark.parametrize("path", [BYTES, WORDS])
@pytest.mark.parametrize("special", [True, False])
def test_segments_give_the_ids_of_the_whole_text(path, special):
    tokenizer, rows = Tokenizer.from_file(path), texts(2, 20_000)
    tokenizer.encode_special_tokens = not special
    ids, first = encoder(read_tokenizer(path), special).encode(pa.array(rows))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in rows]


@pytest.mark.parametrize("frequent", [1 << 16, 20])
def test_token_counts(docs, frequent):
    tokenizer = Tokenizer.from_file(BYTES)
    got = count_tokens(docs, BYTES, frequent)
    assert got.columns == ["doc_id", "text", "links", "row", "n_bytes", "n_tokens"]
    found = got.collect()
    assert len(found) == docs.count()
    assert all((r.n_bytes, r.n_tokens) == (len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in found)
    assert count_tokens(docs.limit(0), BYTES).count() == 0


def aligned(rows: list[str | None]) -> list[tuple]:
    """The alignment token by token, with counts over all texts."""
    tokenizer, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    tokenizer.encode_special_tokens = True
    found, held = [], Counter()
    for text in rows:
        coded = tokenizer.encode(" " + (text or ""), add_special_tokens=False)
        a, b = coded.ids, pieces.encode(text or "")
        own = [pieces.id_to_piece(i).replace("▁", " ").encode() if not pieces.is_byte(i) else bytes([int(pieces.id_to_piece(i)[3:5], 16)]) for i in b]
        if not text or b"".join(own) != (" " + text).encode():
            found.append(None)
            continue
        # Byte-level characters stand for one byte each, so lengths in characters are lengths in bytes.
        ends, reached = [], []
        for lengths, target in (([len(t) for t in coded.tokens], ends), ([len(p) for p in own], reached)):
            for length in lengths:
                target.append((target[-1] if target else 0) + length)
        groups = []
        for end in sorted({*ends} & {*reached}):
            start = groups[-1][2] if groups else 0
            groups.append(([i for i, e in zip(a, ends) if start < e <= end], [i for i, e in zip(b, reached) if start < e <= end], end))
        links = Counter((x, y) for xs, ys, _ in groups for x in xs for y in ys)
        held.update(set(links))
        found.append((len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    return [(0,) * 6 + ("",) if own is None else (
        own[0], own[1], len(own[2]), own[3].total(), sum(w for pair, w in own[3].items() if held[pair] == highest[pair[0]]),
        sum(w * held[pair] for pair, w in own[3].items()),
        hashlib.sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y, _ in own[2]).encode()).hexdigest()) for own in found]


@pytest.mark.parametrize("frequent", [1 << 19, 50])
def test_alignment(spark, frequent):
    rows = [t for t in texts(3, 800) if len(t or "") < 10_000]
    docs = spark.createDataFrame([(place % 700, text, "x", place, None) for place, text in enumerate(rows)], SCHEMA).repartition(3)
    got = align_tokenizers(docs, BYTES, PIECES, frequent)
    assert Counter((r.row.links, *r[1:]) for r in got.collect()) == Counter((place, *own) for place, own in enumerate(aligned(rows)))


def test_alignment_of_an_empty_table(docs):
    assert align_tokenizers(docs.limit(0), BYTES, PIECES).count() == 0


def model(kind: int, pieces: list[tuple[str, float, int]]) -> bytes:
    """A small model file made up here, without byte fallback."""
    def field(number: int, value: int | bytes | float) -> bytes:
        if isinstance(value, float):
            return bytes([number << 3 | 5]) + struct.pack("<f", value)
        if isinstance(value, int):
            return bytes([number << 3, value])
        return bytes([number << 3 | 2, len(value)]) + value
    listed = b"".join(field(1, field(1, p.encode()) + field(2, score) + field(3, own)) for p, score, own in pieces)
    return listed + field(2, field(3, kind)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0))


@pytest.mark.parametrize("kind", [1, 2])
def test_control_and_user_defined_pieces(kind):
    letters = [(c, -9.0 - place / 8, 1) for place, c in enumerate("▁</s>abcd") if c not in "d"]
    data = model(kind, [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), ("abc", 0.0, 4), ("ab", -1.0, 1), ("▁a", -2.0, 1), *letters])
    rows = ["a</s>b", "</s>", "abc", "aabcb abc", "ab c", "<s>ab"]
    ids, first = SentencePieceCodec(data).encode(rows)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == sentencepiece.SentencePieceProcessor(model_proto=data).encode(rows)
