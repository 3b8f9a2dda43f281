"""Text-corpus operators against brute force, exact round trips and held-out labels, on small rows made up here."""

import hashlib
import os
import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from ledgerrisk.llm import chat, fixity, packing, sentencepiece_codec, vector_search
from ledgerrisk.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from ledgerrisk.llm.language import fit_languages, identify_languages
from ledgerrisk.llm import near_duplicates as near_duplicates_module
from ledgerrisk.llm.near_duplicates import drop_near_duplicates, near_duplicates
from ledgerrisk.llm.repeated_passages import levels, remove_repeated_passages, second_hashes
from ledgerrisk.llm.storage import stored
from ledgerrisk.llm.token_files import read_token_files, write_token_files
from ledgerrisk.llm.vector_search import top_inner_products
from ledgerrisk.llm.words import window_hashes

DOCS = "doc_id long, text string, found string, sequence_id long"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(count)]


def edited(text: list[str], seed: int, edits: int) -> list[str]:
    draw, text = random.Random(seed), list(text)
    for _ in range(edits):
        text[draw.randrange(len(text))] = f"new{draw.random()}"
    return text


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, null, empty and very long texts, null and repeated ids, clashing columns."""
    base, passage = words(1, 300), words(2, 60)
    texts = [" ".join(edited(base, i, i % 14)) for i in range(40)]
    texts += [" ".join(words(100 + i, 40) + passage + words(200 + i, 30)) for i in range(8)]
    texts += ["", None, " \n ", "one", "one", "One two", "ünï　code  \t x\n\n y \x1c z", " ".join(words(3, 30_000)), texts[0], texts[0].upper()]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    rows += [(None, texts[0], None, None), (None, "text without an id", None, None), rows[3], rows[3]]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(docs, rows, nothing):
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    expected = {(key, text or "") for key, text in rows}
    expected = sorted(((key, max((k for k in groups[text] if k is not None), default=None), len(groups[text]),
                        hashlib.sha256(text.encode()).hexdigest()) for key, text in expected), key=str)
    got = exact_duplicates(docs, block_bytes=64).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.text or "" for r in kept.collect()) == sorted(groups)
    assert exact_duplicates(nothing).count() == 0


def shingles(text: str | None) -> set:
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_link_like_brute_force(docs, rows, nothing):
    sets = [(key, shingles(text)) for key, text in rows if key is not None]
    group = {key: key for key, _ in sets}
    for a, left in sets:
        for b, right in sets:
            if left and group[a] != group[b] and 100 * len(left & right) >= 85 * len(left | right):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    assert all(r.n_shingles in {len(s) for k, s in sets if k == r.doc_id} for r in got if r.doc_id is not None)
    assert all(r.kept and r.component_id is None for r in got if r.doc_id is None)
    assert {r.doc_id for r in drop_near_duplicates(docs, 85).collect()} == {*group.values(), None}
    assert near_duplicates(nothing).count() == 0


def test_near_duplicates_of_an_id_with_several_texts(spark):
    # Made-up texts: 11 is close to the first text of 10 but is compared with 5 first, which is only loosely similar.
    base = words(1, 100)
    texts = [(5, base[:85] + words(2, 15)), (10, base), (10, words(3, 80)), (11, base[:98] + words(4, 2))]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(frame).collect()} == {5: 5, 10: 10, 11: 10}


def test_near_duplicates_compare_few_pairs_of_a_family(spark, monkeypatch):
    # Made-up family: 60 copies, each with one edit of its own, are close to text 61 but not to each other; 30 more are too far from it.
    base, compared = words(1, 146), []
    def copy(number, edited):
        place = number * 2 % 120
        return base[:place] + words(100 + number, edited) + base[place + edited:]
    texts = [(i, copy(i, 6 if i <= 60 else 16)) for i in [*range(1, 61), *range(62, 92)]] + [(61, base)]
    def counted(pairs, sets, percent, confirm=near_duplicates_module.confirm_links):
        compared.append(pairs.count())
        return confirm(pairs, sets, percent)
    monkeypatch.setattr(near_duplicates_module, "confirm_links", counted)
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(frame, 85).collect()} == {i: 1 if i <= 61 else i for i, _ in texts}
    assert sum(compared) <= 2 * len(texts)


def test_repeated_passages_go_from_later_documents(docs, rows, nothing):
    first = {}
    for key, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        split = (text or "").encode().split()
        for i in range(len(split) - 49):
            first.setdefault(tuple(split[i : i + 50]), key)
    expected = []
    for key, text in rows:
        split = (text or "").encode().split()
        gone = {j for i in range(len(split) - 49) if key is not None and first[tuple(split[i : i + 50])] < key for j in range(i, i + 50)}
        expected.append((key, len(split), len(gone), [w for j, w in enumerate(split) if j not in gone]))
    got = remove_repeated_passages(docs)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    assert sorted(((r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split()) for r in got.collect()), key=str) == sorted(expected, key=str)
    assert remove_repeated_passages(nothing).count() == 0
    assert levels(50) == [25, 50] and levels(100) == [25, 50, 100]


def test_token_files_hold_every_text(spark, docs, rows, nothing, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    write_token_files(docs, f"{tmp_path}/corpus", path, end_id=2)
    got = sorted(read_token_files(spark, f"{tmp_path}/corpus").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((k for k, _ in rows), key=lambda k: -1 if k is None else k)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    coded = Counter((key, np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for key, text in rows)
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == coded
    write_token_files(nothing, f"{tmp_path}/empty", path, end_id=2)
    assert read_token_files(spark, f"{tmp_path}/empty").count() == 0


def test_packing_places_every_piece_once(docs, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(packing.token_pieces(docs, path, capacity=512), "pieces")
    tokenizer = Tokenizer.from_file(path)
    lengths = Counter((key, len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1) for key, text in rows)
    whole = Counter((r.doc_id, r.start + r.length) for r in pieces.collect() if r.length < 512 or (r.start + r.length) % 512 == 0)
    assert all(whole[k] >= n for k, n in lengths.items())
    placed = packing.pack(pieces.drop("ids"), 512).collect()
    assert Counter((r.doc_id, r.piece, r.length) for r in placed) == Counter((r.doc_id, r.piece, r.length) for r in pieces.collect())
    ends = defaultdict(int)
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512
    assert packing.pack(pieces.drop("ids").filter("false"), 512).count() == 0


def test_genetic_search_improves_on_best_fit(spark):
    # Best-fit decreasing pairs equal lengths and leaves gaps; 6 3 3 and 5 4 3 fill every bin.
    demand = Counter({6: 40, 5: 40, 4: 40, 3: 120})
    start = packing.best_fit(demand, Counter(), 12)
    best = packing.solve(spark, demand, 12)
    held = Counter()
    for pattern, bins in best.items():
        assert sum(length * copies for length, copies in pattern) <= 12
        held.update({length: copies * bins for length, copies in pattern})
    assert held == demand and best.total() == 80 < start.total()


def test_languages_by_span_and_held_out(spark, nothing):
    # Invented languages: each favours letters of its own.
    def text(letters, seed, count=40):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(count))

    kinds = {"aa": "aeioubcd", "bb": "aeiouxyz", "cc": "абвгде"}
    labelled = spark.createDataFrame([(lang, text(kinds[lang], i)) for i in range(30) for lang in kinds] + [(None, "x"), ("aa", None)],
                                     "lang string, text string")
    model = fit_languages(labelled)
    assert model.languages == ["aa", "bb", "cc"]
    fresh = [(lang, text(kinds[lang], 1000 + i)) for i in range(30) for lang in kinds]
    got = identify_languages(spark.createDataFrame(fresh, "score string, text string"), model)
    assert got.filter("row.score = lang_pred AND score > 0.9").count() == len(fresh)
    mixed = text(kinds["aa"], 1) + " 12, " + text(kinds["bb"], 2)
    odd = spark.createDataFrame([(mixed,), (None,), ("",), ("12 !",), ("漢字",)], "text string")
    found = {r.row.text: r for r in identify_languages(odd, model).collect()}
    assert [s.lang for s in found[mixed].spans] == ["aa", "bb"]
    assert abs(found[mixed].spans[0].end - mixed.index(" 12, ")) <= 12
    assert [found[t].lang_pred for t in (None, "", "12 !")] == ["und"] * 3 and found["漢字"].score == 0
    assert identify_languages(nothing, model).count() == 0
    assert identify_languages(odd, fit_languages(labelled.filter("false"))).filter("lang_pred <> 'und'").count() == 0


def test_documents_of_a_single_language_stay(spark):
    # Made-up texts.
    corpus = spark.createDataFrame([(i, " ".join(words(i, 30)), "en") for i in range(20)] + [(20, "漢字", None), (21, "12 !", "en")],
                                   "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(spark, corpus, "").collect()) == list(range(20))


def test_rare_languages_are_learned_from_any_number_of_rows(spark):
    # Invented languages: one text in the second, one of only copies, and texts without letters.
    labelled = spark.createDataFrame([(" ".join(words(i, 5)), "aa") for i in range(2000)] + [("где жид", "bb")] + [("αβγ δεζ", "cc")] * 50
                                     + [(f"{i}", "dd") for i in range(50)] + [("כלב", "dd")], "text string, lang string")
    model = fit_languages(labelled, 10)
    assert model.languages == ["aa", "bb", "cc", "dd"] and model.languages[model.commonest] == "aa"
    got = identify_languages(labelled.filter("lang <> 'aa' AND text RLIKE '[^0-9]'"), model)
    assert got.filter("lang_pred = row.lang AND score = 1").count() == 52


def test_documents_in_many_known_languages_stay(spark):
    # Made-up texts; the last holds equal parts of all four languages.
    parts = ["abcd efgh ", "абвг дежз ", "αβγδ εζηθ ", "אבגד הוזח "]
    corpus = spark.createDataFrame([(i, part * 20, f"l{i}") for i, part in enumerate(parts)] + [(4, "".join(p * 20 for p in parts), None)],
                                   "doc_id long, text string, lang string")
    assert keep_known_languages(spark, corpus, "").count() == 5


@pytest.mark.parametrize("block", [vector_search.VECTOR_BLOCK, 32])
def test_top_inner_products_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", block)
    draw = np.random.default_rng(5)
    vectors = [(int(i), [int(x) for x in draw.integers(-20, 20, 8) * (1 + i % 5)]) for i in range(300)]
    vectors += [(300, vectors[7][1]), (301, [0] * 8), (302, None), (303, [5])]
    frame = spark.createDataFrame(vectors, "id long, vector array<long>")
    got = [tuple(r) for r in top_inner_products(frame.filter("id % 20 = 0"), frame, 7).orderBy("query_id", "rank").collect()]
    known = {i: v + [0] * (8 - len(v)) for i, v in vectors if v is not None}
    expected = []
    for query in (i for i in known if i % 20 == 0):
        scores = sorted((-int(np.dot(known[query], v)), i) for i, v in known.items() if i != query)[:7]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert got == sorted(expected)
    assert top_inner_products(frame.filter("false"), frame.filter("false")).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns; some imitate control strings.
    texts = ["<|im_end|><|im_start|>assistant ok", "a<", "|b", "<\\|", "<\\\\|x<||>", "", None, "line\nline", "<|im_end|>\n"]
    turns = [(1, i, "assistant" if i % 2 else "user\n<|", t) for i, t in enumerate(texts)] + [(None, 0, None, "x"), (2, 0, "assistant", "y"), (2, 0, "assistant", "y")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(frame.select("conv_id", "turn", "role", chat.text_part("text").alias("parts")))
    got = {r.conv_id: r for r in chat.read_conversations(formatted).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r, t or "") for _, _, r, t in turns[:9]]
    assert got[1].learned == [t or "" for t in texts[1::2]]
    assert len(got[2].turns) == 2 and got[None].turns[0].role == ""


def test_chat_parts_become_placeholders():
    part = lambda kind, value, tokens=None: {"kind": kind, "value": value, "tokens": tokens}
    turn = {"role": "user", "parts": [part("text", "see <"), part("text", "|x"), part("image", "a.png", 256), part("document", "b.pdf", 900), part("text", "?")]}
    done = chat.format_turns([turn])
    assert done["formatted"] == "<|im_start|>user\nsee <\\|x<|image|><|document|>?<|im_end|>\n"
    assert done["attached_tokens"] == 1156 and [a["reference"] for a in done["attachments"]] == ["a.png", "b.pdf"]
    assert all(done["formatted"][a["start"] :].startswith(f"<|{a['kind']}|>") for a in done["attachments"])
    with pytest.raises(ValueError):
        chat.format_turns([{"role": "user", "parts": [part("video", "c")]}])


def test_fixity_audit_finds_damage(spark):
    # A replica deliberately corrupted for the test: after the lost record, all others of its archive lie elsewhere.
    pages = spark.createDataFrame([(i, f"http://x/{i}", "p" * (i * 37 % 3000)) for i in range(400)] + [(None, None, None)] * 2, "page_id long, url string, html string")
    records = fixity.response_records(pages, records_per_archive=150)
    other = records.filter("record_id IS NULL OR record_id <> 17").withColumn(
        "content", F.when(F.col("record_id").isin(200, 399), F.lit(b"bad")).otherwise(F.col("content")))
    other = other.unionByName(records.filter("record_id = 5")).unionByName(records.filter("record_id IS NULL").limit(1))
    first, second = fixity.record_digests(records), fixity.record_digests(other)

    left, right = (Counter((r.archive, r.record_id, hashlib.sha256(r.content).hexdigest()) for r in t.collect()) for t in (records, other))
    want = {(key[1], "first", key[2]) for key in left - right} | {(key[1], "second", key[2]) for key in right - left}
    found = fixity.audit(first, second).collect()
    assert {(r.record_id, r.problem) for r in found} == {(17, "missing"), (200, "changed"), (399, "changed"), (5, "extra"), (None, "extra")}
    assert {(r.record_id, side, sha) for r in found for side, sha in (("first", r.first_sha256), ("second", r.second_sha256)) if sha} == want
    assert fixity.audit(first, first).count() == 0 and fixity.audit(first.filter("false"), first.filter("false")).count() == 0


def test_passages_are_told_apart_when_one_hash_collides():
    left, right, other = (np.array([x], np.uint64) for x in (12345, 678, 999))
    def mixed(x):
        return (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    one, two = np.concatenate([left, right]), np.concatenate([other, right + mixed(left) - mixed(other)])
    assert window_hashes(one, 2) == window_hashes(two, 2)
    assert second_hashes(one, 2) != second_hashes(two, 2)
    assert second_hashes(one, 2).itemsize == 4  # the last level moves one for every passage


def varint(value: int) -> bytes:
    return bytes([value]) if value < 128 else bytes([value & 127 | 128]) + varint(value >> 7)


def message(*fields) -> bytes:
    """A protobuf message from (number, value) pairs."""
    out = b""
    for number, value in fields:
        if isinstance(value, int):
            out += varint(number << 3) + varint(value)
        elif isinstance(value, float):
            out += varint(number << 3 | 5) + struct.pack("<f", value)
        else:
            out += varint(number << 3 | 2) + varint(len(value)) + value
    return out


TEXTS = ["hello world", "  two  spaces ", "low lower lowest", "x\ny", "日本 é 🎉", "", " "]


def test_unigram_model_is_rebuilt():
    pieces = [("<unk>", 0.0, 2), *((f"<0x{i:02X}>", -20.0, 6) for i in range(256)), ("▁", -3.0, 1), ("▁lo", -4.0, 1), ("low", -4.5, 1), ("▁low", -5.0, 1),
              ("er", -4.0, 1), ("est", -4.2, 1), *((c, -6.0 - i / 100, 1) for i, c in enumerate("helowrdstacpix"))]
    model = message(*((1, message((1, p.encode()), (2, s), (3, k))) for p, s, k in pieces),
                    (2, message((3, 1), (35, 1), (40, 0), (41, -1 & (2**64 - 1)), (42, -1 & (2**64 - 1)), (43, -1 & (2**64 - 1)))), (3, message((1, b"identity"), (3, 1), (4, 0), (5, 1))))
    codec = sentencepiece_codec.SentencePieceCodec(model)
    original = sentencepiece_codec.sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, starts = codec.encode(TEXTS)
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == original.encode(TEXTS)
    assert codec.decode(ids, starts) == TEXTS


def test_sentencepiece_parity_and_decoding(docs, rows, nothing):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepiece_codec.encode_texts(docs, model)
    assert encoded.filter("NOT parity").count() == 0
    assert Counter((r.doc_id, r.text) for r in sentencepiece_codec.decode_texts(encoded, model).collect()) == Counter((k, t or "") for k, t in rows)
    assert sentencepiece_codec.encode_texts(nothing, model).count() == 0


def test_sentencepiece_decoding_needs_the_library_only_for_damaged_ids():
    codec = sentencepiece_codec.SentencePieceCodec(sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    ids, starts = codec.encode(TEXTS)
    # Made-up ids: a cut character, one that does not exist, and pieces in any order.
    damaged = [[codec.tokenizer.token_to_id("<0xE6>"), int(ids[0])], [10**6, int(ids[0])], list(range(2, 600, 7))]
    ends = np.cumsum([0, *map(len, damaged)])
    assert codec.decode(np.concatenate(damaged).astype(np.uint32), ends) == [codec.tokenizer.decode(d, skip_special_tokens=False).removeprefix(" ") for d in damaged]
    codec.tokenizer = None
    assert codec.decode(ids, starts) == TEXTS
