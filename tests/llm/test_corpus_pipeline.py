"""The stages of the corpus pipeline, alone and in a row, on documents made up for the test."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, sequence_id string"


def prose(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 8))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    long, passage = prose(1, 400), prose(2, 60)
    near = long[:200] + ["changed"] + long[201:]
    return {1: " ".join(long), 2: " ".join(long), 3: " ".join(near), 4: " ".join(prose(4, 80)),
            5: " ".join(prose(5, 70) + passage), 6: " ".join(prose(6, 70) + passage + prose(7, 30)),
            7: "", 8: None, 9: "12 34", 10: " ".join(prose(8, 5000)), 11: "short text"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "web", len(t or ""), "mine") for i, t in texts.items()], DOCS)


def kept(frame) -> dict:
    return {r.doc_id: r.text for r in frame.collect()}


def test_language_keeps_texts_with_letters(spark, docs, texts):
    assert kept(corpus_pipeline.keep_known_languages(spark, docs, "")) == {i: t for i, t in texts.items() if i not in (7, 8, 9)}


def test_one_of_equal_texts_stays(spark, docs, texts):
    got = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept(got) == {i: t for i, t in texts.items() if i not in (1, 7)} and got.columns == docs.columns


def test_one_of_similar_texts_stays(spark, docs, texts):
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept(got) == {i: t for i, t in texts.items() if i not in (2, 3)} and got.columns == docs.columns


def test_repeated_passages_go_and_lengths_follow(spark, docs, texts):
    got = corpus_pipeline.cut_repeated_passages(spark, docs.filter("doc_id > 3"), "").select(*docs.columns).collect()
    expected = {i: t for i, t in texts.items() if i > 3} | {6: " ".join(prose(6, 70) + prose(7, 30))}
    assert {r.doc_id: r.text for r in got} == expected
    assert all(r.n_chars == len(r.text) for r in got if r.text is not None)


def test_whole_pipeline(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in pieces}
    assert len(ids & {1, 2, 3}) == 1 and ids - {1, 2, 3} == {4, 5, 6, 10, 11}
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_pipeline_over_an_empty_table(spark, docs, tmp_path):
    docs.filter("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
