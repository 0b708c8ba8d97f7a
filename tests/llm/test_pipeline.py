"""Stages of the corpus pipeline on rows that share an id or have none. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def _text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstuvé") for _ in range(7)) for _ in range(words))


def _rows(spark, texts):
    return spark.createDataFrame([(i, t, f"l{n}", t and len(t)) for n, (i, t) in enumerate(texts)], SCHEMA)


def test_passages_leave_each_row_its_own_text(spark):
    passage, one, two = _text(1), _text(2), _text(3)
    docs = _rows(spark, [(1, passage), (1, passage), (2, one), (2, passage + two), (None, two + one), (3, None)])
    got = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns
    rows = {r.lang: r for r in got.collect()}
    assert got.count() == len(rows) == 6
    assert sorted([rows["l0"].text, rows["l1"].text]) == ["", passage]
    assert (rows["l2"].text, rows["l3"].text, rows["l4"].text, rows["l5"].text) == (one, two, "", None)
    assert [rows[f"l{i}"].doc_id for i in range(6)] == [1, 1, 2, 2, None, 3]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows.values())


def test_near_duplicates_keep_rows_without_an_id(spark):
    one, two, three = _text(4), _text(5), _text(6)
    docs = _rows(spark, [(None, one), (None, two), (7, two), (7, three), (5, three), (None, one), (8, None)])
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in got.collect())) == sorted(
        [(0, one), (7, two), (5, three), (8, "")])


def test_stages_keep_columns_with_their_own_names(spark):
    one = _text(7)
    docs = _rows(spark, [(1, one + ". write to a.person@example.org"), (2, one * 3), (3, None), (4, "Too short.")])
    docs = docs.selectExpr("*", "1 as row", "2 as _row", "'q' as Quality", "'p' as private", "3 as kept", "4 as slice")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        assert {tuple(r)[4:] for r in got.collect()} <= {(1, 2, "q", "p", 3, 4)}
        assert stage(spark, docs.where("false"), "").count() == 0
    kept = {r.doc_id for r in corpus_pipeline.keep_good_texts(spark, docs, "").collect()}
    assert 1 in kept and not {2, 3, 4} & kept
    safe = {r.doc_id: r.text for r in corpus_pipeline.redact_personal_data(spark, docs, "").collect()}
    assert "example.org" not in safe[1] and safe[1].startswith(one) and safe[3] is None


def test_all_documents_end_up_in_sequences(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert 0 < pieces.select("doc_id").distinct().count() <= docs.count()
    assert pieces.join(docs, "doc_id", "left_anti").count() == 0
    whole = pieces.selectExpr("doc_id", "doc_tokens", "octet_length(tokens) / 4 as n").groupBy("doc_id", "doc_tokens")
    assert whole.sum("n").where("doc_tokens <> `sum(n)`").count() == 0
