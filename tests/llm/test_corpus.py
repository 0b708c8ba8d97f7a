"""Each corpus operator against a brute-force version, on small rows with odd ones among them:
nulls, empty and long texts, repeated rows, and columns with clashing names. All texts and
personal data here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loom.llm import (byte_bpe, knn_join, packing, pii, piece_encoding, quality, simhash, substring_dedup,
                      suffix_dedup, token_files, warc)
from loom.session import fresh_dir
from loom.sources.stages import save_stage

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts():
    rng = random.Random(5)
    words = ["alpha", "Beta", "été", "gamma,", "x1", "漢字", "delta.", "kappa"]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts = [" ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(rng.randrange(5, 120)))
             for _ in range(40)]
    texts += [passage, "before " + passage, passage + " after", passage + "\n" + passage, None, "", None, "one",
              "  \n\t ", "a" * 5000, texts[3], texts[3], texts[3].upper(), "long " * 20_000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = _texts()
    rows.append(rows[2])  # a repeated row
    table = spark.createDataFrame(rows, "doc_id long, text string")
    # Columns whose names the operators use themselves.
    return table.select("*", F.lit(1).alias("run"), F.lit(2).alias("spans"), F.lit("x").alias("quality"))


@pytest.fixture
def empty(docs):
    return docs.where("doc_id < 0")


def _ordered(docs):
    return sorted(((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()))


def _first_seen(items, size):
    """For each text's items, whether a window over them also starts earlier."""
    seen, found = set(), []
    for mine in items:
        gone = [False] * len(mine)
        for i in range(len(mine) - size + 1):
            window = tuple(mine[i:i + size])
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        found.append(gone)
    return found


def test_repeated_passages(spark, docs, empty):
    got = suffix_dedup.remove_repeated_passages(docs, fresh_dir(spark, "t"), window=100, run_bytes=3000)
    texts = [(i, t.encode()) for i, t in _ordered(docs)]
    want = [(i, bytes(b for b, gone in zip(t, flags) if not gone), sum(flags))
            for (i, t), flags in zip(texts, _first_seen([t for _, t in texts], 100))]
    assert sorted((r.doc_id, bytes(r.kept), r.n_removed) for r in got.collect()) == sorted(want)
    assert suffix_dedup.remove_repeated_passages(empty, fresh_dir(spark, "t")).count() == 0


def test_repeated_windows(spark, docs, empty):
    got = substring_dedup.remove_repeated_windows(docs, fresh_dir(spark, "t"), window_words=20, run_bytes=3000)
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t)) for i, t in _ordered(docs)]
    want = [(i, " ".join(w for w, gone in zip(t, flags) if not gone), len(t))
            for (i, t), flags in zip(texts, _first_seen([t for _, t in texts], 20))]
    assert sorted((r.doc_id, r.text, r.n_words) for r in got.collect()) == sorted(want)
    assert substring_dedup.remove_repeated_windows(empty, fresh_dir(spark, "t")).count() == 0


def test_negative_ids_come_first(spark):
    rows = spark.createDataFrame([(3, "word " * 50), (-5, "word " * 50), (0, "word " * 50)], "doc_id long, text string")
    got = substring_dedup.remove_repeated_windows(rows.repartition(3), fresh_dir(spark, "t"), run_bytes=100)
    assert {r.doc_id: r.n_words - r.n_removed for r in got.collect()} == {-5: 1, 0: 0, 3: 0}


def test_special_tokens_in_a_text():
    library, own = Tokenizer.from_file(BPE), byte_bpe.TextEncoder(BPE)
    for text in ("a <|endoftext|> b", "<|endoftext|>", "<|endoftext| >", "x<|endoftext|><|endoftext|>\n"):
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_sequence_numbers_outlast_coalesce(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "repeat('some words ', 40) as text").repartition(4)
    for pieces in (packing.pack_documents(docs, BPE, end_id=1), packing.pack_documents(docs, BPE, end_id=1).coalesce(1)):
        assert pieces.groupBy("sequence_id", "offset").count().where("count > 1").count() == 0


def test_pieces_of_a_very_long_word():
    rng = random.Random(9)
    word = "".join(rng.choices("abcdefgéö", k=1_000_000))
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert piece_encoding.PieceEncoder(PIECES).encode(word).tolist() == library.encode(word)


def test_rows_without_an_id_come_last(spark):
    rows = spark.createDataFrame([(None, "word " * 50), (7, "word " * 50)], "doc_id long, text string")
    got = suffix_dedup.remove_repeated_passages(rows, fresh_dir(spark, "t"))
    assert {r.doc_id: r.n_removed for r in got.collect()}[None] == 250


def test_a_very_common_passage_is_spread_over_slices(spark):
    rng = random.Random(8)
    passage, *ends = ("".join(rng.choices("abcdefghijklmnop", k=120)) for _ in range(9001))
    texts = [ends[2 * i][:90] + passage + ends[2 * i + 1][:90] for i in range(4500)]
    work_dir = fresh_dir(spark, "t")
    got = suffix_dedup.remove_repeated_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), work_dir, run_bytes=1 << 16)
    want = _first_seen(texts, 100)
    assert {r.doc_id: r.kept.decode() for r in got.collect()} == {
        i: "".join(c for c, gone in zip(t, flags) if not gone) for i, (t, flags) in enumerate(zip(texts, want))}
    judged = {}
    for r in spark.read.parquet(f"{work_dir}/first").collect():
        count = int.from_bytes(r.payload.split(b"\0", 1)[1][:8], "little")
        judged[r.slice] = judged.get(r.slice, 0) + count
    assert max(judged.values()) < sum(judged.values()) / 4


@pytest.mark.parametrize("remove", [suffix_dedup.remove_repeated_passages, substring_dedup.remove_repeated_windows])
def test_removal_does_not_depend_on_how_tasks_are_dealt(spark, docs, remove):
    """Answers belong to texts, not to tasks: neither other splits nor a union may move them."""
    got = remove(docs.repartition(5), fresh_dir(spark, "t"), run_bytes=3000)
    want = sorted(map(str, got.collect()))
    shifted = spark.createDataFrame([], got.schema).union(got.coalesce(2))
    assert sorted(map(str, shifted.collect())) == want
    assert sorted(map(str, got.limit(0).union(got).collect())) == want


def test_near_duplicates(spark, docs, empty):
    got = simhash.near_duplicate_groups(docs, fresh_dir(spark, "t"), radius=6).collect()
    marks = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in got}
    assert marks == {i: simhash.text_fingerprint(t) for i, t in _ordered(docs)}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 6:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in got} == group
    assert len(got) == docs.count()
    assert simhash.near_duplicate_groups(empty, fresh_dir(spark, "t")).count() == 0


def test_packing_fills_every_sequence(docs, empty):
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), BPE, end_id=1, limit=256,
                                  group_sequences=8).collect()
    library = Tokenizer.from_file(BPE)
    pieces, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(pieces.setdefault(r.doc_id, [])) == r.start
        pieces[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    assert pieces == {i: library.encode(t, add_special_tokens=False).ids + [1] for i, t in _ordered(docs)}
    for placed in sequences.values():
        end = 0
        for offset, size in sorted(placed):
            assert offset == end
            end += size
        assert end == 256 or end < 256 and end & (end - 1) == 0
    assert packing.pack_documents(empty, BPE, end_id=1).count() == 0


def test_token_files_round_trip(spark, docs, empty):
    manifest = token_files.write_token_files(docs, BPE, end_id=2, out_dir=fresh_dir(spark, "t"))
    got = sorted(token_files.read_documents(manifest).collect(), key=lambda r: r.start)
    library, at = Tokenizer.from_file(BPE), 0
    for row, (doc_id, text) in zip(got, _ordered(docs), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, at, ids)
        at += len(ids)
    manifest = token_files.write_token_files(empty, BPE, end_id=2, out_dir=fresh_dir(spark, "t"))
    assert token_files.read_documents(manifest).count() == 0


def test_byte_bpe_on_endless_white_space():
    encoder = byte_bpe.text_encoder(BPE)
    text = " " * 50_000 + "a <|endoftext|>"
    assert encoder.tokenizer.decode(encoder.encode(text).tolist(), skip_special_tokens=False) == text


def test_pieces_equal_the_library(docs, empty):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = piece_encoding.encode_pieces(docs.dropDuplicates(["doc_id"]), PIECES, end_id=2).collect()
    assert {r.doc_id: (r.ids, r.decoded) for r in rows} == {
        i: (library.encode(t) + [2], library.decode(library.encode(t) + [2])) for i, t in _ordered(docs)}
    encoder, rng = piece_encoding.piece_encoder(PIECES), random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("abtheins é.\n▁") for _ in range(rng.randrange(40)))
        assert encoder.encode(text).tolist() == library.encode(text)
    assert piece_encoding.encode_pieces(empty, PIECES).count() == 0


def test_quality_measures(docs, empty):
    judged = quality.judge(docs, into="quality")
    assert judged.columns == docs.columns and judged.count() == docs.count()
    rows = {r.doc_id: r.quality for r in judged.collect()}
    for doc_id, text in _ordered(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = {w: 0 for w in windows}
        for w in windows:
            counts[w] += 1
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert (rows[doc_id].n_words, rows[doc_id].n_repeat_words) == (len(words), len(repeated))
    assert rows[0].kept and not rows[len(_texts()) - 1].kept
    assert quality.judge(empty).count() == 0


def test_personal_data(spark, empty):
    texts = ["write to a.b@mail.example.com or 10.0.0.255, not 10.0.0.256", "card 4111 1111 1111 1111 phone: 555-123-4567",
             None, "", "call +1 (555) 010-9999", "mail me: jo (at) example (dot) org", "nothing at all. Here"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.private for r in pii.redact_documents(rows).collect()}
    assert [got[i].text for i in range(7)] == [
        "write to <EMAIL> or <IP>, not 10.0.0.256", "card <CARD> phone: <PHONE>", None, "", "call <PHONE>",
        "mail me: <EMAIL>", "nothing at all. Here"]
    assert pii.redact_documents(empty).count() == 0


def test_neighbouring_numbers_are_found_apart():
    # The numbers are made up for the test.
    model, limits = pii.span_model()
    texts = ["555-123-4567 555-987-6543", "phone (555) 123-4567, (555) 987-6543", "tel. 030 123456 and 040 654321",
             "paid 4111/1111/1111/1111 5500/0000/0000/0004", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"]
    found = pii.find_spans(texts, model, limits)
    assert [pii.redact(t, f) for t, f in zip(texts, found)] == [
        "<PHONE> <PHONE>", "phone <PHONE>, <PHONE>", "tel. <PHONE> and <PHONE>", "paid <CARD> <CARD>", texts[-1]]


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The fixed patterns word for word."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 16, 19),
                                       ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or pii.luhn(digits)):
                found.append((kind, *m.span()))
    return found


def test_fixed_patterns_word_for_word():
    rng = random.Random(8)
    pieces = ["@", ".", "a", "-", " ", "+", "(", ")", "1", "25", "255", "256", "0", "é", "%", "4111 1111 1111 1111", "+1 5551"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 16)))
        assert pii.base_spans(text) == _plain_spans(text), text


def test_span_model_on_held_out_examples():
    model, limits = pii.span_model()
    x, y = pii.training_examples(3000, seed=11)
    chosen = model.probability(x) >= np.array([limits[k] for k in pii.KINDS])[x[:, :4].argmax(axis=1)]
    assert y[chosen].mean() > 0.97 and chosen[y == 1].mean() > 0.9


def test_archive_round_trip(spark):
    pages = [(1, "http://a/ü b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""),
             (5, "http://e", "x" * 100_000), (None, "http://f", "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("file", F.lit("f"))
    index = save_stage(warc.write_archive(table, fresh_dir(spark, "t")), fresh_dir(spark, "t"))
    rows = {r.page_id: r for r in warc.read_records(index, with_payload=True, max_gap=0).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None, None: 1}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = rows[page_id]
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload)
        assert bytes(row.payload) == (payload if row.record_type == "response" else b"")
    assert warc.read_records(index.where("page_id = 5")).count() == 1
    assert warc.read_records(save_stage(warc.write_archive(table.where("page_id < 0"), fresh_dir(spark, "t")),
                                        fresh_dir(spark, "t"))).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(v) for v in rng.normal(size=6)] for _ in range(300)]
    vectors[10:60] = [vectors[10]] * 50  # many equal vectors, so many ties
    vectors += [None, [1.0, None], [float("nan"), 1.0], [float("inf")], [0.5, 0.25]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    codes = {i: [int(np.floor(256 * x)) for x in v] for i, v in enumerate(vectors)
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = []
    for q in (i for i in codes if i % 7 == 0):
        scores = sorted((-sum(a * b for a, b in zip(codes[q], x)), i) for i, x in codes.items() if i != q)
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)]
    table = knn_join.integer_vectors(rows)
    got = knn_join.top_k_join(table, F.col("vec_id") % 7 == 0, fresh_dir(spark, "t"), n_pivots=5, splits=3)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert knn_join.top_k_join(table.where("vec_id < 0"), F.lit(True), fresh_dir(spark, "t")).count() == 0


