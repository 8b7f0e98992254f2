"""Corpus jobs against brute-force versions and exact round trips, on rows built here. All texts are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meadowlark.llm import encoding, near_copies
from meadowlark.llm.encoding import TextEncoder, text_encoder, tokenizer_path
from meadowlark.llm.license_notices import LEAST_COVERAGE, NOTICES, NoticeFinder, license_notices
from meadowlark.llm.near_copies import near_copy_groups
from meadowlark.llm.packing import pack
from meadowlark.llm.personal_data import masked, personal_data
from meadowlark.llm.quality import ablations, ledger, passes
from meadowlark.llm.repeated_passages import repeated_passages, without_repeats
from meadowlark.llm.similar_vectors import SmallWorld, _apart, _audited, similar_vectors
from meadowlark.llm.token_counts import token_counts
from meadowlark.llm.token_files import TokenFile, read_token_files, write_token_files
from meadowlark.llm.unigram import encode_pieces, unigram_model

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, row STRING, spans INT"


def _words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioubcdfgl") for _ in range(draw.randint(2, 9))) for _ in range(n))


TEXTS = [
    _words(1, 400), None, "", "word", "  two \n\n\n spaces  ", _words(1, 400), _words(1, 400).replace("a", "e", 3),
    _words(2, 30) + " " + _words(1, 60), "é日本語 😀 ▁mark <|endoftext|> İΣ", "ab" * 4000, _words(3, 9000),
    "Mail jo.b@mail1.example.com or +1 (374) 555-8639 from 10.0.0.255, card 4111 1111 1111 1111, not 1.2.3.999",
    "x = 1\nLicensed under the Apache License, Version 2.0.\ny = 2", "ab" * 4000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", None if t is None else len(t), "r", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def _ids(name, text):
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


def test_token_counts(docs):
    got = _by_id(token_counts(docs, tokenizer_path("byte_bpe_50k.json")))
    assert [got[i]["n_tokens"] for i in range(len(TEXTS))] == [len(_ids("byte_bpe_50k.json", t)) for t in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_random_texts_with_white_space_and_special_strings(name):
    own, library, draw = text_encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name)), random.Random(7)
    parts = ["a", " b", "\n", " ", "  ", "\t", "<|endoftext|>", "<|startoftext|>", "é", "\u3000", ".", "İ", "1", "'s", " The", "\r", "\x1f", ", "]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 7))) for _ in range(30_000)]
    assert own.count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_packing_places_every_token_once(docs):
    rows = pack(docs, tokenizer_path("word_bpe_49k.json"), capacity=256).collect()
    whole = {i: _ids("word_bpe_49k.json", t) + [0] for i, t in enumerate(TEXTS)}
    assert sum(r["length"] for r in rows) == sum(map(len, whole.values()))
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        part = np.array(whole[r["doc_id"]][r["start"]:r["start"] + r["length"]], "<u4")
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"]
    assert max(ends.values()) <= 256 and len(ends) <= -(-sum(ends.values()) // 256) + 1


def test_punctuation_behind_new_words_is_encoded_once(monkeypatch):
    encoder, calls = TextEncoder(tokenizer_path("word_bpe_49k.json")), []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda pieces: calls.append(pieces) or whole(pieces))
    text = "apple, pear, plum, fig, caf\u00e9, na\u00efve!"
    assert encoder.encode([text]) == whole([text])
    assert sorted(p for pieces in calls for p in pieces if p in ",!") == ["!", ","]


def test_words_are_encoded_once_whatever_follows_them(monkeypatch):
    monkeypatch.setattr(encoding, "KEPT_PIECES", 2)
    encoder, words = TextEncoder(tokenizer_path("word_bpe_49k.json")), []
    word = encoder._word
    monkeypatch.setattr(encoder, "_word", lambda w: words.append(w) or word(w))
    texts = ["apple, pear. Plum apple", "Pear, plum! Apple; pear", "plum, apple: pear"]
    assert [encoder.encode([t])[0] for t in texts] == encoder._whole(texts)
    assert sorted(words) == ["apple", "pear", "plum"]


def test_token_files_give_ids_back(docs, scratch):
    from pyarrow import fs

    files = write_token_files(docs, scratch, tokenizer_path("word_bpe_49k.json"), end_id=2)
    got = read_token_files(files, scratch).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == list(range(len(TEXTS)))
    for r in got:
        assert np.frombuffer(r["ids"], "<u4").tolist() == _ids("word_bpe_49k.json", TEXTS[r["doc_id"]]) + [2]
    first = files.orderBy("part").first()
    assert TokenFile(fs.LocalFileSystem(), scratch, first["file"]).document(0) == bytes(got[0]["ids"])


def test_unigram_equals_the_library(docs, scratch):
    """The library gets the same pieces with the same log scores, as a unigram model. It adds up scores in single
    precision, which tells close sums apart only in short texts, and equal ones by chance: `g gg` is as good as `gg g`."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = tokenizer_path("piece_bpe_32k.model")
    assert all(r["round_trip"] for r in encode_pieces(docs, path, ranked=True).collect())
    own = unigram_model(path, ranked=True)
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for i, score in zip(own.ids, own.scores, strict=True):
        model.pieces[i].score = score
    with open(f"{scratch}/unigram.model", "wb") as file:
        file.write(model.SerializeToString())
    library = SentencePieceProcessor(model_file=f"{scratch}/unigram.model")
    for text in {" ".join(words[i:i + 3]) for t in TEXTS if t for words in [t.replace("▁", "").split(" ")] for i in range(len(words))}:
        if len(text) < 100:
            assert sorted(np.frombuffer(own.encode(text), "<u4").tolist()) == sorted(library.encode(text))


def test_words_solved_together_equal_single_ones():
    model = unigram_model(tokenizer_path("piece_bpe_32k.model"), ranked=True)
    draw = random.Random(4)
    words = {"".join(draw.choices("▁aeinrst日é😀\udc00 \n", k=draw.randint(1, 12))) for _ in range(3000)}
    model.known.clear()
    model.learn(words)
    for word in words:
        assert np.frombuffer(model.known[word], "<u4").tolist() == model.segment(word)


def test_personal_data(docs):
    got = _by_id(personal_data(docs))
    assert [s["kind"] for s in got[11]["spans"]] == ["email", "ip", "card", "phone"]
    assert not any(r["spans"] for i, r in got.items() if i != 11)
    hidden = _by_id(masked(docs))
    assert hidden[11]["text"] == "Mail <EMAIL> or <PHONE> from <IP>, card <CARD>, not 1.2.3.999"
    assert hidden[1]["text"] is None and hidden[0] == _by_id(docs)[0]


def test_credentials_in_capitals(spark):
    """The tokens are made up for the test."""
    texts = ['TOKEN = "9233A8EC5F0B4D7E9233A8EC5F0B4D7E01234567"', "token: 9233a8ec5f0b4d7e", "ORDER 9233A8EC5F0B4D7E"]
    got = _by_id(personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")))
    assert [[(s["kind"], s["start"], s["end"]) for s in got[i]["spans"]] for i in range(3)] == [
        [("credential", 9, 49)], [("credential", 7, 23)], []]


def test_quality_ledger(docs):
    rows = ledger(docs)
    kept = {r["doc_id"] for r in rows.where(passes("v1")).collect()}
    assert kept == {0, 5, 6, 7, 10}
    effect = {r["rule"]: r["failed"] for r in ablations(rows, "v1").collect()}
    assert effect["few_words"] == len(TEXTS) - 5


def test_license_notices(docs):
    got = _by_id(license_notices(docs))
    assert [n["license"] for n in got[12]["notices"]] == ["Apache-2.0"] and not got[0]["notices"]


@pytest.mark.parametrize(("text", "licenses"), [
    ("All rights reserved.", ["LicenseRef-All-Rights-Reserved"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
    ("licensed under the GNU Lesser General Public License, version 2.1", ["LGPL-2.1"]),
    ("licensed under the GNU General Public License", ["LicenseRef-GPL"]),
    ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
    ("is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License", ["CC-BY-SA-3.0"]),
    ("Released under the MIT License. Released under the BSD License.", ["MIT", "LicenseRef-BSD"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
    ("# SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1"]),
    ("The unit has a version 3 and reserved seats", []),
])
def test_license_versions_and_variants(text, licenses):
    """The notices are made up for the test."""
    found = NoticeFinder(NOTICES, LEAST_COVERAGE).find(f"Some words before. {text} And after it")
    assert [n["license"] for n in found] == licenses


def test_whole_licenses():
    finder = NoticeFinder(NOTICES, LEAST_COVERAGE)
    for name, wordings in NOTICES.items():
        whole = max(wordings, key=len).replace("{", "").replace("}", "")
        if len(whole) > 600:
            longest = max(finder.find(f"x = 1\n{whole}\ny = 2"), key=lambda n: n["end"] - n["start"])
            assert (longest["license"], longest["coverage"]) == (name, 1.0)
            assert longest["end"] - longest["start"] > 0.9 * len(whole)


def test_near_copies(docs):
    got = _by_id(near_copy_groups(docs))
    assert [got[i]["group_id"] for i in range(len(TEXTS))] == [0, 1, 2, 3, 4, 0, 0, 7, 8, 9, 10, 11, 12, 9]


def _common_subsequence(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_near_copies_of_one_text_in_blocks(spark, monkeypatch):
    """Copies with few to many edits, compared in blocks smaller than the group, group as all pairs do."""
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 6)
    draw, base, copies = random.Random(4), _words(9, 120).split(), []
    for i in range(40):
        copy = list(base)
        for place in draw.sample(range(120), i % 6):
            copy[place] = f"edit{draw.randrange(9)}"
        copies.append(copy)
    parts = [[tuple(c[i:i + 5]) for i in range(116)] for c in copies]
    group = list(range(40))
    for i in range(40):
        for j in range(i):
            n = _common_subsequence(parts[i], parts[j])
            if n >= 0.8 * (232 - n):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = _by_id(near_copy_groups(spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copies)], "doc_id LONG, text STRING")))
    assert [got[i]["group_id"] for i in range(40)] == group and 1 < len(set(group)) < 40


def test_short_texts_with_a_word_added_share_a_key():
    for n in range(8, 24):
        for seed in range(200):
            words = _words(1000 * n + seed, n + 1).split()
            whole, first, last = (near_copies.shingles(" ".join(w)) for w in (words, words[1:], words[:-1]))
            for part in (first, last):
                assert near_copies.similarity(whole, part) >= 0.8
                assert np.intersect1d(near_copies.sketches(whole), near_copies.sketches(part)).size


def test_common_shingles_count_repeats():
    parts = [np.array(p, np.uint64) for p in ([1, 2, 2, 3], [2, 2, 2, 9], [7], [2, 1])]
    assert near_copies.common(parts)[np.triu_indices(4, 1)].tolist() == [2, 0, 2, 0, 1, 0]


def test_repeated_passages(docs):
    seen: dict[bytes, int] = {}
    got = _by_id(repeated_passages(docs))
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at:at + 50], i) < i:
                gone[at:at + 50] = True
        assert (bytes(got[i]["kept"]), got[i]["n_removed"]) == (np.frombuffer(data, np.uint8)[~gone].tobytes(), gone.sum())
    cut = _by_id(without_repeats(docs))
    assert cut[5]["text"] == "" and cut[5]["n_chars"] == 0 and cut[1]["text"] is None and cut[0]["text"] == TEXTS[0]


def test_passage_that_starts_inside_a_character(spark):
    """The last byte of both first characters is the same, so the repeated passage starts with it."""
    shared = "".join(chr(97 + i % 26) + str(i) for i in range(40))
    rows = [(1, "\u00e9" + shared), (2, "a\ufffdb \u00a9" + shared + " end")]
    cut = _by_id(without_repeats(spark.createDataFrame(rows, "doc_id LONG, text STRING")))
    assert [cut[i]["text"] for i in (1, 2)] == [rows[0][1], "a\ufffdb  end"]


def test_repeated_rows_stay_one_document(spark):
    """Three equal rows share a passage with an earlier document, and another text has their id."""
    shared = _words(20, 40)
    rows = [(1, f"{_words(21, 90)} {shared}"), *[(2, f"{shared} {_words(22, 90)}")] * 3, (2, f"{_words(23, 90)} {shared}")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    cut = [r["text"] for r in without_repeats(docs).where("doc_id = 2").collect()]
    assert len(cut) == 4 and len(set(cut)) == 2 and not any(shared in t for t in cut)
    one = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(map(tuple, one.collect())) == sorted(set(rows))
    assert corpus_pipeline.cut_repeated_passages(spark, one, "").count() == 3


def test_documents_without_an_id(spark):
    shared = _words(30, 40)
    rows = [(None, f"{shared} {_words(31, 90)}"), (None, f"{_words(32, 90)} {shared}"), (7, f"{_words(33, 90)} {shared}")]
    kept = docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, kept, "")
        assert sorted(r["text"] for r in kept.collect()) == sorted(t for _, t in rows)
    cut = {(r["doc_id"], shared in r["text"]) for r in without_repeats(kept).collect()}
    assert cut == {(None, False), (7, True)}
    assert [r["n_removed"] > 0 for r in repeated_passages(docs).orderBy("doc_id").collect()] == [True, True, False]


def test_similar_vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(40, 8))
    vectors = np.concatenate((base, base[:15] + 0.1 * draw.normal(size=(15, 8)), base[:3]))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(100, None, 1), (101, [0.0] * 8, 1), (102, [float("nan")] * 8, 1)]
    got = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>, n INT")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [got[i]["n_links"] for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (100, 101, 102))


def test_similar_vectors_of_two_lengths_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr("meadowlark.llm.similar_vectors.SHARD_VECTORS", 60)
    draw = np.random.default_rng(8)
    vectors = []
    for size in (12, 5):
        base = draw.normal(size=(110, size))
        vectors += [*base, *(base[:70] + 0.15 * draw.normal(size=(70, size))), *(2 * base[:9]), *base[:4]]
    vectors += [np.ones(1), -np.ones(1), 3 * np.ones(1)]
    draw.shuffle(vectors := np.array(vectors, object))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    near = np.array([[len(a) == len(b) and np.dot(a, b) >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b) for b in vectors] for a in vectors])
    reach = near
    while ((wider := (reach.astype(int) @ reach) > 0) != reach).any():
        reach = wider
    expected = {i: (near[i].sum() - 1, reach[i].argmax(), reach[i].argmax() == i) for i in range(len(vectors))}
    found = similar_vectors(spark.createDataFrame([*rows, (0, None)], "vec_id LONG, embedding ARRAY<DOUBLE>")).collect()
    assert len(found) == len(rows) + 1
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_similar_vectors_are_compared_with_few_others(spark, monkeypatch):
    """Vectors join a few of many shards, and lose no link by it; a large group of similar ones stays together."""
    monkeypatch.setattr("meadowlark.llm.similar_vectors.SHARD_VECTORS", 20)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(3000, 32))
    group = base[0] + 0.1 * draw.normal(size=(600, 32))
    vectors = np.concatenate((base, base[:400] + 0.35 * draw.normal(size=(400, 32)), group))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld(_apart(unit[::20].astype(np.float32), 0.9))
    assert len(graph.vectors) < 180 and 0 < _audited(graph, unit[1::4].astype(np.float32), 0.9) <= 12
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id LONG, embedding ARRAY<DOUBLE>")
    found = {r["vec_id"]: r["n_links"] for r in similar_vectors(rows).collect()}
    expected = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [found[i] for i in range(3400, 4000)] == expected[3400:].tolist()
    assert 0.998 * expected.sum() <= sum(found.values()) <= expected.sum()


@pytest.mark.parametrize("job", [personal_data, ledger, license_notices, near_copy_groups, repeated_passages,
                                 lambda d: pack(d, tokenizer_path("word_bpe_49k.json")),
                                 lambda d: token_counts(d, tokenizer_path("byte_bpe_50k.json")),
                                 lambda d: encode_pieces(d, tokenizer_path("piece_bpe_32k.model"), ranked=True),
                                 lambda d: similar_vectors(d.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding"))])
def test_no_rows(docs, job):
    assert job(docs.limit(0)).count() == 0


def test_pipeline_keeps_columns_until_packing(spark, docs):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {0, 7, 10}
