"""The recurrent network's slopes against differences, and its accuracy on documents it never saw."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from meadowlark.llm.language_id import document_languages, gradients, new_weights, train, with_languages


def test_slopes_equal_differences():
    rng = np.random.default_rng(2)
    weights = {k: v.astype(np.float64) for k, v in new_weights(3, 5, rng).items()}
    words, labels = rng.integers(0, 256, (7, 6)).astype(np.uint8), rng.integers(0, 3, 7)
    _, slope = gradients(weights, words, labels)
    for name, value in weights.items():
        for at in np.argsort(-np.abs(slope[name]), axis=None)[:12]:
            losses = []
            for step in (1e-5, -2e-5):
                value.flat[at] += step
                losses.append(gradients(weights, words, labels)[0])
            value.flat[at] += 1e-5
            assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(slope[name].flat[at], rel=1e-4, abs=1e-9)


def test_held_out_documents_are_recognised(spark, sf):
    found = document_languages(spark, sf).join(spark.read.parquet(f"{sf}/documents.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    assert all(0 <= r.score <= 1 for r in found)
    judged = [r.lang == r.lang_pred for r in found if r.held_out and r.lang and r.lang_pred != "und"]
    assert len(judged) > 200
    assert sum(judged) / len(judged) >= 0.97


def test_odd_texts(spark):
    languages, weights = train([("en", "the cat and the dog were there")] * 3 + [("de", "der hund und die katze waren dort")] * 3, steps=150)
    rows = [(1, None), (2, ""), (3, "12 + 3 _ ½"), (4, "the dog and the cat"), (4, "the dog and the cat"), (5, "die katze und der hund"),
            (6, "the dog " * 40_000), (7, "世界" * 50)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id LONG, text STRING, lang_pred STRING")
    found = sorted((r.doc_id, r.lang_pred) for r in with_languages(docs, languages, weights).collect())
    assert found[:7] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de"), (6, "en")]
    assert {r.lang_pred for r in with_languages(docs, [], weights).collect()} == {"und"}
    assert with_languages(docs.limit(0), languages, weights).count() == 0
    assert train([])[0] == []
