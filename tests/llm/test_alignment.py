"""The banded alignment of near copies against a plain one."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from meadowlark.llm import near_copies


def _plain(a: list[int], b: list[int], band: int) -> int:
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + (x == y and abs(i - j) <= band))
    return best[-1][-1]


@pytest.mark.parametrize("values", [2, 6, 40])
def test_both_alignments_equal_a_plain_one(values):
    draw = random.Random(values)
    for _ in range(200):
        a, b = ([draw.randrange(values) for _ in range(draw.randint(1, 30))] for _ in range(2))
        band = draw.randint(0, 30)
        x, y = np.array(a, np.uint64), np.array(b, np.uint64)
        assert near_copies._aligned(x, y, band) == near_copies._aligned_by_bits(x, y, band) == _plain(a, b, band)


def test_similarity_of_edited_sequences():
    draw = random.Random(1)
    for _ in range(200):
        a = [draw.randrange(60) for _ in range(draw.randint(5, 60))]
        b = [x for x in a if draw.random() > 0.05]
        b.insert(draw.randint(0, len(b)), 99)
        matched = _plain(a, b, len(a) + len(b))
        exact = matched / (len(a) + len(b) - matched)
        found = near_copies.similarity(np.array(a, np.uint64), np.array(b, np.uint64))
        assert found == exact if exact >= near_copies.SIMILARITY else found < near_copies.SIMILARITY


def test_very_long_texts_align_quickly():
    a = np.random.default_rng(1).integers(1, 1 << 60, 200_000).astype(np.uint64)
    b = np.delete(a, np.arange(7, len(a), 50))
    started = time.perf_counter()
    assert near_copies.similarity(a, b) == len(b) / len(a)
    assert time.perf_counter() - started < 5
