"""Quality measures against a plain version, on random texts made up here."""

from __future__ import annotations

import random
import re

import pytest

from meadowlark.llm import quality

_SPACE = " \t\n\x0b\f\r"
_PIECES = ["a", "b", "word", "Über", "#tag", "x|y", "<", "日本", "I", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\xa0", "😀"]


def _random_text(draw: random.Random) -> str:
    pieces = draw.sample(_PIECES, draw.randint(2, len(_PIECES)))
    return "".join(draw.choice(pieces) + draw.choice(["", " ", "\n"]) for _ in range(draw.randint(0, 120)))


def _plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(f"[^{_SPACE}]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = {w: windows.count(w) for w in windows}
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(_SPACE)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), len(lines), sum(c.isupper() for c in text))


@pytest.mark.parametrize("whole_bytes, part", [(1 << 20, 1 << 15), (40, 7), (0, 2)])
def test_measures_equal_a_plain_version(spark, monkeypatch, whole_bytes, part):
    monkeypatch.setattr(quality, "WHOLE_BYTES", whole_bytes)
    monkeypatch.setattr(quality, "PART", part)
    draw = random.Random(5)
    texts = [None, "", " \n ", "a a a a a", "a a a a a", *(_random_text(draw) for _ in range(300))]
    rows = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id LONG, text STRING")
    got = sorted(tuple(r) for r in quality.measured(rows).collect())
    assert got == sorted((i // 2, *_plain(t)) for i, t in enumerate(texts))


def test_rows_of_a_long_text_are_kept_whole(spark, monkeypatch):
    monkeypatch.setattr(quality, "WHOLE_BYTES", 100)
    text = " ".join(f"some{i} thing{i * 7}" for i in range(60))
    rows = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, "too short", "y")],
                                 "doc_id LONG, text STRING, row_no STRING")
    assert [tuple(r) for r in quality.good_texts(rows, "v1").collect()] == [(1, text, "x")] * 2
