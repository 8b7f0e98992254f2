"""Licence notices in texts, found by patience alignment with the usual wordings.

Words that occur once in both a stretch of text and a wording are anchors. The longest run of anchors in
the same order is kept, and the gaps between them are aligned in the same way. The share of the wording
that finds its place is its coverage, so a notice with a changed name or year is still found. Words in braces
tell versions and variants apart and must be there. Of notices that overlap, the one counts that has the most words
of its wording, less those that it lacks.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.llm.encoding import by_bytes
from meadowlark.llm.inputs import documents, texts
from meadowlark.llm.license_wordings import usual_notices

#: Usual wordings of notices and whole licences, by SPDX identifier.
NOTICES = usual_notices()
LEAST_COVERAGE = 0.8
_WORD = re.compile(r"\w+")
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))


def _rising(pairs: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs``, ascending in their first member, that ascends in the second."""
    tails, ends, before = [], [], [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        before[i] = ends[at - 1] if at else -1
        tails[at:at + 1], ends[at:at + 1] = [b], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def align(text: Sequence[str], wording: Sequence[str]) -> list[tuple[int, int]]:
    """Places of equal words in ``text`` and ``wording``, ascending in both."""
    found, gaps = [], [(0, len(text), 0, len(wording))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and text[a] == wording[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == wording[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once = Counter(text[a:a_end])
        there = Counter(wording[b:b_end])
        places = {w: b + i for i, w in enumerate(wording[b:b_end]) if there[w] == 1}
        anchors = _rising([(a + i, places[w]) for i, w in enumerate(text[a:a_end]) if once[w] == 1 and w in places])
        for x, y in anchors:
            gaps.append((a, x, b, y))
            a, b = x + 1, y + 1
        found += anchors
        if anchors:
            gaps.append((a, a_end, b, b_end))
    return sorted(found)


class Wording:
    """A licence's name, the words of one wording, and the places of its phrases in braces."""

    def __init__(self, name: str, text: str):
        self.name, self.words, self.phrases = name, [], []
        for i, part in enumerate(re.split("[{}]", text.lower())):
            own = _WORD.findall(part)
            if i % 2:
                self.phrases.append(range(len(self.words), len(self.words) + len(own)))
            self.words += own

    def matched(self, text: Sequence[str], hit: int, after: int, least: float) -> list[tuple[int, int]]:
        """Places in ``text`` and in the wording that belong together around ``hit``; none if too few do."""
        n = len(self.words)
        if not self.phrases:
            first = max(after, hit - n)
            found = [(first + a, b) for a, b in align(text[first:hit + n], self.words)]
            return found if len(found) >= least * n else []
        phrase = self.phrases[0]
        start = hit - self.words[phrase.start:phrase.stop].index(text[hit])
        end, first = start + len(phrase), max(after, start - n)
        if start < after or text[start:end] != self.words[phrase.start:phrase.stop] or min(len(text), end + n) - first < least * n:
            return []
        found = [(first + a, b) for a, b in align(text[first:start], self.words[:phrase.start])]
        found += zip(range(start, end), phrase, strict=True)
        found += [(end + a, phrase.stop + b) for a, b in align(text[end:end + n], self.words[phrase.stop:])]
        place = {b: a for a, b in found}
        whole = all(b in place and place[b] - b == place.get(p.start, -1) - p.start for p in self.phrases for b in p)
        return found if whole and len(found) >= least * n else []


class NoticeFinder:
    """Looks for wordings around their first phrase in braces, or else their rarest words, which a covered notice can't all lack."""

    def __init__(self, notices: Mapping[str, Sequence[str]], least: float):
        self.least, self.seeds = least, {}
        wordings = [Wording(name, text) for name, group in notices.items() for text in group]
        shared = Counter(w for wording in wordings for w in set(wording.words))
        for wording in wordings:
            words = wording.words
            if wording.phrases:
                seeds = [max((words[i] for i in wording.phrases[0]), key=len)]
            else:
                by_length = sorted(set(words), key=lambda w: (-len(w), shared[w], w))
                places, seeds = Counter(words), []
                while by_length and sum(places[w] for w in seeds) <= (1 - least) * len(words):
                    seeds.append(by_length.pop(0))
            for seed in seeds:
                self.seeds.setdefault(seed, []).append(wording)

    def find(self, text: str) -> list[dict]:
        lower = text.lower()
        words = _WORD.findall(lower)
        if self.seeds.keys().isdisjoint(words):
            return []
        hits: dict[Wording, list[int]] = {}
        for i, word in enumerate(words):
            for wording in self.seeds.get(word, ()):
                hits.setdefault(wording, []).append(i)
        found = []
        for wording, places in hits.items():
            after = 0
            for hit in places:
                matched = wording.matched(words, hit, after, self.least) if hit >= after else []
                if matched:
                    start, after = matched[0][0], matched[-1][0] + 1
                    found.append((len(wording.words) - 2 * len(matched), after - start, start, wording.name, len(matched) / len(wording.words)))
        if not found:
            return []
        spans, taken, notices = [m.span() for m in _WORD.finditer(lower)], bytearray(len(words)), []
        for _, size, start, name, coverage in sorted(found):
            if not any(taken[start:start + size]):
                taken[start:start + size] = b"\1" * size
                notices.append({"license": name, "coverage": coverage, "start": spans[start][0], "end": spans[start + size - 1][1]})
        return sorted(notices, key=lambda x: (x["start"], x["license"]))


def license_notices(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, least: float = LEAST_COVERAGE) -> DataFrame:
    """``doc_id, notices`` for every row of ``docs`` (``doc_id``, ``text``).

    ``notices`` holds structs of ``license, coverage, start, end`` by place; ends are exclusive and count
    characters of the lower-cased text. A null or empty text has none; repeated rows each get their row;
    other columns are ignored; no rows give no rows.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices, least)
        for batch in batches:
            for ids, held in by_bytes(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([finder.find(t) for t in held], _FOUND)], names=["doc_id", "notices"])

    return texts(docs).mapInArrow(
        scan, "doc_id long, notices array<struct<license:string,coverage:double,start:bigint,end:bigint>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document of the documents table names."""
    return license_notices(documents(spark, tables_dir)).select(
        "doc_id", F.array_join(F.sort_array(F.array_distinct("notices.license")), ",").alias("licenses"),
        F.size("notices").alias("n_notices"), F.array_max("notices.coverage").alias("coverage"), "notices")
