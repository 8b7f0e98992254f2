"""Aligns the tokens of two tokenizers over the same texts, and counts which of them stand for one another.

Byte offsets where tokens of both end cut a text into groups. Within a group, tokens whose bytes overlap are
linked. No token of either file spans the end of a word before white space, so each distinct word is aligned
once per worker, and an ordinary text is its words in a row.

A very long text is cut into byte ranges, each tokenizer at its own next safe place, and the ranges are worked
on by different tasks. A range yields a fragment: the tokens before its first common offset, closed groups, and
the tokens behind its last one. Joining neighbouring fragments is associative, so a tree of small joins
puts the text together.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meadowlark.llm.encoding import by_bytes, tokenizer_path
from meadowlark.llm.inputs import documents, saved, stored, texts

#: Texts above this many characters are cut into ranges of that size.
RANGE_CHARS = 1 << 16
#: Fragments that one join takes.
JOINED_FRAGMENTS = 16
#: Links whose distinct pairs are counted together, and distinct words that a worker keeps.
BLOCK_LINKS, KEPT_WORDS = 1_500_000, 150_000

_SPACE = "\t-\r \x85\xa0  -     　"
_VOID = 1 << 62
NO_TOKENS = np.zeros((0, 2), np.int64)


class Fragment(NamedTuple):
    """A stretch of text. Open tokens are rows of (id, end offset); ``last`` is its last common offset, -1 if none."""

    start_a: int
    start_b: int
    last: int
    n_a: int
    n_b: int
    groups: str
    links: bytes
    lead_a: np.ndarray
    lead_b: np.ndarray
    trail_a: np.ndarray
    trail_b: np.ndarray


class Groups(NamedTuple):
    """Closed groups over token rows: the index behind each group's last token, their text and links."""

    after_a: np.ndarray
    after_b: np.ndarray
    shown: list[str]
    link_ends: np.ndarray
    links: np.ndarray


def _show(ids_a: np.ndarray, ids_b: np.ndarray, after_a: np.ndarray, after_b: np.ndarray) -> list[str]:
    """``a1,a2|b1;`` for each group, token by token in that order."""
    marks_a, marks_b = np.full(len(ids_a), ","), np.full(len(ids_b), ",")
    marks_a[after_a - 1], marks_b[after_b - 1] = "|", ";"
    group_a = np.repeat(np.arange(len(after_a)), np.diff(after_a, prepend=0))
    group_b = np.repeat(np.arange(len(after_b)), np.diff(after_b, prepend=0))
    order = np.argsort(np.concatenate([group_a * 2, group_b * 2 + 1]), kind="stable")
    ids, marks = np.concatenate([ids_a, ids_b])[order].tolist(), np.concatenate([marks_a, marks_b])[order].tolist()
    return [f"{i}{m}" for i, m in zip(ids, marks, strict=True)]


def closed_groups(a: np.ndarray, b: np.ndarray) -> Groups:
    """The groups of two rows of tokens that begin and end together."""
    at = np.searchsorted(b[:, 1], a[:, 1])
    common = b[np.minimum(at, len(b) - 1), 1] == a[:, 1]
    after_a, after_b = np.flatnonzero(common) + 1, at[common] + 1
    ends = np.union1d(a[:, 1], b[:, 1])
    links = a[np.searchsorted(a[:, 1], ends), 0] << 32 | b[np.searchsorted(b[:, 1], ends), 0]
    return Groups(after_a, after_b, _show(a[:, 0], b[:, 0], after_a, after_b), ends, links)


def fragment(start_a: int, start_b: int, a: np.ndarray, b: np.ndarray) -> Fragment:
    """The fragment of tokens whose first bytes are at ``start_a`` and ``start_b``."""
    common = np.intersect1d(np.append(a[:, 1], start_a), np.append(b[:, 1], start_b))
    if not len(common):
        return Fragment(start_a, start_b, -1, 0, 0, "", b"", a, b, NO_TOKENS, NO_TOKENS)
    (from_a, to_a), (from_b, to_b) = (np.searchsorted(t[:, 1], common[[0, -1]], "right") for t in (a, b))
    groups, links = "", b""
    if to_a > from_a:
        closed = closed_groups(a[from_a:to_a], b[from_b:to_b])
        groups, links = "".join(closed.shown), closed.links.tobytes()
    return Fragment(start_a, start_b, int(common[-1]), int(to_a - from_a), int(to_b - from_b), groups, links,
                    a[:from_a], b[:from_b], a[to_a:], b[to_b:])


def joined(f: Fragment, g: Fragment) -> Fragment:
    """Two neighbouring fragments as one: only the open tokens between them are aligned anew. Associative."""
    closed = f.last >= 0
    open_a, open_b = (f.trail_a, f.trail_b) if closed else (f.lead_a, f.lead_b)
    starts = (f.last, f.last) if closed else (f.start_a, f.start_b)
    between = fragment(*starts, np.concatenate([open_a, g.lead_a]), np.concatenate([open_b, g.lead_b]))
    lead, trail = f if closed else between, g if g.last >= 0 else between
    return Fragment(f.start_a, f.start_b, max(f.last, between.last, g.last), f.n_a + between.n_a + g.n_a,
                    f.n_b + between.n_b + g.n_b, f.groups + between.groups + g.groups,
                    f.links + between.links + g.links, lead.lead_a, lead.lead_b, trail.trail_a, trail.trail_b)


class Aligner:
    """Tokenizer A is a byte-level ``tokenizers`` file, B a ``sentencepiece`` file that puts a space first."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        vocabulary = self.a.get_vocab()
        self.length_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.length_a[list(vocabulary.values())] = [len(t) for t in vocabulary]  # a character for each byte
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length_b = np.array([len(p) for p in self.bytes_b])
        plain = [p.replace("▁", " ") for i, p in enumerate(pieces) if not self.b.is_byte(i)]
        spanned = {m for p in plain for m in re.findall(f"(?<=[^{_SPACE}])[{_SPACE}]", p)}
        ends = "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{_SPACE}]", c) and c not in spanned)
        #: Where no token of A, of B, or of either spans the place.
        self.cut_a = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
        self.cut_b = re.compile("(?<=[^ ])(?= )")
        self.cut = re.compile(f"(?<=[^{_SPACE}])(?=[{re.escape(ends)}])")
        self.words: dict[str, int] = {}
        self.counts, self.shown, self.links = [], [], []

    def tokens_a(self, text: str, start: int = 0) -> np.ndarray:
        ids = np.array(self.a.encode(text, add_special_tokens=False).ids, np.int64)
        return np.stack([ids, start + np.cumsum(self.length_a[ids])], 1)

    def tokens_b(self, text: str, start: int = 0) -> np.ndarray | None:
        """Null if the pieces don't spell the text. The line end put first takes the library's own leading space."""
        ids = self.b.encode("\n" + text)[2:]
        if b"".join(map(self.bytes_b.__getitem__, ids)) != text.encode():
            return None
        ids = np.array(ids, np.int64)
        return np.stack([ids, start + np.cumsum(self.length_b[ids])], 1)

    def learn(self, words: list[str]) -> None:
        """Align new words, in a row as long as each begins behind the end of another."""
        text = "".join(words)
        b = self.tokens_b(text)
        if b is None and len(words) > 1:
            self.learn(words[:len(words) // 2])
            self.learn(words[len(words) // 2:])
            return
        self.words.update(zip(words, range(len(self.counts), len(self.counts) + len(words)), strict=True))
        if b is None:
            self.counts.append(_VOID)
            self.shown.append("")
            self.links.append(b"")
            return
        a = self.tokens_a(text)
        groups = closed_groups(a, b)
        ends = np.fromiter(accumulate(len(w.encode()) for w in words), np.int64, len(words))
        to_a, to_b = np.searchsorted(a[:, 1], ends) + 1, np.searchsorted(b[:, 1], ends) + 1
        self.counts += (np.diff(to_a, prepend=0) | np.diff(to_b, prepend=0) << 31).tolist()
        shown, at = (to_a + to_b).tolist(), 0
        for end in shown:
            self.shown.append("".join(groups.shown[at:end]))
            at = end
        links, at = groups.links.tobytes(), 0
        for end in (8 * (np.searchsorted(groups.link_ends, ends) + 1)).tolist():
            self.links.append(links[at:end])
            at = end

    def align(self, held: list[str]) -> Iterator[tuple[int, int, str, bytes] | None]:
        """Numbers of tokens, groups and links of each text, by its words. None where a text has no tokens."""
        cut = [self.cut.split(" " + t) if t else [] for t in held]
        if len(self.words) > KEPT_WORDS:
            self.words, self.counts, self.shown, self.links = {}, [], [], []
        new = list(set().union(*cut) - self.words.keys())
        alone = [w for w in new if re.match(f"[{_SPACE}]", w[-1])]
        in_row = [w for w in new if not re.match(f"[{_SPACE}]", w[-1])]
        for some in [*([w] for w in alone), *(in_row[i:i + 2000] for i in range(0, len(in_row), 2000))]:
            self.learn(some)
        for words in cut:
            at = list(map(self.words.__getitem__, words))
            count = sum(map(self.counts.__getitem__, at))
            if not words or count >= _VOID:
                yield None
            else:
                yield (count & (1 << 31) - 1, count >> 31, "".join(map(self.shown.__getitem__, at)),
                       b"".join(map(self.links.__getitem__, at)))


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner for each pair of files and Python worker; it outlives the task."""
    return Aligner(path_a, path_b)


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"
_OPEN = ("lead_a", "lead_b", "trail_a", "trail_b")
_FRAGMENT = ("text_key string, doc_id long, part long, void boolean, start_a long, start_b long, last long, n_a long, n_b long, "
             "groups string, links binary, " + ", ".join(f"{c} binary" for c in _OPEN))
_FRAGMENT_TYPES = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
_FRAGMENT_SCHEMA = pa.schema([(n, _FRAGMENT_TYPES[t]) for n, t in (c.split() for c in _FRAGMENT.split(", "))])


def _batch(ids: list, found: list) -> pa.RecordBatch:
    columns = list(zip(*[(0, 0, "", b"") if f is None else f for f in found], strict=True))
    n_groups = [g.count(";") for g in columns[2]]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), *[pa.array(c, pa.int64()) for c in (*columns[:2], n_groups)],
         pa.array([g[:-1] for g in columns[2]], pa.string()), pa.array(columns[3], pa.binary())],
        names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])


def _row(f: Fragment | None, **keys) -> dict:
    if f is None:
        return keys | {"void": True}
    return keys | {"void": False} | {c: v.tobytes() if isinstance(v, np.ndarray) else v for c, v in f._asdict().items()}


def _fragment(row: dict) -> Fragment:
    return Fragment(**{c: np.frombuffer(row[c], np.int64).reshape(-1, 2) if c in _OPEN else row[c] for c in Fragment._fields})


def _long_texts(long: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The alignment of very long texts, a range of each in a task."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(path_a, path_b)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                text, key, places, offset, passed = " " + text, uuid.uuid4().hex, [(0, 0)], 0, 0
                while places[-1] != (len(text), len(text)):
                    near = max(places[-1]) + RANGE_CHARS
                    found = [near < len(text) and c.search(text, near) for c in (own.cut_a, own.cut_b)]
                    places.append(tuple(m.start() if m else len(text) for m in found))
                for part, (begins, ends) in enumerate(zip(places, places[1:], strict=False)):
                    low, high = min(begins), max(ends)
                    offset += len(text[passed:low].encode())
                    passed = low
                    yield pa.RecordBatch.from_pydict({
                        "text_key": [key], "doc_id": pa.array([doc_id], pa.int64()), "part": [part], "text": [text[low:high]], "offset": [offset],
                        **{f"{name}_{side}": [bound[i] - low] for i, side in enumerate("ab") for name, bound in (("from", begins), ("to", ends))}})

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(path_a, path_b)
        for batch in batches:
            for r in batch.to_pylist():
                start_a, start_b = (r["offset"] + len(r["text"][:r[c]].encode()) for c in ("from_a", "from_b"))
                b = own.tokens_b(r["text"][r["from_b"]:r["to_b"]], start_b)
                found = None if b is None else fragment(start_a, start_b, own.tokens_a(r["text"][r["from_a"]:r["to_a"]], start_a), b)
                yield pa.RecordBatch.from_pylist([_row(found, text_key=r["text_key"], doc_id=r["doc_id"], part=r["part"])], _FRAGMENT_SCHEMA)

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        whole = None if any(r["void"] for r in rows) else reduce(joined, map(_fragment, rows))
        part = rows[0]["part"] // JOINED_FRAGMENTS
        return pa.Table.from_pylist([_row(whole, text_key=rows[0]["text_key"], doc_id=rows[0]["doc_id"], part=part)], _FRAGMENT_SCHEMA)

    ranges = saved(long.mapInArrow(cut, "text_key string, doc_id long, part long, text string, offset long, "
                                        "from_a long, to_a long, from_b long, to_b long"))
    last = ranges.agg(F.max("part")).first()[0] or 0
    parts = ranges.repartition("text_key", "part").mapInArrow(align, _FRAGMENT)
    while last:
        parts = parts.groupBy("text_key", F.expr(f"part div {JOINED_FRAGMENTS}").alias("joined")).applyInArrow(join, _FRAGMENT)
        last //= JOINED_FRAGMENTS
    groups = F.when(F.col("void"), "").otherwise(F.expr("left(groups, length(groups) - 1)"))
    return parts.select(
        "doc_id", *[F.when(F.col("void"), 0).otherwise(F.col(c)).cast("long").alias(c) for c in ("n_a", "n_b")],
        F.when(F.col("void"), 0).otherwise(F.regexp_count("groups", F.lit(";"))).cast("long").alias("n_groups"),
        groups.alias("groups"), F.when(F.col("void"), F.lit(b"")).otherwise(F.col("links")).alias("links"))


def _aligned(batches: Iterable[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    own = aligner(path_a, path_b)
    for batch in batches:
        for some in (batch.slice(i, 500) for i in range(0, len(batch), 500)):  # few texts are Python strings at a time
            for ids, held in by_bytes(some["doc_id"].to_pylist(), some["text"].to_pylist()):
                yield _batch(ids, list(own.align(held)))


def _short_and_long(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows, long = texts(docs), F.length("text") > RANGE_CHARS
    return rows.where(~long), rows.where(long)


def aligned_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, links`` for every row of ``docs`` (``doc_id``, ``text``).

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``, ids of A before the bar; ``links`` holds a 64-bit integer for each
    link, the id of A in the upper half. Both tokenizers see a space before the text. A null or empty text, or
    one that the pieces of B don't spell byte by byte, has no tokens. Special strings are ordinary text. Repeated
    rows each get their row; other columns are ignored; no rows give no rows.
    """
    short, long = _short_and_long(docs)
    return short.mapInArrow(lambda batches: _aligned(batches, path_a, path_b), _ALIGNED).union(_long_texts(long, path_a, path_b))


_COUNTED = ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
_OWN = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"


def _block(held: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
    """Texts with their links as places in the block's list of pairs, which the first row carries."""
    table = pa.Table.from_batches(held)
    links = [np.frombuffer(x, np.int64) for x in table["links"].to_pylist()]
    places, pairs = pd.factorize(np.concatenate(links))
    times = np.bincount(places, minlength=len(pairs))
    order = np.argsort(-times, kind="stable")  # frequent pairs get small numbers, which compress well
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    data, ends = rank[places].tobytes(), [0, *accumulate(4 * len(x) for x in links)]
    rest = [None] * (len(links) - 1)
    return pa.RecordBatch.from_arrays(
        [*[table[c].combine_chunks() for c in _COUNTED], pa.array([number] * len(links), pa.int64()),
         pa.array([data[i:j] for i, j in zip(ends, ends[1:], strict=False)], pa.binary()),
         pa.array([pairs[order], *rest], pa.list_(pa.int64())), pa.array([times[order], *rest], pa.list_(pa.int64()))],
        names=[*_COUNTED, "block", "places", "pairs", "times"])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligned texts in blocks, with a hash in place of their groups."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        hashes = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in batch["groups"].to_pylist()]
        held.append(pa.RecordBatch.from_arrays([*[batch[c] for c in _COUNTED[:-1]], pa.array(hashes, pa.string()), batch["links"]],
                                               names=[*_COUNTED, "links"]))
        size += batch["links"].nbytes // 8
        if size >= BLOCK_LINKS:
            yield _block(held, number)
            held, size, number = [], 0, number + 1
    if sum(map(len, held)):
        yield _block(held, number)


def _totals(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """A block's texts with the sums of their links' figures."""
    counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    place = pairs["place"].to_numpy()
    counts[place], best[place] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
    places = rows["places"].to_pylist()
    ends = np.array([0, *accumulate(len(x) // 4 for x in places)])
    flat = np.frombuffer(b"".join(places), np.uint32)
    sums = [np.diff(np.concatenate([[0], np.cumsum(v[flat])])[ends]) for v in (best, counts)]
    for name, values in zip(("n_links", "n_best", "count_sum"), (np.diff(ends), *sums), strict=True):
        rows = rows.append_column(name, pa.array(values, pa.int64()))
    return rows.drop_columns(["block", "places"])


def link_counts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """What :func:`aligned_tokens` finds, in figures: ``doc_id, n_a, n_b, n_groups``, ``groups_sha256`` (empty
    without tokens), ``n_links``; ``count_sum``, how often the pair of each link is linked in all texts; and
    ``n_best``, the links whose pair is the most frequent one of its B token.

    Pairs are counted per block of texts first. A block then gets the totals of its own distinct pairs, so
    what moves grows with the blocks' vocabularies and not with single links. Each stage has one Python function,
    since every further one would keep workers, and their tokenizers, in memory.
    """
    short, long = _short_and_long(docs)
    block = f"{_OWN}, block long, places binary, pairs array<long>, times array<long>"
    blocks = stored(short.mapInArrow(lambda batches: _blocks(_aligned(batches, path_a, path_b)), block)
                    .union(saved(_long_texts(long, path_a, path_b)).mapInArrow(_blocks, block)))
    pairs = blocks.where("pairs IS NOT NULL").select(
        F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "found")
    ).select("of_block", "place", F.col("found.pairs").alias("pair"), F.col("found.times").alias("times"))
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("n"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))  # one row for each id of A at most
    best = counts.withColumn("best", (F.col("n") == F.max("n").over(of_b)).cast("long"))
    totals = pairs.drop("times").join(best, "pair").select("of_block", "place", "n", "best")
    return blocks.drop("pairs", "times").groupBy("block").cogroup(totals.groupBy("of_block")).applyInArrow(
        _totals, f"{_OWN}, n_links long, n_best long, count_sum long")


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the piece vocabulary divide the documents table, and how firmly their tokens pair up."""
    found = link_counts(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
