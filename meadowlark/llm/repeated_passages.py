"""Passages that stand in an earlier document too, found byte by byte with a distributed suffix sort.

A byte is repeated if a string of ``LENGTH`` bytes over it also starts in a document with a smaller id. Nearly all
bytes of a corpus stand only once, so candidates are found first:

1. Each string of ``LENGTH`` bytes has an anchor, the least hash among its 16-byte parts. Equal strings have equal
   anchors, and neighbouring strings mostly share theirs, so a text has few different ones. Blocks of documents send
   theirs to the anchor's place and learn which ones other documents have as well.
2. Only runs of text around shared anchors are then compared. Each block sends one copy of a run. Where an anchor
   has different runs, their suffixes are merge-sorted; prefix hashes give the common extension of two suffixes by
   binary search, and the bytes of suffixes that come out as equal are compared. Equal ones lie side by side, and
   the smallest document among them keeps its copy.
3. Each block marks the bytes that its runs' answers cover.

Blocks reduce what they send to one entry for each anchor or run, however many documents share a passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.llm.hashing import powers, prefix_hashes, stretch_hashes, window_hashes
from meadowlark.llm.inputs import documents, texts

LENGTH, PART = 50, 16
#: Text bytes in a block of documents, on average.
BLOCK_BYTES = 6 << 20
#: Suffixes in one run at most; a bit of an answer for each.
_RUN = 64
_CHUNK = 1 << 19
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Where documents without an id stand.
_LAST = np.iinfo(np.int64).max


class Block:
    """A block's documents end to end, and the runs of their ``LENGTH``-byte strings that share an anchor."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        raw = [t.encode() for t in table["text"].to_pylist()]
        self.names = table["doc_id"].to_pylist()
        self.ids = np.array([_LAST if i is None else i for i in self.names], np.int64)
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        self.bounds = np.concatenate(([0], np.cumsum([len(t) for t in raw], dtype=np.int64)))
        found = [self._runs(a, b) for a, b in self._chunks()]
        none = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        self.anchor, self.start, self.count = (np.concatenate(c) for c in zip(*(found or none), strict=True))
        self.doc = self.ids[np.searchsorted(self.bounds, self.start, side="right") - 1] if len(self.start) else self.start

    def _chunks(self) -> Iterator[tuple[int, int]]:
        """Ranges of whole documents of about ``_CHUNK`` bytes."""
        first = 0
        while first < len(self.ids):
            last = max(first + 1, int(np.searchsorted(self.bounds, self.bounds[first] + _CHUNK, side="right")) - 1)
            yield first, last
            first = last

    def _runs(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bounds = self.bounds[first:last + 1] - self.bounds[first]
        data = self.data[self.bounds[first]:self.bounds[last]]
        if len(data) < LENGTH:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        least, width, reach = window_hashes(prefix_hashes(data), PART), LENGTH - PART + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        # A run ends where the anchor changes, or where strings would leave the document.
        ends = np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1])
        cuts = np.unique(np.concatenate((bounds[:-1], ends, np.flatnonzero(least[1:] != least[:-1]) + 1)))
        cuts = cuts[cuts < len(least)]
        sizes = np.diff(np.append(cuts, len(least)))
        inside = cuts < ends[np.searchsorted(bounds, cuts, side="right") - 1]
        cuts, sizes = cuts[inside], sizes[inside]
        pieces = -(-sizes // _RUN)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(cuts, pieces) + nth * _RUN
        return least[starts], starts + self.bounds[first], np.minimum(np.repeat(sizes, pieces) - nth * _RUN, _RUN)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The different anchors, ascending, and whether two documents of this block have each."""
        order = np.lexsort((self.doc, self.anchor))
        anchor, doc = self.anchor[order], self.doc[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(anchor)), bool), anchor[1:] != anchor[:-1])))
        last = np.append(first[1:], len(anchor)) - 1
        return anchor[first], doc[first] != doc[last] if len(first) else np.zeros(0, bool)

    def entries(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs whose anchor is in ``shared`` (ascending), the entry of each, and the first run of every entry.

        Equal runs are one entry; its first run is of the smallest document.
        """
        at = np.searchsorted(shared, self.anchor)
        runs = np.flatnonzero(shared[np.minimum(at, len(shared) - 1)] == self.anchor) if len(shared) else np.zeros(0, np.int64)
        text = _hashes(self.data, self.start[runs], self.start[runs] + self.count[runs] + LENGTH - 1)
        order = np.lexsort((self.start[runs], self.count[runs], text, self.anchor[runs]))
        new = np.ones(len(order), bool)
        keys = [c[order] for c in (self.count[runs], text, self.anchor[runs])]
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        entry = np.empty(len(order), np.int64)
        entry[order] = np.cumsum(new) - 1
        return runs, entry, runs[order[new]]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of stretches, ``starts`` and ``ends`` ascending, with the prefix sums of a part of ``data`` at a time."""
    found, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(starts, begin + _CHUNK))
        sums = prefix_hashes(data[begin:ends[last - 1]])
        found[first:last] = stretch_hashes(sums, starts[first:last] - begin, ends[first:last] - begin)
        first = last
    return found


def _gathered(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of stretches, one after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Suffixes:
    """Suffixes of a byte array, compared over their first ``LENGTH`` bytes by hashes of stretches."""

    def __init__(self, data: np.ndarray):
        self.data, self.sums, self.powers = data, prefix_hashes(data), powers(len(data) + 1)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Lengths of the common extensions from ``x`` and ``y``, at most ``LENGTH``, by binary search."""
        size, px, py = np.zeros(len(x), np.int64), self.powers[x], self.powers[y]
        for step in (32, 16, 8, 4, 2, 1):
            a, b = x + size, y + size
            fits = size + step <= LENGTH
            more = np.where(fits, step, 0)
            same = (self.sums[a + more] - self.sums[a]) * py == (self.sums[b + more] - self.sums[b]) * px
            size += np.where(same, more, 0)
        return size

    def less(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        size = self.common(x, y)
        within = np.minimum(size, LENGTH - 1)
        return (size < LENGTH) & (self.data[x + within] < self.data[y + within])

    def sort(self, places: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The order of ``places`` within groups, ``groups`` being ascending: a merge sort of all groups at a time."""
        order, n = np.arange(len(places)), len(places)
        first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        end = np.append(first[1:], n)
        width = 1
        while True:
            first, end = first[end - first > width], end[end - first > width]
            if not len(first):
                return order
            merges = -(-(end - first) // (2 * width))
            nth = np.arange(merges.sum()) - np.repeat(np.cumsum(merges) - merges, merges)
            left = np.repeat(first, merges) + nth * 2 * width
            stop = np.minimum(left + 2 * width, np.repeat(end, merges))
            right = np.minimum(left + width, stop)
            middle, out, merged = right.copy(), left.copy(), order.copy()
            while len(left):
                both = (left < middle) & (right < stop)
                take_right = left >= middle
                take_right[both] = self.less(places[order[right[both]]], places[order[left[both]]])
                merged[out] = order[np.where(take_right, right, left)]
                left, right, out = left + ~take_right, right + take_right, out + 1
                going = (left < middle) & (right < stop)  # the rest of one side stays where it is
                rest = np.flatnonzero(~going & (left < middle))
                if len(rest):
                    sizes = (middle - left)[rest]
                    merged[_gathered(out[rest], sizes)] = order[_gathered(left[rest], sizes)]
                left, middle, right, stop, out = (c[going] for c in (left, middle, right, stop, out))
            order, width = merged, 2 * width


def repeated(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, docs: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """For each run, a bit for each of its strings that also starts in a run of a smaller document."""
    places, run = _gathered(starts, counts), np.repeat(np.arange(len(starts)), counts)
    # Suffixes are first dealt by anchor and first bytes; the sort settles the rest.
    heads = np.ascontiguousarray(sliding_window_view(data, 8)[places]).view(">u8").ravel() if len(places) else places
    order = np.lexsort((heads, anchors[run]))
    keys = anchors[run][order], heads[order]
    groups = np.cumsum(np.concatenate(([0], (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1]))))
    suffixes = Suffixes(data)
    order = order[suffixes.sort(places[order], groups)]
    place = places[order]
    same = (groups[1:] == groups[:-1]) & (suffixes.common(place[:-1], place[1:]) == LENGTH)
    windows, pairs = sliding_window_view(data, LENGTH), np.flatnonzero(same)
    for i in range(0, len(pairs), 1 << 16):
        part = pairs[i:i + (1 << 16)]
        if (windows[place[part]] != windows[place[part + 1]]).any():
            raise ArithmeticError("two different strings have one hash")
    first = np.flatnonzero(np.concatenate(([True], ~same)))
    doc = docs[run[order]]
    least = np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(doc))))
    covered = order[doc > least]
    bits = np.zeros(len(starts), np.uint64)
    nth = places[covered] - starts[run[covered]]
    np.bitwise_or.at(bits, run[covered], np.uint64(1) << nth.astype(np.uint64))
    return bits


def _binary(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _by_place(keys: np.ndarray, places: int) -> Iterator[tuple[int, np.ndarray]]:
    """Indices of ``keys`` by the place that compares them."""
    place = (keys % np.uint64(places)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(place[order])) + 1) if len(keys) else []:
        yield int(place[part[0]]), part


_ANCHORS = pa.schema([("place", pa.int64()), ("block", pa.int64()), ("anchors", pa.binary())])
_RUNS = pa.schema([("place", pa.int64()), ("block", pa.int64()), ("anchors", pa.binary()), ("docs", pa.binary()),
                   ("counts", pa.binary()), ("text", pa.binary())])
_ANSWERS = pa.schema([("block", pa.int64()), ("place", pa.int64()), ("bits", pa.binary())])


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each block, whether each anchor that it sent also came from another one."""
    sent = [np.frombuffer(x, np.uint64) for x in table["anchors"].to_pylist()]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    several = values[counts > 1]
    rows = [(b, p, _binary(np.packbits(np.isin(s, several, assume_unique=True))))
            for b, p, s in zip(table["block"].to_pylist(), table["place"].to_pylist(), sent, strict=True)]
    return _table(rows, _ANSWERS)


def _by_anchor(runs: np.ndarray, anchors: np.ndarray, widths: np.ndarray) -> Iterator[np.ndarray]:
    """``runs`` in parts of about ``_CHUNK`` bytes; those of one anchor, which are neighbours, stay together."""
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(runs)), bool), anchors[1:] != anchors[:-1])))
    filled = (np.cumsum(widths) - widths)[first] // _CHUNK
    return (part for part in np.split(runs, first[1:][filled[1:] != filled[:-1]]) if len(part))


def _compared_runs(table: pa.Table) -> pa.Table:
    """For each block, the repeated strings of the runs that it sent, as bits."""
    sizes = [len(x) // 8 for x in table["anchors"].to_pylist()]
    anchors, docs, counts = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (
        ("anchors", np.uint64), ("docs", np.int64), ("counts", np.uint8)))
    counts = counts.astype(np.int64)
    data = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
    starts = np.cumsum(counts + LENGTH - 1) - (counts + LENGTH - 1)
    text = _hashes(data, starts, starts + counts + LENGTH - 1)
    # Of equal runs, the smallest document's stands for all; the others are repeated throughout.
    order = np.lexsort((docs, counts, text, anchors))
    keys = [c[order] for c in (counts, text, anchors)]
    new = np.concatenate(([True], np.any([k[1:] != k[:-1] for k in keys], axis=0)))
    least = np.repeat(docs[order[new]], np.diff(np.append(np.flatnonzero(new), len(order))))
    bits = np.zeros(len(order), np.uint64)
    bits[order[docs[order] > least]] = _ALL
    kept = order[new]
    alike = np.concatenate(([False], anchors[kept][1:] == anchors[kept][:-1], [False]))
    kept = kept[alike[1:] | alike[:-1]]
    for part in _by_anchor(kept, anchors[kept], counts[kept] + LENGTH - 1):
        widths = counts[part] + LENGTH - 1
        bits[part] = repeated(data[_gathered(starts[part], widths)], np.cumsum(widths) - widths, counts[part], docs[part], anchors[part])
    ends = np.cumsum(sizes)
    rows = [(b, p, _binary(bits[e - n:e])) for b, p, e, n in zip(
        table["block"].to_pylist(), table["place"].to_pylist(), ends, sizes, strict=True)]
    return _table(rows, _ANSWERS)


def _known_shared(block: Block, answers: pa.Table, places: int) -> np.ndarray:
    """The anchors of ``block`` that more than one document has."""
    anchors, shared = block.anchors()
    flags = dict(zip(answers["place"].to_pylist(), answers["bits"].to_pylist(), strict=True))
    for place, part in _by_place(anchors, places):
        shared[part] |= np.unpackbits(np.frombuffer(flags[place], np.uint8), count=len(part)).astype(bool)
    return anchors[shared]


def repeated_passages(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``kept`` holds the UTF-8 bytes that no earlier document repeats, in order. Texts are judged as they came, not as
    earlier removals leave them, and matches never cross documents. A null or short text loses nothing; rows
    that repeat a ``doc_id`` aren't earlier than one another; those without one come after all others and aren't
    earlier than one another either; other columns are ignored; no rows give no rows.
    With ``whole_characters``, what is left of a character that is cut in part goes too, so ``kept`` is valid UTF-8.
    """
    return _judged(docs, lambda block, removed: _kept_rows(block, removed, whole_characters), _KEPT,
                   "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _judged(docs: DataFrame, rows: Callable[[Block, np.ndarray], pa.Table], schema: pa.Schema, kinds: str) -> DataFrame:
    """What ``rows`` makes of each block and a mark for each of its repeated bytes."""
    plain = texts(docs)
    total = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    places = blocks = max(8, -(-total // BLOCK_BYTES))
    # Texts without an id are dealt out by themselves.
    dealt = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    blocked = plain.withColumn("block", F.pmod(dealt, F.lit(blocks)))

    def send_anchors(table: pa.Table) -> pa.Table:
        anchors, _ = Block(table).anchors()
        number = table["block"][0].as_py()
        return _table([(p, number, _binary(anchors[part])) for p, part in _by_place(anchors, places)], _ANCHORS)

    def send_runs(table: pa.Table, flags: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _RUNS.empty_table()
        block, number, rows = Block(table), table["block"][0].as_py(), []
        _, _, first = block.entries(_known_shared(block, flags, places))
        for place, part in _by_place(block.anchor[first], places):
            runs = first[part]
            counts = block.count[runs]
            rows.append((place, number, _binary(block.anchor[runs]), _binary(block.doc[runs]), _binary(counts.astype(np.uint8)),
                         _binary(block.data[_gathered(block.start[runs], counts + LENGTH - 1)])))
        return _table(rows, _RUNS)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        if not table.num_rows:
            return schema.empty_table()
        block = Block(table)
        flags = found.filter(pa.compute.equal(found["kind"], 0))
        answers = found.filter(pa.compute.equal(found["kind"], 1))
        runs, entry, first = block.entries(_known_shared(block, flags, places))
        bits, by_place = np.zeros(len(first), np.uint64), dict(
            zip(answers["place"].to_pylist(), answers["bits"].to_pylist(), strict=True))
        for place, part in _by_place(block.anchor[first], places):
            bits[part] = np.frombuffer(by_place[place], np.uint64)
        own = np.where(block.doc[runs] > block.doc[first][entry], _ALL, bits[entry]) if len(runs) else bits
        hit = own != 0
        runs, own = runs[hit], own[hit]
        edges = np.zeros(len(block.data) + 1, np.int8)
        for i in range(0, len(runs), _CHUNK // _RUN):
            start, count, answer = (c[i:i + _CHUNK // _RUN] for c in (block.start[runs], block.count[runs], own))
            string = _gathered(start, count)
            nth = (string - np.repeat(start, count)).astype(np.uint64)
            string = string[(np.repeat(answer, count) >> nth) & np.uint64(1) != 0]
            edges[string] += 1  # a string starts at a place once only
            edges[string + LENGTH] -= 1
        return rows(block, np.cumsum(edges[:-1], dtype=np.int8) > 0)

    anchors = blocked.groupBy("block").applyInArrow(send_anchors, "place long, block long, anchors binary")
    flags = anchors.groupBy("place").applyInArrow(_shared_anchors, "block long, place long, bits binary")
    runs = blocked.groupBy("block").cogroup(flags.groupBy("block")).applyInArrow(
        send_runs, "place long, block long, anchors binary, docs binary, counts binary, text binary")
    answers = runs.groupBy("place").applyInArrow(_compared_runs, "block long, place long, bits binary")
    found = flags.withColumn("kind", F.lit(0)).union(answers.withColumn("kind", F.lit(1)))
    return blocked.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(remove, kinds)


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def _kept_rows(block: Block, removed: np.ndarray, whole_characters: bool) -> pa.Table:
    rows = []
    for doc_id, a, b in zip(block.names, block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
        gone, data = removed[a:b], block.data[a:b]
        if whole_characters and gone.any():
            first = np.flatnonzero(data & 0xC0 != 0x80)
            gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(data))))
        n = int(np.count_nonzero(gone))
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0]) if n else 0
        rows.append((doc_id, b - a, n, spans, (data[~gone] if n else data).tobytes()))
    return _table(rows, _KEPT)


_CUT = pa.schema([("cut_id", pa.int64()), ("cut_from", pa.string()), ("cut_text", pa.string())])


def _cut_rows(block: Block, removed: np.ndarray) -> pa.Table:
    """What is left of the texts that lose something, with the MD5 of the whole text; equal rows have one."""
    rows = {}
    kept = _kept_rows(block, removed, whole_characters=True)
    for i in np.flatnonzero(kept["n_removed"].to_numpy()).tolist():
        key = kept["doc_id"][i].as_py(), hashlib.md5(block.data[block.bounds[i]:block.bounds[i + 1]]).hexdigest()
        rows[key] = (*key, kept["kept"][i].as_py().decode())
    return _table(list(rows.values()), _CUT)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; rows that repeat a ``doc_id`` each lose their own.

    What is left of a character that is cut in part goes too. A null text stays null; ``n_chars``, if there, follows
    the new text; a document of which nothing remains keeps its row with an empty text.
    """
    cut = _judged(docs, _cut_rows, _CUT, "cut_id long, cut_from string, cut_text string")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = rows.join(cut, F.col("row.doc_id").eqNullSafe(F.col("cut_id")) & (F.md5("row.text") == F.col("cut_from")), "left")
    new = F.coalesce("cut_text", "row.text")
    changed = {"text": new, "n_chars": F.when(F.col("cut_from").isNull(), F.col("row.n_chars")).otherwise(F.length(new))} \
        if "n_chars" in docs.columns else {"text": new}
    return joined.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages take from each document of the documents table."""
    return repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
