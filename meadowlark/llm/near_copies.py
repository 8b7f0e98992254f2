"""Near copies among documents by order min-hashing, and the group that each belongs to.

A text is its sequence of five-word shingles, a repeated one labelled with its occurrence. Each of
``SKETCHES`` hash functions picks the ``MINIMA`` smallest and keeps them in the order of the text, so texts with the
same parts in another order differ. Texts that share a sketch are candidates. A pair counts if the shingles that a
banded alignment matches make up at least ``SIMILARITY`` of all shingles of both.

Exact copies are one candidate. In a large group of copies, most are nearest to the few with the fewest edits, and those
share the most sketches with others. So each candidate is first compared with the most widely shared document of each of
its sketches. Other pairs that share a sketch and are still in different groups are compared in blocks of bounded
size, which return links only, so no row is made for each pair.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.llm.components import components
from meadowlark.llm.hashing import mixed, powers, prefix_hashes, stretch_hashes
from meadowlark.llm.inputs import documents, saved, texts

WORDS, SIMILARITY = 5, 0.8
#: A pair at the least similarity shares one of 22 sketches of 5 minima with a chance of 0.9998, with 20 shingles 0.999.
SKETCHES, MINIMA = 22, 5
#: Texts of fewer shingles share stretches too. They can only differ at their ends, as a word inside is in five shingles.
SHORT = 20
#: Documents and bytes of shingles that a block holds on average, at most.
BLOCK_DOCUMENTS, BLOCK_BYTES = 512, 1 << 25
#: Bytes of a text hashed at a time against one hash function rather than all of them.
_LONG = 1 << 15


def shingles(text: str) -> np.ndarray:
    """Hashes of the five-word shingles of ``text`` in order; of a shorter text, one over all its words."""
    data = np.frombuffer(text.lower().encode() + b" ", np.uint8)
    space = data <= 32
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    edges = edges if space[0] else np.concatenate(([0], edges))
    words = stretch_hashes(prefix_hashes(data), edges[: len(edges) // 2 * 2:2], edges[1::2])
    width = max(1, min(WORDS, len(words)))
    if not len(words):
        return words
    return mixed(sum(words[i:len(words) - width + 1 + i] * powers(width + 1)[i + 1] for i in range(width)))


def labelled(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` with the second, third, ... occurrence of a value told apart from the first."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return hashes
    starts = np.flatnonzero(np.concatenate(([True], ~same)))
    occurrence = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.append(starts, len(hashes))))
    told = hashes.copy()
    told[order] = np.where(
        occurrence > 0, mixed(ordered + occurrence.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019)), ordered)
    return told


def stretches(hashes: np.ndarray) -> np.ndarray:
    """A key for the sequence, and for each without as many shingles at its ends as a near copy can lack."""
    n, most = len(hashes), int(len(hashes) * (1 - SIMILARITY) + 1e-9)
    parts = [hashes[i:n - j] for i in range(most + 1) for j in range(most + 1 - i)]
    return mixed(np.array([(p * powers(len(p) + 1)[1:]).sum(dtype=np.uint64) for p in parts], np.uint64))


def sketches(hashes: np.ndarray) -> np.ndarray:
    """One key for each hash function, its smallest shingles in the order of the text; those of stretches for short texts."""
    if len(hashes) <= MINIMA:
        return stretches(hashes)
    told, factors = labelled(hashes), mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
    step = SKETCHES if len(told) < _LONG else 1
    picked = np.concatenate([
        np.sort(np.argpartition(told * factors[i:i + step, None], MINIMA, axis=1)[:, :MINIMA], axis=1)
        for i in range(0, SKETCHES, step)])
    keys = mixed((told[picked] * powers(MINIMA + 1)[1:]).sum(axis=1, dtype=np.uint64) + factors)
    return np.concatenate((keys, stretches(hashes))) if len(hashes) < SHORT else keys


def _needed(total: int | np.ndarray, least: float) -> float | np.ndarray:
    """Shingles that two texts of ``total`` shingles have in common at the similarity ``least``."""
    return least * total / (1 + least)


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """The share of the shingles of both that an alignment matches, or 0 where it is surely below ``least``.

    The alignment is a longest common subsequence. Places further apart than a pair of the least similarity can
    have shifted are outside the band and never match.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not total:
        return 0.0
    if np.array_equal(a, b):
        return 1.0
    needed = _needed(total, least)
    if len(np.intersect1d(labelled(a), labelled(b), assume_unique=True)) < needed - 1e-9:
        return 0.0
    band = int(total - 2 * needed) + 1
    # Equal ends always match.
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    start = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[len(a) - short + start:][::-1] != b[len(b) - short + start:][::-1])
    end = int(differ[0]) if len(differ) else short - start
    matched = start + end + _aligned(a[start:len(a) - end], b[start:len(b) - end], band)
    return matched / (total - matched)


def _aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The length of the longest common subsequence of ``a`` and ``b`` over places at most ``band`` apart."""
    order = np.argsort(a, kind="stable")
    first, last = np.searchsorted(a[order], b, "left"), np.searchsorted(a[order], b, "right")
    n = last - first
    if n.sum() > 4 * (len(a) + len(b)):
        return _aligned_by_bits(a, b, band)
    # Equal places as points: for each place of b those of a, the last first, so that only one of them can count.
    j = np.repeat(np.arange(len(b)), n)
    i = order[np.repeat(last, n) - 1 - (np.arange(len(j)) - np.repeat(np.cumsum(n) - n, n))]
    ends: list[int] = []
    for place in i[np.abs(i - j) <= band].tolist():
        if not ends or place > ends[-1]:
            ends.append(place)
        else:
            ends[bisect_left(ends, place)] = place
    return len(ends)


def _aligned_by_bits(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """:func:`_aligned` for texts that repeat much, with one bit for each place of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    window, full = (1 << 2 * band + 1) - 1, (1 << len(a)) - 1
    state = full
    for j, x in enumerate(b.tolist()):
        here = places.get(x, 0)
        if here:
            here &= window << j - band if j >= band else window >> band - j
            met = state & here
            state = (state + met | state - met) & full
    return len(a) - state.bit_count()


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            part = batch.slice(i, 256)
            yield part["doc_id"].to_pylist(), [shingles(t) for t in part["text"].to_pylist()]


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text with a word: its id, a hash of its shingle sequence, and its sketches."""
    for ids, parts in _read(batches):
        rows = [(i, *_identity(h), len(h), sketches(h).view(np.int64)) for i, h in zip(ids, parts, strict=True) if len(h)]
        if rows:
            ids, first, second, size, keys = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.array(size, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "text_a", "text_b", "size", "keys"])


def _identity(hashes: np.ndarray) -> tuple[int, int]:
    """128 bits over a shingle sequence, in two numbers."""
    places = np.arange(1, len(hashes) + 1, dtype=np.uint64)
    return tuple(int(mixed(hashes * m + mixed(places * m)).sum(dtype=np.uint64).view(np.int64))
                 for m in (np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)))


def _shingled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, parts in _read(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([h.tobytes() for h in parts], pa.binary())], names=["doc_id", "shingles"])


def _verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["x"].to_pylist(), batch["y"].to_pylist(), strict=True)
        found = [similarity(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) >= SIMILARITY for x, y in pairs]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(found, pa.bool_()))


def _linked(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are near copies, by their shingles."""
    x = parts.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    y = parts.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(_verified, "a long, b long")


def _led(members: DataFrame) -> DataFrame:
    """``members`` with the ``leader`` of each sketch: the document that shares its sketches with the most others."""
    spread = members.groupBy("doc_id").agg(F.sum("n").alias("spread"))
    leaders = members.join(spread, "doc_id").groupBy("key").agg(
        F.max(F.struct("spread", "doc_id")).getField("doc_id").alias("leader"))
    return members.join(leaders, "key").where("doc_id != leader").select("key", "doc_id", "size", "leader")


def common(parts: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``parts`` have in common, in any order."""
    told = [labelled(p) for p in parts]
    _, column, n = np.unique(np.concatenate(told), return_inverse=True, return_counts=True)
    shared = n > 1
    row, column = np.repeat(np.arange(len(parts)), [len(t) for t in told])[shared[column]], column[shared[column]]
    column = (np.cumsum(shared) - 1)[column]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    counts = np.zeros((len(parts), len(parts)))
    for start in range(0, int(shared.sum()), 2048):
        low, high = np.searchsorted(column, [start, start + 2048])
        held = np.zeros((len(parts), 2048), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        counts += held @ held.T
    return counts


def _block_links(block: pa.Table) -> pa.Table:
    """Near copies in a block that join its groups."""
    ids, group = block["doc_id"].to_pylist(), block["component"].to_numpy().copy()
    parts = [np.frombuffer(x, np.uint64) for x in block["shingles"].to_pylist()]
    sizes = np.array([len(p) for p in parts])
    enough = common(parts) >= _needed(sizes[:, None] + sizes, SIMILARITY) - 1e-9
    links = []
    for i, j in np.argwhere(np.triu(enough & (group[:, None] != group), 1)).tolist():
        if group[i] != group[j] and similarity(parts[i], parts[j]) >= SIMILARITY:
            links.append((ids[i], ids[j]))
            group[group == group[j]] = group[i]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_left(led: DataFrame, groups: DataFrame, parts: DataFrame) -> DataFrame:
    """Links between different ``groups`` among documents that share a sketch, its leader aside.

    A sketch that many share is split into blocks by document, and each two blocks meet in one task.
    """
    named = led.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("size") * 8 / BLOCK_BYTES)).cast("int")
    keys = named.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), blocks.alias("blocks")).where("low < high")
    placed = named.join(keys.select("key", "blocks"), "key").withColumn("own", F.expr("pmod(hash(doc_id), blocks)"))
    met = F.explode(F.expr("filter(sequence(0, blocks - 1), other -> other != own OR blocks = 1)"))
    return placed.join(parts, "doc_id").select("*", met.alias("other")).select(
        "key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
        "doc_id", "component", "shingles",
    ).groupBy("key", "first", "second").applyInArrow(_block_links, "a long, b long")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, group_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``group_id`` is the least ``doc_id`` that is reached over near copies, and ``kept`` marks that one. Case and
    white space don't count. Texts without a word (null ones too) are groups of their own; repeated rows
    each get their row; other columns are ignored; no rows give no rows.
    """
    plain = texts(docs)
    sketched = saved(plain.mapInArrow(_sketched, "doc_id long, text_a long, text_b long, size long, keys array<long>"))
    # Copies of one text need one candidate; the aggregate reduces them before any shuffle.
    first = sketched.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("first"))
    copies = sketched.select("doc_id", "text_a", "text_b").join(first, ["text_a", "text_b"]).select("doc_id", "first")
    distinct = sketched.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    keys = distinct.select("doc_id", "size", F.explode(F.array_distinct("keys")).alias("key"))
    members = saved(keys.join(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))
    concerned = members.select("doc_id").distinct()
    parts = saved(plain.join(concerned, "doc_id", "left_semi").mapInArrow(_shingled, "doc_id long, shingles binary"))

    led = saved(_led(members))
    asked = led.select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b")).distinct()
    groups = saved(components(_linked(asked, parts)))
    left = saved(_links_left(led, groups, parts))
    if not left.isEmpty():
        groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(left))

    grouped = copies.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", F.coalesce("component", "first").alias("group_id")).distinct()
    return docs.select("doc_id").join(grouped, "doc_id", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"),
        (F.coalesce("group_id", "doc_id") == F.col("doc_id")).alias("kept"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies, that with the least ``doc_id``; rows without one come last.

    Rows that share a ``doc_id`` are judged by their own texts, each as a document.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.join(near_copy_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*columns)
    # Numbers that ascend with the ids tell all rows apart; saved, as they could differ if they were given again.
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).select(F.struct(*columns).alias("row"))
    numbered = saved(ordered.withColumn("doc_id", F.monotonically_increasing_id()))
    kept = near_copy_groups(numbered.select("doc_id", "row.text")).where("kept").select("doc_id")
    return numbered.join(kept, "doc_id", "left_semi").select("row.*")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies in the documents table."""
    return near_copy_groups(documents(spark, tables_dir))
