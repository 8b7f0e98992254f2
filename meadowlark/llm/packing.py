"""Packing of documents into training sequences of a fixed number of tokens, with little padding.

Best-fit-decreasing packing looks at lengths only, and there are at most ``capacity`` different
lengths. So the plan is made over the histogram: a few numbers decide where the first, second, ...
piece of each length goes. Pieces then take the planned places by their rank within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meadowlark.llm.encoding import CHARS_AT_ONCE, by_bytes, text_encoder, tokenizer_path
from meadowlark.llm.inputs import documents, saved, texts

PLAN_SCHEMA = "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, at long"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Each document's ids with ``end_id`` behind them, cut into pieces of at most ``capacity`` ids.

    One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, the ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    end, step = end_id.to_bytes(4, "little"), 4 * capacity
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for ids, held in by_bytes(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), CHARS_AT_ONCE):
                rows = []
                for doc_id, data in zip(ids, encoder.encode(held), strict=True):
                    data += end
                    for at in range(0, len(data), step):
                        part = data[at:at + step]
                        rows.append((doc_id, at // step, at // 4, len(part) // 4, zlib.crc32(part), part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=False)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return texts(docs).mapInArrow(cut, schema)


def plan_places(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing packing of ``counts`` (pieces by length), as rows of ``PLAN_SCHEMA``.

    Pieces of one length with ranks from ``first_rank`` to ``last_rank`` go, ``per_sequence`` each, to the
    sequences from ``first_sequence`` on, beginning at token ``at``. A sequence holds at most about
    ``sqrt(2 * capacity)`` different lengths and each length splits one range of sequences at most, so
    the plan has an upper bound that depends on ``capacity`` alone.
    """
    plan, sequences = [], 0
    rooms: list[int] = []  # ascending room left, over the ranges of open sequences
    ranges: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, sequences)

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            if room not in ranges:
                insort(rooms, room)
                ranges[room] = []
            ranges[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect_left(rooms, length)
            if i < len(rooms):
                room = rooms[i]
                first, n = ranges[room].pop()
                if not ranges[room]:
                    del ranges[room], rooms[i]
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = room // length
            full = min(n, left // each)
            if full:
                plan.append((length, rank, rank + full * each - 1, first, each, capacity - room))
                leave(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n and left:  # the last pieces of this length fill one sequence in part
                plan.append((length, rank, rank + left - 1, first + full, left, capacity - room))
                leave(room - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(room, first + full, n - full)
    return plan


def ranked_within_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank`` from 0 within their length.

    Full pieces of long documents all share one length. Ranks are therefore given within small groups of
    a length and shifted by the sizes of the groups before, so no length is numbered by one task.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = grouped.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    local = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    return (grouped.withColumn("local", local).join(shifts, ["length", "part"])
            .withColumn("rank", F.col("shift") + F.col("local") - 1).drop("part", "local", "shift"))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``; the pieces of a
    sequence follow one another from offset 0 without gaps. Only documents longer than ``capacity`` are cut.
    A null or empty text is its end token alone; repeated rows are packed as often as they occur; other
    columns are ignored; no rows give no sequences.
    """
    pieces = saved(cut_pieces(docs, tokenizer, capacity, end_id))
    # One row for each length up to the capacity.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(plan_places(counts, capacity), PLAN_SCHEMA)
    filled = F.col("rank") - F.col("first_rank")
    return (
        ranked_within_length(pieces).alias("p")
        .join(F.broadcast(plan.alias("s")), (F.col("p.length") == F.col("s.length"))
              & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select("doc_id", "piece", "start", "p.length", "ids_crc32",
                (F.col("first_sequence") + F.floor(filled / F.col("per_sequence"))).alias("sequence_id"),
                (F.col("at") + filled % F.col("per_sequence") * F.col("p.length")).alias("offset"))
    )


def packed_sequences(docs: DataFrame, places: DataFrame, tokenizer: str, capacity: int = 2048,
                     end_id: int = 0) -> DataFrame:
    """The token ids of each sequence that :func:`pack` planned: ``sequence_id, ids``, ids as an array of
    binary pieces in order. ``doc_id`` must be unique. Sequences are bounded, so each is one small group."""
    ids = cut_pieces(docs, tokenizer, capacity, end_id, with_ids=True).select("doc_id", "piece", "ids")
    placed = ids.join(places.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    return placed.groupBy("sequence_id").agg(
        F.expr("transform(sort_array(collect_list(struct(offset, ids))), x -> x.ids)").alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table packed into sequences of 2048 lower-case BPE tokens."""
    return pack(documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json"))
