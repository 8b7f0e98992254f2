"""Repairs conversations whose turns are blank, repeated, cut off or out of order, at the least cost.

A whole conversation reads: perhaps a system turn, then user and assistant in turn, ending with the assistant.
An edit path through the turns is a path in a graph of (turns read, place in that pattern). Every path has one
integer as its weight. Its high digits are the cost; below them each edit has a digit at the edit's own place,
and unused places at the end are zero. So the least integer is the cheapest path and, of equally cheap ones,
the one whose edits come first in the alphabet.

Turns are sorted over the whole table and worked on in parts of bounded size, so one conversation may span
many tasks. A part yields its best path from each place in the pattern to each other place; the parts of a
conversation are then composed pairwise, from these paths alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meadowlark.llm.inputs import saved

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What each edit costs, and what leaving a cut-off turn in adds.
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF_COST = 5
#: Places in the pattern: nothing yet, after the system turn, a user waits, the assistant has answered.
START, OPENED, ASKED, ANSWERED = range(4)
_AFTER = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
_WHOLE = (START, ANSWERED)
_DIGIT = {c: i + 1 for i, c in enumerate(sorted(COSTS))}
_LETTER = {d: c for c, d in _DIGIT.items()}
_BITS = 3
_LEGAL = {"su", "ua", "au"}

#: A part ends at this many turns, or characters of text.
PART_TURNS, PART_CHARS = 1000, 1 << 22

Way = tuple[int, str]


def expected_role(place: int) -> str:
    """The role that a turn at ``place`` takes if it is inserted or given another one."""
    return "assistant" if place == ASKED else "user"


def best_ways(turns: list[tuple[str, str | None]]) -> dict[tuple[int, int], Way]:
    """Cost and edits of the best path through ``turns`` from each place to each place it can reach.

    A turn is its role's first letter and its fault. Between two turns, two inserts at most are of use: more
    would return to a place already passed.
    """
    width = 3 * len(turns) + 2
    high = _BITS * width
    found = {}

    def step(weight: int, used: int, edit: str, more: int = 0) -> tuple[int, int]:
        digit = _DIGIT[edit] << _BITS * (width - 1 - used)
        return weight + (COSTS[edit] + more << high) + digit, used + 1

    def with_inserts(at: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        for _ in range(2):
            for place, (weight, used) in list(at.items()):
                after = _AFTER[place, expected_role(place)[0]]
                way = step(weight, used, INSERT)
                if used < width and (after not in at or way < at[after]):
                    at[after] = way
        return at

    for entry in range(4):
        at = with_inserts({entry: (0, 0)})
        for initial, fault in turns:
            following: dict[int, tuple[int, int]] = {}

            def reach(place: int, way: tuple[int, int], following=following) -> None:
                if place not in following or way < following[place]:
                    following[place] = way

            for place, (weight, used) in at.items():
                reach(place, step(weight, used, DELETE))
                if fault in ("blank", "duplicate"):
                    continue
                more = CUT_OFF_COST if fault == "truncated" else 0
                if (place, initial) in _AFTER:
                    reach(_AFTER[place, initial], step(weight, used, KEEP, more))
                reach(_AFTER[place, expected_role(place)[0]], step(weight, used, REROLE, more))
            at = with_inserts(following)
        for place, (weight, used) in at.items():
            digits = weight >> _BITS * (width - used)
            edits = "".join(_LETTER[int(d)] for d in oct(digits & (1 << _BITS * used) - 1)[2:]) if used else ""
            found[entry, place] = weight >> high, edits
    return found


def composed(first: dict, second: dict) -> dict:
    """The best ways through two neighbouring stretches. Ways are (cost, edits, places where parts end).

    No edits of equal cost are the beginning of others, so the best ways consist of best ways.
    """
    both: dict = {}
    for (entry, middle), (cost, edits, places) in first.items():
        for (start, end), (more, rest, others) in second.items():
            if start == middle:
                way = cost + more, edits + rest, places + others
                if (entry, end) not in both or way[:2] < both[entry, end][:2]:
                    both[entry, end] = way
    return both


def _reduced(stretches: list[dict]) -> dict:
    while len(stretches) > 1:
        stretches = [composed(*stretches[i:i + 2]) if i + 1 < len(stretches) else stretches[i] for i in range(0, len(stretches), 2)]
    return stretches[0]


_PART = ("conv_id long, blank long, duplicate long, truncated long, illegal long, first_role string, last_role string, "
         "first_turn long, last_turn long, n_turns long, ways array<struct<entry: int, place: int, cost: long, edits: string>>, "
         "roles array<string>, texts array<string>")


def _part(conv_id: int, rows: list[dict]) -> dict:
    """A part's own counts, its best ways, and its turns."""
    turns = [(r["role"][:1], r["fault"]) for r in rows]
    numbers = [r["turn"] for r in rows if r["turn"] is not None]
    initials = [t[0] for t in turns]
    return {
        "conv_id": conv_id,
        **{kind: sum(f == kind for _, f in turns) for kind in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:], strict=False)),
        "first_role": initials[0], "last_role": initials[-1],
        "first_turn": numbers[0] if numbers else None, "last_turn": numbers[-1] if numbers else None,
        "n_turns": len(set(numbers)),
        "ways": [{"entry": e, "place": p, "cost": c, "edits": t} for (e, p), (c, t) in best_ways(turns).items()],
        "roles": [r["role"] for r in rows],
        "texts": [None if f in ("blank", "duplicate") else r["text"] for r, (_, f) in zip(rows, turns, strict=True)],
    }


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns in parts: each holds neighbouring turns of one conversation."""
    schema = pa.schema([
        ("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal")],
        ("first_role", pa.string()), ("last_role", pa.string()), *[(c, pa.int64()) for c in ("first_turn", "last_turn", "n_turns")],
        ("ways", pa.list_(pa.struct([("entry", pa.int32()), ("place", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))),
        ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])
    conv_id, held, chars = None, [], 0
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if held and (row["conv_id"] != conv_id or len(held) >= PART_TURNS or chars >= PART_CHARS):
                done.append(_part(conv_id, held))
                held, chars = [], 0
            conv_id = row["conv_id"]
            chars += len(row["text"])
            for copy in range(row.pop("copies")):
                repeated = copy and row["fault"] != "blank"
                held.append(row | {"fault": "duplicate"} if repeated else row)
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    if held:
        yield pa.RecordBatch.from_pylist([_part(conv_id, held)], schema)


_TOTALS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_CHOICE = ("conv_id long, part long, place int, edits string, audit string, " + ", ".join(f"{c} long" for c in _TOTALS))


def _choices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the sorted parts of each conversation: where each begins in the pattern, and its edits. The first
    part's row also has the figures of the whole conversation."""
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("place", pa.int32()), ("edits", pa.string()),
                        ("audit", pa.string()), *[(c, pa.int64()) for c in _TOTALS]])
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, group in groupby(rows, key=lambda r: r["conv_id"]):
        parts = list(group)
        ways = [{(w["entry"], w["place"]): (w["cost"], w["edits"], (w["place"],)) for w in p["ways"]} for p in parts]
        whole = _reduced(ways)
        cost, audit, places = min(whole[START, p] for p in _WHOLE if (START, p) in whole)
        numbered = [p for p in parts if p["first_turn"] is not None]
        neighbours = list(zip(parts, parts[1:], strict=False))
        shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:], strict=False))
        span = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 if numbered else 0
        totals = {c: sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated", "illegal")}
        totals["illegal"] += sum(a["last_role"] + b["first_role"] not in _LEGAL for a, b in neighbours)
        totals |= {"gaps": span - sum(p["n_turns"] for p in parts) + shared, "cost": cost, "audit": audit}
        out = []
        for i, (part, way, place, end) in enumerate(zip(parts, ways, (START, *places), places, strict=False)):
            out.append({"conv_id": conv_id, "part": part["part"], "place": place, "edits": way[place, end][1]} | (totals if i == 0 else {}))
        yield pa.RecordBatch.from_pylist(out, schema)


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's turns after its edits."""
    for batch in batches:
        out = []
        for part in batch.to_pylist():
            place, turns = part["place"], zip(part["roles"], part["texts"], strict=True)
            for n, edit in enumerate(part["edits"]):
                role, text = (expected_role(place), "") if edit == INSERT else next(turns)
                if edit == DELETE:
                    continue
                role = role if edit == KEEP else expected_role(place)
                place = _AFTER[place, role[0]]
                out.append((part["conv_id"], part["part"], n, role, text))
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
                names=["conv_id", "part", "place", "role", "text"])


def with_faults(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of ``copies`` and their first ``fault``: ``blank`` (nothing but white
    space), ``duplicate`` (an earlier turn has the same role and text), ``truncated`` (ends without a closing
    mark) or null.

    Equal rows are counted before anything moves, and long runs of copies are dealt out in pieces.
    """
    key = ["conv_id", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    counted = rows.groupBy(*key, "turn").agg(F.count(F.lit(1)).alias("n"))
    first = rows.groupBy(*key).agg(F.min(F.struct("turn")).alias("first"))
    piece = F.explode(F.sequence(F.lit(0), F.expr(f"int((n - 1) div {PART_TURNS})")))
    pieces = counted.join(first, key).withColumn("piece", piece)
    seen = (F.col("piece") > 0) | ~F.col("turn").eqNullSafe(F.col("first.turn"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(seen, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    copies = F.least(F.col("n") - F.col("piece") * PART_TURNS, F.lit(PART_TURNS)).cast("int")
    return pieces.select("conv_id", "turn", "role", "text", "piece", copies.alias("copies"), fault.alias("fault"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation in ``turns`` (``conv_id, turn, role, text``), and the repaired turns.

    The report has ``conv_id``; ``gaps`` in the turn numbers; the number of ``blank``, ``duplicate`` and
    ``truncated`` turns; ``illegal`` neighbours by role; and the repair's ``cost`` and ``audit``, the initials of
    its edits. The repaired turns have ``conv_id, part, place, role, text``, in the order of ``part, place``.

    Turns go by ``turn``, null first; of equal ones, by role and text. A null role or text reads as one space.
    Repeated rows are duplicates of one another; other columns are ignored; no rows give no rows. Memory grows
    with the edits of the longest conversation, which are one value of the report, not with its texts.
    """
    order = ["conv_id", "turn", "role", "text", "piece"]
    sorted_turns = saved(with_faults(turns)).repartitionByRange(*order).sortWithinPartitions(*order)
    parts = saved(sorted_turns.mapInArrow(_parts, _PART).withColumn("part", F.monotonically_increasing_id()))
    figures = parts.drop("roles", "texts").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    choices = saved(figures.mapInArrow(_choices, _CHOICE))
    report = choices.where("audit IS NOT NULL").select("conv_id", *_TOTALS, "audit")
    chosen = parts.select("part", "roles", "texts").join(choices.select("conv_id", "part", "place", "edits"), "part")
    return report, chosen.mapInArrow(_edited, "conv_id long, part long, place long, role string, text string")


def transcript_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, joined by newlines.

    Lines are hashed as they come in order, so a conversation of any length needs no more memory than a batch.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True))
        for conv_id, group in groupby(rows, key=lambda r: r[0]):
            digest = hashlib.sha256()
            for n, (_, role, text) in enumerate(group):
                digest.update(f"{chr(10) * (n > 0)}{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv_id], pa.int64()), "sha256": [digest.hexdigest()]})

    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")
    return in_order.mapInArrow(hashed, "conv_id long, sha256 string")
