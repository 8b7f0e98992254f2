"""Conversation repair against a search over every edit path. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from meadowlark.llm.conversation_repair import composed, best_ways, repair, transcript_hashes

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SPACE = " \t\n\x0b\x0c\r"


def searched(rows: list[tuple]) -> tuple:
    """Counts, cost, edits and transcript hash of one conversation, by cheapest-first search with plain strings."""
    seen, faults = set(), []
    for _, role, text in rows:
        blank, repeated = not text.strip(SPACE), (role, text) in seen
        seen.add((role, text))
        faults.append("blank" if blank else "duplicate" if repeated else "" if text.strip(SPACE)[-1] in ".!?" else "truncated")
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, lines = heapq.heappop(waiting)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        after = [(role, AFTER[last, role[0]]) for role in ("user", "assistant") if (last, role[0]) in AFTER]
        ways = [(5, "I", i, state, (f"{role}:",)) for role, state in after]
        if i < len(rows):
            _, own, text = rows[i]
            ways.append((2, "D", i + 1, last, ()))
            if faults[i] in ("", "truncated"):
                more = 5 * (faults[i] == "truncated")
                ways += [(1 + more, "R", i + 1, state, (f"{role}:{text}",)) for role, state in after]
                if (last, own[:1]) in AFTER:
                    ways.append((more, "K", i + 1, AFTER[last, own[:1]], (f"{own}:{text}",)))
        for more, edit, at, state, line in ways:
            heapq.heappush(waiting, (cost + more, edits + edit, at, state, lines + line))
    turns = [t for t, _, _ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def invented(seed: int, conversations: int, longest: int) -> list[tuple]:
    pick = random.Random(seed)
    texts = ["Yes.", "Yes.", "No!", "", " \n", None, "Why", "So?  ", "A. b", "x" * 40 + "."]
    roles = ["user", "assistant", "system", "user", "assistant", None, "tool", ""]
    return [(c, pick.choice([None, *range(n + 2)]), pick.choice(roles), pick.choice([*texts, f"Point {i}."]))
            for c in range(conversations) for n in [pick.randint(1, longest)] for i in range(n)]


def test_every_conversation_equals_a_search(spark):
    rows = invented(5, 300, 12)
    # One conversation that spans several parts, with a run of equal turns longer than a part.
    rows += [(999, i, ("user", "assistant")[i * i % 7 % 2], f"Step {i}" + "." * (i % 5 > 0)) for i in range(2300)]
    rows += [(999, 700, "user", "Again.")] * 1500
    table = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA + ", part STRING")
    report, repaired = repair(table)
    found = {r[0]: tuple(r[1:]) for r in report.join(transcript_hashes(repaired), "conv_id", "left").collect()}
    expected = defaultdict(list)
    for conv, turn, role, text in rows:
        expected[conv].append((turn, " " if role is None else role, " " if text is None else text))
    empty = hashlib.sha256(b"").hexdigest()
    for conv, turns in expected.items():
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        assert (*found[conv][:-1], found[conv][-1] or empty) == searched(turns), turns[:20]


def test_parts_compose_to_the_whole():
    pick = random.Random(3)
    for _ in range(100):
        turns = [(pick.choice("suax"), pick.choice([None, None, "blank", "truncated"])) for _ in range(pick.randint(2, 14))]
        cut = pick.randrange(1, len(turns))
        first, second = [{k: (*way, ()) for k, way in best_ways(t).items()} for t in (turns[:cut], turns[cut:])]
        whole = best_ways(turns)
        for key in ((0, 0), (0, 3), (2, 3)):
            assert composed(first, second)[key][:2] == whole[key]


def test_no_turns_give_no_rows(spark):
    report, repaired = repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == transcript_hashes(repaired).count() == 0
