"""Token alignment against a plain loop over whole texts encoded by the libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pytest

from meadowlark.llm.encoding import tokenizer_path
from meadowlark.llm.token_alignment import RANGE_CHARS, aligned_tokens, document_token_alignment, fragment, joined, link_counts

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


class Plain:
    """Both libraries on whole texts, and each token's bytes."""

    def __init__(self):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(tokenizer_path(FILES[0])), SentencePieceProcessor(model_file=tokenizer_path(FILES[1]))
        self.a.encode_special_tokens = True
        own = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}

    def tokens(self, text: str | None) -> tuple[list, list]:
        if not text:
            return [], []
        a = [(i, bytes(self.byte[c] for c in self.a.id_to_token(i))) for i in self.a.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode())
             for i in self.b.encode(text) for p in [self.b.id_to_piece(i)]]
        whole = (" " + text).encode()
        return (a, b) if b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole else ([], [])


def grouped(a: list, b: list) -> tuple[list, list]:
    """Groups and links by walking over both rows of tokens."""
    groups, links, i, j, end_a, end_b, held = [], [], 0, 0, 0, 0, ([], [])
    while i < len(a) or j < len(b) or end_a != end_b:
        if end_a <= end_b:
            at_a, end_a, i = end_a, end_a + len(a[i][1]), i + 1
            held[0].append(a[i - 1][0])
            if at_a == end_b:
                end_b, j = end_b + len(b[j][1]), j + 1
                held[1].append(b[j - 1][0])
        else:
            end_b, j = end_b + len(b[j][1]), j + 1
            held[1].append(b[j - 1][0])
        links.append((a[i - 1][0], b[j - 1][0]))
        if end_a == end_b:
            groups.append(held)
            held = ([], [])
    return groups, links


def expected(rows: list[tuple]) -> list[tuple]:
    plain = Plain()
    found = [(doc_id, *tokens, *grouped(*tokens)) for doc_id, text in rows for tokens in [plain.tokens(text)]]
    counts = Counter(link for *_, links in found for link in links)
    best: dict = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    out = []
    for doc_id, a, b, groups, links in found:
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((doc_id, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                    sum(counts[x] for x in links), hashlib.sha256(shown.encode()).hexdigest() if groups else ""))
    return sorted(out)


def invented(seed: int, n: int) -> list[str | None]:
    pick = random.Random(seed)
    parts = ["the", " cat", " sat", "  ", "\n", "\r\n", ";\r", "\t", "é", "日本語", "　", "\xa0", "🙂", "<|endoftext|>", "<s>", "<0x41>",
             " 1234", "don't", "...", "\x1f", "\x00", " Übermut", "antidisestablishment", "=" * 9, " ", "x", " "]
    return [None, "", " ", "\n", "a▁b", *["".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(n)]]


def test_texts_equal_the_libraries(spark, tmp_path):
    texts = invented(11, 1500)
    long = " ".join(t.replace("\n", "\n ") for t in texts[5:] if t) + "\n end"
    texts += [long * (2 * RANGE_CHARS // len(long) + 2), "w" * 70_000, long + "▁", texts[-1]]
    rows = list(enumerate(texts)) + [(7, texts[7]), (len(texts) - 4, texts[-4])]
    table = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id LONG, text STRING, groups STRING")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, document_token_alignment(spark, str(tmp_path)).collect()))
    for got, want in zip(found, expected(rows), strict=True):
        assert got == want, texts[want[0]]


def test_stored_documents_equal_the_libraries(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(odd, "documents.parquet")).select("doc_id", "text").collect()]
    assert sorted(map(tuple, document_token_alignment(spark, odd).collect())) == expected(rows)


@pytest.mark.parametrize("seed", range(30))
def test_fragments_join_in_any_order(seed):
    pick = np.random.default_rng(seed)
    ends = [np.unique(np.append(pick.integers(1, 120, 40), 120)) for _ in "ab"]
    a, b = (np.stack([np.arange(len(e)), e], 1) for e in ends)
    cuts = [np.sort(pick.integers(0, len(t) + 1, 4)) for t in (a, b)]
    parts, starts = [], (0, 0)
    for i, j in zip(zip([0, *cuts[0]], [*cuts[0], len(a)], strict=True), zip([0, *cuts[1]], [*cuts[1], len(b)], strict=True), strict=True):
        parts.append(fragment(*starts, a[slice(*i)], b[slice(*j)]))
        starts = tuple(int(t[k[1] - 1, 1]) if k[1] else 0 for t, k in ((a, i), (b, j)))
    whole = fragment(0, 0, a, b)
    left = reduce(joined, parts)
    right = reduce(lambda g, f: joined(f, g), reversed(parts))
    assert left[:7] == right[:7] == whole[:7]


def test_no_rows_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id LONG, text STRING")
    for job in (aligned_tokens, link_counts):
        assert job(empty, *map(tokenizer_path, FILES)).count() == 0


def test_groups_and_links_are_given_as_well(spark):
    rows = [(1, "Grüße\n an alle"), (2, None), (3, "w " * RANGE_CHARS)]
    found = {r.doc_id: r for r in aligned_tokens(spark.createDataFrame(rows, "doc_id LONG, text STRING"), *map(tokenizer_path, FILES)).collect()}
    for doc_id, text in rows:
        groups, links = grouped(*Plain().tokens(text))
        assert found[doc_id].groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert np.frombuffer(found[doc_id].links, np.int64).tolist() == [a << 32 | b for a, b in links]
