"""Unigram segmentation of texts into the pieces of a SentencePiece vocabulary, and back.

The best segmentation is the one whose pieces have the largest sum of scores. A double-array trie yields
the pieces that begin at each character; a Viterbi pass keeps the best way to reach each one. Characters
without a piece become their UTF-8 bytes. Spaces are written as a marker that begins a piece or stands in
a run of its own, so no piece spans the end of a word, and each distinct word is solved once per worker. New
words of one length are solved together, each step of the trie being one array operation for all of them.

A file made by merging pairs holds the order of its merges instead of scores. As frequent pairs merge first, the
order ranks the pieces by frequency, and Zipf's law turns ranks into log probabilities.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.llm.encoding import by_bytes, tokenizer_path
from meadowlark.llm.inputs import documents, texts

MARK = "▁"
#: Stands for a marker character that the text itself holds; no valid text has lone surrogates.
_OWN_MARK = "\udc00"
_WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
#: How much lower than the lowest piece an unknown character scores, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 700_000
#: Longer words, and lengths that fewer new words have, are solved one by one.
LONGEST_TOGETHER, FEWEST_TOGETHER = 48, 24
#: How far Zipf's law is off for the first ranks, after Mandelbrot.
ZIPF_SHIFT = 2.7


class DoubleArray:
    """A trie in two arrays: from node ``s``, character code ``c`` leads to ``t = base[s] + c`` if ``check[t] == s``."""

    def __init__(self, words: Sequence[str]):
        self.codes = {c: i + 1 for i, c in enumerate(sorted(set("".join(words))))}
        self.base, self.check, self.value = [0], [-1], [-1]
        tree: dict = {}
        for i, word in enumerate(words):
            node = tree
            for c in word:
                node = node.setdefault(self.codes[c], {})
            node[0] = i
        following = [1]  # from each place, one that may be free, at or behind it

        def free(at: int) -> int:
            """The first place from ``at`` on that no node has taken."""
            while len(following) <= at:
                following.append(len(following))
            path = []
            while following[at] != at:
                path.append(at)
                at = following[at]
                while len(following) <= at:
                    following.append(len(following))
            for passed in path:
                following[passed] = at
            return at

        waiting = [(0, tree)]
        while waiting:
            at, node = waiting.pop()
            self.value[at] = node.pop(0, -1)
            if not node:
                continue
            codes = sorted(node)
            slot = free(codes[0] + 1)
            while any(free(slot - codes[0] + c) != slot - codes[0] + c for c in codes[1:]):
                slot = free(slot + 1)
            base = self.base[at] = slot - codes[0]
            missing = max(0, base + codes[-1] + 1 - len(self.check))
            for column, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                column.extend([empty] * missing)
            for c, below in node.items():
                self.check[base + c] = at
                following[base + c] = base + c + 1
                waiting.append((base + c, below))


class UnigramModel:
    """Pieces with their scores; ``encode`` and ``decode`` are inverse for every text."""

    def __init__(self, pieces: Sequence[tuple[int, str, float]], byte_ids: Sequence[int]):
        self.trie = DoubleArray([p for _, p, _ in pieces])
        self.ids, self.scores = [i for i, _, _ in pieces], [s for _, _, s in pieces]
        self.unknown = min(self.scores) - UNKNOWN_PENALTY
        self.byte_ids = list(byte_ids)
        self.bytes_of = {i: p.replace(MARK, " ").encode() for i, p, _ in pieces} | {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.known: dict[str, bytes] = {}
        self._codes = np.zeros(0x110000, np.int32)  # 0 is no character's code, and leads nowhere
        for char, code in self.trie.codes.items():
            self._codes[ord(char)] = code
        room = np.full(len(self.trie.codes) + 1, -1)
        self._base, self._check, self._value = (np.concatenate([c, room]) for c in (self.trie.base, self.trie.check, self.trie.value))
        self._score, self._id = np.array(self.scores), np.array(self.ids, np.uint32)

    def learn(self, words: Iterable[str]) -> None:
        """Solve new words and keep their ids."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for length, some in by_length.items():
            if length > LONGEST_TOGETHER or len(some) < FEWEST_TOGETHER:
                solved = [None] * len(some)
            else:
                solved = self._segment_together(some, length)
            for word, ids in zip(some, solved, strict=True):
                self.known[word] = array("I", self.segment(word)).tobytes() if ids is None else ids

    def _segment_together(self, words: list[str], length: int) -> list[bytes | None]:
        """What :meth:`segment` gives for each of ``words``; None for one with a character that has no piece."""
        n = len(words)
        codes = self._codes[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)].reshape(n, length)
        best = np.full((length + 1, n), -np.inf)
        best[0] = 0
        start, piece = np.zeros((length + 1, n), np.int32), np.full((length + 1, n), -1)
        for i in range(length):
            word, node = np.arange(n), np.zeros(n, np.int64)
            single = np.zeros(n, bool)
            for j in range(i, length):
                after = self._base[node] + codes[word, j]
                found = self._check[after] == node
                word, node = word[found], after[found]
                if not len(word):
                    break
                value = self._value[node]
                ends = np.flatnonzero(value >= 0)
                at, value = word[ends], value[ends]
                if j == i:
                    single[at] = True
                total = best[i, at] + self._score[value]
                better = total > best[j + 1, at]
                at = at[better]
                best[j + 1, at], start[j + 1, at], piece[j + 1, at] = total[better], i, value[better]
            total = best[i] + self.unknown
            unknown = ~single & (total > best[i + 1])
            best[i + 1, unknown], start[i + 1, unknown], piece[i + 1, unknown] = total[unknown], i, -1
        word, at = np.arange(n), np.full(n, length)
        spelled, steps = np.ones(n, bool), []
        while len(word):
            value = piece[at, word]
            spelled[word[value < 0]] = False
            steps.append((word, value))
            at = start[at, word]
            word, at = word[at > 0], at[at > 0]
        owners, values = (np.concatenate(c[::-1]) for c in zip(*steps, strict=True))
        ids = self._id[values[np.argsort(owners, kind="stable")]].tobytes()
        ends = (4 * np.cumsum(np.bincount(owners, minlength=n))).tolist()
        return [ids[a:b] if ok else None for a, b, ok in zip([0, *ends], ends, spelled.tolist(), strict=False)]

    def segment(self, word: str) -> list[int]:
        """Ids of the best segmentation. Of equal ones, the piece that begins first in the text is kept."""
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        size, n = len(check), len(word)
        codes = [self.trie.codes.get(c, size) for c in word]
        best, back = [0.0] + [float("-inf")] * n, [(0, -1)] * (n + 1)
        for i in range(n):
            node, reached, single = 0, best[i], False
            for j in range(i, n):
                after = base[node] + codes[j]
                if after >= size or check[after] != node:
                    break
                node, piece = after, value[after]
                if piece >= 0:
                    single |= j == i
                    if reached + self.scores[piece] > best[j + 1]:
                        best[j + 1], back[j + 1] = reached + self.scores[piece], (i, piece)
            if not single and reached + self.unknown > best[i + 1]:
                best[i + 1], back[i + 1] = reached + self.unknown, (i, -1)
        ids, at = [], n
        while at:
            start, piece = back[at]
            if piece >= 0:
                ids.append(self.ids[piece])
            else:
                char = MARK if word[start] == _OWN_MARK else word[start]
                ids += [self.byte_ids[b] for b in reversed(char.encode())]
            at = start
        return ids[::-1]

    @staticmethod
    def words(text: str) -> list[str]:
        """The parts of ``text`` that no piece spans; a marker stands before the first."""
        if MARK in text:
            text = text.replace(MARK, _OWN_MARK)
        return _WORDS.findall(MARK + text.replace(" ", MARK)) if text else []

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, held: Sequence[str]) -> list[bytes]:
        """Ids of several texts, whose new words are solved together."""
        cut = [self.words(t) for t in held]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        self.learn(set().union(*cut) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode()[1:]


def zipf_scores(scores: Sequence[float]) -> list[float]:
    """Log probabilities for pieces whose ``scores`` only say which ones are more frequent."""
    ranks = np.empty(len(scores))
    ranks[np.argsort(-np.array(scores), kind="stable")] = np.arange(1, len(scores) + 1)
    weights = 1 / (ranks + ZIPF_SHIFT)
    return np.log(weights / weights.sum()).astype(np.float32).tolist()  # files hold single precision


@lru_cache(maxsize=1)
def unigram_model(path: str, ranked: bool = False) -> UnigramModel:
    """The pieces, scores and byte pieces of a SentencePiece file; with ``ranked`` its scores are merge ranks."""
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=path)
    n = file.get_piece_size()
    special = [file.is_control(i) or file.is_unknown(i) or file.is_unused(i) or file.is_byte(i) for i in range(n)]
    ids = [i for i in range(n) if not special[i]]
    scores = [file.get_score(i) for i in ids]
    pieces = list(zip(ids, map(file.id_to_piece, ids), zipf_scores(scores) if ranked else scores, strict=True))
    return UnigramModel(pieces, [file.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def encode_pieces(docs: DataFrame, model: str, ranked: bool = False) -> DataFrame:
    """``doc_id, ids, round_trip`` for every row of ``docs`` (``doc_id``, ``text``); ``ranked`` as for
    :func:`unigram_model`.

    ``round_trip`` says whether decoding gives the text back, which holds for every valid text. A null or
    empty text has no ids; repeated rows each get their row; other columns are ignored; no rows give no rows.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solver = unigram_model(model, ranked)
        for batch in batches:
            for doc_ids, held in by_bytes(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = solver.encode_all(held)
                same = [solver.decode(x) == t for x, t in zip(ids, held, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(ids, pa.binary()), pa.array(same)], names=["doc_id", "ids", "round_trip"])

    return texts(docs).mapInArrow(encode, "doc_id long, ids binary, round_trip boolean")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram pieces of the documents table: their number, a checksum of the ids, and the round trip."""
    encoded = encode_pieces(documents(spark, tables_dir), tokenizer_path("piece_bpe_32k.model"), ranked=True)
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "round_trip")
