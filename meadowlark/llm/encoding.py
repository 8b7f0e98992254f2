"""Token ids of whole texts by a ``tokenizers`` file, encoding each distinct piece once.

A text is cut where no token can span the cut, so its ids are those of its pieces in order:

* byte-level files keep white space inside tokens, but never behind other characters; a cut falls
  where white space begins,
* files that drop white space are cut at white space; texts in plain Latin letters are lower-cased
  first, as the file does itself, so that fewer distinct pieces remain.

Arrow cuts a batch of texts and finds its distinct pieces, so that Python handles each of them once, and puts
their ids together. Most are words seen before in the same Python worker. New ones that are a single word, perhaps
with punctuation behind it, go straight to the file's model; the rest take the library's whole path.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces a worker gathers; beyond that it gathers anew and drops those not seen since the time before.
KEPT_PIECES = 300_000
#: Characters to encode at once: more texts share more pieces.
CHARS_AT_ONCE = 4 << 20
_MARK = "\x1f"
_ID = attrgetter("id")
#: Punctuation alone between a word and white space, which is a token of its own.
_LONE = re.compile("[.,;:!?](?<=[0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f][.,;:!?])(?=[ \n])")
_CUT = re.compile(r"(?<=\S)(?=\s)")
#: Latin letters and marks whose lower-casing, composition and white space need no context.
_PLAIN = re.compile("[\t-\r -~\u00a1-\u012f\u0131-\u024f\u2010-\u2027\u20ac]*")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself if it is
    printable Latin-1, else the next one from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """``encode`` gives each text's ids as little-endian unsigned 32-bit integers, ``count`` their number.

    Special strings inside a text become their special ids, the library's default; none are added.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space = self.tokenizer.normalizer is None
        #: Runs of white space whose tokens depend on more than the next character. A special string ends a text.
        self.wide_space = re.compile("|".join([r"\s\s(?:\s|\Z", *map(re.escape, self.special)]) + ")")
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _marked(self, text: str) -> str:
        """``text`` with a mark between the parts that are tokenized independently of one another."""
        if self.keeps_space:
            if self.wide_space.search(text):
                return _MARK.join(_CUT.split(text))
            return _LONE.sub("\x1f\\g<0>", text).replace(" ", "\x1f ").replace("\n", "\x1f\n\x1f")
        if _PLAIN.fullmatch(text):
            lower = text.lower()
            if not any(s in lower for s in self.special):
                text = _LONE.sub("\x1f\\g<0>", lower).replace("\n", " ").replace("\t", " ").replace("\r", " ")
        return text.replace(" ", _MARK)

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        if len(self.known) > KEPT_PIECES:
            self.known, self.older = {}, self.known
        cut = pc.split_pattern(pa.array(["" if _MARK in t else self._marked(t) for t in texts], pa.large_string()), _MARK)
        pieces = cut.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._pieces(distinct), pa.large_binary()).take(pieces.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64, len(ids) + 1)[cut.offsets.to_numpy()].tolist()
        encoded = [data[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]
        for i, text in enumerate(texts):
            if _MARK in text:  # a text that holds the mark itself
                encoded[i] = b"".join(self._pieces(_CUT.split(text) if self.keeps_space else text.split(" ")))
        return encoded

    def count(self, texts: Sequence[str]) -> list[int]:
        return [len(ids) // 4 for ids in self.encode(texts)]

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece."""
        found = list(map(self.known.get, pieces))
        new = {p for p, ids in zip(pieces, found, strict=True) if ids is None}
        if not new:
            return found
        if self.older:
            self.known.update((p, self.older[p]) for p in new & self.older.keys())
            new -= self.known.keys()
        self._learn(new)
        return [self.known[p] if ids is None else ids for p, ids in zip(pieces, found, strict=True)]

    def _learn(self, new: set[str]) -> None:
        others = []
        for piece in new:
            word = piece.rstrip(string.punctuation)
            if self._is_word(word):
                ids = self.known.get(word) or self._word(word)
                if word != piece:
                    mark = piece[len(word):]
                    if mark not in self.known:
                        self.known[mark] = self._whole([mark])[0]
                    ids += self.known[mark]
                self.known[piece] = ids
            else:
                others.append(piece)
        self.known.update(zip(others, self._whole(others), strict=True))

    def _is_word(self, text: str) -> bool:
        """Whether the file treats ``text`` as one word and leaves its letters as they are."""
        if self.keeps_space:
            return text.removeprefix(" ").isalpha()
        return text.isalpha() and text.islower() and (text.isascii() or _PLAIN.fullmatch(text) is not None)

    def _word(self, word: str) -> bytes:
        # Printable ASCII stands for itself.
        symbols = word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(self.letters)
        ids = self.known[word] = array("I", map(_ID, self.tokenizer.model.tokenize(symbols))).tobytes()
        return ids

    def _whole(self, pieces: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each file and Python worker; it outlives the task."""
    return TextEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def by_bytes(ids: Sequence, texts: Sequence[str], most: int = 1 << 20) -> Iterator[tuple[list, list[str]]]:
    """Rows in batches of about ``most`` characters each, however long single texts are."""
    held_ids, held, size = [], [], 0
    for i, text in zip(ids, texts, strict=True):
        held_ids.append(i)
        held.append(text)
        size += len(text)
        if size >= most:
            yield held_ids, held
            held_ids, held, size = [], [], 0
    if held:
        yield held_ids, held
