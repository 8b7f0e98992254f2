"""Tells the language of texts with a small bidirectional gated recurrent network over bytes.

The network reads a word with the spaces around it from both ends and labels every byte with language
probabilities. A text's language is the one with the largest mean over all its bytes. It is trained in numpy, by
backpropagation through time, on a bounded sample of labelled texts. Words repeat, so each distinct one is
labelled once per worker.
"""

from __future__ import annotations

import pickle
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meadowlark.llm.encoding import by_bytes
from meadowlark.llm.inputs import documents, texts

UNKNOWN = "und"
#: The training sample: about so many texts of each language, and so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 400, 1500
KEPT_WORDS = 700_000
#: Runs of letters. Longer ones, as in scripts without spaces, are read in stretches of this length.
_WORDS = re.compile(r"[^\W\d_]{1,16}")

Weights = dict[str, np.ndarray]


def framed(word: str) -> bytes:
    return b" " + word.encode("utf-8", "replace") + b" "


def new_weights(languages: int, hidden: int, rng: np.random.Generator) -> Weights:
    """``byte`` holds what each byte adds to both gates and the candidate, ``state`` what the state adds; the
    first axis of both is the reading direction."""
    def drawn(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

    return {"byte": drawn(2, 256, 3 * hidden) * 4, "state": drawn(2, hidden, 3 * hidden),
            "label": drawn(2, hidden, languages), "bias": np.zeros(languages, np.float32)}


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read(weights: Weights, words: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Log probabilities (place, word, language) for ``words`` of one length, and the steps that led there."""
    n, length = words.shape
    hidden = weights["state"].shape[1]
    h, steps = np.zeros((2, n, hidden), weights["state"].dtype), []
    for t in range(length):
        added = np.stack([weights["byte"][0][words[:, t]], weights["byte"][1][words[:, -1 - t]]])
        gates = _gate(added[..., :2 * hidden] + h @ weights["state"][..., :2 * hidden])
        update, reset = gates[..., :hidden], gates[..., hidden:]
        candidate = np.tanh(added[..., 2 * hidden:] + (reset * h) @ weights["state"][..., 2 * hidden:])
        after = h + update * (candidate - h)
        steps.append((h, update, reset, candidate, after))
        h = after
    forth, back = np.stack([s[4][0] for s in steps]), np.stack([s[4][1] for s in reversed(steps)])
    scores = forth @ weights["label"][0] + back @ weights["label"][1] + weights["bias"]
    scores -= scores.max(-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(-1, keepdims=True)), steps


def gradients(weights: Weights, words: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean loss over all places of ``words``, and its slope in every weight."""
    logs, steps = read(weights, words)
    length, n, _ = logs.shape
    hidden = weights["state"].shape[1]
    loss = -logs[:, np.arange(n), labels].mean()
    error = np.exp(logs)
    error[:, np.arange(n), labels] -= 1
    error /= length * n
    slope = {k: np.zeros_like(v) for k, v in weights.items()}
    slope["bias"] = error.sum((0, 1))
    eye, later = np.eye(256, dtype=logs.dtype), 0
    for t in reversed(range(length)):
        h, update, reset, candidate, after = steps[t]
        here = np.stack([error[t], error[-1 - t]])
        slope["label"] += after.swapaxes(1, 2) @ here
        down = here @ weights["label"].swapaxes(1, 2) + later
        to_candidate = down * update * (1 - candidate ** 2)
        to_reset_state = to_candidate @ weights["state"][..., 2 * hidden:].swapaxes(1, 2)
        to_gates = np.concatenate([down * (candidate - h) * update * (1 - update), to_reset_state * h * reset * (1 - reset)], -1)
        slope["state"] += np.concatenate([h.swapaxes(1, 2) @ to_gates, (reset * h).swapaxes(1, 2) @ to_candidate], -1)
        both = np.concatenate([to_gates, to_candidate], -1)
        slope["byte"] += np.stack([eye[words[:, t]].T @ both[0], eye[words[:, -1 - t]].T @ both[1]])
        later = down * (1 - update) + to_reset_state * reset + to_gates @ weights["state"][..., :2 * hidden].swapaxes(1, 2)
    return float(loss), slope


def train(samples: Sequence[tuple[str, str]], hidden: int = 16, steps: int = 600, batch: int = 256, rate: float = 0.01,
          seed: int = 1) -> tuple[list[str], Weights]:
    """Languages and weights from (language, text) pairs. Every batch has words of one length; all languages
    weigh the same."""
    rng = np.random.default_rng(seed)
    of_language = defaultdict(list)
    for language, text in samples:
        of_language[language] += map(framed, _WORDS.findall(text.lower()))
    languages = sorted(k for k, v in of_language.items() if v)
    weights = new_weights(len(languages), hidden, rng)
    if len(languages) < 2:
        return languages, weights
    share = max(len(of_language[k]) for k in languages)
    by_length = defaultdict(list)
    for i, language in enumerate(languages):
        for j in rng.integers(0, len(of_language[language]), share):
            word = of_language[language][j]
            by_length[len(word)].append((i, word))
    lengths = sorted(by_length)
    chance = np.array([len(by_length[n]) * n for n in lengths], float)
    groups = {n: (np.array([i for i, _ in g]), np.frombuffer(b"".join(w for _, w in g), np.uint8).reshape(-1, n)) for n, g in by_length.items()}
    mean, spread = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step, n in enumerate(rng.choice(lengths, steps, p=chance / chance.sum()), 1):
        labels, words = groups[n]
        some = rng.integers(0, len(labels), batch)
        _, slope = gradients(weights, words[some], labels[some])
        now = rate * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in slope.items():  # Adam
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.01 * (g * g - spread[k])
            weights[k] -= (now * mean[k] / (1 - 0.9 ** step) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return languages, weights


class Labeller:
    """Applies trained weights to texts and keeps the labels of the words it has seen."""

    def __init__(self, languages: list[str], weights: Weights):
        self.languages, self.weights = languages, weights
        self.words: dict[str, int] = {}
        self.sums = np.zeros((0, len(languages) + 1), np.float32)

    def learn(self, new: list[str]) -> None:
        """Add each word's probabilities, summed over its bytes, and their number."""
        found = np.zeros((len(new), len(self.languages) + 1), np.float32)
        data = [framed(w) for w in new]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        order = np.argsort(lengths, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            for rows in np.array_split(some, len(some) // 4096 + 1):
                words = np.frombuffer(b"".join(data[i] for i in rows), np.uint8).reshape(len(rows), -1)
                found[rows, :-1] = np.exp(read(self.weights, words)[0]).sum(0)
                found[rows, -1] = words.shape[1]
        self.words.update(zip(new, range(len(self.sums), len(self.sums) + len(new)), strict=True))
        self.sums = np.concatenate([self.sums, found])

    def label(self, held: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its mean probability."""
        words = [_WORDS.findall(t.lower()) for t in held]
        if len(self.words) > KEPT_WORDS:
            self.words, self.sums = {}, self.sums[:0]
        new = sorted(set().union(*words) - self.words.keys())
        if new:
            self.learn(new)
        at = np.fromiter(map(self.words.__getitem__, chain.from_iterable(words)), np.int64)
        ends = np.cumsum([0, *map(len, words)])
        sums = np.diff(np.concatenate([np.zeros((1, self.sums.shape[1])), np.cumsum(self.sums[at], 0, np.float64)])[ends], axis=0)
        means = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
        best = means.argmax(1)
        return [self.languages[i] for i in best], np.clip(means[np.arange(len(best)), best], 0, 1)


@lru_cache(maxsize=1)
def labeller(model: bytes) -> Labeller:
    """One labeller for each model and Python worker; it outlives the task."""
    return Labeller(*pickle.loads(model))


def training_sample(labelled: DataFrame, n_texts: int = SAMPLE_TEXTS, n_chars: int = SAMPLE_CHARS) -> list[tuple[str, str]]:
    """About ``n_texts`` texts of each language in ``labelled`` (``doc_id, text, lang``), chosen by a hash of
    their ids, and ``n_chars`` characters of each from a place that the hash sets."""
    usable = labelled.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    counts = {r[0]: r[1] for r in usable.groupBy("lang").count().collect()}  # one row for each language
    if not counts:
        return []
    wanted = F.create_map(*chain.from_iterable((F.lit(k), F.lit(min(1.0, n_texts / n))) for k, n in counts.items()))
    drawn = F.xxhash64("doc_id")
    start = F.pmod(drawn, F.greatest(F.length("text") - n_chars, F.lit(0)) + 1) + 1
    chosen = usable.where(F.pmod(drawn, F.lit(1 << 20)) < wanted[F.col("lang")] * (1 << 20))
    return sorted(tuple(r) for r in chosen.select("lang", F.substring("text", start.cast("int"), F.lit(n_chars))).collect())


def with_languages(docs: DataFrame, languages: list[str], weights: Weights) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``), from whole texts.

    A null text, and one without a letter, is ``und`` with score 0, as is every text where nothing was learned.
    Of equal languages the first by name is given. Repeated rows each get their row; other columns are
    ignored; no rows give no rows.
    """
    model = pickle.dumps((languages, weights))

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = labeller(model)
        for batch in batches:
            for ids, held in by_bytes(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, own.label(held))], names=["doc_id", "lang_pred", "score"])

    rows = texts(docs)
    has_letter = F.col("text").rlike(r"\p{L}") & F.lit(bool(languages))
    unknown = rows.where(~has_letter).select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.where(has_letter).mapInArrow(label, "doc_id long, lang_pred string, score double").union(unknown)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the documents table. A third of it, by a checksum of the id, is never learned from."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(training_sample(docs.where(~held_out)))
    return with_languages(docs, *model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
