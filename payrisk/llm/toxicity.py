"""Toxicity of whole texts by a small bidirectional gated recurrent network.

Each word enters the network as a vector of its own plus the mean vector of its
letter groups, so unseen forms of a known stem are recognised. The network reads
windows of words in both directions, and attention decides which of them count.
Windows overlap by a quarter and cover the text; the most toxic one decides.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, STEP = 32, 24
SIZE = 8
"""Length of word vectors, letter vectors and of each direction's state."""
WORDS, GROUPS = 1 << 16, 1 << 14
"""Rows of the two vector tables; words and letter groups share rows by hash."""
BLOCK = 4096
"""Windows that are read at once."""
MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _in_words() -> np.ndarray:
    """For every code point, whether it is a letter or digit."""
    return np.fromiter((chr(i).isalnum() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@dataclass
class Words:
    """The words of a text: a row of the word table for each, and of the group table for each of its letters."""

    words: np.ndarray
    groups: np.ndarray
    begins: np.ndarray

    @classmethod
    def of(cls, text: str | None) -> Words:
        """Words are runs of letters and digits, regardless of case; each letter stands in a group of three with its neighbours."""
        points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = _in_words()[points]
        at = np.flatnonzero(inside)
        if not len(at):
            return cls(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        points = np.where(inside, points, 0).astype(np.uint64)
        groups = ((points[at - 1] << np.uint64(42)) ^ (points[at] << np.uint64(21)) ^ points[at + 1]) * MIX
        groups ^= groups >> np.uint64(29)
        begins = np.flatnonzero(~inside[at - 1])
        place = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
        words = np.add.reduceat(groups * (2 * place + 1).astype(np.uint64), begins) * MIX
        return cls((words >> np.uint64(48)).astype(np.int64), (groups * MIX >> np.uint64(50)).astype(np.int64), begins)

    def __len__(self) -> int:
        return len(self.words)

    @property
    def sizes(self) -> np.ndarray:
        """Letters of each word."""
        return np.diff(np.append(self.begins, len(self.groups)))

    @classmethod
    def joined(cls, texts: list[Words]) -> Words:
        shift = np.cumsum([0, *(len(text.groups) for text in texts)])
        begins = [text.begins + by for text, by in zip(texts, shift, strict=False)]
        return cls(np.concatenate([text.words for text in texts]), np.concatenate([text.groups for text in texts]), np.concatenate(begins))

    def part(self, begin: int, end: int) -> Words:
        """The words from ``begin`` to before ``end``."""
        first, last = self.begins[begin], self.begins[end] if end < len(self) else len(self.groups)
        return Words(self.words[begin:end], self.groups[first:last], self.begins[begin:end] - first)

    def take(self, at: np.ndarray) -> Words:
        """The words at the given places."""
        sizes = self.sizes[at]
        begins = np.cumsum(sizes) - sizes
        return Words(self.words[at], self.groups[np.arange(sizes.sum()) + np.repeat(self.begins[at] - begins, sizes)], begins)


@dataclass
class Windows:
    """Overlapping windows that cover several texts: first word, end of its text, and which text it is."""

    words: Words
    begins: np.ndarray
    ends: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: list[Words]) -> Windows:
        ends = np.cumsum([len(text) for text in texts])
        begins = [np.arange(end - len(text), max(end - len(text) + 1, end - WINDOW + STEP), STEP) if len(text) else np.zeros(0, np.int64) for text, end in zip(texts, ends, strict=True)]
        counts = [len(x) for x in begins]
        return cls(Words.joined(texts), np.concatenate(begins), np.repeat(ends, counts), np.repeat(np.arange(len(texts)), counts))

    def places(self, windows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of the windows, time first, and whether each still lies in its text."""
        at = self.begins[windows] + np.arange(WINDOW)[:, None]
        return np.minimum(at, self.ends[windows] - 1), at < self.ends[windows]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def _sums(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The sum of the ``rows`` that belong to each of ``n`` places."""
    order = np.argsort(at, kind="stable")
    begins = np.flatnonzero(np.append(True, np.diff(at[order]) > 0))
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[at[order[begins]]] = np.add.reduceat(rows[order], begins, axis=0)
    return out


def _read(inputs: np.ndarray, inside: np.ndarray, state: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of one direction, time first. ``inputs`` hold what the words add to the update, reset and new-state gates."""
    h, states = np.zeros((inputs.shape[1], SIZE), np.float32), np.empty((*inputs.shape[:2], SIZE), np.float32)
    for t, x in enumerate(inputs):
        own = h @ state
        gates = _sigmoid(x[:, : 2 * SIZE] + own[:, : 2 * SIZE])
        update, reset = gates[:, :SIZE] * inside[t, :, None], gates[:, SIZE:]
        new = np.tanh(x[:, 2 * SIZE :] + reset * own[:, 2 * SIZE :])
        if trace is not None:
            trace.append((h, own[:, 2 * SIZE :], update, reset, new))
        h = h + update * (new - h)
        states[t] = h
    return states


def _read_back(slopes: np.ndarray, inside: np.ndarray, state: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of ``inputs`` and ``state``, from those of the states."""
    inputs, weights, down = np.empty((*slopes.shape[:2], 3 * SIZE), np.float32), np.zeros_like(state), np.zeros(slopes.shape[1:], np.float32)
    for t in range(len(slopes) - 1, -1, -1):
        h, own, update, reset, new = trace[t]
        down = down + slopes[t]
        to_new = down * update * (1 - new * new)
        to_update = down * (new - h) * update * (1 - update) * inside[t, :, None]
        to_reset = to_new * own * reset * (1 - reset)
        inputs[t] = np.concatenate([to_update, to_reset, to_new], axis=1)
        to_own = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
        weights += h.T @ to_own
        down = down * (1 - update) + to_own @ state.T
    return inputs, weights


class ToxicityModel:
    """The network: vector tables, a state matrix for each direction, attention and output weights."""

    def __init__(self, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "words": normal(WORDS, SIZE, scale=0.3),
            "groups": normal(GROUPS, SIZE, scale=0.3),
            "inputs": normal(2 * SIZE, 6 * SIZE, scale=0.25),
            "bias": np.zeros(6 * SIZE, np.float32),
            "forward": normal(SIZE, 3 * SIZE, scale=0.2),
            "backward": normal(SIZE, 3 * SIZE, scale=0.2),
            "attention": normal(2 * SIZE, scale=0.2),
            "output": normal(2 * SIZE, scale=0.2),
            "offset": np.zeros(1, np.float32),
        }

    def vectors(self, text: Words) -> np.ndarray:
        """What each word puts into the network."""
        if not len(text):
            return np.zeros((0, 2 * SIZE), np.float32)
        groups = np.add.reduceat(self.weights["groups"][text.groups], text.begins, axis=0) / text.sizes[:, None].astype(np.float32)
        return np.concatenate([self.weights["words"][text.words], groups], axis=1)

    def logits(self, inputs: np.ndarray, inside: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Evidence for toxicity in each window; ``inputs`` and ``inside`` (whether a word stands there) come time first."""
        w, traces = self.weights, ([], []) if trace is not None else (None, None)
        forward = _read(inputs[:, :, : 3 * SIZE], inside, w["forward"], traces[0])
        backward = _read(inputs[::-1, :, 3 * SIZE :], inside[::-1], w["backward"], traces[1])[::-1]
        states = np.concatenate([forward, backward], axis=2)
        heed = np.where(inside, states @ w["attention"], -np.inf)
        heed = np.exp(heed - heed.max(axis=0))
        heed /= heed.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", heed, states)
        if trace is not None:
            trace |= {"traces": traces, "states": states, "heed": heed, "pooled": pooled}
        return pooled @ w["output"] + w["offset"]

    def slopes(self, text: Words, at: np.ndarray, inside: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy over windows of ``text``; ``at`` has their words, time first."""
        w, vectors, trace = self.weights, self.vectors(text), {}
        inputs = (vectors @ w["inputs"] + w["bias"])[at]
        error = (_sigmoid(self.logits(inputs, inside, trace)) - wanted).astype(np.float32) / len(wanted)
        states, heed, pooled = trace["states"], trace["heed"], trace["pooled"]
        to_pooled = error[:, None] * w["output"]
        to_heed = heed * (np.einsum("bs,tbs->tb", to_pooled, states) - np.einsum("bs,bs->b", to_pooled, pooled))
        to_states = heed[:, :, None] * to_pooled + to_heed[:, :, None] * w["attention"]
        forward, to_forward = _read_back(to_states[:, :, :SIZE], inside, w["forward"], trace["traces"][0])
        backward, to_backward = _read_back(to_states[::-1, :, SIZE:], inside[::-1], w["backward"], trace["traces"][1])
        to_inputs = _sums(np.concatenate([forward, backward[::-1]], axis=2)[inside], at[inside], len(text))
        to_vectors = to_inputs @ w["inputs"].T
        to_groups = np.repeat(to_vectors[:, SIZE:] / text.sizes[:, None].astype(np.float32), text.sizes, axis=0)
        return {
            "words": _sums(to_vectors[:, :SIZE], text.words, WORDS),
            "groups": _sums(to_groups, text.groups, GROUPS),
            "inputs": vectors.T @ to_inputs,
            "bias": to_inputs.sum(axis=0),
            "forward": to_forward,
            "backward": to_backward,
            "attention": np.einsum("tb,tbs->s", to_heed, states),
            "output": error @ pooled,
            "offset": error.sum(keepdims=True),
        }

    def window_logits(self, windows: Windows) -> np.ndarray:
        """Evidence in every window; only a block of windows has its vectors in memory."""
        found = [np.zeros(0, np.float32)]
        for first in range(0, len(windows.begins), BLOCK):
            at, inside = windows.places(slice(first, first + BLOCK))
            begin, end = at[0, 0], at.max() + 1
            inputs = self.vectors(windows.words.part(begin, end)) @ self.weights["inputs"] + self.weights["bias"]
            found.append(self.logits(inputs[at - begin], inside))
        return np.concatenate(found)

    def scores(self, texts: list[Words]) -> np.ndarray:
        """Toxicity of each text, 0 to 1: that of its most toxic window, 0 without words."""
        windows, best = Windows.of(texts), np.full(len(texts), -np.inf)
        np.maximum.at(best, windows.texts, self.window_logits(windows))
        return _sigmoid(best)

    def fit(self, texts: list[Words], toxic: np.ndarray, epochs: int = 10, rate: float = 0.01, decay: float = 0.3, clean: int = 5, fewest: int = 3, warm: int = 3, batches: int = 40, seed: int = 0) -> None:
        """Learn from labelled texts.

        A toxic text need not be toxic all over. In the ``warm`` first epochs all its windows count
        as toxic, later only the one that looks most so. Those epochs take ``clean``
        times as many windows of clean texts, half of them those that look most toxic.
        An epoch has at least ``batches`` steps. Words and letter groups that fewer than ``fewest``
        texts hold stay without a vector. The weights are the mean over the later epochs.
        If all texts have one label, so will any other.
        """
        if toxic.all() or not toxic.any():
            self.weights["output"][:], self.weights["offset"][:] = 0, 10 if len(toxic) and toxic.all() else -10
            return
        for name in ("words", "groups"):
            held = np.zeros(len(self.weights[name]), np.int64)
            for text in texts:
                held[np.unique(getattr(text, name))] += 1
            self.weights[name][held < fewest] = 0
        known = {name: self.weights[name].any(axis=1, keepdims=True) for name in ("words", "groups")}
        draw, windows = np.random.default_rng(seed), Windows.of(texts)
        mean = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in self.weights.items()}
        total = {name: np.zeros_like(w) for name, w in self.weights.items()}
        label, step = toxic[windows.texts], 0
        for epoch in range(epochs):
            bad, good = np.flatnonzero(label), np.flatnonzero(~label)
            if epoch >= warm:
                logits = self.window_logits(windows)
                order = np.lexsort([-logits, windows.texts])
                bad = order[np.append(True, np.diff(windows.texts[order]) > 0) & label[order]]
                good = good[np.argsort(-logits[good])]
                half = min(len(good), max(len(bad) * clean, 4096) // 2)
                good = np.concatenate([good[:half], draw.choice(good, half)])
                bad = np.repeat(bad, max(1, len(good) // (clean * max(1, len(bad)))))
            chosen = np.concatenate([bad, good])
            chosen = np.tile(chosen, -(-256 * batches // len(chosen)))
            for own in np.array_split(draw.permutation(chosen), max(1, len(chosen) // 256)):
                at, inside = windows.places(own)
                used, at = np.unique(at, return_inverse=True)
                at = at.reshape(inside.shape)
                slopes = self.slopes(windows.words.take(used), at, inside, label[own])
                step += 1
                for name, slope in slopes.items():
                    slope = slope * known.get(name, 1)
                    first, second = mean[name]
                    first += 0.1 * (slope - first)
                    second += 0.01 * (slope * slope - second)
                    w = self.weights[name]
                    w -= rate * (first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7) + decay * w)
            if epoch >= epochs // 2:
                for name, w in self.weights.items():
                    total[name] += w
        self.weights = {name: w / (epochs - epochs // 2) for name, w in total.items()}


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2000, longest: int = 5000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the network on about ``per_label`` texts of each label, of ``longest`` characters at most.

    The texts are drawn by a hash of their id, which bounds what reaches the
    driver at any corpus size. ``labels`` (id column, 0 or 1) may repeat an id; the
    greater label counts. Rows without an id, text or label teach nothing.
    """
    labels = labels.groupBy(id_col).agg(F.max(label_col).alias("_label")).where("_label is not null")
    short = docs.where(F.length(text_col) <= longest)
    sizes = {row[0]: row[1] for row in short.select(id_col).join(labels, id_col).groupBy("_label").count().collect()}
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit("toxicity")), F.lit(1_000_000)) / 1_000_000
    most = max((per_label / n for n in sizes.values()), default=0)
    drawn = short.select(id_col, F.col(text_col).alias("_text")).where(place < most).join(labels, id_col)
    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col("_label") == label, per_label / n).otherwise(share)
    rows = sorted((row[0], row[1] == 1) for row in drawn.where(place < share).select("_text", "_label").collect())
    model = ToxicityModel()
    model.fit([Words.of(text) for text, _ in rows], np.array([toxic for _, toxic in rows], bool))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) to every row, read from its whole text alone.

    A null text, or one without a letter or digit, scores 0. A column that is called ``score`` already is replaced.
    """

    def pieces(texts: pa.Array) -> Iterator[list[Words]]:
        """Texts of some hundred thousand letters at a time."""
        held: list[Words] = []
        for text in texts:
            held.append(Words.of(text.as_py()))
            if sum(len(words.groups) for words in held) > 300_000 or len(held) == 100:
                yield held
                held = []
        if held:
            yield held

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(model.scores, pieces(texts))]), pa.float64())

    others = [name for name in docs.columns if name != "score"]
    return docs.select(*others, toxicity(F.col(text_col)).alias("score"))
