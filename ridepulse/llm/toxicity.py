"""Toxicity scores from a bidirectional gated recurrent network.

A text is read in overlapping windows of words. Each word enters as what the
labelled documents say about it and as its character trigrams; a recurrent
layer runs over the window in both directions, attention pools its states, and
the window with the highest score decides.
"""

from __future__ import annotations

import ctypes
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm import shingles
from ridepulse.llm.labelled import sample_by_label

# Labelled documents of each class, at most about, that the model is fitted on.
SAMPLE_DOCS = 2000
WINDOW, STRIDE = 32, 16
HIDDEN, CHARACTERS, TRIGRAMS = 8, 4, 2048
STATISTICS = 3
EPOCHS, RATE, BATCH = 8, 0.01, 256
# Steps that a small sample is trained for at least.
STEPS = 150
THRESHOLD = 0.3

_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# What a word holds at most; longer ones, such as sentences in scripts without
# spaces, are read as several. The cut is between two characters.
LONGEST_WORD = 60
_LONG_WORD = re.compile(rb"[^ ]{%d}[\x80-\xbf]{0,3}(?=[^ ])" % LONGEST_WORD)


@dataclass
class Model:
    """Word statistics (by sorted word hash) and the network's weights."""

    words: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    weights: dict[str, np.ndarray]


def _read(texts: list[str | None]) -> Iterator[tuple]:
    """Distinct words of neighbouring texts: hashes, trigrams, and each text's words by place."""
    raw = [_LONG_WORD.sub(rb"\g<0> ", (t or "").encode("utf-8", "replace").translate(_LETTERS)) for t in texts]
    for group in shingles.text_groups(raw):
        joined = b" ".join(group) + b"  "
        start, hashes = shingles.word_hashes(joined)
        bounds = np.concatenate(([0], np.searchsorted(start, np.cumsum([len(t) + 1 for t in group]))))
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        letters = np.frombuffer(b" " + joined, np.uint8).astype(np.uint32)
        code = (letters[:-2] * 961 + letters[1:-1] * 31 + letters[2:]) * np.uint32(2654435761) >> np.uint32(21)
        ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        begin = start[first]
        length = ends[np.searchsorted(ends, begin)] - begin
        offset = np.cumsum(length) - length
        code = code[np.repeat(begin - offset, length) + np.arange(length.sum())]
        yield distinct, (code, offset, length), place, bounds


def _statistics(toxic: np.ndarray, clean: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """What documents of each class say about words, shrunk for rare ones."""
    seen = toxic + clean
    share = totals[0] / max(totals.sum(), 1)
    spread = np.sqrt(np.maximum(seen * share * (1 - share), 1e-6))
    surprise = np.where(seen > 0, (toxic - seen * share) / (spread + 1), 0)
    ratio = np.log((toxic + share) / (clean + 1 - share)) - np.log(share / (1 - share) + 1e-9)
    return np.stack([np.clip(surprise / 4, -2, 4), np.where(seen > 0, np.clip(ratio / 4, -1, 2), 0), seen == 0], axis=1).astype(np.float32)


def _trigram_means(table: np.ndarray, trigrams: tuple) -> np.ndarray:
    code, offset, length = trigrams
    if not len(offset):
        return np.zeros((0, table.shape[1]), np.float32)
    return np.add.reduceat(table[code], offset, axis=0) / np.sqrt(length)[:, None].astype(np.float32)


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and text of windows that overlap by half and cover every word."""
    many = np.maximum(1, -(-(np.diff(bounds) - WINDOW) // STRIDE) + 1)
    owner = np.repeat(np.arange(len(many)), many)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    return bounds[:-1][owner] + turn * STRIDE, owner


def _window_words(stats: np.ndarray, place: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Statistics and places of the words in windows of one text, and which of them lie within the text.

    They are cut out when needed: overlapping windows of all texts would take several times the texts' room.
    """
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < len(place)
    at = np.where(inside, at, 0)
    return stats[at], place[at] if len(place) else np.zeros(at.shape, np.int32), inside


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _recur(x: np.ndarray, u: np.ndarray, keep: list | None) -> np.ndarray:
    """Hidden states over time for inputs already multiplied by the weights (time, windows, 3 x hidden)."""
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    out = np.empty((len(x), *h.shape), np.float32)
    for t in range(len(x)):
        gates = _sigmoid(x[t, :, : 2 * HIDDEN] + h @ u[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[t, :, 2 * HIDDEN :] + (r * h) @ u[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((h, z, r, new))
        h = h + z * (new - h)
        out[t] = h
    return out


def _pooled(states: np.ndarray, mask: np.ndarray, w: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over time: shares, pooled states and logits."""
    energy = np.where(mask, states @ w["attend"], -1e9)
    share = np.exp(energy - energy.max(axis=0))
    share /= share.sum(axis=0)
    pooled = (share[:, :, None] * states).sum(axis=0)
    return share, pooled, pooled @ w["out"] + w["bias"][0]


def _logits(projected: np.ndarray, place: np.ndarray, w: dict) -> np.ndarray:
    """Logits of windows (word places, -1 beyond the text) from projected words."""
    mask = place.T >= 0
    x = projected[place.T]
    forward = _recur(x[:, :, : 3 * HIDDEN], w["u1"], None)
    backward = _recur(x[::-1, :, 3 * HIDDEN :], w["u2"], None)[::-1]
    return _pooled(np.concatenate([forward, backward], axis=2), mask, w)[2]


def _projected(inputs: np.ndarray, w: dict) -> np.ndarray:
    """Words times input weights of both directions, and a last row of zeros for padding."""
    words = inputs @ w["in"] + w["shift"]
    return np.concatenate([words, np.zeros((1, words.shape[1]), np.float32)]).astype(np.float32)


def _gradients(x: np.ndarray, mask: np.ndarray, y: np.ndarray, w: dict) -> tuple[dict, np.ndarray]:
    """Gradients of the mean cross-entropy for one batch of inputs (time, windows, features)."""
    projected = np.where(mask[:, :, None], x @ w["in"] + w["shift"], 0).astype(np.float32)
    kept: tuple[list, list] = ([], [])
    forward = _recur(projected[:, :, : 3 * HIDDEN], w["u1"], kept[0])
    backward = _recur(projected[::-1, :, 3 * HIDDEN :], w["u2"], kept[1])[::-1]
    states = np.concatenate([forward, backward], axis=2)
    share, pooled, logit = _pooled(states, mask, w)
    d_logit = (_sigmoid(logit) - y) / len(y)
    d_pooled = d_logit[:, None] * w["out"]
    d_share = (states * d_pooled).sum(axis=2)
    d_energy = share * (d_share - (share * d_share).sum(axis=0))
    d_states = share[:, :, None] * d_pooled + d_energy[:, :, None] * w["attend"]
    grads = {"out": pooled.T @ d_logit, "bias": d_logit.sum(keepdims=True), "attend": np.einsum("tn,tnh->h", d_energy, states)}
    parts = []
    for name, steps, d_out in (("u1", kept[0], d_states[:, :, :HIDDEN]), ("u2", kept[1], d_states[::-1, :, HIDDEN:])):
        u, d_u = w[name], np.zeros_like(w[name])
        d_x, d_h = np.zeros((len(steps), len(y), 3 * HIDDEN), np.float32), np.zeros((len(y), HIDDEN), np.float32)
        for t in reversed(range(len(steps))):
            h, z, r, new = steps[t]
            d_h = d_h + d_out[t]
            d_new = d_h * z * (1 - new**2)
            d_reset = d_new @ u[:, 2 * HIDDEN :].T
            d_gates = np.concatenate([d_h * (new - h) * z * (1 - z), d_reset * h * r * (1 - r)], axis=1)
            d_u[:, 2 * HIDDEN :] += (r * h).T @ d_new
            d_u[:, : 2 * HIDDEN] += h.T @ d_gates
            d_x[t] = np.concatenate([d_gates, d_new], axis=1)
            d_h = d_h * (1 - z) + d_reset * r + d_gates @ u[:, : 2 * HIDDEN].T
        grads[name] = d_u
        parts.append(d_x if name == "u1" else d_x[::-1])
    d_projected = np.where(mask[:, :, None], np.concatenate(parts, axis=2), 0)
    grads["in"] = np.einsum("tnf,tnp->fp", x, d_projected)
    grads["shift"] = d_projected.sum(axis=(0, 1))
    return grads, (d_projected @ w["in"].T)[:, :, STATISTICS:]


def _new_weights(random: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {
        "in": (STATISTICS + CHARACTERS, 6 * HIDDEN), "shift": (6 * HIDDEN,), "u1": (HIDDEN, 3 * HIDDEN), "u2": (HIDDEN, 3 * HIDDEN),
        "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,), "characters": (TRIGRAMS, CHARACTERS),
    }
    return {k: (random.normal(size=s) * (0.1 if k == "characters" else 0.4)).astype(np.float32) for k, s in shapes.items()}


def fit(texts: list[str], toxic: list[int]) -> Model:
    """Fit statistics and network on labelled texts.

    A text's own label is left out of what it sees of its words. Only whole
    texts are labelled, so each epoch takes, of a toxic text, the window that
    the model finds worst, and of a clean one that window and another.
    """
    random = np.random.default_rng(0)
    docs = []
    for distinct, trigrams, place, bounds in _read(texts):
        code, offset, length = trigrams
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            docs.append((distinct, (code, offset, length), place[a:b].astype(np.int32)))
    y = np.array(toxic)
    totals = np.array([y.sum(), len(y) - y.sum()], float)
    own = [d[0][np.unique(d[2])] for d in docs]
    words, inverse = np.unique(np.concatenate([*own, np.zeros(0, np.uint64)]), return_inverse=True)
    label = np.repeat(y, [len(x) for x in own])
    counts = np.stack([np.bincount(inverse[label == k], minlength=len(words)) for k in (1, 0)], axis=1).astype(np.float32)
    w = _new_weights(random)
    if not totals.all():
        return Model(words, counts, totals, w)
    seen = []
    for i, (distinct, _, place) in enumerate(docs):
        known = np.searchsorted(words, distinct[place])
        pulled = (y[i], 1 - y[i])
        stats = _statistics(counts[known, 0] - pulled[0], counts[known, 1] - pulled[1], totals) if len(place) else np.zeros((1, STATISTICS), np.float32)
        seen.append(stats)
    state = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    step = 0
    for _ in range(max(EPOCHS, STEPS * BATCH // (2 * len(docs)))):
        chosen = []
        for i, (_, trigrams, place) in enumerate(docs):
            starts, _ = _windows(np.array([0, len(place)]))
            stats, uses, inside = _window_words(seen[i], place, starts)
            heat = (stats[:, :, 0] * inside).max(axis=1) if step < 200 else None
            if heat is None:
                heat = _scored(stats, uses, inside, trigrams, w)
            picks = {int(heat.argmax())} if y[i] else {int(heat.argmax()), int(random.integers(len(heat)))}
            chosen += [(i, k) for k in picks]
        random.shuffle(chosen)
        for at in range(0, len(chosen), BATCH):
            step += 1
            part = chosen[at : at + BATCH]
            cut = [_window_words(seen[i], docs[i][2], np.array([k * STRIDE])) for i, k in part]
            stats = np.concatenate([c[0] for c in cut]).swapaxes(0, 1)
            mask = np.concatenate([c[2] for c in cut]).T.copy()
            mask[0] |= ~mask.any(axis=0)
            spelled = [_spelling(docs[i][1], c[1][0]) for (i, _), c in zip(part, cut, strict=True)]
            means = np.stack([_trigram_means(w["characters"], s) for s in spelled], axis=1)
            grads, d_means = _gradients(np.concatenate([stats, means], axis=2), mask, y[[i for i, _ in part]], w)
            grads["characters"] = np.zeros_like(w["characters"])
            for n, (code, _, length) in enumerate(spelled):
                np.add.at(grads["characters"], code, np.repeat(d_means[:, n] / np.sqrt(length)[:, None], length, axis=0))
            for k, g in grads.items():
                m, v = state[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w[k] -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Model(words, counts, totals, w)


def _spelling(trigrams: tuple, place: np.ndarray) -> tuple:
    """Trigrams of the words at ``place``, one after the other."""
    code, offset, length = trigrams
    if not len(offset):
        return np.zeros(len(place), int), np.arange(len(place)), np.ones(len(place), int)
    own = length[place]
    new = np.cumsum(own) - own
    return code[np.repeat(offset[place] - new, own) + np.arange(own.sum())], new, own


def _scored(stats: np.ndarray, place: np.ndarray, inside: np.ndarray, trigrams: tuple, w: dict) -> np.ndarray:
    means = _trigram_means(w["characters"], _spelling(trigrams, place.ravel())).reshape(*place.shape, -1)
    inputs = np.concatenate([stats, means], axis=2).reshape(place.size, -1)
    mask = inside.copy()
    mask[:, 0] |= ~mask.any(axis=1)
    return _logits(_projected(inputs, w), np.where(mask, np.arange(place.size).reshape(place.shape), -1), w)


def predict(texts: list[str | None], model: Model) -> np.ndarray:
    """Scores from 0 to 1 of whole texts; those without words get 0."""
    found = []
    share = model.totals[0] / max(model.totals.sum(), 1)
    for distinct, trigrams, place, bounds in _read(texts):
        if not len(place) or not model.totals.all():
            found.append(np.where(np.diff(bounds) > 0, share if not model.totals.all() else 0.0, 0.0))
            continue
        at = np.minimum(np.searchsorted(model.words, distinct), len(model.words) - 1)
        known = (model.words[at] == distinct)[:, None] * model.counts[at]
        stats = _statistics(known[:, 0], known[:, 1], model.totals)
        projected = _projected(np.concatenate([stats, _trigram_means(model.weights["characters"], trigrams)], axis=1), model.weights)
        start, owner = _windows(bounds)
        best = np.full(len(bounds) - 1, -np.inf)
        for i in range(0, len(start), 4096):
            own = start[i : i + 4096, None] + np.arange(WINDOW)
            inside = own < bounds[1:][owner[i : i + 4096], None]
            words = np.where(inside, place[np.minimum(own, len(place) - 1)], -1)
            np.maximum.at(best, owner[i : i + 4096], _logits(projected, words, model.weights))
        found.append(np.where(np.diff(bounds) > 0, _sigmoid(best), 0.0))
    return np.concatenate(found) if found else np.zeros(0)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on a bounded sample of ``docs`` with rows in ``labels`` (``doc_id, toxic``)."""
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    sample = sample_by_label(docs, known, "toxic", SAMPLE_DOCS)
    texts, toxic = sample["text"].to_pylist(), sample["toxic"].to_pylist()
    del sample
    pa.default_memory_pool().release_unused()
    model = fit(texts, toxic)
    if sys.platform == "linux" and hasattr(ctypes.CDLL(None), "malloc_trim"):
        # Training leaves several hundred MB of free memory that the process would keep.
        ctypes.CDLL(None).malloc_trim(0)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted`` of every whole text; null and wordless texts score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = predict(batch.column(1).to_pylist(), model).astype(float)
            flags = pa.array((scores >= THRESHOLD).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), flags], ["doc_id", "score", "predicted"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, "doc_id long, score double, predicted int")


def keep_clean(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, unchanged; null and wordless texts stay."""
    names = docs.columns
    text = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(predict(batch.column(text).to_pylist(), model) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)
