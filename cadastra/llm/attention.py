"""A small causal self-attention language model in numpy.

One attention layer reads a window of subword ids and predicts the class of
the next one.  Frequent subwords are classes of their own; rarer ones share
classes of about equal weight, inside which corpus counts give each its share.
The probability of a subword is the product of both, so the output layer stays
small while every subword has a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 32
STRIDE = 28


@dataclass(frozen=True)
class Vocabulary:
    """Class, share within the class (natural logarithm) and input row of every subword id."""

    group: np.ndarray
    log_share: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, classes: int = 96, rows: int = 4096) -> Vocabulary:
        weight = counts + 0.5
        order = np.argsort(-weight, kind="stable")
        single = classes * 2 // 3
        group = np.empty(len(counts), np.int64)
        group[order[:single]] = np.arange(min(single, len(counts)))
        rest = order[single:]
        mass = np.cumsum(weight[rest])
        if len(rest):
            group[rest] = single + np.minimum((mass - weight[rest]) / mass[-1] * (classes - single), classes - single - 1).astype(np.int64)
        total = np.bincount(group, weight, classes)
        row = np.empty(len(counts), np.int64)
        row[order] = np.minimum(np.arange(len(counts)), rows - 1)
        return cls(group, np.log(weight / total[group]), row)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over sequences laid end to end: first position, length, and tokens that only give context.

    Each window after a sequence's first starts ``STRIDE`` later and scores
    what the one before it did not reach, so every token is scored once.
    """
    number = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1)
    which = np.repeat(np.arange(len(lengths)), number)
    index = np.arange(len(which)) - np.repeat(np.cumsum(number) - number, number)
    first = index * STRIDE
    size = np.minimum(WINDOW, lengths[which] - first)
    begin = (np.cumsum(lengths) - lengths)[which] + first
    return begin, size, np.where(index > 0, WINDOW - STRIDE, 0)


class AttentionModel:
    """Weights by name, with the forward pass, its gradient and Adam steps."""

    NAMES = ("embed", "place", "query", "key", "value", "out", "inner", "inner_bias", "classes", "class_bias")

    def __init__(self, size: int = 24, classes: int = 96, rows: int = 4096, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)
        self.weights = {
            "embed": draw(rows + 1, size), "place": draw(WINDOW, size) * 0.1, "query": draw(size, size), "key": draw(size, size),
            "value": draw(size, size), "out": draw(size, size) * 0.5, "inner": draw(size, size), "inner_bias": np.zeros(size, np.float32),
            "classes": draw(size, classes) * 0.5, "class_bias": np.zeros(classes, np.float32),
        }
        self.mask = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)

    def _forward(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = w["embed"][rows] + w["place"][: rows.shape[1]]
        flat = x.reshape(-1, x.shape[2])
        q, k, v = ((flat @ w[n]).reshape(x.shape) for n in ("query", "key", "value"))
        attend = q @ k.transpose(0, 2, 1) * np.float32(x.shape[2] ** -0.5) + self.mask[: rows.shape[1], : rows.shape[1]]
        np.exp(attend - attend.max(-1, keepdims=True), out=attend)
        attend /= attend.sum(-1, keepdims=True)
        seen = attend @ v
        h = x + (seen.reshape(flat.shape) @ w["out"]).reshape(x.shape)
        inner = np.maximum(h.reshape(flat.shape) @ w["inner"] + w["inner_bias"], 0)
        return {"x": x, "q": q, "k": k, "v": v, "attend": attend, "seen": seen, "h": h, "inner": inner, "top": h.reshape(flat.shape) + inner}

    def _inputs(self, vocabulary: Vocabulary, ids: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Input rows (the token before each one, a start row first), class targets, and which cells hold tokens."""
        at = np.arange(int(size.max()))
        inside = at < size[:, None]
        where = np.minimum(begin[:, None] + at, len(ids) - 1)
        rows = np.full(where.shape, len(self.weights["embed"]) - 1, np.int64)
        rows[:, 1:] = vocabulary.row[ids[where[:, :-1]]]
        return rows, where, inside

    def log_probabilities(self, vocabulary: Vocabulary, ids: np.ndarray, lengths: np.ndarray, batch: int = 48) -> np.ndarray:
        """Natural logarithm of the probability of every token of sequences laid end to end."""
        result = np.empty(len(ids))
        begin, size, context = windows(lengths)
        order = np.argsort(size, kind="stable")
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            rows, where, inside = self._inputs(vocabulary, ids, begin[some], size[some])
            scored = inside & (np.arange(rows.shape[1]) >= context[some][:, None])
            cells = np.flatnonzero(scored)
            logits = self._forward(rows)["top"][cells] @ self.weights["classes"] + self.weights["class_bias"]
            tokens = ids[where.reshape(-1)[cells]]
            high = logits.max(1)
            chosen = logits[np.arange(len(cells)), vocabulary.group[tokens]] - high
            np.exp(logits - high[:, None], out=logits)
            result[where.reshape(-1)[cells]] = chosen - np.log(logits.sum(1)) + vocabulary.log_share[tokens]
        return result

    def train(self, vocabulary: Vocabulary, ids: np.ndarray, lengths: np.ndarray, rate: float, batch: int = 64, seed: int = 5) -> None:
        """One pass of Adam over the windows of the sequences."""
        w, step = self.weights, 0
        first, second = ({n: np.zeros_like(w[n]) for n in self.NAMES} for _ in range(2))
        begin, size, _ = windows(lengths)
        order = np.random.default_rng(seed).permutation(len(begin))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            rows, where, inside = self._inputs(vocabulary, ids, begin[some], size[some])
            f = self._forward(rows)
            shape, flat = f["x"].shape, f["top"].shape
            logits = f["top"] @ w["classes"] + w["class_bias"]
            np.exp(logits - logits.max(1, keepdims=True), out=logits)
            logits /= logits.sum(1, keepdims=True)
            logits[np.arange(len(logits)), vocabulary.group[ids[where.reshape(-1)]]] -= 1
            logits *= inside.reshape(-1, 1) / np.float32(inside.sum())
            g = {"classes": f["top"].T @ logits, "class_bias": logits.sum(0)}
            top = logits @ w["classes"].T
            inner = top * (f["inner"] > 0)
            g["inner"], g["inner_bias"] = f["h"].reshape(flat).T @ inner, inner.sum(0)
            h = top + inner @ w["inner"].T
            g["out"] = f["seen"].reshape(flat).T @ h
            seen = (h @ w["out"].T).reshape(shape)
            to_v = f["attend"].transpose(0, 2, 1) @ seen
            attend = seen @ f["v"].transpose(0, 2, 1)
            attend = f["attend"] * (attend - (attend * f["attend"]).sum(-1, keepdims=True)) * np.float32(shape[2] ** -0.5)
            to_q, to_k = attend @ f["k"], attend.transpose(0, 2, 1) @ f["q"]
            x = h.copy()
            for name, part in (("query", to_q), ("key", to_k), ("value", to_v)):
                g[name] = f["x"].reshape(flat).T @ part.reshape(flat)
                x += part.reshape(flat) @ w[name].T
            g["place"] = np.zeros_like(w["place"])
            g["place"][: shape[1]] = x.reshape(shape).sum(0)
            g["embed"] = np.zeros_like(w["embed"])
            np.add.at(g["embed"], rows.reshape(-1), x)
            step += 1
            pace = rate * min(1.0, step / 20)
            for n in self.NAMES:
                first[n] += 0.1 * (g[n] - first[n])
                second[n] += 0.01 * (g[n] ** 2 - second[n])
                w[n] -= (pace * (first[n] / (1 - 0.9**step)) / (np.sqrt(second[n] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
