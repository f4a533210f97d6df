"""One layer of causal self-attention over tokens, trained with numpy.

Counted transitions say which token usually follows the one before.  Attention
over the tokens further back corrects them: it weighs classes of tokens up or
down, so that one small output serves the whole vocabulary.  Together they are a
probability for every token.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Tokens a window holds, and how far the next one starts behind it.
WINDOW, STRIDE = 32, 24
CLASSES, ALONE, WIDTH = 128, 96, 16
#: Windows scored and learned from at a time; their arrays stay in a core's cache.
BATCH, LEARNED = 128, 64
#: How much faster inputs learn than other weights.
INPUTS = 10
_VISIBLE = np.tril(np.ones((WINDOW, WINDOW), np.float32))
_SCALE = np.float32(WIDTH ** -0.5)


class Chain:
    """Which token follows which, from counted words.

    ``pairs`` are (before, after, times) inside words, ``last`` and ``starts`` how
    often a token ends and begins a word, ``seen`` how often it occurs at all.  A
    word's end is followed by the start of any word.  Transitions never counted get a
    part of their own, larger after tokens with many different followers.
    """

    def __init__(self, pairs: tuple[np.ndarray, np.ndarray, np.ndarray], last: np.ndarray, starts: np.ndarray, seen: np.ndarray):
        self.counts = pairs, last, starts, seen
        before, after, times = pairs
        self.size = len(seen)
        self.keys = before.astype(np.int64) * self.size + after
        order = np.argsort(self.keys)
        self.keys, times = np.r_[self.keys[order], np.iinfo(np.int64).max], times[order]
        counted = np.bincount(before, times, self.size) + last
        other = np.maximum(seen - counted, 0) + np.bincount(before, minlength=self.size) + 1.0
        total = counted + other
        # the last row stands for places outside a text, which only a word's start follows
        self.end, self.other = np.r_[last / total, 0.99].astype(np.float32), np.r_[other / total, 0.01].astype(np.float32)
        self.times = np.r_[times / total[before[order]], 0].astype(np.float32)
        self.starts, self.usual = ((n / n.sum()).astype(np.float32) for n in (starts + 1e-3, seen + 0.5))
        self.class_of = classes(seen)
        sums = np.bincount(before.astype(np.int64) * CLASSES + self.class_of[after], pairs[2] / total[before], (self.size + 1) * CLASSES)
        self.prior = sums.reshape(-1, CLASSES).astype(np.float32)  # of each class after each token
        for part, of in ((self.end, self.starts), (self.other, self.usual)):
            self.prior += part[:, None] * np.bincount(self.class_of, of, CLASSES).astype(np.float32)

    def __reduce__(self):
        """Tasks are sent the counts, a tenth of the tables made from them."""
        return Chain, self.counts

    def probability(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        key = before.astype(np.int64) * self.size + after
        at = np.searchsorted(self.keys, key)
        return self.times[at] * (self.keys[at] == key) + self.end[before] * self.starts[after] + self.other[before] * self.usual[after]


@dataclass
class Model:
    weights: dict[str, np.ndarray]
    chain: Chain

    @cached_property
    def projections(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Of every token and place: itself, as query, as key and as value, so that a window only looks them up."""
        w = self.weights
        k, v = w["k"] * _SCALE, w["v"] @ w["o"]
        token, place = ([x, x @ w["q"], x @ k, x @ v] for x in (w["token"], w["place"]))
        return token, place


def classes(counts: np.ndarray) -> np.ndarray:
    """Class of each token: frequent ones alone, the rest in groups of about equal counts."""
    counts = counts + 1.0
    order = np.argsort(-counts, kind="stable")
    of = np.empty(len(counts), np.int64)
    of[order[:ALONE]] = np.arange(len(order[:ALONE]))
    rest = order[ALONE:]
    mass = np.cumsum(counts[rest])
    of[rest] = ALONE + np.minimum((mass / max(mass[-1:].sum(), 1) * (CLASSES - ALONE)).astype(int), CLASSES - ALONE - 1)
    return of


def exponentials(a: np.ndarray) -> np.ndarray:
    """exp in place; the limits keep sums finite and above zero, whatever the weights."""
    return np.exp(np.clip(a, -80, 80, out=a), out=a)


def raised(h: np.ndarray, out: np.ndarray) -> np.ndarray:
    """exp(h @ out), with h kept so small that no exponent passes 80, whatever the weights."""
    limit = np.float32(80) / max(np.abs(out).sum(0).max(), np.float32(1e-6))
    h = np.clip(h, -limit, limit) @ out
    return np.exp(h, out=h)


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of each position's values with a matrix."""
    return (left.reshape(-1, left.shape[-1]) @ right).reshape(*left.shape[:-1], right.shape[-1])


def together(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum over all positions of the outer products."""
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


def forward(w: dict[str, np.ndarray], inputs: np.ndarray) -> tuple[np.ndarray, ...]:
    x = w["token"].take(inputs, 0) + w["place"]
    q, k, v = product(x, w["q"]), product(x, w["k"] * _SCALE), product(x, w["v"])
    a = exponentials(q @ k.transpose(0, 2, 1))
    a *= _VISIBLE
    a /= product(a, np.ones((WINDOW, 1), np.float32))
    z = a @ v
    return x, q, k, v, a, z, x + product(z, w["o"])


def gradients(w: dict[str, np.ndarray], prior: np.ndarray, inputs: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Of the mean cross-entropy; targets below zero don't count.  Those of "token" are for the tokens returned first."""
    x, q, k, v, a, z, h = forward(w, inputs)
    d = raised(h.reshape(-1, WIDTH), w["out"])
    d *= prior.take(inputs.ravel(), 0)
    own = targets.ravel()
    part = (own >= 0) / np.float32(max((own >= 0).sum(), 1))
    d *= (part / (d @ np.ones(CLASSES, np.float32)))[:, None]
    d[np.arange(len(d)), own] -= part
    dh = (d @ w["out"].T).reshape(h.shape)
    dz = product(dh, w["o"].T)
    ds = dz @ v.transpose(0, 2, 1)
    ds -= (dz * z).sum(-1, keepdims=True)
    ds *= a
    dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dz
    dx = dh + product(dq, w["q"].T) + product(dk, w["k"].T * _SCALE) + product(dv, w["v"].T)
    dw = together(x, np.concatenate([dq, dk, dv], 2))
    order = np.argsort(inputs.astype(np.uint16) if len(prior) <= 1 << 16 else inputs, None, kind="stable")
    ids = inputs.ravel()[order]
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    token = np.add.reduceat(dx.reshape(-1, WIDTH)[order], first)
    return ids[first], {"token": token, "place": dx.sum(0), "q": dw[:, :WIDTH], "k": dw[:, WIDTH:-WIDTH] * _SCALE, "v": dw[:, -WIDTH:],
                        "o": together(z, dh), "out": together(h, d)}


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts laid end to end: (text, its start, the first token to score).

    A window scores STRIDE tokens, each once, after the tokens before them.
    """
    n = -(-sizes // STRIDE)
    text = np.repeat(np.arange(len(sizes)), n)
    start = (np.cumsum(sizes) - sizes)[text]
    return text, start, start + STRIDE * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))


def initial(tokens: int) -> dict[str, np.ndarray]:
    """Weights to start from; the last input stands for places outside a text."""
    random = np.random.default_rng(0)
    shapes = {"token": (tokens + 1, WIDTH), "place": (WINDOW, WIDTH), **{n: (WIDTH, WIDTH) for n in "qkvo"},
              "out": (WIDTH, CLASSES)}
    weights = {n: (random.standard_normal(s) * 0.1).astype(np.float32) for n, s in shapes.items()}
    return weights | {"out": np.zeros_like(weights["out"])}  # counted transitions alone


class Trainer:
    """Changes ``weights`` in place: inputs by Adagrad, as a step sees few of them, all others by Adam."""

    def __init__(self, weights: dict[str, np.ndarray], chain: Chain):
        self.weights, self.chain, self.step = weights, chain, 0
        self.first, self.second = ({n: np.zeros_like(v) for n, v in weights.items() if n != "token"} for _ in range(2))
        self.moved = np.full((len(weights["token"]), 1), 1e-12, np.float32)  # mean squares of each input's gradients, added up
        self.seen = np.zeros(len(weights["token"]))  # how often each input was trained

    def learn(self, samples: np.ndarray, rate: float) -> None:
        """One pass over windows of WINDOW + 1 ids; an id of -1 stands before a text's start or after its end."""
        samples = samples[np.random.default_rng(self.step).permutation(len(samples))]
        targets = np.where(samples >= 0, self.chain.class_of[samples], -1)[:, 1:]
        inputs = np.where(samples >= 0, samples, self.chain.size)[:, :-1]
        self.seen += np.bincount(inputs.ravel(), minlength=len(self.seen))
        for i in range(0, len(samples), LEARNED):
            self.step += 1
            ids, found = gradients(self.weights, self.chain.prior, inputs[i:i + LEARNED], targets[i:i + LEARNED])
            token = found.pop("token")
            self.moved[ids] += np.einsum("ij,ij->i", token, token)[:, None] / WIDTH
            self.weights["token"][ids] -= np.float32(rate * INPUTS) / np.sqrt(self.moved[ids]) * token
            for n, g in found.items():
                self.first[n] += np.float32(0.1) * (g - self.first[n])
                self.second[n] += np.float32(0.01) * (g * g - self.second[n])
                spread = np.sqrt(self.second[n] / np.float32(1 - 0.99 ** self.step)) + np.float32(1e-8)
                self.weights[n] -= np.float32(rate / (1 - 0.9 ** self.step)) * self.first[n] / spread


def train(chain: Chain, samples: np.ndarray, epochs: int = 12, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Weights after several passes over windows that fit into memory."""
    trainer = Trainer(initial(chain.size), chain)
    for epoch in range(epochs):
        trainer.learn(samples, rate * (1 - epoch / epochs))
    return trainer.weights


def score(model: Model, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """log10 probability of each text; ``ids`` holds them end to end, ``sizes`` their lengths."""
    w, chain = model.weights, model.chain
    token, place = model.projections
    late = slice(WINDOW - STRIDE, None)
    keys, classes_ = np.ones((WINDOW, 1), np.float32), np.ones(CLASSES, np.float32)

    def look_up(which: int, of: np.ndarray, where: slice) -> np.ndarray:
        found = token[which].take(of, 0)
        found += place[which][where]
        return found

    total, stops = np.zeros(len(sizes)), np.cumsum(sizes)
    text, start, first = windows(sizes)
    for i in range(0, len(text), BATCH):
        rows, begin, at = text[i:i + BATCH], start[i:i + BATCH, None], first[i:i + BATCH, None]
        seen = at - (WINDOW - STRIDE + 1) + np.arange(WINDOW)
        seen = np.where(seen < begin, chain.size, ids.take(seen, mode="clip"))
        asked = seen[:, late]
        a = exponentials(look_up(1, asked, late) @ look_up(2, seen, slice(None)).transpose(0, 2, 1))
        a *= _VISIBLE[late]
        h = look_up(0, asked, late)
        h += a @ look_up(3, seen, slice(None)) / (a @ keys)
        target = at + np.arange(STRIDE)
        use = target < stops[rows][:, None]
        target = target[use]
        before, after = asked[use], ids[target]
        likely = raised(h[use], w["out"])
        chosen = likely[np.arange(len(target)), chain.class_of[after]]
        likely *= chain.prior.take(before, 0)
        log = np.log10(chosen * chain.probability(before, after) / (likely @ classes_))
        total += np.bincount(np.repeat(rows, use.sum(1)), log, len(sizes))
    return total
