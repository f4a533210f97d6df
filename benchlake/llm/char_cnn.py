"""A small convolutional network over characters, trained with numpy.

It reads a string and what stands around it, and says how likely the string is a
secret.  Filters slide over single characters, so a filter's answer is a sum of
table entries, one per place it covers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters read before the string, of it at a time, and after it.
BEFORE, INSIDE, AFTER = 16, 48, 8
WIDTH = BEFORE + INSIDE + AFTER
#: Characters told apart: none, ASCII, any other.
KNOWN = 129
TAPS, FILTERS = 5, 24
BATCH = 128


def windows(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(string, codes) of every window: a string of over INSIDE characters is read in several.

    ``codes`` has a row per window; 0 stands outside the text or the string's part.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.pad(np.minimum(codes, KNOWN - 1).astype(np.uint8), (BEFORE, AFTER))
    n = np.maximum(1, -(-(ends - starts) // INSIDE))
    of = np.repeat(np.arange(len(starts)), n)
    part = starts[of] + INSIDE * (np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n))
    place = part[:, None] + np.arange(INSIDE)
    inside = codes.take(place + BEFORE, mode="clip") * (place < ends[of][:, None])
    return of, np.hstack([codes[starts[of][:, None] + np.arange(BEFORE)], inside, codes[ends[of][:, None] + BEFORE + np.arange(AFTER)]])


def initial() -> dict[str, np.ndarray]:
    random = np.random.default_rng(0)
    return {"filters": (random.standard_normal((TAPS, KNOWN, FILTERS)) * 0.1).astype(np.float32),
            "shift": np.zeros(FILTERS, np.float32),
            "out": (random.standard_normal(3 * FILTERS) * 0.1).astype(np.float32), "bias": np.zeros(1, np.float32)}


def regions(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Views of the places whose filters begin around the string, and in it."""
    return values[:, :BEFORE], values[:, BEFORE:BEFORE + INSIDE]


def forward(w: dict[str, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(filter answers, what is pooled of them, log odds) per window."""
    places = WIDTH - TAPS + 1
    found = np.tile(w["shift"], (len(codes), places, 1))
    for tap in range(TAPS):
        found += w["filters"][tap].take(codes[:, tap:tap + places], 0)
    np.maximum(found, 0, out=found)
    around, within = regions(found)
    pooled = np.hstack([around.max(1), within.max(1), within.mean(1)])
    return found, pooled, pooled @ w["out"] + w["bias"]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def gradients(w: dict[str, np.ndarray], codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Of the mean cross-entropy."""
    found, pooled, odds = forward(w, codes)
    d = ((sigmoid(odds) - labels) / len(labels)).astype(np.float32)
    back = d[:, None] * w["out"]
    grad = np.zeros_like(found)
    for region, values, share in zip(regions(grad), regions(found), (back[:, :FILTERS], back[:, FILTERS:2 * FILTERS]), strict=True):
        np.put_along_axis(region, values.argmax(1)[:, None], share[:, None], 1)
    regions(grad)[1][:] += back[:, None, 2 * FILTERS:] / INSIDE
    grad *= found > 0
    flat, places = grad.reshape(-1, FILTERS), found.shape[1]
    filters = np.zeros_like(w["filters"])
    for tap in range(TAPS):
        seen = codes[:, tap:tap + places].ravel()
        order = np.argsort(seen, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(seen[order]) > 0])
        filters[tap][seen[order][first]] = np.add.reduceat(flat[order], first)
    return {"filters": filters, "shift": flat.sum(0), "out": d @ pooled, "bias": d.sum(keepdims=True)}


class Trainer:
    """Changes ``weights`` in place (Adam)."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.step = weights, 0
        self.first, self.second = ({n: np.zeros_like(v) for n, v in weights.items()} for _ in range(2))

    def learn(self, codes: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One pass in random order."""
        order = np.random.default_rng(self.step).permutation(len(codes))
        for i in range(0, len(order), BATCH):
            self.step += 1
            for n, g in gradients(self.weights, codes[order[i:i + BATCH]], labels[order[i:i + BATCH]]).items():
                self.first[n] += 0.1 * (g - self.first[n])
                self.second[n] += 0.01 * (g * g - self.second[n])
                spread = np.sqrt(self.second[n] / (1 - 0.99 ** self.step)) + 1e-8
                self.weights[n] -= np.float32(rate) * (self.first[n] / (1 - 0.9 ** self.step)) / spread


def log_odds(w: dict[str, np.ndarray], codes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.float32), *(forward(w, codes[i:i + 512])[2] for i in range(0, len(codes), 512))])


@dataclass
class Scale:
    """Turns log odds into probabilities that held-out labels confirm."""

    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fitted(cls, odds: np.ndarray, labels: np.ndarray, times: np.ndarray) -> Scale:
        """Platt scaling by Newton steps over odds that occurred so many ``times``.

        Labels are softened, so that perfect separation has a finite answer.
        """
        n = times[labels > 0].sum()
        target = np.where(labels > 0, (n + 1) / (n + 2), 1 / (times.sum() - n + 2))
        x, at = np.stack([odds, np.ones_like(odds)], 1).astype(float), np.array([0.1, 0.0])
        for _ in range(50):
            p = sigmoid(x @ at)
            curve = (x * (times * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
            move = np.linalg.solve(curve, x.T @ (times * (p - target)))
            at -= move * min(1.0, 1 / max(np.abs(move).max(), 1e-9))
        return cls(*map(float, at))

    def probability(self, odds: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * odds + self.shift)
