"""Secrets in texts: what fixed rules find, and what a network learned from their findings.

Every string that could be a secret is a candidate.  Those that the rules find
are labelled findings; a character network learns from them and from all other
candidates what secrets and their surroundings look like.  It then judges every
candidate that no rule covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm import char_cnn
from benchlake.llm.storage import read, stored

#: Kind -> (pattern, the group whose length counts, the least length).
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16),
}
#: Kind of the spans that only the network finds.
LEARNED = "learned"
KINDS = [*RULES, LEARNED]
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: Times that the tasks' weights are averaged.
ROUNDS = 4
#: Different candidates to learn from at least; fewer are gone through up to PASSES times.
ENOUGH, PASSES = 60_000, 8
#: Different candidates worth a task of their own, and those mixed at a time.
PER_TASK, TOGETHER = 10_000, 40_000
#: Labels: ordinary ones of letters alone, findings, and ordinary ones with other characters,
#: which are rare and the most easily mistaken.
PLAIN, FINDING, MIXED = range(3)
#: Log odds from which an ordinary candidate is not taught as one.
DOUBT = -1.0
#: Of the held-out findings, the part that the network must find again.
RECALL = 0.95
#: Character sets of the made-up secrets that each finding is also shown as.
ALPHABETS = [np.frombuffer(a, np.uint8) for a in (
    b"0123456789ABCDEF", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")]


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KINDS, end) of all that the rules find, in that order."""
    found = []
    for k, (pattern, group, least) in enumerate(RULES.values()):
        # An assignment needs one of these characters; most texts have neither.
        if k or "=" in text or ":" in text:
            found += [(m.start(), k, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, text) to doc_id, ``spans`` (start, kind, end of each, flat) and the windows of all candidates.

    Of each window: ``owners`` (start and end of its candidate), ``labels`` (of the
    candidate, a FINDING where a rule's span overlaps it), ``hashes``, ``codes``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch, out = whole.slice(at, 256), []
                for text in batch["text"]:
                    text = text.as_py() or ""
                    spans = np.array(rule_spans(text), np.int64).reshape(-1, 3)
                    found = [m.span() for m in CANDIDATE.finditer(text)]
                    hashes = np.array([xxhash.xxh3_64_intdigest(text[a:b]) >> 1 for a, b in found], np.int64)
                    own = np.array(found, np.int64).reshape(-1, 2)
                    # A candidate is covered where more spans begin before its end than end before its start.
                    begun = np.searchsorted(spans[:, 0], own[:, 1])
                    ended = np.searchsorted(np.sort(spans[:, 2]), own[:, 0], "right")
                    plain = np.array([text[a:b].isalpha() for a, b in found], bool)
                    labels = np.where(begun > ended, FINDING, np.where(plain, PLAIN, MIXED)).astype(np.uint8)
                    of, codes = char_cnn.windows(text, own[:, 0], own[:, 1])
                    out.append([a.tobytes() for a in (spans, own[of], labels[of], hashes[of], codes)])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.binary()) for c in zip(*out, strict=True))],
                                                 ["doc_id", "spans", "owners", "labels", "hashes", "codes"])

    slim = docs.select("doc_id", F.col("text").cast("string"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {kind}, spans binary, owners binary, labels binary, hashes binary, codes binary")


def labelled(scanned: DataFrame) -> DataFrame:
    """(label, hash, codes): every different candidate once per label, in the order of hashes within a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                labels, hashes, codes = (b"".join(whole[c].slice(at, 256).to_pylist()) for c in ("labels", "hashes", "codes"))
                ends = np.arange(len(labels) + 1, dtype=np.int32) * char_cnn.WIDTH
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(labels, np.uint8).astype(np.int32)), pa.array(np.frombuffer(hashes, np.int64)),
                     pa.Array.from_buffers(pa.binary(), len(labels), [None, pa.py_buffer(ends), pa.py_buffer(codes)])], ["label", "hash", "codes"])

    return stored(scanned.select("labels", "hashes", "codes").mapInArrow(run, "label int, hash long, codes binary")
                  .groupBy("label", "hash").agg(F.min("codes").alias("codes")).sortWithinPartitions("hash"), "labelled_candidates")


def varied(codes: np.ndarray, contexts: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Findings with other random characters inside, amid the surroundings of ordinary candidates."""
    if not len(codes):
        return codes
    inside = slice(char_cnn.BEFORE, char_cnn.BEFORE + char_cnn.INSIDE)
    out = contexts[random.integers(len(contexts), size=len(codes))]
    kind = random.integers(len(ALPHABETS), size=len(codes))
    for k, alphabet in enumerate(ALPHABETS):
        own = codes[kind == k, inside]
        out[kind == k, inside] = np.where(own > 0, random.choice(alphabet, own.shape), 0)
    return out


def capitals(codes: np.ndarray) -> np.ndarray:
    return np.where((codes >= ord("a")) & (codes <= ord("z")), codes - 32, codes)


def assigned(codes: np.ndarray) -> np.ndarray:
    """Whether the candidate of each window stands behind a ``=`` or ``:``."""
    return np.isin(codes[:, char_cnn.BEFORE - 3:char_cnn.BEFORE], [ord("="), ord(":")]).any(1)


@dataclass
class Detector:
    """The network, its scale, and the least probability of a finding: bare, and behind a ``=`` or ``:``."""

    weights: dict[str, np.ndarray]
    scale: char_cnn.Scale
    least: tuple[float, float]

    def finds(self, codes: np.ndarray) -> np.ndarray:
        likely = self.scale.probability(char_cnn.log_odds(self.weights, codes))
        return likely >= np.array(self.least)[assigned(codes).astype(int)]


def examples(rows: pa.Table, first: dict[str, np.ndarray] | None, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """(findings, others) of labelled candidates; others are also shown in capitals, one in four at a time.

    Secrets that no rule knows are among the others.  Those that the weights
    ``first`` take for findings are left out.
    """
    labels = rows["label"].to_numpy()
    codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8).reshape(-1, char_cnn.WIDTH)
    others = np.concatenate([codes[labels != FINDING], capitals(codes[labels == PLAIN][random.integers(4)::4])])
    if first:
        others = others[char_cnn.log_odds(first, others) < DOUBT]
    return codes[labels == FINDING], others


def mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of about TOGETHER rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= TOGETHER:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def trained(rows: DataFrame, passes: int, first: dict[str, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """Weights fitted on all labelled candidates, each gone through at least once and up to ``passes`` times.

    In every round each task learns from its own candidates, beginning with the
    same weights, which are then averaged.  A quarter of what it learns from are
    findings, repeated as needed, half of them varied.
    """
    weights, n = char_cnn.initial(), rows.count()
    passes = max(1, min(passes, -(-ENOUGH // max(n, 1))))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, random, total = char_cnn.Trainer({k: w.copy() for k, w in weights.items()}), np.random.default_rng(round_), 0
        for table in mixed(batches):
            for _ in range(-(-passes // ROUNDS)):
                findings, others = examples(table, first, random)
                if len(findings) and len(others):
                    findings = np.resize(findings, (max(len(findings), len(others) // 6), char_cnn.WIDTH))
                    x = np.concatenate([findings, varied(findings, others, random), others])
                    trainer.learn(x, np.arange(len(x)) < 2 * len(findings), 0.005 * (1 - round_ / ROUNDS))
                    total += len(x)
        if total:
            values = np.concatenate([w.ravel() for w in trainer.weights.values()]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values))), pa.array(values), pa.array(np.full(len(values), total))], ["at", "value", "n"])

    for round_ in range(ROUNDS):
        parts = [(round_ + i) % ROUNDS for i in range(min(passes, ROUNDS))]
        own = rows.where(F.shiftright("hash", 2).bitwiseAND(F.lit(ROUNDS - 1)).isin(parts)).coalesce(max(1, n * len(parts) // ROUNDS // PER_TASK))
        mean = own.select("label", "codes").mapInArrow(learn, "at long, value double, n long").groupBy("at").agg(
            (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value")).orderBy("at").toArrow()["value"].to_numpy()  # no more than the weights
        if len(mean):
            ends = np.cumsum([w.size for w in weights.values()])
            weights = {k: v.astype(np.float32).reshape(w.shape) for (k, w), v in zip(weights.items(), np.split(mean, ends[:-1]), strict=True)}
    return weights


def tallied(rows: DataFrame, weights: dict[str, np.ndarray], first: dict[str, np.ndarray] | None) -> DataFrame:
    """(finding, assigned, odds, n): how often labelled candidates have which log odds, in hundredths."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(ROUNDS)
        for table in mixed(batches):
            findings, others = examples(table, first, random)
            x = np.concatenate([findings, varied(findings, others if len(others) else findings, random), others])
            odds = np.rint(100 * np.clip(char_cnn.log_odds(weights, x), -60, 60)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(x)) < 2 * len(findings)), pa.array(assigned(x)), pa.array(odds)],
                                             ["finding", "assigned", "odds"])

    return rows.select("label", "codes").mapInArrow(run, "finding boolean, assigned boolean, odds long").groupBy(
        "finding", "assigned", "odds").agg(F.count(F.lit(1)).alias("n"))


def lowest(likely: np.ndarray, times: np.ndarray) -> float:
    """The highest threshold that RECALL of the findings reach, but never under one half."""
    order = np.argsort(likely)
    at = np.searchsorted(np.cumsum(times[order]), int((times.sum() - 1) * (1 - RECALL)), "right")
    return max(0.5, float(likely[order][at]))


def detector(scanned: DataFrame) -> Detector | None:
    """Learn from all that was scanned; None without both findings and other candidates.

    Three quarters of the different candidates train the network; the others set
    the scale and the thresholds, one for each place of a finding.  A network
    briefly trained on all of them says first which ones not to teach as ordinary.
    """
    rows = labelled(scanned)
    if rows.select(F.col("label") == FINDING).distinct().count() < 2:
        return None
    held = F.col("hash").bitwiseAND(F.lit(3)) == 3
    first = trained(rows, PASSES // 2)
    weights = trained(rows.where(~held), PASSES, first)
    tally = tallied(rows.where(held), weights, first).toArrow()  # at most 12,001 different odds for each kind and place
    finding, place, odds, times = (tally[c].to_numpy() for c in ("finding", "assigned", "odds", "n"))
    scale = char_cnn.Scale.fitted(odds / 100, finding, times)
    if not finding.any():
        return Detector(weights, scale, (0.5, 0.5))
    likely = scale.probability(odds / 100)
    own = [finding & (place == p) for p in (False, True)]
    return Detector(weights, scale, tuple(lowest(likely[o], times[o]) for o in (o if times[o].sum() >= 20 else finding for o in own)))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find the secrets in every whole text.

    Returns per input row doc_id and ``spans``, an array of (kind, start, end) in
    code points, end exclusive, by start and then kind: ``assign`` (a name like
    password with a value of 12 characters or more), ``access`` (an access key
    id), ``hex`` (16 hexadecimal digits or more) and ``learned``, which only the
    network finds.  Null and empty texts have none.  Repeated rows have the same
    spans, and teach once.  Other columns are ignored.
    """
    scanned = stored(scan(docs), "secret_candidates")
    model = detector(scanned)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                owners, labels, codes = (np.frombuffer(b"".join(batch[c].to_pylist()), kind)
                                         for c, kind in (("owners", np.int64), ("labels", np.uint8), ("codes", np.uint8)))
                row = np.repeat(np.arange(len(batch)), [len(x.as_buffer()) for x in batch["labels"]])
                open_ = np.flatnonzero(labels != FINDING)
                found = open_[model.finds(codes.reshape(-1, char_cnn.WIDTH)[open_])] if model else open_[:0]
                spans = [{(start, kind, end) for start, kind, end in np.frombuffer(s.as_buffer(), np.int64).reshape(-1, 3).tolist()}
                         for s in batch["spans"]]
                for r, (start, end) in zip(row[found].tolist(), owners.reshape(-1, 2)[found].tolist(), strict=True):
                    spans[r].add((start, len(RULES), end))
                out = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(s)] for s in spans]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, kind_of)], ["doc_id", "spans"])

    kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    kind = scanned.schema["doc_id"].dataType.simpleString()
    return scanned.select("doc_id", "spans", "owners", "labels", "codes").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def digest_secrets(found: DataFrame) -> DataFrame:
    """Counts per rule, a digest of the rules' spans, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in RULES],
                        F.sha2(joined(of(*RULES)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Find the secrets of all documents."""
    return digest_secrets(find_secrets(read(spark, data_dir, "documents")))
