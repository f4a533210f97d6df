"""How probable texts are, by a small attention model and by word counts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm import attention
from benchlake.llm.language import held_out
from benchlake.llm.packing import ByteTokenizer
from benchlake.llm.simhash import LOWER
from benchlake.llm.storage import read, stored
from benchlake.llm.token_counts import model_file

#: Words whose counts every task knows; a rarer one is less than one in as many of all words.
FREQUENT = 200_000
#: Transitions between subwords that the model holds, the most frequent ones; others share what is left.
PAIRS = 1_000_000
#: Times that the tasks' weights are averaged.
ROUNDS = 4
#: Windows to learn from at least; a smaller corpus is gone through up to PASSES times.
ENOUGH, PASSES = 100_000, 16
#: Windows worth a task of their own, and those mixed at a time.
PER_TASK, MIXED = 20_000, 8192
#: Different words that a worker counts before it starts afresh.
COUNTED = 250_000
#: Longer words are encoded in parts of so many characters; other words of a text so many together.
LONG, TOGETHER = 1000, 50_000


class Subwords:
    """Subword ids of lower-cased words, each behind a space; one more id ends a text."""

    def __init__(self, vocabulary_file: bytes):
        encoder = ByteTokenizer(vocabulary_file)
        self.merges, self.end = encoder.merges, encoder.size - 1

    def of(self, word: bytes) -> list[int]:
        text = " " + word.decode()
        return [i for at in range(0, len(text), LONG) for i in self.merges.encode_ordinary(text[at:at + LONG])]

    def text(self, words: list[bytes]) -> np.ndarray:
        if max(map(len, words), default=0) > LONG:
            return np.fromiter(chain(chain.from_iterable(map(self.of, words)), [self.end]), np.int32)
        parts = [self.merges.encode_to_numpy((b" " + b" ".join(words[at:at + TOGETHER])).decode()) for at in range(0, len(words), TOGETHER)]
        return np.concatenate([*parts, [self.end]]).astype(np.int32)


@lru_cache(1)
def subwords(vocabulary_file: bytes) -> Subwords:
    return Subwords(vocabulary_file)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER).split()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; each task adds up its own words first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text.as_py()))
                if len(held) > COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def transitions(words: DataFrame, vocabulary_file: bytes, n_texts: int) -> attention.Chain:
    """Which subword follows which inside counted words, and which ones begin and end words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = subwords(vocabulary_file)
        edge = known.end + 1  # stands before and after each word
        for batch in batches:
            ids = [known.of(w) for w in batch["word"].to_pylist()]
            sizes = np.array([len(i) + 1 for i in ids])
            row = np.fromiter(chain([edge], chain.from_iterable([*i, edge] for i in ids)), np.int64)
            pairs, label = np.unique(row[:-1] * (edge + 1) + row[1:], return_inverse=True)
            times = np.bincount(label, np.repeat(batch["n"].to_numpy(), sizes))
            yield pa.RecordBatch.from_arrays([pa.array(pairs // (edge + 1)), pa.array(pairs % (edge + 1)), pa.array(times)], ["before", "after", "n"])

    end = subwords(vocabulary_file).end
    size, edge = end + 1, end + 1
    counted = stored(words.mapInArrow(run, "before long, after long, n double").groupBy("before", "after").agg(F.sum("n").alias("n")), "transitions")

    def by_token(rows: DataFrame, name: str) -> np.ndarray:
        found = rows.groupBy(name).agg(F.sum("n").alias("n")).toArrow()  # at most the vocabulary
        return np.bincount(found[name].to_numpy(), found["n"].to_numpy(), size)

    inside = counted.where((F.col("before") != edge) & (F.col("after") != edge))
    top = inside.orderBy(F.desc("n"), "before", "after").limit(PAIRS).toArrow()
    starts, last, seen = (by_token(counted.where(which), name) for which, name in (
        (F.col("before") == edge, "after"), (F.col("after") == edge, "before"), (F.col("before") != edge, "before")))
    starts[end] += n_texts
    seen[end] += n_texts
    return attention.Chain((top["before"].to_numpy().astype(np.int32), top["after"].to_numpy().astype(np.int32), top["n"].to_numpy()), last, starts, seen)


def training_windows(docs: DataFrame, vocabulary_file: bytes) -> DataFrame:
    """(part, n, ids): windows of ids in which every token of every text is to be predicted once, dealt evenly over ROUNDS parts."""
    before = np.full(attention.WINDOW - attention.STRIDE + 1, -1, np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, random = subwords(vocabulary_file), np.random.default_rng(0)
        for whole in batches:
            for start in range(0, len(whole), 200):
                found = []
                for text in whole["text"].slice(start, 200):
                    ids = np.concatenate([before, known.text(words_of(text.as_py()))])
                    n = -(-(len(ids) - 1) // attention.WINDOW)
                    ids = np.pad(ids, (0, n * attention.WINDOW + 1 - len(ids)), constant_values=-1)
                    found.append(np.lib.stride_tricks.sliding_window_view(ids, attention.WINDOW + 1)[::attention.WINDOW])
                mixed = random.permutation(np.concatenate(found))
                parts = [mixed[i::ROUNDS] for i in range(ROUNDS)]
                yield pa.RecordBatch.from_arrays([pa.array(range(ROUNDS)), pa.array([len(p) for p in parts]),
                                                  pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "n", "ids"])

    return stored(docs.select("text").mapInArrow(run, "part long, n long, ids binary"), "windows")


def trained(windows: DataFrame, follows: attention.Chain) -> dict[str, np.ndarray]:
    """Attention weights fitted on all windows.

    In every round each task learns from its own windows, beginning with the
    same weights, which are then averaged: an input's by how often each task saw
    it, the others by the tasks' windows.
    """
    weights = attention.initial(follows.size)
    n = windows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    if not n:
        return weights
    passes = min(PASSES, -(-ENOUGH // n))
    times = -(-passes // ROUNDS)
    for round_ in range(ROUNDS):
        parts = [(round_ + i) % ROUNDS for i in range(min(passes, ROUNDS))]
        own = windows.where(F.col("part").isin(parts)).coalesce(max(1, n // PER_TASK))
        for row in averaged(own, weights, follows, times, 0.01 * (1 - round_ / ROUNDS)).collect():  # no more than the weights
            at = np.frombuffer(row.at, np.int64)
            weights[row.name].reshape(-1, row.width)[at] = np.frombuffer(row.content, np.float32).reshape(-1, row.width)
    return weights


def averaged(windows: DataFrame, weights: dict[str, np.ndarray], follows: attention.Chain, times: int, rate: float) -> DataFrame:
    """(name, block, width, at, content): rows of weights after one round, averaged over its tasks."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = attention.Trainer({k: w.copy() for k, w in weights.items()}, follows)
        held, size, total = [], 0, 0

        def flush() -> None:
            for _ in range(times):
                trainer.learn(np.concatenate(held), rate)
            held.clear()

        for batch in batches:
            for ids in batch["ids"]:
                held.append(np.frombuffer(ids.as_buffer(), np.int32).reshape(-1, attention.WINDOW + 1))
                size, total = size + len(held[-1]), total + len(held[-1])
                if size >= MIXED:
                    flush()
                    size = 0
        if size:
            flush()
        if not total:
            return
        out = []
        for name, w in trainer.weights.items():
            rows = w.reshape(len(w), -1)
            seen = trainer.seen if name == "token" else np.full(len(rows), float(total))
            for start in range(0, len(rows), 4096):
                at = start + np.flatnonzero(seen[start:start + 4096])
                if len(at):
                    out.append((name, start, rows.shape[1], at.tobytes(), seen[at].tobytes(), rows[at].tobytes()))
        yield pa.RecordBatch.from_pylist([dict(zip(("name", "block", "width", "at", "seen", "content"), o, strict=True)) for o in out])

    def mean(t: pa.Table) -> pa.Table:
        width = t["width"][0].as_py()
        at, seen, content = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in t[c]])
                             for c, kind in (("at", np.int64), ("seen", np.float64), ("content", np.float32)))
        rows, label = np.unique(at, return_inverse=True)
        total = np.zeros((len(rows), width))
        np.add.at(total, label, content.reshape(-1, width) * seen[:, None])
        total /= np.bincount(label, seen)[:, None]
        return pa.table({"name": t["name"][:1], "width": [width], "at": [rows.tobytes()], "content": [total.astype(np.float32).tobytes()]})

    found = windows.select("ids").mapInArrow(learn, "name string, block long, width long, at binary, seen binary, content binary")
    return found.groupBy("name", "block").applyInArrow(mean, "name string, width long, at binary, content binary")


def score_texts(docs: DataFrame, vocabulary_file: bytes, training: DataFrame) -> DataFrame:
    """Score every whole text with what ``training`` texts teach.

    Adds to doc_id (and held_out, if there): n_tokens (words and one end),
    n_known (of them in training texts), train_tokens, base_score (log10, word
    counts plus one) and score (log10, the attention model over subwords).
    Texts are lower-cased (A-Z) and split at white space; a null or empty text
    is its end alone.  Repeated rows are scored alike; without training texts all
    words are unknown.  All training words and the transitions between their
    subwords are counted, and the attention weights are fitted on all training texts.
    """
    counts = stored(count_words(training), "word_counts")
    n_texts = training.count()
    all_, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens, vocabulary = all_ + n_texts, distinct + (n_texts > 0)
    follows = transitions(counts, vocabulary_file, n_texts)
    model = attention.Model(trained(training_windows(training, vocabulary_file), follows), follows)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = dict(zip(top["word"].to_pylist(), np.log10(top["n"].to_numpy() + 1.0).tolist(), strict=True))
    names = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = subwords(vocabulary_file)
        for whole in batches:
            for start in range(0, len(whole), 200):
                batch = whole.slice(start, 200)
                ids, sizes, common, rare = [], [], [], []
                for text in batch["text"]:
                    words = words_of(text.as_py())
                    ids.append(known.text(words))
                    sizes.append(len(words) + 1)
                    common.append(sum(frequent.get(w, 0.0) for w in words))
                    rare.append([w for w in words if w not in frequent])
                scores = attention.score(model, np.concatenate(ids), np.array([len(i) for i in ids]))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in names), pa.array(sizes, pa.int64()), pa.array(common, pa.float64()),
                     pa.array(rare, pa.list_(pa.binary())), pa.array(scores)],
                    [*names, "n_tokens", "common", "rare", "score"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    scored = stored(docs.mapInArrow(run, ", ".join([*kinds, "n_tokens long, common double, rare array<binary>, score double"]))
                    .withColumn("row", F.monotonically_increasing_id()), "scored")
    looked_up = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("looked_up"), F.count(F.lit(1)).alias("n_found"))
    end, total = log10(n_texts + 1), log10(train_tokens + vocabulary + 1)
    return scored.join(looked_up, "row", "left").select(
        *names, "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.coalesce("n_found", F.lit(0)) - int(n_texts == 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("looked_up", F.lit(0.0)) + end - F.col("n_tokens") * total).alias("base_score"), "score")


def document_scores(spark, data_dir: str) -> DataFrame:
    """Score all documents; one in seven is kept from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", held_out(2, 7).alias("held_out"), F.col("text").cast("string"))
    return score_texts(docs, model_file("byte_bpe_50k.json"), docs.where("not held_out").select("text"))
