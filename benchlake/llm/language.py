"""Language identification by nearest centroid.

A text is a vector of its letters' 1- to 3-grams, weighted by TF-IDF and
normalised.  Every language is known by several centroids, the clusters of its
training texts, and a text gets the language of the closest one by cosine.  A
text that lies further from it than the cluster's own texts do is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benchlake.llm.storage import read, stored

#: Hashed n-gram features.
SIZE = 1 << 13
#: Different training texts over all languages together, and the least that each language may give.
SAMPLE, LEAST = 4000, 50
#: Clusters per language.
CLUSTERS = 4
#: A text is rejected when 1 - cosine exceeds this many times the distance that
#: 99 % of its centroid's training texts keep.
REACH = 1.5
#: Characters read at a time.
BLOCK = 1 << 20
UNKNOWN = "und"


def vector(text: str | None) -> np.ndarray | None:
    """Counts of hashed n-grams over lower-case letters, other characters as one blank; None without a letter."""
    counts = np.zeros(SIZE, np.float32)
    lettered = False
    text = (text or "").lower()
    for start in range(0, len(text), BLOCK):
        part = text[max(0, start - 2):start + BLOCK]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        known, back = np.unique(codes, return_inverse=True)
        letters = np.array([chr(c).isalpha() for c in known])
        lettered |= bool(letters.any())
        codes = np.where(letters, known, 32)[back].astype(np.uint64)
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
        grams = codes
        for n in range(3):
            if n:
                grams = grams[:-1] * np.uint64(0x100000001B3) + codes[n:]
            if not len(grams):
                break
            mixed = (grams + np.uint64(n + 1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(51)
            counts += np.bincount(mixed.astype(np.int64), minlength=SIZE).astype(np.float32)
    return counts if lettered else None


@dataclass
class Languages:
    """What training leaves: feature weights, and for each centroid its language and reach."""

    weights: np.ndarray
    centroids: np.ndarray
    names: list[str]
    reach: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and acceptance of each row of counts."""
        near = unit(np.log1p(counts) * self.weights) @ self.centroids.T
        best = near.argmax(1)
        score = near[np.arange(len(near)), best]
        return [self.names[b] for b in best], score, 1 - score <= self.reach[best]


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts: (centroids, the centroid of each row)."""
    picks = [0]
    while len(picks) < min(k, len(rows)):
        picks.append(int((rows @ rows[picks].T).max(1).argmin()))
    centroids = rows[picks]
    for _ in range(rounds):
        own = (rows @ centroids.T).argmax(1)
        centroids = unit(np.stack([rows[own == c].sum(0) if (own == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids, (rows @ centroids.T).argmax(1)


def centroids_of(sample: pa.Table, clusters: int) -> pa.Table:
    """(lang, counts) to one row per centroid, with its reach and the feature weights."""
    rows = sorted(zip(sample["lang"].to_pylist(), sample["counts"].to_pylist(), strict=True))
    counts = np.stack([np.frombuffer(c, np.float32) for _, c in rows]) if rows else np.zeros((0, SIZE), np.float32)
    names = np.array([lang for lang, _ in rows])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + np.float32(0.1)
    vectors = unit(np.log1p(counts) * weights)
    out, few = [], []
    for lang in np.unique(names):
        own = vectors[names == lang]
        found, label = cluster(own, clusters)
        distance = 1 - (own * found[label]).sum(1)
        for c in range(len(found)):
            inside = distance[label == c]
            reach = REACH * np.quantile(inside if len(inside) > 10 else distance, 0.99)
            out.append((str(lang), found[c].astype(np.float32).tobytes(), float(reach), weights.tobytes()))
            few.append(len(own) <= 10)
    # A few texts don't show how far their language reaches; it gets the widest reach of the others.
    widest = max([o[2] for o, f in zip(out, few, strict=True) if not f], default=0.0)
    out = [(lang, centroid, max(reach, widest * f, 1e-5), w) for (lang, centroid, reach, w), f in zip(out, few, strict=True)]
    return pa.table(dict(zip(("lang", "centroid", "reach", "weights"), map(list, zip(*out)), strict=True)))


def training_texts(docs: DataFrame, sample: int) -> DataFrame:
    """(lang, text): of each language the different texts with the smallest hashes.

    Copies count once, so a much-copied text neither fills the sample nor keeps
    its language out.  A language gives an equal part of ``sample`` but at least
    LEAST texts, or all it has if they are fewer; never more.
    """
    known = docs.where("lang is not null").select("lang", F.col("text").cast("string")).where(F.col("text").rlike(r"\p{L}"))
    known = known.withColumn("h", F.xxhash64("text"))
    sizes = stored(known.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")), "languages")
    each = max(LEAST, sample // max(1, sizes.count()))
    # Twice as many hashes as needed leave room for the estimated count; the last one to take is then exact.
    few = known.join(F.broadcast(sizes), "lang").where(F.col("h") / 2.0 ** 64 + 0.5 <= F.lit(2.0 * each + 100) / F.col("n"))
    hashes = few.groupBy("lang").agg(F.sort_array(F.collect_set("h")).alias("all"))
    last = stored(hashes.select("lang", F.element_at("all", F.least(F.lit(each), F.size("all"))).alias("last")), "last_hashes")
    return known.join(F.broadcast(last), "lang").where("h <= last").groupBy("lang", "h").agg(F.first("text").alias("text")).drop("h")


def train(docs: DataFrame, sample: int = SAMPLE, clusters: int = CLUSTERS) -> Languages | None:
    """Learn from ``text`` and non-null ``lang``; None when no text has both a language and a letter.

    One task fits the vectors of about ``sample`` texts, however many rows there are.
    """
    chosen = training_texts(docs, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang.as_py(), v.tobytes()) for lang, text in zip(batch["lang"], batch["text"], strict=True)
                     if (v := vector(text.as_py())) is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.binary()))], ["lang", "counts"])

    def fit(found: pa.Table) -> pa.Table:
        return centroids_of(found, clusters)

    vectors = chosen.mapInArrow(run, "lang string, counts binary").withColumn("part", F.lit(0))
    found = vectors.groupBy("part").applyInArrow(fit, "lang string, centroid binary, reach double, weights binary").collect()
    if not found:
        return None
    return Languages(np.frombuffer(found[0].weights, np.float32), np.stack([np.frombuffer(r.centroid, np.float32) for r in found]),
                     [r.lang for r in found], np.array([r.reach for r in found]))


def predict(docs: DataFrame, model: Languages | None) -> DataFrame:
    """Add lang_pred, score (cosine, 0 to 1) and accepted to every row, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0 and not
    accepted; so is every text when there was nothing to learn from.
    """
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                names, scores, accepted = [UNKNOWN] * len(batch), np.zeros(len(batch)), np.zeros(len(batch), bool)
                found = [(i, v) for i, t in enumerate(batch["text"]) if model and (v := vector(t.as_py())) is not None]
                if found:
                    at_row = [i for i, _ in found]
                    best, scores[at_row], accepted[at_row] = model.predict(np.stack([v for _, v in found]))
                    for i, name in zip(at_row, best, strict=True):
                        names[i] = name
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1)), pa.array(accepted)],
                    [*columns, "lang_pred", "score", "accepted"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*kinds, "lang_pred string", "score double", "accepted boolean"]))


def held_out(fold: int = 1, folds: int = 3) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Learn from two thirds of the documents and predict the language of all.

    Returns per input row doc_id, held_out, lang_pred, score and accepted.
    Repeated rows are predicted alike; other columns are ignored.
    """
    model = train(docs.where(~held_out()))
    return predict(docs.select("doc_id", F.col("text").cast("string"), held_out().alias("held_out")), model).drop("text")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predict the language of all documents."""
    return identify(read(spark, data_dir, "documents"))
