"""Removing passages that occur more than once, anywhere in the corpus.

A passage of ``LENGTH`` bytes counts as repeated when it starts at two places,
in one document or in two.  Suffixes are compared only where a repeat is
possible: every passage is named by the smallest hash among its 64-byte parts,
so equal passages share a name, and neighbouring passages of one name form a
segment.  Names that occur once are dropped by a count.  A name whose segments
all read alike needs no sorting; for the rest, the segments of a name meet in
one task, which sorts their suffixes and compares neighbours.  Names too common
for one task have their passages counted by digest instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm.storage import read, stored
from benchlake.llm.suffixes import repeated_starts

LENGTH, PART = 200, 64
#: Bits of the filters that tell which names repeat; each is one eighth of it in bytes.
FILTER_BITS = 1 << 27
#: Segments of one name that a task may hold.
COMMON = 2000
#: Bytes of text hashed, and of segments sorted, at a time.  Hashing takes about 60 bytes of
#: memory for each; those of a small block stay in a core's cache.
BLOCK, SORTED = 1 << 18, 1 << 17
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(a: np.ndarray) -> np.ndarray:
    a = (a ^ (a >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return a ^ (a >> np.uint64(29))


def window_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` bytes, built from hashes of powers of two."""
    hashes, width, out, covered = mixed((text.astype(np.uint64) + np.uint64(1)) * _ODD), 1, None, 0
    while length:
        if length & 1:
            out = hashes if out is None else mixed(out[:len(hashes) - covered] * _ODD + hashes[covered:])[:len(text)]
            covered += width
        length >>= 1
        if length:
            hashes = mixed(hashes[:-width] * _ODD + hashes[width:])
            width *= 2
    return out


def sliding(best: np.ufunc, a: np.ndarray, span: int) -> np.ndarray:
    """The least or greatest of every ``span`` neighbours."""
    width = 1
    while width * 2 <= span:
        a = best(a[:-width], a[width:])
        width *= 2
    return best(a[:len(a) - (span - width)], a[span - width:])


def part_hashes(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The joined texts, the hash of each part, and the name of each passage: the smallest hash in it."""
    joined = b"".join(texts)
    if len(joined) < LENGTH:
        return joined, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    part = window_hashes(np.frombuffer(joined, np.uint8), PART)
    return joined, part, sliding(np.minimum, part, LENGTH - PART + 1)


def names_within_reach(part: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Names that two parts near each other bear, so that one segment may repeat itself."""
    if not len(low):
        return np.zeros(0, np.int64)
    span = LENGTH - PART + 1
    low = np.pad(low, span - 1)
    at = np.flatnonzero(sliding(np.maximum, low, span) == part)  # parts that name a passage
    near = (part[at[1:]] == part[at[:-1]]) & (np.diff(at) <= span)
    return np.unique(part[at[1:]][near]).view(np.int64)


def segments(texts: list[bytes], low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with one name: (text number, start in the joined texts, passages, name)."""
    if not len(low):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    edge = np.zeros(len(low) + 1, np.int8)  # passages that lie within one text
    long = ends - starts >= LENGTH
    edge[starts[long]] += 1
    edge[ends[long] - LENGTH + 1] -= 1
    whole = np.cumsum(edge[:-1]) > 0
    new = np.r_[True, low[1:] != low[:-1]] & whole
    new[starts[long]] = True
    first = np.flatnonzero(new)
    owner = np.searchsorted(ends, first, side="right")
    after = np.minimum(np.r_[first[1:], len(low)], ends[owner] - LENGTH + 1)
    return owner, first, after - first, low[first].view(np.int64)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about BLOCK bytes, with the number of the first."""
    held, size, start = [], 0, 0
    for i, text in enumerate(batch["text"]):
        held.append(text.as_buffer().to_pybytes())
        size += len(held[-1])
        if size >= BLOCK:
            yield start, held
            held, size, start = [], 0, i + 1
    if held:
        yield start, held


def repeated_names(docs: DataFrame) -> DataFrame:
    """(name, n, alike) of names that occur more than once; alike: all their segments have one text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _blocks(batch):
                joined, part, low = part_hashes(texts)
                _, first, n, name = segments(texts, low)
                yield pa.RecordBatch.from_arrays([pa.array(name), _digests(joined, first, n)], ["name", "digest"])
                own = names_within_reach(part, low)
                for other in (0, 1):  # two digests: such a name repeats, and its text must be looked at
                    yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), other))], ["name", "digest"])

    found = docs.select("text").mapInArrow(run, "name long, digest long")
    return stored(found.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("lo"), F.max("digest").alias("hi"))
                  .where("n > 1").select("name", "n", (F.col("lo") == F.col("hi")).alias("alike")), "repeated_names")


def _digests(joined: bytes, first: np.ndarray, n: np.ndarray) -> pa.Array:
    view = memoryview(joined)
    return pa.array(np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first.tolist(), (first + n + LENGTH - 1).tolist())),
                                np.uint64, len(first)).view(np.int64))


def name_filter(names: DataFrame) -> np.ndarray:
    """A bit for each name's low bits: never misses one, at a fixed size however many there are."""
    at = F.pmod("name", F.lit(FILTER_BITS)) + 1  # Spark counts bits and buckets from one
    rows = names.groupBy(F.bitmap_bucket_number(at).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    width = 4096
    for row in rows.toLocalIterator():
        bits[(row.b - 1) * width:row.b * width] = np.frombuffer(row.bits, np.uint8)
    return bits


def _passes(bits: np.ndarray, name: np.ndarray) -> np.ndarray:
    at = name.astype(np.int64) % FILTER_BITS
    return bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0


SPANS = "key long, start long, stop long"


def sorted_spans(t: pa.Table) -> pa.Table:
    """Spans to remove from segments (key, start, n, digest, bytes) by sorting the suffixes of their different texts."""
    t = t.sort_by([("name", "ascending"), ("digest", "ascending")])
    digest, n, start, key = (t[c].to_numpy() for c in ("digest", "n", "start", "key"))
    different, first, label, copies = np.unique(digest, return_index=True, return_inverse=True, return_counts=True)
    names = t["name"].to_numpy()[first]
    order = np.argsort(names, kind="stable")  # a name's texts are sorted together
    texts = t["bytes"].take(pa.array(first[order])).to_pylist()
    runs: list[np.ndarray] = [np.zeros((0, 2), np.int64)] * len(different)
    held: list[int] = []
    size = 0
    for i, which in enumerate(order):
        held.append(i)
        size += len(texts[i]) + 1
        last = i + 1 == len(order) or names[order[i + 1]] != names[which]
        if last and (size >= SORTED or i + 1 == len(order)):
            joined = np.frombuffer(b"\xff".join(texts[j] for j in held) + b"\xff" * LENGTH, np.uint8) + np.uint8(1)
            marked, at = repeated_starts(joined, LENGTH), 0
            for j in held:
                own = order[j]
                hit = np.ones(n[first[own]], bool) if copies[own] > 1 else marked[at:at + n[first[own]]]
                runs[own] = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8))).reshape(-1, 2)
                at += len(texts[j]) + 1
            held, size = [], 0
    count = np.array([len(r) for r in runs])[label]
    row = np.repeat(np.arange(len(label)), count)
    span = np.concatenate([runs[i] for i in label]) if len(label) else np.zeros((0, 2), np.int64)
    return pa.table({"key": key[row], "start": start[row] + span[:, 0], "stop": start[row] + span[:, 1] - 1 + LENGTH})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(key, text as bytes) to SPANS: byte ranges covered by repeated passages; they may overlap."""
    names = repeated_names(docs)
    any_, unlike = name_filter(names), name_filter(names.where("not alike"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in _blocks(batch):
                joined, _, low = part_hashes(texts)
                owner, first, n, name = segments(texts, low)
                hit = _passes(any_, name)
                owner, first, n, name = owner[hit], first[hit], n[hit], name[hit]
                start = first - np.r_[0, np.cumsum([len(t) for t in texts])][owner]
                shown = _passes(unlike, name)
                text = [joined[a:b] if s else None for a, b, s in zip(first.tolist(), (first + n + LENGTH - 1).tolist(), shown.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(owner + at)), pa.array(start), pa.array(n), pa.array(name), pa.array(text, pa.binary())],
                    ["key", "start", "n", "name", "bytes"])

    found = docs.select("key", "text").mapInArrow(run, "key long, start long, n long, name long, bytes binary")
    known = stored(found.join(names.withColumnRenamed("n", "copies"), "name"), "segments")
    alike = known.where("alike").select("key", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("stop"))
    groups = max(1, known.where("not alike").count() // 20_000) * 16

    rare = known.where(f"not alike and copies <= {COMMON}").withColumn("digest", F.xxhash64("bytes"))
    sorted_ = rare.select(F.pmod(F.xxhash64("name"), F.lit(groups)).alias("part"), "key", "start", "n", "name", "digest", "bytes")
    sorted_ = sorted_.groupBy("part").applyInArrow(sorted_spans, SPANS)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, text in zip(batch["key"].to_pylist(), batch["start"].to_pylist(), batch["bytes"].to_pylist(), strict=True):
                hashes = window_hashes(np.frombuffer(text, np.uint8), LENGTH).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), key)), pa.array(start + np.arange(len(hashes))), pa.array(hashes)], ["key", "start", "hash"])

    common = known.where(f"not alike and copies > {COMMON}").select("key", "start", "bytes")
    single = common.mapInArrow(passages, "key long, start long, hash long")
    twice = stored(single.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "common_passages")
    counted = single.join(twice, "hash").select("key", "start", (F.col("start") + LENGTH).alias("stop"))
    return alike.union(sorted_).union(counted)


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a repeated passage of LENGTH bytes out of ``text``.

    Returns every input row with its other columns and n_bytes, n_removed,
    n_spans (runs of removed bytes) and kept (the remaining bytes, joined) in
    place of the text.  Passages are judged on the texts as they come, so all
    copies of a passage go, and never reach over a document's end.  A null text
    counts as empty; repeated rows are each other's copies.  With
    ``whole_characters`` a UTF-8 character that a cut would split goes as a whole.
    """
    names = [c for c in docs.columns if c != "text"]
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    # Rows with equal ids and texts share a key, and what is removed from them.
    keyed = docs.select(*[F.col(f"`{c}`") for c in names], text.alias("_text"), F.xxhash64("doc_id", text).alias("_key"))
    spans = repeated_spans(keyed.select(F.col("_key").alias("key"), F.col("_text").alias("text")))
    merged = stored(spans.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("_spans")), "spans")
    joined = keyed.join(merged.withColumnRenamed("key", "_key"), "_key", "left").drop("_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["_text"], batch["_spans"], strict=True):
                text = np.frombuffer(text.as_buffer(), np.uint8)
                edge = np.zeros(len(text) + 1, np.int32)
                if spans.is_valid:
                    start, stop = spans.values.flatten()
                    np.add.at(edge, start.to_numpy(), 1)
                    np.add.at(edge, stop.to_numpy(), -1)
                gone = np.cumsum(edge[:-1]) > 0
                if whole_characters and gone.any():
                    character = np.cumsum((text & 0xC0) != 0x80)
                    gone = (np.bincount(character, gone) > 0)[character]
                runs = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                out.append((len(text), int(gone.sum()), runs, text[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), *(pa.array([o[i] for o in out], k) for i, k in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                [*names, "n_bytes", "n_removed", "n_spans", "kept"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return joined.mapInArrow(run, ", ".join([*kinds, "n_bytes long, n_removed long, n_spans long, kept binary"]))


def document_repeats(spark, data_dir: str) -> DataFrame:
    """Remove repeated passages from all documents; returns what was cut and a digest of what stays."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
