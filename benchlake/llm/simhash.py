"""Near-duplicate documents by SimHash fingerprints, found by meeting in the middle.

Two 64-bit fingerprints that differ in at most ``2 r`` bits have a value within
``r`` bits of both.  So every distinct fingerprint stands for all values within
``r`` bits of it (2,081 for r = 2), and fingerprints that share a value are
linked; any two that share one differ in at most ``2 r`` bits, so a value's
fingerprints form a chain and no group is expanded into all its pairs.

Shuffling every value would multiply the input.  The values are dealt out by
their leading bits instead: a fingerprint travels once to each prefix that one
of its values has, and the task of that prefix forms the values it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm.graph import connected_components, spanning_links
from benchlake.llm.storage import read, stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHIFTS = np.arange(8, dtype=np.uint64)
#: Values that one task forms and sorts at a time.
SLICE = 1 << 22


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles (XXH64, seed 42); 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, parts, repeat(42))), ">u8").astype(np.uint64)
    # Byte j of lane k counts bit 8 j + k; 255 rows fit a byte.
    lanes = (hashes[:, None] >> SHIFTS) & np.uint64(0x0101010101010101)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    ones = sums.view(np.uint8).reshape(-1, 8, 8).sum(0, dtype=np.int64).T.ravel()
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, text) to (doc_id, fp); fp holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "fp"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, fp long")


def flips(bits: range, most: int) -> np.ndarray:
    """Every mask with at most ``most`` of the given bits set."""
    return np.array([sum(1 << b for b in c) for n in range(most + 1) for c in combinations(bits, n)], np.uint64)


def near_links(prefix: int, fps: np.ndarray, lead: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among ``fps`` through shared values whose ``lead`` leading bits are ``prefix``."""
    low = 64 - lead
    own = fps & np.uint64((1 << low) - 1)
    spent = np.bitwise_count((fps >> np.uint64(low)) ^ np.uint64(prefix))
    masks = [flips(range(low), r) for r in range(radius + 1)]
    total = sum(int((spent == s).sum()) * len(masks[radius - s]) for s in range(radius + 1))
    slices = max(1, ceil(total / SLICE))
    left, right = [], []
    for part in range(slices):
        values, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for s in range(radius + 1):
            who, mask = np.flatnonzero(spent == s), masks[radius - s]
            step = max(1, SLICE // len(mask))
            for i in range(0, len(who), step):
                value = (own[who[i:i + step], None] ^ mask).ravel()
                owner = np.repeat(who[i:i + step], len(mask))
                if slices > 1:
                    mine = (value * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(slices) == part
                    value, owner = value[mine], owner[mine]
                values.append(value)
                owners.append(owner)
        value, owner = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(value)
        value, owner = value[order], owner[order]
        same = value[1:] == value[:-1]
        pairs = np.unique(owner[:-1][same] * len(fps) + owner[1:][same])
        left.append(pairs // len(fps))
        right.append(pairs % len(fps))
    a, b = fps[np.concatenate(left)], fps[np.concatenate(right)]
    near = np.bitwise_count(a ^ b) <= 2 * radius
    return a[near], b[near]


def near_fingerprints(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``fp`` at most ``max_bits`` apart (an even number)."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides of a pair cover half of it")
    radius = max_bits // 2
    lead = min(24, max(6, ceil(log2(distinct.count() / 1000 + 1))))
    masks = F.array(*[F.lit(int(m)) for m in flips(range(lead), radius)])
    top = F.shiftrightunsigned("fp", 64 - lead)
    dealt = distinct.select("fp", F.explode(F.transform(masks, lambda m: top.bitwiseXOR(m))).alias("prefix"))

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        fps = table["fp"].to_numpy().view(np.uint64)
        a, b = near_links(key[0].as_py(), fps, lead, radius)
        a, b = spanning_links(a.view(np.int64), b.view(np.int64))
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("prefix").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints chain together at ``max_bits`` or fewer differing bits.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of the group.  Null, empty and blank texts
    have fingerprint zero and form a group like any other; repeated rows are
    returned as often as they come; a null doc_id stays null and is never a
    group's smallest unless the group has no other.  Other columns are ignored.
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = connected_components(near_fingerprints(distinct, max_bits))
    classes = stored(distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                     .select("fp", "first", F.coalesce("root", "fp").alias("root")), "fingerprint_classes")
    smallest = stored(classes.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    named = stored(classes.join(smallest, "root").select("fp", "component_id"), "fingerprint_components")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Group all documents at four or fewer differing fingerprint bits."""
    return near_duplicates(read(spark, data_dir, "documents"))
