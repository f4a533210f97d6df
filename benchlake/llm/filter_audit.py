"""What each document filter removes, in every order the filters may run in.

Filters overlap: what one removes depends on those before it.  Each filter keeps
a sorted list of the documents that fail it, per part of the corpus and range of
row numbers.  Merging these lists gives what a filter removes after any others;
the sizes of all ranges are then added up, so no list outgrows its range.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from heapq import heapify, heappop, heapreplace
from itertools import combinations, permutations
from math import factorial
from string import ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm.storage import read, stored

#: Row numbers that one range spans.
RANGE = 1 << 15
#: Short, repetitive, shouting, symbol-laden, and copied texts.
FILTERS = "ABCDE"
SYMBOLS = frozenset("#$%&*|")


def gallop(ids: Sequence[int], at: int, target: int) -> int:
    """The first place from ``at`` on whose id is at least ``target``: doubling steps, then bisection."""
    step = 1
    while at + step < len(ids) and ids[at + step] < target:
        at += step
        step *= 2
    return bisect_left(ids, target, at, min(at + step, len(ids)))


def difference(ids: list[int], others: Sequence[list[int]]) -> list[int]:
    """The ids that are in none of ``others``; all lists ascend without repeats.

    The smallest id that the others have left tells how far ``ids`` can be copied
    in one go; whichever list lies behind then gallops to the other's next id.
    """
    found, at = [], 0
    heads = [(other[0], 0, k) for k, other in enumerate(others) if other]
    heapify(heads)
    while heads and at < len(ids):
        head, place, k = heads[0]
        stop = gallop(ids, at, head)
        found += ids[at:stop]
        at = stop + (stop < len(ids) and ids[stop] == head)
        if at < len(ids):
            place = gallop(others[k], place, ids[at])
            if place < len(others[k]):
                heapreplace(heads, (others[k][place], place, k))
            else:
                heappop(heads)
    return found + ids[at:]


def range_sizes(n: int, lists: Sequence[list[int]], lost: Sequence[list[int]]) -> list[list[int]]:
    """Sizes within one range of ``n`` documents, for each filter after each set of others.

    A row has the filter, the earlier ones as bits, and counts: kept, removed,
    redundant, unique_fails, each list of ``lost`` among the removed, and removed
    summed over all orders of the filters.
    """
    out, removed_by = [], {0: 0}
    everyone = range(len(lists))
    for size in everyone:
        for earlier in combinations(everyone, size):
            before = sum(1 << f for f in earlier)
            for f in set(everyone) - set(earlier):
                removed = difference(lists[f], [lists[e] for e in earlier])
                removed_by[before | 1 << f] = removed_by[before] + len(removed)
                marked = [len(removed) - len(difference(removed, [m])) if m else 0 for m in lost]
                out.append([f, before, n - removed_by[before | 1 << f], len(removed), len(lists[f]) - len(removed), 0, *marked, 0])
    alone = {row[0]: row[3] for row in out if row[1] == (1 << len(lists)) - 1 - (1 << row[0])}
    orders = [0] * len(lists)
    for f, before, _, removed, *_ in out:
        orders[f] += removed * factorial(before.bit_count()) * factorial(len(lists) - 1 - before.bit_count())
    for row in out:
        row[5], row[-1] = alone[row[0]], orders[row[0]]
    return out


def interactions(marked: DataFrame, filters: str, lost: Sequence[str] = ()) -> DataFrame:
    """(row, part, marks) to the effect of every step of every order of ``filters``.

    ``row`` is a number that no other row has.  Bit i of ``marks`` says that the
    document fails filter i; the bits after them belong to ``lost``, kinds of
    documents whose removal is counted.  A filter is one letter.

    Returns one row per part, filter_order and step (from 1): documents kept
    after the step and removed by it; redundant ones, which fail the step's filter
    but were removed before; unique_fails, which fail no other filter; one column
    for each of ``lost``; and shapley, what the filter removes summed over all
    orders.  A null part is the empty one; no rows give no parts.
    """
    counts = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    names = ["filter", "earlier", *counts]

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["row"].to_pylist(), table["marks"].to_pylist(), strict=True))
        lists = [[row for row, marks in rows if marks >> i & 1] for i in range(len(filters) + len(lost))]
        sizes = range_sizes(len(rows), lists[:len(filters)], lists[len(filters):])
        return pa.table({"part": [key[0].as_py()] * len(sizes)} | dict(zip(names, map(list, zip(*sizes)), strict=True)))

    sizes = (marked.select("row", F.coalesce("part", F.lit("")).alias("part"), "marks", (F.col("row") / RANGE).cast("long").alias("range"))
             .groupBy("part", "range").applyInArrow(merge, ", ".join(["part string", *(f"{n} long" for n in names)]))
             .groupBy("part", "filter", "earlier").agg(*[F.sum(c).alias(c) for c in counts]))
    steps = [("".join(order), i + 1, filters.index(f), sum(1 << filters.index(e) for e in order[:i]))
             for order in permutations(filters) for i, f in enumerate(order)]
    steps = marked.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, earlier long")
    return sizes.join(F.broadcast(steps), ["filter", "earlier"]).select("part", "filter_order", "step", *counts)


def failures(docs: DataFrame) -> DataFrame:
    """(doc_id, text, source) to (row, doc_id, part, marks): which of FILTERS each whole text fails.

    A: under 200 words.  B: fewer different words than half of all.  C: over two
    per cent capitals (A-Z).  D: holds one of ``#$%&*|``.  E: a smaller doc_id has
    the same text, anywhere in the table.  A null text is empty and has no words;
    rows with one doc_id are no copies of each other; a null doc_id is never a
    copy.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, digests = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                content = text.encode()
                words = content.split()
                capitals = len(content) - len(content.translate(None, ascii_uppercase.encode()))
                marks.append((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
                             | (100 * capitals > 2 * len(text)) << 2 | any(s in text for s in SYMBOLS) << 3)
                digests.append(blake2b(content, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(marks, pa.int32()), pa.array(digests, pa.binary())],
                                             ["doc_id", "part", "marks", "digest"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"))
    rows = stored(slim.mapInArrow(run, "doc_id long, part string, marks int, digest binary")
                  .withColumn("row", F.monotonically_increasing_id()), "failures")
    # Joined on ids as well, so that a text with many copies is no hot key.
    first = stored(rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "first_copies").withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["digest", "doc_id"], "left").select(
        "row", "doc_id", "part", F.col("marks").bitwiseOR(F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("marks"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Interactions of FILTERS per source, with the good and the toxic documents they cost.

    ``labels`` has doc_id, quality and toxic (1: good, toxic); where a doc_id has
    several rows, one that says so is enough.
    """
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.max(F.coalesce((F.col(c) == 1).cast("int"), F.lit(0)) * (1 << len(FILTERS) + i)).alias(c) for i, c in enumerate(("quality", "toxic"))])
    marks = F.col("marks") + F.coalesce("quality", F.lit(0)) + F.coalesce("toxic", F.lit(0))
    marked = failures(docs).join(known, "doc_id", "left").select("row", "part", marks.alias("marks"))
    return interactions(marked, FILTERS, ("good_lost", "toxic_lost"))


def audit_document_filters(spark, data_dir: str) -> DataFrame:
    """Audit the five filters over all documents."""
    return audit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
