"""Packing token sequences into as few fixed-length training rows as possible.

Pieces are dealt into partitions, each packed by best-fit decreasing.  A lower
bound from dual feasible functions certifies partitions whose number of rows
cannot be beaten.  What the other rows leave open is exchanged: pieces of
partitions above their bound, and of every partition's emptiest row, are dealt
anew and packed again, as long as that saves rows.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from benchlake.llm.storage import read, stored
from benchlake.llm.token_counts import model_file

#: How byte-level BPE splits a text before it merges.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Blanks in a row that the faster library is not given: it runs out of stack somewhere above 500,000.
BLANKS = re.compile(r"\s{100000}")
#: Pieces that a partition packs, on average.
PARTITION = 4096
ROUNDS = 4


def byte_letters() -> dict[str, int]:
    """The letters that byte-level BPE files write for bytes: printable ones as they are, others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Token ids of a byte-level BPE file, as little-endian 32-bit integers.

    The file's merges run in the faster of two libraries; texts that hold a
    special token's string or very long runs of blanks go through the file's own.
    """

    def __init__(self, content: bytes):
        self.library = Tokenizer.from_str(content.decode())
        self.size = self.library.get_vocab_size()
        special = {t.content for t in self.library.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        letters, model = byte_letters(), json.loads(content)["model"]
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids must rise in the order of the merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self.merges = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """A whole text as the file's library encodes it, without added special tokens."""
        if self.special.search(text) or len(text) >= 100_000 and BLANKS.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.merges.encode_ordinary(text), "<u4").tobytes()


@lru_cache(2)
def tokenizer(content: bytes) -> ByteTokenizer:
    return ByteTokenizer(content)


def cut(size: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; all are full but the first."""
    first = size % capacity or min(size, capacity)
    return [(0, first), *((at, capacity) for at in range(first, size, capacity))]


def token_pieces(docs: DataFrame, model: bytes, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for each text and its end token."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(model)
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                rows = []
                for i, text in enumerate(batch["text"]):
                    ids = encoder.encode(text.as_py()) + end
                    rows += [(i, n, start, size, zlib.crc32(ids[4 * start:4 * (start + size)]))
                             for n, (start, size) in enumerate(cut(len(ids) // 4, capacity))]
                row, piece, start, size, crc = (pa.array(c, pa.int64()) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(row), piece.cast(pa.int32()), start, size, crc],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    slim = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: (row, offset) of each size."""
    rows, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_: list[list[int]] = [[] for _ in range(capacity + 1)]  # rows by the room they have left
    rooms, count = 0, 0  # rooms: bit r is set while a row with room r is open
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            row = open_[room].pop()
            if not open_[room]:
                rooms ^= 1 << room
        else:
            room, row, count = capacity, count, count + 1
        rows[i], offsets[i] = row, capacity - room
        if room > size:
            open_[room - size].append(row)
            rooms |= 1 << room - size
    return rows, offsets


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Rows that any packing needs, the best bound of two families of dual feasible functions."""
    if not len(sizes):
        return 0
    size, n = np.unique(sizes, return_counts=True)
    best = -(-int(size @ n) // capacity)
    for a in range(1, capacity // 2 + 1):  # small sizes count nothing, large ones a whole row
        f = np.where(size > capacity - a, capacity, np.where(size < a, 0, size))
        best = max(best, -(-int(f @ n) // capacity))
    for k in range(1, 20):  # sizes rounded down to k-ths, unless (k + 1) of them fill a row exactly
        exact = (k + 1) * size % capacity == 0
        f = np.where(exact, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int(f @ n) // (k * capacity)))
    return best


PACKED = "id long, length long, bin long, offset long, open boolean"


def pack_partition(key: int, ids: np.ndarray, sizes: np.ndarray, capacity: int) -> pa.Table:
    rows, offsets = best_fit(sizes, capacity)
    filled = np.bincount(rows, sizes).astype(np.int64)
    gap = len(filled) > lower_bound(sizes, capacity)
    loose = filled < capacity if gap else filled == filled.min()
    return pa.table({"id": ids, "length": sizes, "bin": (key << 32) + rows, "offset": offsets, "open": loose[rows]})


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """(id long, length long), 1 <= length <= capacity, to PACKED: a row (bin) and a place for each id."""
    def once(df: DataFrame, turn: int) -> DataFrame:
        groups = max(1, round(df.count() / PARTITION))
        dealt = df.select("id", "length", F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(groups)).alias("part"))

        def run(key: tuple[pa.Scalar, ...], t: pa.Table) -> pa.Table:
            t = t.sort_by("id")  # a repeated task packs alike
            return pack_partition(turn << 24 | key[0].as_py(), t["id"].to_numpy(), t["length"].to_numpy(), capacity)

        return stored(dealt.groupBy("part").applyInArrow(run, PACKED), "packed")

    def rows(df: DataFrame) -> int:
        return df.select("bin").distinct().count()

    done, now = None, once(pieces, 0)
    for turn in range(1, ROUNDS):
        loose = now.where("open")
        before = rows(loose)
        again = once(loose, turn)
        if before <= 1 or rows(again) >= before:
            break
        settled = now.where("not open")
        done = settled if done is None else done.union(settled)
        now = again
    return now if done is None else done.union(now)


def pack_documents(docs: DataFrame, model: bytes, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and pack them into rows of ``capacity`` tokens.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset.  Only documents longer than a row are cut; all their pieces but the
    first are full.  A null or empty text is its end token alone.  Repeated rows
    and null ids are packed like any other; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, model, end_id, capacity).withColumn("id", F.monotonically_increasing_id()), "pieces")
    full = pieces.where(F.col("length") == capacity).select(
        *pieces.columns, (-1 - F.col("id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    placed = pack(pieces.where(F.col("length") < capacity).select("id", "length"), capacity)
    short = pieces.join(placed.select("id", F.col("bin").alias("sequence_id"), "offset"), "id")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return full.select(columns).union(short.select(columns))


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Pack all documents into rows of 1,024 byte-level BPE tokens."""
    return pack_documents(read(spark, data_dir, "documents"), model_file("byte_bpe_50k.json"))
