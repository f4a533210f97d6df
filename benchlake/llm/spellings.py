"""Spelling variants: words that differ from a far more frequent word by one letter.

Words are arranged in a trie by how often they hold each group of letters.  One
edit adds a letter to one group, takes one from another, or both, so a search
goes down the trie with a surplus and a deficit of one to spend; the words at
the leaves it reaches are then compared letter by letter.  The trie's top
levels say which task holds a word and which tasks search for it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.llm.storage import read, stored

#: All letters up to U+00FF, so that a word is one byte a letter.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Shortest word and fewest occurrences that count.
LETTERS, OCCURRENCES = 5, 3
#: Frequent letters that are a group of their own, and groups for the others.
ALONE, SHARED = 12, 6
GROUPS = ALONE + SHARED
#: Words that a task holds on average, at most.
PER_TASK = 5000
#: Words of a subtree that are compared without going further down, and letters compared at once.
FEW, WIDE = 24, 32
#: Pairs compared at a time, and different words that a worker counts before it starts afresh.
PAIRS, REMEMBERED = 1 << 16, 400_000


def count_words(docs: DataFrame, every: int = 97) -> DataFrame:
    """(doc_id, text) to (word, n) over all whole texts, A-Z in lower case.

    One in ``every`` pairs of document and word loses a letter, chosen by a hash
    of both, so that the counts hold known misspellings; 0 changes none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                own = Counter(WORD.findall((text.as_py() or "").encode().lower().decode()))
                seed = crc32(f"{doc_id.as_py() or ''}:".encode())
                for word, n in own.items():
                    if every and (h := crc32(word.encode(), seed)) % every == 0:
                        h %= len(word)
                        word = word[:h] + word[h + 1:]
                    held[word] += n
                if len(held) > REMEMBERED:
                    yield flush()
        yield flush()

    return (docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def letters(words: list[str], width: int) -> np.ndarray:
    """The first ``width`` letters of each word, one byte each; 0 behind its end."""
    return np.frombuffer(b"".join(w.encode("latin-1")[:width].ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)


def group_letters(words: DataFrame) -> np.ndarray:
    """Letter -> group: frequent ones alone and first, so that the trie branches early; the rest in even shares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer("".join(batch["word"].to_pylist()).encode("latin-1"), np.uint8), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256)), pa.array(total)], ["letter", "n"])

    found = words.select("word").mapInArrow(run, "letter long, n long").groupBy("letter").agg(F.sum("n").alias("n")).collect()  # 256 rows
    group, load = np.zeros(256, np.int64), [0] * SHARED
    for place, row in enumerate(sorted(found, key=lambda r: (-r.n, r.letter))):
        lightest = load.index(min(load))
        group[row.letter] = place if place < ALONE else ALONE + lightest
        load[lightest] += row.n if place >= ALONE else 0
    return group


def vectors(words: list[str], group: np.ndarray) -> np.ndarray:
    """How many letters of each group each word has."""
    sizes = np.array([len(w) for w in words], np.int64)
    flat = group[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    return np.bincount(np.repeat(np.arange(len(words)), sizes) * GROUPS + flat, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def one_edit(short: np.ndarray, long: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or, where ``longer``, by one that only ``long`` has."""
    same = short == long
    first = np.where(same.all(1), short.shape[1], same.argmin(1))
    moved = short[:, :-1] == long[:, 1:]
    last = np.where(moved.all(1), -1, moved.shape[1] - 1 - moved[:, ::-1].argmin(1))
    return np.where(longer, last < first, (~same).sum(1) == 1)


def near_pairs(words: list[str], asks: np.ndarray, held: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) one edit apart, i among ``asks`` and j among ``held``.

    Of the first group in which their counts differ, j has more; words that hold
    the same counts are paired with i < j.  So each pair comes up from one side.
    """
    counts, sizes = vectors(words, group), np.array([len(w) for w in words])
    text = letters(words, WIDE)
    first_wins = 1 << np.arange(GROUPS - 1, -1, -1)
    held = held[np.lexsort(counts[held].T[::-1])]
    own = counts[held]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def verify() -> None:
        i, j = (np.concatenate(x) for x in zip(*waiting, strict=True))
        waiting.clear()
        longer = sizes[j] > sizes[i]
        near = one_edit(text[i], text[j], longer)
        for at in np.flatnonzero(np.maximum(sizes[i], sizes[j]) > WIDE):  # long words are rare
            a, b = words[i[at]], words[j[at]]
            p = next((p for p, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
            near[at] = a != b and a[p + (not longer[at]):] == b[p + 1:]
        found.append((i[near], j[near]))

    # Each entry: a subtree of held words, and who still searches it with a surplus and a deficit left.
    stack = [(0, 0, len(held), asks, np.ones(len(asks), bool), np.ones(len(asks), bool))] if len(held) else []
    pending = 0
    while stack:
        level, low, high, who, surplus, deficit = stack.pop()
        if high - low <= FEW or level == GROUPS:
            step = max(1, PAIRS // (high - low))
            for at in range(0, len(who), step):
                some, fresh = who[at:at + step], surplus[at:at + step, None]
                more = own[None, low:high, level:] - counts[some, None, level:]
                first = more @ first_wins[level:]
                # With nothing spent yet, a surplus must come first.
                i, j = np.nonzero((np.maximum(more, 0).sum(2) <= fresh) & (np.maximum(-more, 0).sum(2) <= deficit[at:at + step, None])
                                  & (~fresh | (first > 0) | (first == 0) & (some[:, None] < held[low:high])))
                waiting.append((some[i], held[low + j]))
                pending += len(i)
                if pending > PAIRS:
                    verify()
                    pending = 0
            continue
        column = own[low:high, level]
        starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]])
        wanted = counts[who, level]
        for start, stop in zip(starts, np.r_[starts[1:], len(column)], strict=True):
            more = column[start] - wanted
            go = np.flatnonzero((more == 0) | (more == 1) & surplus | (more == -1) & deficit & ~surplus)
            if len(go):
                stack.append((level + 1, low + start, low + stop, who[go], surplus[go] & (more[go] != 1), deficit[go] & (more[go] != -1)))
    if waiting:
        verify()
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *(i for i, _ in found)]), np.concatenate([none, *(j for _, j in found)])


def near_words(counted: DataFrame) -> DataFrame:
    """(word, n) to (word, n_near, form_n, form): its near words, and the most frequent of them.

    Words without a near word are left out; equal counts are settled by the
    smallest word in code-point order.
    """
    group = group_letters(counted)
    top = min(GROUPS, max(3, ceil(log(counted.count() / PER_TASK + 1, 2))))
    mix = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(top)], np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word to its own task, and to those that may hold near words with more letters of an earlier group."""
        for whole in batches:
            for start in range(0, len(whole), 4096):
                batch = whole.slice(start, 4096)
                counts = vectors(batch["word"].to_pylist(), group)[:, :top].astype(np.uint64)
                key = (counts * mix).sum(1)
                rows, keys = [np.arange(len(batch))], [key]
                for i in range(top):
                    rows.append(np.arange(len(batch)))
                    keys.append(key + mix[i])
                    for j in range(i + 1, top):
                        has = np.flatnonzero(counts[:, j])
                        rows.append(has)
                        keys.append((key + mix[i] - mix[j])[has])
                row = np.concatenate(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), *(c.take(pa.array(row)) for c in (batch["word"], batch["n"])),
                     pa.array(np.arange(len(row)) < len(batch))], ["part", "word", "n", "held"])

    def link(table: pa.Table) -> pa.Table:
        words, n, held = table["word"].to_pylist(), table["n"].to_numpy(), table["held"].to_numpy(zero_copy_only=False)
        i, j = near_pairs(words, np.arange(len(words)), np.flatnonzero(held), group)
        i, j = np.r_[i, j], np.r_[j, i]
        near, rank = np.bincount(i, minlength=len(words)), np.empty(len(words), np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        order = np.lexsort((rank[j], -n[j], i))
        first = order[np.flatnonzero(np.r_[True, np.diff(i[order]) > 0])] if len(i) else order
        return pa.table({"word": pa.array([words[a] for a in i[first]], pa.string()), "n_near": near[i[first]],
                         "form_n": n[j[first]], "form": pa.array([words[b] for b in j[first]], pa.string())})

    parts = counted.mapInArrow(deal, "part long, word string, n long, held boolean")
    found = parts.groupBy("part").applyInArrow(link, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, form) to (word, root), following forms to the last; every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        roots = stored(roots.join(above, "root", "left").select(
            "word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def group_spellings(docs: DataFrame, every: int = 97, ratio: int = 2) -> DataFrame:
    """Group the words of all whole texts by spelling.

    Words are runs of letters (A-Z, U+00C0 to U+00FF), A-Z in lower case, of at
    least LETTERS letters and OCCURRENCES occurrences; see `count_words` for
    ``every``.  Returns one row per word: n; n_near, how many words differ from it
    by one letter added, removed or replaced; form, its most frequent near word if
    that is at least ``ratio`` times as frequent, and form_n; and root, the last
    word that forms lead to.  Null texts have no words, a null doc_id counts as an
    empty one, repeated rows count each time, and other columns are ignored.
    """
    counted = stored(count_words(docs, every).where((F.col("n") >= OCCURRENCES) & (F.length("word") >= LETTERS)), "word_counts")
    found = stored(counted.join(near_words(counted), "word", "left"), "near_words")
    variant = F.col("form_n") >= ratio * F.col("n")
    roots = last_forms(found.where(variant))
    return found.join(roots, "word", "left").select(
        "word", F.when(variant, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(variant, F.col("form_n")).alias("form_n"))


def document_spellings(spark, data_dir: str) -> DataFrame:
    """Group the words of all documents by spelling."""
    return group_spellings(read(spark, data_dir, "documents"))
