"""Spelling variants against a plain comparison of all words."""

import random
import re
from collections import Counter
from itertools import pairwise
from zlib import crc32

from benchlake.llm import spellings


def edits_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(docs, every):
    counts = Counter()
    for doc_id, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in word)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % every == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if edits_apart(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}
    rows = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows[w] = (form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w)))
    return rows


def test_words_are_grouped_as_by_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(spellings, "PER_TASK", 20)
    monkeypatch.setattr(spellings, "FEW", 3)
    random.seed(7)
    stems = ["".join(random.choices("abcdeé", k=random.randint(4, 7))) for _ in range(60)] + ["Straße", "ÀÉÎÕÜ", "x" * 40, "xy" * 30, "aaaaa", "aaaaaa"]
    chain = ["spelling" + "abcdefgh"[:i] for i in range(8)]
    words = [w for w in stems for _ in range(random.randint(3, 30))] + [w for i, w in enumerate(chain) for _ in range(3 * 2 ** i)]
    for word in random.choices(stems, k=900):
        at = random.randrange(len(word))
        words.append(word[:at] + random.choice(("", "z", "é", "D")) + word[at + random.randint(0, 1):])
    random.shuffle(words)
    cuts = sorted(random.sample(range(len(words)), 50))
    docs = [(i, random.choice(" \n.1中").join(words[a:b])) for i, (a, b) in enumerate(pairwise([0, *cuts, len(words)]))]
    docs += [(None, "spelling Spelling"), (3, None), (3, ""), docs[5], docs[5]]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n long").repartition(3)
    got = spellings.group_spellings(frame, every=7)
    want = plain_groups(docs, 7)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got.collect()} == want
    assert want["spelling"][1] != want["spelling"][0]
    assert spellings.group_spellings(frame.limit(0)).isEmpty()
