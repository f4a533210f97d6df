"""Filter interactions against a plain run of every order."""

import random
from itertools import permutations

from benchlake.llm import filter_audit


def plain_audit(docs, labels):
    """Every order, one filter after the other, document by document."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    rows = []
    for doc_id, text, source in docs:
        text = text or ""
        words = text.split()
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": doc_id is not None and first[text] < doc_id}
        own = [row for row in labels if row[0] == doc_id and doc_id is not None]
        rows.append((source or "", fails, any(q == 1 for _, q, _ in own), any(t == 1 for _, _, t in own)))
    found = {}
    for part in {r[0] for r in rows}:
        orders = list(map("".join, permutations("ABCDE")))
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = [r for r in rows if r[0] == part]
            for i, f in enumerate(order):
                gone, left = [r for r in left if r[1][f]], [r for r in left if not r[1][f]]
                failing = [r for r in rows if r[0] == part and r[1][f]]
                removed_by[f] += len(gone)
                found[part, order, i + 1] = [len(left), len(gone), len(failing) - len(gone), sum(sum(r[1].values()) == 1 for r in failing),
                                             sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return found


def test_every_order_matches_a_plain_run(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE", 4)
    random.seed(1)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "SHOUT", "a # b"] + [
        " ".join(random.choices(words[:random.choice((5, 400))], k=random.choice((150, 250)))) + random.choice(("", " |", " ABCDEFGHIJ" * 30)) for _ in range(20)]
    docs = [(random.randrange(60), random.choice(texts), random.choice(("web", "web", None, "", "books"))) for _ in range(120)]
    docs += [(None, texts[7], "web"), (None, texts[7], "web"), docs[0], docs[0]]
    labels = [(i, random.choice((0, 1, None)), random.choice((0, 1))) for i in range(50)] + [(3, 1, 1), (3, 0, 0), (None, 1, 1)]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, source string, marks string")
    got = filter_audit.audit(frame.repartition(3), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r[:3]): list(r[3:]) for r in got.collect()} == plain_audit(docs, labels)
    assert filter_audit.audit(frame.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()


def test_difference_of_sorted_lists():
    random.seed(2)
    for _ in range(300):
        ids, *others = (sorted(random.sample(range(80), random.choice((0, 1, 10, 70)))) for _ in range(random.randint(1, 5)))
        assert filter_audit.difference(ids, others) == sorted(set(ids).difference(*others))
