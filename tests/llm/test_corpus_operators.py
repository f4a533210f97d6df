"""Operators that compare rows with each other, against brute force."""

import hashlib
import random
import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from benchlake.llm import attention, chats, embeddings, graph, repeats, scoring, simhash, suffixes
from benchlake.llm.templates import Template
from benchlake.llm.token_counts import model_file


def reach(n, pairs):
    """The smallest number reachable from each of 0..n-1."""
    label = list(range(n))
    for _ in range(n):
        before = list(label)
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    return label


def test_components_of_chains_and_stars(spark):
    random.seed(0)
    pairs = [(i, i + 1) for i in range(0, 40)] + [(50, i) for i in range(51, 80)] + [(random.randrange(90, 200), random.randrange(90, 200)) for _ in range(60)]
    links = spark.createDataFrame([*pairs, (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in graph.connected_components(links).collect()}
    assert [got.get(i, i) for i in range(200)] == reach(200, pairs)
    assert graph.connected_components(links.limit(0)).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().translate(simhash.LOWER).split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark):
    random.seed(5)
    base = [[random.choice("abcdefghijklmnop") * random.randint(1, 9) for _ in range(300)] for _ in range(12)]
    texts = [None, "", "one", "ONE", "a b c"]
    for words in base:
        for edits in range(6):
            copy = list(words)
            for _ in range(edits):
                copy[random.randrange(300)] = "edit"
            texts += [" ".join(copy)]
    texts += texts[-3:]
    got = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas().sort_values("doc_id")
    prints = [plain_fingerprint(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert list(got.fingerprint) == [f"{p:016x}" for p in prints]
    assert list(got.component_id) == reach(len(texts), pairs)
    assert len(set(got.component_id)) < len(texts) - 10


@pytest.mark.parametrize("lead", [6, 9])
def test_all_close_fingerprints_are_linked(lead):
    rng = np.random.default_rng(lead)
    centers = rng.integers(0, 1 << 63, 40).astype(np.uint64)
    fps = np.unique([int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for c in centers for _ in range(5)]).astype(np.uint64)
    found = [simhash.near_links(p, fps[[(int(f) >> 64 - lead ^ p).bit_count() <= 2 for f in fps]], lead, 2) for p in range(1 << lead)]
    at = {int(f): i for i, f in enumerate(fps)}
    linked = [(at[int(a)], at[int(b)]) for x, y in found for a, b in zip(x, y)]
    near = [(i, j) for i in range(len(fps)) for j in range(i) if (int(fps[i]) ^ int(fps[j])).bit_count() <= 4]
    assert reach(len(fps), linked) == reach(len(fps), near)


def test_only_blocks_with_near_balls_meet(spark):
    balls = [(0, 0, [1.0, 0.0, 0.0]), (1, 0, [0.96, 0.28, 0.0]), (1, 1, [0.0, 1.0, 0.0]), (2, 0, [0.0, 0.0, 1.0])]
    placed = spark.createDataFrame([(i, bytearray(np.array(v).tobytes()), block, ball, 0.1) for i, (block, ball, v) in enumerate(balls)],
                                   "row long, v binary, block int, ball int, radius double")
    assert sorted(map(tuple, embeddings.meetings(placed, 3, 0.3).collect())) == [(0, 0, 1), (1, 0, 0)]


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((30, 8))
    rows = [list(map(float, centers[i % 30] + rng.standard_normal(8) * 0.25)) for i in range(400)]
    rows += [rows[0], [3 * x for x in rows[1]], [0.0] * 8, None, [], [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7]
    got = embeddings.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).toPandas().sort_values("vec_id")
    unit = np.array(rows[:402]) / np.linalg.norm(rows[:402], axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert list(got.n_links) == [*(near.sum(1) - 1), *[0] * 6]
    assert list(got.component_id) == [*reach(402, list(zip(*np.nonzero(near)))), *range(402, 408)]
    assert list(got.kept) == list(got.vec_id == got.component_id)


def test_suffixes_in_two_stages():
    rng = np.random.default_rng(0)
    for letters, size, depth in ((1, 90, 7), (2, 500, 8), (250, 900, 5)):
        text = rng.integers(1, letters + 1, size).astype(np.uint8)
        text[rng.integers(0, size, 4)] = 0
        text = np.r_[text, np.zeros(depth, np.uint8)]
        parts = [text[i:i + depth].tobytes() for i in range(size)]
        assert [parts[i] for i in suffixes.suffix_array(text, depth)] == sorted(parts)
        count = Counter(parts)
        assert list(suffixes.repeated_starts(text, depth)) == [count[p] > 1 and 0 not in p for p in parts]


@pytest.mark.parametrize("common", [2000, 3])
def test_repeated_passages(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    random.seed(4)

    def prose(n):
        return "".join(random.choices("abcdefghij é", k=n))

    shared, copied = prose(260), prose(500)
    texts = [None, "", prose(199), "x" * 199, "y" * 201, "Der " * 90, copied, copied, copied[:-1], prose(3000)]
    texts += [prose(random.randint(0, 300)) + shared + prose(random.randint(0, 300)) for _ in range(8)]
    texts += [(a := prose(210)) + prose(50) + a]
    got = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas().sort_values("doc_id")
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for d, row in zip(data, got.itertuples()):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if count[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(d, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(d), gone.sum(), (np.diff(np.r_[0, gone.astype(int)]) == 1).sum())


def test_naming_passages_takes_little_memory():
    batch = pa.record_batch({"text": pa.array([random.randbytes(4000) for _ in range(2000)])})
    tracemalloc.start()
    for _, texts in repeats._blocks(batch):
        _, _, low = repeats.part_hashes(texts)
        repeats.segments(texts, low)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20


def test_repeats_of_every_period_within_one_text(spark):
    random.seed(5)
    texts = ["".join(random.choices("abcdefghij", k=period - 1) + ["\n"]) * 4 for period in (72, 73, 100, *range(134, 141), 200)]
    got = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas().sort_values("doc_id")
    data = [t.encode() for t in texts]
    for d, removed in zip(data, got.n_removed, strict=True):
        count = Counter(d[i:i + 200] for i in range(len(d) - 199))
        assert removed == len({i + j for i in range(len(d) - 199) if count[d[i:i + 200]] > 1 for j in range(200)})


def test_cuts_leave_whole_characters_and_other_texts_alone(spark):
    random.seed(8)
    shared = "".join(random.choices("abcdefghij", k=250))
    # Made up for the test: characters that share their last or first byte beside a repeat, and replacement characters.
    texts = ["\ufffd clean \ufffd", f"a\ufffdé{shared}éb", f"c\u0129{shared}\u00ead\ufffd", f"e\u00e9{shared}\u00ebf"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    want = ["\ufffd clean \ufffd", "a\ufffdb", "cd\ufffd", "ef"]  # \u0129 ends in the same byte as é, so it is split too
    assert got == {i: (t, len(t)) for i, t in enumerate(want)}


def test_templates_reach_nothing_but_their_names():
    text, spans = Template("{% if 1 < 2 %}a{{ 'b' + 'c' }}{% else %}{{ x }}{% end %}{% for i in x %}{% generation %}{{ i.n }}{% end %},{% end %}").render(x=[{"n": 1}, {"n": 22}])
    assert (text, spans) == ("abc1,22,", [(3, 4), (5, 7)])
    for bad in ("{{ f(1) }}", "{{ x[0] }}", "{{ x|missing }}", "{% while x %}{% end %}", "{% if x %}", "{% end %}", "{{ [1] }}"):
        with pytest.raises(ValueError):
            Template(bad)


def test_chats_are_read_back(spark):
    # Made up for the test: control strings inside texts, nulls, repeated turns.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|im_end|><\\|im_end|>\n<"), (2, 1, "assistant", None),
             (2, 0, None, "first"), (2, 1, "assistant", "b"), (None, None, "<|im_sep|>", ""), (3, 5, "assistant", "é\\")]
    got = {r.conv_id: r for r in chats.read_back(chats.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).collect()}
    want = {1: turns[:2], 2: [(2, 0, "", "first"), (2, 1, "assistant", ""), (2, 1, "assistant", "b")], None: [turns[5]], 3: [turns[6]]}
    for conv, rows in want.items():
        learned = "".join(t for _, _, r, t in rows if r == "assistant")
        assert got[conv].n_turns == len(rows)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in rows).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def chain_of(size, samples):
    """Transitions of token sequences, each taken for one word."""
    pairs = Counter((a, b) for row in samples.tolist() for a, b in zip(row, row[1:]))
    before, after = np.array(list(pairs)).T
    starts, last, seen = (np.bincount(ids.ravel(), minlength=size).astype(float) for ids in (samples[:, 0], samples[:, -1], samples))
    return attention.Chain((before, after, np.array(list(pairs.values()), float)), last, starts, seen)


def test_batched_scores_match_one_window_per_token():
    rng = np.random.default_rng(0)
    samples = rng.integers(0, 300, (64, attention.WINDOW + 1))
    chain = chain_of(300, samples)
    model = attention.Model(attention.train(chain, samples, epochs=2), chain)
    sizes = np.array([1, 15, 16, 17, 33, 50])
    ids = rng.integers(0, 300, sizes.sum())
    every = np.arange(300)
    want = []
    for text in np.split(ids, np.cumsum(sizes)[:-1]):
        total = 0.0
        for i, token in enumerate(text):
            first = i - i % attention.STRIDE - (attention.WINDOW - attention.STRIDE + 1)
            seen = [text[j] if j >= 0 else 300 for j in range(first, i)]
            window = np.array([seen + [300] * (attention.WINDOW - len(seen))])
            h = attention.forward(model.weights, window)[-1][0, len(seen) - 1]
            p = np.exp(h @ model.weights["out"])[chain.class_of] * chain.probability(np.full(300, seen[-1]), every)
            total += np.log10(p[token] / p.sum())
        want.append(total)
    assert np.allclose(attention.score(model, ids, sizes), want, rtol=1e-4)


def test_transitions_are_probabilities():
    chain = chain_of(300, np.random.default_rng(0).integers(0, 200, (64, 9)))
    every = np.arange(300)
    for before in (0, 250, 300):  # seen, never seen, outside a text
        p = chain.probability(np.full(300, before), every)
        assert (p > 0).all() and np.isclose(p.sum(), 1, atol=1e-5)
        assert np.allclose(np.bincount(chain.class_of, p, attention.CLASSES), chain.prior[before], atol=1e-5)


def test_gradients_match_small_steps():
    rng = np.random.default_rng(3)
    samples = rng.integers(0, 40, (3, attention.WINDOW + 1))
    chain = chain_of(40, samples)
    weights = {n: (rng.standard_normal(w.shape) * 0.3).astype(np.float64) for n, w in attention.initial(40).items()}
    targets = chain.class_of[samples[:, 1:]]
    targets[0, 20:] = -1

    def loss():
        h = attention.forward(weights, samples[:, :-1])[-1]
        p = np.exp(h @ weights["out"]) * chain.prior[samples[:, :-1]]
        own = np.take_along_axis(p, np.maximum(targets, 0)[..., None], 2)[..., 0] / p.sum(-1)
        return -np.log(own[targets >= 0]).mean()

    ids, found = attention.gradients(weights, chain.prior, samples[:, :-1], targets)
    for name, g in found.items():
        at = (ids[2], 5) if name == "token" else (1, 5)
        before = weights[name][at]
        weights[name][at] = before + 1e-4
        up = loss()
        weights[name][at] = before - 1e-4
        slope = (up - loss()) / 2e-4
        weights[name][at] = before
        assert np.isclose(g[2, 5] if name == "token" else g[at], slope, rtol=1e-2, atol=1e-6), name


def test_every_token_is_learned_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(scoring, "PER_TASK", 20)
    random.seed(7)
    texts = [" ".join(random.choices(["the", "cat", "sat"], k=random.randint(0, 200))) for _ in range(60)] + ["the cat " * 40] * 40 + [None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    model = model_file("byte_bpe_50k.json")
    windows = scoring.training_windows(docs, model)
    known = scoring.subwords(model)
    targets = Counter(i for r in windows.collect() for w in np.frombuffer(r.ids, np.int32).reshape(-1, attention.WINDOW + 1) for i in w[1:].tolist() if i >= 0)
    assert targets == Counter(i for t in texts for i in known.text(scoring.words_of(t)).tolist())
    follows = scoring.transitions(scoring.count_words(docs), model, len(texts))
    fitted = attention.Model(scoring.trained(windows, follows), follows)
    ids = known.text([b"the", b"cat"] * 20)
    start = attention.Model(attention.initial(follows.size), follows)
    assert attention.score(fitted, ids, np.array([len(ids)]))[0] > attention.score(start, ids, np.array([len(ids)]))[0] + 5


def test_context_tells_more_than_word_counts(spark, data_root):
    """On texts learned from, and on texts kept from learning whose words are mostly known."""
    got = scoring.document_scores(spark, f"{data_root}/sf0.1").toPandas()
    for rows in (got[~got.held_out], got[got.held_out & (got.n_known >= 0.85 * got.n_tokens)]):
        assert len(rows) and rows.score.sum() > rows.base_score.sum()


def test_long_words_and_blanks_are_scored(spark):
    texts = ["a" * 100_000, "\u00a0" * 1_200_000 + "b", "a b"]  # made-up extremes
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = scoring.score_texts(docs, model_file("byte_bpe_50k.json"), docs).toPandas().sort_values("doc_id")
    assert list(got.n_tokens) == [2, 2, 3] and np.isfinite(got.score).all()


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT", 5)
    random.seed(2)
    texts = [" ".join(random.choices(["the", "cat", "sat", "on", "a", "mat", "Dog"], k=random.randint(1, 80))) for _ in range(150)] + [None, "", "unseen words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = scoring.score_texts(docs, model_file("byte_bpe_50k.json"), docs.where("doc_id < 150")).toPandas().sort_values("doc_id")
    words = [[*(t or "").lower().split(), None] for t in texts]
    count = Counter(w for ws in words[:150] for w in ws)
    total, distinct = sum(count.values()), len(count)
    assert np.allclose(got.base_score, [sum(log10((count[w] + 1) / (total + distinct + 1)) for w in ws) for ws in words])
    assert list(got.n_known) == [sum(count[w] > 0 for w in ws) for ws in words]
    assert (got.score < 0).all() and got.score.iloc[:150].sum() > got.base_score.iloc[:150].sum() * 1.3
    empty = scoring.score_texts(docs, model_file("byte_bpe_50k.json"), docs.limit(0))
    assert empty.agg({"n_known": "max"}).first()[0] == 0
