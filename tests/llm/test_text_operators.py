"""Operators on single texts against their libraries and plain restatements."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from benchlake.llm import language, packing, piece_encoding, quality, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
#: Made up for the tests: nulls, blanks, control strings, rare characters, long runs, repeated rows.
ODD = [None, "", " ", "\n\n", "a", "  two  spaces ", "<s> </s> <unk> <|endoftext|>", "▁a▁▁b", "é😀中\x00\t|", "ha" * 3000, " " * 500,
       "word " * 2000, "one two three four five six", "one two three four five six"]


@pytest.fixture(scope="module")
def texts():
    random.seed(3)
    letters = "aabeth'sll   \n\tq.,0 1é中"
    return ODD + ["".join(random.choices(letters, k=random.randint(0, 60))) for _ in range(300)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i if i != 4 else None, t, None, "s", "clash") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_token_counts_match_the_library(docs, texts, pieces):
    got = rows(token_counts.count_tokens(docs, token_counts.model_file("piece_bpe_32k.model"), limit=1000))
    want = [(i if i != 4 else None, len((t or "").encode()), n := len(pieces.encode(t or "")), n > 1000) for i, t in enumerate(texts)]
    assert got == sorted(want, key=repr)


def test_encodings_match_the_library(docs, texts, pieces):
    model = token_counts.model_file("piece_bpe_32k.model")
    got = rows(piece_encoding.digest_encodings(docs, model))
    want = []
    for i, t in enumerate(texts):
        ids = pieces.encode(t or "")
        want.append((i if i != 4 else None, len(ids), sha(",".join(map(str, ids))), sha(pieces.decode(ids) if ids else "")))
    assert got == sorted(want, key=repr)
    plain = piece_encoding.encode_texts(docs.where("doc_id = 12"), model).first()
    assert plain.ids == pieces.encode(ODD[12]) and plain.decoded == ODD[12]


def test_packing_keeps_every_token_and_reaches_the_bound(docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    packed = packing.pack_documents(docs, token_counts.model_file("byte_bpe_50k.json")).toPandas()
    per_doc = packed.groupby("doc_id").length.sum()
    assert all(per_doc[i] == n for i, n in sizes.items() if i != 4)
    assert (packed.length[packed.piece > 0] == 1024).all()
    for _, row in packed.sort_values("offset").groupby("sequence_id"):
        assert list(row.offset) == list(row.length.cumsum() - row.length) and row.length.sum() <= 1024
    assert packed.sequence_id.nunique() == packing.lower_bound(packed.length.to_numpy(), 1024)


def test_packing_survives_a_long_run_of_blanks(spark):
    text = "a" + " " * 2_000_000 + "word"
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
    got = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), token_counts.model_file("byte_bpe_50k.json"))
    assert {(r.start, r.length, r.ids_crc32) for r in got.collect()} == {
        (a, n, zlib.crc32(ids[a:a + n].tobytes())) for a, n in packing.cut(len(ids), 1024)}


def test_lower_bound_never_exceeds_a_packing():
    random_ = np.random.default_rng(0)
    for _ in range(50):
        sizes = random_.integers(1, 101, random_.integers(0, 60))
        used = len(set(packing.best_fit(sizes, 100)[0].tolist()))
        assert packing.lower_bound(sizes, 100) <= used
    assert packing.lower_bound(np.full(6, 34), 100) == 3


def brute_measures(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    triples = Counter(zip(words, words[1:], words[2:]))
    again = {j for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in quality.SYMBOLS),
            len(lines) - len(set(lines)), len(again))


def test_quality_measures_and_verdicts(docs, texts):
    got = quality.assess(docs).toPandas().set_index("doc_id")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for i, t in enumerate(texts):
        if i != 4:
            want = brute_measures(t)
            assert tuple(got.loc[i, columns]) == want
            assert got.base_failed[i] == (want[0] < 50 or 2 * want[4] > want[0])
    assert not got.kept[got.base_failed].any()
    assert quality.assess(docs.limit(0)).count() == 0


def test_quality_limits_follow_the_group(spark):
    random.seed(1)
    plain = [" ".join("".join(random.choices("abcdefgh", k=random.randint(3, 6))) for _ in range(80)) for _ in range(60)]
    noisy = [t.replace(" ", "## ") for t in plain]
    data = [(i, t, "xx", "clean", "") for i, t in enumerate([*plain, noisy[0]])]
    data += [(100 + i, t, "xx", "code", "") for i, t in enumerate(n.replace("#", "##") if i % 2 else n for i, n in enumerate(noisy))]
    got = {r.doc_id: r.kept for r in quality.assess(spark.createDataFrame(data, SCHEMA)).collect()}
    assert all(got[i] for i in range(60)) and not got[60]
    assert all(got[100 + i] for i in range(60))  # what is noise elsewhere is usual here


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.identify(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.98
    assert found.score.between(0, 1).all()


def test_languages_of_few_copied_texts_are_learned(spark):
    random.seed(6)
    made = [(f"l{n}", " ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(20))) for n in range(12)]
    many = [("many", f"{a} {b}") for a in "abcdefghij" for b in "klmnopqrst"]
    docs = spark.createDataFrame([(0, t, lang, "", "") for lang, t in made for _ in range(300)] + [(0, t, lang, "", "") for lang, t in many], SCHEMA)
    model = language.train(docs, sample=120)
    assert set(model.names) == {"many", *(lang for lang, _ in made)}
    assert all(r.accepted and r.lang_pred == r.lang for r in language.predict(docs.where("lang != 'many'").distinct(), model).collect())
    chosen = [tuple(r) for r in language.training_texts(docs, 120).collect()]
    assert len(chosen) == len(set(chosen)) == len(made) + language.LEAST and set(made) <= set(chosen)


def test_language_of_odd_texts(docs, texts, spark):
    got = {r.doc_id: r for r in language.identify(docs).collect()}  # no language is named, so nothing is learned
    assert {r.lang_pred for r in got.values()} == {language.UNKNOWN}
    named = spark.createDataFrame([(i, "der die das und", "de", "", "") for i in range(9)] + [(9, "12 !?", "de", "", ""), (10, None, "de", "", "")], SCHEMA)
    got = {r.doc_id: (r.lang_pred, r.accepted) for r in language.identify(named).collect()}
    assert got[9] == got[10] == (language.UNKNOWN, False) and got[0] == ("de", True)
