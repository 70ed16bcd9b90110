"""Word-table BPE, repeated passages and phrases against plain versions."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import periodic_runs, phrases, word_bpe
from marketlens.llm.words import split_words, text_buffer
from tests.llm.texts import SCHEMA, documents, words

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), word_bpe.MODEL_FILE)
# made-up texts with signs that tokenizers treat in their own ways
ODD_TEXTS = [
    "it's we'll I'VE 'tis don''t", "a  b   c \n\n d\t\te  ", " leading", "trailing   ", "x<|endoftext|>y  <|endoftext|>",
    "<|endoftext|><|endoftext|>  z", "price: 12,50 €½²", "日本語のテキスト。 中文", "é   nbsp​zero", "🙂🙂 👩‍👩‍👧",
    "\x85\x1c\x00", "ab" * 3000, "é" * 500 + "!" * 700, "\r\n\r\n", "１２３ ٣٤ Ⅷ",
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ODD_TEXTS)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_word_bpe_gives_the_ids_of_the_tokenizer(docs):
    from tokenizers import Tokenizer

    df, texts = docs
    known = Tokenizer.from_file(MODEL)
    got = {r.doc_id: r for r in word_bpe.encode_texts(df, MODEL).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids and got[i].n_tokens == len(ids), text
        assert got[i].decoded == known.decode(ids, skip_special_tokens=False) == (text or "")


def test_word_bpe_keeps_repeated_rows_and_ids(spark):
    rows = [(None, "a b"), (None, "a b"), (1, "a b"), (1, "c"), (2, None), (3, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = word_bpe.encode_texts(df, MODEL).collect()
    assert collections.Counter((r.doc_id, r.decoded) for r in got) == collections.Counter((i, t or "") for i, t in rows)
    assert word_bpe.encode_texts(df.limit(0), MODEL).count() == 0


def plain_runs(w, least=24, periods=3):
    found = []
    for q in range(1, len(w) // periods + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            size = j + q - i
            if j > i and size >= max(least, periods * q) and not any(
                    all(w[x] == w[x + p] for x in range(i, i + size - p)) for p in range(1, q)):
                found.append((i, size, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    draw = random.Random(3)
    for _ in range(300):
        texts = []
        for _ in range(draw.randint(1, 4)):
            made = []
            for _ in range(draw.randint(0, 4)):
                phrase = [draw.choice("ab" if draw.random() < 0.6 else "abcd") for _ in range(draw.randint(1, 9))]
                made += phrase * draw.randint(1, 9) + phrase[:draw.randint(0, len(phrase))]
            texts.append(made)
        own = split_words(*text_buffer(pa.array([" ".join(t) for t in texts])))
        want = [(own.docs[d] + s, n, q) for d, t in enumerate(texts) for s, n, q in plain_runs(t, 6)]
        assert [tuple(r) for r in periodic_runs.find_runs(own, 6, 3)] == want


def test_runs_collapse(spark):
    # made up: a text that loops, with a word before and after
    loop = "start " + "one two three " * 20 + "end"
    df, texts = documents(spark, [loop, "la " * 5000, None])
    got = {r.doc_id: r for r in periodic_runs.run_summary(periodic_runs.collapse_runs(df)).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        w = words(text)
        runs = [(0, 5000, 1)] if text == "la " * 5000 else plain_runs(w) if len(w) < 1000 else []
        gone = {x for s, n, q in runs for x in range(s + q, s + n)}
        assert got[i].n_runs == len(runs)
        assert got[i].collapsed_sha256 == sha(" ".join(x for j, x in enumerate(w) if j not in gone))
        assert got[i].runs_sha256 == sha("".join("%d,%d,%d\n" % r for r in runs))
    best = next(got[i] for i, t in texts.items() if t == loop)
    assert (best.start, best.length, best.period, best.exponent_milli) == (1, 60, 3, 20000)
    assert periodic_runs.collapse_runs(df.limit(0)).count() == 0


def plain_phrases(rows, least, top, percent=80):
    lower = str.maketrans(phrases.UPPER, phrases.LOWER)
    counts, n = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            w = re.findall("[^ \t]+", piece)
            n[lang] += len(w)
            counts[lang].update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in counts.items():
        whole = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = collections.Counter()
        for p, a in whole.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        ranked = []
        for p, a in whole.items():
            if 100 * longer[p] < percent * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])}
    return out


@pytest.mark.parametrize("least, top", [(2, 2000), (5, 7)])
def test_phrases(spark, least, top):
    draw = random.Random(8)
    # made-up clauses of few words, so that phrases repeat and scores tie
    texts = ["".join(draw.choice(["the ", "The ", "cat ", "sat\t", "on ", "é ", "É ", ". ", ", ", "\n", "mat", "  "])
                     for _ in range(draw.randint(0, 60))) for _ in range(200)]
    rows = [(i % 50 or None, t, draw.choice(["en", "", None])) for i, t in enumerate([*texts, None, "", " .,"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("w1", F.lit("clash"))
    got = phrases.collocations(df, least, top).collect()
    assert {tuple(r) for r in got} == plain_phrases([r[1:] for r in rows], least, top)
    assert len(got) == len({tuple(r) for r in got})


def test_shorter_phrases_add_up_without_copies_of_the_windows(spark):
    windows = spark.createDataFrame([(1, 2, 3, 4), (1, 2, 3, 5), (1, 2, 3, 5), (1, 2, 0, 0), (6, 7, 0, 0)], "w1 int, w2 int, w3 int, w4 int")
    counts = phrases.phrase_counts(windows, 2)
    assert {(tuple(r.grams), r.f) for r in counts.collect()} == {((1, 2, 3, 5), 2), ((1, 2, 3), 3), ((1, 2), 4)}
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
