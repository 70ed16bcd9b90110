"""The corpus operators against plain versions over made-up documents."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (exact_dedup, kneser_ney, licences, lm_scores, mixing, near_duplicates, pieces, quality,
                            sharding, substring_dedup, suffixes)
from tests.llm.texts import SCHEMA, documents, words

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates(docs):
    df, texts = docs
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups["".join(words(t))].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], sha(bare)) for bare, g in groups.items() for _, i in g}
    got = exact_dedup.mark_exact_duplicates(df).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(texts)


def test_near_duplicate_groups(docs):
    df, texts = docs
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, t in texts.items():
        w = words((t or "").translate(lower))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if group[a] < group[b] and x and 100 * len(x & y) >= 80 * len(x | y):
                    group[b], changed = group[a], True
    got = near_duplicates.near_duplicate_groups(df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(got) == len(texts)


@pytest.mark.parametrize("window, first", [(50, 25), (8, 2), (4, 4)])
def test_repeated_passages_go(docs, window, first):
    df, texts = docs
    seen, want = {}, {}
    for i in sorted(texts):
        w = words(texts[i])
        runs = [tuple(w[j:j + window]) for j in range(len(w) - window + 1)]
        gone = {k for j, r in enumerate(runs) if r in seen for k in range(j, j + window)}
        seen |= {r: i for r in runs}
        want[i] = (len(w), len(gone), sha(" ".join(x for j, x in enumerate(w) if j not in gone)))
    got = substring_dedup.remove_repeated_passages(df, window, first).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want


def test_shared_passages_cover_repeats_only(docs):
    df, texts = docs
    holders = collections.defaultdict(set)
    for i, t in texts.items():
        w = words(t)
        for j in range(len(w) - 49):
            holders[tuple(w[j:j + 50])].add(i)
    want = {i for h in holders.values() if len(h) > 1 for i in h}
    got = suffixes.shared_passages(df).collect()
    assert {r.doc_id for r in got} == want
    for r in got:
        w = words(texts[r.doc_id])[r.first_word:r.last_word]
        assert len(w) == r.last_word - r.first_word >= 50 and r.others
        assert all(len(holders[tuple(w[j:j + 50])]) > 1 for j in range(0, len(w) - 49))


def test_shared_passages_are_found_at_each_place(spark):
    draw = random.Random(6)

    def text(n):
        return [f"w{draw.randrange(10**6)}" for _ in range(n)]

    passages = [text(60) for _ in range(20)]
    rows, want = [], set()
    for i, p in enumerate(passages):
        early = [x for j in range(0, 53, 4) for x in (*p[j:j + 8], *text(3))]  # its phrases, without the passage
        rows += [(2 * i, early + p + text(30) + p + text(5) + p), (2 * i + 1, text(9) + p + text(9))]
        n = len(early)
        want |= {(2 * i, n, n + 60), (2 * i, n + 90, n + 150), (2 * i, n + 155, n + 215), (2 * i + 1, 9, 69)}
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    assert {(r.doc_id, r.first_word, r.last_word) for r in suffixes.shared_passages(df).collect()} == want


def test_equal_places_of_a_document_are_one_suffix():
    rows = pa.table({"doc_id": [1] * 500 + [2], "after": [b"a"] * 501, "before": [b"b"] * 499 + [b"c", b"b"],
                     "position": pa.array(range(501), pa.int32())})
    got = suffixes.joined_places(rows).to_pylist()
    assert [(r["doc_id"], r["before"], r["positions"]) for r in got] == [(1, b"b", list(range(499))), (1, b"c", [499]), (2, b"b", [500])]


def test_text_statistics(docs):
    df, texts = docs
    for r in quality.quality_verdicts(df).collect():
        w = words(texts[r.doc_id])
        runs = collections.Counter(tuple(w[j:j + 5]) for j in range(len(w) - 4))
        again = {k for j in range(len(w) - 4) if runs[tuple(w[j:j + 5])] > 1 for k in range(j, j + 5)}
        lines = [x for x in (texts[r.doc_id] or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w)) and not (r.base_failed and r.kept)


def test_perplexity_band_rejects_noise(spark):
    """Held-out accuracy on made-up prose against random letters."""
    draw = random.Random(1)
    syllables = ["the", "an", "ing", "er", "on", "re", "st", "ou"]
    good = [" ".join("".join(draw.choice(syllables) for _ in range(draw.randint(1, 3))) for _ in range(150)) for _ in range(200)]
    noise = [" ".join("".join(draw.choice("qxzjkvwpbg") for _ in range(7)) for _ in range(150)) for _ in range(6)]
    df = spark.createDataFrame([(i, "en", t) for i, t in enumerate(good + noise)], "doc_id long, lang string, text string")
    kept = {r.doc_id for r in quality.quality_verdicts(df).where("kept").collect()}
    assert len(kept & set(range(200))) >= 198 and not kept - set(range(200))


@pytest.mark.parametrize("first, letters", [("а", 32), ("α", 25), ("一", 3000)])
def test_noise_is_rejected_in_any_script(spark, first, letters):
    """Made-up prose of few syllables against random characters of the same script."""
    draw = random.Random(2)
    alphabet = [chr(ord(first) + i) for i in range(letters)]
    syllables = ["".join(draw.choices(alphabet, k=3)) for _ in range(40)]
    good = [" ".join("".join(draw.choices(syllables, k=2)) for _ in range(150)) for _ in range(200)]
    noise = [" ".join("".join(draw.choices(alphabet, k=6)) for _ in range(150)) for _ in range(6)]
    df = spark.createDataFrame([(i, "x", t) for i, t in enumerate(good + noise)], "doc_id long, lang string, text string")
    kept = {r.doc_id for r in quality.quality_verdicts(df).where("kept").collect()}
    assert len(kept & set(range(200))) >= 198 and not kept - set(range(200))


def plain_share(counts, gram, taken):
    """Modified Kneser-Ney by its definition: probability of the last character of
    ``gram`` from ``counts`` of occurrences. ``taken``: the discounts of each length."""
    if not gram:
        return kneser_ney.UNSEEN
    level = counts
    for _ in range(4 - len(gram)):
        level = collections.Counter(g[1:] for g in level)
    follow = {g: n for g, n in level.items() if g[:-1] == gram[:-1]}
    shorter = plain_share(counts, gram[1:], taken)
    if not follow:
        return shorter
    off = {g: taken[len(gram)][min(n, 3) - 1] for g, n in follow.items()}
    return (follow.get(gram, 0) - off.get(gram, 0) + sum(off.values()) * shorter) / sum(follow.values())


def plain_discounts(counts):
    taken, level = {}, counts
    for length in (4, 3, 2, 1):
        n = [sum(x == k for x in level.values()) for k in range(6)]
        y = n[1] / max(n[1] + 2 * n[2], 1)
        taken[length] = [max(kneser_ney.LEAST_DISCOUNT, k - (k + 1) * y * n[k + 1] / max(n[k], 1)) for k in (1, 2, 3)]
        if not all(n[1:5]):
            taken[length] = kneser_ney.USUAL_DISCOUNTS
        level = collections.Counter(g[1:] for g in level)
    return taken


def test_perplexity_matches_plain_kneser_ney(spark):
    """Each character is predicted from all texts of its language but this one occurrence."""
    draw = random.Random(8)
    rows = [(i, draw.choice(["en", None]), "".join(draw.choices("abcdeé文 ", weights=[9, 7, 5, 3, 2, 1, 1, 6], k=draw.randint(0, 60))))
            for i in range(24)] + [(90, "en", None), (91, "empty", ""), (92, "one", "\U0001F600")]
    counts = collections.defaultdict(collections.Counter)
    grams = {i: ["\0\0\0" [j:] + t[max(0, j - 3):j + 1] for j in range(len(t or ""))] for i, _, t in rows}
    for i, lang, _ in rows:
        counts[lang].update(grams[i])
    taken = {lang: plain_discounts(c) for lang, c in counts.items()}
    want = {}
    for i, lang, t in rows:
        logs = [-np.log(plain_share(+(counts[lang] - collections.Counter([g])), g, taken[lang])) for g in grams[i]]
        want[i] = sum(logs) / max(1, sum(x.isalnum() or x > "\x7f" for x in t)) if t else None
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = {r.doc_id: r.log_perplexity for r in quality.score_documents(df, block_bytes=150).collect()}
    assert got == {i: None if x is None else pytest.approx(x, rel=1e-4) for i, x in want.items()}


def test_rare_languages_have_their_own_band(spark):
    """Made-up languages: many common ones, and two rare ones of which one is far richer in letters."""
    draw = random.Random(4)

    def text(letters):
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(60))

    rows = [(f"l{i}", text("abcdef")) for i in range(64) for _ in range(12)]
    rows += [("plain", text("abc")) for _ in range(11)] + [("rich", text("abcdefghijklmnopqrstuvwxyz")) for _ in range(4)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    got = quality.quality_verdicts(df).where("not base_failed and language in ('plain', 'rich')").collect()
    assert collections.Counter(r.language for r in got if r.kept)["rich"] == 4 and {r.language for r in got} == {"plain", "rich"}


def test_mix_meets_targets(docs):
    df, texts = docs
    plan = mixing.plan_mix(df, block_words=4, shard_words=3000).collect()
    assert len(plan) == len(texts)
    taken, size = collections.Counter(), collections.Counter()
    for r in plan:
        assert r.size == len(words(texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
    for r in plan:
        assert size[r.source] == r.source_size and r.target <= 2 * r.source_size + 1e-6
        assert abs(taken[r.source] - r.target) <= 40
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(map(str, mixing.plan_mix(df.repartition(3), block_words=4, shard_words=3000).collect())) == sorted(map(str, plan))
    mixed = mixing.mix_documents(df, block_words=4, shard_words=3000)
    assert mixed.columns == df.columns
    got = collections.Counter()
    for r in mixed.collect():
        got[r.doc_id] += len(words(r.text))
    assert all(got[r.doc_id] == r.taken for r in plan)


def test_highest_quotients_win(spark):
    votes = {"a": 53000, "b": 24000, "c": 23000, "d": 11, "e": 0}
    for seats in (0, 1, 7, 100):
        won = collections.Counter()
        for _ in range(seats):
            won[max(votes, key=lambda p: votes[p] / (2 * won[p] + 1))] += 1
        rows = spark.createDataFrame([(p, v, seats) for p, v in votes.items()], "p string, v long, seats long")
        assert {r.p: r.blocks for r in mixing.apportion(rows, [], ["p"], "v", "seats").collect()} == {p: won[p] for p in votes}


def test_encoding_matches_the_library(docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    df, texts = docs
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    spark = df.sparkSession
    odd = ["  two  spaces ", " " * 100, "▁ ▁x", "日本語" * 50, "aaaa" * 300, "😀<s></s><0x0A>", "é ﬁ Ａ", "=-" * 99, "THE the" * 40]
    more = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    texts = texts | {10_000 + i: t for i, t in enumerate(odd)}
    got = pieces.encode_texts(df.select("doc_id", "text").union(more), MODEL).collect()
    assert len(got) == len(texts)
    for r in got:
        want = model.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert r.ids == want and r.decoded == model.decode(want)


def test_shards(docs):
    df, texts = docs
    few, more = ({r.doc_id: (r.shard, r.slot) for r in sharding.shard_records(df, "doc_id", w).collect()}
                 for w in ([1.0] * 4, [1.0] * 5))
    for placed in (few, more):
        slots = collections.defaultdict(list)
        for shard, slot in placed.values():
            slots[shard].append(slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(placed) == len(texts)
    assert all(more[i][0] in (few[i][0], 4) for i in texts)
    heavy = df.sparkSession.range(20000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("s"))
    assert heavy.where("s = 1").count() == pytest.approx(15000, rel=0.03)
    assert zlib.crc32(b"") == 0


def test_scores_prefer_target_like_text(docs):
    df, texts = docs
    draw = df.sparkSession.createDataFrame(
        [(20_000 + i, ("sun moon star " if i % 2 else "tax rent bill ") * (5 + i % 7)) for i in range(60)], "doc_id long, text string")
    scored = lm_scores.cross_entropy_difference(df.select("doc_id", "text").union(draw), draw.where("doc_id % 2 = 1 and doc_id < 20030"))
    held = {r.doc_id: r.score for r in scored.collect()}
    assert max(held[i] for i in range(20_031, 20_060, 2)) < min(held[i] for i in range(20_030, 20_060, 2))
    assert all((held[i] is None) == (not words(t)) for i, t in texts.items())


def test_target_documents_score_like_others_of_their_kind(spark):
    """Made-up texts of two kinds; half of one kind is the target."""
    draw = random.Random(6)
    vocabulary = [[f"{kind}{i}" for i in range(300)] for kind in "gb"]
    rows = [(i, " ".join(draw.choices(vocabulary[i % 2], k=80))) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    scored = lm_scores.cross_entropy_difference(df, df.where("doc_id % 4 = 0")).collect()
    target, held_out, other = (np.mean([r.score for r in scored if r.doc_id % 4 in kind]) for kind in ((0,), (2,), (1, 3)))
    assert abs(target - held_out) < 0.05 * (other - held_out)


def test_scores_match_plain_bigram_models(docs):
    df, texts = docs
    good = {i for i in texts if i % 3 == 0}
    lower = {i: words((t or "").translate({c: c + 32 for c in range(65, 91)})) for i, t in texts.items()}

    def counted(ids):
        word, before, pair = (collections.Counter() for _ in range(3))
        for i in ids:
            word.update(lower[i])
            before.update([None, *lower[i]][:len(lower[i])])
            pair.update(zip([None, *lower[i]], lower[i]))
        return word, before, pair

    models = [counted(good), counted(texts)]
    usual, every = models[1][0], sum(models[1][0].values())

    def losses(i):
        w, own = lower[i], counted([i])
        sizes = [sum(models[0][0].values()) - len(w) * (i in good), every - len(w)]
        for model, out, scale in ((models[0], i in good, 1), (models[1], True, sizes[0] / sizes[1])):
            word, before, pair = ((lambda x, m=m, o=o: (m[x] - o[x] * out) * scale) for m, o in zip(model, own))
            alone = {x: (word(x) + 50 * usual[x] / every) / (sizes[0] + 50) for x in set(w)}
            yield -sum(np.log((pair((v, x)) + 50 * alone[x]) / (before(v) + 50)) for v, x in zip([None, *w], w)) / len(w)

    target = df.where("doc_id % 3 = 0").select("doc_id")
    got = lm_scores.cross_entropy_difference(df, target.union(target), block_bytes=20_000).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.n_words == len(lower[r.doc_id])
        assert (r.target_loss, r.background_loss) == (pytest.approx(tuple(losses(r.doc_id))) if lower[r.doc_id] else (None, None))


def test_licences(spark):
    mit = licences.LICENCE_TEXTS["MIT"]
    rows = {1: "MIT License\n\nCopyright (c) 2020 Jo Doe\n\n" + mit.upper(), 2: mit.replace("sublicense", "sub-licence"),
            3: None, 4: "released under the mit licence!", 5: "prose\n\nLicensed under the Apache License, Version 2.0.", 6: "",
            7: "sublicence", 8: mit.replace("sublicense", "sublicence")}
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    got = {(r.doc_id, r.licence, r.line) for r in licences.scan_licences(df, licences.known_licences(spark)).collect()}
    assert {(1, "MIT", None), (4, "MIT", None), (5, "Apache-2.0", 3), (8, "MIT", None)} <= got
    assert {i for i, *_ in got} == {1, 4, 5, 8}


def test_whole_licence_texts(spark):
    texts = {f.stem: f.read_text() for f in licences.TEXT_FOLDER.glob("*.txt")}
    assert set(texts) == set(licences.LICENCE_NAMES) - set(licences.LICENCE_TEXTS) - {
        "AGPL-3.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0"}
    rows = list(texts.items())
    rows += [("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 Jo Doe")),
             ("GPL-3.0", texts["GPL-3.0"].split("How to Apply")[0].replace("https:", "http:")),
             ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2021, Jo Doe\nAll rights reserved.\n\n" + texts["BSD-3-Clause"]),
             ("BSD-2-Clause", "Copyright 2021 Jo Doe\n\n" + texts["BSD-2-Clause"].replace("1. ", " * ").replace("2. ", " * "))]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = licences.scan_licences(df, licences.known_licences(spark)).where("line is null").collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(i, name) for i, (name, _) in enumerate(rows)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for made in (exact_dedup.mark_exact_duplicates(empty), near_duplicates.near_duplicate_groups(empty),
                 substring_dedup.remove_repeated_passages(empty), suffixes.shared_passages(empty),
                 quality.quality_verdicts(empty), mixing.plan_mix(empty), mixing.mix_documents(empty),
                 pieces.encode_texts(empty, MODEL), sharding.shard_records(empty, "doc_id", [1.0, 1.0]),
                 lm_scores.cross_entropy_difference(empty, empty), licences.scan_licences(empty, licences.known_licences(spark))):
        assert made.collect() == []


def test_pipeline_keeps_columns_and_shrinks(docs, tmp_path):
    import corpus_pipeline

    df, texts = docs
    stages = corpus_pipeline.STAGES
    for name, stage in stages:
        out = corpus_pipeline.land(stage(df.sparkSession, df, str(tmp_path)), "stage")
        assert set(r.doc_id for r in out.select("doc_id").collect()) <= set(r.doc_id for r in df.select("doc_id").collect())
        if name != stages[-1][0]:
            assert out.dtypes == df.dtypes
        df = out
    assert df.count() > 0 and "ids" in df.columns


def test_sketches_count_differences_at_any_fold():
    """Bins of unequal parity never outnumber the n-grams in which two sets differ."""
    rng = np.random.default_rng(3)
    for n in (0, 1, 255, 257, 1000, 5000):
        x = rng.integers(0, 2**63, n, dtype=np.int64).view(np.uint64)
        y = np.concatenate((x[n // 5:], rng.integers(0, 2**63, n // 9, dtype=np.int64).view(np.uint64)))
        a, b = near_duplicates.parities(x), near_duplicates.parities(y)
        size = min(len(a), len(b))
        assert 8 * len(a) >= n
        assert (near_duplicates.folded(b, 32) == near_duplicates.folded(near_duplicates.folded(b, size), 32)).all()
        differing = np.unpackbits(near_duplicates.folded(a, size) ^ near_duplicates.folded(b, size)).sum()
        assert differing <= len(np.setxor1d(x, y))
