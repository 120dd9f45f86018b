"""Operators that learn or count over a whole corpus, against brute force and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from paycast.llm import judgement, resampling, spellings
from paycast.llm.checksums import checksums, joined, running_checksums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up texts with the odd cases every operator has to take.
ODD = [None, "", " \n\t", "!?", "Straße 12, ÉTÉ×x", "x" * 5000, "one two\nthree", "one two\nthree"]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts, first=0):
    rows = [(i + first, t, "keep", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n int")


def test_checksums_of_parts():
    pick = np.random.default_rng(3)
    for size in (0, 1, 255, 256, 257, 5000):
        data = pick.integers(0, 256, size, dtype=np.uint8)
        parts = np.sort(pick.integers(0, size + 1, (50, 2)), axis=1)
        got = checksums(running_checksums(data), parts[:, 0], parts[:, 1])
        whole = data.tobytes()
        assert got.tolist() == [zlib.crc32(whole[a:b]) for a, b in parts.tolist()]
        both = joined(got[:-1], got[1:], parts[1:, 1] - parts[1:, 0])
        assert both.tolist() == [zlib.crc32(whole[a:b] + whole[c:d]) for (a, b), (c, d) in zip(parts.tolist(), parts[1:].tolist())]


def brute_draw(docs, target, words, percent, min_words, seed):
    def features(text):
        own = WORD.findall(lowered(text))
        runs = [" ".join(own[i:i + k]) for k in range(1, words + 1) for i in range(len(own) - k + 1)]
        return len(own), [zlib.crc32(r.encode()) % 10000 for r in runs]

    found = [features(t) for t in docs]
    source, aim = Counter(b for _, f in found for b in f), Counter(b for t in target for b in features(t)[1])
    all_source, all_aim = source.total() + 10000, aim.total() + 10000
    out = []
    for i, (n_words, own) in enumerate(found):
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * all_source / ((source[b] + 1) * all_aim))) for b in own)
        chance = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        out.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None, n_words])
    eligible = sorted((r for r in out if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(eligible[:percent * len(eligible) // 100]):
        row[4] = place + 1
    return {tuple(r[:5]) for r in out}


def test_draw_equals_brute_force(spark):
    pick = random.Random(5)
    texts = ODD + [" ".join(pick.choices("The the quick brown fox ß été. 12".split(), k=pick.randint(0, 30))) for _ in range(80)]
    aim = ["the fox", "quick fox fox", None]
    for words in (1, 3):
        got = resampling.resample(documents(spark, texts), documents(spark, aim), words=words, percent=30, min_words=3, seed=7)
        assert {tuple(r) for r in got.collect()} == brute_draw(texts, aim, words, 30, 3, 7)


def test_draw_of_odd_tables(spark):
    nothing = documents(spark, [])
    assert resampling.resample(nothing, documents(spark, ["a"])).count() == 0
    twice = spark.createDataFrame([(1, "a b")] * 3 + [(None, "a b"), (None, None)], "doc_id long, text string")
    got = resampling.resample(twice, nothing, percent=100, min_words=1).collect()
    assert sorted(r.rank or 0 for r in got) == [0, 1, 2, 3, 4]


def brute_spellings(texts):
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            word = lowered(run)
            digest = zlib.crc32(f"{i}:{word}".encode())
            if digest % 199 == 0:
                word = word[:digest % len(word)] + word[digest % len(word) + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in around.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spellings_equal_brute_force(spark):
    # Made-up words: a few stems, each with many changed spellings, used more or less often.
    pick = random.Random(6)
    stems = ["letter", "lettter", "éàüßöñ", "aaaaaa", "abcabcabc"]
    words = ["chains"] * 300 + ["chainst"] * 40 + ["chainstu"] * 6
    for _ in range(150):
        word, at = pick.choice(stems), pick.randint(0, 5)
        word = pick.choice([word, word[:at] + word[at + 1:], word[:at] + pick.choice("abté") + word[at:], word[:at] + "e" + word[at + 1:]])
        words += [word.upper() if pick.random() < 0.1 else word] * pick.choice([1, 5, 6, 40, 300])
    pick.shuffle(words)
    texts = ODD * 5 + [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    want = brute_spellings(texts)
    assert any(row[1] not in (None, row[2]) for row in want)
    for partitions in (1, 40):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == 1)
        assert {tuple(r) for r in spellings.spelling_variants(documents(spark, texts)).collect()} == want
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spellings.spelling_variants(documents(spark, [])).count() == 0


def test_quality_of_held_out_documents(spark, sf_dir):
    found = judgement.document_scores(spark, sf_dir).where("held_out")
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    pairs = [(r.quality, r.predicted) for r in found.join(labels, "doc_id").collect()]
    assert np.mean([a == b for a, b in pairs]) > 0.95


def test_quality_vectors():
    texts = [*ODD, "a a b !! a", "z a b !! a"]
    cells, values, first = judgement.feature_vectors(pa.array(texts, pa.string()))
    own = [dict(zip(cells[a:b].tolist(), values[a:b].tolist(), strict=True)) for a, b in zip(first, first[1:], strict=False)]
    assert all(v[0] == 1.0 for v in own) and own[0] == own[1] == own[2] == {0: 1.0}
    assert all(math.isclose(sum(x * x for x in v.values()), 2) for v in own[3:]) and own[6] == own[7] and own[8] != own[9]


def test_quality_of_odd_tables(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(len(ODD))] + [(3, None, 0), (3, 0, 0), (None, 1, 1)],
                                   "doc_id long, quality int, text int")
    for learned in (labels, labels.limit(0)):
        weights = judgement.learn_quality(docs, learned)
        scores = [r.score for r in judgement.score_quality(docs, weights).orderBy("doc_id").collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores) and scores[6] == scores[7]
    assert set(scores) == {0.5} and judgement.score_quality(docs.limit(0), weights).count() == 0
