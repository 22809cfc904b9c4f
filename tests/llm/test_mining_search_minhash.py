"""Hard negatives, ranked search and MinHash groups against brute force, on small made-up rows with odd ones."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from binsight.llm import hard_negatives, lexical_search, minhash

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew ash beech".split()
PLAIN = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sentence(rng, n):
    return " ".join(rng.choice(WORDS, n))


def first_negatives(ids, labels, x):
    """(anchor, positive, rank, negative, positive score, negative score), by comparing all rows."""
    want = []
    for a in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[a]
        order = [o for o in np.lexsort((ids, -scores)) if o != a]
        for p in [o for o in order if labels[o] == labels[a]][:5]:
            fits = [o for o in order if labels[o] != labels[a] and 50 * scores[p] <= 100 * scores[o] <= 95 * scores[p]]
            want += [(ids[a], ids[p], n + 1, ids[o], scores[p], scores[o]) for n, o in enumerate(fits[:3])]
    return sorted(tuple(map(int, w)) for w in want)


@pytest.mark.parametrize("scale", [1.0, 3e4])
def test_hard_negatives_are_exact(spark, monkeypatch, scale):
    for name, value in {"GROUP_VECTORS": 60, "GROUP_ANCHORS": 3, "ANCHORS": 2}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    x = np.round((centres[rng.integers(0, 6, 500)] + 0.3 * rng.normal(size=(500, 8))) * rng.choice([1, 2], (500, 1)) * scale, 2)
    x[100:180] = x[50]  # many ties
    x[250] = 0
    labels = rng.integers(0, 4, 500)
    rows = [(i, v.tolist(), int(c), "x", -1.0) for i, (v, c) in enumerate(zip(x, labels))]
    odd = [(None, [1.0] * 8, 1), (1000, None, 1), (1050, [float("inf")] * 8, 1), (1100, [None] * 8, 2), (1150, [1.0] * 8, None)]
    schema = "vec_id long, embedding array<double>, label int, cell string, score double"
    table = spark.createDataFrame(rows + [(*r, "y", 0.0) for r in odd], schema)
    got = hard_negatives.hard_negatives(table.union(table.limit(70))).collect()
    assert sorted(map(tuple, got)) == first_negatives(np.arange(500), labels, np.floor(x * 256).astype(np.int64))
    assert hard_negatives.hard_negatives(table.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(table.filter("vec_id = 250")).count() == 0


def test_angles_bound_every_score():
    rng = np.random.default_rng(4)
    x, directions = rng.normal(size=(80, 5)) * rng.uniform(0, 9, (80, 1)), rng.normal(size=(hard_negatives.DIRECTIONS, 5))
    length = np.linalg.norm(x, axis=1)
    angles = np.arccos(np.clip(x @ (directions / np.linalg.norm(directions, axis=1, keepdims=True)).T / length[:, None], -1, 1))
    low, high = hard_negatives.vector_bounds(length, angles, length, angles)
    assert (low <= x @ x.T).all() and (x @ x.T <= high).all() and (high - low < 2 * np.outer(length, length)).mean() > 0.5
    cell = pd.DataFrame({"shortest": [length.min()], "longest": [length.max()], "smallest": [angles.min(0)], "largest": [angles.max(0)]})
    low, high = hard_negatives.cell_bounds(length, angles, cell)
    assert (low <= x @ x.T).all() and (x @ x.T <= high).all()


def ranked(documents, items, k=10):
    """(item, rank, doc, score), by scoring all documents."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(PLAIN))
    counts = [(i, Counter(terms(t))) for i, t in documents]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * having[t] + 1)))
    rows = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        scored = []
        for doc, c in counts:
            against = 10 + 90 * c.total() * total // max(length, 1)
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * against)) for t in wanted if t in c)
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        rows += [(item, n + 1, s[3], -s[0]) for n, s in enumerate(sorted(scored)[:k])]
    return sorted(rows, key=str)


def test_ranked_search_is_exact(spark, monkeypatch):
    for name, value in {"GROUP_TERMS": 20, "INDEXED": 90, "BLOCK": 4}.items():
        monkeypatch.setattr(lexical_search, name, value)
    rng = np.random.default_rng(6)
    texts = [sentence(rng, n) for n in rng.integers(1, 40, 300)] + ["ALDER-alder_Ärger 中文 x\x7fy", None, "", " .,;", "oak " * 9000, "é"]
    texts[20:60] = [texts[10]] * 40
    documents = [(None if i == 7 else i, t) for i, t in enumerate(texts)] + [(3, texts[3])] * 2
    items = [(0, "alder, OAK!"), (1, None), (2, "nothing such"), (3, "Ärger ärger 中文"), (4, texts[10]), (5, "y é"), (5, "ash"), (None, "yew fir"), (6, " ".join(WORDS))]
    table = spark.createDataFrame([(*d, 1, "z") for d in documents], "doc_id long, text string, item long, terms string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in lexical_search.ranked_documents(table.repartition(3), asked).collect()]
    assert sorted(got, key=str) == ranked(documents, items)
    for empty in ((table.limit(0), asked), (table, asked.limit(0))):
        assert lexical_search.ranked_documents(*empty).count() == 0


def near_groups(documents, words=4):
    """doc_id to its number of shingles and the smallest doc_id of its group, by comparing all pairs."""
    sets, group = {}, {}
    for doc, text in documents:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(PLAIN))
        k = min(words, len(found))
        sets[doc], group[doc] = {tuple(found[i : i + k]) for i in range(len(found) - k + 1)} if k else set(), doc
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_minhash_finds_all_groups(spark):
    rng = np.random.default_rng(7)
    texts = [sentence(rng, 90) for _ in range(40)]
    original = texts[5].split()
    # Copies with other words changed in each: all are like their original, few are like each other.
    for _ in range(60):
        copy = original.copy()
        for at in rng.choice(90, 2, replace=False):
            copy[at] = f"w{rng.integers(10**6)}"
        texts.append(" ".join(copy))
    texts += [texts[5].upper().replace(" ", "\n "), None, "", " \n", "one Two", "one two", "one two three", "é 你好   ok ü", "é 你好   ok Ü", "pine " * 5000]
    documents = [(500 - i, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(*d, "x", 2) for d in documents], "doc_id long, text string, node string, size int")
    got = minhash.near_duplicates(table.union(table.limit(8))).collect()
    assert len(got) == len(documents) + 8
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_groups(documents)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert minhash.near_duplicates(table.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c d e"), (9, "a b c d e"), (None, "alone")], "doc_id long, text string")
    assert sorted((r.n_shingles, r.component_id or 0) for r in minhash.near_duplicates(unnamed).collect()) == [(1, 0), (2, 9), (2, 9)]


def test_copies_just_too_different_are_not_paired(spark, monkeypatch):
    # Made-up copies of one text, about 0.7 alike. Each changed passage stands in two of them, so no copy has it alone.
    rng, compared = np.random.default_rng(9), []
    original, texts = [f"w{k}" for k in range(200)], []
    changes = [(at, f"x{k}") for k, at in enumerate(rng.permutation(np.tile(np.arange(4, 196, 4), 25)))]
    for turn in range(2):
        order = rng.permutation(len(changes))
        for start in range(0, len(order), 9):
            copy = original.copy()
            for k in order[start : start + 9]:
                copy[changes[k][0]] = changes[k][1]
            texts.append(" ".join(copy))
    likely = minhash.likely_pairs
    monkeypatch.setattr(minhash, "likely_pairs", lambda pairs: compared.append(pairs.count()) or likely(pairs))
    documents = list(enumerate(texts))
    got = minhash.near_duplicates(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_groups(documents)
    assert sum(compared) < 20 * len(texts)


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(10)
    for n in (1, 30, 300, 5000):
        a, b = (np.unique(np.concatenate([rng.integers(0, 2**63, n, np.uint64), np.arange(n, dtype=np.uint64)])) for _ in range(2))
        differing = sum(int(x).bit_count() for x in minhash.sketch(a).view("u8") ^ minhash.sketch(b).view("u8"))
        assert differing <= len(np.setxor1d(a, b)) and (n > 30 or differing > n)


def test_batches_keep_similar_pairs():
    # A pair at the limit passes all batches but for a chance of about the stated one each.
    rng = np.random.default_rng(8)
    ends = range(minhash.BATCH_PLACES, minhash.BANDS * minhash.BAND_PLACES + 1, minhash.BATCH_PLACES)
    matches = (rng.random((100_000, ends[-1])) < 0.8).cumsum(1)
    lost = np.any([matches[:, end - 1] < minhash.least_matches(end) for end in ends], axis=0)
    assert lost.mean() < 1e-3
    assert minhash.least_matches(135) > 80
