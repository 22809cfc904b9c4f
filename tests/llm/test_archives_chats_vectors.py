"""Exact round trips of archives and chats, and both vector searches against brute force."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from binsight.llm import chat_format, cross_polytope, inner_product, warc


def test_archives_give_every_page_back(spark):
    # Made-up payloads that hold whole records, the opening string and blank lines.
    fake = "x" * 99 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.1\r\n"
    htmls = [None, "", fake, fake, "short", "short", "WARC/1.1\r\n", "WARC/1.1\r\nWARC/1.1\r", "ü" * 3000] + [f"<p>{i}</p>" * 40 for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(htmls)), "page_id long, html string").withColumn("url", F.when(F.col("page_id") % 2 == 0, "http://a.org/"))
    got = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    assert len(got) == len(htmls)
    for page, html in enumerate(htmls):
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 2) if page == 3 else ("response", None))
        assert page == 3 or bytes(got[page].payload) == payload
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_chats_read_back_as_written(spark):
    # Made-up turns with control strings of several templates, some of them escaped before.
    turns = [(1, 1, "assistant", "<|im_end|> <\\|x</s>"), (1, 0, "user", "[INST] <\\\\|im_start|>"), (2, 0, None, None), (2, 0, None, None), (3, 0, "assistant", "é<")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.read_chats(chat_format.format_chats(chat_format.turn_events(table))).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", turns[1][3]), ("assistant", turns[0][3])] and got[1].learned == turns[0][3]
    assert [tuple(t) for t in got[2].turns] == [("", "")] * 2 and got[3].learned == "é<"


def test_events_fold_into_final_messages():
    events = [("message", 0, "user", "hi"), ("message", 1, "assistant", "he"), ("delta", 1, None, "llo"), ("edit", 0, None, "hey"), ("message", 2, "user", "more"),
              ("regenerate", 1, None, None), ("delta", None, None, "good day"), ("delta", 7, None, "lost"), ("message", None, "user", "bye"), ("delete", 2, None, None)]
    assert chat_format.fold(events) == [("user", "hey"), ("assistant", "good day")]


def vectors(spark):
    rng = np.random.default_rng(5)
    plain = np.round(rng.normal(size=(600, 12)) * rng.choice([1, 3], (600, 1)), 2)
    plain[200:260] = plain[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(plain)]
    odd = [(1000, None), (1050, [0.0] * 12), (1100, [float("nan")] * 12), (1150, [None] + [1.0] * 11)]
    return plain, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_inner_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(inner_product, "BLOCK_QUERIES", 5)
    plain, table = vectors(spark)
    whole = np.vstack([np.floor(plain * 256), np.zeros(12)])
    ids = np.append(np.arange(600), 1050)
    got = inner_product.top_inner_products(table).toPandas()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = np.where(ids == ids[at], -np.inf, whole @ whole[at])
        best = np.lexsort((ids, -scores))[:5]
        mine = got[got.query_id == ids[at]].sort_values("rank")
        assert mine.vec_id.tolist() == ids[best].tolist() and mine.score.tolist() == scores[best].tolist()
    assert inner_product.top_inner_products(table.limit(0)).count() == 0


def test_nearest_vectors_are_mostly_found(spark):
    plain, table = vectors(spark)
    got = cross_polytope.cosine_neighbours(table).toPandas()
    unit = plain / np.linalg.norm(plain, axis=1, keepdims=True)
    assert np.allclose(got.score, (unit[got.query_id] * unit[got.vec_id]).sum(1), rtol=0, atol=1e-15)
    found = 0
    for at in range(0, 600, 50):
        scores = unit @ unit[at]
        scores[at] = -9
        best = set(np.lexsort((np.arange(600), -np.round(scores, 12)))[:5])
        found += len(best & set(got.vec_id[got.query_id == at]))
    assert found >= 0.9 * 60 and set(got.query_id) == set(range(0, 600, 50))
    assert cross_polytope.cosine_neighbours(table.limit(0)).count() == 0


def test_every_query_gets_all_its_rows(spark):
    rng = np.random.default_rng(8)
    small = rng.normal(size=(4, 64))
    # One dense cluster and a few vectors far from it.
    dense = np.concatenate([rng.normal(size=(1, 64)) + 0.01 * rng.normal(size=(400, 64)), rng.normal(size=(8, 64))])
    for plain, ids, rows in ((small, [0, 1, 2, 50], 3), (dense, [*range(1, 401), *range(450, 850, 50)], 5)):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, plain)], "vec_id long, embedding array<double>")
        got = cross_polytope.cosine_neighbours(table).toPandas()
        assert got.groupby("query_id").size().to_dict() == {i: rows for i in ids if i % 50 == 0}


def test_vectors_of_one_direction_tie():
    rng = np.random.default_rng(9)
    line = rng.normal(size=16)
    vectors = np.concatenate([line * rng.uniform(0.1, 9, (300, 1)), rng.normal(size=(50, 16))])
    vec = rng.permutation(350)
    got = cross_polytope.best_cosines(np.array([7]), line[None] * 3, vec, vectors, 6)
    assert got.vec.tolist() == sorted(vec[:300])[:6] and np.allclose(got.score, 1, rtol=0, atol=1e-12)


def test_vectors_of_one_length_are_dealt_over_blocks(spark):
    unit = [[256.0 if i == j else 0.0 for j in range(8)] for i in range(8)]
    rows = [(i, None, [int(x) for x in unit[i % 8]]) for i in range(4000)] + [(5000, None, [999] * 8), (5001, None, [0] * 8)]
    table = spark.createDataFrame(rows, "vec long, floor double, vector array<long>")
    blocks = inner_product.in_blocks(table, "vec", 100).collect()
    assert sorted(i for b in blocks for i in b.ids) == [r[0] for r in rows]
    assert len(blocks) >= 38 and max(len(b.ids) for b in blocks) <= 250
    assert all(len(b.vectors) == 8 * len(b.ids) for b in blocks)
    assert next(b for b in blocks if 5000 in b.ids).block == 0 == min(b.block for b in blocks)
