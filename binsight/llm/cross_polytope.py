"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A unit vector is turned by a pseudo-random rotation (three rounds of random
signs and a fast Hadamard transform) and hashed to the nearest signed axis.
Each table has rotations of its own. A query also looks under the next nearest
axes, and everything found under them is compared exactly. Where that is too
little, it goes on to further axes until it has met enough vectors.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binsight.llm.shared import stored
from binsight.llm.vectors import QUERY_EVERY, distinct_vectors, nearest_ids, usable
from binsight.session import ship_by_value

TABLES = 14
PROBES = 5
#: Vectors per key that the number of hashes in a key aims at.
KEY_VECTORS = 4096
#: Vectors and queries of one key that are compared in one group.
GROUP_VECTORS, GROUP_QUERIES = 8192, 2048
#: Queries, and pairs of vectors, that are worked out at once.
QUERIES, PAIRS = 128, 16384
#: Decimals of a cosine that do not depend on rounding; vectors rank by these.
DIGITS = 12
RANKED_BY = f"round(score, {DIGITS})"
SEED = 7


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row, whose length is a power of two."""
    n, width, step = *x.shape, 1
    while step < width:
        halves = x.reshape(n, -1, 2, step)
        x = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return x / math.sqrt(width)


def rotated(x: np.ndarray, table: int, turn: int) -> np.ndarray:
    """Rows of ``x`` after the pseudo-random rotation of a table's hash number ``turn``."""
    random = np.random.default_rng((SEED, table, turn))
    x = np.pad(x, ((0, 0), (0, (1 << max(0, x.shape[1] - 1).bit_length()) - x.shape[1])))
    for _ in range(3):
        x = hadamard(x * random.choice([-1.0, 1.0], x.shape[1]))
    return x


def axis_keys(x: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest keys of each row, nearest first; a key joins ``hashes`` signed axes."""
    keys, gaps = np.zeros((len(x), 1), np.int64), np.zeros((len(x), 1))
    for turn in range(hashes):
        near = rotated(x, table, turn)
        near = np.concatenate([near, -near], axis=1)
        axes = np.argsort(-near, axis=1, kind="stable")[:, :probes]
        lost = np.take_along_axis(near, axes, 1)
        lost = (lost[:, :1] - lost) ** 2
        keys = (keys[:, :, None] * near.shape[1] + axes[:, None, :]).reshape(len(x), -1)
        gaps = (gaps[:, :, None] + lost[:, None, :]).reshape(len(x), -1)
        best = np.argsort(gaps, axis=1, kind="stable")[:, :probes]
        keys, gaps = np.take_along_axis(keys, best, 1), np.take_along_axis(gaps, best, 1)
    return keys


def filled_keys(x: np.ndarray, table: int, filled: np.ndarray, least: int) -> np.ndarray:
    """Each row's nearest keys of one hash, as many as hold ``least`` vectors together; -1 for the others.

    ``filled`` has the number of vectors under each key of each table.
    """
    keys = axis_keys(x, table, 1, filled.shape[1])
    held = filled[table][keys]
    return np.where((held > 0) & (held.cumsum(1) - held < least), keys, -1)


def hashed(vectors: DataFrame, name: str, tables: int, keys_of: Callable[[np.ndarray, int], np.ndarray]) -> DataFrame:
    """(table_no, key, name, vector): each vector under the keys that ``keys_of`` gives it in every table."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"]).astype(np.float64)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for table in range(tables):
                    keys = keys_of(x, table)
                    rows, at = np.nonzero(keys >= 0)
                    yield pd.DataFrame({"table_no": table, "key": keys[rows, at], name: batch[name].to_numpy()[rows], "vector": batch["vector"].to_numpy()[rows]})

    return vectors.mapInPandas(keyed, f"table_no int, key long, {name} long, vector array<double>")


def spread(rows: DataFrame, sizes: DataFrame, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
    """Deal each key's rows over its parts, and repeat them for each part of the other side."""
    part = F.pmod(F.xxhash64(own), F.col(own_parts)).cast("int")
    return rows.join(sizes, ["table_no", "key"]).withColumns({
        f"{own}_part": part, f"{other}_part": F.explode(F.sequence(F.lit(0), F.col(other_parts) - 1))}).drop(own_parts, other_parts)


def compared_by_key(base: DataFrame, probed: DataFrame, k: int) -> DataFrame:
    """(query, vec, score) for the k best vectors of ``base`` that each query of ``probed`` shares a key with."""
    parts = lambda n, most: F.ceil(F.col(n) / most).cast("int")
    counts = base.groupBy("table_no", "key").agg(F.count("*").alias("v")).join(
        probed.groupBy("table_no", "key").agg(F.count("*").alias("q")), ["table_no", "key"])
    sizes = stored(counts.select("table_no", "key", parts("v", GROUP_VECTORS).alias("vec_parts"), parts("q", GROUP_QUERIES).alias("query_parts")), "polytope-keys")
    group = ["table_no", "key", "vec_part", "query_part"]

    def compared(vectors: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(asking):
            return pd.DataFrame({"query": [], "vec": [], "score": []})
        return best_cosines(asking["query"].to_numpy(), np.stack(asking["vector"]), vectors["vec"].to_numpy(), np.stack(vectors["vector"]), k)

    found = spread(base, sizes, "vec", "vec_parts", "query", "query_parts").groupBy(*group).cogroup(
        spread(probed, sizes, "query", "query_parts", "vec", "vec_parts").groupBy(*group)
    ).applyInPandas(compared, "query long, vec long, score double")
    return stored(best_found(found, k), "polytope-found")


def best_found(found: DataFrame, k: int) -> DataFrame:
    """The k best vectors of each query, each once."""
    best = Window.partitionBy("query").orderBy(F.expr(RANKED_BY).desc(), "vec")
    found = found.groupBy("query", "vec").agg(F.max("score").alias("score"))
    return found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k).drop("place")


def cosine_neighbours(embeddings: DataFrame, k: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The k nearest rows found for every query of ``embeddings`` (vec_id, embedding).

    Queries are the rows whose vec_id is a multiple of QUERY_EVERY; every row but
    the query's own can be found. Returns query_id, rank, vec_id and score, the
    cosine; those that agree in DIGITS decimals tie, and ties go to the smaller vec_id. Vectors that are
    null or zero, or hold a null or an infinite component, take no part. Copies
    of a vector are found together. All vectors have the same length. A query
    gets fewer than k rows only if there are no more.

    Keys join more hashes as the table grows, so that the vectors under a key
    stay as many; each further hash takes three times the tables and eight
    times the probes to find as much. Queries that meet too few vectors so look
    under keys of one hash, which are few enough to count the vectors of each.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select("vec_id", vector.alias("vector")).filter(
        F.col("vec_id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    distinct, copies = (stored(x, "polytope-vectors") for x in distinct_vectors(rows, k))
    total, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    axes = 2 << max(0, (width or 1) - 1).bit_length()
    hashes = max(1, math.ceil(math.log(max(1, total) / KEY_VECTORS, axes)))
    more_tables, more_probes = tables * 3 ** (hashes - 1), probes * 8 ** (hashes - 1)

    queries = rows.filter(F.col("vec_id") % QUERY_EVERY == 0).select(F.col("vec_id").alias("query_id"), "vector")
    queries = stored(queries.join(distinct, "vector").select("query_id", F.col("vec").alias("query"), "vector"), "polytope-queries")
    asked = queries.select("query", "vector").dropDuplicates(["query"])
    keep = k + 1  # a query meets itself
    found = compared_by_key(
        hashed(distinct, "vec", more_tables, lambda x, table: axis_keys(x, table, hashes, 1)),
        hashed(asked, "query", more_tables, lambda x, table: axis_keys(x, table, hashes, more_probes)), keep)

    enough = found.groupBy("query").count().filter(F.col("count") >= keep)
    short = stored(asked.join(enough, "query", "left_anti"), "polytope-short")
    if not short.isEmpty():
        base = hashed(distinct, "vec", tables, lambda x, table: axis_keys(x, table, 1, 1))
        filled = np.zeros((tables, axes), np.int64)
        for table, key, n in base.groupBy("table_no", "key").count().collect():
            filled[table, key] = n
        further = compared_by_key(base, hashed(short, "query", tables, lambda x, table: filled_keys(x, table, filled, keep)), keep)
        found = best_found(found.union(further), keep)
    return nearest_ids(found, copies, queries.select("query_id", "query"), k, RANKED_BY)


def best_cosines(query: np.ndarray, asked: np.ndarray, vec: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k best cosines of each query, each computed the same way wherever the pair is met; ties go to the smaller vec.

    They are ranked by DIGITS decimals, so that vectors of one direction tie whatever their lengths.
    """
    lengths = lambda x: np.sqrt((x * x).sum(1))
    long, far = lengths(asked), lengths(vectors)
    units, best, most = (vectors / far[:, None]).T, [], min(k, len(vec))
    for start in range(0, len(query), QUERIES):
        scores = (asked[start : start + QUERIES] / long[start : start + QUERIES, None]) @ units
        last = np.partition(scores, len(vec) - most, axis=1)[:, len(vec) - most, None]
        # The product's last digits depend on the group.
        i, j = np.nonzero(scores >= last - 2 * 10.0**-DIGITS)
        i += start
        exact = np.concatenate([(asked[i[at : at + PAIRS]] * vectors[j[at : at + PAIRS]]).sum(1) for at in range(0, len(i), PAIRS)])
        exact /= long[i] * far[j]
        order = np.lexsort((vec[j], -np.round(exact, DIGITS), i))
        i, j, exact = i[order], j[order], exact[order]
        kept = np.arange(len(i)) - np.searchsorted(i, i) < k
        best.append(pd.DataFrame({"query": query[i[kept]], "vec": vec[j[kept]], "score": exact[kept]}))
    return pd.concat(best)


ship_by_value(sys.modules[__name__])
