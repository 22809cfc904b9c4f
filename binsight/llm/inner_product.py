"""Exact top-k search by inner product, longest vectors first.

Vectors are rotated onto the axes along which the collection varies most, so
that a partial sum over the first few axes is already most of a product. They
are kept in blocks by falling length. The first block gives each query a score
that its k-th result has at least; from then on, a block is only searched by
queries that its longest vector could still serve, and within a block the
partial sum plus the product of the remaining lengths (Cauchy-Schwarz) rules
out most vectors before their products are computed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binsight.llm.shared import stored
from binsight.llm.vectors import QUERY_EVERY, distinct_vectors, nearest_ids, usable
from binsight.session import ship_by_value

#: Components are counted in steps of 1 / STEPS.
STEPS = 256
#: Vectors and queries per block.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
#: Products computed at once.
PRODUCTS = 1 << 18
#: Share of the axes whose partial sums are taken first.
FIRST_AXES = 0.5


def main_axes(vectors: DataFrame) -> np.ndarray:
    """The right singular vectors of the collection, strongest first, from its summed outer products."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"]).astype(np.float64)
                total = total + x.T @ x
        if not np.isscalar(total):
            yield pd.DataFrame({"at": np.arange(total.size), "sum": total.ravel()})

    sums = vectors.select("vector").mapInPandas(products, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).toPandas()
    width = round(len(sums) ** 0.5)
    matrix = sums.sort_values("at")["sum"].to_numpy().reshape(width, width)
    return np.linalg.eigh(matrix)[1][:, ::-1] if width else np.zeros((0, 0))


def in_blocks(rows: DataFrame, name: str, size: int) -> DataFrame:
    """Blocks of some ``size`` rows (name, vector, floor) by falling length: block, longest, and the rows' columns as arrays.

    Lengths that differ by under one percent form a range. Small ranges share a
    block, and a large one is dealt over several by hash, also where all its
    vectors have one length.
    """
    rows = rows.withColumn("length", F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x))
    rows = rows.withColumn("range", F.floor(F.log2(F.col("length") + 1) * -64).cast("int"))
    # A length is a long, so there are at most 64 * 63 ranges.
    longer = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("range").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(longer), F.lit(0)))
    ranges = ranges.select("range", F.expr(f"(n - 1) div {size} + 1").alias("parts"), F.expr(f"before div {size}").alias("first"))
    part = F.pmod(F.xxhash64(name), F.col("parts"))
    blocks = rows.join(F.broadcast(ranges), "range").groupBy((F.col("first") + part).alias("block")).agg(
        F.sqrt(F.max("length").cast("double")).alias("longest"), F.min("floor").alias("lowest_floor"),
        F.collect_list(F.struct(F.col(name).alias("id"), "floor", "vector")).alias("rows"))
    return blocks.select("block", "longest", "lowest_floor", F.col("rows.id").alias("ids"), F.col("rows.floor").alias("floors"),
                         F.flatten("rows.vector").alias("vectors"))


def best_products(asked: np.ndarray, floors: np.ndarray, vectors: np.ndarray, axes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions (query, vector) and products of the k best vectors per query that reach its floor, and all ties of the last."""
    first = max(1, round(len(axes) * FIRST_AXES))
    turned, base = asked @ axes, vectors @ axes
    rest = lambda x: np.sqrt((x[:, first:] ** 2).sum(1))
    most = turned[:, :first] @ base[:, :first].T + np.outer(rest(turned), rest(base))
    i, j = np.nonzero(most >= floors[:, None] - 1)  # products are whole numbers, so 1 covers rounding
    scores = np.concatenate([(asked[i[at : at + PRODUCTS]] * vectors[j[at : at + PRODUCTS]]).sum(1) for at in range(0, len(i), PRODUCTS)] or [np.zeros(0)])
    order = np.lexsort((-scores, i))
    i, j, scores = i[order], j[order], scores[order]
    starts = np.searchsorted(i, np.arange(len(asked)))
    last = scores[np.minimum(starts + k - 1, np.append(starts[1:], len(i)) - 1)] if len(i) else np.zeros(len(asked))
    kept = (scores >= last[i]) & (scores >= floors[i])
    return i[kept], j[kept], scores[kept]


def top_inner_products(embeddings: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products for every query of ``embeddings`` (vec_id, embedding).

    A component x counts as the integer floor(STEPS * x). Queries are the rows
    whose vec_id is a multiple of QUERY_EVERY; candidates are all rows but the
    query's own. Returns query_id, rank, vec_id and score (a long); ties go to
    the smaller vec_id. Vectors that are null or hold a null or an infinite
    component take no part; zero vectors do. All vectors have the same length.
    """
    original = F.col("embedding").cast("array<double>")
    rows = embeddings.filter(F.col("vec_id").isNotNull() & usable(original)).select(
        "vec_id", F.transform(original, lambda x: F.floor(x * STEPS).cast("long")).alias("vector"))
    distinct, copies = (stored(x, "product-vectors") for x in distinct_vectors(rows, k))
    queries = rows.filter(F.col("vec_id") % QUERY_EVERY == 0).select(F.col("vec_id").alias("query_id"), "vector")
    queries = stored(queries.join(distinct, "vector").select("query_id", F.col("vec").alias("query"), "vector"), "product-queries")
    axes = main_axes(distinct)
    keep = k + 1  # a query may meet itself

    vectors = stored(in_blocks(distinct.withColumn("floor", F.lit(None).cast("double")), "vec", BLOCK_VECTORS), "product-blocks")
    asked = queries.select("query", "vector").dropDuplicates(["query"])

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, floors, asking, vec, base in zip(batch["query_ids"], batch["query_floors"], batch["query_vectors"], batch["ids"], batch["vectors"]):
                i, j, scores = best_products(
                    np.asarray(asking, np.float64).reshape(len(ids), -1), np.nan_to_num(np.asarray(floors, np.float64), nan=-np.inf),
                    np.asarray(base, np.float64).reshape(len(vec), -1), axes, keep)
                yield pd.DataFrame({"query": ids[i], "vec": vec[j], "score": scores.astype(np.int64)})

    def search(asked: DataFrame, blocks: DataFrame) -> DataFrame:
        """``asked`` (query, vector, floor) in the blocks that could reach a floor of theirs."""
        asking = in_blocks(asked, "query", BLOCK_QUERIES)
        numbers = blocks.select("block", "longest").agg(F.collect_list(F.struct("block", "longest")).alias("all"))
        asking = asking.select(F.col("longest").alias("longest_query"), "lowest_floor", *[F.col(c).alias(f"query_{c}") for c in ("ids", "floors", "vectors")])
        useful = lambda b: F.coalesce(b["longest"] * F.col("longest_query") >= F.col("lowest_floor") - 1, F.lit(True))
        # One row with a few bytes per block goes to every block of queries.
        pairs = asking.join(F.broadcast(numbers)).withColumn("block", F.explode(F.filter("all", useful)["block"])).drop("all")
        return pairs.join(blocks.select("block", "ids", "vectors"), "block").mapInPandas(searched, "query long, vec long, score long")

    first = stored(search(asked.withColumn("floor", F.lit(None).cast("double")), vectors.filter("block = 0")), "product-first")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    floors = first.withColumn("place", F.row_number().over(best)).filter(F.col("place") == keep).select("query", F.col("score").cast("double").alias("floor"))
    others = search(asked.join(floors, "query", "left"), vectors.filter("block > 0"))
    found = first.union(others).withColumn("place", F.row_number().over(best)).filter(F.col("place") <= keep).drop("place")
    return nearest_ids(found, copies, queries.select("query_id", "query"), k)


ship_by_value(sys.modules[__name__])
