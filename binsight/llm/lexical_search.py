"""Ranked search for words, with posting lists in blocks of similar documents.

A document's score for an item is the sum of its weights for the item's terms,
so its weights form one vector whatever the item is. Each task indexes the
documents it holds: a posting list per term, cut into blocks of documents that
resemble each other, and for each block the largest weight of every term in it.
The sum of these over an item's terms bounds every score in the block. Lists
are searched from the rarest term on, and a block is skipped only when its
bound is below the score that the item's last result has at least. A first
round over the rarest terms alone finds that score.

Tasks hold shares of the documents, not of the terms, so a term that every
document has makes no task large.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binsight.llm.shared import stored
from binsight.session import ship_by_value

RESULTS = 10
#: Items are searched in groups with about so many terms together.
GROUP_TERMS = 500_000
#: Documents indexed at once, and documents in a block.
INDEXED, BLOCK = 8192, 32
#: Lists per item that the first round looks at.
FIRST_LISTS = 3
#: Numbers that describe a document when blocks are formed.
TRAITS = 32
#: Weights are counted in steps of 1 / SCALE; LENGTH_SHARE percent of a document's length counts against it.
SCALE, LENGTH_SHARE = 1000, 90
NO_ID = 2**63 - 1

#: A to Z become lower case and everything else in ASCII but digits and letters a space. Other letters have no ASCII bytes.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and all other characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


class Vectors:
    """Sparse rows of whole numbers: for each row its terms in order, and their values."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.keys, self.terms, self.values, self.width = rows * width + terms, terms, values, width
        self.starts = np.searchsorted(rows, np.arange(rows[-1] + 2 if len(rows) else 1))

    def at(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The values of ``terms`` in ``rows``, 0 where there is none."""
        wanted = rows[:, None] * self.width + terms
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[place] == wanted, self.values[place], 0)

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For all values of ``rows``: the position in ``rows`` and the place in ``terms`` and ``values``."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        return owner, np.arange(len(owner)) + np.repeat(self.starts[rows] - sizes.cumsum() + sizes, sizes)


class Index:
    """Posting lists over some documents; a list gets its blocks when it is first searched."""

    def __init__(self, documents: Vectors):
        self.documents = documents
        rows = documents.keys // documents.width
        order = np.argsort(documents.terms, kind="stable")
        self.rows, self.lists = rows[order], np.searchsorted(documents.terms[order], np.arange(documents.width + 1))
        self.highest = np.zeros(documents.width, np.int64)
        np.maximum.at(self.highest, documents.terms, documents.values)
        traits = np.bincount(rows * TRAITS + documents.terms % TRAITS, documents.values, (rows[-1] + 1) * TRAITS).reshape(-1, TRAITS)
        self.traits = traits / np.maximum(np.linalg.norm(traits, axis=1, keepdims=True), 1)
        self.blocks: dict[int, tuple[np.ndarray, Vectors]] = {}

    def blocks_of(self, term: int) -> tuple[np.ndarray, Vectors]:
        """The list's documents with like ones next to each other, and the largest weights of each BLOCK of them."""
        if term not in self.blocks:
            rows = self.rows[self.lists[term] : self.lists[term + 1]]
            if len(rows) > BLOCK:
                centres = self.traits[rows[::BLOCK]]
                rows = rows[np.argsort((self.traits[rows] @ centres.T).argmax(1), kind="stable")]
            owner, places = self.documents.entries(rows)
            keys = owner // BLOCK * self.documents.width + self.documents.terms[places]
            order = np.argsort(keys, kind="stable")
            keys, first = np.unique(keys[order], return_index=True)
            largest = np.maximum.reduceat(self.documents.values[places][order], first)
            self.blocks[term] = rows, Vectors(keys // self.documents.width, keys % self.documents.width, largest, self.documents.width)
        return self.blocks[term]

    @staticmethod
    def better(best: list[tuple[int, int]], k: int, least: int, ids: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> list[tuple[int, int]]:
        """The k best of ``best`` and those of ``rows`` that score ``least`` or more."""
        reached = scores >= least
        return sorted([*best, *zip((-scores[reached]).tolist(), ids[rows[reached]].tolist())])[:k] if reached.any() else best

    def first_look(self, terms: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """``best`` and the documents with the rarest of ``terms`` here, the k best of them as (-score, id)."""
        terms = terms[self.highest[terms] > 0]
        rows = np.unique(np.concatenate([self.rows[self.lists[t] : self.lists[t + 1]] for t in terms[:FIRST_LISTS]] or [np.zeros(0, np.int64)]))
        return self.better(best, k, -best[-1][0] if len(best) == k else 1, ids, rows, self.documents.at(rows, terms).sum(1))

    def search(self, terms: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int, floor: int) -> list[tuple[int, int]]:
        """``best`` and all documents that reach ``floor``, the k best of them as (-score, id); ``terms`` are the item's, rarest first."""
        least = lambda: max(floor, -best[-1][0]) if len(best) == k else floor
        terms = terms[self.highest[terms] > 0]
        for n, term in enumerate(terms):
            # Documents with an earlier term were found in that term's list, or are too low.
            if self.highest[terms[n:]].sum() < least():
                break
            rows, largest = self.blocks_of(term)
            bounds = largest.at(np.arange((len(rows) - 1) // BLOCK + 1), terms[n:]).sum(1)
            for block in np.argsort(-bounds, kind="stable"):
                if bounds[block] < least():
                    break
                near = rows[block * BLOCK : (block + 1) * BLOCK]
                weights = self.documents.at(near, terms)
                new = ~weights[:, :n].any(1)
                best = self.better(best, k, least(), ids, near[new], weights[new].sum(1))
        return best


def counted_terms(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, its number of terms, and those of ``terms`` it has with their counts (32-bit integers)."""
    known = documents.sparkSession.sparkContext.broadcast(terms)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = known.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = terms_of(text)
                found = np.array(sorted((numbers[w], n) for w, n in Counter(words).items() if w in numbers), "<i4").reshape(-1, 2)
                rows.append((doc, len(words), found[:, 0].tobytes(), found[:, 1].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "size", "terms", "counts"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(counted, "doc_id long, size long, terms binary, counts binary")


def term_documents(counted: DataFrame, width: int) -> np.ndarray:
    """How many documents have each term."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<i4"), minlength=width)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"term": seen, "n": total[seen]})

    sums = counted.select("terms").mapInPandas(summed, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(width, np.int64)
    total[sums["term"].to_numpy("i8")] = sums["n"]
    return total


def _searched(documents: DataFrame, items: pd.DataFrame, k: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each task for ``items`` (item, terms)."""
    vocabulary = {t: n for n, t in enumerate(sorted({t for terms in items["terms"] for t in terms}))}
    counted = stored(counted_terms(documents, vocabulary), "search-terms")
    total, length = counted.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    having = term_documents(counted, len(vocabulary))
    weights = np.array([math.floor(SCALE * math.log((2 * total + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    rarest = [np.array(sorted({vocabulary[t] for t in terms}, key=lambda t: (-weights[t], t)), np.int64) for terms in items["terms"]]
    session = documents.sparkSession.sparkContext
    shared = session.broadcast((weights, list(zip(items["item"].tolist(), rarest))))

    def search(floors: Broadcast | None) -> DataFrame:
        """The best documents of each task; without ``floors``, those of the first round."""

        def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            weights, asked = shared.value
            least = floors.value if floors else {}
            best: dict[int, list[tuple[int, int]]] = {item: [] for item, _ in asked}
            for batch in batches:
                for at in range(0, len(batch), INDEXED):
                    part = batch.iloc[at : at + INDEXED]
                    terms, counts = (np.frombuffer(b"".join(part[c]), "<i4").astype(np.int64) for c in ("terms", "counts"))
                    if not len(terms):
                        continue
                    rows = np.repeat(np.arange(len(part)), part["terms"].map(len).to_numpy() // 4)
                    against = 100 - LENGTH_SHARE + LENGTH_SHARE * part["size"].to_numpy("i8") * total // length
                    values = weights[terms] * (1_000_000 * SCALE * counts // (SCALE * counts + 8 * against[rows]))
                    index = Index(Vectors(rows, terms, values, len(weights)))
                    ids = part["doc_id"].fillna(NO_ID).to_numpy("i8")
                    for item, wanted in asked:
                        if floors:
                            best[item] = index.search(wanted, ids, best[item], k, least.get(item, 1))
                        else:
                            best[item] = index.first_look(wanted, ids, best[item], k)
            found = [(item, doc, -score) for item, rows in best.items() for score, doc in rows]
            yield pd.DataFrame(found, columns=["item", "doc_id", "score"]).astype("int64")

        return counted.mapInPandas(searched, "item long, doc_id long, score long")

    last = best_of(search(None), k).filter(F.col("rank") == k).select("item", "score").toPandas()
    return search(session.broadcast(dict(zip(last["item"].tolist(), last["score"].tolist()))))


def best_of(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The k best of ``documents`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank, doc_id and score (a whole number above 0). Equal
    scores rank by doc_id, null last. A term weighs more the fewer documents
    have it, counts less with each repetition, and less in a long document.
    Rows that share an item_id are one item with the terms of all. Repeated
    documents each have a rank. Null and empty texts have no terms: as items
    they find nothing, as documents they are never found. An empty table on
    either side gives an empty result.
    """
    spark = documents.sparkSession
    words = F.udf(lambda text: list(set(terms_of(text))), "array<binary>")
    items = items.select("item_id", words("text").alias("terms"))
    items = items.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).filter(F.size("terms") > 0)
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "search-items")
    groups = math.ceil((items.agg(F.sum(F.size("terms"))).first()[0] or 0) / GROUP_TERMS)
    found = spark.createDataFrame([], "item long, doc_id long, score long")
    for group in range(groups):
        part = items.filter(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).select("item", "terms").toPandas()
        if len(part):
            found = found.union(_searched(documents, part, k))
    return best_of(found, k).join(items.select("item", "item_id"), "item").select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


ship_by_value(sys.modules[__name__])
