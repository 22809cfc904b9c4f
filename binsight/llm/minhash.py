"""Near-duplicate documents by MinHash, with candidates tested in sequence.

A document is the set of its word shingles, and MinHash signatures agree in
each place with a probability that is the similarity of two sets. Documents
that agree in a whole band of places share a key. Of the documents under a key,
a few leading ones are paired with all others: pairs are compared one batch of
places after the other, and a pair is given up as soon as the posterior
probability that it is similar enough falls below a small chance of a miss.
What survives is verified on the full sets.

Copies of one text would make all pairs of each other. So equal sets take part
once, turns with more and more leaders go on only under keys whose documents
are not connected yet, and a small sketch of each set rules out pairs that are
just too different for a link before they are made.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binsight.llm.components import connected_components
from binsight.llm.shared import same, stored
from binsight.session import ship_by_value

SHINGLE_WORDS = 4
#: Links need this share of their united shingles in common, in percent.
SIMILAR_PERCENT = 80
#: A signature has BANDS bands of BAND_PLACES places; 2 in 100,000 pairs at the limit share no band.
BANDS, BAND_PLACES = 27, 5
#: Places compared at once, and the chance at which a similar pair may be given up.
BATCH_PLACES, MISS = 27, 1e-5
#: Leaders per key grow by this factor with each turn.
MORE_LEADERS = 8
#: 64-bit parts of a set's sketch.
SKETCH_PARTS = 16
#: Most bits of the filter that tells which texts are read again; there are 16 per text up to then.
FILTER_BITS = 1 << 27
#: Up to so many pairs are sent to the sets that they need, instead of shuffling all sets.
FEW_PAIRS = 500_000
SEED = 42
#: Shingles hashed at once, and words whose hashes a Python worker remembers.
HASHED, REMEMBERED = 2048, 1_000_000

_random = np.random.default_rng(SEED)
_FACTORS, _SHIFTS = (_random.integers(0, 2**64, BANDS * BAND_PLACES, np.uint64, endpoint=False) for _ in range(2))
_FACTORS |= np.uint64(1)
_JOINING = _random.integers(0, 2**64, 64, np.uint64, endpoint=False) | np.uint64(1)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word, SEED)
        return value


_hashes = _Hashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread what differs in any bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles.

    Words are runs of anything but ASCII white space; A to Z count as lower
    case. A text with fewer words than a shingle has one, of all its words.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))
    n = min(len(hashes), words)
    joined = sum((hashes[k : len(hashes) - n + 1 + k] * _JOINING[k] for k in range(n)), np.uint64(n))
    return np.unique(mixed(joined)) if n else np.zeros(0, np.uint64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each place, the 32-bit minimum of the set's hashes under that place's own hash function."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), HASHED):
        np.minimum(least, (hashes[at : at + HASHED, None] * _FACTORS + _SHIFTS).min(0), out=least)
    return (mixed(least) >> np.uint64(32)).astype("<u4")


def sketch(hashes: np.ndarray) -> np.ndarray:
    """For each of 64 * SKETCH_PARTS slots a bit: whether an odd number of the set's hashes falls into it.

    A hash that two sets share changes neither or both, so they differ in at
    most as many bits as there are hashes that only one of them has.
    """
    slots = np.bincount((hashes % np.uint64(64 * SKETCH_PARTS)).astype(np.int64), minlength=64 * SKETCH_PARTS)
    return np.packbits((slots % 2).astype(bool)).view("i8")


def with_keys(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: doc_id, n_shingles, content (equal for equal sets, null for empty ones) and keys."""

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                if not len(found := shingles(text, words)):
                    rows.append((doc, 0, None, None))
                    continue
                bands = signature(found).astype(np.uint64).reshape(BANDS, BAND_PLACES)
                keys = mixed((bands * _JOINING[:BAND_PLACES]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                rows.append((doc, len(found), xxhash.xxh3_128_digest(found.tobytes()), keys.view("i8")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "keys"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(keyed, "doc_id long, n_shingles long, content binary, keys array<long>")


def least_matches(places: int, percent: int = SIMILAR_PERCENT, miss: float = MISS) -> int:
    """The fewest of ``places`` that must agree for a similarity of ``percent`` to have a posterior above ``miss``.

    All similarities are equally likely beforehand. Then the posterior that the
    similarity reaches a limit, after m agreements in n places, is the chance of
    at most m successes in n + 1 trials at that limit.
    """
    limit, total = percent / 100, 0.0
    for m in range(places + 1):
        total += math.comb(places + 1, m) * limit**m * (1 - limit) ** (places + 1 - m)
        if total > miss:
            return m
    return places


def likely_pairs(pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b, a_signature, b_signature) that stay likely through all batches of places."""
    turns = [(end - BATCH_PLACES, end, least_matches(end)) for end in range(BATCH_PLACES, len(_FACTORS) + 1, BATCH_PLACES)]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c]), "<u4").reshape(len(batch), -1) for c in ("a_signature", "b_signature"))
            left, matches = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for start, end, least in turns:
                matches[left] += (a[left, start:end] == b[left, start:end]).sum(1)
                left = left[matches[left] >= least]
            yield batch.iloc[left][["a", "b"]]

    return pairs.mapInPandas(compared, "a long, b long")


def full_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, shingles, signature, sketch) for the rows of ``wanted`` (node, doc, content), read again from their texts.

    A filter of bits by doc_id, whose size is bounded, leaves out most other
    texts where they are read, so that no text is shuffled. The contents
    decide in the end.
    """
    bits = min(FILTER_BITS, 1 << max(15, (16 * wanted.count()).bit_length()))
    slot = lambda doc: F.pmod(F.xxhash64(doc), F.lit(bits))
    # Bits are numbered from 1.
    blocks = wanted.select((slot("doc") + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    is_wanted = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for block in blocks:
        is_wanted[block["block"] - 1] = np.frombuffer(block["bits"], np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(is_wanted.reshape(-1))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["slot"].to_numpy(np.int64)
            sets = [shingles(t, words) for t in batch["text"][(shared.value[at >> 3] >> (at & 7) & 1).astype(bool)]]
            sets = [s for s in sets if len(s)]
            yield pd.DataFrame({"found": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "shingles": [s.view("i8") for s in sets],
                                "signature": [signature(s).tobytes() for s in sets], "sketch": [sketch(s) for s in sets]}, dtype=object)

    sets = documents.select("text", slot("doc_id").alias("slot")).mapInPandas(
        cut, "found binary, shingles array<long>, signature binary, sketch array<long>").dropDuplicates(["found"])
    return sets.join(wanted, F.col("found") == F.col("content")).select("node", "shingles", "signature", "sketch")


def with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with that column of ``sets`` for each side, as a_column and b_column."""
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("of"))
    sides = F.broadcast(sides) if pairs.count() <= FEW_PAIRS else sides
    found = sets.select("node", column).join(sides, F.col("node") == F.col("of"))
    return found.groupBy("a", "b").agg(*[F.first(F.when(F.col("node") == F.col(side), F.col(column)), ignorenulls=True).alias(f"{side}_{column}") for side in "ab"])


def similar(common: Column, sizes: Column) -> Column:
    """Whether two sets are linked, from the size of their intersection and the sum of their sizes."""
    return common * 100 >= (sizes - common) * SIMILAR_PERCENT


def similar_links(documents: DataFrame, sets: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame | None:
    """(node, component) for the ``sets`` (node, doc, content, keys) that are linked to others, or None.

    Under each key, MORE_LEADERS times as many leaders as in the turn before are
    paired with the documents behind them, unless both are connected already.
    Those that share most keys with others lead, since edited copies are like
    their original rather than like each other. Keys are done when all their
    documents are connected or have led.
    """
    keyed = sets.select("node", F.explode("keys").alias("key"))
    members = stored(keyed.withColumn("size", F.count("*").over(Window.partitionBy("key"))).filter("size > 1"), "minhash-members")
    reach = stored(members.groupBy(F.col("node").alias("of")).agg(F.sum("size").alias("reach")), "minhash-reach")
    wanted = stored(sets.select("node", "doc", "content").join(reach, F.col("node") == F.col("of"), "left_semi"), "minhash-wanted")
    contested = stored(full_sets(documents, wanted, words), "minhash-sets")
    members = stored(members.join(reach, F.col("node") == F.col("of")).select(
        "key", "size", F.struct(-F.col("reach"), "node").alias("place"), "node"), "minhash-places")
    parts = [f"part_{k}" for k in range(SKETCH_PARTS)]
    sketches = contested.select(F.col("node").alias("of"), F.size("shingles").alias("n"), *[F.col("sketch")[k].alias(part) for k, part in enumerate(parts)])

    links, components, leaders, led = None, None, 1, 0
    while True:
        open_keys = members.filter(F.col("size") > led + 1).withColumn("component", F.col("node"))
        if components is not None:
            open_keys = open_keys.join(components.withColumnsRenamed({"node": "of", "component": "group"}), F.col("node") == F.col("of"), "left")
            open_keys = open_keys.withColumn("component", F.coalesce("group", "node")).drop("of", "group")
            apart = open_keys.groupBy(F.col("key").alias("apart")).agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
            open_keys = open_keys.join(apart, F.col("key") == F.col("apart"), "left_semi")
        open_keys = stored(open_keys.select("key", "place", "node", "component"), "minhash-open")
        if open_keys.isEmpty():
            return components
        order = Window.partitionBy("key").orderBy("place")
        leading = open_keys.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= leaders).filter(F.col("rank") > led)
        possible = (F.col("place") > F.col("ahead")) & (F.col("component") != F.col("group"))
        if led:
            # One leader per key makes no more pairs than there are members; more of them could.
            open_keys, leading = (rows.join(sketches, F.col("node") == F.col("of")).drop("of") for rows in (open_keys, leading))
            differing = sum((F.bit_count(F.col(part).bitwiseXOR(F.col(f"a_{part}"))) for part in parts), F.lit(0))
            sizes = F.col("n") + F.col("a_n")
            possible = possible & similar((sizes - differing) / 2, sizes)
        leading = leading.drop("rank").withColumnsRenamed({"key": "of", "place": "ahead", "node": "a", "component": "group"} | {c: f"a_{c}" for c in ["n", *parts]})
        pairs = stored(open_keys.join(leading, (F.col("key") == F.col("of")) & possible).select("a", F.col("node").alias("b")).distinct(), "minhash-pairs")
        likely = stored(likely_pairs(with_both(pairs, contested, "signature")), "minhash-likely")
        linked = similar(F.size(F.array_intersect("a_shingles", "b_shingles")), F.size("a_shingles") + F.size("b_shingles"))
        found = stored(with_both(likely, contested, "shingles").filter(linked).select("a", "b"), "minhash-links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            components = connected_components(links)
        leaders, led = leaders * MORE_LEADERS, leaders


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked if they share SIMILAR_PERCENT of their united shingles;
    component_id is the smallest doc_id reachable over links, and the document
    of that id is kept. Null and empty texts have no shingles and are linked
    with nothing. A null doc_id never names a group unless it is alone in it.
    Repeated rows each get a row. An empty table gives an empty result.
    """
    prints = stored(with_keys(documents, words).withColumn("node", F.monotonically_increasing_id()), "minhash-keys")
    contents = stored(prints.filter("n_shingles > 0").groupBy(F.col("content").alias("of")).agg(
        F.min("node").alias("first"), F.min("doc_id").alias("smallest")), "minhash-contents")
    sets = prints.join(contents.select("first"), F.col("node") == F.col("first"), "left_semi").withColumnRenamed("doc_id", "doc")
    linked = similar_links(documents, sets, words)
    if linked is not None:
        contents = contents.join(linked, F.col("first") == F.col("node"), "left").withColumn("first", F.coalesce("component", "first"))
        named = contents.groupBy(F.col("first").alias("group")).agg(F.min("smallest").alias("component_id"))
        contents = contents.join(named, F.col("first") == F.col("group"))
    else:
        contents = contents.withColumn("component_id", F.col("smallest"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return prints.select("doc_id", "n_shingles", "content").join(contents.select("of", "component_id"), F.col("content") == F.col("of"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), same(F.col("doc_id"), component).alias("kept"))


ship_by_value(sys.modules[__name__])
