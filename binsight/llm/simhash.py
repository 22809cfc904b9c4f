"""SimHash near-duplicates, linked through a hierarchical index in Gray order.

Distinct fingerprints are sorted by their rank in the Gray code, in which
neighbours differ in few bits. A run of neighbours becomes a leaf that keeps
the bits all its members share (a mask and their pattern); runs of leaves
become nodes of the next level in the same way. Two groups whose shared bits
already differ in more places than allowed hold no linked fingerprints, so the
index is compared with itself from the top down and such pairs of groups go
whole. Only the leaves that remain compare fingerprints.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binsight.llm.components import connected_components
from binsight.llm.shared import same, stored
from binsight.session import ship_by_value

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Members of an index node.
FAN_OUT = 64
#: An index level of up to so many nodes is grouped in one task.
ONE_TASK = 65_536
#: Shingles whose bits are counted at once.
COUNTED = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, 0 if it has no words.

    Words are runs of anything but ASCII white space; A to Z count as lower
    case. A bit is set if more than half of the shingle hashes have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, COUNTED):
        spans = zip(starts[at : min(at + COUNTED, n)], ends[min(len(words), shingle_words) - 1 + at :])
        hashes = np.array([xxhash.xxh64_intdigest(joined[s : e - 1], SEED) for s, e in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch["text"]], "u8")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": bits.view("i8")})

    return documents.select("doc_id", "text").mapInPandas(hashed, "doc_id long, fingerprint long")


def gray_rank(bits: Column) -> Column:
    """The place of a 64-bit pattern in the Gray code, as a long that sorts like it."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(2**63)))


def _grouped(rows: DataFrame, one_task: bool) -> DataFrame:
    """Nodes of up to FAN_OUT neighbours in order of ``id``; a node's id is its first member's.

    ``rows`` have id, mask and pattern. A node also has its members' ids, masks
    and patterns.
    """

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if whole := len(rest) // FAN_OUT * FAN_OUT:
                yield packed(rest.iloc[:whole])
                rest = rest.iloc[whole:]
        if rest is not None and len(rest):
            yield packed(rest)

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        starts = np.arange(0, len(rows), FAN_OUT)
        columns = {c: rows[c].to_numpy("i8") for c in ("id", "mask", "pattern")}
        ones, zeros = (np.bitwise_and.reduceat(columns["mask"] & p, starts) for p in (columns["pattern"], ~columns["pattern"]))
        return pd.DataFrame({"id": columns["id"][starts], "mask": ones | zeros, "pattern": ones}
                            | {f"{c}s": [v[s : s + FAN_OUT] for s in starts] for c, v in columns.items()})

    schema = "id long, mask long, pattern long, ids array<long>, masks array<long>, patterns array<long>"
    rows = rows.select("id", "mask", "pattern")
    rows = rows.coalesce(1) if one_task else rows.repartitionByRange("id")
    return rows.sortWithinPartitions("id").mapInPandas(nodes, schema)


def _near(a: str, b: str, max_bits: int) -> Column:
    """Whether the bits that both groups share differ in few enough places."""
    differing = F.col(f"{a}.pattern").bitwiseXOR(F.col(f"{b}.pattern"))
    return F.bit_count(differing.bitwiseAND(F.col(f"{a}.mask")).bitwiseAND(F.col(f"{b}.mask"))) <= max_bits


def _spanning(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Positions of links enough to connect whatever all the links (a, b) connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        if (x := root(x)) != (y := root(y)):
            parent[x] = y
            kept.append(k)
    return kept


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that differ in at most ``max_bits`` bits.

    Not every such pair is a row, but the rows connect whatever the pairs do.
    """
    bits = F.col("fingerprint")
    leaves = fingerprints.select("fingerprint").distinct().select(
        gray_rank(bits).alias("id"), F.lit(-1).cast("long").alias("mask"), bits.alias("pattern"))
    levels = [stored(_grouped(leaves, one_task=False), "simhash-index")]
    while (nodes := levels[-1].count()) > FAN_OUT:
        levels.append(stored(_grouped(levels[-1], nodes <= ONE_TASK), "simhash-index"))

    # The top level has at most FAN_OUT nodes; below it, only children of near pairs meet.
    top = levels[-1].select("id", "mask", "pattern")
    everyone = top.agg(F.collect_list(F.struct("id", "mask", "pattern")).alias("all"))
    pairs = (
        everyone.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
        .filter((F.col("a.id") <= F.col("b.id")) & _near("a", "b", max_bits)).select(F.col("a.id").alias("left"), F.col("b.id").alias("right"))
    )
    members = F.explode(F.arrays_zip(F.col("ids").alias("id"), F.col("masks").alias("mask"), F.col("patterns").alias("pattern")))
    for level in levels[:0:-1]:
        children = level.select(F.col("id").alias("parent"), members.alias("child"))
        lefts = pairs.join(children.toDF("left", "a"), "left")
        near = (F.col("right") == F.col("parent")) & (F.col("a.id") <= F.col("b.id")) & _near("a", "b", max_bits)
        pairs = stored(lefts.join(children.toDF("parent", "b"), near).select(F.col("a.id").alias("left"), F.col("b.id").alias("right")),
                       "simhash-pairs")

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros((2, 0), "i8")]
            for a, b in zip(batch["a"], batch["b"]):
                i, j = np.nonzero(np.bitwise_count((a[:, None] ^ b[None, :]).view("u8")) <= max_bits)
                apart = a[i] != b[j]
                links = np.stack([a[i[apart]], b[j[apart]]])
                found.append(links[:, _spanning(*links)] if links.shape[1] > 1 else links)
            yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b"])

    texts = levels[0].select("id", "patterns")
    leaf_pairs = pairs.join(texts.toDF("left", "a"), "left").join(texts.toDF("right", "b"), "right").select("a", "b")
    return leaf_pairs.mapInPandas(linked, "a long, b long")


def simhash_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``documents``: doc_id, fingerprint (long) and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id reachable over links. Null and empty
    texts and texts of white space have fingerprint 0 and are linked like any
    other. A null doc_id never names a group unless it is alone in it; repeated
    rows each get a row. An empty table gives an empty result.
    """
    prints = stored(with_fingerprints(documents, shingle_words), "simhash-prints")
    groups = connected_components(fingerprint_links(prints, max_bits))
    # One row per distinct fingerprint first: copies may be very many.
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc"))
    smallest = smallest.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "fingerprint").alias("_root"), "doc")
    named = smallest.groupBy(F.col("_root").alias("root")).agg(F.min("doc").alias("component_id"))
    named = smallest.join(named, F.col("_root") == F.col("root")).select("_print", "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("_print")).select("doc_id", "fingerprint", "component_id")


def one_per_group(documents: DataFrame) -> DataFrame:
    """``documents`` without those that have a near copy with a smaller doc_id."""
    kept = simhash_groups(documents).filter(same(F.col("doc_id"), F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return documents.join(kept, same(F.col("doc_id"), F.col("_kept")), "left_semi")


ship_by_value(sys.modules[__name__])
