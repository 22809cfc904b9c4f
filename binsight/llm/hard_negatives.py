"""Hard negatives for contrastive training, found through angles to reference directions.

For an anchor, rows of its own label that score highest are positives; rows of
other labels that score a little lower than a positive are hard negatives.
Both are the same question: which rows of the right label come first within a
window of scores?

Every vector keeps its angles to a few reference directions. Angles obey the
triangle inequality, so the angles of two vectors to one direction bound the
angle between them, and its cosine times both lengths bounds their product.
Only where these bounds overlap a window are products worked out. Vectors lie
in cells by their nearest direction, and whole cells are ruled out in the same
way first.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binsight.llm.shared import stored
from binsight.llm.vectors import QUERY_EVERY, usable
from binsight.session import ship_by_value

#: Components are counted in steps of 1 / STEPS.
STEPS = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Reference directions, and the rows among which they are chosen.
DIRECTIONS, SAMPLE = 16, 4096
#: Vectors and anchors that are compared in one group, and anchors at once.
GROUP_VECTORS, GROUP_ANCHORS, ANCHORS = 4096, 1024, 64
#: Cosines from angles are right to far less than this.
SLACK = 1e-5

_PLACED = "vec_id long, label int, vector array<long>, length double, angles array<double>, cell int"


def reference_directions(rows: DataFrame) -> np.ndarray:
    """DIRECTIONS unit vectors that lie far from each other, out of SAMPLE rows chosen by hash; they repeat if rows are few."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    x = np.stack([*sample, np.ones_like(sample.iloc[0])] if len(sample) else [np.ones(1)]).astype(np.float64)
    x = x[(x != 0).any(1)]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    chosen, nearest = [0], x @ x[0]
    while len(chosen) < DIRECTIONS:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, x @ x[chosen[-1]])
    return x[chosen]


def with_angles(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add length, angles to the directions and cell; a zero vector has right angles to all."""

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"]).astype(np.float64)
                length = np.linalg.norm(x, axis=1)
                angles = np.arccos(np.clip(x @ directions.T / np.where(length, length, 1)[:, None], -1, 1))
                yield batch.assign(length=length, angles=list(angles), cell=angles.argmin(1))

    return rows.select("vec_id", "label", "vector").mapInPandas(placed, _PLACED)


def cell_bounds(length: np.ndarray, angles: np.ndarray, cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest product of vectors (rows) with any in each of ``cells`` (columns)."""
    shortest, longest = cells["shortest"].to_numpy(), cells["longest"].to_numpy()
    smallest, largest = (np.array([*cells[c]], np.float64).reshape(-1, DIRECTIONS) for c in ("smallest", "largest"))
    own = angles[:, None]
    near = np.maximum(own - largest, smallest - own).max(2, initial=0)
    far = np.minimum(own + largest, 2 * math.pi - own - smallest).min(2, initial=math.pi)
    bottom, top = np.cos(far) - SLACK, np.cos(near) + SLACK
    return (length[:, None] * np.where(bottom < 0, longest, shortest) * bottom,
            length[:, None] * np.where(top > 0, longest, shortest) * top)


def vector_bounds(length: np.ndarray, angles: np.ndarray, lengths: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest product that the angles of vectors (rows) and others (columns) allow."""
    bottom, top = np.full((len(angles), len(others)), -1, np.float32), np.full((len(angles), len(others)), 1, np.float32)
    trigonometric = [f(x).astype(np.float32).T for x in (angles, others) for f in (np.cos, np.sin)]
    for cos, sin, other_cos, other_sin in zip(*trigonometric):
        # Cosines of the sum and of the difference of both angles.
        c, s = np.outer(cos, other_cos), np.outer(sin, other_sin)
        np.maximum(bottom, c - s, out=bottom)
        np.minimum(top, c + s, out=top)
    both = np.outer(length, lengths)
    return both * (bottom - SLACK), both * (top + SLACK)


def best_in_windows(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
    """The first k of ``rows`` in every window of ``anchors``, by score and then vec_id, out of those with the right label."""
    vec, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"])
    length, angles = rows["length"].to_numpy(), np.stack(rows["angles"])
    # Doubles multiply faster and are exact for whole numbers below 2**53.
    exact = np.float64 if length.max() * anchors["length"].max() < 2**52 else np.int64
    vectors, found = vectors.astype(exact), []
    for at in range(0, len(anchors), ANCHORS):
        part = anchors.iloc[at : at + ANCHORS]
        bottom, top = vector_bounds(part["length"].to_numpy(), np.stack(part["angles"]), length, angles)
        lowest, highest = (np.array([f(w) for w in part[c]]) for f, c in ((min, "lows"), (max, "highs")))
        overlapping = (top >= lowest[:, None]) & (bottom <= highest[:, None])
        overlapping &= ((part["label"].to_numpy()[:, None] == labels) == same_label) & (part["anchor"].to_numpy()[:, None] != vec)
        useful = np.flatnonzero(overlapping.any(0))
        products = np.stack(part["vector"]).astype(exact) @ vectors[useful].T
        for anchor, lows, highs, mine, scores in zip(part["anchor"], part["lows"], part["highs"], overlapping[:, useful], products):
            near, scores = useful[mine], scores[mine]
            for window, (low, high) in enumerate(zip(lows, highs)):
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside) > k:
                    inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
                first = inside[np.lexsort((vec[near[inside]], -scores[inside]))[:k]]
                found += [(anchor, window, v, s) for v, s in zip(vec[near[first]].tolist(), scores[first].tolist())]
    return pd.DataFrame(found, columns=["anchor", "window", "vec_id", "score"])


def first_in_windows(anchors: DataFrame, rows: DataFrame, cells: pd.DataFrame, same_label: bool, k: int, at_home: bool = False) -> DataFrame:
    """(anchor, window, vec_id, score, rank): the first k of ``rows`` in each window of scores of each anchor.

    ``anchors`` has what with_angles adds and the windows' ends, lows and highs.
    ``rows`` also have the part of their cell; ``cells`` has a line per cell
    with its ranges and number of parts. With ``at_home``, an anchor only looks
    in its own cell.
    """
    numbers, parts = cells["cell"].to_numpy(), cells["parts"].to_numpy()

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                bottom, top = cell_bounds(batch["length"].to_numpy(), np.stack(batch["angles"]), cells)
                lowest, highest = (np.array([f(w) for w in batch[c]]) for f, c in ((min, "lows"), (max, "highs")))
                useful = (top >= lowest[:, None]) & (bottom <= highest[:, None])
                if at_home:
                    useful = batch["cell"].to_numpy()[:, None] == numbers
                row, cell = np.nonzero(useful)
                yield batch.iloc[row].assign(cell=numbers[cell], parts=parts[cell])

    def compared(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if len(anchors) and len(rows):
            return best_in_windows(anchors, rows, same_label, k)
        return pd.DataFrame({"anchor": [], "window": [], "vec_id": [], "score": []})

    # A group holds one part of a cell and one share of the anchors, so neither a full cell nor many anchors make it large.
    shares = max(1, math.ceil(anchors.count() / GROUP_ANCHORS))
    columns = "anchor long, label int, vector array<long>, length double, angles array<double>, lows array<double>, highs array<double>, cell int"
    asked = (
        anchors.select(*[c.split()[0] for c in columns.split(", ")]).mapInPandas(sent, f"{columns}, parts int")
        .withColumns({"share": F.pmod(F.xxhash64("anchor"), F.lit(shares)).cast("int"), "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))})
    )
    group = ["cell", "part", "share"]
    dealt = rows.join(asked.select(*group).distinct().toDF(*group), ["cell", "part"])
    found = asked.groupBy(*group).cogroup(dealt.groupBy(*group)).applyInPandas(compared, "anchor long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every anchor of ``embeddings`` (vec_id, embedding, label) and each of its positives.

    A component x counts as the integer floor(STEPS * x), and a row's score is
    its inner product with the anchor. Higher scores come first, ties by vec_id.
    Anchors are the rows whose vec_id is a multiple of QUERY_EVERY, an anchor's
    positives the first POSITIVES other rows of its label. Negatives are the
    first NEGATIVES rows of other labels that score from LEAST_PERCENT to
    MOST_PERCENT of the positive's score; below a score of 0 there are none.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows with a null id or label, or a vector that is null or
    holds a null or an infinite component, take no part. Of rows that share a
    vec_id, one counts. All vectors have the same length. An empty table gives
    an empty result.
    """
    original = F.col("embedding").cast("array<double>")
    rows = embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(original)).select(
        "vec_id", F.col("label").cast("int").alias("label"), F.transform(original, lambda x: F.floor(x * STEPS).cast("long")).alias("vector"))
    once = Window.partitionBy("vec_id").orderBy("label", "vector")
    rows = stored(rows.withColumn("copy", F.row_number().over(once)).filter("copy = 1").drop("copy"), "negatives-vectors")
    rows = stored(with_angles(rows, reference_directions(rows)), "negatives-angles")

    # A line per direction, whatever the number of rows.
    range_of = lambda end: F.array(*[end(F.get("angles", F.lit(n))) for n in range(DIRECTIONS)])
    cells = rows.groupBy("cell").agg(
        F.ceil(F.count("*") / GROUP_VECTORS).cast("int").alias("parts"), F.min("length").alias("shortest"), F.max("length").alias("longest"),
        range_of(F.min).alias("smallest"), range_of(F.max).alias("largest")).toPandas()
    parts = dict(zip(cells["cell"].tolist(), cells["parts"].tolist())) or {0: 1}
    of_cell = F.element_at(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]), F.col("cell"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), of_cell).cast("int"))

    anchors = rows.filter(F.col("vec_id") % QUERY_EVERY == 0).withColumnRenamed("vec_id", "anchor").drop("part")
    anywhere = anchors.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    # The anchor's own cell shows what the last positive scores at least.
    near = first_in_windows(anywhere, rows, cells, True, POSITIVES, at_home=True)
    floors = stored(near.filter(F.col("rank") == POSITIVES).select("anchor", F.array(F.col("score").cast("double")).alias("floor")), "negatives-floors")
    asked = anywhere.join(floors, "anchor", "left").withColumn("lows", F.coalesce("floor", "lows"))
    positives = stored(first_in_windows(asked, rows, cells, True, POSITIVES).select(
        "anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window")), "negatives-positives")

    # Ranks number an anchor's windows. Scores only fall with them, so those below 0 are the last.
    share_of = lambda percent: F.transform("scores", lambda score: score * percent / 100)
    asked = positives.filter("positive_score >= 0").groupBy("anchor").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("window", "positive_score"))), lambda p: p["positive_score"]).alias("scores"))
    asked = asked.join(anchors, "anchor").withColumns({"lows": share_of(LEAST_PERCENT), "highs": share_of(MOST_PERCENT)})
    negatives = first_in_windows(stored(asked, "negatives-windows"), rows, cells, False, NEGATIVES).select("anchor", "window", "rank", "vec_id", "score")
    return positives.join(negatives, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


ship_by_value(sys.modules[__name__])
