"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are put in a repeatable shuffled order and read as one
stream of words, cut into blocks of equal length. The schedule has one slot per
block to take. Slot ``i`` has the point ``i * step mod slots``, where ``step``
is near the golden section of the slot count and shares no divisor with it, so
the points visit every position once and spread evenly over any stretch of the
schedule. A point lies in one source's stretch of the cumulative weights; the
slot's rank among that source's slots says which block it takes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binsight.llm.shared import running_total, same, stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 1024
#: Slots that one row stands for before they are listed one by one.
SLOT_RUN = 4096
#: Consecutive slots that are ranked together.
RANK_RUN = 65_536

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: its number, size and target in words.

    Sources in code point order, null last, take the weights in turn. The
    targets share the sum of all sizes by weight; a source whose share would
    pass ``max_repeats`` times its size stops there and the others share the
    rest. With sources sorted by limit over weight, those that stop are a
    leading run, which one pass over the (few) sources finds.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_repeats
    by_ratio = Window.orderBy("ratio", "source_no")
    sources = (
        sources.withColumns({"weight": weight.cast("double"), "limit": limit.cast("double")})
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumns({
            "total": F.sum("source_size").over(everything).cast("double"),
            "limits_before": F.coalesce(F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "weights_from": F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)),
        })
        .withColumn("level", (F.col("total") - F.col("limits_before")) / F.col("weights_from"))
    )
    # The first source that does not stop sets the level for itself and all after it.
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "source_no", "level"))).over(everything)["level"]
    target = F.least(F.col("limit"), F.col("weight") * F.coalesce(level, F.lit(float("inf"))))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def golden_step(slots: int) -> int:
    """The step nearest to the golden section of ``slots`` that shares no divisor with it."""
    middle = round(slots * (math.sqrt(5) - 1) / 2)
    return next(s for d in range(slots + 1) for s in (middle + d, middle - d) if s > 0 and math.gcd(s, slots) == 1)


def slot_schedule(sources: DataFrame) -> DataFrame:
    """(slot, source_no, block) for sources with ``slots`` and ``first_point``."""
    slots = sources.agg(F.sum("slots")).first()[0] or 0
    back = pow(golden_step(slots), -1, slots) if slots > 1 else 0
    runs = F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {SLOT_RUN}")))
    point = F.explode(F.sequence(F.col("run") * SLOT_RUN, F.least((F.col("run") + 1) * SLOT_RUN, F.col("slots")) - 1))
    # Two factors of up to 19 digits: the product needs a decimal.
    product = (F.col("first_point") + F.col("point")).cast("decimal(19,0)") * F.lit(back).cast("decimal(19,0)")
    points = (
        sources.filter("slots > 0").select("source_no", "slots", "first_point", runs.alias("run"))
        .repartition("source_no", "run")
        .select("source_no", "first_point", point.alias("point"))
        .select("source_no", (product % F.lit(max(slots, 1)).cast("decimal(19,0)")).cast("long").alias("slot"))
    )
    return running_total(points, "source_no", ["slot"], F.lit(1), "block", block=F.expr(f"slot div {RANK_RUN}"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Schedule the words of ``documents`` (doc_id, text, source) by target weight.

    Returns two tables. The first has a row per document: doc_id, source, size,
    source_no, source_size, target and stream_start (where the document begins
    in its source's stream). The second has a row per scheduled piece: slot,
    source_no, stream_start, repeat (0 for the first reading of the source),
    from_word and words.

    A null text or one without words has size 0 and is never scheduled. A null
    source is a source of its own. Repeated rows are documents of their own and
    may be taken a different number of times. Empty input gives empty tables.
    """
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, max_repeats)
    taken = F.round("target").cast("long")
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    sources = stored(
        targets.withColumn("taken", taken)
        .withColumn("slots", F.ceil(F.col("taken") / block_words))
        .withColumn("first_point", F.coalesce(F.sum("slots").over(before), F.lit(0))),
        "mix-sources",
    )
    placed = running_total(sizes, "source", ["doc_id", "size"], F.col("size"), "stream_start")
    placed = stored(
        placed.join(sources.select(F.col("source").alias("_source"), "source_no", "source_size", "target", "taken"),
                    same(F.col("source"), F.col("_source"))).drop("_source"),
        "mix-placed",
    )
    repeats = F.explode(F.sequence(F.lit(0), F.expr("(taken - 1 - stream_start) div source_size")))
    start = F.col("stream_start") + F.col("repeat") * F.col("source_size")
    pieces = (
        placed.filter("size > 0 and stream_start < taken").withColumn("repeat", repeats)
        .withColumns({"start": start, "end": F.least(start + F.col("size"), F.col("taken"))})
        .withColumn("block", F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(end - 1) div {block_words}"))))
        .withColumns({"from": F.greatest("start", F.col("block") * block_words),
                      "to": F.least("end", (F.col("block") + 1) * block_words)})
    )
    scheduled = pieces.join(slot_schedule(sources), ["source_no", "block"]).select(
        "slot", "source_no", "stream_start", F.col("repeat"),
        (F.col("from") - F.col("start")).alias("from_word"), (F.col("to") - F.col("from")).alias("words"))
    return placed.drop("taken"), scheduled


def words_taken(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken (words that the mix takes, repeats counted) and
    first_slot, the place in the schedule at which it is first read; null if it never is."""
    placed, scheduled = mix_sources(documents)
    taken = scheduled.groupBy("source_no", "stream_start").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    sized = placed.filter("size > 0").join(taken, ["source_no", "stream_start"], "left")
    columns = ["doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"]
    return sized.select(*columns).unionByName(placed.filter("size = 0").withColumns({"taken": F.lit(0), "first_slot": F.lit(None).cast("long")}).select(*columns))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents as the mix takes them: each as many times as it is read.

    The one document per source at which the last reading stops is kept if at
    least half of it is read. Rows that share a doc_id are repeated alike.
    A document without words weighs nothing in the mix and stays once.
    """
    per_id = words_taken(documents).groupBy(F.col("doc_id").alias("_doc")).agg(F.sum("taken").alias("_taken"), F.sum("size").alias("_size"))
    copies = per_id.select("_doc", F.when(F.col("_size") == 0, 1).otherwise(F.round(F.col("_taken") / F.col("_size"))).cast("int").alias("_copies"))
    return (
        documents.join(copies.filter("_copies > 0"), same(F.col("doc_id"), F.col("_doc")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*documents.columns)
    )
