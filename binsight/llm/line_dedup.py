"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word.

Near copies are found by their deletion neighbourhood. A line's variants are
the line itself and the line without any one of its words. Two lines are within
one edit if they lack a word each in the same place and are equal otherwise (a
word was exchanged), or if one line equals the other without a word (it was
added or dropped). Equal variants are joined by their keys, the edit to the
earliest line is verified word by word, and later lines go.

Writing a variant per word of the whole corpus would cost many times the
corpus. One edit leaves the first or the last part of a line as it was, so a
first pass compares one or two keys for either part, and only lines that share
such a key with another line write variants.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binsight.llm.shared import same, stored

#: Shorter lines (list marks, brackets) always stay. Blanks do not count, and some scripts have none between words.
MIN_CHARACTERS = 3
#: Shorter lines only go as exact copies: one other word changes what they say.
MIN_WORDS_FOR_EDITS = 8

#: Lines per document in the order number; documents come first, then their lines.
LINES = 2**40


def words_of(line: Column) -> Column:
    return F.array_remove(F.split(line, r"\s+"), "")


def line_key(words: Column) -> Column:
    """128 bits, so that lines of a very large corpus do not meet by chance."""
    return F.struct(F.xxhash64(words).alias("a"), F.xxhash64(words, F.lit("second")).alias("b"))


def part_keys(words: Column) -> Column:
    """Keys of the line's first and last part, for its own length and those one word off.

    Part lengths are rounded to fours, so that most lines need one length only.
    """
    n = F.size(words)
    lengths = F.array_distinct(F.array(*[F.greatest(F.lit(1), F.floor((n + d) / 8).cast("int") * 4) for d in (-1, 0, 1)]))
    return F.flatten(F.transform(lengths, lambda m: F.array(
        F.xxhash64(F.lit("first"), m, F.slice(words, 1, m)),
        F.xxhash64(F.lit("last"), m, F.slice(words, n - m + 1, m)))))


def framed(words: Column) -> Column:
    """The words between two nulls, which stand for the ends of the line."""
    edge = F.array(F.lit(None).cast("string"))
    return F.concat(edge, words, edge)


def variant_keys(line: Column) -> tuple[Column, Column]:
    """The key of the whole line, and (key, dropped) for it and for the line without word ``dropped``.

    ``line`` is a framed line. The second column reads the first under the name ``whole``. A sequence's key combines the hashes of its neighbouring pairs, so leaving
    out a word changes three pairs and no variant is hashed anew.
    """
    pair = lambda a, b: F.xxhash64(F.coalesce(a, F.lit("\n")), F.coalesce(b, F.lit("\n")))
    at = lambda i: F.get(line, i)
    whole = F.aggregate(F.sequence(F.lit(0), F.size(line) - 2), F.lit(0).cast("long"),
                        lambda total, i: total.bitwiseXOR(pair(at(i), at(i + 1))))
    variants = F.transform(F.sequence(F.lit(1), F.size(line) - 2), lambda i: F.struct(
        reduce(Column.bitwiseXOR, [pair(at(i - 1), at(i)), pair(at(i), at(i + 1)), pair(at(i - 1), at(i + 1))],
               F.col("whole")).alias("key"),
        i.alias("dropped")))
    return whole, F.concat(F.array(F.struct(F.col("whole").alias("key"), F.lit(0).alias("dropped"))), variants)


def without(words: Column, dropped: Column) -> Column:
    return F.filter(words, lambda _, i: i + 1 != dropped)


def first_lines(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Place, key and words of the ``wanted`` lines, once per key.

    Rows that share a doc_id can have several lines at one place, so keys are
    compared as well. They are compared by their differences: as equalities they
    would be join keys, and sorting for the join would split each line again for
    every comparison.
    """
    own = line_key(F.col("words"))
    difference = F.col("key.a").bitwiseXOR(own["a"]).bitwiseOR(F.col("key.b").bitwiseXOR(own["b"]))
    return (
        lines.select("place", "line").join(wanted, "place").select("key", "place", words_of(F.col("line")).alias("words"))
        .filter(difference == 0).dropDuplicates(["key"])
    )


def earlier_near_lines(places: DataFrame, first: DataFrame, lines: DataFrame) -> DataFrame:
    """Keys of the lines that have an earlier line within one edit.

    ``places`` has the keys of all lines and their parts, ``first`` where each
    key comes first, and ``lines`` the text at each place.
    """
    parts = places.select("key", F.explode("parts").alias("part"))
    shared = (
        parts.groupBy("part").agg(F.min("key.a").alias("low"), F.max("key.a").alias("high"))
        .filter("low <> high").select("part")
    )
    partners = parts.join(shared, "part").select("key").distinct()
    whole, variants = variant_keys(F.col("framed"))
    wanted = first.join(partners, "key").select("key", "place")
    candidates = stored(
        first_lines(lines, wanted).withColumn("framed", framed(F.col("words"))),
        "line-candidates",
    )
    # These keys are quick to work out but don't know the order of words, so only variants that share one get an exact key.
    keyed = candidates.withColumn("whole", whole).select("place", F.explode(variants).alias("v")).select("place", "v.*")
    repeated = keyed.groupBy(F.col("key").alias("shared")).agg(F.min("place").alias("low"), F.max("place").alias("high")).filter("low < high")
    exact = stored(
        keyed.join(repeated, F.col("key") == F.col("shared"), "left_semi").join(candidates.select("place", "words"), "place")
        .select("place", "dropped", line_key(without(F.col("words"), F.col("dropped"))).alias("variant")),
        "line-variants",
    )
    pairs = earliest_within_one_edit(exact)
    texts = candidates.select("place", "words")
    left, right = without(F.col("words"), F.col("dropped")), without(F.col("leader_words"), F.col("leader_dropped"))
    one_edit = (F.col("dropped") == F.col("leader_dropped")) | (F.least("dropped", "leader_dropped") == 0)
    return (
        pairs.join(candidates.select("place", "words", "key"), "place")
        .join(texts.toDF("leader", "leader_words"), "leader")
        .filter(one_edit & (left == right))
        .select("key").distinct()
    )


def earliest_within_one_edit(variants: DataFrame) -> DataFrame:
    """Pairs of each later line with the earliest one of its kind: place, dropped, leader, leader_dropped.

    ``variants`` has place, dropped (0 for the whole line) and variant, equal
    for equal words. All lines that lack the same place of one variant are one
    exchanged word apart, so one leader stands for all of them.
    """
    shortened = F.col("dropped") > 0
    exchanged = variants.filter(shortened).groupBy("variant", "dropped").agg(F.min("place").alias("leader")).withColumn("leader_dropped", F.col("dropped"))
    pairs = [variants.join(exchanged, ["variant", "dropped"])]
    first = lambda rows: F.min(F.when(rows, F.struct(F.col("place").alias("leader"), F.col("dropped").alias("leader_dropped"))))
    ends = variants.groupBy("variant").agg(first(~shortened).alias("short"), first(shortened).alias("long")).filter("short is not null and long is not null")
    for side, others in (("short", shortened), ("long", ~shortened)):
        pairs.append(variants.filter(others).join(ends.select("variant", f"{side}.*"), "variant"))
    columns = ["place", "dropped", "leader", "leader_dropped"]
    return reduce(DataFrame.union, [p.filter("place > leader").select(*columns) for p in pairs])


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, dropped): the 0-based numbers of the lines that go, for documents that lose any.

    Order is doc_id (null last), then the line's place in its text.
    """
    place = F.coalesce(F.col("doc_id"), F.lit(2**63 - 1)).cast("decimal(20,0)") * F.lit(LINES).cast("decimal(14,0)") + F.col("line_no")
    lines = (
        documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(F.col("line").rlike(rf"(?:\S\s*+){{{MIN_CHARACTERS}}}"))
        .select("doc_id", "line_no", place.alias("place"), "line")
    )
    words = F.col("words")
    # Lines are split into words and hashed once.
    places = stored(
        lines.withColumn("words", words_of(F.col("line"))).select(
            "doc_id", "line_no", "place", line_key(words).alias("key"),
            F.when(F.size(words) >= MIN_WORDS_FOR_EDITS, part_keys(words)).alias("parts")),
        "line-places",
    )
    first = places.groupBy("key").agg(F.min("place").alias("place"))
    near = earlier_near_lines(places, first, lines).withColumn("near", F.lit(True))
    verdict = first.withColumnRenamed("place", "first_place").join(near, "key", "left")
    gone = places.drop("parts").join(verdict, "key").filter("place > first_place or near")
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without lines that repeat an earlier line, with ``lines_dropped``.

    Lines are compared by their words, so blanks do not matter. A line goes if
    an earlier line of the corpus has the same words or is within one word of
    it, even where that earlier line goes too. Lines under MIN_CHARACTERS
    stay. Other columns are as they were. A null text stays null; rows that
    share a doc_id count as one document and lose the same lines; an empty
    table stays empty.
    """
    gone = repeated_lines(documents.select("doc_id", "text")).select(F.col("doc_id").alias("_doc"), F.col("dropped").alias("_dropped"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_dropped", i))
    joined = documents.join(gone, same(F.col("doc_id"), F.col("_doc")), "left")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    others = [c for c in documents.columns if c != "lines_dropped"]
    return joined.withColumns({"text": text, "lines_dropped": F.coalesce(F.size("_dropped"), F.lit(0))}).select(*others, "lines_dropped")
