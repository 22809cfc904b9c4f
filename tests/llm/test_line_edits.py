"""Line removal against a comparison of all pairs of lines, on made-up lines."""

import re

import numpy as np
from pyspark.sql import functions as F

from binsight.llm import line_dedup

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan".split()


def distance(a, b):
    """Edits between two lists of words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, before = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(before[j + 1] + 1, row[j] + 1, before[j] + (x != y)))
    return row[-1]


def kept_lines(texts):
    """The lines that stay: those without an earlier one that is equal or, for long lines, within one edit."""
    earlier, kept = [], []
    for text in texts:
        stay = []
        for line in text.split("\n"):
            words = line.split()
            gone = len("".join(words)) >= line_dedup.MIN_CHARACTERS and any(
                words == e or min(len(words), len(e)) >= line_dedup.MIN_WORDS_FOR_EDITS and distance(words, e) <= 1 for e in earlier)
            earlier.append(words)
            stay += [] if gone else [line]
        kept.append("\n".join(stay))
    return kept


def test_lines_go_as_in_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(12)
    lines = ["| red car | old mill | ee ff gg hh", "| old mill | red car | ee ff gg hh", "| old mill | red car | ee ff gg zz",
             "only Ann saw the red car in town today", "Ann only saw the red car in town today", "a a b c d e f g h", "a b c d e f g h", "x a a b c d e f g h"]
    for _ in range(60):
        base = [str(w) for w in rng.choice(WORDS, rng.integers(7, 12))]
        lines.append(" ".join(base))
        for _ in range(rng.integers(0, 5)):
            copy, at = base.copy(), rng.integers(len(base))
            change = rng.integers(4)
            if change == 0:
                copy[at] = "new"
            elif change == 1:
                del copy[at]
            elif change == 2:
                copy.insert(at, "more")
            else:
                copy.insert(rng.integers(len(base)), copy.pop(at))
            lines.append(" ".join(copy))
    texts = ["\n".join(lines[at : at + 7]) for at in range(0, len(lines), 7)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table).collect()}
    assert [got[i] for i in range(len(texts))] == kept_lines(texts)


def test_lines_are_found_again_without_sorting_by_their_words(spark):
    lines = spark.createDataFrame([(1, "a b c"), (1, "d e f"), (2, "a b c")], "place long, line string")
    wanted = lines.limit(1).select(line_dedup.line_key(line_dedup.words_of(F.col("line"))).alias("key"), "place").hint("merge")
    found = line_dedup.first_lines(lines, wanted)
    assert [(r.place, r.words) for r in found.collect()] == [(1, ["a", "b", "c"])]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"SortMergeJoin \[place#\d+L\], \[place#\d+L\]", plan), plan
