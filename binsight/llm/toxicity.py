"""Score documents for toxicity after undoing disguised spelling.

Disguised words (``1d1ot``, ``i d i o t``, ``idiiiiot``) are read as the output
of a noisy channel. Every reading of such a stretch is a path through a
character lattice: a sign may stand for a letter or for nothing, a run of one
letter for one or two, a gap for a space or for nothing. A character model of
the whole corpus scores the paths and the Viterbi algorithm takes the best one.
Plain words have one path only, so they stay as they are.

The restored words are then compared with markers: words and word beginnings
that the labelled documents show to occur in toxic texts only.
"""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binsight.llm.shared import stored
from binsight.session import ship_by_value

#: Letters a sign can stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
         "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Signs that can also be put between letters to hide a word.
GAPS = " .-_*~'\"/\\,:;#%^&=<>"

#: Symbols of the character model: a space, a to z, and one for all other letters.
SYMBOLS = 28
ORDER = 4
#: Cost of a reading by a sign, a dropped sign, a shortened run and a closed gap, as negative log-probabilities.
SIGN_COST, DROP_COST, RUN_COST, GAP_COST = 1.0, 2.5, 0.5, 0.5

#: Beginnings of words that can be markers, by length, besides whole words.
BEGINNINGS = (4, 5, 6)
#: At least this share of a marker's contexts are in toxic documents.
MIN_PRECISION = 0.9
#: Markers are learned from about so many labelled rows at most, chosen by a hash of their text.
LEARNED_ROWS = 20_000
#: Tokens whose markers a Python worker remembers.
REMEMBERED = 500_000
#: How often chance alone may find a marker in the whole vocabulary.
MAX_CHANCE = 0.01

#: Four or more single letters in a row.
SPACED = re.compile(r"(?<!\S)\w(?:[ \t]{1,2}\w){3,}(?!\S)")
REPEATED = re.compile(r"([^\W\d_])\1\1")
WORDS = re.compile(r"[^\W\d_]+")


def _symbols() -> np.ndarray:
    """The model's symbol of each code point below U+0250; accents do not count."""
    table = np.zeros(0x250, np.int64)
    for code in range(len(table)):
        if (c := chr(code)).isalpha():
            plain = unicodedata.normalize("NFD", c.lower())[0]
            table[code] = ord(plain) - 96 if "a" <= plain <= "z" else SYMBOLS - 1
    return table


_SYMBOLS = _symbols()


def character_counts(documents: DataFrame) -> DataFrame:
    """(gram, n): how often each run of ORDER symbols occurs in all texts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                text = " ".join(t for t in batch["text"].iloc[at : at + 256] if t)
                codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
                symbols = np.where(codes < len(_SYMBOLS), _SYMBOLS[np.minimum(codes, len(_SYMBOLS) - 1)], SYMBOLS - 1)
                grams = np.zeros(max(0, len(symbols) - ORDER + 1), np.int64)
                for k in range(ORDER):
                    grams = grams * SYMBOLS + symbols[k : k + len(grams)]
                total += np.bincount(grams, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    return documents.select("text").mapInPandas(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def character_model(documents: DataFrame) -> np.ndarray:
    """Negative log-probability of each symbol after the ORDER - 1 before it. Its size does not grow with the corpus."""
    counts = np.zeros(SYMBOLS**ORDER)
    found = character_counts(documents).toPandas()
    counts[found["gram"].to_numpy("i8")] = found["n"]
    counts = counts.reshape(-1, SYMBOLS)
    # Rare contexts lean on the shorter one.
    shorter = counts.reshape(SYMBOLS, -1, SYMBOLS).sum(0) + 0.1
    shorter = np.tile(shorter / shorter.sum(1, keepdims=True), (SYMBOLS, 1))
    return -np.log((counts + 2 * shorter) / (counts.sum(1, keepdims=True) + 2)).astype(np.float32)


def restored(stretch: str, model: np.ndarray) -> str:
    """The likeliest plain reading of a disguised stretch (Viterbi over its character lattice)."""
    keep = SYMBOLS ** (ORDER - 2)
    # A path is its last reading and the path before it, so long stretches copy no text.
    best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for run in re.finditer(r"(.)\1*", stretch, re.DOTALL):
        c, n = run[1], len(run[0])
        if c.isalpha():
            readings = [(c * n, 0.0)] if n == 1 else [(c, RUN_COST), (c * 2, RUN_COST * (n > 2))]
        else:
            readings = [(letter * k, SIGN_COST * k) for letter in SIGNS.get(c, "") for k in {1, min(n, 2)}]
            readings += [(" ", 0.0), ("", GAP_COST if c in GAPS else DROP_COST)]
        after: dict[int, tuple[float, tuple | None]] = {}
        for state, (cost, path) in best.items():
            for reading, extra in readings:
                at, total = state, cost + extra
                for letter in reading:
                    code = ord(letter)
                    symbol = int(_SYMBOLS[code]) if code < len(_SYMBOLS) else SYMBOLS - 1
                    total += float(model[at, symbol])
                    at = at % keep * SYMBOLS + symbol
                if at not in after or total < after[at][0]:
                    after[at] = (total, (path, reading))
        best = after
    path, readings = min(((cost + float(model[at, 0]), path) for at, (cost, path) in best.items()), key=lambda end: end[0])[1], []
    while path:
        path, reading = path
        readings.append(reading)
    return "".join(reversed(readings))


def plain_reading(token: str, model: np.ndarray) -> str:
    """A token as it is if it is a plain word in punctuation, else its likeliest reading."""
    word = token.lstrip("([{\"'¿¡«").rstrip(")]}\"'.,;:?!»")
    if word.isalpha() and not REPEATED.search(word) or not WORDS.search(token):
        return token
    return restored(word, model)


def _markers(contexts: DataFrame, toxic_share: float) -> dict[str, float]:
    """The features of ``contexts`` (feature, context, bad, good; each pair once) that mark toxic documents."""
    counts = stored(contexts.groupBy("feature").agg(F.count_if("bad").alias("bad"), F.count_if("good").alias("good")).filter("bad > 0"), "toxic-counts")
    needed = math.log(max(1, counts.count()) / MAX_CHANCE) / -math.log(toxic_share)
    found = counts.filter((F.col("bad") >= needed) & (F.col("bad") >= MIN_PRECISION * (F.col("bad") + F.col("good"))))
    return {m["feature"]: (m["bad"] + 0.5) / (m["bad"] + m["good"] + 1) for m in found.collect()}


def toxic_markers(labelled: DataFrame) -> dict[str, float]:
    """Markers learned from ``labelled`` (text, toxic), each with the share of its contexts that are toxic.

    A document's context is its longest word, as a hash.
    Copies mostly share it, so counting contexts instead of documents keeps out
    words that only stand in many copies of one toxic text. A marker has too
    many toxic contexts to be a chance find.
    Beginnings (``word*``) are judged by the words that are no markers yet.
    """
    labelled = labelled.filter("text is not null and toxic is not null")
    rows, toxic_share = labelled.agg(F.count("*"), F.avg((F.col("toxic") > 0).cast("double"))).first()
    if not toxic_share or toxic_share == 1:
        return {}
    if rows > LEARNED_ROWS:
        labelled = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * LEARNED_ROWS / rows))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w), w)))
    # The context comes first: next to the explode it would be worked out for every word.
    placed = labelled.select("toxic", words.alias("words")).select("toxic", "words", F.xxhash64(longest).alias("context"))
    placed = placed.select("toxic", "context", F.explode(F.array_distinct("words")).alias("feature"))
    seen = [F.max("bad").alias("bad"), F.max("good").alias("good")]
    contexts = stored(placed.withColumns({"bad": F.col("toxic") > 0, "good": F.col("toxic") <= 0}).groupBy("feature", "context").agg(*seen), "toxic-contexts")
    whole = _markers(contexts, toxic_share)
    starts = F.explode(F.array(*[F.when(F.length("feature") > n, F.concat(F.substring("feature", 1, n), F.lit("*"))) for n in BEGINNINGS]))
    others = contexts.filter(~F.col("feature").isin(list(whole))) if whole else contexts
    begun = others.select(starts.alias("start"), "context", "bad", "good").filter("start is not null").groupBy(F.col("start").alias("feature"), "context").agg(*seen)
    return whole | _markers(begun, toxic_share)


def toxicity_scores(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``documents``, from 0 to 1; 0.5 and more is toxic.

    Whole texts are scored. The more markers a restored text has, the higher
    its score; a text without any (also a null or empty one) scores near 0.
    Without labelled documents nothing is toxic. Repeated rows score alike.
    """
    session = documents.sparkSession.sparkContext
    # Both stay small: the model has a number per symbol run, and markers come from a bounded number of rows.
    shared = session.broadcast((character_model(documents), toxic_markers(labelled)))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, markers = shared.value
        known: dict[str, tuple[str, ...]] = {}

        def marked(token: str) -> tuple[str, ...]:
            if token not in known:
                if len(known) > REMEMBERED:
                    known.clear()
                words = WORDS.findall(plain_reading(token, model))
                known[token] = tuple(m for w in words for m in (w, *(f"{w[:n]}*" for n in BEGINNINGS if len(w) > n)) if m in markers)
            return known[token]

        def score(text: str | None) -> float:
            text = (text or "").lower()
            tokens = {*text.split(), *(m[0] for m in SPACED.finditer(text))}
            found = {m for token in tokens for m in known.get(token) or (marked(token) if token not in known else ())}
            return 1 - 0.98 * math.prod(1 - markers[m] for m in found)

        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [score(t) for t in batch["text"]]})

    return documents.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learning_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of the labelled documents that are not held out."""
    known = labels.filter(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("_doc"), "toxic")
    return documents.select("doc_id", "text").join(known, F.col("doc_id") == F.col("_doc")).select("text", "toxic")


ship_by_value(sys.modules[__name__])
