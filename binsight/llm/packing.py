"""Pack token sequences with cutting-stock patterns found by column generation.

Documents are tokenized and cut into full sequences and one rest each. Packing
the rests is the cutting-stock problem: which mixes of lengths (patterns) fill
a sequence, and how often is each used? Lengths are counted in classes, so the
linear program has one row per class however many documents there are. It
starts with simple patterns; a knapsack over the dual prices finds the pattern
that would help most, until none does. The pattern counts are rounded down, the
few rests left over are packed first-fit, and each class's documents take the
places of their class by rank.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binsight.llm.shared import running_total, stored
from binsight.session import ship_by_value

CAPACITY = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
#: Width of a length class in tokens; a rest fills up to so many less than its class counts.
CLASS_TOKENS = 16
#: The linear program stops when it is within this share of the fewest sequences.
TOLERANCE = 0.002
#: Most turns per length class.
TURNS = 10
#: Weight of the best prices so far against those of the present patterns.
STEADINESS = 0.8
#: Words whose ids a Python worker remembers. It keeps their memory while later jobs run.
REMEMBERED = 200_000
#: New words given to the tokenizer as one text, and characters of text that are tokenized at once.
JOINED_WORDS, PART_CHARACTERS = 64, 1 << 21


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit integers, remembering words.

    The tokenizer treats white space as a border and nothing else of it, so a
    text's ids are those of its words in a row. Most words come again, most of
    all without the punctuation behind them, which never shares an id with a
    letter or digit. So only distinct words are looked up, and new ones are
    tokenized many at a time, with a bar behind each that shows where it ends.
    """

    behind_word = r"([0-9A-Za-z])([!#$%&*,.:;?]+)([ \n])"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.bar, = self.tokenizer.encode("|", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    def new_ids(self, words: list[str]) -> dict[str, bytes]:
        """Each of ``words`` with its ids."""
        # Between letters and digits, a bar is a token of its own. Some letters beyond Latin-1 turn into a letter and a mark.
        plain = [w for w in words if w and w[0].isalnum() and w[-1].isalnum() and max(w[0], w[-1]) < "\u0100" and "|" not in w]
        others = list(set(words).difference(plain))
        together = ["|".join([*plain[at : at + JOINED_WORDS], ""]) for at in range(0, len(plain), JOINED_WORDS)]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(together + others, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(encoded[: len(together)]), "<u4")
        ends, joined = (4 * np.flatnonzero(ids == self.bar)).tolist(), ids.tobytes()
        found = dict(zip(plain, map(joined.__getitem__, map(slice, [0, *(e + 4 for e in ends)], ends)), strict=True))
        found.update((w, np.array(i, "<u4").tobytes()) for w, i in zip(others, encoded[len(together) :]))
        return found

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        apart = pc.replace_substring_regex(pa.array(texts, pa.string()), self.behind_word, r"\1 \2\3")
        split = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct, place = words.dictionary.to_pylist(), words.indices.to_numpy()
        new = self.new_ids([w for w in distinct if w not in self.known])
        ids = [new[w] if w in new else self.known[w] for w in distinct]
        # Words that stand here once are many and seldom come again.
        again = np.flatnonzero(np.bincount(place, minlength=len(distinct)) > 1).tolist()
        self.known.update((distinct[k], ids[k]) for k in again)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        # Each word's ids are copied from where the distinct words' ids lie to where the word stands.
        ends = np.concatenate([[0], np.cumsum(sizes[place])])
        source = np.repeat((np.cumsum(sizes) - sizes)[place] - ends[:-1], sizes[place]) + np.arange(ends[-1])
        found = np.frombuffer(b"".join(ids), "<u4")[source]
        return [found[start:end].tobytes() for start, end in pairwise(ends[split.offsets.to_numpy()])]


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which serves one task after the other.

    A function sent to a task brings new globals along, so what should outlast
    the task is kept with the imported package.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("_word_tokenizers", {})
    if path not in kept:
        kept[path] = WordTokenizer(path)
    return kept[path]


def cut_texts(batch: pd.DataFrame, tokenize: Callable[[list[str]], list[bytes]], capacity: int, end_id: int) -> Iterator[pd.DataFrame]:
    """The pieces of a batch of documents, tokenized a part at a time so that memory does not grow with the batch."""
    closing = np.array([end_id], "<u4").tobytes()
    for _, part in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // PART_CHARACTERS):
        rows = []
        for doc, ids in zip(part["doc_id"], tokenize([t or "" for t in part["text"]])):
            ids += closing
            n = len(ids) // 4
            rows += [(doc, s, min(capacity, n - s), n, ids[4 * s : 4 * (s + capacity)]) for s in range(0, n, capacity)]
        frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])
        yield frame.astype({"doc_id": "Int64"})


def tokenized_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Per piece: doc_id, start, length, doc_tokens and ids (little-endian 32-bit
    integers). A null text is empty and has the closing id only. ``tokenizer``
    is a file that every executor can read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenize = word_tokenizer(path)
        for batch in batches:
            yield from cut_texts(batch, tokenize, capacity, end_id)

    return documents.select("doc_id", "text").mapInPandas(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """How many of each size to put into ``room`` for the highest total price (unbounded knapsack)."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = np.flatnonzero((sizes <= r) & (prices > 0))
        value[r], last[r] = value[r - 1], -1
        if len(fits):
            totals = prices[fits] + value[r - sizes[fits]]
            if (best := totals.argmax()) is not None and totals[best] > value[r] + 1e-12:
                value[r], last[r] = totals[best], fits[best]
    pattern, r = np.zeros(len(sizes), np.int64), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            pattern[last[r]] += 1
            r -= sizes[last[r]]
    return pattern


def pattern_counts(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (items of each size) and how often each is used, covering ``demand`` exactly."""
    m = len(sizes)
    basis = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    amounts = inverse @ demand
    # The duals swing at first, so patterns are priced near the best ones so far, which start as shares of the room.
    # Every turn's patterns cover the demand; the turns only bring their number down.
    steady, bound = sizes / room, 0.0
    for _ in range(TURNS * m):
        if amounts.sum() <= bound * (1 + TOLERANCE):
            break
        duals = inverse.sum(0)
        prices = STEADINESS * steady + (1 - STEADINESS) * duals
        entering = best_pattern(prices, sizes, room)
        # No packing needs fewer sequences than the demand's worth over that of the best pattern.
        if (worth := prices @ demand / max(prices @ entering, 1e-9)) > bound:
            steady, bound = prices, worth
        if duals @ entering <= 1 + 1e-7:
            entering = best_pattern(duals, sizes, room)
            if duals @ entering <= 1 + 1e-7:
                break
        direction = inverse @ entering
        ratios = np.divide(amounts, direction, out=np.full(m, np.inf), where=direction > 1e-7)
        leaving = int(np.where(ratios <= ratios.min() + 1e-9, direction, -1).argmax())
        basis[:, leaving] = entering
        inverse[leaving] /= direction[leaving]
        direction[leaving] = 0
        inverse -= np.outer(direction, inverse[leaving])
        amounts = np.maximum(inverse @ demand, 0)
    used = [(basis[:, k].astype(np.int64), int(amounts[k] + 1e-6)) for k in range(m) if amounts[k] >= 1 - 1e-6]
    left = demand - sum((p * n for p, n in used), np.zeros(m, np.int64))
    # Rounding errors must not use a size more often than there are rests of it.
    for k, (pattern, n) in enumerate(used):
        while n and (left < 0).any() and (pattern[left < 0] > 0).any():
            n, left = n - 1, left + pattern
        used[k] = (pattern, n)
    bins: list[tuple[int, np.ndarray]] = []
    for c in np.argsort(-sizes):
        for _ in range(int(left[c])):
            k = next((k for k, (free, _) in enumerate(bins) if free >= sizes[c]), len(bins))
            if k == len(bins):
                bins.append((room, np.zeros(m, np.int64)))
            free, pattern = bins[k]
            pattern[c] += 1
            bins[k] = (free - sizes[c], pattern)
    return [(p, n) for p, n in used if n] + [(p, 1) for _, p in bins]


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` (doc_id, start, length and any others) a sequence_id and an offset in it.

    ``pieces`` is read three times, so it should be a written table. Sequences
    hold at most ``capacity`` tokens, without gaps. Repeated rows are pieces of
    their own. An empty table stays empty.
    """
    spark = pieces.sparkSession
    row = F.xxhash64("doc_id", "start", "length")
    classed = pieces.withColumn("length_class", F.ceil(F.col("length") / CLASS_TOKENS).cast("int"))
    counts = {c: n for c, n in classed.groupBy("length_class").count().collect()}
    room = capacity // CLASS_TOKENS
    full = counts.pop(room, 0)
    sizes = np.array(sorted(counts), np.int64)
    patterns = pattern_counts(sizes, np.array([counts[c] for c in sizes], np.int64), room) if counts else []

    # Of each class, ranks from first_rank on go to a pattern, each_time per sequence. The plan has a row per pattern and class.
    plan, taken, sequences = [(room, 0, 1, 0)], dict.fromkeys(counts, 0), full
    for pattern, times in patterns:
        for c, each_time in zip(sizes.tolist(), pattern.tolist()):
            if each_time:
                plan.append((c, taken[c], each_time, sequences))
                taken[c] += each_time * times
        sequences += times
    plan = spark.createDataFrame(plan, "length_class int, first_rank long, each_time long, first_sequence long")
    spans = plan.groupBy("length_class").agg(F.sort_array(F.collect_list(F.struct("first_rank", "each_time", "first_sequence"))).alias("spans"))

    ranked = running_total(classed, "length_class", [row, "doc_id", "start"], F.lit(1), "rank")
    span = F.element_at(F.filter("spans", lambda s: s["first_rank"] <= F.col("rank")), -1)
    placed = ranked.join(F.broadcast(spans), "length_class").withColumn("span", span).withColumn(
        "sequence_id", F.expr("span.first_sequence + (rank - span.first_rank) div span.each_time"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The pieces of all ``documents``, with their ids, in packed sequences.

    Sequences are assigned to the pieces' lengths alone; the ids, which are most
    of the data, join them once at the end.
    """
    pieces = stored(tokenized_pieces(documents, tokenizer).withColumn("piece", F.monotonically_increasing_id()), "packed-pieces")
    placed = assign_sequences(pieces.drop("ids"))
    return placed.join(pieces.select("piece", "ids"), "piece").select("doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset")


def packed_piece_digests(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a CRC-32 of its ids instead of the ids."""
    pieces = tokenized_pieces(documents, tokenizer).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return assign_sequences(stored(pieces, "packed-digests"))


ship_by_value(sys.modules[__name__])
