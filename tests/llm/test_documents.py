"""Document operators against brute-force versions, on small made-up texts with odd rows."""

import os
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from binsight.llm import line_dedup, packing, simhash, source_mix, surrogates, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, size string, words string"
WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew ash beech".split()


def documents(spark, texts, sources=("a",)):
    """Rows with columns whose names the operators also use."""
    rows = [(None if i == 5 else i, t, "en", sources[i % len(sources)], 0, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(seed, n=12):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd(spark):
    texts = [None, "", "  \n ", sentence(1), sentence(1), sentence(2), "\n".join(sentence(i, 30) for i in range(200)), "x" * 5000, "é 你好 \u0000 ok"]
    docs = documents(spark, texts, ("a", None))
    return docs.union(docs.limit(4))


OPERATORS = {
    "lines": line_dedup.drop_repeated_lines,
    "groups": simhash.simhash_groups,
    "mix": source_mix.words_taken,
    "surrogates": lambda d: surrogates.replace_personal_data(d, "key"),
    "toxicity": lambda d: toxicity.toxicity_scores(d, d.select("text", F.lit(0).alias("toxic"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables_keep_one_row_each(odd, name):
    assert OPERATORS[name](odd).count() == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_lines_within_one_word_of_an_earlier_line_go(spark):
    first = sentence(3)
    words = first.split()
    near = [" ".join(words[:4] + ["new"] + words[4:]), " ".join(words[:-1]), " ".join(["new"] + words[1:]), "  ".join(words)]
    far = [" ".join(["new", "new"] + words[2:]), sentence(4)]
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark, [first, *near[:3], far[0], "", near[3] + "\n" + far[1], "ok\nok"])).collect()}
    assert kept[0].text == first and [kept[i].lines_dropped for i in (1, 2, 3)] == [1, 1, 1]
    # Two words from the first line, but one from the line that has only its first word changed.
    assert kept[4].lines_dropped == 1 and kept[6].text == far[1] and kept[7].text == "ok\nok"


def test_simhash_groups_match_all_pairs(spark):
    base = [sentence(s, 60) for s in range(40)]
    texts = base + [t.replace(t.split()[7], "other", 1) for t in base] + ["", "Word", "word"]
    got = simhash.simhash_groups(documents(spark, texts).filter("doc_id is not null")).toPandas().sort_values("doc_id")

    def expected(text):
        words = [w for w in re.split(r"[ \t-\r]+", text.lower()) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = np.array([expected(texts[i]) for i in got.doc_id], "u8")
    assert (prints == got.fingerprint.to_numpy("i8").view("u8")).all()
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    ids = labels = got.doc_id.to_numpy()
    for _ in ids:
        labels = np.array([labels[row].min() for row in near])
    assert (labels == got.component_id.to_numpy()).all()


def test_mix_reaches_its_targets(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(["w"] * int(n)) for n in rng.integers(1, 400, 300)]
    docs = documents(spark, texts, ("a", "b", "b", "b", "c", None))
    got = source_mix.words_taken(docs).toPandas()
    assert (got.taken <= 3 * got["size"]).all()
    by_source = got.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (abs(by_source.taken - by_source.target) <= 1).all()
    assert abs(by_source.target.sum() - got["size"].sum()) < 1e-6
    assert (got.first_slot.notna() == (got.taken > 0)).all()
    # Any stretch of the schedule holds each source in about its share of the whole.
    slots = source_mix.mix_sources(docs, block_words=50)[1].select("slot", "source_no").distinct().toPandas()
    whole = slots.source_no.value_counts(normalize=True)
    for _, stretch in slots.groupby(slots.slot // 100):
        assert len(stretch) < 100 or (abs(stretch.source_no.value_counts(normalize=True) - whole) < 0.05).all()
    assert source_mix.words_taken(docs).exceptAll(source_mix.words_taken(docs.repartition(7))).count() == 0


@pytest.mark.parametrize("slots", [1, 2, 7, 100, 9999])
def test_golden_step_visits_every_slot(slots):
    assert sorted(i * source_mix.golden_step(slots) % slots for i in range(slots)) == list(range(slots))


def test_surrogates_are_distinct_and_consistent(spark):
    # All people, addresses and numbers are made up for the test.
    texts = ["Mrs Ann Smith and Mr Bob Smith, ann@mail.org or +1 (555) 123-4567", "Mr Bob Smith wrote from 10.1.2.3; password=abcd1234efgh",
             *[f"mail u{i}@mail.org from 10.0.0.{i}" for i in range(200)], "no data here, 12 apples"]
    got = [r.text for r in surrogates.replace_personal_data(documents(spark, texts), "key").orderBy(F.col("doc_id").asc_nulls_last()).collect()]
    joined = "\n".join(got)
    assert not re.search(r"Smith|Ann|Bob|@mail\.org|abcd1234|10\.0\.0\.", joined)
    assert re.search(r"Mr (\w+ \w+)", got[0])[1] == re.search(r"Mr (\w+ \w+)", got[1])[1]
    assert re.search(r"Mrs (\w+)", got[0])[1].endswith("a") and "+1 (" in got[0]
    assert len(set(re.findall(r"\S+@example\.com", joined))) == 201 and "no data here, 12 apples" in got


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    texts = [None, "", *[sentence(s, int(n)) for s, n in enumerate(np.random.default_rng(1).integers(1, 3000, 60))], "Über\tGroß x \x1c 's 42"]
    got = packing.pack_documents(documents(spark, texts).filter("doc_id is not null")).toPandas().sort_values(["doc_id", "start"])
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    for doc, pieces in got.groupby("doc_id"):
        ids = np.array(plain.encode(texts[doc] or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert b"".join(pieces.ids) == ids and (pieces.doc_tokens == len(ids) // 4).all()
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 2048
    assert got.length.sum() / (2048 * got.sequence_id.nunique()) > 0.9
    digests = packing.packed_piece_digests(documents(spark, texts[:4]))
    assert {r.ids_crc32 for r in digests.filter("doc_id < 2").collect()} == {zlib.crc32(b"\1\0\0\0")}


def test_words_are_remembered_and_keep_their_ids():
    from pyspark import cloudpickle

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenize = packing.word_tokenizer(path)
    odd = ["a|b | c", "<|endoftext|> x", "\u0130 H\u0130 \u00e9t\u00e9, \u00e9t\u00e9.", "don't 's\tx\u0308 \u0308", "wow?!* wow*** 42, (42)", "", " \n "]
    plain = tokenize.tokenizer.encode_batch(odd, add_special_tokens=False)
    for _ in range(2):
        assert tokenize(odd) == [np.array(e.ids, "<u4").tobytes() for e in plain]
    assert "wow" in tokenize.known and "don't" not in tokenize.known
    # A task gets its functions with globals of their own, and finds the words of the tasks before it.
    assert cloudpickle.loads(cloudpickle.dumps(packing.word_tokenizer))(path) is tokenize


def test_tokenizing_a_large_batch_takes_little_memory():
    # Made-up texts of 16 million characters in all.
    batch = pd.DataFrame({"doc_id": range(4000), "text": ["the oak and the elm " * 200] * 4000})
    tokenize = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    tracemalloc.start()
    pieces = sum(len(p) for p in packing.cut_texts(batch, tokenize, 2048, 1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pieces == 4000 and peak < 60_000_000


def test_disguised_toxic_words_are_found(spark):
    # Made-up texts: "blockhead" stands for the words that make a text toxic.
    clean = [sentence(s, 40) + f" only{'abcdefghij'[s % 10]}{'klmnopqrst'[s // 10 % 10]}longword" for s in range(300)]
    toxic = [t.replace(" ", " blockhead ", 1) for t in clean[:80]]
    known = spark.createDataFrame([(t, 0) for t in clean[80:]] + [(t, 1) for t in toxic], "text string, toxic int")
    asked = ["oak bl0ckhe4d elm", "oak b l o c k h e a d elm", "oak bloooockhead elm", "oak elm fir 2024", sentence(999)]
    docs = documents(spark, asked + clean + toxic).filter("doc_id is not null")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, known).collect()}
    assert [scores[i] >= 0.5 for i in range(5)] == [True, True, True, False, False]


def test_markers_stay_as_the_labelled_documents_grow(spark):
    # Made-up texts: "blockhead" stands for a word that is in 950 toxic and 50 clean documents.
    letters = lambda i: "".join("abcdefghij"[int(d)] for d in f"{i:05d}")
    rows = [(f"oak elm longestword{letters(i)} {'blockhead' if i < 950 or i % 40 == 0 and i < 3000 else 'fir'}", int(i < 950)) for i in range(4000)]
    markers = toxicity.toxic_markers(spark.createDataFrame(rows, "text string, toxic int"))
    assert markers["blockhead"] > 0.9 and not {"oak", "elm", "fir"} & set(markers)


def test_long_disguised_stretches_are_read_as_one(spark):
    # Made-up texts: "blockhead" stands for a toxic word.
    model = toxicity.character_model(documents(spark, [sentence(s, 40).replace(" ", " blockhead ", 9) for s in range(300)]))
    assert toxicity.plain_reading("bl" + "o" * 83 + "ckhead", model) == "blockhead"
    for before in range(1, 12):
        text = " ".join(sentence(before, before) + " blockhead " + sentence(99, 9)).replace("   ", "  ")
        assert "blockhead" in toxicity.plain_reading(text, model).split(), before
    assert len(toxicity.plain_reading("a1b-" * 50_000, model)) > 50_000


def test_secrets_go_whole_in_any_case(spark):
    # All credentials are made up for the test.
    long = "eyJh." * 90
    texts = ['TOKEN = "9233A8ffe1"', "Password: abc12 ok", "API_KEY=k3y", f"token={long} end", "Secret: ********", "password: hunter", '{"password": "qwertz"}',
             *[f"password={i}" for i in range(10)]]
    got = "\n".join(r.text for r in surrogates.replace_personal_data(documents(spark, texts), "key").collect())
    assert not re.search(r"9233A8|abc12|k3y|eyJh|: \*{8}$|hunter|qwertz|password=\d$", got, re.MULTILINE)
    assert " ok" in got and " end" in got and "API_KEY=" in got


def test_surrogates_end_where_all_short_forms_are_taken(spark):
    # Every number and address of these forms is in use, as made up for the test.
    taken = [("phone", "", f"+1 {i}{j}") for i in range(10) for j in range(10)] + [("number", "", str(i)) for i in range(10)] + [("iban", "", f"AB{i:02}") for i in range(100)]
    got = surrogates.distinct_surrogates(spark.createDataFrame(taken, "kind string, gender string, entity string"), "key").collect()
    given = {r.surrogate for r in got}
    assert len(got) == len(given) == len(taken) and not given & {t[2] for t in taken}
    assert all(r.surrogate.startswith(r.entity[:2]) for r in got if r.kind != "number")


def test_short_numbers_after_a_plus_are_no_phone_numbers(spark):
    texts = ["up by +12500 to +598 99 123 456"]
    got = surrogates.replace_personal_data(documents(spark, texts), "key").first()
    assert got.replaced == 1 and re.fullmatch(r"up by \+12500 to \+598 \d\d \d{3} \d{3}", got.text) and got.text != texts[0]


def test_names_keep_their_surrogate_without_a_title(spark):
    # The person is made up for the test.
    docs = documents(spark, ["Mr John Paul Smith called. Smith said Smith's car, John's, is red. Smithson left."])
    got = surrogates.replace_personal_data(docs, "key").first()
    john, paul, smith = re.match(r"Mr (\w+) (\w+) (\w+) called", got.text).groups()
    assert got.text == f"Mr {john} {paul} {smith} called. {smith} said {smith}'s car, {john}'s, is red. Smithson left."
    assert got.replaced == 6 and not {john, paul, smith} & {"John", "Paul", "Smith"}


def test_repeated_lines_without_blanks_go(spark):
    texts = ["今天天气很好我们去公园散步\nSubscribe now\n- \n1", "今天天气很好我们去公园散步\nnew\n- \n1", "Subscribe  now\n今天天气很差"]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "new\n- \n1", 2: "今天天气很差"}


def test_late_turns_draw_addresses_from_a_wider_range(spark):
    row = spark.createDataFrame([("ip", "", "10.0.0.1")], "kind string, gender string, entity string")
    drawn = [row.select(surrogates.surrogate(F.col("kind"), F.col("gender"), F.col("entity"), "key", turn)).first()[0] for turn in (0, surrogates.IPV4_TURNS)]
    assert re.fullmatch(r"(\d{1,3}\.){3}\d{1,3}", drawn[0]) and re.fullmatch(r"2001:db8(:[0-9a-f]{4}){6}", drawn[1])
