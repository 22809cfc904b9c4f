"""Replace personal data by keyed surrogates of the same type and form.

Every mention found in a text gets the surrogate of its entity, so a person or
an address keeps one surrogate through the whole corpus. Surrogates come from a
keyed hash. They are checked against each other and against the real entities;
the later of two that meet draws again, from longer texts each time, until all
are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binsight.llm.shared import same, stored

#: Titles before a name, by gender.
TITLES = {"f": ("Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Госпожа"), "m": ("Mr", "Herr", "Señor", "Sr", "Monsieur", "Господин")}
_TITLE = lambda genders: "|".join(t for g in genders for t in TITLES[g])
#: A word of a name, without the ending of "Smith's".
_NAME = r"\p{Lu}(?:\p{L}|['’-](?=\p{L}{2}))++"
_WORD = rf"(?<![\p{{L}}\p{{N}}_]){_NAME}"

#: What stands before a password or key; quotes can close the keyword and open the value.
_KEYWORD = r"(?i:password|passwd|token|secret|api_key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"

#: What is personal, by type. The first type that fits a mention counts.
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "secret": rf"(?<={_KEYWORD})[^\s\"']+|\b(?:AKIA|ASIA)[0-9A-Z]{{12,20}}\b",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "number": r"(?<!\d)(?:\d{4}[ -]?){3}\d{1,7}(?!\d)|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])\+?\d{0,3}[ .-]?\(\d{2,4}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)|(?<![\w+])\+(?=(?:[ .-]?\d){8})\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
             r"|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d.-]*\d)",
    "name": rf"(?<=\b(?:{_TITLE('fm')})\.? ){_NAME}(?: (?!(?:{_TITLE('fm')})\b){_NAME})*+",
}
ANY = "|".join(PATTERNS.values())
#: What every text with a mention has; most texts have none of it, and it is quick to look for.
HINT = rf"[0-9@]|(?is:passw|token|secret|api_key).{{0,8}}[=:]|AKIA|ASIA|(?:{_TITLE('fm')})\.? \p{{Lu}}"

#: Syllables that names are built from, by script; a hexadecimal digit picks one.
SYLLABLES = {
    "latin": "ba de fi go la me ni ro sa te vi zo ka le mi no",
    "cyrillic": "ба де фи го ла ме ни ро са те ви зо ка ле ми но",
    "greek": "βα δε φι γο λα με νι ρο σα τε βι ζο κα λε μι νο",
}
#: Turns in which an IP address gets one of four numbers.
IPV4_TURNS = 8
ENDINGS = {"latin": ("na", "n"), "cyrillic": ("на", "н"), "greek": ("να", "ν")}


def entity_type(mention: Column, lead: Column) -> Column:
    """The type of a mention after the text ``lead``; names are told by having nothing but letters."""
    kind = F.when(lead.rlike(f"{_KEYWORD}$"), "secret").when(mention.rlike(r"^[\p{L}'’ -]+$") & ~mention.rlike("^(?:AKIA|ASIA)"), "name")
    for name in ("email", "ip", "iban", "number", "phone"):
        kind = kind.when(mention.rlike(f"^(?:{PATTERNS[name]})$"), name)
    return kind.otherwise("secret")


def pieces_of(text: Column) -> Column:
    """The text as an array of (gap, entity, kind, gender): what is personal, each after the text before it.

    Words of a name are entities of their own. The last entity is null.
    """

    def entities(gap: Column, mention: Column) -> Column:
        lead = F.right(gap, F.lit(20))
        kind = entity_type(mention, lead)
        gender = F.when(kind == "name", F.when(lead.rlike(rf"\b(?:{_TITLE('f')})\.? $"), "f").otherwise("m")).otherwise("")
        parts = F.when(kind == "name", F.split(mention, " ")).otherwise(F.array(mention))
        return F.transform(parts, lambda part, i: F.struct(
            F.when(i == 0, gap).otherwise(" ").alias("gap"), part.alias("entity"), kind.alias("kind"), gender.alias("gender")))

    return F.flatten(F.zip_with(F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), entities))


def _digits(entity: Column, key: str, turn: int) -> Column:
    """Hexadecimal digits that depend on the key, the entity and the turn; longer entities use them again."""
    return F.concat(*[F.sha2(F.concat_ws("|", F.lit(key), F.lit(f"{turn}.{part}"), entity), 256) for part in range(4)])


def surrogate(kind: Column, gender: Column, entity: Column, key: str, turn: int) -> Column:
    """A candidate of the entity's type: names keep gender and script, all others their form.

    Short texts have few forms, all of which a large corpus may hold. Each turn
    therefore adds a character, or draws addresses from a wider range.
    """
    digits = _digits(entity, key, turn)
    hexadecimal = lambda i: F.conv(F.substring(digits, i * 2 % 255 + 1, 2), 16, 10).cast("int")
    drawn = lambda letters, i: F.substring(F.lit(letters), hexadecimal(i) % len(letters) + 1, F.lit(1))
    only_hex = entity.rlike("^[0-9a-f]+$")

    def formed(c: Column, i: Column) -> Column:
        return (F.when(c.rlike("[0-9]"), drawn("0123456789", i)).when(only_hex, drawn("abcdef", i)).when(c.rlike(r"\p{Lu}"), drawn("ABCDEFGHJKLMNPQRSTUVWXYZ", i))
                .when(c.rlike(r"\p{L}"), drawn("abcdefghijkmnopqrstuvwxyz", i)).otherwise(c))

    form = lambda text: F.array_join(F.transform(F.split(text, ""), formed), "")
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").when(entity.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    pick = lambda table: F.element_at(F.create_map(*[x for s, v in table.items() for x in (F.lit(s), F.array(*map(F.lit, v)))]), script)
    syllables = pick({s: v.split() for s, v in SYLLABLES.items()})
    count = F.greatest(F.lit(3), F.least(F.lit(8), F.floor(F.length(entity) / 2).cast("int"))) + turn
    name = F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: F.element_at(syllables, hexadecimal(i) % 16 + 1)), "")
    name = F.initcap(F.concat(name, F.element_at(pick(ENDINGS), F.when(gender == "f", 1).otherwise(2))))
    # The reserved domain keeps mail from reaching anyone; eight more characters keep short addresses apart.
    email = F.concat(form(F.substring_index(entity, "@", 1)), F.lit("."), F.substring(digits, 1, 8 + turn), F.lit("@example.com"))
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (hexadecimal(i) % 254 + 1).cast("string")), ".")
    # The range that is kept for documentation.
    groups = F.concat(F.lit("2001:db8:"), F.array_join(F.transform(F.sequence(F.lit(0), F.lit(5)), lambda i: F.substring(digits, i * 4 + 1, F.lit(4))), ":"))
    more = F.translate(F.substring(digits, 1, turn), "abcdef", "012345")
    country = F.regexp_extract(entity, r"^\+\d{1,3}(?=\D)|^[A-Z]{2}(?=\d\d)", 0)
    return (F.when(kind == "name", name).when(kind == "email", email).when(kind == "ip", octets if turn < IPV4_TURNS else groups)
            .when(kind.isin("phone", "iban"), F.concat(country, form(F.expr("substring(entity, length(regexp_extract(entity, '^\\\\+\\\\d{1,3}(?=\\\\D)|^[A-Z]{2}(?=\\\\d\\\\d)', 0)) + 1)")), more))
            .when(kind == "secret", F.concat(form(entity), F.substring(digits, 1, turn))).otherwise(F.concat(form(entity), more)))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, gender, entity, surrogate) with a surrogate of its own for each row of ``entities``.

    A candidate is taken if no entity has that text, no earlier turn gave it
    away and no smaller entity draws it in the same turn. The others draw again.
    """
    waiting, taken, turn = entities, None, 0
    while True:
        drawn = waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("gender"), F.col("entity"), key, turn))
        real = entities.select(F.col("entity").alias("surrogate"))
        used = real if taken is None else real.union(taken.select("surrogate"))
        free = drawn.join(used.distinct().withColumn("used", F.lit(True)), "surrogate", "left")
        first = F.row_number().over(Window.partitionBy("surrogate").orderBy("kind", "gender", "entity"))
        judged = stored(free.withColumn("taken", F.col("used").isNull() & (first == 1)).select(*entities.columns, "surrogate", "taken"), "surrogates")
        new = judged.filter("taken").drop("taken")
        taken = new if taken is None else taken.union(new)
        waiting = judged.filter("not taken").select(*entities.columns)
        if waiting.isEmpty():
            return taken
        turn += 1


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in their texts, and ``replaced``, the number of mentions.

    Personal are mail and IP addresses, phone, card, account and social
    security numbers, passwords and keys, and names after a title. Equal
    mentions get equal surrogates in all documents, different ones different
    surrogates; the same ``key`` gives the same surrogates again. A name's parts
    are entities of their own, so "Mr Smith" is still the same Smith as "Mr John
    Smith", and a name found after a title is also replaced where the same text
    has it without one. Other columns stay. Null and empty texts stay as they are, and rows
    that share a doc_id are treated alike.
    """
    found = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ANY), F.lit(False))
    rows = documents.filter(found).withColumn("_text_key", F.xxhash64("text"))
    mentions = rows.select("doc_id", "_text_key", F.posexplode(pieces_of(F.col("text"))).alias("at", "piece")).select(
        "doc_id", "_text_key", "at", "piece.entity", "piece.kind", "piece.gender").filter("entity is not null")
    mentions = stored(mentions.dropDuplicates(["doc_id", "_text_key", "at"]), "mentions")
    entities = mentions.select("kind", "gender", "entity").distinct()
    given = mentions.join(distinct_surrogates(entities, key), ["kind", "gender", "entity"]).groupBy(
        F.col("doc_id").alias("_doc"), F.col("_text_key").alias("_key")).agg(F.sort_array(F.collect_list(F.struct("at", "surrogate", "entity", "kind"))).alias("_given"))
    joined = rows.join(given, same(F.col("doc_id"), F.col("_doc")) & (F.col("_text_key") == F.col("_key")))
    names = F.filter("_given", lambda g: g["kind"] == "name")
    joined = joined.withColumns({"_names": names["entity"], "_instead": names["surrogate"], "_pieces": pieces_of(F.col("text"))})
    named = F.size("_names") > 0
    words = lambda gap: F.regexp_extract_all(gap, F.lit(_WORD), F.lit(0))
    renamed = lambda gap: F.array_join(F.zip_with(F.split(gap, _WORD, -1), words(gap), lambda part, word: F.concat(
        part, F.coalesce(F.get("_instead", (F.array_position("_names", word) - 1).cast("int")), word, F.lit("")))), "")
    text = F.array_join(F.transform("_pieces", lambda piece, i: F.concat(
        F.when(named, renamed(piece["gap"])).otherwise(piece["gap"]), F.coalesce(F.get("_given", i)["surrogate"], F.lit("")))), "")
    again = F.when(named, F.size(F.filter(F.flatten(F.transform("_pieces", lambda piece: words(piece["gap"]))), lambda word: F.array_contains("_names", word)))).otherwise(0)
    columns = [c for c in documents.columns if c != "replaced"]
    changed = joined.withColumns({"text": text, "replaced": F.size("_given") + again}).select(*columns, "replaced")
    return changed.union(documents.filter(~found).withColumn("replaced", F.lit(0)).select(*columns, "replaced"))
