"""Surrogates for personal data: keyed, consistent stand-ins inside texts.

E-mail addresses, telephone numbers, payment card numbers, IPv4 addresses
and titled personal names are replaced by invented ones of the same type.
The same person or number gets the same stand-in in every document, and
two different ones never share one.  A person is known by given and family
name; inside a document a family name or given name alone, with or without a
title, is the person whose full name stands nearest before it, or else first
after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.session import cut_lineage

#: Letters of Thai, Japanese and Chinese, written without spaces: their text right before an address in other letters isn't part of it.
UNSPACED = r"\u0E00-\u0E7F\u3005-\u3007\u3041-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
SPACED = rf"\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]"
LOCAL = rf"(?:(?<![{SPACED}])[{SPACED}](?:[{SPACED}]|[._%+-])*+|(?:(?<![{SPACED}])[\p{{L}}\p{{N}}][\p{{L}}\p{{M}}\p{{N}}._%+-]{{0,62}})?[{UNSPACED}])"
EMAIL = LOCAL + r"@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+)*\.\p{L}[\p{L}\p{M}]+"
#: Numbers as they are written inside a country, but for dates and network addresses.
NATIONAL = (
    r"(?=[\d(])(?<!\d)(?<!\d[.,/:-])(?!\d\d[./-]\d\d[./-](?:\d\d){1,2}(?![./-]?\d)|\d\d \d\d \d{4}(?!\d)|(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))(?:"
    r"(?:1[ .-](?:\(\d{3}\) ?|\d{3}[ .-])|\d{3}[ .-])\d{3}[ .-]\d{4}"  # 555-123-4567
    r"|0\d(?:[ .-]\d\d){4}"  # 01 23 45 67 89
    r"|(?:0\d{1,4}|\(0\d{1,4}\))[ /.-]{1,3}(?:\d{2,3}[ .-]\d\d[ .-]\d\d|\d{2,4}[ .-]\d{3,4}|\d{5,8})"  # 030 1234567
    r"|0[1-9]\d{8,9}"  # 01711234567
    r"|8(?:[ -]?\(\d{3}\)[ -]?|[ -]\d{3}[ -])\d{3}[ -]?\d\d[ -]?\d\d"  # 8 (495) 123-45-67
    r"|[6-9]\d\d(?:(?:[ -]\d\d){3}|(?:[ -]\d{3}){2})"  # 612 34 56 78
    r")(?!\d)"
)
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|" + NATIONAL
CARD = r"(?<![\d.])(?:\d{4}[ -]?){3}\d{1,7}(?![\d])"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d])"
WOMAN = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
MAN = r"Mr|Herr|Monsieur|Señor|Sr|Господин"
TITLES = rf"(?:(?:{WOMAN}|{MAN}|Dr|Prof)\.? )+"
WORD = r"\p{Lu}[\p{L}\p{M}]+(?:['’-]\p{Lu}[\p{L}\p{M}]*)*"
NAME = rf"(?<!\p{{L}}){TITLES}{WORD}(?: {WORD})?"
ENTITY = "|".join((EMAIL, CARD, PHONE, ADDRESS, NAME))
KINDS = {"email": "@", "card": f"^(?:{CARD})$", "phone": f"^(?:{PHONE})$", "ip": r"^\d", "name": ""}

#: Given names by script and gender, and syllables that family names are joined from.
GIVEN = {
    ("latin", "woman"): "Ada Clara Edith Greta Helen Irene Julia Laura Maria Nora Olga Paula Rosa Sofia Tessa Vera".split(),
    ("latin", "man"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Oscar Paul Victor".split(),
    ("cyrillic", "woman"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "man"): "Антон Борис Виктор Иван Максим Олег Павел Юрий".split(),
}
SYLLABLES = {"latin": "ba be co da do fe ga ha ka la le ma mi no ra so".split(), "cyrillic": "ба ве го да ка ла ле ма ми но па ра ро са та во".split()}

HEX, LETTERS = "0123456789abcdef", "abcdefghiklmnopr"


def entity_kind(value: Column) -> Column:
    """The name in ``KINDS`` of a string that ``ENTITY`` matches."""
    kind = F.lit("name")
    for name, pattern in reversed(KINDS.items()):
        if pattern:
            kind = F.when(value.rlike(pattern), name).otherwise(kind)
    return kind


def entity_key(value: Column, kind: Column) -> Column:
    """What makes two spellings the same entity: digits, or lower-case letters without a title."""
    return F.when(kind.isin("phone", "card"), F.regexp_replace(value, r"\D", "")).otherwise(F.lower(F.when(kind == "name", _untitled(value)).otherwise(value)))


def _untitled(value: Column) -> Column:
    return F.regexp_replace(value, f"^{TITLES}", "")


def _gender(value: Column) -> Column:
    """``w`` or ``m`` by the title, else null."""
    return F.when(value.rlike(rf"^{TITLES}") & value.rlike(rf"(?:^|\s)(?:{WOMAN})\.? "), "w").when(value.rlike(rf"(?:^|\s)(?:{MAN})\.? "), "m")


def mention_pattern(text: Column) -> Column:
    """``ENTITY``, and the names that stand with a title in ``text`` without it as well."""
    full = F.transform(F.regexp_extract_all(text, F.lit(NAME), 0), _untitled)
    names = F.array_distinct(F.concat(full, F.flatten(F.transform(full, lambda n: F.split(n, " ")))))
    longest = F.transform(F.array_sort(F.transform(names, lambda n: F.struct((-F.length(n)).alias("size"), n.alias("name")))), lambda s: s["name"])
    untitled = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{M}])(?=\p{Lu})(?:"), F.array_join(longest, "|"), F.lit(r")(?![\p{L}\p{M}])"))
    return F.when(F.size(names) > 0, untitled).otherwise(F.lit(ENTITY))


def mentioned(values: Column) -> Column:
    """The entities that a document's ``values`` mention, as an array of value, kind and entity."""

    def parsed(value: Column, at: Column) -> Column:
        kind = entity_kind(value)
        return F.struct(value.alias("value"), kind.alias("kind"), entity_key(value, kind).alias("entity"), _gender(value).alias("gender"), at.alias("at"))

    def resolved(m: Column, people: Column) -> Column:
        titled = m["value"].rlike(f"^{TITLES}")
        part = lambda p: (F.substring_index(p["entity"], " ", -1) == m["entity"]) | (~titled & (F.substring_index(p["entity"], " ", 1) == m["entity"]))
        same = F.filter(people, lambda p: part(p) & F.coalesce(p["gender"] == m["gender"], F.lit(True)))
        before = F.filter(same, lambda p: p["at"] < m["at"])
        person = F.coalesce(F.try_element_at(before, F.lit(-1)), F.try_element_at(same, F.lit(1)))["entity"]
        alone = (m["kind"] == "name") & ~m["entity"].contains(" ")
        return F.struct(m["value"].alias("value"), m["kind"].alias("kind"), F.when(alone, F.coalesce(person, m["entity"])).otherwise(m["entity"]).alias("entity"))

    # One array that holds the parsed mentions, so that each is parsed once.
    once = F.array(F.transform(values, parsed))
    full = lambda all_: F.filter(all_, lambda m: (m["kind"] == "name") & m["entity"].contains(" "))
    gender_of = lambda p, all_: F.array_max(F.transform(F.filter(all_, lambda m: m["entity"] == p["entity"]), lambda m: m["gender"]))
    people = lambda all_: F.transform(full(all_), lambda p: F.struct(p["entity"].alias("entity"), p["at"].alias("at"), gender_of(p, all_).alias("gender")))
    with_people = F.transform(once, lambda all_: F.struct(all_.alias("all"), people(all_).alias("people")))
    return F.flatten(F.transform(with_people, lambda s: F.transform(s["all"], lambda m: resolved(m, s["people"]))))


def _pick(options: list[str], digest: Column, at: int, but: Column | None = None) -> Column:
    number = F.conv(F.substring(digest, at, 4), 16, 10).cast("int")
    left = F.array(*map(F.lit, options))
    if but is not None:
        left = F.array_remove(left, but)
    return F.element_at(left, number % F.size(left) + 1)


def _spelled(value: Column, digest: Column, keep: int) -> Column:
    """``value`` with other letters and digits of the same case, but for the first ``keep``.

    Punctuation stays and takes no part, so two spellings of a number stay one number.
    """
    letters, digits = F.translate(digest, HEX, LETTERS), F.translate(digest, "abcdef", "123456")

    def step(s: Column, c: Column) -> Column:
        at = s["n"] % F.length(digest) + 1
        letter, digit = F.substring(letters, at, F.lit(1)), F.substring(digits, at, F.lit(1))
        new = F.when(~c.rlike(r"[\p{L}\p{N}]") | (s["n"] < keep), c).when(c.rlike(r"\p{N}"), digit).when(c.rlike(r"\p{Lu}"), F.upper(letter)).otherwise(letter)
        return F.struct((s["n"] + c.rlike(r"[\p{L}\p{N}]").cast("int")).alias("n"), F.concat(s["text"], new).alias("text"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit(0).alias("n"), F.lit("").alias("text")), step, lambda s: s["text"])


def surrogate(value: Column, kind: Column, entity: Column, gender: Column, key: str, attempt: Column) -> Column:
    """A stand-in for a mention of an entity, decided by the secret ``key`` and the entity alone.

    Addresses keep their domain, telephone and card numbers their first
    digit, network addresses their first number and names
    their title; a person's stand-in has the same gender and script, and a
    mention shows the parts of it that it showed of the name.
    ``attempt`` gives another stand-in where the first is taken.  From the
    third on they grow with each attempt, so that no format ever runs out:
    network addresses become ones of the longer IPv6 kind.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, entity, attempt), 256)
    longer = F.greatest(attempt - 2, F.lit(0))
    more = F.substring(digest, F.lit(33), 2 * longer)
    octets = [F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10) for i in range(3)]
    title = F.regexp_extract(value, f"^{TITLES}", 0)
    woman = F.coalesce(gender == "w", F.substring(digest, 64, 1) < "8")
    shown = F.lower(_untitled(value))

    def name(script: str) -> Column:
        own = F.initcap(F.substring_index(entity, " ", 1))
        given = F.when(woman, _pick(GIVEN[script, "woman"], digest, 1, own)).otherwise(_pick(GIVEN[script, "man"], digest, 1, own))
        syllable = lambda i: F.element_at(F.array(*map(F.lit, SYLLABLES[script])), F.conv(F.substring(digest, 4 * i + 1, F.lit(4)), 16, 10).cast("int") % len(SYLLABLES[script]) + 1)
        family = F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), F.least(4 + longer, F.lit(15))), syllable), ""))
        return F.concat(title, F.when(shown.contains(" "), F.concat_ws(" ", given, family)).when(shown == F.substring_index(entity, " ", -1), family).otherwise(given))

    return (
        F.when(kind == "email", F.concat(_spelled(F.substring_index(value, "@", 1), digest, 0), F.translate(more, HEX, LETTERS), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(kind.isin("phone", "card"), F.concat(_spelled(value, digest, 1), F.translate(more, "abcdef", "123456")))
        .when((kind == "ip") & (longer > 0), F.concat(F.lit("2001:db8"), F.regexp_replace(F.substring(digest, 1, 24), "(.{4})", ":$1")))
        .when(kind == "ip", F.concat_ws(".", F.substring_index(value, ".", 1), *octets))
        .when(entity.rlike(r"\p{IsCyrillic}+$"), name("cyrillic"))
        .otherwise(name("latin"))
    )


def surrogate_table(mentions: DataFrame, key: str) -> DataFrame:
    """``value, kind, entity, surrogate`` for each distinct row of ``mentions``.

    A stand-in that another entity has, or that is itself a real entity, is
    drawn again, and longer, until all differ.  Persons differ in their family
    names, as these also stand alone.
    """
    real = cut_lineage(mentions.select("value", "kind", "entity").distinct())
    drawn = real.groupBy("kind", "entity").agg(F.min("value").alias("value"), F.max(_gender(F.col("value"))).alias("gender")).withColumn("attempt", F.lit(0))
    # Of a name, the family name is compared.
    drawn = drawn.withColumn("value", F.when(F.col("kind") == "name", F.substring_index("entity", " ", -1)).otherwise(F.col("value")))
    taken = real.select("kind", F.explode(F.when(F.col("kind") == "name", F.split("entity", " ")).otherwise(F.array("entity"))).alias("made")).distinct().withColumn("real", F.lit(True))
    stand_in = surrogate(F.col("value"), F.col("kind"), F.col("entity"), F.col("gender"), key, F.col("attempt"))
    while True:
        made = drawn.withColumn("made", entity_key(stand_in, F.col("kind")))
        first = made.groupBy("kind", "made").agg(F.min(F.struct("attempt", "entity"))["entity"].alias("owner"))
        judged = made.join(first, ["kind", "made"]).join(taken, ["kind", "made"], "left")
        clash = F.col("real").isNotNull() | (F.col("owner") != F.col("entity"))
        drawn = cut_lineage(judged.select("kind", "entity", "value", "gender", (F.col("attempt") + clash.cast("int")).alias("attempt"), clash.alias("clash")))
        if not drawn.where("clash").head(1):
            return real.join(drawn.select("kind", "entity", "gender", "attempt"), ["kind", "entity"]).select("value", "kind", "entity", stand_in.alias("surrogate"))
        drawn = drawn.drop("clash")


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced``: every document, with surrogates in its text.

    Texts without personal data stay as they are, nulls included, with 0
    replaced.  Rows with the same or a null ``doc_id`` are each handled.  An
    empty table gives no rows; further columns are left out.
    """
    docs = documents.select("doc_id", "text")
    personal = F.coalesce(F.col("text").rlike("[0-9@]") & F.col("text").rlike(ENTITY) | F.col("text").rlike(NAME), F.lit(False))
    matched = docs.where(personal).withColumn("pattern", mention_pattern(F.col("text")))
    found = cut_lineage(matched.select("doc_id", F.split("text", F.col("pattern"), -1).alias("gaps"), mentioned(F.regexp_extract_all("text", F.col("pattern"), 0)).alias("values")))
    mentions = found.select("doc_id", F.explode(F.array_distinct("values")).alias("m")).select("doc_id", "m.*").distinct()
    table = surrogate_table(mentions, key)
    label = lambda value, entity: F.concat_ws("\n", value, entity)
    by_doc = mentions.join(table, ["value", "kind", "entity"]).groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct(label("value", "entity"), "surrogate"))).alias("stand_in")).withColumnRenamed("doc_id", "of")
    swapped = F.zip_with("gaps", "values", lambda gap, v: F.concat(gap, F.coalesce(F.try_element_at("stand_in", label(v["value"], v["entity"])), F.lit(""))))
    replaced = found.join(by_doc, F.col("doc_id").eqNullSafe(F.col("of"))).select("doc_id", F.array_join(swapped, "").alias("text"), F.size("values").cast("long").alias("n_replaced"))
    return replaced.unionByName(docs.where(~personal).withColumn("n_replaced", F.lit(0).cast("long")))


def surrogate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced, for corpora that leave the house.

    The key is derived for this report; a release uses a secret one.
    """
    return replace_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), "surrogate report")
