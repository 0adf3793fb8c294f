"""Secret scanning: credentials in texts, by pattern and by character model.

Three patterns find assignments, cloud access keys and long hexadecimal
strings.  Other strings that mix letters and digits are judged by two
character Markov models, one of random strings and one of ordinary
identifiers: a string is reported when the first explains it better.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm.matches import in_chunks, let, matches, running

ASSIGN = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]{24,}"
RANDOM = "[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"

#: Words that programmers join to names; the ordinary side of the labelled samples.
NAME_WORDS = (
    "account address amount array batch buffer byte cache call client code column config content count "
    "country cursor data date default device document driver email entry error event field file filter first "
    "format frame group handler hash header height image index input item key label last length level limit line "
    "list local log map max message method min model name node number object offset order output page parent "
    "path policy price process query queue range record region request response result row sample schema score "
    "server service session size source stage start state status stream string table target task text thread "
    "time total type update user value version view width window worker"
).split()


def labelled_samples(spark: SparkSession, n: int = 20_000) -> DataFrame:
    """``n`` random strings and ``n`` ordinary ones: ``text, random``.

    Random ones are digests written in either alphabet of base 64.  Ordinary
    ones join words as programmers, web addresses, file paths and part numbers
    do, some with a number, or are UUIDs.  Digests in hexadecimal are on neither
    side, as a pattern finds them.
    """
    ids = spark.range(n)
    digest = F.sha2(F.concat(F.lit("sample "), F.col("id").cast("string")), 256)
    encoded = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    written = F.when(F.col("id") % 2 == 0, F.translate(encoded, "+/", "-_")).otherwise(encoded)
    words = F.array(*map(F.lit, NAME_WORDS))
    pick = [F.element_at(words, (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(len(NAME_WORDS))) + 1).cast("int")) for k in range(4)]
    number = F.when(F.col("id") % 5 < 2, (F.col("id") % 2100).cast("string"))
    camel = F.concat_ws("_", F.concat(pick[0], F.initcap(pick[1]), F.initcap(pick[2])), number)
    uuid = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5")
    year = (2000 + F.col("id") % 30).cast("string")
    forms = [
        F.concat_ws("_", *pick[:3], number), camel, F.concat_ws("", pick[0], *map(F.initcap, pick[1:3]), number, F.initcap(pick[3])), F.concat_ws("-", *pick, number), F.concat(F.lit("/"), F.concat_ws("/", *pick, number)),
        F.upper(F.concat_ws("-", pick[0], number, *pick[1:3])), F.upper(F.concat_ws("_", *pick[:3], number)), uuid,
        F.concat(F.lit("/"), F.concat_ws("/", pick[0], year, F.lpad((F.col("id") % 12 + 1).cast("string"), 2, "0"), F.concat_ws("-", *pick[1:])), F.lit("/")),
    ]
    ordinary = F.element_at(F.array(*forms), (F.col("id") % len(forms) + 1).cast("int"))
    return ids.select(written.alias("text"), F.lit(True).alias("random")).unionAll(ids.select(ordinary, F.lit(False)))


def fit_character_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, random against ordinary.

    ``samples`` has ``text`` and ``random``; the result has an entry for each
    pair of ``ALPHABET``, from transition counts raised by one half.  Other
    characters, null texts and null labels are passed over.
    """
    texts = samples.where(F.col("random").isNotNull() & (F.length("text") > 1))
    pairs = texts.select("random", F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substring("text", i, F.lit(2)))).alias("pair"))
    known = pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_-]{2}$"))
    counts = {(r["random"], r["pair"]): r["count"] for r in known.groupBy("random", "pair").count().collect()}

    def chance(random: bool, a: str, b: str) -> float:
        row = sum(counts.get((random, a + x), 0) + 0.5 for x in ALPHABET)
        return math.log((counts.get((random, a + b), 0) + 0.5) / row)

    return [chance(True, a, b) - chance(False, a, b) for a in ALPHABET for b in ALPHABET]


def likelihood_ratio(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs; above 0 is random."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    total = F.aggregate(
        codes,
        F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
        lambda s, c: F.struct(c.alias("last"), (s["sum"] + F.when(s["last"] < 0, 0.0).otherwise(F.element_at(table, s["last"] * len(ALPHABET) + c + 1))).alias("sum")),
        lambda s: s["sum"],
    )
    return total / F.greatest(F.length(value) - 1, F.lit(1))


def secret_spans(text: Column, model: list[float], threshold: float = 0.0) -> Column:
    """All secrets of a text: array of ``start, end, kind``, ordered by place.

    ``kind`` counts ``KINDS`` from 0.  An assignment's value has 6 characters
    at least, an access key 20.  A string of 20 or more characters that mixes
    letters and digits is ``random`` when its mean ratio exceeds ``threshold``
    and no pattern has found it.
    """

    def kind(found: Column, k: int) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(k).alias("kind"), m["end"].alias("end")))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    assign = F.filter(F.when(text.contains("=") | text.contains(":"), matches(text, ASSIGN)).otherwise(none), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 1)) >= 6)
    access = F.filter(F.when(text.contains("AKIA"), matches(text, ACCESS)).otherwise(none), lambda m: F.length(m["value"]) >= 20)
    mixed = F.filter(F.when(text.rlike("[0-9]"), matches(text, RANDOM)).otherwise(none), lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[A-Za-z]"))

    def with_random(base: Column) -> Column:
        # Spans are compared with stretches of found ones first, and one by one only where they meet a stretch.
        meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
        reach = lambda spans: F.struct(spans[0]["start"].alias("start"), F.array_max(F.transform(spans, lambda s: s["end"])).alias("end"), spans.alias("spans"))
        new = let(F.transform(in_chunks(base), reach), lambda stretches: F.filter(
            mixed, lambda m: ~F.exists(stretches, lambda r: meets(m, r) & F.exists(r["spans"], lambda b: meets(m, b))) & (likelihood_ratio(m["value"], model) > threshold)
        ))
        return F.array_sort(F.concat(base, kind(new, 3)))

    ordered = let(F.array_sort(F.concat(kind(assign, 0), kind(access, 1), kind(matches(text, HEX), 2))), with_random)
    return F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def scan_secrets(documents: DataFrame, model: list[float]) -> DataFrame:
    """``doc_id, text, secrets``: every document with its ``secret_spans``.

    A null text stays null and has none.  Repeated rows, null ids and an empty
    table need no care, as each row is judged alone; further columns are left
    out.
    """
    return documents.select("doc_id", "text", secret_spans(F.coalesce("text", F.lit("")), model).alias("secrets"))


def mask_secrets(documents: DataFrame, model: list[float], mask: str = "[SECRET]") -> DataFrame:
    """``documents`` with ``mask`` in the place of each secret in ``text``.

    Overlapping secrets are masked as one.  Other columns stay as they are, and
    so does a text without secrets.
    """
    text = F.col("text")

    def masked(spans: Column) -> Column:
        # Four bytes a character: a piece is then cut out without counting from the start of the text.
        ends = F.concat(F.array(F.lit(0)), running(F.transform(spans, lambda s: s["end"]), F.greatest))
        starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
        places = F.arrays_zip(ends.alias("from"), starts.alias("to"))
        piece = lambda data, p, i: F.when(p["to"] >= p["from"], F.concat(F.when(i > 0, F.lit(mask)).otherwise(""), F.decode(F.substring(data, 4 * p["from"] + 1, 4 * (p["to"] - p["from"])), "UTF-32"))).otherwise("")
        return let(F.encode(text, "UTF-32"), lambda data: F.array_join(F.transform(places, lambda p, i: piece(data, p, i)), ""))

    hidden = let(secret_spans(text, model), lambda spans: F.when(F.size(spans) == 0, text).otherwise(masked(spans)))
    return documents.withColumn("text", F.when(text.isNull(), text).otherwise(hidden))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents as counts, a digest and spans, to audit a corpus.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256`` (of the spans
    that the patterns found), ``spans`` (``kind:start:end``, comma-joined) and
    ``n_random``, what the character models add.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = scan_secrets(documents, fit_character_models(labelled_samples(spark)))
    names = F.array(*map(F.lit, KINDS))
    write = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])

    def n_of(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.array_join(F.transform(F.filter("secrets", lambda s: s["kind"] < 3), write), ",")
    return found.select(
        "doc_id", n_of(0).alias("n_assign"), n_of(1).alias("n_access"), n_of(2).alias("n_hex"),
        F.sha2(base, 256).alias("base_sha256"), F.array_join(F.transform("secrets", write), ",").alias("spans"), n_of(3).alias("n_random"),
    )
