"""Personal data in texts: fixed formats first, then what their contexts reveal.

Emails, IP addresses, payment cards and phone numbers are found by format.
Together with long random keys they seed a bootstrap: the two words before a
find are a lexical pattern, and patterns and identifiers score each other over
a few rounds. A pattern that many different trusted identifiers support, and
hardly anything else, marks unseen identifiers of its kind, which then support
further patterns. Keys count as secrets only behind such a pattern: elsewhere
they may be mere checksums.

All steps are Spark expressions and joins. Every regular expression runs in
linear time: repetition is possessive, and a match may only begin where a run
of its signs begins (or where the last match ended), as an earlier start in
the same run would match or fail alike."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus, written

#: Kinds in the order in which spans with one start are listed.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(FORMATS)
SECRET = "secret"
#: A long run of letters and digits, which seeds patterns for secrets.
KEY = "^(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])[A-Za-z0-9_+/=-]{24,}+$"
DATE = "^[^0-9]*+(?:[0-9]{4}([-/.])[0-9]{1,2}\\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\\2[0-9]{2,4})[^0-9]*+$"
#: A token with a digit or an at sign may be an identifier, together with the groups of digits before it.
TOKEN = (r"(?<![^ \t\n\x0B\f\r])(?:[().-]*+[0-9][0-9().-]*+[ \t]++(?:[().-]++[ \t]++)?+"
         r"(?=[().-]*+[0-9]{2}[0-9().-]*+(?![\p{L}@])))*+"
         r"[^ \t\n\x0B\f\r0-9@]*+[0-9@][^ \t\n\x0B\f\r]*+")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

ROUNDS = 3
#: Different known identifiers that must support a pattern.
LEAST_SUPPORT = 5
#: Share of a pattern's identifiers that must be known or likely.
LEAST_CONFIDENCE = 0.8
#: Fewer digits than this make a version or a number, not an identifier.
LEAST_DIGITS = 6

SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string>>"


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]++", "")
    return {
        "email": found.isNotNull(),
        "ip": found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(10, 15),
        "other": (F.length(digits) >= LEAST_DIGITS) | found.rlike(r"@[\p{L}0-9]|[\p{L}0-9]@"),
    }[kind]


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), "[ \\t\\n\\x0B\\f\\r]++")


def _context(before: Column) -> Column:
    """The end of the text before a span: 60 characters, or all if these do not hold two whole words."""
    end = F.right(before, F.lit(60))
    return F.when(F.size(_words(end)) > 2, end).otherwise(before)


def _spans(text: str, kind: str, pattern: str) -> Column:
    """All valid matches, with their places in code points and the text before."""
    between = F.split(text, pattern, -1)
    parts = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), between,
                       lambda found, before: F.struct(found.alias("found"), before.alias("before")))

    def add(done: Column, part: Column) -> Column:
        before = _context(F.concat(done["before"], part["before"]))
        start = done["at"] + F.length(part["before"])
        end = start + F.length(part["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        part["found"].alias("value"), before.alias("before"))
        valid = F.coalesce(_valid(kind, part["found"]), F.lit(False))
        return F.struct(end.alias("at"), F.concat(before, part["found"]).alias("before"), F.when(
            valid, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("before"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(parts, start, add)["spans"]


def _replaced(spans: str, by: Callable[[Column, Column], Column], whole: bool = False) -> Column:
    """``text`` with something else in place of each span, given the span and where
    its replaced part begins. With ``whole``, overlapping spans are replaced as one."""
    def replace(done: Column, s: Column) -> Column:
        inside = s["start"] < done["at"] if whole else s["end"] <= done["at"]
        start = F.greatest(done["at"], s["start"])
        piece = F.concat(F.substring("text", (done["at"] + 1).cast("int"), (start - done["at"]).cast("int")),
                         by(s, start))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(inside, done["parts"]).otherwise(F.concat(done["parts"], F.array(piece))).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, start, replace, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring("text", (done["at"] + 1).cast("int"), F.length("text"))))


def find_formats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (spans by fixed format, ordered by start, then
    kind) and ``others`` (further tokens that may be identifiers).

    Null text counts as empty. Texts without a digit or at sign are not searched."""
    empty = F.array().cast(SPANS)
    searched = docs.select("doc_id", F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text"))
    needs = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+")),
             "ip": F.col("text").rlike(r"[0-9]\.[0-9]"), "card": F.lit(True)}
    found = searched.select("doc_id", "text", *[
        F.coalesce(F.when(needs[kind], _spans("text", kind, pattern)), empty).alias(kind)
        for kind, pattern in FORMATS.items()])
    based = found.select("doc_id", "text", _ordered(F.concat(*KINDS)).alias("base"))
    # Groups of digits are not joined across a span that is already known.
    rest = based.withColumn("text", F.when(F.size("base") > 0, _replaced(
        "base", lambda s, start: F.repeat(F.lit("x"), (s["end"] - start).cast("int")))).otherwise(F.col("text")))
    known = rest.select("doc_id", "base", F.coalesce(_spans("text", "other", TOKEN), empty).alias("others"))
    return known.select("doc_id", "base", F.filter("others", lambda o: ~F.exists(
        "base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"]))).alias("others"))


def _ordered(spans: Column) -> Column:
    """Sort by start, then by kind as listed."""
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit([*KINDS, SECRET]), s["kind"]).alias("nth"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def _pattern(before: Column) -> Column:
    """The last two words before a span, in lower case and without punctuation
    at their ends; null without two."""
    words = F.transform(_words(F.lower(before)), lambda w: F.coalesce(F.nullif(F.rtrim(w, F.lit(":;,.!?")), F.lit("")), w))
    return F.when(F.size(words) >= 2, F.array_join(F.slice(words, -2, 2), " "))


def _plausible(kind: Column, value: Column) -> Column:
    """Whether an identifier that no format knows can be of a kind at all."""
    digits = F.length(F.regexp_replace(value, "[^0-9]++", ""))
    number = ~value.rlike(r"\p{L}") & ~value.rlike(DATE)
    return (F.when(kind == "email", F.contains(value, F.lit("@")))
            .when(kind == "ip", value.rlike("^[^0-9A-Fa-f]*+(?:[0-9A-Fa-f]++[.:]++){3,}+[0-9A-Fa-f]*+[^0-9A-Fa-f]*+$"))
            .when(kind == "card", number & (digits >= 12)).when(kind == "phone", number & digits.between(LEAST_DIGITS, 15))
            .otherwise(value.rlike("[A-Za-z]") & (F.length(value) >= 8)))


def discover_identifiers(found: DataFrame) -> DataFrame:
    """Spans (``doc_id``, ``kind``, ``start``, ``end``) that no format finds
    but whose context does, from the output of ``find_formats``."""
    quotes = F.lit("\"'`")
    opened = F.length("s.value") - F.length(F.ltrim("s.value", quotes))
    bare = F.rtrim(F.ltrim("s.value", quotes), F.lit("\"'`,;"))
    seen = written(found.select("doc_id", F.explode(F.concat("base", "others")).alias("s")).select(
        "doc_id", "s.kind", (F.col("s.start") + opened).alias("start"),
        (F.col("s.start") + opened + F.length(bare)).alias("end"), bare.alias("value"),
        _pattern(F.col("s.before")).alias("pattern")).where("pattern is not null"), "identifiers")
    # The graph has one edge for each pattern and identifier, however often they meet.
    edges = seen.groupBy("pattern", "value").agg(F.coalesce(
        F.max(F.when(F.col("kind") != "other", F.col("kind"))),
        F.when(F.col("value").rlike(KEY), SECRET)).alias("seed"))
    crowds = edges.groupBy("pattern").count().where(F.col("count") >= LEAST_SUPPORT).select("pattern")
    edges = written(edges.join(crowds, "pattern"), "pattern-graph")
    seeds = edges.where("seed is not null").groupBy("value").agg(F.max("seed").alias("kind"), F.lit(1.0).alias("score"))
    scores = seeds
    for _ in range(ROUNDS):
        patterns = written(edges.join(scores, "value", "left").groupBy("pattern").agg(
            F.avg(F.coalesce("score", F.lit(0.0))).alias("confidence"), F.count("score").alias("support"),
            F.mode("kind", True).alias("trusted")).where(
            (F.col("confidence") >= LEAST_CONFIDENCE) & (F.col("support") >= LEAST_SUPPORT)), "trusted-patterns")
        marked = edges.where("seed is null").join(patterns, "pattern").where(_plausible(F.col("trusted"), F.col("value")))
        scores = seeds.unionByName(marked.groupBy("value").agg(F.max(F.struct("confidence", "trusted")).alias("best")).select(
            "value", F.col("best.trusted").alias("kind"), F.col("best.confidence").alias("score")))
    return seen.where("kind = 'other'").join(patterns, "pattern").where(
        _plausible(F.col("trusted"), F.col("value"))).select(
        "doc_id", F.col("trusted").alias("kind"), "start", "end").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the spans found by format, ``base``, and
    ``spans``, these and the discovered ones.

    Rows with a null doc_id have no discovered spans."""
    found = written(find_formats(docs), "formats")
    more = discover_identifiers(found).groupBy("doc_id").agg(F.collect_set(F.struct(
        "kind", "start", "end", F.lit("").alias("value"), F.lit("").alias("before"))).alias("more"))
    return found.join(more, "doc_id", "left").select(
        "doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(
            _ordered(F.concat("base", "more"))).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as ``<EMAIL>``.

    Overlapping spans are replaced as one, by the kind of the first."""
    spans = written(find_personal_data(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("__doc_id"), F.transform("spans", lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("__spans")
    ).dropDuplicates(["__doc_id"]), "personal-data")

    masked = _replaced("__spans", lambda s, start: F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")), whole=True)
    return docs.join(spans, docs["doc_id"] == spans["__doc_id"], "left").withColumn(
        "text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = find_personal_data(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.array_remove(F.transform("base", lambda s: s["kind"] != kind), F.lit(True)))
              .cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))
