"""Personal data: fixed patterns, and identifiers found by the words before them.

Entities that the fixed patterns find are seeds.  The words that precede them become
lexical patterns; patterns and the identifiers that follow them form a graph on which
confidence is passed back and forth.  Patterns that end up reliable also mark
identifiers of other forms after the same words.  Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.store import saved

KINDS = ("email", "ip", "card", "phone")
# The leftmost longest match of each kind.  A local part or number is tried only from
# its first character (or where the last match ended), so long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Any word with a digit or an @, without closing punctuation, and groups of digits after it.
IDENTIFIER = r"(?<![^\s])[^\s0-9@]*+[0-9@](?:[^\s]*[0-9A-Za-z])?(?:\x20[0-9]++)*+"
# The two words before on the same line, or the only one there.  The search starts at the
# end of the text and takes up words only at their beginning, so long ones take linear time.
CONTEXTS = (r"^[\s\S]*(?<!\S)(\S++[^\S\n]++\S++)[^\S\n]++$", r"^[\s\S]*(?<!\S)(\S++)[^\S\n]++$")
ROUNDS = 3
LEAST_SEEDS = 3          # different seeds that a pattern must precede
CONFIDENCE = 0.8


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed a single time however often use names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sums_from(numbers: Column, start: Column) -> Column:
    """start plus the sum of each number and those before it."""
    none = F.struct(start.alias("sum"), F.array().cast("array<int>").alias("all"))

    def add(done: Column, number: Column) -> Column:
        return F.struct((done["sum"] + number).alias("sum"), F.array_append(done["all"], done["sum"] + number).alias("all"))

    return F.aggregate(numbers, none, add, lambda done: done["all"])


def running_sums(numbers: Column) -> Column:
    """The sum of each number of a list that isn't empty and those before it.

    Adding to an array copies it, so sums are made in parts of about the square root of
    the length.
    """
    def from_parts(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda done, n: done + n))
        starts = F.concat(F.array(F.lit(0)), sums_from(totals, F.lit(0)))
        return F.flatten(F.zip_with(parts, F.slice(starts, F.lit(1), F.size(parts)), sums_from))

    return once(once(numbers, parts_of), from_parts)


def parts_of(items: Column) -> Column:
    """A list that isn't empty in parts of about the square root of its length."""
    width = F.ceil(F.sqrt(F.size(items))).cast("int")
    return F.transform(F.sequence(F.lit(1), F.size(items), width), lambda at: F.slice(items, at, width))


def span_parts(spans: Column) -> Column:
    """Sorted spans in parts, each with its first start and last end."""
    parts = F.transform(parts_of(spans), lambda part: F.named_struct(
        F.lit("start"), F.get(part, F.lit(0))["start"], F.lit("end"), F.array_max(F.transform(part, lambda s: s["end"])), F.lit("spans"), part))
    return F.when(F.size(spans) > 0, parts)


def first_over(parts: Column, word: Column) -> Column:
    """The first span that shares characters with a word; only parts around it are searched."""
    def over(s: Column) -> Column:
        return (s["start"] < word["end"]) & (s["end"] > word["start"])

    return F.get(F.filter(F.flatten(F.transform(F.filter(parts, over), lambda part: part["spans"])), over), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All matches as an array of (start, end, value, before); before is the text since
    the last match.  Offsets count characters, end is exclusive."""
    def pair(found: Column) -> Column:
        before = F.slice(F.split(text, pattern), F.lit(1), F.size(found))
        return F.zip_with(found, before, lambda value, before: F.struct(value.alias("value"), before.alias("before")))

    def place(pairs: Column) -> Column:
        ends = running_sums(F.transform(pairs, lambda p: F.length(p["before"]) + F.length(p["value"])))
        rows = F.zip_with(pairs, ends, lambda p, end: F.struct((end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value"), p["before"].alias("before")))
        return F.when(F.size(pairs) > 0, rows).otherwise(F.array().cast("array<struct<start:int,end:int,value:string,before:string>>"))

    return once(once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), pair), place)


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double."""
    places = F.split(F.reverse(digits), "")

    def add(total: Column, place: Column) -> Column:
        digit = F.element_at(places, place).cast("int")
        double = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(double - F.when(double > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """(start, kind, end) of every valid match of the fixed patterns; kind counts from 0."""
    out = []
    for number, kind in enumerate(KINDS):
        good = F.filter(matches(text, PATTERNS[kind]), lambda m: valid(kind, m["value"]))
        out.append(F.transform(good, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"))))
    return F.sort_array(F.concat(*out))


def reliable_patterns(seen: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(context, kind) of contexts that introduce personal data.

    seen has context, value and kind (null for identifiers that are no seeds).  A
    pattern is as reliable as the identifiers after it are on average; an identifier
    that is no seed is as certain as the best pattern before it.
    """
    pairs = seen.groupBy("context", "value").agg(F.max("kind").alias("kind"))
    kinds = pairs.where(F.col("kind").isNotNull()).groupBy("context", "kind").agg(F.count("*").alias("seeds"))
    kinds = kinds.groupBy("context").agg(F.max(F.struct("seeds", "kind")).alias("most")).where(F.col("most.seeds") >= LEAST_SEEDS)
    pairs = saved(pairs.join(kinds, "context").select("context", "value", F.col("kind").isNotNull().alias("seed"), F.col("most.kind").alias("kind")), "patterns")
    score = pairs.withColumn("certain", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = score.groupBy("context").agg(F.avg("certain").alias("trust"))
        values = pairs.join(patterns, "context").groupBy("value").agg(F.max("trust").alias("certain"))
        score = pairs.join(values, "value").withColumn("certain", F.when(F.col("seed"), F.lit(1.0)).otherwise(F.col("certain")))
    trusted = score.groupBy("context").agg(F.avg("certain").alias("trust"), F.first("kind").alias("kind"))
    return trusted.where(F.col("trust") >= CONFIDENCE).select("context", "kind")


def context(before: Column) -> Column:
    """The words right before an identifier; empty without any on its line."""
    two, one = (F.lower(F.regexp_extract(before, pattern, 1)) for pattern in CONTEXTS)
    return once(two, lambda words: F.when(words != "", words).otherwise(one))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, base and spans of docs (doc_id, text): arrays of (start, kind, end).

    base has the matches of the fixed patterns, spans also identifiers that reliable
    patterns introduce, with the kind of the seeds after the same words.  A null text
    is empty.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    marked = F.when(text.rlike("[0-9@]"), F.lit(True)).otherwise(False)
    rows = docs.select("doc_id", F.xxhash64("text").alias("mark"), text.alias("text"), marked.alias("marked"))
    base = F.when(F.col("marked"), base_spans(F.col("text"))).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    words = F.transform(F.when(F.col("marked"), matches(F.col("text"), IDENTIFIER)), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), context(m["before"]).alias("context")))
    found = saved(rows.select("doc_id", "mark", base.alias("base"), words.alias("words")), "personal")
    # Each identifier gets the kind of the span it lies in while still in its document's
    # row, as rows made from it would all carry a copy of the spans.
    known = once(span_parts(F.col("base")), lambda parts: F.transform(F.filter("words", lambda word: word["context"] != ""), lambda word: F.named_struct(
        F.lit("start"), word["start"], F.lit("end"), word["end"], F.lit("value"), word["value"], F.lit("context"), word["context"],
        F.lit("kind"), first_over(parts, word)["kind"])))
    seen = found.select("doc_id", "mark", F.explode(known).alias("word")).select("doc_id", "mark", "word.*")
    patterns = reliable_patterns(seen.select("context", "value", "kind")).withColumnRenamed("kind", "induced")
    more = seen.where(F.col("kind").isNull()).join(patterns, "context")
    more = more.groupBy("doc_id", "mark").agg(F.collect_set(F.struct("start", F.col("induced").alias("kind"), "end")).alias("more"))
    more = more.select(F.col("doc_id").alias("own"), F.col("mark").alias("own_mark"), "more")
    joined = found.drop("words").join(more, F.col("doc_id").eqNullSafe(F.col("own")) & (F.col("mark") == F.col("own_mark")), "left")
    return joined.select("doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "more"))).alias("spans"))


def listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
