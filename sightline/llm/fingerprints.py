"""Fingerprints of documents from their telling words (I-Match).

Words that stand in a single document or in too many say little about what a text is
about; those between form the lexicon.  The first hash of a fingerprint covers all words
that the text has from the lexicon.  The others do the same for random parts of the
lexicon.  Copies agree in all of them, and edited texts in those whose words they kept.

One changed word changes a hash, so a part shouldn't hold much of a long text.  Each part
is therefore thinned at random, by half again and again, and a text uses the thinnest form
that still has words of it.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.store import saved

SUBSETS = 16           # the whole lexicon, and random parts of it
RANK_BITS = 60         # of a word's hash: they decide how far thinning spares it
WORDS_OF_A_TEXT = 40   # about so many words, the same in every text that has them, are dealt to the parts
SAMPLE = 4000          # documents that show which words are common
COMMON_WORDS = 100_000
BUCKETS = 1 << 14
LEAST_DOCUMENTS = 2
LARGEST_SHARE = 0.05
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def distinct_words(text: Column) -> Column:
    """64-bit hashes of the distinct words of a text, in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), lambda word: word != "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def rank(word: Column) -> Column:
    return F.shiftrightunsigned(word, 64 - RANK_BITS)


def lexicon(docs: DataFrame, least: int = LEAST_DOCUMENTS, share: float = LARGEST_SHARE) -> DataFrame:
    """word (hashed) of the words that at least so many documents have, and at most such a
    share of all: an inverse document frequency of log(1 / share) or more."""
    counts = docs.select(F.explode(distinct_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("documents"))
    return counts.where(F.col("documents").between(least, docs.count() * share)).select("word")


def common_words(docs: DataFrame) -> DataFrame:
    """Words that several documents of a random sample have, the most frequent ones if there are very many."""
    some = docs.sample(min(1.0, SAMPLE / max(docs.count(), 1)), seed=0)
    counts = some.select(F.explode(distinct_words(F.col("text"))).alias("word")).groupBy("word").count()
    return counts.where(F.col("count") > 1).orderBy(F.desc("count"), "word").limit(COMMON_WORDS).select("word")


def table(words: DataFrame) -> Column:
    """A few words as one value, in which ``listed`` finds a word without a search through all."""
    filled = words.groupBy(F.pmod("word", F.lit(BUCKETS)).alias("id")).agg(F.collect_list("word").alias("words"))
    buckets = words.sparkSession.range(BUCKETS).join(filled, "id", "left")
    bucket = F.struct("id", F.coalesce("words", F.array().cast("array<bigint>")).alias("words"))
    return buckets.agg(F.sort_array(F.collect_list(bucket)).alias("all")).select("all.words").scalar()


def listed(word: Column, words: str) -> Column:
    return F.array_contains(F.get(words, F.pmod(word, F.lit(BUCKETS)).cast("int")), word)


def together(words: Column) -> Column:
    """One number for a set of hashed words, whatever their order; 0 for none."""
    return F.aggregate(words, F.lit(0).cast("bigint"), lambda sum_, word: sum_.bitwiseXOR(word))


def subset_hash(words: Column, subset: Column) -> Column:
    """Hash of the words of one part that survive most thinning; empty without words."""
    own = F.filter(words, lambda word: F.pmod(word, F.lit(SUBSETS - 1)) == subset)
    # A part thinned n times keeps ranks of at most RANK_BITS - n binary digits.
    digits = F.char_length(F.bin(rank(F.array_min(own))))
    left = F.filter(own, lambda word: F.char_length(F.bin(rank(word))) == digits)
    return F.when(F.size(own) > 0, F.right(F.lower(F.hex(F.xxhash64(F.sort_array(left)))), F.lit(8))).otherwise("")


def subset_hashes(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 2)), lambda subset: subset_hash(words, subset))


def looked_up(docs: DataFrame, words: DataFrame, typical: DataFrame) -> DataFrame:
    """others, whole: all words that a text has from the lexicon, as one number; and of its
    words with the lowest ranks known, those from the lexicon, and foreign, the rest.

    Every word of a text is looked up: common ones in place, so that only the rarer ones
    have to be shuffled, and of these only such as the lexicon lacks return to their text.
    """
    common = saved(common_words(typical), "common")
    kept = words.join(F.broadcast(common), "word", "left_semi")
    rows = docs.withColumns({"common": table(common), "kept": table(kept)})
    rows = rows.select("others", "row", "words", F.filter("words", lambda word: listed(word, "kept")).alias("known"),
                       F.filter("words", lambda word: ~listed(word, "common")).alias("rare"))
    most = F.lit(2.0**RANK_BITS) * WORDS_OF_A_TEXT / F.greatest(F.size("words"), F.lit(1))

    def low(words: str | Column) -> Column:
        return F.filter(words, lambda word: rank(word) < F.col("most"))

    rows = rows.withColumn("most", most).select("others", "row", "most", "rare", together(F.col("known")).alias("whole"), low("known").alias("known"),
                                                low(F.array_except(F.array_except("words", "known"), F.col("rare"))).alias("foreign"))
    rows = saved(rows, "words")
    strange = rows.select("row", F.explode("rare").alias("word")).join(words, "word", "left_anti").groupBy("row").agg(F.collect_list("word").alias("strange"))
    rows = rows.join(strange, "row", "left").withColumn("strange", F.coalesce("strange", F.array().cast("array<bigint>")))
    rows = rows.withColumn("rare", F.array_except("rare", "strange"))
    return rows.select("others", F.col("whole").bitwiseXOR(together(F.col("rare"))).alias("whole"),
                       F.concat("known", low("rare")).alias("known"), F.concat("foreign", low("strange")).alias("foreign"))


def fingerprints(docs: DataFrame, words: DataFrame, typical: DataFrame | None = None) -> DataFrame:
    """docs without text, with ``fingerprint``: the hash of all its lexicon words, then those
    of the random parts, colons between.

    words is a lexicon.  The first hash is empty for a text without words from it.  If a
    text has words from less than a quarter of the parts, as a very short one or one that
    many documents copy, the parts are taken from all its words instead.  Equal texts have
    equal fingerprints; null is an empty text, and all texts without words share one.  A
    column of docs named fingerprint is replaced.

    typical are documents whose common words docs share, docs itself by default.  They
    only save time: a stored table is quicker to sample than the result of joins.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "fingerprint")]
    rows = docs.select(F.struct(F.lit(0).alias("none"), *others).alias("others"), distinct_words(F.col("text")).alias("words"))
    rows = looked_up(rows.withColumn("row", F.monotonically_increasing_id()), words, docs if typical is None else typical)
    rows = rows.withColumn("hashes", subset_hashes(F.col("known")))
    few = F.size(F.array_remove("hashes", "")) < SUBSETS // 4
    hashes = F.when(few, subset_hashes(F.concat("known", "foreign"))).otherwise(F.col("hashes"))
    whole = F.when(F.col("whole") == 0, "").otherwise(F.lpad(F.lower(F.hex("whole")), 16, "0"))
    return rows.select(*[F.col("others")[c].alias(c) for c in others], F.concat_ws(":", whole, F.array_join(hashes, ":")).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes among those that at least one of two fingerprints has."""
    pairs = F.arrays_zip(F.split(one, ":").alias("a"), F.split(other, ":").alias("b"))
    pairs = F.filter(pairs, lambda p: (p["a"] != "") | (p["b"] != ""))
    same = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(one == other, 1.0).otherwise(same / F.size(pairs))
