"""Mixing sources to target weights by Pareto order sampling.

Sources share a word budget by weight; none gives more than a few copies of itself,
and what it can't take goes to the others.  A source that owes r copies of itself
gives every document floor(r) times, and the remaining words by a fixed-size sample
with unequal probabilities: documents are ranked by the odds of a random number
divided by their inclusion odds, and taken from the top until the words are there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.store import saved

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
BUCKETS = 1024
LEVELS = 3
EXTRAS = 3


def word_count() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Targets of sources (source, source_size): share of all words, by weight.

    Weights repeat over the sources in code point order, null last.  A source above
    most_copies times its size gets just that; the others share the rest again.
    """
    # One row per source: the window orders names, not documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sizes = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * F.lit(float(most_copies))).alias("top"))
    sizes = saved(sizes)
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # the level only rises, so a source once at its top stays there
        above = F.col("weight") * F.lit(level) >= F.col("top")
        row = sizes.agg(F.count_if(above), F.sum(F.when(above, F.col("top"))), F.sum(F.when(~above, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], max(level, (total * share - (row[1] or 0.0)) / row[2])
    target = F.least("top", F.col("weight") * F.lit(level)) if row[2] else F.col("top")
    return sizes.select("source", "source_size", target.alias("target"))


def random_number(seed: int) -> Column:
    """A document's random number, between 0 and 1, the same in every run."""
    return (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def inclusion_levels(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """(source, level) such that inclusion probabilities of min(1, level / sqrt(size))
    let a sample of each source expect just its missing words.

    Short documents are likelier: the same words then come from more documents.  The
    sums run over the distinct sizes of a source, never over its documents.
    """
    sizes = match(sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), plan)
    upwards = Window.partitionBy("source").orderBy("size")
    # Level if all shorter documents are certain; right from the first that isn't certain itself.
    certain = F.sum(F.col("size") * F.col("n")).over(upwards) - F.col("size") * F.col("n")
    roots = F.sum(F.sqrt("size") * F.col("n")).over(Window.partitionBy("source").orderBy(F.desc("size")))
    levels = sizes.select("source", "size", ((F.col("missing") - certain) / roots).alias("level"))
    return levels.where(F.col("level") <= F.sqrt("size") * (1 + 1e-9)).groupBy("source").agg(F.min_by("level", "size").alias("level"))


def ranked(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """rows (source, size, random) with the plan of their source and their ``rank`` in its
    sample: the odds of the random number divided by the inclusion odds, q, as q / (1 + q).
    Certain documents rank 0."""
    included = F.least(F.lit(1.0), F.col("level") / F.sqrt(F.greatest("size", F.lit(1)).cast("double")))
    out = F.col("random") * (1 - included)
    return match(rows, plan).withColumn("rank", out / (out + (1 - F.col("random")) * included))


def plan_mix(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """How to take each source from sized (source, size, random): ``whole`` copies of
    every document, one more of those ranked below ``cut``, and one more of the few
    documents ranked ``extras``, whose sizes come closest to what is still missing.

    The cut is found from word sums in ever finer ranges of the rank, so a source
    of any size is never sorted or gathered in one place.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.select("source", "source_size", "target", whole.alias("whole"),
                          (F.col("target") - whole * F.col("source_size")).alias("missing"), F.lit(0.0).alias("cut"),
                          F.array().cast("array<double>").alias("extras"))
    levels = inclusion_levels(sized, plan).alias("l")
    plan = saved(plan.alias("p").join(levels, F.col("p.source").eqNullSafe(F.col("l.source")), "left")
                 .select("p.*", F.coalesce("level", F.lit(0.0)).alias("level")))
    width = 1.0
    for _ in range(LEVELS):
        inside = (F.col("rank") >= F.col("cut")) & (F.col("rank") < F.col("cut") + width)
        width /= BUCKETS
        bucket = F.least(F.floor((F.col("rank") - F.col("cut")) / width), F.lit(BUCKETS - 1))
        sums = (ranked(sized, plan).where(inside).groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        sums = match(sums.withColumn("upto", upto), plan).where(F.col("upto") <= F.col("missing"))
        # The ranges before the first that holds too much are taken whole.
        taken = sums.groupBy("source").agg(F.max("upto").alias("taken"), F.max("bucket").alias("last"))
        joined = plan.alias("p").join(taken.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")), "left")
        plan = saved(joined.select("p.source", "source_size", "target", "whole", "level",
                                   (F.col("missing") - F.coalesce("taken", F.lit(0))).alias("missing"),
                                   (F.col("cut") + F.coalesce(F.col("last") + 1, F.lit(0)) * width).alias("cut"), "extras"))
    gap = F.abs(F.col("size") - F.col("missing"))
    left = (F.col("rank") >= F.col("cut")) & ~F.array_contains("extras", F.col("rank")) & (gap < F.col("missing"))
    for _ in range(EXTRAS):
        closest = (ranked(sized, plan).where(left).groupBy("source")
                   .agg(F.min_by(F.struct("rank", "size"), F.struct(gap, "rank")).alias("next")))
        joined = plan.alias("p").join(closest.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
        plan = saved(joined.select("p.source", "source_size", "target", "whole", "level",
                                   (F.col("missing") - F.coalesce("next.size", F.lit(0))).alias("missing"), "cut",
                                   F.when(F.col("next").isNull(), F.col("extras"))
                                   .otherwise(F.concat("extras", F.array("next.rank"))).alias("extras")))
    return plan.drop("missing")


def match(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """rows with the plan of their source (null is a source too)."""
    return rows.join(plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def copies() -> Column:
    more = (F.col("rank") < F.col("cut")) | F.array_contains("extras", F.col("rank"))
    return F.when(F.col("size") > 0, F.col("whole") + more.cast("long")).otherwise(F.col("whole"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_copies: float = MOST_COPIES,
        seed: int = 0) -> DataFrame:
    """docs (doc_id, text, source, ...) with size, source_size, target and copies: how
    often the mix takes the document.

    A null or empty text has size 0 and comes with the whole copies only.  Identical
    rows rank alike, so they are taken or left together.  Without documents the
    result is empty.  Columns of docs named like those of the result are replaced.
    """
    columns = [c for c in docs.columns if c not in ("size", "random", "rank", "source_size", "target", "copies", "whole", "level", "cut", "extras")]
    sized = docs.select(*columns).withColumn("size", word_count()).withColumn("random", random_number(seed))
    slim = saved(sized.select("source", "size", "random"))
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_copies)
    return ranked(sized, plan_mix(slim, targets)).select(*columns, "size", "source_size", "target", copies().alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, columns unchanged."""
    columns, used = docs.columns, ("doc_id", "text", "source")
    others = F.struct(F.lit(1).alias("one"), *[c for c in columns if c not in used]).alias("others")
    taken = mix(docs.select(*used, others)).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return taken.select(*[F.col(c) if c in used else F.col("others")[c].alias(c) for c in columns])


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
