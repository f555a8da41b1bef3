"""Taxonomy reports: parents, group labels, lookup, lineage, children and subtree rollups.

The tree is stored as a path per taxon, so most hierarchy questions become
array expressions on one row (no graph library).  Rollups to ancestors first
count sightings per taxon -- one row per taxon, however popular -- and only
then explode those rows over their ancestors, so the explode works on the
taxonomy's size, not the fact table's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.taxonomy import (DEFAULT_GROUPS, ancestor_ids, group_flags, group_label, parent_id,
                                          path_elements)
from sightline.operators.counts import counts_per_taxon, scoped_counts_per_taxon
from sightline.operators.scope import Scope
from sightline.sources import tables as tb

def taxon_parents(taxa: DataFrame) -> DataFrame:
    """Per taxon: parent id, ancestor id list (root first) and depth."""
    ids = ancestor_ids(F.col("ancestry"))
    return taxa.select("taxon_id", parent_id(F.col("ancestry")).alias("parent_id"), ids.alias("ancestor_ids"),
                       F.size(ids).alias("depth")).select(
        "taxon_id", "parent_id", "ancestor_ids",
        F.when(F.col("ancestor_ids").isNotNull(), F.col("depth")).cast("int").alias("depth"))


TAXON_PARENTS_SQL = """WITH p AS (SELECT taxon_id, CASE WHEN ancestry IS NULL OR ancestry = '' THEN []::BIGINT[]
    ELSE list_transform(string_split(ancestry, '/'), lambda x: TRY_CAST(x AS BIGINT)) END AS ids FROM taxa),
q AS (SELECT taxon_id, CASE WHEN list_contains(list_transform(ids, lambda x: x IS NULL), true) THEN NULL ELSE ids END AS ids FROM p)
SELECT taxon_id, ids[-1] AS parent_id, ids AS ancestor_ids, CAST(len(ids) AS INTEGER) AS depth FROM q"""


def taxon_parents_job(spark: SparkSession, path: str) -> DataFrame:
    return taxon_parents(tb.taxa(spark, path))


def taxon_group_labels(taxa: DataFrame, groups: Sequence[tuple[str, int]] = DEFAULT_GROUPS) -> DataFrame:
    """One membership flag per group and the first matching group label."""
    flagged = taxa.select("taxon_id", *group_flags((F.col("taxon_id"), F.col("ancestry")), groups))
    return flagged.withColumn("group_label", group_label(groups))


TAXON_GROUP_LABELS_SQL = """WITH f AS (SELECT taxon_id, string_split(coalesce(ancestry, ''), '/') AS p FROM taxa)
SELECT taxon_id,
  taxon_id = 20978 OR list_contains(p, '20978') AS in_amphibia,
  taxon_id = 26036 OR list_contains(p, '26036') AS in_reptilia,
  taxon_id = 20979 OR list_contains(p, '20979') AS in_anura,
  taxon_id = 26718 OR list_contains(p, '26718') AS in_caudata,
  taxon_id = 39532 OR list_contains(p, '39532') AS in_testudines,
  taxon_id = 85553 OR list_contains(p, '85553') AS in_serpentes,
  CASE WHEN taxon_id = 20978 OR list_contains(p, '20978') THEN 'Amphibia'
       WHEN taxon_id = 26036 OR list_contains(p, '26036') THEN 'Reptilia'
       WHEN taxon_id = 20979 OR list_contains(p, '20979') THEN 'Anura'
       WHEN taxon_id = 26718 OR list_contains(p, '26718') THEN 'Caudata'
       WHEN taxon_id = 39532 OR list_contains(p, '39532') THEN 'Testudines'
       WHEN taxon_id = 85553 OR list_contains(p, '85553') THEN 'Serpentes' END AS group_label
FROM f"""


def taxon_group_labels_job(spark: SparkSession, path: str) -> DataFrame:
    return taxon_group_labels(tb.taxa(spark, path))


def find_taxa(taxa: DataFrame, pattern: str) -> DataFrame:
    """Taxa whose lower-cased name contains the lower-cased text (no wildcards)."""
    return taxa.where(F.lower(F.col("name")).contains(pattern.lower())) \
        .select("taxon_id", "name", "rank", "rank_level")


EXAMPLE_NAME_TEXT = "ana"

FIND_TAXA_SQL = """SELECT taxon_id, name, rank, rank_level FROM taxa WHERE contains(lower(name), lower('{pattern}'))"""


def find_taxa_job(spark: SparkSession, path: str, pattern: str = EXAMPLE_NAME_TEXT) -> DataFrame:
    return find_taxa(tb.taxa(spark, path), pattern)


def taxon_lineage(taxa: DataFrame, target_taxon_id: int) -> DataFrame:
    """The taxon (depth 0) and its chain of parents, each row following its own parent.

    A recursive CTE: each step is a join of the current frontier (one row)
    with the taxonomy; the chain stops at a root, at a parent missing from
    the table, or at a taxon that it has already passed.
    """
    spark = taxa.sparkSession
    pid = "try_cast(element_at(split(nullif({a}.ancestry, ''), '/'), -1) AS BIGINT)"
    query = f"""
    WITH RECURSIVE chain(taxon_id, name, rank, rank_level, depth, next_id, passed) MAX RECURSION LEVEL 1000000 AS (
      SELECT t.taxon_id, t.name, t.rank, t.rank_level, 0, {pid.format(a='t')}, array(t.taxon_id)
      FROM {{taxa}} t WHERE t.taxon_id = {int(target_taxon_id)}
      UNION ALL
      SELECT t.taxon_id, t.name, t.rank, t.rank_level, c.depth + 1, {pid.format(a='t')}, array_append(c.passed, t.taxon_id)
      FROM chain c JOIN {{taxa}} t ON t.taxon_id = c.next_id
      WHERE NOT array_contains(c.passed, t.taxon_id)
    )
    SELECT taxon_id, name, rank, rank_level, CAST(depth AS INT) AS depth FROM chain
    ORDER BY rank_level DESC NULLS LAST, depth DESC"""
    return spark.sql(query, taxa=taxa.select("taxon_id", "ancestry", "name", "rank", "rank_level"))


EXAMPLE_TAXON = 20979

TAXON_LINEAGE_SQL = """WITH RECURSIVE chain AS (
  SELECT taxon_id, name, rank, rank_level, 0 AS depth, TRY_CAST(string_split(ancestry, '/')[-1] AS BIGINT) AS next_id
  FROM taxa WHERE taxon_id = {target}
  UNION ALL
  SELECT t.taxon_id, t.name, t.rank, t.rank_level, c.depth + 1, TRY_CAST(string_split(t.ancestry, '/')[-1] AS BIGINT)
  FROM chain c JOIN taxa t ON t.taxon_id = c.next_id WHERE c.depth < 100)
SELECT taxon_id, name, rank, rank_level, CAST(depth AS INTEGER) AS depth FROM chain
ORDER BY rank_level DESC NULLS LAST, depth DESC"""


def taxon_lineage_job(spark: SparkSession, path: str, target_taxon_id: int = EXAMPLE_TAXON) -> DataFrame:
    return taxon_lineage(tb.taxa(spark, path), target_taxon_id)


def taxon_children(taxa: DataFrame, sightings: DataFrame, parent: int, lim: int = 100) -> DataFrame:
    """Direct children of ``parent`` with the sightings identified as each child exactly."""
    last = F.element_at(F.split(F.nullif("ancestry", F.lit("")), "/"), -1).try_cast("bigint")
    children = taxa.where(last == int(parent)).select("taxon_id", "name", "rank", "rank_level")
    out = children.join(counts_per_taxon(sightings), "taxon_id", "left").select(
        "taxon_id", "name", "rank", "rank_level",
        F.coalesce(F.col("sighting_count"), F.lit(0)).cast("bigint").alias("sighting_count"))
    return out.orderBy(F.col("sighting_count").desc(), F.col("taxon_id")).limit(lim)


TAXON_CHILDREN_SQL = """WITH c AS (SELECT * FROM taxa WHERE TRY_CAST(string_split(nullif(ancestry, ''), '/')[-1] AS BIGINT) = {parent})
SELECT c.taxon_id, c.name, c.rank, c.rank_level, count(s.taxon_id) AS sighting_count
FROM c LEFT JOIN sightings s ON s.taxon_id = c.taxon_id GROUP BY 1, 2, 3, 4 ORDER BY sighting_count DESC, taxon_id LIMIT 100"""


def taxon_children_job(spark: SparkSession, path: str, parent: int = EXAMPLE_TAXON, lim: int = 100) -> DataFrame:
    return taxon_children(tb.taxa(spark, path), tb.sightings(spark, path), parent, lim)


def _ancestor_elements(ancestry) -> F.Column:
    """Distinct integer elements of a path (non-integer elements skipped)."""
    ids = F.transform(path_elements(ancestry), lambda x: x.try_cast("bigint"))
    return F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))


def ancestor_rollup(sightings: DataFrame, taxa: DataFrame, scope: Scope | None = None, rank: str = "family",
                    k: int | None = 15) -> DataFrame:
    """Sightings per name of the strict ancestor at ``rank``; namesakes merge."""
    per_taxon = scoped_counts_per_taxon(sightings, taxa, scope)
    below = taxa.where(~F.col("rank").eqNullSafe(F.lit(rank)))  # a taxon of the rank itself adds to no other
    with_path = per_taxon.join(below.select("taxon_id", "ancestry"), "taxon_id")
    exploded = with_path.select(F.explode(_ancestor_elements(F.col("ancestry"))).alias("ancestor_id"),
                                "sighting_count")
    at_rank = taxa.where((F.col("rank") == rank) & F.col("name").isNotNull()) \
        .select(F.col("taxon_id").alias("ancestor_id"), "name")
    out = exploded.join(at_rank, "ancestor_id").groupBy("name").agg(
        F.sum("sighting_count").cast("bigint").alias("sighting_count"))
    out = out.orderBy(F.col("sighting_count").desc(), F.col("name"))
    return out.limit(k) if k is not None else out


ANCESTOR_ROLLUP_SQL = """WITH st AS (SELECT t.ancestry FROM sightings s JOIN taxa t ON t.taxon_id = s.taxon_id WHERE t.rank IS DISTINCT FROM '{rank}' AND {scope}),
ex AS (SELECT unnest(list_distinct(list_filter(list_transform(string_split(nullif(ancestry, ''), '/'),
         lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL))) AS a FROM st)
SELECT t.name, count(*) AS sighting_count FROM ex JOIN taxa t ON t.taxon_id = ex.a
WHERE t.rank = '{rank}' AND t.name IS NOT NULL GROUP BY 1 ORDER BY sighting_count DESC, name LIMIT {k}"""


def ancestor_rollup_job(spark: SparkSession, path: str, scope: Scope | None = None, rank: str = "family",
                        k: int | None = 15) -> DataFrame:
    return ancestor_rollup(tb.sightings(spark, path), tb.taxa(spark, path), scope, rank, k)


def subtree_sighting_counts(taxa: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per taxa row: sightings identified as it, and as it or any descendant."""
    own = counts_per_taxon(sightings)
    contributions = own.join(taxa.select("taxon_id", "ancestry"), "taxon_id").select(
        "taxon_id", F.explode(_ancestor_elements(F.col("ancestry"))).alias("ancestor_id"), "sighting_count") \
        .where(F.col("ancestor_id") != F.col("taxon_id")) \
        .groupBy("ancestor_id").agg(F.sum("sighting_count").alias("below"))
    out = taxa.select("taxon_id", "name", "rank") \
        .join(own, "taxon_id", "left") \
        .join(contributions.withColumnRenamed("ancestor_id", "taxon_id"), "taxon_id", "left")
    own_count = F.coalesce(F.col("sighting_count"), F.lit(0)).cast("bigint")
    return out.select("taxon_id", "name", "rank", own_count.alias("own_count"),
                      (own_count + F.coalesce(F.col("below"), F.lit(0))).cast("bigint").alias("subtree_count"))


SUBTREE_SIGHTING_COUNTS_SQL = """WITH own AS (SELECT taxon_id, count(*) AS c FROM sightings WHERE taxon_id IS NOT NULL GROUP BY 1),
ex AS (SELECT o.taxon_id, o.c, a FROM own o JOIN taxa t ON t.taxon_id = o.taxon_id,
       unnest(list_distinct(list_filter(list_transform(string_split(nullif(t.ancestry, ''), '/'), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL))) AS u(a)),
below AS (SELECT a, sum(c) AS b FROM ex WHERE a <> taxon_id GROUP BY 1)
SELECT t.taxon_id, t.name, t.rank, coalesce(own.c, 0) AS own_count, CAST(coalesce(own.c, 0) + coalesce(below.b, 0) AS BIGINT) AS subtree_count
FROM taxa t LEFT JOIN own ON own.taxon_id = t.taxon_id LEFT JOIN below ON below.a = t.taxon_id"""


def subtree_sighting_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return subtree_sighting_counts(tb.taxa(spark, path), tb.sightings(spark, path))
