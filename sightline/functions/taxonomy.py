"""Taxonomy paths as Column expressions.

``ancestry`` is a '/'-separated list of taxon ids from the root down to the
parent, excluding the taxon itself; NULL or empty at a root.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report groups: label and root taxon id, in label priority order.  Anura
# and Caudata are orders of Amphibia; Testudines and Serpentes of Reptilia.
DEFAULT_GROUPS: tuple[tuple[str, int], ...] = (
    ("Amphibia", 20978),
    ("Reptilia", 26036),
    ("Anura", 20979),
    ("Caudata", 26718),
    ("Testudines", 39532),
    ("Serpentes", 85553),
)
# "Herps": the union of these groups.
HERP_CLASSES: tuple[str, ...] = ("Amphibia", "Reptilia")


def path_elements(ancestry: Column) -> Column:
    """The path's elements as strings; an empty array at a root."""
    return F.when(ancestry.isNull() | (ancestry == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(ancestry, "/"))


def ancestor_ids(ancestry: Column) -> Column:
    """Ancestor ids root first, as ARRAY<BIGINT>; NULL if any element is not an integer."""
    ids = F.transform(path_elements(ancestry), lambda x: x.try_cast("bigint"))
    return F.when(F.exists(ids, lambda x: x.isNull()), F.lit(None).cast("array<bigint>")).otherwise(ids)


def parent_id(ancestry: Column) -> Column:
    """Last ancestor id, NULL at a root or for a malformed path."""
    ids = ancestor_ids(ancestry)
    return F.when(F.size(ids) > 0, F.element_at(ids, -1))


def in_subtree(taxon_id: Column, ancestry: Column, roots: Iterable[int]) -> Column:
    """True when the taxon is one of ``roots`` or has one as a whole path element."""
    roots = [int(r) for r in roots]
    return F.coalesce(
        taxon_id.isin(roots)
        | F.arrays_overlap(path_elements(ancestry), F.array(*[F.lit(str(r)) for r in roots])),
        F.lit(False),
    )


def group_flags(taxa_cols: tuple[Column, Column], groups: Sequence[tuple[str, int]] = DEFAULT_GROUPS,
                prefix: str = "in_") -> list[Column]:
    """One boolean column per group, named ``in_<label lower-case>``."""
    taxon_id, ancestry = taxa_cols
    return [in_subtree(taxon_id, ancestry, [gid]).alias(prefix + label.lower()) for label, gid in groups]


def group_label(groups: Sequence[tuple[str, int]] = DEFAULT_GROUPS, prefix: str = "in_") -> Column:
    """The first group label whose flag is set, else NULL (needs the flag columns)."""
    expr = None
    for label, _ in reversed(groups):
        flag = F.col(prefix + label.lower())
        expr = F.when(flag, F.lit(label)) if expr is None else F.when(flag, F.lit(label)).otherwise(expr)
    return expr


def herp_flags(taxa_df, groups: Sequence[tuple[str, int]] = DEFAULT_GROUPS):
    """Taxa with one flag per group plus ``is_herp``, keeping only herp rows.

    Small projection of the taxonomy: taxon_id, rank, name and the flags.
    """
    flagged = taxa_df.select("taxon_id", "rank", "name", *group_flags((F.col("taxon_id"), F.col("ancestry")), groups))
    herp = None
    for label in HERP_CLASSES:
        c = F.col("in_" + label.lower())
        herp = c if herp is None else (herp | c)
    return flagged.where(herp)
