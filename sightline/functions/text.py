"""Trigram similarity of names, as array expressions.

A text is lower-cased and split into maximal runs of letters and digits; each
word is padded with two spaces before and one after, and the text's trigram
set is every 3-character substring of the padded words.  Similarity is
``|shared| / |union|`` of two sets, 0 when either text has no words.
"""

from __future__ import annotations

import regex

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}]+"
DEFAULT_THRESHOLD = 0.3


def trigrams(text: Column) -> Column:
    """ARRAY<STRING> of distinct trigrams of a text column (empty for no words)."""
    words = F.regexp_extract_all(F.lower(text), F.lit(f"({WORD_PATTERN})"), 1)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(padded, lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2),
                                                      lambda i: F.substring(p, i, 3)))
    return F.array_distinct(F.flatten(grams))


def trigrams_of(text: str) -> list[str]:
    """The same trigram set for a Python string (used for the search text)."""
    out: list[str] = []
    for word in regex.findall(WORD_PATTERN, text.lower()):
        padded = "  " + word + " "
        for i in range(len(padded) - 2):
            gram = padded[i:i + 3]
            if gram not in out:
                out.append(gram)
    return out


def similarity(grams: Column, query_grams: list[str]) -> Column:
    """|shared| / |union| of a trigram column and a fixed trigram list, as FLOAT."""
    if not query_grams:
        return F.lit(0.0).cast("float")
    q = F.array(*[F.lit(g) for g in query_grams])
    shared = F.size(F.array_intersect(grams, q))
    union = F.size(F.array_union(grams, q))
    return F.when(union > 0, shared / union).otherwise(F.lit(0.0)).cast("float")


def match_stats(grams: Column, query_grams: list[str]) -> Column:
    """struct(shared, union): sizes of the intersection and union with a fixed trigram
    list, computed from ``grams`` evaluated once."""
    q = F.array(*[F.lit(g) for g in query_grams]) if query_grams else F.array().cast("array<string>")
    return F.element_at(F.transform(F.array(grams), lambda g: F.struct(
        F.size(F.array_intersect(g, q)).alias("shared"), F.size(F.array_union(g, q)).alias("union"))), 1)
