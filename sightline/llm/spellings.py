"""Spelling variants: words one letter apart, and the form that most texts use.

All words that may be near each other meet in a task, which indexes them by position and
letter: each entry is a number whose bits are words.  One pass over the letters of a word
then finds all its near words at once, keeping three sets: words equal so far, words with
one letter replaced, and words with one more letter, whose positions are shifted by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.blocks import comparison_tasks
from sightline.llm.store import saved
from sightline.llm.words import LOWER, byte_class, raw_bytes, slices

LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES = 5              # how much more frequent a word's usual form is
TASK_WORDS = 20_000
ASCII_LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A))
ACCENTED = 0xC3        # the first byte of each letter from U+00C0 to U+00FF


def letters_only(texts: pa.Array) -> pa.Array:
    """texts with A-Z in lower case, and a space for each byte of other characters than
    A-Z, a-z and U+00C0 to U+00FF."""
    data, offsets = raw_bytes(texts)
    accented = data == ACCENTED
    keep = ASCII_LETTERS[data] | accented
    keep[1:] |= accented[:-1]
    data = np.where(keep, LOWER[data], np.uint8(0x20))
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def word_counts(docs: DataFrame, letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """word and n of the words in docs (text) with enough letters that occur often enough."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                words = pc.split_pattern(letters_only(texts), " ").flatten()
                words = words.filter(pc.greater_equal(pc.binary_length(words), letters)).value_counts()
                words = words.filter(pc.greater_equal(pc.utf8_length(words.field("values")), letters))
                yield pa.record_batch([words.field("values").cast(pa.string()), words.field("counts")], ["word", "n"])

    return docs.select("text").mapInArrow(find, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


def near_pairs(words: list[str], asking: list[bool]) -> tuple[list[str], list[str]]:
    """Pairs of an asking word and a word one replaced or one more letter away."""
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))  # numbers for high positions then stay short
    index, lengths = defaultdict(int), defaultdict(int)
    for bit, i in enumerate(order):
        lengths[len(words[i])] |= 1 << bit
        for place, letter in enumerate(words[i]):
            index[place, letter] |= 1 << bit
    found = [], []
    for i in order:
        if not asking[i]:
            continue
        word = words[i]
        same, longer = lengths.get(len(word), 0), lengths.get(len(word) + 1, 0)
        equal, replaced, shifted = same | longer, 0, 0
        for place, letter in enumerate(word):
            here = index.get((place, letter), 0)
            shifted = (shifted | equal) & index.get((place + 1, letter), 0)
            both = equal & here
            replaced = (replaced & here) | (equal ^ both)
            equal = both
        near = (replaced & same) | ((shifted | equal) & longer)
        while near:
            bit = near.bit_length() - 1
            near ^= 1 << bit
            found[0].append(word)
            found[1].append(words[order[bit]])
    return found


def near_words(words: DataFrame) -> DataFrame:
    """word and near for every two words (a stored table) that differ by one inserted, deleted
    or replaced letter, in both directions.

    Such words share the first half of the shorter one or the rest of it, so only words
    that have a half in common are compared.
    """
    length = F.char_length("word")
    short = F.explode(F.array(length, length - 1)).alias("short")  # the word's own length, and that of a shorter partner
    members = words.select("word", length.alias("length"), short)
    half = F.floor(F.col("short") / 2).cast("int")
    front, back = F.left("word", half), F.right("word", F.col("short") - half)
    half = F.explode(F.array(F.xxhash64("short", F.lit("front"), front), F.xxhash64("short", F.lit("back"), back))).alias("half")
    members = members.select("word", (F.col("short") == F.col("length")).alias("asking"), half)
    tasks = comparison_tasks(members, "half", F.lit(1), TASK_WORDS, F.xxhash64("word"))

    def compare(table: pa.Table) -> pa.Table:
        rows = table.group_by("word").aggregate([("asking", "max")])
        pairs = near_pairs(rows["word"].to_pylist(), rows["asking_max"].to_pylist())
        return pa.table([pa.array(side, pa.string()) for side in pairs], ["word", "near"])

    # As many partitions as tasks: each takes long for its few bytes, so they mustn't be merged.
    tasks = tasks.select("task", "word", "asking").repartition(4 * words.count() // TASK_WORDS + 1, "task")
    pairs = tasks.groupBy("task").applyInArrow(compare, "word string, near string")
    return pairs.unionAll(pairs.select("near", "word")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root from (word, form): where following forms from word to word ends."""
    now = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:  # each round doubles the steps taken
        more = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        now = saved(now.join(more, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        if now.where("moved").isEmpty():
            return now.drop("moved")
        now = now.drop("moved")


def spelling_variants(words: DataFrame, times: float = TIMES) -> DataFrame:
    """word, form, root, n, n_near and form_n of words (word, n).

    A word's form is the most frequent word near it (of several the first in code point
    order), if that is at least times as frequent; root is the last form on the way from
    form to form, or the word itself.  Letters are compared as code points.  Words must
    be distinct and not null; without words the result is empty.
    """
    words = saved(words.select("word", "n"), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most"))
    rows = words.join(near, "word", "left").withColumn("usual", -F.col("most.less") >= F.col("n") * times)
    rows = saved(rows.select("word", F.when(F.col("usual"), F.col("most.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                             F.when(F.col("usual"), -F.col("most.less")).alias("form_n")), "variants")
    roots = last_forms(rows.where(F.col("form").isNotNull()))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
