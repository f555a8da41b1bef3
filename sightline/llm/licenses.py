"""License scan: which license notices a document carries.

Two ways of finding them.  Fixed phrases are matched word for word.  Notices that
were reworded, cut, reordered or wrapped are found by an exact set-similarity join
between the documents and notice templates: a document matches when some WINDOW_WORDS
consecutive words, over line breaks too, hold at least CONTAINMENT of a template's
distinct words.  Template words are ordered by how often the whole corpus uses them,
rarest first; a window that reaches the threshold must hold one of the first few
(prefix filter), so only the windows around those are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.phrases import PhraseScanner, split_closed
from sightline.llm.words import Words, slices

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "distributed under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license version 2 0": "mpl-2.0",
    "this work has been released into the public domain": "public-domain",
}
CONTAINMENT = 0.9
WINDOW_WORDS = 40  # a notice with what stands between its words

RESULT_DDL = ("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
              "base_labels:array<string>,labels:array<string>,score:double>")
RESULT = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                    ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())])


def word_counts(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often the documents use each word of a short vocabulary."""
    known = split_closed(pa.array(vocabulary)).hashes()
    order = np.argsort(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                h = split_closed(texts).hashes()
                at = np.minimum(np.searchsorted(known[order], h), len(known) - 1)
                total += np.bincount(order[at[known[order][at] == h]], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r.word: r.n for r in rows}


class TemplateIndex:
    """Templates (text to label) as word sets, rarest word first, with the words of their prefixes."""

    def __init__(self, templates: dict[str, str], frequency: dict[str, int], containment: float):
        self.labels = list(templates.values())
        sets = [sorted(set(text.split()), key=lambda w: (frequency.get(w, 0), w)) for text in templates]
        self.sizes = [len(words) for words in sets]
        self.least = [ceil(containment * size - 1e-9) for size in self.sizes]
        vocabulary = sorted({w for words in sets for w in words})
        hashes = split_closed(pa.array(vocabulary, pa.string())).hashes()
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        number = {vocabulary[at]: n for n, at in enumerate(order.tolist())}
        # Whether a template has a word; the last column stands for all other words.
        self.member = np.zeros((len(sets), len(vocabulary) + 1), bool)
        self.prefix: dict[int, list[int]] = {}
        for template, words in enumerate(sets):
            self.member[template, [number[w] for w in words]] = True
            for word in words[:len(words) - self.least[template] + 1]:
                self.prefix.setdefault(number[word], []).append(template)

    def matches(self, words: Words) -> Iterator[tuple[int, str, float]]:
        """(text, label, containment) of windows that reach a threshold, the best of each
        text and template among them."""
        h = words.hashes()
        if not len(h) or not len(self.hashes):
            return
        at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
        known = np.where(self.hashes[at] == h, at, len(self.hashes))
        places = np.flatnonzero(np.isin(known, list(self.prefix)))
        texts = np.searchsorted(words.first, places, "right") - 1
        best: dict[tuple[int, int], int] = {}
        for place, text, begin, end in zip(places.tolist(), texts.tolist(), words.first[texts].tolist(), words.first[texts + 1].tolist()):
            begin = max(begin, place - WINDOW_WORDS + 1)
            around = known[begin:min(end, place + WINDOW_WORDS)]
            for template in self.prefix[int(known[place])]:
                found = best.get((text, template), 0)
                if found == self.sizes[template]:
                    continue
                own = np.flatnonzero(self.member[template, around])
                if len(own) < max(self.least[template], found + 1):
                    continue
                shared = most_distinct(own.tolist(), around[own].tolist())
                if shared >= self.least[template] and shared > found:
                    best[text, template] = shared
                    yield text, self.labels[template], shared / self.sizes[template]


def most_distinct(places: list[int], words: list[int]) -> int:
    """The most different words that stand within one window; places ascend."""
    inside: dict[int, int] = {}
    most = left = 0
    for place, word in zip(places, words):
        inside[word] = inside.get(word, 0) + 1
        while places[left] <= place - WINDOW_WORDS:
            inside[words[left]] -= 1
            if not inside[words[left]]:
                del inside[words[left]]
            left += 1
        most = max(most, len(inside))
    return most


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """docs with a column ``license``: n_words; n_base, first_word and last_word
    (number of places of fixed phrases, and the smallest and largest of their first
    words); base_labels and labels (sorted); score (1 with a fixed phrase, else the
    best containment of a template, 0 without any).

    A null or empty text has no words, no labels and score 0.
    """
    frequency = word_counts(docs, sorted({w for t in templates for w in t.split()}))
    index = TemplateIndex(templates, frequency, containment)
    names = list(phrases.values())

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PhraseScanner(tuple(p.split()) for p in phrases)
        for batch in batches:
            rows = []
            for texts in slices(batch):
                words = split_closed(texts)
                out = [{"n_words": int(n), "n_base": 0, "first_word": None, "last_word": None, "base_labels": set(), "labels": set(), "score": 0.0}
                       for n in words.counts]
                phrase, word = scanner.scan(words)
                order = np.argsort(word, kind="stable")
                for p, w in zip(phrase[order].tolist(), word[order].tolist()):
                    text = int(np.searchsorted(words.first, w, "right")) - 1
                    row, start = out[text], w - int(words.first[text])
                    row["n_base"] += 1
                    row["first_word"] = start if row["first_word"] is None else row["first_word"]
                    row["last_word"], row["score"] = start, 1.0
                    row["base_labels"].add(names[p])
                for text, label, score in index.matches(words):
                    out[text]["labels"].add(label)
                    out[text]["score"] = max(out[text]["score"], score)
                for row in out:
                    row["labels"] = sorted(row["labels"] | row["base_labels"])
                    row["base_labels"] = sorted(row["base_labels"])
                rows += out
            yield pa.array(rows, RESULT)

    return docs.withColumn("license", F.arrow_udf(scan, RESULT_DDL)("text"))


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = scan_licenses(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text"))
    column = F.col("license")
    return found.select("doc_id", *[column[c].alias(c) for c in ("n_words", "n_base", "first_word", "last_word")],
                        F.concat_ws(",", column["base_labels"]).alias("base_labels"),
                        F.concat_ws(",", column["labels"]).alias("labels"), column["score"].alias("score"))
