"""Benchmark decontamination: which documents contain passages of test questions.

A window is ten consecutive words of a benchmark item (an item with fewer words is
one window).  All windows go into one Aho-Corasick automaton, each text is scanned
once, and matches are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.phrases import PhraseScanner, character_offsets, normalised_words, split_closed
from sightline.llm.store import fresh, saved
from sightline.llm.words import slices

WINDOW_WORDS = 10
AUTOMATON_BYTES = 8_000_000  # benchmark text per automaton; more text takes further scans

SCAN = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("ranges", pa.list_(pa.int64())), ("spans", pa.list_(pa.int64())),
])
SCAN_DDL = "struct<n_words:bigint,n_hit:bigint,items:array<string>,ranges:array<bigint>,spans:array<bigint>>"


def item_windows(items: list[tuple[str, str | None]], width: int) -> dict[tuple[str, ...], set[str]]:
    """The items that hold each window."""
    windows: dict[tuple[str, ...], set[str]] = defaultdict(set)
    for item, text in items:
        words = normalised_words(text)
        for at in range(max(1, len(words) - width + 1) if words else 0):
            windows[tuple(words[at:at + width])].add(item)
    return windows


@functools.lru_cache(maxsize=1)
def _scanner(items: tuple[tuple[str, str | None], ...], width: int) -> tuple[PhraseScanner, list[list[str]]]:
    windows = item_windows(list(items), width)
    return PhraseScanner(windows), [sorted(owners) for owners in windows.values()]


def _scan_slice(texts: pa.Array, before: list[dict | None], scanner: PhraseScanner, owners: list[list[str]]) -> list[dict]:
    words = split_closed(texts)
    phrase, word = scanner.scan(words)
    text_of = np.searchsorted(words.first, word, "right") - 1
    out = [{"n_words": int(n), "n_hit": 0, "items": [], "ranges": [], "spans": []} for n in words.counts]
    touched = set(text_of.tolist()) | {i for i, b in enumerate(before) if b and b["ranges"]}
    for i in touched:
        own = text_of == i
        first = int(words.first[i])
        begin = word[own] - first
        end = begin + scanner.widths[phrase[own]]
        items = {item for p in set(phrase[own].tolist()) for item in owners[p]}
        if before[i]:
            earlier = np.array(before[i]["ranges"], np.int64).reshape(-1, 2)
            begin, end = np.concatenate([begin, earlier[:, 0]]), np.concatenate([end, earlier[:, 1]])
            items |= set(before[i]["items"])
        change = np.zeros(int(words.counts[i]) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, end, -1)
        hit = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
        edges = np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)
        places = np.stack([words.starts[first + edges[:, 0]], words.ends[first + edges[:, 1] - 1]], 1)
        spans = character_offsets(words.data, int(words.offsets[i]), places.ravel())
        out[i] |= {"n_hit": int(hit.sum()), "items": sorted(items), "ranges": edges.ravel().tolist(), "spans": spans.tolist()}
    return out


def _scan_function(items: tuple[tuple[str, str | None], ...], width: int) -> Callable[..., Column]:
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scanner, owners = _scanner(items, width)
        for texts, before in batches:
            at, rows = 0, []
            for part in slices(texts):
                rows += _scan_slice(part, before.slice(at, len(part)).to_pylist(), scanner, owners)
                at += len(part)
            yield pa.array(rows, SCAN)

    return F.arrow_udf(scan, SCAN_DDL)


def scan_documents(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                   automaton_bytes: int = AUTOMATON_BYTES, column: str = "scan") -> DataFrame:
    """docs with a column (``scan``): n_words, n_hit (words inside a benchmark window),
    items (ids of the items found, sorted as strings), ranges (word numbers of the
    hit passages: first, end, first, end, ...) and spans (the same as character
    offsets of the original text).

    A null or empty text has no words and no hits; an item without words matches
    nothing; an item without id is reported as "null"; repeated items count once.
    Benchmark text above automaton_bytes is scanned in several passes, each
    writing its findings to the checkpoint folder, so no task holds it all.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // automaton_bytes) or 1
    found = F.lit(None).cast(SCAN_DDL)
    for number in range(passes):
        part = items if passes == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number)
        group = tuple(sorted({(r.item, r.text) for r in part.toLocalIterator() if r.text}))

        if number:
            docs = saved(docs)
            found = F.col(column)
        docs = docs.withColumn(column, _scan_function(group, width)("text", found))
    return docs


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, columns unchanged."""
    column = fresh(docs, "scan")
    return scan_documents(docs, benchmark, column=column).where(F.col(column)["n_hit"] == 0).drop(column)


def benchmark_hits(spark: SparkSession, path: str) -> DataFrame:
    """Per document: words, hit words, benchmark items found and their digest."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    scan = scan_documents(docs, spark.read.parquet(f"{path}/benchmark.parquet"))
    return scan.select(
        "doc_id", F.col("scan.n_words").alias("n_words"), F.col("scan.n_hit").alias("n_hit"),
        F.size("scan.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "scan.items").cast("binary"), 256).alias("items_sha256"),
        (F.col("scan.n_hit") > 0).alias("contaminated"), F.col("scan.spans").alias("spans"))
