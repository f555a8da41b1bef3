"""Removing passages that documents repeat from each other, by recompression.

Words are joined into symbols in rounds: first runs of two equal words, then pairs
whose names carry fitting marks.  A symbol's name is the hash of what it joins, so
equal text gets equal names in every task, and inside a repeated passage the same
symbols appear wherever it stands.  Every window of WINDOW words picks the longest
symbol in its middle as its anchor; windows with one anchor form a context.  Spark
compares anchors across all documents, takes contexts seen before as a whole, and
verifies the windows of the rest one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.store import saved
from sightline.llm.words import WHITE_SPACE, mix, pair_hash, slices, split_words, window_hashes

WINDOW = 50
# After one round of runs and two of pairs a symbol has 8 words at most, and its
# name depends on 8 words before its start and 16 from there.  Starts between
# these places of a window are therefore the same wherever the window stands.
SYMBOL, BEFORE, AFTER = 8, 8, 16
PLACES = WINDOW - BEFORE - AFTER + 1


def recompress(h: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, name) of the symbols of consecutive texts; symbols stay inside a text."""
    start, name = np.arange(len(h)), h
    for number in range(3):
        if len(name) < 2:
            break
        inside = text[start[1:]] == text[start[:-1]]
        if number == 0:
            equal = np.concatenate([[False], inside & (name[1:] == name[:-1]), [False]])
            joined = equal[1:-1] & ~equal[:-2] & ~equal[2:]
        else:
            mark = (name >> np.uint64(number)) & np.uint64(1)
            joined = inside & (mark[:-1] == 0) & (mark[1:] == 1)
        first = np.flatnonzero(joined)
        name = name.copy()
        name[first] = pair_hash(name[first], name[first + 1], number + 1)
        left = np.ones(len(name), bool)
        left[first + 1] = False
        start, name = start[left], name[left]
    return start, name


def anchors(h: np.ndarray, text: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The anchor word of each window (given by its first word): of the symbols that
    start in its middle the longest, then the one with the smallest name, then the first."""
    start, name = recompress(h, text)
    length = np.diff(np.append(start, len(h)))
    order = np.full(len(h) + SYMBOL * PLACES, 2**64 - 1, np.uint64)
    order[start] = (np.uint64(SYMBOL) - np.minimum(length, SYMBOL).astype(np.uint64) << np.uint64(60)) | (name >> np.uint64(4))
    best, width = np.arange(len(order)), 1

    def better(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(order[left] <= order[right], left, right)

    while width * 2 <= PLACES:
        best = better(best[:-width], best[width:])
        width *= 2
    return better(best[windows + BEFORE], best[windows + BEFORE + PLACES - width])


def window_starts(counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """First words of all windows that lie inside one text."""
    each = np.maximum(counts - WINDOW + 1, 0)
    return np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(each)[:-1]]), each) + np.arange(each.sum())


# A place in a document packs into one number: 26 bits that tell rows with the same
# doc_id apart, 32 bits for the first word, 5 bits for how many windows start from it.
def places(row: np.ndarray, at: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (row.astype(np.int64) << 37) | (at.astype(np.int64) << 5) | count


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (place >> 5) & 0xFFFFFFFF, place & 31


def row_mark() -> Column:
    return F.shiftright(F.xxhash64("text"), 38).bitwiseAND(F.lit((1 << 26) - 1))


def read_slice(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, word counts and first words of a slice of texts."""
    words = split_words(texts, WHITE_SPACE)
    return words.hashes(), words.counts, words.first


def anchor_rows(docs: DataFrame) -> DataFrame:
    """One row per context: its anchor's surroundings (inside each of its windows), all
    its words, the document and the place."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                h, counts, first = read_slice(texts)
                begin, end = at, at + len(texts)
                at = end
                windows = window_starts(counts, first)
                if not len(windows):
                    continue
                text = np.repeat(np.arange(len(texts)), counts)
                anchor = anchors(h, text, windows)
                new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[windows[1:]] != text[windows[:-1]])])
                low = np.flatnonzero(new)
                a, b = windows[low], windows[np.append(low[1:], len(windows)) - 1]
                core, whole = window_hashes(h, BEFORE + AFTER), window_hashes(h, WINDOW)
                shape = ((b - a) * WINDOW + anchor[low] - a).astype(np.uint64)
                own = text[a]
                doc = batch.column("doc_id").slice(begin, end - begin).to_numpy(zero_copy_only=False)[own]
                row = batch.column("row").slice(begin, end - begin).to_numpy(zero_copy_only=False)[own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core[anchor[low] - BEFORE].view(np.int64)), pa.array(pair_hash(pair_hash(whole[a], whole[b]), shape).view(np.int64)),
                     pa.array(doc.astype(np.int64)), pa.array(places(row, a - first[own], b - a + 1))], ["anchor", "context", "doc", "place"])

    return docs.mapInArrow(find, "anchor bigint, context bigint, doc bigint, place bigint")


def open_windows(docs: DataFrame) -> DataFrame:
    """The windows of the places in ``open``: two hashes, document and place."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                h, _, first = read_slice(texts)
                whole, core = window_hashes(h, WINDOW), window_hashes(h, WINDOW // 2)
                opened = batch.column("open").slice(at, len(texts))
                sizes = np.diff(opened.offsets.to_numpy())
                own = np.repeat(np.arange(len(texts)), sizes)
                word, count = unpack(opened.flatten().to_numpy())
                own, word = np.repeat(own, count), np.repeat(word - np.cumsum(count) + count, count) + np.arange(count.sum())
                start = word + first[own]
                doc, row = (batch.column(c).slice(at, len(texts)).to_numpy()[own] for c in ("doc", "row"))
                check = mix(core[start] ^ (core[start + WINDOW // 2] << np.uint64(1))) >> np.uint64(33)
                yield pa.RecordBatch.from_arrays([pa.array(whole[start].view(np.int64)), pa.array(check.astype(np.int32)), pa.array(doc),
                                                  pa.array(places(row, word, np.ones(len(word), np.int64)))], ["window", "more", "doc", "place"])
                at += len(texts)

    return docs.mapInArrow(find, "window bigint, more int, doc bigint, place bigint")


def earlier(rows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """rows whose keys occur in several documents, with ``first``, the smallest of them."""
    seen = rows.groupBy(*keys).agg(F.min("doc").alias("first"), F.max("doc").alias("last"), *more)
    # Read from files, the counted side is dealt out anew, and Spark can split a key
    # that a large part of all documents has.
    return rows.join(saved(seen.where(F.col("first") < F.col("last")).drop("last"), "shared"), keys)


def keep_words(docs: DataFrame) -> DataFrame:
    """n_words, n_removed and kept_text from text and ``removed``, the places of repeated windows."""
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, removed in batches:
            rows, at = [], 0
            for texts in slices(batch):
                words = split_words(texts, WHITE_SPACE)
                for i, gone in enumerate(removed.slice(at, len(texts))):
                    a, b = words.first[i], words.first[i + 1]
                    left = np.ones(b - a, bool)
                    if gone.is_valid:
                        first, count = unpack(gone.values.to_numpy())
                        change = np.zeros(b - a + 1, np.int64)
                        np.add.at(change, first, 1)
                        np.add.at(change, first + count + WINDOW - 1, -1)
                        left = np.cumsum(change[:-1]) == 0
                    kept = np.flatnonzero(left) + a
                    data = words.data.tobytes() if i == 0 else data
                    text = b" ".join([data[s:e] for s, e in zip(words.starts[kept].tolist(), words.ends[kept].tolist())])
                    rows.append((int(b - a), int(b - a - len(kept)), text.decode()))
                at += len(texts)
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)] if rows else [pa.array([], f.type) for f in kind], fields=list(kind))

    return docs.withColumn("cut", F.arrow_udf(cut, "n_words bigint, n_removed bigint, kept_text string")("text", "removed"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (kept words joined by a space) of docs
    (doc_id, text).

    A word goes when it lies in a window of WINDOW words that also starts in a
    document with a smaller doc_id.  Rows with the same doc_id don't remove each
    other's words; a null doc_id counts as the largest.  A null text has no words.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), F.coalesce("text", F.lit("")).alias("text")).withColumn("row", row_mark())
    several = (F.min("context") < F.max("context")).alias("several")
    shared = saved(earlier(anchor_rows(docs.select(F.col("doc").alias("doc_id"), "row", "text")), ["anchor"], several), "anchors")
    later = F.col("doc") > F.col("first")
    settled = shared.where(~F.col("several") & later).select("doc", "place", F.lit(False).alias("open"))
    # An anchor with several contexts: copies of a context follow its first document,
    # whose windows are then compared one by one.
    unsettled = shared.where("several").drop("first", "several")
    first = unsettled.groupBy("anchor", "context").agg(F.min("doc").alias("first"))
    unsettled = unsettled.join(saved(first, "contexts"), ["anchor", "context"]).select("doc", "place", (~later).alias("open"))
    row = F.shiftright("place", 37).alias("row")
    found = settled.unionAll(unsettled).groupBy("doc", row).agg(
        F.collect_list(F.when(~F.col("open"), F.col("place"))).alias("removed"), F.collect_list(F.when(F.col("open"), F.col("place"))).alias("open"))
    joined = docs.join(found, ["doc", "row"], "left")
    ready = F.coalesce(F.size("open"), F.lit(0)) <= 0
    done = keep_words(joined).withColumn("ready", ready)
    done = saved(done.select("doc_id", "doc", "row", "cut", "ready", F.when(~ready, F.struct("text", "removed", "open")).alias("rest")), "passages")
    rest = done.where(~F.col("ready")).select("doc_id", "doc", "row", "rest.*")
    windows = earlier(open_windows(rest.select("doc", "row", "text", "open")), ["window", "more"]).where(later)
    windows = windows.groupBy("doc", row).agg(F.collect_list("place").alias("repeated"))
    rest = rest.join(windows, ["doc", "row"], "left").withColumn("removed", F.concat("removed", F.coalesce("repeated", F.array().cast("array<bigint>"))))
    return done.where("ready").select("doc_id", "cut.*").unionAll(keep_words(rest).select("doc_id", "cut.*"))


def document_passages(spark: SparkSession, path: str) -> DataFrame:
    """Per document: words, words removed as repeats, and the digest of what is kept."""
    kept = remove_repeats(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
