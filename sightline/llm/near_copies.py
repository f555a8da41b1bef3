"""Near-copies: documents whose sets of word shingles overlap almost fully.

Shingles are hashed into groups, and a document becomes the point of its group
counts.  Two points share at most the sum of their coordinate-wise minima; packed
into pages with the largest count of each coordinate, as the leaves of an R-tree,
whole pages are passed over by the same bound.  Surviving pairs are verified on the
shingles themselves.

Points are first brought together by parts of their sets.  With the shingles in an
order given by hash, a part is a run of neighbours; two sets that link have the same
run with a fixed chance at least, and so many runs are taken that they practically
always share one.  A run is long enough to differ between texts that merely quote
the same passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.blocks import comparison_tasks
from sightline.llm.components import components
from sightline.llm.store import fresh, saved
from sightline.llm.words import MIX_B, WHITE_SPACE, mix, pair_hash, slices, split_words, window_hashes

SHINGLE = 3               # words
SIMILARITY = 90           # per cent of the union that two linked documents share
PARTS = 96                # parts taken of each set
SAME_PART = 0.17          # least chance that a part of two linked sets is the same; all 96 differ once in 50 million
GROUPS = 64               # coordinates of a point
PAGE = 32                 # points in a page
TASK_SHINGLES = 1_000_000


@cache
def size_classes(similarity: int) -> tuple[list[int], list[int]]:
    """Sets are compared among similar sizes: where each class starts, and how many
    shingles its parts have.  Sets smaller than the first start link only when equal."""
    if not 0 < similarity < 100:
        raise ValueError(f"similarity is a per cent between 1 and 99, not {similarity}")
    starts, lengths = [-(-similarity // (100 - similarity))], []
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 2)
    for start in starts:
        # Of union shingles, common ones are shared; fewer of them make a pure run less likely.
        least = max(starts[0], -(-start * similarity // 100))
        pairs = [(common, common * 100 // similarity) for common in range(least, least + 100)]
        length, chances = 0, [1.0] * len(pairs)
        while min(chances) >= SAME_PART:
            chances = [c * max(0, common - length) / (union - length) for c, (common, union) in zip(chances, pairs)]
            length += 1
        lengths.append(max(1, length - 1))
    return starts, lengths


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words than a
    shingle has its whole sequence as one, a text without words none."""
    words = split_words(texts, WHITE_SPACE, lower=True)
    h, first = words.hashes(), words.first.tolist()
    shingles = window_hashes(h, width)
    for a, b in zip(first, first[1:]):
        if b - a >= width:
            yield np.unique(shingles[a:b - width + 1])
        else:
            yield mix(window_hashes(h[a:b], b - a) + np.uint64(b - a)) if b > a else h[:0]


def part_keys(shingles: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """Hashes of the parts of a set, for its own size class and for those down to the
    one in which the smallest sets it can link with are."""
    n, (starts, lengths) = len(shingles), size_classes(similarity)
    if n < starts[0]:
        return np.zeros(0, np.int64)
    keys = []
    smallest = max(starts[0], -(-n * similarity // 100))
    lowest, own = (np.searchsorted(starts, [smallest, n], "right") - 1).tolist()
    for number in range(lowest, own + 1):
        # Runs of one order should hardly overlap, so small sets are put in several orders.
        length = lengths[number]
        runs = min(PARTS, max(1, starts[number] // (2 * length)))
        orders = -(-PARTS // runs)
        dealt = np.sort(mix(shingles + np.arange(1, orders + 1, dtype=np.uint64)[:, None] * MIX_B), axis=1)
        place = (((dealt >> np.uint64(32)) * np.uint64(runs)) >> np.uint64(32)).astype(np.int64) + np.arange(orders)[:, None] * runs
        row = np.repeat(np.arange(orders), runs)
        first = np.searchsorted(place.ravel(), np.arange(orders * runs)) - row * n
        run = dealt[row[:, None], (first[:, None] + np.arange(length)) % n]
        keys.append(pair_hash(mix(run).sum(1, dtype=np.uint64), np.uint64(number)))
    return np.unique(np.concatenate(keys)).view(np.int64)


def describe(docs: DataFrame, width: int, similarity: int) -> DataFrame:
    """doc_id, the size of the shingle set, two sums that identify it, and its part keys."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                own = list(shingle_sets(texts, width))
                sums = [np.array([f(s).sum(dtype=np.uint64) for s in own], np.uint64).view(np.int64) for f in (mix, lambda s: mix(~s))]
                keys = [part_keys(s, similarity) for s in own]
                ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array([len(s) for s in own], pa.int64()), pa.array(sums[0]), pa.array(sums[1]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))], ["doc_id", "size", "sum1", "sum2", "keys"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id bigint, size bigint, sum1 bigint, sum2 bigint, keys array<bigint>")


def shared_parts(sets: DataFrame) -> DataFrame:
    """(a, b): each set with the smallest id among the sets that share a part with it."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_id = None, None
        for batch in batches:
            key, own = (c.to_numpy() for c in batch.columns)
            if not len(key):
                continue
            start = np.concatenate([[key[0] != last_key], key[1:] != key[:-1]])
            lead = np.maximum.accumulate(np.where(start, np.arange(len(key)), -1))
            first = np.where(lead < 0, last_id if last_id is not None else 0, own[lead])
            last_key, last_id = key[-1], first[-1]
            links = np.unique(np.stack([own, first], 1)[own != first], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    rows = sets.select(F.explode("keys").alias("key"), "id")
    # Sorted by key, a task sees a part's sets one after the other and keeps only the first.
    return rows.repartition("key").sortWithinPartitions("key", "id").mapInArrow(follow, "a bigint, b bigint").distinct()


def enough(left: np.ndarray | int, right: np.ndarray | int, similarity: int) -> np.ndarray | int:
    """Shingles that linked sets of these sizes share at least."""
    return -(-similarity * (left + right) // (100 + similarity))


def verified_links(ids: np.ndarray, sets: list[np.ndarray], block: np.ndarray, across: bool, similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links that connect the members of one family as all their links do.

    Pairs that earlier links connect already are not compared; with across only
    pairs from different blocks are.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, block, sets = ids[order], block[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    points = np.array([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=GROUPS) for s in sets], np.int32)
    starts = np.arange(0, len(ids), PAGE)
    tops = np.maximum.reduceat(points, starts)
    page = np.arange(len(ids)) // PAGE
    joined, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        last = int(np.searchsorted(size, size[i] * 100 // similarity, "right"))
        pages = slice(i // PAGE, (last - 1) // PAGE + 1)
        open_page = np.zeros(len(starts), bool)
        open_page[pages] = np.minimum(tops[pages], points[i]).sum(1) >= enough(size[i], size[starts[pages]], similarity)
        near = np.arange(i + 1, last)
        near = near[open_page[page[near]] & (joined[near] != joined[i])]
        if across:
            near = near[block[near] != block[i]]
        near = near[np.minimum(points[near], points[i]).sum(1) >= enough(size[i], size[near], similarity)]
        for j in near.tolist():
            if joined[i] == joined[j]:
                continue
            found = np.minimum(np.searchsorted(sets[j], sets[i]), len(sets[j]) - 1)
            if np.count_nonzero(sets[j][found] == sets[i]) >= enough(size[i], size[j], similarity):
                joined[joined == joined[j]] = joined[i]
                links.append((int(ids[i]), int(ids[j])))
    return links


def verify(tasks: DataFrame, width: int, similarity: int) -> DataFrame:
    """(a, b): verified links of tasks (task, family, left, right, block, id, text)."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("id", "ascending")]).combine_chunks()
        sets = [s for chunk in table.column("text").chunks for texts in slices(chunk) for s in shingle_sets(texts, width)]
        family, ids, block, left, right = (table.column(c).to_numpy() for c in ("family", "id", "block", "left", "right"))
        start = np.flatnonzero(np.concatenate([[True], family[1:] != family[:-1]]))
        links = []
        for a, b in zip(start.tolist(), np.append(start[1:], len(family)).tolist()):
            links += verified_links(ids[a:b], sets[a:b], block[a:b], bool(left[a] != right[a]), similarity)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return tasks.groupBy("task").applyInArrow(compare, "a bigint, b bigint")


def near_copy_groups(docs: DataFrame, width: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles and component_id of docs (doc_id, text).

    Two documents are linked when their sets of shingles of width words share at least
    similarity per cent of their union.
    component_id is the smallest doc_id that a chain of links reaches.  Texts without
    words (or null) have no shingles and link with nothing.  Rows that share a doc_id
    may count as linked; rows without one have no component.
    Other columns are ignored.
    """
    sets = saved(describe(docs, width, similarity), "shingles")
    same = ["size", "sum1", "sum2"]
    distinct = sets.where((F.col("size") > 0) & F.col("doc_id").isNotNull()).groupBy(*same)
    families = components(shared_parts(distinct.agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"))))
    distinct = saved(distinct.agg(F.min("doc_id").alias("id")), "sets")
    members = saved(families.select("id", F.col("root").alias("family")).join(distinct.select("id", "size"), "id"), "families")
    tasks = comparison_tasks(members, "family", F.col("size"), TASK_SHINGLES, F.xxhash64("id")).drop("size")
    texts = docs.select(F.col("doc_id").alias("id"), "text").where(F.col("text").isNotNull())
    # Few or many, the texts take the same way: always a sort-merge join.
    links = saved(verify(texts.join(tasks.hint("merge"), "id"), width, similarity), "verified")
    groups = components(links)
    distinct = distinct.join(groups, "id", "left").select(*same, F.coalesce("root", "id").alias("component_id"))
    joined = sets.drop("keys").join(distinct, same, "left")
    return joined.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, width: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group of near-copies, that with the smallest doc_id; columns unchanged.

    Rows without doc_id stay, and so do repeated rows of the document that is kept.
    """
    kept = near_copy_groups(docs, width, similarity).where(F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id")))
    column = fresh(docs, "kept_id")
    kept = kept.select(F.col("doc_id").alias(column)).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(column)), "left_semi")


def document_groups(spark: SparkSession, path: str) -> DataFrame:
    """Groups of near-copies among all documents."""
    return near_copy_groups(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text"))
