"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (three rounds of random signs and a fast Hadamard
transform) and hashed to the axis it points along most; two such hashes name a
bucket.  Each vector also probes the buckets it misses most narrowly.  All pairs
that meet in a bucket are verified by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.blocks import comparison_tasks
from sightline.llm.components import components
from sightline.llm.store import saved

COSINE = 0.95
TABLES = 8        # independent buckets of each vector,
HASHES = 2        # named by so many rotations,
PROBES = 2        # and further buckets that it looks into per table
TASK_VECTORS = 4096


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Random rotation of rows padded to a power of two."""
    width = vectors.shape[1]
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        vectors = vectors * sign
        half = 1
        while half < width:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(vectors), width)
            half *= 2
        vectors = vectors / np.sqrt(width)
    return vectors


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, hashes: int = HASHES, probes: int = PROBES) -> np.ndarray:
    """Buckets of unit vectors, as (vector, table, 1 + probes): first its own."""
    size = vectors.shape[1]
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :size] = vectors
    rows, keys = np.arange(len(vectors)), np.zeros((len(vectors), tables, 1 + probes), np.int64)
    for table in range(tables):
        key, moves, losses = np.zeros(len(vectors), np.int64), [], []
        for number in range(hashes):
            turned = rotate(padded, (size * 1000 + table) * hashes + number)
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :1 + probes]
            value = 2 * axes + (np.take_along_axis(turned, axes, 1) < 0)
            height = np.abs(np.take_along_axis(turned, axes, 1))
            unit = (2 * width) ** number
            key += value[:, 0] * unit
            for other in range(1, axes.shape[1]):
                moves.append((value[:, other] - value[:, 0]) * unit)
                losses.append(height[:, 0] - height[:, other])
        best = np.argsort(np.stack(losses, 1), axis=1, kind="stable")[:, :probes]
        near = key[:, None] + np.stack(moves, 1)[rows[:, None], best]
        name = (size * tables + table) * (2 * width) ** hashes
        keys[:, table, 0] = key + name
        keys[:, table, 1:1 + near.shape[1]] = near + name
        keys[:, table, 1 + near.shape[1]:] = (key + name)[:, None]
    return keys


def usable(embedding: Column) -> Column:
    """Neither null nor zero, without null or non-finite components."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embedding.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(embedding, lambda x: x != 0)


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def bucket_members(vectors: DataFrame) -> DataFrame:
    """vectors (id, copies, embedding) once for each bucket they are in or probe."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                keys = bucket_keys(unit_rows(part.column("embedding"))).reshape(part.num_rows, -1)
                row = np.repeat(np.arange(part.num_rows), keys.shape[1])
                both = np.unique(np.stack([row, keys.ravel()], 1), axis=0)
                out = part.take(pa.array(both[:, 0]))
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 1]), *out.columns], ["bucket", *out.schema.names])

    return vectors.mapInArrow(deal, "bucket bigint, id bigint, mark bigint, copies bigint, embedding array<float>")


def meeting_bucket(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The one bucket in which each pair counts: the first table's where one vector is
    at home and the other at home or probing."""
    out = np.full(len(left), -1, np.int64)
    for table in range(left.shape[1] - 1, -1, -1):
        for a, b in ((left, right), (right, left)):
            meets = (a[:, table] == b[:, table, :1]).any(1)
            out = np.where(meets, b[:, table, 0], out)
        same = left[:, table, 0] == right[:, table, 0]
        out = np.where(same, left[:, table, 0], out)
    return out


def linked(tasks: DataFrame, cosine: float) -> DataFrame:
    """(id, mark, near, n): how many vectors each vector of a task links with, copies counted,
    and one id of the group it falls into there."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("id", "ascending")]).combine_chunks()
        bucket, ids, marks, copies, block, left, right = (table.column(c).to_numpy() for c in ("bucket", "id", "mark", "copies", "block", "left", "right"))
        vectors = table.column("embedding").combine_chunks()
        start = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        out = [np.zeros((0, 4), np.int64)]
        for a, b in zip(start.tolist(), np.append(start[1:], len(bucket)).tolist()):
            rows = unit_rows(vectors.slice(a, b - a))
            near = np.triu(rows @ rows.T >= cosine - 1e-9, 1)
            if left[a] != right[a]:
                near &= block[a:b, None] != block[None, a:b]
            x, y = np.nonzero(near)
            if not len(x):
                continue
            exact = np.concatenate([(rows[x[i:i + 100_000]] * rows[y[i:i + 100_000]]).sum(1) for i in range(0, len(x), 100_000)]) >= cosine
            x, y = x[exact], y[exact]
            used, at = np.unique(np.concatenate([x, y]), return_inverse=True)
            keys, half = bucket_keys(rows[used]), len(x)
            here = np.concatenate([meeting_bucket(keys[at[i:min(half, i + 100_000)]], keys[at[half + i:half + min(half, i + 100_000)]])
                                   for i in range(0, half, 100_000)] or [np.zeros(0, np.int64)]) == bucket[a]
            x, y = x[here], y[here]
            n = np.bincount(x, copies[a + y], b - a) + np.bincount(y, copies[a + x], b - a)
            root = np.arange(b - a)
            while True:  # every vector takes the smallest root among its links
                low = np.minimum(root[x], root[y])
                new = root.copy()
                np.minimum.at(new, x, low)
                np.minimum.at(new, y, low)
                if (new == root).all():
                    break
                root = new[new]
            some = np.flatnonzero(n)
            out.append(np.stack([ids[a + some], marks[a + some], ids[a + root[some]], n[some].astype(np.int64)], 1))
        found = np.concatenate(out)
        return pa.table(dict(zip(("id", "mark", "near", "n"), found.T)))

    return tasks.groupBy("task").applyInArrow(compare, "id bigint, mark bigint, near bigint, n bigint")


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of vectors (vec_id, embedding).

    n_links counts other rows within the cosine, component_id is the smallest vec_id
    reachable over links, kept marks the row that has it.  Vectors that are null,
    zero or hold null or non-finite components link with nothing; so do vectors of
    different lengths, and rows without vec_id (their component is null).  Rows that
    share a vec_id may count as linked.  Other columns are ignored.
    """
    embedding = F.col("embedding").cast("array<float>")
    vectors = vectors.select("vec_id", F.when(usable(embedding) & F.col("vec_id").isNotNull(), embedding).alias("embedding"))
    distinct = vectors.where(F.col("embedding").isNotNull()).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = saved(distinct.select("id", F.xxhash64("embedding").alias("mark"), "copies", "embedding"), "vectors")
    tasks = comparison_tasks(bucket_members(distinct), "bucket", F.lit(1), TASK_VECTORS, F.xxhash64("id", "mark"))
    links = saved(linked(tasks, cosine), "links")
    counts = links.groupBy("id", "mark").agg(F.sum("n").alias("n"))
    groups = components(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    distinct = distinct.join(counts, ["id", "mark"], "left").join(groups, "id", "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(distinct, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, path: str) -> DataFrame:
    """Links and groups of near-duplicates among all embeddings."""
    return near_vectors(spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding"))
