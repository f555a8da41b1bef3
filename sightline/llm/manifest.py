"""A manifest of a dataset: a hash tree that proves each row, and how to check a change.

Every row is a leaf.  The rows of a group (say, a language) form a tree in which each
parent hashes up to eight children; the trees' roots, ordered by group, form another
tree, whose root stands for the dataset.  A child's digest is 64 characters of hex text,
exactly one block of SHA-256.  So a parent keeps the state of its hash before each child:
to see what a changed row does to the root, hashing goes on from the stored state with the
new digest and the siblings to its right, level by level.  Siblings to the left are never
hashed again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.places import numbered
from sightline.llm.sha256 import START, absorb, finish, hex_blocks
from sightline.llm.store import saved
from sightline.llm.words import raw_bytes

FANOUT = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PARENT = "digest string, states array<binary>"
STEP = "array<struct<slot:int,state:binary,siblings:array<string>>>"


@dataclass
class Manifest:
    """levels[0] holds the leaves, each later one the parents of the one before; tops
    are the same for the tree above the groups' roots."""

    columns: Sequence[str]
    key: str
    levels: list[DataFrame]
    tops: list[DataFrame]

    @property
    def root(self) -> str | None:
        row = self.tops[-1].first()
        return row and row["digest"]


def leaf_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; null as a dash."""
    parts = []
    for c in columns:
        value = F.col(c).cast("string")
        parts.append(F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def text_blocks(digests: pa.Array) -> np.ndarray:
    """Hex digests of an Arrow array as blocks (n, 16)."""
    return raw_bytes(digests)[0].reshape(-1, 64).view(">u4").astype(np.uint32)


def binary(states: np.ndarray) -> pa.Array:
    offsets = np.arange(0, 32 * len(states) + 1, 32, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(states), [None, pa.py_buffer(offsets), pa.py_buffer(states.astype(">u4").tobytes())])


def hash_children(children: pa.Array) -> pa.Array:
    """Digest of each list of children, with the state before each of them."""
    counts = np.asarray(children.value_lengths()).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])
    blocks = text_blocks(children.flatten())
    kept = np.empty((len(blocks), 8), np.uint32)
    state = np.tile(START, (len(counts), 1))
    for slot in range(counts.max(initial=0)):
        there = np.flatnonzero(counts > slot)
        kept[first[there] + slot] = state[there]
        state[there] = absorb(state[there], blocks[first[there] + slot])
    digests = pa.array([d.tobytes().hex() for d in finish(state, counts).astype(">u4")], pa.string())
    return pa.StructArray.from_arrays([digests, pa.ListArray.from_arrays(first.astype(np.int32), binary(kept))], ["digest", "states"])


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The levels of the trees over leaves (tree, place, size, digest), leaves first.

    size is the number of nodes in the tree's level; a node of size 1 is its top.
    """
    levels = [leaves]
    while not (more := levels[-1].where(F.col("size") > 1)).isEmpty():
        nodes = more.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.first("size").alias("below"), F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), "digest"))).alias("nodes"))
        nodes = nodes.select("tree", "place", F.ceil(F.col("below") / FANOUT).alias("size"), F.col("nodes.digest").alias("children"))
        nodes = nodes.withColumn("hashed", F.arrow_udf(hash_children, PARENT)("children"))
        levels.append(saved(nodes.select("tree", "place", "size", "children", "hashed.*"), "nodes"))
    return levels


def build_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, group: str = "lang", key: str = "doc_id") -> Manifest:
    """The manifest of docs: a tree for each group, its leaves ascending by key.

    columns go into a leaf, in this order.  Nulls come first, as groups and as keys; rows
    with the same key are ordered by digest.  No rows give no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = saved(docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf_digest(columns).alias("digest")), "leaves")
    levels = grow(saved(numbered(leaves, ["key", "digest"], "tree"), "leaves"))
    roots = levels[0].where(F.col("size") == 1).select("tree", "digest")
    for level in levels[1:]:
        roots = roots.unionByName(level.where(F.col("size") == 1).select("tree", "digest"))
    roots = numbered(saved(roots, "roots"), ["tree"]).withColumnRenamed("tree", "key").withColumn("tree", F.lit(""))
    return Manifest(columns, key, levels, grow(saved(roots, "roots")))


def add_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with what above says of their tree, and ``path``: a step for each level
    up to the root, with the node's slot, the state before it and its siblings."""
    given = [c for c in above.columns if c not in ("tree", "path")]
    slot = F.pmod("place", F.lit(FANOUT)).cast("int")
    step = F.struct(slot.alias("slot"), F.get("before", slot).alias("state"), F.filter("run", lambda _, at: at != slot).alias("siblings"))
    found = None
    for nodes in reversed(levels):
        rows = nodes.where(F.col("size") == 1).join(above, "tree")
        if found is not None:
            parents = found.select("tree", F.col("place").alias("over"), F.col("children").alias("run"), F.col("states").alias("before"),
                                   F.col("path").alias("rest"), *given)
            below = nodes.where(F.col("size") > 1).withColumn("over", F.floor(F.col("place") / FANOUT)).join(parents, ["tree", "over"])
            rows = rows.unionByName(below.withColumn("path", F.concat(F.array(step), "rest")).drop("over", "run", "before", "rest"))
        found = rows
    return found


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """key, leaf, subroot (of its group), root and path of every row, or of given leaves."""
    root = manifest.tops[-1].select("tree", F.col("digest").alias("root"), F.array().cast(STEP).alias("path"))
    groups = add_paths(manifest.tops, root).select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    rows = add_paths([leaves or manifest.levels[0], *manifest.levels[1:]], groups)
    return rows.withColumnRenamed("digest", "leaf").drop("tree", "place", "size")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda step: step["siblings"])), "").cast("binary"), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest gives with the siblings on its path; null for null."""
    return F.arrow_udf(resume_hashes, "string")(leaf, path)


def resume_hashes(leaves: pa.Array, paths: pa.Array) -> pa.Array:
    steps = paths.flatten()
    siblings = steps.field("siblings")
    slots = np.asarray(steps.field("slot")).astype(np.int64)
    states = raw_bytes(steps.field("state").cast(pa.binary()))[0].reshape(-1, 8 * 4).view(">u4").astype(np.uint32)
    others = np.asarray(siblings.value_lengths()).astype(np.int64)
    ends = np.cumsum(others)
    right = ends - others + slots     # the first sibling to the right
    blocks = text_blocks(siblings.flatten())
    lengths = np.asarray(paths.value_lengths()).astype(np.int64)
    first = np.cumsum(lengths) - lengths
    now = text_blocks(leaves.fill_null("0" * 64))
    for level in range(lengths.max(initial=0)):
        rows = np.flatnonzero(lengths > level)
        at = first[rows] + level
        state = absorb(states[at], now[rows])
        for more in range(FANOUT - 1):
            there = np.flatnonzero(right[at] + more < ends[at])
            if len(there) == 0:
                break
            state[there] = absorb(state[there], blocks[right[at[there]] + more])
        now[rows] = hex_blocks(finish(state, others[at] + 1))
    text = now.astype(">u4").tobytes().decode()
    missing = leaves.is_null().to_numpy(zero_copy_only=False)
    return pa.array([text[i:i + 64] for i in range(0, len(text), 64)], pa.string(), mask=missing)


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """key, leaf, subroot, root and path of the manifest's rows, with folded_root, the root
    that the row of docs with the same key gives in its place, and whether it is the root.

    Rows that share a key are matched in the order of their digests.  A row that docs
    lacks has no folded_root and isn't verified; one that only docs has is left out.
    """
    nth = F.row_number().over(Window.partitionBy("key").orderBy("digest"))
    now = docs.select(F.col(manifest.key).alias("key"), leaf_digest(manifest.columns).alias("digest")).withColumn("nth", nth)
    now = now.select(F.col("key").alias("own_key"), F.col("nth").alias("own_nth"), F.col("digest").alias("now"))
    same = F.col("key").eqNullSafe(F.col("own_key")) & (F.col("nth") == F.col("own_nth"))
    leaves = saved(manifest.levels[0].withColumn("nth", nth).join(now, same, "left").drop("nth", "own_key", "own_nth"), "changes")
    rows = prove(manifest, leaves).withColumn("folded_root", fold(F.col("now"), F.col("path")))
    return rows.drop("now").withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
