"""Manifests against a plain recursive hash of small tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightline.llm import manifest, sha256
from tests.llm.conftest import sentence

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def proofs(nodes):
    """The root of a list of digests and, for each, its siblings from the bottom up."""
    siblings, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for member in groups[i]:
                    siblings[member] += [nodes[j] for j in run if j != i]
        groups = [[m for i in run for m in groups[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def made_up_rows():
    rows = [(i, f"s{i % 3}", "en", 7, sentence(i, 5)) for i in range(73)] + [(i, None, "é", None, f"É {i}") for i in range(100, 109)]
    rows += [(200, "s", None, 1, None), (201, "s", "", 0, ""), (202, "s", "zz", 5, "x" * 100_000), (202, "s", "zz", 5, "x" * 100_000)]
    random.Random(1).shuffle(rows)
    return rows


def test_proofs_match_a_plain_tree(spark):
    rows = made_up_rows()
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r))):
        trees.setdefault(row[2], []).append(row)
    groups = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    roots = {g: proofs([leaf(r) for r in trees[g]]) for g in groups}
    root, above = proofs([roots[g][0] for g in groups])
    expected = [(r[0], leaf(r), roots[g][0], root, digest("".join(own + up)))
                for g, up in zip(groups, above) for r, own in zip(trees[g], roots[g][1])]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit("clash"))
    built = manifest.build_manifest(docs)
    got = manifest.prove(built).select("key", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert built.root == root

    changed = docs.where("doc_id != 5").withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    for r in manifest.verify(changed, built).collect():
        now = [(*x[:4], x[4] + "!" if x[0] % 4 == 0 and x[4] is not None else x[4]) for x in rows if x[0] == r.key]
        if r.key == 5:
            assert r.folded_root is None and not r.verified
            continue
        group = next(x[2] for x in rows if x[0] == r.key)
        place = next(i for i, x in enumerate(trees[group]) if x[0] == r.key)
        if len(now) == 1:
            nodes = [leaf(x) for x in trees[group]]
            nodes[place] = leaf(now[0])
            tops = [proofs(nodes)[0] if g == group else roots[g][0] for g in groups]
            assert r.folded_root == proofs(tops)[0]
        assert r.verified == (r.folded_root == root) == (now[0] in rows)


@pytest.mark.parametrize("count", [0, 1, 8])
def test_small_tables(spark, count):
    rows = made_up_rows()[:count]
    built = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA))
    checked = manifest.verify(spark.createDataFrame(rows, SCHEMA), built).collect()
    assert len(checked) == count and all(r.verified for r in checked)
    assert (built.root is None) == (count == 0)


def test_hash_states_match_hashlib():
    blocks = np.random.default_rng(1).integers(0, 2**32, (5, 3, 16), dtype=np.uint32)
    states = np.tile(sha256.START, (5, 1))
    for n in range(3):
        states = sha256.absorb(states, blocks[:, n])
    got = [d.tobytes().hex() for d in sha256.finish(states, np.full(5, 3)).astype(">u4")]
    assert got == [hashlib.sha256(b.astype(">u4").tobytes()).hexdigest() for b in blocks]
