"""Fingerprints: a plain lexicon, equal texts, and how likeness follows the words that texts share."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from sightline.llm import fingerprints as module
from sightline.llm.fingerprints import SUBSETS, fingerprints, lexicon, likeness
from tests.llm.conftest import name_words, sentence


def test_lexicon_matches_plain_counts(spark, make_docs):
    texts = [sentence(i, 40, 300) + " The" * (i % 2) for i in range(100)] + [None, "", "é É e"]
    counts = Counter(w for t in texts for w in {w.lower() for w in name_words(t)})
    expected = {w for w, n in counts.items() if 2 <= n <= 0.2 * len(texts)}
    hashes = spark.createDataFrame([(w,) for w in counts], "plain string").withColumn("word", F.xxhash64("plain"))
    kept = lexicon(make_docs(list(enumerate(texts))), share=0.2).join(hashes, "word")
    assert "the" in counts and "the" not in expected
    assert {r.plain for r in kept.collect()} == expected


def test_likeness_follows_shared_words(make_docs):
    """Made-up documents: 300 others, one of 400 words with copies that keep a part of it, and odd texts."""
    base = sentence(1, 400, 20_000).split()
    parts = {1000 + p: " ".join(base[:4 * p] + sentence(p, 400 - 4 * p, 20_000).split()) for p in (0, 50, 80, 95, 100)}
    odd = [(2000, None), (2001, ""), (2002, "!?"), (2003, "lone"), (2003, "lone"), (2004, "word " * 50_000), (None, " ".join(base))]
    docs = make_docs([(i, sentence(i + 5000, 300, 20_000)) for i in range(300)] + list(parts.items()) + odd).withColumn("fingerprint", F.lit(1))
    rows = fingerprints(docs, lexicon(docs)).collect()
    assert len(rows) == docs.count() and rows[0].asDict().keys() == set(docs.columns) - {"text"}
    prints = [(r.doc_id, r.fingerprint) for r in rows]
    assert all(p.count(":") == SUBSETS - 1 for _, p in prints)
    own = dict(prints)
    assert own[None] == own[1100] and own[2000] == own[2001] == own[2002] != own[2003] != own[2004]
    assert all(len({p for i, p in prints if i == key}) == 1 for key in own)

    table = docs.sparkSession.createDataFrame([(i, p, own[1100]) for i, p in prints], "id bigint, a string, b string")
    like = {r.id: r.like for r in table.select("id", likeness(F.col("a"), F.col("b")).alias("like")).collect()}
    assert like[1100] == 1 > like[1095] > like[1050] > like[1000]
    assert like[1095] >= 0.7 and 0.1 <= like[1050] <= 0.7
    assert sum(like[i] for i in range(300)) / 300 < 0.05
    assert fingerprints(docs.limit(0), lexicon(docs)).count() == 0


def test_first_hash_covers_every_lexicon_word(make_docs, monkeypatch):
    """Made-up long texts that lack one word each, or have one that no other document has."""
    base = [f"w{i}" for i in range(2000)]
    others = [(100 + i, " ".join(base[i % 50::50])) for i in range(100)]
    lacking = [(i, " ".join(base[:97 * i] + base[97 * i + 1:])) for i in range(1, 9)]
    words = lexicon(make_docs(others), share=0.5)
    docs = make_docs([(0, " ".join(base)), *lacking, (9, " ".join([*base[::-1], "unseen"])), (10, "unseen"), *others])
    found = {r.doc_id: r.fingerprint for r in fingerprints(docs, words).collect()}
    first = {i: p.split(":")[0] for i, p in found.items()}
    assert len({first[i] for i in range(9)}) == 9
    assert first[9] == first[0] != "" == first[10]
    # Whether a word is common only decides how it is looked up.
    monkeypatch.setattr(module, "COMMON_WORDS", 7)
    assert {r.doc_id: r.fingerprint for r in fingerprints(docs, words, make_docs(others)).collect()} == found
