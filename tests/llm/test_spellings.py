"""Spelling variants against comparing all words, and word counts against a plain expression."""

from __future__ import annotations

import random
import re
from collections import Counter

from sightline.llm import spellings


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


def made_up_words():
    """Words with one, two and three errors, accented letters, ties, and two very long ones."""
    draw = random.Random(4)
    words = set()
    for _ in range(60):
        word = "".join(draw.choice("aeéñst") for _ in range(draw.randint(6, 9)))
        for _ in range(8):
            words.add(word)
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "é" + word[at]]) + word[at + 1:]
    words |= {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500}
    return {w: draw.choice([5, 6, 25, 30, 125, 700, 4000]) for w in words if len(w) >= 6}


def test_variants_match_all_pairs(spark, monkeypatch):
    counts = made_up_words()
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    expected = plain_variants(counts)
    assert len({r[2] for r in expected}) < len(expected) and any(r[2] != r[1] and r[1] for r in expected)
    assert sorted(map(tuple, spellings.spelling_variants(table).collect())) == expected
    monkeypatch.setattr(spellings, "TASK_WORDS", 7)   # words that share a half are compared in several tasks
    assert sorted(map(tuple, spellings.spelling_variants(table).collect())) == expected
    assert spellings.spelling_variants(table.limit(0)).count() == 0


def test_word_counts(make_docs):
    texts = ["Straße, STRASSE; naïveté naïveté’s — Ünder×score÷ÿþ", None, "", "abcdefg" * 9000, "ĀabcdefĀ abcdef-abcdef", "Œuvres 東京abcdef"]
    docs = make_docs([(i, t) for i, t in enumerate(texts * 2)])
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts * 2 for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    expected = {w: n for w, n in Counter(runs).items() if len(w) >= 6 and n >= 2}
    assert {r.word: r.n for r in spellings.word_counts(docs, count=2).collect()} == expected
