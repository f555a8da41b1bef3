"""Helpers for tests on small tables that each test builds."""

from __future__ import annotations

import re

import pytest

DOCS = "doc_id bigint, text string, source string"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names operators use themselves."""
    def build(rows):
        table = spark.createDataFrame([(i, t, None if i is None or i % 5 == 4 else f"s{i % 3}") for i, t in rows], DOCS)
        return table.selectExpr("*", "7 size", "'x' scan", "1.5D expected_severity", "2L kept_id", "'r' rank")
    return build


def plain_words(text, lower=False):
    """White-space separated words, lower-cased in A-Z only."""
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def name_words(text):
    """Lower-case words of letters, digits and non-ASCII characters."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def sentence(seed, n, vocabulary=400):
    """n made-up words."""
    import random
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))
