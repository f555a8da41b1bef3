"""Operators on texts against brute force, on made-up documents with odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sightline.llm import decontamination, licenses, mixing, near_copies, passages, tokens, toxicity
from sightline.session import scratch_path
from tests.llm.conftest import name_words, plain_words, sentence

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "é"), (4, "é"), (5, "x" * 300_000), (None, "lone words here")]


@pytest.fixture(scope="module")
def copies():
    """A text, exact copies, near-copies with one and many words changed, and a long text that quotes it."""
    base = sentence(1, 200).split()
    changed = {10: base[:100] + ["new"] + base[101:], 11: base[:20] + ["a"] + base[21:60] + ["b"] + base[61:120] + ["c"] + base[121:]}
    rows = [(20, " ".join(base)), (21, " ".join(base)), (22, " ".join(base).upper())]
    rows += [(i, " ".join(w)) for i, w in changed.items()]
    rows += [(30, sentence(2, 3000) + "\n" + " ".join(base[30:110]) + "\n" + sentence(3, 50)), (31, "a b"), (32, "A  b"), (33, "a b c d")]
    return rows + ODD


@pytest.mark.parametrize("width, similarity", [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(make_docs, copies, width, similarity):
    part = copies[0][1].split()
    copies = copies + [(40, " ".join(part[:180])), (41, " ".join(part[50:58])), (42, " ".join(part[50:59]))]  # linked by the wider rule only
    sets = [(i, {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if (w := plain_words(t, lower=True)) else set()) for i, t in copies]
    root = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and a and 100 * len(a & b) >= similarity * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = sorted(map(repr, map(tuple, near_copies.near_copy_groups(make_docs(copies), width, similarity).collect())))
    assert got == sorted(repr((i, len(s), root[i] if i is not None else None)) for i, s in sets)


def test_similarity_at_the_border_links():
    shingles = [np.sort(np.random.default_rng(n).choice(2**62, n, replace=False).astype(np.uint64)) * np.uint64(4) for n in (10, 30, 100, 1000)]
    for full in shingles:
        less = full[len(full) // 10:]  # nine tenths of the union
        assert set(near_copies.part_keys(full)) & set(near_copies.part_keys(less))
        assert near_copies.verified_links(np.array([1, 2]), [full, less], np.zeros(2), False)
        assert not near_copies.verified_links(np.array([1, 2]), [full, less[1:]], np.zeros(2), False)
    for full in [np.arange(5, dtype=np.uint64), *shingles]:
        less = full[len(full) // 5:]
        assert set(near_copies.part_keys(full, 80)) & set(near_copies.part_keys(less, 80))
        assert near_copies.verified_links(np.array([1, 2]), [full, less], np.zeros(2), False, 80)
        assert not near_copies.verified_links(np.array([1, 2]), [full, less[1:]], np.zeros(2), False, 80)


def test_corpus_keeps_one_of_texts_that_share_four_fifths(spark, make_docs):
    text = sentence(1, 200, 10_000).split()
    docs = make_docs([(1, " ".join(text)), (2, " ".join(text[:170])), (3, " ".join(text[:120]))])
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()) == [1, 3]


def test_passages_match_brute_force(make_docs, copies):
    width, largest = passages.WINDOW, 2**63 - 1
    texts = [(i, largest if i is None else i, plain_words(t)) for i, t in copies]
    first = {}
    for _, key, w in texts:
        for k in range(len(w) - width + 1):
            window = tuple(w[k:k + width])
            first[window] = min(first.get(window, key), key)
    expected = []
    for i, key, w in texts:
        gone = {p for k in range(len(w) - width + 1) if first[tuple(w[k:k + width])] < key for p in range(k, k + width)}
        expected.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    assert any(e[2] for e in expected)
    assert sorted(map(repr, map(tuple, passages.remove_repeats(make_docs(copies)).collect()))) == sorted(map(repr, expected))


def test_benchmark_passages(spark, make_docs):
    item = sentence(5, 30, 10_000)
    part = " ".join(item.split()[4:16])
    docs = [(1, f"Before, {part.upper()}! after"), (2, " ".join(item.split()[:9])), (3, "É short-item é"), *ODD]
    bench = spark.createDataFrame([(7, item), (7, item), (8, "short item"), (9, None), (10, " ?! ")], "item_id bigint, text string")
    for limit in (10**6, 40):  # one automaton, and several passes
        rows = decontamination.scan_documents(make_docs(docs), bench, automaton_bytes=limit, column="found").collect()
        found = {r.text: r.found for r in rows}
        assert (found[docs[0][1]]["n_hit"], found[docs[0][1]]["items"]) == (12, ["7"])
        a, b = found[docs[0][1]]["spans"]
        assert docs[0][1][a:b] == part.upper()
        assert found[docs[1][1]]["n_hit"] == 0 and found[docs[2][1]]["items"] == ["8"]
        assert all(r.found["n_words"] == len(name_words(r.text)) for r in rows)
    assert decontamination.decontaminate(make_docs(docs), bench).count() == len(docs) - 2
    assert decontamination.decontaminate(make_docs(docs), bench.limit(0)).count() == len(docs)


def test_licenses(make_docs):
    docs = [(1, "All rights reserved. ALL  rights\nreserved"), (2, "x\nUnder the Apache License, Version 2.0 it is licensed!\ny"), (3, "occ by CC-BY nc"),
            (4, sentence(1, 60) + " licensed under the Apache License version 2.0 " + sentence(2, 60)), *ODD]
    got = {r.text: r.license for r in licenses.scan_licenses(make_docs(docs)).collect()}
    one, two, three, four = (got[t] for _, t in docs[:4])
    assert (one["n_base"], one["first_word"], one["last_word"], one["base_labels"]) == (2, 0, 3, ["reserved"])
    assert (two["n_base"], two["labels"], two["score"]) == (0, ["apache-2.0"], 1.0)
    assert (three["n_base"], three["first_word"], three["labels"]) == (1, 2, ["cc-by"])
    assert four["labels"] == ["apache-2.0"]
    assert got[None]["n_words"] == 0 and got[None]["labels"] == [] and got[None]["score"] == 0


def test_short_notices(make_docs):
    lines = {"Released under the MIT License.": "mit", "Licensed under the MIT License": "mit", "Distributed under the MIT license.": "mit",
             "Licensed under the Apache License, Version 2.0.": "apache-2.0", "Licensed under CC BY-NC 4.0.": "cc-by-nc",
             "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0", "All rights reserved.": "reserved"}
    got = {r.text: r.license for r in licenses.scan_licenses(make_docs(list(enumerate(lines)))).collect()}
    assert all(label in got[line]["labels"] and got[line]["score"] == 1 for line, label in lines.items())


def test_notices_are_found_across_lines_and_wherever_they_start(make_docs):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted"
    spread = "licensed under the Apache License " + sentence(3, 30) + " version 2.0"
    docs = [(1, mit), (2, bsd), *[(10 + k, f"{sentence(k, k)} {spread} {sentence(9, 70)}") for k in range(0, 40, 3)],
            (3, "licensed under the Apache License " + sentence(3, 33) + " version 2.0")]
    got = {r.doc_id: r.license["labels"] for r in licenses.scan_licenses(make_docs(docs)).collect()}
    assert got == {1: ["mit"], 2: ["bsd"], 3: [], **{10 + k: ["apache-2.0"] for k in range(0, 40, 3)}}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_token_files_hold_what_the_library_encodes(spark, make_docs):
    library = Tokenizer.from_file(TOKENIZER)
    docs = [(9, "It's  two   spaces \u00a0 and\u2003wide ones\n\n next<|endoftext|> end "), (8, " lead é à ñ 12 34"), (7, sentence(4, 3000)), *ODD]
    got = [tuple(r) for r in tokens.encode_documents(make_docs(docs), TOKENIZER).collect()]
    expected = []
    for i, t in docs:
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((i, len(ids), zlib.crc32(ids.tobytes())))
    assert sorted(map(repr, ((i, n, c) for i, _, n, c in got))) == sorted(map(repr, expected))
    at = 0
    for doc, start, n, _ in sorted(got, key=lambda r: r[1]):
        assert start == at
        at += n
    assert tokens.encode_documents(make_docs(docs).limit(0), TOKENIZER).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_long_texts_alone_train_a_dictionary(make_docs):
    assert tokens.train_dictionary(make_docs([(i, sentence(i, 6000)) for i in range(40)]), TOKENIZER)


def test_single_document_access(spark, make_docs):
    if not os.path.exists(TOKENIZER):
        pytest.skip("needs a tokenizer file")
    path = scratch_path(spark, "tokens")
    tokens.write_token_files(make_docs([(i, sentence(i, 80)) for i in range(1, 300)]), path, TOKENIZER)
    block = next(r.asDict() for r in tokens.read_blocks(spark, path).collect() if 50 in r.doc_ids)
    doc, _, ids = list(tokens.documents_of(block, tokens.read_dictionary(spark, path)))[block["doc_ids"].index(50)]
    assert doc == 50 and Tokenizer.from_file(TOKENIZER).decode(ids[:-1].tolist()) == sentence(50, 80)


def test_inclusion_probabilities_expect_the_missing_words(spark):
    """Also where short documents are certain, all are, or nothing is missing."""
    sizes = {"even": [5, 5, 80, 300, 300], "certain": [1, 2, 2, 900, 1000], "all": [3, 4], "none": [7, 9], None: [0, 40, 50]}
    missing = {"even": 100.0, "certain": 1200.0, "all": 7.0, "none": 0.0, None: 45.0}
    rows = spark.createDataFrame([(s, n) for s, own in sizes.items() for n in own], "source string, size bigint")
    plan = spark.createDataFrame(list(missing.items()), "source string, missing double")
    levels = {r.source: r.level for r in mixing.inclusion_levels(rows, plan).collect()}
    for source, own in sizes.items():
        expected = sum(min(1.0, levels[source] / n ** 0.5) * n for n in own if n)
        assert expected == pytest.approx(missing[source])


def test_mix_meets_targets(make_docs):
    docs = [(i, sentence(i, 5 + i * 7 % 90)) for i in range(1, 400)] + ODD
    rows = mixing.mix(make_docs(docs)).collect()
    total = sum(len(plain_words(t)) for _, t in docs)
    assert len(rows) == len(docs) and {r.copies for r in rows} <= {0, 1, 2}
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size
        assert sum(r["size"] * r.copies for r in rows if r.source == source) == pytest.approx(target, rel=0.02)
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix(make_docs(docs)).collect()))
    mixed = mixing.mixed_documents(make_docs(docs))
    assert mixed.columns == make_docs(docs).columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix(make_docs([(1, "x")]).limit(0)).count() == 0


def test_toxicity_on_held_out_rows(spark, make_docs):
    insults = ["grobnik", "zlurpa", "vekkon"]  # made-up insults
    docs = [(i, sentence(i, 60) + (" " + " ".join(insults[k % 3] + "er" * (k % 2) for k in range(i % 4 + 1)) if i % 7 == 0 else "")) for i in range(700)]
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(400)] + [(None, 1), (5, None), (9999, 1)], "doc_id bigint, toxic int")
    model = toxicity.train(make_docs(docs), labels)
    assert (np.diff(model.thresholds) > 0).all()
    severity = {r.doc_id: r.s for r in toxicity.rate(make_docs(docs), model, "s").collect() if r.doc_id >= 400}
    right = sum((s >= toxicity.REJECT_AT) == (i % 7 == 0) for i, s in severity.items())
    assert right / len(severity) >= 0.98
    assert all(r.s == 0 for r in toxicity.rate(make_docs([(1, None), (2, "")]), model, "s").collect())
    kept = toxicity.drop_toxic(make_docs(ODD), labels)
    assert kept.columns == make_docs(ODD).columns and kept.count() == len(ODD)
