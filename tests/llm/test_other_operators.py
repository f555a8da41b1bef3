"""Vectors, conversations, personal data and components on made-up rows."""

from __future__ import annotations

import re
import subprocess
import sys

import numpy as np

from sightline.llm import chat, personal_data, vectors
from sightline.llm.components import components


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 99), (98, 100), (5, 5)]
    got = {r.id: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 98: 98, 99: 98, 100: 98}


def test_vectors_near_the_threshold(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(400, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = draw.normal(size=base.shape)
    side -= (side * base).sum(1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = np.where(np.arange(400) % 2, 0.955, 0.945)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * side]))]
    rows += [(900, rows[0][1]), (901, [2 * x for x in rows[0][1]]), (902, None), (903, []), (904, [0.0] * 48), (905, [None] + [1.0] * 47),
             (906, [float("nan")] * 48), (None, rows[0][1]), (907, [1.0, 2.0])]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    assert sum(got[i].n_links == 1 for i in range(1, 400, 2)) >= 0.95 * 200
    assert all(got[i].n_links == 0 and got[i].kept for i in [*range(2, 400, 2), 902, 903, 904, 905, 906, 907])
    assert got[0].n_links == 2 and got[900].component_id == got[901].component_id == 0 and not got[900].kept


def test_replies_become_ranked_branches(spark):
    rows = [(1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "good", 5.0), (1, 3, 1, "assistant", "bad", 0.0), (1, 4, 2, "user", "thanks", 3.0),
            (2, 1, 2, "user", "circle", 1.0), (2, 2, 1, "user", "circle", 1.0), (None, 1, 99, None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id bigint, id bigint, parent_id bigint, role string, text string, score double")
    got = {(r.conv_id, r.leaf): chat.parse_turns(r.formatted) for r in chat.format_conversations(messages, best=2).collect()}
    assert got == {(1, 4): [("user", "q"), ("assistant", "good"), ("user", "thanks")], (1, 3): [("user", "q"), ("assistant", "bad")], (None, 1): [("", "")]}
    assert [r.leaf for r in chat.format_conversations(messages.where("conv_id = 1")).collect()] == [4]


def test_formatting_is_reversible():
    # Made-up texts that imitate the template's own markers.
    texts = ["", "\\", "</turn>", "\\</turn>\n### a: b</turn>\n", "####", "a\\\\", "x: y", "\U0001F600é"]
    turns = [(role, text) for text in texts for role in ("assistant", "us:er\\", "###")]
    formatted, mask = chat.format_turns(turns)
    assert chat.parse_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in zip(mask[::2], mask[1::2])] == texts


def test_long_turns_need_little_memory():
    code = ("import resource; from sightline.llm.chat import format_turns, parse_turns; turns = [('user', '<a\\\\ ' * 4_000_000)];"
            "text = format_turns(turns)[0]; before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss; assert parse_turns(text) == turns;"
            "print(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before)")
    grown = int(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout)
    assert grown < 400_000  # kilobytes, for a turn of 20 million characters


# Made-up addresses and numbers.
PERSONAL = ["a.b@c.de, x@y.z_q@r.st", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-9999) +12 3",
            "é@b.c ü a@b.c", "", None, "a@b@c.d", "+++1 222 333 444 555 ", "@" * 50, "1" * 5000, "a@b." + "c." * 3000 + "d"]


def test_fixed_patterns_match_the_plain_ones(make_docs):
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, value):
        digits = [int(c) for c in value if c in "0123456789"]
        luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        return (True, kind == 1 and all(int(p) <= 255 for p in value.split(".")), 12 <= len(digits) <= 19 and luhn % 10 == 0, 9 <= len(digits) <= 15)[kind]

    got = {r.doc_id: [tuple(s) for s in r.base] for r in personal_data.find_personal_data(make_docs(list(enumerate(PERSONAL)))).collect()}
    for number, text in enumerate(PERSONAL):
        assert got[number] == sorted((m.start(), k, m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text or "") if valid(k, m[0])), text


def test_words_before_reveal_other_identifiers(make_docs):
    # Made-up contacts: the last is no address, but follows the same words; "room no" introduces none.
    docs = [(i, f"Please write to: user{i}@mail{i}.org today") for i in range(20)] + [(50, "Please write to: user77(at)mail now"), (51, "in room no 12 b")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(make_docs(docs)).collect()}
    assert got[50] == [(17, 0, 31)] and got[51] == []


def test_contexts_are_words_of_the_same_line(make_docs):
    # Made-up contact blocks; the last holds a number that is no full one.
    docs = [(i, f"Ask us anything\nPhone: +49 30 1234{i:03}\nE-mail: u{i}@m{i}.org") for i in range(20)]
    docs += [(50, "Anyone there\nPhone: 030 123 4567 now"), (51, "Phone:\n030 123 4567")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(make_docs(docs)).collect()}
    assert got[50] == [(20, 3, 32)] and got[51] == []


def test_very_long_texts_take_linear_time(make_docs):
    """Made-up texts that took time by the square of their length: each would run for hours."""
    texts = ["x" * 1_000_000 + " 12", " ".join(map(str, range(100_000))), " ".join(f"host {i % 250}.1.1.1" for i in range(10_000)), "aGVs/" * 200_000 + "1@"]
    got = {r.doc_id: r.base for r in personal_data.find_personal_data(make_docs(list(enumerate(texts)))).collect()}
    assert [len(got[i]) for i in range(4)] == [0, 0, 10_000, 0]
    assert tuple(got[2][-1]) == (len(texts[2]) - len("249.1.1.1"), 1, len(texts[2]))
