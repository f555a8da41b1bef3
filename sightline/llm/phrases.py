"""Finding many phrases in whole texts with one Aho-Corasick automaton.

Texts are normalised to lower-case words joined by one space; every match is
mapped back to word numbers, and from there to places in the original text.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sightline.llm.words import NOT_ALPHANUMERIC, Words, split_words


def normalised_words(text: str | None) -> list[str]:
    """Lower-case words of one text, one character per UTF-8 byte."""
    words = split_words(pa.array([text or ""]), NOT_ALPHANUMERIC, lower=True)
    return [words.data[a:b].tobytes().decode("latin-1") for a, b in zip(words.starts, words.ends)]


def split_closed(texts: pa.Array) -> Words:
    """Lower-case words of each text; a separator always follows a word."""
    return split_words(pc.binary_join_element_wise(texts, "\n", ""), NOT_ALPHANUMERIC, lower=True)


class PhraseScanner:
    """Finds every place where the words of a phrase stand consecutively."""

    def __init__(self, phrases: Iterable[tuple[str, ...]]):
        self.phrases = [" ".join(words) for words in phrases]
        self.widths = np.array([p.count(" ") + 1 for p in self.phrases], np.int64)
        self.lengths = np.array([len(p) for p in self.phrases], np.int64)
        self.automaton = ahocorasick.Automaton()
        for number, phrase in enumerate(self.phrases):
            self.automaton.add_word(phrase, number)
        self.automaton.make_automaton()

    def scan(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, number of its first word in the slice) of each match."""
        none = np.zeros(0, np.int64)
        if not self.phrases or not len(words):
            return none, none
        data = words.data.copy()
        data[words.ends] = 32
        keep = np.zeros(len(data) + 1, np.int8)
        keep[words.starts] = 1
        keep[words.ends + 1] -= 1
        joined = data[np.cumsum(keep[:-1], dtype=np.int8).astype(bool)]
        begins = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])
        found = list(self.automaton.iter(joined.tobytes().decode("latin-1")))
        if not found:
            return none, none
        last, phrase = np.array(found, np.int64).T
        start = last - self.lengths[phrase] + 1
        word = np.searchsorted(begins, start)
        after = np.minimum(word + self.widths[phrase], len(words))
        text_end = words.first[np.searchsorted(words.first, word, "right")]
        whole = (begins[word] == start) & (begins[after] == last + 2) & (after <= text_end)
        return phrase[whole], word[whole]


def character_offsets(data: np.ndarray, begin: int, places: np.ndarray) -> np.ndarray:
    """Character offsets, within the text that begins at byte begin, of byte places."""
    top = int(places.max()) if len(places) else begin
    lead = np.concatenate([[0], np.cumsum((data[begin:top] & 0xC0) != 0x80)])
    return lead[places - begin]
