"""Words and their hashes against regular expressions, on whole and odd texts."""

import re

import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm import words as W

TEXTS = ["", "One word", "ONE  word.", None, "naïve\tÜBER x1\n", "a" * 300_000, "b" * 140_000 + " tail", " ", "word"] * 3


@pytest.mark.parametrize("table, pattern", [
    (W.ALNUM, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (W.SPACED, rb"[^\x20\x09-\x0D]+")])
def test_words_match_pattern(table, pattern):
    buffer, offsets = W.text_buffer(pa.array(TEXTS))
    found = W.find_words(buffer, offsets, table)
    seen = {}
    for i, text in enumerate(TEXTS):
        raw = bytes((text or "").encode()).lower()
        own = slice(found.first[i], found.first[i + 1])
        words = [bytes(buffer[s:e]).lower() for s, e in zip(found.start[own], found.end[own])]
        assert words == re.findall(pattern, raw)
        for word, value in zip(words, found.hash[own]):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_runs_hash_ignores_position():
    values = np.array([5, 6, 7, 5, 6, 7, 5, 6], np.uint64)
    got = W.runs_hash(values, np.array([0, 3, 1, 0]), np.array([3, 6, 4, 2]))
    assert got[0] == got[1] and len(set(got.tolist())) == 3
