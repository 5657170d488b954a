"""Language identification: the summed segmentations and results on odd rows."""

import itertools

import numpy as np
import pytest

from pricelake.llm import language_id as L

PIECES = [b"a", b"b", b"ab", b"ba", b"aba"]


def brute_force(word: bytes, chance: dict) -> float:
    """Sum over every way to cut the word."""
    total = 0.0
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        parts, at = [], 0
        for i, cut in enumerate((*cuts, 1), start=1):
            if cut:
                parts.append(word[at:i])
                at = i
        total += np.prod([chance.get(p, 0.0) for p in parts])
    return total


def test_forward_sums_all_segmentations():
    vocabulary = L.Vocabulary.of(PIECES)
    chances = np.array([[0, 0], [.2, .1], [.3, .1], [.1, .3], [.2, .2], [.2, .3]])
    words = [b"ababa", b"bbaba", b"aaaaa"]
    got = L.forward(np.array([list(w) for w in words], np.uint64) + np.uint64(1), vocabulary, chances)
    for word, row in zip(words, got):
        for code in range(2):
            assert row[code] == pytest.approx(brute_force(word, dict(zip(PIECES, chances[1:, code]))))


def test_words_of_any_length_are_scored_whole():
    """Against a pass over one byte after the other, in logarithms."""
    vocabulary = L.Vocabulary.of([bytes([b]) for b in range(97, 101)] + [b"ab", b"abc", b"dab" * 5])
    chances = np.random.default_rng(1).uniform(1e-6, 0.2, (8, 3))
    chances[0] = 0
    pieces = [b"a", b"b", b"c", b"d", b"ab", b"abc", b"dab" * 5]
    words = [b"dab" * 700 + b"c", b"a", b"abcd" * 16, b"bd" * 40 + b"dab" * 9]
    buffer = np.frombuffer(b" ".join(words), np.uint8)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    got = L.long_words(buffer, end - [len(w) for w in words], end, vocabulary, chances)
    for word, row in zip(words, got):
        sums = [np.zeros(3)]
        for j in range(1, len(word) + 1):
            sums.append(np.logaddexp.reduce([sums[j - len(p)] + np.log(chances[i]) for i, p in enumerate(pieces, 1)
                                             if word[:j].endswith(p)]))
        assert row == pytest.approx(sums[-1])


def test_expected_pieces_cover_the_word():
    vocabulary = L.Vocabulary.of(PIECES)
    chances = np.array([0, .2, .3, .1, .2, .2])
    got = L.expected_pieces(np.array([list(b"abab")], np.uint64) + np.uint64(1), np.array([2.0]), vocabulary, chances)
    assert sum(n * len(p) for p, n in zip(PIECES, got[1:])) == pytest.approx(2 * 4)


def test_identify_odd_rows(spark):
    """Texts invented for the test: two made-up languages of different syllables."""
    rows = [(i, ("lomi tavu " if i % 2 else "krez stok ") * (3 + i % 5), "xa" if i % 2 else "yb") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumnRenamed("zz", "score")
    pieces = [bytes([b]) for b in range(256)] + [b"lo", b"mi", b"kr", b"ez"]
    model = L.train(docs.unionAll(spark.createDataFrame([(90, None, "xa"), (91, "lomi", None)], docs.schema)), pieces)
    odd = spark.createDataFrame(
        [(1, None, "t"), (2, "", "t"), (3, "12 … !", "t"), (4, "stok", "t"), (4, "stok", "t"), (None, "lomi" * 9000, "t")],
        "doc_id long, text string, score string")
    got = sorted(L.identify(odd, model).collect(), key=str)
    assert sorted((str(r["doc_id"]), r["lang_pred"]) for r in got) == [
        ("1", "und"), ("2", "und"), ("3", "und"), ("4", "yb"), ("4", "yb"), ("None", "xa")]
    assert all(0 <= r["score"] <= 1 for r in got)
    assert L.identify(odd.limit(0), model).count() == 0
    # Without labels no language is known.
    empty = L.train(docs.where("lang = 'zz'"), pieces)
    assert {(r["lang_pred"], r["score"]) for r in L.identify(odd, empty).collect()} == {("und", 0.0)}
