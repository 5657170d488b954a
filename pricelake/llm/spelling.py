"""Spelling variants: words one letter apart, each pointing to its most frequent near word.

Every word has a vector: how many letters it has of each of a few groups of letters.
An inserted, deleted or replaced letter adds at most one to one count (a surplus) and
takes at most one from another (a deficit).  The words stand in a trie by successive
counts, and a depth-first search with a budget of one surplus and one deficit leads
each word to the leaves that can hold near words, which are then compared letter by letter.

The first levels of the trie deal the words to Spark's tasks: a word is stored under
its own first counts and looked for under every one that its budget reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import light, map_texts, stored, whole_groups
from pricelake.llm.words import EXACT, Words, find_words, text_buffer, word_texts

#: Groups of letters, and how many of them choose the task.
GROUPS, DEALT = 16, 5
#: Counts are kept in four bits; larger ones count as this.
_MOST = 15


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Bytes of the texts with A-Z as a-z and all but Latin letters blank, text offsets, and the runs of letters."""
    buffer, offsets = text_buffer(texts)
    upper = (buffer >= 65) & (buffer <= 90)
    letter = upper | (buffer >= 97) & (buffer <= 122) | (buffer == 0xC3)
    letter[1:] |= buffer[:-1] == 0xC3  # U+00C0 to U+00FF are this byte and one more
    plain = np.where(letter, buffer + upper * np.uint8(32), np.uint8(32))
    return plain, offsets, find_words(plain, offsets, EXACT)


def count_words(docs: DataFrame, shortest: int) -> DataFrame:
    """Every ``word`` (run of Latin letters) of at least ``shortest`` letters and its number ``n``."""
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        buffer, _, found = letter_runs(part.column("text"))
        letters = np.concatenate(([0], np.cumsum((buffer & 0xC0) != 0x80)))
        long = np.flatnonzero(letters[found.end] - letters[found.start] >= shortest)
        _, first, n = np.unique(found.hash[long], return_index=True, return_counts=True)
        words = word_texts(buffer, found.start[long[first]], found.end[long[first]])
        return pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])
    return map_texts(docs.select("text"), work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte per letter of all words, and where each word starts."""
    buffer, offsets = text_buffer(words)
    own = buffer != 0xC3
    return (buffer + ((buffer & 0xC0) == 0x80) * np.uint8(0x40))[own], np.concatenate(([0], np.cumsum(own)))[offsets]


def _letter_groups(words: DataFrame) -> np.ndarray:
    """Group of each letter: the letters are dealt by their frequency, so that all groups are about as frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            total += np.bincount(_letters(batch.column("word"))[0], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["letter", "n"])
    total = words.select("word").mapInArrow(count, "letter long, n long").groupBy("letter").agg(F.sum("n").alias("n"))
    groups, held = np.zeros(256, np.int64), np.zeros(GROUPS)
    for n, letter in sorted(((r["n"], r["letter"]) for r in total.collect()), reverse=True):
        groups[letter] = held.argmin()
        held[groups[letter]] += n
    return groups


def _vectors(words: pa.Array, groups: np.ndarray) -> np.ndarray:
    letters, start = _letters(words)
    owner = np.repeat(np.arange(len(words)), np.diff(start))
    counts = np.bincount(owner * GROUPS + groups[letters], minlength=len(words) * GROUPS)
    return np.minimum(counts, _MOST).reshape(-1, GROUPS)


def _reach() -> list[tuple[int, int, int]]:
    """Ways to spend the budget on the dealt counts: index of the surplus and the deficit (-1: none), number spent.

    The first count that differs is a surplus: of two near words only one looks for the other.
    """
    return [(-1, -1, 0), *((i, -1, 1) for i in range(DEALT)),
            *((i, j, 2) for i in range(DEALT) for j in range(i + 1, DEALT))]


def _dealt(words: DataFrame, groups: np.ndarray) -> DataFrame:
    """Each word under its own first counts (``spent`` -1) and once for each way to reach others."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _vectors(batch.column("word"), groups)[:, :DEALT]
            for up, down, spent in [(-1, -1, -1), *_reach()]:
                there = counts.copy()
                there[:, up] += up >= 0
                there[:, down] -= down >= 0
                real = np.flatnonzero((there >= 0).all(axis=1) & (there <= _MOST).all(axis=1))
                key = (there[real] << 4 * np.arange(DEALT)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(np.full(len(real), spent, np.int32)), *(c.take(pa.array(real)) for c in batch.columns)],
                    ["key", "spent", *batch.schema.names])
    return words.mapInArrow(work, "key long, spent int, word string, n long")


class Trie:
    """Words by key and successive counts: ``child[level][node * 16 + count]`` is the next node, or -1."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, node = np.unique(keys, return_inverse=True)
        self.child, nodes = [], len(self.keys)
        for column in counts.T:
            edges, to = np.unique(node * 16 + column, return_inverse=True)
            child = np.full(nodes * 16, -1, np.int64)
            child[edges] = np.arange(len(edges))
            self.child.append(child)
            node, nodes = to, len(edges)
        self.order = np.argsort(node, kind="stable")
        self.start = np.searchsorted(node[self.order], np.arange(nodes + 1))

    def search(self, keys: np.ndarray, counts: np.ndarray, spent: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Searching words, the leaf each reaches, and whether a surplus was spent, branch after branch."""
        node = np.searchsorted(self.keys, keys)
        node[node == len(self.keys)] = 0
        there = np.flatnonzero(self.keys[node] == keys)
        yield from self._descend(0, there, node[there], counts, spent)

    def _descend(self, level: int, word: np.ndarray, node: np.ndarray, counts: np.ndarray, spent: int):
        if level == len(self.child):
            yield word, node, spent > 0
            return
        ways = [(0, spent), (1, 1), (-1, 2)]
        for step, after in (ways[0], *ways[spent + 1:spent + 2]):
            count = counts[word, level] + step
            to = np.where((count >= 0) & (count <= _MOST), self.child[level][node * 16 + np.clip(count, 0, _MOST)], -1)
            good = to >= 0
            if good.any():
                yield from self._descend(level + 1, word[good], to[good], counts, after)


def _agreeing(letters: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many letters agree one after another from the places ``a`` and ``b``, at most ``most``."""
    same = np.zeros(len(a), np.int64)
    open_ = np.flatnonzero(most > 0)
    while len(open_):
        far = step * same[open_]
        open_ = open_[letters[a[open_] + far] == letters[b[open_] + far]]
        same[open_] += 1
        open_ = open_[same[open_] < most[open_]]
    return same


def one_letter_apart(letters: np.ndarray, start: np.ndarray, end: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the different words ``a`` and ``b`` differ by one inserted, deleted or replaced letter."""
    size_a, size_b = end[a] - start[a], end[b] - start[b]
    near = np.flatnonzero(abs(size_a - size_b) <= 1)
    a, b, least, most = a[near], b[near], np.minimum(size_a, size_b)[near], np.maximum(size_a, size_b)[near]
    agreed = _agreeing(letters, start[a], start[b], least, 1)
    agreed += _agreeing(letters, end[a] - 1, end[b] - 1, least, -1)
    found = np.zeros(len(size_a), bool)
    found[near] = (agreed >= most - 1) & (agreed < 2 * most)
    return found


def _near_pairs(rows: pa.Table, groups: np.ndarray, at_once: int = 1 << 20) -> pa.RecordBatch:
    words = rows["word"].combine_chunks()
    spent, keys = rows["spent"].to_numpy(), rows["key"].to_numpy()
    counts = _vectors(words, groups)[:, DEALT:]
    letters, start = _letters(words)
    held = np.flatnonzero(spent < 0)
    pairs = [np.zeros((2, 0), np.int64)]
    if len(held):
        trie = Trie(keys[held], counts[held])
        for k in range(3):
            own = np.flatnonzero(spent == k)
            for word, leaf, ordered in trie.search(keys[own], counts[own], k):
                sizes = trie.start[leaf + 1] - trie.start[leaf]
                part = np.cumsum(sizes) // at_once
                for p in np.unique(part):
                    some = part == p
                    a = np.repeat(own[word[some]], sizes[some])
                    first = np.repeat(trie.start[leaf[some]] - (np.cumsum(sizes[some]) - sizes[some]), sizes[some])
                    b = held[trie.order[first + np.arange(len(a))]]
                    good = one_letter_apart(letters, start[:-1], start[1:], a, b)
                    a, b = a[good], b[good]
                    if not ordered and len(a):  # both words look for each other: count the pair once
                        once = pc.less(words.take(pa.array(a)), words.take(pa.array(b))).to_numpy(zero_copy_only=False)
                        a, b = a[once], b[once]
                    pairs.append(np.stack((a, b)))
    a, b = (pa.array(x) for x in np.concatenate(pairs, axis=1))
    n = rows["n"].combine_chunks()
    return pa.RecordBatch.from_arrays([words.take(a), n.take(a), words.take(b), n.take(b)], ["word", "n", "other", "other_n"])


def near_words(words: DataFrame, most_held: int = 100_000) -> DataFrame:
    """Every two of the distinct ``words`` that are one letter apart, once: ``word, n, other, other_n``.

    Where more than ``most_held`` rows share their first counts, the words held there and
    those that search are both dealt to slices, and every slice meets every other.
    """
    groups = _letter_groups(words)
    rows = stored(_dealt(words, groups), "letters")
    large = rows.groupBy("key").agg(F.ceil(F.count("*") / most_held).cast("int").alias("slices")).where("slices > 1")
    rows = rows.join(light(stored(large, "large"), 16), "key", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("slices"))
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    slices = F.when(F.col("spent") < 0, own * F.col("slices") + F.col("met")).otherwise(F.col("met") * F.col("slices") + own)
    rows = rows.select((F.col("key") * (1 << 40) + slices).alias("key"), "spent", "word", "n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return whole_groups(batches, "key", lambda table: _near_pairs(table, groups))
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "word string, n long, other string, other_n long")


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``least`` times or more, with the words near them.

    ``form`` is the near word that occurs most (of equals the first in code point
    order), if it occurs ``ratio`` times as often as the word or more, and ``form_n``
    its number; ``root`` is where the forms lead in the end, the word itself if it has
    none.  ``n`` counts the word in ``text``, where repeated rows count again and null
    and empty texts have no words; ``n_near`` counts its near words.
    """
    words = stored(count_words(docs, shortest).where(F.col("n") >= least), "words")
    pairs = stored(near_words(words), "near")
    both = pairs.select("word", "other", "other_n").union(pairs.select("other", "word", "n"))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("top"))
    frequent = -F.col("top.col1") >= F.col("n") * ratio
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("top.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("top.col1")).alias("form_n")), "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # every step doubles the way; it is short, since the numbers grow by ``ratio`` at each form
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
