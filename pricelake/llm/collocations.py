"""Word groups that stand together more often than their parts suggest.

Phrases grow level by level.  A phrase can only be frequent if the phrases it starts
and ends with are, so a text position offers its next word only where both are
(Apriori); a bitmap of fixed size tells which are, and a false alarm there costs time
but no phrase.  The phrases that remain go to the executors as double-array tries of
bounded size: all positions of a slice of text step through a trie together, one array
operation per digit of a word, and each task sends the sum of its accepting states.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.common import in_bitmap, key_bitmap, map_texts, stored, text_slices
from pricelake.llm.words import Words, byte_table, find_words, mix, text_buffer, word_texts

#: Bytes that end a piece of text; no phrase crosses them.
BREAKS = b".,;:!?\n\v\f\r"
_WORDS = byte_table(b" \t" + BREAKS)
_BREAK = np.isin(np.arange(256), list(BREAKS))
#: Bits of the map that tells which phrases may be frequent: 16 MB.
_MAP_BITS = 1 << 27
#: Words are spelled in digits of this many bits, so that a state has few successors.
_DIGIT = 7


@dataclass
class Positions:
    """Words of some texts: a key for each (word and language) and the piece it stands in."""

    found: Words
    buffer: np.ndarray
    lang: np.ndarray
    key: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, part: pa.RecordBatch) -> Positions:
        buffer, offsets = text_buffer(part.column("text"))
        found = find_words(buffer, offsets, _WORDS)
        langs = part.column("lang").dictionary_encode()
        salts = mix(np.array([zlib.crc32(x.encode()) for x in langs.dictionary.to_pylist()], np.uint64))
        lang, owner = langs.indices.to_numpy(zero_copy_only=False), found.owner()
        breaks = np.cumsum(_BREAK[buffer])
        return cls(found, buffer, lang[owner], mix(found.hash ^ salts[lang[owner]]).view(np.int64),
                   (breaks[found.start] if len(found.start) else found.start) + owner)


def _turned(parent: np.ndarray) -> np.ndarray:
    return parent << 7 | (parent.view(np.uint64) >> np.uint64(57)).view(np.int64)


def _longer(parent: Column, word: Column) -> Column:
    """Key of a phrase and one more word; ``phrase_keys`` computes the same."""
    return F.shiftleft(parent, 7).bitwiseOR(F.shiftrightunsigned(parent, 57)).bitwiseXOR(word)


def phrase_keys(words: np.ndarray, size: int) -> np.ndarray:
    """Key of the ``size`` words from each position on."""
    keys = words
    for step in range(1, size):
        keys = _turned(keys[:-1]) ^ words[step:]
    return keys


def _word_counts(docs: DataFrame) -> DataFrame:
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        at = Positions.of(part)
        key, first, n = np.unique(at.key, return_index=True, return_counts=True)
        langs = part.column("lang").dictionary_encode().dictionary
        return pa.RecordBatch.from_arrays(
            [pa.array(key), langs.take(pa.array(at.lang[first])),
             word_texts(at.buffer, at.found.start[first], at.found.end[first]), pa.array(n)], ["key", "lang", "word", "n"])
    return map_texts(docs, work, "key long, lang string, word string, n long").groupBy("key", "lang", "word").agg(
        F.sum("n").alias("n"))


def _extensions(docs: DataFrame, size: int, shorter: DataFrame) -> DataFrame:
    """Phrases of ``size`` words whose first and last ``size - 1`` words are in ``shorter``, with their number."""
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(shorter, "node", _MAP_BITS))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        at, bits = Positions.of(part), shared.value
        before = phrase_keys(at.key, size - 1)
        known = in_bitmap(bits, before)
        start = np.flatnonzero(known[:-1] & known[1:] & (at.piece[:len(known) - 1] == at.piece[size - 1:]))
        parent, word = before[start], at.key[start + size - 1]
        _, first, n = np.unique(_turned(parent) ^ word, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(parent[first]), pa.array(word[first]), pa.array(n)], ["parent", "last", "n"])
    return map_texts(docs, work, "parent long, last long, n long").groupBy("parent", "last").agg(F.sum("n").alias("n"))


def _bases(owner: np.ndarray, digit: np.ndarray, states: int) -> tuple[np.ndarray, int]:
    """Where each state's successors start, so that no two successors share a slot, and the number of slots.

    States with many successors choose first; those that clash choose again.
    """
    width = 1 << _DIGIT
    free = np.ones(len(owner) * 3 // 2 + 2 * width, bool)
    free[0] = False
    base, degree = np.zeros(states, np.int64), np.bincount(owner, minlength=states)
    random = np.random.default_rng(0)
    for most in width >> np.arange(_DIGIT + 1):
        open_ = (degree <= most) & (degree > most // 2)
        edges = np.flatnonzero(open_[owner])
        while len(edges):
            base[open_] = random.integers(1, len(free) - width, open_.sum())
            slot = base[owner[edges]] + digit[edges]
            taken = ~free[slot]
            taken[np.setdiff1d(np.arange(len(slot)), np.unique(slot, return_index=True)[1])] = True
            clash = np.zeros(states, bool)
            clash[owner[edges[taken]]] = True
            free[slot[~clash[owner[edges]]]] = False
            if clash.sum() > 0.9 * open_.sum():
                free = np.concatenate((free, np.ones(len(free), bool)))
            open_, edges = clash, edges[clash[owner[edges]]]
    return base, len(free) + width


@dataclass
class Trie:
    """Double-array trie of phrases: state ``s`` leads by digit ``d`` to ``base[s] + d`` if ``check`` there is ``s``."""

    words: np.ndarray   # sorted keys of all words in phrases; a word's place here is spelled in digits
    digits: int
    longest: int
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray  # 1 + number of the phrase that ends in a state, else 0

    @classmethod
    def of(cls, flat: np.ndarray, sizes: np.ndarray) -> Trie:
        """Trie of the phrases whose words' keys stand one after another in ``flat``."""
        longest, words = int(sizes.max()), np.unique(flat)
        keys = np.full((len(sizes), longest), words[0])
        keys[np.arange(longest) < sizes[:, None]] = flat
        code = np.searchsorted(words, keys)
        digits = max(1, -(-len(words).bit_length() // _DIGIT))
        state, owners, letters, states = np.zeros(len(keys), np.int64), [], [], 1
        for word in range(longest):
            live = np.flatnonzero(sizes > word)
            for shift in range(_DIGIT * (digits - 1), -1, -_DIGIT):
                edge = state[live] << _DIGIT | code[live, word] >> shift & (1 << _DIGIT) - 1
                edges, to = np.unique(edge, return_inverse=True)
                owners.append(edges >> _DIGIT)
                letters.append(edges & (1 << _DIGIT) - 1)
                state[live] = states + to
                states += len(edges)
        owner, letter = np.concatenate(owners), np.concatenate(letters)
        bases, slots = _bases(owner, letter, states)
        slot = np.concatenate(([0], bases[owner] + letter))
        base, check, phrase = np.zeros(slots, np.int32), np.full(slots, -1, np.int32), np.zeros(slots, np.int32)
        base[slot] = bases
        check[slot[1:]] = slot[owner]
        phrase[slot[state]] = np.arange(1, len(keys) + 1)
        return cls(words, digits, longest, base, check, phrase)

    def count(self, keys: np.ndarray, piece: np.ndarray, counts: np.ndarray) -> None:
        """Add the occurrences of every phrase to ``counts``; all positions take each step together."""
        code = np.searchsorted(self.words, keys)
        code[code == len(self.words)] = 0
        code[self.words[code] != keys] = -1
        at = np.flatnonzero(code >= 0)
        state = np.zeros(len(at), np.int32)
        for word in range(self.longest):
            if word:
                inside = at + word < len(keys)
                at, state = at[inside], state[inside]
                inside = (piece[at + word] == piece[at]) & (code[at + word] >= 0)
                at, state = at[inside], state[inside]
            for shift in range(_DIGIT * (self.digits - 1), -1, -_DIGIT):
                to = self.base[state] + (code[at + word] >> shift & (1 << _DIGIT) - 1).astype(np.int32)
                good = self.check[to] == state
                at, state = at[good], to[good]
            ended = self.phrase[state]
            counts += np.bincount(ended[ended > 0] - 1, minlength=len(counts))


def _trie_counts(docs: DataFrame, phrases: DataFrame, part_phrases: int) -> DataFrame:
    """``node`` and number of occurrences ``a`` of every phrase, by tries of about ``part_phrases`` phrases."""
    parts = -(-phrases.count() // part_phrases)
    counted = []
    for part in range(parts):
        rows = phrases.where(F.pmod(F.xxhash64("node"), F.lit(parts)) == part).select("node", "words").toArrow()
        if not rows.num_rows:
            continue
        words = rows["words"].combine_chunks()
        trie = Trie.of(words.flatten().to_numpy(), pc.list_value_length(words).to_numpy())
        shared = docs.sparkSession.sparkContext.broadcast((trie, rows["node"].to_numpy()))
        del rows, words, trie

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            trie, nodes = shared.value
            counts = np.zeros(len(nodes), np.int64)
            for batch in batches:
                for piece in text_slices(batch):
                    at = Positions.of(piece)
                    trie.count(at.key, at.piece, counts)
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[seen]), pa.array(counts[seen])], ["node", "n"])
        counted.append(docs.mapInArrow(run, "node long, n long"))
    if not counted:
        return phrases.select("node", F.lit(0).cast("long").alias("a"))
    return reduce(DataFrame.union, counted).groupBy("node").agg(F.sum("n").alias("a"))


def find_collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside_pct: int = 50,
                      part_phrases: int = 1 << 20) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times in texts of one language.

    ``docs`` has ``text`` and ``lang`` (null counts as ``und``); rows that repeat count
    again, null and empty texts have no words.  One row per language and ``phrase``:
    its occurrences ``a``, those of the two parts ``l`` and ``r`` at the cut where they
    explain the phrase best, the language's words ``n``, and ``score``, a million times
    ``a * a / (l * r)`` rounded down.  A phrase is left out if one longer phrase holds
    ``inside_pct`` percent of its occurrences or more.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).where("text is not null")
    words = stored(_word_counts(docs), "words")
    frequent = words.where(F.col("n") >= least)
    known = frequent.select(F.col("key").alias("node"), "lang", F.col("word").alias("phrase"), F.array("key").alias("words"))
    levels = []
    last = frequent.select(F.col("key").alias("last"), "word")
    for size in range(2, longest + 1):
        grown = stored(_extensions(docs, size, known).where(F.col("n") >= least).drop("n"), "phrases")
        known = stored(grown.join(known.withColumnRenamed("node", "parent"), "parent").join(last, "last").select(
            _longer(F.col("parent"), F.col("last")).alias("node"), "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"),
            F.concat("words", F.array("last")).alias("words")), "phrases")
        levels.append(known)
    phrases = reduce(DataFrame.union, levels)
    phrases = stored(phrases.join(_trie_counts(docs, phrases, part_phrases), "node").where(F.col("a") >= least), "counted")

    def node(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), _longer)

    size = F.size("words")
    times = phrases.select("node", "a").union(frequent.select("key", "n"))
    cuts = phrases.select("node", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "node", "a", "cut", node(F.slice("words", 1, F.col("cut"))).alias("left"),
        node(F.slice("words", F.col("cut") + 1, size)).alias("right"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cuts = cuts.join(times.toDF("left", "l"), "left").join(times.toDF("right", "r"), "right").withColumn(
        "top", exact["a"] * exact["a"] * 1_000_000).withColumn("below", exact["l"] * exact["r"])
    best = cuts.withColumn("score", F.expr("top div below")).groupBy("node").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    inner = phrases.where(size > 2).select("a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("some")).select(
        "a", "words", "some", F.explode(F.sequence(F.lit(1), size - F.col("some") + 1)).alias("from")).groupBy(
        node(F.slice("words", F.col("from"), F.col("some"))).alias("node")).agg(F.max("a").alias("longer"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return phrases.join(inner, "node", "left").where(
        F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * inside_pct).join(best, "node").join(totals, "lang").select(
        "lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def strongest(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, occurrences and text, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
