"""Benchmark decontamination: Wu-Manber search for test passages in whole documents.

Test items are cut into windows of 13 words.  The search looks only at the last two
words of a possible window: a shift table tells how far the next window can end
at the earliest, so most positions are never looked at.  Where the shift is zero,
the windows with the same last words are compared with the text word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import map_texts, stored
from pricelake.llm.words import ALNUM, find_words, mix, text_buffer

WINDOW = 13
_TABLE_BITS = 18
_LANE = 1024
FOUND = "array<struct<item:string,first:int,last:int>>"


def _blocks(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Key of the last ``size`` (1 or 2) words up to each position."""
    return words[at] if size == 1 else mix(words[at - 1] * np.uint64(3) + words[at])


@dataclass
class Patterns:
    """Windows of one length: their words, items, shift table and order by last words."""

    length: int
    words: np.ndarray
    item: np.ndarray
    block: int
    shift: np.ndarray
    suffix: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, item: np.ndarray) -> Patterns:
        length = words.shape[1]
        block = min(2, length)
        shift = np.full(1 << _TABLE_BITS, length - block + 1, np.uint8)
        flat = words.ravel()
        for end in range(length - 1, block - 2, -1):
            keys = _blocks(flat, np.arange(len(words)) * length + end, block) >> np.uint64(64 - _TABLE_BITS)
            np.minimum.at(shift, keys, length - 1 - end)
        suffix = _blocks(flat, np.arange(1, len(words) + 1) * length - 1, block)
        order = np.argsort(suffix, kind="stable")
        return cls(length, words[order], item[order], block, shift, suffix[order])

    def search(self, words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word and item of every occurrence.  Stretches of the text are searched side by side."""
        at = np.arange(0, len(words), _LANE)
        limit = np.minimum(at + _LANE, len(words))
        at = np.maximum(at, self.length - 1)
        candidates = []
        while True:
            open_ = at < limit
            if not open_.all():
                at, limit = at[open_], limit[open_]
            if not len(at):
                break
            keys = _blocks(words, at, self.block)
            shift = self.shift[keys >> np.uint64(64 - _TABLE_BITS)]
            candidates.append(np.stack((at[shift == 0], keys[shift == 0].view(np.int64))))
            at = at + np.maximum(shift, 1)
        ends, keys = np.concatenate(candidates, axis=1) if candidates else np.zeros((2, 0), np.int64)
        low, high = (np.searchsorted(self.suffix, keys.view(np.uint64), side) for side in ("left", "right"))
        ends = np.repeat(ends, high - low)
        window = np.repeat(low, high - low) + np.arange(len(ends)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        own = owner[ends - self.length + 1] == owner[ends]
        for k in range(self.length):
            ends, window = ends[own], window[own]
            own = words[ends - k] == self.words[window, self.length - 1 - k]
        return ends[own], self.item[window[own]]


@dataclass
class Benchmark:
    """Names of the test items and their windows by length."""

    items: list[str]
    patterns: list[Patterns]

    @classmethod
    def of(cls, items: list[str], texts: list[str]) -> Benchmark:
        found = find_words(*text_buffer(pa.array(texts, pa.large_string())), ALNUM)
        by_length: dict[int, list] = {}
        for i, (low, high) in enumerate(zip(found.first[:-1], found.first[1:])):
            length = min(WINDOW, high - low)
            for start in range(low, high - length + 1) if length else ():
                by_length.setdefault(int(length), []).append((found.hash[start:start + length], i))
        return cls(items, [Patterns.of(np.stack([w for w, _ in own]), np.array([i for _, i in own]))
                           for own in by_length.values()])

    def search(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """Number of words of each text, and where which items occur in it (first and last word)."""
        found = find_words(*text_buffer(texts), ALNUM)
        owner = found.owner()
        hits = [(ends - p.length + 1, ends, item) for p in self.patterns for ends, item in [p.search(found.hash, owner)]]
        result: list[list[dict]] = [[] for _ in range(len(texts))]
        if hits:
            first, last, item = (np.concatenate(x) for x in zip(*hits))
            order = np.lexsort((last, first, item, owner[first]))
            open_: tuple | None = None
            for a, b, i in zip(first[order].tolist(), last[order].tolist(), item[order].tolist()):
                doc = int(owner[a])
                low = int(found.first[doc])
                if open_ == (doc, i) and a - low <= result[doc][-1]["last"] + 1:
                    result[doc][-1]["last"] = max(result[doc][-1]["last"], b - low)
                else:
                    result[doc].append({"item": self.items[i], "first": a - low, "last": b - low})
                open_ = (doc, i)
        return found.counts, result


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", part_bytes: int = 32 << 20) -> DataFrame:
    """Add ``n_words`` and ``found`` (item, first and last word of each passage) to every row.

    ``benchmark`` has ``item_id`` and ``text``.  Items without an id or a word are
    never found; null and empty texts have no words.  At most ``part_bytes`` of
    items are sent to the executors at once; a larger benchmark takes more passes.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    names = [c for c in docs.columns if c not in ("n_words", "found")]
    result = docs.select(*names, F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(FOUND).alias("found"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        search = Benchmark.of([r["item"] for r in rows], [r["text"] for r in rows]).search

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, found = search(batch.column(text))
            before = batch.column("found").to_pylist()
            found = pa.array([(b or []) + f for b, f in zip(before, found)], batch.schema.field("found").type)
            return pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(counts, pa.int64()), found], batch.schema.names)

        result = map_texts(result if part == 0 else stored(result, "contamination"), work, result.schema, text)
    return result


def words_hit(found: str = "found") -> Column:
    """Number of words in any found passage, each counted once."""
    spans = F.array_sort(F.transform(found, lambda x: F.struct(x["first"].alias("first"), x["last"].alias("last"))))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(-1).alias("upto"))
    return F.aggregate(spans, start, lambda done, x: F.struct(
        (done["hit"] + F.greatest(F.lit(0), x["last"] - F.greatest(x["first"] - 1, done["upto"]))).alias("hit"),
        F.greatest(done["upto"], x["last"]).alias("upto")))["hit"]


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie in test passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
