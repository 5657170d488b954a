"""Repeated passages: hash lines, sentences and runs of words of all texts and cut later copies out.

Units are compared by their lower-case words alone.  Of each unit that occurs more
than once the earliest occurrence (by document id, then position) stays.  A later
copy of a whole line always goes.  Later copies of single sentences inside a line go
where they run on for at least ``least_words`` words, so chance repeats of short
phrases stay in place.

A passage may also start or end inside a sentence.  So runs of ``least_words`` words
are units too, picked by their own hashes: of any ``WINDOW`` runs that start one after
another, the one with the smallest hash.  Two copies of a passage then share their
picks wherever they start, and all but fewer than ``WINDOW`` words at either end go.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import in_bitmap, key_bitmap, map_texts, stored
from pricelake.llm.toxicity import sentence_starts
from pricelake.llm.words import ALNUM, Words, find_words, runs_hash, text_buffer

#: Shorter sentences say too little alone: they go if those around them go.
SHORT = 3
#: What a unit is.
LINE, SENTENCE, PASSAGE = 0, 1, 2
#: Neighbouring runs of words of which at least one is compared; a power of two.
WINDOW = 8
SPANS = "array<struct<start:bigint,end:bigint>>"


def _line_starts(buffer: np.ndarray, found: Words) -> np.ndarray:
    """Index of the first word of each line that has words."""
    line = np.searchsorted(np.flatnonzero(buffer == 10), found.start) + found.owner()
    return np.flatnonzero(np.diff(line, prepend=-1))


def _passages(found: Words, words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the picked runs of ``words`` words, none of which crosses texts."""
    none = np.iinfo(np.uint64).max
    start = np.arange(max(len(found.start) - words + 1, 0))
    hashes = runs_hash(found.hash, start, start + words)
    owner = found.owner()
    hashes[owner[start] != owner[start + words - 1]] = none
    edge = np.full(WINDOW - 1, none)
    least = np.concatenate((edge, hashes, edge))
    steps = [1 << k for k in range(WINDOW.bit_length() - 1)]
    for step in steps:
        least = np.minimum(least[:-step], least[step:])
    for step in steps:
        least = np.maximum(least[:-step], least[step:])
    picked = np.flatnonzero((hashes != none) & (hashes == least))
    return picked, hashes[picked]


def _units(buffer: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and kind of each unit."""
    lines, sentences = _line_starts(buffer, found), sentence_starts(buffer, found)
    words = np.diff(np.append(lines, len(found.start)))
    size = np.diff(np.append(sentences, len(found.start)))
    whole = np.zeros(len(found.start), np.int64)
    whole[lines] = words
    own = (size >= SHORT) & (whole[sentences] != size)
    return (np.concatenate((lines, sentences[own])), np.concatenate((words, size[own])),
            np.repeat([LINE, SENTENCE], [len(lines), own.sum()]))


def _text_units(part: pa.RecordBatch, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and digest of every unit.

    ``place`` holds the first word's number in its text, the number of words and the
    kind in 31, 30 and 2 bits, so places sort by position.
    """
    buffer, offsets = text_buffer(part.column("text"))
    found = find_words(buffer, offsets, ALNUM)
    start, size, kind = _units(buffer, found)
    digest = runs_hash(found.hash, start, start + size)
    runs, hashes = _passages(found, least_words)
    start, digest = np.concatenate((start, runs)), np.concatenate((digest, hashes))
    size = np.concatenate((size, np.full(len(runs), least_words)))
    kind = np.concatenate((kind, np.full(len(runs), PASSAGE)))
    owner = found.owner()[start]
    return owner, (start - found.first[owner]) << 32 | size << 2 | kind, digest.view(np.int64)


def _repeated_units(docs: DataFrame, least_words: int, most_bits: int = 1 << 30) -> DataFrame:
    """``doc_id``, ``place`` and ``digest`` of every unit that occurs more than once, and of few others.

    Most units occur once.  So digests alone are counted first, and a bitmap of those
    that repeat (at most ``most_bits`` bits) tells which units are worth sending on.
    """
    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        digest, n = np.unique(_text_units(part, least_words)[2], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(digest), pa.array(np.minimum(n, 2).astype(np.int8))], ["digest", "n"])
    repeated = map_texts(docs, count, "digest long, n byte").groupBy("digest").agg(F.sum("n").alias("n")).where("n > 1")
    repeated = stored(repeated.select("digest"), "repeated")
    bits = min(most_bits, 1 << max(15, (8 * repeated.count()).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(repeated, "digest", bits))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        owner, place, digest = _text_units(part, least_words)
        some = in_bitmap(shared.value, digest)
        return pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owner[some])), pa.array(place[some]),
                                           pa.array(digest[some])], ["doc_id", "place", "digest"])
    return map_texts(docs, work, "doc_id long, place long, digest long")


def _covered(start: np.ndarray, size: np.ndarray, words: int) -> np.ndarray:
    """Which of a text's words stand in one of the units."""
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + size, -1)
    return np.cumsum(change)[:words] > 0


def _runs(inside: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def repeated_words(places: np.ndarray, short: np.ndarray, least_words: int) -> np.ndarray:
    """Which words of a text to cut, from the ``places`` of its later copies.

    ``short`` marks the words of short sentences, which may stand inside a run.
    """
    start, size, kind = places >> 32, places >> 2 & (1 << 30) - 1, places & 3
    alone = kind != SENTENCE
    gone = _covered(start[alone], size[alone], len(short))
    later = _covered(start, size, len(short))
    for low, high in _runs(later | short):
        own = np.flatnonzero(later[low:high])
        if len(own) and own[-1] - own[0] + 1 >= least_words:
            gone[low + own[0]:low + own[-1] + 1] = True
    return gone


def without_repeats(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """``doc_id``, the ``text`` without later copies, and the ``removed`` spans.

    Spans are character offsets in the original text, in order, so that the kept
    parts can be traced back.  One row for each row of ``docs``; null texts stay null
    and rows without an id are neither cut nor compared.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    units = stored(_repeated_units(rows.where("doc_id is not null and text is not null"), least_words), "units")
    first = units.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("first")).where("n > 1")
    first = stored(first.select("digest", "first"), "first")  # read anew, so that the join can split a common unit's rows
    # A copy starts after the first one's end: a run of equal words is no copy of itself.
    after = F.shiftright("place", 32) >= F.shiftright("first.place", 32) + F.shiftright("first.place", 2).bitwiseAND((1 << 30) - 1)
    later = units.join(first, "digest").where((F.col("doc_id") > F.col("first.doc_id")) | (
        (F.col("doc_id") == F.col("first.doc_id")) & after)).groupBy("doc_id").agg(F.collect_set("place").alias("later"))
    later = stored(later, "repeats")
    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        buffer, offsets = text_buffer(part.column("text"))
        found = find_words(buffer, offsets, ALNUM)
        starts = sentence_starts(buffer, found)
        sizes = np.diff(np.append(starts, len(found.start)))
        short = np.repeat(sizes < SHORT, sizes)
        opens = np.zeros(len(found.start), bool)
        opens[_line_starts(buffer, found)] = True
        texts, spans = part.column("text").to_pylist(), []
        for i, places in enumerate(part.column("later")):
            gone = []
            if places.is_valid:
                low, high = found.first[i], found.first[i + 1]
                places = places.values.to_numpy()
                # Rows that share an id share places; some may lie beyond this text.
                places = places[(places >> 32) + (places >> 2 & (1 << 30) - 1) <= high - low]
                letters = np.concatenate(([0], np.cumsum((buffer[offsets[i]:offsets[i + 1]] & 0xC0) != 0x80)))
                for a, b in _runs(repeated_words(places, short[low:high], least_words)):
                    start, end = found.start[low + a], found.start[low + b] if low + b < high else offsets[i + 1]
                    if not opens[low + a]:  # the line's kept part keeps its line break
                        breaks = np.flatnonzero(buffer[found.end[low + b - 1]:end] == 10)
                        end = found.end[low + b - 1] + breaks[0] if len(breaks) else end
                    gone.append({"start": int(letters[start - offsets[i]]), "end": int(letters[end - offsets[i]])})
                kept, at = [], 0
                for span in gone:
                    kept.append(texts[i][at:span["start"]])
                    at = span["end"]
                texts[i] = "".join(kept) + texts[i][at:]
            spans.append(gone)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string()), pa.array(spans, kind)],
                                          ["doc_id", "text", "removed"])

    # Joined by a sort at every size, so that the cost of a text doesn't jump as the table grows.
    return map_texts(rows.join(later.hint("merge"), "doc_id", "left"), cut,
                     f"doc_id long, text string, removed {SPANS}")
