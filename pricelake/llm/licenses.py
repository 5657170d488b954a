"""License notices in texts: exact phrases, and passages that hold most of a known notice.

A notice is a set of words.  A block of text holds it if at least a given share of the
set is in the block (containment).  Blocks are runs of twice the notice's length that
start every notice length, so a notice that stands anywhere lies whole in one of them.

The words of all notices are ordered by how rare they are in all documents.  To reach
the share, a block must have one of a notice's rarest words (prefix filter), enough
words (length filter) and enough words of any notice, counted by a running sum, while
the words rarer than its rarest match are lost (positional filter).  Only such blocks
are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import map_texts, text_slices
from pricelake.llm.words import ALNUM, Words, find_words, text_buffer

#: Phrases that name a license where their words stand one after another.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening or usual words of common license notices, by license family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met"],
    "cc": ["Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0",
           "This work is licensed under a Creative Commons License"],
    "gpl": ["Licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the terms of the"
            " GNU General Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files, to deal in the Software without restriction"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
}

FOUND = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                            ("share", pa.float64()), ("phrase", pa.bool_())]))


def _hashes(text: str) -> np.ndarray:
    return find_words(*text_buffer(pa.array([text], pa.large_string())), ALNUM).hash


def _places(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Index of each of the ``words`` in the sorted array ``known``, or -1."""
    at = np.searchsorted(known, words)
    at[at == len(known)] = 0
    return np.where(known[at] == words, at, -1)


@dataclass
class Notice:
    """A notice's words, the rarest first, as places in the sorted words of all notices."""

    label: str
    words: np.ndarray
    length: int
    least: int

    def blocks(self, code: np.ndarray, running: np.ndarray, found: Words) -> Iterator[tuple[int, int, int, float]]:
        """Text, first and last word and share of each passage that holds the notice.

        ``code`` is each word's place among the notices' words or -1, ``running`` how
        many words before each have one.
        """
        at = np.flatnonzero(np.isin(code, self.words[:len(self.words) - self.least + 1]))
        text = np.searchsorted(found.first, at, "right") - 1
        begin = found.first[text] + (at - found.first[text]) // self.length * self.length
        begin, text = np.concatenate((begin, begin - self.length)), np.concatenate((text, text))
        inside = begin >= found.first[text]
        begin, some = np.unique(begin[inside], return_index=True)
        text = text[inside][some]
        end = np.minimum(begin + 2 * self.length, found.first[text + 1])
        enough = (end - begin >= self.least) & (running[end] - running[begin] >= self.least)
        open_: tuple | None = None
        for low, high, own in zip(begin[enough].tolist(), end[enough].tolist(), text[enough].tolist()):
            mine = np.flatnonzero(np.isin(code[low:high], self.words))
            share = len(np.unique(code[low:high][mine])) / len(self.words)
            if share * len(self.words) < self.least - 1e-9:
                continue
            first, last = low + int(mine[0]), low + int(mine[-1])
            if open_ and open_[0] == own and first <= open_[2]:
                open_ = (own, open_[1], last, max(open_[3], share))
                continue
            if open_:
                yield open_
            open_ = (own, first, last, share)
        if open_:
            yield open_


def _word_counts(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """Occurrences of each of the ``known`` words in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for part in text_slices(batch):
                places = _places(known, find_words(*text_buffer(part.column("text")), ALNUM).hash)
                total += np.bincount(places[places >= 0], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "n"])
    counts = np.zeros(len(known), np.int64)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return counts


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES,
                  least: float = 0.8) -> DataFrame:
    """``doc_id``, its number of words ``n_words`` and what was ``found``, one row for each row of ``docs``.

    ``found`` lists every place of a phrase (``phrase`` is true) and every passage that
    holds at least the share ``least`` of a notice's words: its ``label``, the
    first and last of those words counted from 0, and the share held.  Null and empty texts have no words.
    """
    texts = [(label, _hashes(text)) for label, own in notices.items() for text in own]
    known = np.unique(np.concatenate([h for _, h in texts] or [np.zeros(1, np.uint64)]))
    order = np.lexsort((known, _word_counts(docs, known)))
    rank = np.argsort(order)
    wanted = []
    for label, hashes in texts:
        words = np.unique(_places(known, hashes))
        wanted.append(Notice(label, words[np.argsort(rank[words])], len(hashes), int(np.ceil(least * len(words) - 1e-9))))
    exact = [(label, _hashes(phrase)) for phrase, label in phrases.items()]

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = find_words(*text_buffer(part.column("text")), ALNUM)
        result: list[list[tuple]] = [[] for _ in range(part.num_rows)]
        owner = found.owner()
        for label, words in exact:
            at = np.flatnonzero(found.hash[:len(found.hash) - len(words) + 1] == words[0])
            for step in range(1, len(words)):
                at = at[found.hash[at + step] == words[step]]
            at = at[owner[at] == owner[at + len(words) - 1]]
            for text, place in zip(owner[at].tolist(), (at - found.first[owner[at]]).tolist()):
                result[text].append((label, place, place + len(words) - 1, 1.0, True))
        code = _places(known, found.hash)
        running = np.concatenate(([0], np.cumsum(code >= 0)))
        for notice in wanted:
            for text, first, last, share in notice.blocks(code, running, found):
                low = int(found.first[text])
                result[text].append((notice.label, first - low, last - low, share, False))
        lists = [[dict(zip(("label", "first", "last", "share", "phrase"), f)) for f in own] for own in result]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.counts), pa.array(lists, FOUND)],
                                          ["doc_id", "n_words", "found"])
    return map_texts(docs.select("doc_id", "text"), work,
                     f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
                     "found array<struct<label:string,first:bigint,last:bigint,share:double,phrase:boolean>>")
