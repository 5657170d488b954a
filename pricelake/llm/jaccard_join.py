"""Similarity join of documents on five-word shingles with Bayesian candidate pruning.

Documents that share a band of MinHash values are candidates.  Their values are
compared a few at a time; after each step a pair is dropped if the posterior
probability that its Jaccard similarity reaches the threshold is negligible.
Surviving pairs are verified on their whole shingle sets.  Documents with the same
words are compared once, and links are counted where they are found, so no table
of pairs is made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import components, in_slices, light, local_roots, map_texts, stored, whole_groups
from pricelake.llm.words import ALNUM, Words, find_words, mix, runs_hash, text_buffer

SHINGLE = 5
BANDS, ROWS = 16, 4
STEP = 16
#: A bucket of more documents ties them to its smallest without comparing all of them twice.
SMALL_BUCKET = 64
#: Members of a cluster that one task compares with as many others.
SLICE = 512

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of five words; a shorter text is one run, if it has words."""
    owner, size = found.owner(), len(found.start)
    start = np.flatnonzero(owner[:max(size - SHINGLE + 1, 0)] == owner[SHINGLE - 1:])
    short = found.first[:-1][(found.counts > 0) & (found.counts < SHINGLE)]
    start = np.sort(np.concatenate((start, short)))
    end = np.minimum(start + SHINGLE, found.first[owner[start] + 1])
    return runs_hash(found.hash, start, end), owner[start]


def signatures(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """MinHash values of each text; texts without shingles get the largest values."""
    result = np.full((texts, len(_FACTORS)), 0xFFFFFFFF, np.uint32)
    full, first = np.unique(owner, return_index=True)
    if len(full):
        for k, factor in enumerate(_FACTORS):
            result[full, k] = np.minimum.reduceat((values * factor) >> np.uint64(32), first)
    return result


def least_matches(threshold: float, doubt: float = 1e-4) -> list[int]:
    """Matching values that a pair needs after each step to stay.

    With a uniform prior, the chance that the similarity reaches the threshold
    after m of n matches is that of at most m successes in n + 1 draws.
    """
    def posterior(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * threshold ** i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))
    return [next(m for m in range(n + 1) if posterior(m, n) >= doubt)
            for n in range(STEP, len(_FACTORS) + 1, STEP)]


def likely_pairs(group: np.ndarray, values: np.ndarray, need: list[int],
                 allowed: Callable | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs in one group (rows are sorted by it) that survive the comparison of their values."""
    pairs = [np.zeros((2, 0), np.int64)]
    for apart in range(1, len(group)):
        a = np.flatnonzero(group[:-apart] == group[apart:])
        if not len(a):
            break
        b = a + apart
        if allowed is not None:
            own = allowed(a, b)
            a, b = a[own], b[own]
        matches = np.zeros(len(a), np.int64)
        for step, least in enumerate(need):
            part = slice(step * STEP, (step + 1) * STEP)
            matches = matches + (values[a, part] == values[b, part]).sum(axis=1)
            own = matches >= least
            a, b, matches = a[own], b[own], matches[own]
        pairs.append(np.stack((a, b)))
    a, b = np.concatenate(pairs, axis=1)
    return a, b


def similar(a: np.ndarray, b: np.ndarray, values: np.ndarray, owner: np.ndarray, texts: int,
            threshold: float) -> np.ndarray:
    """Whether each pair of texts reaches the threshold on its whole shingle sets."""
    _, code = np.unique(values, return_inverse=True)
    known = int(code.max(initial=0)) + 1
    cells = np.unique(owner * known + code)
    code, first = cells % known, np.searchsorted(cells, np.arange(texts + 1) * known)
    size = np.diff(first)
    shared, mark = np.zeros(len(a), np.int64), np.zeros(known, bool)
    order = np.argsort(a, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(a[order])) + 1) if len(a) else ():
        mine = code[first[a[own[0]]]:first[a[own[0]] + 1]]
        mark[mine] = True
        sizes = size[b[own]]
        before = np.cumsum(sizes) - sizes
        at = np.repeat(first[b[own]] - before, sizes) + np.arange(sizes.sum())
        shared[own] = np.add.reduceat(mark[code[at]], before, dtype=np.int64)
        mark[mine] = False
    return shared >= threshold * (size[a] + size[b] - shared) - 1e-9


def _features(docs: DataFrame) -> DataFrame:
    """For each row: ``doc_id``, a key of its words (null if it has none) and its MinHash values."""
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = find_words(*text_buffer(part.column("text")), ALNUM)
        values = signatures(*shingles(found), part.num_rows)
        key = runs_hash(found.hash, found.first[:-1], found.first[1:]).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(key, pa.int64(), mask=found.counts == 0),
             pa.array(found.counts, pa.int64()), pa.array([v.tobytes() for v in values], pa.binary())],
            ["doc_id", "key", "n_words", "signature"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null"), work,
                     "doc_id long, key long, n_words long, signature binary")


def _candidates(texts: DataFrame, need: list[int]) -> DataFrame:
    """Links ``a``-``b`` that connect all texts whose pairs survive the pruning."""
    bands = texts.select(F.col("doc_id").alias("member"), F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("signature", 1 + 4 * ROWS * k, 4 * ROWS)) for k in range(BANDS)])).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n"), F.min("member").alias("leader")).where("n > 1")
    members = stored(bands.join(shared, "bucket"), "buckets")
    small = members.where(F.col("n") <= SMALL_BUCKET).join(texts.select(F.col("doc_id").alias("member"), "signature"), "member")
    grouped = small.groupBy("bucket").agg(F.collect_list("member").alias("members"), F.collect_list("signature").alias("values"))

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                part = batch.slice(low, 2000)
                ids = part.column("members").flatten().to_numpy()
                group = np.repeat(np.arange(part.num_rows), part.column("members").value_lengths().to_numpy())
                raw, _ = text_buffer(part.column("values").flatten())
                a, b = likely_pairs(group, raw.view(np.uint32).reshape(len(ids), -1), need)
                root = local_roots(len(ids), a, b)
                tied = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], ["a", "b"])

    return grouped.mapInArrow(prune, "a long, b long").union(
        members.where(F.col("n") > SMALL_BUCKET).where("member != leader").select("member", "leader"))


def _compare(units: DataFrame, threshold: float, need: list[int]) -> DataFrame:
    """Verified links of each unit of texts: ``doc_id``, linked documents and a linked ``root``.

    A unit holds one or two slices of a cluster; texts of two slices are compared
    across.  Spark deals and sorts the units; a task handles a few whole ones at once.
    """
    def compare(rows: pa.Table) -> pa.RecordBatch:
        if ((np.diff(rows["unit"].to_numpy()) == 0) & (np.diff(rows["doc_id"].to_numpy()) == 0)).any():
            # Repeated rows are one text here; ``copies`` counts them.
            own = [c for c in rows.column_names if c != "copies"]
            rows = rows.group_by(own, use_threads=False).aggregate([("copies", "max")]).rename_columns(
                [*own, "copies"]).combine_chunks()
        ids, copies, part = (rows[c].to_numpy() for c in ("doc_id", "copies", "part"))
        group = np.unique(rows["unit"].to_numpy(), return_inverse=True)[1]
        crossed = rows["crossed"].to_numpy()
        raw, _ = text_buffer(rows["signature"].combine_chunks())
        a, b = likely_pairs(group, raw.view(np.uint32).reshape(len(ids), -1), need,
                            lambda a, b: ~crossed[a] | (part[a] != part[b]))
        texts = rows["text"].combine_chunks()
        used, place = np.unique(np.concatenate((a, b)), return_inverse=True)
        values, owner = shingles(find_words(*text_buffer(texts.take(pa.array(used))), ALNUM))
        own = similar(place[:len(a)], place[len(a):], values, owner, len(used), threshold)
        a, b = a[own], b[own]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root, linked = local_roots(len(ids), a, b), np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked].astype(np.int64)),
                                           pa.array(ids[root[linked]])], ["doc_id", "links", "root"])

    return units.repartition("unit").sortWithinPartitions("unit", "doc_id").mapInArrow(
        lambda batches: whole_groups(batches, "unit", compare), "doc_id long, links long, root long")


def near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Class of each document among those linked by a similarity of ``threshold`` or more.

    One row for each ``doc_id``: ``n_links`` (other documents linked to it directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether it is that
    one).  Null and empty texts and texts without words link with nothing.  Rows
    without an id are left out; rows that repeat an id count as copies of one another.
    """
    need = least_matches(threshold)
    rows = stored(_features(docs), "signatures")
    classes = rows.where("key is not null").groupBy("key", "n_words").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.min("signature").alias("signature"))
    classes = stored(classes, "classes")
    # A document whose repeated rows differ may stand for several classes; its links then add up.
    clusters = components(_candidates(classes, need)).select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = stored(clusters, "clusters")
    members = in_slices(clusters.join(classes, "doc_id"), "cluster", "doc_id", SLICE).drop("cluster", "key", "n_words")
    units = docs.select(F.col("doc_id").cast("long"), "text").join(light(stored(members, "members"), 400), "doc_id")
    found = stored(_compare(units, threshold, need), "links")
    linked = components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    results = classes.join(links, "doc_id", "left").join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "key", "n_words", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "doc_id").alias("component_id"))
    return rows.select("doc_id", "key", "n_words").join(results, ["key", "n_words"], "left").select(
        "doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "doc_id")).alias("kept"))
