"""Near-duplicate lines by an exact set-similarity join.

A line is its set of words, ordered from rare to common.  Two lines that reach the
threshold share a word among their first few; such pairs pass a length, a position
and a bitmap filter before whole sets are compared.  A line goes if an earlier one
(by document id, then line number) has the same words or reaches the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import components, in_slices, light, local_roots, map_texts, stored, text_slices, whole_groups
from pricelake.llm.jaccard_join import similar
from pricelake.llm.words import ALNUM, find_words, mix, text_buffer

#: Words are ranked by how often their bucket of this many bits occurs.
RANK_BITS = 16
_LOW = np.uint64((1 << (64 - RANK_BITS)) - 1)
#: Lines with one rare word, or in one cluster, that a task compares with as many others.
SLICE = 4096
#: Low bits of a sort key that hold a line's size; the others tell which lines meet.
SIZE_BITS = 31


def word_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each bucket of words, the rarest first, counted over all texts.

    Each task sends one count for each bucket.  Any order gives the same
    matches; this one keeps the lists of lines with a common word short.
    """
    def count(batches):
        total = np.zeros(1 << RANK_BITS, np.int64)
        for part in (part for batch in batches for part in text_slices(batch)):
            found = find_words(*text_buffer(part.column("text")), ALNUM)
            total += np.bincount((found.hash >> np.uint64(64 - RANK_BITS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << RANK_BITS, np.int64)
    total[counts["bucket"]] = counts["n"]
    ranks = np.empty(len(total), np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(len(total), dtype=np.uint64)
    return ranks


def _by_line(line: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Order of words by line, then by word; line numbers below 65,536 are sorted much faster."""
    order = np.argsort(word)
    line = line[order]
    return order[np.argsort(line.astype(np.uint16) if line.max(initial=0) < 1 << 16 else line, kind="stable")]


def _lists(values: np.ndarray, first: np.ndarray, size: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """Runs of ``size`` values from ``first`` on as Arrow lists; null where ``missing``."""
    if missing is not None:
        size = np.where(missing, 0, size)
    ends = np.cumsum(size)
    at = np.arange(size.sum()) + np.repeat(first - ends + size, size)
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values[at]),
                                    mask=None if missing is None else pa.array(missing))


class _Lines:
    """Word sets of the lines of some texts, each from rare to common."""

    def __init__(self, texts: pa.Array, ranks: np.ndarray):
        self.buffer, self.offsets = text_buffer(texts)
        found = find_words(self.buffer, self.offsets, ALNUM)
        breaks = np.flatnonzero(self.buffer == 10)
        owner = found.owner()
        number = np.searchsorted(breaks, found.start)
        line = number + owner  # rises at each line break and each new text
        word = ranks[(found.hash >> np.uint64(64 - RANK_BITS)).astype(np.int64)] << np.uint64(64 - RANK_BITS) | found.hash & _LOW
        order = _by_line(line, word)
        word, line = word[order], line[order]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (line[1:] != line[:-1])
        self.word, line, order = word[new], line[new], order[new]
        edge = np.flatnonzero(np.append(True, line[1:] != line[:-1])) if len(line) else np.zeros(0, np.int64)
        self.first = np.append(edge, len(line))
        self.size = np.diff(self.first)
        self.text = owner[order[edge]]
        self.number = number[order[edge]] - np.searchsorted(breaks, self.offsets[self.text])
        mixed = mix(self.word)
        self.digest = np.add.reduceat(mixed, edge).view(np.int64) if len(edge) else np.zeros(0, np.int64)
        bit, upper = np.uint64(1) << (mixed >> np.uint64(58)), (mixed & np.uint64(1)).astype(bool)
        self.bits = [np.bitwise_xor.reduceat(np.where(upper == half, bit, 0), edge).view(np.int64) if len(edge)
                     else np.zeros(0, np.int64) for half in (False, True)]


def _different(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fewest words that two lines can differ in: the bits of their parities that differ."""
    return sum(np.bitwise_count((rows[c].to_numpy()[a] ^ rows[c].to_numpy()[b]).view(np.uint64)).astype(np.int64)
               for c in ("low", "high"))


def _pairs(rows: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of lines in one unit that pass all filters; rows are sorted by unit and size.

    A line too short for one partner is too short for all later ones.
    """
    unit, size, part, digest = (rows[c].to_numpy() for c in ("unit", "size", "part", "digest"))
    crossed = rows["crossed"].to_numpy()
    rest = size - rows["place"].to_numpy()
    pairs, a = [np.zeros((2, 0), np.int64)], np.arange(len(unit))
    for apart in range(1, len(unit)):
        a = a[a < len(unit) - apart]
        a = a[(unit[a] == unit[a + apart]) & (size[a] >= threshold * size[a + apart] - 1e-9)]
        if not len(a):
            break
        b = a + apart
        least = np.ceil(threshold / (1 + threshold) * (size[a] + size[b]) - 1e-9)
        good = (np.minimum(rest[a], rest[b]) >= least) & (digest[a] != digest[b]) & (~crossed[a] | (part[a] != part[b]))
        x, y, least = a[good], b[good], least[good]
        good = _different(rows, x, y) <= size[x] + size[y] - 2 * least
        pairs.append(np.stack((x[good], y[good])))
    a, b = np.concatenate(pairs, axis=1)
    return a, b

def _describe(docs: DataFrame, ranks: np.ndarray, threshold: float) -> DataFrame:
    """A row for each line with words.

    Only the first of equal lines in a slice of texts carries its rarest ``words``, and
    only if one word more would leave it near enough: shorter lines match equal ones alone.
    """
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        lines = _Lines(part.column("text"), ranks)
        size = lines.size
        prefix = size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1
        fresh = np.zeros(len(size), bool)
        fresh[np.unique(lines.digest, return_index=True)[1]] = True
        fresh &= size >= threshold * (size + 1) - 1e-9
        lists = _lists(lines.word.view(np.int64), lines.first[:-1], prefix, ~fresh)
        return pa.RecordBatch.from_arrays([
            part.column("doc_id").take(pa.array(lines.text)), pa.array(lines.number.astype(np.int32)),
            pa.array(lines.digest), pa.array(size.astype(np.int32)), *(pa.array(bits) for bits in lines.bits),
            lists], ["doc_id", "line", "digest", "size", "low", "high", "words"])

    return map_texts(docs, work, "doc_id long, line int, digest long, size int, low long, high long, words array<bigint>")


def _filtered(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links that tie all lines of a unit whose pairs pass the filters."""
    digest, key, side = (rows[c].to_numpy() for c in ("digest", "key", "side"))
    a, b = _pairs(rows.select(["digest", "low", "high", "place"]).append_column("unit", pa.array(key >> SIZE_BITS)).append_column(
        "size", pa.array(key & (1 << SIZE_BITS) - 1)).append_column("part", pa.array(side)).append_column(
        "crossed", pa.array(side != 0)), threshold)
    root = local_roots(len(digest), a, b)
    tied = np.flatnonzero(root != np.arange(len(digest)))
    return pa.RecordBatch.from_arrays([pa.array(digest[tied]), pa.array(digest[root[tied]])], ["a", "b"])


def _verified(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Lines of a unit that an earlier one matches on their whole word sets."""
    size, digest, doc, line = (rows[c].to_numpy() for c in ("size", "digest", "doc_id", "line"))
    a, b = _pairs(rows.append_column("place", pa.array(np.zeros(len(size), np.int32))), threshold)
    words = rows["words"].combine_chunks()
    own = similar(a, b, words.flatten().to_numpy(), np.repeat(np.arange(len(size)), size), len(size), threshold)
    a, b = a[own], b[own]
    later = np.where((doc[a] > doc[b]) | ((doc[a] == doc[b]) & (line[a] > line[b])), a, b)
    return pa.RecordBatch.from_arrays([pa.array(digest[np.unique(later)])], ["digest"])


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Line numbers (from 0) to remove from each document: ``doc_id`` and ``lines``.

    Lines of any length are compared; those without a word stay.  Null texts and rows
    without an id have no lines here.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    ranks = word_ranks(docs)
    lines = stored(_describe(docs, ranks, threshold), "lines")
    listed = lines.where("words is not null").select("digest", "size", "low", "high", F.posexplode("words").alias("place", "word"))
    # A sixteenth of the lines tells which words are so common that their lists need slices.
    common = listed.where(F.pmod("digest", F.lit(16)) == 0).groupBy("word").count().where(
        F.col("count") * 16 > SLICE).select("word", F.ceil(F.col("count") * 16 / SLICE).cast("int").alias("slices"))
    dealt = listed.join(light(stored(common, "common"), 16), "word", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("digest"), F.col("slices")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    # One number to sort by: Spark sorts these without comparing rows.  Units that share theirs by chance are compared too.
    unit = F.xxhash64("word", F.least("part", "other"), F.greatest("part", "other"))
    key = unit.bitwiseAND(F.lit(-1 << SIZE_BITS)).bitwiseOR(F.col("size").cast("long"))
    units = dealt.select(key.alias("key"), F.signum(F.col("part") - F.col("other")).cast("int").alias("side"),
                         "digest", "low", "high", "place")
    likely = units.repartition(F.shiftright("key", SIZE_BITS)).sortWithinPartitions("key").mapInArrow(
        lambda batches: whole_groups(batches, "key", lambda rows: _filtered(rows, threshold), low_bits=SIZE_BITS), "a long, b long")
    clusters = components(likely).withColumnRenamed("id", "digest").withColumnRenamed("component", "cluster")
    first = lines.groupBy("digest").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"))
    clusters = stored(clusters.join(first, "digest").select("cluster", "digest", "first.*"), "clusters")
    wanted = clusters.groupBy("doc_id").agg(F.collect_list(F.struct("line", "cluster")).alias("wanted"))

    def words_of(part: pa.RecordBatch) -> pa.RecordBatch:
        found = _Lines(part.column("text"), ranks)
        wanted = part.column("wanted")
        text, own = np.repeat(np.arange(len(wanted)), pc.list_value_length(wanted).to_numpy()), wanted.flatten()
        place, key = found.text << 32 | found.number, text << 32 | own.field("line").to_numpy()
        line = np.searchsorted(place, key)
        held = np.append(place, -1)[line] == key
        text, line, cluster = text[held], line[held], own.field("cluster").to_numpy()[held]
        return pa.RecordBatch.from_arrays([
            pa.array(cluster), part.column("doc_id").take(pa.array(text)), pa.array(found.number[line].astype(np.int32)),
            pa.array(found.digest[line]), pa.array(found.size[line].astype(np.int32)), *(pa.array(bits[line]) for bits in found.bits),
            _lists(found.word.view(np.int64), found.first[line], found.size[line])],
            ["cluster", "doc_id", "line", "digest", "size", "low", "high", "words"])

    sets = stored(map_texts(docs.join(light(stored(wanted, "wanted"), 64), "doc_id"), words_of,
                            "cluster long, doc_id long, line int, digest long, size int, low long, high long, words array<bigint>"), "sets")
    near = in_slices(sets, "cluster", "digest", SLICE).repartition("unit").sortWithinPartitions("unit", "size").mapInArrow(
        lambda batches: whole_groups(batches, "unit", lambda rows: _verified(rows, threshold)), "digest long").distinct()
    # Stored, so that the join can split the rows of a common line.
    judged = stored(first.join(near.withColumn("near", F.lit(True)), "digest", "left").where("n > 1 or near"), "judged")
    gone = lines.select("doc_id", "line", "digest").join(judged, "digest").where(
        F.coalesce("near", F.lit(False)) | (F.struct("doc_id", "line") > F.col("first")))
    return gone.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def without_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with later near-copies of lines taken out of ``text``, and the numbers of those ``removed_lines``.

    Every row stays, with all its columns; a text may become empty.
    """
    gone = stored(repeated_lines(docs, threshold), "repeated_lines")
    size = gone.agg(F.avg(F.size("lines"))).first()[0] or 0
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("lines").alias("removed_lines"))
    names = [c for c in docs.columns if c != "removed_lines"]
    joined = docs.select(*names).join(light(gone, int(4 * size) + 40), F.col("doc_id").cast("long") == F.col("_id"), "left")
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.array_contains("removed_lines", i))
    return joined.withColumn("text", F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(
        F.array_join(kept, "\n"))).select(*names, F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
