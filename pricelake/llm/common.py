"""Helpers that the corpus operators share: text tasks, stored tables, linked groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import new_run_dir

#: Bytes of text that a Python worker handles at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20
#: Bytes that Spark sends to a Python worker at once.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``size`` bytes."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for low, high in zip(cuts[:-1], cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              text: str = "text") -> DataFrame:
    """Apply ``work`` to slices of rows on the executors, where Spark has them.

    Spark sends up to 64 MB at once to each worker; where the session sets no limit of
    its own, this sets one of a few slices.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, str(4 * SLICE_BYTES))

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, text):
                yield work(part)
    return docs.mapInArrow(run, schema)


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def stored(frame: DataFrame, purpose: str, **options) -> DataFrame:
    """Write a table once into the shared folder, with these writer options, and read it from there.

    Later steps then start from finished files, also after an executor is lost.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, purpose)
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``size`` items reaches over the links a-b."""
    root = np.arange(size)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def components(edges: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches: columns ``id`` and ``component``.

    ``edges`` has two long columns ``a`` and ``b``.  Each round ties every id and
    its neighbours to the smallest among them, first upwards and then
    downwards, so that long chains halve; it ends when nothing changes.  Only one
    row of counts per round reaches the driver.
    """
    spark = edges.sparkSession

    def closer(pairs: DataFrame) -> DataFrame:
        # Read anew, so that the join can split the rows of a much linked id.
        low = stored(pairs.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        return pairs.join(low, "u").select("u", "v", F.least("u", "low").alias("low"))

    def pairs_of(frame: DataFrame) -> DataFrame:
        return frame.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    links = stored(pairs_of(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))), "links")
    before = state(links)
    while before[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = pairs_of(closer(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")))
        star = closer(large)
        small = star.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            star.select("u", F.col("low").alias("v")))
        links = stored(pairs_of(small), "links")
        after = state(links)
        if after == before:
            break
        before = after
    found = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return found.union(links.select("v", "v").distinct())


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    chars_per_class: int = 32 << 20, columns: tuple[str, ...] = ()) -> tuple[DataFrame, dict[int, float]]:
    """At most ``per_class`` texts of label 0 and of label 1, and how many rows each stands for.

    The sample is drawn by a hash of ``doc_id``, so it is the same on every run.  It ends
    early at the text with which a label reaches ``chars_per_class`` characters: texts of
    any length take part, and the sample's size is bounded whatever the table's.
    Rows without a label are left out.  ``columns`` come along with the texts.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    drawn = [labels.where(F.col("label") == k).orderBy(*order).limit(per_class) for k in (0, 1)]
    lengths = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars")).join(
        F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    before = F.sum("chars").over(Window.partitionBy("label").orderBy(*order)) - F.col("chars")
    chosen = lengths.withColumn("before", before).where(F.col("before") < chars_per_class).select("doc_id", "label").distinct()
    chosen = stored(chosen, "sample")
    taken = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    return (docs.select("doc_id", "text", *columns).join(F.broadcast(chosen), "doc_id"),
            {k: counts[k] / n for k, n in taken.items()})


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, work: Callable[[pa.Table], pa.RecordBatch],
                 size: int = 4 * SLICE_BYTES, low_bits: int = 0) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to rows sorted by ``key``, some whole groups at a time.

    Keys that differ in their ``low_bits`` alone belong to one group.
    """
    kept: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        kept.append(batch)
        held += batch.nbytes
        if held < size:
            continue
        rows = pa.Table.from_batches(kept).combine_chunks()
        keys = rows[key].to_numpy() >> low_bits
        whole = int(np.searchsorted(keys, keys[-1]))
        if whole:
            yield work(rows.slice(0, whole).combine_chunks())
        kept = rows.slice(whole).combine_chunks().to_batches()
        held = sum(b.nbytes for b in kept) if whole else 0
    if any(b.num_rows for b in kept):
        yield work(pa.Table.from_batches(kept).combine_chunks())


def light(frame: DataFrame, bytes_per_row: int, limit: int = 32 << 20) -> DataFrame:
    """``frame`` with a broadcast hint if it has at most ``limit`` bytes, else as it is.

    Joined texts then stay where they are; a larger table is joined by a shuffle.
    """
    return F.broadcast(frame) if frame.count() * bytes_per_row <= limit else frame


def key_bitmap(keys: DataFrame, key: str, bits: int) -> np.ndarray:
    """Bits of the keys in a column of longs, folded into a map of ``bits`` bits (a power of two).

    Tells in a fixed amount of memory which keys may be among them; see ``in_bitmap``.
    """
    bit = F.pmod(key, F.lit(bits)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toLocalIterator()
    found = np.zeros(max(bits // 8, 4096), np.uint8)
    for row in rows:
        at = (row["bucket"] - 1) * len(row["bits"])
        found[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return found[:bits // 8]


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the map: never false for one that is."""
    fold = keys & len(bitmap) * 8 - 1
    return bitmap[fold >> 3] >> (fold & 7).astype(np.uint8) & 1 > 0


def in_slices(rows: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Deal each group into slices of about ``size`` rows and send every slice to meet every other.

    Adds ``unit`` (a hash of group and two slices), ``part`` (the row's slice) and
    ``crossed`` (two different slices meet: compare across them only).
    """
    slices = rows.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("slices"))
    dealt = rows.join(slices, group).withColumn("part", F.pmod(F.xxhash64(member), F.col("slices")).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).withColumns({
        "unit": F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")),
        "crossed": F.col("part") != F.col("other")}).drop("slices", "other")
