"""Near-duplicate embeddings by comparing all vectors of a label, slice by slice.

The vectors of a label are dealt into slices and every two slices meet in one task,
which compares them by matrix products in single precision.  Pairs too close to the
threshold for that are decided by cosine in double precision, so nothing is lost and
nothing below the threshold links.  A vector travels once for each slice of its label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import components, in_slices, local_roots, stored, whole_groups

#: Vectors that one task compares with as many others.
SLICE = 16384
#: Pairs whose cosines are held at once.
_PAIRS = 1 << 22


def _unit_links(ids: np.ndarray, vectors: np.ndarray, left: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of links of each vector and the first vector that it reaches by them.

    The first ``left`` vectors meet the others; if there are no others, they meet each other.
    """
    size = len(vectors)
    vectors = vectors / np.abs(vectors).max(axis=1)[:, None]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    short = vectors.astype(np.float32)
    # Bound of the rounding error of a product in single precision.
    margin = (vectors.shape[1] + 8) * 2.0 ** -23
    count, root = np.zeros(size, np.int64), np.arange(size)
    step = max(1, _PAIRS // size)
    for top in range(0, left, step):
        end = min(left, top + step)
        first = left if left < size else top
        cosine = short[top:end] @ short[first:].T
        near = cosine >= threshold - margin
        if left == size:
            near &= np.arange(top, end)[:, None] < np.arange(first, size)
            near &= ids[top:end, None] != ids[first:]
        if not near.any():
            continue
        a, b = np.nonzero(near & (cosine <= threshold + margin))
        for some in range(0, len(a), 1 << 16):
            x, y = a[some:some + (1 << 16)], b[some:some + (1 << 16)]
            near[x, y] = np.einsum("ij,ij->i", vectors[top + x], vectors[first + y]) >= threshold
        count[top:end] += near.sum(axis=1)
        count[first:] += near.sum(axis=0)
        a, b = np.nonzero(near & (root[top:end, None] != root[first:]))
        root = local_roots(size, root[top + a], root[first + b])[root]
    return count, root


def _compare(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links within whole units: each vector's number of them and a vector that it is linked to."""
    unit, ids, part = (rows[c].to_numpy() for c in ("unit", "vec_id", "part"))
    edges = np.append(np.flatnonzero(np.append(True, unit[1:] != unit[:-1])), len(unit))
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for low, high in zip(edges[:-1], edges[1:]):
        crossed = rows["crossed"][int(low)].as_py()
        left = int(np.searchsorted(part[low:high], part[low], "right"))
        if crossed and left == high - low:
            continue
        flat = rows["embedding"].slice(low, high - low).combine_chunks().flatten().to_numpy()
        count, root = _unit_links(ids[low:high], flat.reshape(high - low, -1).astype(np.float64), left, threshold)
        linked = np.flatnonzero(count)
        out.append((ids[low + linked], count[linked], ids[low + root[linked]]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["vec_id", "links", "root"])


def near_duplicates(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between vectors of one label with a cosine of ``threshold`` or more.

    One row for each row of ``embeddings`` (``vec_id``, ``embedding``, ``label``):
    ``n_links``, ``component_id`` (smallest id reachable by links) and ``kept``.
    Vectors that are null, empty or zero or hold null or non-finite values, and
    vectors without a label, link with nothing.  Only vectors of equal size link.
    """
    kind = "array<float>" if embeddings.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    vectors = embeddings.where("vec_id is not null and label is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"),
        F.xxhash64(F.col("label").cast("string"), F.size("embedding")).alias("space")).where(
            ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
            & F.exists("embedding", lambda x: x != 0))
    units = in_slices(vectors, "space", "vec_id", SLICE).drop("space")
    found = stored(units.repartition("unit").sortWithinPartitions("unit", "part", "vec_id").mapInArrow(
        lambda batches: whole_groups(batches, "unit", lambda rows: _compare(rows, threshold)),
        "vec_id long, links long, root long"), "links")
    linked = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).join(
        linked.withColumnRenamed("id", "vec_id"), "vec_id")
    return embeddings.select("vec_id").join(links, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component", F.col("vec_id").cast("long")).alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "vec_id")).alias("kept"))
