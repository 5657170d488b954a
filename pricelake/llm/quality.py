"""Quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Every word bucket and every level of a statistic or number has a weight and a short vector; a
text's score adds the weights and the products of all pairs of vectors.  The sum
over pairs takes linear time as half of (square of the sum - sum of squares).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import labelled_sample, map_texts
from pricelake.llm.words import ALNUM, Words, find_words, text_buffer

BITS = 18
LEVELS = 16
RANK = 8

_KINDS = np.zeros((7, 256), np.uint8)
_KINDS[0, 48:58] = 1                                   # digits
_KINDS[1, 65:91] = 1                                   # capitals
_KINDS[2, 10] = 1                                      # line breaks
_KINDS[3, list(b".,;:!?'\"()-")] = 1                   # usual punctuation
_KINDS[4, list(b"#$%&*+/<=>@[\\]^_`{|}~")] = 1         # signs
_KINDS[5, 128:] = 1                                    # beyond ASCII
_KINDS[6, [9, 32]] = 1                                 # blanks
STATISTICS = len(_KINDS) + 6


def statistics(buffer: np.ndarray, offsets: np.ndarray, found: Words) -> np.ndarray:
    """Level (0 to LEVELS - 1) of each structure statistic of each text."""
    size = np.diff(offsets)
    words = found.counts
    texts = len(size)

    def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[first])

    shares = [per_text(kind[buffer], offsets) / np.maximum(size, 1) for kind in _KINDS]
    owner = found.owner()
    keys = np.unique(found.hash ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    distinct = np.bincount(owner[keys], minlength=texts)
    repeated = np.zeros(len(found.hash), np.int64)
    repeated[1:] = (found.hash[1:] == found.hash[:-1]) & (owner[1:] == owner[:-1])
    lengths = found.end - found.start
    lines = 1 + per_text(buffer == 10, offsets)
    shares += [distinct / np.maximum(words, 1), per_text(repeated, found.first) / np.maximum(words, 1)]
    levels = [np.sqrt(np.clip(s, 0, 1)) * LEVELS for s in shares]
    levels += [np.log2(1 + size) * LEVELS / 24, per_text(lengths, found.first) / np.maximum(words, 1),
               np.log2(1 + words / lines) * 2, np.log2(lines) * 1.5]
    return np.clip(np.stack(levels, axis=1), 0, LEVELS - 1).astype(np.int64)


def number_levels(part: pa.RecordBatch, names: tuple[str, ...]) -> np.ndarray:
    """Level of each metadata number by its size, whatever its sign; 0 for null and what is no number."""
    columns = [part.column(n).cast(pa.float64()).to_numpy(zero_copy_only=False) for n in names]
    sizes = np.log2(1 + np.abs(np.array(columns, float).reshape(len(names), part.num_rows).T)) * LEVELS / 24
    return np.where(np.isnan(sizes), 0, 1 + np.clip(sizes, 0, LEVELS - 2)).astype(np.int64)


def features(texts: pa.Array, live: np.ndarray | None = None,
             numbers: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of everything known of each text, by row.

    The first ``1 << BITS`` features are word buckets, each counted once a text and
    scaled so that long texts weigh as much as short ones; ``live`` then leaves out
    buckets without a weight, which count for the scale.  The others are levels of the
    statistics, then of the metadata ``numbers``.
    """
    buffer, offsets = text_buffer(texts)
    found = find_words(buffer, offsets, ALNUM)
    bucket = (found.hash >> np.uint64(64 - BITS)).astype(np.int64)
    owner = found.owner()
    cells = np.unique(owner << BITS | bucket)
    row = cells >> BITS
    value = 1 / np.sqrt(np.bincount(row, minlength=len(texts)))[row] if len(row) else np.zeros(0)
    if live is not None:
        used = live[cells & ((1 << BITS) - 1)]
        cells, row, value = cells[used], row[used], value[used]
    levels = statistics(buffer, offsets, found)
    if numbers is not None:
        levels = np.concatenate((levels, numbers), axis=1)
    columns = (1 << BITS) + np.arange(levels.shape[1]) * LEVELS + levels
    rows = np.concatenate((row, np.repeat(np.arange(len(texts)), levels.shape[1])))
    order = np.argsort(rows, kind="stable")
    return (rows[order], np.concatenate((cells & ((1 << BITS) - 1), columns.ravel()))[order],
            np.concatenate((value, np.full(columns.size, 1 / np.sqrt(levels.shape[1]))))[order])


@dataclass
class FactorisationMachine:
    """Bias, weights and pair vectors; features without a weight keep zeros.  ``metadata`` names number columns."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    metadata: tuple[str, ...] = ()

    def margins(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """Log-odds of label 1 for ``rows`` rows of features sorted by row; each row has some."""
        first = np.searchsorted(row, np.arange(rows))
        scaled = self.vectors[feature] * value[:, None]
        sums = np.add.reduceat(scaled, first, axis=0)
        squares = np.add.reduceat((scaled ** 2).sum(axis=1), first)
        return self.bias + np.add.reduceat(self.weights[feature] * value, first) + (
            (sums ** 2).sum(axis=1) - squares) / 2


def fit(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, weight: np.ndarray, metadata: tuple[str, ...] = (), epochs: int = 12,
        rate: float = 0.1, penalty: float = 1e-5, least_docs: int = 5, batch: int = 64) -> FactorisationMachine:
    """Learn by AdaGrad from each text's features and values; rare word buckets keep weight 0."""
    size = (1 << BITS) + (STATISTICS + len(metadata)) * LEVELS
    spread = np.bincount(np.concatenate([f for f, _ in samples]), minlength=size)
    known = (spread >= least_docs) | (np.arange(size) >= 1 << BITS)
    samples = [(f[known[f]], v[known[f]]) for f, v in samples]
    random = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(size), np.where(known[:, None], random.normal(0, 0.05, (size, RANK)), 0), metadata)
    seen_w, seen_v = np.full(size, 1e-6), np.full((size, RANK), 1e-6)
    weight = weight / weight.mean()
    for _ in range(epochs):
        order = random.permutation(len(samples))
        for low in range(0, len(order), batch):
            own = order[low:low + batch]
            row = np.repeat(np.arange(len(own)), [len(samples[i][0]) for i in own])
            feature = np.concatenate([samples[i][0] for i in own])
            value = np.concatenate([samples[i][1] for i in own])
            slope = (1 / (1 + np.exp(-model.margins(row, feature, value, len(own)))) - labels[own]) * weight[own]
            used, place = np.unique(feature, return_inverse=True)
            scaled = model.vectors[feature] * value[:, None]
            sums = np.add.reduceat(scaled, np.searchsorted(row, np.arange(len(own))), axis=0)
            step = (slope[row] * value)[:, None] * (sums[row] - scaled)
            down_w = np.bincount(place, slope[row] * value) / len(own) + penalty * model.weights[used]
            down_v = np.stack([np.bincount(place, step[:, f]) for f in range(RANK)], axis=1) / len(own)
            down_v += penalty * model.vectors[used]
            seen_w[used] += down_w ** 2
            seen_v[used] += down_v ** 2
            model.weights[used] -= rate * down_w / np.sqrt(seen_w[used])
            model.vectors[used] -= 0.3 * rate * down_v / np.sqrt(seen_v[used])
            model.bias -= 0.02 * slope.mean()
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3000,
          metadata: tuple[str, ...] = ()) -> FactorisationMachine:
    """Learn from at most ``per_class`` documents of either label (see ``labelled_sample``).

    ``metadata`` names columns of numbers in ``docs`` that count beside the text; a
    document scored later needs them too.

    Without texts of both labels, every text scores 0.5.
    """
    sample, stands_for = labelled_sample(docs, labels, label, per_class, columns=metadata)
    if set(stands_for) != {0, 1}:
        size = (1 << BITS) + STATISTICS * LEVELS
        return FactorisationMachine(0.0, np.zeros(size), np.zeros((size, RANK)))

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        row, feature, value = features(part.column("text"), None, number_levels(part, metadata))
        first = np.searchsorted(row, np.arange(part.num_rows + 1))
        spans = list(zip(first[:-1], first[1:]))
        return pa.RecordBatch.from_arrays([
            part.column("label"), pa.array([feature[a:b].astype(np.int32).tobytes() for a, b in spans], pa.binary()),
            pa.array([value[a:b].astype(np.float32).tobytes() for a, b in spans], pa.binary())],
            ["label", "features", "values"])

    rows = map_texts(sample, encode, "label int, features binary, values binary").orderBy(
        F.xxhash64("features"), "label").collect()
    truth = np.array([r["label"] for r in rows], float)
    return fit([(np.frombuffer(r["features"], np.int32), np.frombuffer(r["values"], np.float32)) for r in rows],
               truth, np.where(truth == 1, stands_for[1], stands_for[0]), metadata)


def score(docs: DataFrame, model: FactorisationMachine, text: str = "text") -> DataFrame:
    """Quality of every whole text: ``doc_id`` and ``score``, the chance of label 1.

    Null and empty texts are scored by their statistics alone.  Rows are scored one by one.
    """
    rows = docs.select("doc_id", F.col(text).alias("text"), *model.metadata)
    live = (model.weights != 0)[:1 << BITS]

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        margins = model.margins(*features(part.column("text"), live, number_levels(part, model.metadata)), part.num_rows)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-margins)))],
                                          ["doc_id", "score"])

    return map_texts(rows, work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
