"""Toxicity by multiple-instance learning: only documents are labelled, sentences are scored.

A sentence's chance of being toxic is a logistic function of its hashed words and
their first letters, which inflected words share.  A document is toxic if any of its
sentences is (noisy-or), so document labels alone teach which sentences offend.  A
sentence without any telling word takes no part, and the chance that a document offends
in a way no word tells counts once, so plain text of any length stays plain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import labelled_sample, map_texts, stored
from pricelake.llm.words import ALNUM, Words, find_words, mix, text_buffer

BITS = 18
#: Besides the whole word, its first so many bytes are features.
PREFIXES = (4, 5, 6)
#: A word tells something if it adds at least this to a sentence's log-odds.
LEAST_WEIGHT = 1.0
#: A sentence of a lower chance counts as plain, or a long text's many faint ones would add up.
LEAST_CHANCE = 0.1
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def sentence_starts(buffer: np.ndarray, found: Words) -> np.ndarray:
    """Index of the first word of each sentence.

    A sentence ends at the text's end, at a line break, or at ``.``, ``!`` or ``?``
    before white space.
    """
    if not len(found.start):
        return np.zeros(0, np.int64)
    breaks = buffer == 10
    breaks[:-1] |= _ENDS[buffer[:-1]] & (buffer[1:] <= 32)
    passed = np.concatenate(([0], np.cumsum(breaks)))
    new = np.ones(len(found.start), bool)
    new[1:] = passed[found.start[1:]] > passed[found.end[:-1]]
    new[found.first[:-1][found.counts > 0]] = True
    return np.flatnonzero(new)


@dataclass
class ToxicityModel:
    """Weight of each word bucket, bias of a sentence with telling words, and log-odds of a text without any."""

    weights: np.ndarray
    bias: float
    base: float


def _features(texts: pa.Array) -> tuple[np.ndarray, Words, np.ndarray, np.ndarray]:
    """Bytes, words, feature buckets (a row for each word) and sentence starts."""
    buffer, offsets = text_buffer(texts)
    found = find_words(buffer, offsets, ALNUM)
    columns, value = [found.hash], np.zeros(len(found.hash), np.uint64)
    for k in range(max(PREFIXES)):
        at = found.start + k
        inside = at < found.end
        value = value * np.uint64(257) + np.where(inside, ALNUM[buffer[np.where(inside, at, 0)]], 0).astype(np.uint64)
        if k + 1 in PREFIXES:
            columns.append(mix(value + np.uint64(k + 1 << 56)))
    buckets = np.stack([(c >> np.uint64(64 - BITS)).astype(np.int32) for c in columns], axis=1)
    return buffer, found, buckets, sentence_starts(buffer, found)


def telling(with_it: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each feature's counts in clean and toxic texts; 0 where clean ones have more."""
    seen = with_it.sum(axis=0)
    ratio = np.zeros(len(seen))
    for count, size in zip(with_it, total):
        for observed, share in ((count, seen / total.sum()), (size - count, 1 - seen / total.sum())):
            ratio += 2 * observed * np.log(np.maximum(observed, 1e-9) / np.maximum(share * size, 1e-9))
    return np.where(with_it[1] / total[1] > with_it[0] / total[0], ratio, 0)


def fit(rows: np.ndarray, columns: np.ndarray, owner: np.ndarray, labels: np.ndarray, weight: np.ndarray,
        known: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> ToxicityModel:
    """Learn the weights of the ``known`` buckets by gradient descent on the document labels.

    ``rows`` and ``columns`` say which sentence holds which known bucket, ``owner``
    gives each sentence's document.
    """
    theta = np.zeros(len(known) + 2)
    theta[-2:] = -6.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    weight = weight / weight.sum()
    for step in range(1, steps + 1):
        z, base = theta[-2] + np.bincount(rows, theta[columns], len(owner)), theta[-1]
        chance = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        clean = np.bincount(owner, -np.logaddexp(0, z), len(labels)) - np.logaddexp(0, base)
        slope = weight * (1 - labels / np.maximum(-np.expm1(clean), 1e-9))
        own = slope[owner] * chance
        gradient = np.concatenate((np.bincount(columns, own[rows], len(known)), [own.sum(), slope.sum() / (1 + np.exp(-base))]))
        gradient[:-2] += penalty * theta[:-2]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        theta -= 0.15 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(1 << BITS)
    weights[known] = theta[:-2]
    return ToxicityModel(weights, float(theta[-2]), float(theta[-1]))


def _telling_buckets(encoded: DataFrame, least_ratio: float) -> np.ndarray:
    """Buckets that are significantly more frequent in toxic documents, counted on the executors."""
    def count(batches):
        for batch in batches:
            toxic = batch.column("label").to_numpy()
            total = np.zeros((2, (1 << BITS) + 1), np.int64)  # the last place counts documents
            for label, raw in zip(toxic, batch.column("buckets")):
                total[label, np.unique(np.frombuffer(raw.as_py(), np.int32))] += 1
                total[label, -1] += 1
            label, bucket = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(bucket), pa.array(total[label, bucket])],
                                             ["label", "bucket", "n"])

    found = encoded.mapInArrow(count, "label long, bucket long, n long").groupBy("label", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, (1 << BITS) + 1), np.int64)
    counts[found["label"], found["bucket"]] = found["n"]
    return np.flatnonzero(telling(counts[:, :-1], np.maximum(counts[:, -1], 1)) >= least_ratio)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3000,
          least_ratio: float = 18.0) -> ToxicityModel:
    """Learn from at most ``per_class`` documents of either label (see ``labelled_sample``).

    Only features whose log-likelihood ratio reaches ``least_ratio`` get a weight, so
    that chance words of single texts are not learned by heart.  The driver fits those
    alone; texts and their other words stay on the executors.  Without texts of both
    labels nothing is toxic.
    """
    sample, stands_for = labelled_sample(docs, labels, label, per_class)
    if set(stands_for) != {0, 1}:
        return ToxicityModel(np.zeros(1 << BITS), -50.0, -50.0)

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        _, found, buckets, sentences = _features(part.column("text"))
        inside = np.searchsorted(sentences, found.first)
        return pa.RecordBatch.from_arrays([
            part.column("label"),
            pa.array([buckets[a:b].tobytes() for a, b in zip(found.first[:-1], found.first[1:])], pa.binary()),
            pa.array([(sentences[a:b] - w).astype(np.int32).tobytes()
                      for a, b, w in zip(inside[:-1], inside[1:], found.first)], pa.binary())],
            ["label", "buckets", "sentences"])

    encoded = stored(map_texts(sample, encode, "label int, buckets binary, sentences binary"), "labelled")
    known = _telling_buckets(encoded, least_ratio)
    code = np.full(1 << BITS, -1, np.int32)
    code[known] = np.arange(len(known))

    def keep_known(batches):
        for batch in batches:
            sizes, cells = [], []
            for raw, starts in zip(batch.column("buckets"), batch.column("sentences")):
                own = code[np.frombuffer(raw.as_py(), np.int32)].reshape(-1, 1 + len(PREFIXES))
                starts = np.frombuffer(starts.as_py(), np.int32)
                word, place = np.nonzero(own >= 0)
                told, sentence = np.unique(np.searchsorted(starts, word, side="right"), return_inverse=True)
                sizes.append(len(told))
                cells.append(np.unique(np.stack((sentence, own[word, place]), axis=1), axis=0).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(sizes, pa.int32()), pa.array(cells, pa.binary())],
                                             ["label", "sentences", "cells"])

    rows = encoded.mapInArrow(keep_known, "label int, sentences int, cells binary").orderBy(
        "label", "sentences", "cells").collect()
    sizes = np.array([r["sentences"] for r in rows])
    cells = [np.frombuffer(r["cells"], np.int32).reshape(-1, 2) for r in rows]
    first = np.repeat(np.cumsum(sizes) - sizes, [len(c) for c in cells])
    cells = np.concatenate(cells)
    truth = np.array([r["label"] for r in rows], float)
    owner, weight = np.repeat(np.arange(len(rows)), sizes), np.where(truth == 1, stands_for[1], stands_for[0])
    sentence, column = first + cells[:, 0], cells[:, 1]
    strong = fit(sentence, column, owner, truth, weight, known).weights[known] >= LEAST_WEIGHT
    # Words that tell little would bring plain sentences in: learn again without them.
    kept = strong[column]
    told, sentence = np.unique(sentence[kept], return_inverse=True)
    return fit(sentence, (np.cumsum(strong) - 1)[column[kept]], owner[told], truth, weight, known[strong])


def score_texts(texts: pa.Array, model: ToxicityModel, offending: float = 0.5) -> tuple[np.ndarray, pa.Array]:
    """Chance that each text is toxic, and its sentences of at least ``offending``.

    A sentence is given by its first and last byte offsets in the UTF-8 text and its score.
    """
    _, found, buckets, sentences = _features(texts)
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    clean = np.full(len(texts), -np.logaddexp(0, model.base))
    if len(sentences):
        z = model.bias + np.add.reduceat(model.weights[buckets].sum(axis=1), sentences)
        z[z < np.log(LEAST_CHANCE / (1 - LEAST_CHANCE))] = -np.inf
        owner = np.searchsorted(found.first, sentences, side="right") - 1
        clean += np.bincount(owner, -np.logaddexp(0, z), len(texts))
        chance = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        ends = np.append(sentences[1:], len(buckets)) - 1
        _, offsets = text_buffer(texts)
        for i in np.flatnonzero(chance >= offending):
            at = offsets[owner[i]]
            spans[owner[i]].append({"start": int(found.start[sentences[i]] - at),
                                    "end": int(found.end[ends[i]] - at), "score": float(chance[i])})
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    return np.clip(-np.expm1(clean), 0, 1), pa.array(spans, kind)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Toxicity of every whole text: ``doc_id``, ``score`` (0 to 1) and offending ``sentences``.

    Null and empty texts have no sentence and score as any text without telling words.  Rows are scored one by one.
    """
    rows = docs.select("doc_id", F.col(text).alias("text"))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        scores, spans = score_texts(part.column("text"), model)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), spans],
                                          ["doc_id", "score", "sentences"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(
        rows, work, f"doc_id {kind}, score double, sentences array<struct<start:bigint,end:bigint,score:double>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores under ``threshold``, with all their columns."""
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        return part.filter(pa.array(score_texts(part.column("text"), model, 2.0)[0] < threshold))
    return map_texts(docs, work, docs.schema)
