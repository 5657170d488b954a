"""Bigram language model by deleted interpolation, learned from and applied to whole corpora.

The chance of a word after another mixes three estimates: how often it followed
that word, how often it occurs at all, and an equal share for every word.  The
mixture depends on how often the word before was seen; its weights are learned by
expectation-maximisation on counts from which each token is held out in turn.

Texts are cut into chunks that are stored once.  Each chunk asks for its distinct
words and pairs only, as sorted hashes; these are summed over all chunks by range of
hash, and the sums go back to the chunks that asked.  No task or driver ever holds
the corpus' counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import stored, text_slices
from pricelake.llm.words import SPACED, find_words, mix, text_buffer

#: Hash of the token that ends every text; it also comes before every first word.
END = np.uint64(0x5851F42D4C957F2D)
LEVELS = 24
_BINS = 92


def pack_numbers(values: np.ndarray) -> bytes:
    """Rising numbers as their differences, byte by byte, so that compression finds the zeros."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def pack_counts(values: np.ndarray) -> bytes:
    """Counts byte by byte, so that compression finds the zeros of small ones."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_counts(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _chunks(docs: DataFrame, learns: Column) -> DataFrame:
    """Texts in compressed chunks: a number, the rows and whether the model learns from each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "rows"])
                number += 1
    rows = docs.select("doc_id", "text", F.coalesce(learns, F.lit(True)).alias("learns"))
    return rows.mapInArrow(run, "chunk long, rows binary")


class _Chunk:
    """Tokens of a chunk as places in its sorted distinct words and pairs."""

    def __init__(self, data: bytes):
        self.rows = pa.ipc.open_stream(data).read_all().combine_chunks()
        texts = self.rows["text"].combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        found = find_words(*text_buffer(texts), SPACED)
        tokens = np.insert(found.hash, found.first[1:], END)
        self.first = found.first + np.arange(len(found.first))
        learns = np.repeat(self.rows["learns"].to_numpy(), np.diff(self.first))
        self.learns = learns
        before = np.roll(tokens, 1)
        before[:1] = END
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair = np.unique(mix(before * np.uint64(3) + tokens), return_inverse=True)
        self.before = np.roll(self.word, 1)
        self.before[:1] = np.searchsorted(self.words, END)

    def requests(self, bits: int) -> Iterator[tuple[int, int, bytes, bytes]]:
        """By kind (words, pairs) and range of hash: the keys and how often the chunk teaches them."""
        edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        for kind, (keys, place) in enumerate(((self.words, self.word), (self.pairs, self.pair))):
            counts = np.bincount(place[self.learns], minlength=len(keys))
            for part, (k, n) in enumerate(zip(np.split(keys, np.searchsorted(keys, edges)),
                                              np.split(counts, np.searchsorted(keys, edges)))):
                yield kind, part, pack_numbers(k), pack_counts(n)


def _sum_part(rows: pa.Table) -> pa.Table:
    """Counts over all chunks of the keys of one range, for each chunk that asked."""
    keys = [unpack_numbers(k) for k in rows["keys"].to_pylist()]
    counts = np.concatenate([unpack_counts(n) for n in rows["counts"].to_pylist()])
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, counts, len(known)).astype(np.int64)
    answers = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
    size = len(keys)
    return pa.table({"chunk": rows["chunk"], "kind": rows["kind"], "part": rows["part"],
                     "counts": pa.array([pack_counts(a) for a in answers], pa.binary()),
                     "tokens": pa.array([int(total.sum())] * size), "types": pa.array([int((total > 0).sum())] * size)})


class _Counted(_Chunk):
    """A chunk with the corpus' counts of its words and pairs."""

    def __init__(self, chunks: pa.Table, answers: pa.Table):
        super().__init__(chunks["rows"][0].as_py())
        answers = answers.sort_by([("kind", "ascending"), ("part", "ascending")])
        words = pc.equal(answers["kind"], 0)
        self.tokens, self.types = (sum(answers.filter(words)[c].to_pylist()) for c in ("tokens", "types"))
        self.of_word, self.of_pair = (
            np.concatenate([unpack_counts(n) for n in answers.filter(own)["counts"].to_pylist()])
            for own in (words, pc.invert(words)))

    def estimates(self, held_out: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Level of the word before, and each token's share after it and overall.

        ``held_out`` of 1 takes each token itself out of all counts first.
        """
        seen = np.maximum(self.of_word[self.before] - held_out, 0)
        after = np.maximum(self.of_pair[self.pair] - held_out, 0) / np.maximum(seen, 1)
        overall = np.maximum(self.of_word[self.word] - held_out, 0) / max(self.tokens - held_out, 1)
        return np.minimum(np.log2(seen + 1).astype(np.int64), LEVELS - 1), after, overall


def _binned(values: np.ndarray) -> np.ndarray:
    """Bin 0 for 0, then ten bins for each power of ten up to 1."""
    return np.where(values > 0, np.clip(np.rint(10 * np.log10(np.maximum(values, 1e-9))) + _BINS - 1, 1, _BINS - 1), 0).astype(np.int64)


def learn_weights(cells: np.ndarray, counts: np.ndarray, types: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights of each level by expectation-maximisation: rows of (after, overall, equal).

    ``cells`` numbers level and bins of both estimates; ``counts`` says how many held-out tokens each has.
    """
    level, after, overall = cells // _BINS ** 2, cells // _BINS % _BINS, cells % _BINS
    value = np.where(np.arange(_BINS) > 0, 10.0 ** ((np.arange(_BINS) - _BINS + 1) / 10), 0)
    chances = np.stack([value[after], value[overall], np.full(len(cells), 1 / (types + 1))], axis=1)
    weights = np.full((LEVELS, 3), 1 / 3)
    for _ in range(rounds):
        shares = weights[level] * chances
        shares *= (counts / shares.sum(axis=1))[:, None]
        weights = np.stack([np.bincount(level, s, LEVELS) for s in shares.T], axis=1) + [0.01, 0.01, 0.01]
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def score(docs: DataFrame, learns: Column) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts for which ``learns`` holds.

    Tokens are runs without white space, A-Z lower-cased, and one end.  Columns:
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (single words, one added to each count) and ``score``.  A null text is empty.
    """
    spark = docs.sparkSession
    chunks = stored(_chunks(docs, learns), "chunks")
    number = chunks.count()
    if not number:
        return spark.createDataFrame([], "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    bits = max(3, (number // 4).bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column("chunk").to_pylist(), batch.column("rows")):
                kind, part, keys, counts = zip(*_Chunk(data.as_py()).requests(bits))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * len(kind)), pa.array(kind, pa.int32()), pa.array(part, pa.int32()),
                     pa.array(keys, pa.binary()), pa.array(counts, pa.binary())], ["chunk", "kind", "part", "keys", "counts"])

    asked = chunks.mapInArrow(ask, "chunk long, kind int, part int, keys binary, counts binary")
    answers = stored(asked.groupBy("kind", "part").applyInArrow(
        _sum_part, "chunk long, kind int, part int, counts binary, tokens long, types long"), "counts")

    def held_out(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        own = _Counted(chunk, counts)
        level, after, overall = (x[own.learns] for x in own.estimates(held_out=1))
        cells, n = np.unique((level * _BINS + _binned(after)) * _BINS + _binned(overall), return_counts=True)
        return pa.table({"cell": cells, "n": n, "types": np.full(len(cells), own.types)})

    cells = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        held_out, "cell long, n long, types long").groupBy("cell").agg(F.sum("n").alias("n"), F.max("types").alias("types")).toPandas()
    weights = learn_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), int(cells["types"].max() if len(cells) else 0))

    def rate(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        own = _Counted(chunk, counts)
        level, after, overall = own.estimates()
        known = own.of_word[own.word]
        mixed = weights[level]
        chance = mixed[:, 0] * after + mixed[:, 1] * overall + mixed[:, 2] / (own.types + 1)
        first = own.first[:-1]
        base = np.log10((known + 1) / (own.tokens + own.types + 1))
        return pa.table({"doc_id": own.rows["doc_id"], "n_tokens": np.diff(own.first),
                         "n_known": np.add.reduceat((known > 0).astype(np.int64), first),
                         "train_tokens": np.full(len(first), own.tokens),
                         "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(np.log10(chance), first)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        rate, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
