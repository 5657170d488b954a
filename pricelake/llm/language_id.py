"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, found by a
forward pass over its bytes; a text's is the product over its words.  Words of any
length are scored whole.  The piece probabilities are learned by
expectation-maximisation from labelled texts.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.common import map_texts
from pricelake.llm.words import byte_table, find_words, mix, text_buffer

#: Runs of ASCII letters and non-ASCII characters, lower-cased.
LETTERS = byte_table(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
#: Bytes that a pass takes at once.  Training counts the pieces of longer words part by part.
PART = 32
#: Longer words are scored part by part, with all pieces across the borders.
WHOLE = 64
#: Sums over segmentations are kept times this for each byte, so that they stay representable.
SCALE = 1e4
_BASE = np.uint64(0x2545F4914F6CDD1D)


def read_pieces(path: str) -> list[bytes]:
    """Lower-case letter pieces of a rank file (a base64 token and its rank on each line).

    The 256 single bytes are always included, so that every word has a segmentation.
    """
    with open(path, "rb") as lines:
        tokens = {base64.b64decode(line.split()[0]).strip(b" ").lower() for line in lines if line.strip()}
    letters = LETTERS != 0
    pieces = {t for t in tokens if len(t) > 1 and letters[list(t)].all()}
    return [bytes([b]) for b in range(256)] + sorted(pieces)


@dataclass
class Vocabulary:
    """Pieces by the hash of their bytes, in an open-addressed table; id 0 is no piece."""

    keys: np.ndarray
    ids: np.ndarray
    shift: int
    lengths: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> Vocabulary:
        bits = len(pieces).bit_length() + 2
        table, ids = np.zeros((1 << bits) + len(pieces), np.uint64), np.zeros((1 << bits) + len(pieces), np.int32)
        keys = np.array([cls.hash_bytes(p) for p in pieces], np.uint64)
        for number, (slot, key) in enumerate(zip((mix(keys) >> np.uint64(64 - bits)).tolist(), keys), start=1):
            while ids[slot]:
                slot += 1
            table[slot], ids[slot] = key, number
        return cls(table, ids, 64 - bits, np.array([0, *map(len, pieces)]))

    @staticmethod
    def hash_bytes(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * int(_BASE) + byte + 1) % (1 << 64)
        return value

    def find(self, keys: np.ndarray) -> np.ndarray:
        slots = (mix(keys) >> np.uint64(self.shift)).astype(np.int64)
        found = self.ids[slots]
        other = np.flatnonzero((found > 0) & (self.keys[slots] != keys))
        while len(other):
            slots[other] += 1
            found[other] = self.ids[slots[other]]
            other = other[(found[other] > 0) & (self.keys[slots[other]] != keys[other])]
        return found


def _lattice(words: np.ndarray, vocabulary: Vocabulary) -> list[list[np.ndarray]]:
    """Piece ids of all substrings: entry [j][k] holds those of k + 1 bytes that end at byte j."""
    width = words.shape[1]
    lattice, before = [], []
    for j in range(width):
        byte = words[:, j].astype(np.uint64)
        before = [byte] + [h * _BASE + byte for h in before[:vocabulary.lengths.max() - 1]]
        lattice.append([vocabulary.find(h) for h in before])
    return lattice


def forward(words: np.ndarray, vocabulary: Vocabulary, chances: np.ndarray) -> np.ndarray:
    """Probability of each word (rows of equal length, bytes plus 1) in each language.

    ``chances`` has a row for each piece id and a column for each language.
    """
    lattice = _lattice(words, vocabulary)
    sums = [np.ones((len(words), chances.shape[1]))]
    for j, ends in enumerate(lattice):
        total = np.zeros_like(sums[0])
        for k, ids in enumerate(ends):
            if k == 0 or ids.any():
                total += sums[j - k] * chances[ids]
        sums.append(total)
    return sums[-1]


def long_words(buffer: np.ndarray, start: np.ndarray, end: np.ndarray, vocabulary: Vocabulary,
               chances: np.ndarray) -> np.ndarray:
    """Log-probability of each word of ``buffer`` in each language, for words of any length.

    The sums at the last bytes of a part depend linearly on those before it.  Each part
    becomes a matrix, many at once, and a word multiplies its own in order.  The first
    part of a word is filled up in front with steps that change nothing.
    """
    back, languages = int(vocabulary.lengths.max()), chances.shape[1]
    chances = np.vstack((chances, np.ones(languages)))
    parts = -(-(end - start) // PART)
    owner = np.repeat(np.arange(len(start)), parts)
    stop = end[owner] - PART * (np.repeat(np.cumsum(parts), parts) - 1 - np.arange(len(owner)))
    state, logs = np.zeros((len(start), back, languages)), np.zeros((len(start), languages))
    state[:, 0] = 1
    at_once = max(1, (4 << 20) // ((back + PART) * back * languages))
    for low in range(0, len(owner), at_once):
        own = owner[low:low + at_once]
        at = stop[low:low + at_once, None] - PART + np.arange(PART)
        inside = at - start[own][:, None]
        keys, power, lattice = np.zeros(at.size, np.uint64), 1, []
        for k in range(back):
            keys += LETTERS[buffer[np.maximum(at - k, 0)]].ravel().astype(np.uint64) * np.uint64(power)
            power = power * int(_BASE) % (1 << 64)
            lattice.append(np.where(inside < k, 0, vocabulary.find(keys).reshape(at.shape)))
        lattice[0][inside < 0] = len(chances) - 1
        sums = np.zeros((back + PART, len(own), back, languages))
        for i in range(back):
            sums[back - 1 - i, :, i] = 1
        for j in range(PART):
            for k, ids in enumerate(lattice):
                real = np.flatnonzero(ids[:, j])
                if len(real):
                    sums[back + j, real] += sums[back + j - 1 - k, real] * chances[ids[real, j]][:, None]
        steps = sums[:-back - 1:-1].transpose(1, 3, 0, 2)
        place = np.arange(len(own)) - np.searchsorted(own, own)
        for turn in range(place.max() + 1):
            now = np.flatnonzero(place == turn)
            moved = (steps[now] @ state[own[now]].transpose(0, 2, 1)[..., None])[..., 0].transpose(0, 2, 1)
            peak = moved.max(axis=1)
            state[own[now]] = moved / peak[:, None]
            logs[own[now]] += np.log(peak)
    return logs + np.log(state[:, 0])


def expected_pieces(words: np.ndarray, weights: np.ndarray, vocabulary: Vocabulary,
                    chances: np.ndarray) -> np.ndarray:
    """Expected count of each piece over all segmentations of words of equal length."""
    lattice, width = _lattice(words, vocabulary), words.shape[1]
    ahead = [np.ones(len(words))]
    for j, ends in enumerate(lattice):
        ahead.append(sum(ahead[j - k] * chances[ids] for k, ids in enumerate(ends)))
    back: list[np.ndarray] = [np.zeros(len(words)) for _ in range(width)] + [np.ones(len(words))]
    share, used, worth = weights / ahead[-1], [], []
    for j in range(width - 1, -1, -1):
        for k, ids in enumerate(lattice[j]):
            passed = chances[ids] * back[j + 1]
            back[j - k] += passed
            real = np.flatnonzero(ids)
            used.append(ids[real])
            worth.append((share * ahead[j - k] * passed)[real])
    return np.bincount(np.concatenate(used), np.concatenate(worth), len(chances))


def _parts(buffer: np.ndarray, start: np.ndarray, end: np.ndarray, most: int = PART):
    """Word parts of at most ``most`` bytes, by length: (word index, matrix of bytes plus 1)."""
    pieces = np.maximum(1, -(-(end - start) // most))
    owner = np.repeat(np.arange(len(start)), pieces)
    at = start[owner] + most * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    length = np.minimum(end[owner] - at, most)
    order = np.argsort(length, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
        for low in range(0, len(group), 16384):
            own = group[low:low + 16384]
            if len(own):
                yield owner[own], LETTERS[buffer[at[own][:, None] + np.arange(length[own[0]])]]


@dataclass
class LanguageModel:
    """Languages, the vocabulary and the chance of each piece in each language."""

    languages: list[str]
    vocabulary: Vocabulary
    chances: np.ndarray
    priors: np.ndarray


def train(labelled: DataFrame, pieces: list[bytes], text: str = "text", lang: str = "lang",
          texts_per_language: int = 1500, rounds: int = 3) -> LanguageModel:
    """Learn piece probabilities from a sample of about ``texts_per_language`` texts each.

    Rows without a text or language teach nothing; a model that learned from no row
    knows no language, and calls every text ``und``.  The sample is drawn by a hash
    of the text, so it is the same on every run.  The E-step runs on the executors
    over distinct words; the driver gets one number for each piece and language.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    vocabulary = Vocabulary.of(pieces)
    if not languages:
        return LanguageModel([], vocabulary, np.zeros((len(pieces) + 1, 0)), np.zeros(0))
    share: Column = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / sizes[k]))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def words_of(part: pa.RecordBatch) -> pa.RecordBatch:
        buffer, offsets = text_buffer(part.column("text"))
        found = find_words(buffer, offsets, LETTERS)
        codes = part.column("lang").dictionary_encode()
        code = codes.indices.to_numpy()[found.owner()]
        _, first, count = np.unique(mix(found.hash) + code.astype(np.uint64), return_index=True, return_counts=True)
        lower = (LETTERS[buffer] - np.uint64(1)).astype(np.uint8)
        words = [lower[s:e].tobytes() for s, e in zip(found.start[first], found.end[first])]
        return pa.RecordBatch.from_arrays([
            codes.dictionary.take(pa.array(code[first])).cast(pa.string()),
            pa.array(words, pa.binary()), pa.array(count, pa.int64())],
            ["lang", "word", "n"])

    words = map_texts(sample, words_of, "lang string, word binary, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n")).persist()
    column = {name: i for i, name in enumerate(languages)}
    size = len(pieces) + 1
    lengths = vocabulary.lengths
    start = np.where(lengths > 0, np.exp(-2.0 * lengths), 0)
    chances = np.repeat((start / start.sum())[:, None], len(languages), axis=1)
    for _ in range(rounds):
        now = chances

        def expect(batches):
            for batch in batches:
                langs = np.array([column[x] for x in batch.column("lang").to_pylist()], int)
                buffer, offsets = text_buffer(batch.column("word"))
                n = batch.column("n").to_numpy()
                for code in np.unique(langs):
                    own = np.flatnonzero(langs == code)
                    counts = np.zeros(size)
                    for owner, matrix in _parts(buffer, offsets[own], offsets[own + 1]):
                        counts += expected_pieces(matrix, n[own[owner]], vocabulary, now[:, code])
                    used = np.flatnonzero(counts > 1e-6)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(used), code, np.int32)), pa.array(used.astype(np.int32)),
                         pa.array(counts[used])], ["lang", "piece", "n"])

        found = words.mapInArrow(expect, "lang int, piece int, n double").groupBy("lang", "piece").agg(
            F.sum("n").alias("n")).toPandas()
        counts = np.zeros((size, len(languages)))
        counts[found["piece"], found["lang"]] = found["n"]
        counts[1:] += 0.01 + 1.0 * (lengths[1:] == 1)[:, None]
        chances = counts / counts.sum(axis=0)
    words.unpersist()
    total = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, vocabulary, chances, np.log(total / total.sum()))


class _Scorer:
    """Log-probability of words per language, remembering recent words in a table of fixed size."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.chances = model.chances * SCALE ** model.vocabulary.lengths[:, None]
        languages = max(1, len(model.languages))
        size = 1 << max(12, int(np.log2((64 << 20) / (8 + 4 * languages))))
        self.keys, self.logs = np.zeros(size, np.uint64), np.zeros((size, languages), np.float32)

    def words(self, buffer: np.ndarray, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> np.ndarray:
        slots = keys & np.uint64(len(self.keys) - 1)
        result = self.logs[slots]
        new = np.flatnonzero(self.keys[slots] != keys)
        fresh = np.zeros((len(new), result.shape[1]))
        size = end[new] - start[new]
        short, long = np.flatnonzero(size <= WHOLE), np.flatnonzero(size > WHOLE)
        for owner, matrix in _parts(buffer, start[new[short]], end[new[short]], WHOLE):
            fresh[short[owner]] = np.log(forward(matrix, self.model.vocabulary, self.chances))
        if len(long):
            fresh[long] = long_words(buffer, start[new[long]], end[new[long]], self.model.vocabulary, self.chances)
        fresh -= size[:, None] * np.log(SCALE)
        result[new] = fresh
        slots = slots[new]
        self.logs[slots] = fresh
        self.keys[slots] = keys[new]
        # Where two new words share a slot, the row that stands there must be the key's own.
        last = dict(zip(slots.tolist(), range(len(slots)))) if len(np.unique(slots)) < len(slots) else {}
        if last:
            at = np.fromiter(last.keys(), np.int64)
            own = np.fromiter(last.values(), np.int64)
            self.logs[at], self.keys[at] = fresh[own], keys[new][own]
        return result

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Best language of each text (-1: no letters, or no language known) and its posterior probability."""
        if not self.model.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        buffer, offsets = text_buffer(texts)
        found = find_words(buffer, offsets, LETTERS)
        keys, first, inverse = np.unique(found.hash, return_index=True, return_inverse=True)
        logs = self.words(buffer, found.start[first], found.end[first], keys)
        sums = np.zeros((len(texts) + 1, logs.shape[1]))
        full = np.flatnonzero(found.counts)
        if len(full):
            sums[full] = np.add.reduceat(logs[inverse], found.first[full], axis=0, dtype=np.float64)
        sums = sums[:-1] + self.model.priors
        best = sums.argmax(axis=1)
        score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        # Words may be signs beyond ASCII; only texts without an ASCII letter need a closer look.
        plain = np.concatenate(([0], np.cumsum((buffer | 32) - np.uint8(97) < 26)))
        for i in np.flatnonzero(plain[offsets[1:]] == plain[offsets[:-1]]):
            if not any(c.isalpha() for c in texts[i].as_py() or ""):
                best[i], score[i] = -1, 0.0
        return best, score


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text: the id column, ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0.  Rows are scored
    one by one, so repeated rows and null ids keep their own results.
    """
    names = pa.array([*model.languages, "und"])
    state: list[_Scorer] = []

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        if not state:
            state.append(_Scorer(model))
        best, score = state[0].texts(part.column("text"))
        return pa.RecordBatch.from_arrays(
            [part.column("id"), names.take(pa.array(np.where(best < 0, len(names) - 1, best))), pa.array(score)],
            ["id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_texts(rows, work, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", doc_id)
