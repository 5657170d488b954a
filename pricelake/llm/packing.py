"""Best-fit packing of tokenised documents into training sequences, with certified bounds.

Documents become token pieces of at most one sequence.  Each partition packs its
pieces by best-fit decreasing and compares the number of sequences with a lower
bound from dual-feasible functions.  Partitions that miss the bound give up their
unfilled sequences; their pieces are dealt anew among partitions and packed again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.llm.common import map_texts, stored
from pricelake.llm.words import EXACT, find_words, text_buffer

CAPACITY = 2048
_SLOTS = 1 << 19
_POOL = 4 << 20
#: Bytes by what the tokenizer takes them for: 1 a letter (0xC3 starts an accented one), 2 a digit,
#: 3 a sign.  Words with other bytes, or with signs that have a meaning of their own, have a 0.
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F] = 3
_KINDS[list(b"'<|>")] = 0
_KINDS[0x30:0x3A] = 2
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3]] = 1


@dataclass
class WordTokens:
    """Token ids of texts, word by word: white space always ends a token of this vocabulary.

    Ids of recent words are remembered in tables of fixed size.
    """

    tokenizer: object
    keys: np.ndarray = field(default_factory=lambda: np.zeros(_SLOTS, np.uint64))
    at: np.ndarray = field(default_factory=lambda: np.zeros(_SLOTS, np.int32))
    size: np.ndarray = field(default_factory=lambda: np.zeros(_SLOTS, np.int32))
    pool: np.ndarray = field(default_factory=lambda: np.zeros(1 << 20, np.uint32))
    used: int = 1  # the pool starts with the id that ends a document

    def __post_init__(self) -> None:
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _word_ids(self, buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in a row, and the number of ids of each.

        The tokenizer cuts a word into runs of letters, single digits and runs of signs,
        and the last id of each is a word end.  Where bytes tell the number of these
        runs, all words are encoded as one text and told apart by it; other words are
        encoded one by one.
        """
        size = end - start
        first = np.cumsum(size) - size
        at = np.repeat(start - first, size) + np.arange(size.sum())
        raw = buffer[at]
        kind = _KINDS[raw]
        accented = np.zeros(len(raw), bool)
        accented[1:] = (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
        kind[accented] = 1
        plain = np.minimum.reduceat(kind, first) > 0 if len(first) else np.zeros(0, bool)
        new = np.ones(len(raw), bool)
        new[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
        new[first] = True
        own = np.repeat(plain, size)
        text = np.full(int(size[plain].sum() + plain.sum()), 32, np.uint8)
        text[np.arange(own.sum()) + np.repeat(np.arange(plain.sum()), size[plain])] = raw[own]
        joined = np.array(self.tokenizer.encode_batch_fast([str(text.tobytes(), "utf-8")], add_special_tokens=False)[0].ids, np.uint32)
        runs = np.add.reduceat(new, first, dtype=np.int64)[plain] if len(first) else np.zeros(0, np.int64)
        last = np.flatnonzero(self.ends[joined])
        if len(last) != runs.sum():
            raise ValueError("the vocabulary does not mark the ends of words")
        sizes = np.zeros(len(size), np.int32)
        sizes[plain] = np.diff(last[np.cumsum(runs) - 1], prepend=-1)
        rest = np.flatnonzero(~plain)
        words = [str(buffer[a:b].tobytes(), "utf-8") for a, b in zip(start[rest], end[rest])]
        others = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes[rest] = [len(ids) for ids in others]
        result = np.empty(sizes.sum(), np.uint32)
        mine = np.repeat(plain, sizes)
        result[mine] = joined
        result[~mine] = [i for ids in others for i in ids]
        return result, sizes

    def encode(self, texts: pa.Array, end: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text followed by ``end``, and the number of ids of each text."""
        if self.used > _POOL:
            self.keys[:], self.used = 0, 1
        self.pool[0] = end
        buffer, offsets = text_buffer(texts)
        found = find_words(buffer, offsets, EXACT)
        slots = (found.hash & np.uint64(_SLOTS - 1)).astype(np.int64)
        at, size = self.at[slots], self.size[slots]
        new = np.flatnonzero(self.keys[slots] != found.hash)
        _, first, inverse = np.unique(found.hash[new], return_index=True, return_inverse=True)
        first = new[first]
        ids, sizes = self._word_ids(buffer, found.start[first], found.end[first])
        need = self.used + len(ids)
        if need > len(self.pool):
            self.pool = np.concatenate((self.pool[:self.used], np.zeros(2 * need - self.used, np.uint32)))
        self.pool[self.used:need] = ids
        places = (self.used + np.cumsum(sizes) - sizes).astype(np.int32)
        self.used = need
        at[new], size[new] = places[inverse], sizes[inverse]
        slots = slots[first]
        _, last = np.unique(slots, return_index=True)
        self.keys[slots[last]], self.at[slots[last]], self.size[slots[last]] = found.hash[first[last]], places[last], sizes[last]
        at, size = np.insert(at, found.first[1:], 0), np.insert(size, found.first[1:], 1)
        before = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
        ids_at = np.repeat(at - before[:-1], size) + np.arange(before[-1])
        return self.pool[ids_at], np.diff(before[np.concatenate(([0], found.first[1:] + np.arange(1, len(texts) + 1)))])


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every whole text: their ``ids`` and place.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  A document's ids
    end with 0; a null text is empty and is that one id.  The vocabulary file is
    read once on the driver and sent along.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    state: list[WordTokens] = []

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        if not state:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            state.append(WordTokens(Tokenizer.from_str(vocabulary)))
        ids, counts = state[0].encode(part.column("text"))
        pieces = -(-counts // capacity)
        owner = np.repeat(np.arange(len(counts)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * capacity
        length = np.minimum(counts[owner] - start, capacity)
        edges = np.concatenate(([0], np.cumsum(length))).astype(np.int32) * 4
        binary = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(ids)])
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), binary], ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, work, f"doc_id {kind}, piece int, start long, length long, ids binary")


def fewest(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Lower bound on the sequences that hold pieces of these lengths.

    The largest sum over two families of dual-feasible functions: one rounds pieces
    above capacity - e up to a whole sequence and drops those below e, the other
    rounds to multiples of 1/k unless k + 1 times the length is whole sequences.
    """
    count = np.bincount(lengths, minlength=capacity + 1)[:capacity + 1]
    size = np.arange(capacity + 1)
    many, much = np.cumsum(count), np.cumsum(count * size)
    e = np.arange(1, capacity // 2 + 1)
    cut = (many[-1] - many[capacity - e]) * capacity + much[capacity - e] - much[e - 1]
    best = int(-(-max(cut.max(), much[-1]) // capacity))
    for k in range(1, 33):
        times = (k + 1) * size
        value = np.where(times % capacity == 0, size * k, times // capacity * capacity)  # in parts of k * capacity
        best = max(best, int(-(-(value * count).sum() // (k * capacity))))
    return best


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece by best-fit decreasing, and the free room of each sequence.

    A bit of ``rooms`` is set for every free room that some open sequence has.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, own, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = own, capacity - room
        with_room[room - length].append(own)
        rooms |= 1 << (room - length)
    free = np.zeros(opened, np.int64)
    for room, own in enumerate(with_room):
        free[own] = room
    return sequence, offset, free


def pack(pieces: DataFrame, capacity: int = CAPACITY, part_rows: int = 150_000, rounds: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are gapless from offset 0.  Each partition packs about ``part_rows``
    pieces; one whose sequences match the lower bound keeps them all.  Others keep
    their full sequences and, up to ``rounds`` times, pass the rest on to be dealt
    and packed anew.  Every round is written once, so that a lost executor cannot
    change what was decided.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "settled")]
    schema = T.StructType([pieces.schema[c] for c in names]).add("sequence_id", "long").add("offset", "long").add(
        "settled", "boolean")
    order = [c for c in ("doc_id", "piece") if c in names]
    open_, done = stored(pieces.select(*names), "pieces"), []
    for turn in range(rounds):
        count = open_.count()
        if not count and done:
            break
        parts = -(-count // part_rows) or 1

        def run(batches, turn=turn, last=turn == rounds - 1 or parts == 1):
            groups, rows = [], 0

            def packed():
                table = pa.Table.from_batches(groups).combine_chunks().sort_by([(c, "ascending") for c in ["length", *order]])
                lengths = table["length"].to_numpy()
                sequence, offset, free = best_fit(lengths, capacity)
                settled = np.full(len(free), last or len(free) == fewest(lengths, capacity)) | (free == 0)
                first = (turn << 60) + (TaskContext.get().partitionId() << 34) + packed.before
                packed.before += len(free)
                yield from table.append_column("sequence_id", pa.array(first + sequence)).append_column(
                    "offset", pa.array(offset)).append_column("settled", pa.array(settled[sequence])).to_batches(20_000)

            packed.before = 0
            for batch in batches:
                groups.append(batch)
                rows += batch.num_rows
                if rows >= 2 * part_rows:
                    yield from packed()
                    groups, rows = [], 0
            if rows:
                yield from packed()

        dealt = open_.repartition(parts, F.xxhash64(*order, F.lit(turn))) if order else open_.repartition(parts)
        now = stored(dealt.mapInArrow(run, schema), "packed")
        done.append(now.where("settled"))
        open_ = now.where("not settled").select(*names)
        if parts == 1:
            break
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result.drop("settled")


def pack_tokens(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pack`` for pieces that carry their ``ids``: those stay in place while lengths alone are dealt and packed."""
    pieces = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "tokens")
    places = pack(pieces.select("_piece", "doc_id", "piece", "length"), capacity)
    return pieces.join(places.select("_piece", "sequence_id", "offset"), "_piece").drop("_piece")
