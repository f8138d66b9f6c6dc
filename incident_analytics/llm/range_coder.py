"""An adaptive range coder for id sequences that works on many blocks side by side.

Ids are first replaced by their frequency ranks (order 0). For each id, the coder looks up what
followed the same two ids (order 2) and the same one id (order 1) last time in the block. One
coded event says which prediction was right, or gives the bit length of the rank, whose lower
bits follow. Event frequencies adapt after each id; the mean of two frequency tables, chosen by
the last event and by which predictions exist, drives the arithmetic coding.

Every block starts with a fresh model and can be decoded by itself. NumPy advances all blocks
of a group by one id at a time, so Python's cost is shared by the blocks. All tables hold the
blocks side by side: at each id most blocks need the same few entries, which then lie together.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Two totals must fit into 16 bits with their sign.
TOTAL_BITS = 13
TOTAL = 1 << TOTAL_BITS
RATE = 4
HASH_BITS = 10
#: Ids below this are counted in a table, without sorting them.
COUNTED = 1 << 20


class _Model:
    """The adaptive state of ``width`` blocks."""

    def __init__(self, width: int, classes: int):
        self.events, self.width = classes + 2, width
        self.lanes = np.arange(width)
        self.columns = self.lanes * (self.events + 1)
        steps = np.arange(self.events + 1)
        flat = (steps * TOTAL // self.events).astype(np.int16)
        self.by_event = np.tile(flat, (width * self.events, 1))
        self.by_guess = np.tile(flat, (width * 4, 1))
        self.targets = (steps + (steps > np.arange(self.events)[:, None])
                        * (TOTAL - self.events)).astype(np.int16)
        self.row = np.dtype((np.void, flat.nbytes))  # moves a row of a table as one value
        self.after = [np.full(width << HASH_BITS, -1, np.int32) for _ in range(2)]
        self.previous = [np.zeros(width, np.int64) for _ in range(2)]
        self.event = np.zeros(width, np.int64)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the first ``n`` blocks: both predictions and the mixed cumulative frequencies."""
        lanes, mask = self.lanes[:n], (1 << HASH_BITS) - 1
        last, earlier = self.previous[0][:n], self.previous[1][:n]
        self.slots = tuple((slot & mask) * self.width + lanes for slot in (
            last * 40503 + earlier * 30011 + 7, last))
        second, first = (after.take(slot) for after, slot in zip(self.after, self.slots))
        guess = (second >= 0) + 2 * (second == first)
        self.rows = self.event[:n] * self.width + lanes, guess * self.width + lanes
        self.tables = (self.by_event.take(self.rows[0], axis=0),
                       self.by_guess.take(self.rows[1], axis=0))
        return second, first, (self.tables[0] + self.tables[1]) >> 1

    def interval(self, table: np.ndarray, event: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each block's event in its cumulative frequencies."""
        at = self.columns[:len(event)] + event
        start = table.take(at).astype(np.int64)
        return start, table.take(at + 1) - start

    def update(self, n: int, event: np.ndarray, rank: np.ndarray) -> None:
        target = self.targets.take(event, axis=0)
        for table, rows, old in zip((self.by_event, self.by_guess), self.rows, self.tables):
            new = old + ((target - old) >> RATE)
            table.view(self.row)[:, 0][rows] = new.view(self.row)[:, 0]
        for after, slot in zip(self.after, self.slots):
            after[slot] = rank
        self.previous[1][:n] = self.previous[0][:n]
        self.previous[0][:n] = rank
        self.event[:n] = event


class _Writer:
    """Range encoders of many blocks; they emit 16-bit words."""

    def __init__(self, width: int, most: int):
        self.low, self.range = np.zeros(width, np.int64), np.full(width, 1 << 32, np.int64)
        self.words, self.used = np.zeros((most, width), np.uint16), np.zeros(width, np.int64)
        self.lanes = np.arange(width)

    def put(self, lanes, start: np.ndarray, size: np.ndarray, bits: np.ndarray | int) -> None:
        step = self.range[lanes] >> bits
        low, span = self.low[lanes] + step * start, step * size
        carry = low >> 32
        if carry.any():
            owners = self.lanes[lanes][carry > 0]
            at = self.used[owners] - 1
            while len(owners):
                self.words[at, owners] += 1
                over = self.words[at, owners] == 0
                owners, at = owners[over], at[over] - 1
            low &= 0xFFFFFFFF
        self.low[lanes], self.range[lanes] = low, span
        self._shift(self.lanes[lanes][span < 1 << 16])

    def _shift(self, lanes: np.ndarray) -> None:
        low, used = self.low[lanes], self.used[lanes]
        self.words[used, lanes] = low >> 16
        self.used[lanes] = used + 1
        self.low[lanes] = (low & 0xFFFF) << 16
        self.range[lanes] <<= 16

    def finish(self) -> None:
        for _ in range(2):
            self._shift(self.lanes)


@dataclass
class CodedGroup:
    """Blocks of ``block`` ids coded side by side; the last one may be shorter."""

    count: int
    block: int
    ranked: bytes  # the distinct ids, most frequent first, as 32-bit integers
    sizes: bytes  # 16-bit words of each block, as 32-bit integers
    checksums: bytes  # CRC-32 of each block's ids
    payload: bytes


def _checksums(ids: np.ndarray, block: int) -> bytes:
    parts = range(0, len(ids), block)
    return np.array([zlib.crc32(ids[a:a + block].tobytes()) for a in parts], "<u4").tobytes()


def encode(ids: np.ndarray, block: int) -> CodedGroup:
    """Code 32-bit ids in blocks of ``block`` ids each."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    if ids.max(initial=0) < COUNTED:
        places, counts = ids, np.bincount(ids)
        distinct = np.arange(len(counts), dtype="<u4")
    else:
        distinct, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank_of = np.empty(len(order), np.int64)
    rank_of[order] = np.arange(len(order))
    order = order[:np.count_nonzero(counts)]
    width = -(-len(ids) // block)
    ranks = np.zeros(width * block, np.int64)
    ranks[:len(ids)] = rank_of.take(places)
    ranks = np.ascontiguousarray(ranks.reshape(width, block).T)
    classes = len(order).bit_length()
    lengths = np.frexp(np.arange(1, len(order) + 1))[1] - 1
    model, writer = _Model(width, classes), _Writer(width, 3 * block + 4)
    for step in range(min(block, len(ids))):
        n = width if step < len(ids) - (width - 1) * block else width - 1
        rank = ranks[step, :n]
        second, first, table = model.predict(n)
        bits = lengths[rank]
        event = np.where(rank == second, 0, np.where(rank == first, 1, bits + 2))
        writer.put(slice(0, n), *model.interval(table, event), TOTAL_BITS)
        literal = np.flatnonzero(event > 2)
        rest, bits = (rank + 1)[literal], bits[literal]
        rest -= 1 << bits
        if classes > 17:
            more = bits > 16
            writer.put(literal[more], rest[more] >> 16, np.int64(1), bits[more] - 16)
            rest, bits = np.where(more, rest & 0xFFFF, rest), np.minimum(bits, 16)
        writer.put(literal, rest, np.int64(1), bits)
        model.update(n, event, rank)
    writer.finish()
    words = np.ascontiguousarray(writer.words[:writer.used.max(initial=0)].T)
    payload = b"".join(w[:u].tobytes() for w, u in zip(words, writer.used))
    return CodedGroup(len(ids), block, distinct[order].astype("<u4").tobytes(),
                      writer.used.astype("<u4").tobytes(), _checksums(ids, block), payload)


class _Reader:
    """Range decoders of many blocks."""

    def __init__(self, sizes: np.ndarray, payload: bytes):
        self.words = np.append(np.frombuffer(payload, "<u2").astype(np.int64), [0, 0, 0])
        self.at = np.cumsum(sizes) - sizes
        self.lanes = np.arange(len(sizes))
        self.range = np.full(len(sizes), 1 << 32, np.int64)
        self.code = (self.words[self.at] << 16) | self.words[self.at + 1]
        self.at += 2

    def position(self, lanes, bits: np.ndarray | int) -> np.ndarray:
        self.step = self.range[lanes] >> bits
        return np.minimum(self.code[lanes] // self.step, (np.int64(1) << bits) - 1)

    def take(self, lanes, start: np.ndarray, size: np.ndarray) -> None:
        self.code[lanes] -= self.step * start
        span = self.step * size
        self.range[lanes] = span
        low = self.lanes[lanes][span < 1 << 16]
        at = self.at[low]
        self.code[low] = (self.code[low] << 16) | self.words.take(at)
        self.range[low] <<= 16
        self.at[low] = at + 1


def decode(group: CodedGroup) -> np.ndarray:
    """The ids of a group; a block whose checksum differs raises ValueError."""
    ranked = np.frombuffer(group.ranked, "<u4")
    sizes = np.frombuffer(group.sizes, "<u4").astype(np.int64)
    width, block, classes = len(sizes), group.block, len(ranked).bit_length()
    model, reader = _Model(width, classes), _Reader(sizes, group.payload)
    ranks = np.zeros((block, width), np.int64)
    for step in range(min(block, group.count)):
        n = width if step < group.count - (width - 1) * block else width - 1
        second, first, table = model.predict(n)
        at = reader.position(slice(0, n), TOTAL_BITS)
        passed = np.ascontiguousarray(table.T)[1:] <= at.astype(np.int16)
        event = passed.view(np.int8).sum(axis=0, dtype=np.int8).astype(np.int64)
        reader.take(slice(0, n), *model.interval(table, event))
        rank = np.where(event == 0, second, first).astype(np.int64)
        rank[event == 2] = 0
        literal = np.flatnonzero(event > 2)
        bits = event[literal] - 2
        value = np.int64(1) << bits
        if classes > 17:
            more = bits > 16
            high = reader.position(literal[more], bits[more] - 16)
            reader.take(literal[more], high, np.int64(1))
            value[more] += high << 16
            bits = np.minimum(bits, 16)
        rest = reader.position(literal, bits)
        reader.take(literal, rest, np.int64(1))
        rank[literal] = value + rest - 1
        ranks[step, :n] = rank
        model.update(n, event, rank)
    ids = ranked[ranks.T.ravel()[:group.count]] if group.count else ranked
    if _checksums(ids, block) != group.checksums:
        raise ValueError("a block of token ids doesn't match its checksum")
    return ids
