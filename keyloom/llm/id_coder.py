"""An adaptive range coder for blocks of token ids.

Two contexts predict the next id: the id before it (order 1) and the two ids
before it (order 2). Each context remembers one likely successor and how often it
was right. How far the predictions can be trusted is learned from their successes
so far, for every combination of the two confidences, and mixed into the
probabilities of three outcomes: the order-2 id, the order-1 id, or another one,
which is then coded by the frequencies of all ids so far (order 0).

A block starts from an empty model and carries a checksum, so blocks are coded,
read and checked independently of each other. Inside a block the ids are cut into
equal lanes that advance together and share the model; each step of the coder is
one array operation over all lanes.
"""

from __future__ import annotations

import zlib

import numpy as np

MAX_LANES = 4096
MIN_LANE_IDS = 64
CONTEXT_SLOTS = 1 << 18
CONFIDENCES = 8
OUTCOME_BITS, ID_BITS = 12, 20
LOW_HALF = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)
ORDER_2, ORDER_1, ORDER_0 = 0, 1, 2


class _Model:
    """Predictions and frequencies, learned alike by the encoder and the decoder."""

    def __init__(self, alphabet: int, lanes: int, steps: int) -> None:
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        # An entry is the predicted id times CONFIDENCES, plus the confidence.
        self.order_1, self.order_2 = np.zeros(alphabet, np.int32), np.zeros(CONTEXT_SLOTS, np.int32)
        self.counts = np.zeros(alphabet, np.int64)
        self.outcomes = np.ones((2 * CONFIDENCES**2, 3), np.int64)
        self.seen_ids, self.seen_outcomes = np.empty((steps, lanes), np.int32), np.empty((steps, lanes), np.int16)
        self.step = self.learned = 0
        self.next_refresh = 1
        self._refresh()

    def _refresh(self) -> None:
        """Bring frequencies up to date; done after 1, 2, 4, ... steps."""
        new = slice(self.learned, self.step)
        self.learned = self.step
        self.counts += np.bincount(self.seen_ids[new].ravel(), minlength=len(self.counts))
        self.outcomes += np.bincount(self.seen_outcomes[new].ravel(), minlength=self.outcomes.size).reshape(-1, 3)
        room = (1 << ID_BITS) - len(self.counts)
        widths = 1 + self.counts * room // max(1, int(self.counts.sum()))
        self.id_starts = np.concatenate([[0], np.cumsum(widths)])
        self.id_starts[-1] = 1 << ID_BITS
        self.id_starts = self.id_starts.astype(np.uint64)
        self.id_widths = np.diff(self.id_starts)
        self.id_at = None
        room = (1 << OUTCOME_BITS) - 3
        ends = np.cumsum(1 + self.outcomes * room // self.outcomes.sum(axis=1, keepdims=True), axis=1)
        ends[:, -1] = 1 << OUTCOME_BITS
        starts = np.concatenate([np.zeros_like(ends[:, :1]), ends[:, :-1]], axis=1)
        self.first_end, self.second_end = ends[:, 0].astype(np.uint64), ends[:, 1].astype(np.uint64)
        self.outcome_starts, self.outcome_widths = starts.ravel().astype(np.uint64), (ends - starts).ravel().astype(np.uint64)

    def predict(self) -> None:
        self.slot = (self.before * 0x9E3779B1 + self.last * 0x85EBCA6B) >> 7 & CONTEXT_SLOTS - 1
        self.entry_2, self.entry_1 = self.order_2[self.slot], self.order_1[self.last]
        self.id_2, self.id_1 = self.entry_2 >> 3, self.entry_1 >> 3
        self.trust = ((self.entry_2 & 7) << 3 | self.entry_1 & 7) + (self.id_1 == self.id_2) * CONFIDENCES**2

    def id_of(self, place: np.ndarray) -> np.ndarray:
        """The id whose order-0 interval holds each place."""
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.id_widths.astype(np.int64))
        return self.id_at[place]

    @staticmethod
    def _learned(entry: np.ndarray, right: np.ndarray, ids: np.ndarray) -> np.ndarray:
        trust = entry & 7
        return np.where(right, entry + (trust < 7), np.where(trust > 0, entry - 1, ids))

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        short = ids.astype(np.int32)
        fresh = short << 3
        self.order_2[self.slot] = self._learned(self.entry_2, self.id_2 == short, fresh)
        self.order_1[self.last] = self._learned(self.entry_1, self.id_1 == short, fresh)
        self.seen_ids[self.step], self.seen_outcomes[self.step] = ids, outcome
        self.before, self.last = self.last, ids
        self.step += 1
        if self.step == self.next_refresh:
            self._refresh()
            self.next_refresh *= 2


class _Writer:
    """Range encoders, one per lane; ``carry`` into written words is settled at the end."""

    def __init__(self, lanes: int, steps: int) -> None:
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
        self.words, self.used = np.zeros((steps // 4 + 4, lanes), np.uint64), np.zeros(lanes, np.int64)
        self.free = len(self.words)

    def put(self, lanes, start: np.ndarray, width: np.ndarray, bits: int) -> None:
        unit = self.range[lanes] >> np.uint64(bits)
        before = self.low[lanes]
        low, size = before + unit * start, unit * width
        over = np.flatnonzero(low < before)
        short = np.flatnonzero(size <= LOW_HALF)
        if isinstance(lanes, slice):
            over_lanes, short_lanes = over, short
        else:
            over_lanes, short_lanes = lanes[over], lanes[short]
        self.words[self.used[over_lanes] - 1, over_lanes] += np.uint64(1)
        self.words[self.used[short_lanes], short_lanes] += low[short] >> HALF
        self.used[short_lanes] += 1
        low[short] <<= HALF
        size[short] <<= HALF
        self.low[lanes], self.range[lanes] = low, size
        self.free -= 1  # a call writes at most one word per lane
        if self.free < 3:
            self.free = len(self.words) - int(self.used.max())
            if self.free < 3:
                self.words = np.concatenate([self.words, np.zeros_like(self.words)])
                self.free = len(self.words) // 2

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Words per lane, and all words, lane after lane."""
        lanes = np.arange(len(self.low))
        for part in (self.low >> HALF, self.low & LOW_HALF):
            self.words[self.used, lanes] += part
            self.used += 1
        for row in range(self.used.max() - 1, 0, -1):
            self.words[row - 1] += self.words[row] >> HALF
        words = (self.words[:self.used.max()] & LOW_HALF).astype("<u4").T
        return self.used.astype("<u4"), words[np.arange(words.shape[1]) < self.used[:, None]]


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids (0 to 2**18 - 1) into one self-contained block."""
    ids = np.asarray(ids, np.int64)
    alphabet = int(ids.max(initial=0)) + 1
    if len(ids) and (ids.min() < 0 or alphabet > 1 << 18):
        raise ValueError("token ids must be from 0 to 262143")
    lanes = max(1, min(MAX_LANES, len(ids) // MIN_LANE_IDS))
    steps = -(-len(ids) // lanes)
    grid = np.ascontiguousarray(np.pad(ids, (0, lanes * steps - len(ids))).reshape(lanes, steps).T)
    model, writer, everywhere = _Model(alphabet, lanes, steps), _Writer(lanes, steps), slice(None)
    for row in grid:
        model.predict()
        missed_2 = row != model.id_2
        missed = missed_2 & (row != model.id_1)
        outcome = 3 * model.trust + missed_2 + missed  # ORDER_2, ORDER_1 or ORDER_0
        writer.put(everywhere, model.outcome_starts[outcome], model.outcome_widths[outcome], OUTCOME_BITS)
        others = np.flatnonzero(missed)
        writer.put(others, model.id_starts[row[others]], model.id_widths[row[others]], ID_BITS)
        model.learn(row, outcome)
    used, words = writer.finish()
    body = np.array([len(ids), alphabet, lanes], "<u4").tobytes() + used.tobytes() + words.tobytes()
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if its bytes are damaged."""
    body = memoryview(block)[4:]
    if zlib.crc32(body) != int.from_bytes(block[:4], "little"):
        raise ValueError("the block's checksum does not match its content")
    count, alphabet, lanes = np.frombuffer(body[:12], "<u4").astype(int).tolist()
    steps = -(-count // lanes)
    used = np.frombuffer(body, "<u4", lanes, 12).astype(np.int64)
    words = np.append(np.frombuffer(body, "<u4", offset=12 + 4 * lanes), 0).astype(np.uint64)
    at = np.cumsum(used) - used
    code, size = words[at] << HALF | words[at + 1], np.full(lanes, ~np.uint64(0))
    at += 2
    model, grid = _Model(alphabet, lanes, steps), np.empty((steps, lanes), np.int64)

    def take(which, start: np.ndarray, width: np.ndarray, unit: np.ndarray) -> None:
        rest, left = code[which] - unit * start, unit * width
        short = np.flatnonzero(left <= LOW_HALF)
        short_lanes = short if isinstance(which, slice) else which[short]
        rest[short] = rest[short] << HALF | words[at[short_lanes]]
        left[short] <<= HALF
        at[short_lanes] += 1
        code[which], size[which] = rest, left

    everywhere = slice(None)
    for step in range(steps):
        model.predict()
        unit = size >> np.uint64(OUTCOME_BITS)
        place = np.minimum(code // unit, np.uint64((1 << OUTCOME_BITS) - 1))
        kind = (place >= model.first_end[model.trust]).astype(np.int64) + (place >= model.second_end[model.trust])
        outcome = kind + 3 * model.trust
        take(everywhere, model.outcome_starts[outcome], model.outcome_widths[outcome], unit)
        row = np.where(kind == ORDER_2, model.id_2, model.id_1).astype(np.int64)
        others = np.flatnonzero(kind == ORDER_0)
        unit = size[others] >> np.uint64(ID_BITS)
        ids = model.id_of(np.minimum(code[others] // unit, np.uint64((1 << ID_BITS) - 1)).astype(np.int64))
        take(others, model.id_starts[ids], model.id_widths[ids], unit)
        row[others] = ids
        grid[step] = row
        model.learn(row, outcome)
    return grid.T.ravel()[:count]
