"""A quadtree over a grid of terms and documents whose cells know the highest impact in them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tessera.llm.array_bytes import pack_arrays, unpack_arrays

_BATCH = 512
_ONES = np.array([i.bit_count() for i in range(16)], np.int64)
# How many of a cell's quadrants are taken before quadrant q.
_BEFORE = np.array([[(i & ((1 << q) - 1)).bit_count() for q in range(4)] for i in range(16)], np.int64)


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Put a zero bit before each of the 32 low bits."""
    out = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        out = (out | out << np.uint64(shift)) & np.uint64(mask)
    return out


@dataclass
class ImpactTreap:
    """Cells level by level from the whole grid down to single places; only cells that hold an impact exist.

    ``taken`` has four bits a cell, for its quadrants: the low bit of a quadrant
    chooses the later documents, the high one the later terms. Counting those
    bits leads to a cell's children. ``highest`` is the highest impact in a cell.
    Cell 0 stands for all that don't exist, and cell 1 is the whole grid.
    """

    depth: int
    taken: np.ndarray
    first: np.ndarray
    highest: np.ndarray

    @staticmethod
    def build(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> bytes:
        """Pack the grid with these impacts, at least one and each above 0; a cell keeps how far it is below the cell around it."""
        depth = max(1, int(max(rows.max(), columns.max())).bit_length())
        places = _spread_bits(rows) << np.uint64(1) | _spread_bits(columns)
        order = np.argsort(places)
        places, highest = places[order], impacts[order]
        taken, below = [], []
        for _ in range(depth):
            outer = places >> np.uint64(2)
            starts = np.flatnonzero(np.concatenate([[True], outer[1:] != outer[:-1]]))
            taken.append(np.bitwise_or.reduceat(np.uint8(1) << (places & np.uint64(3)).astype(np.uint8), starts))
            around = np.maximum.reduceat(highest, starts)
            below.append(np.repeat(around, np.diff(np.append(starts, len(places)))) - highest)
            places, highest = outer[starts], around
        return pack_arrays({"taken": np.concatenate(taken[::-1]), "below": np.concatenate([highest, *below[::-1]]).astype(np.uint32), "depth": np.array(depth)})

    @classmethod
    def load(cls, data: bytes) -> ImpactTreap:
        held = unpack_arrays(data)
        depth, below = int(held["depth"]), held["below"].astype(np.int64)
        taken = np.zeros(len(below) + 1, np.uint8)
        taken[1 : len(held["taken"]) + 1] = held["taken"]
        ones = _ONES[taken]
        first = 2 + np.cumsum(ones) - ones
        highest = np.zeros(len(taken), np.int64)
        highest[1], start, end = below[0], 1, 2
        for _ in range(depth):
            after = end + int(ones[start:end].sum())
            highest[end:after] = np.repeat(highest[start:end], ones[start:end]) - below[end - 1 : after - 1]
            start, end = end, after
        return cls(depth, taken, first, highest)

    def best(self, rows: np.ndarray, weights: np.ndarray, top: Top, ids: np.ndarray) -> None:
        """Offer ``top`` every document (column) whose weighted impacts in these rows may be high enough.

        All rows go down together over ranges of documents. A range's bound is
        the weighted sum of the highest impacts around its rows; the ranges with
        the highest bounds are halved first, and those below the lowest score
        in ``top`` never.
        """
        level, column = np.zeros(1, np.int64), np.zeros(1, np.int64)
        cells, bound = np.ones((1, len(rows)), np.int64), np.full(1, np.iinfo(np.int64).max)
        while True:
            hopeful = np.flatnonzero(bound >= top.least)
            if not len(hopeful):
                return
            if len(hopeful) > _BATCH:
                chosen = np.argpartition(-bound[hopeful], _BATCH)
                chosen, later = hopeful[chosen[:_BATCH]], hopeful[chosen[_BATCH:]]
            else:
                chosen, later = hopeful, hopeful[:0]
            down, at = level[chosen] + 1, cells[chosen]
            lower = (rows[None] >> (self.depth - down)[:, None] & 1) * 2
            taken, first = self.taken[at], self.first[at]
            halves = []
            for half in (0, 1):
                quadrant = lower + half
                inner = np.where(taken >> quadrant & 1, first + _BEFORE[taken, quadrant], 0)
                halves.append((down, column[chosen] * 2 + half, inner, self.highest[inner] @ weights))
            new = [np.concatenate(x) for x in zip(*halves, strict=True)]
            single = new[0] == self.depth
            if single.any():
                found = np.flatnonzero(single & (new[3] >= top.least))
                top.offer(new[3][found], ids[new[1][found]])
            level, column, cells, bound = (np.concatenate([old[later], x[~single]]) for old, x in zip((level, column, cells, bound), new, strict=True))


class Top:
    """The highest scores above 0 so far with their ids; of equal scores the smallest ids."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.scores = self.ids = np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, -scores])[: self.size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.size:
            self.least = max(1, int(self.scores[-1]))
