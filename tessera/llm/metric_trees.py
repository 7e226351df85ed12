"""Metric trees built middle-out from anchors, which assign many points to their nearest entries at once."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

import numpy as np

from tessera.llm.array_bytes import pack_arrays, unpack_arrays

LEAF_POINTS = 32


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def _anchor_groups(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Deal the rows to about as many anchors as each will have rows, every row to its nearest anchor.

    The row farthest from its anchor becomes the next one. Only rows farther
    from their anchor than half the way to the new one can change over.
    """
    x = points[rows]
    anchors, owner, far = [0], np.zeros(len(rows), np.int64), _distances(x, x[0])
    while len(anchors) ** 2 < len(rows) and far.max() > 0:
        new = int(far.argmax())
        near = np.flatnonzero(2 * far >= _distances(x[anchors], x[new])[owner])
        distance = _distances(x[near], x[new])
        closer = distance < far[near]
        owner[near[closer]], far[near[closer]] = len(anchors), distance[closer]
        anchors.append(new)
    return [rows[owner == i] for i in range(len(anchors))]


@dataclass
class _Ball:
    centre: np.ndarray
    radius: float
    count: int
    children: tuple[_Ball, _Ball] | None = None
    rows: np.ndarray | None = None


def _enclose(a: _Ball, b: _Ball) -> _Ball:
    centre = (a.centre * a.count + b.centre * b.count) / (a.count + b.count)
    radius = max(math.dist(centre, c.centre) + c.radius for c in (a, b))
    return _Ball(centre, radius, a.count + b.count, (a, b))


def _grow(points: np.ndarray, rows: np.ndarray) -> _Ball:
    """The ball of these rows: anchors first, then the balls above them by merging and those below them in the same way."""
    groups = _anchor_groups(points, rows) if len(rows) > LEAF_POINTS else [rows]
    if len(groups) == 1:
        centre = points[rows].mean(axis=0)
        return _Ball(centre, float(_distances(points[rows], centre).max()), len(rows), rows=rows)
    balls = [_grow(points, g) for g in groups]
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    # Width of the ball around each two; merged balls take the first one's place.
    width = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2)) + radii[:, None] + radii[None]
    np.fill_diagonal(width, np.inf)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(width.argmin()), len(balls))
        balls[i] = _enclose(balls[i], balls[j])
        centres[i], radii[i] = balls[i].centre, balls[i].radius
        gone = np.isinf(width[i])
        width[i] = width[:, i] = np.where(gone, np.inf, _distances(centres, centres[i]) + radii + radii[i])
        width[j] = width[:, j] = np.inf
    return balls[i]


@dataclass
class MetricTree:
    """Balls over integer points; ball ``i`` covers the points from ``start[i]`` to ``end[i]``, and ball 0 all of them.

    ``order`` has the row that each point came from. ``sums`` caches the sum of
    a ball's points. ``right`` is a ball's second child, or 0 for a leaf; the
    first child is the next ball.
    """

    points: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    right: np.ndarray
    sums: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> MetricTree:
        """A tree over one or more integer points."""
        balls, rows, right, start = [], [], [], []
        waiting, placed = [(_grow(points.astype(np.float64), np.arange(len(points))), None)], 0
        while waiting:
            ball, parent = waiting.pop()
            if parent is not None:
                right[parent] = len(balls)
            if ball.children:
                waiting += [(ball.children[1], len(balls)), (ball.children[0], None)]
            start.append(placed)
            balls.append(ball)
            right.append(0)
            if ball.rows is not None:
                rows.append(ball.rows)
                placed += len(ball.rows)
        order, start = np.concatenate(rows), np.array(start)
        end = start + [b.count for b in balls]
        before = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], axis=0)])
        return cls(
            points[order], order, np.array([b.centre for b in balls]), np.array([b.radius for b in balls]), start, end, np.array(right), before[end] - before[start]
        )

    def to_bytes(self) -> bytes:
        return pack_arrays({f.name: getattr(self, f.name) for f in fields(self)})

    @classmethod
    def from_bytes(cls, data: bytes) -> MetricTree:
        return cls(**unpack_arrays(data))

    def _owners(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls that one entry wholly owns, with that entry, and the points of no such ball, with theirs.

        From the top down, each ball inherits the entries that are left to its
        parent, and strikes out those that another one beats everywhere in the
        ball. Equally near entries both stay until single points decide.
        """
        target = entries.astype(np.float64)
        apart = np.sqrt(((target[:, None] - target[None]) ** 2).sum(axis=2))
        first = ~np.tril(apart == 0, -1).any(axis=1)
        balls, left = np.zeros(1, np.int64), first[None]
        owned, owner, leaves, candidates = [], [], [], []
        while len(balls):
            square = ((self.centre[balls][:, None] - target[None]) ** 2).sum(axis=2)
            square[~left] = np.inf
            best = square.argmin(axis=1)
            lowest = square[np.arange(len(balls)), best]
            # How far the centre lies on the best entry's side of the plane midway to each other one.
            margin = (square - lowest[:, None]) / (2 * np.maximum(apart[best], 1e-300))
            # The slack is far above rounding errors.
            left = left & (margin <= (self.radius[balls] * (1 + 1e-9) + 1e-6 + 1e-12 * lowest)[:, None])
            left[np.arange(len(balls)), best] = True
            whole = left.sum(axis=1) == 1
            owned.append(balls[whole])
            owner.append(best[whole])
            leaf = ~whole & (self.right[balls] == 0)
            leaves.append(balls[leaf])
            candidates.append(left[leaf])
            inner = ~whole & ~leaf
            balls, left = np.concatenate([balls[inner] + 1, self.right[balls[inner]]]), np.concatenate([left[inner]] * 2)
        leaves, candidates = np.concatenate(leaves), np.concatenate(candidates)
        points = _ranges(self.start[leaves], self.end[leaves])
        candidates = np.repeat(candidates, self.end[leaves] - self.start[leaves], axis=0)
        nearest, lowest = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for i, entry in enumerate(entries):
            some = np.flatnonzero(candidates[:, i])
            square = ((self.points[points[some]] - entry) ** 2).sum(axis=1)
            closer = square < lowest[some]
            nearest[some[closer]], lowest[some[closer]] = i, square[closer]
        return np.concatenate(owned), np.concatenate(owner), points, nearest

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry, the sum and the number of the points nearest to it; of equally near entries the first counts."""
        balls, owner, points, nearest = self._owners(entries)
        sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
        np.add.at(sums, owner, self.sums[balls])
        np.add.at(counts, owner, self.end[balls] - self.start[balls])
        np.add.at(sums, nearest, self.points[points])
        return sums, counts + np.bincount(nearest, minlength=len(entries))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row, its nearest entry and the squared distance to it."""
        balls, owner, points, nearest = self._owners(entries)
        found = np.zeros(len(self.order), np.int64)
        found[_ranges(self.start[balls], self.end[balls])] = np.repeat(owner, self.end[balls] - self.start[balls])
        found[points] = nearest
        entry, error = np.empty_like(found), np.empty_like(found)
        entry[self.order], error[self.order] = found, ((self.points - entries[found]) ** 2).sum(axis=1)
        return entry, error


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, one range after the other."""
    size = end - start
    return np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())
