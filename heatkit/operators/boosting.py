"""Boosted regression trees with absolute loss, on rows spread over tasks.

A tree needs the result of the tree before it, so a Spark job per tree level would spend nearly all its time on
starting jobs. Here every task boosts on its own random share of the rows, many trees at a time, and a round's
trees of all tasks count as one: their mean. Each task holds a bounded number of rows; the number of tasks grows
with the rows. Rounds continue the ensemble so far, so no tree is fitted twice.

The first round fits the labels, each later one the signs of what is left, shrunk by the learning rate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from heatkit.session import ensure_checkpoint_dir

#: Gains below this are rounding errors.
LEAST_GAIN = 1e-9
#: Rounds between two looks at the holdout error.
ROUNDS = 200

#: A task's rows: their bins, labels and predictions so far.
Part = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Trees:
    """Complete binary trees, one per row of each array, ``width`` for each round. Inner node ``i`` sends values
    of ``feature`` up to ``threshold`` to node ``2 i + 1``, others to ``2 i + 2``; ``value`` holds the leaves from
    left to right, and ``gain`` what each inner node took off the squared error. Predictions are sums."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    width: int = 1

    @property
    def rounds(self) -> int:
        return len(self.value) // self.width

    def first(self, rounds: int) -> Trees:
        n = rounds * self.width
        return Trees(self.feature[:n], self.threshold[:n], self.value[:n], self.gain[:n], self.width)

    def steps(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """What each round adds to the predictions for the rows ``x``."""
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for start in range(0, len(self.value), self.width):
            step = np.zeros(len(x))
            for t in range(start, start + self.width):
                at = np.zeros(len(x), "i8")
                while len(at) and at[0] < inner:
                    at = 2 * at + 1 + (x[rows, self.feature[t][at]] > self.threshold[t][at])
                step += self.value[t][at - inner]
            yield step

    def predict(self, x: np.ndarray) -> np.ndarray:
        return sum(self.steps(x), np.zeros(len(x)))


def bin_edges(rows: DataFrame, inputs: Column, bins: int) -> list[np.ndarray]:
    """Per element of ``inputs``, the values at which a tree may split: approximate quantiles, the least value
    included."""
    shares = [i / bins for i in range(bins - 1)]
    # one aggregate by input: Spark takes seconds to plan one for each of hundreds of inputs
    edges = rows.select(F.posexplode(inputs).alias("input", "value")).groupBy("input").agg(F.percentile_approx("value", shares, 1000).alias("edges"))
    return [np.unique(np.asarray(r.edges, "f8")) for r in sorted(edges.collect(), key=lambda r: r.input)]


def best_splits(n: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From the count and sum of every node, feature and bin: each node's best feature, the last bin that goes
    left, the gain, and count and sum of both sides. A node without a gain sends all rows left."""
    nodes, width, bins = n.shape
    left_n, left_s = n.cumsum(axis=2), s.cumsum(axis=2)
    all_n, all_s = left_n[:, :1, -1:], left_s[:, :1, -1:]
    right_n, right_s = all_n - left_n, all_s - left_s
    with np.errstate(all="ignore"):
        gain = left_s**2 / left_n + right_s**2 / right_n - all_s**2 / all_n
    gain = np.where((left_n > 0) & (right_n > 0), gain, 0.0).reshape(nodes, -1)
    best, node = gain.argmax(axis=1), np.arange(nodes)
    gain = gain[node, best]
    best = np.where(gain > LEAST_GAIN, best, bins - 1)
    feature, last = best // bins, best % bins
    sides = [np.stack([a[node, feature, last], b[node, feature, last]], axis=1) for a, b in ((left_n, right_n), (left_s, right_s))]
    return feature, last, np.where(gain > LEAST_GAIN, gain, 0.0), *sides


def with_sibling(counted: np.ndarray, whole: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """Both children of every node, in order, from the histogram of the child that ``smaller`` names (0 or 1)."""
    is_left = (smaller == 0)[:, None, None]
    other = whole - counted
    return np.stack([np.where(is_left, counted, other), np.where(is_left, other, counted)], axis=1).reshape(-1, *whole.shape[1:])


def cells_of(bins: np.ndarray, n_bins: int) -> np.ndarray:
    """Each row's places in a histogram of all features' bins."""
    return bins + np.arange(bins.shape[1]) * n_bins


def histograms(cells: np.ndarray, fitted: np.ndarray, at: np.ndarray, chosen: np.ndarray, shape: tuple, signs: bool) -> list[np.ndarray]:
    """Per node, feature and bin (``shape``): the count of the chosen rows and the sum of ``fitted``."""
    nodes, width, n_bins = shape
    size, values = nodes * width * n_bins, fitted[chosen]
    places = cells[chosen] + at[chosen, None] * (width * n_bins)
    if signs:
        # the signs are summed by counting each side once
        above, below = [np.bincount(places[side].ravel(), minlength=size) for side in (values > 0, values <= 0)]
        return [(above + below).reshape(shape), (above - below).reshape(shape)]
    count = np.bincount(places.ravel(), minlength=size)
    return [count.reshape(shape), np.bincount(places.ravel(), np.repeat(values, width), size).reshape(shape)]


def first_histograms(cells: np.ndarray, count: np.ndarray, fitted: np.ndarray) -> list[np.ndarray]:
    """As ``histograms`` for the signs of all rows in one node, from their ``count``, which all trees share. Only
    the rarer sign is counted."""
    above = fitted > 0
    more = 2 * np.count_nonzero(above) > len(fitted)
    rarer = np.bincount(cells[~above if more else above].ravel(), minlength=count.size).reshape(count.shape)
    return [count, count - 2 * rarer if more else 2 * rarer - count]


def next_tree(part: Part, cells: np.ndarray, count: np.ndarray, edges: Sequence[np.ndarray], depth: int, rate: float, first: bool) -> tuple[Part, tuple]:
    """Fits one more tree: the rows with their new predictions, and the tree. ``cells`` are the rows' ``cells_of``,
    and ``count`` is their histogram."""
    bins, z, guess = part
    every = np.arange(len(z))
    fitted = z if first else np.where(z >= guess, 1.0, -1.0)
    at, tree = np.zeros(len(z), "i8"), []
    n, s = histograms(cells, fitted, at, every >= 0, count.shape, False) if first else first_histograms(cells, count, fitted)
    for level in range(depth):
        feature, last, gain, side_n, side_s = best_splits(n, s)
        tree.append((feature, last, gain))
        at = 2 * at + (bins[every, feature[at]] > last[at])
        if level < depth - 1:
            # The child with fewer rows is counted; the other is what its parent has besides.
            smaller = (side_n[:, 1] < side_n[:, 0]).astype("i8")
            counted = histograms(cells, fitted, at // 2, at % 2 == smaller[at // 2], n.shape, not first)
            n, s = [with_sibling(c, whole, smaller) for c, whole in zip(counted, (n, s))]
    value = (side_s / np.maximum(side_n, 1)).ravel() * (1.0 if first else rate)
    feature, last, gain = [np.concatenate(a) for a in zip(*tree)]
    limit = np.array([edges[f][b] if b < len(edges[f]) else np.inf for f, b in zip(feature, last)])
    return (bins, z, guess + value[at]), (feature, limit, value, gain)


def boost(
    fit: DataFrame,
    holdout: DataFrame | None,
    edges: Sequence[np.ndarray],
    rounds: int,
    patience: int,
    depth: int,
    rate: float,
    tasks: int,
    wanted: Callable[[], int | None] | None = None,
) -> tuple[Trees, list[float]]:
    """Fits up to ``rounds`` rounds to ``fit`` (label ``z`` and inputs ``x``). With a ``holdout``, the second result
    is its mean absolute error after each round, and fitting stops once ``patience`` rounds in a row have not
    lowered it; up to ``ROUNDS`` further rounds may follow the stop. ``wanted`` is for a fit whose number of rounds
    is only found meanwhile: it gives that number, or None as long as it is unknown. Up to ``ROUNDS`` more may
    have been fitted by then."""
    def packed(found: Iterable[Row]) -> Iterator[tuple[Part, list]]:
        found = list(found)
        if found:
            x = np.array([r.x for r in found])
            bins = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1).astype("u2")
            yield (bins, np.array([r.z for r in found]), np.zeros(len(found))), []

    def unpacked(found: Iterable[Row]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        found = list(found)
        if found:
            yield np.array([r.x for r in found]), np.array([r.z for r in found]), np.zeros(len(found))

    def stored(parts: RDD) -> RDD:
        parts = parts.cache()
        parts.checkpoint()
        parts.count()
        return parts

    def grow(state: tuple[Part, list], more: int, first: bool) -> tuple[Part, list]:
        part, trees = state[0], []
        width, n_bins = len(edges), max(len(e) for e in edges) + 1
        cells = cells_of(part[0], n_bins)
        count = np.bincount(cells.ravel(), minlength=width * n_bins).reshape(1, width, n_bins)
        for i in range(more):
            part, tree = next_tree(part, cells, count, edges, depth, rate, first and i == 0)
            trees.append(tree)
        return part, trees

    def scored(held: tuple, new: Trees) -> tuple[tuple, np.ndarray]:
        x, z, guess = held[:3]
        errors = []
        for step in new.steps(x):
            guess = guess + step
            errors.append(np.abs(z - guess).sum())
        return x, z, guess, np.array(errors)

    ensure_checkpoint_dir(fit.sparkSession)
    # dealt out by a hash of the row, so that a repeated fit gives the same trees
    parts = stored(fit.select("z", "x").repartition(tasks, "z", "x").sortWithinPartitions("z", "x").rdd.mapPartitions(packed))
    held = holdout and stored(holdout.select("z", "x").rdd.mapPartitions(unpacked))
    n_held = held.map(lambda h: len(h[1])).sum() if held else 0
    grown, errors, width = [], [], 1
    while True:
        target = wanted and wanted()
        rounds = rounds if target is None else target
        if len(grown) >= rounds * width:
            break
        more, first = min(ROUNDS if held or wanted and target is None else rounds, rounds - len(grown) // width), not grown
        before, parts = parts, stored(parts.map(lambda p, more=more, first=first: grow(p, more, first)))
        before.unpersist()
        found = parts.map(lambda p: (len(p[0][1]), p[1])).collect()
        width, n = len(found), sum(size for size, _ in found)
        # each task's trees count by its share of the rows
        new = [(f, t, v * size / n, g) for r in range(more) for size, trees in found for f, t, v, g in [trees[r]]]
        grown += new
        if held:
            latest = Trees(*[np.array(a) for a in zip(*new)], width)
            before, held = held, stored(held.map(lambda h, new=latest: scored(h, new)))
            before.unpersist()
            errors += (held.map(lambda h: h[3]).sum() / n_held).tolist()
            if stopping_point(errors, patience)[2]:
                break
    for kept in filter(None, (parts, held)):
        kept.unpersist()
    return Trees(*[np.array(a) for a in zip(*grown)], width), errors


def stopping_point(errors: Sequence[float], patience: int) -> tuple[int, int, bool]:
    """Walks the errors of 1, 2, ... trees: the best count up to the stop (the smallest on ties),
    the count at which training stops, and whether ``patience`` counts in a row failed to improve
    on the best before the errors ran out."""
    best = 1
    for count, error in enumerate(errors, 1):
        if error < errors[best - 1]:
            best = count
        elif count - best >= patience:
            return best, count, True
    return best, len(errors), False
