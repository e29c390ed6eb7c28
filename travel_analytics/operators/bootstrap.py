"""Resampled (bootstrap) confidence bands for the score regression and the group means.

A Poisson bootstrap: every row enters replicate b with a weight drawn from
Poisson(1), which approximates resampling with replacement without ever
materialising a resample.  The weight is a deterministic function of
(seed, seq, b), so results are reproducible and independent of
partitioning.

Rows are sorted by route, slot and weekday over all tasks.  A task keeps the
weighted sums of the groups it is reading and turns them into a band when the
group ends.  Only a group that reaches the first or last row of a task may go on
in another one; its sums are shuffled and finished there.  So sums are never
stored for all groups, which would take thousands of numbers for each of them,
and a group of any size may span tasks.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from travel_analytics.config import WEEKDAYS
from travel_analytics.session import materialize

DEFAULT_REPLICATES = 1000
DEFAULT_POINTS = 100
LEVEL = 0.95
TAILS = ((1 - LEVEL) / 2, (1 + LEVEL) / 2)

# The order of the rows.
ORDER = ("route_id", "departure", "day")

# Targets with the columns that form their groups in a route, and how many columns
# of ORDER are the same from a group's first row to its last.
TARGETS = {"regression": ((), 1), "weekday_mean": (("day",), 1), "slot_mean": (("departure",), 2),
           "slot_weekday_mean": (("departure", "day"), 3)}

# Rows whose weights are drawn together; bounds the memory of a task.
BLOCK_ROWS = 128

# Output rows that a task hands on together.
OUTPUT_ROWS = 5000

_BITS = 53


def _poisson_steps() -> np.ndarray:
    """P(K <= k) of Poisson(1) for k = 0, 1, ... as 53-bit integers, as far as they differ from 1."""
    steps, total, k = [], 0.0, 0
    while True:
        total += math.exp(-1.0) / math.factorial(k)
        step = round(total * 2**_BITS)
        if step >= 2**_BITS or (steps and step == steps[-1]):
            return np.array(steps, np.uint64)
        steps.append(step)
        k += 1


_STEPS = _poisson_steps()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (multiply and shift)."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    high = x >> np.uint64(32)
    x ^= high
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= np.right_shift(x, np.uint64(32), out=high)
    return x


def poisson_weights(seed: int, seq: np.ndarray, replicates: int) -> np.ndarray:
    """Poisson(1) weights, a row for each seq and a column for each replicate."""
    rows = _mixed(seq.astype(np.int64).view(np.uint64) + _mixed(np.array([seed + 1], np.uint64)))
    columns = _mixed(np.arange(1, replicates + 1, dtype=np.uint64))
    draw = _mixed(rows[:, None] ^ columns[None, :]).ravel()
    steps = _STEPS << np.uint64(64 - _BITS)  # only the upper bits of a draw count
    weight = (draw >= steps[0]).view(np.int8)
    weight += (draw >= steps[1]).view(np.int8)
    high = np.flatnonzero(draw >= steps[2])  # one in twelve
    weight[high] = np.searchsorted(steps, draw[high], "right")
    return weight.reshape(len(seq), replicates).astype(np.float64)


def _tails(values: np.ndarray) -> np.ndarray:
    """The percentiles TAILS of each column, linearly interpolated."""
    ordered = np.sort(values, axis=0)
    below, share = zip(*(divmod(t * (len(values) - 1), 1) for t in TAILS))
    low = np.array(below, int)
    share = np.array(share).reshape(-1, *[1] * (values.ndim - 1))
    a, b = ordered[low], ordered[np.minimum(low + 1, len(values) - 1)]
    return np.where(a == b, a, a * (1 - share) + b * share)


class Sums:
    """Sums of some rows of a group: weighted ones for each replicate, and moments of the rows themselves.

    `weighted` has a row for each of w, wx, wy, wxx, wxy; `moments` is n, the sums of x and y,
    the centred sums of xx and xy, and the smallest and largest x.
    """

    def __init__(self, weighted: np.ndarray, moments: np.ndarray):
        self.weighted, self.moments = weighted, moments

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> Sums:
        n = len(x)
        sum_x, sum_y = x.sum(), y.sum()
        dx, dy = x - sum_x / n, y - sum_y / n
        return cls(np.array([np.ones(n), x, y, x * x, x * y]) @ weights,
                   np.array([n, sum_x, sum_y, dx @ dx, dx @ dy, x.min(), x.max()]))

    def __add__(self, other: Sums) -> Sums:
        (n, x, y, xx, xy, low, high), (m, u, v, uu, uv, low2, high2) = self.moments, other.moments
        dx, dy, both = u / m - x / n, v / m - y / n, n * m / (n + m)
        return Sums(self.weighted + other.weighted, np.array([
            n + m, x + u, y + v, xx + uu + dx * dx * both, xy + uv + dx * dy * both,
            min(low, low2), max(high, high2)]))

    def to_bytes(self) -> bytes:
        return np.concatenate([self.moments, self.weighted.ravel()]).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Sums:
        numbers = np.frombuffer(data)
        return cls(numbers[7:].reshape(5, -1), numbers[:7])


def _line_band(sums: Sums, points: int) -> list[tuple]:
    """The regression band: point, travel time, estimate, lower, upper, replicates."""
    n, sum_x, sum_y, xx, xy, low, high = sums.moments
    if n < 3 or low == high:
        return []
    sw, swx, swy, swxx, swxy = sums.weighted[:, sums.weighted[0] > 0]
    sxx, sxy = swxx - swx * swx / sw, swxy - swx * swy / sw
    line = sxx > 1e-12
    if not line.any():
        return []
    slope, middle_x, middle_y = (sxy[line] / sxx[line])[:, None], (swx / sw)[line, None], (swy / sw)[line, None]
    x = low + (high - low) * np.arange(points) / (points - 1)
    lower, upper = _tails(middle_y + slope * (x - middle_x))
    estimate = sum_y / n + xy / xx * (x - sum_x / n)
    return [*zip(range(points), x.tolist(), estimate.tolist(), lower.tolist(), upper.tolist(),
                 [int(line.sum())] * points)]


def _mean_band(sums: Sums) -> list[tuple]:
    """The band of a group's mean travel time, in the columns of `_line_band`."""
    sw, swx = sums.weighted[:2, sums.weighted[0] > 0]
    if not len(sw):
        return []
    lower, upper = _tails(swx / sw)
    return [(None, None, float(sums.moments[1] / sums.moments[0]), float(lower), float(upper), len(sw))]


def _band(group: tuple, sums: Sums, points: int) -> list[tuple]:
    """Output rows of a finished group (target, route, weekday, slot)."""
    rows = _line_band(sums, points) if group[0] == "regression" else _mean_band(sums)
    return [(*group, *row, None) for row in rows]


def _runs(batch: pa.RecordBatch, replicates: int, seed: int) -> Iterator[tuple[tuple, Sums]]:
    """Sums of consecutive rows with the same route, slot and weekday, a block at a time."""
    rows = batch.to_pandas()
    keys = rows[list(ORDER)]
    starts = set(np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy()).tolist())
    seq, x, y = (rows[c].to_numpy() for c in ("seq", "travel_time_min", "jam_score"))
    columns = [keys[c].tolist() for c in ORDER]
    for i in range(0, len(rows), BLOCK_ROWS):
        end = min(len(rows), i + BLOCK_ROWS)
        weights = poisson_weights(seed, seq[i:end], replicates)
        cuts = [i, *(k for k in range(i + 1, end) if k in starts), end]
        for a, b in zip(cuts, cuts[1:]):
            yield tuple(c[a] for c in columns), Sums.of(x[a:b], y[a:b], weights[a - i:b - i])


def _groups(key: tuple) -> Iterator[tuple]:
    """The groups (target, route, weekday, slot) that rows of a route, slot and weekday belong to."""
    route, departure, day = key
    for target, (by, _) in TARGETS.items():
        group = (target, route, day if "day" in by else None, departure if "departure" in by else None)
        if ("day" not in by or day in WEEKDAYS) and ("departure" not in by or departure is not None):
            yield group


def _finished(rows: Iterator[tuple[tuple, Sums]], points: int) -> Iterator[tuple]:
    """Bands of the groups that lie within these sorted rows, and sums of those that may go on elsewhere."""
    first = last = None
    current: dict[tuple, Sums] = {}
    for key, sums in rows:
        first = first or key
        if last and key != last:
            for group in [*current]:
                same = TARGETS[group[0]][1]
                if key[:same] != last[:same]:
                    ended = current.pop(group)
                    if last[:same] == first[:same]:
                        yield *group, *[None] * 6, ended.to_bytes()
                    else:
                        yield from _band(group, ended, points)
        for group in _groups(key):
            current[group] = current[group] + sums if group in current else sums
        last = key
    for group, sums in current.items():
        yield *group, *[None] * 6, sums.to_bytes()


def bootstrap_confidence_bands(clean: DataFrame, replicates: int = DEFAULT_REPLICATES,
                               points: int = DEFAULT_POINTS, seed: int = 7) -> DataFrame:
    """Percentile bootstrap bands (95%) around each route's regression line and mean travel times.

    Output rows: target 'regression' (one per route and grid point, with its
    travel time), 'weekday_mean', 'slot_mean' and 'slot_weekday_mean' (one per
    route and group).  `estimate` is the full-sample value; `lower` and `upper`
    are the 2.5th and 97.5th percentiles over the replicates that drew a row.
    """
    kind = clean.schema["route_id"].dataType
    schema = (f"target string, route_id {kind.simpleString()}, day string, departure string, point int, "
              "travel_time_min double, estimate double, lower double, upper double, replicates bigint, sums binary")
    arrow = pa.schema([("target", pa.string()), ("route_id", to_arrow_type(kind)), ("day", pa.string()),
                       ("departure", pa.string()), ("point", pa.int32()),
                       *[(c, pa.float64()) for c in ("travel_time_min", "estimate", "lower", "upper")],
                       ("replicates", pa.int64()), ("sums", pa.binary())])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _finished((run for batch in batches for run in _runs(batch, replicates, seed)), points)
        while some := [*islice(rows, OUTPUT_ROWS)]:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*some), arrow.types)], schema=arrow)

    def join(parts: pa.Table) -> pa.Table:
        """Finish a group from the sums of all tasks that had rows of it."""
        group = tuple(parts[c][0].as_py() for c in arrow.names[:4])
        rows = _band(group, functools.reduce(Sums.__add__, map(Sums.from_bytes, parts["sums"].to_pylist())), points)
        return pa.Table.from_arrays([*map(pa.array, zip(*rows), arrow.types)], schema=arrow) if rows else (
            arrow.empty_table())

    rows = (clean.where("route_id IS NOT NULL").select(*ORDER, "seq", "travel_time_min", "jam_score")
            .repartitionByRange(*ORDER, "seq").sortWithinPartitions(*ORDER))
    found = materialize(rows.mapInArrow(reduce, schema))
    spanning = found.where("sums IS NOT NULL").groupBy(*arrow.names[:4]).applyInArrow(join, schema)
    return found.where("sums IS NULL").union(spanning).select(
        "route_id", "target", "day", "departure", "point", "travel_time_min", "estimate", "lower", "upper", "replicates")
