"""Split rotated unit vectors into coordinate blocks, each with a grid index for range joins.

Unit vectors with cosine similarity of at least c are within a squared distance of 2(1 - c). That
distance is a sum over coordinate blocks, so at least one block stays within its proportional share,
its distance budget. A random rotation spreads the variance evenly across blocks.

Rotated vectors are quantized to integers, and the budgets allow for the rounding error. All
comparisons are then exact, so every task assigns a pair to the same block and cell.
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np

_UNIT = 2.0**20
_STRIP_ROWS = 64
# The standard normal density near the mean, where most cut points lie.
_DENSITY = 0.38


class Subspaces:
    """Block grids for ``population`` vectors of ``dims`` dimensions, sized for ``cell_rows``.

    A *cell* id also encodes its block. A vector is assigned to every cell within half the block's
    radius, so two vectors within the distance budget always share the cell of their midpoint.
    """

    def __init__(
        self,
        dims: int,
        population: int,
        min_cosine: float,
        block_dims: int,
        cell_rows: int,
    ):
        rotation, _ = np.linalg.qr(
            np.random.default_rng(dims).standard_normal((dims, dims))
        )
        self._rotation = np.rint(rotation * _UNIT)
        self.blocks = np.array_split(np.arange(dims), math.ceil(dims / block_dims))
        max_distance = math.sqrt(2 * (1 - min_cosine)) * _UNIT + 4 * dims
        self._budgets = [
            math.ceil(max_distance**2 * len(block) / dims) for block in self.blocks
        ]
        stddev = _UNIT / math.sqrt(dims)
        radius = math.sqrt(self._budgets[0]) / stddev
        self._cuts = [
            np.rint(
                [NormalDist(0, stddev).inv_cdf(cut / count) for cut in range(1, count)]
            )
            for count in _compute_interval_counts(
                len(self.blocks[-1]), radius, population / cell_rows
            )
        ]

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize finite, nonzero vectors to integer points."""
        unit_vectors = np.rint(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * _UNIT
        )
        return np.rint(unit_vectors @ self._rotation / _UNIT)

    def block_of(self, cell: int) -> int:
        """Return the block that a cell belongs to."""
        return cell % len(self.blocks)

    def nearby_cells(
        self, points: np.ndarray, block: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's cell assignments as parallel arrays of cell ids and point indices."""
        point_indices = np.arange(len(points))
        cells = np.zeros(len(points), np.int64)
        sq_distances = np.zeros(len(points))
        for axis, cuts in zip(self.blocks[block], self._cuts):
            coords = points[point_indices, axis][:, None]
            gaps = np.maximum(
                np.append(-np.inf, cuts) - coords, coords - np.append(cuts, np.inf)
            ).clip(0)
            next_sq_distances = sq_distances[:, None] + gaps**2
            rows, intervals = np.nonzero(next_sq_distances <= self._budgets[block] / 4)
            point_indices = point_indices[rows]
            sq_distances = next_sq_distances[rows, intervals]
            cells = cells[rows] * (len(cuts) + 1) + intervals
        return cells * len(self.blocks) + block, point_indices

    def midpoint_cells(
        self, points: np.ndarray, left: np.ndarray, right: np.ndarray, block: int
    ) -> np.ndarray:
        """Return the block's cell containing the midpoint of each pair of indexed points."""
        cells = np.zeros(len(left), np.int64)
        for axis, cuts in zip(self.blocks[block], self._cuts):
            midpoints = (points[left, axis] + points[right, axis]) / 2
            cells = cells * (len(cuts) + 1) + np.searchsorted(cuts, midpoints)
        return cells * len(self.blocks) + block

    def sweep(
        self, points: np.ndarray, sides: np.ndarray | None, block: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sweep a block's last axis, yielding strips of points and the candidates in range on it.

        With ``sides``, strips come from one side of the join and candidates from the other.
        Otherwise, the candidates are the strip itself and the points after it.
        """
        coords = points[:, self.blocks[block][-1]]
        radius = math.isqrt(self._budgets[block]) + 1
        order = coords.argsort(kind="stable")
        left, right = (
            [order] * 2 if sides is None else (order[sides[order] == s] for s in (0, 1))
        )
        right_coords = coords[right]
        for start in range(0, len(left), _STRIP_ROWS):
            strip = left[start : start + _STRIP_ROWS]
            first, end = np.searchsorted(
                right_coords, coords[strip[[0, -1]]] + [-radius, radius]
            )
            yield strip, right[start if sides is None else first : end]

    def within_budget(
        self, points: np.ndarray, rows: np.ndarray, columns: np.ndarray, block: int
    ) -> np.ndarray:
        """Return a ``rows`` by ``columns`` mask of point pairs within a block's distance budget."""
        axes = slice(self.blocks[block][0], self.blocks[block][-1] + 1)
        left = points[rows, axes]
        right = points[columns, axes]
        thresholds = self._budgets[block] - (left**2).sum(axis=1)
        return (right**2).sum(axis=1) - (2 * left) @ right.T <= thresholds[:, None]


def _compute_interval_counts(
    num_axes: int, radius: float, split_factor: float
) -> list[int]:
    """Choose the interval count per axis so that cells hold 1 / ``split_factor`` of the points.

    ``radius`` is in standard deviations. Intervals narrower than that would mostly replicate points.
    """

    def fraction_per_interval(count: int) -> float:
        return (1 + (count - 1) * radius * _DENSITY) / count

    counts = [1] * num_axes
    max_intervals = 1 // (radius * _DENSITY)
    while (
        split_factor * math.prod(map(fraction_per_interval, counts)) > 1
        and min(counts) < max_intervals
    ):
        counts[counts.index(min(counts))] += 1
    return counts
