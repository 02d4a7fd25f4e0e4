"""A kd-tree for low-dimensional points."""

from collections.abc import Iterator

import numpy as np

INITIAL_LEAVES = 4
INITIAL_BATCH_SIZE = 32
MAX_BATCH_SIZE = 512


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def box_distances(point: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Return the squared distance from a point to each bounding box."""
    return squared_norms(point.clip(lows, highs) - point)


def split_points(
    points: np.ndarray, depth: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Split the points ``depth`` levels deep, each time at the median of the widest axis.

    Returns the leaves and the axis and threshold of each split. Node 1 is the root, and node n has
    children 2n and 2n + 1. There must be at least as many points as leaves.
    """
    leaves = [np.arange(len(points))]
    axes = [0]
    thresholds = [0.0]
    for _ in range(depth):
        parents, leaves = leaves, []
        for indices in parents:
            axis = np.ptp(points[indices], axis=0).argmax()
            mid = len(indices) // 2
            indices = indices[np.argpartition(points[indices, axis], mid)]
            leaves += [indices[:mid], indices[mid:]]
            axes.append(axis)
            thresholds.append(points[indices[mid], axis])
    return leaves, np.array(axes), np.array(thresholds)


def assign_leaves(
    points: np.ndarray, axes: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each point's leaf index, given the splits from :func:`split_points`."""
    nodes = np.ones(len(points), np.intp)
    rows = np.arange(len(points))
    for _ in range(len(axes).bit_length() - 1):
        nodes = 2 * nodes + (points[rows, axes[nodes]] >= thresholds[nodes])
    return nodes - len(axes)


class KdTree:
    """A kd-tree whose leaves each hold at most ``leaf_size`` points and have a bounding box."""

    def __init__(self, points: np.ndarray, leaf_size: int = 64):
        self.points = points
        self.leaves, _, _ = split_points(
            points, ((len(points) - 1) // leaf_size).bit_length()
        )
        self.lows = np.array([points[leaf].min(axis=0) for leaf in self.leaves])
        self.highs = np.array([points[leaf].max(axis=0) for leaf in self.leaves])

    def nearest_first(self, target: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Yield batches of point indices, nearest first, each with its minimum squared distance.

        Leaves are visited in order of bounding box distance. A point is yielded once no
        unvisited leaf can contain a nearer one.
        """
        bounds = box_distances(target, self.lows, self.highs)
        unvisited = np.argsort(bounds)
        pending = np.empty(0, np.intp)
        distances = np.empty(0)
        num_leaves, batch_size = INITIAL_LEAVES, INITIAL_BATCH_SIZE
        while len(unvisited):
            indices = np.concatenate(
                [self.leaves[leaf] for leaf in unvisited[:num_leaves]]
            )
            unvisited, num_leaves = unvisited[num_leaves:], 4 * num_leaves
            pending = np.concatenate([pending, indices])
            distances = np.concatenate(
                [distances, squared_norms(self.points[indices] - target)]
            )
            order = np.argsort(distances)
            pending = pending[order]
            distances = distances[order]
            num_ready = np.searchsorted(
                distances, bounds[unvisited[0]] if len(unvisited) else np.inf
            )
            while num_ready:
                count = min(batch_size, num_ready)
                yield distances[0], pending[:count]
                pending = pending[count:]
                distances = distances[count:]
                num_ready = num_ready - count
                batch_size = min(2 * batch_size, MAX_BATCH_SIZE)
