"""Balanced clustering of unit vectors and a graph index for nearest-centroid search."""

from dataclasses import dataclass

import numpy as np

from roadtoll.llm.arrays import get_positions_in_runs, find_run_starts
from roadtoll.llm.vectors import l2_normalise

_SPLIT_ROUNDS = 8
_NEAR_LINKS = 16
_BEAM_WIDTH = 24
_CENTROID_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 4096

# Added to every distance so that ratios to the nearest distance are defined and not dominated by rounding error.
_MIN_DISTANCE = 1e-5


def cosine_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine distance (half the squared Euclidean distance) between unit vectors."""
    return 1 + _MIN_DISTANCE - np.einsum("...d,...d->...", a, b)


def fit_balanced_centroids(sample: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Return the unit centroids of `n_clusters` equal-sized clusters, fitted by recursive 2-means bisection."""
    if n_clusters == 1:
        return [l2_normalise(sample.sum(axis=0))]
    split_idx = len(sample) * (n_clusters // 2) // n_clusters
    direction = sample[0] - sample[-1]
    for _ in range(_SPLIT_ROUNDS):
        low, high = np.split(
            sample[np.argsort(sample @ direction, kind="stable")], [split_idx]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return fit_balanced_centroids(low, n_clusters // 2) + fit_balanced_centroids(
        high, n_clusters - n_clusters // 2
    )


@dataclass(frozen=True)
class CentroidGraph:
    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build a nearest-neighbour graph, with skip links at index offsets 1, 2, 4, ... to keep it connected."""
        n_centroids = len(centroids)
        batches = np.split(
            centroids, range(_CENTROID_BATCH_SIZE, n_centroids, _CENTROID_BATCH_SIZE)
        )
        n_neighbours = min(_NEAR_LINKS + 1, n_centroids)
        neighbours = [
            np.argpartition(-batch @ centroids.T, n_neighbours - 1, axis=1)[
                :, :n_neighbours
            ].copy()
            for batch in batches
        ]
        skip_links = (
            np.arange(n_centroids)[:, None] + 2 ** np.arange(n_centroids.bit_length())
        ) % n_centroids
        return cls(centroids, np.hstack([np.vstack(neighbours), skip_links]))

    def search(
        self, vectors: np.ndarray, ratio: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the centroids within `ratio` times each vector's nearest-centroid distance.

        Runs a batched beam search: each vector keeps its best centroids, plus any within the ratio, and expands their
        links until no new candidates appear. Returns vector indices, centroid indices and distances, nearest first.
        """
        n_centroids = len(self.centroids)
        entry_points = np.unique(
            np.linspace(0, n_centroids - 1, _BEAM_WIDTH).astype(np.int64)
        )
        visited = frontier = (
            np.arange(len(vectors))[:, None] * n_centroids + entry_points
        ).ravel()
        beam = frontier[:0]
        distances = np.empty(0, np.float32)
        while len(frontier):
            n_previous = len(beam)
            beam = np.concatenate([beam, frontier])
            distances = np.concatenate(
                [distances, self._distances(vectors, *np.divmod(frontier, n_centroids))]
            )
            order = np.lexsort((distances, beam // n_centroids))
            rank = get_positions_in_runs(beam[order] // n_centroids)
            is_near = (
                distances[order]
                <= ratio * distances[order[np.arange(len(order)) - rank]]
            )
            in_beam = is_near | (rank < _BEAM_WIDTH)
            beam = beam[order[in_beam]]
            distances = distances[order[in_beam]]
            is_near = is_near[in_beam]
            is_new = order[in_beam] >= n_previous
            vector_idx, centroid_idx = np.divmod(beam[is_new], n_centroids)
            frontier = np.sort(
                vector_idx[:, None] * n_centroids + self.links[centroid_idx], axis=None
            )
            frontier = np.setdiff1d(
                frontier[find_run_starts(frontier)], visited, assume_unique=True
            )
            visited = np.concatenate([visited, frontier])
        return *np.divmod(beam[is_near], n_centroids), distances[is_near]

    def postings(
        self, vectors: np.ndarray, ratio: float, max_replicas: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return vector and centroid indices assigning each vector to its nearest posting list, plus boundary replicas.

        A replica is skipped if its centroid is closer to the preceding candidate centroid than to the vector, since
        the two posting lists will usually be probed together.
        """
        vector_idx, centroid_idx, distances = self.search(vectors, ratio)
        rank = get_positions_in_runs(vector_idx)
        is_separated = (
            cosine_distance(
                self.centroids[centroid_idx], self.centroids[np.roll(centroid_idx, 1)]
            )
            >= distances
        )
        is_assigned = (rank == 0) | (is_separated & (rank < max_replicas))
        return vector_idx[is_assigned], centroid_idx[is_assigned]

    def _distances(
        self, vectors: np.ndarray, vector_idx: np.ndarray, centroid_idx: np.ndarray
    ) -> np.ndarray:
        batches = (
            slice(start, start + _PAIR_BATCH_SIZE)
            for start in range(0, len(vector_idx), _PAIR_BATCH_SIZE)
        )
        return np.concatenate(
            [
                cosine_distance(
                    vectors[vector_idx[batch]], self.centroids[centroid_idx[batch]]
                )
                for batch in batches
            ]
        )
