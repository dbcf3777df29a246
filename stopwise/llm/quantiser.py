"""Codebooks for an inverted file index with product-quantised residuals (IVF-PQ).

The coarse quantiser is itself a product of two codebooks, one for each half of a vector (Babenko
and Lempitsky, "The inverted multi-index", 2012). This keeps the inverted lists short for billions
of vectors, while the model sent to executors stays at a few megabytes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from stopwise.llm.arrays import concat_ranges

_SUBSPACE_DIM = 8
_CODEBOOK_SIZE = 256
_POINTS_PER_CENTROID = 24
_K_MEANS_ITERATIONS = 6
_NUM_TRIALS = 1000
_MAX_HUBS = 64
_HUB_SEARCH_ROWS = 2048
_HUB_NEIGHBOURS = 8
_TOLERANCE = 1e-4


def normalize_rows(values: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """L2-normalise flattened vectors of the given `lengths`, then truncate or zero-pad to `width`.

    Truncation never increases a distance, so no candidate pair is lost.
    """
    starts = np.cumsum(lengths) - lengths
    values = values.astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths)
    truncated_lengths = np.minimum(lengths, width)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < truncated_lengths[:, None]] = values[
        concat_ranges(starts, truncated_lengths)
    ]
    return rows


def quantise_int8(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return int8 vectors and their scales. The error per component is at most half the scale."""
    scales = (np.maximum(np.abs(vectors).max(axis=1), _TOLERANCE) / 127).astype(
        np.float32
    )
    return np.rint(vectors / scales[:, None]).astype(np.int8), scales


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser. The `coarse` and `fine` codebooks have shape (subspace, code, dim).

    `probes` is the number of inverted lists searched per query. `hubs` holds the centroids of large
    near-duplicate clusters.
    """

    threshold: float
    coarse: np.ndarray
    fine: np.ndarray
    probes: int
    hubs: np.ndarray

    @staticmethod
    def width_for(dimensions: int) -> int:
        return -(-dimensions // _SUBSPACE_DIM) * _SUBSPACE_DIM

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, threshold: float, recall: float
    ) -> Quantiser:
        """Train about `lists` inverted lists on shuffled unit vectors and tune `probes` to `recall`.

        Training vectors lie closer to their centroids than unseen vectors and need far fewer
        probes, so recall is measured on held-out vectors. If the sample is too small to hold any
        out, every list is probed.
        """
        training, held_out = np.split(
            sample, [len(sample) - min(_NUM_TRIALS, len(sample) // 4)]
        )
        num_centroids = min(int(np.ceil(np.sqrt(lists))), len(training))
        coarse = np.stack(
            [_k_means(half, num_centroids) for half in np.hsplit(training, 2)]
        )
        model = cls(
            threshold,
            coarse,
            coarse,
            1,
            _find_hubs(sample[:_HUB_SEARCH_ROWS], threshold),
        )
        pq_sample = training[: _CODEBOOK_SIZE * _POINTS_PER_CENTROID]
        residuals = pq_sample - model.centres(model.nearest_lists(pq_sample)[:, 0])
        subvectors = np.hsplit(residuals, sample.shape[1] // _SUBSPACE_DIM)
        model = replace(
            model,
            fine=np.stack(
                [_k_means(sub, min(_CODEBOOK_SIZE, len(sub))) for sub in subvectors]
            ),
        )
        if not len(held_out):
            return replace(model, probes=num_centroids**2)

        # Measure recall on the worst case: neighbours exactly at the similarity threshold.
        queries = held_out[np.arange(_NUM_TRIALS) % len(held_out)]
        neighbour_lists = model.nearest_lists(_rotate_randomly(queries, threshold))
        while (model.nearest_lists(queries) == neighbour_lists).any(
            axis=1
        ).mean() < recall:
            model = replace(
                model,
                probes=min(model.probes + 1 + model.probes // 4, num_centroids**2),
            )
        return model

    @property
    def width(self) -> int:
        return 2 * self.coarse.shape[2]

    def centres(self, lists: np.ndarray) -> np.ndarray:
        first, second = np.divmod(lists, self.coarse.shape[1])
        return np.hstack([self.coarse[0, first], self.coarse[1, second]])

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of the lists to probe for each vector, nearest (its own list) first."""
        codebook_size = self.coarse.shape[1]
        ranks = np.arange(1, min(self.probes, codebook_size) + 1)
        # A rank pair can be in the top `probes` only if few enough pairs beat it in both halves.
        rank_pairs = np.nonzero(np.outer(ranks, ranks) <= self.probes)
        lists = distances = 0
        for half, codebook, rank in zip(np.hsplit(vectors, 2), self.coarse, rank_pairs):
            half_distances = _pairwise_squared_distances(half, codebook)
            codes = np.argsort(half_distances, axis=1, kind="stable")[:, rank]
            lists = lists * codebook_size + codes
            distances = distances + np.take_along_axis(half_distances, codes, 1)
        nearest = np.argsort(distances, axis=1, kind="stable")[:, : self.probes]
        return np.take_along_axis(lists, nearest, axis=1)

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of each vector's residual and its L2 reconstruction error."""
        subvectors = np.hsplit(vectors - self.centres(lists), len(self.fine))
        codes = [
            _pairwise_squared_distances(sub, codebook).argmin(axis=1)
            for sub, codebook in zip(subvectors, self.fine)
        ]
        errors = [
            sub - codebook[code]
            for sub, codebook, code in zip(subvectors, self.fine, codes)
        ]
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(
            np.hstack(errors), axis=1
        )

    def hub_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based id of the hub within half the threshold angle of each vector, or 0.

        Any two vectors in the same hub therefore meet the threshold and need not be compared.
        """
        min_cosine = np.full(
            (len(vectors), 1), np.sqrt((1 + self.threshold) / 2) + 1e-9
        )
        return np.hstack([min_cosine, vectors @ self.hubs.T]).argmax(axis=1)

    def candidates(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return a candidate mask of a list's encoded vectors (rows) by raw queries (columns).

        Distances are sums of table lookups. Each encoded vector's radius is widened by its
        reconstruction error, so by the triangle inequality no true neighbour in the list is missed.
        """
        subvectors = np.hsplit(
            queries - self.centres(np.array([list_id])), len(self.fine)
        )
        squared_distances = np.zeros((len(codes), len(queries)), dtype=np.float32)
        for sub, codebook, code in zip(subvectors, self.fine, codes.T):
            squared_distances += _pairwise_squared_distances(
                codebook.astype(np.float32), sub.astype(np.float32)
            )[code]
        return squared_distances <= self._squared_radius(errors)[:, None].astype(
            np.float32
        )

    def within_reach(
        self, left: np.ndarray, right: np.ndarray, error: float
    ) -> np.ndarray:
        """Return a mask of pairs that may match, given a combined error of at most `error`."""
        return _pairwise_squared_distances(left, right) <= self._squared_radius(error)

    def _squared_radius(self, error: np.ndarray | float) -> np.ndarray:
        return (np.sqrt(2 - 2 * self.threshold) + error) ** 2 + _TOLERANCE


def _pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance between each row of `left` and each row of `right`."""
    squared_distances = left @ (-2 * right.T)
    squared_distances += (right * right).sum(axis=1)
    squared_distances += (left * left).sum(axis=1)[:, None]
    return squared_distances


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    points = points[: max(k, _CODEBOOK_SIZE) * _POINTS_PER_CENTROID].astype(np.float32)
    centroids = points[:k].copy()
    blocks = np.array_split(points, -(-len(points) // 1024))
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _pairwise_squared_distances(block, centroids).argmin(axis=1)
                for block in blocks
            ]
        )
        cluster_sizes = np.bincount(assignments, minlength=k)[:, None]
        cluster_sums = np.column_stack(
            [np.bincount(assignments, column, k) for column in points.T]
        )
        np.divide(cluster_sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids.astype(np.float64)


def _rotate_randomly(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each vector in a random direction to the given cosine similarity with the original."""
    orthogonal = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _find_hubs(sample: np.ndarray, threshold: float) -> np.ndarray:
    adjacency = sample @ sample.T >= threshold
    hubs = []
    while (
        len(hubs) < _MAX_HUBS
        and (degrees := adjacency.sum(axis=1)).max() > _HUB_NEIGHBOURS
    ):
        in_cluster = adjacency[degrees.argmax()].copy()
        centroid = sample[in_cluster].sum(axis=0)
        hubs.append(centroid / np.linalg.norm(centroid))
        adjacency[in_cluster] = adjacency[:, in_cluster] = False
    return np.array(hubs).reshape(-1, sample.shape[1])
