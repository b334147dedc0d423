"""Nearest-neighbour search between two blocks of points that fit in a single task's memory."""

from __future__ import annotations

import math

import numpy as np

MAX_PRODUCTS_PER_CHUNK = 2**17

_FLOAT64_TOLERANCE = 1e-12
_FLOAT32_EPSILON = 2.0**-23


def find_pairs_within_radius(
    queries: np.ndarray, radii: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Find each query's ``k`` nearest candidates within its radius, with a tolerance for rounding error.

    Return a ``(2, n_pairs)`` array of query indices and candidate indices.
    """
    queries = queries - candidates[0]
    candidates = candidates - candidates[0]
    query_sq_norms = np.einsum("ij,ij->i", queries, queries)
    candidate_sq_norms = np.einsum("ij,ij->i", candidates, candidates)
    min_scores = (query_sq_norms - radii**2) / 2 - _FLOAT64_TOLERANCE * (
        query_sq_norms + candidate_sq_norms.max()
    )
    left = np.c_[queries, np.ones(len(queries))]
    right = np.c_[candidates, -candidate_sq_norms / 2].T
    pairs = [np.empty((2, 0), dtype=int)]
    chunk_size = math.ceil(MAX_PRODUCTS_PER_CHUNK / len(candidates))
    best_scores = [
        (left[start : start + chunk_size] @ right).max(axis=1)
        for start in range(0, len(left), chunk_size)
    ]
    matched_queries = np.flatnonzero(np.concatenate(best_scores) >= min_scores)
    for start in range(0, len(matched_queries), chunk_size):
        query_idx = matched_queries[start : start + chunk_size]
        scores = left[query_idx] @ right
        rows = np.arange(len(query_idx))
        for _ in range(min(k, len(candidates))):
            nearest_idx = scores.argmax(axis=1)
            pairs.append(
                np.stack([query_idx, nearest_idx])[
                    :, scores[rows, nearest_idx] >= min_scores[query_idx]
                ]
            )
            scores[rows, nearest_idx] = -np.inf
    return np.hstack(pairs)


def build_radius_filter_factors(
    queries: np.ndarray, radii: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build float32 matrices for a radius prefilter, with one row per query and per candidate. A negative dot product
    guarantees that the candidate is outside the query's radius, regardless of rounding error.
    """
    queries, candidates, n_dims = (
        queries - candidates[0],
        candidates - candidates[0],
        candidates.shape[1],
    )
    query_sq_norms = np.einsum("ij,ij->i", queries, queries)
    candidate_sq_norms = np.einsum("ij,ij->i", candidates, candidates)
    # After scaling no distance exceeds 2, which prevents overflow.
    scale = math.sqrt(max(query_sq_norms.max(), candidate_sq_norms.max())) or 1.0
    tolerance = 2 * (n_dims + 8) * _FLOAT32_EPSILON
    left = np.ones((len(queries), n_dims + 2), np.float32)
    right = np.ones((len(candidates), n_dims + 2), np.float32)
    np.divide(queries, scale, out=left[:, :n_dims])
    np.divide(candidates, scale, out=right[:, :n_dims])
    left[:, -1] = (
        (1 + tolerance) * (radii / scale).clip(1e-12, 2) ** 2
        - (1 - tolerance) * query_sq_norms / scale**2
    ) / 2
    right[:, -2] = (tolerance - 1) * candidate_sq_norms / scale**2 / 2
    return left, right
