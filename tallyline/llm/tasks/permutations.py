"""Permutation-based vector indexing and nearest-neighbour search over a pivot's posting list."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_DISTANCES_AT_ONCE, _PAIRS_AT_ONCE = 2**20, 2**15
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype).reshape(len(lists), -1)


def nearest_pivots(vectors: pa.Array, pivots: np.ndarray, length: int) -> pa.Array:
    """Return the indices of each vector's `length` nearest pivots, nearest first."""
    # Centring keeps the expanded squared distance accurate for data far from the origin.
    centre = np.median(pivots, axis=0)
    centred = pivots - centre
    squared_norms = np.square(centred).sum(axis=1)
    permutations = np.empty((len(vectors), length), np.int16)
    batch_size = max(1, _DISTANCES_AT_ONCE // len(pivots))
    for start in range(0, len(vectors), batch_size):
        distances = (
            squared_norms
            - 2 * (as_matrix(vectors[start : start + batch_size]) - centre) @ centred.T
        )
        nearest = np.sort(np.argpartition(distances, length - 1)[:, :length])
        order = np.argsort(
            np.take_along_axis(distances, nearest, axis=1), kind="stable"
        )
        permutations[start : start + batch_size] = np.take_along_axis(
            nearest, order, axis=1
        )
    return pa.FixedSizeListArray.from_arrays(permutations.ravel(), length).cast(
        pa.list_(pa.int16())
    )


def footrule_distances(
    left: np.ndarray, right: np.ndarray, num_pivots: int
) -> np.ndarray:
    """Compute pairwise Spearman footrule distances between two sets of truncated permutations.

    Pivots missing from a permutation are ranked immediately after its last entry.
    """
    length = left.shape[1]
    max_distance = length * (length + 1)
    rank_weights = np.arange(length, 0, -1, dtype=np.min_scalar_type(length))
    left_weights = np.zeros((num_pivots, len(left)), rank_weights.dtype)
    left_weights[left, np.arange(len(left))[:, None]] = rank_weights
    pair_weights = left_weights.take(right.T, axis=0).reshape(length, -1)
    pair_weights.clip(
        rank_weights.dtype.type(0), rank_weights[:, None], out=pair_weights
    )
    overlap = pair_weights.sum(axis=0, dtype=np.min_scalar_type(max_distance))
    return np.ascontiguousarray(
        (max_distance - 2 * overlap).reshape(len(right), -1).T, np.int32
    )


def search_postings(
    tile: pa.Table, num_pivots: int, k: int, rerank_fraction: float, min_rerank: int
) -> pa.Table:
    """Return the approximate `k` nearest postings for each query in a tile.

    Candidates are selected by footrule distance and reranked by Euclidean distance.
    """
    query_ids, queries, query_permutations = _unpack_columns(
        tile.filter(tile["is_query"])
    )
    ids, vectors, permutations = _unpack_columns(
        tile.filter(pc.invert(tile["is_query"])).sort_by("vec_id")
    )
    num_candidates = min(
        len(ids), max(math.ceil(rerank_fraction * len(ids)), min_rerank, k + 1)
    )
    batch_size = max(1, _PAIRS_AT_ONCE // len(ids))
    results = []
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    ):
        footrules = footrule_distances(
            query_permutations[batch], permutations, num_pivots
        )
        is_candidate = (footrules <= _nth_smallest(footrules, num_candidates)) & (
            ids != query_ids[batch, None]
        )
        distances = np.full(footrules.shape, np.inf)
        for query, candidates, row in zip(
            queries[batch], map(np.flatnonzero, is_candidate), distances
        ):
            diffs = vectors.take(candidates, axis=0)
            diffs -= query
            row[candidates] = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        kth_distance = _nth_smallest(distances, min(k, len(ids)))
        is_nearer = distances < kth_distance
        is_tied = is_candidate & (distances == kth_distance)
        max_ties = k - is_nearer.sum(axis=1, keepdims=True)
        query_idx, neighbour_idx = np.nonzero(
            is_nearer | (is_tied & (is_tied.cumsum(axis=1) <= max_ties))
        )
        results.append(
            (
                query_ids[batch][query_idx],
                ids[neighbour_idx],
                distances[query_idx, neighbour_idx],
            )
        )
    return results_to_table(results)


def exact_knn(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query ids, neighbour ids, distances) for the `k` nearest vectors, excluding `query_id`."""
    distances = np.sqrt(np.square(vectors - query).sum(axis=1))
    order = np.lexsort((ids, distances))
    nearest = order[ids[order] != query_id][:k]
    return np.full(len(nearest), query_id), ids[nearest], distances[nearest]


def results_to_table(
    results: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> pa.Table:
    """Concatenate results in the `exact_knn` format into one Arrow table."""
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _unpack_columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    permutations = as_matrix(rows["permutation"], np.intp)
    return rows["vec_id"].to_numpy(), as_matrix(rows["vector"]), permutations


def _nth_smallest(rows: np.ndarray, n: int) -> np.ndarray:
    return np.partition(rows, n - 1)[:, n - 1 : n]
