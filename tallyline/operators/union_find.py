"""Vectorized union-find over the edges in a single partition."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (`left`, `right`) pair and return the smallest member of every node's set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def stars(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each `node` to its `root`, the lowest-ranked node in its connected component.

    Components are computed independently for each chunk of roughly `max_edges` edges.
    """
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= max_edges:
            yield _reduce_to_stars(pa.Table.from_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _reduce_to_stars(pa.Table.from_batches(buffer))


def _reduce_to_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[node_indices] = np.concatenate([edges["node_rank"], edges["other_rank"]])
    order = np.argsort(ranks)
    roots = union_sets(
        np.arange(len(order)), *np.split(np.argsort(order)[node_indices], 2)
    )
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})
