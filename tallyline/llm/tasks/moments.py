"""Second moments of the vectors that one task sees."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tallyline.llm.tasks.permutations import as_matrix

# An exact sum travels as two decimals, `high` and `low`, that are its digits to this base.
SUM_BASE = 2**64

_DIGIT_TYPE = pa.decimal128(38, 0)
_VALUES_PER_BATCH = 2**18


def squared_pair_sums(
    batches: Iterable[pa.RecordBatch], centre: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For all dimensions `first` <= `second`, the exact sum of (x[first] + x[second])².

    x is each integer `vector` less `centre`. A dimension paired with itself thus gives four
    times its own squares.
    """
    first, second = np.triu_indices(len(centre))
    totals = np.zeros(len(first), object)
    step = max(1, _VALUES_PER_BATCH // len(centre))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            totals += _pairwise_square_sums(
                as_matrix(batch["vector"][start : start + step], np.int64) - centre
            )
    if totals.any():
        high = pa.array(totals // SUM_BASE, _DIGIT_TYPE)
        low = pa.array(totals % SUM_BASE, _DIGIT_TYPE)
        yield pa.record_batch(
            {"first": first, "second": second, "high": high, "low": low}
        )


def summed_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The `total` of each `cell` in the outer products of (1, *vector), cells counted by rows."""
    extended = (
        np.insert(as_matrix(batch["vector"]), 0, 1, axis=1)
        for batch in batches
        if batch
    )
    totals = np.ravel(sum(rows.T @ rows for rows in extended)).astype(np.float64)
    yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})


def _pairwise_square_sums(centred: np.ndarray) -> np.ndarray:
    """One exact sum per pair of columns. Python's integers take over where 64 bits might not do."""
    fits = len(centred) * (2 * int(np.abs(centred).max())) ** 2 < 2**63
    columns = np.ascontiguousarray(centred.T, np.int64 if fits else object)
    pair_sums = (columns[first] + columns[first:] for first in range(len(columns)))
    return np.concatenate(
        [np.einsum("ij,ij->i", sums, sums) for sums in pair_sums]
    ).astype(object)
