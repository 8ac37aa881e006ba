"""Bit-sliced Hamming radius search over 64-bit fingerprints, 64 comparisons per machine word.

Each block of 64 fingerprints is transposed into 64 bit planes, where plane `b` holds bit `b` of
every fingerprint, one per lane. The 64 distances from a probe to a block are also bit-sliced,
stored in a few counter words that bitwise adders update in parallel.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tallyline.operators.union_find import union_sets

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_LOWER_LANE_MASKS = np.array([2**lane - 1 for lane in range(65)], np.uint64)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 16_384


def spanning_links(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest per `tile` that connects fingerprints within `radius` bits.

    Input must be sorted by `tile` and `side`. Side 0 rows are compared with each other, and
    side -1 rows with side 1 rows. At most one edge is emitted per row.
    """
    pending_rows = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending_rows, [batch[name] for name in ("tile", "side", "fingerprint")]]
        )
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        pending_rows = rows[:, last_tile_start:]
        yield _link_tiles(*rows[:, :last_tile_start], radius)
    yield _link_tiles(*pending_rows, radius)


def _link_tiles(
    tiles: np.ndarray, sides: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    indices = np.arange(len(tiles))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    group_keys = 3 * tile_ends + sides
    starts = np.where(
        sides == 0, indices + 1, np.searchsorted(group_keys, group_keys, side="right")
    )
    roots = indices.copy()
    for probes, matches in find_near_pairs(fingerprints, starts, tile_ends, radius):
        roots = union_sets(roots, probes, matches)
    is_non_root = roots != indices
    return pa.record_batch(
        {"node": fingerprints[is_non_root], "other": fingerprints[roots[is_non_root]]}
    )


def find_near_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (i, j) within `radius` bits, for ``starts[i] <= j < ends[i]``."""
    planes = _bit_planes(fingerprints)
    block_counts = np.where(starts < ends, (ends - 1) // 64 - starts // 64 + 1, 0)
    cum_counts = np.cumsum(block_counts)
    for batch_start in range(0, block_counts.sum(), _BLOCKS_PER_BATCH):
        comparison_ids = np.arange(
            batch_start, min(batch_start + _BLOCKS_PER_BATCH, cum_counts[-1])
        )
        probes = np.searchsorted(cum_counts, comparison_ids, side="right")
        blocks = (
            starts[probes] // 64
            + comparison_ids
            - (cum_counts[probes] - block_counts[probes])
        )
        low, high = (
            np.clip(bound[probes] - 64 * blocks, 0, 64) for bound in (starts, ends)
        )
        lane_masks = _LOWER_LANE_MASKS[high] & ~_LOWER_LANE_MASKS[low]
        hits, match_masks = _find_near_lanes(
            planes, blocks, fingerprints[probes], lane_masks, radius
        )
        hit_idx, lane_idx = np.nonzero(_unpack_bits(match_masks))
        yield probes[hits[hit_idx]], 64 * blocks[hits[hit_idx]] + lane_idx


def _find_near_lanes(
    planes: np.ndarray,
    blocks: np.ndarray,
    probes: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of probe-block comparisons that match within `radius`."""
    # Initialise the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(blocks)), np.uint64)
    counters[[bool(initial_count >> digit & 1) for digit in range(counter_bits)]] = (
        _ALL_LANES_MASK
    )
    remaining = np.arange(len(blocks))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[i][blocks] ^ _broadcast_bit(probes, i) for i in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit and produces one carry.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            remaining, blocks, probes = (
                remaining[active],
                blocks[active],
                probes[active],
            )
            lane_masks = lane_masks[active]
            counters = counters.take(active, axis=1)
            if not len(active):
                break
    return remaining, lane_masks


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes indexed by (bit, block). Lane `l` is fingerprint ``64 * block + l``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    packed = np.packbits(_unpack_bits(padded).T.ravel(), bitorder="little")
    return packed.view("<u8").reshape(64, -1)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _broadcast_bit(fingerprints: np.ndarray, bit: int) -> np.ndarray:
    return (-(fingerprints >> bit & 1)).view(np.uint64)
