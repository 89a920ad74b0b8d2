"""Bit-sliced Hamming distances between 64-bit fingerprints, with 64 comparisons per machine word.

Fingerprints are transposed in blocks of 64: word b of a block, a *bit plane*, holds bit b of each fingerprint, one per
*lane*. The distance counters for a probe are also bit-sliced, one word per counter bit, and use carry-save adders.
"""

from __future__ import annotations

import numpy as np

from kithmart.llm.arrays import lengths_to_segment_ids, concat_ranges

LANES = 64
PLANES_BETWEEN_CHECKS = 8
ALL_LANES = np.uint64(2**LANES - 1)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into bit planes, indexed by bit and block."""
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs i < j < ``ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    probes, blocks = lengths_to_segment_ids(block_counts), concat_ranges(
        starts // LANES, block_counts
    )
    skip_low = np.maximum(starts[probes] - blocks * LANES, 0).astype(np.uint64)
    skip_high = np.maximum((blocks + 1) * LANES - ends[probes], 0).astype(np.uint64)
    lane_mask = (ALL_LANES << skip_low) & (ALL_LANES >> skip_high)

    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(1, radius.bit_length())
    bias = 2**width - 1 - radius
    counter = [
        np.full(len(probes), ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(width)
    ]
    planes, values = to_bit_planes(fingerprints), fingerprints[probes]
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[i][blocks] ^ (values >> i & 1) * ALL_LANES for i in (bit, bit + 1)
        )
        half_sum = diff_a ^ diff_b
        carry, counter[0] = (diff_a & diff_b) | (
            half_sum & counter[0]
        ), half_sum ^ counter[0]
        for digit in range(1, width):
            carry, counter[digit] = carry & counter[digit], carry ^ counter[digit]
        lane_mask &= ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_mask)
            probes, blocks, values, lane_mask, *counter = (
                arr[active] for arr in (probes, blocks, values, lane_mask, *counter)
            )
    rows, lanes = np.nonzero(
        np.unpackbits(
            lane_mask.astype("<u8").view(np.uint8), bitorder="little"
        ).reshape(-1, LANES)
    )
    return probes[rows], blocks[rows] * LANES + lanes
