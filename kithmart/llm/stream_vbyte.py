"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 32-bit integers in 1-4 bytes, with lengths stored separately.

Each control byte stores (length - 1) for four integers, two bits each, least significant bits first. The data bytes
store the integers in little-endian order with high-order zero bytes dropped. The last group is zero-padded.
"""

from __future__ import annotations

import numpy as np

GROUPS_PER_CHUNK = 1 << 14

# Lookup tables indexed by control byte, describing the four integers in its group.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
GROUP_BYTES = LENGTHS.sum(axis=1)
OFFSETS = LENGTHS.cumsum(axis=1) - LENGTHS
MASKS = ((1 << 8 * LENGTHS) - 1).astype(np.uint32)
STORED_BYTE_MASK = (np.arange(4) < LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode integers and return the control bytes and the data bytes."""
    groups = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4)).reshape(
        -1, 4
    )
    length_codes = (
        (groups > 0xFF).astype(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return (
        control.tobytes(),
        groups.view(np.uint8)[STORED_BYTE_MASK.take(control, axis=0)].tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers by reading four bytes at each start offset and masking off the excess bytes."""
    control_bytes = np.frombuffer(control, np.uint8)
    words = np.ndarray(len(data), "<u4", data + bytes(4), strides=1)
    values = np.empty((len(control_bytes), 4), "<u4")
    position = 0
    for chunk_start in range(0, len(control_bytes), GROUPS_PER_CHUNK):
        chunk = control_bytes[chunk_start : chunk_start + GROUPS_PER_CHUNK]
        group_sizes = GROUP_BYTES[chunk]
        ends = position + group_sizes.cumsum()
        starts = (ends - group_sizes)[:, None] + OFFSETS.take(chunk, axis=0)
        values[chunk_start : chunk_start + GROUPS_PER_CHUNK] = words[
            starts
        ] & MASKS.take(chunk, axis=0)
        position = ends[-1]
    return values.ravel()[:count]
