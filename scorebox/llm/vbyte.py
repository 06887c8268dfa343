"""Stream VByte (Lemire, Kurz and Rupp, 2018): one to four bytes per integer, with widths stored separately.

Each control byte stores ``width - 1`` for four integers, two bits each, starting at the least significant bits.
The data bytes store the integers in little-endian order.
"""

from __future__ import annotations

import numpy as np

from scorebox.llm.arrays import sizes_to_offsets, sum_segments

GROUP = 4

# Lookup tables by control byte: the integer widths, their sum, and a mask of which of the 16 bytes are stored.
_WIDTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP) & 3) + 1
_GROUP_BYTES = _WIDTHS.sum(1)
_STORED = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, -1)


def encode(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Encode lists of integers as control bytes and data bytes, each with per-list offsets.

    The last group of each list is zero-padded, so every list can be moved or decoded independently.
    """
    sizes = np.diff(offsets)
    values = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], -sizes % GROUP), 0
    )
    width_codes = sum(
        (values >> 8 * width > 0).view(np.uint8) for width in (1, 2, 3)
    ).reshape(-1, GROUP)
    control = (
        width_codes[:, 0]
        | width_codes[:, 1] << 2
        | width_codes[:, 2] << 4
        | width_codes[:, 3] << 6
    )
    data = values.view(np.uint8).take(np.flatnonzero(_STORED.take(control, axis=0)))
    group_offsets = sizes_to_offsets(group_count(sizes))
    return (control, group_offsets), (
        data,
        sizes_to_offsets(sum_segments(_GROUP_BYTES.take(control), group_offsets)),
    )


def decode(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decode consecutive lists of the given sizes into one flat integer array."""
    byte_positions = np.flatnonzero(_STORED.take(control, axis=0))
    if len(control) != group_count(sizes).sum() or len(data) != len(byte_positions):
        raise ValueError("The control bytes do not describe these data.")
    buffer = np.zeros(4 * GROUP * len(control), np.uint8)
    buffer[byte_positions] = data
    non_padding = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([sizes, -sizes % GROUP]).ravel(),
    )
    return buffer.view("<u4")[non_padding]


def group_count(sizes: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for each list size."""
    return (sizes + GROUP - 1) // GROUP
