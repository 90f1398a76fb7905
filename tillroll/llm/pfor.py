"""Patched frame-of-reference (PFOR) codec for unsigned 32-bit integers (Zukowski et al. 2006; Lemire and Boytsov 2015).

A block holds 128 values, all little-endian:

    base u32 | width u8 | n_exceptions u8 | high_bytes u8 | 128 x width bits | n_exceptions x (position u8, high bits)

``base`` is the block's minimum. The low ``width`` bits of each residual (value minus ``base``) are bit-packed. A
residual that needs more bits is an exception, and its high bits are stored in ``high_bytes`` bytes. Encoding and
decoding are vectorized across blocks.
"""

import math

import numpy as np

BLOCK_SIZE = 128
PERCENTILE = 90

_VALUE_DTYPE = np.dtype("<u4")
_HEADER_DTYPE = np.dtype(
    [
        ("base", _VALUE_DTYPE),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("high_bytes", "u1"),
    ]
)
_BYTES_PER_BIT = BLOCK_SIZE // 8


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _byte_indices(offsets: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the indices of ``n_bytes`` consecutive bytes starting at each offset."""
    return offsets[:, None] + np.arange(n_bytes)


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(bits[:, :width].ravel(), bitorder="little").reshape(
        len(values), -1
    )


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(packed) * BLOCK_SIZE, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
    return (
        np.packbits(bits, bitorder="little").view(_VALUE_DTYPE).reshape(-1, BLOCK_SIZE)
    )


class _BlockLayout:
    """Byte offsets of the sections of consecutive blocks, computed from their headers."""

    def __init__(self, headers: np.ndarray):
        self.widths, n_exceptions, high_bytes = (
            headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
        )
        packed_bytes = self.widths * _BYTES_PER_BIT
        self.sizes = (
            _HEADER_DTYPE.itemsize + packed_bytes + n_exceptions * (1 + high_bytes)
        )
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.packed_at = self.starts + _HEADER_DTYPE.itemsize
        # The arrays below have one element per exception.
        self.block = np.repeat(np.arange(len(headers)), n_exceptions)
        self.high_bytes = high_bytes[self.block]
        rank_in_block = (
            np.arange(len(self.block))
            - (np.cumsum(n_exceptions) - n_exceptions)[self.block]
        )
        self.exception_at = (self.packed_at + packed_bytes)[
            self.block
        ] + rank_in_block * (1 + self.high_bytes)

    def packed_by_width(self):
        """Yield each nonzero bit width, the indices of the blocks that use it, and their packed byte indices."""
        for width in np.unique(self.widths[self.widths > 0]).tolist():
            block_indices = np.flatnonzero(self.widths == width)
            yield width, block_indices, _byte_indices(
                self.packed_at[block_indices], width * _BYTES_PER_BIT
            )

    def high_parts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of which of the four bytes of each exception's high bits are stored, and their byte indices."""
        stored_mask = np.arange(_VALUE_DTYPE.itemsize) < self.high_bytes[:, None]
        return (
            stored_mask,
            _byte_indices(self.exception_at + 1, _VALUE_DTYPE.itemsize)[stored_mask],
        )


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the values and return the encoded bytes and the size of each block.

    Each block's bit width fits ``percentile`` percent of its values. The last block is padded with its last value.
    """
    blocks = np.pad(
        values.astype(_VALUE_DTYPE), (0, -len(values) % BLOCK_SIZE), mode="edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    residuals = blocks - headers["base"][:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    headers["width"] = _bit_length(np.partition(residuals, rank, axis=1)[:, rank])
    high_bits = residuals >> headers["width"][:, None]
    headers["n_exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    layout = _BlockLayout(headers)
    data = np.empty(layout.sizes.sum(), np.uint8)
    data[_byte_indices(layout.starts, _HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for width, block_indices, packed_indices in layout.packed_by_width():
        data[packed_indices] = _pack_bits(residuals[block_indices], width)
    exception_blocks, exception_positions = np.nonzero(high_bits)
    stored_mask, high_indices = layout.high_parts()
    data[layout.exception_at] = exception_positions
    data[high_indices] = (
        high_bits[exception_blocks, exception_positions]
        .view(np.uint8)
        .reshape(stored_mask.shape)[stored_mask]
    )
    return data, layout.sizes


def decode(encoded: bytes | np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode all values from the consecutive blocks at ``block_offsets``. The first offset must be 0."""
    data = np.frombuffer(encoded, np.uint8)
    headers = (
        data[_byte_indices(block_offsets, _HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    layout = _BlockLayout(headers)
    residuals = np.zeros((len(headers), BLOCK_SIZE), _VALUE_DTYPE)
    for width, block_indices, packed_indices in layout.packed_by_width():
        residuals[block_indices] = _unpack_bits(data[packed_indices], width)
    stored_mask, high_indices = layout.high_parts()
    high_bits = np.zeros(stored_mask.shape, np.uint8)
    high_bits[stored_mask] = data[high_indices]
    residuals[layout.block, data[layout.exception_at]] |= (
        high_bits.ravel().view(_VALUE_DTYPE) << headers["width"][layout.block]
    )
    return (residuals + headers["base"][:, None]).ravel()
