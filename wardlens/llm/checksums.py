"""Vectorized CRC-32C checksums, including the masked variant used in record files.

CRCs are linear: a message's register is the XOR of its blocks' registers, each advanced by one zero
byte for every byte that follows the block. All blocks of all messages can therefore be processed
in parallel.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

from wardlens.llm.ragged import sizes_to_offsets

# The bit-reversed Castagnoli polynomial and the TFRecord mask constant.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)
_BLOCK_BYTES = 64


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message."""
    sizes = np.fromiter(map(len, messages), np.int64, len(messages))
    # Left-padding with zeros does not change a zero-initialized register.
    padded = b"".join(
        bytes(_BLOCK_BYTES - len(message) % _BLOCK_BYTES) + message
        for message in messages
    )
    blocks = np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4)
    registers = np.zeros(len(blocks), np.uint32)
    for words in blocks.T:
        registers = _apply_table(_zero_run_table(2), registers ^ words)

    block_counts = sizes // _BLOCK_BYTES + 1
    offsets = sizes_to_offsets(block_counts)
    trailing_blocks = np.repeat(offsets[1:], block_counts) - np.arange(len(blocks)) - 1
    data_crc = np.bitwise_xor.reduceat(
        _feed_zero_bytes(registers, trailing_blocks * _BLOCK_BYTES), offsets[:-1]
    )
    init_crc = _feed_zero_bytes(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes)
    return ~(data_crc ^ init_crc)


def masked_crc32c(messages: Sequence[bytes]) -> list[int]:
    """Compute masked checksums, which remain reliable for messages with embedded CRCs."""
    crc = crc32c(messages)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA).tolist()


def _feed_zero_bytes(registers: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Advance each register in place by the corresponding number of zero bytes."""
    for power in range(int(byte_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(byte_counts >> power & 1)
        registers[indices] = _apply_table(_zero_run_table(power), registers[indices])
    return registers


@cache
def _zero_run_table(power: int) -> np.ndarray:
    """Build the 4 x 256 lookup table that advances a register by ``2 ** power`` zero bytes."""
    if power:
        half_table = _zero_run_table(power - 1)
        return _apply_table(half_table, half_table)
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
    return table


def _apply_table(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    low = table[0].take(registers & 255) ^ table[1].take(registers >> 8 & 255)
    return low ^ table[2].take(registers >> 16 & 255) ^ table[3].take(registers >> 24)
