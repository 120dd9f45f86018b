"""CRC-32 checksums of many parts of a byte array, each derived from two running checksums.

The checksum is linear over GF(2): passing more bytes through it adds their own
checksum to that of what came before, moved on by their number.  So a part's checksum is the
running one at its end with the one at its start, moved on by the part's length, cancelled.
"""

from __future__ import annotations

import numpy as np

_ALL = np.uint32(0xFFFFFFFF)
_POLYNOMIAL = 0xEDB88320
# Bytes that each of the rows scanned side by side holds; a power of two.
_WIDTH = 256


def _one_byte_on(value: int) -> int:
    for _ in range(8):
        value = value >> 1 ^ (_POLYNOMIAL if value & 1 else 0)
    return value


def _moved(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][values & np.uint32(255)] ^ table[1][values >> np.uint32(8) & np.uint32(255)]
            ^ table[2][values >> np.uint32(16) & np.uint32(255)] ^ table[3][values >> np.uint32(24)])


def _move_tables() -> list[np.ndarray]:
    """For each power of two, what a checksum's four bytes become when so many zero bytes follow."""
    tables = [np.array([[_one_byte_on(b << 8 * k) for b in range(256)] for k in range(4)], np.uint32)]
    while len(tables) < 40:
        tables.append(_moved(tables[-1], tables[-1]))
    return tables


_MOVES = _move_tables()


def moved_on(values: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """The checksums moved on by so many bytes each."""
    values = values.copy()
    for power in range(int(distance.max(initial=0)).bit_length()):
        far = np.flatnonzero(distance >> power & 1)
        values[far] = _moved(values[far], _MOVES[power])
    return values


def running_checksums(data: np.ndarray) -> np.ndarray:
    """The running checksum before each byte and after the last, from 0 on.

    The bytes are laid in rows that are scanned side by side, first for what each row
    adds, then again from the right start.
    """
    rows = -(-len(data) // _WIDTH)
    columns = np.zeros((rows, _WIDTH), np.uint8)
    columns.reshape(-1)[:len(data)] = data
    columns = np.ascontiguousarray(columns.T)
    step, state = _MOVES[0][0], np.zeros(rows, np.uint32)
    for column in columns:
        state = step[(state ^ column) & np.uint32(255)] ^ state >> np.uint32(8)
    reach, power = 1, _WIDTH.bit_length() - 1
    while reach < rows:
        state[reach:] ^= _moved(state[:-reach], _MOVES[power])
        reach, power = reach * 2, power + 1
    out = np.zeros((_WIDTH, rows), np.uint32)
    state = np.concatenate([[0], state[:-1]]).astype(np.uint32)
    for column, after in zip(columns, out, strict=True):
        state = after[:] = step[(state ^ column) & np.uint32(255)] ^ state >> np.uint32(8)
    return np.concatenate([[0], out.T.reshape(-1)[:len(data)]]).astype(np.uint32)


def checksums(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of each part ``start`` to ``end`` of the bytes that were scanned."""
    return running[end] ^ moved_on(running[start] ^ _ALL, end - start) ^ _ALL


def joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of two parts put together, by the checksum of each and the second one's length."""
    return moved_on(first, length) ^ second
