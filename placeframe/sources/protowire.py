"""Reading protocol-buffer wire data: the little the extract block format needs.

Messages are walked field by field; packed integer arrays are decoded in bulk
with NumPy, so per-node work stays vectorised.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np

VARINT, FIXED64, LENGTH, FIXED32 = 0, 1, 2, 5
_U64 = 1 << 64


def read_varint(buf: bytes | memoryview, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7
        if shift > 70:
            raise ValueError("malformed varint")


def fields(buf: bytes | memoryview):
    """Yield (field number, wire type, value) of one message; LENGTH values are memoryviews."""
    mv = memoryview(buf)
    pos, end = 0, len(mv)
    while pos < end:
        key, pos = read_varint(mv, pos)
        num, wt = key >> 3, key & 7
        if wt == VARINT:
            val, pos = read_varint(mv, pos)
        elif wt == LENGTH:
            n, pos = read_varint(mv, pos)
            if pos + n > end:
                raise ValueError("truncated message")
            val = mv[pos:pos + n]
            pos += n
        elif wt == FIXED64:
            val = bytes(mv[pos:pos + 8])
            pos += 8
        elif wt == FIXED32:
            val = bytes(mv[pos:pos + 4])
            pos += 4
        else:
            raise ValueError(f"unsupported wire type {wt}")
        yield num, wt, val


def as_int64(v: int) -> int:
    """Two's-complement reading of a non-zigzag int64 varint."""
    return v - _U64 if v >= (1 << 63) else v


def zigzag(v: int) -> int:
    return (v >> 1) ^ -(v & 1)


def packed_varints(buf) -> np.ndarray:
    """All varints of a packed field, as uint64."""
    a = np.frombuffer(bytes(buf), dtype=np.uint8)
    if a.size == 0:
        return np.zeros(0, dtype=np.uint64)
    ends = np.flatnonzero(a < 0x80)
    if ends.size == 0 or ends[-1] != a.size - 1:
        raise ValueError("truncated packed varints")
    starts = np.empty_like(ends)
    starts[0] = 0
    starts[1:] = ends[:-1] + 1
    lens = ends - starts + 1
    shift = (np.arange(a.size) - np.repeat(starts, lens)).astype(np.uint64) * np.uint64(7)
    vals = (a & 0x7F).astype(np.uint64) << shift
    return np.add.reduceat(vals, starts)


def packed_sint64(buf) -> np.ndarray:
    u = packed_varints(buf)
    return (u >> np.uint64(1)).astype(np.int64) ^ -(u & np.uint64(1)).astype(np.int64)


def packed_int64(buf) -> np.ndarray:
    return packed_varints(buf).astype(np.int64)


def varint_list(buf) -> list[int]:
    """All varints of a packed field of a few values, for which arrays would take longer."""
    out, value, shift = [], 0, 0
    for b in bytes(buf):
        value |= (b & 0x7F) << shift
        if b < 0x80:
            out.append(value)
            value = shift = 0
        else:
            shift += 7
    if shift:
        raise ValueError("truncated packed varints")
    return out


def running_sums(buf) -> list[int]:
    """The values of a packed field that holds their differences as zigzag varints."""
    return list(accumulate(map(zigzag, varint_list(buf))))
