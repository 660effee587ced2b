"""Reading text columns inside Arrow functions."""

from __future__ import annotations

import pyarrow as pa


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of each text, without decoding them."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def int_lists(buffers: list[bytes]) -> pa.ListArray:
    """A list<int> column from the little-endian 32-bit values of each row."""
    offsets, end = [0], 0
    for buffer in buffers:
        end += len(buffer) // 4
        offsets.append(end)
    values = pa.Array.from_buffers(pa.int32(), end, [None, pa.py_buffer(b"".join(buffers))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
