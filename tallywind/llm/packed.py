"""Compact binary encodings for shuffling arrays, with several packed into each row."""

import numpy as np
import pyarrow as pa

_CODEC = pa.Codec("zstd", 1)


def compress(data: bytes) -> bytes:
    """Compress bytes with zstd, which adds the entropy coding that the shuffle codec lacks."""
    return len(data).to_bytes(4, "little") + _CODEC.compress(data, asbytes=True)


def decompress(packed: bytes) -> bytes:
    """Decompress the output of ``compress``."""
    return _CODEC.decompress(
        packed[4:], int.from_bytes(packed[:4], "little"), asbytes=True
    )


def pack_numbers(values: np.ndarray) -> bytes:
    """Encode non-negative integers as compressed byte planes. Smaller values take fewer bytes."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + compress(
        np.ascontiguousarray(byte_planes).tobytes()
    )


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_numbers`` into the narrowest unsigned dtype."""
    byte_planes = np.frombuffer(decompress(packed[1:]), np.uint8).reshape(packed[0], -1)
    return np.stack(list(byte_planes), axis=1).ravel().view(f"u{packed[0]}")


def pack_steps(values: np.ndarray) -> bytes:
    """Delta-encode a non-empty array of 64-bit integers. Smaller increments take fewer bytes."""
    values = values.view(np.uint64)
    return values[:1].tobytes() + pack_numbers(values[1:] - values[:-1])


def unpack_steps(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_steps`` into unsigned integers."""
    first = np.frombuffer(packed, np.uint64, 1)
    return np.concatenate([first, unpack_numbers(packed[8:])]).cumsum()
