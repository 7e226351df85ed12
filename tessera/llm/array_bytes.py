"""Named arrays as one compressed value, to keep them in a table's binary column."""

from __future__ import annotations

import io

import numpy as np
import zstandard


def pack_arrays(arrays: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return zstandard.ZstdCompressor(level=1).compress(out.getbuffer())


def unpack_arrays(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(zstandard.ZstdDecompressor().decompress(data))) as held:
        return dict(held)
