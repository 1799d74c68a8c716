"""Texts reduced to lower-case terms: runs of letters, digits and characters beyond ASCII."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundscope.llm.text import flat

SPACE = 32

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = SPACE


def plain(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The texts with A-Z in lower case, every other ASCII character than letters and digits as a space, and a space at both ends; null is empty."""
    data, at = flat(column)
    texts = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(_PLAIN[data])])
    space = pa.scalar(b" ", pa.large_binary())
    return pc.binary_join_element_wise(space, texts, space, pa.scalar(b"", pa.large_binary()))
