"""Row digests for the gold ``hash_id`` column.

``md5``, ``sha256`` and ``xxhash64`` are Spark built-ins and stay in generated
code.  Spark has no MD4, so ``md4_hex`` is an Arrow-batched pandas UDF that runs
RFC 1320 over a whole batch at once with NumPy: messages are grouped by their
padded block count and every step of the 48-step compression works on a vector
of 32-bit words, one lane per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# RFC 1320 initial state words A, B, C, D.
_MD4_INIT = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
# Additive constants of rounds 2 and 3.
_ROUND2_K = 0x5A827999
_ROUND3_K = 0x6ED9EBA1
# Message word order of rounds 2 and 3 (round 1 takes words 0..15 in order).
_ROUND2_ORDER = (0, 4, 8, 12, 1, 5, 9, 13, 2, 6, 10, 14, 3, 7, 11, 15)
_ROUND3_ORDER = (0, 8, 4, 12, 2, 10, 6, 14, 1, 9, 5, 13, 3, 11, 7, 15)
# Left-rotation amounts per round, cycling over the four state words.
_ROUND1_SHIFTS = (3, 7, 11, 19)
_ROUND2_SHIFTS = (3, 5, 9, 13)
_ROUND3_SHIFTS = (3, 9, 11, 15)


def _rotl(x: np.ndarray, s: int) -> np.ndarray:
    return (x << np.uint32(s)) | (x >> np.uint32(32 - s))


def _pad(message: bytes) -> bytes:
    bit_len = (8 * len(message)) & 0xFFFFFFFFFFFFFFFF
    padded = message + b"\x80"
    padded += b"\x00" * ((56 - len(padded)) % 64)
    return padded + bit_len.to_bytes(8, "little")


def _md4_same_length(padded: list[bytes]) -> list[str]:
    """Digest of messages whose padded length is equal, vectorised over rows."""
    n = len(padded)
    words = np.frombuffer(b"".join(padded), dtype="<u4").reshape(n, -1, 16).astype(np.uint32)
    state = [np.full(n, v, dtype=np.uint32) for v in _MD4_INIT]
    with np.errstate(over="ignore"):
        for block in range(words.shape[1]):
            x = words[:, block, :]
            a, b, c, d = state
            for i in range(16):
                f = (b & c) | (~b & d)
                a, b, c, d = d, _rotl(a + f + x[:, i], _ROUND1_SHIFTS[i % 4]), b, c
            for i, k in enumerate(_ROUND2_ORDER):
                g = (b & c) | (b & d) | (c & d)
                a, b, c, d = d, _rotl(a + g + x[:, k] + np.uint32(_ROUND2_K), _ROUND2_SHIFTS[i % 4]), b, c
            for i, k in enumerate(_ROUND3_ORDER):
                h = b ^ c ^ d
                a, b, c, d = d, _rotl(a + h + x[:, k] + np.uint32(_ROUND3_K), _ROUND3_SHIFTS[i % 4]), b, c
            state = [state[0] + a, state[1] + b, state[2] + c, state[3] + d]
    digest = np.stack(state, axis=1).astype("<u4").tobytes()
    return [digest[16 * i : 16 * (i + 1)].hex() for i in range(n)]


def md4_hex_values(values: pd.Series) -> pd.Series:
    """Lower-case hex MD4 of each string's UTF-8 bytes; null gives null."""
    out = pd.Series([None] * len(values), index=values.index, dtype=object)
    present = values[values.notna()]
    if present.empty:
        return out
    padded = present.map(lambda s: _pad(s.encode("utf-8")))
    lengths = padded.map(len)
    for _, idx in lengths.groupby(lengths).groups.items():
        out.loc[idx] = _md4_same_length(list(padded.loc[idx]))
    return out


@pandas_udf(StringType())
def _md4_udf(values: pd.Series) -> pd.Series:
    return md4_hex_values(values)


def md4_hex(c: str | Column) -> Column:
    """RFC 1320 MD4 digest as 32 lower-case hex characters."""
    return _md4_udf(F.col(c) if isinstance(c, str) else c)


def hash_id(c: str | Column, algo: str = "md4") -> Column:
    """Digest column of a key; ``algo`` is md4, md5, sha256 or xxhash64."""
    col = F.col(c) if isinstance(c, str) else c
    if algo == "md4":
        return md4_hex(col)
    if algo == "md5":
        return F.md5(col)
    if algo == "sha256":
        return F.sha2(col, 256)
    if algo == "xxhash64":
        return F.xxhash64(col).cast("string")
    raise ValueError(f"unknown digest algorithm: {algo}")
