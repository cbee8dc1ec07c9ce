"""Fixed-size hashes of wide rows and long lists, used to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, lit, xxhash64


def row_fingerprint(*columns: str, salt: int = 0) -> Column:
    """Return a 64-bit hash of the columns, for comparing rows that share a key.

    Spark's hash skips nulls, so each value is prefixed with its position. Otherwise ``(a, null)``
    and ``(null, a)`` would collide.
    """
    hash_inputs = [
        col for i, name in enumerate(columns) for col in (lit(i), F.col(name))
    ]
    return xxhash64(lit(salt), *hash_inputs)


def set_fingerprint(*columns: str) -> Column:
    """Aggregate a group's rows, which must be distinct, into an order-independent 128-bit hash.

    Include a position column to compare ordered lists. Unlike ``collect_list``, this is reduced
    map-side before the shuffle and has a fixed size regardless of group size.
    """
    hashes = (F.hex(bit_xor(row_fingerprint(*columns, salt=salt))) for salt in (1, 2))
    return concat_ws("-", *hashes)
