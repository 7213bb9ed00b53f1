"""Row hashes for comparing wide rows without shuffling all their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT = ("fingerprint_high", "fingerprint_low")


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of the columns, treating null as distinct from every value.

    Among a trillion distinct rows, the probability of a collision on both is below one in 10^14.
    """
    hash_inputs = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    return [
        F.expr(f"xxhash64('{hash_name}', {hash_inputs})").alias(hash_name)
        for hash_name in FINGERPRINT
    ]
