"""Hash-bucket and bit-fingerprint expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def term_bucket(term: Column, num_buckets: int) -> Column:
    """Bucket of a term: Spark's 32-bit Murmur3 of the UTF-8 bytes (seed 42), modulo n into 0..n-1.

    Spark's string hash mixes each byte after the last whole 4-byte block as a block of
    its own, which is the bucket layout the classic MLlib hashing used.
    """
    return F.pmod(F.hash(term), F.lit(num_buckets)).cast("int")


def bit_count64(col: Column) -> Column:
    """Number of set bits of a 64-bit value."""
    return F.bit_count(col).cast("int")
