"""Fixed-size set aggregates: bitmaps of 64-bit words for integers, and hash fingerprints for any type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SIZE = 64


def bitmap_word_index(number: Column | str) -> Column:
    """Return the index of the bitmap word that holds an integer. Supports negative integers."""
    return F.shiftright(number, 6)


def bit_mask(number: Column | str) -> Column:
    """Return a 64-bit mask with only the bit for the given integer set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(number, WORD_SIZE).cast("int")
    )


def set_bit_positions(word: Column) -> Column:
    """Return the positions of a word's set bits in ascending order. Skips the scan if exactly one bit is set."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(WORD_SIZE - 1)), lambda pos: F.getbit(word, pos) == 1
    )
    return F.when(F.bit_count(word) == 1, F.array(F.length(F.bin(word)) - 1)).otherwise(
        positions
    )


def null_safe_hash(columns: Sequence[str], seed: str = "") -> Column:
    """Return a 64-bit row hash. Includes a null indicator per column because Spark's hash skips nulls."""
    return F.xxhash64(
        F.lit(seed), *columns, *(F.col(name).isNull() for name in columns)
    )


def set_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a set of rows into an order-independent 128-bit fingerprint. Rows must be distinct."""
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), *columns)).alias(half)
            for half in ("high", "low")
        )
    )


def content_digest(columns: Sequence[str]) -> Column:
    """Aggregate rows into a short, order-independent hex digest."""
    hash_sum = F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(20,0)"))
    return F.lower(F.hex(F.xxhash64(hash_sum)))
