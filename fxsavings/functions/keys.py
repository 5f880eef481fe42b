"""Record-key codecs: 8-byte big-endian longs and decimal text keys.

All conversions are JVM-side column expressions (``hex``/``conv``/``unhex``),
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_KEY_BYTES = 8


def key_length_ok(key: Column) -> Column:
    """True for a null key or one of exactly eight bytes."""
    return key.isNull() | (F.octet_length(key) == LONG_KEY_BYTES)


def long_from_key(key: Column) -> Column:
    """Read eight bytes as a big-endian two's-complement long.

    Null stays null; keys of any other length give null (callers check the
    length first with :func:`key_length_ok` and report those records).
    """
    return F.when(
        F.octet_length(key) == LONG_KEY_BYTES,
        F.conv(F.hex(key), 16, -10).cast("long"),
    )


def key_from_long(value: Column) -> Column:
    """Write a long as eight big-endian two's-complement bytes; null stays null."""
    return F.when(value.isNotNull(), F.unhex(F.lpad(F.hex(value.cast("long")), 16, "0")))


def is_digit_text_key(key: Column) -> Column:
    """True when the key is exactly eight ASCII digits 0-9."""
    return (F.octet_length(key) == LONG_KEY_BYTES) & F.hex(key).rlike("^(3[0-9]){8}$")


def long_from_decimal_text(text: Column) -> Column:
    """A signed decimal long written as text with no blanks; anything else is null."""
    return F.when(text.rlike(r"^[+-]?[0-9]{1,19}$"), text.try_cast("long"))


_WORD = 0xFFFFFFFF
_FACTOR = 0x5BD1E995
_SEED = 0x9747B28C


def _times(value: Column) -> Column:
    return (value * F.lit(_FACTOR)).bitwiseAND(F.lit(_WORD))


def _folded(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(F.shiftright(value, bits))


def key_hash(key: Column) -> Column:
    """MurmurHash2 of the key bytes as an unsigned 32-bit number, by which producers choose a partition."""
    digits, size = F.hex(key), F.octet_length(key).cast("long")
    words = F.floor(size / 4).cast("int")

    def word(i: Column) -> Column:
        """Four bytes from number ``4 * i`` on (fewer at the end), the lowest first."""
        pairs = [F.substring(digits, (8 * i + at).cast("int"), F.lit(2)) for at in (7, 5, 3, 1)]
        return F.conv(F.concat(*pairs), 16, 10).cast("long")

    whole = F.slice(F.sequence(F.lit(0), words), F.lit(1), words)
    mixed = F.aggregate(whole, F.lit(_SEED).bitwiseXOR(size), lambda h, i: _times(h).bitwiseXOR(_times(_folded(_times(word(i)), 24))))
    mixed = F.when(size % 4 == 0, mixed).otherwise(_times(mixed.bitwiseXOR(word(words))))
    return _folded(_times(_folded(mixed, 13)), 15)


def producer_partition(key: Column, partitions: int) -> Column:
    """The partition to which producers send a key by default; null for a null key."""
    return (key_hash(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
