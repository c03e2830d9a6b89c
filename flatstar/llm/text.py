"""Expressions on text columns that several operators share."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def packed(text: Column) -> Column:
    """The text in compressed form, to be sent between tasks; null stays null."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array((None if t is None else zlib.compress(t.as_buffer(), 1) for t in _scalars(texts)), pa.binary())

    return pack(text)


def unpacked(data: Column) -> Column:
    """The text that :func:`packed` made ``data`` of."""
    @F.arrow_udf("string")
    def unpack(parts: pa.Array) -> pa.Array:
        return pa.array((None if p is None else zlib.decompress(p.as_buffer()).decode() for p in _scalars(parts)), pa.string())

    return unpack(data)


def _scalars(values: pa.Array):
    return (v if v.is_valid else None for v in values)
