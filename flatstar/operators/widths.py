"""Integer widths of the flat table by scale, and values that don't fit them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatstar.schemas import FLAT_SCHEMA

# Up to this scale, order keys are 32 bits wide.
NARROW_KEY_SCALE = 100
_BITS = {T.ShortType(): 16, T.IntegerType(): 32, T.LongType(): 64}


def flat_widths(scale: int) -> T.StructType:
    """The flat table's schema at a scale: keys and money take 32 bits, the order key
    64 above NARROW_KEY_SCALE."""
    def width(field: T.StructField) -> T.DataType:
        wide = field.name == "lo_orderkey" and scale > NARROW_KEY_SCALE
        return T.IntegerType() if field.dataType == T.LongType() and not wide else field.dataType
    return T.StructType([T.StructField(f.name, width(f)) for f in FLAT_SCHEMA.fields])


def overflow_rows(rows: DataFrame, schemas: dict[int, T.StructType]) -> DataFrame:
    """Per scale and column: scale, column_name, data_type and overflow_rows, the rows
    whose non-NULL value the type can't hold. One pass over ``rows`` counts all;
    only columns that may overflow are read."""
    def lost(field: T.StructField):
        bits, held = _BITS.get(field.dataType), _BITS.get(rows.schema[field.name].dataType)
        if bits is None or bits >= held:
            return F.lit(0).cast("long")
        return F.count_if(~F.col(field.name).between(-2 ** (bits - 1), 2 ** (bits - 1) - 1))

    counts = [F.struct(F.lit(scale).alias("scale"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                       lost(f).alias("overflow_rows")) for scale, schema in schemas.items() for f in schema.fields]
    return rows.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
