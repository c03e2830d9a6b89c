"""Cleaning of the customer dimension before it is joined to order lines."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.schemas import CLOSED_LABELS, table_columns

_LABELS = ["c_nation", "c_region"]


def repaired_label(col: str) -> Column:
    """A label without spaces around it, its letters a-z in upper case."""
    return F.translate(F.trim(col), ascii_lowercase, ascii_uppercase)


def repair_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair nation and region labels and leave one row per customer key.

    Returns the repaired customers and the rows set aside, as they came: those
    whose repaired label is on no closed list (NULL is allowed), and all rows of
    a key that still has rows that differ. Equal rows become one. Rows without
    a key count as rows of one key.
    """
    columns = table_columns("customer")
    known = F.lit(True)
    for label in _LABELS:
        known = known & F.coalesce(repaired_label(label).isin(CLOSED_LABELS[label]), F.col(label).isNull())
    mended = customers.where(known).withColumns({label: repaired_label(label) for label in _LABELS})
    # Rows of a key are all equal if the least equals the greatest.
    row = F.struct(*columns)
    keys = mended.groupBy(F.col("c_custkey").alias("_key")).agg(F.min(row).alias("_low"), F.max(row).alias("_high"))
    agree = F.col("_low").eqNullSafe(F.col("_high"))
    differing = keys.where(~agree).select("_key")
    set_aside = customers.where(~known).unionByName(
        customers.where(known).join(differing, F.col("c_custkey").eqNullSafe(F.col("_key")), "left_semi"))
    return keys.where(agree).select("_low.*"), set_aside
