"""Denormalising the fact table with its three dimensions.

The flat table is the fact table inner-joined to customer, supplier and part
on their keys. A NULL or unknown key drops the line, a repeated dimension key
repeats it, and repeated lines stay repeated: plain inner equi-joins.

Join strategy. A dimension is broadcast only when its size has been checked
against a limit; past the limit the join is a shuffled sort-merge join, and
adaptive execution splits skewed fact partitions (one customer may hold a
tenth of all lines) and may still switch to a broadcast once the real shuffle
sizes are known.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatstar.functions import checked_labels, checked_order_date
from flatstar.operators.frequent import join_split
from flatstar.schemas import (CUSTOMER_COLUMNS, FLAT_COLUMNS, FLAT_END_DAY,
                              FLAT_FIRST_DAY, PART_COLUMNS, STAR_TABLES, SUPPLIER_COLUMNS)

# Default largest dimension, in estimated bytes, that may be broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# The same for a dimension whose text is joined to rows that are already arranged. It is sent once
# per build; joined before, its text would change tasks with every order line.
ARRANGED_LIMIT_BYTES = 4 * BROADCAST_LIMIT_BYTES
# Parts, per shuffle task, that the lines of a frequent key are dealt into.
PARTS_PER_TASK = 16


def _row_bytes(dim: DataFrame) -> Column:
    """In-memory size of a row as Spark holds it in a broadcast table: a null
    bitmap word, one 8-byte slot per column and the bytes of each text value
    rounded up to whole words."""
    size = F.lit(8 + 8 * len(dim.columns))
    for f in dim.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.ceil(F.octet_length(F.col(f.name)) / 8) * 8, F.lit(0))
    return size


def dimension_fits_broadcast(dim: DataFrame, key: str,
                             limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Check a dimension's size before broadcasting it.

    Sums the in-memory size of all rows, text values included, so a dimension
    with long or dirty text is measured, not guessed. Every task sums its own
    part of the table. ``key`` names the join key, which must be one of the
    dimension's columns.
    """
    if limit_bytes <= 0 or key not in dim.columns:
        return False
    return (dim.agg(F.sum(_row_bytes(dim))).first()[0] or 0) <= limit_bytes


def join_dimension(fact: DataFrame, dim: DataFrame, fk: str, pk: str,
                   broadcast_limit_bytes: int | None = BROADCAST_LIMIT_BYTES, frequent: list[int] | None = None) -> DataFrame:
    """Inner equi-join of the fact table to one dimension on ``fk = pk``.

    The dimension key is dropped from the result. ``broadcast_limit_bytes``
    of ``None`` leaves the choice to Spark's own size estimate. The lines of
    ``frequent`` keys are split over tasks if the dimension isn't broadcast.
    """
    if broadcast_limit_bytes is not None and dimension_fits_broadcast(dim, pk, broadcast_limit_bytes):
        dim = F.broadcast(dim)
    elif frequent:
        return join_split(fact, dim, fk, pk, frequent, PARTS_PER_TASK * int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return fact.join(dim, fact[fk] == dim[pk], "inner").drop(dim[pk])


def flatten(lineorder: DataFrame, customer: DataFrame, supplier: DataFrame,
            part: DataFrame, broadcast_limit_bytes: int | None = BROADCAST_LIMIT_BYTES,
            frequent: dict[str, list[int]] | None = None) -> DataFrame:
    """The 38-column flat rows, in flat column order, values unchanged.
    ``frequent`` lists keys that many lines share, by fact column."""
    hot = frequent or {}
    cust = customer.select(*[c for c, _ in CUSTOMER_COLUMNS])
    supp = supplier.select(*[c for c, _ in SUPPLIER_COLUMNS])
    prt = part.select(*[c for c, _ in PART_COLUMNS])
    joined = join_dimension(lineorder, cust, "lo_custkey", "c_custkey", broadcast_limit_bytes, hot.get("lo_custkey"))
    joined = join_dimension(joined, supp, "lo_suppkey", "s_suppkey", broadcast_limit_bytes, hot.get("lo_suppkey"))
    joined = join_dimension(joined, prt, "lo_partkey", "p_partkey", broadcast_limit_bytes, hot.get("lo_partkey"))
    return joined.select(*FLAT_COLUMNS)


def flatten_arranged(star: dict[str, DataFrame], labels: list[str], arrange: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of :func:`flatten`, each in the task that ``arrange`` deals it to.

    ``arrange`` gets the fact rows that have a match in every dimension, once per
    match, with those of the columns ``labels`` that dimensions have. The other
    columns of a dimension that can be broadcast are joined afterwards, so rows
    change tasks without them.
    """
    rows, later = star["lineorder"], []
    for table, foreign in (("customer", "lo_custkey"), ("supplier", "lo_suppkey"), ("part", "lo_partkey")):
        columns, key, _ = STAR_TABLES[table]
        dim = star[table].select(*[c for c, _ in columns])
        if not dimension_fits_broadcast(dim, key, ARRANGED_LIMIT_BYTES):
            rows = join_dimension(rows, dim, foreign, key, 0)
            continue
        held = [c for c in dim.columns if c in labels]
        # Rows that repeat a key may differ in their labels: each kind is a match of its own.
        kinds = dim.select(F.col(key).alias("_key"), *held).distinct()
        rows = rows.join(F.broadcast(kinds), F.col(foreign) == F.col("_key")).drop("_key")
        later.append((dim.withColumnsRenamed({c: f"_{c}" for c in (key, *held)}), foreign, key, held))
    rows = arrange(rows)
    for dim, foreign, key, held in later:
        same = [F.col(foreign) == F.col(f"_{key}"), *(F.col(c).eqNullSafe(F.col(f"_{c}")) for c in held)]
        rows = rows.join(F.broadcast(dim), same).drop(f"_{key}", *(f"_{c}" for c in held))
    return rows


def checked_flat(flat: DataFrame, first_day: str = FLAT_FIRST_DAY,
                 end_day: str = FLAT_END_DAY) -> DataFrame:
    """Flat rows whose closed-list labels and order dates are checked.

    A non-NULL nation, region or manufacturer outside its closed list, or an
    order date NULL or outside ``[first_day, end_day)``, fails the job when
    the rows are written. The checks apply after the join, so dimension rows
    that no line references are never checked.
    """
    checked = checked_labels(flat)
    return checked.select(*[checked_order_date("lo_orderdate", first_day, end_day)
                            if c == "lo_orderdate" else F.col(c) for c in checked.columns])
