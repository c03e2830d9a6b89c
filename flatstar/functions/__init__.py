"""Column expressions shared by the queries and jobs.

All are built-in Spark expressions (``pyspark.sql.functions`` or SQL text)
so that they stay inside whole-stage code generation and can be pushed down
where Spark allows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.schemas import CLOSED_LABELS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_name(col: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + col.replace("`", "``") + "`"


def sql_literal(value) -> str:
    """A Python value as a SQL literal of the same type: text quoted, dates
    as DATE literals, integers in base 10 (an integer beyond 32 bits becomes
    a BIGINT literal).

    Text holding a backslash or a single quote is written as its UTF-8 bytes
    in a hex literal cast to text, which reads the same whatever the parser's
    escape settings; constant folding turns it back into a plain text literal
    before filters are pushed to the scan."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value) if -2**31 <= value < 2**31 else f"{value}L"
    if isinstance(value, _dt.datetime):
        raise TypeError("timestamps are not used as query parameters")
    if isinstance(value, _dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        if "\\" in value or "'" in value:
            return f"CAST(X'{value.encode('utf-8').hex().upper()}' AS STRING)"
        return "'" + value + "'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def _day(value: str | _dt.date) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def _date(value: str | _dt.date) -> str:
    return sql_literal(_day(value))


# ---------------------------------------------------------------- predicates
#
# Predicates are SQL text. A query's whole filter then reaches Spark as one
# string, parsed once on the JVM, instead of one call from Python per column
# operation; Catalyst sees exactly the same expressions, so the same filters
# are pushed to the Parquet scan and the partition pruner.

class Predicate(str):
    """A predicate's SQL text that also knows its column and the ranges of values
    that pass, each as (lowest, highest, whether the highest itself passes)."""

    column: str
    ranges: list[tuple]

    def __new__(cls, text: str, column: str, ranges: list[tuple]):
        self = super().__new__(cls, text)
        self.column, self.ranges = column, ranges
        return self

    def may_match(self, low: str, high: str) -> str:
        """SQL that is true if a value between the SQL expressions ``low`` and
        ``high`` can pass."""
        return " OR ".join("(" + " AND ".join(
            ([] if first is None else [f"{high} >= {sql_literal(first)}"])
            + [f"{low} {'<=' if closed else '<'} {sql_literal(last)}"]) + ")" for first, last, closed in self.ranges) or "FALSE"


def eq(col: str, value) -> Predicate:
    """Equality; text compares byte for byte and NULL never matches."""
    return Predicate(f"{sql_name(col)} = {sql_literal(value)}", col, [(value, value, True)])


def lt(col: str, value) -> Predicate:
    """Strict upper bound."""
    return Predicate(f"{sql_name(col)} < {sql_literal(value)}", col, [(None, value, False)])


def between(col: str, low, high) -> Predicate:
    """Inclusive range; on text the order is bytewise, so 'MFGR#22210' lies
    between 'MFGR#2221' and 'MFGR#2228'."""
    return Predicate(f"{sql_name(col)} BETWEEN {sql_literal(low)} AND {sql_literal(high)}", col, [(low, high, True)])


def during(col: str, start: str | _dt.date, end: str | _dt.date) -> Predicate:
    """Half-open date range ``start <= col < end`` on the bare column, so that
    Parquet receives both bounds as pushed filters."""
    return Predicate(f"{sql_name(col)} >= {_date(start)} AND {sql_name(col)} < {_date(end)}", col, [(_day(start), _day(end), False)])


def one_of(col: str, values: Iterable) -> Predicate:
    """Membership in a literal list."""
    values = list(values)
    return Predicate(f"{sql_name(col)} IN ({', '.join(sql_literal(v) for v in values)})", col, [(v, v, True) for v in values])


def all_of(predicates: Iterable[str]) -> str:
    """The conjunction of predicates (TRUE when there are none)."""
    preds = [f"({p})" for p in predicates]
    return " AND ".join(preds) if preds else "TRUE"


def where(df: DataFrame, *predicates: str) -> DataFrame:
    """Filter by the conjunction of the predicates."""
    return df.where(all_of(predicates)) if predicates else df


def count_where(df: DataFrame, *predicates: str) -> DataFrame:
    """One row, ``rows``: the number of rows passing every predicate (each
    task counts its own rows; only the partial counts are combined)."""
    return where(df, *predicates).agg(F.count(F.lit(1)).cast("long").alias("rows"))


# ------------------------------------------------------------------ measures
#
# Measures are SQL expressions over the flat columns.

# Calendar year of the order date, as an integer.
ORDER_YEAR = "year(lo_orderdate)"

# Revenue given up through the discount: price times whole-percent discount,
# in cents times percent (not divided by 100).
DISCOUNT_REVENUE = "lo_extendedprice * lo_discount"

# Revenue less supply cost; the cost is per unit and is not multiplied by
# the quantity.
PROFIT = "lo_revenue - lo_supplycost"


def expected_revenue() -> Column:
    """Extended price less the discount percentage, rounded toward zero in
    exact 64-bit integer arithmetic; NULL when either input is NULL."""
    # ``div`` is Spark's integral division: it truncates toward zero and,
    # under ANSI mode, raises on overflow instead of wrapping.
    return F.expr("lo_extendedprice * (100 - cast(lo_discount as bigint)) div 100")


def duration_label(col: str | Column) -> Column:
    """Print a 32-bit float duration as '206.018 (ms)': its exact value
    rounded half away from zero to three decimals, in plain notation."""
    value = _col(col).cast("float").cast("decimal(38,3)").cast("string")
    return F.when(_col(col).isNull(), F.lit(None).cast("string")) \
        .otherwise(F.concat(value, F.lit(" (ms)")))


# -------------------------------------------------------- domains and widths

def as_enum(col: str | Column, labels: Iterable[str], name: str | None = None) -> Column:
    """Return the column unchanged when it is NULL or one of ``labels``
    (exact bytes); otherwise fail the job with a message naming the value."""
    c = _col(col)
    label = name or (col if isinstance(col, str) else "value")
    return F.when(c.isNull() | c.isin(list(labels)), c).otherwise(
        F.raise_error(F.concat(F.lit(f"{label} outside its closed list: '"), c, F.lit("'"))))


def checked_labels(df: DataFrame) -> DataFrame:
    """Apply :func:`as_enum` to every closed-list column present in ``df``."""
    out = []
    for name in df.columns:
        if name in CLOSED_LABELS:
            c = F.col(name)
            out.append(as_enum(c, CLOSED_LABELS[name], name).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def checked_order_date(col: str = "lo_orderdate", first: str = "1992-01-01",
                       end: str = "1999-01-01") -> Column:
    """The order date, or a job failure when it is NULL or outside
    ``[first, end)``: the table has no partition for such a row."""
    c = F.col(col)
    ok = c.isNotNull() & (c >= F.lit(_day(first))) & (c < F.lit(_day(end)))
    return F.when(ok, c).otherwise(F.raise_error(F.concat(
        F.lit(f"{col} outside the partitions [{first}, {end}): "),
        F.coalesce(c.cast("string"), F.lit("NULL"))))).alias(col)


def conform(df: DataFrame, schema) -> DataFrame:
    """Cast each column to the width in ``schema``. Under ANSI mode a value
    that does not fit fails the job; nothing wraps or clips."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
