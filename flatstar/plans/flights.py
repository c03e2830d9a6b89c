"""The thirteen flight queries over the flat table.

Each query takes any DataFrame with the flat columns (the lazy join or the
stored table) and its literals as keyword defaults. Date filters are ranges on
the bare ``lo_orderdate`` column so that they reach the Parquet scan, and the
stored table's partition filter, as pushed predicates.

Flight 1 sums the revenue given up through discounts, flight 2 revenue per
brand and year, flight 3 revenue between customer and supplier locations, and
flight 4 drills profit down by geography and product.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.functions import (DISCOUNT_REVENUE, ORDER_YEAR, PROFIT, all_of, between,
                                during, eq, lt, one_of, where)
from flatstar.operators.layout import period_range
from flatstar.schemas import PERIOD_COLUMN, QUERY_NAMES


def date_range(flat: DataFrame | None, start: str, end: str) -> str:
    """``start <= lo_orderdate < end``; on a stored table also the bounds of the
    partitions that can hold these dates, since Spark prunes partitions only from
    filters on the partition column."""
    pred = during("lo_orderdate", start, end)
    if flat is not None and PERIOD_COLUMN in flat.columns:
        return f"{pred} AND {period_range(flat, _dt.date.fromisoformat(start), _dt.date.fromisoformat(end))}"
    return pred


def sorted_result(df: DataFrame, *order: Column) -> DataFrame:
    """Totally order a small aggregated result.

    Flight results have at most one row per combination of years, nations,
    cities, categories or brands, so the aggregate is moved to a single
    partition and sorted there; this avoids the sampling job that a global
    range-partitioned sort would start for every query.
    """
    return df.repartition(1).sortWithinPartitions(*order)


# ------------------------------------------------------------------ flight 1

def flight1_filter(flat, date_from, date_to, disc_lo, disc_hi, qty_lo=None, qty_hi=None,
                   qty_below=None) -> list[str]:
    preds = [date_range(flat, date_from, date_to),
             between("lo_discount", disc_lo, disc_hi)]
    if qty_below is not None:
        preds.append(lt("lo_quantity", qty_below))
    else:
        preds.append(between("lo_quantity", qty_lo, qty_hi))
    return preds


def _flight1(flat: DataFrame, preds: list[str]) -> DataFrame:
    # Ungrouped sum: always one row, NULL when nothing matches.
    return where(flat, *preds).agg(F.expr(f"sum({DISCOUNT_REVENUE}) AS revenue"))


def q1_1_filter(flat=None, date_from="1993-01-01", date_to="1994-01-01", disc_lo=1,
                disc_hi=3, qty_below=25) -> list[str]:
    return flight1_filter(flat, date_from, date_to, disc_lo, disc_hi, qty_below=qty_below)


def q1_2_filter(flat=None, date_from="1994-01-01", date_to="1994-02-01", disc_lo=4,
                disc_hi=6, qty_lo=26, qty_hi=35) -> list[str]:
    return flight1_filter(flat, date_from, date_to, disc_lo, disc_hi, qty_lo, qty_hi)


def q1_3_filter(flat=None, date_from="1994-02-07", date_to="1994-02-14", disc_lo=5,
                disc_hi=7, qty_lo=26, qty_hi=35) -> list[str]:
    return flight1_filter(flat, date_from, date_to, disc_lo, disc_hi, qty_lo, qty_hi)


def q1_1(flat: DataFrame, **params) -> DataFrame:
    """Revenue given up through 1-3% discounts on lines under 25 units, 1993."""
    return _flight1(flat, q1_1_filter(flat, **params))


def q1_2(flat: DataFrame, **params) -> DataFrame:
    """Revenue given up through 4-6% discounts on 26-35 unit lines, January 1994."""
    return _flight1(flat, q1_2_filter(flat, **params))


def q1_3(flat: DataFrame, **params) -> DataFrame:
    """Revenue given up through 5-7% discounts on 26-35 unit lines, 1994-02-07..13."""
    return _flight1(flat, q1_3_filter(flat, **params))


# ------------------------------------------------------------------ flight 2

def _flight2(flat: DataFrame, preds: list[str]) -> DataFrame:
    return (where(flat, *preds)
            .groupBy(F.expr(f"{ORDER_YEAR} AS year"), "p_brand")
            .agg(F.expr("sum(lo_revenue) AS sum"))
            .transform(lambda d: sorted_result(d, F.asc_nulls_last("year"),
                                               F.asc_nulls_last("p_brand")))
            .select("sum", "year", "p_brand"))


def q2_1_filter(flat=None, category="MFGR#12", region="AMERICA") -> list[str]:
    return [eq("p_category", category), eq("s_region", region)]


def q2_2_filter(flat=None, brand_lo="MFGR#2221", brand_hi="MFGR#2228", region="ASIA") -> list[str]:
    return [between("p_brand", brand_lo, brand_hi), eq("s_region", region)]


def q2_3_filter(flat=None, brand="MFGR#2239", region="EUROPE") -> list[str]:
    return [eq("p_brand", brand), eq("s_region", region)]


def q2_1(flat: DataFrame, **params) -> DataFrame:
    """Revenue per year and brand, category MFGR#12, suppliers in AMERICA."""
    return _flight2(flat, q2_1_filter(flat, **params))


def q2_2(flat: DataFrame, **params) -> DataFrame:
    """Revenue per year and brand, brands MFGR#2221..MFGR#2228 as strings, suppliers in ASIA."""
    return _flight2(flat, q2_2_filter(flat, **params))


def q2_3(flat: DataFrame, **params) -> DataFrame:
    """Revenue per year for brand MFGR#2239, suppliers in EUROPE."""
    return _flight2(flat, q2_3_filter(flat, **params))


# ------------------------------------------------------------------ flight 3

def _flight3(flat: DataFrame, preds: list[str], cust: str, supp: str) -> DataFrame:
    return (where(flat, *preds)
            .groupBy(cust, supp, F.expr(f"{ORDER_YEAR} AS year"))
            .agg(F.expr("sum(lo_revenue) AS revenue"))
            .transform(lambda d: sorted_result(d, F.asc_nulls_last("year"),
                                               F.desc_nulls_first("revenue")))
            .select(cust, supp, "year", "revenue"))


def q3_1_filter(flat=None, region="ASIA", date_from="1992-01-01",
                date_to="1998-01-01") -> list[str]:
    return [eq("c_region", region), eq("s_region", region),
            date_range(flat, date_from, date_to)]


def q3_2_filter(flat=None, nation="UNITED STATES", date_from="1992-01-01",
                date_to="1998-01-01") -> list[str]:
    return [eq("c_nation", nation), eq("s_nation", nation),
            date_range(flat, date_from, date_to)]


def q3_3_filter(flat=None, cities=("UNITED KI1", "UNITED KI5"), date_from="1992-01-01",
                date_to="1998-01-01") -> list[str]:
    return [one_of("c_city", cities), one_of("s_city", cities),
            date_range(flat, date_from, date_to)]


def q3_4_filter(flat=None, cities=("UNITED KI1", "UNITED KI5"), date_from="1997-12-01",
                date_to="1998-01-01") -> list[str]:
    return q3_3_filter(flat, cities, date_from, date_to)


def q3_1(flat: DataFrame, **params) -> DataFrame:
    """Revenue per customer nation, supplier nation and year within ASIA, 1992-1997."""
    return _flight3(flat, q3_1_filter(flat, **params), "c_nation", "s_nation")


def q3_2(flat: DataFrame, **params) -> DataFrame:
    """Revenue per customer city, supplier city and year within UNITED STATES, 1992-1997."""
    return _flight3(flat, q3_2_filter(flat, **params), "c_city", "s_city")


def q3_3(flat: DataFrame, **params) -> DataFrame:
    """Revenue between cities UNITED KI1 and UNITED KI5 per year, 1992-1997."""
    return _flight3(flat, q3_3_filter(flat, **params), "c_city", "s_city")


def q3_4(flat: DataFrame, **params) -> DataFrame:
    """Revenue between cities UNITED KI1 and UNITED KI5, December 1997."""
    return _flight3(flat, q3_4_filter(flat, **params), "c_city", "s_city")


# ------------------------------------------------------------------ flight 4

def _flight4(flat: DataFrame, preds: list[str], keys: list[str]) -> DataFrame:
    return (where(flat, *preds)
            .groupBy(F.expr(f"{ORDER_YEAR} AS year"), *keys)
            .agg(F.expr(f"sum({PROFIT}) AS profit"))
            .transform(lambda d: sorted_result(d, F.asc_nulls_last("year"),
                                               *[F.asc_nulls_last(k) for k in keys]))
            .select("year", *keys, "profit"))


def q4_1_filter(flat=None, region="AMERICA", mfgrs=("MFGR#1", "MFGR#2")) -> list[str]:
    return [eq("c_region", region), eq("s_region", region), one_of("p_mfgr", mfgrs)]


def q4_2_filter(flat=None, region="AMERICA", mfgrs=("MFGR#1", "MFGR#2"),
                date_from="1997-01-01", date_to="1998-01-01") -> list[str]:
    return q4_1_filter(flat, region, mfgrs) + [date_range(flat, date_from, date_to)]


def q4_3_filter(flat=None, nation="UNITED STATES", category="MFGR#14",
                date_from="1997-01-01", date_to="1998-01-01") -> list[str]:
    return [eq("s_nation", nation), eq("p_category", category),
            date_range(flat, date_from, date_to)]


def q4_1(flat: DataFrame, **params) -> DataFrame:
    """Profit per year and customer nation within AMERICA, MFGR#1 and MFGR#2 parts."""
    return _flight4(flat, q4_1_filter(flat, **params), ["c_nation"])


def q4_2(flat: DataFrame, **params) -> DataFrame:
    """Profit per year, customer nation and category within AMERICA, MFGR#1-2, 1997."""
    return _flight4(flat, q4_2_filter(flat, **params), ["c_nation", "p_category"])


def q4_3(flat: DataFrame, **params) -> DataFrame:
    """Profit per year, supplier city and brand, MFGR#14 parts from UNITED STATES
    suppliers, 1997, any customer."""
    return _flight4(flat, q4_3_filter(flat, **params), ["s_city", "p_brand"])


# ------------------------------------------------------------------ registry

# Query name -> (query, filter builder, group keys or None for flight 1).
FLIGHTS: dict[str, tuple[Callable[..., DataFrame], Callable[..., list[str]], list | None]] = {
    "Query 1.1": (q1_1, q1_1_filter, None),
    "Query 1.2": (q1_2, q1_2_filter, None),
    "Query 1.3": (q1_3, q1_3_filter, None),
    "Query 2.1": (q2_1, q2_1_filter, ["year", "p_brand"]),
    "Query 2.2": (q2_2, q2_2_filter, ["year", "p_brand"]),
    "Query 2.3": (q2_3, q2_3_filter, ["year", "p_brand"]),
    "Query 3.1": (q3_1, q3_1_filter, ["c_nation", "s_nation", "year"]),
    "Query 3.2": (q3_2, q3_2_filter, ["c_city", "s_city", "year"]),
    "Query 3.3": (q3_3, q3_3_filter, ["c_city", "s_city", "year"]),
    "Query 3.4": (q3_4, q3_4_filter, ["c_city", "s_city", "year"]),
    "Query 4.1": (q4_1, q4_1_filter, ["year", "c_nation"]),
    "Query 4.2": (q4_2, q4_2_filter, ["year", "c_nation", "p_category"]),
    "Query 4.3": (q4_3, q4_3_filter, ["year", "s_city", "p_brand"]),
}
assert list(FLIGHTS) == QUERY_NAMES


def query_match_counts(flat: DataFrame) -> DataFrame:
    """Per flight query: flat rows passing its filter and rows it returns.

    One scan of the flat table serves all thirteen queries: each row is
    tagged with the queries whose filter it passes and with its group key
    for each, then the distinct (query, group) pairs are counted. Partial
    aggregation runs before the shuffle, so the shuffle carries one row per
    task and group, never per flat row.
    """
    year = F.expr(ORDER_YEAR)
    tags = []
    for name, (_, make_filter, keys) in FLIGHTS.items():
        if keys is None:
            group = F.lit("")
        else:
            group = F.to_json(F.struct(*[(year if k == "year" else F.col(k)).alias(k)
                                         for k in keys]))
        tags.append(F.when(F.expr(f"coalesce({all_of(make_filter(flat))}, FALSE)"),
                           F.struct(F.lit(name).alias("query_name"), group.alias("grp"))))
    hits = (flat.select(F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("t"))
            .select("t.query_name", "t.grp"))
    per_group = hits.groupBy("query_name", "grp").agg(F.count(F.lit(1)).alias("n"))
    per_query = per_group.groupBy("query_name").agg(
        F.sum("n").alias("matching_rows"), F.count(F.lit(1)).alias("groups"))
    names = flat.sparkSession.createDataFrame(
        [(n, n.startswith("Query 1.")) for n in QUERY_NAMES], "query_name string, ungrouped boolean")
    return (names.join(F.broadcast(per_query), "query_name", "left")
            .select("query_name",
                    F.coalesce("matching_rows", F.lit(0)).cast("long").alias("matching_rows"),
                    F.when(F.col("ungrouped"), F.lit(1))
                    .otherwise(F.coalesce("groups", F.lit(0))).cast("long").alias("result_rows"))
            .orderBy("query_name"))


def flat_totals_by_year(flat: DataFrame) -> DataFrame:
    """Per order year: flat rows and sums of revenue, supply cost and
    discount revenue, for reconciling the flat table with its sources."""
    return (flat.groupBy(F.expr(f"{ORDER_YEAR} AS year"))
            .agg(F.count(F.lit(1)).alias("flat_rows"),
                 F.sum("lo_revenue").alias("revenue"),
                 F.sum("lo_supplycost").alias("supplycost"),
                 F.expr(f"sum({DISCOUNT_REVENUE}) AS discount_revenue"))
            .orderBy(F.asc_nulls_last("year")))
