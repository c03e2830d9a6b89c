"""Fixed schemas of the star tables, the flat table and the run log.

Schemas are never inferred: every reader and writer uses these. All columns
are nullable, keys and money are 64-bit, small counts and percentages 16-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, I, D, STR = T.LongType(), T.ShortType(), T.IntegerType(), T.DateType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LINEORDER_COLUMNS = [
    ("lo_orderkey", L), ("lo_linenumber", S), ("lo_custkey", L), ("lo_partkey", L),
    ("lo_suppkey", L), ("lo_orderdate", D), ("lo_orderpriority", STR),
    ("lo_shippriority", S), ("lo_quantity", S), ("lo_extendedprice", L),
    ("lo_ordtotalprice", L), ("lo_discount", S), ("lo_revenue", L),
    ("lo_supplycost", L), ("lo_tax", S), ("lo_commitdate", D), ("lo_shipmode", STR),
]
CUSTOMER_COLUMNS = [
    ("c_custkey", L), ("c_name", STR), ("c_address", STR), ("c_city", STR),
    ("c_nation", STR), ("c_region", STR), ("c_phone", STR), ("c_mktsegment", STR),
]
SUPPLIER_COLUMNS = [
    ("s_suppkey", L), ("s_name", STR), ("s_address", STR), ("s_city", STR),
    ("s_nation", STR), ("s_region", STR), ("s_phone", STR),
]
PART_COLUMNS = [
    ("p_partkey", L), ("p_name", STR), ("p_mfgr", STR), ("p_category", STR),
    ("p_brand", STR), ("p_color", STR), ("p_type", STR), ("p_size", S),
    ("p_container", STR),
]

# Each star table: its column list (without the filler), its key column and
# the filler column that absorbs the trailing comma of a raw CSV line.
STAR_TABLES = {
    "lineorder": (LINEORDER_COLUMNS, "lo_orderkey", "lo_trailing"),
    "customer": (CUSTOMER_COLUMNS, "c_custkey", "c_trailing"),
    "supplier": (SUPPLIER_COLUMNS, "s_suppkey", "s_trailing"),
    "part": (PART_COLUMNS, "p_partkey", "p_trailing"),
}


def table_schema(table: str, with_filler: bool = False) -> T.StructType:
    """Schema of a star table, optionally with its trailing filler column."""
    columns, _, filler = STAR_TABLES[table]
    fields = list(columns) + ([(filler, L)] if with_filler else [])
    return _struct(*fields)


def table_columns(table: str) -> list[str]:
    return [name for name, _ in STAR_TABLES[table][0]]


# The 38 flat columns: all fact columns, then the customer, supplier and
# part attributes with their keys dropped.
FLAT_COLUMNS = (
    [name for name, _ in LINEORDER_COLUMNS]
    + [name for name, _ in CUSTOMER_COLUMNS[1:]]
    + [name for name, _ in SUPPLIER_COLUMNS[1:]]
    + [name for name, _ in PART_COLUMNS[1:]]
)
FLAT_SCHEMA = _struct(
    *(LINEORDER_COLUMNS + CUSTOMER_COLUMNS[1:] + SUPPLIER_COLUMNS[1:] + PART_COLUMNS[1:]))

# Column that names the date partition of a stored flat table: the first day
# of the period (of a chosen width, a year by default) that holds lo_orderdate.
PERIOD_COLUMN = "period_start"

# Sort keys inside each stored partition, most selective filters first, so
# that Parquet min/max statistics let scans skip row groups.
CLUSTER_KEYS = ["s_region", "c_region", "p_mfgr", "s_nation", "c_nation",
                "p_category", "lo_orderdate"]

# Order dates the flat table accepts: seven yearly partitions,
# [1992-01-01, 1999-01-01).
FLAT_FIRST_DAY = "1992-01-01"
FLAT_END_DAY = "1999-01-01"

# The closed geography: region, then its five nations in alphabetical order.
GEOGRAPHY = {
    "AFRICA": ["ALGERIA", "ETHIOPIA", "KENYA", "MOROCCO", "MOZAMBIQUE"],
    "AMERICA": ["ARGENTINA", "BRAZIL", "CANADA", "PERU", "UNITED STATES"],
    "ASIA": ["CHINA", "INDIA", "INDONESIA", "JAPAN", "VIETNAM"],
    "EUROPE": ["FRANCE", "GERMANY", "ROMANIA", "RUSSIA", "UNITED KINGDOM"],
    "MIDDLE EAST": ["EGYPT", "IRAN", "IRAQ", "JORDAN", "SAUDI ARABIA"],
}
REGIONS = sorted(GEOGRAPHY)
NATIONS = sorted(n for names in GEOGRAPHY.values() for n in names)
MANUFACTURERS = [f"MFGR#{m}" for m in range(1, 6)]

# Closed label lists checked on the flat table, per column.
CLOSED_LABELS = {
    "c_nation": NATIONS, "c_region": REGIONS,
    "s_nation": NATIONS, "s_region": REGIONS,
    "p_mfgr": MANUFACTURERS,
}

# Other closed value lists of the fact and part tables.
ORDER_PRIORITIES = ["1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECI", "5-LOW"]
SHIP_MODES = ["AIR", "FOB", "MAIL", "RAIL", "REG AIR", "SHIP", "TRUCK"]
MARKET_SEGMENTS = ["AUTOMOBILE", "BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY"]

# Names of the thirteen flight queries, in run order.
QUERY_NAMES = [f"Query {q}" for q in (
    "1.1", "1.2", "1.3", "2.1", "2.2", "2.3", "3.1", "3.2", "3.3", "3.4",
    "4.1", "4.2", "4.3")]

# The benchmark log: one row per timed execution of a query.
RUN_LOG_SCHEMA = _struct(
    ("run_id", L), ("table_name", STR), ("test_name", STR), ("scale", I),
    ("iterations", I), ("run_settings", STR), ("query_name", STR),
    ("duration_ms", T.FloatType()), ("created_at", T.TimestampNTZType()),
)

# A raw line of a delivered CSV file, placed by its first byte.
DELIVERY_SCHEMA = _struct(
    ("file_name", STR), ("byte_offset", L), ("arrived_at", T.TimestampNTZType()),
    ("line", STR),
)

# A change to a customer: the full data from a day on.
CUSTOMER_CHANGE_SCHEMA = _struct(("change_id", L), ("c_custkey", L), ("valid_from", D), *CUSTOMER_COLUMNS[1:])

# A landed raw line of a CSV file.
FEED_SCHEMA = _struct(
    ("file_name", STR), ("line_no", I), ("arrived_at", T.TimestampNTZType()),
    ("line", STR),
)
