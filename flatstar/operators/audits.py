"""Data-quality audits of the star tables.

Every audit aggregates before it joins or shuffles wide rows: fact keys are
first reduced to one row per key (map-side partial aggregation collapses a
hot key to one row per task), so a customer holding a third of all lines
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.functions import expected_revenue
from flatstar.schemas import CLOSED_LABELS, table_columns

# Dimension name -> (fact foreign key, dimension key).
DIMENSION_KEYS = {
    "customer": ("lo_custkey", "c_custkey"),
    "supplier": ("lo_suppkey", "s_suppkey"),
    "part": ("lo_partkey", "p_partkey"),
}


def orphan_audit(lineorder: DataFrame, dim: DataFrame, dimension: str) -> DataFrame:
    """One row: lines the inner join drops for a NULL or unknown key, the
    distinct unknown keys, and the extra flat rows repeated dimension keys
    create (sum over lines of copies - 1)."""
    fk, pk = DIMENSION_KEYS[dimension]
    lines = lineorder.groupBy(F.col(fk).alias("k")).agg(F.count(F.lit(1)).alias("lines"))
    copies = dim.where(F.col(pk).isNotNull()).groupBy(F.col(pk).alias("k")) \
        .agg(F.count(F.lit(1)).alias("copies"))
    joined = lines.join(copies, "k", "left")
    return joined.agg(
        F.lit(dimension).alias("dimension"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("lines"))), F.lit(0))
        .cast("long").alias("null_key_lines"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & F.col("copies").isNull(),
                                F.col("lines"))), F.lit(0)).cast("long").alias("orphan_lines"),
        F.count(F.when(F.col("k").isNotNull() & F.col("copies").isNull(), F.lit(1)))
        .cast("long").alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("copies") >= 2,
                                F.col("lines") * (F.col("copies") - 1))), F.lit(0))
        .cast("long").alias("extra_rows"),
    )


def join_orphan_audit(lineorder: DataFrame, customer: DataFrame, supplier: DataFrame,
                      part: DataFrame) -> DataFrame:
    """Per dimension: NULL-key lines, orphan lines and keys, and extra rows."""
    parts = [orphan_audit(lineorder, customer, "customer"),
             orphan_audit(lineorder, supplier, "supplier"),
             orphan_audit(lineorder, part, "part")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_line_audit(lineorder: DataFrame) -> DataFrame:
    """Order lines stored more than once: copies and distinct versions.

    Lines are counted by their two keys first, so only rows of repeated lines
    are shuffled whole. NULLs group together.
    """
    cols = table_columns("lineorder")
    keys = ["lo_orderkey", "lo_linenumber"]
    repeated = (lineorder.groupBy(F.col(keys[0]).alias("_order"), F.col(keys[1]).alias("_line"))
                .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    same = F.col(keys[0]).eqNullSafe(F.col("_order")) & F.col(keys[1]).eqNullSafe(F.col("_line"))
    versions = (lineorder.select(*cols).join(repeated, same, "left_semi")
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy(*keys)
            .agg(F.sum("n").cast("long").alias("copies"),
                 F.count(F.lit(1)).cast("long").alias("versions"))
            .where(F.col("copies") > 1))


def revenue_rule_audit(lineorder: DataFrame) -> DataFrame:
    """Lines whose stored revenue differs from price less discount percent.

    NULL against a value differs, NULL against NULL agrees. A narrow filter,
    no shuffle.
    """
    exp = expected_revenue()
    return (lineorder.select("lo_orderkey", "lo_linenumber", "lo_extendedprice",
                             "lo_discount", "lo_revenue", exp.alias("expected_revenue"))
            .where(~F.col("expected_revenue").eqNullSafe(F.col("lo_revenue"))))


# Dimension input table -> (its key, fact key, checked columns).
LABEL_CHECKS = {
    "customers": ("c_custkey", "lo_custkey", ["c_nation", "c_region"]),
    "suppliers": ("s_suppkey", "lo_suppkey", ["s_nation", "s_region"]),
    "parts": ("p_partkey", "lo_partkey", ["p_mfgr"]),
}


def label_violations(dim: DataFrame, table_name: str) -> DataFrame:
    """Distinct (table_name, row_key, column_name, value) outside the closed
    lists, matched byte for byte; NULL is no violation."""
    key, _, columns = LABEL_CHECKS[table_name]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    return (dim.select(F.col(key).alias("row_key"), pairs.alias("p"))
            .select(F.lit(table_name).alias("table_name"), "row_key", "p.column_name", "p.value")
            .where(F.col("value").isNotNull() & _outside_closed_list())
            .distinct())


def _outside_closed_list():
    cond = None
    for column, labels in CLOSED_LABELS.items():
        term = (F.col("column_name") == column) & ~F.col("value").isin(labels)
        cond = term if cond is None else (cond | term)
    return cond


def validate_dimension_labels(lineorder: DataFrame, customers: DataFrame,
                              suppliers: DataFrame, parts: DataFrame) -> DataFrame:
    """Closed-list violations of the dimensions and whether a fact line
    references the violating row."""
    out = None
    for name, dim in (("customers", customers), ("suppliers", suppliers), ("parts", parts)):
        _, fk, _ = LABEL_CHECKS[name]
        bad = label_violations(dim, name)
        used = (lineorder.select(F.col(fk).alias("row_key")).where(F.col("row_key").isNotNull())
                .distinct()
                .join(bad.select("row_key").distinct(), "row_key", "left_semi")
                .withColumn("referenced", F.lit(True)))
        part = (bad.join(used, "row_key", "left")
                .select("table_name", "row_key", "column_name", "value",
                        F.coalesce("referenced", F.lit(False)).alias("referenced")))
        out = part if out is None else out.unionByName(part)
    return out
