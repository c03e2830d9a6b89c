"""Revenue and profit for every step of drilling down by customer and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.functions import ORDER_YEAR, PROFIT

# Levels from the widest to the narrowest, with the flat column of each.
CUSTOMER_LEVELS = {"all": None, "region": "c_region", "nation": "c_nation", "city": "c_city"}
PART_LEVELS = {"all": None, "mfgr": "p_mfgr", "category": "p_category", "brand": "p_brand"}


def _steps(levels: dict[str, str | None]) -> Column:
    return F.explode(F.array(*(F.struct(F.lit(level).alias("level"), (F.col(column) if column else F.lit("all")).alias("value"))
                               for level, column in levels.items())))


def drilldown_cube(flat: DataFrame) -> DataFrame:
    """Lines, revenue and profit per year for every pair of a customer and a part
    level, each grouped by that level's column alone.

    Flat rows are summed up by all columns first, so only their groups, not the
    rows, are repeated for the sixteen pairs.
    """
    columns = [c for c in (*CUSTOMER_LEVELS.values(), *PART_LEVELS.values()) if c]
    finest = flat.groupBy(F.expr(ORDER_YEAR).alias("year"), *columns).agg(
        F.count("*").alias("line_count"), F.sum("lo_revenue").alias("revenue"), F.sum(F.expr(PROFIT)).alias("profit"))
    measures = ["line_count", "revenue", "profit"]
    steps = (finest.select("year", *columns, *measures, _steps(CUSTOMER_LEVELS).alias("_customer"))
             .select("year", "_customer", *measures, _steps(PART_LEVELS).alias("_part")))
    return (steps.groupBy("year", F.col("_customer.level").alias("customer_level"), F.col("_customer.value").alias("customer_value"),
                          F.col("_part.level").alias("part_level"), F.col("_part.value").alias("part_value"))
            .agg(*(F.sum(m).alias(m) for m in measures)))
