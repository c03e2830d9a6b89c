"""Reading and storing the star tables as Parquet.

A *star folder* holds one Parquet dataset per table. The file stems are
configurable; by default the fact table is ``lineorder`` and the dimensions
are ``customers``, ``suppliers`` and ``parts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.schemas import STAR_TABLES, table_columns, table_schema
from flatstar.session import freed_shuffles
from flatstar.sources import fs

# Logical table -> file stem inside a star folder.
DEFAULT_STEMS = {
    "lineorder": "lineorder",
    "customer": "customers",
    "supplier": "suppliers",
    "part": "parts",
}


def table_path(folder: str, table: str, stems: dict[str, str] | None = None) -> str:
    stem = (stems or DEFAULT_STEMS).get(table, table)
    return f"{folder.rstrip('/')}/{stem}.parquet"


def read_table(spark: SparkSession, folder: str, table: str,
               stems: dict[str, str] | None = None, with_filler: bool = False) -> DataFrame:
    """Read one star table with its fixed schema (never inferred).

    The filler column is dropped unless asked for; it carries no data.
    """
    schema = table_schema(table, with_filler=True)
    df = spark.read.schema(schema).parquet(table_path(folder, table, stems))
    if not with_filler:
        df = df.select(*table_columns(table))
    return df


def read_star(spark: SparkSession, folder: str,
              stems: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The four star tables of a folder, keyed lineorder, customer, supplier, part."""
    return {t: read_table(spark, folder, t, stems) for t in STAR_TABLES}


def read_parquet_table(spark: SparkSession, folder: str, stem: str, schema=None) -> DataFrame:
    """Read any Parquet dataset of a folder, with an explicit schema if given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{stem}.parquet")


def write_new(df: DataFrame, target: str) -> DataFrame:
    """Store ``df`` as a new Parquet table at ``target`` and read it back. The
    rows go to a staging folder first, so a job that fails leaves nothing."""
    spark = df.sparkSession
    if fs.exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    staged = fs.sibling(target, "staging")
    try:
        with freed_shuffles(spark):
            df.write.mode("errorifexists").option("compression", "zstd").parquet(staged)
        fs.rename(spark, staged, target)
    finally:
        fs.delete_own(spark, staged)
    return spark.read.schema(df.schema).parquet(target)


def row_count_table(rows: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per (table_name, row_count) from stored tables read back.

    Each count runs as its own distributed aggregate; the small results are
    combined with a union, so no rows pass through the driver.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
