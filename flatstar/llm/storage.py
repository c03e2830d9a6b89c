"""Tables that an operator writes to the shared folder to cut its lineage."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.session import freed_shuffles, fresh_path


def store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the folder of spark.checkpoint.dir and read it back.

    Every executor reaches the files, so nothing is worked out again when one
    is lost. They go when the folder is cleaned.
    """
    path = fresh_path(spark, name)
    with freed_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """A table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


# Rows of a file, or of a task, that a place can tell apart.
_PLACE_BITS = 24


def stored_place(rows: DataFrame) -> Column:
    """Each row's place in a table that was sorted and then written by Spark, as a number.

    Spark reads files back in an order of its own, but numbers them as they were
    written. Rows of other tables are numbered as they are read.
    """
    names = [re.match(r"part-(\d+)-", path.rsplit("/", 1)[1]) for path in rows.inputFiles()]
    if names and all(names) and len({n[1] for n in names}) == len(names):
        part, row = F.regexp_extract("_metadata.file_name", r"^part-(\d+)-", 1).cast("long"), F.col("_metadata.row_index")
    else:
        number = F.monotonically_increasing_id()
        part, row = F.shiftright(number, 33), number.bitwiseAND((1 << 33) - 1)
    return F.shiftleft(part, _PLACE_BITS) + row
