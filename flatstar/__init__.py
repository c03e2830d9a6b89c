"""flatstar: a star-schema sales analytics engine on Apache Spark.

The library generates order, customer, supplier and part tables, loads them
from headerless CSV in batch or as a stream, denormalises them into one
date-partitioned and clustered Parquet table, answers thirteen parameterised
revenue and profit queries, and keeps and summarises a log of benchmark runs.

Every job is a DataFrame plan: Catalyst pushes the filters and prunes the
columns, and the physical work runs on the executors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
