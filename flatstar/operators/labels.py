"""Valid labels that misspelt ones were most likely meant to be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.operators.repair import repaired_label

# Most characters to insert, delete or replace on the way to a suggested label.
MOST_EDITS = 2


def unknown_values(columns: list[tuple[DataFrame, str, str]], lists: dict[str, list[str]]) -> DataFrame:
    """Distinct non-NULL values that their closed list doesn't have: list_name, value and
    row_count. ``columns`` names a table, a column and its list; columns of one list
    are counted together. Tasks reduce their own rows first."""
    found = None
    for table, column, name in columns:
        part = (table.where(F.col(column).isNotNull() & ~F.col(column).isin(lists[name]))
                .groupBy(F.lit(name).alias("list_name"), F.col(column).alias("value")).agg(F.count("*").alias("row_count")))
        found = part if found is None else found.unionByName(part)
    return found.groupBy("list_name", "value").agg(F.sum("row_count").alias("row_count"))


def suggest_labels(unknown: DataFrame, lists: dict[str, list[str]], most_edits: int = MOST_EDITS) -> DataFrame:
    """Add to :func:`unknown_values` the labels that each value is nearest to.

    Values are compared without spaces around them and with a-z in upper case.
    distance is the number of edits to the nearest label, candidates the labels at
    that distance joined by ``|``, and suggestion the candidate if there is one
    only. All three are NULL for a value further than ``most_edits`` from every label.
    """
    labels = F.create_map(*(part for name, known in lists.items() for part in (F.lit(name), F.array(*map(F.lit, sorted(known))))))
    # Beyond the limit the distance is given as -1.
    near = F.filter(F.transform(labels[F.col("list_name")], lambda label: F.struct(
        F.levenshtein(F.col("meant"), label, most_edits).alias("edits"), label.alias("label"))), lambda n: n["edits"] >= 0)
    nearest = F.transform(F.filter("near", lambda n: n["edits"] == F.col("distance")), lambda n: n["label"])
    return (unknown.withColumn("meant", repaired_label("value")).withColumn("near", near)
            .withColumn("distance", F.array_min(F.transform("near", lambda n: n["edits"]))).withColumn("labels", nearest)
            .select("list_name", "value", "row_count", "distance",
                    F.when(F.col("distance").isNotNull(), F.array_join("labels", "|")).alias("candidates"),
                    F.when(F.size("labels") == 1, F.get("labels", F.lit(0))).alias("suggestion")))
