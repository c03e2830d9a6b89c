"""Passages of benchmark items in documents, and documents without them.

Words are runs of letters, digits and non-ASCII characters, A-Z folded to lower
case. Every run of WINDOW words of an item is a window; an item with fewer words
is one window. The windows' hashes fill a set of fixed size that goes to every
task. There each document's runs of words are looked up in the set; what it may
hold is then compared with the windows word by word, so the set's size changes
the time and not the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.llm.storage import store
from flatstar.llm.text import fold_ascii

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The set has two to this power places, one bit each.
SET_BITS = 22


def words(text: Column) -> Column:
    """The words of a text in order; null has none."""
    return F.array_remove(F.split(fold_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _run(words: Column, start: Column, length: Column | int) -> Column:
    return F.slice(words, start + 1, length)


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every distinct window of the items: length, run (its words, blank between
    them) and items, the sorted ids of the items that have it."""
    n = F.size("words")
    starts = F.when(n > window, F.sequence(F.lit(0), n - window)).otherwise(F.array(F.lit(0)))
    return (items.select("item_id", words(F.col("text")).alias("words")).filter(n > 0)
            .select("item_id", "words", F.least(n, F.lit(window)).alias("length"), F.explode(starts).alias("start"))
            .groupBy("length", F.array_join(_run(F.col("words"), F.col("start"), F.col("length")), " ").alias("run"))
            .agg(F.sort_array(F.collect_set("item_id")).alias("items")))


def _place(run: Column) -> Column:
    """A run's place in the set."""
    return F.shiftrightunsigned(F.xxhash64(run), 64 - SET_BITS)


def _hash_set(windows: DataFrame) -> Column:
    """The set of the windows' places, 64 to a number. Its size does not depend on
    the number of windows."""
    taken = (windows.select(_place(F.split("run", " ")).alias("place")).groupBy(F.expr("shiftright(place, 6)").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")))
    bits = ["0"] * (1 << (SET_BITS - 6))
    for row in taken.collect():
        bits[row.at] = str(row.bits)
    return F.split(F.lit(",".join(bits)), ",").cast("array<long>")


def _candidates(length: int, bits: Column) -> Column:
    """The runs of ``length`` words whose places are in the set."""
    n = F.size("words")

    def in_set(start: Column) -> Column:
        place = _place(_run(F.col("words"), start, length))
        return F.getbit(F.get(bits, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).cast("int")) == 1

    starts = F.when(n >= length, F.sequence(F.lit(0), n - length)).otherwise(F.array().cast("array<int>"))
    return F.transform(F.filter(starts, in_set), lambda start: F.struct(
        start.alias("start"), F.lit(length).alias("length"), F.array_join(_run(F.col("words"), start, length), " ").alias("run")))


def find_passages(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with n_words, spans and items.

    ``docs`` needs a column text, ``items`` item_id and text; all columns of
    ``docs`` but the three new ones stay. ``spans`` are the parts of the document
    that windows cover, as (start, end) in words, in order and apart from each
    other; ``items`` are the sorted ids of the items with a window in it. A null
    or empty text has no words, and an item without words no window. A
    document or item that comes twice is treated as two; an item without an
    id has its spans but isn't listed.
    """
    windows = store(spark, item_windows(items, window), "windows")
    lengths = [row.length for row in windows.select("length").distinct().orderBy("length").collect()]
    kept = [c for c in docs.columns if c not in ("n_words", "spans", "items")]
    bits = _hash_set(windows)
    found = F.flatten(F.array(*(_candidates(n, bits) for n in lengths))) if lengths else F.array().cast(
        "array<struct<start:int,length:int,run:string>>")
    # The row number tells repeated documents apart; once stored it doesn't change.
    scanned = store(spark, docs.select(F.struct(*kept).alias("doc"), words(F.col("text")).alias("words"))
                    .select("doc", F.size("words").cast("long").alias("n_words"), found.alias("found"))
                    .withColumn("row", F.monotonically_increasing_id()), "scanned")
    hits = (scanned.select("row", F.explode("found").alias("found")).select("row", "found.*")
            .join(windows, ["length", "run"]).select("row", "start", (F.col("start") + F.col("length")).alias("end"), "items"))
    # A span begins where no earlier window of the document reaches.
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    order = Window.partitionBy("row").orderBy("start", "end")
    begins = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)).cast("long")
    spans = (hits.select("row", "start", "end", begins.alias("begins")).withColumn("span", F.sum("begins").over(order))
             .groupBy("row", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    listed = (hits.select("row", F.explode("items").alias("item")).distinct()
              .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items")))
    joined = scanned.select("row", "doc", "n_words").join(spans, "row", "left").join(listed, "row", "left")
    return joined.select("doc.*", "n_words", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"),
                         F.coalesce("items", F.array().cast(listed.schema["items"].dataType)).alias("items"))


def words_in_spans() -> Column:
    """How many words the spans of a row of :func:`find_passages` cover."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def without_passages(found: DataFrame) -> DataFrame:
    """The rows of :func:`find_passages` with the words of their spans cut from the
    text. What follows a cut word up to the next one goes with it; other texts
    stay as they are."""
    between = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
    lead = F.regexp_extract("text", f"^[{between}]*", 0)
    parts = F.regexp_extract_all("text", F.lit(f"[^{between}]+[{between}]*"), 0)
    kept = F.filter(parts, lambda _, i: ~F.exists("spans", lambda s: (s["start"] <= i) & (i < s["end"])))
    return found.withColumn("text", F.when(F.size("spans") == 0, F.col("text")).otherwise(F.concat(lead, F.array_join(kept, ""))))


def drop_contaminated(found: DataFrame) -> DataFrame:
    """The rows of :func:`find_passages` that hold no window of any item."""
    return found.filter(F.size("spans") == 0)
