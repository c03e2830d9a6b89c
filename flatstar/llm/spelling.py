"""Spelling variants of words, grouped under the frequent form they stand for.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Near words are found by pivotal grams. A gram is a pair of
neighbouring characters; grams are ordered by how many words have them, the
rarest first. A word's prefix holds its three rarest grams, and two of these that
don't overlap are its pivots, chosen to be rare together. One edit touches one
pivot at most. So of two near words, the one whose prefix ends earlier has a pivot
that is also in the other's prefix. The edit lies on one side of that gram, which
limits its position: it has the same start of the word before it, or the same end
behind it. Words that meet under such a key are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.storage import store
from flatstar.llm.text import fold_ascii

LEAST_LENGTH = 6
LEAST_COUNT = 5
# A form occurs at least this many times as often as its variant.
FORM_RATIO = 5
# Up to so many distinct grams, some 50 MB, go to every executor.
BROADCAST_GRAMS = 500_000

_PREFIX_GRAMS = 3
# Each further letter known of a word cuts the words that have the same by about so much.
_LETTER_CHOICES = 4


def letter_runs(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Every longest run of Latin letters of the texts with at least so many, A-Z
    folded to lower case, as (doc_id, word). Null texts have none."""
    runs = F.regexp_extract_all(fold_ascii(F.col("text")), F.lit(rf"[a-zÀ-ÿ]{{{least_length},}}+"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _order(gram: Column) -> Column:
    return F.struct(gram["words"].alias("words"), gram["gram"].alias("gram"))


def _prefixes(spark: SparkSession, words: DataFrame) -> DataFrame:
    """Add to (word, n) its prefix, an array of (words, gram, at); last, the place in
    the order of grams where it ends; and letters, a bit for each letter in it."""
    letters = F.split("word", "")
    grams = F.slice(F.transform(letters, lambda c, i: F.concat(c, F.get(letters, i + 1))), 1, F.char_length("word") - 1)
    placed = words.select("word", "n", F.posexplode(grams).alias("at", "gram"))
    common = store(spark, placed.groupBy("gram").agg(F.count("*").alias("words")), "grams")
    # Alphabets are small, so a table of pairs of letters is too; that of a huge character set is joined by shuffling.
    ranked = (placed.join(F.broadcast(common) if common.count() <= BROADCAST_GRAMS else common, "gram")
              .groupBy("word", "n").agg(F.sort_array(F.collect_list(F.struct("words", "gram", "at"))).alias("prefix"))
              .withColumn("last", _order(F.get("prefix", F.lit(_PREFIX_GRAMS - 1)))))
    # If the last gram occurs in the word again, that place belongs to the prefix too.
    bits = F.aggregate(letters, F.lit(0).cast("long"), lambda all, c: all.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64)))
    return ranked.withColumn("prefix", F.filter("prefix", lambda g: _order(g) <= F.col("last"))).withColumn("letters", bits)


def _start_key(gram: Column) -> Column:
    """The word up to the end of this gram."""
    return F.concat(F.substring("word", F.lit(1), gram["at"] + 2), F.lit(">"))


def _end_key(gram: Column) -> Column:
    """The word from the start of this gram."""
    return F.concat(F.lit("<"), F.substring("word", gram["at"] + 1, F.char_length("word")))


def _pivot_keys(prefix: Column) -> Column:
    """The start key of one pivot and the end key of another behind it: an edit that
    spares neither lies between them or touches one of them only.

    Of all pairs in the prefix that don't overlap, the one is taken whose keys few
    words should have. The best pair that ends with a gram is this gram and the
    best one before it.
    """
    def expected(gram: Column, more: Column) -> Column:
        return gram["words"] / F.pow(F.lit(_LETTER_CHOICES), more)

    def with_best_before(gram: Column) -> Column:
        before = F.array_min(F.transform(F.filter(prefix, lambda g: g["at"] + 2 <= gram["at"]),
                                         lambda g: F.struct(expected(g, g["at"]).alias("words"), g.alias("gram"))))
        return F.struct((before["words"] + expected(gram, F.char_length("word") - gram["at"] - 2)).alias("words"),
                        before["gram"].alias("first"), gram.alias("second"))

    best = F.array_min(F.filter(F.transform(prefix, with_best_before), lambda pair: pair["words"].isNotNull()))
    return F.array(_start_key(best["first"]), _end_key(best["second"]))


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """All pairs of near words of (word, n), in both directions, as (word, n, near,
    near_n). Words need at least five characters and must be distinct."""
    prefixes = store(spark, _prefixes(spark, words), "word-grams")
    length = F.char_length("word").alias("length")
    pivots = prefixes.select("word", "n", "last", "letters", length, F.explode(_pivot_keys(F.col("prefix"))).alias("key"))
    keys = F.flatten(F.transform("prefix", lambda g: F.array(_start_key(g), _end_key(g))))
    others = prefixes.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"),
                             F.col("letters").alias("near_letters"), length.alias("near_length"), F.explode(keys).alias("key"))
    # One edit changes two letters at most, which is quicker to see than the distance.
    found = pivots.join(others, "key").filter(
        "abs(length - near_length) <= 1 and bit_count(letters ^ near_letters) <= 2 and last <= near_last "
        "and levenshtein(word, near, 1) = 1")
    one_way = found.select("word", "n", "near", "near_n")
    return store(spark, one_way.union(one_way.select("near", "near_n", "word", "n")).distinct(), "near-words")


def variant_groups(spark: SparkSession, occurrences: DataFrame, least_length: int = LEAST_LENGTH,
                   least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """The form of every word among ``occurrences``, which has one row with a word
    for each time that it occurs.

    Words with ``least_length`` characters (five at least) and ``least_count``
    occurrences count; null doesn't. A word's form is the near word that occurs most,
    at a tie the first in code-point order, if it occurs at least ``ratio`` times
    as often; root is the end of the chain of forms, or the word itself. Returns
    (word, form, root, n, n_near, form_n).
    """
    if least_length < 5 or ratio < 2:
        raise ValueError("words need at least five characters, and forms twice the occurrences")
    words = store(spark, occurrences.filter(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                  .filter(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = (near_words(spark, words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
            .withColumn("best", F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best")))
            .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n")))
    near = store(spark, near, "word-forms")
    # Occurrences grow along a chain by the ratio, which bounds its length; each round doubles what is followed.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = near.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(max(most, ratio), ratio)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = store(spark, roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "word-roots")
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
