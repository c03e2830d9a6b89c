"""Secrets in texts: three fixed patterns, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, are compared on every word of 12 characters or more. The word is
reported when its log-likelihood ratio exceeds a threshold. Everything runs as
built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.storage import store

# Kinds of spans in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = r"AKIA[A-Z0-9]{14,}()"
_HEX = r"[0-9a-f]{16,}()"
_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_WORD = r"[A-Za-z0-9+/_=-]"
# Assigned secrets and random strings have so many characters at least.
LEAST_CHARACTERS = 12
# Lines of punctuation alone are no strings.
_CANDIDATE = rf"(?<!{_WORD})(?=[+/_=-]*[A-Za-z0-9]){_WORD}{{{LEAST_CHARACTERS},}}()"
# Natural logarithm of how much likelier the random model must make a word.
THRESHOLD = 12.0
# How often identifiers repeat a character, as in xxxx, or go on to the next, as in
# abcd or 1234, besides what the samples show.
RUNS = 0.05
# About so many documents, drawn by a hash of doc_id, give the training samples.
TRAINING_DOCUMENTS = 20_000


def _found(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a pattern with one group, as structs
    of start, end, size (characters in the group) and word (the match). The text
    before each match is matched along with it, so lengths add up to positions."""
    # Anchored at the last match, or the rest of a text is tried from every character.
    whole = rf"\G(?s)(.*?)({pattern})"
    upto, match, group = (F.regexp_extract_all(text, F.lit(whole), F.lit(i)) for i in (0, 2, 3))
    parts = F.arrays_zip(F.transform(upto, F.length).alias("upto"), match.alias("word"), F.transform(group, F.length).alias("size"))
    none = F.array().cast("array<struct<start: int, end: int, size: int, word: string>>")

    def add(done: Column, part: Column) -> Column:
        end = done["at"] + part["upto"]
        span = F.struct((end - F.length(part["word"])).alias("start"), end.alias("end"), part["size"].alias("size"), part["word"].alias("word"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def labelled_samples(docs: DataFrame, sample: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Training samples from documents: what the fixed patterns find is random,
    the other words are ordinary identifiers. Columns word and random."""
    share = min(1.0, sample / max(1, docs.select("doc_id").count()))
    drawn = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    values = [F.regexp_extract_all("text", F.lit(p), F.lit(i)) for p, i in ((_ASSIGN, 1), (_ACCESS, 0), (_HEX, 0))]
    found = drawn.select(F.explode(F.concat(*values)).alias("word")).filter(F.length("word") >= LEAST_CHARACTERS)
    plain = drawn.select(F.explode(F.split("text", r"[^A-Za-z0-9+/_=-]+")).alias("word")).filter(F.length("word") >= 4)
    ordinary = plain.filter(~F.col("word").rlike(rf"^{_HEX}$|{_ACCESS}|=") & (F.length("word") < 40))
    return found.select("word", F.lit(True).alias("random")).union(ordinary.select("word", F.lit(False).alias("random")))


def _symbol(word: Column, at: Column) -> Column:
    """The number of a word's character, from 1; 0 for any other character."""
    return F.position(F.substring(word, at, F.lit(1)), F.lit(_SYMBOLS))


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of every pair of characters, row by row.

    ``samples`` has word and random, a boolean. Counts start from one for random
    strings and from a tenth for identifiers, whose pairs are fewer, so a table
    without samples knows no difference but that.
    """
    steps = F.sequence(F.lit(1), F.length("word") - 1)
    pairs = (samples.filter(F.length("word") >= 2).groupBy("word", "random").agg(F.count("*").alias("n"))
             .select("random", "n", F.explode(F.transform(steps, lambda i: F.substring("word", i, F.lit(2)))).alias("pair")))
    size = len(_SYMBOLS) + 1
    counts = {True: [[1.0] * size for _ in range(size)], False: [[0.1] * size for _ in range(size)]}
    # At most one row per pair of ASCII symbols and label.
    for row in pairs.filter(F.col("pair").rlike(rf"^{_WORD}{_WORD}$")).groupBy("random", "pair").agg(F.sum("n").alias("n")).collect():
        first, second = (_SYMBOLS.index(c) + 1 for c in row.pair)
        counts[row.random][first][second] += row.n
    for first, row in enumerate(counts[False]):
        runs = RUNS * sum(row)
        for second in (first, first + 1):
            if second < size:
                row[second] += runs
    return [math.log(r / sum(random)) - math.log(o / sum(ordinary))
            for random, ordinary in zip(counts[True], counts[False]) for r, o in zip(random, ordinary)]


def _ratio(word: Column, model: list[float]) -> Column:
    """How much likelier, as a logarithm, the word is as a random string."""
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in model)), " ").cast("array<double>")
    size = len(_SYMBOLS) + 1
    numbers = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: _symbol(word, i))
    pairs = F.zip_with(F.slice(numbers, F.lit(1), F.length(word) - 1), F.slice(numbers, F.lit(2), F.length(word) - 1),
                       lambda a, b: F.element_at(table, a * size + b + 1))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)


def find_secrets(spark: SparkSession, docs: DataFrame, model: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Find secrets in whole texts.

    ``docs`` needs text, which is dropped; its other columns stay, but for
    columns named as the KINDS, which are replaced. Adds one array column per
    kind, of structs with start and end in characters, end exclusive. Random
    strings that overlap a span of a fixed pattern are not reported again. A null
    text counts as empty. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    others = [c for c in docs.columns if c != "text" and c not in KINDS]
    patterns = {"assign": _ASSIGN, "access": _ACCESS, "hex": _HEX, "random": _CANDIDATE}
    # Matches are stored, since the steps below use them several times.
    found = store(spark, docs.select(*others, *(_found(text, patterns[kind]).alias(kind) for kind in KINDS)), "matches")
    found = found.withColumn("assign", F.filter("assign", lambda s: s["size"] >= LEAST_CHARACTERS))
    fixed = F.concat("assign", "access", "hex")
    new = F.filter("random", lambda s: ~F.exists(fixed, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
                   & (_ratio(s["word"], model) > threshold))
    found = found.withColumn("random", F.when(F.size("random") > 0, new).otherwise(F.col("random")))
    return found.withColumns({kind: F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
                              for kind in KINDS})


def span_list(kinds: tuple[str, ...]) -> Column:
    """The spans of these kinds as kind:start:end, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))

    def numbered(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))

    return F.concat_ws(",", F.transform(F.array_sort(F.concat(*map(numbered, kinds))), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))
