"""Language identification by prediction by partial matching.

For each language, a context tree holds how often every byte followed the up to
four bytes before it, within a word. A byte's code length is that of its
probability in the longest context known; where it never followed a context, an
escape is coded and the next shorter context asked. The counts are frozen after
training, so every word has one exact code length per language, and a text goes
to the language that codes it shortest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.llm.words import WordCache, Words, slices, worker_cache

ORDER = 4
# About so many documents of each language, drawn by a hash of doc_id, train its
# tree; a language with fewer gives all of them.
TRAINING_DOCUMENTS = 3000
UNKNOWN = "und"
# A byte never seen at all, or the end of a word, costs this after the last escape.
_UNSEEN_BITS = float(np.log2(257))
# A byte and its context, and above them the context's length, in one number.
_DEPTH_BIT = np.uint64(8 * (ORDER + 1))
_BYTES = (np.uint64(1) << _DEPTH_BIT) - np.uint64(1)


def _contexts(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of the words, and the space that ends each, as a number that
    also holds the ORDER bytes before it; how many of those lie in the word and
    the space before it; and the word's index."""
    coded = [w.lower().encode() for w in words]
    data = np.frombuffer(b" " * ORDER + b" ".join(coded) + b" ", np.uint8).astype(np.uint64)
    packed = np.zeros(len(data) - ORDER, np.uint64)
    for back in range(ORDER, -1, -1):
        packed = packed << np.uint64(8) | data[ORDER - back:len(data) - back]
    lengths = np.array([len(w) + 1 for w in coded])
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(packed)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return packed, np.minimum(place + 1, ORDER), owner


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the bytes in context of words with lang, word and n. A byte in
    context is one number: the byte and its context, and the context's length."""
    for batch in batches:
        packed, depth, owner = _contexts(batch.column("word").to_pylist())
        depth = depth.astype(np.uint64)
        grams = packed & ((np.uint64(1) << np.uint64(8) * (depth + np.uint64(1))) - np.uint64(1)) | depth << _DEPTH_BIT
        lang = batch.column("lang").dictionary_encode()
        count = batch.column("n").to_numpy()[owner]
        language = lang.indices.to_numpy()[owner]
        for code, name in enumerate(lang.dictionary.to_pylist()):
            own = language == code
            distinct, at = np.unique(grams[own], return_inverse=True)
            sums = np.bincount(at, count[own], len(distinct)).astype(np.int64)
            yield pa.record_batch([pa.array([name] * len(distinct), pa.string()), pa.array(distinct.astype(np.int64)), pa.array(sums)],
                                  ["lang", "gram", "n"])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number is in the sorted keys, and whether it is."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTrees:
    """Code lengths in bits of known byte strings, for all languages at once.

    ``costs[k]`` has a row per byte seen after a context of k bytes anywhere,
    ``escapes[k]`` one per context of k bytes; columns are languages.
    """

    def __init__(self, languages: list[str], grams: np.ndarray, language: np.ndarray, count: np.ndarray):
        """From the numbers that ``_grams`` gives, each with its language and count."""
        self.name, self.languages = uuid.uuid4().hex, languages
        packed, depth = grams & _BYTES, grams >> _DEPTH_BIT
        self.keys, self.costs, self.context_keys, self.escapes = [], [], [], []
        for k in range(ORDER + 1):
            deep = depth >= k
            grams, gram = np.unique(packed[deep] & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(grams), len(languages)))
            np.add.at(seen, (gram, language[deep]), count[deep])
            contexts, context = np.unique(grams >> np.uint64(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, context, seen)
            np.add.at(kinds, context, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                known = np.log2((total + kinds)[context] / seen)
            if k:
                shorter = self.costs[-1][_find(self.keys[-1], grams & np.uint64((1 << 8 * k) - 1))[0]]
            else:
                shorter = np.full_like(seen, _UNSEEN_BITS)
            self.keys.append(grams)
            self.costs.append(np.where(seen > 0, known, escape[context] + shorter))
            self.context_keys.append(contexts)
            self.escapes.append(escape)

    def code_lengths(self, words: list[str]) -> np.ndarray:
        """Bits for each word, a row, in each language, a column."""
        bits = np.zeros((len(words), len(self.languages)))
        if not words:
            return bits
        packed, depth, owner = _contexts(words)
        cost = np.zeros((len(packed), len(self.languages)))
        left = np.arange(len(packed))
        for k in range(ORDER, -1, -1):
            asked = left[depth[left] >= k]
            at, found = _find(self.keys[k], packed[asked] & np.uint64((1 << 8 * (k + 1)) - 1))
            cost[asked[found]] += self.costs[k][at[found]]
            missed = asked[~found]
            at, found = _find(self.context_keys[k], packed[missed] >> np.uint64(8) & np.uint64((1 << 8 * k) - 1))
            cost[missed[found]] += self.escapes[k][at[found]]
            left = np.concatenate((left[depth[left] < k], missed))
        cost[left] += _UNSEEN_BITS
        np.add.at(bits, owner, cost)
        return bits


def train(docs: DataFrame, sample: int = TRAINING_DOCUMENTS) -> ContextTrees | None:
    """Context trees from the texts and languages of ``docs`` (doc_id, text,
    lang), with about ``sample`` documents of each language, so a rare language
    is learned however many documents the others have. Rows without text or lang
    are left out; without any, there is no model."""
    # 53 bits, which a double holds exactly.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11)
    labelled = docs.filter("text is not null and lang is not null").select("lang", "text", draw.alias("draw"))
    share_limit = (F.least(F.lit(1.0), F.lit(sample) / F.count("*")) * 2.0 ** 53).cast("long")
    # The lowest draw is always taken, so no language is left without a document.
    limits = labelled.groupBy("lang").agg(F.greatest(F.min("draw"), share_limit).alias("limit"))
    drawn = labelled.join(F.broadcast(limits), "lang").filter("draw <= limit")
    words = (drawn.select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).filter("word <> ''")
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    # Distinct words grow with the texts, their parts of a few bytes hardly do, so
    # only those are sent to the driver.
    grams = (words.mapInArrow(_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    if not grams.num_rows:
        return None
    lang = grams["lang"].combine_chunks().dictionary_encode()
    languages = sorted(lang.dictionary.to_pylist())
    number = np.array([languages.index(name) for name in lang.dictionary.to_pylist()])
    return ContextTrees(languages, grams["gram"].to_numpy().astype(np.uint64), number[lang.indices.to_numpy()],
                        grams["n"].to_numpy().astype(np.float64))


def identify(text: Column, trees: ContextTrees | None) -> Column:
    """The language of each text, as a struct of lang and score.

    The score is the probability of the language given the text if all languages
    are equally likely beforehand. A text that is null or has no letter is
    ``und`` with score 0, and so is every text without a model. The first
    language in alphabetical order wins a tie.
    """
    if trees is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        cache = worker_cache(f"language {trees.name}", lambda: WordCache(trees.code_lengths))
        bits = []
        for part in slices(texts):
            words = Words(part)
            sums = np.concatenate((np.zeros((1, len(trees.languages))), np.cumsum(cache.lookup(words), axis=0)))
            bits.append(sums[words.offsets[1:]] - sums[words.offsets[:-1]])
        total = np.concatenate(bits) if bits else np.zeros((0, len(trees.languages)))
        best = total.argmin(axis=1) if len(total) else np.zeros(0, int)
        score = 1 / np.exp2(np.maximum(total.min(axis=1, keepdims=True) - total, -1000)).sum(axis=1) if len(total) else np.zeros(0)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        lang = pc.if_else(letters, pa.array(trees.languages).take(pa.array(best)), UNKNOWN)
        return pa.StructArray.from_arrays([lang, pc.if_else(letters, pa.array(score), 0.0)], ["lang", "score"])

    return predict(text)
