"""Toxicity scores from a support vector machine on a subsequence string kernel.

Two words are alike as far as they share subsequences of three letters; each
letter that a subsequence spans weighs it down, so gapped insults and insults
with inserted characters stay close to the plain ones. The machine is trained on
the kernel against landmark words (the Nystroem method). Since the kernel is a
product of subsequence weights, the trained machine folds into one weight per
subsequence, and scoring a word is a sum over its subsequences. A sentence, and
a text, is as toxic as its most toxic word; a logistic curve turns that into a
probability.

Labels are given per document. Words found in so many places of toxic documents,
and so few of others, that chance cannot explain it are the positive examples. Ordinary
words that the machine takes for toxic are added to the negative ones, and it is
trained again.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatstar.llm.storage import store
from flatstar.llm.words import WordCache, Words, slices, worker_cache

DECAY = 0.7
# Letters that a subsequence may span.
SPAN = 7
# At most so many labelled documents and words train the model.
TRAINING_DOCUMENTS = 20_000
TRAINING_WORDS = 3000
LANDMARKS = 400
RETRAININGS = 1
# Twice the log-likelihood ratio beyond which a word's documents are toxic not by
# chance. It rises with the number of words that could get there, see ``train``.
EVIDENCE = 18.0
# Longer words are taken in overlapping windows of this length.
_WINDOW = 24
# Letters told apart: the most frequent ones of the training words.
_LETTERS = 48
_NO_WORD = -3.0
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
# Words spelled out in single characters, as in "b a d w o r d".
_SPELLED = 4


def plain(word: str) -> str:
    """A word in lower case without punctuation around it."""
    return _EDGES.sub("", word.lower())


_STEPS = [(i, j, DECAY ** (i + j - 2)) for i in range(1, SPAN - 1) for j in range(1, SPAN - i)]


class Alphabet:
    """The letters told apart, numbered from 1; all others are 0."""

    def __init__(self, words: list[str]):
        letters, counts = np.unique(np.array(list("".join(words))).view(np.uint32), return_counts=True)
        self.letters = np.sort(letters[np.argsort(-counts, kind="stable")[:_LETTERS - 1]])

    def subsequences(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each distance between three letters: the words that have such
        subsequences, their numbers, and the kernel's weight."""
        text = np.array(list("".join(words))).view(np.uint32) if any(words) else np.zeros(0, np.uint32)
        at = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        code = np.where(self.letters[at] == text, at + 1, 0)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        for i, j, weight in _STEPS:
            n = len(code) - i - j
            if n > 0:
                number = (code[:n] * _LETTERS + code[i:n + i]) * _LETTERS + code[i + j:]
                known = (owner[:n] == owner[i + j:]) & (code[:n] > 0) & (code[i:n + i] > 0) & (code[i + j:] > 0)
                yield owner[:n][known], number[known], weight


def _scale(words: list[str]) -> np.ndarray:
    """What the kernel is divided by for words of these lengths: the length of
    their weights if no subsequence occurs twice."""
    lengths = np.array([len(w) for w in words])
    return np.sqrt(sum(np.maximum(lengths - i - j, 0) * weight ** 2 for i, j, weight in _STEPS)).clip(1)


class Kernel:
    """The subsequence kernel of words against fixed landmarks."""

    def __init__(self, alphabet: Alphabet, landmarks: list[str]):
        self.alphabet, self.landmarks = alphabet, landmarks
        found = list(alphabet.subsequences(landmarks))
        self.known = np.unique(np.concatenate([number for _, number, _ in found]))
        # The last row is for subsequences of no landmark.
        self.weights = np.zeros((len(self.known) + 1, len(landmarks)), np.float32)
        for owner, number, weight in found:
            np.add.at(self.weights, (np.searchsorted(self.known, number), owner), weight)
        self.weights /= _scale(landmarks)
        self.row = np.full(_LETTERS ** 3, len(self.known))
        self.row[self.known] = np.arange(len(self.known))

    def values(self, words: list[str]) -> np.ndarray:
        """A row per word, a column per landmark."""
        out = np.zeros((len(words), len(self.landmarks)), np.float32)
        for first in range(0, len(words), 200):
            part = words[first:first + 200]
            for owner, number, weight in self.alphabet.subsequences(part):
                heads = np.flatnonzero(np.diff(owner, prepend=-1))
                if len(heads):
                    out[first + owner[heads]] += weight * np.add.reduceat(self.weights[self.row[number]], heads, axis=0)
        return out / _scale(words)[:, None]


class ToxicityModel:
    """A trained machine: ``decisions`` gives the signed distance of words."""

    def __init__(self, alphabet: Alphabet | None, weights: np.ndarray, bias: float, slope: float, level: float):
        self.name = uuid.uuid4().hex
        self.alphabet, self.weights, self.bias, self.slope, self.level = alphabet, weights, bias, slope, level

    def decisions(self, words: list[str]) -> np.ndarray:
        """One value per word; words of fewer than three letters say nothing."""
        parts: dict[str, int] = {}
        at = []
        for i, word in enumerate(map(plain, words)):
            if len(word) >= 3:
                for start in range(0, max(1, len(word) - _WINDOW // 2), _WINDOW // 2):
                    at.append((i, parts.setdefault(word[start:start + _WINDOW], len(parts))))
        out = np.full(len(words), _NO_WORD, np.float32)
        if parts and self.alphabet:
            found = np.zeros(len(parts))
            for owner, number, weight in self.alphabet.subsequences(list(parts)):
                found += weight * np.bincount(owner, self.weights[number], len(parts))
            found = found / _scale(list(parts)) + self.bias
            owner, part = np.array(at).T
            np.maximum.at(out, owner, found[part])
        return out

    def text_decisions(self, texts: pa.Array) -> np.ndarray:
        """The largest decision among each text's words, spelled-out words included."""
        cache = worker_cache(f"toxicity {self.name}", lambda: WordCache(self.decisions))
        out = [np.zeros(0, np.float32)]
        for part in slices(texts):
            words = Words(part)
            best = np.full(len(part), _NO_WORD, np.float32)
            full = np.flatnonzero(np.diff(words.offsets))
            if len(full):
                best[full] = np.maximum.reduceat(cache.lookup(words), words.offsets[:-1][full])
                for text, word in spelled_words(words):
                    best[text] = max(best[text], self.decisions([word])[0])
            out.append(best)
        return np.concatenate(out)

    def probability(self, decisions: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * decisions.astype(np.float64) + self.level)))


def spelled_words(words: Words) -> Iterator[tuple[int, str]]:
    """Runs of single characters in a text, joined, as (text, word)."""
    following = np.append(words.starts[1:], len(words.data))
    single = np.flatnonzero(following - words.starts == 2)
    breaks = np.flatnonzero(np.diff(single) != 1) + 1
    for run in np.split(single, breaks):
        if len(run) >= _SPELLED:
            letters = np.append(run, run[-1] + 1) if run[-1] + 1 < len(words.starts) else run
            owners = np.searchsorted(words.offsets, letters, side="right") - 1
            for owner in np.unique(owners).tolist():
                yield owner, "".join(words.texts(letters[owners == owner])[:len(run)])


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word of a text with a hash of the words around it."""
    for batch in batches:
        toxics = iter(batch.column(1).to_pylist())
        for text, toxic in ((text, next(toxics)) for part in slices(batch.column(0)) for text in part.to_pylist()):
            said = ["", *map(plain, text.split()), ""]
            around = {word: crc32(f"{before} {after}".encode())
                      for before, word, after in zip(said, said[1:], said[2:]) if 3 <= len(word) <= _WINDOW}
            yield pa.record_batch([pa.array(list(around), pa.string()), pa.array(list(around.values()), pa.int64()),
                                   pa.array([toxic] * len(around), pa.int32())], ["word", "around", "toxic"])


def _machine(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-5) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both classes of
    equal weight, by Newton steps. The last weight is the bias. A low ``penalty``
    lets it learn a single word unlike all others."""
    x = np.hstack([features, np.ones((len(features), 1))])
    balance = np.where(labels > 0, 0.5 / (labels > 0).sum(), 0.5 / (labels < 0).sum())
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-12
    def loss(weights: np.ndarray) -> float:
        return float(weights @ ridge @ weights + balance @ np.maximum(0, 1 - labels * (x @ weights)) ** 2)

    weights = np.zeros(x.shape[1])
    for _ in range(100):
        inside = (labels * (x @ weights) < 1) * balance
        step = np.linalg.solve(x.T @ (x * inside[:, None]) + ridge, x.T @ (inside * labels)) - weights
        size = 1.0
        while size > 1e-6 and loss(weights + size * step) >= loss(weights):
            size /= 2
        if size <= 1e-6:
            break
        weights = weights + size * step
    return weights


def _curve(decisions: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve from decisions to labels."""
    x = np.stack([decisions, np.ones(len(decisions))], axis=1).astype(np.float64)
    up, down = toxic.sum(), (1 - toxic).sum()
    goal = np.where(toxic > 0, (up + 1) / (up + 2), 1 / (down + 2))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (p - goal) + 1e-3 * at)
        at = at - np.clip(step, -2, 2)
    return float(at[0]), float(at[1])


def _fit(alphabet: Alphabet, positive: list[str], negative: list[str]) -> ToxicityModel:
    """Train on the kernel against the first words of both kinds as landmarks."""
    half = LANDMARKS // 2
    landmarks = positive[:half] + negative[:half]
    kernel = Kernel(alphabet, landmarks)
    values, vectors = np.linalg.eigh(kernel.values(landmarks).astype(np.float64))
    kept = values > 1e-3
    root = vectors[:, kept] / np.sqrt(values[kept])
    machine = _machine(kernel.values(positive + negative) @ root,
                       np.concatenate((np.ones(len(positive)), -np.ones(len(negative)))))
    folded = np.append(kernel.weights[:-1] @ (root @ machine[:-1]), 0).astype(np.float32)
    return ToxicityModel(alphabet, folded[kernel.row], float(machine[-1]), 1.0, 0.0)


def _decision(word: Column, model: ToxicityModel) -> Column:
    @F.arrow_udf("float")
    def decide(words: pa.Array) -> pa.Array:
        return pa.array(model.decisions(words.to_pylist()), pa.float32())

    return decide(word)


def train(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Rows with a null are left out. With no word that tells toxic documents from
    others, every text gets the share of toxic documents as its score.
    """
    drawn = (labels.filter("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # The sample's size is bounded, so it is sent to where the texts are.
    labelled = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    up, down = (drawn.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first())
    base = (up + 0.5) / (up + down + 1)
    nothing = ToxicityModel(None, np.zeros(0), 0.0, 0.0, float(np.log(base / (1 - base))))
    if not up or not down:
        return nothing
    rate = F.col("up") / F.col("n")
    part = lambda n, p, q: F.when(n > 0, n * F.log(p / F.lit(q))).otherwise(0.0)
    # Copies of a document repeat its words in the same surroundings, which count once.
    words = (labelled.mapInArrow(_document_words, "word string, around long, toxic int")
             .groupBy("word", "around").agg(F.max("toxic").alias("toxic")).groupBy("word")
             .agg(F.sum("toxic").alias("up"), F.count("*").alias("n"))
             .withColumn("evidence", F.when(rate > base, 2 * (part(F.col("up"), rate, base) + part(F.col("n") - F.col("up"), 1 - rate, 1 - base)))
                         .otherwise(0.0)))
    words = store(docs.sparkSession, words, "words")
    # Of n ordinary words, about n exp(-x / 2) have evidence x by chance. Words in too
    # few places for the evidence can't be taken for toxic and don't count.
    tested = words.filter(F.col("n") * (-2 * float(np.log(base))) >= EVIDENCE).count()
    words = words.withColumn("telling", (F.col("evidence") >= max(EVIDENCE, 2 * float(np.log(max(1, tested))))) & (rate > 0.5))
    positive = [r.word for r in words.filter("telling").orderBy(F.desc("evidence"), "word").limit(TRAINING_WORDS).collect()]
    ordinary = words.filter("not telling and n > up")
    negative = [r.word for r in ordinary.orderBy(F.desc("n"), "word").limit(TRAINING_WORDS).collect()]
    if not positive or not negative:
        return nothing
    alphabet = Alphabet(positive + negative)
    model = _fit(alphabet, positive, negative)
    for _ in range(RETRAININGS):
        mistaken = ordinary.withColumn("decision", _decision(F.col("word"), model)).orderBy(F.desc("decision"), "word")
        negative = list(dict.fromkeys([r.word for r in mistaken.limit(TRAINING_WORDS // 2).collect()] + negative))
        model = _fit(alphabet, positive, negative)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(model.text_decisions(batch.column(0)), pa.float32()), batch.column(1)], ["decision", "toxic"])

    decided = labelled.mapInArrow(decide, "decision float, toxic int").toArrow()
    model.slope, model.level = _curve(decided["decision"].to_numpy(), decided["toxic"].to_numpy())
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that a text is toxic. A null or empty text
    has no toxic word and gets the lowest score."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(model.text_decisions(texts)))

    return score(text)
