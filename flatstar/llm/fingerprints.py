"""Document fingerprints by consistent weighted sampling.

A text is a bag of weighted terms: for every word, the word with the four
before it (fewer at the start of the text), weighted by how often it occurs.
For each of SAMPLES hash functions, every term draws two gamma variates and a
uniform one that depend on the term alone, and the term with the smallest
resulting value is the sample. Two texts agree on a sample with a probability
equal to the generalised Jaccard similarity of their bags, sum of minima over
sum of maxima, so the share of equal samples estimates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flatstar.llm.words import Words, mix, slices

SAMPLES = 64
TERM_WORDS = 5
# Hexadecimal digits kept of each sample: unequal samples agree by chance once in 65,536 times.
SAMPLE_DIGITS = 4

_CHUNK = 1024


def _banks() -> list[tuple[int, np.ndarray]]:
    """Variates by some bits of a term's hash and by sample, as (bits, table):
    two of exponential ones, whose sum is a gamma variate of shape 2, one of
    logarithms of such gamma variates, and one of uniform ones."""
    rng = np.random.Generator(np.random.PCG64(20240229))
    return [(10, rng.standard_exponential((1 << 10, SAMPLES), np.float32)),
            (10, rng.standard_exponential((1 << 10, SAMPLES), np.float32)),
            (16, np.log(rng.standard_gamma(2, (1 << 16, SAMPLES), np.float32))),
            (12, rng.random((1 << 12, SAMPLES), np.float32))]


_BANKS = _banks()


def _sample_values(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The logarithm of each term's value under each hash function."""
    draws, used = [], 0
    for bits, bank in _BANKS:
        rows = (terms >> np.uint64(used)) & np.uint64((1 << bits) - 1)
        draws.append(bank.take(rows.astype(np.intp), axis=0))
        used += bits
    rate, more, level, shift = draws
    rate += more
    # The step of the term's weight on its own grid; a weight of one is step zero.
    heavy = np.flatnonzero(weights > 1)
    if len(heavy):
        logs = np.log(weights[heavy]).astype(np.float32)[:, None]
        shift[heavy] += np.floor(logs / rate[heavy] + 1 - shift[heavy])
    shift *= rate
    level -= shift
    return level


def _lowest(rows: np.ndarray) -> np.ndarray:
    """The minimum of each column, by folding the rows in half again and again."""
    while len(rows) > 1:
        half = len(rows) // 2
        np.minimum(rows[:half], rows[-half:], out=rows[:half])
        rows = rows[:len(rows) - half]
    return rows[0]


def weighted_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct terms and how often each occurs."""
    step = 0x2545F4914F6CDD1D
    for part in slices(texts):
        words = Words(part)
        h, offsets = words.hashes, words.offsets
        place = np.arange(len(h)) - np.repeat(offsets[:-1], np.diff(offsets))
        terms = h.copy()
        for back in range(1, TERM_WORDS):
            # Words before the start of the text count as nothing.
            factor = np.uint64(pow(step, back, 1 << 64))
            terms[back:] += np.where(place[back:] >= back, h[:-back] * factor, np.uint64(0))
        terms = mix(terms)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            own = np.sort(terms[a:b])
            first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1]))) if b > a else np.empty(0, int)
            yield own[first], np.diff(np.append(first, b - a))


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of SAMPLES 16-bit samples per text. A text without words, or
    null, has all samples zero; no other text is likely to share one."""
    best = np.full((len(texts), SAMPLES), np.inf, np.float32)
    row, held, bags = 0, 0, []

    def settle(first_row: int) -> None:
        terms = np.concatenate([t for t, _ in bags])
        weights = np.concatenate([w for _, w in bags])
        owner = np.repeat(np.arange(first_row, first_row + len(bags)), [len(t) for t, _ in bags])
        for at in range(0, len(terms), _CHUNK):
            own = owner[at:at + _CHUNK]
            values = _sample_values(terms[at:at + _CHUNK], weights[at:at + _CHUNK])
            heads = np.flatnonzero(np.diff(own, prepend=-1)).tolist()
            for a, b in zip(heads, heads[1:] + [len(own)]):
                np.minimum(best[own[a]], _lowest(values[a:b]), out=best[own[a]])

    for bag in weighted_terms(texts):
        bags.append(bag)
        held += len(bag[0])
        if held >= 64 * _CHUNK:
            settle(row)
            row, held, bags = row + len(bags), 0, []
    if bags:
        settle(row)
    # Equal terms on equal steps give bitwise equal values, so the value stands for the sample.
    bits = (best.view(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    bits[np.isinf(best)] = 0
    return bits.astype(">u2")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column: SAMPLES samples of SAMPLE_DIGITS
    hexadecimal digits. Equal texts have equal fingerprints; null counts as empty."""

    @F.arrow_udf("string")
    def signature(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes().hex() for row in signatures(texts)], pa.string())

    return signature(text)


def likeness(left: Column, right: Column) -> Column:
    """The share of equal samples of two fingerprints, from 0 to 1."""
    def sample(fingerprint: Column, i: Column) -> Column:
        return F.substring(fingerprint.cast("binary"), i * SAMPLE_DIGITS + 1, F.lit(SAMPLE_DIGITS))

    equal = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: sample(left, i) == sample(right, i))
    return F.size(equal) / SAMPLES
