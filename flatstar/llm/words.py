"""Words of an Arrow string column as 64-bit hashes, computed on whole buffers.

A word is a run of characters other than the six ASCII white-space characters,
or other than all ASCII characters but letters and digits.
Operators that need words of every document share this module, so that no text
is split into Python strings; only distinct words ever become strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
# ASCII other than letters and digits.
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())
# Work arrays hold eight bytes per character, so texts are taken in slices.
SLICE_BYTES = 2 << 20

_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool, separators: bytes) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


_VALUES = {(fold, separators): _byte_values(fold, separators)
           for fold in (False, True) for separators in (WHITE_SPACE, NOT_ALPHANUMERIC)}
_IS_SEPARATOR = {separators: np.isin(np.arange(256), list(separators)) for separators in (WHITE_SPACE, NOT_ALPHANUMERIC)}


def _factors(n: int) -> np.ndarray:
    """A random odd factor for each of the first ``n`` places in a word."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


_FACTORS = _factors(1 << 12)


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a string column into runs of whole texts of about SLICE_BYTES; a
    longer text forms a slice of its own. Null texts become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


class Words:
    """The words of a slice of texts.

    ``hashes`` has one entry per word in order; ``offsets[i]`` to
    ``offsets[i + 1]`` are the words of text i. A word's hash adds up its bytes,
    each times a random factor of its place.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False, separators: bytes = WHITE_SPACE):
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offset_buffer, data_buffer = texts.buffers()
        if len(texts):
            offsets = np.frombuffer(offset_buffer, width)[texts.offset:texts.offset + len(texts) + 1]
        else:
            offsets = np.zeros(1, width)
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        bounds = (offsets - offsets[0]).astype(np.int64)
        inside = ~_IS_SEPARATOR[separators][self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < len(inside)]
        first[heads] |= inside[heads]
        self.starts = np.flatnonzero(first)
        self.offsets = np.searchsorted(self.starts, bounds)
        if len(self.starts):
            spans = np.diff(self.starts, append=len(self.data))
            longest = int(spans.max())
            factors = _FACTORS if longest <= len(_FACTORS) else _factors(longest)
            place = np.arange(self.starts[0], len(self.data), dtype=np.int32)
            place -= np.repeat(self.starts.astype(np.int32), spans)
            values = _VALUES[fold_case, separators].take(self.data[self.starts[0]:])
            values *= factors.take(place)
            self.hashes = mix(np.add.reduceat(values, self.starts - self.starts[0]))
        else:
            self.hashes = np.empty(0, np.uint64)
        self._bounds, self._separators = bounds, separators

    def texts(self, words: np.ndarray) -> list[str]:
        """The words at these positions as strings."""
        starts = self.starts[words]
        following = np.append(self.starts, len(self.data))[words + 1]
        ends = np.minimum(following, self._bounds[np.searchsorted(self._bounds, starts, side="right")])
        data = self.data.tobytes()
        return [data[a:b].rstrip(self._separators).decode() for a, b in zip(starts.tolist(), ends.tolist())]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words,
    A-Z folded to lower case. A text with fewer words has its whole sequence as
    one run; a text without words, or null, has none."""
    step = np.uint64(0x2545F4914F6CDD1D)
    for part in slices(texts):
        words = Words(part, fold_case=True)
        h = words.hashes
        runs = np.zeros(max(0, len(h) - size + 1), np.uint64)
        for i in range(size):
            runs = runs * step + h[i:i + len(runs)]
        runs = mix(runs)
        for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if b - a >= size:
                own = np.sort(runs[a:b - size + 1])
                keep = np.empty(len(own), bool)
                keep[0] = True
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for i in range(a, b):
                    whole = whole * step + h[i:i + 1]
                yield mix(whole)
            else:
                yield np.empty(0, np.uint64)


class WordCache:
    """What a worker process has worked out per distinct word, kept across
    batches and tasks. ``compute`` gets a list of new words and returns an array
    with one row each. Past ``limit`` words the cache starts afresh, which costs
    time but changes no result."""

    def __init__(self, compute, limit: int = 500_000):
        self.compute, self.limit = compute, limit
        self.reset()

    def reset(self) -> None:
        self.rows, self.values = {}, None

    def lookup(self, words: Words) -> np.ndarray:
        """The computed row of every word of ``words``, in order."""
        if not len(words.hashes):
            empty = self.compute([])
            return empty[:0]
        codes, distinct = pd.factorize(words.hashes)
        if len(self.rows) + len(distinct) > self.limit:
            self.reset()
        get = self.rows.get
        rows = np.array([get(h, -1) for h in distinct.tolist()], np.int64)
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            new = self.compute(words.texts(first[missing]))
            start = 0 if self.values is None else self.used
            self._append(new, start)
            rows[missing] = np.arange(start, start + len(missing))
            self.rows.update(zip(distinct[missing].tolist(), range(start, start + len(missing))))
        return self.values[rows[codes]]

    def _append(self, new: np.ndarray, start: int) -> None:
        need = start + len(new)
        if self.values is None or need > len(self.values):
            grown = np.zeros((max(need, 2 * start, 1 << 16), *new.shape[1:]), new.dtype)
            if start:
                grown[:start] = self.values[:start]
            self.values = grown
        self.values[start:need] = new
        self.used = need


_caches: dict[str, WordCache] = {}


def worker_cache(key: str, make) -> WordCache:
    """This process's cache for the model named ``key``, made by ``make`` at
    first; another model's is dropped."""
    if key not in _caches:
        _caches.clear()
        _caches[key] = make()
    return _caches[key]
