"""Packing of tokenised documents into training sequences of balanced cost.

The cost of a piece of a document is estimated as a linear part, for the layers
that see each token alone, and a quadratic part, for attention within the piece.
Pieces go, longest first, to the sequence of the lowest cost so far that has
room for them. Pieces that find no room are cut to fill what is left, so
sequences are full; the rest of a block of documents goes to sequences whose
lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from flatstar.llm.words import WordCache, Words, slices, worker_cache

SEQUENCE_TOKENS = 4096
# Documents are packed in blocks of about so many tokens.
BLOCK_TOKENS = 512 * SEQUENCE_TOKENS
# Cost of a token by itself, and of a pair of tokens of one piece.
LINEAR_COST, QUADRATIC_COST = 1.0, 1 / 2048

# A block's sequences are numbered from its first document's place times this; no text
# that Spark can hold fills so many.
_PLACE_SEQUENCES = 1 << 19

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                "`offset` long, ids binary")


class TokenCache(WordCache):
    """Token ids by word, for tokenizers that split texts at white space at least."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # Encoding a word again costs more than keeping it.
        super().__init__(self._encode, limit=1_000_000)

    def reset(self) -> None:
        super().reset()
        self.pool, self.filled = np.empty(1 << 20, np.uint32), 0

    def _encode(self, words: list[str]) -> np.ndarray:
        counts = np.zeros(len(words), np.int64)
        if words:
            coded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, np.uint32)
            counts += np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words))
            while self.filled + len(ids) > len(self.pool):
                self.pool = np.concatenate((self.pool, np.empty_like(self.pool)))
            self.pool[self.filled:self.filled + len(ids)] = ids
        starts = self.filled + np.cumsum(counts) - counts
        self.filled += int(counts.sum())
        return np.stack([starts, counts], axis=1)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text, followed by ``end_id``."""
        for part in slices(texts):
            words = Words(part)
            starts, counts = self.lookup(words).T
            ends = np.cumsum(counts)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)
            ids = self.pool[places]
            bounds = np.concatenate(([0], ends))[words.offsets].tolist()
            for a, b in zip(bounds, bounds[1:]):
                yield np.append(ids[a:b], np.uint32(end_id))


def balanced_pieces(lengths: list[int], room: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of these lengths: pieces as (document, start, length,
    sequence, offset). Every sequence is full or a power of two long."""
    whole, rest = divmod(sum(lengths), room)
    sizes = [room] * whole + [1 << bit for bit in range(room.bit_length() - 1, -1, -1) if rest >> bit & 1]
    free, cost = np.array(sizes, np.int64), np.zeros(len(sizes))
    pieces = []

    def put(doc: int, start: int, length: int, to: int) -> None:
        pieces.append((doc, start, length, to, sizes[to] - int(free[to])))
        free[to] -= length
        cost[to] += LINEAR_COST * length + QUADRATIC_COST * length * length

    waiting = []
    next_whole = 0
    for doc, length in enumerate(lengths):
        start = 0
        while length - start >= room:
            put(doc, start, room, next_whole)
            start, next_whole = start + room, next_whole + 1
        if length > start:
            waiting.append((length - start, doc, start))
    cut = []
    for length, doc, start in sorted(waiting, key=lambda x: (-x[0], x[1])):
        fits = np.flatnonzero(free >= length)
        if len(fits):
            put(doc, start, length, int(fits[np.argmin(cost[fits])]))
        else:
            cut.append((length, doc, start))
    for length, doc, start in cut:
        while length:
            to = int(np.argmax(free))
            part = min(length, int(free[to]))
            put(doc, start, part, to)
            start, length = start + part, length - part
    return pieces


def _pack(path: str, end_id: int, room: int):
    def block(docs: list, ids: list[np.ndarray], first_sequence: int) -> tuple[pa.RecordBatch, int]:
        pieces = sorted(balanced_pieces([len(x) for x in ids], room), key=lambda p: (p[3], p[4]))
        doc, start, length, sequence, offset = np.array(pieces, np.int64).reshape(-1, 5).T
        data = [ids[d][s:s + n].astype("<u4", copy=False).tobytes() for d, s, n, _, _ in pieces]
        columns = [pa.array([docs[d] for d in doc.tolist()], pa.int64()), start, length,
                   np.array([len(x) for x in ids], np.int64)[doc], sequence + first_sequence, offset,
                   pa.array(data, pa.binary())]
        return (pa.record_batch([pa.array(c) for c in columns],
                                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]),
                first_sequence + int(sequence.max()) + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(f"tokens {path}", lambda: TokenCache(path))
        # Numbers of one task's sequences; a task that runs again gives the same.
        sequence = TaskContext.get().partitionId() << 32
        docs, ids, held, last = [], [], 0, None
        for batch in batches:
            places = batch.column(2).to_pylist() if batch.num_columns > 2 else [None] * batch.num_rows
            for doc, own, place in zip(batch.column(0).to_pylist(), cache.encode(batch.column(1), end_id), places):
                # Documents that don't follow each other aren't packed together.
                if docs and (held >= BLOCK_TOKENS or place is not None and place != last + 1):
                    packed, sequence = block(docs, ids, sequence)
                    yield packed
                    docs, ids, held = [], [], 0
                if not docs and place is not None:
                    sequence = place * _PLACE_SEQUENCES
                docs.append(doc)
                ids.append(own)
                held, last = held + len(own), place
        if docs:
            yield block(docs, ids, sequence)[0]
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS,
                   place: Column | None = None) -> DataFrame:
    """Tokenise and pack documents where they lie; no exchange is needed.

    ``docs`` needs doc_id and text. ``tokenizer`` is the path, on every machine,
    of a tokenizers file whose tokens never span white space; ``end_id`` ends
    each document. ``sequence_tokens`` is a power of two. Returns one row per
    piece: doc_id, start (tokens of its document before it), length, doc_tokens,
    sequence_id, offset (in the sequence) and ids (little-endian unsigned 32-bit
    numbers). A null or empty text has the end token alone. Rows that repeat a
    doc_id are packed separately. An empty table gives an empty result.

    ``place`` numbers documents, below 2^44, in an order that sequences are to follow,
    such as :func:`flatstar.llm.storage.stored_place`. Blocks are then numbered by the place of their
    first document; inside a block, sequences are in no order.
    """
    columns = ["doc_id", "text"] if place is None else ["doc_id", "text", place.alias("_place")]
    return docs.select(*columns).mapInArrow(_pack(tokenizer, end_id, sequence_tokens), PIECE_SCHEMA)
