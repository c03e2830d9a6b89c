"""Ranked lexical search: the best documents for each of many items.

Terms are runs of letters, digits and non-ASCII characters, A-Z folded to lower
case. A document gains an impact per term, which grows with the term's
occurrences and falls with the document's length; its score for an item is the
sum of its impacts for the item's terms, each times the term's weight.

A first pass keeps, per document, its number of terms and the occurrences of
terms that items ask for. Their statistics cover all documents. A second pass
searches these rows part by part. Every term's posting list is clustered by the
likeness of its documents into blocks, and a block's summary holds the largest
impact of each term in it. An item takes its terms from the strongest down. It
skips a block when the summary shows that no document in it can reach the item's
best documents so far, and stops when the remaining terms together can't. Both
bounds are exact integers, so the result is that of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.llm.storage import store
from flatstar.llm.words import NOT_ALPHANUMERIC, Words, slices

TOP = 50
# Documents in a block, on average.
BLOCK = 16
# Documents of a posting list that are clustered together.
SEGMENT = 512
# Items are searched in groups with about so many terms, so that a group fits a task.
GROUP_TERMS = 50_000


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The terms of each text as hashes, in order."""
    for part in slices(texts):
        found = Words(part, fold_case=True, separators=NOT_ALPHANUMERIC)
        yield from np.split(found.hashes, found.offsets[1:-1])


def _occurrences(vocabulary: np.ndarray):
    """Count the terms of texts: all of them, and each that is in the sorted
    ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for own in _terms(batch["text"]):
                at = np.searchsorted(vocabulary, own)
                at = at[vocabulary.take(at, mode="clip") == own] if len(vocabulary) else at[:0]
                distinct, times = np.unique(at, return_counts=True)
                sizes.append(len(own))
                ends.append(ends[-1] + len(distinct))
                terms.append(distinct)
                counts.append(times)
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x or [[]]).astype(np.int32)))
                     for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "n_terms", "terms", "counts"])
    return count


class _Postings:
    """The documents of a batch as rows of (term, impact), and by term."""

    def __init__(self, batch: pa.RecordBatch, documents: int, all_terms: int):
        self.ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        self.ends = np.append(0, np.cumsum(batch["terms"].value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
        self.terms = batch["terms"].flatten().to_numpy()
        counts = batch["counts"].flatten().to_numpy().astype(np.int64)
        size = 50 + 50 * batch["n_terms"].to_numpy() * documents // max(1, all_terms)
        self.rows = np.repeat(np.arange(len(self.ids)), np.diff(self.ends))
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 20 * size[self.rows])
        self.by_term = np.argsort(self.terms, kind="stable")
        self.lists = self.terms[self.by_term]
        heads = np.flatnonzero(np.diff(self.lists, prepend=-1))
        self.largest = dict(zip(self.lists[heads].tolist(),
                                np.maximum.reduceat(self.impacts[self.by_term], heads).tolist() if len(heads) else []))

    def documents(self, term: int) -> np.ndarray:
        a, b = np.searchsorted(self.lists, (term, term + 1))
        return self.rows[self.by_term[a:b]]

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where these documents' entries lie, and which document each belongs to."""
        lengths = self.ends[rows + 1] - self.ends[rows]
        first = np.append(0, np.cumsum(lengths)[:-1])
        owner = np.repeat(np.arange(len(rows)), lengths)
        return np.arange(lengths.sum()) + (self.ends[rows] - first)[owner], owner

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        at, owner = self._entries(rows)
        # Sums of whole numbers far below 2^53 are exact in doubles.
        return np.bincount(owner, self.impacts[at] * weights[self.terms[at]], len(rows)).astype(np.int64)

    def impacts_of(self, rows: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """The documents' impacts of the terms that have a ``place`` below ``width``."""
        at, owner = self._entries(rows)
        columns = np.minimum(place[self.terms[at]], width)
        table = np.zeros((len(rows), width + 1), np.float32)
        table[owner, columns] = self.impacts[at]
        return table[:, :width]


def _blocks(postings: _Postings, term: int, together: np.ndarray, place: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The posting list of ``term`` as (documents of each block, summaries): the
    documents nearest to the same representative form a block. Summaries cover the
    terms ``together`` that items ask for along with this one."""
    rows, blocks, summaries = postings.documents(term), [], []
    place[together] = np.arange(len(together))
    for start in range(0, len(rows), SEGMENT):
        part = rows[start:start + SEGMENT]
        table = postings.impacts_of(part, place, len(together))
        lengths = np.sqrt((table * table).sum(axis=1, keepdims=True))
        unit = table / np.maximum(lengths, 1)
        nearest = (unit @ unit[::BLOCK].T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        heads = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        blocks += np.split(part[order], heads[1:])
        summaries.append(np.maximum.reduceat(table[order], heads, axis=0))
    place[together] = len(place)
    return blocks, np.concatenate(summaries) if summaries else np.zeros((0, len(together)), np.float32)


class _Best:
    """The best documents of an item so far, equal scores by ascending id."""

    def __init__(self, top: int):
        self.top, self.scores, self.ids = top, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int:
        """The lowest score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least()
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[order], ids[order]


def _search_item(postings: _Postings, terms: np.ndarray, weights: np.ndarray, best: _Best, blocks_of) -> None:
    """Bring ``best`` up to date with the documents of a batch. ``weights`` has a
    number for every term of the vocabulary, zero for terms that aren't the item's."""
    strength = np.array([weights[t] * postings.largest.get(t, 0) for t in terms.tolist()])
    order = np.argsort(-strength, kind="stable")
    ahead = np.cumsum(strength[order][::-1])[::-1]
    seen = np.zeros(len(postings.ids), bool)
    for term, reach in zip(terms[order].tolist(), ahead.tolist()):
        if reach < best.least():
            break
        blocks, summaries, together = blocks_of(term)
        bounds = summaries.astype(np.float64) @ weights[together]
        likely = np.argsort(-bounds, kind="stable")
        for at in range(0, len(likely), 8):
            chosen = [blocks[i] for i in likely[at:at + 8].tolist() if bounds[i] >= best.least()]
            if not chosen:
                break
            rows = np.concatenate(chosen)
            rows = rows[~seen[rows]]
            seen[rows] = True
            if len(rows):
                best.add(postings.scores(rows, weights), postings.ids[rows])


def _searcher(items: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int, top: int):
    """Search counted documents for ``items``, each an array of terms; gives the
    best of a partition as (item, doc_id, score)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in items]
        asking: dict[int, list[np.ndarray]] = {}
        for terms in items:
            for term in terms.tolist():
                asking.setdefault(term, []).append(terms)
        place, own = np.full(len(weights), len(weights)), np.zeros(len(weights))
        for batch in batches:
            postings, known = _Postings(batch, documents, all_terms), {}

            def blocks_of(term: int):
                if term not in known:
                    together = np.unique(np.concatenate(asking[term]))
                    known[term] = (*_blocks(postings, term, together, place), together)
                return known[term]

            for terms, found in zip(items, best):
                own[terms] = weights[terms]
                _search_item(postings, terms, own, found, blocks_of)
                own[terms] = 0
        sizes = [len(found.ids) for found in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(items)), sizes).astype(np.int32)),
             *(pa.array(np.concatenate([getattr(found, name) for found in best] or [np.empty(0, np.int64)])) for name in ("ids", "scores"))],
            ["item", "doc_id", "score"])
    return search


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [np.unique(own).view(np.int64) for own in _terms(batch["text"])]
        rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(rows)), pa.array(np.concatenate(terms or [np.empty(0, np.int64)]))],
                                         ["item_id", "term"])


def best_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item, as
    (item_id, rank, doc_id, score); equal scores rank by ascending doc_id.

    ``docs`` needs long doc_id and text, ``items`` item_id and text. A null text has
    no terms. Rows with the same item_id are one item with the terms of all; an
    item without an id is left out. Documents without an id count in the
    statistics but aren't returned; one that comes twice is ranked twice.
    """
    asked = store(spark, items.filter("item_id is not null").select("item_id", "text")
                  .mapInArrow(_item_terms, items.select("item_id").schema.add("term", "long")).distinct(), "item-terms")
    groups = max(1, -(-asked.count() // GROUP_TERMS))
    found = None
    for group in range(groups):
        # The group's size follows from the number of groups, so it can go to the driver and to every task.
        own = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toPandas()
        vocabulary = np.unique(own["term"].to_numpy(np.int64).view(np.uint64))
        counted = store(spark, docs.select("doc_id", "text").mapInArrow(
            _occurrences(vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<int>"), "term-counts")
        documents, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * documents + 2)))
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[row.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["count"] + 1)))
        place = np.searchsorted(vocabulary, own["term"].to_numpy(np.int64).view(np.uint64))
        members = own.assign(place=place).groupby("item_id")["place"].apply(np.array)
        names = spark.createDataFrame([(i, item) for i, item in enumerate(members.index.tolist())],
                                      items.select(F.lit(0).alias("item"), "item_id").schema)
        part = (counted.filter("doc_id is not null and size(terms) > 0")
                .mapInArrow(_searcher(members.tolist(), weights, documents, all_terms, top), "item int, doc_id long, score long")
                .join(F.broadcast(names), "item"))
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
