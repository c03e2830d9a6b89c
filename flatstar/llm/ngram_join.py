"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Two sets of at least t similarity differ in a bounded number of n-grams, d. A
document's n-grams, in the order of their hashes, are cut into more than d
combinations; two such sets then agree on at least one whole combination, so
documents are indexed by combinations. A frequent n-gram, such as one of a
passage in many documents, thus counts only together with its neighbours; a
combination of one n-gram, as short documents have, is a key by itself.

The number of combinations depends on the sets' sizes, so documents are indexed
by bands of similar size. Documents that share keys in a band form a family.
Within a family, sets are compared exactly, block against block, and only links
that join components leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.graph import connected_components
from flatstar.llm.storage import store
from flatstar.llm.words import mix, shingle_sets

# Sets of a family compared in one task: two blocks at most.
BLOCK_SETS = 512
# N-grams taken at once when overlaps are counted.
_COLUMNS = 4096
_PLACE = np.uint64(0xD6E8FEB86659FD93)


def set_id(tokens: np.ndarray) -> int:
    """One signed 64-bit number for a set of hashes."""
    return int(mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0])


class SizeBands:
    """Size bands in which linked sets lie in the same or in adjoining bands."""

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [0]

    def band(self, size: int) -> int:
        while self.tops[-1] < size:
            self.tops.append((self.tops[-1] + 1) * 100 // self.percent)
        return int(np.searchsorted(self.tops, size))

    def combinations(self, band: int) -> tuple[int, int]:
        """How many combinations a band's sets are cut into, and how many of them
        may be empty. Linked sets agree on more combinations than may be empty,
        so they share one that isn't."""
        top = self.tops[band]
        differ = (100 - self.percent) * (top + top * 100 // self.percent) // (100 + self.percent)
        if not differ:
            return 1, 0
        empty = 2 + int(3 * differ * np.exp(-(self.tops[band - 1] + 1) / differ))
        return differ + 1 + empty, empty


    def of(self, size: int) -> list[int]:
        """Bands that a set of this size is indexed in: its own, where it may be
        the smaller of two, and the one below."""
        own = self.band(size)
        return [band for band in (own, own - 1) if band >= 1]


def combination_keys(tokens: np.ndarray, band: int, bands: SizeBands) -> np.ndarray:
    """The index keys of a set in a band: one per combination. Empty ones, which
    unrelated sets share, are left out unless the set has more than may be empty."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)))
    n, may_be_empty = bands.combinations(band)
    cuts = np.arange(1, n, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // n)
    ends = np.concatenate(([0], np.searchsorted(tokens, cuts), [len(tokens)]))
    places = (np.arange(n, dtype=np.uint64) + np.uint64(band << 40)) * _PLACE
    keys = mix(sums[ends[1:]] - sums[ends[:-1]] + places).view(np.int64)
    filled = ends[1:] > ends[:-1]
    return keys[filled] if n - filled.sum() <= may_be_empty else keys


def member_id(own: int, band: int) -> int:
    """The number that stands for a set in the families of a band."""
    return int(mix(np.array([own]).view(np.uint64) + np.array([band], np.uint64) * _PLACE).view(np.int64)[0])


def _sets(size: int, percent: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = SizeBands(percent)
        for batch in batches:
            found = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch.column("text"), size)]
            members = [[member_id(own, band) for band in bands.of(n)] if n else [] for n, own in found]
            yield pa.record_batch([batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                                   pa.array([own for _, own in found], pa.int64()), pa.array(members, pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "set_id", "members"])
    return sets


def _index(size: int, percent: int, seen_limit: int = 1_000_000):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = SizeBands(percent), set()
        for batch in batches:
            keys, ids, held = [], [], 0
            for tokens in shingle_sets(batch.column(0), size):
                if not len(tokens) or (own := set_id(tokens)) in seen:
                    continue  # a copy has the same keys
                if len(seen) >= seen_limit:
                    seen.clear()
                seen.add(own)
                for band in bands.of(len(tokens)):
                    keys.append(combination_keys(tokens, band, bands))
                    ids.append(np.full(len(keys[-1]), member_id(own, band)))
                    held += len(keys[-1])
                if held >= 1 << 18:
                    yield pa.record_batch([np.concatenate(keys), np.concatenate(ids)], ["key", "member"])
                    keys, ids, held = [], [], 0
            if keys:
                yield pa.record_batch([np.concatenate(keys), np.concatenate(ids)], ["key", "member"])
    return index


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, link every set with the first of its key."""
    last_key, last_head = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, node = (batch.column(i).to_numpy() for i in (0, 1))
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        heads = node[starts]
        if key[0] == last_key:
            heads[0] = last_head
        head = np.repeat(heads, np.diff(np.append(starts, len(key))))
        last_key, last_head = key[-1], head[-1]
        pairs = np.unique(np.stack([node, head], axis=1)[node != head], axis=0)
        yield pa.record_batch([np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1])], ["a", "b"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of these sets share."""
    counts = np.zeros((len(sets), len(sets)), np.float64)
    lengths = [len(s) for s in sets]
    values, columns, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only elements of two sets or more matter.
    numbers = np.cumsum(seen > 1) - 1
    rows = np.repeat(np.arange(len(sets)), lengths)
    shared = seen[columns] > 1
    rows, columns = rows[shared], numbers[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, _COLUMNS):
        a, b = np.searchsorted(columns, (first, first + _COLUMNS))
        part = np.zeros((len(sets), _COLUMNS), np.float32)
        part[rows[a:b], columns[a:b] - first] = 1
        counts += part @ part.T
    return counts


def _spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links enough to join what the matrix joins."""
    found, left = [], np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            at = queue.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            found += [(at, int(x)) for x in new]
            queue += new.tolist()
    return found


def _verify(size: int, percent: int):
    def verify(family: pa.Table) -> pa.Table:
        sets = {set_id(s): s for s in shingle_sets(family.column("text"), size) if len(s)}
        ids, tokens = list(sets), list(sets.values())
        links: list[tuple[int, int]] = []
        if len(ids) > 1:
            common = overlaps(tokens)
            lengths = np.array([len(s) for s in tokens])
            links = _spanning_links(100 * common >= percent * (lengths[:, None] + lengths[None, :] - common))
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "b": pa.array([ids[b] for _, b in links], pa.int64())})
    return verify


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Join documents whose n-gram sets have ``percent`` similarity or more.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles (size of its set) and component_id, the
    smallest doc_id that it reaches by links, itself included. Texts are taken
    whole, with A-Z folded. A text with fewer words than an n-gram is one n-gram;
    a null text or one without words has an empty set and no links. An empty
    table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    sets = store(spark, texts.mapInArrow(_sets(words, percent), "doc_id long, n_shingles long, set_id long, members array<long>"), "sets")
    index = texts.select("text").mapInArrow(_index(words, percent), "key long, member long")
    stars = (index.repartition("key").sortWithinPartitions("key", "member")
             .mapInArrow(_stars, "a long, b long").distinct())
    families = store(spark, connected_components(spark, stars), "families")

    # One document of each set stands for its copies; large families are cut into blocks.
    members = (sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("members").alias("members"))
               .select("set_id", "doc_id", F.explode("members").alias("node")).join(families, "node"))
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK_SETS)).cast("int").alias("n"))
    block = F.pmod(F.xxhash64("set_id"), F.col("n")).cast("int")
    dealt = (members.join(blocks, "component").withColumn("block", block)
             .select("doc_id", "component", "block", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
             .select("doc_id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = (dealt.join(texts, "doc_id").groupBy("component", "low", "high")
             .applyInArrow(_verify(words, percent), "a long, b long"))
    joined = connected_components(spark, links)

    groups = sets.drop("members").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
    group = F.coalesce("component", "set_id")
    smallest = (groups.filter("set_id is not null").groupBy(group.alias("group"))
                .agg(F.min("doc_id").alias("component_id")))
    return (groups.withColumn("group", group).join(smallest, "group", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
