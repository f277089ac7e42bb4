"""Groups of documents that share most of their word shingles.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Documents with equal sets are taken as one.  MinHash signatures
bring together documents that may link, so that the search itself runs in
blocks of bounded size.

The search is a T-occurrence search: a document has an inverted list for each
of its shingles, and a partner must stand in at least T of them.  As DivideSkip
does, it merges the short lists, which leaves few candidates, and looks for
these in the long lists by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.llm import tables, words
from roadlens.llm.components import connected_components

#: Documents in a block, on average: what one task compares at a time.
BLOCK_ROWS = 2_048

#: DivideSkip's weight of list length in the number of lists taken as long.  A search in
#: 1,300 near copies took 6.0 s at 0.0085, 2.6 s at 0.3 and 1.7 s at 2.
LONG_LISTS = 0.5

#: Places in long lists that are looked up at a time.
PROBES = 1 << 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``width`` words, A-Z in lower case.

    Fewer words make one shingle together; a text without words has none.
    """
    data = words.LOWER[data]
    found = words.split(data, offsets, words.NOT_SPACE[data])
    grown, hashes = np.zeros(len(found.hash), np.uint64), []
    for w in range(1, width + 1):
        grown = words.mix(grown[:len(found.hash) - w + 1] * np.uint64(3) + found.hash[w - 1:])
        hashes.append(grown)
    for first, last in zip(found.before[:-1].tolist(), found.before[1:].tolist()):
        n = last - first
        yield np.unique(grown[first:last - width + 1]) if n >= width else hashes[n - 1][first:first + 1] if n else grown[:0]


def signatures(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A MinHash signature for each band: the least values of ``rows`` hash functions together."""
    random = np.random.default_rng(11)
    turn, factor = random.integers(0, 1 << 32, (2, bands * rows), np.uint32)
    factor |= np.uint32(1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(short), 1024):
        np.minimum(least, ((short[first:first + 1024, None] ^ turn) * factor).min(0), out=least)
    powers = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, rows + 1, dtype=np.uint64)
    together = (words.mix(least.astype(np.uint64) + np.uint64(1)).reshape(bands, rows) * powers).sum(1, dtype=np.uint64)
    return words.mix(together + np.arange(bands, dtype=np.uint64)).view(np.int64)


class InvertedLists:
    """For each shingle of some sets, the sets that hold it."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members = members
        self.sizes = np.array([len(sets[i]) for i in members], np.int64)
        held = np.concatenate([sets[i] for i in members]) if len(members) else np.zeros(0, np.uint64)
        order = np.argsort(held, kind="stable")
        self.lists = np.repeat(np.arange(len(members)), self.sizes)[order]
        self.shingles, self.first = np.unique(held[order], return_index=True)
        self.first = np.append(self.first, len(held))
        self.entries = np.repeat(np.arange(len(self.shingles)), np.diff(self.first)) * len(members) + self.lists

    def search(self, shingles: np.ndarray, percent: int) -> np.ndarray:
        """Members whose similarity to a set is ``percent`` or more."""
        if not len(self.shingles) or not len(shingles):
            return self.members[:0]
        needed = -(-len(shingles) * percent // 100)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        at = at[self.shingles[at] == shingles]
        if len(at) < needed:
            return self.members[:0]
        length = self.first[at + 1] - self.first[at]
        at = at[np.argsort(length, kind="stable")]
        n_long = min(needed - 1, int(needed / (LONG_LISTS * np.log2(length.max() + 1) + 1)))
        short, long = at[:len(at) - n_long], at[len(at) - n_long:]
        first, length = self.first[short], self.first[short + 1] - self.first[short]
        ends = np.cumsum(length)
        merged = self.lists[np.repeat(first - ends + length, length) + np.arange(ends[-1])]
        count = np.bincount(merged, minlength=len(self.members))
        near = np.flatnonzero(count >= needed - n_long)
        count, long = count[near], np.sort(long)
        while len(long) and len(near):
            probed, long = np.split(long, [max(1, PROBES // len(near))])
            wanted = (probed[:, None] * len(self.members) + near).ravel()
            place = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            count = count + (self.entries[place] == wanted).reshape(len(probed), -1).sum(0)
            hopeful = count + len(long) >= needed
            near, count = near[hopeful], count[hopeful]
        return self.members[near[100 * count >= percent * (len(shingles) + self.sizes[near] - count)]]


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first of those it is linked with, directly or through others.

    A set that has been reached needs no second link, so it leaves the lists
    when half of them have been reached.  This way a large group of near copies
    costs about as much as one search through it.
    """
    root = np.full(len(sets), -1)
    lists = InvertedLists(sets, np.arange(len(sets)))
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], waiting = seed, [seed]
        while waiting:
            if 2 * np.count_nonzero(root[lists.members] >= 0) > len(lists.members):
                lists = InvertedLists(sets, np.flatnonzero(root < 0))
            found = lists.search(sets[waiting.pop()], percent)
            found = found[root[found] < 0]
            root[found] = seed
            waiting.extend(found.tolist())
    return root


def _sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    return [s for _, data, offsets in words.blocks(texts) for s in shingle_sets(data, offsets, width)]


def similar_groups(df: DataFrame, width: int = 5, percent: int = 80, bands: int = 70, rows: int = 7,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``df``.

    Documents link when ``percent`` of the union of their shingles is common to
    both; ``component_id`` is the least id that links lead to, the document's
    own included.  Null texts and those without words have no shingles and no
    links.  A row without an id gets no component.  Rows that repeat an id must
    repeat its text.

    A pair just at the threshold shares no signature, and is missed, with
    probability (1 - (percent / 100) ** rows) ** bands: below 1 in 10 million
    for the values given here.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in words.blocks(batch.column(1)):
                sets = list(shingle_sets(data, offsets, width))
                marks = [signatures(s, bands, rows) if len(s) else [] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(map(len, sets), pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                     pa.array(marks, pa.list_(pa.int64()))], names=["id", "n_shingles", "digest", "marks"])

    texts = df.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    described = tables.keep(texts.mapInArrow(describe, "id long, n_shingles long, digest binary, marks array<long>"), "signatures")
    filled = described.where("id IS NOT NULL AND digest IS NOT NULL")
    equal = tables.keep(filled.groupBy("digest").agg(F.min("id").alias("id")), "equal-sets")

    # Documents that share a signature, tied to the least set among them.
    marks = filled.select(F.xxhash64("digest").alias("node"), F.explode("marks").alias("mark"))
    shared = marks.groupBy("mark").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    near = connected_components(marks.join(shared, "mark").where("node != least").select("node", "least").distinct())
    near = equal.withColumn("node", F.xxhash64("digest")).join(near, "node").select("id", F.col("component").alias("near"))
    links = tables.keep(_links(texts, tables.keep(near, "near"), width, percent), "links")

    found = connected_components(links)
    ids = equal.join(found, equal["id"] == found["node"], "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return described.join(ids, "digest", "left").select(
        F.col("id").alias(doc_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _links(texts: DataFrame, near: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that tie together the documents of each component; ``near`` holds groups outside which none links.

    Small groups fill blocks together.  A large group is dealt to several
    blocks, each of which also gets the group's first document.  What links
    with that document in any block belongs together.  Only documents that it
    doesn't reach can have further links, so these are searched for in all of
    the group's blocks.
    """
    sizes = near.groupBy("near").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("head"))
    total = near.count()
    parts = F.ceil(F.col("size") / BLOCK_ROWS)
    dealt = near.join(sizes, "near").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    small = F.pmod(F.xxhash64("near"), F.lit(max(1, total * 2 // BLOCK_ROWS)))
    block = F.when(F.col("parts") == 1, small).otherwise(F.xxhash64("near", "part"))
    heads = sizes.where(parts > 1).select("near", "size", "head", parts.alias("parts")).select(
        F.col("head").alias("id"), "near", "head", "parts", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    dealt = dealt.select("id", "near", "head", "parts", "part").union(heads).distinct().withColumn("block", block)

    def join(table: pa.Table) -> pa.Table:
        ids, heads = table["id"].to_numpy(), table["head"].to_numpy()
        root = linked(_sets(table["text"], width), percent)
        reached = np.isin(root, root[ids == heads])
        return pa.table({"id": ids, "root": ids[root], "near": table["near"], "block": table["block"],
                         "apart": (table["parts"].to_numpy() > 1) & ~reached})

    joined = dealt.join(texts.hint("merge"), "id").groupBy("block").applyInArrow(join, "id long, root long, near long, block long, apart boolean")
    joined = tables.keep(joined, "joined")
    links = joined.where("id != root").select("id", "root")
    apart = joined.where("apart").select("id", "near").distinct()
    if apart.isEmpty():
        return links

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: set[tuple[int, int]] = set()
        if left.num_rows and right.num_rows:
            lists = InvertedLists(_sets(right["text"], width), np.arange(right.num_rows))
            roots = right["root"].to_numpy()
            for one, shingles in zip(left["id"].to_pylist(), _sets(left["text"], width)):
                found |= {(one, root) for root in np.unique(roots[lists.search(shingles, percent)]).tolist()}
        return pa.table({"id": pa.array([a for a, _ in found], pa.int64()), "root": pa.array([b for _, b in found], pa.int64())})

    blocks = joined.join(apart.select("near").distinct(), "near", "left_semi")
    n_turns = F.lit(max(1, apart.count() // BLOCK_ROWS))
    asked = apart.join(blocks.select("near", "block").distinct(), "near").withColumn("turn", F.pmod(F.xxhash64("id"), n_turns))
    turns = asked.select("block", "turn").distinct()
    left, right = (x.join(texts, "id") for x in (asked, blocks.select("id", "root", "block").join(turns, "block")))
    right = right.select(*(F.col(c).alias(c) for c in right.columns))  # columns apart from those of the other side
    further = left.groupBy("block", "turn").cogroup(right.groupBy("block", "turn")).applyInArrow(search, "id long, root long")
    return links.union(further.where("id != root"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents of which nine tenths of the three-word shingles agree."""
    return similar_groups(tables.read(spark, data_dir, "documents"), width=3, percent=90, bands=48, rows=10)
